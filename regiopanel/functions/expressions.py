"""Column expressions shared by the operators. All are built-in Spark SQL functions, so
they stay inside whole-stage code generation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strict_cast(c: str | Column, to: str, what: str) -> Column:
    """Cast text to `to`, keeping nulls and allowing surrounding white space; any other
    value that does not convert raises, whatever the session's ANSI setting."""
    src = col_of(c)
    converted = src.try_cast(to)
    return F.when(src.isNotNull() & converted.isNull(),
                  F.raise_error(F.concat(F.lit(f"cannot cast {what} to {to}: '"), src.cast("string"), F.lit("'")))
                  ).otherwise(converted)


def is_number_text(c: str | Column, to: str) -> Column:
    """True when the text is null or converts to `to` after trimming surrounding spaces."""
    src = col_of(c)
    return src.isNull() | src.try_cast(to).isNotNull()


def empty_to_null(c: str | Column) -> Column:
    """XML elements marked null, or with no text, parse as ''; this gives null for both."""
    return F.nullif(col_of(c), F.lit(""))


def safe_ratio(num: str | Column, den: str | Column) -> Column:
    """num / den as a double; null when either is null or den is 0."""
    return F.try_divide(col_of(num).cast("double"), col_of(den).cast("double"))


def zero_safe_growth(x: str | Column, prev: str | Column) -> Column:
    """(x - prev) / prev where 0 / 0 and x / 0 give 0 instead of NaN or infinity; a null
    operand gives null."""
    x, prev = col_of(x).cast("double"), col_of(prev).cast("double")
    return (F.when(x.isNull() | prev.isNull(), F.lit(None).cast("double"))
            .when(prev == 0, F.lit(0.0))
            .otherwise((x - prev) / prev))


def pearson(x: str | Column, y: str | Column) -> Column:
    """Population Pearson correlation; null when either side has zero variance or there
    are fewer than two rows (Spark's corr would give NaN or raise there)."""
    x, y = col_of(x), col_of(y)
    sx, sy = F.stddev_pop(x), F.stddev_pop(y)
    return F.when((F.count(F.when(x.isNotNull() & y.isNotNull(), 1)) >= 2) & (sx > 0) & (sy > 0),
                  F.covar_pop(x, y) / (sx * sy))
