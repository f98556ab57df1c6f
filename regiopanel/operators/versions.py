"""Version choice and key-based merge.

`latest_version` keeps one row per key with `row_number() = 1` over the key. Spark plans
this rank filter as a window group limit on both sides of the shuffle: every map task
first keeps only its best row per key, so copies of a key collapse before the exchange,
and a key holding a large share of all rows sends one row per map task, never one
oversized group.

Where most keys occur once, `latest_of_few` shuffles just the rows of the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from regiopanel.functions.expressions import col_of
from regiopanel.operators.panel import shared


def latest_version(df: DataFrame, key: Sequence[str], order: Sequence[str | Column],
                   tie_break: bool = True) -> DataFrame:
    """One row per `key`: the row with the greatest `order` values (compared left to right);
    remaining ties go to the greatest row, so the choice never depends on row order.
    `tie_break=False` is for inputs where key and order values identify a row up to exact
    copies: then columns no later step uses can be pruned from the scan."""
    key = list(key)
    others = [c for c in df.columns if c not in key] if tie_break else []
    ranking = [col_of(o).desc_nulls_last() for o in order] + [F.col(c).desc_nulls_last() for c in others]
    w = Window.partitionBy(*key).orderBy(*ranking)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


#: Keys that occur again are looked up in a filter of at most so many blocks, some 110 bytes each.
FILTER_BLOCKS = 1 << 20
#: Bits of that filter for each key.
FILTER_BITS = 8
#: The lowest bit of each of 16 counters of three bits.
_ONES = sum(1 << 3 * i for i in range(16))


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place.cast("int"))


def _numbers_again(numbers: DataFrame) -> DataFrame:
    """The values of `n` in more than one row, and perhaps their neighbours if one is there eight times.

    16 neighbouring numbers are counted in one long, three bits each, so that little is shuffled. A
    counter that overflows shows in their sum."""
    counts = (numbers.groupBy(F.shiftright("n", 4).alias("block"))
              .agg(F.try_sum(_bit(F.col("n").bitwiseAND(F.lit(15)) * 3)).alias("c"), F.count(F.lit(1)).alias("rows")))
    c = F.col("c")
    total = sum((F.bit_count(c.bitwiseAND(F.lit(_ONES << i))) * (1 << i) for i in range(3)), F.lit(0))
    several = F.shiftright(c, 1).bitwiseOR(F.shiftright(c, 2)).bitwiseAND(F.lit(_ONES))
    found = counts.select("block", F.when(total == F.col("rows"), several).otherwise(F.lit(_ONES)).alias("again")).where("again != 0")
    return (found.select("block", "again", F.explode(F.sequence(F.lit(0), F.lit(15))).alias("i"))
            .where(F.col("again").bitwiseAND(_bit(F.col("i") * 3)) != 0)
            .select((F.col("block") * 16 + F.col("i")).alias("n")))


def once_and_again(df: DataFrame, key: str) -> tuple[DataFrame | None, DataFrame]:
    """`df` in two parts: rows whose `key` surely occurs once, and all others, with a few of the first kind.

    Keys are numbers, or texts of numbers; any other text counts by its hash. Those that occur again
    are broadcast as a Bloom filter. With too many of them for that, the first part is None."""
    number = F.coalesce(F.col(key).try_cast("bigint"), F.xxhash64(key))
    return without_and_with(df, number, shared(_numbers_again(df.select(number.alias("n")))))


def without_and_with(df: DataFrame, number: Column, numbers: DataFrame) -> tuple[DataFrame | None, DataFrame]:
    """`df` in two parts: rows whose `number` is surely not in the column `n` of `numbers`, and all
    others, with a few of the first kind. So a join with few keys need not shuffle a whole table.

    `numbers` is read twice and broadcast as a Bloom filter. If it is too long for that, the first part is None."""
    blocks = numbers.count() * FILTER_BITS // 512 + 1
    if blocks > FILTER_BLOCKS:
        return None, df
    h, words = F.col("_hash"), [f"_w{j}" for j in range(8)]
    bits = [_bit(F.shiftrightunsigned(h, 6 * j).bitwiseAND(F.lit(63))) for j in range(8)]
    block = F.pmod(h, F.lit(blocks | 1)).alias("_block")  # odd, so all bits of a hash matter
    table = shared(numbers.select(F.xxhash64("n").alias("_hash")).groupBy(block).agg(*(F.bit_or(b).alias(w) for b, w in zip(bits, words))))
    marked = df.withColumn("_hash", F.xxhash64(number)).withColumn("_block", block).join(F.broadcast(table), "_block", "left")
    maybe = F.lit(True)
    for b, w in zip(bits, words):
        maybe = maybe & (F.coalesce(F.col(w), F.lit(0)).bitwiseAND(b) != 0)
    return marked.where(~maybe).select(*df.columns), marked.where(maybe).select(*df.columns)


def latest_of_few(df: DataFrame, key: str, order: Sequence[str | Column]) -> DataFrame:
    """`latest_version` without a tie-break, for tables in which most keys occur once."""
    once, again = once_and_again(df, key)
    latest = latest_version(again, [key], order, tie_break=False)
    return latest if once is None else once.unionByName(latest)


def duplicate_keys(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Keys that occur in more than one row, with their row count `n`."""
    return df.groupBy(*key).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def upsert_by_key(target: DataFrame | None, updates: DataFrame, key: Sequence[str],
                  order: Sequence[str | Column] | None = None, unique: bool = False) -> DataFrame:
    """Merge `updates` into `target`: new keys are inserted, and an existing key has all of
    its columns replaced, nulls included. Empty updates leave the target as it is.

    A key occurring twice in the updates is an error, unless `order` names the columns
    that decide which row wins; then the greatest wins. Applying the same updates again
    gives the same table. `unique=True` skips the duplicate check for updates that are one
    row per key by construction (the output of a version choice)."""
    key = list(key)
    if order:
        updates = latest_version(updates, key, order)
    elif not unique and duplicate_keys(updates, key).limit(1).count() > 0:
        raise ValueError(f"updates hold duplicate keys on {key}")
    if target is None:
        return updates
    updates = updates.select(*target.columns)
    kept = target.join(updates.select(*key), key, "left_anti")
    return kept.unionByName(updates)
