"""Quality rules: document statistics, and robust outliers among them, in DataFrame operations.

Fixed rules reject very short and very repetitive texts. Of the rest, each language and source
gets a minimum-covariance-determinant estimate: the centre and covariance of the three quarters
of its documents that lie closest together. Documents far from that centre, by Mahalanobis
distance, are rejected; junk cannot hide by being common enough to move the average.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from regiopanel.llm.scratch import stored

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
#: Transformed statistics, with a spread that keeps the covariance invertible where all texts are
#: alike, and lets a text of some hundred words have a few symbols or one line twice.
FEATURES = {
    "log_word_length": ("ln(word_chars / n_words)", 0.04),
    "log_symbols": ("ln(1 + 100 * n_symbols / word_chars)", 0.1),
    "log_duplicate_lines": ("ln(1 + 100 * n_dup_lines / n_words)", 0.3),
    "log_repeated_words": ("ln(1 + 100 * n_repeat_words / n_words)", 0.7),
}
#: Pools whose estimates are broadcast: some 200 bytes each, twice.
MOST_BROADCAST = 50_000
_NAMES = list(FEATURES)
_PAIRS = [(i, j) for i in range(len(_NAMES)) for j in range(i + 1)]


def document_statistics(docs: DataFrame) -> DataFrame:
    """`docs` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text
    in its place. A null text counts as empty.

    Words that belong to a three-word window found twice are counted by sorting the windows'
    64-bit hashes, which only texts with such windows need."""
    text = F.coalesce("text", F.lit(""))
    split = docs.withColumn("text", text).withColumn("w", F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), ""))
    n = F.size("w")
    lines = split.select(
        "*", n.cast("long").alias("n_words"),
        F.length(F.translate("text", SPACE, "")).cast("long").alias("word_chars"),
        (F.length("text") - F.length(F.translate("text", SYMBOLS, ""))).cast("long").alias("n_symbols"),
        F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")).alias("lines"),
        F.when(n >= 3, F.transform(F.sequence(F.lit(0), n - 3), lambda i: F.xxhash64(F.get("w", i), F.get("w", i + 1), F.get("w", i + 2))))
        .otherwise(F.array().cast("array<long>")).alias("windows")).drop("text", "w")
    ranked = lines.select(
        "*", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.when(F.size(F.array_distinct("windows")) < F.size("windows"), F.sort_array(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i")))))
        .otherwise(F.array().cast("array<struct<h:bigint,i:int>>")).alias("sorted")).drop("lines", "windows")

    def equal(x: Column, at: Column) -> Column:
        return F.coalesce(F.get("sorted", at)["h"] == x["h"], F.lit(False))

    found = ranked.withColumn("at", F.sort_array(F.transform(F.filter("sorted", lambda x, k: ((k > 0) & equal(x, F.greatest(k - 1, F.lit(0)))) | equal(x, k + 1)), lambda x: x["i"]))).drop("sorted")
    covered = F.transform("at", lambda x, k: F.least(F.lit(3), F.coalesce(F.get("at", k + 1) - x, F.lit(3))))
    return found.withColumn("n_repeat_words", F.aggregate(covered, F.lit(0).cast("long"), lambda a, b: a + b)).drop("at")


def _chi_square(p: float, k: int) -> float:
    """Quantile of the chi-square distribution with k degrees of freedom (Wilson and Hilferty)."""
    return k * (1 - 2 / (9 * k) + NormalDist().inv_cdf(p) * math.sqrt(2 / (9 * k))) ** 3


def _estimate(rows: DataFrame, by: list[str]) -> DataFrame:
    """For each group: the mean of the features and the Cholesky factor of their covariance, the
    unremarkable spread added to its diagonal."""
    x = [F.col(name) for name in _NAMES]
    out = rows.groupBy(*by).agg(*(F.avg(v).alias(f"m{i}") for i, v in enumerate(x)), *(F.avg(x[i] * x[j]).alias(f"s{i}{j}") for i, j in _PAIRS))
    for i, j in _PAIRS:  # row by row, so that all earlier entries are there
        known = F.col(f"s{i}{j}") - F.col(f"m{i}") * F.col(f"m{j}") - sum((F.col(f"l{i}{k}") * F.col(f"l{j}{k}") for k in range(j)), F.lit(0.0))
        floor = FEATURES[_NAMES[i]][1] ** 2
        out = out.withColumn(f"l{i}{j}", F.sqrt(F.greatest(known + floor, F.lit(floor))) if i == j else known / F.col(f"l{j}{j}"))
    return out.select(*by, *(f"m{i}" for i in range(len(x))), *(f"l{i}{j}" for i, j in _PAIRS))


def _with_distance(rows: DataFrame) -> DataFrame:
    """Adds the squared Mahalanobis distance `d2` from the estimate that the row carries."""
    for i, name in enumerate(_NAMES):
        rows = rows.withColumn(f"z{i}", (F.col(name) - F.col(f"m{i}") - sum((F.col(f"l{i}{k}") * F.col(f"z{k}") for k in range(i)), F.lit(0.0))) / F.col(f"l{i}{i}"))
    return rows.withColumn("d2", sum(F.col(f"z{i}") ** 2 for i in range(len(_NAMES)))).drop(*(f"z{i}" for i in range(len(_NAMES))))


def covariance_determinant(rows: DataFrame, share: float = 0.75, steps: int = 4, few: Callable[[DataFrame], DataFrame] = lambda pools: pools) -> DataFrame:
    """The minimum-covariance-determinant estimate of each `pool` of `rows`, one row per pool.

    Two deterministic starts (closest to the median by the sum of squares and by the largest
    deviation) are each refined by `steps` concentration steps: estimate from the closest `share`
    of rows, then measure all again. The one with the smaller determinant stays. `scale` is the
    median distance over that of normal data. `few` marks tables with two rows a pool for joins, for
    example as small enough to broadcast."""
    by = ["pool", "start"]
    middle = rows.groupBy("pool").agg(*(F.percentile_approx(name, 0.5, 1000).alias(f"c{i}") for i, name in enumerate(_NAMES)))
    off = [F.abs(F.col(name) - F.col(f"c{i}")) / spread for i, (name, (_, spread)) in enumerate(FEATURES.items())]
    starts = F.explode(F.array(F.struct(F.lit(0).alias("start"), sum(x**2 for x in off).alias("d2")), F.struct(F.lit(1).alias("start"), F.greatest(*off).alias("d2"))))
    measured = rows.join(few(middle), "pool").select("pool", *_NAMES, starts.alias("s")).select("pool", *_NAMES, "s.*")
    twice = rows.withColumn("start", F.explode(F.array(F.lit(0), F.lit(1))))
    for _ in range(steps):
        cut = measured.groupBy(*by).agg(F.percentile_approx("d2", share, 1000).alias("cut"))
        estimate = stored(_estimate(measured.join(few(cut), by).where("d2 <= cut"), by))
        measured = _with_distance(twice.join(few(estimate), by))
    size = sum(F.log(F.col(f"l{i}{i}")) for i in range(len(_NAMES)))
    best = estimate.groupBy("pool").agg(F.min_by("start", F.struct(size, "start")).alias("start"))
    scale = measured.groupBy(*by).agg((F.percentile_approx("d2", 0.5, 1000) / _chi_square(0.5, len(_NAMES))).alias("scale"))
    return estimate.join(best, by).join(scale, by).drop("start")


def quality_rules(docs: DataFrame, certainty: float = 0.999, least_rows: int = 100) -> DataFrame:
    """For each row of `docs`: doc_id, the statistics, base_failed (fewer than 50 words, or more than
    half of them in repeated windows), distance (Mahalanobis, null if base_failed) and kept.

    Documents pass if normal data would lie that close with probability `certainty`. Sources with
    fewer than `least_rows` sound documents in a language are judged by the estimate of that whole
    language, as are rows without a source, and languages as small by that of all documents.
    Repeated rows each get a row."""
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    facts = stored(document_statistics(docs.select("doc_id", "lang", "source", "text")).withColumn("base_failed", failed))
    named = facts.withColumns({"own": F.when(F.col("source").isNotNull(), F.to_json(F.struct("lang", "source"))), "wide": F.to_json(F.struct("lang"))})
    featured = named.withColumns({name: F.when(~F.col("base_failed"), F.expr(value)) for name, (value, _) in FEATURES.items()})
    counts = stored(named.where("not base_failed").groupBy("own", "wide").agg(F.count("*").alias("n")))
    large = counts.where(F.col("own").isNotNull() & (F.col("n") >= least_rows)).select("own", F.lit(True).alias("own_large"))
    wide = counts.groupBy("wide").agg((F.sum("n") >= least_rows).alias("wide_large"))
    pool = F.when(F.col("own_large"), F.col("own")).when(F.col("wide_large"), F.col("wide")).otherwise("all")
    pooled = featured.join(large, "own", "left").join(wide, "wide", "left").withColumn("pool", pool).drop("own_large", "wide_large")
    used = counts.join(large, "own", "left").join(wide, "wide", "left").select(pool.alias("pool")).distinct()
    sound = pooled.where("not base_failed").select(F.explode(F.array_compact(F.array("own", "wide", F.lit("all")))).alias("pool"), *_NAMES)
    # Joins by pool send a large source to one task, unless the pools are few enough to broadcast.
    few = F.broadcast if used.count() <= MOST_BROADCAST else lambda pools: pools
    estimate = covariance_determinant(stored(sound.join(few(used), "pool", "left_semi")), few=few)
    judged = _with_distance(pooled.join(few(estimate), "pool", "left"))
    distance = F.sqrt(F.col("d2") / F.greatest("scale", F.lit(1.0)))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                         (~F.col("base_failed") & F.coalesce(distance <= math.sqrt(_chi_square(certainty, len(_NAMES))), F.lit(False))).alias("kept"), distance.alias("distance"))
