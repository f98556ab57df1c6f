"""Bounded, repeatable samples of labelled rows for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def held_out(key: Column, folds: int, fold: int) -> Column:
    """Whether a row belongs to the fold that no model may learn from. Rows without a key
    do too."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % folds == fold, F.lit(True))


def label_sample(labels: DataFrame, label: str, folds: int, fold: int, rows: int) -> DataFrame:
    """`doc_id` and `label` of at most `rows` labelled documents outside the held-out fold.

    The rows come in the order of a hash of their id, so the sample is spread over the whole
    table and is the same on every run. A document that is labelled twice counts once, with
    the smaller label."""
    known = labels.where(F.col(label).isNotNull() & ~held_out(F.col("doc_id"), folds, fold))
    return (known.groupBy("doc_id").agg(F.min(label).cast("int").alias(label))
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
