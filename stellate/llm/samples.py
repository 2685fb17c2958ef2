"""Bounded, repeatable training samples of labelled documents."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..session import checkpoint


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for measuring and must not be learned from."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(True))


def sample_per_label(labelled: DataFrame, label: str, rows: int) -> DataFrame:
    """Up to ``rows`` rows (doc_id, label) of every label value, chosen by a hash of doc_id.

    Rows without a label or doc_id are left out, and a document keeps its largest label.
    Only ids whose hash is among the lowest are ranked, so that the task which ranks a label
    reads little more than ``rows`` of them, however many the label has.
    """
    each = labelled.where(F.col(label).isNotNull() & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.max(label).alias(label))
    sizes = small_side(checkpoint(each.groupBy(label).agg(F.count("*").alias("_size"))))
    # Hashes spread evenly. With ten standard deviations to spare, the share never holds fewer than ``rows``.
    share = (rows + 10 * rows**0.5 + 100) / F.col("_size")
    place = F.xxhash64("doc_id").cast("double") / 2.0**64 + 0.5
    low = each.join(sizes, label).where(place <= share).select("doc_id", label)
    order = Window.partitionBy(label).orderBy(F.xxhash64("doc_id"), "doc_id")
    return low.withColumn("_rank", F.row_number().over(order)).where(F.col("_rank") <= rows).drop("_rank")


def with_text(docs: DataFrame, sample: DataFrame) -> DataFrame:
    """The sampled documents' texts; the sample is small by construction and goes to every task."""
    return docs.select("doc_id", F.col("text").cast("string").alias("text")).join(F.broadcast(sample), "doc_id")
