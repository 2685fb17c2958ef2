"""Lines of files that an earlier file has already delivered.

Lines are compared by a SHA-256 digest of all their values, so long texts stay where they are.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpoint
from .joins import small_side

LINE = "_line"


def marked_repeats(lines: DataFrame, order: DataFrame, columns: Sequence[str]) -> DataFrame:
    """``lines`` with ``file_no``, a digest of ``columns`` and ``repeated``: an earlier file holds an equal line.

    ``order`` numbers the files (file_no, file_name). NULL equals NULL; text is compared exactly.
    """
    # JSON leaves out NULLs and names every other value, so different lines never have the same text.
    digest = F.unhex(F.sha2(F.to_json(F.struct(*columns)), 256))
    placed = lines.join(small_side(order), "file_name").withColumn(LINE, digest)
    spread = placed.groupBy(LINE).agg(F.min("file_no").alias("_first"), F.max("file_no").alias("_last"))
    spread = checkpoint(spread.where("_first < _last").select(LINE, "_first"))
    marked = placed.join(small_side(spread), LINE, "left")
    return marked.withColumn("repeated", F.coalesce(F.col("file_no") > F.col("_first"), F.lit(False))).drop("_first")


def _originals(held: DataFrame) -> DataFrame:
    """The numbers of files whose set of lines no earlier file has.

    Copies of one file are many where an export is sent again and again. Only the first of them can be
    named as a source, so the others need not be paired with each other. Sets are compared by their
    size and by the exclusive or of their lines' digests, which needs no task to hold a whole file.
    """
    part = lambda k: F.bit_xor(F.conv(F.substring(F.hex(LINE), 15 * k + 1, 15), 16, 10).cast("long"))
    sets = held.groupBy("file_no").agg(F.count(F.lit(1)).alias("size"), *[part(k).alias(f"xor{k}") for k in range(4)])
    return sets.groupBy("size", *[f"xor{k}" for k in range(4)]).agg(F.min("file_no").alias("file_no")).select("file_no")


def file_report(marked: DataFrame, order: DataFrame) -> DataFrame:
    """For each file its lines, those repeated with their revenue, and the earlier file that holds most of them.

    Among earlier files with equally many, the first is named.
    """
    repeated = F.col("repeated")
    counts = marked.groupBy("file_no").agg(
        F.count(F.lit(1)).alias("lines"), F.count_if(repeated).alias("repeated_lines"),
        F.sum(F.when(repeated, F.col("sale_total_price"))).cast("double").alias("repeated_revenue"),
    )
    again = checkpoint(marked.where(repeated).groupBy("file_no", LINE).agg(F.count(F.lit(1)).alias("n")))
    held = marked.select("file_no", LINE).distinct()
    holders = held.join(small_side(_originals(held)), "file_no").select(F.col("file_no").alias("source_no"), LINE)
    shared = again.join(holders, LINE).where("source_no < file_no").groupBy("file_no", "source_no").agg(F.sum("n").alias("n"))
    best = shared.groupBy("file_no").agg(F.max_by("source_no", F.struct("n", -F.col("source_no"))).alias("source_no"))
    names = order.select(F.col("file_no").alias("source_no"), F.col("file_name").alias("source_file"))
    found = counts.join(best, "file_no", "left").join(small_side(names), "source_no", "left")
    none = F.lit(0)
    return order.join(found, "file_no", "left").select(
        "file_name", F.coalesce("lines", none).alias("lines"), F.coalesce("repeated_lines", none).alias("repeated_lines"), "repeated_revenue", "source_file"
    )
