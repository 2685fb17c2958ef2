"""Parsing one large CSV body by many tasks.

A line break ends a record only outside quotes, and whether a place lies inside
quotes depends on all quotes before it. Bodies are therefore cut into chunks; each
chunk says how many quotes it holds and how many records end in it for either start.
From running sums of these few numbers every chunk learns where it starts, and
splits its text alone. Only records that cross a border are put together again.

Counting quotes is exact for files where quotes surround whole fields and are
doubled inside. A file with any other quote is found by checking the records, and is
parsed whole.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..session import checkpoint
from .csv_text import records

# Characters of a body that one task splits.
CHUNK = 4_000_000

_PIECE = r'((?:[^"\r\n]++|"[^"]*+(?:"|\z))*+)(\r\n|\n|\r|\z)'
_FIELD = r'(?:"(?:[^"]++|"")*+"|[^",\r\n]*+)'
_REGULAR = rf'\A{_FIELD}(?:,{_FIELD})*+\z'


def _opened(text: Column, inside: Column) -> Column:
    """``text`` with the quote that its start lies in."""
    return F.concat(F.when(inside, F.lit('"')).otherwise(F.lit("")), text)


def _ends(text: Column) -> Column:
    """Records that end in ``text``."""
    return F.size(F.filter(F.regexp_extract_all(text, F.lit(_PIECE), 2), lambda end: end != F.lit("")))


def chunked_records(files: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(file_name, pos, record, regular) of ``files`` (file_name, body), split chunk by chunk.

    ``regular`` is false for records whose quotes do not follow the rules. file_name must be unique.
    """
    text = F.regexp_replace("body", "^﻿", "")
    # No chunk ends between the two characters of a line end.
    parts = F.regexp_extract_all(text, F.lit(rf"(?s).{{1,{chunk}}}(?:(?<=\r)\n)?"), 0)
    chunks = checkpoint(files.select("file_name", F.posexplode(parts).alias("chunk", "text")).repartition("file_name", "chunk"))
    quotes = F.length("text") - F.length(F.translate("text", '"', ""))
    facts = checkpoint(chunks.select(
        "file_name", "chunk", quotes.alias("quotes"), _ends(F.col("text")).alias("ends_outside"), _ends(_opened(F.col("text"), F.lit(True))).alias("ends_inside")
    ))
    # A few numbers for each chunk, whatever its length.
    earlier = Window.partitionBy("file_name").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    starts = facts.withColumn("inside", F.coalesce(F.sum("quotes").over(earlier) % 2 == 1, F.lit(False)))
    ended = F.when(F.col("inside"), F.col("ends_inside")).otherwise(F.col("ends_outside"))
    starts = starts.select("file_name", "chunk", "inside", F.coalesce(F.sum(ended).over(earlier), F.lit(0)).alias("before"), ended.alias("ended"))
    placed = chunks.join(small_side(checkpoint(starts)), ["file_name", "chunk"])
    pieces = F.regexp_extract_all(_opened(F.col("text"), F.col("inside")), F.lit(_PIECE), 1)
    each = placed.select("file_name", "chunk", "inside", "before", "ended", F.posexplode(pieces).alias("k", "piece"))
    # The quote that was put in front belongs to the first piece. What follows the last end is an open rest, often empty.
    piece = F.when(F.col("inside") & (F.col("k") == 0), F.expr("substr(piece, 2)")).otherwise(F.col("piece"))
    each = each.where("k <= ended").select("file_name", "chunk", (F.col("before") + F.col("k")).alias("pos"), piece.alias("piece"), (F.col("k") < F.col("ended")).alias("closed"), (F.col("k") == 0).alias("first"))
    whole = each.where("closed and not (first and chunk > 0)").select("file_name", "pos", F.col("piece").alias("record"))
    crossing = each.where("not closed or (first and chunk > 0)").groupBy("file_name", "pos").agg(
        F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("chunk", "piece"))), lambda x: x["piece"]), "").alias("record"), F.max("closed").alias("closed")
    )
    # After the last line end nothing more is a record.
    crossing = crossing.where("closed or record <> ''").select("file_name", "pos", "record")
    return whole.unionByName(crossing).withColumn("regular", F.col("record").rlike(_REGULAR)).select("file_name", F.col("pos").cast("int").alias("pos"), "record", "regular")


def all_records(files: DataFrame, chunk: int = CHUNK) -> DataFrame:
    """(file_name, pos, record) of every file; pos 0 is the header. Bodies over ``chunk`` are split by many tasks."""
    whole = lambda rows: rows.select("file_name", F.posexplode(records(F.col("body"))).alias("pos", "record"))
    large = F.length("body") > chunk
    if files.where(large).select("file_name").isEmpty():
        return whole(files)
    found = checkpoint(chunked_records(files.where(large), chunk))
    odd = small_side(checkpoint(found.where(~F.col("regular")).select("file_name").distinct()))
    return (
        whole(files.where(~large | F.col("body").isNull()))
        .unionByName(found.join(odd, "file_name", "left_anti").select("file_name", "pos", "record"))
        .unionByName(whole(files.where(large).join(odd, "file_name", "left_semi")))
    )
