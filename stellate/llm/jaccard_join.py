"""Near-duplicate classes of documents by an exact set-similarity join.

A document's set holds its word shingles. Two documents link when the Jaccard
similarity of their sets reaches a threshold; a class is everything reachable
over links. The join skips work by how sets relate:

1. Equal sets are joined once: the answers of one are the answers of all.
2. Each set is indexed under its rarest shingles only (rarity is counted over
   the whole corpus), with its size and the shingle's position. Two similar
   sets must share one of those, at positions that leave room for the overlap.
3. Every index list is first answered for its leader, the set with the
   shingle at the earliest position. Sets similar to the leader take over its
   class, and their pairs with each other are never made.
4. What remains is each list's outsiders against the rest of that list, one
   size block at a time, skipping blocks and positions that cannot reach the
   threshold.

Candidates pass a parity bitmap, an exact lower bound of the sets' difference,
before whole sets are compared. Nothing is capped: pairs are skipped only when
they cannot link, or when they already share a class.
"""

from __future__ import annotations

import itertools
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.joins import small_side
from ..session import checkpoint
from ..sources.tables import read_table
from .components import components
from .lexer import NOT_SPACE, mix, scan, shingles

# Counters of the corpus-wide shingle frequencies, as powers of two. There is about
# one for each shingle, within these limits; one byte each goes to every executor.
LEAST_COUNTERS, MOST_COUNTERS = 18, 25
_BLOCK_BITS = 14
# Eighths of powers of two: one task leads a shingle's list while the corpus holds the shingle 2^(96/8) = 4096 times at most.
LONG_LIST = 96
_BITMAP_LONGS = 16


def _signed(values: np.ndarray) -> pa.Array:
    return pa.array(np.ascontiguousarray(values).view(np.int64))


_SALTS = (0x51ED270B, 0x2545F491)


def _digest(h: np.ndarray, first: np.ndarray, salt: int) -> np.ndarray:
    """One 64-bit value for each text's whole set."""
    total = np.concatenate(([np.uint64(0)], np.cumsum(mix(h ^ np.uint64(salt)), dtype=np.uint64)))
    return total[first[1:]] - total[first[:-1]]


def _profiles(width: int, bits: int):
    """Per text: set size, 128-bit digest and parity bitmap; per partition: blocks of shingle counts."""

    def count_blocks(seen: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
        counters, counts = np.unique(np.concatenate(seen), return_counts=True)
        blocks, first = np.unique(counters >> _BLOCK_BITS, return_index=True)
        # Gaps between counters are small numbers, which compress well.
        gaps = np.diff(counters, prepend=0).astype(np.uint16)
        gaps[first] = counters[first] & ((1 << _BLOCK_BITS) - 1)
        counts = np.minimum(counts, 65535).astype(np.uint16)
        ends = [*first[1:].tolist(), len(counters)]
        packed = [zlib.compress(gaps[a:b].tobytes() + counts[a:b].tobytes(), 1) for a, b in zip(first.tolist(), ends)]
        n = len(blocks)
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()), pa.nulls(n, pa.int64()),
             pa.nulls(n, pa.list_(pa.int64())), pa.array(blocks, pa.int64()), pa.array(packed, pa.binary())],
            names=_PROFILE_NAMES,
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, held = [], 0
        for batch in batches:
            for words in scan(batch.column(1), NOT_SPACE):
                h, first = shingles(words, width)
                n = np.diff(first)
                of = np.repeat(np.arange(len(n)), n)
                digest = [_digest(h, first, salt) for salt in _SALTS]
                width_bits = 64 * _BITMAP_LONGS
                odd = np.bincount(of * width_bits + (h % np.uint64(width_bits)).astype(np.int64), minlength=len(n) * width_bits) & 1
                maps = np.packbits(odd.astype(np.uint8)).view(np.int64)
                rows = pa.array(np.arange(0, len(maps) + 1, _BITMAP_LONGS), pa.int32())
                seen.append((h >> np.uint64(64 - bits)).astype(np.uint32))
                held += len(h)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(n)), pa.array(n, pa.int64()), _signed(digest[0]), _signed(digest[1]),
                     pa.ListArray.from_arrays(rows, pa.array(maps)), pa.nulls(len(n), pa.int64()), pa.nulls(len(n), pa.binary())],
                    names=_PROFILE_NAMES,
                )
                if held > 1 << 24:
                    yield from count_blocks(seen)
                    seen, held = [], 0
        if held:
            yield from count_blocks(seen)

    return run


_PROFILE_NAMES = ["doc_id", "n", "hi", "lo", "bitmap", "block", "counts"]
_PROFILE_SCHEMA = "doc_id long, n long, hi long, lo long, bitmap array<long>, block long, counts binary"


def _add_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up each counter block; keep the counts' logarithms, one byte each."""
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for block, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            gaps, part = np.frombuffer(zlib.decompress(counts.as_py()), np.uint16).reshape(2, -1)
            total = totals.setdefault(block, np.zeros(1 << _BLOCK_BITS, np.int64))
            total[np.cumsum(gaps, dtype=np.int64)] += part
    levels = [np.minimum(np.ceil(8 * np.log2(np.maximum(t, 1))), 255).astype(np.uint8).tobytes() for t in totals.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(totals), pa.int64()), pa.array(levels, pa.binary())], names=["block", "levels"])


def _index(width: int, percent: int, bits: int, levels):
    """Index entries of each text: its rarest shingles, with size and position. A task sends those of equal sets once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rarity, sent = levels.value, set()
        for batch in batches:
            for words in scan(batch.column(0), NOT_SPACE):
                h, first = shingles(words, width)
                n = np.diff(first)
                key = _digest(h, first, _SALTS[0])
                level = rarity[(h >> np.uint64(64 - bits)).astype(np.int64)]
                token = (level.astype(np.uint64) << np.uint64(56)) | (h >> np.uint64(8))
                for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
                    token[a:b].sort()
                fresh = np.array([k not in sent and not sent.add(k) for k in key.tolist()], bool)
                length = np.where(fresh & (n > 0), n - (n * percent + 99) // 100 + 1, 0)
                of = np.repeat(np.arange(len(n)), n)
                place = np.arange(len(h)) - first[:-1][of]
                keep = np.flatnonzero(place < length[of])
                of = of[keep]
                yield pa.RecordBatch.from_arrays(
                    [_signed(token[keep]), _signed(key[of]), pa.array((place[keep] << 32) | n[of], pa.int64())],
                    names=["token", "key", "at"],
                )

    return run


def _lead(long_list: int):
    """Put every entry beside its list's first one. Entries come sorted by token and place.

    Lists of a single set go, unless more of a list may lie in other tasks.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 3
        for batch in itertools.chain(batches, [None]):
            token, key, at = held if batch is None else (np.concatenate([h, c.to_numpy()]) for h, c in zip(held, batch.columns))
            starts = np.flatnonzero(np.concatenate(([True], token[1:] != token[:-1]))) if len(token) else np.zeros(0, np.int64)
            # The last list may go on in the next batch.
            end = len(token) if batch is None or not len(token) else starts[-1]
            held = [token[end:], key[end:], at[end:]]
            token, key, at, starts = token[:end], key[:end], at[:end], starts[starts < end]
            if not end:
                continue
            lead = np.repeat(starts, np.diff(starts, append=end))
            others = np.repeat(np.logical_or.reduceat(key != key[lead], starts), np.diff(starts, append=end))
            long = (token.view(np.uint64) >> np.uint64(56)) > long_list
            again = np.concatenate(([False], (token[1:] == token[:-1]) & (key[1:] == key[:-1])))
            keep = np.flatnonzero((others | long) & ~again)
            lead, low = lead[keep], (1 << 32) - 1
            values = (token[keep], key[keep], at[keep] & low, at[keep] >> 32, key[lead], at[lead] & low, at[lead] >> 32)
            yield pa.RecordBatch.from_arrays([pa.array(v, pa.int64()) for v in values], names=_LED)

    return run


_LED = ["token", "key", "n", "place", "lead_key", "lead_n", "lead_place"]


def _led_entries(index: DataFrame, long_list: int) -> DataFrame:
    """The index entries (token, key, at) of lists with two sets or more, each with its list's leader."""
    level = F.shiftrightunsigned("token", 56)
    pieces = F.when(level > long_list, F.pmod("key", F.pow(F.lit(2.0), (level - long_list) / 8).cast("long") + 1)).otherwise(0)
    sorted_lists = index.repartition("token", pieces).sortWithinPartitions("token", "at", "key")
    led = checkpoint(sorted_lists.mapInArrow(_lead(long_list), ", ".join(f"{c} long" for c in _LED)))
    # Pieces of long lists find their common leader among those of the pieces.
    long = led.where(level > long_list).withColumn("pad", F.col("token") % 2)
    tops = long.groupBy("token").agg(F.min(F.struct("lead_place", "lead_n", "lead_key")).alias("lead"), F.max("key").alias("last"), F.min("key").alias("least"))
    tops = tops.where("last <> least").select("token", "lead", (F.col("token") % 2).alias("pad"))
    # The second key makes both sides exchange rows for the join, so that a very long list can be split.
    joined = long.select("token", "pad", "key", "n", "place").join(tops, ["token", "pad"]).select("token", "key", "n", "place", "lead.lead_key", "lead.lead_n", "lead.lead_place")
    return led.where(level <= long_list).unionByName(checkpoint(joined))


def _sets(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column(1), NOT_SPACE):
                h, first = shingles(words, width)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, len(first) - 1), pa.ListArray.from_arrays(pa.array(first, pa.int32()), _signed(h))],
                    names=["doc_id", "items"],
                )

    return run


def _room(n: Column, i: Column, m: Column, j: Column, percent: int) -> Column:
    """Whether sets of sizes n and m whose first common shingle lies at i and j can be similar."""
    overlap = F.least(n - i, m - j)
    return overlap * (100 + percent) >= (n + m) * percent


def _size_block(n: Column, percent: int) -> Column:
    """Number of a size range; similar sets lie in the same or in neighbouring ones."""
    return F.floor(F.log(F.greatest(n, F.lit(1))) / float(1.0001 * np.log(100 / percent))).cast("int")


def _verified(spark: SparkSession, docs: DataFrame, sets: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (x, y set keys) that link, as (a, b) representatives' ids."""
    side = lambda s: sets.select(F.col("key").alias(s), F.col("rep").alias(f"rep_{s}"), F.col("n").alias(f"n_{s}"), F.col("bitmap").alias(f"map_{s}"))
    apart = sum((F.bit_count(F.get("map_x", F.lit(k)).bitwiseXOR(F.get("map_y", F.lit(k)))) for k in range(_BITMAP_LONGS)), F.lit(0))
    near = (
        pairs.join(side("x"), "x").join(side("y"), "y")
        # |x & y| = (n + m - |x ^ y|) / 2, and the bitmaps differ in |x ^ y| bits at most.
        .where((F.col("n_x") + F.col("n_y") - apart) * (100 + percent) >= 2 * percent * (F.col("n_x") + F.col("n_y")))
        .select("rep_x", "rep_y", "n_x", "n_y")
    )
    near = checkpoint(near)
    wanted = near.select(F.col("rep_x").alias("doc_id")).union(near.select("rep_y")).distinct()
    # While the ids are few enough to send around, the texts stay where they are.
    items = docs.select("doc_id", "text").join(small_side(wanted), "doc_id", "left_semi").mapInArrow(_sets(width), "doc_id long, items array<long>")
    items = checkpoint(items)
    # Only a table that repeats ids pays for this exchange of whole sets.
    if items.count() > wanted.count():
        items = checkpoint(items.dropDuplicates(["doc_id"]))
    shared = F.size(F.array_intersect("items_x", "items_y"))
    return (
        items.select(F.col("doc_id").alias("rep_x"), F.col("items").alias("items_x")).join(small_side(near), "rep_x")
        .join(items.select(F.col("doc_id").alias("rep_y"), F.col("items").alias("items_y")), "rep_y")
        .where(shared * (100 + percent) >= (F.col("n_x") + F.col("n_y")) * percent)
        .select(F.col("rep_x").alias("a"), F.col("rep_y").alias("b"))
    )


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, long_list: int = LONG_LIST) -> DataFrame:
    """One row per document: doc_id, n_shingles, component_id.

    Documents link when ``100 * |x & y| >= percent * |x | y|`` over their sets
    of ``width``-word shingles (words split at ASCII white space, A-Z
    lower-cased). component_id is the smallest doc_id reachable, itself
    included. NULL, empty and wordless texts have 0 shingles and stand alone.
    A repeated doc_id must repeat its text; each of its rows is returned.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    letters = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    counter_bits = min(MOST_COUNTERS, max(LEAST_COUNTERS, (letters // 6).bit_length()))
    profiles = checkpoint(docs.mapInArrow(_profiles(width, counter_bits), _PROFILE_SCHEMA))
    each = profiles.where("block is null").select("doc_id", "n", F.col("hi").alias("key"), "lo", "bitmap")
    # The index knows a set by half of its digest. Should two sets ever share it, both become candidates.
    sets = checkpoint(each.where("n > 0").groupBy("key", "lo").agg(F.min("doc_id").alias("rep"), F.first("n").alias("n"), F.first("bitmap").alias("bitmap")))

    blocks = profiles.where("block is not null").select("block", "counts").repartition("block")
    levels = np.zeros(1 << counter_bits, np.uint8)
    size = 1 << _BLOCK_BITS
    # A fixed number of bytes, however large the corpus is.
    for block, part in blocks.mapInArrow(_add_blocks, "block long, levels binary").toLocalIterator():
        levels[block * size : (block + 1) * size] = np.frombuffer(part, np.uint8)
    index = docs.select("text").mapInArrow(_index(width, percent, counter_bits, spark.sparkContext.broadcast(levels)), "token long, key long, at long")
    led = _led_entries(index, long_list)
    ahead = led.where("key <> lead_key").where(_room(F.col("n"), F.col("place"), F.col("lead_n"), F.col("lead_place"), percent))
    pairs = ahead.select(F.least("key", "lead_key").alias("x"), F.greatest("key", "lead_key").alias("y")).distinct()
    links = checkpoint(_verified(spark, docs, sets, pairs, width, percent))
    classes = components(links)

    known = checkpoint(sets.join(classes, F.col("rep") == F.col("node"), "left").select("key", F.coalesce("component", "rep").alias("class")))
    entry = (
        led.join(known.select("key", "class"), "key")
        .join(known.select(F.col("key").alias("lead_key"), F.col("class").alias("lead_class")), "lead_key")
        .select("token", "key", "n", "place", "class", (F.col("class") != F.col("lead_class")).alias("outside"),
                _size_block(F.col("n"), percent).alias("size_block"))
    )
    entry = checkpoint(entry)
    # The later a shingle stands in a set, the smaller its partners must be.
    largest = _size_block((F.col("n") - F.col("place")) * ((100 + percent) / percent) - F.col("n") + 1, percent)
    outsiders = entry.where("outside").select(
        "token", F.explode(F.sequence(F.col("size_block") - 1, F.greatest(F.col("size_block") - 1, F.least(F.col("size_block") + 1, largest)))).alias("size_block"),
        F.col("key").alias("key_o"), F.col("n").alias("n_o"), F.col("place").alias("place_o"), F.col("class").alias("class_o"),
    )
    rest = outsiders.join(entry, ["token", "size_block"]).where(F.col("class") != F.col("class_o"))
    rest = rest.where(_room(F.col("n"), F.col("place"), F.col("n_o"), F.col("place_o"), percent))
    pairs = rest.select(F.least("key", "key_o").alias("x"), F.greatest("key", "key_o").alias("y")).distinct()
    more = checkpoint(_verified(spark, docs, sets, pairs, width, percent))
    final = components(links.union(more))
    found = sets.join(final, F.col("rep") == F.col("node"), "left").select("key", "lo", "n", F.coalesce("component", "rep").alias("class"))
    # Sets were grouped without n, so both sides exchange rows here too and frequent sets can be split.
    return each.join(found, ["key", "lo", "n"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("class", "doc_id").alias("component_id")
    )


def copy_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of all documents whose three-word shingles agree to nine tenths."""
    return near_duplicates(read_table(spark, folder, "documents"), width=3, percent=90)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents without repeats: of each near-duplicate class, the one with the smallest doc_id stays.

    Of rows that repeat a doc_id, one stays. Documents without words are not compared and stay,
    as do rows without a doc_id.
    """
    ids = near_duplicates(docs).where("doc_id is not null").groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    ids = checkpoint(ids.where("component_id <> doc_id or n > 1"))
    kept = docs.join(ids.where("component_id <> doc_id"), "doc_id", "left_anti").select(docs.columns)
    again = ids.where("component_id = doc_id").select("doc_id")
    if again.isEmpty():
        return kept
    # Only the rows that repeat an id are exchanged to keep one of each.
    one = kept.join(again, "doc_id", "left_semi").select(docs.columns).dropDuplicates(["doc_id"])
    return kept.join(again, "doc_id", "left_anti").select(docs.columns).unionByName(one)
