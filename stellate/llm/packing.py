"""Packing tokenized documents into training sequences of a fixed length.

Documents arrive in a hash order and each piece goes at once into the open
sequence it fills best. The number of open sequences is fixed: a bitset over
their free space finds the best one in a single step, and when there are too
many, the fullest is closed. Only ids and lengths are shuffled.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
import tiktoken
import tokenizers
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint
from ..sources.tables import read_table

SEQUENCE = 1024
END_ID = 2
OPEN_SEQUENCES = 512
# Pieces that one task packs; each task leaves its open sequences partly filled.
PIECES_PER_TASK = 250_000

# The fast encoder fails on about a million white-space characters in a row; texts with this many take the slow one.
LONG_SPACE = re.compile(r"\s{50000}")

# How byte-level vocabularies of this kind split text before merging bytes.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"


def _byte_letters() -> dict[str, int]:
    """The letters that stand for bytes in the vocabulary: printable Latin-1 as itself, the rest from code point 256 on."""
    own = [b for b in range(256) if 0x21 <= b <= 0x7E or 0xA1 <= b <= 0xFF and b != 0xAD]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


@lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> tiktoken.Encoding:
    """The byte-level BPE tokenizer stored in ``tokenizer_file`` (JSON), in a faster implementation with the same ids."""
    with open(tokenizer_file, encoding="utf-8") as f:
        stored = json.load(f)
    added = {t["content"]: t["id"] for t in stored["added_tokens"]}
    letters = _byte_letters()
    ranks = {bytes(letters[c] for c in token): k for token, k in stored["model"]["vocab"].items() if token not in added}
    return tiktoken.Encoding(os.path.basename(tokenizer_file), pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=added)


@lru_cache(maxsize=2)
def _slow_encoder(tokenizer_file: str) -> tokenizers.Tokenizer:
    return tokenizers.Tokenizer.from_file(tokenizer_file)


def token_ids(text: str, tokenizer_file: str) -> list[int]:
    """The ids of a text, without any added around it."""
    if LONG_SPACE.search(text):
        return _slow_encoder(tokenizer_file).encode(text, add_special_tokens=False).ids
    return encoder(tokenizer_file).encode(text, allowed_special="all")


def token_pieces(docs: DataFrame, tokenizer_file: str, end_id: int = END_ID, length: int = SEQUENCE) -> DataFrame:
    """(doc_id, piece, start, length, ids) for every document, ended by ``end_id``.

    NULL and empty texts have the end alone. Documents over ``length`` ids are cut; the first
    piece takes what is left over, so all others are full. ``ids`` are little-endian 32-bit integers.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, size = [], 0
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = np.array([*token_ids(text.as_py() or "", tokenizer_file), end_id], "<u4")
                cuts = [0, *range(len(ids) % length or length, len(ids) + 1, length)]
                rows += [(doc_id, k, a, b - a, ids[a:b].tobytes()) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
                size += len(ids)
                if size > 1 << 20:
                    yield _pieces(rows)
                    rows, size = [], 0
            yield _pieces(rows)

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, piece int, start long, length long, ids binary")


def _pieces(rows: list[tuple]) -> pa.RecordBatch:
    types = {"doc_id": pa.int64(), "piece": pa.int32(), "start": pa.int64(), "length": pa.int64(), "ids": pa.binary()}
    columns = zip(*rows) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values())], names=list(types))


class Packer:
    """Best-fit packing into at most ``most_open`` open sequences."""

    def __init__(self, length: int = SEQUENCE, most_open: int = OPEN_SEQUENCES):
        self.length, self.most_open = length, most_open
        self.free = 0  # bit n is set while a sequence with n free places is open
        self.open: list[list[int]] = [[] for _ in range(length + 1)]
        self.count = self.made = 0

    def place(self, size: int) -> tuple[int, int]:
        """Sequence number and offset for a piece of ``size`` ids."""
        fitting = self.free >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            sequence = self._take(room)
        else:
            room, sequence = self.length, self.made
            self.made += 1
        left = room - size
        if left:
            self.open[left].append(sequence)
            self.free |= 1 << left
            self.count += 1
            if self.count > self.most_open:
                self._take((self.free & -self.free).bit_length() - 1)
        return sequence, self.length - room

    def _take(self, room: int) -> int:
        sequence = self.open[room].pop()
        if not self.open[room]:
            self.free &= ~(1 << room)
        self.count -= 1
        return sequence


def pack(pieces: DataFrame, length: int = SEQUENCE, most_open: int = OPEN_SEQUENCES, per_task: int = PIECES_PER_TASK) -> DataFrame:
    """``pieces`` with sequence_id and offset. Needs doc_id, piece and ``length`` from 1 to the sequence length.

    Offsets of a sequence have no gaps; its last places may stay free. Repeated rows are packed each.
    """
    tasks = max(1, -(-pieces.count() // per_task))
    mixed = pieces.withColumn("_order", F.xxhash64("doc_id", "piece"))
    mixed = mixed.repartition(tasks, "_order").sortWithinPartitions("_order", "doc_id", "piece").drop("_order")
    mixed = mixed.withColumn("sequence_id", F.spark_partition_id().cast("long"))

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        packer = Packer(length, most_open)
        for frame in frames:
            placed = np.array([packer.place(n) for n in frame["length"].tolist()], np.int64).reshape(-1, 2)
            yield frame.assign(sequence_id=(frame["sequence_id"].to_numpy() << 40) + placed[:, 0], offset=placed[:, 1])

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in mixed.schema.fields)
    return mixed.mapInPandas(run, schema + ", offset long")


def packed_pieces(docs: DataFrame, tokenizer_file: str) -> DataFrame:
    """Where every piece of every document stands, with a checksum of its ids."""
    pieces = token_pieces(docs, tokenizer_file).select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack(checkpoint(pieces))


def document_sequences(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents packed; the tokenizer defaults to the one in the folder that TOKENIZER_DIR names."""
    return pack_documents(spark, read_table(spark, folder, "documents"), folder, tokenizer_file)


def pack_documents(spark: SparkSession, docs: DataFrame, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """``docs`` packed into sequences, one row for each piece."""
    return packed_pieces(docs, tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
