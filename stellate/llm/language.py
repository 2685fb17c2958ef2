"""Language identification with error-correcting output codes.

Every language has a binary codeword. One linear classifier over hashed byte
n-grams is trained for each bit; a text gets the language whose codeword has
the smallest loss against the predicted bits, where bits that were learned
badly count less. If the runner-up is nearly as close, the text is flagged as
ambiguous.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .lexer import CHUNK_BYTES
from .samples import held_out, sample_per_label, with_text

BUCKETS = 2048
# Training documents over all languages; each gives its whole text and a few of its words.
TRAINING_ROWS = 8000
UNKNOWN = "und"

_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[:128] = [c | 32 if chr(c).isalpha() else 32 for c in range(128)]


def n_gram_shares(texts: pa.Array) -> Iterator[np.ndarray]:
    """Rows of unit length with the square roots of each text's hashed 1- to 3-byte counts.

    ASCII signs and digits count as spaces, and grams of spaces alone are left out.
    """
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, offsets, data = texts.buffers()
    ends = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        stop = min(row + 1000, max(row + 1, int(np.searchsorted(ends, ends[row] + CHUNK_BYTES, side="right")) - 1))
        part = _LETTER[data[ends[row] : ends[stop]]]
        of = np.repeat(np.arange(stop - row, dtype=np.int32) * BUCKETS, np.diff(ends[row : stop + 1]))
        counts = np.zeros((stop - row) * BUCKETS, np.int64)
        gram = np.zeros(len(part), np.uint32)
        blank = np.ones(len(part), bool)
        for k in range(3):
            n = len(part) - k
            if n <= 0:
                break
            gram, blank = gram[:n] * np.uint32(257) + part[k:], blank[:n] & (part[k:] == 32)
            keep = ~blank & (of[:n] == of[k:]) if k else ~blank
            hashed = (gram * np.uint32(2654435761) + np.uint32(k)) >> np.uint32(21)
            counts += np.bincount((of[:n] + hashed)[keep], minlength=len(counts))
        shares = np.sqrt(counts.reshape(-1, BUCKETS).astype(np.float32))
        yield shares / np.maximum(np.linalg.norm(shares, axis=1, keepdims=True), 1e-9)
        row = stop


def codewords(languages: int) -> np.ndarray:
    """A codeword of -1 and 1 for each language: all splits of up to five languages, else many balanced ones."""
    if languages <= 5:
        columns = [[1 if (c >> k) & 1 else -1 for k in range(languages)] for c in range(1, 2 ** max(languages - 1, 1))]
        return np.array(columns, np.float32).T
    pick = np.random.default_rng(7)
    split = np.where(np.arange(languages) % 2, 1, -1)
    tries = [np.array([pick.permutation(split) for _ in range(8 + 4 * int(np.ceil(np.log2(languages))))]).T for _ in range(50)]
    apart = [(c @ c.T - np.diag(np.full(languages, c.shape[1]))).max() for c in tries]
    return tries[int(np.argmin(apart))].astype(np.float32)


@dataclass
class LanguageModel:
    """Languages with their codewords, one classifier for each bit and the bits' weights."""

    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    bit_weight: np.ndarray

    def losses(self, shares: np.ndarray) -> np.ndarray:
        """Loss of each language's codeword for each text."""
        bits = np.clip(np.column_stack([shares, np.ones(len(shares), np.float32)]) @ self.weights, -2, 2)
        return np.exp(-bits[:, None, :] * self.codes[None]) @ self.bit_weight


def _features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column(1)
        # Short pieces too; which ones follows from the text, so that the model does not depend on how the table is split.
        marks = [(t, crc32(t.encode())) for t in (t or "" for t in texts.to_pylist())]
        short = pa.array([" ".join(t.split()[k % 5 :][: 1 + k % 9]) for t, k in marks], pa.string())
        for column in (texts, short):
            rows = [r.astype(np.float16).tobytes() for part in n_gram_shares(column) for r in part]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["lang", "shares"])


def learn_languages(docs: DataFrame, rows: int = TRAINING_ROWS) -> LanguageModel:
    """Train on at most ``rows`` documents with a non-NULL lang, spread evenly over the languages."""
    labelled = docs.select("doc_id", "lang").where("lang is not null")
    count = max(labelled.agg(F.count_distinct("lang")).first()[0], 1)
    sample = with_text(docs, sample_per_label(labelled, "lang", max(rows // count, 20))).select("lang", "text")
    found = sample.mapInArrow(_features, "lang string, shares binary").toArrow()
    names = found["lang"].to_pylist()
    languages = sorted(set(names))
    if not languages:
        return LanguageModel([], np.zeros((0, 1), np.float32), np.zeros((BUCKETS + 1, 1), np.float32), np.ones(1, np.float32))
    x = np.frombuffer(b"".join(found["shares"].to_pylist()), np.float16).reshape(-1, BUCKETS).astype(np.float32)
    x = np.column_stack([x, np.ones(len(x), np.float32)])
    codes = codewords(len(languages))
    place = {lang: k for k, lang in enumerate(languages)}
    of = np.array([place[n] for n in names])
    y = codes[of]
    # Every language weighs the same, however many documents it gave.
    even = np.sqrt(len(of) / np.bincount(of)[of] / len(languages)).astype(np.float32)[:, None]
    a = x * even
    weights = np.linalg.solve(a.T @ a + 0.3 * np.eye(BUCKETS + 1, dtype=np.float32), a.T @ (y * even))
    wrong = (np.sign(x @ weights) != y).mean(axis=0)
    bit_weight = np.log((1 - wrong + 0.01) / (wrong + 0.01))
    return LanguageModel(languages, codes, weights, (bit_weight / bit_weight.sum()).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel, margin: float = 0.1) -> DataFrame:
    """(doc_id, lang_pred, score, ambiguous) for the whole text of every document.

    NULL texts and texts without a letter get ``und`` with score 0, as does everything
    when no language was learned. ``ambiguous`` is set where the two best languages'
    losses differ by less than ``margin`` of the larger.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            letters = pc.match_substring_regex(batch.column(1).fill_null(""), r"\p{L}").to_numpy(zero_copy_only=False)
            best, score, unsure = [], [], []
            for shares in n_gram_shares(batch.column(1)):
                if not model.languages:
                    best.append(np.zeros(len(shares), int)), score.append(np.zeros(len(shares))), unsure.append(np.ones(len(shares), bool))
                    continue
                loss = model.losses(shares)
                likely = np.exp(-6 * (loss - loss.min(axis=1, keepdims=True)))
                order = np.sort(loss, axis=1)
                best.append(loss.argmin(axis=1)), score.append(1 / likely.sum(axis=1))
                unsure.append(order[:, 1] - order[:, 0] < margin * order[:, 1] if loss.shape[1] > 1 else np.zeros(len(loss), bool))
            best, score, unsure = (np.concatenate(v) if v else np.zeros(0) for v in (best, score, unsure))
            picked = np.where(letters, names[best.astype(int)], UNKNOWN)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(picked, pa.string()), pa.array(np.where(letters, score, 0.0), pa.float64()), pa.array(unsure.astype(bool) | ~letters)],
                names=["doc_id", "lang_pred", "score", "ambiguous"],
            )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, lang_pred string, score double, ambiguous boolean")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from the documents outside the held-out part."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text", "lang")
    model = learn_languages(docs.where(~held_out()))
    found = identify_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
