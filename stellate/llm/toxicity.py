"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts to
Latin ones, and digits or signs inside words to the letters they stand for.
An Aho-Corasick automaton then finds all lexicon terms in one pass. A term is a
word, a word beginning or a phrase; terms of weight 0 are exceptions, which
also silence the terms they overlap. The summed weight, divided by the text's
length, is turned into a probability.

The lexicon's weights and the probability curve are learned from labelled
documents: how much denser a term stands in toxic than in clean ones.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .lexer import NOT_SPACE, mix, scan, shingles
from .samples import held_out, sample_per_label, with_text

# Letters of other scripts, and the Latin letters they look like.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "ӏ": "l", "м": "m", "о": "o",
    "р": "p", "ԛ": "q", "ѕ": "s", "т": "t", "у": "y", "ѵ": "v", "ԝ": "w", "х": "x",
    "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t", "υ": "u", "χ": "x", "ı": "i",
}
# Digits and signs that stand for letters inside words.
STAND_INS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "8": "b", "@": "a", "$": "s"}
# Harmless phrases that hold words of common insult lists.
EXCEPTIONS = ("trash can", "trash bin", "clown fish", "scum line")
TOXIC_FROM = 0.3

_SHORTEST, _LONGEST = 4, 9
# Least weight of a term: the logarithm of how much denser it stands in toxic texts.
_DENSER = 1.7
# Least evidence of a term: toxic documents with it, times the logarithm of how much more frequent they are.
# Among millions of candidate terms, chance alone stays below this.
_EVIDENCE = 25
_FOLD = str.maketrans(
    LOOK_ALIKES | {chr(0xFF41 + k): chr(0x61 + k) for k in range(26)} | dict.fromkeys("­​‌‍⁠﻿", "")
)
_UNMASK = str.maketrans(STAND_INS)
_WORD = re.compile(r"[\w@$]+")
_LETTER = re.compile(r"[^\W\d_]")


def fold(text: str | None) -> list[str]:
    """The words of ``text`` in plain lower-case letters."""
    words = _WORD.findall((text or "").lower().translate(_FOLD))
    return [w if w.isalpha() or not _LETTER.search(w) else w.translate(_UNMASK) for w in words]


@dataclass
class Lexicon:
    """Terms with weights, in folded form. A term starts with a space and ends with one unless it is a word's beginning."""

    terms: dict[str, float] = field(default_factory=dict)
    slope: float = 1.0
    offset: float = 0.0

    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.terms.items():
            found.add_word(term, (len(term), weight))
        if self.terms:
            found.make_automaton()
        return found


def density(words: list[str], matcher: ahocorasick.Automaton) -> float:
    """Weight of the lexicon terms in ``words`` for each word of the text."""
    if not words or not len(matcher):
        return 0.0
    best: dict[int, tuple[int, float]] = {}
    for end, (length, weight) in matcher.iter(f" {' '.join(words)} "):
        start = end - length + 1
        if length > best.get(start, (0, 0.0))[0]:
            best[start] = (length, weight)
    total, silent = 0.0, -1
    quiet = sorted((s, s + n - 1) for s, (n, w) in best.items() if w == 0)
    k = 0
    for start in sorted(best):
        length, weight = best[start]
        while k < len(quiet) and quiet[k][0] <= start + length - 2:
            silent = max(silent, quiet[k][1])
            k += 1
        if weight and start >= silent:
            total += weight
    return total / (len(words) + 3)


def _probability(x, lexicon: Lexicon):
    return np.where(x > 0, 1 / (1 + np.exp(-np.clip(lexicon.slope * np.log(np.maximum(x, 1e-9)) + lexicon.offset, -30, 30))), 0.0)


_SKETCHES = [f"sketch_{k}" for k in range(4)]


def _sketches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the smallest shingle under several hash orders; near copies share at least one of them."""
    for batch in batches:
        low = np.zeros((len(_SKETCHES), batch.num_rows), np.int64)
        for words in scan(batch.column(0), NOT_SPACE):
            h, first = shingles(words, 3)
            some = np.flatnonzero(np.diff(first))
            for k in range(len(_SKETCHES)) if len(some) else ():
                low[k, words.row + some] = np.minimum.reduceat(mix(h + np.uint64(k)), first[:-1][some]).view(np.int64)
        yield pa.RecordBatch.from_arrays([*batch.columns, *map(pa.array, low)], names=["text", "toxic", *_SKETCHES])


def _count_terms(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """How densely each word and word beginning stands in toxic and in clean texts."""
    seen: dict[str, list[float]] = {}
    for frame in frames:
        for text, toxic in zip(frame["text"], frame["toxic"]):
            words = fold(text)
            share: dict[str, float] = {}
            for w in words:
                for term in (f" {w} ", *(f" {w[:k]}" for k in range(_SHORTEST, min(len(w), _LONGEST) + 1))):
                    share[term] = share.get(term, 0.0) + 1 / len(words)
            at = 0 if toxic else 2
            for term, s in share.items():
                row = seen.setdefault(term, [0.0, 0.0, 0.0, 0.0])
                row[at] += 1
                row[at + 1] += s
    yield pd.DataFrame([(t, *v) for t, v in seen.items()], columns=["term", "toxic_docs", "toxic_share", "clean_docs", "clean_share"])


def _choose(counts: pd.DataFrame, toxic: int, clean: int, support: int) -> dict[str, float]:
    """Pick terms that are much denser in toxic texts: the shortest beginnings that hold, made as specific as they stay complete."""
    rare = 2e-5
    weight = np.log((counts["toxic_share"] / toxic + rare) / (counts["clean_share"] / clean + rare))
    stats = {t: (w, n, s, c) for t, w, n, s, c in zip(counts["term"], weight, counts["toxic_docs"], counts["toxic_share"], counts["clean_docs"])}
    longer: dict[str, list[str]] = {}
    for t in stats:
        if len(t) > _SHORTEST + 1:
            longer.setdefault(t[:-1], []).append(t)
    terms: dict[str, float] = {}
    roots: dict[str, float] = {}
    for t in sorted(stats, key=lambda t: (len(t), t)):
        w, n, s, c = stats[t]
        above = next((roots[t[:k]] for k in range(len(t) - 1, _SHORTEST, -1) if t[:k] in roots), None)
        if above is not None:
            # An ordinary word with a toxic beginning is an exception.
            if w < above / 4 and c >= support and t[-1] == " ":
                terms[t] = 0.0
        elif w >= _DENSER and n >= support and n * np.log((n / toxic) / ((c + 1) / clean)) >= _EVIDENCE:
            roots[t] = w
            while nxt := [x for x in longer.get(t, ()) if stats[x][2] >= 0.95 * s]:
                t = nxt[0]
            terms[t] = float(stats[t][0])
    return terms


def _fit_curve(x: np.ndarray, y: np.ndarray, share: float) -> tuple[float, float]:
    """Logistic curve over the logarithm of densities, weighted to the true share of toxic texts."""
    x, y = x[(x > 0) | (y == 0)], y[(x > 0) | (y == 0)]
    x = np.log(np.maximum(x, 0.002))
    if not len(y) or y.min() == y.max():
        return 1.0, 3.0
    scale = np.where(y > 0, share / y.mean(), (1 - share) / (1 - y.mean()))
    a = np.column_stack([x, np.ones_like(x)])
    b = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(a @ b, -30, 30)))
        grad = a.T @ (scale * (y - p)) - 0.05 * b
        b += np.linalg.solve((a * (scale * p * (1 - p))[:, None]).T @ a + 0.05 * np.eye(2), grad)
    return float(max(b[0], 0.1)), float(b[1])


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: int = 4000, support: int = 5, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Learn terms, weights and the probability curve from at most ``rows`` toxic and ``rows`` clean documents.

    ``labels`` has doc_id and toxic (0 or 1; other values are ignored). Near copies count
    once. A term needs ``support`` toxic documents. Without toxic labels the lexicon is empty.
    """
    chosen = sample_per_label(labels.where(F.col("toxic").isin(0, 1)), "toxic", rows)
    texts = with_text(docs, chosen).select("text", F.col("toxic").cast("int").alias("toxic"))
    texts = texts.mapInArrow(_sketches, "text string, toxic int, " + ", ".join(f"{c} long" for c in _SKETCHES))
    for c in _SKETCHES:
        # Of near copies always the same one stays, however the table is split.
        rest = ["text", *[o for o in _SKETCHES if o != c]]
        one = F.min(F.struct(F.xxhash64("text").alias("order"), *rest)).alias("one")
        texts = texts.groupBy(c, "toxic").agg(one).select(c, "toxic", *[f"one.{o}" for o in rest])
    texts = texts.select("text", "toxic").persist()
    try:
        sizes = dict(texts.groupBy("toxic").count().collect())
        toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
        if not toxic:
            return Lexicon()
        sums = [F.sum(c).alias(c) for c in ("toxic_docs", "toxic_share", "clean_docs", "clean_share")]
        counts = (
            texts.mapInPandas(_count_terms, "term string, toxic_docs double, toxic_share double, clean_docs double, clean_share double")
            .groupBy("term").agg(*sums).where(f"toxic_docs >= {support} or clean_docs >= {support}").where("toxic_docs > 0 or endswith(term, ' ')")
        )
        terms = _choose(counts.toPandas(), toxic, max(clean, 1), support)
        lexicon = Lexicon(terms | {f" {' '.join(fold(e))} ": 0.0 for e in exceptions})

        def densities(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            matcher = lexicon.matcher()
            for frame in frames:
                yield pd.DataFrame({"x": [density(fold(t), matcher) for t in frame["text"]], "y": frame["toxic"].astype(float)})

        fit = texts.mapInPandas(densities, "x double, y double").toPandas()
        totals = dict(labels.where(F.col("toxic").isin(0, 1)).groupBy("toxic").count().collect())
        lexicon.slope, lexicon.offset = _fit_curve(fit["x"].to_numpy(), fit["y"].to_numpy(), totals[1] / sum(totals.values()))
        return lexicon
    finally:
        texts.unpersist()


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``docs`` with ``toxicity`` (0 to 1), from the whole ``text``. Texts without a term, empty and NULL ones get 0."""

    @F.pandas_udf("double")
    def scores(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        matcher = lexicon.matcher()
        for texts in parts:
            x = np.fromiter((density(fold(t), matcher) for t in texts), float, len(texts))
            yield pd.Series(_probability(x, lexicon))

    return docs.withColumn("toxicity", scores(F.col("text").cast("string")))


def _learned(spark: SparkSession, docs: DataFrame, folder: str) -> Lexicon:
    return learn_lexicon(docs, read_table(spark, folder, "labels").select("doc_id", "toxic").where(~held_out()))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from the labels outside the held-out part."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    scored = score_toxicity(docs, _learned(spark, docs, folder))
    return scored.select(
        "doc_id", held_out().alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= TOXIC_FROM).cast("int").alias("predicted")
    )


def without_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents whose toxicity stays under the threshold, with all their columns, whatever their names.

    Documents without text stay.
    """
    full = read_table(spark, folder, "documents").select("doc_id", "text")
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return score_toxicity(rows, _learned(spark, full, folder)).where(F.col("toxicity") < TOXIC_FROM).select("doc.*")
