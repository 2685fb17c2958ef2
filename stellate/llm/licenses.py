"""License notices in texts: fixed phrases and an exact containment join.

A notice template is found where a stretch of text about as long as the
template holds a large enough share of its words in their order. Line breaks
and punctuation do not matter, so wrapped notices are found too. Words are
ordered by how often the whole corpus holds them, rarest first. A stretch that
contains enough of a template must hold one of the template's first few words
in that order (prefix), and must begin with one of the words the template can
begin with when some are missing (position). Only stretches that pass both are
compared word by word.

The name of one license can begin like that of another (Attribution and
Attribution-ShareAlike). Such a place counts for the longer name only.
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .lexer import ALPHANUMERIC, scan

PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
# What a Creative Commons license can ask for besides attribution, and how it is spelled.
_ELEMENTS = {
    "nc": ("NonCommercial", "Non-Commercial"),
    "sa": ("ShareAlike", "Share-Alike"),
    "nd": ("NoDerivatives", "NoDerivs", "No-Derivatives", "No-Derivs"),
}


def _creative_commons() -> Iterator[tuple[str, str]]:
    """The names of all attribution licenses, with their elements in any order."""
    for elements in ((), ("nc",), ("sa",), ("nd",), ("nc", "sa"), ("nc", "nd")):
        label = "-".join(("cc-by", *elements))
        for order in itertools.permutations(elements):
            for spelled in itertools.product(*(_ELEMENTS[e] for e in order)):
                yield label, " ".join(("Creative Commons Attribution", *spelled))
            short = "-".join(("BY", *order))
            yield label, f"creativecommons.org/licenses/{short}"
            # "CC by" and "Creative Commons by" alone are ordinary words; they need a version or a license beside them.
            after = ("",) if elements else (" 1.0", " 2.0", " 2.5", " 3.0", " 4.0", " license")
            for name, end in itertools.product(("CC", "Creative Commons"), after):
                yield label, f"{name} {short}{end}"
    for before in ("licensed under", "licensed under a", "licensed under the", "license:"):
        yield "cc-by", f"{before} CC BY"
    for name in ("CC0 1.0", "under CC0", "CC0 license", "Creative Commons Zero", "creativecommons.org/publicdomain/zero"):
        yield "cc0", name


# Opening words of common public license notices, or the names that tell similar licenses apart.
NOTICES = (
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files"),
    ("mit", "Released under the MIT License"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    *_creative_commons(),
    ("mit", "Licensed under MIT"),
    ("apache", "Licensed under Apache 2.0"),
    ("gpl", "GNU GPL"),
    ("lgpl", "GNU Lesser General Public License"),
    ("lgpl", "GNU Library General Public License"),
    ("lgpl", "GNU LGPL"),
    ("agpl", "GNU Affero General Public License"),
    ("agpl", "GNU AGPL"),
    ("gfdl", "GNU Free Documentation License"),
    ("bsd", "BSD License"),
    ("bsd", "BSD-style license"),
    ("bsd", "BSD 2-Clause"),
    ("bsd", "BSD 3-Clause"),
    ("bsd", "2-Clause BSD"),
    ("bsd", "3-Clause BSD"),
    ("mpl", "Mozilla Public License"),
    ("epl", "Eclipse Public License"),
    ("eupl", "European Union Public Licence"),
    ("isc", "ISC License"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("boost", "Boost Software License"),
    ("zlib", "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software"),
    ("unlicense", "This is free and unencumbered software released into the public domain"),
    ("ofl", "SIL Open Font License"),
    ("odbl", "Open Database License"),
)
# The paragraphs of whole license texts. Each is found by itself, also where the opening words are cut off.
TEXTS = (
    ("mit", "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so"),
    ("mit", "The above copyright notice and this permission notice shall be included in all copies or substantial portions of the Software"),
    ("mit", "The software is provided \"as is\", without warranty of any kind, express or implied, including but not limited to the warranties of merchantability, fitness for a particular purpose and noninfringement. In no event shall the authors or copyright holders be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise, arising from, out of or in connection with the software or the use or other dealings in the software"),
    ("bsd", "Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer"),
    ("bsd", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the distribution"),
    ("bsd", "This software is provided by the copyright holders and contributors \"as is\" and any express or implied warranties, including, but not limited to, the implied warranties of merchantability and fitness for a particular purpose are disclaimed. In no event shall the copyright holder or contributors be liable for any direct, indirect, incidental, special, exemplary, or consequential damages (including, but not limited to, procurement of substitute goods or services; loss of use, data, or profits; or business interruption) however caused and on any theory of liability, whether in contract, strict liability, or tort (including negligence or otherwise) arising in any way out of the use of this software, even if advised of the possibility of such damage"),
    ("isc", "The software is provided \"as is\" and the author disclaims all warranties with regard to this software including all implied warranties of merchantability and fitness. In no event shall the author be liable for any special, direct, indirect, or consequential damages or any damages whatsoever resulting from loss of use, data or profits, whether in an action of contract, negligence or other tortious action, arising out of or in connection with the use or performance of this software"),
    ("apache", "Subject to the terms and conditions of this License, each Contributor hereby grants to You a perpetual, worldwide, non-exclusive, no-charge, royalty-free, irrevocable copyright license to reproduce, prepare Derivative Works of, publicly display, publicly perform, sublicense, and distribute the Work and such Derivative Works in Source or Object form"),
    ("apache", "Unless required by applicable law or agreed to in writing, software distributed under the License is distributed on an \"as is\" basis, without warranties or conditions of any kind, either express or implied"),
    ("gpl", "This program is distributed in the hope that it will be useful, but without any warranty; without even the implied warranty of merchantability or fitness for a particular purpose"),
    ("zlib", "The origin of this software must not be misrepresented; you must not claim that you wrote the original software"),
    ("zlib", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software"),
    ("unlicense", "Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any purpose, commercial or non-commercial, and by any means"),
)
TEMPLATES = NOTICES + TEXTS
CONTAINED = 0.9
# A notice may hold one word of its own for so many words of the template.
_WORDS_FOR_EXTRA = 8
# Rare words whose surroundings are compared at once.
_PLACES = 1 << 12


def _hashes(text: str) -> np.ndarray:
    return next(iter(scan(pa.array([text]), ALPHANUMERIC))).hashes()


def _in_order(h: np.ndarray, of: np.ndarray, begin: np.ndarray, span: int, wanted: np.ndarray) -> np.ndarray:
    """How many of the ``wanted`` words stand in their order in the ``span`` words from each ``begin``.

    ``of`` numbers the text of each word; a stretch ends with its text.
    """
    best = np.zeros((len(begin), len(wanted) + 1), np.int32)
    for k in range(span):
        at = np.minimum(begin + k, len(h) - 1)
        inside = (begin + k < len(h)) & (of[at] == of[begin])
        same = (h[at][:, None] == wanted) & inside[:, None]
        best[:, 1:] = np.maximum.accumulate(np.maximum(best[:, 1:], best[:, :-1] + same), axis=1)
    return best[:, -1]


def word_order(docs: DataFrame, templates=TEMPLATES) -> np.ndarray:
    """The templates' word hashes, the rarest in the corpus first."""
    known = np.unique(np.concatenate([_hashes(t) for _, t in templates]))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(known), np.int64)
        for batch in batches:
            for words in scan(batch.column(0), ALPHANUMERIC):
                h = words.hashes()
                at = np.minimum(np.searchsorted(known, h), len(known) - 1)
                hit = known[at] == h
                total += np.bincount(at[hit], minlength=len(known))
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(known))), pa.array(total)], names=["word", "places"])

    rows = docs.select(F.col("text").cast("string")).mapInArrow(count, "word long, places long").groupBy("word").agg(F.sum("places")).collect()
    places = np.zeros(len(known), np.int64)
    for word, n in rows:
        places[word] = n
    return known[np.lexsort((known, places))]


def license_notices(docs: DataFrame, order: np.ndarray, phrases=PHRASES, templates=TEMPLATES, contained: float = CONTAINED) -> DataFrame:
    """Phrases and notices in every document; ``order`` comes from :func:`word_order`.

    Returns doc_id, n_words, n_base (places of phrases), first_word and last_word (their smallest
    and largest start), base_labels, labels (with those of templates), score (1 with a phrase, else the
    largest share of a template found). NULL and wordless texts have no labels and score 0.
    """
    rank = {int(h): k for k, h in enumerate(order)}
    wholes = []
    for label, text in templates:
        words = _hashes(text)
        need = int(np.ceil(contained * len(words) - 1e-9))
        # With so many words missing at most, one of as many and one more must be there.
        some = len(words) - need + 1
        wholes.append((label, words, need, words[:some], np.array(sorted(words.tolist(), key=rank.get)[:some], np.uint64)))
    # The label with the most parts first: cc-by-nc-sa takes its places from cc-by-nc and cc-by.
    wholes.sort(key=lambda whole: -whole[0].count("-"))
    parts = {label: set(label.split("-")) for label, _ in templates}
    fixed = [(label, _hashes(p)) for p, label in phrases.items()]
    prefix = np.unique(np.concatenate([rare for *_, rare in wholes]))

    def notices(h: np.ndarray, of: np.ndarray) -> Iterator[tuple[int, str, float]]:
        at = np.minimum(np.searchsorted(prefix, h), len(prefix) - 1)
        hits = np.flatnonzero(prefix[at] == h)
        taken = {label: [] for label in parts}
        for label, wanted, need, opening, rare in wholes:
            span = len(wanted) + len(wanted) // _WORDS_FOR_EXTRA
            places = hits[np.isin(h[hits], rare)]
            if not len(places):
                continue
            others = np.concatenate([np.zeros(0, np.int64), *(t for other in parts if parts[other] > parts[label] for t in taken[other])])
            for k in range(0, len(places), _PLACES):
                begin = np.unique(places[k : k + _PLACES, None] - np.arange(span))
                begin = begin[begin >= 0]
                begin = begin[np.isin(h[begin], opening)]
                found = _in_order(h, of, begin, span, wanted)
                whole = (found >= need) & ~np.isin(begin + len(wanted) - 1, others)
                begin, found = begin[whole], found[whole]
                taken[label].append((begin[:, None] + np.arange(len(wanted))).ravel())
                for text, n in zip(of[begin].tolist(), found.tolist()):
                    yield text, label, n / len(wanted)

    names = ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in scan(batch.column(1), ALPHANUMERIC):
                h, n = words.hashes(), len(words.first) - 1
                of = np.repeat(np.arange(n), np.diff(words.first))
                base, more, score = [set() for _ in range(n)], [set() for _ in range(n)], np.zeros(n)
                places = []
                for label, phrase in fixed:
                    at = np.flatnonzero(h[: len(h) - len(phrase) + 1] == phrase[0]) if len(h) >= len(phrase) else np.zeros(0, int)
                    for k in range(1, len(phrase)):
                        at = at[(h[at + k] == phrase[k]) & (of[at + k] == of[at])]
                    places.append(at)
                    for d in np.unique(of[at]).tolist():
                        base[d].add(label)
                        score[d] = 1.0
                for d, label, share in notices(h, of):
                    more[d].add(label)
                    score[d] = max(score[d], share)
                at = np.sort(np.concatenate(places))
                first, last = np.searchsorted(of[at], np.arange(n)), np.searchsorted(of[at], np.arange(n), side="right")
                some = last > first
                begin = words.first[:-1]
                edge = lambda k: pa.array(np.where(some, at[np.where(some, k, 0)] - begin, 0) if len(at) else np.zeros(n, np.int64), pa.int64(), mask=~some)
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(words.row, n), pa.array(np.diff(words.first), pa.int64()), pa.array(last - first, pa.int64()), edge(first), edge(last - 1),
                     pa.array([",".join(sorted(b)) for b in base]), pa.array([",".join(sorted(b | m)) for b, m in zip(base, more)]), pa.array(score)],
                    names=names,
                )

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """License phrases and notices in every document."""
    docs = read_table(spark, folder, "documents").select("doc_id", "text")
    return license_notices(docs, word_order(docs))
