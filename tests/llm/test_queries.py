"""The queries on whole tables and the corpus pipeline, on small tables made up for the tests.

Every column that has one right value is compared with a direct computation.
"""

from __future__ import annotations

import collections
import hashlib
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stellate.llm import jaccard_join, language, licenses, mixing, nearest, packing, quality, toxicity, url_filter, warc
from stellate.sources.tables import table_path

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
LETTERS = {"en": "aeinorst", "de": "bdfgklmu"}


def made_up_documents() -> list[tuple]:
    """doc_id, text, lang, source: clean prose, insults ("zork..."), junk full of signs, copies and odd rows."""
    pick, rows = random.Random(8), []
    for k in range(900):
        lang = ("en", "de")[k % 2]
        words = ["".join(pick.choices(LETTERS[lang], k=pick.randint(2, 7))) for _ in range(pick.randint(60, 140))]
        if k % 5 == 1:
            words = [w + pick.choice(["###", "$$$", "***"]) for w in words]
        elif k % 5 == 2:
            words[5:5] = [f"zork{pick.choice('ai')}{pick.choice('bdfg')}" for _ in range(8)]
        rows.append((k, " ".join(words), lang, ("web", "books", "code", None)[k % 7 % 4]))
    rows += [(1000 + k, f"{rows[k][1]} {'again' * (k % 3 == 0)}", "en", "web") for k in range(0, 200, 5)]
    rows += [(2000, None, None, "web"), (2001, "", None, "books"), (2002, " \n", "en", None), (2003, "short", "en", "code"), (2004, "12 ..", None, "web")]
    return rows


@pytest.fixture(scope="module")
def documents():
    return {r[0]: r for r in made_up_documents()}


@pytest.fixture(scope="module")
def folder(spark, documents, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(list(documents.values()), "doc_id long, text string, lang string, source string").repartition(3).write.parquet(table_path(path, "documents"))
    labels = [(k, int(k % 5 != 1), int(k % 5 == 2)) for k in range(900)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(table_path(path, "labels"))
    return path


def held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def words(text: str | None) -> list[str]:
    return SPACED.findall(text or "")


def test_toxicity_scores(spark, folder, documents):
    rows = {r.doc_id: r for r in toxicity.toxicity_scores(spark, folder).collect()}
    assert rows.keys() == documents.keys()
    assert all(r.held_out == held_out(k) and 0 <= r.score <= 1 and r.predicted == (r.score >= 0.3) for k, r in rows.items())
    unseen = [k for k in range(900) if held_out(k)]
    assert len(unseen) > 150 and np.mean([rows[k].predicted == (k % 5 == 2) for k in unseen]) > 0.97


def test_document_languages(spark, folder, documents):
    rows = {r.doc_id: r for r in language.document_languages(spark, folder).collect()}
    assert rows.keys() == documents.keys() and all(r.held_out == held_out(k) and 0 <= r.score <= 1 for k, r in rows.items())
    assert np.mean([rows[k].lang_pred == documents[k][2] for k in range(900) if held_out(k)]) > 0.97
    assert {rows[k].lang_pred for k in (2000, 2001, 2002, 2004)} == {"und"} and rows[2003].lang_pred in ("en", "de")


def test_copy_classes(spark, folder, documents):
    sets = {}
    for k, row in documents.items():
        w = [x.lower() for x in words(row[1])]
        sets[k] = frozenset(tuple(w[i : i + 3]) for i in range(max(1, len(w) - 2))) if w else frozenset()
    links = [(a, b) for a, b in itertools.combinations(sorted(sets), 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= 90 * len(sets[a] | sets[b])]
    low = {k: k for k in sets}
    for a, b in links * 3:
        low[a] = low[b] = min(low[a], low[b])
    assert len(links) >= 40
    assert {tuple(r) for r in jaccard_join.copy_classes(spark, folder).collect()} == {(k, len(s), low[k]) for k, s in sets.items()}


def test_source_mix_follows_the_weights(spark, folder, documents):
    size = {k: len(words(r[1])) for k, r in documents.items()}
    total = collections.Counter()
    for k, r in documents.items():
        total[r[3]] += size[k]
    weight = dict(zip(["books", "code", "web", None], [5, 2, 1, 5]))
    target, left, open_ = {}, 1.5 * sum(total.values()), set(total)
    while True:
        share = {s: left * weight[s] / sum(weight[x] for x in open_) for s in open_}
        full = {s for s in open_ if share[s] >= 2 * total[s]}
        if not full:
            target |= share
            break
        target |= {s: 2.0 * total[s] for s in full}
        left -= sum(2 * total[s] for s in full)
        open_ -= full
    rows = mixing.source_mix(spark, folder).collect()
    taken = collections.Counter()
    for r in rows:
        source = documents[r.doc_id][3]
        assert (r["size"], r.source_size) == (size[r.doc_id], total[source]) and r.target == pytest.approx(target[source])
        assert 0 <= r.taken <= 2 * r["size"]
        taken[source] += r.taken
    assert len(rows) == len(documents) and all(abs(taken[s] - target[s]) < 1 for s in target)
    assert {tuple(r) for r in mixing.source_mix(spark, folder).collect()} == {tuple(r) for r in rows}


def test_quality_verdicts(spark, folder, documents):
    rows = {r.doc_id: r for r in quality.quality_verdicts(spark, folder).collect()}
    assert rows.keys() == documents.keys()
    for k, r in rows.items():
        w = words(documents[k][1])
        windows = collections.Counter(zip(w, w[1:], w[2:]))
        repeated = {i + j for i, x in enumerate(zip(w, w[1:], w[2:])) if windows[x] > 1 for j in range(3)}
        failed = len(w) < 50 or 100 * len(repeated) > 50 * len(w)
        assert (r.n_words, r.n_repeat_words, r.base_failed) == (len(w), len(repeated), failed) and not (failed and r.kept)
    # The junk is told by its signs.
    assert np.mean([rows[k].kept == (k % 5 != 1) for k in range(900)]) > 0.97


def test_document_sequences(spark, folder, documents):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    encode, places, pieces = Tokenizer.from_file(file).encode, collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.document_sequences(spark, folder).collect():
        pieces[r.doc_id].append(r)
        places[r.sequence_id].append((r.offset, r.length))
    for k, row in documents.items():
        ids = np.array(encode(row[1] or "", add_special_tokens=False).ids + [2], "<u4")
        found = sorted(pieces[k], key=lambda r: r.piece)
        assert sum(r.length for r in found) == len(ids)
        assert all(r.ids_crc32 == zlib.crc32(ids[r.start : r.start + r.length].tobytes()) for r in found)
    ends = [sum(n for _, n in p) for p in places.values()]
    assert max(ends) <= 1024 and np.mean(ends) > 900


def test_ids_of_very_long_white_space():
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    text = "a b" + " " * 900_000 + "\n" * 200_000 + "end"
    assert packing.token_ids(text, file) == Tokenizer.from_file(file).encode(text, add_special_tokens=False).ids


def test_similar_vectors(spark, tmp_path):
    made = np.random.default_rng(2).standard_normal((400, 8)).astype(np.float32)
    made[20:40] = made[20]
    odd = [(1000, None), (1100, [float("nan")] * 8), (1200, [float("inf")] * 8), (1300, [*([1.0] * 7), None])]
    spark.createDataFrame([*((k, v.tolist()) for k, v in enumerate(made)), *odd], "vec_id long, embedding array<float>").write.parquet(table_path(str(tmp_path), "embeddings"))
    whole = np.floor(1024 * made.astype(float)).astype(int)
    expected = set()
    for q in range(0, 400, 100):
        best = sorted((-int(s), k) for k, s in enumerate(whole @ whole[q]) if k != q)[:10]
        expected |= {(q, rank, k, -s) for rank, (s, k) in enumerate(best, 1)}
    assert {tuple(r) for r in nearest.similar_vectors(spark, str(tmp_path)).collect()} == expected


@pytest.fixture(scope="module")
def pages(spark, tmp_path_factory):
    junk, big = "spam### " * 40, "é" * 600
    rows = [(1, "http://a.org/x", big), (2, "http://shop.com/de/1", big), (3, None, None), (4, "http://n.net/p?utm_source=f", junk), (5, "https://www.n.net/p", "fine"),
            (6, "http://B.example.org/es/", "b" * 999), (7, "http://n.net/q", "b" * 999), (8, "http://n.net/r#a", big)]
    path = str(tmp_path_factory.mktemp("pages"))
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(table_path(path, "pages"))
    return path, rows


def test_page_verdicts(spark, pages):
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.page_verdicts(spark, pages[0]).collect()}
    assert found == {
        1: ("a.org", "/x", "org/", "allow"), 2: ("shop.com", "/de/1", "com/de/", "block"), 3: ("", "", None, "allow"),
        # The second address of a junk page is blocked as well.
        4: ("n.net", "/p", None, "block"), 5: ("www.n.net", "/p", None, "block"), 6: ("b.example.org", "/es/", "example.org/es/", "block"),
        7: ("n.net", "/q", None, "allow"), 8: ("n.net", "/r", None, "allow"),
    }


def test_archived_pages(spark, pages):
    found = {r.page_id: tuple(r)[1:] for r in warc.archived_pages(spark, pages[0]).collect()}
    for k, _, html in pages[1]:
        payload = (html or "").encode()
        revisit = k in (1, 2)
        assert found[k] == (len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if revisit else "response", 8 if revisit else None)


def test_document_licenses(spark, folder, documents, tmp_path):
    texts = [(1, "The MIT License. mit  LICENSE; Apache License"), (2, None), (3, "GNU General Public License v3"), (4, "no terms")]
    spark.createDataFrame(texts, "doc_id long, text string").write.parquet(table_path(str(tmp_path), "documents"))
    found = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licenses.document_licenses(spark, str(tmp_path)).collect()}
    assert found == {1: (7, 3, 1, 5, "apache,mit"), 2: (0, 0, None, None, ""), 3: (5, 1, 1, 1, "gpl"), 4: (2, 0, None, None, "")}


# Names that the operators use for columns of their own.
CLASHING = ["n_words", "toxicity", "_time", "_found", "size", "key", "component_id", "n", "doc", "_source", "_cut", "w", "source_no", "label", "kept", "score"]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stages_keep_the_columns_of_documents(spark, folder, documents, name, stage):
    rows = [(*r, *[f"{c} {r[0]}" for c in CLASHING]) for r in documents.values()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, " + ", ".join(f"{c} string" for c in CLASHING))
    found = stage(spark, docs, folder)
    assert found.columns == docs.columns
    kept = found.collect()
    assert 0 < len({r.doc_id for r in kept}) and {tuple(r) for r in kept} <= set(rows)
    nothing = stage(spark, docs.where("false"), folder)
    assert nothing.columns == docs.columns and nothing.collect() == []


def test_pipeline(spark, folder, documents):
    rows = corpus_pipeline.run(spark, folder).collect()
    kept = {r.doc_id for r in rows}
    clean = {k for k in range(900) if k % 5 not in (1, 2)}
    # Insults, junk, short texts and the later ones of near copies go; nearly all others stay.
    assert np.mean([k in kept for k in clean]) > 0.5 and len(kept - clean) < 0.05 * len(kept)
    assert kept.isdisjoint({2000, 2001, 2002, 2003, 2004})
    assert all(0 <= r.offset and r.offset + r.length <= 1024 for r in rows)
