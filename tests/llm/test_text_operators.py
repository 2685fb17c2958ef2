"""The text operators against direct computation, on small texts made up for the tests.

The rows include NULL and empty texts, repeats, ties, single words and columns with names
that the operators use themselves.
"""

from __future__ import annotations

import collections
import gzip
import itertools
import os
import random
import re
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from stellate.llm import jaccard_join, language, licenses, mixing, nearest, packing, quality, samples, toxicity, url_filter, warc

SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ODD_TEXTS = [None, "", " \n\t", "one", "One two", "É é ß 漢字", "a\u00a0b c", "x" * 5000, "<|endoftext|> it's 12 o'clock\r\n\n  end ", "\x00 nul"]


def _texts(seed=1, families=12):
    pick = random.Random(seed)
    vocabulary = [f"w{k}" for k in range(400)]
    texts = list(ODD_TEXTS)
    for _ in range(families):
        base = pick.choices(vocabulary, k=pick.randint(3, 160))
        for _ in range(pick.randint(1, 6)):
            copy = list(base)
            for _ in range(pick.randint(0, 4)):
                copy[pick.randrange(len(copy))] = pick.choice(vocabulary)
            texts.append(" ".join(copy))
    return texts + texts[12:20]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(k, t, f"src{k % 4}" if k % 9 else None, k, "x") for k, t in enumerate(_texts())]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, n long, size string")


@pytest.mark.parametrize("width, percent, long_list", [(3, 90, 96), (5, 80, 8), (2, 60, 8)])
def test_near_duplicates_equal_all_pairs(docs, width, percent, long_list):
    sets = {}
    for r in docs.collect():
        w = SPACED.findall((r.text or "").lower())
        sets[r.doc_id] = {tuple(w[k : k + width]) for k in range(max(1, len(w) - width + 1))} if w else set()
    low = {k: k for k in sets}
    changed = True
    links = [(a, b) for a, b in itertools.combinations(sets, 2) if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b])]
    while changed:
        changed = False
        for a, b in links:
            m = min(low[a], low[b])
            changed |= low[a] != m or low[b] != m
            low[a] = low[b] = m
    found = jaccard_join.near_duplicates(docs, width, percent, long_list).collect()
    assert {tuple(r) for r in found} == {(k, len(s), low[k]) for k, s in sets.items()}


def test_near_duplicates_of_nothing(docs):
    assert jaccard_join.near_duplicates(docs.where("false")).count() == 0
    assert jaccard_join.near_duplicates(docs.where("doc_id < 3")).count() == 3


def test_one_of_each_keeps_one_of_repeated_rows(spark):
    text = "one two three four five six seven"
    rows = [(1, text), (1, text), (2, text), (2, text), (3, "something else"), (4, None), (4, None), (None, text), (None, text)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = jaccard_join.one_of_each(spark, docs, "").collect()
    assert collections.Counter(map(tuple, found)) == {(1, text): 1, (3, "something else"): 1, (4, None): 1, (None, text): 2}
    assert jaccard_join.one_of_each(spark, docs.where("doc_id = 3"), "").count() == 1


@pytest.mark.parametrize("rows", [1, 40, 5000])
def test_samples_take_the_lowest_hashes_of_each_label(spark, rows):
    labelled = [(k, k % 3 // 2) for k in range(6000)] + [(k, 0) for k in range(0, 900, 3)] + [(None, 1), (7000, None)]
    spark.createDataFrame(labelled, "doc_id long, good int").createOrReplaceTempView("labelled_ids")
    chosen = samples.sample_per_label(spark.table("labelled_ids"), "good", rows)
    ids = spark.sql("select distinct doc_id, good, xxhash64(doc_id) h from labelled_ids where doc_id + good is not null").collect()
    expected = {(r.doc_id, r.good) for good in (0, 1) for r in sorted((r for r in ids if r.good == good), key=lambda r: r.h)[:rows]}
    found = [tuple(r) for r in chosen.collect()]
    assert len(found) == len(expected) and set(found) == expected


def test_toxicity_learns_words_beginnings_and_exceptions(spark):
    # Made-up texts: "zork..." is an insult, the bare word "zorkan" is not.
    pick = random.Random(3)
    rows, labels = [], []
    for k in range(600):
        toxic = k % 4 == 0
        words = [pick.choice("abcdefgh") * pick.randint(2, 5) + str(pick.randint(0, 99)) + "q" for _ in range(60)]
        words[5:5] = [f"zork{pick.choice('aeiou')}{pick.choice('bdfg')}" for _ in range(4)] if toxic else ["zorkan"] * (k % 3 == 0)
        rows.append((k, " ".join(words)))
        labels.append((k, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    lexicon = toxicity.learn_lexicon(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    tests = ["so zorkab you zorkid", "so Zоrkab you z0rkid", "the zorkan came", "all fine here", "", None]
    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(tests)), "k int, text string"), lexicon).orderBy("k").collect()
    assert [r.toxicity >= toxicity.TOXIC_FROM for r in found] == [True, True, False, False, False, False]
    assert toxicity.learn_lexicon(docs, spark.createDataFrame([], "doc_id long, toxic int")).terms == {}


def test_exception_phrases_silence_terms():
    lexicon = toxicity.Lexicon({" trash ": 2.0, " trash can ": 0.0, " kitchen trash ": 0.0})
    weigh = lambda text: toxicity.density(toxicity.fold(text), lexicon.matcher())
    assert weigh("you trash") > 0 and weigh("the trash can") == 0 and weigh("kitchen trash") == 0
    assert weigh("trash can trash") > 0


def test_language_of_held_out_texts(spark):
    # Made-up words of three invented languages.
    parts = {"aa": ["the", "ing", "wh", "ough"], "bb": ["ção", "nho", "que", "lh"], "cc": ["sch", "ung", "ei", "pf"]}
    pick = random.Random(5)
    make = lambda lang: " ".join("".join(pick.choices(parts[lang], k=pick.randint(1, 3))) for _ in range(pick.randint(3, 40)))
    rows = [(k, make(lang), lang) for k, lang in enumerate(itertools.islice(itertools.cycle(parts), 240))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.learn_languages(docs.where("doc_id < 120"))
    found = {r.doc_id: r for r in language.identify_languages(docs.where("doc_id >= 120"), model).collect()}
    assert np.mean([found[k].lang_pred == lang for k, _, lang in rows[120:]]) > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ... !"), (4, "漢")], "doc_id long, text string")
    assert [r.lang_pred != language.UNKNOWN for r in language.identify_languages(odd, model).orderBy("doc_id").collect()] == [False, False, False, True]


def test_codewords_differ_in_many_bits():
    for n in (2, 4, 5, 12, 40):
        codes = language.codewords(n)
        assert min((a != b).sum() for a, b in itertools.combinations(codes, 2)) >= max(1, codes.shape[1] // 5)


def test_mix_meets_targets(docs):
    sizes = docs.select("doc_id", "source", mixing.word_count().alias("size"))
    rows = mixing.mix_sources(sizes, mixing.source_targets(sizes)).collect()
    words = {r.doc_id: len(SPACED.findall(r.text or "")) for r in docs.collect()}
    assert {r.doc_id: r["size"] for r in rows} == words
    taken, target, size = collections.Counter(), {}, {}
    for r in rows:
        assert 0 <= r.taken <= 2 * r["size"]
        taken[r.source] += r.taken
        target[r.source], size[r.source] = r.target, r.source_size
    assert all(abs(taken[s] - t) < 1 and t <= 2 * size[s] for s, t in target.items())
    assert sum(target.values()) == pytest.approx(1.5 * sum(words.values()))
    assert mixing.mix_sources(sizes.where("false"), mixing.source_targets(sizes.where("false"))).count() == 0


def test_url_rules_and_list(spark):
    urls = [None, "no scheme", "http://A.Example.ORG/es/x", "https://example.org/en/12", "http://shop.com/de/1?x=1#y", "http://shop.com/fr/",
            "http://m.news.net/a/?ref=q&b=2&a=1", "https://www.news.net/a?a=1&b=2#top", "http://news.net/b", "http://com/fr/", "HTTP://evil-org/", "x://://y"]
    pages = spark.createDataFrame([(k, u) for k, u in enumerate(urls)], "page_id long, url string")
    listed = spark.createDataFrame([("news.net/a?a=1&b=2",)] * 3 + [(None,)] + [(f"other.net/{k}?",) for k in range(500)], "canonical string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(pages, listed).collect()}
    assert found[0] == found[1] == ("", "", None, "allow")
    assert found[2] == ("a.example.org", "/es/x", "example.org/es/", "block") and found[3][2:] == ("example.org/en/1", "block")
    assert found[4] == ("shop.com", "/de/1", "com/de/", "block") and found[5][2:] == found[9][2:] == ("com/fr/", "allow")
    assert [found[k][3] for k in (6, 7, 8, 10)] == ["block", "block", "allow", "allow"]
    assert url_filter.judge_urls(pages, listed.where("false")).where("verdict = 'block'").count() == 3


def test_text_statistics(spark, docs):
    texts = [r.text for r in docs.collect()] + ["a b c a b c", "a a a a", "x\nx\n \n \ny", "# $5 <b>|", "a b a b a"]
    rows = quality.text_statistics(spark.createDataFrame([(k, t, 0) for k, t in enumerate(texts)], "doc_id long, text string, w int")).collect()
    for r in rows:
        text = texts[r.doc_id] or ""
        words = SPACED.findall(text)
        windows = list(zip(words, words[1:], words[2:]))
        repeated = {k + j for k, w in enumerate(windows) if windows.count(w) > 1 for j in range(3)}
        lines = [line for line in text.split("\n") if SPACED.search(line)]
        expected = (len(words), sum(map(len, words)), sum(text.count(c) for c in "#*$%&|<>"), len(lines) - len(set(lines)), len(repeated))
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == expected, text[:50]


def test_rules_cover_the_bad_and_spare_the_good():
    pick = random.Random(2)
    rows = []
    for k in range(900):
        row = {f: pick.random() for f in quality.FEATURES}
        rows.append(row | {"bad": int(row["sign_share"] > 0.8 or (row["words"] < 0.3 and row["word_length"] > 0.7))})
    rules = quality.learn_rules(rows)
    guess = [any(all(t.holds(r) for t in rule) for rule in rules) for r in rows]
    assert 1 <= len(rules) <= 6
    assert np.mean([g == r["bad"] for g, r in zip(guess, rows)]) > 0.95
    assert quality.learn_rules([]) == []


@pytest.mark.parametrize("scale", [1000, 3_000_000_000])
def test_nearest_equals_brute_force(spark, scale):
    made = np.random.default_rng(4).integers(-scale, scale, (300, 6))
    made[50:80] = made[50]  # ties
    rows = [(k, v.tolist()) for k, v in enumerate(made)] + [(900, None), (901, []), (902, [1, 2])]
    vectors = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = nearest.nearest(vectors, vectors.where("vec_id % 20 = 0 or vec_id > 900"), k=5, query_block=4, candidate_block=64).collect()
    expected = []
    for q in range(0, 300, 20):
        clip = lambda s: max(-(2**63) + 1, min(2**63 - 1, s))
        scores = sorted((-clip(sum(int(a) * int(b) for a, b in zip(made[q], v))), k) for k, v in enumerate(made) if k != q)
        expected += [(q, r + 1, k, -s) for r, (s, k) in enumerate(scores[:5])]
    assert sorted(map(tuple, found)) == expected


def test_packing_round_trip(docs):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    tokenizer, texts = Tokenizer.from_file(file), {r.doc_id: r.text or "" for r in docs.collect()}
    by_doc, by_sequence = collections.defaultdict(list), collections.defaultdict(list)
    for r in packing.packed_pieces(docs, file).collect():
        by_doc[r.doc_id].append(r)
        by_sequence[r.sequence_id].append((r.offset, r.length))
    for k, text in texts.items():
        ids = np.array(tokenizer.encode(text, add_special_tokens=False).ids + [2], "<u4")
        at = 0
        for n, r in enumerate(sorted(by_doc[k], key=lambda r: r.piece)):
            assert (r.piece, r.start, r.ids_crc32) == (n, at, zlib.crc32(ids[at : at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for places in by_sequence.values():
        ends = list(itertools.accumulate(n for _, n in sorted(places)))
        assert [o for o, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 1024


def test_packer_keeps_few_sequences_open():
    packer, pick = packing.Packer(100, most_open=8), random.Random(1)
    filled = collections.Counter()
    for size in (pick.randint(1, 100) for _ in range(3000)):
        sequence, offset = packer.place(size)
        assert offset == filled[sequence]
        filled[sequence] += size
        assert packer.count <= 8
    assert max(filled.values()) <= 100 and sum(filled.values()) / len(filled) > 85


def test_archives_round_trip(spark, tmp_path):
    big = "é" * 600
    pages = [(1, "http://a/\r\nX: y", big), (2, None, big), (3, "u", None), (4, "u", ""), (5, "u", "a\r\n\r\nWARC/1.1\r\n"), (6, "u", big), (7, "u", "b" * 999), (8, "u", "b" * 999)]
    folder = str(tmp_path / "archives")
    frame = warc.with_revisits(spark.createDataFrame(pages, "page_id long, url string, html string"))
    found = {r.page_id: r for r in warc.read_archives(warc.normalise(warc.write_archives(frame, folder), folder), folder).collect()}
    assert {k: (r.record_type, r.refers_to) for k, r in found.items()} == {k: ("revisit", 6) if k < 3 else ("response", None) for k in range(1, 9)}
    assert [found[k].payload_bytes for k in range(1, 9)] == [len((h or "").encode()) for _, _, h in pages]
    assert found[1].payload_digest == found[6].payload_digest
    index = [line.split() for name in os.listdir(folder) if name.endswith(".idx") for line in open(os.path.join(folder, name))]
    assert len(index) == len(pages)


def test_archives_of_many_members_keep_all_records(spark, tmp_path):
    records = [warc._record(k, "u", b"x" * k, None, "2020-01-01T00:00:00Z") for k in range(300)]
    joined = gzip.compress(b"".join(records[:9])) + b"\0" * 9 + b"".join(gzip.compress(r) for r in records[9:])

    def normalised(name, data):
        (tmp_path / name).write_bytes(data)
        return warc.normalise(spark.createDataFrame([(str(tmp_path / name),)], "path string"), str(tmp_path))

    found = warc.read_archives(normalised("joined.warc.gz", joined), str(tmp_path)).collect()
    assert sorted((r.page_id, r.payload_bytes) for r in found) == [(k, k) for k in range(300)]
    # Archives cut off on purpose.
    with pytest.raises(Exception, match="ends inside a gzip member"):
        normalised("member.warc.gz", joined[:-3])
    with pytest.raises(Exception, match="ends inside a record"):
        normalised("record.warc.gz", joined + gzip.compress(records[0][:-3]))


def test_license_phrases_and_notices(spark):
    texts = ["The MIT License, and mit license again", "mit\nlicense", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the X)",
             "permission granted", None, "", "GNU General Public License", "commit license", "Licensed under CC BY-NC 4.0.", "general public", "license"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = [tuple(r)[1:7] for r in licenses.license_notices(docs, licenses.word_order(docs)).orderBy("doc_id").collect()]
    assert found[0] == (7, 2, 1, 4, "mit", "mit") and found[1] == (2, 1, 0, 0, "mit", "mit")
    assert found[2][1:] == (0, None, None, "", "mit") and found[6] == (4, 1, 1, 1, "gpl", "gpl")
    assert found[8][4:] == ("", "cc-by-nc") and all(f[1:] == (0, None, None, "", "") for k, f in enumerate(found) if k in (3, 4, 5, 7, 9, 10))


def _labels(spark, texts):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return [(r.labels, r.score) for r in licenses.license_notices(docs, licenses.word_order(docs)).orderBy("doc_id").collect()]


def test_license_notices_run_over_line_breaks(spark):
    mit = """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction"""
    bsd = """ * Redistribution and use in source and binary forms, with or without
 * modification, are permitted provided that the following conditions
 * are met:"""
    apart = ["Permission is hereby granted, free of charge, to any person", "obtaining a copy of this software and associated documentation files"]
    assert _labels(spark, [mit, bsd, f"{bsd}\r\n\r\n{mit}", *apart]) == [("mit", 1), ("bsd", 1), ("bsd,mit", 1), ("", 0), ("", 0)]


def test_similar_licenses_are_told_apart(spark):
    notice = "This work is licensed under a Creative Commons {} 4.0 International License."
    names = {
        "Attribution": "cc-by", "Attribution-NonCommercial": "cc-by-nc", "Attribution-ShareAlike": "cc-by-sa", "Attribution-NoDerivatives": "cc-by-nd",
        "Attribution-Non-Commercial-\nShare Alike": "cc-by-nc-sa", "Attribution-NoDerivs-NonCommercial": "cc-by-nc-nd",
    }
    prose = ["MIT researchers released the data under a license", "This work is under way: a creative international team licensed non-commercial use with attribution"]
    both = notice.format("Attribution") + notice.format("Attribution-ShareAlike")
    found = _labels(spark, [*(notice.format(n) for n in names), both, *prose])
    assert [labels for labels, _ in found] == [*names.values(), "cc-by,cc-by-sa", "", ""]


def test_short_names_and_other_common_licenses(spark):
    notices = {
        "Licensed under CC BY-SA 4.0": "cc-by-sa", "Licensed under CC BY 4.0.": "cc-by", "licensed under a CC-BY license": "cc-by", "(CC BY-NC-ND)": "cc-by-nc-nd",
        "Licensed under CC BY-NC-SA 3.0": "cc-by-nc-sa", "https://creativecommons.org/licenses/by-nd/4.0/": "cc-by-nd", "Released under CC0": "cc0",
        "subject to the terms of the Mozilla Public\nLicense, v. 2.0": "mpl", "the 3-Clause BSD License": "bsd", "GNU Lesser General Public License": "gpl,lgpl",
        "Send it in CC by mail": "", "Pictures from Creative Commons by default": "", "the public license of a boost": "",
    }
    assert [labels for labels, _ in _labels(spark, list(notices))] == list(notices.values())


def test_license_texts_without_their_opening(spark):
    paragraphs = {
        """THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR
        IMPLIED, INCLUDING BUT NOT LIMITED TO THE WARRANTIES OF MERCHANTABILITY,
        FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT SHALL THE
        WRITERS OR COPYRIGHT HOLDERS BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER
        LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR OTHERWISE, ARISING FROM,
        OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS.""": "mit",
        """ 1. Redistributions of source code must retain the copyright notice above,
            this list of conditions and the following disclaimer.""": "bsd",
        "Software distributed under the License is distributed on time, without warranties of any kind.": "",
    }
    assert [labels for labels, _ in _labels(spark, list(paragraphs))] == list(paragraphs.values())


def test_notices_equal_a_comparison_of_all_stretches(spark):
    pick = random.Random(12)
    vocabulary = [f"w{k}" for k in range(30)]
    templates = [(f"t{k}", " ".join(pick.choices(vocabulary, k=n))) for k, n in enumerate((1, 4, 12, 25, 60))]
    texts = ["", "w1"]
    for _ in range(60):
        words = pick.choices(vocabulary, k=pick.randint(0, 30))
        for _, template in pick.sample(templates, 2):
            notice = template.split()
            for _ in range(pick.randint(0, len(notice) // 8 + 1)):
                at = pick.randrange(len(notice))
                notice[at : at + pick.randint(0, 1)] = pick.choices(vocabulary, k=pick.randint(0, 1))
                notice = notice or ["w0"]
            words += notice + pick.choices(vocabulary, k=pick.randint(0, 5))
        texts.append(" ".join(words))

    def common(a, b):
        row = [0] * (len(b) + 1)
        for x in a:
            before = row[:]
            for k, y in enumerate(b, 1):
                row[k] = before[k - 1] + 1 if x == y else max(row[k - 1], before[k])
        return row[-1]

    expected = []
    for text in texts:
        words, found = text.split(), {}
        for label, template in templates:
            wanted = template.split()
            most = max((common(words[k : k + len(wanted) + len(wanted) // 8], wanted) for k in range(len(words))), default=0)
            if most >= 0.9 * len(wanted):
                found[label] = most / len(wanted)
        expected.append((",".join(sorted(found)), round(max(found.values(), default=0), 9)))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    result = licenses.license_notices(docs, licenses.word_order(docs, templates), {"no such phrase": "none"}, templates).orderBy("doc_id").collect()
    assert [(r.labels, round(r.score, 9)) for r in result] == expected
    assert sum("t4" in labels for labels, _ in expected) > 3
