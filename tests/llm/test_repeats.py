"""Periodic runs against a direct search, on texts made up for the tests."""

from __future__ import annotations

import random

from stellate.llm.repeats import periodic_runs


def runs_by_search(words: list[str], times: int, least: int) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs, by comparing every word with the one a period later."""
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // times + 1):
        at = 0
        while at + period < len(words):
            start = at
            while at + period < len(words) and words[at] == words[at + period]:
                at += 1
            length = at - start + period
            if at > start and length >= max(least, times * period):
                found.setdefault((start, length), period)
            at += 1
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def without_repeats(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    dropped = {i for s, n, p in runs for i in range(s + p, s + n)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def check(spark, texts, times=4, least=6):
    docs = spark.createDataFrame([(k, t, "x") for k, t in enumerate(texts)], "doc_id long, text string, runs string").repartition(3)
    rows = {r.doc_id: r for r in periodic_runs(docs, times, least).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts):
        words = [w.decode() for w in (text or "").encode().split()]
        wanted = runs_by_search(words, times, least)
        assert [tuple(r) for r in rows[k].runs] == wanted, text
        assert rows[k].text == without_repeats(words, wanted)


def test_runs_equal_a_direct_search(spark):
    rng = random.Random(11)
    texts = [None, "", " \t\n", "a", "a a a a a", "a a a a a a", "A a A a A a A a", "x y x y x y x y x y x y"]
    for _ in range(150):
        words = [rng.choice("abcde"[: rng.randint(1, 5)]) for _ in range(rng.randint(1, 120))]
        unit = words[: rng.randint(1, 9)]
        texts.append("  ".join(words[: len(words) // 2] + unit * rng.randint(1, 9) + unit[: rng.randint(0, 5)] + words[len(words) // 2 :]))
    check(spark, texts)
    check(spark, texts[:60], times=2, least=2)


def test_a_run_through_a_very_long_text(spark):
    text = "start " + " ".join(f"w{i % 7001}" for i in range(60_000)) + " end"
    docs = spark.createDataFrame([(1, text), (2, "a " * 300_000)], "doc_id long, text string")
    rows = {r.doc_id: r for r in periodic_runs(docs).collect()}
    assert [tuple(r) for r in rows[1].runs] == [(1, 60_000, 7001)]
    assert rows[1].text.split()[-1] == "end" and len(rows[1].text.split()) == 7003
    assert [tuple(r) for r in rows[2].runs] == [(0, 300_000, 1)] and rows[2].text == "a"


def test_empty_table(spark):
    assert periodic_runs(spark.createDataFrame([], "doc_id string, text string")).collect() == []
