"""Quality rules for documents: fixed limits, then a learned decision list.

Text statistics are plain column expressions. From labelled documents a short
ordered list of rules is learned by sequential covering: a rule is grown one
threshold at a time on two thirds of the examples and pruned on the rest, the
examples it covers are set aside, and the next rule is grown. The list becomes
one conditional expression that Spark evaluates with the statistics.
"""

from __future__ import annotations

from dataclasses import dataclass
from zlib import crc32

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import read_table
from .samples import sample_per_label, with_text

SPACES = " \t\n\x0b\x0c\r"
SIGNS = "#*$%&|<>"
FEATURES = ("word_length", "sign_share", "repeated_line_share", "repeated_word_share", "words")


def _let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` computed once, however often the body uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def _repeated_words(words: Column) -> Column:
    """Words inside a three-word window that stands twice or more."""
    window = lambda i: F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2))
    windows = F.when(F.size(words) >= 3, F.transform(F.sequence(F.lit(0), F.size(words) - 3), window))
    place = lambda hashes: F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    like = lambda ordered, x, k: F.coalesce(x["h"] == F.get(ordered, k)["h"], F.lit(False))
    twice = lambda ordered: F.filter(
        F.transform(ordered, lambda x, k: F.when(like(ordered, x, k - 1) | like(ordered, x, k + 1), x["i"]).otherwise(-1)), lambda i: i >= 0
    )
    covered = lambda starts: F.size(F.array_distinct(F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))))
    # Most texts repeat no window, and need no sorting.
    count = lambda hashes: F.when(F.size(F.array_distinct(hashes)) < F.size(hashes), _let(place(hashes), lambda o: covered(twice(o)))).otherwise(0)
    return F.coalesce(_let(windows, count), F.lit(0))


def text_statistics(docs: DataFrame) -> DataFrame:
    """``docs`` with n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of the whole text.

    Words are split at ASCII white space; NULL has none. n_dup_lines counts lines with a word
    that equal an earlier line. n_repeat_words counts words inside a window of three words that
    stands twice or more in the text.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    words = F.array_remove(F.split(F.translate(text, SPACES, " " * len(SPACES)), " "), "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.length(F.translate(line, SPACES, "")) > 0)
    found = F.struct(
        _let(words, lambda w: F.struct(F.size(w).cast("long").alias("n_words"), _repeated_words(w).cast("long").alias("n_repeat_words"))).alias("w"),
        F.length(F.translate(text, SPACES, "")).cast("long").alias("word_chars"),
        (F.length(text) - F.length(F.translate(text, SIGNS, ""))).cast("long").alias("n_symbols"),
        _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )
    # As a generator's output, the statistics are computed once and not again in each filter on them.
    rows = docs.select("*", F.stack(F.lit(1), found).alias("_found"))
    names = ("w.n_words", "word_chars", "n_symbols", "n_dup_lines", "w.n_repeat_words")
    return rows.select(*[F.col(f"`{c}`") for c in docs.columns], *[F.col(f"_found.{n}").alias(n.split(".")[-1]) for n in names])


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def features() -> dict[str, Column]:
    """What the learned rules may test, from the columns of :func:`text_statistics`."""
    words = F.greatest(F.col("n_words"), F.lit(1))
    values = (F.col("word_chars") / words, F.col("n_symbols") / words, F.col("n_dup_lines") / words, F.col("n_repeat_words") / words, words.cast("double"))
    return dict(zip(FEATURES, values))


@dataclass(frozen=True)
class Test:
    feature: str
    above: bool
    limit: float

    def holds(self, row) -> bool:
        return (row[self.feature] > self.limit) == self.above

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.limit if self.above else value <= self.limit


def _covered(rule, rows):
    return [r for r in rows if all(t.holds(r) for t in rule)]


def _purity(rule, rows) -> float:
    """Share of bad documents among those that ``rule`` covers, doubting small numbers."""
    found = _covered(rule, rows)
    return (sum(r["bad"] for r in found) + 0.5) / (len(found) + 1)


def _grow(rows) -> list[Test]:
    """Add the test that gains most until only bad documents are covered."""
    rule: list[Test] = []
    while rows and len(rule) < 4 and not all(r["bad"] for r in rows):
        bad, best = sum(r["bad"] for r in rows), (0.0, None)
        for name in FEATURES:
            ranked = sorted((r[name], r["bad"]) for r in rows)
            below = 0
            for k in range(len(ranked) - 1):
                below += ranked[k][1]
                if ranked[k][0] == ranked[k + 1][0]:
                    continue
                for above, p, n in ((False, below, k + 1), (True, bad - below, len(ranked) - k - 1)):
                    gain = p * (p / n - bad / len(rows))
                    if gain > best[0]:
                        best = (gain, Test(name, above, (ranked[k][0] + ranked[k + 1][0]) / 2))
        if best[1] is None:
            break
        rule.append(best[1])
        rows = _covered(rule[-1:], rows)
    return rule


def learn_rules(rows: list[dict], purity: float = 0.9, support: int = 10) -> list[list[Test]]:
    """Ordered rules, each a list of tests, that pick out bad documents.

    ``rows`` hold the features and ``bad`` (0 or 1). A rule must be right for ``purity`` of
    the examples kept from its growing, and cover ``support`` bad documents.
    """
    rules: list[list[Test]] = []
    rows = sorted(rows, key=lambda r: crc32(repr([r[f] for f in FEATURES]).encode()))
    while True:
        growing, pruning = [r for k, r in enumerate(rows) if k % 3], rows[::3]
        rule = _grow(growing)
        while len(rule) > 1 and _purity(rule[:-1], pruning) >= _purity(rule, pruning):
            rule = rule[:-1]
        found = _covered(rule, rows) if rule else []
        if sum(r["bad"] for r in found) < support or _purity(rule, pruning) < purity or _purity(rule, rows) < purity:
            return rules
        rules.append(rule)
        rows = [r for r in rows if not all(t.holds(r) for t in rule)]


def learn_from_labels(docs: DataFrame, labels: DataFrame, rows: int = 3000) -> list[list[Test]]:
    """Learn rules from at most ``rows`` good and ``rows`` bad documents that pass the fixed limits.

    ``labels`` has doc_id and quality (1 good, 0 bad; other values are ignored).
    """
    chosen = sample_per_label(labels.where(F.col("quality").isin(0, 1)), "quality", rows)
    examples = text_statistics(with_text(docs, chosen)).where(~base_failed())
    found = examples.select((F.col("quality") == 0).cast("int").alias("bad"), *[v.alias(k) for k, v in features().items()])
    return learn_rules([r.asDict() for r in found.collect()])


def passes(rules: list[list[Test]]) -> Column:
    """The decision list as one expression: false for the first rule that holds, else true."""
    verdict = F.when(base_failed(), False)
    for rule in rules:
        holds = rule[0].column()
        for t in rule[1:]:
            holds = holds & t.column()
        verdict = verdict.when(holds, False)
    return verdict.otherwise(True)


def _learned(spark: SparkSession, folder: str) -> list[list[Test]]:
    return learn_from_labels(read_table(spark, folder, "documents"), read_table(spark, folder, "labels").select("doc_id", "quality"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Statistics and verdict for every document."""
    found = text_statistics(read_table(spark, folder, "documents").select("doc_id", "text"))
    return found.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        base_failed().alias("base_failed"), passes(_learned(spark, folder)).alias("kept"),
    )


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The documents that pass the fixed limits and the learned rules, with all their columns, whatever their names.

    Documents without text are too short to pass.
    """
    rows = docs.select(F.struct("*").alias("doc"), "text")
    return text_statistics(rows).where(passes(_learned(spark, folder))).select("doc.*")
