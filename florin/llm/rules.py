"""Readable quality rules, learned by sequential covering.

Everything here is a plan of built-in column expressions. ``text_statistics`` counts;
``learn_rules`` finds conjunctions of thresholds that hold for bad documents and hardly
for good ones: a rule grows threshold by threshold on two thirds of the labelled rows
and is pruned on the others, the rows it covers are set aside, and the next rule is
learned from what is left. ``DecisionList.keeps`` turns the ordered list into one
conditional expression.

Null and empty texts have no words and all counts are 0. Null labels are not learned from;
without labels, or where no rule is precise enough, the list is empty and keeps every text.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log2
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from florin.llm.storage import written

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
WINDOW = 8
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_lines", "n_different_words")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once for each row, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _count(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """How many words lie in runs of ``window`` words that occur at least twice."""
    def covered(runs: Column) -> Column:
        ordered = F.array_sort(F.transform(runs, lambda run, at: F.struct(run.alias("run"), at.alias("at"))))
        twice = _once(ordered, lambda all_runs: F.filter(all_runs, lambda one, at: (
            one.run == F.get(all_runs, at - 1).run) | F.coalesce(one.run == F.get(all_runs, at + 1).run, F.lit(False))))
        start = F.struct(F.lit(0).alias("n"), F.lit(0).alias("after"))
        return F.aggregate(F.array_sort(F.transform(twice, lambda one: one["at"])), start, lambda seen, at: F.struct(
            (seen.n + at + window - F.greatest(at, seen.after)).alias("n"), (at + window).alias("after")), lambda seen: seen.n)

    runs = F.transform(F.sequence(F.lit(1), F.size(words) - window + 1), lambda at: F.xxhash64(F.slice(words, at, window)))
    any_twice = _once(runs, lambda r: F.when(F.size(F.array_distinct(r)) < F.size(r), covered(r)).otherwise(0))
    return F.when(F.size(words) > window, any_twice).otherwise(0)


def text_statistics(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """All columns but the text, and its ``COUNTS``; columns of these names are replaced."""
    text = F.coalesce(text_column, F.lit(""))
    words = F.filter(F.split(text, r"[\x20\x09-\x0D]+"), lambda w: w != "")
    lines = F.filter(F.split(text, "\n"), lambda line: F.translate(line, SPACES, "") != "")
    of_words = _once(words, lambda w: F.struct(
        F.size(w).alias("n_words"), repeated_words(w).alias("n_repeat_words"), F.size(F.array_distinct(w)).alias("n_different_words")))
    of_lines = _once(lines, lambda x: F.struct(F.size(x).alias("n_lines"), (F.size(x) - F.size(F.array_distinct(x))).alias("n_dup_lines")))
    found = {"word_chars": F.length(F.translate(text, SPACES, "")), "n_symbols": _count(text, SYMBOLS), "n_capitals": _count(text, CAPITALS)}
    places = {"n_words": "of_words.n_words", "n_repeat_words": "of_words.n_repeat_words", "n_different_words": "of_words.n_different_words",
              "n_lines": "of_lines.n_lines", "n_dup_lines": "of_lines.n_dup_lines"}
    kept = [c for c in docs.columns if c not in (*COUNTS, text_column)]
    counted = docs.select(F.struct(F.lit(0), *kept).alias("row"), of_words.alias("of_words"), of_lines.alias("of_lines"),
                          *[v.alias(k) for k, v in found.items()])
    return counted.select(*[F.col("row").getField(c).alias(c) for c in kept], *[F.col(places.get(c, c)).cast("long").alias(c) for c in COUNTS])


def measures() -> dict[str, Column]:
    """What thresholds are set on: shares, which mean the same in short and long texts."""
    words, chars = F.greatest("n_words", F.lit(1)), F.greatest("word_chars", F.lit(1))
    return {
        "words": F.col("n_words").cast("double"), "word_length": F.col("word_chars") / words, "symbols": F.col("n_symbols") / words,
        "capitals": F.col("n_capitals") / chars, "repeated": F.col("n_repeat_words") / words,
        "different": F.col("n_different_words") / words, "repeated_lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1))}


class Condition(NamedTuple):
    measure: str
    above: bool
    threshold: float

    def column(self, of: Callable[[str], Column]) -> Column:
        value = of(self.measure)
        return value > self.threshold if self.above else value <= self.threshold


class DecisionList(NamedTuple):
    """Rules in order; a document that meets all conditions of any is rejected."""

    rules: list[list[Condition]]

    def verdict(self) -> Column:
        """The number of the first rule that rejects a document, from 1; 0 if none does."""
        of = measures()
        out = F.lit(0)
        for number, rule in reversed(list(enumerate(self.rules, 1))):
            out = F.when(_all(rule, of.__getitem__), number).otherwise(out)
        return out

    def keeps(self) -> Column:
        return self.verdict() == 0


def _all(rule: list[Condition], of: Callable[[str], Column] = F.col) -> Column:
    out = F.lit(True)
    for condition in rule:
        out &= condition.column(of)
    return out


def learn_rules(statistics: DataFrame, labels: DataFrame, label_column: str = "quality", id_column: str = "doc_id",
                most_conditions: int = 3, bins: int = 40, precision: float = 0.9, least: int = 5) -> DecisionList:
    """Learn from all labelled rows; Spark counts, and only counts by bin reach the driver.

    A rule is kept if at least ``precision`` of the pruning rows that it covers are bad,
    and it covers at least ``least`` bad ones of all. Learning ends when no further rule does.
    """
    of = measures()
    known = labels.where(F.col(label_column).isNotNull()).select(id_column, (F.col(label_column) == 0).cast("int").alias("bad"))
    rows = written(statistics.join(known, id_column).select(
        *[value.alias(name) for name, value in of.items()], "bad", (F.pmod(F.xxhash64(id_column), F.lit(3)) > 0).alias("grows")), "labelled-statistics")
    shares = [i / bins for i in range(1, bins)]
    quantiles = rows.agg(*[F.percentile_approx(name, shares, 1000).alias(name) for name in of]).first()
    cuts = {name: sorted(set(quantiles[name] or [])) for name in of}
    left, rules = F.lit(True), []
    while True:
        rule = _grown(rows.where(left & F.col("grows")), cuts, most_conditions)
        rule = _pruned(rows.where(left & ~F.col("grows")), rule, precision) if rule else rule
        if not rule or (rows.where(left & _all(rule)).agg(F.sum("bad")).first()[0] or 0) < least:
            break
        rules.append(rule)
        left &= ~_all(rule)
    return DecisionList(rules)


def _grown(rows: DataFrame, cuts: dict[str, list[float]], most: int) -> list[Condition]:
    """Add the threshold with the largest information gain until only bad rows are covered."""
    rule: list[Condition] = []
    while len(rule) < most:
        bin_of = [F.struct(F.lit(name).alias("measure"), F.size(F.filter(F.lit(values).cast("array<double>"), _above(name))).alias("bin"))
                  for name, values in cuts.items() if values]
        if not bin_of:
            return []
        counted = (rows.where(_all(rule)).select("bad", F.explode(F.array(*bin_of)).alias("at")).groupBy("at.measure", "at.bin")
                   .agg(F.sum("bad").alias("bad"), F.count("*").alias("n")).collect())
        first = next(iter(n for n, values in cuts.items() if values))
        bad, n = (sum(r[k] for r in counted if r["measure"] == first) for k in ("bad", "n"))
        if not bad or bad == n:
            break
        best, chosen = 1e-9, None
        for name, values in cuts.items():
            below_bad = below = 0
            by_bin = {r["bin"]: r for r in counted if r["measure"] == name}
            for at, cut in enumerate(values):
                if at in by_bin:
                    below_bad, below = below_bad + by_bin[at]["bad"], below + by_bin[at]["n"]
                for above, b, m in ((False, below_bad, below), (True, bad - below_bad, n - below)):
                    gain = b * (log2(b / m) - log2(bad / n)) if b else 0
                    if gain > best:
                        best, chosen = gain, Condition(name, above, cut)
        if chosen is None:
            break
        rule.append(chosen)
    return rule


def _above(measure: str) -> Callable[[Column], Column]:
    return lambda cut: cut < F.col(measure)


def _pruned(rows: DataFrame, rule: list[Condition], precision: float) -> list[Condition]:
    """The beginning of the rule that separates the other rows best; nothing if it is not precise."""
    counts = rows.agg(*[F.sum(F.when(_all(rule[:n]), value)).alias(f"{name}{n}")
                        for n in range(1, len(rule) + 1) for name, value in (("bad", F.col("bad")), ("n", F.lit(1)))]).first()
    worth = {n: (2 * counts[f"bad{n}"] - counts[f"n{n}"]) / counts[f"n{n}"] for n in range(1, len(rule) + 1) if counts[f"n{n}"]}
    if not worth:
        return []
    best = max(worth, key=lambda n: (worth[n], -n))
    return rule[:best] if (worth[best] + 1) / 2 >= precision else []
