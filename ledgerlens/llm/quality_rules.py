"""Rules that reject poor documents, tried in the order that decides soonest.

Every rule is a condition in SQL functions.  On a sample of the documents each one is timed and
its rejections are noted; the rule with the most rejections for its cost among the documents
still in question comes first, then the next.  A document's later rules are not evaluated once
one has rejected it.  The order changes how long the rules take, never which documents they keep.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.texts import stored

SAMPLE_ROWS = 2000
TIMED_RUNS = 3

BLANK = r"[\x20\x09-\x0D]"
SYMBOLS = "[#*$%&|<>]"
WINDOW = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20

Rule = Callable[[Column, Column], Column]


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _sum(numbers: Column) -> Column:
    return F.aggregate(numbers, F.lit(0).cast("long"), lambda total, n: total + n)


def words_of(text: Column) -> Column:
    """The words of a text, cut at spaces and the control characters 9 to 13; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), BLANK + "+", -1), "")


def repeated_line_count(text: Column) -> Column:
    """How many lines with a word equal an earlier line of the text."""
    lines = F.filter(F.split(F.coalesce(text, F.lit("")), "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return _named(lines, lambda found: (F.size(found) - F.size(F.array_distinct(found))).cast("long"))


def repeated_word_count(words: Column) -> Column:
    """How many words lie in a window of five words that the text holds twice or more.

    Windows are compared by hash first, and word by word where hashes agree.  Texts whose hashes
    all differ, as most do, are done in one linear pass.
    """

    def same(a: Column, b: Column) -> Column:
        equal = F.when(a["print"] == b["print"], F.slice(words, a["at"] + 1, WINDOW) == F.slice(words, b["at"] + 1, WINDOW))
        return F.coalesce(equal, F.lit(False))

    def covered(places: Column) -> Column:
        return _sum(F.transform(places, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(WINDOW)))))

    def repeated(ranked: Column) -> Column:
        again = F.filter(ranked, lambda one, i: same(one, F.get(ranked, i - 1)) | same(one, F.get(ranked, i + 1)))
        return _named(F.sort_array(F.transform(again, lambda one: one["at"])), covered)

    def count(prints: Column) -> Column:
        ranked = F.sort_array(F.transform(prints, lambda value, at: F.struct(value.alias("print"), at.alias("at"))))
        return F.when(F.size(F.array_distinct(prints)) == F.size(prints), F.lit(0).cast("long")).otherwise(_named(ranked, repeated))

    starts = F.sequence(F.lit(0), F.size(words) - WINDOW)
    prints = F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(WINDOW))))
    return F.when(F.size(words) < WINDOW, F.lit(0).cast("long")).otherwise(_named(prints, count))


def measures(text: Column) -> Column:
    """Counts of a text as a struct: n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words; zeros for null."""

    def counted(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            _sum(F.transform(words, F.length)).alias("word_chars"),
            F.coalesce(F.regexp_count(text, F.lit(SYMBOLS)), F.lit(0)).cast("long").alias("n_symbols"),
            repeated_line_count(text).alias("n_dup_lines"),
            repeated_word_count(words).alias("n_repeat_words"),
        )

    return _named(words_of(text), counted)


def fails_base(measured: Column) -> Column:
    """Whether a text has too few words or too many in repeated windows."""
    return (measured["n_words"] < LEAST_WORDS) | (measured["n_repeat_words"] * 100 > measured["n_words"] * MOST_REPEATED_PERCENT)


def _more(text: Column, pattern: str, than: Column) -> Column:
    """Whether a pattern occurs more often than ``than``."""
    return F.regexp_count(text, F.lit(pattern)) > than


# Conditions on a text that is not null and its number of words, true for a text to reject.
RULES: dict[str, Rule] = {
    "symbols": lambda text, words: _more(text, SYMBOLS, words * 0.1),
    "capitals": lambda text, words: _more(text, r"\p{Lu}{3,}+", words * 0.3),
    "exclamations": lambda text, words: _more(text, "!++", words * 0.1),
    "few letters": lambda text, words: _more(text, r"\s[^\p{L}\s]++(?!\S)", words * 0.4),
    "long words": lambda text, words: F.length(text) > words * 20,
    "repeated lines": lambda text, words: repeated_line_count(text) * 10 > F.regexp_count(text, F.lit("\n")) * 3 + 3,
    "ellipses": lambda text, words: _more(text, r"\.\.\.\s*+(?:\n|$)|\u2026\s*+(?:\n|$)", F.regexp_count(text, F.lit("\n")) * 0.3 + 0.3),
}


def order_rules(documents: DataFrame, rules: dict[str, Rule], sample_rows: int = SAMPLE_ROWS) -> list[str]:
    """Names of the ``rules``, most rejections for their time first, by a random sample of about ``sample_rows`` texts.

    Each rule's rejections count among the sampled texts that the rules before it leave.
    """
    share = min(1.0, sample_rows / max(1, documents.count()))
    sampled = documents.select("text").where("text IS NOT NULL").sample(share, seed=1)
    sample = stored(sampled.select("text", F.size(words_of(F.col("text"))).alias("words")), "rule-sample")
    text_and_words = F.col("text"), F.col("words")

    def seconds(rejects: Column) -> float:
        runs = []
        for _ in range(TIMED_RUNS):
            start = time.perf_counter()
            sample.agg(F.count_if(rejects)).first()
            runs.append(time.perf_counter() - start)
        return min(runs)

    idle = seconds(F.lit(False))
    cost = {name: max(0.001, seconds(rule(*text_and_words)) - idle) for name, rule in rules.items()}
    verdicts = [F.coalesce(rule(*text_and_words), F.lit(False)).alias(f"r{i}") for i, rule in enumerate(rules.values())]
    patterns = sample.select(*verdicts).groupBy(*(f"r{i}" for i in range(len(rules)))).count().collect()
    order, left = [], list(rules)
    while left:
        place = {name: i for i, name in enumerate(rules)}
        best = max(left, key=lambda name: sum(row["count"] for row in patterns if row[place[name]]) / cost[name])
        patterns = [row for row in patterns if not row[place[best]]]
        order.append(best)
        left.remove(best)
    return order


def passes(text: Column, words: Column, rules: list[Rule]) -> Column:
    """Whether no rule rejects a text with so many ``words``; the rules are tried in order, and only until one does.  Null passes none."""
    verdict = F.when(text.isNull(), F.lit(False))
    for rule in rules:
        verdict = verdict.when(F.coalesce(rule(text, words), F.lit(False)), F.lit(False))
    return verdict.otherwise(F.lit(True))
