"""Personal data in texts, by weak supervision and with SQL functions only.

Patterns give candidate spans.  Three labelers vote on each: one on its exact shape, one by
lists of known values, one by the words before it.  Expectation-maximisation estimates how
reliable each labeler is, without any true labels, and its posteriors train a logistic
classifier of spans over the votes.

Spans of the base kinds (email, ip, card, phone) pass fixed checks and always stay; spans of
the further kinds stay when the classifier accepts them.  Positions count code points, the
end exclusive.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The patterns never go back into a run of characters that failed once (possessive repeats,
# and a start only at a run's first character or where the last match ended).
_MAIL, _KEY = "[A-Za-z0-9._%+-]", "[A-Za-z0-9_/+-]"
PATTERNS = {
    "email": rf"(?:\G|(?<!{_MAIL})){_MAIL}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
    "secret": rf"(?<!{_KEY})(?=[A-Za-z_/+-]*+[0-9]){_KEY}{{20,}}+={{0,2}}+",
    "iban": r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){3,7}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "ssn": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
}
BASE_KINDS = ("email", "ip", "card", "phone")

# Shapes that a true value usually has.
SHAPES = {
    "email": r"^[A-Za-z0-9][^@]*@.*\.[A-Za-z]{2,}$",
    "ip": r"^[1-9]",
    "card": r"^[3-6]",
    "phone": r"^\+[0-9]{1,3}[ (.-]",
    "secret": r"^(?:[0-9a-f]{32,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9])[A-Za-z0-9+=]{20,}|[A-Z0-9]{20,})$",
    "iban": r"^(?:[A-Z0-9]{4} )+|^[A-Z0-9]+$",
    "ssn": r"^(?!000|666|9)[0-9]{3}-(?!00)[0-9]{2}-(?!0000)",
}

# Known values: top-level domains, public networks, card issuers, dialling codes, key prefixes, countries.
LISTED = {
    "email": r"\.(?:com|org|net|edu|gov|info|io|de|fr|es|it|nl|uk|eu)$",
    "ip": r"^(?!0\.|10\.|127\.|169\.254\.|192\.168\.|172\.(?:1[6-9]|2[0-9]|3[01])\.|2(?:2[4-9]|[3-5][0-9])\.)",
    "card": r"^(?:4|5[1-5]|2[2-7]|3[47]|6011|65)",
    "phone": r"^\+(?:1|7|2[07]|3[0-469]|4[0-13-9]|5[1-8]|6[0-6]|8[1246]|9[0-58])",
    "secret": r"^(?:sk-|pk_|ghp_|xox|AKIA|eyJ|[0-9a-f]{32}$|[0-9a-f]{40}$|[0-9a-f]{64}$)",
    "iban": r"^(?:AT|BE|CH|DE|DK|ES|FI|FR|GB|IE|IT|LU|NL|NO|PL|PT|SE)",
    "ssn": r"^(?!123-45-6789|078-05-1120)",
}

# Words before a span that speak for its kind, and those that speak for a harmless number.
CONTEXTS = {
    "email": r"mail|contact|write to",
    "ip": r"\bip\b|address|host|server",
    "card": r"card|visa|credit|payment",
    "phone": r"phone|call|\btel|mobile|fax",
    "secret": r"(?:key|token|secret|passw(?:or)?d|bearer|auth)\W{0,6}$",
    "iban": r"iban|account|bank",
    "ssn": r"social|\bssn\b",
}
HARMLESS = r"(?:version|release|isbn|issn|commit|sha1|sha256|md5|checksum|order|part no|figure)\W{0,4}$"
CONTEXT_LENGTH = 32

SPANS = "array<struct<start:int,rank:int,end:int,kind:string,shape:int,listed:int,context:int>>"
BLOCK = 256  # characters in the blocks that pieces of a text are taken from

EM_ROUNDS = 30
CLASSIFIER_STEPS = 300
WEIGHT_DECAY = 0.01


def _luhn(digits: Column) -> Column:
    def doubled(place: Column) -> Column:
        digit = F.substring(digits, F.length(digits) - place + F.lit(1), F.lit(1)).cast("int")
        return F.when(place % 2 == 1, digit).otherwise(digit * 2 - F.when(digit > 4, 9).otherwise(0))

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, place: total + doubled(place)) % 10 == 0


def _valid(kind: str, value: Column) -> Column:
    """The fixed checks of the base kinds; other kinds are left to the classifier."""
    digits = F.regexp_replace(value, "[^0-9]", "")
    if kind == "ip":
        return value.rlike(r"^(?:0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9])(?:\.|$)){4}$")
    if kind == "card":
        return F.length(digits).between(14, 19) & F.when(F.length(digits).between(14, 19), _luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits).between(10, 15)
    return F.lit(True)


def _votes(kind: str, value: Column, before: Column) -> list[Column]:
    """Votes of the three labelers: 1 for personal data, -1 against, 0 for no opinion."""
    return [
        F.when(value.rlike(SHAPES[kind]), 1).otherwise(-1).alias("shape"),
        F.when(value.rlike(LISTED[kind]), 1).otherwise(-1).alias("listed"),
        F.when(before.rlike(CONTEXTS[kind]), 1).when(before.rlike(HARMLESS), -1).otherwise(0).alias("context"),
    ]


def _named(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.transform(F.array(value), use)[0]


def _running(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Each number combined (summed, or the greatest) with all before it, in about log n passes over the array."""

    def reach_back(done: Column, power: Column) -> Column:
        return F.transform(done, lambda n, i: combine(n, F.coalesce(F.get(done, i - F.pow(F.lit(2), power).cast("int")), F.lit(0))))

    powers = F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers) + F.lit(1))).cast("int"))
    return F.aggregate(powers, numbers, reach_back)


def _of_kind(text: Column, rank: int, kind: str) -> Column:
    """Candidates of one kind: places follow from the lengths of the matches and of the gaps between them."""
    pattern = PATTERNS[kind]

    def placed(parts: Column) -> Column:
        ends = _running(F.transform(parts, lambda part: F.length(part["gap"]) + F.length(part["value"])), lambda a, b: a + b)
        spans = F.zip_with(parts, ends, lambda part, end: F.struct(part["gap"].alias("gap"), part["value"].alias("value"), end.alias("end")))
        return F.transform(F.filter(spans, lambda span: _valid(kind, span["value"])), voted)

    def voted(span: Column) -> Column:
        before = F.lower(F.right(span["gap"], F.lit(CONTEXT_LENGTH)))
        start = span["end"] - F.length(span["value"])
        return F.struct(start.alias("start"), F.lit(rank).alias("rank"), span["end"].alias("end"), F.lit(kind).alias("kind"), *_votes(kind, span["value"], before))

    def found(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(matches))
        parts = F.zip_with(matches, gaps, lambda value, gap: F.struct(value.alias("value"), gap.alias("gap")))
        spans = _named(parts, placed)
        return F.when(F.size(matches) > 0, spans).otherwise(F.array().cast(SPANS))

    return _named(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), found)


def candidates(text: Column) -> Column:
    """All candidate spans of a text with their votes, by start and kind; null counts as empty."""
    whole = F.coalesce(text, F.lit(""))
    return F.sort_array(F.concat(*(_of_kind(whole, rank, kind) for rank, kind in enumerate(PATTERNS))))


@dataclass(frozen=True)
class SpanClassifier:
    """Logistic weights of the votes, shared by all kinds so that common ones teach rare ones."""

    votes: dict[str, float]
    bias: float

    def probability(self, span: Column) -> Column:
        total = sum((span[name] * F.lit(weight) for name, weight in self.votes.items()), F.lit(self.bias))
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-total))


LABELERS = ("shape", "listed", "context")


def fit(found: DataFrame) -> SpanClassifier:
    """Learn from the candidates of all texts (column ``candidates``).

    Spark counts the combinations of kind and votes, at most 84 rows; the estimates are
    computed from these.
    """
    spans = found.select(F.explode("candidates").alias("span")).select("span.kind", *(f"span.{name}" for name in LABELERS))
    patterns = [(row["kind"], [row[name] for name in LABELERS], row["count"]) for row in spans.groupBy("kind", *LABELERS).count().collect()]
    return _train_classifier(patterns, _estimate(patterns))


def _estimate(patterns: list[tuple[str, list[int], int]]) -> list[float]:
    """Posterior of each vote pattern, by expectation-maximisation over labelers' reliabilities.

    A labeler that votes is right with its own probability, whatever the kind.
    """
    prior, right = dict.fromkeys(PATTERNS, 0.5), dict.fromkeys(LABELERS, 0.7)
    posteriors: list[float] = []
    for _ in range(EM_ROUNDS):
        posteriors = []
        for kind, votes, _n in patterns:
            yes, no = prior[kind], 1 - prior[kind]
            for name, vote in zip(LABELERS, votes):
                if vote:
                    yes, no = (yes * right[name], no * (1 - right[name])) if vote > 0 else (yes * (1 - right[name]), no * right[name])
            posteriors.append(yes / (yes + no))
        for kind in prior:
            own = [(p, n) for p, (k, _v, n) in zip(posteriors, patterns) if k == kind]
            prior[kind] = (1 + sum(p * n for p, n in own)) / (2 + sum(n for _p, n in own))
        for place, name in enumerate(LABELERS):
            cast = [(p if votes[place] > 0 else 1 - p, n) for p, (_k, votes, n) in zip(posteriors, patterns) if votes[place]]
            right[name] = (7 + sum(p * n for p, n in cast)) / (10 + sum(n for _p, n in cast))
    return posteriors


def _train_classifier(patterns: list[tuple[str, list[int], int]], posteriors: list[float]) -> SpanClassifier:
    """Logistic regression on the posteriors, each vote pattern weighted by the root of its count."""
    votes, bias = {name: 1.0 for name in LABELERS}, 0.0
    total = sum(math.sqrt(n) for _k, _v, n in patterns) or 1.0
    for _ in range(CLASSIFIER_STEPS):
        steps, bias_step = {name: -WEIGHT_DECAY * weight for name, weight in votes.items()}, -WEIGHT_DECAY * bias
        for (_kind, cast, n), target in zip(patterns, posteriors):
            logit = bias + sum(votes[name] * vote for name, vote in zip(LABELERS, cast))
            error = (target - 1 / (1 + math.exp(-logit))) * math.sqrt(n) / total
            bias_step += error
            for name, vote in zip(LABELERS, cast):
                steps[name] += error * vote
        votes, bias = {name: weight + steps[name] for name, weight in votes.items()}, bias + bias_step
    return SpanClassifier(votes, bias)


def accepted(spans: Column, classifier: SpanClassifier) -> Column:
    """Base spans and the further ones that the classifier takes for personal data.

    A word for something harmless right before a span, such as 'commit', overrules the classifier.
    """
    return F.filter(spans, lambda span: span["kind"].isin(*BASE_KINDS) | (classifier.probability(span) >= 0.5) & (span["context"] >= 0))


def redactor(classifier: SpanClassifier) -> Callable[[Column], Column]:
    """A column function that puts ``[KIND]`` in place of each span of a text; null stays null.

    Where spans overlap, a later one covers what the earlier ones leave of it.
    """

    def redact(text: Column) -> Column:
        def piece(blocks: Column, start: Column, end: Column) -> Column:
            """A part of the text, from the blocks that hold it: ``substring`` would count from the text's first character."""
            first = F.floor(start / BLOCK).cast("int")
            held = F.slice(blocks, first + 1, F.ceil(end / BLOCK).cast("int") - first)
            return F.when(end > start, F.substring(F.array_join(held, ""), start - first * BLOCK + 1, end - start)).otherwise("")

        def with_spans(spans: Column) -> Column:
            ends = _running(F.transform(spans, lambda span: span["end"]), lambda a, b: F.greatest(a, b))
            return F.when(F.size(spans) == 0, text).otherwise(_named(ends, lambda done: _named(F.regexp_extract_all(text, F.lit(f"(?s).{{1,{BLOCK}}}+"), F.lit(0)), lambda blocks: replaced(spans, done, blocks))))

        def replaced(spans: Column, done: Column, blocks: Column) -> Column:
            def named(span: Column, i: Column) -> Column:
                at = F.coalesce(F.get(done, i - 1), F.lit(0))
                return F.when(span["end"] > at, F.concat(piece(blocks, at, span["start"]), F.lit("["), F.upper(span["kind"]), F.lit("]"))).otherwise("")

            return F.concat(F.array_join(F.transform(spans, named), ""), piece(blocks, F.element_at(done, -1), F.length(text)))

        return F.when(text.isNotNull(), _named(accepted(candidates(text), classifier), with_spans))

    return redact
