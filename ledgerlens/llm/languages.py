"""Language identification by rank-order n-gram profiles.

A language's profile lists its most frequent letter n-grams (one to three letters, word
edges included) by rank.  A text gets the language whose profile is nearest to the text's
own: for each of the text's frequent n-grams the distance adds how many places it is out of
place, or the profile's length when the profile lacks it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerlens.llm.texts import per_text

PROFILE_SIZE = 400
UNDETERMINED = "und"
_BUCKETS = 1 << 16


@lru_cache(1)
def _letters() -> np.ndarray:
    """Code point to itself for letters, else 0."""
    points = np.arange(0x110000, dtype=np.uint32)
    return np.where(np.fromiter((chr(p).isalpha() for p in range(0x110000)), bool, 0x110000), points, 0).astype(np.uint32)


def ngram_counts(text: bytes) -> np.ndarray:
    """How often each hashed n-gram occurs in the text; an empty array without letters."""
    points = np.frombuffer(text.decode("utf-8", "replace").lower().encode("utf-32-le", "replace"), np.uint32)
    marks = np.concatenate(([0], _letters()[points], [0])).astype(np.uint32)
    marks = marks[np.concatenate(([True], (marks[1:] != 0) | (marks[:-1] != 0)))]
    if marks.size < 3:
        return np.empty(0, np.int64)
    middle = marks[marks != 0] * np.uint32(2654435761)
    pairs = marks[:-1] * np.uint32(2246822519) + marks[1:] * np.uint32(3266489917)
    triples = (pairs[:-1] * np.uint32(668265263) + marks[2:] * np.uint32(374761393))[marks[1:-1] != 0]
    return np.bincount(np.concatenate((middle, pairs, triples)) >> np.uint32(16), minlength=_BUCKETS)


def frequent(counts: np.ndarray, size: int) -> np.ndarray:
    """The most frequent n-grams, most frequent first, ties by n-gram."""
    present = np.flatnonzero(counts)
    keys = counts[present] * _BUCKETS + (_BUCKETS - 1 - present)
    if keys.size > size:
        keys = np.partition(keys, keys.size - size)[-size:]
    return _BUCKETS - 1 - np.sort(keys)[::-1] % _BUCKETS


def learn_profiles(examples: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """Each language's profile from ``examples`` (text, lang); null languages are left out.

    Every task counts its own texts, so the shuffle carries at most one row per task,
    language and n-gram; the driver gets ``size`` rows per language.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        totals: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                counts = ngram_counts(text)
                if counts.size:
                    totals[lang] = totals[lang] + counts if lang in totals else counts
        for lang, counts in totals.items():
            present = np.flatnonzero(counts)
            yield pd.DataFrame({"lang": lang, "ngram": present, "n": counts[present]})

    texts = examples.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", F.col("text").cast("binary").alias("text"))
    counts = texts.mapInPandas(count, "lang string, ngram long, n long").groupBy("lang", "ngram").agg(F.sum("n").alias("n"))
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "ngram")
    top = counts.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["rank"])):
        profiles.setdefault(row["lang"], []).append(row["ngram"])
    return profiles


def language_of(profiles: dict[str, list[int]], size: int = PROFILE_SIZE) -> Callable[[Column], Column]:
    """A column function giving ``lang_pred`` and ``score`` for a text.

    ``score`` is the runner-up's share of the two smallest distances, 0.5 for a tie and near
    1 for a clear case.  Texts that are null or have no letters get ``und`` and 0; equal
    distances go to the first language by name.
    """
    names = sorted(profiles)
    places = np.full((len(names), _BUCKETS), size, np.int16)
    for row, name in enumerate(names):
        places[row, profiles[name]] = np.arange(len(profiles[name]))

    def identify(text: bytes) -> tuple[str, float]:
        counts = ngram_counts(text)
        if not counts.size or not names:
            return UNDETERMINED, 0.0
        own = frequent(counts, size)
        found = places[:, own].astype(np.int64)
        distances = np.where(found == size, size, np.abs(found - np.arange(own.size))).sum(axis=1)
        best = int(distances.argmin())
        other = np.delete(distances, best).min() if len(names) > 1 else size * own.size
        return names[best], float(other / max(1, other + distances[best]))

    return per_text(identify, lang_pred="string", score="double")
