"""Licence notices and identifier tags in texts.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass over a text's
words.  The expression after a tag, such as ``(MIT OR GPL-2.0-only) AND BSD-3-Clause``, is
put into postfix order by a shunting-yard parser and evaluated to how freely the text may be
reused: ``and`` takes the strictest part, ``or`` the freest, ``with`` an exception loosens.
"""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick

from ledgerlens.llm.texts import per_text

# Phrases that every scan counts, by label.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

# Further notice phrases, by label.
NOTICE_PHRASES = {
    "mit license": "mit",
    "apache license version 2 0": "apache-2.0",
    "apache license 2 0": "apache-2.0",
    "bsd 2 clause": "bsd-2-clause",
    "bsd 3 clause": "bsd-3-clause",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "cc by 4 0": "cc-by-4.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "cc0": "cc0",
    "creative commons zero": "cc0",
    "public domain": "public-domain",
}

TAG = "spdx license identifier"

# How freely a text under a licence may be reused; the longest matching prefix counts.
FREEDOM = {
    "cc0": 1.0, "public-domain": 1.0, "unlicense": 1.0, "mit": 0.9, "apache": 0.9, "bsd": 0.9, "isc": 0.9,
    "cc-by": 0.8, "mpl": 0.6, "lgpl": 0.5, "cc-by-sa": 0.4, "gpl": 0.3, "agpl": 0.2, "cc-by-nd": 0.2, "cc-by-nc": 0.1,
    "reserved": 0.0,
}
UNKNOWN_LICENCE = 0.2

# Identifiers of further licences that look like plain words.
PLAIN_NAMES = {
    "afmparse", "beerware", "curl", "glulxe", "hpnd", "icu", "imagemagick", "intel", "jasper", "json", "libpng", "libtiff", "ncsa",
    "ntp", "openssl", "postgresql", "psfrag", "qhull", "ruby", "sleepycat", "tcl", "vim", "wtfpl", "xinetd", "xnet", "zed", "zlib",
}
EXCEPTION_GAIN = 0.2

_SEPARATORS = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))
_TAGGED = re.compile(rb"spdx-license-identifier:[ \t]*([a-z0-9.+() \t-]+)")
_PARTS = re.compile(r"[()]|[a-z0-9.+-]+")
_BINDING = {"or": 1, "and": 2, "with": 3}


@lru_cache(1)
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in {**BASE_PHRASES, **NOTICE_PHRASES, TAG: ""}:
        automaton.add_word(f" {phrase} ", phrase)
    automaton.make_automaton()
    return automaton


def freedom(licence: str) -> float:
    """The score of one licence name; unknown names count as fairly strict."""
    known = [name for name in FREEDOM if licence.startswith(name)]
    return FREEDOM[max(known, key=len)] if known else UNKNOWN_LICENCE


def _is_prose(parts: list[str]) -> bool:
    """Whether a sentence goes on here: the next word is no known licence and has no digit or hyphen of an identifier."""
    word = next((part for part in parts if part != "("), "")
    return word.isalpha() and word not in _BINDING and word not in FREEDOM and word not in PLAIN_NAMES


def evaluate(expression: str) -> tuple[list[str], float] | None:
    """Licence names and score of a lower-case expression, or None when it is malformed.

    Words after a complete expression (the rest of the sentence) are not read, nor is an ``and``
    or ``or`` that leads on to a plain word: in ``mit and copyright holders`` only ``mit`` counts.
    """
    parts = _PARTS.findall(expression)
    output: list[str] = []
    waiting: list[str] = []
    after_operand = False
    for place, part in enumerate(parts):
        if part in ("and", "or") and after_operand and _is_prose(parts[place + 1 :]):
            break
        if part in _BINDING and after_operand:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[part]:
                output.append(waiting.pop())
            waiting.append(part)
            after_operand = False
        elif part == ")" and after_operand:
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                break
            waiting.pop()
        elif after_operand:
            break
        elif part == "(":
            waiting.append(part)
        elif part in _BINDING or part == ")":
            return None
        else:
            output.append(part)
            after_operand = True
    if not after_operand or "(" in waiting:
        return None
    values: list[tuple[list[str], float]] = []
    for part in output + waiting[::-1]:
        if part not in _BINDING:
            values.append(([part.rstrip(".")], freedom(part)))
            continue
        (right_names, right), (left_names, left) = values.pop(), values.pop()
        if part == "with":  # what follows is an exception, not a licence
            values.append((left_names, min(1.0, left + EXCEPTION_GAIN)))
        else:
            values.append((left_names + right_names, min(left, right) if part == "and" else max(left, right)))
    return values[0]


def find_licences(text: bytes) -> tuple:
    """Word count, base phrase places and labels, all labels, and the reuse score of a text.

    The score is that of the strictest finding, 1 when the text names no licence.
    """
    lowered = text.lower()
    words = lowered.translate(_SEPARATORS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, tagged = [], set(), set(), False
    counted = word = 0
    starts = sorted((end + 1 - len(phrase) - 2, phrase) for end, phrase in _automaton().iter(line))
    for start, phrase in starts:
        if phrase == TAG:
            tagged = True
        elif phrase in BASE_PHRASES:
            word += line.count(" ", counted, start)
            counted = start
            places.append(word)
            base.add(BASE_PHRASES[phrase])
        else:
            labels.add(NOTICE_PHRASES[phrase])
    scores = [freedom(label) for label in labels | base]
    for match in _TAGGED.finditer(lowered) if tagged else ():
        if result := evaluate(match[1].decode()):
            labels.update(result[0])
            scores.append(result[1])
    labels |= base
    ends = (places[0], places[-1]) if places else (None, None)
    return len(words), len(places), *ends, ",".join(sorted(base)), ",".join(sorted(labels)), min(scores, default=1.0)


licence_scan = per_text(
    find_licences, n_words="bigint", n_base="bigint", first_word="bigint", last_word="bigint",
    base_labels="string", labels="string", score="double",
)
