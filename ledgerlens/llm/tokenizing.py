"""Token ids of whole texts, with a cache of encoded words.

Texts are cut at single spaces and each different word of some thousand texts is looked up
once: both pre-tokenizers that the vocabulary files use always cut between a visible character
and the white space after it, so the ids of the parts are the ids of the text.  The letters of
new words go to the tokenizer's model directly where only punctuation or a line end follows
them, since both pre-tokenizers keep letters together and cut before and after such marks.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import islice

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHED_WORDS = 1_000_000  # about 170 MB in each Python worker
NEW_WORDS = 10_000  # encoded together
TEXT_BYTES = 1 << 23  # of texts whose words are looked up together
LETTERS_END = 0x530  # Latin, Greek and Cyrillic letters, none of which combine with the next

_SINGLE = re.compile(r"(?<=\S) ")
_SPACE_RUN = r" ([\t-\r\x1c-\x1f\x{85}\p{Z}]|$)"  # several spaces in a row can form one token
_MARKS = r"[!-&(-/:-@\[-`{}~]{0,3}"  # neither an apostrophe nor a bar: pieces such as 's and <|endoftext|> hold letters too


class TextEncoder:
    """Encodes texts with one tokenizer; ids come as little-endian unsigned 32-bit integers."""

    def __init__(self, vocabulary: str, cached_words: int = CACHED_WORDS) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._cached_words = cached_words
        self._words: dict[str, bytes] = {}
        self._opening = self._pieces(" a")[0][:-1]  # how a word's first piece shows the space before it
        pieces = {letter: self._pieces(letter) for letter in map(chr, range(LETTERS_END)) if letter.isalpha()}
        self._letters = {ord(letter): own[0] for letter, own in pieces.items() if len(own) == 1}
        letters = "".join(map(chr, self._letters))
        self._simple_word = re.compile(f"([{letters}]+)({_MARKS}\n?)(?:([{letters}]+)({_MARKS}))?").fullmatch
        self._mark_ids = lru_cache(None)(lambda marks: self._ids([marks])[0])

    def encode(self, text: str) -> bytes:
        return next(self.encode_all(pa.array([text], pa.string())))

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """The ids of each text, in order; there must be no nulls."""
        rows = max(1, len(texts) * TEXT_BYTES // max(1, texts.nbytes))
        for start in range(0, len(texts), rows):
            encoded = self._encode_together(texts.slice(start, rows))
            pa.default_memory_pool().release_unused()  # or reused workers keep it through later stages
            yield from encoded

    def _encode_together(self, texts: pa.Array) -> list[bytes]:
        runs = pc.match_substring_regex(texts, _SPACE_RUN)
        spaced = [_SINGLE.split(text) for text in texts.filter(runs).to_pylist()]
        plain = self._joined(pc.split_pattern(texts.filter(pc.invert(runs)), " "))
        careful = self._joined(pa.array(spaced, pa.list_(pa.string())))
        return [next(careful if has_run else plain) for has_run in runs.to_pylist()]

    def _joined(self, texts: pa.ListArray) -> Iterator[bytes]:
        """Ids of texts given as their first part and the others, each without the space before it."""
        if not len(texts):
            return
        words = texts.flatten().dictionary_encode()
        starts = texts.offsets.to_numpy() - texts.offsets[0].as_py()
        firsts = self._ids(words.take(pa.array(starts[:-1])).dictionary_decode().to_pylist())
        places = words.indices.to_numpy().copy()
        places[starts[:-1]] = len(words.dictionary) + np.arange(len(texts))
        known = pa.array(self._known(words.dictionary.to_pylist()) + firsts, pa.large_binary())
        ids = known.take(pa.array(places))
        _, ends, data = ids.buffers()
        ends = np.frombuffer(ends, np.int64)[starts].tolist()
        for start, end in zip(ends, ends[1:]):
            yield data[start:end].to_pybytes() if end > start else b""

    def _known(self, words: list[str]) -> list[bytes]:
        """Ids of each of some different words with a space before it."""
        found = list(map(self._words.get, words))
        missing = [place for place, ids in enumerate(found) if ids is None]
        for start in range(0, len(missing), NEW_WORDS):
            places = missing[start : start + NEW_WORDS]
            new = self._new_words([words[place] for place in places])
            self._words.update(islice(new.items(), max(0, self._cached_words - len(self._words))))
            for place in places:
                found[place] = new[words[place]]
        return found

    def _new_words(self, words: list[str]) -> dict[str, bytes]:
        found, others = {}, []
        for word in words:
            simple = self._simple_word(word)
            if simple:
                first, marks, second, last = simple.groups()
                bare = self._words.get(first) or found.get(first)  # often seen without marks before
                found[word] = (bare or self._letter_ids(first, self._opening)) + self._mark_ids(marks)
                if second:
                    found[word] += self._letter_ids(second) + self._mark_ids(last)
            else:
                others.append(word)
        return found | dict(zip(others, self._ids([" " + word for word in others])))

    def _letter_ids(self, letters: str, opening: str = "") -> bytes:
        tokens = self._tokenizer.model.tokenize(opening + letters.translate(self._letters))
        return array("I", [token.id for token in tokens]).tobytes()

    def _pieces(self, text: str) -> list[str]:
        """What the tokenizer's model gets to see of a text."""
        normalizer = self._tokenizer.normalizer
        text = normalizer.normalize_str(text) if normalizer else text
        return [piece for piece, _ in self._tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _ids(self, parts: list[str]) -> list[bytes]:
        encodings = self._tokenizer.encode_batch_fast(parts, add_special_tokens=False)
        return [array("I", encoding.ids).tobytes() for encoding in encodings]


@lru_cache(2)
def encoder(vocabulary: str, cached_words: int = CACHED_WORDS) -> TextEncoder:
    """The worker's encoder for a tokenizer file's content."""
    return TextEncoder(vocabulary, cached_words)


def read_vocabulary(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file in ``folder`` (default: the one TOKENIZER_DIR names)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()
