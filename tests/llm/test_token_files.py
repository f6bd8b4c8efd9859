from dataclasses import replace
from types import SimpleNamespace
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm import rans
from ledgerlens.llm.token_files import BLOCK_TOKENS, read_documents, read_tokens, write_tokens
from ledgerlens.llm.tokenizing import TextEncoder, read_vocabulary

SPACED = ["a  b", " a", "a \n b", "a\n\nb  ", "x\xa0 \ny", "it's  they'll", "a <|endoftext|> b", "é  ü", "\x1c a\x1c b", "", " ", "tab\t x", "one two one two"]

MARKED = ["a|b a | b", "x,\nDe. y\nZ z\n\nQ q.\n\n w&&& a_b_ c\n d", "b...c b....c b.... it.\ns a,\n's we'll.", "x<|endoftext|>y, z", "Привет, мир! ΣΑΣ İstanbul ŉa ß", "한글 e\u0301a ae\u0301, \u212b"]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_cache_changes_no_ids(name, odd_documents):
    vocabulary = read_vocabulary(name)
    plain, cached = Tokenizer.from_str(vocabulary), TextEncoder(vocabulary)
    for text in SPACED + MARKED + [row["text"] or "" for row in odd_documents.collect()]:
        expected = plain.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(cached.encode(text), np.uint32).tolist() == expected, repr(text)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_each_word_of_many_texts_is_encoded_once(name, monkeypatch):
    """New words cost most, and a full cache must not make the words of later texts new again and again."""
    vocabulary = read_vocabulary(name)
    plain, cached, asked = Tokenizer.from_str(vocabulary), TextEncoder(vocabulary, cached_words=2), []
    new_words = cached._new_words
    monkeypatch.setattr(cached, "_new_words", lambda words: asked.extend(words) or new_words(words))
    texts = SPACED + MARKED + ["so many words, so few of them new"] * 50
    for text, ids in zip(texts, cached.encode_all(pa.array(texts)), strict=True):
        assert np.frombuffer(ids, np.uint32).tolist() == plain.encode(text, add_special_tokens=False).ids, repr(text)
    assert asked.count("many") == 1 and len(cached._words) == 2


def test_a_worker_keeps_no_memory_of_encoded_texts(monkeypatch):
    """Reused workers run later stages too, where what Arrow holds back would count."""
    released, pool = [], pa.default_memory_pool()
    monkeypatch.setattr(pa, "default_memory_pool", lambda: SimpleNamespace(release_unused=lambda: released.append(pool.bytes_allocated())))
    texts, before = pa.array(["so many words, so few of them new " * 100] * 3000), pool.bytes_allocated()
    assert len(list(TextEncoder(read_vocabulary("byte_bpe_50k.json")).encode_all(texts))) == 3000
    assert len(released) > 1 and max(released) < before + texts.nbytes + 100_000


@pytest.mark.parametrize("size", [0, 1, 63, 1000, 300_000, 2_200_000])
def test_coder_round_trip(size):
    symbols = np.minimum(np.random.default_rng(size).geometric(0.01, size), 5000)
    table = rans.FrequencyTable(np.bincount(symbols, minlength=5001))
    block = rans.encode(symbols, table)
    assert (rans.decode(block, table) == symbols).all()
    for start, end in ((0, size // 3), (size // 3, size // 2), (size // 2, size // 2 + 1), (size - 1, size)):
        if 0 <= start < end <= size:
            assert (rans.decode(block, table, start, end) == symbols[start:end]).all()
    if size > 100_000:
        shares = np.bincount(symbols) / size
        entropy = -(shares[shares > 0] * np.log2(shares[shares > 0])).sum()
        assert len(block.words) * 8 < size * entropy * 1.02


def test_a_document_is_decoded_from_the_middle_of_a_block():
    """Damage before the last checkpoint in front of a document does not reach it."""
    symbols = np.random.default_rng(1).integers(0, 900, BLOCK_TOKENS)
    table = rans.FrequencyTable(np.bincount(symbols))
    block = rans.encode(symbols, table)
    positions = np.frombuffer(block.positions, np.uint32)
    assert len(positions) >= 4 and len(block.states) < len(block.words) / 10
    damaged = replace(block, words=bytes(4 * int(positions[2])) + block.words[4 * int(positions[2]) :])
    start = BLOCK_TOKENS // 2 + 5000
    assert (rans.decode(damaged, table, start, start + 700) == symbols[start : start + 700]).all()
    assert (rans.decode(damaged, table, 0, 5000) != symbols[:5000]).any()


def test_files_give_back_every_document(spark, odd_documents, no_documents, tmp_path):
    vocabulary = read_vocabulary("byte_bpe_50k.json")
    write_tokens(odd_documents, str(tmp_path / "odd"), vocabulary, block_tokens=500)
    rows = sorted(read_tokens(spark, str(tmp_path / "odd")).collect(), key=lambda row: row["start"])
    plain, start = Tokenizer.from_str(vocabulary), 0
    expected = sorted(odd_documents.collect(), key=lambda row: (row["doc_id"] is not None, row["doc_id"] or 0))
    assert len(rows) == len(expected)
    for row, source in zip(rows, expected):
        ids = np.array([*plain.encode(source["text"] or "", add_special_tokens=False).ids, 0], np.uint32)
        assert (row["doc_id"], row["start"], row["n_tokens"]) == (source["doc_id"], start, ids.size)
        assert crc32(row["ids"]) == crc32(ids.tobytes())
        start += ids.size
    some = read_documents(spark, str(tmp_path / "odd"), [1, 6, 9, 77]).collect()
    assert sorted(map(tuple, some)) == sorted((row["doc_id"], row["ids"]) for row in rows if row["doc_id"] in (1, 6, 9))
    write_tokens(no_documents, str(tmp_path / "none"), vocabulary)
    assert read_tokens(spark, str(tmp_path / "none")).count() == 0
