from zlib import crc32

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from ledgerlens.llm import packing, queries
from ledgerlens.llm.packing import BATCH_BYTES, cut_batches, first_fit, pack_documents
from ledgerlens.llm.tokenizing import encoder, read_vocabulary


def test_first_fit_by_plain_search():
    random = np.random.default_rng(3)
    for size in (0, 1, 2, 7, 200):
        lengths = random.integers(1, 101, size)
        room: dict[int, int] = {}
        expected = {}
        for piece in sorted(range(size), key=lambda i: -lengths[i]):
            place = next(i for i in range(size) if room.get(i, 100) >= lengths[piece])
            room[place] = room.get(place, 100) - lengths[piece]
            expected[piece] = place
        assert first_fit(lengths, 100).tolist() == [expected[i] for i in range(size)]


def check(rows, length):
    sequences = {}
    for row in rows:
        sequences.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
    for pieces in sequences.values():
        end = 0
        for offset, size in sorted(pieces):
            assert offset == end
            end += size
        assert end <= length
    return sequences


def test_every_id_lies_in_one_piece(spark, odd_documents, no_documents):
    vocabulary = read_vocabulary("word_bpe_49k.json")
    rows = pack_documents(odd_documents, vocabulary, length=64, group_documents=3, with_ids=True).collect()
    check(rows, 64)
    plain = Tokenizer.from_str(vocabulary)
    for source in odd_documents.distinct().collect():
        ids = np.array([*plain.encode(source["text"] or "", add_special_tokens=False).ids, 1], np.uint32)
        own = [row for row in rows if row["doc_id"] == source["doc_id"]]
        copies = 2 if source["doc_id"] == 5 else 1
        assert sum(row["length"] for row in own) == copies * ids.size
        for row in own:
            piece = ids[row["start"] : row["start"] + row["length"]].tobytes()
            assert (bytes(row["ids"]), row["ids_crc32"], row["doc_tokens"]) == (piece, crc32(piece), ids.size)
    assert pack_documents(no_documents, vocabulary).count() == 0


def test_many_texts_leave_a_worker_in_small_batches():
    """The ids of all texts that Spark hands over at once need not fit in memory together."""
    texts = pa.RecordBatch.from_pydict({"doc_id": range(3000), "text": ["one two three four " * 250] * 3000})
    sizes = [(batch.num_rows, batch.nbytes) for batch in cut_batches(iter([texts]), read_vocabulary("word_bpe_49k.json"), 2048, 1, True)]
    assert sum(rows for rows, _ in sizes) == 3000 and len(sizes) > 2
    assert max(size for _, size in sizes) < 1.1 * BATCH_BYTES


def test_little_padding(spark, sf_dir):
    rows = queries.packed_sequences(spark, sf_dir).collect()
    sequences = check(rows, 2048)
    assert sum(row["length"] for row in rows) / (2048 * len(sequences)) > 0.98


def test_a_worker_keeps_only_so_many_words(monkeypatch):
    """Workers stay alive after packing, and later stages need the memory."""
    monkeypatch.setattr(packing, "CACHED_WORDS", 3)
    vocabulary = read_vocabulary("word_bpe_49k.json")
    texts = pa.RecordBatch.from_pydict({"doc_id": [1], "text": ["one two three four five six seven"]})
    assert len(list(cut_batches(iter([texts]), vocabulary, 2048, 1, False))) == 1
    assert len(encoder(vocabulary, 3)._words) == 3
