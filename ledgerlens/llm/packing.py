"""Packing of tokenized documents into fixed-length training sequences.

A document is cut into full sequences and one remainder.  Pieces are dealt at random to
groups of a bounded size, and each group is packed by first-fit decreasing: pieces from long
to short, each into the first sequence with room.  A tournament tree over the sequences'
free room finds that sequence in logarithmic time.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm.tokenizing import encoder

SEQUENCE_LENGTH = 2048
END_ID = 1
GROUP_DOCUMENTS = 4096
GROUP_BYTES = 1 << 26  # of text, so that long documents make smaller groups
CACHED_WORDS = 500_000  # half of what token files use: 3 % more time, but 65 MB less in each Python worker
BATCH_BYTES = 1 << 22  # of ids that leave a Python worker together

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"


def cut_documents(documents: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, with_ids: bool = False) -> DataFrame:
    """Pieces of at most ``length`` ids of every document, the end id included.

    ``with_ids`` adds the ids themselves as little-endian unsigned 32-bit integers in ``ids``.
    """
    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(lambda batches: cut_batches(batches, vocabulary, length, end_id, with_ids), PIECES + ", ids binary" * with_ids)


def cut_batches(batches: Iterator[pa.RecordBatch], vocabulary: str, length: int, end_id: int, with_ids: bool) -> Iterator[pa.RecordBatch]:
    """The pieces of batches of texts, in batches of about ``BATCH_BYTES`` of ids however many texts come at once."""
    end, encode_all = end_id.to_bytes(4, "little"), encoder(vocabulary, CACHED_WORDS).encode_all
    names = [part.split()[0] for part in PIECES.split(", ")] + ["ids"] * with_ids
    types = [pa.int64()] * 5 + [pa.binary()]

    def record_batch() -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)][: len(names)], names)

    rows, size = [], 0
    for batch in batches:
        for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_all(batch["text"])):
            ids += end
            total = len(ids) // 4
            for start in range(0, total, length):
                piece = ids[4 * start : 4 * (start + length)]
                rows.append((doc_id, start, len(piece) // 4, crc32(piece), total, piece if with_ids else None))
                size += len(piece)
                if size >= BATCH_BYTES:
                    yield record_batch()
                    rows, size = [], 0
    if rows:
        yield record_batch()


def first_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each piece: longest first, each into the first bin with room for it."""
    leaves = 1 << max(0, int(lengths.size - 1).bit_length())
    room = [capacity] * (2 * leaves)  # each node holds the most room below it
    bins = np.empty(lengths.size, np.int64)
    for piece in np.argsort(-lengths, kind="stable").tolist():
        need, node = int(lengths[piece]), 1
        while node < leaves:
            node *= 2
            if room[node] < need:
                node += 1
        bins[piece] = node - leaves
        room[node] -= need
        while node > 1:
            node //= 2
            room[node] = max(room[2 * node], room[2 * node + 1])
    return bins


def pack_documents(documents: DataFrame, vocabulary: str, length: int = SEQUENCE_LENGTH, end_id: int = END_ID, group_documents: int = GROUP_DOCUMENTS, with_ids: bool = False) -> DataFrame:
    """Every piece of every document with its sequence and its place there.

    Columns: those of ``cut_documents``, ``sequence_id`` and ``offset``.  Sequences hold at most
    ``length`` ids, gapless from offset 0.  A null or empty text is its end id alone; repeated
    rows are packed as often as they occur; an empty table gives no rows.
    """
    size = documents.agg(F.count(F.lit(1)).alias("documents"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0)).alias("bytes")).first()
    groups = max(1, -(-size["documents"] // group_documents), -(-size["bytes"] // GROUP_BYTES))
    pieces = cut_documents(documents, vocabulary, length, end_id, with_ids)
    # Row numbers spread repeated rows over groups and are the same when a task runs again.
    grouped = pieces.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id(), "ids_crc32"), F.lit(groups)))

    def pack(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=[False, True, True, True])
        bins = first_fit(group["length"].to_numpy(), length)
        before = group["length"].groupby(bins).cumsum() - group["length"]
        return group.assign(sequence_id=group["group"] * (1 << 32) + bins, offset=before).drop(columns="group")

    schema = PIECES + ", ids binary" * with_ids + ", sequence_id long, offset long"
    return grouped.groupBy("group").applyInPandas(pack, schema)
