"""Token files: the corpus as one stream of token ids in document order, entropy-coded.

A token folder holds Parquet files in two parts.  ``blocks`` has one row per independently
coded block of whole documents: the documents' ids and lengths, the coded words, the lanes'
states at each checkpoint, and a checksum.  ``frequencies`` has the one frequency table that
all blocks share.  Any block can be decoded alone, and from any of its checkpoints.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import rans
from ledgerlens.llm.texts import stored, sum_vectors
from ledgerlens.llm.tokenizing import encoder

END_ID = 0
BLOCK_TOKENS = 1 << 19

_RAW = "part int, part_start long, doc_ids array<long>, lengths array<long>, ids binary"
_CODED = (
    "part int, part_start long, doc_ids array<long>, lengths array<long>, tokens long, lanes int, "
    "words binary, states binary, positions binary, ids_crc32 long"
)
_DECODED = "part int, doc_id long, part_start long, n_tokens long, ids binary"


def _tokenize(documents: DataFrame, vocabulary: str, end_id: int, block_tokens: int, id_type: type) -> DataFrame:
    """Blocks of whole documents in ascending doc_id order, ids as integers of ``id_type``."""
    end = end_id.to_bytes(4, "little")

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode_all = encoder(vocabulary).encode_all
        part, start, doc_ids, texts, size = TaskContext.get().partitionId(), 0, [], [], 0

        def block() -> pa.RecordBatch:
            ids = np.frombuffer(b"".join(texts), np.uint32).astype(id_type).tobytes()
            rows = [{"part": part, "part_start": start, "doc_ids": doc_ids, "lengths": [len(ids) // 4 for ids in texts], "ids": ids}]
            return pa.RecordBatch.from_pylist(rows, schema)

        longs = pa.list_(pa.int64())
        schema = pa.schema([("part", pa.int32()), ("part_start", pa.int64()), ("doc_ids", longs), ("lengths", longs), ("ids", pa.binary())])
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), encode_all(batch["text"])):
                doc_ids.append(doc_id)
                texts.append(ids + end)
                size += len(texts[-1]) // 4
                if size >= block_tokens:
                    yield block()
                    start, doc_ids, texts, size = start + size, [], [], 0
        if doc_ids:
            yield block()

    texts = documents.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    # The row number splits a repeated doc_id over partitions.
    ordered = texts.withColumn("row", F.monotonically_increasing_id()).repartitionByRange("doc_id", "row").sortWithinPartitions("doc_id", "row")
    return ordered.select("doc_id", "text").mapInArrow(blocks, _RAW)


def count_symbols(blocks: DataFrame, symbols: int, id_type: type) -> np.ndarray:
    """How often each token id occurs in all blocks."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(symbols)
        for batch in batches:
            for ids in batch["ids"]:
                total += np.bincount(np.frombuffer(ids, id_type), minlength=symbols)
        yield pd.DataFrame({"vector": [total.tobytes()]})

    return sum_vectors(blocks.select("ids").mapInPandas(count, "vector binary"))


def write_tokens(documents: DataFrame, folder: str, vocabulary: str, end_id: int = END_ID, block_tokens: int = BLOCK_TOKENS) -> None:
    """Tokenize every text, end each document with ``end_id``, and write a token folder.

    Null texts count as empty, so each document has at least its end id.  Repeated rows are
    written as often as they occur; documents with a null doc_id come first.
    """
    spark = documents.sparkSession
    symbols = _symbol_count(vocabulary, end_id)
    id_type = np.uint16 if symbols <= 1 << 16 else np.uint32
    raw = stored(_tokenize(documents, vocabulary, end_id, block_tokens, id_type), "tokens")
    counts = count_symbols(raw, symbols, id_type)
    counts = np.zeros(1) if counts is None else counts
    present = np.flatnonzero(counts)
    rows = [(int(symbol), int(counts[symbol])) for symbol in present]
    spark.createDataFrame(rows, "symbol long, n long").coalesce(1).write.parquet(f"{folder}/frequencies")
    table = rans.FrequencyTable(counts)

    def code(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = np.frombuffer(row.ids, id_type).astype(np.uint32)
                block = rans.encode(ids, table)
                values = (row.part, row.part_start, row.doc_ids, row.lengths, block.symbols, block.lanes, block.words, block.states, block.positions, crc32(ids))
                yield pd.DataFrame([values], columns=[name.split()[0] for name in _CODED.split(", ")])

    raw.mapInPandas(code, _CODED).write.option("compression", "none").parquet(f"{folder}/blocks")


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Every document of a token folder: doc_id, start, n_tokens and its ids.

    ``start`` counts the ids of all documents before it; ``ids`` are little-endian unsigned
    32-bit integers.  A block that fails its checksum stops the read.
    """
    blocks = spark.read.schema(_CODED).parquet(f"{folder}/blocks")
    table = _frequencies(spark, folder)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                ids = rans.decode(rans.Block(row.tokens, row.lanes, row.words, row.states, row.positions), table).tobytes()
                if crc32(ids) != row.ids_crc32:
                    raise ValueError(f"token block at {row.part}:{row.part_start} is damaged")
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                parts = [ids[4 * start : 4 * end] for start, end in zip(starts.tolist(), ends.tolist())]
                yield pd.DataFrame({"part": row.part, "doc_id": pd.array(row.doc_ids, "Int64"), "part_start": row.part_start + starts, "n_tokens": row.lengths, "ids": parts})

    # One row per file part: how many ids come before it.
    sizes = {row["part"]: row["n"] for row in blocks.groupBy("part").agg(F.sum("tokens").alias("n")).collect()}
    before, offsets = 0, []
    for part in sorted(sizes):
        offsets.append((part, before))
        before += sizes[part]
    return (
        blocks.mapInPandas(documents, _DECODED)
        .join(F.broadcast(spark.createDataFrame(offsets, "part int, before long")), "part")
        .select("doc_id", (F.col("before") + F.col("part_start")).alias("start"), "n_tokens", "ids")
    )


def read_documents(spark: SparkSession, folder: str, doc_ids: list[int]) -> DataFrame:
    """Some documents of a token folder: doc_id and its ids, as in :func:`read_tokens`.

    Only the blocks that hold them are read, and each is decoded from the last checkpoint before
    the document to its end, so the checksums of whole blocks are not compared.
    """
    wanted, table = set(doc_ids), _frequencies(spark, folder)

    def documents(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples(index=False):
                block = rans.Block(row.tokens, row.lanes, row.words, row.states, row.positions)
                ends = np.cumsum(row.lengths)
                for place in (place for place, doc_id in enumerate(row.doc_ids) if doc_id in wanted):
                    ids = rans.decode(block, table, int(ends[place] - row.lengths[place]), int(ends[place]))
                    yield pd.DataFrame({"doc_id": [int(row.doc_ids[place])], "ids": [ids.tobytes()]})

    blocks = spark.read.schema(_CODED).parquet(f"{folder}/blocks")
    return blocks.where(F.arrays_overlap("doc_ids", F.lit(doc_ids).cast("array<long>"))).mapInPandas(documents, "doc_id long, ids binary")


def _frequencies(spark: SparkSession, folder: str) -> rans.FrequencyTable:
    counted = spark.read.schema("symbol long, n long").parquet(f"{folder}/frequencies").collect()
    counts = np.zeros(max((row["symbol"] for row in counted), default=0) + 1)
    for row in counted:
        counts[row["symbol"]] = row["n"]
    return rans.FrequencyTable(counts)


def _symbol_count(vocabulary: str, end_id: int) -> int:
    from tokenizers import Tokenizer

    return max(Tokenizer.from_str(vocabulary).get_vocab_size(), end_id + 1)
