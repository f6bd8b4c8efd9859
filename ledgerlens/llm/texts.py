"""Helpers shared by the text operators: table reads, folds, per-text functions, summed vectors."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.session import work_dir

ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "binary": pa.binary(),
    "array<double>": pa.list_(pa.float64()),
}


def read(spark: SparkSession, location: str, table: str) -> DataFrame:
    return spark.read.parquet(f"{location.rstrip('/')}/{table}.parquet")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from training: CRC-32 of its id's digits is a multiple of 5."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def per_text(compute: Callable[[bytes], tuple], **fields: str) -> Callable[[Column], Column]:
    """A column function that gives a struct of ``fields`` (name to SQL type) for each text.

    ``compute`` gets the text's UTF-8 bytes; a null text counts as an empty one.
    """
    names, types = list(fields), [ARROW_TYPES[kind] for kind in fields.values()]
    ddl = "struct<" + ",".join(f"{name}:{kind}" for name, kind in fields.items()) + ">"

    def apply(texts: pa.Array) -> pa.Array:
        rows = [compute(text.as_py() or b"") for text in texts]
        columns = zip(*rows) if rows else [[] for _ in names]
        return pa.StructArray.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    return lambda text: F.arrow_udf(apply, ddl)(text.cast("binary"))


def sum_vectors(vectors: DataFrame, fan_in: int = 64) -> np.ndarray | None:
    """Sum the float64 vectors held as bytes in column ``vector``; None when there are none.

    ``vectors`` holds one row per task of an earlier stage.  Each level adds up to about
    ``fan_in`` of them in a task, so no task holds many vectors however many partitions the
    input has, and the driver gets one.
    """

    def add(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = None
        for batch in batches:
            for value in batch["vector"]:
                part = np.frombuffer(value)
                total = part.copy() if total is None else total + part
        if total is not None:
            yield pd.DataFrame({"vector": [total.tobytes()]})

    groups = vectors.rdd.getNumPartitions()
    while groups > 1:
        groups = -(-groups // fan_in)
        vectors = vectors.repartition(groups).mapInPandas(add, "vector binary")
    row = vectors.first()
    return np.frombuffer(row["vector"]) if row else None


def stored(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back, cutting its lineage."""
    folder = work_dir(df.sparkSession, job)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
