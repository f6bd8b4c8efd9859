"""Large tables that grow, shrink and are tidied while others read them.

A history table is a folder with two parts.  ``data`` holds Parquet files by UTC day; files are
only ever added to it.  ``versions`` holds, for each state of the table, the list of its files.  A
change writes its new files first and the new list last, so a reader finds either the old rows or
the new ones, and a stopped change leaves the table as it was.  Files that no change touches keep
their names and times.

One writer works on a table at a time.  Files that have dropped out of the list stay on disk until
an administrator removes them: :meth:`HistoryTable.unlisted_files` names them.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerlens.functions.columns import as_utc, ts_lit
from ledgerlens.sources import schemas
from ledgerlens.sources.tables import read_table

TIME_COLUMNS = {"balance_history": "recorded_at", "webhook_logs": "created_at"}

FILES = "path string, day date, rows long, since long"
DAY = "stored_day"
ROWS_PER_FILE = 1_000_000


@dataclass(frozen=True)
class HistoryTable:
    """A table of ``schema`` in ``folder``, filed by the UTC day of ``time_column``, or by its month.

    In a table filed by month, the first of the month is the day of all its rows.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    time_column: str
    by_month: bool = False

    def _day(self) -> Column:
        day = F.to_date(self.time_column)
        return F.trunc(day, "month").cast("date") if self.by_month else day

    def version(self) -> int:
        """Number of the newest complete state; 0 for a table without rows or files."""
        jvm, conf = self.spark.sparkContext._jvm, self.spark.sparkContext._jsc.hadoopConfiguration()
        marks = jvm.org.apache.hadoop.fs.Path(f"{self.folder}/versions/*/_SUCCESS")
        found = marks.getFileSystem(conf).globStatus(marks) or []
        return max((int(status.getPath().getParent().getName()) for status in found), default=0)

    def files(self) -> DataFrame:
        """The table's files: path below ``data``, day, number of rows, and the version in which the newest of them came."""
        version = self.version()
        return self.spark.read.schema(FILES).parquet(f"{self.folder}/versions/{version}") if version else self.spark.createDataFrame([], FILES)

    def read(self, where: Column | None = None) -> DataFrame:
        """The rows of all files, or of those that ``where`` picks from :meth:`files`."""
        files = self.files() if where is None else self.files().where(where)
        return self._rows_of([row["path"] for row in files.select("path").collect()])

    def _rows_of(self, paths: list[str]) -> DataFrame:
        if not paths:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*(f"{self.folder}/data/{path}" for path in paths))

    def count(self) -> int:
        """Number of rows, from the list of files alone."""
        return self.files().agg(F.coalesce(F.sum("rows"), F.lit(0))).first()[0]

    def append(self, rows: DataFrame) -> None:
        """Add rows.  Each task writes one file for each day it holds."""
        self._publish(self.files(), self._written(rows))

    def replace(self, files: Column, rows: DataFrame) -> None:
        """Put ``rows`` in place of those in the files that the condition ``files`` picks.

        The rows are shuffled so that a day lies in few files.
        """
        self._publish(self.files().where(~F.coalesce(files, F.lit(False))), self._written(self.by_time(rows)))

    def by_time(self, rows: DataFrame, partitions: int = 0) -> DataFrame:
        """``rows`` in equal ranges of time: a task holds few days, and a large day is shared by several tasks."""
        return rows.repartitionByRange(max(partitions, self.spark.sparkContext.defaultParallelism), self.time_column)

    def expire(self, cutoff: str | dt.datetime) -> None:
        """Drop the rows before ``cutoff``: older days leave the list, and only the cutoff's own day is written anew.

        Rows at the cutoff and rows without a time stay.
        """
        cutoff = as_utc(cutoff)
        day = F.lit(cutoff.date())
        files = self.files()
        kept = files.where((F.col("day") >= day) | F.col("day").isNull())
        if cutoff.time() != dt.time():
            old = self.read(F.col("day") == day)
            if not old.where(F.col(self.time_column) < ts_lit(cutoff)).isEmpty():
                rest = self._written(old.where(F.col(self.time_column) >= ts_lit(cutoff)))
                self._publish(kept.where((F.col("day") != day) | F.col("day").isNull()), rest, same_rows=files)
                return
        if kept.count() < files.count():
            self._publish(kept)

    def delete(self, keys: DataFrame, column: str) -> None:
        """Drop the rows whose ``column`` is in ``keys``; files without such rows are not written anew."""
        def path(df: DataFrame) -> DataFrame:
            return df.select(column, F.regexp_extract("_metadata.file_path", "^.*/data/(.+)$", 1).alias("path"))

        touched = [row["path"] for row in path(self.read()).join(keys, column, "left_semi").select("path").distinct().collect()]
        if touched:
            files = self.files()
            rest = self._written(self._rows_of(touched).join(keys, column, "left_anti"))
            self._publish(files.join(self.spark.createDataFrame([(p,) for p in touched], "path string"), "path", "left_anti"), rest, same_rows=files)

    def compact(self, before: str | dt.date, rows_per_file: int = ROWS_PER_FILE) -> None:
        """Merge the files of each day before ``before`` that has more than one per started ``rows_per_file`` rows."""
        files = self.files()
        needed = F.ceil(F.sum("rows") / rows_per_file)
        days = files.where(F.col("day") < F.lit(as_utc(before).date())).groupBy("day").agg(needed.alias("needed"), F.count("*").alias("held"))
        crowded = {row["day"]: row["needed"] for row in days.where("held > needed").collect()}
        if crowded:
            chosen = self.spark.createDataFrame(list(crowded.items()), "day date, needed long")
            rows = self.read(F.col("day").isin(list(crowded))).withColumn("day_", self._day())
            part = F.pmod(F.xxhash64(*self.schema.names), "needed")
            rows = rows.join(F.broadcast(chosen.withColumnRenamed("day", "day_")), "day_")
            merged = self._written(rows.repartition(sum(crowded.values()), "day_", part).select(*self.schema.names))
            self._publish(files.join(chosen, "day", "left_anti"), merged, same_rows=files)

    def unlisted_files(self) -> DataFrame:
        """Paths of data files that the newest list lacks, left by changes and by stopped runs."""
        if not self.version():
            return self.spark.createDataFrame([], "path string")
        data = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).option("pathGlobFilter", "*.parquet").load(f"{self.folder}/data")
        return data.select(F.regexp_extract("path", "^.*/data/(.+)$", 1).alias("path")).join(self.files(), "path", "left_anti")

    def _written(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` to new files by day and list these."""
        batch = uuid.uuid4().hex
        folder = f"{self.folder}/data/{batch}"
        rows.withColumn(DAY, self._day()).sortWithinPartitions(DAY, *self.schema.names[:1]).write.partitionBy(DAY).parquet(folder)
        path = F.col("_metadata.file_path")
        day = F.nullif(F.regexp_extract(path, f"/{DAY}=([0-9-]+)/", 1), F.lit("")).cast("date")
        found = self.spark.read.schema(self.schema).parquet(folder).groupBy(F.regexp_extract(path, f"({batch}/.+)$", 1).alias("path"), day.alias("day"))
        return found.agg(F.count("*").alias("rows"))

    def _publish(self, kept: DataFrame, added: DataFrame | None = None, same_rows: DataFrame | None = None) -> None:
        """List ``kept`` and ``added`` files as the next version.

        ``same_rows`` are the files whose rows ``added`` holds again: the day's newest version stays theirs.
        """
        version = self.version() + 1
        parts = [kept.select("path", "day", "rows", "since")]
        if added is not None and same_rows is None:
            parts.append(added.withColumn("since", F.lit(version).cast("long")))
        elif added is not None:
            newest = same_rows.groupBy(F.col("day").alias("of")).agg(F.max("since").alias("since"))
            parts.append(added.join(newest, F.col("day").eqNullSafe(F.col("of"))).select("path", "day", "rows", "since"))
        reduce(DataFrame.union, parts).coalesce(1).write.parquet(f"{self.folder}/versions/{version}")


def open_history(spark: SparkSession, location: str, name: str, history_dir: str) -> HistoryTable:
    """The history table ``name`` under ``history_dir``; a new one starts with the rows stored at ``location``."""
    table = HistoryTable(spark, f"{history_dir.rstrip('/')}/{name}", schemas.TABLES[name], TIME_COLUMNS[name])
    if not table.version():
        rows = read_table(spark, location, name)
        table.append(table.by_time(rows, rows.rdd.getNumPartitions()))
    return table
