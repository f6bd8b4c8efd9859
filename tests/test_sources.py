"""Typed reads, conforming older data, and sinks that read back what they wrote."""

from decimal import Decimal

from pyspark.sql import functions as F

from ledgerlens.sources import schemas, sinks
from ledgerlens.sources.tables import conform, read_table


def test_read_table_uses_declared_schema(spark, sf_dir):
    for name, schema in schemas.TABLES.items():
        assert read_table(spark, sf_dir, name).schema == schema


def test_conform_fills_missing_columns_and_keeps_explicit_nulls(spark):
    old = spark.createDataFrame([(1, "a", "a@x.test", None)], "id long, name string, email string, created_at timestamp")
    users = conform(old, "users", {"password_hash": F.lit("")})
    row = users.first()
    assert [(f.name, f.dataType) for f in users.schema] == [(f.name, f.dataType) for f in schemas.USERS]
    assert row["password_hash"] == "" and row["created_at"] is None and row["updated_at"] is None


def test_columns_that_a_file_lacks_hold_their_defaults(spark, tmp_path):
    old = spark.createDataFrame([(1, 0), (2, None)], "id long, trades int")
    old.write.parquet(str(tmp_path / "bots.parquet"))
    for bots in (read_table(spark, str(tmp_path), "bots"), conform(old, "bots")):
        rows = bots.where("status = 'STOPPED' AND holding = 0").orderBy("id").collect()
        assert [(row["status"], row["trades"], row["name"]) for row in rows] == [("STOPPED", 0, None), ("STOPPED", None, None)]


def test_report_export_round_trip(spark, tmp_path):
    df = spark.createDataFrame([(1, Decimal("1.25"))], "user_id long, total_balance_usd decimal(25,2)")
    back = sinks.export_report(df, str(tmp_path / "report"))
    assert back.schema == df.schema and back.collect() == df.collect()
