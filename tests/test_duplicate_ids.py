"""Repeated ids found through bitmaps are those that grouping all ids finds."""

from ledgerlens.operators.quality import duplicate_ids, duplicate_keys


def test_bitmaps_find_the_same_ids_as_grouping(spark):
    edge = 1 << 15
    ids = [None, None, 0, 0, -1, 1, -edge, -edge, edge, edge, edge + 1, 2 * edge, 2 * edge, 2 * edge, 2**63 - 1, 2**63 - 1, -(2**63), -(2**63)]
    table = spark.createDataFrame([(value, "x") for value in [*ids, *range(3 * edge, 3 * edge + 500)]], "id long, run string").repartition(5)
    found = duplicate_ids(table, "t").collect()
    assert sorted(found) == sorted(duplicate_keys(table, "t", ["id"]).collect()) and len(found) == 6
    assert duplicate_ids(table.where("id > 100000"), "t").where("value < '9'").isEmpty()
