from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.quality import fit, quality_score


def test_held_out_labels_are_predicted(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    rows = queries.document_quality(spark, sf_dir).join(labels, "doc_id").where("held_out").collect()
    good = [row["score"] for row in rows if row["quality"] == 1]
    bad = [row["score"] for row in rows if row["quality"] == 0]
    assert sum(g > b for g in good for b in bad) / (len(good) * len(bad)) > 0.97
    assert sum(row["predicted"] == row["quality"] for row in rows) / len(rows) > 0.95


def test_odd_texts_and_missing_classes(spark, odd_documents, no_documents):
    for labels in ("1 AS quality", "NULL AS quality"):
        model = fit(odd_documents, odd_documents.selectExpr("doc_id", f"CAST({labels.split(' AS ')[0]} AS int) AS quality"))
        scores = [row[0] for row in odd_documents.select(quality_score(model)(F.col("text"))).collect()]
        assert all(0 <= score <= 1 for score in scores)
        assert no_documents.select(quality_score(model)(F.col("text"))).count() == 0


def test_scores_take_one_python_worker_a_task(odd_documents, capsys):
    """Each such step in a plan has workers of its own, which keep their memory."""
    model = fit(odd_documents, odd_documents.selectExpr("doc_id", "1 AS quality"))
    odd_documents.select(quality_score(model)(F.col("text"))).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
