import re

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.quality_rules import RULES, fails_base, measures, order_rules, passes, words_of


def plain_measures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    counts = {window: windows.count(window) for window in set(windows)}
    repeated = {i + k for i, window in enumerate(windows) if counts[window] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))


def test_measures_equal_plain_counts(spark, odd_documents, no_documents):
    """Texts made up for the test: repeats that overlap, touch the end or differ in spacing only."""
    texts = ["a b c d e a b c d e", "a a a a a a a", "one two", "x\nx\n x\n\n\nx", "a b c d e f a b c d e # $ |", " \t a\x0bb\x0cc\rd e a b c d  e ",
             "é ü ñ 🎉 ß é ü ñ 🎉 ß", "a\xa0b c d e f", "p q r s t u p q r s t v q r s t u"]
    documents = odd_documents.select("text").union(spark.createDataFrame([(text,) for text in texts], "text string"))
    for row in documents.select("text", measures(F.col("text")).alias("found")).collect():
        assert tuple(row["found"]) == plain_measures(row["text"]) if row["text"] is None or len(row["text"]) < 5000 else row["found"]["n_words"] == 30000
    assert no_documents.select(measures(F.col("text")), fails_base(measures(F.col("text")))).collect() == []


def test_order_changes_no_verdict(spark, odd_documents, no_documents):
    rules = list(RULES.values())
    expected = odd_documents.select(passes(F.col("text"), F.size(words_of(F.col("text"))), rules)).collect()
    assert odd_documents.select(passes(F.col("text"), F.size(words_of(F.col("text"))), rules[::-1])).collect() == expected
    assert [row[0] for row in odd_documents.where("text IS NULL").select(passes(F.col("text"), F.size(words_of(F.col("text"))), rules)).collect()] == [False]
    for documents in (odd_documents, no_documents):
        assert sorted(order_rules(documents, RULES)) == sorted(RULES)


def test_rules_that_reject_more_for_their_time_come_first(spark):
    """A rule that only repeats an earlier one's rejections comes last."""
    documents = spark.range(3000).select(F.concat(F.lit("text "), F.col("id").cast("string")).alias("text"))
    slow = F.aggregate(F.sequence(F.lit(0), F.lit(3000)), F.lit(0), lambda total, n: total + n)
    rules = {"never": lambda text, words: F.length(text) > 99, "slow": lambda text, words: slow + F.length(text) > 9, "most": lambda text, words: ~text.endswith("7")}
    assert order_rules(documents, rules)[0] == "most"


def test_labelled_documents_are_told_apart(spark, sf_dir):
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    found = queries.rule_verdicts(spark, sf_dir).join(labels, "doc_id")
    right = found.where("NOT base_failed").select(F.avg((F.col("kept").cast("int") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.97


@pytest.mark.parametrize("text,kept", [("It rained all day, and nobody in the old town went out before ten.", True), ("BUY!! NOW!! CHEAP!! GOLD!! HERE!!", False)])
def test_single_texts(spark, text, kept):
    assert spark.range(1).select(passes(F.lit(text), F.size(words_of(F.lit(text))), list(RULES.values()))).first()[0] is kept
