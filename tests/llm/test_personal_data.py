import hashlib
import re
import time

import pytest
from pyspark.sql import functions as F

from ledgerlens.llm import queries
from ledgerlens.llm.personal_data import SpanClassifier, accepted, candidates, fit, redactor

# Invented numbers and addresses, valid and broken.
TEXTS = [
    "mail a.b+c@mail.example.com, x@y.z_w@v.example.org a@b a@@b.c é@é.com q@r.s.t.", "1.2.3.4 256.1.1.1 1.2.3.4.5 01.002.3.255 1.2.3",
    "4111 1111 1111 1111 and 4111-1111-1111-1112 or 12345678901234567890 4111111111111111.", "+1 (555) 010-2030 +12 +123456789012345678 ++49 30 1234567-",
    "🎉 4111111111111111 🎉 joe@example.com", "7 " * 3000, "a" * 30000, "", 'api token = "04dbebab91ab85687d33eeaaf9ac699e1188f962" end',
    "a@b.com_x@y.com.", "+1 555 010 2030 4111111111111111 10.0.0.1",
]


def plain_spans(text: str) -> list[tuple[int, int, int, str]]:
    def luhn(digits: str) -> bool:
        return sum(int(d) if i % 2 == 0 else sum(divmod(2 * int(d), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    def only(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(p) <= 255 for p in v.split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda v: 14 <= len(only(v)) <= 19 and luhn(only(v))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 10 <= len(only(v)) <= 15),
    ]
    found = [(m.start(), rank, m.end(), kind) for rank, (kind, p, valid) in enumerate(kinds) for m in re.finditer(p, text, re.A) if valid(m[0])]
    return sorted(found)


def joined(spans) -> str:
    return ",".join(f"{kind}:{start}:{end}" for start, _, end, kind in spans)


def test_base_spans_by_plain_search(spark, tmp_path):
    rows = [(i, text) for i, text in enumerate(TEXTS)] + [(99, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    found = {row["doc_id"]: row for row in queries.personal_data_spans(spark, str(tmp_path)).collect()}
    for doc_id, text in rows:
        expected = plain_spans("" if text is None or len(text) > 20000 else text)
        assert found[doc_id]["base_sha256"] == hashlib.sha256(joined(expected).encode()).hexdigest(), text
        assert found[doc_id]["n_card"] == sum(span[3] == "card" for span in expected)
        assert set(joined(expected).split(",")) <= set(found[doc_id]["spans"].split(",")) | {""}


@pytest.fixture(scope="module")
def classifier(spark, sf_dir):
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return fit(documents.select(candidates(F.col("text")).alias("candidates")))


def test_classifier_adds_credentials_and_leaves_words(spark, classifier):
    texts = ['my token = "04dbebab91ab85687d33eeaaf9ac699e1188f962"', "a-very-long-hyphenated-name-of-chapter-2", "plain words only"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select(
        "i", accepted(candidates(F.col("text")), classifier).alias("s")).orderBy("i").collect()
    assert [[span["kind"] for span in row["s"]] for row in rows] == [["secret"], [], []]


def test_redaction(spark, classifier, odd_documents, no_documents):
    texts = ["call +1 (555) 010-2030 or joe@example.com now", None, "", "10.0.0.1"]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string").select("i", redactor(classifier)(F.col("text"))).orderBy("i").collect()
    assert [row[1] for row in rows] == ["call [PHONE] or [EMAIL] now", None, "", "[IP]"]
    same = odd_documents.select("text", redactor(classifier)(F.col("text")).alias("after")).collect()
    assert all(row["text"] == row["after"] for row in same)
    assert no_documents.select(redactor(classifier)(F.col("text"))).count() == 0


def test_plan_has_no_python(spark, sf_dir):
    plan = queries.personal_data_spans(spark, sf_dir)._jdf.queryExecution().toString()
    assert not re.search("Python|Pandas|Arrow", plan)


def test_time_is_in_proportion_to_the_addresses(spark):
    """One text with thousands of made-up addresses; twice as many may take about twice as long."""
    classifier = SpanClassifier({"shape": 1.0, "listed": 1.0, "context": 1.0}, 1.0)
    seconds = []
    for n in (200, 8000, 32000):
        text = spark.createDataFrame([("é " + " and ".join(f"name{i}@mail.example.org" for i in range(n)) + " end",)], "text string")
        start = time.perf_counter()
        spans, redacted = text.select(candidates(F.col("text")), redactor(classifier)(F.col("text"))).first()
        seconds.append(time.perf_counter() - start)
        assert len(spans) == n and spans[-1]["end"] == len(text.first()[0]) - 4 and redacted == "é " + " and ".join(["[EMAIL]"] * n) + " end"
    assert seconds[2] < 8 * seconds[1] + 2


def test_named_keys_are_secrets_and_commits_are_not(spark):
    """Made-up keys."""
    key = "0123456789abcdef0123456789abcdef01234567"
    texts = [(f"api_key={key} is set",), (f"api_key = {key}",), (f"git commit {key} fixed it",), (f"commit: {key}",)]
    classifier = SpanClassifier({"shape": 1.8, "listed": 0.6, "context": 0.2}, 1.8)
    redacted = [row[0] for row in spark.createDataFrame(texts, "text string").select(redactor(classifier)(F.col("text"))).collect()]
    assert redacted == ["api_key=[SECRET] is set", "api_key = [SECRET]", texts[2][0], texts[3][0]]
