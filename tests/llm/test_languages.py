from ledgerlens.llm import queries
from ledgerlens.llm.languages import language_of, learn_profiles, ngram_counts


def test_held_out_documents_get_their_language(spark, sf_dir):
    found = queries.document_languages(spark, sf_dir)
    truth = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "lang")
    rows = found.join(truth, "doc_id").where("held_out AND lang IS NOT NULL").collect()
    assert len(rows) > 100
    assert sum(row["lang"] == row["lang_pred"] for row in rows) / len(rows) > 0.97
    assert all(0 <= row["score"] <= 1 for row in rows)


def test_odd_texts(odd_documents, no_documents):
    identify = language_of(learn_profiles(odd_documents))
    rows = odd_documents.select("doc_id", "text", identify(odd_documents["text"]).alias("found")).collect()
    assert len(rows) == odd_documents.count()
    for row in rows:
        lettered = any(c.isalpha() for c in row["text"] or "")
        assert (row["found"]["lang_pred"] == "und") == (not lettered)
    nothing = language_of(learn_profiles(no_documents))
    assert {row[0]["lang_pred"] for row in odd_documents.select(nothing(odd_documents["text"])).collect()} == {"und"}


def test_ngrams_keep_word_edges():
    assert ngram_counts(b"a").sum() == 1 + 2 + 1  # the letter, both edges, edge to edge
    assert (ngram_counts(b"ab, CD") == ngram_counts(b"AB--cd!")).all()
    assert ngram_counts(b"123 !").size == 0
