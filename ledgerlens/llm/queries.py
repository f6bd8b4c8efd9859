"""The corpus operators applied to the tables under a location, with compact results."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm import leaks, near_copies, packing, personal_data, quality, quality_rules, scoring, token_files, vector_search, whitening
from ledgerlens.llm.languages import language_of, learn_profiles
from ledgerlens.llm.licenses import licence_scan
from ledgerlens.llm.texts import held_out, read, stored
from ledgerlens.llm.tokenizing import read_vocabulary
from ledgerlens.session import work_dir


def benchmark_leaks(spark: SparkSession, location: str) -> DataFrame:
    """Documents that hold a benchmark passage, literal or reworded, with the passage's id."""
    return leaks.find_leaks(read(spark, location, "documents"), read(spark, location, "benchmark"))


def personal_data_spans(spark: SparkSession, location: str) -> DataFrame:
    """Personal data in every document: counts by kind, a digest of the base spans, and all spans."""
    documents = read(spark, location, "documents")
    found = stored(documents.select("doc_id", personal_data.candidates(F.col("text")).alias("candidates")), "personal-data")
    base = F.filter("candidates", lambda span: span["kind"].isin(*personal_data.BASE_KINDS))
    spans = personal_data.accepted(F.col("candidates"), personal_data.fit(found))

    def count(kind: str) -> Column:
        return F.size(F.filter("candidates", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def joined(part: Column) -> Column:
        return F.array_join(F.transform(part, lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"])), ",")

    counts = [count(kind) for kind in personal_data.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(joined(base), 256).alias("base_sha256"), joined(spans).alias("spans"))


def token_stream(spark: SparkSession, location: str) -> DataFrame:
    """Write all documents to coded token files and report each one as read back from them."""
    folder = work_dir(spark, "token-files")
    token_files.write_tokens(read(spark, location, "documents"), folder, read_vocabulary("byte_bpe_50k.json"))
    return token_files.read_tokens(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def nearest_vectors(spark: SparkSession, location: str, k: int = 5) -> DataFrame:
    """For every fiftieth vector the ``k`` others with the highest inner product."""
    vectors = read(spark, location, "embeddings").select("vec_id", vector_search.whole_components(F.col("embedding"), 256).alias("components"))
    return vector_search.nearest(vectors, vectors.where("vec_id % 50 = 0"), k)


def document_languages(spark: SparkSession, location: str) -> DataFrame:
    """Each document's language by profiles learnt from the documents that are not held out."""
    documents = read(spark, location, "documents")
    identify = language_of(learn_profiles(documents.where(~held_out(F.col("doc_id")))))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), identify(F.col("text")).alias("found")).select(
        "doc_id", "held_out", "found.*"
    )


def document_licences(spark: SparkSession, location: str) -> DataFrame:
    """Licence notices and tags of every document, and how freely it may be reused."""
    return read(spark, location, "documents").select("doc_id", licence_scan(F.col("text")).alias("found")).select("doc_id", "found.*")


def document_likelihoods(spark: SparkSession, location: str) -> DataFrame:
    """Every document's pseudo-likelihood under a network trained on all documents."""
    documents = read(spark, location, "documents")
    counts = scoring.count_words(documents)
    network = scoring.train(documents, scoring.common_words(counts))
    return scoring.pseudo_likelihoods(documents, network, counts)


def near_copy_components(spark: SparkSession, location: str) -> DataFrame:
    """Every document's fingerprint in hexadecimal digits and its group of near copies."""
    groups = near_copies.near_copy_groups(read(spark, location, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_sequences(spark: SparkSession, location: str) -> DataFrame:
    """All documents cut and packed into training sequences of 2,048 tokens, with a checksum of each packed piece."""
    packed = packing.pack_documents(read(spark, location, "documents"), read_vocabulary("word_bpe_49k.json"), with_ids=True)
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def document_quality(spark: SparkSession, location: str) -> DataFrame:
    """Each document's quality by a discriminant learnt from labelled documents that are not held out."""
    documents = read(spark, location, "documents")
    model = quality.fit(documents.where(~held_out(F.col("doc_id"))), read(spark, location, "labels"))
    scored = documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), quality.quality_score(model)(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= quality.ACCEPT_SCORE).cast("int"))


def whitened_vectors(spark: SparkSession, location: str, n_components: int = 8) -> DataFrame:
    """Every vector on the strongest uncorrelated components, with variance one, and how exact that is."""
    whole = vector_search.whole_components(F.col("embedding"), 1024)
    vectors = read(spark, location, "embeddings").select("vec_id", F.transform(whole, lambda x: x + F.lit(100000)).alias("x"))
    model = whitening.fit_whitener(vectors, n_components)
    error = whitening.identity_error(vectors, model)
    return whitening.whiten(vectors, model).select(
        "vec_id", "component", F.lit(model.n).cast("long").alias("n"), "deviation", "whitened", "explained", F.lit(error).alias("identity_error"))


def rule_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Counts of every document's words, symbols and repetitions, and whether the quality rules keep it."""
    documents = read(spark, location, "documents")
    order = quality_rules.order_rules(documents, quality_rules.RULES)
    measured = documents.select("doc_id", "text", quality_rules.measures(F.col("text")).alias("found"))
    failed = quality_rules.fails_base(F.col("found"))
    kept = F.when(failed, F.lit(False)).otherwise(quality_rules.passes(F.col("text"), F.col("found.n_words"), [quality_rules.RULES[name] for name in order]))
    return measured.select("doc_id", "found.*", failed.alias("base_failed"), kept.alias("kept"))
