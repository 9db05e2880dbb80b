"""Corpus queries on a folder of tables: each takes (spark, folder) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import (
    byte_bpe,
    decontamination,
    filter_audit,
    language_id,
    language_model,
    ngram_join,
    passage_dedup,
    personal_data,
    posting_search,
    token_counts,
    token_digests,
    topk_search,
    warc,
    whitening,
)
from skyledger.session import new_work_dir


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def sha256(column) -> Column:
    return F.sha2(column, 256)


def tokenizer_path(name: str) -> str:
    """A tokenizer's file in the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document without the passages of 13 words or more that an earlier one has, as a digest."""
    kept = passage_dedup.remove_repeated_passages(table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", sha256("text").alias("kept_sha256"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that lie in benchmark passages of ten words, and the items they come from."""
    found = decontamination.find_benchmark_passages(
        table(spark, folder, "documents").select("doc_id", "text"), table(spark, folder, "benchmark"))
    n_hit = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["to"] - s["from"])
    return found.select("doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                        sha256(F.array_join("items", ",")).alias("items_sha256"), (n_hit > 0).alias("contaminated"))


def byte_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's byte-level BPE tokens, and the bytes they decode to, as digests."""
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(table(spark, folder, "documents"), ranks)
    id_type = encoded.schema["doc_id"].dataType.simpleString()
    return byte_bpe.decode(encoded, ranks, token_digests.only_digests,
                           f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def token_totals(spark: SparkSession, folder: str, limit: int = 2048) -> DataFrame:
    """Tokens of each document for a lower-casing word tokenizer, and whether they exceed a model's limit."""
    documents = table(spark, folder, "documents").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    counted = token_counts.count_tokens(documents, tokenizer_path("word_bpe_49k.json"))
    return counted.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "n_tokens",
                          (F.col("n_tokens") > limit).alias("over_limit"))


def languages(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's predicted language, learned from three quarters of the labelled documents."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(4)) == 2
    documents = table(spark, folder, "documents").select("doc_id", "text", "lang", held_out.alias("held_out"))
    machines = language_id.train(documents.where(~F.col("held_out")))
    return language_id.predict_language(documents.drop("lang"), machines).select(
        "doc_id", "held_out", "lang_pred", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 vectors with the highest inner products for every twentieth vector."""
    vectors = topk_search.whole_components(table(spark, folder, "embeddings"))
    return topk_search.top_k(vectors, vectors.where("id % 20 = 0"), 20)


def web_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Write all pages to a WARC archive in the shared work folder, and list the records read back from it."""
    archive = new_work_dir(spark, "pages")
    warc.write_archive(table(spark, folder, "pages"), archive)
    return warc.read_archive(spark, archive).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's class of near duplicates and its number of links to others."""
    return ngram_join.near_duplicates(table(spark, folder, "documents"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in each document: counts by kind, a digest of the strict spans, and all spans."""
    found = personal_data.personal_spans(table(spark, folder, "documents"))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["stop"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, sha256(listed("base")).alias("base_sha256"), listed("spans").alias("spans"))


def text_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probability of each document by a language model that learns from six sevenths of them."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(7)) == 2
    documents = table(spark, folder, "documents")
    model = language_model.fit(documents.where(~held_out))
    return language_model.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score", "score")


def filter_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five text filters removes from each language, in all orders of applying them."""
    return filter_audit.audit(table(spark, folder, "documents"), table(spark, folder, "labels"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 32 leading whitened components of every embedding, one row each."""
    vectors = whitening.in_steps(table(spark, folder, "embeddings"))
    model = whitening.fit(vectors)
    explained = F.array(*(F.lit(float(share)) for share in model.explained)).cast("array<double>")
    return whitening.whiten(vectors, model).select(
        F.col("id").alias("vec_id"), "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(model.n).cast("long").alias("n"), "deviation", "whitened",
        explained[F.col("place")].alias("explained"), F.lit(model.identity_error).alias("identity_error"))


def neighbouring_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """About the 20 vectors with the highest inner products for every twentieth vector, by posting lists."""
    vectors = posting_search.usable_vectors(table(spark, folder, "embeddings"))
    return posting_search.nearest(vectors, vectors.where("id % 20 = 0"), 20)
