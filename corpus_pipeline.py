"""Clean a table of documents and turn it into tokens, stage by stage.

Every stage takes (spark, docs, folder), where the folder holds the tables
``documents`` and ``benchmark``, and works on all rows that the stage before
it kept. Its result is written as Parquet and read again as the next stage's
input. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm import byte_bpe, decontamination, language_id, ngram_join, personal_data, token_digests
from skyledger.llm.columns import keeping_columns
from skyledger.llm.queries import table, tokenizer_path
from skyledger.session import new_work_dir


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that are null, have no letter, or that the language machines place hardly better than by chance.

    Without any labelled text all documents with a letter stay.
    """
    machines = language_id.train(docs)
    if not machines.languages:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    placed = (F.col("score") >= language_id.LEAST_SCORE) | (F.length("text") < language_id.SHORT_TEXT)
    sure = (F.col("lang_pred") != language_id.UNDETERMINED) & placed
    return keeping_columns(docs, ["text"], lambda texts: language_id.predict_language(texts, machines).where(sure))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near duplicates keep the document with the smallest id."""
    copies = ngram_join.near_duplicates(docs).where("class_id < doc_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(*docs.columns)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut passages of the benchmark out of the texts."""
    return decontamination.remove_benchmark_passages(docs, table(spark, folder, "benchmark"))


def redact_personal_data(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Replace personal data by its kind."""
    return personal_data.redact(docs)


def encode_as_tokens(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """(doc_id, n_tokens, tokens, decoded_sha256): the texts as token ids, and a digest of the bytes these decode to."""
    ranks = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken"))
    encoded = byte_bpe.encode(docs, ranks)
    id_type, token_type = (encoded.schema[c].dataType.simpleString() for c in ("doc_id", "tokens"))
    return byte_bpe.decode(encoded, ranks, token_digests.tokens_with_digest,
                           f"doc_id {id_type}, n_tokens int, tokens {token_type}, decoded_sha256 string")


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", cut_benchmark_passages),
    ("personal data", redact_personal_data),
    ("tokens", encode_as_tokens),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    work = new_work_dir(spark, "corpus")
    docs = table(spark, folder, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, folder).write.parquet(f"{work}/{number}")
        docs = spark.read.parquet(f"{work}/{number}")
    return docs
