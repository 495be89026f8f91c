"""Predefined queries that take ``(spark, data_dir)`` and read the ``documents``, ``labels`` and ``benchmark`` tables."""

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32, length, lit, octet_length

from stayward.llm.columns import doc_id_bucket, null_to_empty
from stayward.llm.decontamination import flag_contaminated
from stayward.llm.language import LanguageModel
from stayward.llm.lsh_forest import LSHForest
from stayward.llm.mixing import assign_cyclic_weights, plan_mix
from stayward.llm.near_duplicates import cluster_near_duplicates
from stayward.llm.quality import clean_lines
from stayward.llm.sharding import assign_shards
from stayward.llm.token_store import read_tokens, compute_token_digests, write_tokens
from stayward.llm.toxicity import ToxicityModel
from stayward.session import new_run_path
from stayward.sources.tables import read_table

N_SHARDS = 40
RECORD_OVERHEAD_BYTES = 16
SOURCE_WEIGHTS = (1, 2, 3)
TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 1


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "documents")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the data; the rest is held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = doc_id_bucket(3) == 1
    predictions = LanguageModel.fit(docs.filter(~is_held_out)).predict(docs)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def query_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's size, checksum and assignment to one of 40 shards whose row counts differ by at most one."""
    records = read_documents(spark, data_dir).select(
        "doc_id",
        (
            octet_length(null_to_empty("text")).cast("long") + RECORD_OVERHEAD_BYTES
        ).alias("size"),
        crc32(null_to_empty("text")).alias("text_crc32"),
    )
    return assign_shards(records, N_SHARDS).select(
        *records.columns,
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
        "home_shard",
    )


def query_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark item."""
    return flag_contaminated(
        read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )


def query_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster, using three-word shingles and a Jaccard threshold of 0.85."""
    return cluster_near_duplicates(
        read_documents(spark, data_dir), width=3, forest=LSHForest(0.85)
    )


def query_line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and ``kept`` flag, with the length and checksum of its cleaned text."""
    digests = {
        "clean_chars": length("clean_text").cast("long"),
        "clean_crc32": crc32("clean_text"),
    }
    return (
        clean_lines(read_documents(spark, data_dir))
        .withColumns(digests)
        .drop("clean_text")
    )


def store_tokens(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Write a token store under the shared directory, read it back, and return each document's token digest.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    store_path = new_run_path(docs.sparkSession, "tokens")
    write_tokens(
        docs,
        store_path,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )
    return compute_token_digests(read_tokens(docs.sparkSession, store_path)).withColumn(
        "store", lit(store_path)
    )


def query_stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a new token store and return each document's position, length and checksum in it."""
    return store_tokens(read_documents(spark, data_dir)).drop("store")


def query_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the word count each document contributes to a corpus-sized mix, with source weights cycling 1, 2, 3."""
    docs = read_documents(spark, data_dir)
    plan = plan_mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def query_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on four fifths of the data; the rest is held out."""
    docs = read_documents(spark, data_dir)
    is_held_out = doc_id_bucket(5) == 0
    model = ToxicityModel.fit(
        docs.filter(~is_held_out),
        read_table(spark, data_dir, "labels").filter(~is_held_out),
    )
    return model.score(docs).select(
        "doc_id", is_held_out.alias("held_out"), "score", "predicted"
    )
