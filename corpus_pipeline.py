"""Pipeline that turns raw documents into training tokens.

Each stage reads the previous stage's output and is persisted as Parquet, so losing an executor never recomputes
an earlier stage. Every stage but the last preserves the input schema, including extra columns with any name.

The first stage drops texts that are null, empty or contain no letters; long texts are never truncated. The second
deduplicates rows by id and retains all rows with a null id. Rows with a null language are only excluded from
training the language model, and a null source is treated as a separate source. An empty table passes through every
stage and yields an empty token store. See each operator's docstring for how it handles such rows on its own.
"""

from pyspark.sql import DataFrame, SparkSession

from stayward.llm.decontamination import drop_contaminated
from stayward.llm.language import LanguageModel
from stayward.llm.mixing import assign_cyclic_weights, mix
from stayward.llm.near_duplicates import drop_near_duplicates
from stayward.llm.queries import SOURCE_WEIGHTS, read_documents, store_tokens
from stayward.session import new_run_path
from stayward.sources.tables import read_table, write_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that do not closely match any of the languages labelled in the corpus."""
    return LanguageModel.fit(docs).drop_rejected(docs)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents to match the source weights. Repeated documents keep their id."""
    return mix(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def write_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token store and return its directory with each document's offset, length and checksum."""
    return store_tokens(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("token_output", write_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output."""
    docs = read_documents(spark, sf_dir)
    run_dir = new_run_path(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{run_dir}/{name}")
    return docs
