"""Pipeline that turns raw documents into token id shards for training.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Every stage except
the last returns a DataFrame with the ``documents`` schema.
"""

from pyspark.sql import DataFrame, SparkSession

from readmeter.llm import tables
from readmeter.llm.decontamination import drop_contaminated
from readmeter.llm.language import filter_by_language, train_language_model
from readmeter.llm.mixing import assign_cyclic_weights, mix_sources
from readmeter.llm.near_duplicates import drop_near_duplicates
from readmeter.llm.queries import END_ID, SOURCE_WEIGHTS
from readmeter.llm.token_shards import token_manifest, write_token_shards
from readmeter.sources.scratch import materialise, new_scratch_path


def filter_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a language classifier on the labelled documents, then drop documents with no letters or low confidence."""
    return filter_by_language(docs, train_language_model(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return drop_contaminated(docs, tables.read_benchmark(spark, sf_dir))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample and downsample documents to approximate the target source weights."""
    return mix_sources(docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS))


def store_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write token shards to a new ``tokens-`` scratch directory and return their manifest."""
    shards_path = new_scratch_path(spark, "tokens")
    write_token_shards(docs, shards_path, END_ID)
    return token_manifest(spark, shards_path)


STAGES = [
    ("language", filter_language),
    ("near_duplicates", deduplicate),
    ("decontamination", decontaminate),
    ("mixing", mix),
    ("token_ids", store_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each stage's output as Parquet for the next to read."""
    docs = tables.read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
