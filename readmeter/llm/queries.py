"""Queries that run each corpus operator on a full table in a data directory. All take ``(spark, data_dir)``."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    count,
    isnotnull,
    min_by,
    sha2,
    size,
    struct,
    transform,
    zeroifnull,
)

from readmeter.llm import pii, tables
from readmeter.llm.boilerplate import drop_boilerplate, extract_host, html_to_text
from readmeter.llm.columns import is_held_out, row_key
from readmeter.llm.decontamination import find_contamination
from readmeter.llm.language import identify_language, train_language_model
from readmeter.llm.lm_scoring import (
    attention_scores,
    encode_texts,
    train_attention_model,
)
from readmeter.llm.mixing import assign_cyclic_weights, mix_sources
from readmeter.llm.near_duplicates import near_duplicate_classes
from readmeter.llm.token_shards import token_manifest, write_token_shards
from readmeter.llm.top_k import top_k_by_inner_product
from readmeter.llm.unigram import compute_unigram_scores
from readmeter.operators.skew import join_skew_aware
from readmeter.sources.scratch import new_scratch_path

SOURCE_WEIGHTS = (5, 2, 1)
END_ID = 2
QUERY_ID_STRIDE = 100
NEIGHBOURS = 10
LANGUAGE_FOLDS = 5
SCORING_FOLDS = 10


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a corpus-sized mix, with its source's size and target."""
    docs = tables.read_documents(spark, data_dir)
    mixed = mix_sources(
        docs, assign_cyclic_weights(docs, SOURCE_WEIGHTS), details="mix"
    ).select("doc_id", "mix.*")
    last_copies = mixed.filter(col("copy") == col("copies"))
    sampled_words = (col("size") * col("copy")).alias("taken")
    return last_copies.select(
        "doc_id", "size", "source_size", "target", sampled_words, "copies"
    )


def pages_without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's text without lines repeated across its site, plus the original and removed line counts."""
    host = extract_host(col("url")).alias("host")
    text = html_to_text(col("html")).alias("text")
    return drop_boilerplate(
        tables.read_pages(spark, data_dir).select("page_id", host, text)
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate class and whether that class contains a document with a smaller id."""
    classes = near_duplicate_classes(tables.read_documents(spark, data_dir))
    return classes.withColumn(
        "is_duplicate", ~col("doc_id").eqNullSafe(col("class_id"))
    )


def token_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents as token shards to the shared scratch directory and return the per-document manifest."""
    shard_path = new_scratch_path(spark, "tokens")
    write_token_shards(tables.read_documents(spark, data_dir), shard_path, END_ID)
    return token_manifest(spark, shard_path)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contamination flag, number of matching benchmark items and most similar item."""
    docs = tables.read_documents(spark, data_dir)
    matches = (
        find_contamination(docs, tables.read_benchmark(spark, data_dir))
        .groupBy("doc_id", "row_key")
        .agg(
            count("*").alias("n_items"),
            min_by("item_id", struct(-col("similarity"), "item_id")).alias("item_id"),
            F.max("similarity").alias("similarity"),
        )
    )
    joined = join_skew_aware(
        docs.select("doc_id", row_key().alias("row_key")),
        matches,
        ["doc_id", "row_key"],
        "left",
    )
    contaminated = isnotnull("n_items").alias("contaminated")
    return joined.select(
        "doc_id",
        contaminated,
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        "similarity",
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every hundredth vector id, return the ten other vectors with the highest quantised inner product."""
    vectors = tables.read_embeddings(spark, data_dir)
    return top_k_by_inner_product(
        vectors, vectors.filter(col("vec_id") % QUERY_ID_STRIDE == 0), NEIGHBOURS
    )


NEAREST_VECTORS_SQL = f"""
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE) FOR x IN embedding] AS components FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
),
scores AS (
    SELECT asked.vec_id AS query_id, found.vec_id, list_dot_product(asked.components, found.components)::BIGINT AS score
    FROM vectors asked JOIN vectors found ON asked.vec_id <> found.vec_id WHERE asked.vec_id % {QUERY_ID_STRIDE} = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INTEGER AS rank, vec_id, score
FROM scores QUALIFY rank <= {NEIGHBOURS}
"""


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. The fifth of the documents marked ``held_out`` is excluded from training."""
    docs = tables.read_documents(spark, data_dir)
    held_out = is_held_out("doc_id", LANGUAGE_FOLDS)
    predicted = identify_language(
        docs.select("doc_id", "text"), train_language_model(docs.filter(~held_out))
    )
    return predicted.select(
        "doc_id",
        held_out.alias("held_out"),
        col("language.lang").alias("lang_pred"),
        "language.score",
    )


def pii_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans as ``kind:start:end``, with counts and a digest for the core PII types."""
    kinds = [recogniser.kind for recogniser in pii.CORE_RECOGNISERS]

    def filter_spans(*selected_kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*selected_kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    return pii.detect_pii(tables.read_documents(spark, data_dir)).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def text_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under attention (``score``) and word unigram (``base_score``) models.

    The tenth of the documents marked ``held_out`` is excluded from training for both models.
    """
    docs = tables.read_documents(spark, data_dir)
    held_out = is_held_out("doc_id", SCORING_FOLDS)
    baseline = compute_unigram_scores(docs, docs.filter(~held_out))
    encoded = encode_texts(docs)
    model = train_attention_model(replace(encoded, rows=encoded.rows.filter(~held_out)))
    scores = join_skew_aware(
        attention_scores(encoded, model), baseline, ["doc_id", "row_key"]
    )
    return scores.select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "n_subwords",
    )
