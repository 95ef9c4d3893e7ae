"""Reader transitions between documents, and the flows, rankings and clusters derived from them."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, unix_micros

from readmeter.functions.clock import to_micros
from readmeter.operators.graphs import detect_communities, page_rank
from readmeter.operators.sessions import DEFAULT_GAP
from readmeter.operators.skew import join_skew_aware, with_previous_row
from readmeter.sources.scratch import checkpoint

READING_ORDER = ["created_at", "visit_id", "document_id"]


def build_reading_steps(visits: DataFrame) -> DataFrame:
    """Return each reader's distinct visits with the ``previous_document_id`` and ``pause``.

    ``pause`` is the time since the previous visit started, in microseconds.
    """
    reader_visits = visits.select("user_id", *READING_ORDER)
    return with_previous_row(
        reader_visits.distinct(), ["user_id"], READING_ORDER, like=reader_visits
    ).select(
        *reader_visits.columns,
        col("previous.document_id").alias("previous_document_id"),
        (unix_micros("created_at") - unix_micros("previous.created_at")).alias("pause"),
    )


def build_transitions(visits: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Return one row per transition: a reader opening a different document within ``gap`` of opening the last."""
    source = col("previous_document_id")
    target = col("document_id")
    return (
        build_reading_steps(visits)
        .filter((col("pause") <= to_micros(gap)) & (source != target))
        .select(
            "user_id", source.alias("from_document_id"), target.alias("to_document_id")
        )
    )


def compute_document_flows(
    visits: DataFrame, gap: timedelta = DEFAULT_GAP
) -> DataFrame:
    """Count transitions and distinct readers per ordered document pair, with its share of the source's transitions."""
    pair_counts = checkpoint(
        build_transitions(visits, gap)
        .groupBy("from_document_id", "to_document_id")
        .agg(count("*").alias("moves"), count_distinct("user_id").alias("readers"))
    )
    source_totals = pair_counts.groupBy("from_document_id").agg(
        F.sum("moves").alias("total")
    )
    share = (col("moves") / col("total")).alias("share")
    return join_skew_aware(pair_counts, source_totals, ["from_document_id"]).select(
        *pair_counts.columns, share
    )


def _count_transitions(visits: DataFrame, gap: timedelta) -> DataFrame:
    return (
        build_transitions(visits, gap)
        .groupBy("from_document_id", "to_document_id")
        .count()
    )


def rank_documents(visits: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Compute each document's PageRank in the transition graph. The scores sum to 1."""
    documents = visits.select(col("document_id").alias("node"))
    edges = checkpoint(
        _count_transitions(visits, gap).toDF("source", "target", "weight")
    )
    return page_rank(documents, edges).withColumnRenamed("node", "document_id")


def cluster_documents(visits: DataFrame, gap: timedelta = DEFAULT_GAP) -> DataFrame:
    """Cluster documents linked by frequent transitions. A document with no transitions forms its own cluster."""
    communities = detect_communities(
        _count_transitions(visits, gap).toDF("a", "b", "weight")
    ).toDF("document_id", "community_id")
    return (
        visits.select("document_id")
        .distinct()
        .join(communities, "document_id", "left")
        .withColumn("community_id", coalesce("community_id", "document_id"))
    )
