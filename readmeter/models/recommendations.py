"""Recommend unread articles using item-to-item co-occurrence of consecutive reads."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    element_at,
    explode,
    get,
    inline,
    isnull,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from readmeter.functions.integers import floor_div
from readmeter.operators.numbering import Numbering
from readmeter.operators.skew import join_skew_aware, with_running_aggregate
from readmeter.sources.scratch import materialise

MIN_DOCUMENTS_TO_HOLD_OUT = 3
# Entries per page of a neighbour list, sized so that most readers need only one row per list.
PAGE_SIZE = 32
# Number of popularity list pages to broadcast. Only readers who have read most of those documents need more.
BROADCAST_PAGES = 256
# Size ranking tasks by read count, since candidates use far more memory than their shuffle size suggests.
READS_PER_TASK = 100_000
# A heavy reader's candidates are hashed into one band (salt bucket) per this many reads, each ranked independently.
READS_PER_BAND = 10_000
# Sentinel source key that identifies the global popularity list among the per-document neighbour lists.
EVERYONE = None


def build_reading_histories(visits: DataFrame) -> DataFrame:
    """Return one row per reader and document. ``recency`` runs from 1 (latest first visit) to ``documents``."""
    reads = visits.groupBy("user_id", "document_id").agg(
        F.min("created_at").alias("created_at")
    )
    ranked = with_running_aggregate(
        reads, ["user_id"], ["created_at", "document_id"], F.sum, lit(1), like=visits
    )
    recency = col("overall") - coalesce("earlier", lit(0))
    return ranked.select(
        "user_id",
        "document_id",
        recency.alias("recency"),
        col("overall").alias("documents"),
    )


def hold_out_latest_read(histories: DataFrame) -> DataFrame:
    """Hold out the latest document of each reader with enough history, for evaluating recommendations."""
    held_out = (col("documents") >= MIN_DOCUMENTS_TO_HOLD_OUT).cast("int")
    shifted = histories.withColumns(
        {name: col(name) - held_out for name in ("recency", "documents")}
    )
    return shifted.filter(col("recency") > 0)


def recommend(histories: DataFrame, top: int = 10) -> DataFrame:
    """Return the ``top`` unread documents for each reader, with their ``position``.

    A document's score is the maximum, over the reader's reads, of link strength divided by that read's recency. The
    most popular documents are used as a fallback and rank after linked ones.

    Candidates are pruned before the shuffle by a threshold (``bar``): a score that ``top`` unread documents are known
    to reach. The initial threshold is the entry at rank ``top`` + *documents read* in the neighbour list of the
    reader's latest read. Each read contributes the candidates on the first page of its list that meet it, and the
    lowest of the ``top`` scores so far becomes the refined threshold. Further pages are fetched only from lists that
    have not dropped below it, and only up to that rank. The result is exact without comparing any reader with all
    documents.
    """
    histories = materialise(histories)
    user_encoder, doc_encoder = (
        Numbering.of(histories.select(name)) for name in ("user_id", "document_id")
    )
    encoded = materialise(
        user_encoder.encode(doc_encoder.encode(histories, "document_id"), "user_id")
    )
    return doc_encoder.decode(
        user_encoder.decode(_recommend(encoded, top), "user_id"), "document_id"
    )


def _recommend(histories: DataFrame, top: int) -> DataFrame:
    pages = materialise(_build_neighbour_lists(histories))
    source = col("source")
    page = col("page")
    max_entries = pages.count() * PAGE_SIZE
    n_tasks = max(
        histories.sparkSession.sparkContext.defaultParallelism,
        histories.count() // READS_PER_TASK,
    )
    seeds = histories.select(
        "user_id",
        col("document_id").alias("source"),
        (1 / col("recency")).alias("weight"),
        (col("documents") + top).alias("places"),
    )

    def fetch(requests: DataFrame) -> DataFrame:
        return join_skew_aware(
            requests,
            pages.filter(source.isNotNull()),
            ["source", "page"],
            fact_count=max_entries,
        )

    def explode_pages(last_page: Column, first_page: int) -> Column:
        return explode(
            when(last_page >= first_page, sequence(lit(first_page), last_page))
        )

    link_score = col("strength") * col("weight")
    max_page = floor_div(col("places") - 1, PAGE_SIZE)
    latest = seeds.filter(col("weight") == 1)
    threshold = zeroifnull("bar")
    cutoff = get("entries", pmod(col("places") - 1, lit(PAGE_SIZE)).cast("int"))
    initial_thresholds = fetch(latest.withColumn("page", max_page)).select(
        "user_id", cutoff["strength"].alias("bar")
    )
    first_pages = fetch(
        join_skew_aware(seeds, initial_thresholds, ["user_id"], "left").withColumn(
            "page", lit(0)
        )
    )
    initial_top = materialise(
        _top_unread(_offers(first_pages, link_score, threshold), seeds, top, n_tasks)
    )
    thresholds = (
        initial_top.filter(col("position") == top)
        .groupBy("user_id")
        .agg(F.max("score").alias("bar"))
    )

    last_page = least("last_page", max_page).alias("last_page")
    upper_bound = (element_at("entries", -1)["strength"] * col("weight")).alias("reach")
    multi_page = fetch(seeds.filter(max_page > 0).withColumn("page", lit(0)))
    multi_page = multi_page.select(*seeds.columns, last_page, upper_bound).filter(
        col("last_page") > 0
    )
    eligible = join_skew_aware(multi_page, thresholds, ["user_id"], "left").filter(
        col("reach") >= threshold
    )
    extra_pages = fetch(
        eligible.select(
            *seeds.columns, "bar", explode_pages(col("last_page"), 1).alias("page")
        )
    )

    underfilled = latest.join(thresholds, "user_id", "left_anti").withColumn(
        "page", explode_pages(max_page, 0)
    )
    popular = pages.filter(source.isNull()).select("page", "entries")
    is_broadcast = page < BROADCAST_PAGES
    fallback = underfilled.filter(is_broadcast).join(
        broadcast(popular.filter(is_broadcast)), "page"
    )
    fallback = fallback.unionByName(
        underfilled.filter(~is_broadcast).join(popular.filter(~is_broadcast), "page")
    )

    candidates = _offers(extra_pages, link_score, threshold).union(
        _offers(fallback, col("strength") - 1)
    )
    # Each band has at most 2 * ``top`` candidates left, so one shuffle by reader covers both merging and ranking.
    top_by_band = initial_top.unionByName(
        _top_unread(candidates, seeds, top, n_tasks)
    ).repartition(n_tasks, "user_id")
    merged = top_by_band.groupBy("user_id", "document_id").agg(
        F.max("score").alias("score")
    )
    return _top_n(merged, ["user_id"], top).drop("score")


def _band(document: str) -> Column:
    return pmod(xxhash64(document), floor_div(col("places"), READS_PER_BAND) + 1).alias(
        "band"
    )


def _offers(pages: DataFrame, score: Column, bar: Column | None = None) -> DataFrame:
    entries = F.slice(
        "entries", 1, (col("places") - col("page") * PAGE_SIZE).cast("int")
    )
    exploded = pages.select("*", inline(entries))
    candidates = exploded if bar is None else exploded.filter(score >= bar)
    return candidates.select(
        "user_id", _band("document_id"), "document_id", score.alias("score")
    )


def _top_unread(
    candidates: DataFrame, seeds: DataFrame, top: int, n_tasks: int
) -> DataFrame:
    """Return the ``top`` unread documents per reader and band."""
    already_read = seeds.select(
        "user_id", _band("source"), col("source").alias("document_id")
    )
    unread = (
        candidates.unionByName(already_read, allowMissingColumns=True)
        .repartition(n_tasks, "user_id", "band")
        .groupBy("user_id", "band", "document_id")
        .agg(F.max("score").alias("score"), bool_or(isnull("score")).alias("is_read"))
        .filter(~col("is_read"))
    )
    return _top_n(unread, ["user_id", "band"], top)


def _top_n(scored: DataFrame, keys: list[str], top: int) -> DataFrame:
    position = row_number().over(
        Window.partitionBy(*keys).orderBy(desc("score"), "document_id")
    )
    return scored.select(
        "user_id", position.alias("position"), "document_id", "score"
    ).filter(col("position") <= top)


def _build_neighbour_lists(histories: DataFrame) -> DataFrame:
    """Build a paginated list of the documents read directly before or after each ``source``, strongest first.

    ``strength`` is a neighbour's share of the source's total co-occurrence count.
    """
    previous = histories.select(
        "user_id",
        (col("recency") - 1).alias("recency"),
        col("document_id").alias("other"),
    )
    directions = array(
        struct(col("other").alias("source"), "document_id"),
        struct(col("document_id").alias("source"), col("other").alias("document_id")),
    )
    neighbours = histories.join(previous, ["user_id", "recency"]).select(
        inline(directions)
    )
    links = materialise(
        neighbours.union(histories.select(lit(EVERYONE), "document_id"))
        .groupBy("source", "document_id")
        .agg(count("*").alias("readers"), (-count("*")).alias("most_first"))
    )
    ranked = with_running_aggregate(
        links, ["source"], ["most_first", "document_id"], F.sum, lit(1)
    )
    totals = links.groupBy("source").agg(F.sum("readers").alias("total"))
    rank = coalesce("earlier", lit(0))
    entry = struct(
        rank.alias("place"),
        "document_id",
        (col("readers") / col("total")).alias("strength"),
    )
    return (
        join_skew_aware(ranked, totals, ["source"])
        .groupBy("source", floor_div(rank, PAGE_SIZE).alias("page"))
        .agg(
            sort_array(collect_list(entry)).alias("entries"),
            floor_div(F.max("overall") - 1, PAGE_SIZE).alias("last_page"),
        )
    )
