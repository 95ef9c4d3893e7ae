"""Mixing sources to target weights by upsampling and downsampling their documents.

Word counts are summed per source, the word budget is allocated by weight, and a source's sampling rate is its target
divided by its size. Each document then appears ``floor(rate)`` times, plus once more if a hash of its id falls below
the fractional part of the rate. A few long documents can push a sample far off target, so each source tries several
seeds and uses the one closest to its target. The corpus is read twice and is not shuffled, unless there are too many
sources to broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    floor,
    get,
    greatest,
    isnull,
    least,
    lit,
    octet_length,
    sequence,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from readmeter.llm.columns import unique_column_name, word_count
from readmeter.llm.joins import join_lookup, with_prefix_sum
from readmeter.sources.scratch import materialise

DEFAULT_ATTEMPTS = 32


def assign_cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` from ``cycle`` round-robin, in code point order with nulls last."""
    sources = materialise(docs.select("source").distinct()).withColumn(
        "is_null", isnull("source")
    )
    indexed = with_prefix_sum(sources, ["is_null", "source"], lit(1))
    weight = get(
        lit([float(weight) for weight in cycle]),
        (col("before") % len(cycle)).cast("int"),
    )
    return indexed.select("source", weight.alias("weight"))


def compute_source_targets(
    docs: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: float = 3.0
) -> DataFrame:
    """Compute the ``documents`` count, ``source_size`` in words, ``target`` and sampling ``rate`` per ``source``.

    The budget is ``share`` of the total word count, allocated in proportion to ``weights`` (``source``, ``weight``).
    Each target is capped at ``max_repeats`` times the source's size, and the excess is redistributed to the other
    sources by weight. If every source is capped, the mix is smaller than requested. A source with no words or no
    positive weight gets a target of zero, and multiple weights for the same source are summed.
    """
    return _compute_targets(
        docs.select("source", word_count("text").alias("size")),
        weights,
        share,
        max_repeats,
    )


def _compute_targets(
    doc_sizes: DataFrame, weights: DataFrame, share: float, max_repeats: float
) -> DataFrame:
    if share < 0 or max_repeats <= 0:
        raise ValueError(
            "The share must not be negative, and max_repeats must be positive."
        )
    size_rows = doc_sizes.select(
        "source", lit(1).alias("documents"), col("size").alias("source_size")
    )
    weight_rows = weights.select("source", col("weight").cast("double"))
    sources = materialise(
        size_rows.unionByName(weight_rows, allowMissingColumns=True)
        .groupBy("source")
        .agg(
            count("documents").alias("documents"),
            F.sum("source_size").alias("source_size"),
            greatest(F.sum("weight"), lit(0.0)).alias("weight"),
        )
        .filter(col("documents") > 0)
    )
    size = col("source_size")
    weight = col("weight")
    cap = size * float(max_repeats)

    # Water-filling: the allocation per unit of weight rises each time more sources reach their cap.
    words_per_weight, prev_num_capped = 0.0, -1
    while True:
        is_capped = weight * words_per_weight > cap
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum(size),
            count_if(is_capped),
            F.sum(when(is_capped, cap)),
            F.sum(when(~is_capped, weight)),
        ).first()
        if num_capped <= prev_num_capped or not uncapped_weight:
            break
        words_per_weight = (
            share * total_words - (capped_words or 0.0)
        ) / uncapped_weight
        prev_num_capped = num_capped

    target = least(weight * words_per_weight, cap)
    rate = when(size > 0, least(target / size, lit(float(max_repeats)))).otherwise(0.0)
    return sources.select(
        "source", "documents", size, target.alias("target"), rate.alias("rate")
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    share: float = 1.0,
    max_repeats: float = 3.0,
    seed: int = 0,
    details: str | None = None,
    attempts: int = DEFAULT_ATTEMPTS,
) -> DataFrame:
    """Resample ``docs`` (``doc_id``, ``text``, ``source``, ...) to match the source weights.

    See ``compute_source_targets`` for how weights are applied. Null is treated as its own source, and null text has
    zero words. Each draw depends only on the seed and the id (or the text, if the id is null), so results are
    reproducible and duplicate rows are sampled equally often. Other columns pass through, and empty input gives an
    empty result.

    Each source is sampled ``attempts`` times, and the sample closest to its target is used; ties go to the first.
    This biases the inclusion probability of a document that makes up much of its source. With one attempt, every
    probability equals the fractional part of the rate, but the totals have higher variance.

    If ``details`` is set, a struct column of that name is added or replaced. It holds the document's ``size``, its
    source's ``source_size``, ``target``, ``rate`` and ``attempt``, and the row's ``copy`` number out of ``copies``.
    Unsampled documents are then included too, as copy 0 of 0.
    """
    if attempts < 1:
        raise ValueError("There must be at least one attempt.")
    doc_hash = xxhash64(lit(seed), coalesce(col("doc_id").cast("string"), "text"))
    doc_stats = materialise(
        docs.select("source", word_count("text").alias("size"), doc_hash.alias("lot"))
    )
    plans = _with_best_attempt(
        _compute_targets(doc_stats, weights, share, max_repeats), doc_stats, attempts
    )
    plan_col = unique_column_name(docs, "_plan")
    copy_col = unique_column_name(docs, "_copy")
    df = _with_plan(docs, plans, plan_col, doc_hash)

    copies = _num_copies(col(plan_col)["rate"], doc_hash, col(plan_col)["attempt"])
    copy_numbers = explode(sequence(least(copies, lit(1)), copies))
    if details is None:
        return (
            df.withColumn(copy_col, copy_numbers)
            .filter(col(copy_col) > 0)
            .drop(plan_col, copy_col)
        )
    sized = df.withColumn(
        plan_col,
        col(plan_col).withField("size", word_count("text")).withField("copies", copies),
    )
    exploded = sized.withColumn(copy_col, copy_numbers)
    return exploded.withColumn(
        details, col(plan_col).withField("copy", col(copy_col))
    ).drop(plan_col, copy_col)


def _with_plan(
    rows: DataFrame, plans: DataFrame, name: str, doc_hash: Column
) -> DataFrame:
    """Join each row to its source's sampling plan, added as the struct column ``name``."""
    plan = struct(*plans.drop("source", "documents").columns)
    lookup = plans.select(
        col("source").alias("key"), plan.alias("fact"), col("documents").alias("rows")
    )
    return join_lookup(
        rows,
        col("source"),
        lookup,
        name,
        spread_by=doc_hash,
        extra_bytes=octet_length("key"),
    )


def _num_copies(rate: Column, doc_hash: Column, attempt: Column) -> Column:
    uniform = shiftrightunsigned(xxhash64(doc_hash, attempt), 11) / 2.0**53
    return (floor(rate) + (uniform < rate - floor(rate)).cast("int")).cast("int")


def _with_best_attempt(
    targets: DataFrame, doc_stats: DataFrame, attempts: int
) -> DataFrame:
    """Add the ``attempt`` whose sampled word count is closest to each source's target, without reading any text."""
    attempt = col("attempt")
    sampled_words = F.sum(col("size") * _num_copies(col("rate"), col("lot"), attempt))
    return (
        _with_plan(doc_stats, targets, "plan", col("lot"))
        .select(
            *doc_stats.columns,
            "plan.*",
            explode(sequence(lit(1), lit(attempts))).alias("attempt")
        )
        .groupBy("source", "source_size", "target", "rate", attempt)
        .agg(
            count("*").alias("documents"),
            F.abs(sampled_words - col("target")).alias("miss"),
        )
        .groupBy(*targets.columns)
        .agg(F.min(struct("miss", attempt))["attempt"].alias("attempt"))
    )
