"""Predict at the start of a visit whether the reader will finish the article."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    isnotnull,
    lit,
    log,
    when,
)

from readmeter.functions.clock import utc_day
from readmeter.models.linear import fit_linear
from readmeter.operators.skew import join_skew_aware
from readmeter.sources.scratch import checkpoint

EXAMPLE_KEYS = ["visit_id", "created_at", "user_id", "document_id"]

# Pseudo-counts that smooth completion rates towards the global mean, so small samples carry little weight.
PRIOR_COUNTS = {"user_id": 4, "document_id": 15}


def predict_completion(visits: DataFrame, first_day: date) -> DataFrame:
    """Predict the completion ``probability`` of each distinct visit from ``first_day`` on, training on earlier visits.

    Fits a logistic regression on per-reader and per-document completion rates. Leave-one-out target encoding excludes
    each training example's own label, so its features match those of a new visit. Unseen readers and documents fall
    back to the global mean.
    """
    examples = checkpoint(
        visits.groupBy(*EXAMPLE_KEYS)
        .agg((F.max("completed") >= 1).cast("int").alias("label"))
        .withColumn("label", when(utc_day("created_at") < lit(first_day), col("label")))
    )
    is_train = isnotnull("label")
    n_train, n_completed = examples.agg(
        count("label"), count_if(col("label") == 1)
    ).first()
    base_rate = (n_completed + 1) / (n_train + 2)
    if n_completed in (0, n_train):
        return examples.filter(~is_train).select(
            *EXAMPLE_KEYS, lit(base_rate).alias("probability")
        )

    encoded = examples
    for key, prior_count in PRIOR_COUNTS.items():
        stats = (
            examples.filter(is_train)
            .groupBy(key)
            .agg(count("*").alias("cases"), F.sum("label").alias("finished"))
        )
        encoded = join_skew_aware(encoded, stats, [key], "left").select(
            *encoded.columns,
            _leave_one_out_log_odds(base_rate, prior_count).alias(f"{key}_odds"),
        )
    encoded = checkpoint(encoded)
    regression = LogisticRegression(regParam=0.001, tol=1e-4)
    log_odds = fit_linear(
        regression, encoded.filter(is_train), [f"{key}_odds" for key in PRIOR_COUNTS]
    )
    return encoded.filter(~is_train).select(
        *EXAMPLE_KEYS, (1 / (1 + exp(-log_odds))).alias("probability")
    )


def _leave_one_out_log_odds(base_rate: float, prior_count: int) -> Column:
    n_examples = coalesce("cases", lit(0)) - isnotnull("label").cast("int")
    n_completed = coalesce("finished", lit(0)) - coalesce("label", lit(0))
    return log(
        (n_completed + prior_count * base_rate)
        / (n_examples - n_completed + prior_count * (1 - base_rate))
    )
