"""Cluster readers by how often, how long and how completely they read."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    greatest,
    lit,
    log1p,
    stddev_pop,
)

from readmeter.models.linear import fit_to_convergence
from readmeter.sources.scratch import checkpoint

READER_FEATURES = ("activity", "attention", "finish_rate")


def compute_reader_features(visits: DataFrame) -> DataFrame:
    """Compute each reader's log-scaled visit count, log-scaled mean engaged seconds and completion rate."""
    return visits.groupBy("user_id").agg(
        log1p(count("*")).alias("activity"),
        log1p(avg(greatest("engaged_seconds", lit(0)))).alias("attention"),
        avg((col("completed") >= 1).cast("double")).alias("finish_rate"),
    )


def segment_readers(
    visits: DataFrame, num_segments: int = 5, seed: int = 1
) -> DataFrame:
    """Return each reader's features and ``segment``, assigned by k-means on the standardised features."""
    features = checkpoint(compute_reader_features(visits))
    reader_count, means, stddevs = features.agg(
        count("*"),
        array(*map(avg, READER_FEATURES)),
        array(*map(stddev_pop, READER_FEATURES)),
    ).first()
    if not reader_count:
        return features.withColumn("segment", lit(0))
    standardised = [
        (col(name) - mean) / (stddev or 1.0)
        for name, mean, stddev in zip(READER_FEATURES, means, stddevs)
    ]
    training_data = features.withColumn(
        "features", array_to_vector(array(*standardised))
    )
    # Unlike the default solver, the row solver handles having fewer distinct readers than segments.
    kmeans = KMeans(
        k=num_segments, seed=seed, tol=0.005, solver="row", predictionCol="segment"
    )
    model = fit_to_convergence(kmeans, training_data, lambda summary: summary.numIter)
    return model.transform(training_data).drop("features")
