"""Forecast next-hour visits for each active article."""

from datetime import date
from math import tau

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    cos,
    expm1,
    greatest,
    lit,
    log1p,
    pmod,
    sin,
)

from readmeter.functions.clock import day_start, hour_number
from readmeter.models.linear import fit_linear
from readmeter.operators.summaries import summarise_visits
from readmeter.operators.trends import HOURS_PER_DAY
from readmeter.sources.scratch import checkpoint

# Window sizes for the rolling mean visit features. Each window ends with, and includes, the current hour.
HISTORY_HOURS = (1, 2, 4, 12, 24, 168)


def forecast_next_hour(visits: DataFrame, first_day: date) -> DataFrame:
    """Return a ``forecast`` of next-hour visits for each document and active hour from ``first_day`` on.

    A single linear regression is fitted across all documents, using log-transformed recent traffic and time of day as
    features. It trains only on hours whose target hour also falls before ``first_day``.
    """
    hour = col("hour")
    window = Window.partitionBy("document_id").orderBy("hour")
    features = {
        f"level_{hours}": log1p(
            F.sum("visits").over(window.rangeBetween(1 - hours, 0)) / hours
        )
        for hours in HISTORY_HOURS
    }
    angle = pmod(hour, lit(HOURS_PER_DAY)) * tau / HOURS_PER_DAY
    for name, fourier_term in {"sine": sin(angle), "cosine": cos(angle)}.items():
        features |= {
            name: fourier_term,
            f"{name}_by_level": fourier_term * features[f"level_{HOURS_PER_DAY}"],
        }
    label = log1p(coalesce(F.sum("visits").over(window.rangeBetween(1, 1)), lit(0)))

    hourly = summarise_visits(visits).select("document_id", "window_start", "visits")
    featurised = hourly.withColumn("hour", hour_number("window_start")).withColumns(
        features | {"label": label}
    )
    examples = checkpoint(featurised)

    first_hour = hour_number(day_start(lit(first_day)))
    training = examples.filter(hour + 1 < first_hour)
    inference = examples.filter(hour >= first_hour)
    if training.isEmpty():
        return inference.select(
            *hourly.columns, expm1(f"level_{HOURS_PER_DAY}").alias("forecast")
        )
    log_visits = fit_linear(
        LinearRegression(solver="normal", regParam=0.001), training, list(features)
    )
    return inference.select(
        *hourly.columns, expm1(greatest(log_visits, lit(0.0))).alias("forecast")
    )
