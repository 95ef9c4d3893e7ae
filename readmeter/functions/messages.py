"""Expressions over the columns of a typed message."""

from datetime import timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    isnan,
    isnotnull,
    least,
    lit,
    unix_micros,
    when,
)

from readmeter.functions.clock import to_micros
from readmeter.schemas import CREATE, UPDATE

INT_MIN = -(2**31)
INT_MAX = 2**31 - 1


def is_create() -> Column:
    return col("message_type") == CREATE


def is_update() -> Column:
    return col("message_type") == UPDATE


def is_complete() -> Column:
    """Check that a typed feed row has a known message type and all fields required for that type."""
    has_create_fields = (
        isnotnull("user_id") & isnotnull("document_id") & isnotnull("created_at")
    )
    has_update_fields = isnotnull("engaged_seconds") & isnotnull("updated_at")
    return isnotnull("visit_id") & (
        (is_create() & has_create_fields) | (is_update() & has_update_fields)
    )


def event_time() -> Column:
    """Return the time the message was sent, according to the device clock."""
    return when(is_create(), col("created_at")).otherwise(col("updated_at"))


def is_within_tolerance(tolerance: timedelta) -> Column:
    """Check that the event time is at most ``tolerance`` before or after ``received_at``."""
    return F.abs(unix_micros(event_time()) - unix_micros("received_at")) <= to_micros(
        tolerance
    )


def nan_to_null(completion: Column) -> Column:
    """Replace a NaN completion with null, since Spark orders NaN above every number."""
    return when(~isnan(completion), completion)


def truncate_completion(completion: Column) -> Column:
    """Truncate a completion to an integer, clamped to the 32-bit range. Null and NaN become 0."""
    completion_or_zero = coalesce(nan_to_null(completion), lit(0.0))
    return greatest(least(completion_or_zero, lit(INT_MAX)), lit(INT_MIN)).cast("int")
