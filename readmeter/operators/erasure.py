"""Find the log lines covered by readers' erasure (right to be forgotten) requests."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_distinct,
    col,
    explode,
    isnull,
    lit,
    lower,
    regexp_extract_all,
    when,
)

from readmeter.functions.messages import is_create, is_update
from readmeter.functions.wire import UUID_PATTERN
from readmeter.operators.decode import classify_lines
from readmeter.operators.skew import filter_by_keys
from readmeter.sources.scratch import materialise

CAUSE_OWN_CREATE = "own_create"
CAUSE_OWN_UPDATE = "own_update"
CAUSE_MENTION = "mention"


def find_lines_to_erase(lines: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the ``seq`` and ``cause`` of each line associated with a ``user_id`` in ``requests``.

    This covers the readers' creates, all updates that share a visit id with those creates, and all invalid lines that
    contain one of these user or visit ids anywhere (case-insensitive). Duplicate requests and unknown ids are harmless.
    """
    ids_in_text = array_distinct(
        regexp_extract_all(lower("line"), lit(f"(?=({UUID_PATTERN}))"), 1)
    )
    is_valid = isnull("reason")
    classified = materialise(
        classify_lines(lines).select(
            "seq",
            when(is_valid, col("message_type")).alias("message_type"),
            "visit_id",
            "user_id",
            when(~is_valid, ids_in_text).alias("ids_in_text"),
        )
    )
    user_ids = materialise(
        requests.select(lower("user_id").alias("user_id")).distinct()
    )
    user_count = user_ids.count()
    creates = materialise(
        filter_by_keys(classified.filter(is_create()), user_ids, user_count).select(
            "seq", "visit_id"
        )
    )
    visit_ids = creates.select("visit_id")
    create_count = creates.count()
    updates = filter_by_keys(classified.filter(is_update()), visit_ids, create_count)
    extracted_ids = classified.select("seq", explode("ids_in_text").alias("id"))
    mentions = filter_by_keys(
        extracted_ids, user_ids.union(visit_ids).toDF("id"), user_count + create_count
    )
    return (
        creates.select("seq", lit(CAUSE_OWN_CREATE).alias("cause"))
        .union(updates.select("seq", lit(CAUSE_OWN_UPDATE)))
        .union(mentions.select("seq", lit(CAUSE_MENTION)).distinct())
    )
