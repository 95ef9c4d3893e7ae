import random
from decimal import ROUND_HALF_UP, Context, Decimal

from pyspark.sql.functions import col

from readmeter.functions.text import format_exact_hours, format_rounded_hours
from readmeter.operators.reports import format_report, format_summary_lines
from readmeter.schemas import SUMMARY_SCHEMA
from readmeter.session import override_config
from tests.compare import assert_rows
from tests.made_up import make_df, summary, make_uuid

_rng = random.Random(0)
SECONDS = [
    *range(-4000, 4000),
    36_000,
    360_000,
    *(_rng.randrange(-(10**n), 10**n) for n in list(range(5, 19)) * 50),
]


def test_exact_hours_have_34_significant_digits(spark):
    formatted = make_df(spark, zip(SECONDS), "seconds bigint").select(
        "seconds", format_exact_hours(col("seconds"))
    )
    assert_rows(
        formatted,
        [
            (seconds, f"{Context(prec=34).divide(seconds, 3600):f}")
            for seconds in SECONDS
        ],
    )


def test_rounded_hours_round_half_away_from_zero(spark):
    def format_expected(seconds):
        hours = (
            Context(prec=40)
            .divide(seconds, 3600)
            .quantize(Decimal("0.01"), ROUND_HALF_UP)
        )
        return f"{hours or 0:,.2f}"

    formatted = make_df(spark, zip(SECONDS), "seconds bigint").select(
        "seconds", format_rounded_hours(col("seconds"))
    )
    assert_rows(formatted, [(seconds, format_expected(seconds)) for seconds in SECONDS])


def test_summary_lines_use_utc_during_local_dst_gap(spark):
    summaries = make_df(
        spark, [summary("2024-03-31 02:00", 3, 2, 900, 1)], SUMMARY_SCHEMA
    )
    with override_config(spark, {"spark.sql.session.timeZone": "Europe/Berlin"}):
        assert_rows(
            format_summary_lines(summaries),
            [(f"{make_uuid(1)},2024-03-31T02:00:00Z,2024-03-31T02:59:00Z,3,2,0.25,1",)],
        )


def test_report_lists_latest_hour_first(spark):
    summaries = [
        summary("22:00", 1, 1, -17, -1),
        summary("23:00", 1_234_567, 45_678, 4_442_418, 999),
    ]
    latest_row = (
        "2024-06-03 23:00",
        "2024-06-04 00:00",
        "1,234,567",
        "45,678",
        "1,234.01",
        "999",
    )
    earlier_row = ("2024-06-03 22:00", "2024-06-03 23:00", "1", "1", "0.00", "-1")
    assert_rows(
        format_report(make_df(spark, summaries, SUMMARY_SCHEMA)),
        [
            (make_uuid(1), 1, "00000001...", *latest_row),
            (make_uuid(1), 2, "00000001...", *earlier_row),
        ],
    )
