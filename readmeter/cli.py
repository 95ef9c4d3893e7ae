"""Turn logs of visit messages into readership figures per article and hour."""

import argparse
from collections.abc import Callable, Sequence
from datetime import date, timedelta

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from readmeter import plans, schemas
from readmeter.functions.messages import is_complete
from readmeter.jobs.incremental import SummaryLoader, VisitLoader
from readmeter.jobs.log_upkeep import compact_log, erase, recover
from readmeter.jobs.whole_log import (
    backfill,
    publish_line_table,
    publish_summaries,
    publish_summary_lines,
)
from readmeter.operators.reports import format_report
from readmeter.operators.sessions import ANCHORS, DEFAULT_RULE, SessionRule
from readmeter.session import build_session
from readmeter.sources.datasets import stream_parquet
from readmeter.sources.files import Folder
from readmeter.sources.logs import (
    as_lines,
    pin_file_splits,
    number_lines,
    read_log,
    repartition_small_scan,
    stream_log,
)
from readmeter.sources.published import read_output
from readmeter.sources.scratch import new_scratch_path
from readmeter.streaming.complete import (
    BoundedSummaries,
    ProvisionalSummaries,
    RunningSummaries,
    SlidingTopDocuments,
)
from readmeter.streaming.endless import DEFAULT_TOLERANCE, ClosedVisits, LiveSummaries
from readmeter.streaming.intake import Quarantine, RedeliveryFilter, UpdateAttribution

Command = Callable[[SparkSession, argparse.Namespace], None]

# Streaming job name -> (job class, input schema, whether it builds visits and therefore takes a session rule).
STREAMS = {
    "summaries": (BoundedSummaries, schemas.LOG_SCHEMA, True),
    "live-summaries": (LiveSummaries, schemas.LOG_SCHEMA, True),
    "quarantine": (Quarantine, schemas.LOG_SCHEMA, False),
    "drop-redeliveries": (RedeliveryFilter, schemas.LOG_SCHEMA, False),
    "closed-visits": (ClosedVisits, schemas.FEED_SCHEMA, True),
    "provisional-summaries": (ProvisionalSummaries, schemas.FEED_SCHEMA, True),
    "attribute-updates": (UpdateAttribution, schemas.FEED_SCHEMA, False),
    "leaders": (SlidingTopDocuments, schemas.FEED_SCHEMA, False),
    "running-summaries": (RunningSummaries, schemas.VISIT_SCHEMA, False),
}


def _build_session_rule(args: argparse.Namespace) -> SessionRule:
    return SessionRule(args.gap_minutes, args.anchor)


def _read_lines(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    if args.format == "parquet":
        return repartition_small_scan(
            spark.read.schema(schemas.LOG_SCHEMA).parquet(args.input)
        )
    return repartition_small_scan(read_log(spark, args.input))


def _print_reject_counts(
    spark: SparkSession, output: str, table_name: str = "rejects"
) -> None:
    if Folder(spark, output).has(table_name):
        for reason, count in sorted(
            read_output(spark, f"{output}/{table_name}")
            .groupBy("reason")
            .count()
            .collect()
        ):
            print(f"Rejected as {reason}: {count} (see {output}/{table_name})")


def _write_summary_lines(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one comma-separated line per article and hour."""
    output = args.output or new_scratch_path(spark, "summary-lines")
    summary_lines = publish_summary_lines(
        _read_lines(spark, args), output, _build_session_rule(args)
    )
    for row in summary_lines.take(args.show):
        print(row.line)
    print(f"All summary lines are in {output}/lines")
    _print_reject_counts(spark, output)


def _table(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the summary table and the reject table of a whole log."""
    publish_summaries(_read_lines(spark, args), args.output, _build_session_rule(args))
    _print_reject_counts(spark, args.output)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Recompute one day of a summary table made by the table command."""
    backfill(_read_lines(spark, args), args.output, args.day, _build_session_rule(args))
    _print_reject_counts(spark, args.output, "backfill-rejects")


def _load_day(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the lines that a Parquet log received on one day to a maintained summary table."""
    SummaryLoader(spark, args.output, _build_session_rule(args)).load_day(
        _read_lines(spark, args), args.day
    )
    _print_reject_counts(spark, args.output)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a delivery of lines to a maintained summary table."""
    with pin_file_splits(spark):
        lines = _read_lines(spark, args)
        if args.format == "text":
            lines = as_lines(number_lines(lines), "line", "position")
        SummaryLoader(spark, args.output, _build_session_rule(args)).merge_delivery(
            lines, args.name
        )
    _print_reject_counts(spark, args.output)


def _load_visits(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the messages that a typed Parquet feed received on one day to a maintained visit table."""
    messages = (
        spark.read.schema(schemas.FEED_SCHEMA).parquet(args.input).filter(is_complete())
    )
    VisitLoader(spark, args.output, _build_session_rule(args)).load_day(
        messages, args.day
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a streaming job on the files that arrive in a folder, resuming where its last run stopped."""
    job_class, schema, takes_rule = STREAMS[args.job]
    if schema == schemas.LOG_SCHEMA and args.format == "text":
        source = stream_log(spark, args.input, args.files_per_batch)
    else:
        source = stream_parquet(spark, args.input, schema, args.files_per_batch)
    options = {"rule": _build_session_rule(args)} if takes_rule else {}
    if issubclass(job_class, ClosedVisits):
        options |= {
            "tolerance": args.tolerance_minutes,
            "disorder": args.disorder_minutes,
        }
    job = job_class(spark, args.output, **options)
    if args.finish:
        job.finish(source)
    else:
        job.run(source, args.every)
    _print_reject_counts(spark, args.output)
    if isinstance(job, ClosedVisits) and job.untimely.labels():
        print(
            f"Set aside as untimely: {job.untimely.read().count()} (see {job.untimely.path})"
        )


def _scan(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load text files into a table of numbered, unparsed lines."""
    publish_line_table(spark, args.input, args.output)


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Shrink a Parquet log to the lines that still matter for visits."""
    compact_log(_read_lines(spark, args), args.output, _build_session_rule(args))
    _print_reject_counts(spark, args.output)


def _erase(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish a Parquet log and its summaries without the readers who asked to be forgotten."""
    erased = erase(
        _read_lines(spark, args),
        spark.read.parquet(args.requests),
        args.output,
        _build_session_rule(args),
    )
    print(
        f"Erased lines: {erased.count()}. Now expire the input, {args.output}/_replaced and the shared folder."
    )
    _print_reject_counts(spark, args.output)


def _recover(spark: SparkSession, args: argparse.Namespace) -> None:
    """Cut intact messages out of the rejected lines of a Parquet log."""
    print(
        f"Recovered messages: {recover(_read_lines(spark, args), args.output).count()}"
    )
    _print_reject_counts(spark, args.output)


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show the newest hours of one article from a summary table."""
    summaries = read_output(spark, args.input)
    report = format_report(summaries.filter(summaries.document_id == args.document))
    report.orderBy("position").drop("document_id", "position").show(
        args.hours, truncate=False
    )


def _export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy the current rows of a table to a new folder of plain files."""
    read_output(spark, args.input).write.format(args.format).save(args.output)


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of tables, and write its result to a new Parquet folder."""
    getattr(plans, args.name)(spark, args.input).write.parquet(args.output)


def _parse_minutes(text: str) -> timedelta:
    return timedelta(minutes=float(text))


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="readmeter", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    log_parser = argparse.ArgumentParser(add_help=False)
    log_parser.add_argument(
        "--format",
        choices=("text", "parquet"),
        default="text",
        help="how raw lines are stored",
    )
    rule_parser = argparse.ArgumentParser(add_help=False)
    rule_parser.add_argument(
        "--gap-minutes",
        type=_parse_minutes,
        default=DEFAULT_RULE.gap,
        help="longest pause within a visit",
    )
    rule_parser.add_argument(
        "--anchor",
        choices=ANCHORS,
        default=DEFAULT_RULE.anchor,
        help="how creates are stamped",
    )
    day_parser = argparse.ArgumentParser(add_help=False)
    day_parser.add_argument(
        "--day",
        type=date.fromisoformat,
        required=True,
        help="UTC day, such as 2025-03-05",
    )

    def add_command(
        name: str,
        handler: Command,
        *parents: argparse.ArgumentParser,
        input_help: str = "log file or folder",
        output_help: str | None = "folder of the job's tables",
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__, parents=parents
        )
        subparser.set_defaults(run=handler)
        subparser.add_argument("input", metavar="input_path", help=input_help)
        if output_help:
            subparser.add_argument("output", metavar="output_path", help=output_help)
        return subparser

    lines_parser = add_command(
        "lines", _write_summary_lines, log_parser, rule_parser, output_help=None
    )
    lines_parser.add_argument(
        "output",
        nargs="?",
        metavar="output_path",
        help="new folder (default: in the shared folder)",
    )
    lines_parser.add_argument(
        "--show", type=int, default=20, help="how many of the lines to print as well"
    )
    add_command("table", _table, log_parser, rule_parser)
    add_command("backfill", _backfill, log_parser, rule_parser, day_parser)
    add_command("load-day", _load_day, rule_parser, day_parser).set_defaults(
        format="parquet"
    )
    add_command("merge", _merge, log_parser, rule_parser).add_argument(
        "--name", required=True, help="a name is merged only once"
    )
    add_command(
        "load-visits",
        _load_visits,
        rule_parser,
        day_parser,
        input_help="feed file or folder",
    )
    add_command("scan", _scan)
    add_command("compact", _compact, rule_parser).set_defaults(format="parquet")
    add_command("recover", _recover).set_defaults(format="parquet")
    erase_parser = add_command("erase", _erase, rule_parser)
    erase_parser.set_defaults(format="parquet")
    erase_parser.add_argument(
        "--requests", required=True, help="Parquet table with the column user_id"
    )

    stream_parser = add_command(
        "stream",
        _stream,
        log_parser,
        rule_parser,
        input_help="folder in which files arrive",
    )
    stream_parser.add_argument("--job", required=True, choices=STREAMS)
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.add_argument(
        "--tolerance-minutes",
        type=_parse_minutes,
        default=DEFAULT_TOLERANCE,
        help="for closing visits",
    )
    stream_parser.add_argument(
        "--disorder-minutes",
        type=_parse_minutes,
        default=timedelta(0),
        help="for closing visits",
    )
    run_mode = stream_parser.add_mutually_exclusive_group()
    run_mode.add_argument(
        "--every", help='keep running, with one batch per interval such as "10 minutes"'
    )
    run_mode.add_argument(
        "--finish",
        action="store_true",
        help="the input has ended: write what waited for that",
    )

    report_parser = add_command(
        "report", _report, input_help="summary table", output_help=None
    )
    report_parser.add_argument("--document", required=True, help="the article's id")
    report_parser.add_argument("--hours", type=int, default=24)
    export_parser = add_command(
        "export", _export, input_help="table", output_help="new folder"
    )
    export_parser.add_argument(
        "--format", choices=("parquet", "json"), default="parquet"
    )
    query_parser = add_command(
        "query", _query, input_help="folder of input tables", output_help="new folder"
    )
    query_parser.add_argument(
        "--name",
        required=True,
        choices=plans.__all__,
        metavar="NAME",
        help="one of: %(choices)s",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = build_parser()
    args = parser.parse_args(argv)
    try:
        args.run(build_session(), args)
    except (AnalysisException, FileExistsError, FileNotFoundError, ValueError) as error:
        parser.exit(1, f"{parser.prog}: error: {error}\n")
