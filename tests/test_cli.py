import pytest

from readmeter import Table, plans
from readmeter.cli import main
from readmeter.schemas import FEED_SCHEMA, LOG_SCHEMA, SUMMARY_COLUMNS, VISIT_COLUMNS
from readmeter.session import DEFAULT_CONFIG, override_config, unset
from readmeter.sources.published import read_output
from tests.compare import assert_rows
from tests.made_up import (
    to_json_line,
    ts,
    create,
    to_log_rows,
    numbered,
    summary,
    update,
    make_uuid,
    make_visit,
    write_rows,
)

MESSAGES = numbered(
    [
        create("10:20"),
        update("10:30", 1200, 1),
        create("11:59:30", 2),
        update("12:00", 60, 0, 2),
    ]
)
SUMMARIES = [summary("10:00", 1, 1, 1200, 1), summary("11:00", 1, 1, 0, 0)]


@pytest.fixture
def run(spark):
    """Yield a CLI runner that uses the test SparkSession, and restore the session config on teardown."""
    with override_config(spark, unset(spark, DEFAULT_CONFIG)):
        yield lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def log(tmp_path):
    path = tmp_path / "logs" / "visits.log"
    path.parent.mkdir()
    # The last line is deliberately malformed.
    path.write_text("\n".join([*map(to_json_line, MESSAGES), "not json"]))
    return path


def read_stored_summaries(spark, output_dir):
    return read_output(spark, f"{output_dir}/summaries").select(SUMMARY_COLUMNS)


def test_input_path_is_required(run, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("lines")
    assert exc_info.value.code == 2
    assert "required: input_path" in capsys.readouterr().err


def test_missing_file_error_includes_file_name(run, tmp_path, capsys):
    with pytest.raises(SystemExit) as exc_info:
        run("lines", tmp_path / "absent.log")
    assert exc_info.value.code == 1
    assert "absent.log" in capsys.readouterr().err


def test_lines_are_written_and_rejects_reported(run, log, tmp_path, capsys):
    expected = [
        f"{make_uuid(1)},2024-06-03T10:00:00Z,2024-06-03T10:59:00Z,1,1,0.{'3' * 34},1",
        f"{make_uuid(1)},2024-06-03T11:00:00Z,2024-06-03T11:59:00Z,1,1,0,0",
    ]
    run("lines", log, tmp_path / "out")
    files = (tmp_path / "out" / "lines").glob("part-*")
    assert (
        sorted(line for file in files for line in file.read_text().splitlines())
        == expected
    )
    assert "Rejected as malformed_json: 1" in capsys.readouterr().out
    with pytest.raises(SystemExit):
        run("lines", log, tmp_path / "out")
    run("lines", log)
    assert set(expected) <= set(capsys.readouterr().out.splitlines())


def test_publishes_backfills_reports_and_exports_table(
    spark, run, log, tmp_path, capsys
):
    output_dir = tmp_path / "out"
    run("table", log, output_dir, "--anchor", "exact", "--gap-minutes", 5)
    assert_rows(
        read_stored_summaries(spark, output_dir),
        [summary("10:00", 1, 1, 0, 0), summary("11:00", 1, 1, 60, 0)],
    )
    run("backfill", log, output_dir, "--day", "2024-06-03")
    run("export", output_dir / "summaries", tmp_path / "plain")
    assert_rows(spark.read.parquet(str(tmp_path / "plain")).drop("day"), SUMMARIES)
    run("report", output_dir / "summaries", "--document", make_uuid(1))
    stdout = capsys.readouterr().out
    assert (
        stdout.index("2024-06-03 12:00")
        < stdout.index("2024-06-03 10:00")
        < stdout.index("0.33")
    )


def test_loads_day_and_merges_late_data(spark, run, tmp_path, capsys):
    write_rows(tmp_path / "log.parquet", to_log_rows(MESSAGES[:1]), LOG_SCHEMA)
    (tmp_path / "late.log").write_text(
        "\n".join([*map(to_json_line, MESSAGES[1:]), "made-up junk"])
    )
    run("load-day", tmp_path / "log.parquet", tmp_path / "out", "--day", "2024-06-03")
    run("merge", tmp_path / "late.log", tmp_path / "out", "--name", "late")
    assert "Rejected as malformed_json: 1" in capsys.readouterr().out
    assert_rows(read_stored_summaries(spark, tmp_path / "out"), SUMMARIES)


def test_streams_and_scans_directory(spark, run, log, tmp_path):
    run("stream", log.parent, tmp_path / "out", "--job", "summaries", "--finish")
    assert_rows(read_stored_summaries(spark, tmp_path / "out"), SUMMARIES)
    run("scan", log.parent, tmp_path / "out")
    assert_rows(
        spark.read.parquet(f"{tmp_path}/out/log"),
        enumerate(log.read_text().splitlines(), 1),
    )


def test_loads_and_streams_typed_feed(spark, run, tmp_path, capsys):
    late_message = MESSAGES[1]._replace(received_at=ts("10:41"))
    write_rows(
        tmp_path / "feed" / "0.parquet", [MESSAGES[0], late_message], FEED_SCHEMA
    )
    run("load-visits", tmp_path / "feed", tmp_path / "daily", "--day", "2024-06-03")
    visits_df = Table(spark, f"{tmp_path}/daily/visits").read().select(VISIT_COLUMNS)
    assert_rows(visits_df, [make_visit("10:20", 1, seconds=1200, completed=1)])
    run(
        "stream",
        tmp_path / "feed",
        tmp_path / "live",
        "--job",
        "closed-visits",
        "--tolerance-minutes",
        10,
        "--finish",
    )
    assert_rows(
        Table(spark, f"{tmp_path}/live/visits").read(), [make_visit("10:20", 1)]
    )
    assert "untimely: 1" in capsys.readouterr().out


def test_runs_query_by_name(spark, run, awkward_dir, tmp_path):
    run("query", awkward_dir, tmp_path / "out", "--name", "reader_retention")
    assert_rows(
        spark.read.parquet(str(tmp_path / "out")),
        plans.reader_retention(spark, awkward_dir),
    )
