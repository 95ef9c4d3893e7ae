import gzip

import pytest

from readmeter import read_log, summarise_lines
from readmeter.jobs.whole_log import publish_line_table
from readmeter.operators import skew
from readmeter.session import override_config
from readmeter.sources import marks
from readmeter.sources.logs import number_lines, repartition_small_scan
from tests.compare import assert_rows, get_executed_plan
from tests.made_up import to_json_line, create, summary, update


def test_line_table_preserves_content_and_order(spark, tmp_path):
    log_dir = tmp_path / "logs"
    log_dir.mkdir()
    long_line = "ü" * 100_000
    (log_dir / "a b.log").write_bytes(b" one \r\ntwo\r\rtwo\n")
    (log_dir / "a#.log").write_bytes(b"")
    (log_dir / "a$.log.gz").write_bytes(gzip.compress(b"packed\n\n"))
    (log_dir / "a+.log").write_bytes(f"{long_line}\n\tLast\u2028line".encode())
    expected = [" one ", "two", "", "two", "packed", "", long_line, "\tLast\u2028line"]
    for _ in range(2):
        assert_rows(
            publish_line_table(spark, str(log_dir), str(tmp_path / "out")),
            enumerate(expected, 1),
        )


def test_line_order_is_preserved_across_input_splits(spark, tmp_path, small_pieces):
    lines = [f"line {number} {'x' * (number % 37)}" for number in range(3000)]
    for name, file_lines in (
        ("0", lines[:200]),
        ("1", lines[200:2900]),
        ("2", lines[2900:]),
    ):
        (tmp_path / name).write_text(
            "".join(f"{line}\r\n" for line in file_lines), newline=""
        )
    with override_config(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": "4000",
            "spark.sql.files.openCostInBytes": "0",
        },
    ):
        assert_rows(number_lines(read_log(spark, str(tmp_path))), enumerate(lines, 1))


@pytest.mark.parametrize("without_a_job", [0, 32])
def test_first_line_preserves_byte_order_mark(
    spark, tmp_path, monkeypatch, without_a_job
):
    monkeypatch.setattr(marks, "MAX_FILES_WITHOUT_A_JOB", without_a_job)
    (tmp_path / "a b+").write_bytes("\ufeffone\n\ufefftwo\nthree".encode())
    (tmp_path / "b").write_bytes(b"four")
    (tmp_path / "c.gz").write_bytes(gzip.compress("\ufeff\nfive".encode()))
    expected = ["\ufeffone", "\ufefftwo", "three", "four", "\ufeff", "five"]
    assert_rows(number_lines(read_log(spark, str(tmp_path))), enumerate(expected, 1))


def test_number_lines_avoids_text_shuffle_and_detects_changed_splits(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    (tmp_path / "log").write_text("line\n" * 1000)
    with override_config(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        numbered_lines = number_lines(read_log(spark, str(tmp_path)))
        plan_above_scan = get_executed_plan(numbered_lines).partition("FileScan text")[
            0
        ]
    assert "BroadcastHashJoin" in plan_above_scan and "Exchange" not in plan_above_scan
    with override_config(
        spark, {"spark.sql.files.maxPartitionBytes": "999"}
    ), pytest.raises(Exception, match="changed"):
        numbered_lines.select("position").collect()


def test_repartitions_only_scans_with_too_few_splits(spark, tmp_path):
    parallelism = spark.sparkContext.defaultParallelism
    for i in range(2 * parallelism):
        (tmp_path / str(i)).write_text("line\n" * 100)
    multi_file_log = read_log(spark, str(tmp_path))
    assert repartition_small_scan(multi_file_log) is multi_file_log
    assert (
        repartition_small_scan(
            read_log(spark, str(tmp_path / "0"))
        ).rdd.getNumPartitions()
        == parallelism
    )


def test_conflicting_messages_are_resolved_by_line_order(spark, tmp_path):
    files = {
        "1.log": [
            create("10:40", document=3),
            create("10:20", document=2),
            update("10:50", 90, 1),
        ],
        "2.log": [
            create("10:10"),
            create("10:10"),
            update("10:50", 80, 1),
            update("10:50", 7, 0),
        ],
    }
    for name, messages in files.items():
        (tmp_path / name).write_text("\n".join(map(to_json_line, messages)))
    assert_rows(
        summarise_lines(read_log(spark, str(tmp_path))),
        [summary("10:00", 1, 1, 7, 0, document=3)],
    )
    assert_rows(
        summarise_lines(read_log(spark, str(tmp_path / "2.log"))),
        [summary("10:00", 1, 1, 7, 0)],
    )
