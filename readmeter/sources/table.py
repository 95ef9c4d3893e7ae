"""Parquet tables with atomic, idempotent writes, used by incremental loads and streaming jobs.

Overwriting Parquet in place loses data if the job fails midway, and appending duplicates rows on retry. Each write
therefore goes to a new directory and becomes visible only once a small commit file (a receipt) under ``_writes``
references it. Files are never deleted or modified in place. A table supports one writer at a time. Full-refresh
outputs use ``published`` instead.
"""

import json
from collections.abc import Collection, Sequence
from functools import lru_cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import concat, lit
from pyspark.sql.types import StructType

from readmeter.sources.files import Folder
from readmeter.sources.scratch import cached

RECEIPT_FOLDER = "_writes"
UNPARTITIONED = -1

# Every Nth commit also stores a snapshot of the prior table state, so rebuilding the state reads at most N commits.
RECEIPTS_PER_SUMMARY = 32


class Table:
    """A table at ``path``, optionally partitioned by ``partition``, an integer expression with a bounded range.

    Partitions are stored as a sort column rather than as directories. Reads skip the row groups of other partitions,
    and a write that touches many partitions produces no extra files.

    A write may have a ``label``, such as the load date or batch id, which acts as an idempotency key. A second write
    with the same label is a no-op, making reruns and restarts safe. A table that has never been written reads as
    empty if ``schema`` is given, and raises an error otherwise.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        partition: Column | None = None,
        schema: str | None = None,
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self._partition = partition
        self._schema = schema
        self._receipts = Folder(spark, f"{self.path}/{RECEIPT_FOLDER}")
        self._receipt = lru_cache(2 * RECEIPTS_PER_SUMMARY)(self._read_receipt)
        self._known_writes = 0

    def labels(self) -> list[str]:
        """Return the labels of all commits, oldest first."""
        return self._state(self._writes())[0]

    def has(self, label: str) -> bool:
        return label in self.labels()

    def partitions(self) -> list[int]:
        return list(self._state(self._writes())[1])

    def partitions_of(self, rows: DataFrame) -> list[int]:
        """Return the distinct partition values for ``rows``."""
        if self._partition is None:
            return [UNPARTITIONED]
        return [row[0] for row in rows.select(self._partition).distinct().collect()]

    def read(
        self, partitions: Collection[int] | None = None, before: str | None = None
    ) -> DataFrame:
        """Read the current snapshot, or the one preceding the commit labelled ``before``.

        Only directories that hold rows for the requested partitions are listed.
        """
        partition_dirs = self._state(
            self._writes() if before is None else self.labels().index(before)
        )[1]
        selected_partitions = (
            partition_dirs.keys()
            if partitions is None
            else partition_dirs.keys() & partitions
        )
        return self._scan({part: partition_dirs[part] for part in selected_partitions})

    def written_by(self, label: str) -> DataFrame:
        """Read the rows written by the commit with the given label."""
        commit = self._receipt(self.labels().index(label))
        return self._scan(dict.fromkeys(commit["partitions"], [commit["folder"]]))

    def folders(self) -> list[str]:
        """Return the data directories referenced by the current snapshot. All others may be expired."""
        return self._paths(self._state(self._writes())[1])

    def append(self, rows: DataFrame, label: str | None = None) -> None:
        self._write(rows, label, replaces=[])

    def replace(
        self,
        rows: DataFrame,
        label: str | None = None,
        partitions: Collection[int] | None = None,
    ) -> None:
        """Overwrite the whole table, or the given partitions, with ``rows``. Those that receive no rows are cleared."""
        self._write(
            rows, label, self.partitions() if partitions is None else partitions
        )

    def upsert(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        label: str,
        deleted: Column | None = None,
    ) -> None:
        """Upsert ``rows``, replacing all stored rows with the same keys. Rows matching ``deleted`` act as deletes.

        Only the partitions that ``rows`` touches are rewritten, so the keys must determine the partition.
        """
        if self.has(label):
            return
        with cached(rows):
            partitions = self.partitions_of(rows)
            merged_df = rows if deleted is None else rows.filter(~deleted)
            if self.labels():
                merged_df = merged_df.unionByName(
                    self.read(partitions).join(rows, list(keys), "left_anti")
                )
            self.replace(merged_df, label, partitions)

    def _write(
        self, rows: DataFrame, label: str | None, replaces: Collection[int]
    ) -> None:
        labels, partition_dirs = self._state(self._writes())
        if label in labels:
            return
        if labels and rows.schema.simpleString() != (
            stored_schema := self._stored_schema().simpleString()
        ):
            raise ValueError(
                f"The table at {self.path} holds {stored_schema}, not {rows.schema.simpleString()}."
            )
        data_dir = f"{len(labels):08d}-{uuid4().hex[:12]}"
        target_path = f"{self.path}/{data_dir}"
        partitions = [UNPARTITIONED]
        if self._partition is None:
            rows.write.parquet(target_path)
        else:
            # Rebalancing coalesces small partitions into one file and splits a large one across many tasks.
            output_df = rows.withColumn("_part", self._partition.cast("bigint")).hint(
                "rebalance", "_part"
            )
            output_df = output_df.sortWithinPartitions("_part").withColumn(
                "_version", concat(lit(data_dir), "_part")
            )
            output_df.write.parquet(target_path)
            partitions = self.partitions_of(
                self.spark.read.schema(rows.schema).parquet(target_path)
            )
        commit = {
            "label": label or data_dir,
            "folder": data_dir,
            "schema": rows.schema.jsonValue(),
            "partitions": partitions,
            "replaces": sorted(replaces),
        }
        if len(labels) % RECEIPTS_PER_SUMMARY == 0:
            commit |= {"earlier_labels": labels, "earlier_folders": partition_dirs}
        self._receipts.create_text(f"{len(labels):08d}.json", json.dumps(commit))

    def _writes(self) -> int:
        """Return the number of commits, found by exponential search."""
        step = 1
        while step:
            if self._receipts.has(f"{self._known_writes + step - 1:08d}.json"):
                self._known_writes, step = self._known_writes + step, 2 * step
            else:
                step //= 2
        return self._known_writes

    def _read_receipt(self, index: int) -> dict:
        return json.loads(self._receipts.read_text(f"{index:08d}.json"))

    def _state(self, writes: int) -> tuple[list[str], dict[int, list[str]]]:
        """Return the labels and each partition's active data directories after the first ``writes`` commits."""
        if not writes:
            return [], {}
        commits = [
            self._receipt(index)
            for index in range(writes - 1 - (writes - 1) % RECEIPTS_PER_SUMMARY, writes)
        ]
        partition_dirs = {
            int(part): list(names)
            for part, names in commits[0]["earlier_folders"].items()
        }
        for commit in commits:
            for part in commit["replaces"]:
                partition_dirs.pop(part, None)
            for part in commit["partitions"]:
                partition_dirs.setdefault(part, []).append(commit["folder"])
        return [
            *commits[0]["earlier_labels"],
            *(commit["label"] for commit in commits),
        ], partition_dirs

    def _stored_schema(self) -> StructType:
        if self._known_writes:
            return StructType.fromJson(self._receipt(self._known_writes - 1)["schema"])
        if self._schema is None:
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        return StructType.fromDDL(self._schema)

    def _paths(self, partition_dirs: dict[int, list[str]]) -> list[str]:
        return sorted(
            {
                f"{self.path}/{name}"
                for names in partition_dirs.values()
                for name in names
            }
        )

    def _scan(self, partition_dirs: dict[int, list[str]]) -> DataFrame:
        schema = self._stored_schema()
        if partition_dirs.keys() <= {UNPARTITIONED}:
            return self.spark.read.schema(schema).parquet(*self._paths(partition_dirs))
        schema = schema.add("_part", "long").add("_version", "string")
        rows = self.spark.read.schema(schema).parquet(*self._paths(partition_dirs))
        partitions_sql = ", ".join(f"{part}L" for part in partition_dirs)
        versions_sql = ", ".join(
            f"'{name}{part}'"
            for part, names in partition_dirs.items()
            for name in names
        )
        return rows.filter(
            f"_part IN ({partitions_sql}) AND _version IN ({versions_sql})"
        ).drop("_part", "_version")
