"""Numeric surrogate keys that replace long ids in jobs that shuffle them repeatedly."""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, isnotnull, monotonically_increasing_id

from readmeter.operators.skew import MAX_BROADCAST_ROWS
from readmeter.sources.scratch import materialise


@dataclass(frozen=True)
class Numbering:
    """A lookup ``table`` mapping ``size`` ids to surrogate keys. The mapping preserves sort order and nulls."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, ids: DataFrame) -> "Numbering":
        """Build the mapping from the single-column DataFrame ``ids``, which may contain duplicates."""
        sorted_ids = ids.toDF("_id").filter(isnotnull("_id")).distinct().orderBy("_id")
        table = materialise(
            sorted_ids.withColumn("_number", monotonically_increasing_id())
        )
        return cls(table, table.count())

    def encode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the ids in ``columns`` with their surrogate keys."""
        return self._replace(rows, columns, "_id", "_number")

    def decode(self, rows: DataFrame, *columns: str) -> DataFrame:
        """Replace the surrogate keys in ``columns`` with the original ids."""
        return self._replace(rows, columns, "_number", "_id")

    def _replace(
        self,
        rows: DataFrame,
        columns: tuple[str, ...],
        key_column: str,
        value_column: str,
    ) -> DataFrame:
        lookup = (
            broadcast(self.table) if self.size <= MAX_BROADCAST_ROWS else self.table
        )
        for column in columns:
            joined = rows.join(lookup, col(column) == col(key_column), "left")
            rows = joined.withColumn(column, col(value_column)).drop(
                key_column, value_column
            )
        return rows
