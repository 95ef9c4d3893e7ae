"""Full-refresh outputs, written as plain Parquet directories that any tool can read.

Spark's overwrite mode deletes the old data before the new data exists. Each output is therefore staged under
``_drafts`` in the job's output directory, then renamed into place. The previous version is kept under ``_replaced``.
"""

from collections.abc import Sequence
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from readmeter.sources.files import Folder
from readmeter.sources.table import RECEIPT_FOLDER, Table


def publish(
    df: DataFrame, output: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` to the directory ``name`` under ``output``, replacing any previous version, and read it back."""
    spark = df.sparkSession
    version = f"{name}-{uuid4().hex}"
    df.write.partitionBy(*partition_by).parquet(f"{output}/_drafts/{version}")
    output_dir = Folder(spark, output)
    if output_dir.has(name):
        output_dir.rename(name, f"_replaced/{version}")
    output_dir.rename(f"_drafts/{version}", name)
    return spark.read.schema(df.schema).parquet(f"{output}/{name}")


def read_output(spark: SparkSession, path: str) -> DataFrame:
    """Read a job's current output, whether it is plain Parquet or an incrementally updated ``Table``."""
    return (
        Table(spark, path).read()
        if Folder(spark, path).has(RECEIPT_FOLDER)
        else spark.read.parquet(path)
    )
