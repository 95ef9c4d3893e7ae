"""Detect text files that start with U+FEFF, which Spark's reader strips as a byte order mark (BOM).

A line's content must not depend on its position in the file, so the readers in ``logs`` restore the character.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession
from pyspark.sql.functions import udf

from readmeter.shipping import ship_library

MARK = "\ufeff"

# Up to this many files, checking on the driver is faster than launching a Spark job.
MAX_FILES_WITHOUT_A_JOB = 32


def starts_with_bom(uri: str) -> bool:
    """Return whether a file starts with a BOM. Return False if Arrow can't open it, so any BOM stays stripped."""
    try:
        filesystem, path = FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))
        stream = filesystem.open_input_stream(path)
    except (OSError, pa.ArrowException):
        return False
    with stream:
        return stream.read(3) == MARK.encode()


def find_files_with_bom(spark: SparkSession, uris: list[str]) -> list[str]:
    """Return the URIs of the files that start with a BOM."""
    if len(uris) <= MAX_FILES_WITHOUT_A_JOB:
        return [uri for uri in uris if starts_with_bom(uri)]
    ship_library(spark)
    files = spark.createDataFrame(pa.table({"uri": uris})).repartition(
        spark.sparkContext.defaultParallelism
    )
    has_bom_udf = udf(starts_with_bom, "boolean", useArrow=True).asNondeterministic()
    return [row["uri"] for row in files.filter(has_bom_udf("uri")).collect()]


def index_partition_lines(uri_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Yield each line's index within the partition (``row``) and whether its BOM was stripped (``lost_mark``).

    Each input value is the line's file URI if the line is in the file's first block, and an empty string otherwise.
    """
    row_offset, current_uri = 0, ""
    for batch in uri_batches:
        bom_stripped = np.zeros(len(batch), bool)
        runs = pc.run_end_encode(batch)
        for run_start, uri in zip(
            [0, *runs.run_ends.to_pylist()], runs.values.to_pylist()
        ):
            bom_stripped[run_start] = uri not in ("", current_uri) and starts_with_bom(
                uri
            )
            current_uri = uri
        yield pa.StructArray.from_arrays(
            [np.arange(row_offset, row_offset + len(batch)), bom_stripped],
            ["row", "lost_mark"],
        )
        row_offset += len(batch)
