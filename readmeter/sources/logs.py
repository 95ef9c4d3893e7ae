"""Raw line sources. Each returns a ``line`` column and, if the source is ordered, a sortable ``seq`` column."""

from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    concat,
    count,
    input_file_name,
    lit,
    monotonically_increasing_id,
    raise_error,
    replace,
    struct,
    url_decode,
    when,
    xxhash64,
    zeroifnull,
)

from readmeter.operators.skew import with_running_aggregate
from readmeter.session import override_config, unset
from readmeter.shipping import ship_library
from readmeter.sources.marks import MARK, find_files_with_bom, index_partition_lines
from readmeter.sources.scratch import checkpoint

SEQ_FIELDS = ("file", "block", "row")
LINE_SEQ_TYPE = "struct<file:string,block:bigint,row:bigint>"

# Broadcast size of one block's four numeric fields. The limit covers 500 TB of text at the default split size.
BLOCK_BYTES = 64
MAX_BROADCAST_BYTES = 256 * 2**20


def _file_path() -> Column:
    """Return each row's decoded file path. Spark percent-encodes paths, which would change their sort order."""
    path = col("_metadata.file_path")
    return when(
        path.contains("%"), url_decode(replace(path, lit("+"), lit("%2B")))
    ).otherwise(path)


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """Read a text file, directory or glob as one row per line. LF, CR and CRLF are all line terminators.

    ``seq`` sorts by file path, then by position in the file. It is computed during the scan, without a shuffle.
    """
    seq = struct(
        _file_path().alias("file"),
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("row"),
    )
    raw_df = spark.read.text(path)
    bom_files = find_files_with_bom(spark, raw_df.inputFiles())
    if not bom_files:
        return raw_df.select(seq.alias("seq"), col("value").alias("line"))

    in_bom_block = input_file_name().isin(bom_files) & (
        col("_metadata.file_block_start") == 0
    )
    lines = raw_df.select(
        seq.alias("seq"), "value", in_bom_block.alias("in_marked_block")
    )
    is_first_line = col("seq.row") == F.min("seq.row").over(
        Window.partitionBy("seq.file")
    )
    restored_df = lines.filter("in_marked_block").select(
        "seq", _restore_bom(is_first_line)
    )
    return restored_df.union(lines.filter("NOT in_marked_block").select("seq", "value"))


def _restore_bom(bom_stripped: Column) -> Column:
    return (
        when(bom_stripped, concat(lit(MARK), "value"))
        .otherwise(col("value"))
        .alias("line")
    )


def unpack_seq(df: DataFrame) -> DataFrame:
    """Flatten the ``seq`` struct from ``read_log`` so it compresses when cached. Other ``seq`` types are unchanged."""
    if dict(df.dtypes).get("seq") != LINE_SEQ_TYPE:
        return df
    return df.withColumns(
        {f"_{field}": col("seq")[field] for field in SEQ_FIELDS}
    ).drop("seq")


def pack_seq(df: DataFrame) -> DataFrame:
    """Rebuild the ``seq`` struct flattened by ``unpack_seq``."""
    field_by_column = {f"_{field}": field for field in SEQ_FIELDS}
    if not field_by_column.keys() <= set(df.columns):
        return df
    seq = struct(
        *(col(column).alias(field) for column, field in field_by_column.items())
    )
    return df.select(seq.alias("seq"), "*").drop(*field_by_column)


def repartition_small_scan(df: DataFrame) -> DataFrame:
    """Repartition a file scan that has too few splits to use all cores, since decoding is expensive.

    A large log already has enough splits and is returned unchanged.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def pin_file_splits(spark: SparkSession) -> AbstractContextManager:
    """Return a context manager that keeps file splits stable across scans, even if the executor count changes."""
    split_config = {
        "spark.sql.files.minPartitionNum": str(spark.sparkContext.defaultParallelism)
    }
    return override_config(spark, unset(spark, split_config))


def number_lines(lines: DataFrame) -> DataFrame:
    """Assign each line from ``read_log`` a 1-based ``position`` across all files, without shuffling the lines.

    Row ids are consecutive within each file block, so a cumulative sum of per-block line counts gives the offsets.
    Build and consume the result inside ``pin_file_splits``; the job fails if the second scan does not match the first.
    """
    block_stats = checkpoint(
        lines.groupBy("seq.file", "seq.block").agg(
            count("*").alias("lines"),
            F.min("seq.row").alias("first_row"),
            lit(0).alias("whole_log"),
        )
    )
    offsets = with_running_aggregate(
        block_stats, ["whole_log"], ["file", "block"], F.sum, col("lines")
    ).select(
        xxhash64("file", "block").alias("block_key"),
        "first_row",
        "lines",
        zeroifnull("earlier").alias("earlier"),
    )
    if block_stats.count() * BLOCK_BYTES <= MAX_BROADCAST_BYTES:
        offsets = broadcast(offsets)
    row_in_block = col("seq.row") - col("first_row") + 1
    split_error = raise_error(
        "The log's files or their splits changed while its lines were being numbered."
    )
    position = when(
        row_in_block.between(1, col("lines")), col("earlier") + row_in_block
    ).otherwise(split_error)
    joined_df = lines.withColumn("block_key", xxhash64("seq.file", "seq.block")).join(
        offsets, "block_key", "left"
    )
    return joined_df.select(position.alias("position"), "line")


def as_lines(
    source: DataFrame, text: Column | str, seq: Column | str | None = None
) -> DataFrame:
    """Convert a string or binary column of a table or stream to ``line``: one message per value, even if multiline.

    ``seq`` is the source's ordering column, such as a queue offset. ``received_at`` is preserved if present.
    """

    def to_column(value: Column | str) -> Column:
        return col(value) if isinstance(value, str) else value

    seq_cols = [] if seq is None else [to_column(seq).alias("seq")]
    arrival_cols = ["received_at"] if "received_at" in source.columns else []
    return source.select(
        *seq_cols, *arrival_cols, to_column(text).cast("string").alias("line")
    )


def stream_log(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a directory of text files as a stream of lines, with the same ``seq`` struct as ``read_log``.

    ``received_at`` is the file's modification time. Spark has no built-in function to number streaming rows, so
    a small Arrow UDF does it; the line text is not passed through the UDF.
    """
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    ship_library(spark)
    block_start = col("_metadata.file_block_start")
    index_udf = arrow_udf(
        index_partition_lines, "row bigint, lost_mark boolean"
    ).asNondeterministic()
    indexed_df = reader.text(path).select(
        _file_path().alias("file"),
        block_start.alias("block"),
        index_udf(
            when(block_start == 0, col("_metadata.file_path")).otherwise("")
        ).alias("place"),
        col("_metadata.file_modification_time").alias("received_at"),
        "value",
    )
    seq = struct("file", "block", col("place.row").alias("row"))
    return indexed_df.select(
        seq.alias("seq"), "received_at", _restore_bom(col("place.lost_mark"))
    )
