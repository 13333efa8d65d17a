"""Readers for text lines from sockets and from files in a landing directory."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from itemflow.frames import materialize
from itemflow.functions.times import to_utc
from itemflow.schemas import FILE_LINE_SCHEMA
from itemflow.sources.tables import file_stream_reader


def stream_socket_lines(spark: SparkSession, host: str, port: int) -> DataFrame:
    """Stream ``line_text`` from a socket. Sockets are not replayable, so use this for testing only."""
    return spark.readStream.load(format="socket", host=host, port=port).toDF(
        "line_text"
    )


def stream_folder_lines(spark: SparkSession, input_dir: str) -> DataFrame:
    """Stream ``line_text`` from text files as they arrive in a directory."""
    return file_stream_reader(spark).text(input_dir).toDF("line_text")


def stream_dropped_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Stream lines from incoming files that match a glob pattern.

    Streaming DataFrames do not support row numbering, so call ``number_lines`` on each micro-batch
    to add ``line_no``. File names must be unique across all files matching the pattern.
    """
    return _with_file_metadata(file_stream_reader(spark).text(pattern))


def read_dropped_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read lines from files that match a glob pattern as ``schemas.FILE_LINE_SCHEMA`` rows."""
    return number_lines(_with_file_metadata(spark.read.text(pattern)))


def number_lines(lines: DataFrame) -> DataFrame:
    """Add ``line_no`` if it is missing. The lines must come directly from a file scan.

    Large files are split into blocks, one per task. A line's number is its position in its block
    plus the line count of all preceding blocks, so no task has to process an entire file.
    """
    if "line_no" in lines.columns:
        return lines
    block_key = ["file_name", "block_start"]
    scanned_df = materialize(
        lines.withColumn("scan_no", F.monotonically_increasing_id())
    )
    block_stats = scanned_df.groupBy(*block_key).agg(
        F.count("*").alias("size"), F.max("scan_no").alias("last")
    )
    cumulative_lines = F.sum("size").over(
        Window.partitionBy("file_name").orderBy("block_start")
    )
    offsets = block_stats.select(
        *block_key, (cumulative_lines - F.col("last")).alias("shift")
    )
    numbered_df = scanned_df.join(offsets, block_key).withColumn(
        "line_no", F.col("scan_no") + F.col("shift")
    )
    return numbered_df.select(*FILE_LINE_SCHEMA.names)


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    # The file name is URI-encoded, so "+" is literal. Escape it, or url_decode turns it into a space.
    file_name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))
    return text_df.select(
        file_name.alias("file_name"),
        F.col("_metadata.file_block_start").alias("block_start"),
        to_utc(F.col("_metadata.file_modification_time")).alias("landed_at"),
        F.col("value").alias("line_text"),
    )
