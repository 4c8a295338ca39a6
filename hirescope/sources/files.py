"""Read raw files as landing tables, for data collected before the data directory existed.

Write a result to ``<data_dir>/<table>.parquet`` to make it available to the jobs.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_PARTITION_ROW_MASK = (1 << 33) - 1


def read_line_file(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON Lines file or directory as ``board_lines``, with the file path in ``part``.

    Line numbers in each split start at twice its byte offset. A split never has twice as many
    lines as bytes, so the numbers have gaps but preserve file order.
    """
    row_index = F.monotonically_increasing_id().bitwiseAND(_PARTITION_ROW_MASK)
    line_no = F.col("_metadata.file_block_start") * 2 + row_index
    lines = spark.read.text(path).select("_metadata.file_path", line_no, "value")
    return lines.toDF("part", "line_no", "line")


def read_code_list_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of multi-line ``<list name>.json`` files as ``code_lists``."""
    files = spark.read.text(input_dir, wholetext=True, pathGlobFilter="*.json")
    return files.select(_file_stem().alias("list_name"), F.col("value").alias("body"))


def read_page_files(spark: SparkSession, input_dir: str) -> DataFrame:
    """Read a directory of ``<offer id>.html`` files as ``board_pages`` with ``run_id`` 0."""
    files = spark.read.text(input_dir, wholetext=True, pathGlobFilter="*.html")
    offer_id = _file_stem().cast("bigint")
    modified_at = F.convert_timezone(
        None, F.lit("UTC"), "_metadata.file_modification_time"
    )
    return files.select(
        offer_id.alias("fetch_id"),
        F.lit(0).cast("bigint").alias("run_id"),
        offer_id.alias("offer_id"),
        F.lit(1).alias("attempt"),
        modified_at.alias("fetched_at"),
        F.lit(200).alias("status"),
        F.col("value").alias("html"),
    )


def _file_stem() -> Column:
    return F.substring_index("_metadata.file_name", ".", 1)
