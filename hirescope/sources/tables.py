"""Read input tables from a data directory.

A table is a Parquet file or directory named ``<table>.parquet``. If the data directory is also the
warehouse, a committed keyed table takes precedence over the file it was initialized from, so one
job's output becomes the next job's input.
"""

from pyspark.sql import DataFrame, SparkSession

from hirescope.schemas import BACKFILL_SCHEMA, KEYS, TABLES, INITIALLY_UNKEYED_TABLES
from hirescope.session import allow_duplicate_json_keys
from hirescope.sources.keyed_table import KeyedTable
from hirescope.sources.warehouse import Warehouse
from hirescope.storage import folders

# Maximum input size per micro-batch, which also bounds the input to any single task.
DEFAULT_BATCH_BYTES = 16 << 30


class MissingInputError(Exception):
    """Raised when a required table or column is missing."""


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in the data directory."""
    has_files = folders.exists(spark, f"{data_dir}/{name}.parquet")
    return has_files or _find_committed_table(spark, data_dir, name) is not None


def list_available_tables(spark: SparkSession, data_dir: str) -> list[str]:
    """Return the sorted names of the known tables present in the data directory."""
    return sorted(name for name in TABLES if has_table(spark, data_dir, name))


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, followed by any backfilled columns.

    Declared columns missing from older files are read as null.
    """
    allow_duplicate_json_keys(spark)
    if committed_table := _find_committed_table(spark, data_dir, name):
        df = committed_table.read()
        known_columns = {*TABLES[name].names, *BACKFILL_SCHEMA.names}
        return df.select(*(column for column in df.columns if column in known_columns))
    return spark.read.schema(TABLES[name]).parquet(_files(spark, data_dir, name))


def read_table_or_empty(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, or return an empty DataFrame with its schema if it does not exist yet."""
    if has_table(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return spark.read.schema(TABLES[name]).parquet()


def read_table_as_stored(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its stored schema, for jobs that must detect missing columns."""
    if committed_table := _find_committed_table(spark, data_dir, name):
        return committed_table.read()
    return spark.read.option("mergeSchema", True).parquet(_files(spark, data_dir, name))


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read a table as a file stream with its declared schema."""
    allow_duplicate_json_keys(spark)
    # File streams require a directory or a glob. Using a glob also supports single-file tables.
    pattern = _files(spark, data_dir, name).removesuffix("parquet") + "{parquet}"
    reader = spark.readStream.schema(TABLES[name]).option(
        "maxBytesPerTrigger", batch_bytes
    )
    # By default Spark ignores files that are a week older than the newest one it has seen.
    return reader.option("maxFileAge", "36500d").parquet(pattern)


def open_keyed_table(warehouse: Warehouse, data_dir: str, name: str) -> KeyedTable:
    """Open a keyed warehouse table, seeded from the data directory's table if there is one."""
    spark = warehouse.spark
    initial_df = (
        read_table(spark, data_dir, name) if has_table(spark, data_dir, name) else None
    )
    return warehouse.table(
        name, TABLES[name], KEYS[name], (), initial_df, name in INITIALLY_UNKEYED_TABLES
    )


def _find_committed_table(
    spark: SparkSession, data_dir: str, name: str
) -> KeyedTable | None:
    if name not in KEYS:
        return None
    table = Warehouse(spark, data_dir).table(name, TABLES[name], KEYS[name])
    return table if table.folder.latest() else None


def _files(spark: SparkSession, data_dir: str, name: str) -> str:
    path = f"{data_dir}/{name}.parquet"
    if not folders.exists(spark, path):
        raise MissingInputError(f"Table {name} is missing from {data_dir}")
    return path
