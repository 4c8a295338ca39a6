"""Publish Parquet snapshots at a fixed path, for readers that do not support versioned exports."""

import re
import shutil
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hirescope.storage import folders
from hirescope.storage.direct import DirectFolder

_SNAPSHOT_FILE_TEMPLATE = "snapshot-{:06d}.zstd.parquet"
_SNAPSHOT_FILE_PATTERN = re.compile(r"snapshot-\d+\.zstd\.parquet")
_COPY_BUFFER_BYTES = 8 << 20


def publish(df: DataFrame, path: str) -> DataFrame:
    """Replace the snapshot at ``path`` with ``df`` as zstd Parquet, and read it back.

    Never deletes files, and raises if the directory contains anything but a previous snapshot.
    The data is fully staged first, so a failed query leaves the previous snapshot intact. Its files
    are then overwritten, and any stale ones are replaced with empty Parquet files. This last step
    is not atomic: readers may see old and new data, and an interrupted export must be rerun.
    """
    spark = df.sparkSession
    target = DirectFolder.resolve(spark, path, create=True)
    existing_files = target.names()
    if not all(map(_SNAPSHOT_FILE_PATTERN.fullmatch, existing_files)):
        raise FileExistsError(f"{path} holds something other than a snapshot")
    staging_dir = folders.create_temporary_folder(spark)
    part_files = _write(df, staging_dir, "rows")
    file_map = {
        _SNAPSHOT_FILE_TEMPLATE.format(index): part
        for index, part in enumerate(part_files)
    }
    if stale_files := set(existing_files) - file_map.keys():
        file_map |= dict.fromkeys(
            stale_files, _write(df.limit(0), staging_dir, "none")[0]
        )
    _copy(spark, DirectFolder.resolve(spark, staging_dir), target, file_map)
    return spark.read.parquet(path)


def _write(df: DataFrame, staging_dir: str, name: str) -> list[str]:
    df.write.parquet(f"{staging_dir}/{name}", compression="zstd")
    files = DirectFolder.resolve(df.sparkSession, f"{staging_dir}/{name}").names()
    return [f"{name}/{file}" for file in files if file.endswith(".parquet")]


def _copy(
    spark: SparkSession, source: DirectFolder, target: DirectFolder, file_map: dict
) -> None:
    """Copy files on the executors. ``file_map`` maps target file names to source file names."""
    file_pairs = list(file_map.items())

    def copy_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                target_name, source_name = file_pairs[index]
                with source.open(source_name) as src, target.create(target_name) as dst:
                    shutil.copyfileobj(src, dst, _COPY_BUFFER_BYTES)
            yield batch

    spark.range(len(file_pairs), numPartitions=len(file_pairs)).mapInArrow(
        copy_files, "id long"
    ).count()
