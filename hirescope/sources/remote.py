"""Send rows in batches to an external keyed table, such as one behind a web API."""

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirescope.operators.keyed import latest_per_key
from hirescope.storage.direct import DirectFolder, UnreachableFolderError

DEFAULT_BATCH_SIZE = 200

# Upserts one batch by key, raising on failure. Runs on the executors and must be idempotent,
# because Spark retries tasks when an executor is lost.
Target = Callable[[pa.RecordBatch], None]


def send_in_batches(
    df: DataFrame,
    target: Target,
    passthrough_cols: Sequence[str],
    batch_size: int = DEFAULT_BATCH_SIZE,
) -> DataFrame:
    """Send rows, returning ``passthrough_cols``, ``batch``, ``batch_size`` and ``error`` for each.

    The first passthrough column must be the key. A rejected batch sets ``error`` on all its rows
    without stopping other batches, but an unwritable directory fails the job. Rows are sent every
    time the result is evaluated, so write it once and use the stored copy.
    """
    if batch_size < 1:
        raise ValueError("A batch must hold at least one row")

    def send_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        try:
            target(batch)
            error = None
        except UnreachableFolderError:
            raise
        except Exception as exc:
            error = f"{type(exc).__name__}: {exc}"
        status = {
            "batch": pa.scalar(_label(batch[passthrough_cols[0]])),
            "batch_size": pa.scalar(batch.num_rows, pa.int32()),
            "error": pa.scalar(error, pa.string()),
        }
        status_arrays = [pa.repeat(value, batch.num_rows) for value in status.values()]
        return pa.record_batch(
            [*batch.select(passthrough_cols).columns, *status_arrays],
            names=[*passthrough_cols, *status],
        )

    def send_partition(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunks:
            for start in range(0, chunk.num_rows, batch_size):
                yield send_batch(chunk.slice(start, batch_size))

    result_schema = StructType([df.schema[name] for name in passthrough_cols])
    result_schema.add("batch", "string").add("batch_size", "integer").add(
        "error", "string"
    )
    return df.mapInArrow(send_partition, result_schema)


class FolderTarget:
    """A target backed by a shared directory, for dry runs before sending to the real table.

    Like a NOT NULL constraint, it rejects the whole batch if a ``required`` column contains a null.
    """

    def __init__(self, path: str, key: str, required: Sequence[str] = ()) -> None:
        self.path = path
        self.key = key
        self.required = required
        self._folder = DirectFolder.resolve(SparkSession.active(), path, create=True)

    def __call__(self, batch: pa.RecordBatch) -> None:
        for column in self.required:
            if batch[column].null_count:
                raise ValueError(f"{column} is required")
        file_system = self._folder.file_system
        target_dir = self._folder.path
        timestamped = batch.append_column(
            "_sent_at", pa.repeat(time.time_ns(), batch.num_rows)
        )
        # Readers skip names that start with an underscore, so they never see a partial batch.
        staging_path = f"{target_dir}/_{uuid.uuid4().hex}"
        try:
            pq.write_table(pa.table(timestamped), staging_path, filesystem=file_system)
            file_system.move(staging_path, f"{target_dir}/{uuid.uuid4().hex}.parquet")
        except OSError as exc:
            raise UnreachableFolderError(f"Cannot write to {self.path}: {exc}") from exc

    def read(self, spark: SparkSession) -> DataFrame:
        """Return the most recently sent row for each key."""
        sent_df = spark.read.parquet(self.path)
        return latest_per_key(sent_df, [self.key], ["_sent_at"]).drop("_sent_at")


def _label(keys: pa.Array) -> str:
    return hashlib.sha1(repr(keys.to_pylist()).encode()).hexdigest()
