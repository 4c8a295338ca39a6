"""Track new files in landing tables for incremental loads."""

from collections.abc import Container

from pyspark.sql import functions as F

from hirescope.sources.tables import read_table_or_empty
from hirescope.sources.warehouse import Warehouse

_FILE_METADATA_COLUMNS = ["file_path", "file_size", "file_modification_time"]


class Backlog:
    """Compares a landing table's files with the warehouse's checkpoint of loaded files.

    Rows are applied in sequence by the ``order`` column. A late-arriving file may contain rows that
    precede those already loaded, so ``start`` is the minimum ``order`` value across all new files.
    Before the first load, ``start`` is None and a full load is required.

    A job that must not be repeated can checkpoint its files first, using the same label as its
    final commit. A checkpoint is then valid only if its label is in ``confirmed``.
    """

    def __init__(
        self,
        warehouse: Warehouse,
        data_dir: str,
        table_name: str,
        order: str,
        confirmed: Container[str] | None = None,
    ) -> None:
        df = read_table_or_empty(warehouse.spark, data_dir, table_name)
        by_file = df.select(
            order, *(f"_metadata.{column}" for column in _FILE_METADATA_COLUMNS)
        ).groupBy(_FILE_METADATA_COLUMNS)
        self._files = by_file.agg(F.min(order).alias("earliest"))
        self._records = warehouse.folder("progress", table_name)
        commits = reversed(self._records.commits())
        valid_commits = (
            commit
            for commit in commits
            if confirmed is None or commit.label in confirmed
        )
        self.record = next(valid_commits, None)
        self.start: int | None = None
        if self.record:
            loaded_files = warehouse.spark.read.schema(self._files.schema).parquet(
                self.record.path
            )
            new_files = self._files.join(
                loaded_files, _FILE_METADATA_COLUMNS, "left_anti"
            )
            self.start = new_files.agg(F.min("earliest")).first()[0]
        self.has_work = self.record is None or self.start is not None

    def record_as_loaded(self, label: str = "loaded") -> None:
        """Checkpoint the files that existed when this backlog was created."""
        self._records.write(self._files, label)
