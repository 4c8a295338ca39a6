"""The output directory shared by all jobs.

::

    tables/<name>/      keyed tables
    exports/<name>/     one complete Parquet copy per run; the highest number is current
    rejects/<name>/     rejected rows with their reasons, one commit per run
    lines/<name>/       JSON Lines, one commit per run
    streams/<name>/     Parquet files appended by streaming queries
    reports/<job>/      metrics for each run, as JSON
    progress/<name>/    checkpoints for streaming queries and the daily refresh
"""

import json
import logging
from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from hirescope.schemas import SORT_ORDERS
from hirescope.sources.keyed_table import KeyedTable
from hirescope.storage import folders
from hirescope.storage.commits import CommitFolder, WriteResult

logger = logging.getLogger(__name__)


class Warehouse:
    """Manages job outputs under ``root``, which defaults to a new path in the shared directory."""

    def __init__(self, spark: SparkSession, root: str | None = None) -> None:
        self.spark = spark
        self.root = root or folders.generate_shared_path(spark, "warehouse")

    def folder(self, category: str, name: str) -> CommitFolder:
        """Return the commit directory for an output."""
        return CommitFolder(self.spark, f"{self.root}/{category}/{name}")

    def table(
        self,
        name: str,
        schema: StructType,
        keys: Sequence[str],
        version: Sequence[str] = (),
        initial: DataFrame | None = None,
        has_duplicate_keys: bool = False,
    ) -> KeyedTable:
        """Return a keyed table, which is created on its first write."""
        folder = self.folder("tables", name)
        sort_by = SORT_ORDERS.get(name, ())
        return KeyedTable(
            folder, schema, keys, version, initial, has_duplicate_keys, sort_by
        )

    def export(self, name: str, df: DataFrame, label: str = "export") -> WriteResult:
        """Export ``df`` as zstd Parquet, superseding the previous export with this name."""
        result = self.folder("exports", name).write(df, label, compression="zstd")
        logger.info("Exported %d rows to %s", result.count, result.path)
        return result

    def export_table(self, name: str, table: KeyedTable) -> WriteResult:
        """Export a table without ``inserted_at``, reusing the latest export if it is up to date."""
        version_label = f"of_write_{table.folder.next_number() - 1}"
        latest = self.folder("exports", name).latest()
        if latest is None or latest.label != version_label:
            return self.export(name, table.read().drop("inserted_at"), version_label)
        df = self.read_export(name)
        return WriteResult(latest.path, df.count(), df)

    def read_export(self, name: str) -> DataFrame:
        """Read the latest export with this name."""
        latest = self.folder("exports", name).latest()
        if latest is None:
            raise FileNotFoundError(f"{name} has not been exported to {self.root}")
        return self.spark.read.parquet(latest.path)

    def keep_rejects(self, name: str, rejected_df: DataFrame) -> WriteResult:
        """Quarantine rejected rows for inspection."""
        return self.folder("rejects", name).write(rejected_df, "rejects")

    def report(self, job: str, **figures: object) -> None:
        """Log a run's metrics and save them as JSON."""
        report_json = json.dumps(figures, ensure_ascii=False)
        logger.info("%s: %s", job, report_json)
        file_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}.json"
        folders.write_text(
            self.spark, f"{self.root}/reports/{job}/{file_name}", report_json
        )
