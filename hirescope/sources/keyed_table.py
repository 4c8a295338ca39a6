"""A Parquet table that supports upserts."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from hirescope.operators.keyed import latest_per_key, upsert
from hirescope.operators.layout import add_missing_columns
from hirescope.operators.sizing import estimate_input_bytes
from hirescope.storage.commits import Commit, CommitFolder, WriteResult, commit_number

_SNAPSHOT = "snapshot"
_CHANGES = "changes"
_COMMIT_NUMBER = "_commit"

# Compact once changes exceed this fraction of the snapshot's size or reach this many commits.
_MAX_CHANGE_SHARE = 0.25
_MAX_CHANGE_COMMITS = 100


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table: a snapshot plus change commits, so a merge writes only its updates.

    ``initial`` provides the contents until the first write. Without ``version`` columns, the latest
    merge wins. With them, the highest version wins regardless of arrival order, and null sorts
    lowest. ``has_repeats`` indicates that the initial rows may contain duplicate keys. Snapshots
    are sorted by ``sort_by`` within each file, which requires no shuffle.
    """

    folder: CommitFolder
    layout: StructType
    keys: Sequence[str]
    version: Sequence[str] = ()
    initial: DataFrame | None = None
    has_repeats: bool = False
    sort_by: Sequence[str] = ()

    def read(self) -> DataFrame:
        """Return the current rows, with any extra stored columns after the declared ones."""
        snapshot, changes = self._live_commits()
        base_df = add_missing_columns(self._base(snapshot), self.layout)
        if not changes:
            return base_df
        order_cols = [*self.version, _COMMIT_NUMBER]
        latest_df = latest_per_key(
            self._scan(changes, base_df.schema), self.keys, order_cols
        )
        return self._upsert(base_df, latest_df.drop(_COMMIT_NUMBER))

    def columns(self) -> list[str]:
        """Return the names of the stored columns."""
        return self._base(self._live_commits()[0]).columns

    def merge(self, updates: DataFrame, tiebreak_cols: Sequence[str] = ()) -> None:
        """Upsert whole rows by key. This operation is idempotent.

        ``tiebreak_cols`` orders updates with the same key and version. Without version or
        tiebreak columns, keys in ``updates`` must be unique.
        """
        if self.version or tiebreak_cols:
            updates = latest_per_key(
                updates, self.keys, [*self.version, *tiebreak_cols]
            )
        updates = updates.select(*self.layout.names)
        if self.folder.latest():
            self.folder.write(updates, _CHANGES)
            self._compact_if_due()
        elif self.initial is None:
            self.replace(updates)
        else:
            self.replace(self._upsert(self.read(), updates))

    def replace(self, df: DataFrame) -> WriteResult:
        """Replace the table's contents by writing ``df`` as a new snapshot."""
        sort_cols = [name for name in self.sort_by if name in df.columns]
        return self.folder.write(
            df.sortWithinPartitions(sort_cols) if sort_cols else df, _SNAPSHOT
        )

    def migrate(self) -> list[str]:
        """Create the table or add missing schema columns, and return the added column names."""
        stored_columns = self.columns()
        added_columns = [
            name for name in self.layout.names if name not in stored_columns
        ]
        if added_columns or not self.folder.latest():
            self.replace(self.read())
        return added_columns

    def _upsert(self, base_df: DataFrame, updates: DataFrame) -> DataFrame:
        return upsert(
            base_df, updates, self.keys, self.version, unique=not self.has_repeats
        )

    def _compact_if_due(self) -> None:
        snapshot, changes = self._live_commits()
        threshold_bytes = _MAX_CHANGE_SHARE * estimate_input_bytes(self._base(snapshot))
        changed_bytes = estimate_input_bytes(self._scan(changes, self.layout))
        if len(changes) >= _MAX_CHANGE_COMMITS or changed_bytes > threshold_bytes:
            self.replace(self.read())

    def _live_commits(self) -> tuple[Commit | None, list[Commit]]:
        snapshot, changes = None, []
        for commit in self.folder.commits():
            if commit.label == _SNAPSHOT:
                snapshot, changes = commit, []
            else:
                changes.append(commit)
        return snapshot, changes

    def _base(self, snapshot: Commit | None) -> DataFrame:
        if snapshot:
            return self.folder.spark.read.parquet(snapshot.path)
        if self.initial is not None:
            return self.initial
        return self.folder.spark.read.schema(self.layout).parquet()

    def _scan(self, changes: list[Commit], schema: StructType) -> DataFrame:
        paths = [commit.path for commit in changes]
        df = self.folder.spark.read.schema(schema).parquet(*paths)
        return df.withColumn(_COMMIT_NUMBER, commit_number())
