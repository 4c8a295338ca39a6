"""Direct PyArrow file access from Python tasks, using paths resolved by Spark."""

import re
from dataclasses import dataclass
from typing import Self

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from hirescope.storage.folders import resolve_uri

# Maps Hadoop URI schemes to their PyArrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3", "wasb": "abfs", "wasbs": "abfss"}


class UnreachableFolderError(OSError):
    """Raised when Python tasks cannot access a storage location."""


@dataclass(frozen=True)
class DirectFolder:
    """A directory on shared storage, resolved once on the driver and serialized with the tasks."""

    file_system: fs.FileSystem
    path: str

    @classmethod
    def resolve(
        cls, spark: SparkSession, location: str, *, create: bool = False
    ) -> Self:
        """Resolve ``location`` as Spark would, failing fast if tasks could not open it."""
        try:
            folder = cls(
                *fs.FileSystem.from_uri(to_arrow_uri(resolve_uri(spark, location)))
            )
            if create:
                folder.file_system.create_dir(folder.path)
        except (OSError, pa.ArrowException) as exc:
            raise UnreachableFolderError(f"Cannot open {location}: {exc}") from exc
        return folder

    @property
    def is_mounted(self) -> bool:
        """Whether the directory is mounted locally, so its files can be memory-mapped."""
        return isinstance(self.file_system, fs.LocalFileSystem)

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries."""
        entries = self.file_system.get_file_info(fs.FileSelector(self.path))
        return sorted(entry.base_name for entry in entries)

    def create(self, name: str) -> pa.NativeFile:
        """Open a file for writing."""
        return self.file_system.open_output_stream(
            f"{self.path}/{name}", compression=None
        )

    def open(self, name: str) -> pa.NativeFile:
        """Open a file for random access: memory-mapped if local, otherwise via range requests."""
        path = f"{self.path}/{name}"
        return (
            pa.memory_map(path)
            if self.is_mounted
            else self.file_system.open_input_file(path)
        )


def to_arrow_uri(hadoop_uri: str) -> str:
    """Convert a Hadoop URI to use the scheme that PyArrow expects."""
    return re.sub(
        r"^\w+(?=:)", lambda match: _ARROW_SCHEMES.get(match[0], match[0]), hadoop_uri
    )
