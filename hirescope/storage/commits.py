"""An append-only directory of numbered, immutable commits.

Nothing is ever overwritten or deleted. Each write goes to its own subdirectory and is committed
only once Spark adds the ``_SUCCESS`` marker, so an interrupted job leaves earlier commits readable.
Concurrent writers to the same directory are not supported.
"""

import re
import uuid
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from hirescope.storage import folders

_SUCCESS_MARKER_PATTERN = re.compile(
    r"(?P<path>.*/(?P<number>\d{8})-(?P<label>\w+)-\w+)/_SUCCESS"
)


def commit_number() -> Column:
    """Extract the commit number from each row's source file path."""
    return F.regexp_extract("_metadata.file_path", r"/(\d{8})-[^/]+/[^/]+\z", 1).cast(
        "int"
    )


@dataclass(frozen=True)
class Commit:
    """A successfully completed write."""

    number: int
    label: str
    path: str


@dataclass(frozen=True)
class WriteResult:
    """The output path and row count of a write. ``rows`` reads the data back from storage."""

    path: str
    count: int
    rows: DataFrame


@dataclass(frozen=True)
class CommitFolder:
    """Manages the commits under ``path``."""

    spark: SparkSession
    path: str

    def commits(self) -> list[Commit]:
        """List the completed commits, oldest first."""
        markers = folders.glob(self.spark, f"{self.path}/*/_SUCCESS")
        matches = filter(None, map(_SUCCESS_MARKER_PATTERN.fullmatch, markers))
        return [
            Commit(int(match["number"]), match["label"], match["path"])
            for match in matches
        ]

    def latest(self) -> Commit | None:
        """Return the latest commit, or None if there are no commits."""
        return next(reversed(self.commits()), None)

    def next_number(self) -> int:
        """Return the next commit number."""
        latest = self.latest()
        return latest.number + 1 if latest else 1

    def write(
        self, rows: DataFrame, label: str, file_format: str = "parquet", **options: str
    ) -> WriteResult:
        """Write a new commit, counting rows during the write to avoid a second pass."""
        path = f"{self.path}/{self.next_number():08d}-{label}-{uuid.uuid4().hex[:8]}"
        observation = Observation()
        writer = rows.observe(observation, F.count("*").alias("rows")).write.options(
            **options
        )
        writer.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
        writer.save(path, file_format)
        return WriteResult(
            path,
            observation.get["rows"],
            self.spark.read.load(path, file_format, rows.schema),
        )
