"""Store web pages as WARC 1.1 records in seekable Zstandard bundles.

An archive is a folder with ``bundles/*.warc.zst`` and a Parquet ``index`` that maps each record id
to a bundle, a frame and an offset in that frame. Each task attempt writes bundles under unique
names, and only those in the committed index belong to the archive. A lost executor therefore
leaves at worst an orphaned file that is never read.
"""

import base64
import re
import string
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirescope.llm.rows import digest, checkpoint
from hirescope.llm.seekable import FrameReader, FrameWriter
from hirescope.llm.tables import read_corpus
from hirescope.llm.words import text_or_empty
from hirescope.operators.sizing import get_shuffle_partitions, repartition_small_input
from hirescope.operators.skew import lookup_join
from hirescope.storage import folders
from hirescope.storage.direct import DirectFolder

_INDEX_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "bundle": "string",
        "frame": "int32",
        "offset": "int64",
        "length": "int64",
    }
)
_RECORD_SCHEMA = pa.schema(
    {
        "record_id": "string",
        "record_type": "string",
        "page_id": "int64",
        "url": "string",
        "captured_at": "string",
        "original_id": "string",
        "payload": "binary",
    }
)

_HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {}\r\n\r\n"
_BLANK_LINE = b"\r\n\r\n"

# The standard WARC profile for identical-payload revisits, and the placeholder for a null URL.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PLACEHOLDER_URL = "about:invalid"

# Adjacent frames are read together so they share one read of the bundle's seek table.
_FRAMES_PER_READ = 32


@dataclass(frozen=True)
class Archive:
    """Reader for the WARC archive stored under ``path``."""

    spark: SparkSession
    path: str

    def index(self) -> DataFrame:
        """Read each ``record_id`` with its ``bundle``, ``frame``, ``offset`` and ``length``."""
        return self.spark.read.schema(from_arrow_schema(_INDEX_SCHEMA)).parquet(
            f"{self.path}/index"
        )

    def records(self, record_ids: DataFrame | None = None) -> DataFrame:
        """Read all records, or those with a ``record_id`` in ``record_ids``, skipping other frames.

        A revisit has a null ``payload``, and its response's record id as ``original_id``.
        """
        bundles_dir = DirectFolder.resolve(self.spark, f"{self.path}/bundles")

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for name, frames in groupby(_rows(batches), itemgetter("bundle")):
                with bundles_dir.open(name) as file:
                    reader = FrameReader(file)
                    for frame in frames:
                        content = reader.frame(frame["frame"])
                        records = [
                            _parse_record(content, offset)
                            for offset in frame["offsets"]
                        ]
                        yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)

        index = self.index()
        if record_ids is not None:
            index = lookup_join(
                index, record_ids.select("record_id"), ["record_id"], "left_semi"
            )
        frame_group = F.floor(F.col("frame") / _FRAMES_PER_READ)
        return (
            index.groupBy("bundle", "frame")
            .agg(F.sort_array(F.collect_list("offset")).alias("offsets"))
            .repartition(get_shuffle_partitions(self.spark), "bundle", frame_group)
            .sortWithinPartitions("bundle", "frame")
            .mapInArrow(read_partition, from_arrow_schema(_RECORD_SCHEMA))
        )


def write_archive(
    pages: DataFrame,
    path: str,
    captured_at: datetime | None = None,
    min_dedup_bytes: int = 1000,
    frame_bytes: int = 256 << 10,
    bundle_records: int = 50_000,
) -> Archive:
    """Write one record per row of ``page_id``, ``url`` and ``html`` to the new folder ``path``.

    The payload is the UTF-8 encoded HTML. Identical payloads of at least ``min_dedup_bytes`` are
    deduplicated: the page with the largest id is the response, and the others are revisits of it.
    Rows that tie for the largest id are all responses, and null ids sort lowest. Duplicate rows
    produce duplicate records. Null HTML is treated as empty, invalid URI characters are
    percent-encoded, and other columns are ignored. An empty input produces an archive with no
    bundles.
    """
    spark = pages.sparkSession
    bundles_dir = DirectFolder.resolve(spark, f"{path}/bundles", create=True)
    date = f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, bundle_pages in groupby(
            enumerate(_rows(batches)), lambda row: row[0] // bundle_records
        ):
            name, entries = f"{uuid.uuid4().hex}.warc.zst", []
            with bundles_dir.create(name) as file:
                writer = FrameWriter(file, frame_bytes)
                for _, page in bundle_pages:
                    record = _format_record(page, date)
                    entries.append(
                        (page["record_id"], name, *writer.add(record), len(record))
                    )
                writer.finish()
            yield pa.record_batch(list(map(list, zip(*entries))), schema=_INDEX_SCHEMA)

    payload = text_or_empty("html").cast("binary").alias("payload")
    captures = pages.select("page_id", "url", payload).withColumn(
        "sha1", F.sha1("payload")
    )
    captures = captures.withColumns(
        {"size": F.length("payload"), "record_id": _record_id()}
    )
    dedup_candidates = checkpoint(
        captures.where(F.col("size") >= min_dedup_bytes).drop("payload")
    )
    canonical_page = F.when(
        F.count("*") > 1, F.max(F.struct("page_id", "url", "record_id"))
    )
    originals = checkpoint(
        dedup_candidates.groupBy("sha1").agg(canonical_page.alias("original")).dropna()
    )
    is_revisit = ~F.equal_null("page_id", "original.page_id")
    joined = lookup_join(captures, originals, ["sha1"], skewed_like=dedup_candidates)
    joined = joined.withColumn("original", F.when(is_revisit, F.col("original")))
    joined.mapInArrow(write_partition, from_arrow_schema(_INDEX_SCHEMA)).write.parquet(
        f"{path}/index"
    )
    return Archive(spark, path)


def resolve_revisits(records: DataFrame, *columns: str) -> DataFrame:
    """Fill each revisit's ``columns`` from its response, whose page id is added as ``refers_to``."""
    responses = records.where(F.col("record_type") == "response")
    originals = responses.select(
        F.col("record_id").alias("original_id"),
        F.col("page_id").alias("refers_to"),
        *columns,
    ).dropDuplicates(["original_id"])
    revisits = records.where(F.col("record_type") == "revisit").drop(*columns)
    resolved = lookup_join(revisits, originals, ["original_id"])
    return responses.unionByName(resolved, allowMissingColumns=True)


def warc_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages, read the archive back, and summarize each page's record and payload."""
    pages = repartition_small_input(read_corpus(spark, data_dir, "pages"))
    records = write_archive(pages, folders.create_temporary_folder(spark)).records()
    size = F.length("payload").cast("long")
    payload_stats = {"payload_bytes": size, "payload_digest": F.sha1("payload")}
    resolved = resolve_revisits(
        checkpoint(records.withColumns(payload_stats).drop("payload")), *payload_stats
    )
    return resolved.select(
        "page_id", *payload_stats, "record_type", "refers_to", "record_id"
    )


def _record_id() -> Column:
    """Build a deterministic UUIDv8 from the page, so record ids are stable across reruns."""
    hex_digest = F.lower(digest(F.col("page_id"), F.col("url"), F.col("sha1")))
    return F.regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.+)", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    chunks = (
        batch.slice(offset, 256)
        for batch in batches
        for offset in range(0, len(batch), 256)
    )
    return chain.from_iterable(chunk.to_pylist() for chunk in chunks)


def _encode_uri(url: str | None) -> str:
    return _PLACEHOLDER_URL if url is None else quote(url, safe=string.punctuation)


def _format_record(page: dict, date: str) -> bytes:
    original = page["original"]
    block = _HTTP_HEAD.format(page["size"]).encode() + (
        b"" if original else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": f"<{page['record_id']}>",
        "WARC-Date": date,
        "WARC-Target-URI": _encode_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(bytes.fromhex(page['sha1'])).decode()}",
        "Page-ID": page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        headers |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": f"<{original['record_id']}>",
            "WARC-Refers-To-Target-URI": _encode_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = (
        f"\r\n{name}: {value}" for name, value in headers.items() if value is not None
    )
    return b"".join(
        [b"WARC/1.1", "".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE]
    )


def _parse_record(content: bytes, offset: int) -> dict:
    if not content.startswith(b"WARC/", offset):
        raise ValueError(f"No record starts at offset {offset}")
    block_start = content.index(_BLANK_LINE, offset) + len(_BLANK_LINE)
    headers = dict(
        re.findall(r"\n([\w-]+): (.*)\r", content[offset:block_start].decode())
    )
    block = content[block_start : block_start + int(headers["Content-Length"])]
    is_revisit = headers["WARC-Type"] == "revisit"
    return {
        "record_id": headers["WARC-Record-ID"].strip("<>"),
        "record_type": headers["WARC-Type"],
        "page_id": int(headers["Page-ID"]) if "Page-ID" in headers else None,
        "url": (
            None
            if headers["WARC-Target-URI"] == _PLACEHOLDER_URL
            else headers["WARC-Target-URI"]
        ),
        "captured_at": headers["WARC-Date"],
        "original_id": headers["WARC-Refers-To"].strip("<>") if is_revisit else None,
        "payload": None if is_revisit else block.partition(_BLANK_LINE)[2],
    }
