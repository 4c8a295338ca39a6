"""Tests for storing WARC records in seekable bundles. All pages are synthetic."""

import hashlib
import io
import re
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.errors import PythonException

from hirescope.llm.warc import resolve_revisits, warc_round_trip, write_archive
from tests.llm.corpus import read_sample_rows, add_extra_columns
from tests.support import collect_sorted_tuples

SCHEMA = "page_id long, url string, html string"
SHARED, SMALL = "é" * 500, "x" * 999

PAGES = [
    *(
        (page_id, f"https://example.com/{page_id}", SHARED)
        for page_id in (9, 10, None, 2, 2)
    ),
    *((page_id, "https://example.com/small", SMALL) for page_id in (3, 4)),
    *[(5, "https://example.com/tie", "t" * 1000)] * 2,
    (6, None, None),
    (7, "", ""),
    (
        8,
        "https://example.com/nested",
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\x00",
    ),
    (11, "https://example.com/long", "<p>😀</p>" * 300_000),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("warc") / "é t%C3"


@pytest.fixture(scope="module")
def archive(spark, folder):
    pages_df = add_extra_columns(spark.createDataFrame(PAGES, SCHEMA).repartition(2))
    return write_archive(pages_df, f"file:{folder}", frame_bytes=2000, bundle_records=5)


def test_round_trip_restores_every_page(archive):
    restored_rows = resolve_revisits(archive.records(), "payload").collect()
    assert Counter(
        (row.page_id, row.url, row.payload.decode()) for row in restored_rows
    ) == Counter((page_id, url, html or "") for page_id, url, html in PAGES)
    revisits = [
        (row.page_id, row.refers_to)
        for row in restored_rows
        if row.record_type == "revisit"
    ]
    assert Counter(revisits) == {(9, 10): 1, (None, 10): 1, (2, 10): 2}


def test_bundles_are_valid_zstandard_with_seek_table(archive, folder):
    index = archive.index().collect()
    for bundle in folder.glob("bundles/*.warc.zst"):
        data = bundle.read_bytes()
        n_frames, flags, magic = struct.unpack("<IBI", data[-9:])
        assert (flags, magic) == (0, 0x8F92EAB1)
        compressed, frames = io.BytesIO(data), []
        for compressed_size, decompressed_size in struct.iter_unpack(
            "<II", data[-9 - 8 * n_frames : -9]
        ):
            frames.append(zstandard.decompress(compressed.read(compressed_size)))
            assert len(frames[-1]) == decompressed_size
        stream = zstandard.ZstdDecompressor().stream_reader(
            data, read_across_frames=True
        )
        assert stream.read() == b"".join(frames)
        for entry in (entry for entry in index if entry.bundle == bundle.name):
            record = frames[entry.frame][entry.offset :][: entry.length]
            header, _, block = record.partition(b"\r\n\r\n")
            assert (
                header.startswith(b"WARC/1.1\r\n")
                and f"ID: <{entry.record_id}>".encode() in header
            )
            assert (
                block[int(re.search(rb"Content-Length: (\d+)", header)[1]) :]
                == b"\r\n\r\n"
            )
    assert any(entry.frame for entry in index) and any(entry.offset for entry in index)


def test_fetches_record_without_reading_other_frames(spark, tmp_path):
    rows = [
        (1, "https://example.com/a", "first"),
        (2, "https://example.com/é\r\nX: y", "second"),
    ]
    pages_df = spark.createDataFrame(rows, SCHEMA).coalesce(1)
    archive = write_archive(pages_df, str(tmp_path), frame_bytes=1)
    (bundle,) = tmp_path.glob("bundles/*")
    # Simulate a corrupt frame and an orphaned partial file from a failed task.
    bundle.write_bytes(b"\0" * 20 + bundle.read_bytes()[20:])
    bundle.with_name("abandoned.warc.zst").write_bytes(b"half a file")
    fetched_df = archive.records(archive.index().filter("frame = 1"))
    encoded_url = "https://example.com/%C3%A9%0D%0AX:%20y"
    assert collect_sorted_tuples(fetched_df, "url", "payload") == [
        (encoded_url, b"second")
    ]
    with pytest.raises(PythonException):
        archive.records().collect()


def test_handles_empty_input(spark, tmp_path):
    assert (
        write_archive(spark.createDataFrame([], SCHEMA), str(tmp_path))
        .records()
        .count()
        == 0
    )


@pytest.mark.usefixtures("as_if_large")
def test_sample_round_trip_with_heavily_duplicated_payload(spark, sample_dir, tmp_path):
    rows = [tuple(page.values()) for page in read_sample_rows(sample_dir, "pages")]
    rows += [(-n, None, SHARED) for n in range(1, 3000)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/pages.parquet")
    payloads = sorted((page_id, (html or "").encode()) for page_id, _, html in rows)
    assert collect_sorted_tuples(
        warc_round_trip(spark, str(tmp_path)).drop("record_id")
    ) == [
        (page_id, len(payload), hashlib.sha1(payload).hexdigest())
        + (("revisit", -1) if page_id < -1 else ("response", None))
        for page_id, payload in payloads
    ]
