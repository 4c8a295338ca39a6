"""Store a corpus as flat files of token ids that a training job can memory-map.

The folder holds consecutive parts of one token stream. ``parts/<name>.bin`` contains a part's ids
as little-endian unsigned integers, ``.idx`` the 64-bit offset of each document plus the end offset,
and ``.ids`` the 64-bit document ids. The Parquet ``manifest`` lists each part with its ``base``
offset in the stream. Each task attempt uses unique file names, and only listed parts are valid.
"""

import math
import os
import uuid
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from tokenizers import Tokenizer

from hirescope.llm.encoding import Encoder
from hirescope.llm.rows import checkpoint
from hirescope.llm.tables import read_corpus
from hirescope.llm.words import chunk_bounds, text_or_empty, text_slices
from hirescope.storage import folders
from hirescope.storage.direct import DirectFolder

_PART_SCHEMA = pa.schema(
    {
        "part": "int32",
        "name": "string",
        "id_bytes": "int32",
        "n_docs": "int64",
        "n_tokens": "int64",
    }
)

_MIN_PART_BYTES = 1 << 20
_ENCODE_BATCH_SIZE = 4 << 20
_READ_BATCH_TOKENS = 1 << 20


@dataclass(frozen=True)
class TokenFiles:
    """Reader for the token files stored under ``path``."""

    spark: SparkSession
    path: str

    def manifest(self) -> DataFrame:
        """Read each ``part`` with its ``name``, ``id_bytes``, ``n_docs``, ``n_tokens`` and ``base``."""
        return self.spark.read.parquet(f"{self.path}/manifest")

    def documents(self) -> DataFrame:
        """Read each ``doc_id`` with its ``start`` offset in the stream, ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian unsigned 32-bit integers, regardless of their width on disk.
        """
        parts_dir = DirectFolder.resolve(self.spark, f"{self.path}/parts")

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for part in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from _read_part(parts_dir, part)

        manifest = self.manifest()
        return manifest.repartition(max(manifest.count(), 1)).mapInArrow(
            read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
        )


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    part_bytes: int = 128 << 20,
) -> TokenFiles:
    """Tokenize each text, append ``end_id``, and write in ``doc_id`` order to the new folder ``path``.

    ``tokenizer_file`` is a ``tokenizers`` JSON file on the driver. Token ids take two bytes if the
    vocabulary fits, otherwise four. Each part covers up to about ``part_bytes`` of text and is
    streamed to its files. Its base offset is the prefix sum of the preceding parts' lengths.

    Null or empty text produces only the end id. Null document ids sort last, ties are broken by a
    hash of the text, and duplicate rows are preserved. Other columns are ignored, and an empty
    input produces no parts.
    """
    spark = docs.sparkSession
    parts_dir = DirectFolder.resolve(spark, f"{path}/parts", create=True)
    tokenizer_json = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )
    max_token_id = max(
        end_id, *Tokenizer.from_str(tokenizer_json.value).get_vocab().values()
    )
    id_bytes = 2 if max_token_id < 2**16 else 4

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        encoder = Encoder(tokenizer_json.value)
        partition_id = TaskContext.get().partitionId()
        name = f"{partition_id:06d}-{uuid.uuid4().hex}"
        n_docs = 0
        n_tokens = 0
        token_file, index_file, doc_id_file = (
            parts_dir.create(f"{name}.{ext}") for ext in ("bin", "idx", "ids")
        )
        with token_file, index_file, doc_id_file:
            for batch in chain([first_batch], batches):
                doc_id_file.write(batch["doc_id"].drop_null().to_numpy().astype("<i8"))
                for texts in text_slices(batch["text"], _ENCODE_BATCH_SIZE):
                    ids, bounds = encoder.encode(texts)
                    token_file.write(
                        np.insert(ids.astype(f"<u{id_bytes}"), bounds[1:], end_id)
                    )
                    index_file.write(
                        (n_tokens + bounds[:-1] + np.arange(len(texts))).astype("<u8")
                    )
                    n_docs, n_tokens = n_docs + len(texts), n_tokens + len(ids) + len(
                        texts
                    )
            index_file.write(np.array([n_tokens], "<u8"))
        yield pa.record_batch(
            [[partition_id], [name], [id_bytes], [n_docs], [n_tokens]],
            schema=_PART_SCHEMA,
        )

    texts = docs.select("doc_id", text_or_empty().alias("text"))
    sort_keys = F.col("doc_id").asc_nulls_last(), "text_hash"
    # The input partition id lets range partitioning split potentially large runs of duplicates.
    keyed = texts.withColumns(
        {"text_hash": F.xxhash64("text"), "origin": F.spark_partition_id()}
    )
    partitioned = keyed.repartitionByRange(
        _part_count(texts, part_bytes), *sort_keys, "origin"
    )
    part_stats = checkpoint(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            write_partition, from_arrow_schema(_PART_SCHEMA)
        )
    )
    base_offset = F.sum("n_tokens").over(Window.orderBy("part")) - F.col("n_tokens")
    part_stats.withColumn("base", base_offset).write.parquet(f"{path}/manifest")
    return TokenFiles(spark, path)


def token_id_files(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents as byte-level BPE ids, then read them back and summarize each one."""
    tokenizer_path = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )
    docs = read_corpus(spark, data_dir)
    path = folders.create_temporary_folder(spark)
    tokenized_docs = write_token_files(
        docs, path, str(tokenizer_path), end_id=0
    ).documents()
    return tokenized_docs.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def _part_count(texts: DataFrame, part_bytes: int) -> int:
    """Choose the fewest parts that divide evenly across cores, as each part re-encodes its words."""
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    max_parallelism = math.ceil(total_bytes / _MIN_PART_BYTES)
    cores = min(texts.sparkSession.sparkContext.defaultParallelism, max_parallelism)
    return cores * math.ceil(total_bytes / part_bytes / cores)


def _read_part(parts_dir: DirectFolder, part: dict) -> Iterator[pa.RecordBatch]:
    id_bytes = part["id_bytes"]
    token_file, index_file, doc_id_file = (
        parts_dir.open(f"{part['name']}.{ext}") for ext in ("bin", "idx", "ids")
    )
    with token_file, index_file, doc_id_file:
        offsets, non_null_ids = (
            np.frombuffer(file.read_buffer(), "<i8")
            for file in (index_file, doc_id_file)
        )
        if (
            token_file.size() != offsets[-1] * id_bytes
            or len(offsets) != part["n_docs"] + 1
        ):
            raise ValueError(f"Part {part['name']} is cut short")
        null_ids = pa.nulls(part["n_docs"] - len(non_null_ids), pa.int64())
        doc_ids = pa.concat_arrays([pa.array(non_null_ids), null_ids])
        for start, end in chunk_bounds(np.diff(offsets), _READ_BATCH_TOKENS):
            bounds = offsets[start : end + 1]
            raw_ids = np.frombuffer(
                token_file.read_buffer(np.ptp(bounds) * id_bytes), f"<u{id_bytes}"
            )
            buffers = map(
                pa.py_buffer, ((bounds - bounds[0]) * 4, raw_ids.astype("<u4"))
            )
            ids = pa.Array.from_buffers(
                pa.large_binary(), end - start, [None, *buffers]
            )
            stream_offsets = part["base"] + bounds[:-1]
            yield pa.record_batch(
                [
                    doc_ids[start:end],
                    stream_offsets,
                    np.diff(bounds),
                    ids.cast("binary"),
                ],
                ["doc_id", "start", "n_tokens", "ids"],
            )
