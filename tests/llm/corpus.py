"""Helpers for building small synthetic test corpora."""

import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

SCHEMA = pa.schema({"doc_id": "int64", "text": "string", "source": "string"})

# Column names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = "key size count row copy record document line node score bucket kept slot a.b".split()
CONFLICTING_COLUMNS += ["_words", "_lines"]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_text(seed, length, vocab_size=5000):
    """Generate deterministic, seed-specific text of ``length`` words in ten-word sentences."""
    rng = random.Random(seed)
    suffixes = ("." if i % 10 == 9 or i == length - 1 else "" for i in range(length))
    return " ".join(f"w{rng.randrange(vocab_size)}é{suffix}" for suffix in suffixes)


def make_edge_case_rows():
    """Return rows covering nulls, empty and very long texts, duplicate ids and duplicate rows."""
    return [
        (900, None, "a"),
        (901, "", None),
        (902, " \t\n\n\r", "a"),
        (None, generate_text("no id", 60), "b"),
        (None, None, None),
        (903, generate_text("first of an id", 70), "b"),
        (903, generate_text("second of an id", 70), ""),
        *[(904, generate_text("repeated", 80), "c")] * 3,
        (905, generate_text("long", 150_000, 10**6), "c"),
        (906, "x" * 70_000, "a"),
        (907, "😀 É \x00  é \x1c İ\x0b\x0cend", "é"),
        (-(2**63), "one", "a"),
    ]


def documents(spark, rows, partitions=3):
    """Create a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` tuples."""
    records = [dict(zip(SCHEMA.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, SCHEMA)).repartition(
        partitions
    )


def add_extra_columns(df):
    """Add columns with conflicting names and a map column, which Spark cannot compare."""
    extra_columns = (F.lit("extra").alias(name) for name in CONFLICTING_COLUMNS)
    return df.select(
        "*", *extra_columns, F.create_map(F.lit("k"), F.lit(1)).alias("tags")
    )


def read_sample_rows(sample_dir, name="documents"):
    return pq.read_table(f"{sample_dir}/{name}.parquet").to_pylist()
