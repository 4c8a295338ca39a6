"""Interpolated modified Kneser-Ney language model (Chen and Goodman, 1998) and perplexity scoring.

Training counts words, then the highest-order n-grams. Each subsequent step derives the next lower
order from the distinct n-grams above it: each n-gram adds 1 to its suffix's continuation count and
its own count to its prefix's context statistics. Every step is a sum with map-side aggregation, so
even the most frequent word costs only one row per task. No n-grams are pruned.

A model is a directory of sorted hash arrays plus a ``model.json`` manifest. Scoring is a scan in
which workers memory-map those arrays.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from hirescope.llm.hash_arrays import HashTable, narrowed, write_shard
from hirescope.llm.rows import checkpoint
from hirescope.llm.tables import read_corpus
from hirescope.llm.tallies import BLOCK_SCHEMA, CountTable, key_hashes
from hirescope.llm.words import (
    RaggedArray,
    hash_words,
    concat_ranges,
    row_slices,
    text_or_empty,
    text_slices,
)
from hirescope.operators.sizing import get_shuffle_partitions, repartition_small_input
from hirescope.storage import folders
from hirescope.storage.direct import DirectFolder

# The end-of-text token's hash, and the reserved ids for unknown words and the start marker.
_END_HASH = 0
_UNKNOWN_ID, _START_ID = 0, 1

# Target and minimum input text size per shard. A task aggregates each shard in memory.
_SHARD_TEXT_BYTES = 8 << 20
_MIN_SHARD_TEXT_BYTES = 512 << 10

# Checkpointed blocks are shuffled in this many waves to avoid doubling their disk usage.
_WAVES = 3

_COUNT_BATCH_SIZE = 8 << 20
_SCORE_BATCH_SIZE = 3 << 20

# Discounts for counts of 1, 2 and 3+, used when a corpus is too small or uniform to estimate them.
_FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

# Per-shard output of a step: blocks for the next step, plus one metadata row for the written file.
_STEP_OUTPUT_SCHEMA = pa.schema(
    [*BLOCK_SCHEMA, ("file", pa.string()), ("figures", pa.list_(pa.int64()))]
)
_SCORE_FIELDS = {
    "n_tokens": "long",
    "n_known": "long",
    "base_score": "double",
    "score": "double",
}


@dataclass(frozen=True)
class LanguageModel:
    """A trained n-gram model stored in the directory ``path``.

    ``tables`` holds metadata for the vocabulary, then for each order from 1 up: the shard
    ``files``, the number of ``entries``, their ``total`` count, and the counts-of-counts for
    1 to 4 (``counts``).
    """

    spark: SparkSession
    path: str
    shard_bits: int
    tables: list[dict]

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``train_language_model``."""
        manifest_json = spark.read.text(f"{path}/model.json", wholetext=True).first()[0]
        return cls(spark, path, **json.loads(manifest_json))

    @property
    def train_tokens(self) -> int:
        """Number of training tokens, including one end-of-text token per text."""
        return self.tables[0]["total"]

    def score(self, docs: DataFrame) -> DataFrame:
        """Add ``score``, the log10 probability of each whole text, and its ``perplexity``.

        Also adds ``n_tokens`` (words plus the end-of-text token), ``n_known`` (tokens seen in
        training) and ``base_score`` (under an add-one unigram model), replacing existing columns
        with these names. All out-of-vocabulary words map to one extra vocabulary entry. A null or
        empty text has only the end-of-text token. Rows are scored independently, with no shuffle.
        """
        loaders = [
            _make_table_loader(self.spark, self.path, self.shard_bits, table)
            for table in self.tables
        ]
        tables = self.tables

        @F.arrow_udf(", ".join(map(" ".join, _SCORE_FIELDS.items())))
        def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            hash_tables = [load_table() for load_table in loaders]
            for texts in batches:
                chunks = text_slices(texts, _SCORE_BATCH_SIZE)
                yield pa.concat_arrays(
                    [_score_texts(chunk, tables, hash_tables) for chunk in chunks]
                )

        scored = docs.drop(*_SCORE_FIELDS).select(
            "*", F.inline(F.array(score_udf(text_or_empty())))
        )
        return scored.withColumn(
            "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
        )


def train_language_model(docs: DataFrame, path: str, order: int = 3) -> LanguageModel:
    """Count all n-grams up to ``order`` and write the model to a new directory at ``path``.

    Texts are split on ASCII whitespace, with A-Z lowercased and an end-of-text token appended.
    Null texts are treated as empty, duplicate rows are all counted, and only ``text`` is read.
    With no training texts, every token is unknown with probability 1, so all scores are 0.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(text_or_empty().alias("text"))
    total_bytes = texts.agg(F.sum(F.octet_length("text") + 1)).first()[0] or 1
    min_shards = min(get_shuffle_partitions(spark), total_bytes / _MIN_SHARD_TEXT_BYTES)
    shard_bits = math.ceil(
        math.log2(max(total_bytes / _SHARD_TEXT_BYTES, min_shards, 1))
    )

    def count_keys(extract_keys: Callable[[pa.Array], list[np.ndarray]]) -> DataFrame:
        def count_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in row_slices(batches, _COUNT_BATCH_SIZE):
                keys = extract_keys(batch["text"])
                yield CountTable(keys, [np.ones(len(keys[0]), np.uint8)]).to_blocks(
                    shard_bits
                )

        return repartition_small_input(texts).mapInArrow(
            count_partition, from_arrow_schema(BLOCK_SCHEMA)
        )

    word_counts = count_keys(lambda text_batch: [_tokens(text_batch).values])
    vocabulary, _ = _write_table([word_counts], path, shard_bits, order=0)
    load_vocabulary = _make_table_loader(spark, path, shard_bits, vocabulary)

    def extract_ngrams(text_batch: pa.Array) -> list[np.ndarray]:
        tokens = _tokens(text_batch)
        ids = narrowed(load_vocabulary().get(key_hashes([tokens.values]), width=2)[1])
        padded, positions = _prepend_start_markers(
            RaggedArray(ids, tokens.bounds), order - 1
        )
        return [padded[positions - lag] for lag in reversed(range(order))]

    waves, tables = [count_keys(extract_ngrams)], []
    for current_order in range(order, 0, -1):
        table, blocks = _write_table(waves, path, shard_bits, current_order)
        n_waves = min(_WAVES, 1 << shard_bits)
        waves = [
            blocks.where(F.col("shard") % n_waves == wave) for wave in range(n_waves)
        ]
        tables.insert(0, table)
    manifest = {"shard_bits": shard_bits, "tables": [vocabulary, *tables]}
    folders.write_text(spark, f"{path}/model.json", json.dumps(manifest))
    return LanguageModel(spark, path, **manifest)


def discounts(counts_of_counts: list[int]) -> np.ndarray:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the counts-of-counts for 1 to 4."""
    n = counts_of_counts
    if all(n):
        estimates = [
            k - (k + 1) * n[0] / (n[0] + 2 * n[1]) * n[k] / n[k - 1] for k in (1, 2, 3)
        ]
        if min(estimates) > 0:
            return np.array([0, *estimates])
    return np.array([0, *_FALLBACK_DISCOUNTS])


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a trigram model trained on six sevenths of the corpus."""
    fold = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7
    docs = read_corpus(spark, data_dir).select(
        "doc_id", fold.eqNullSafe(2).alias("held_out"), "text"
    )
    model = train_language_model(
        docs.where("not held_out"), folders.create_temporary_folder(spark)
    )
    train_tokens = F.lit(model.train_tokens).cast("long").alias("train_tokens")
    return model.score(repartition_small_input(docs)).select(
        *("doc_id", "held_out", "n_tokens", "n_known", train_tokens),
        *("base_score", "score", "perplexity"),
    )


def _tokens(texts: pa.Array) -> RaggedArray:
    word_hashes, bounds = hash_words(pc.ascii_lower(texts))
    return RaggedArray(
        np.insert(word_hashes, bounds[1:], _END_HASH), bounds + np.arange(len(bounds))
    )


def _prepend_start_markers(
    ids: RaggedArray, n_markers: int
) -> tuple[np.ndarray, np.ndarray]:
    """Left-pad each text with start markers and return the padded ids and real token positions."""
    padded = np.insert(ids.values, np.repeat(ids.bounds[:-1], n_markers), _START_ID)
    return padded, concat_ranges(
        ids.bounds[:-1] + n_markers * np.arange(1, len(ids.bounds)), ids.sizes
    )


def _write_table(
    waves: list[DataFrame], path: str, shard_bits: int, order: int
) -> tuple[dict, DataFrame]:
    """Aggregate and write the count blocks of one n-gram order, or the vocabulary for order 0.

    Returns the table metadata and the blocks for the next lower order. Each task attempt writes
    its own file, and the metadata lists only files from attempts that Spark commits.
    """
    name = f"order-{order}-{uuid.uuid4().hex}"
    folder = DirectFolder.resolve(waves[0].sparkSession, f"{path}/{name}", create=True)

    def build_shard(shard_blocks: pa.Table) -> pa.Table:
        shard = shard_blocks["shard"][0].as_py()
        count_table, hashes = CountTable.from_blocks(
            shard_blocks, max(order, 1)
        ).summed()
        counts = count_table.counts[0]
        columns = (
            count_table.counts
            if order
            else [counts, _word_ids(counts, shard, shard_bits)]
        )
        file_name = f"{shard:06d}-{uuid.uuid4().hex[:12]}.arrow"
        with folder.create(file_name) as file:
            write_shard(
                file, hashes, columns, shard_bits, check_bytes=4 if order > 1 else 8
            )
        counts_of_counts = np.bincount(
            np.minimum(counts, 5).astype(np.intp), minlength=6
        ).tolist()
        stats = [sum(counts_of_counts[1:]), int(counts.sum()), *counts_of_counts[1:5]]
        summary = [{"shard": shard, "file": file_name, "figures": stats}]
        next_blocks = (
            pa.table(part.to_blocks(shard_bits))
            for part in _lower_order_counts(count_table)
        )
        return pa.concat_tables(
            [pa.Table.from_pylist(summary, _STEP_OUTPUT_SCHEMA), *next_blocks],
            promote_options="default",
        )

    schema = from_arrow_schema(_STEP_OUTPUT_SCHEMA)
    outputs = (
        checkpoint(blocks.groupBy("shard").applyInArrow(build_shard, schema))
        for blocks in waves
    )
    output = reduce(DataFrame.union, outputs)
    shards = (
        output.where("file is not null").select("shard", "file", "figures").collect()
    )
    entries, total, *counts = map(sum, zip([0] * 6, *(row.figures for row in shards)))
    files = sorted((row.shard, row.file) for row in shards)
    table = {
        "name": name,
        "files": files,
        "entries": entries,
        "total": total,
        "counts": counts,
    }
    return table, output.where("file is null").select(*BLOCK_SCHEMA.names)


def _word_ids(counts: np.ndarray, shard: int, shard_bits: int) -> np.ndarray:
    """Assign ids unique across shards, giving frequent words small ids to keep blocks compact."""
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(counts, kind="stable")[::-1]] = np.arange(len(counts))
    return (ranks << shard_bits) + shard + max(_UNKNOWN_ID, _START_ID) + 1


def _lower_order_counts(ngrams: CountTable) -> Iterator[CountTable]:
    """Yield the partial counts that ``ngrams`` contribute to the next lower order, if any.

    A lower-order row holds the n-gram's continuation count and its context statistics: the total
    count of its extensions, and how many of them have counts of 1, 2 and 3+.
    """
    is_seen = ngrams.counts[0] > 0
    if len(ngrams.keys) > 1 and is_seen.any():
        keys = [column[is_seen] for column in ngrams.keys]
        counts = ngrams.counts[0][is_seen]
        zeros = np.zeros(len(counts), np.uint8)
        indicators = (
            mask.view(np.uint8) for mask in (counts == 1, counts == 2, counts > 2)
        )
        yield CountTable(keys[1:], [zeros + 1, zeros, zeros, zeros, zeros])
        yield CountTable(keys[:-1], [zeros, counts, *indicators])


def _make_table_loader(
    spark: SparkSession, path: str, shard_bits: int, table: dict
) -> Callable[[], HashTable]:
    """Return a table loader for tasks. Spark copies unmounted tables to each executor."""
    name, files = table["name"], dict(table["files"])
    folder = DirectFolder.resolve(spark, f"{path}/{name}")
    needs_copy = bool(files) and not folder.is_mounted
    if needs_copy:
        spark.sparkContext.addFile(f"{path}/{name}", recursive=True)

    def load_table() -> HashTable:
        local_folder = (
            DirectFolder(fs.LocalFileSystem(), SparkFiles.get(name))
            if needs_copy
            else folder
        )
        return HashTable(local_folder, files, shard_bits)

    return load_table


def _score_texts(
    texts: pa.Array, tables: list[dict], hash_tables: list[HashTable]
) -> pa.StructArray:
    vocabulary, unigrams, *_ = tables
    tokens = _tokens(texts)
    word_counts, ids = hash_tables[0].get(key_hashes([tokens.values]), width=2)
    ids, positions = _prepend_start_markers(
        RaggedArray(ids, tokens.bounds), len(tables) - 2
    )
    n1, n2, *_ = unigrams["counts"]
    context_stats = np.array(
        [[unigrams["total"]], [n1], [n2], [unigrams["entries"] - n1 - n2]]
    )
    probability = np.full(len(positions), 1 / (vocabulary["entries"] + 1))
    for order in range(1, len(tables)):
        # One lookup returns both an n-gram's count and its context statistics for the next token.
        ngram_hashes = key_hashes([np.roll(ids, lag) for lag in reversed(range(order))])
        ngram_stats = hash_tables[order].get(
            ngram_hashes, width=5 if order < len(tables) - 1 else 1
        )
        counts, discount = ngram_stats[0, positions], discounts(tables[order]["counts"])
        backoff_mass = sum(
            d * n_types for d, n_types in zip(discount[1:], context_stats[1:])
        )
        mass = counts - discount[np.minimum(counts, 3)] + backoff_mass * probability
        np.divide(mass, context_stats[0], out=probability, where=context_stats[0] > 0)
        context_stats = [column[positions - 1] for column in ngram_stats[1:]]
    base_probability = (word_counts + 1) / (
        vocabulary["total"] + vocabulary["entries"] + 1
    )
    per_token = (
        (word_counts > 0).astype(np.int64),
        np.log10(base_probability),
        np.log10(probability),
    )
    sums = (np.add.reduceat(values, tokens.bounds[:-1]) for values in per_token)
    return pa.StructArray.from_arrays([tokens.sizes, *sums], list(_SCORE_FIELDS))
