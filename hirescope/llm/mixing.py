"""Mix sources by target weight, so that any contiguous range of the mix approximates the weights.

Each source is shuffled once per epoch into a word stream, which is split into fixed-size blocks.
Slots are assigned points from a golden-ratio low-discrepancy sequence, and the cumulative targets
map each point to a source. A source's n-th slot receives its n-th block. A source's deviation from
its target grows logarithmically with the slot count, versus its square root for random sampling.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from hirescope.functions.arrays import bind
from hirescope.llm.rows import (
    repeat_rows,
    row_digest,
    checkpoint,
    checkpoint_and_clean_up,
    with_offset,
)
from hirescope.llm.tables import read_corpus
from hirescope.llm.words import WORD_PATTERN, count_words, text_or_empty
from hirescope.operators.sizing import repartition_small_input
from hirescope.operators.skew import lookup_join

_MAX_STRIDE_CANDIDATES = 200


@dataclass(frozen=True)
class MixConfig:
    """Configuration for a source mix.

    ``weights`` maps sources to weights; unlisted sources get 0. A sequence is assigned cyclically
    to the sources in code-point order, nulls last. The total word budget is ``volume`` times the
    corpus word count. Each source is capped at ``max_epochs`` times its own word count, and any
    shortfall is redistributed among the other sources by weight.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    volume: float = 1.0
    max_epochs: int = 1
    block_words: int = 2048
    seed: int = 0

    def __post_init__(self) -> None:
        weights = (
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        values_in_range = all(
            0 <= value < math.inf for value in (*weights, self.volume)
        )
        if not (
            values_in_range
            and any(weights)
            and min(self.max_epochs, self.block_words) > 0
        ):
            raise ValueError(f"Not a usable recipe: {self}")

    def weight(self, source: Column, source_index: Column) -> Column:
        """Return the weight of a source, given its name and zero-based index in sort order."""
        if isinstance(self.weights, Mapping):
            cases = (
                F.when(source.eqNullSafe(name), value)
                for name, value in self.weights.items()
            )
            return F.coalesce(*cases, F.lit(0.0))
        return F.lit([float(value) for value in self.weights])[
            source_index % len(self.weights)
        ]


DEFAULT_MIX_CONFIG = MixConfig(weights=(5, 2, 1), volume=1.5, max_epochs=2)


@dataclass(frozen=True)
class MixPlan:
    """The layout of a mix, without the document text.

    ``documents`` lists each input ``row`` with its ``key``, ``doc_id``, ``source`` and ``size``.
    ``sources`` lists each ``source`` with its ``source_size``, ``weight`` and ``target``.
    ``pieces`` maps a span of ``words`` words, starting at ``first_word`` of a ``row`` in a given
    ``epoch``, to an ``offset`` in the block at ``slot``.
    """

    documents: DataFrame
    sources: DataFrame
    pieces: DataFrame


def plan_mix(docs: DataFrame, config: MixConfig) -> MixPlan:
    """Plan the mix for documents with a ``source`` column. Only ids and sizes are shuffled.

    Each source contributes its target rounded to a whole word, so its last block and that block's
    last document may be truncated. All of a source's documents are used before any is repeated.
    The plan depends only on the rows and the config.

    A null source is treated as a separate source. Null or empty text has no words and occupies no
    space. Duplicate rows are separate documents, ids may be null, and other columns only affect
    the random order. Empty input produces an empty plan.
    """
    size = count_words(text_or_empty()).alias("size")
    row_id = F.monotonically_increasing_id().alias("row")
    documents = checkpoint(
        docs.select(row_id, row_digest(docs).alias("key"), "doc_id", "source", size)
    )
    sources = checkpoint(_compute_source_targets(documents, config))
    blocks = _split_into_blocks(
        lookup_join(documents, sources, ["source"], null_safe=True), config
    )
    pieces = blocks.join(_schedule_slots(sources), ["number", "block"]).drop(
        "number", "block"
    )
    return MixPlan(
        documents, sources.select("source", "source_size", "weight", "target"), pieces
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` as many times as ``plan_mix`` samples it, in no particular order.

    Text is never truncated: a source's final document is kept if at least half of it is sampled.
    """

    def compute_sample_counts() -> DataFrame:
        by_doc_epoch = plan_mix(docs, config).pieces.groupBy(
            "key", "row", "epoch", "size"
        )
        sampled = by_doc_epoch.agg(F.sum("words").alias("words"))
        return (
            sampled.filter(2 * F.col("words") >= F.col("size")).groupBy("key").count()
        )

    sample_counts = checkpoint_and_clean_up(docs.sparkSession, compute_sample_counts)
    distinct = docs.groupBy(row_digest(docs).alias("key")).agg(
        F.first(F.struct("*")).alias("row")
    )
    return repeat_rows(
        distinct.join(sample_counts, "key"), "key", "count", "copy"
    ).select("row.*")


def mix_blocks(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the mix as training blocks: one row per ``slot``, with its ``source`` and ``words``.

    ``passages`` lists the block's passages in order, each with its ``doc_id`` and verbatim ``text``
    from its first word up to the next passage's. Nulls and duplicates are handled as in
    ``plan_mix``. Each text is split once per epoch, regardless of how many blocks it spans.
    """
    span = F.struct("slot", "offset", "first_word", "words")
    by_doc_epoch = plan_mix(docs, config).pieces.groupBy("key", "row", "epoch")
    spans = checkpoint(by_doc_epoch.agg(F.collect_list(span).alias("spans")))
    first_values = (F.first(name).alias(name) for name in ("doc_id", "source", "text"))
    texts = docs.groupBy(row_digest(docs).alias("key")).agg(*first_values)

    def extract_passages(words: Column) -> Column:
        def with_text(span: Column) -> Column:
            span_words = F.slice(
                words, (span["first_word"] + 1).cast("int"), span["words"].cast("int")
            )
            return span.withField("text", F.concat_ws("", span_words))

        return F.transform("spans", with_text)

    words_with_whitespace = F.regexp_extract_all(
        "text", F.lit(rf"{WORD_PATTERN}\s*"), 0
    )
    pieces = lookup_join(spans, texts, ["key"], "inner").select(
        "doc_id", "source", F.inline(bind(words_with_whitespace, extract_passages))
    )
    passages = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "text")))
    return pieces.groupBy("slot", "source").agg(
        F.sum("words").alias("words"),
        F.transform(passages, lambda passage: passage.dropFields("offset")).alias(
            "passages"
        ),
    )


def source_mix(
    spark: SparkSession, data_dir: str, config: MixConfig = DEFAULT_MIX_CONFIG
) -> DataFrame:
    """Return each document's sampled word count and the first slot it appears in."""
    plan = plan_mix(repartition_small_input(read_corpus(spark, data_dir)), config)
    usage = plan.pieces.groupBy("row").agg(
        F.sum("words").alias("words"), F.min("slot").alias("slot")
    )
    joined = lookup_join(plan.documents, plan.sources, ["source"], null_safe=True).join(
        usage, "row", "left"
    )
    sampled_words = F.zeroifnull("words").alias("taken")
    first_slot = F.col("slot").alias("first_slot")
    return joined.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", first_slot
    )


def golden_ratio_stride(num_slots: int) -> int:
    """Return the stride near ``num_slots`` / golden ratio that covers all residues most evenly.

    Multiples of a coprime integer stride visit each point exactly once, so every source gets its
    exact block count. Their discrepancy is bounded by the sum of the continued fraction's terms.
    """

    def discrepancy_bound(stride: int) -> float:
        total, larger, smaller = 0, num_slots, stride
        while smaller:
            total, larger, smaller = (
                total + larger // smaller,
                smaller,
                larger % smaller,
            )
        return total if larger == 1 else math.inf

    ideal_stride = round(num_slots * (math.sqrt(5) - 1) / 2)
    candidates = range(
        max(1, ideal_stride - _MAX_STRIDE_CANDIDATES),
        ideal_stride + _MAX_STRIDE_CANDIDATES,
    )
    return min(
        candidates,
        key=lambda stride: (discrepancy_bound(stride), abs(stride - ideal_stride)),
    )


def _compute_source_targets(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's word target. The unpartitioned windows hold only one row per source."""
    source_index = (
        F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    )
    sources = (
        documents.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("number", source_index)
        .withColumn("weight", config.weight(F.col("source"), F.col("number")))
    )
    weight = F.col("weight")
    cap = F.col("source_size") * config.max_epochs
    # Water-filling: sources hit their caps in this order as the level (words per unit weight) rises.
    # Capping too few or too many sources underestimates the level, so the true one is the maximum.
    cap_window = Window.orderBy(F.try_divide(cap, weight).asc_nulls_last(), "number")
    capped_words = F.zeroifnull(
        F.sum(cap).over(cap_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    global_window = Window.partitionBy()
    uncapped_weight = (
        F.sum(weight).over(global_window) - F.sum(weight).over(cap_window) + weight
    )
    remaining_words = (
        F.sum("source_size").over(global_window) * config.volume - capped_words
    )
    target = F.least(cap, weight * F.zeroifnull(F.max("level").over(global_window)))
    return (
        sources.withColumn(
            "level", F.when(weight > 0, remaining_words / uncapped_weight)
        )
        .withColumn("target", target.cast("double"))
        .withColumn("quota", F.round("target").cast("long"))
        .withColumn("blocks", F.ceil(F.col("quota") / config.block_words))
        .withColumn(
            "first_point",
            F.sum("blocks").over(Window.orderBy("number")) - F.col("blocks"),
        )
    )


def _schedule_slots(sources: DataFrame) -> DataFrame:
    """Assign each ``slot`` a source ``number`` and its rank within that source as ``block``."""
    num_slots = sources.agg(F.sum("blocks")).first()[0] or 1
    # Slot i maps to point i * stride mod num_slots. Mapping each source's range of points back to
    # slots with the modular inverse avoids a range join.
    inverse = pow(golden_ratio_stride(num_slots), -1, num_slots)
    point = (F.col("first_point") + F.col("index")).cast("decimal(18)")
    slot = (
        (point * F.lit(inverse).cast("decimal(18)") % num_slots)
        .cast("long")
        .alias("slot")
    )
    assignments = repeat_rows(sources, "number", "blocks", "index").select(
        "number", slot
    )
    return with_offset(assignments, ["number"], ["slot"], F.lit(1), "block")


def _split_into_blocks(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Split each source's shuffled stream into blocks and return the document spans in each."""
    size = F.col("size")
    start = F.col("start")
    block_words = config.block_words
    epochs = F.sequence(F.lit(0), F.expr("(quota - 1) div source_size").cast("int"))
    doc_epochs = (
        documents.filter("size > 0 and quota > 0")
        .select(
            "number",
            "quota",
            "row",
            "key",
            "doc_id",
            "size",
            F.explode(epochs).alias("epoch"),
        )
        .withColumn("draw", F.xxhash64(F.lit(config.seed), "epoch", "key"))
    )
    stream = with_offset(
        doc_epochs, ["number"], ["epoch", "draw", "row"], size, "start"
    )
    end = F.least(start + size, "quota")
    block_start = F.col("block") * block_words
    block_ids = F.sequence(
        *(F.call_function("div", pos, F.lit(block_words)) for pos in (start, end - 1))
    )
    piece_start = F.greatest(start, block_start)
    return (
        stream.filter(start < end)
        .withColumn("block", F.explode(block_ids))
        .select(
            *("number", "block", "row", "key", "doc_id", "size", "epoch"),
            (piece_start - block_start).alias("offset"),
            (piece_start - start).alias("first_word"),
            (F.least(end, block_start + block_words) - piece_start).alias("words"),
        )
    )
