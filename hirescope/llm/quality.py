"""Quality rules that remove low-quality lines, then evaluate each document by the fraction removed.

All rules are column expressions: there is no shuffle, and no Python runs on the executors.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.arrays import bind
from hirescope.llm.tables import read_corpus
from hirescope.llm.words import WORD_PATTERN, split_words, text_or_empty
from hirescope.operators.reuse import compute_once
from hirescope.operators.sizing import repartition_small_input

_SYMBOLS = "#*$%&|<>"
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*+(?:\s|$)|[。！？]"""
_MENU_SEPARATORS = "|>»›•·"

# Boilerplate from cookie, licence and account notices, in English, French, German and Spanish.
_NOTICES = (
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "licensed under",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
    "mentions légales",
    "politique de confidentialité",
    "tous droits réservés",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "política de privacidad",
    "todos los derechos reservados",
)

_NGRAM_SIZE = 3
_LINE_METRICS = ("n_removed_lines", "broken_rules", "lost_share", "clean_text")


@dataclass(frozen=True)
class QualityRules:
    """Document- and line-level thresholds. Line-level shares are fractions of its characters."""

    min_words: int = 50
    max_repeated_share: float = 0.5
    max_lost_share: float = 0.4
    max_menu_item_chars: int = 30
    max_notice_chars: int = 200
    max_symbol_share: float = 0.15
    max_capital_share: float = 0.4
    min_shouted_capitals: int = 10

    def fails(self, n_words: Column, n_repeat_words: Column) -> Column:
        """Return whether a text is too short or too repetitive."""
        return (n_words < self.min_words) | (
            n_repeat_words > n_words * self.max_repeated_share
        )

    def broken_by(self, line: Column) -> Column:
        """Return the name of the first rule a line violates, or null. Blank lines always pass."""
        return bind(F.length(line), lambda length: self._first_broken(line, length))

    def _first_broken(self, line: Column, length: Column) -> Column:
        char_classes = _MENU_SEPARATORS, _SYMBOLS, r"\p{Lu}"
        n_separators, n_symbols, n_uppercase = (
            _count_chars(line, chars) for chars in char_classes
        )
        # Substring checks short-circuit most lines and are much cheaper than the regexes they guard.
        is_menu = _contains_any(line, _MENU_SEPARATORS) & (
            n_separators >= F.greatest(F.lit(2), length / self.max_menu_item_chars - 1)
        )
        is_boilerplate = (length <= self.max_notice_chars) & bind(
            F.lower(line), lambda lowercased: _contains_any(lowercased, _NOTICES)
        )
        is_symbol_heavy = _contains_any(line, _SYMBOLS) & (
            n_symbols > length * self.max_symbol_share
        )
        uppercase_threshold = F.greatest(
            F.lit(self.min_shouted_capitals), length * self.max_capital_share
        )
        return (
            F.when(~line.rlike(WORD_PATTERN), None)
            .when(is_menu, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_symbol_heavy, "symbols")
            .when(n_uppercase >= uppercase_threshold, "capitals")
            .when(~line.endswith(".") & ~line.rlike(_SENTENCE_END), "punctuation")
        )


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add ``clean_text``, a ``kept`` flag and the underlying quality metrics to each document.

    A line is removed if it is a navigation menu or short boilerplate notice, has too many symbols
    or uppercase letters, or has no sentence-ending punctuation. ``n_removed_lines`` counts these
    lines, ``broken_rules`` lists the violated rules, and ``lost_share`` is the fraction of
    characters removed, excluding newlines.

    ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank duplicates of an earlier
    line) and ``n_repeat_words`` (words in a repeated trigram) are computed on the original text.
    ``base_failed`` flags text that is too short or too repetitive. A document is kept unless that
    flag is set or ``lost_share`` exceeds its threshold.

    Null text is treated as empty: its metrics are 0 and it is not kept. Rows are evaluated
    independently, so ids and duplicates have no effect. Existing columns with the names above are
    overwritten, and all others are preserved.
    """
    text, words = text_or_empty(), F.col("words")
    metrics_df = _with_repetition_metrics(
        _with_line_metrics(docs, rules), is_wanted=F.col("n_again") > 0
    )
    base_failed = rules.fails(F.col("n_words"), F.col("n_repeat_words"))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    n_dup_lines = bind(
        non_blank_lines, lambda lines: F.size(lines) - F.size(F.array_distinct(lines))
    )
    metrics = {
        "n_words": F.col("n_words"),
        "word_chars": F.length(F.concat_ws("", words)).cast("long"),
        "n_symbols": _count_chars(text, _SYMBOLS).cast("long"),
        "n_dup_lines": n_dup_lines.cast("long"),
        "n_repeat_words": F.col("n_repeat_words"),
        "base_failed": base_failed,
        "kept": ~base_failed & (F.col("lost_share") <= rules.max_lost_share),
        **{name: F.col(name) for name in _LINE_METRICS},
    }
    return _restore_column_names(docs, metrics_df, **metrics)


def filter_by_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return documents that pass ``evaluate_quality``, with the input columns and cleaned ``text``.

    Only documents within ``max_lost_share`` are split into words, and repeated words are counted
    only where the outcome depends on the exact count.
    """
    cleaned = _with_line_metrics(docs, rules).filter(
        F.col("lost_share") <= rules.max_lost_share
    )
    n_words = F.size("words")
    n_dup_ngrams = F.col("n_again")
    # A duplicate n-gram adds at least one word, and at most its own plus its first occurrence's.
    needs_exact_count = ~rules.fails(n_words, n_dup_ngrams) & rules.fails(
        n_words, 2 * _NGRAM_SIZE * n_dup_ngrams
    )
    metrics_df = _with_repetition_metrics(cleaned, needs_exact_count)
    passed_df = metrics_df.filter(
        ~rules.fails(F.col("n_words"), F.col("n_repeat_words"))
    )
    return _restore_column_names(docs, passed_df, text=F.col("clean_text"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quality metrics and pass/fail result for every document."""
    docs = repartition_small_input(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    evaluated = evaluate_quality(docs).drop("text", "clean_text")
    return evaluated.withColumn("broken_rules", F.array_join("broken_rules", ","))


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))


def _contains_any(text: Column, substrings: Iterable[str]) -> Column:
    return reduce(or_, map(text.contains, substrings))


def _count_chars(text: Column, char_class: str) -> Column:
    return F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))


def _temp_column_names(docs: DataFrame) -> list[str]:
    """Return temporary column names for ``docs`` that cannot collide with intermediate columns."""
    return [
        name if name == "text" else f"column_{i}" for i, name in enumerate(docs.columns)
    ]


def _restore_column_names(
    docs: DataFrame, rows: DataFrame, **overrides: Column
) -> DataFrame:
    """Restore the column names of ``docs`` on ``rows``; ``overrides`` replace or add columns."""
    columns = dict(zip(docs.columns, map(F.col, _temp_column_names(docs)))) | overrides
    return rows.select(*(column.alias(name) for name, column in columns.items()))


def _with_line_metrics(docs: DataFrame, rules: QualityRules) -> DataFrame:
    """Rename the input columns using ``_temp_column_names`` and add the line-level metrics."""
    metrics = bind(
        F.split(text_or_empty(), "\n"), lambda lines: _line_metrics(lines, rules)
    )
    return docs.toDF(*_temp_column_names(docs)).select("*", F.inline(F.array(metrics)))


def _with_repetition_metrics(rows: DataFrame, is_wanted: Column) -> DataFrame:
    """Add ``words``, ``n_words`` and ``n_again``, the count of n-grams that repeat an earlier one.

    ``n_repeat_words`` is exact where ``is_wanted`` holds, otherwise the lower bound ``n_again``.
    """
    words, hashes = F.col("words"), F.col("hashes")
    packed_ngrams = F.transform(
        hashes, lambda ngram_hash, pos: F.shiftleft(ngram_hash, 31) + pos
    )
    # Separate columns let word splitting, n-gram deduplication and sorting use codegen.
    prepared = (
        rows.withColumn("words", split_words(text_or_empty()))
        .withColumn("hashes", _ngram_hashes(words))
        .withColumn(
            "n_again", (F.size(hashes) - F.size(F.array_distinct(hashes))).cast("long")
        )
        .withColumn("runs", F.when(is_wanted, F.sort_array(packed_ngrams)))
    )
    exact_count = bind(
        _repeated_ngram_starts(words, F.col("runs")), _count_covered_words
    )
    n_repeat_words = F.when(F.isnotnull("runs"), exact_count).otherwise(
        F.col("n_again")
    )
    return compute_once(
        prepared, n_words=F.size(words).cast("long"), n_repeat_words=n_repeat_words
    )


def _line_metrics(lines: Column, rules: QualityRules) -> Column:
    def total_length(strings: Column) -> Column:
        return F.length(F.concat_ws("", strings))

    def compute_metrics(evaluated: Column) -> Column:
        passed = F.filter(evaluated, lambda result: result["rule"].isNull())
        failed = F.filter(evaluated, lambda result: result["rule"].isNotNull())
        return _named_struct(
            n_removed_lines=F.size(failed).cast("long"),
            broken_rules=F.sort_array(F.array_distinct(failed["rule"])),
            lost_share=total_length(failed["line"])
            / F.greatest(total_length(lines), F.lit(1)),
            clean_text=F.concat_ws("\n", passed["line"]),
        )

    evaluated = F.transform(
        lines, lambda line: _named_struct(line=line, rule=rules.broken_by(line))
    )
    return bind(evaluated, compute_metrics)


def _ngram_hashes(words: Column) -> Column:
    """Return the hash of each word trigram, in order."""
    count = F.greatest(F.size(words) - (_NGRAM_SIZE - 1), F.lit(0))
    shifted = (F.slice(words, offset + 1, count) for offset in range(_NGRAM_SIZE))
    return reduce(
        lambda acc, x: F.zip_with(acc, x, lambda a, b: F.xxhash64(a, b)), shifted
    )


def _repeated_ngram_starts(words: Column, packed_ngrams: Column) -> Column:
    """Return the start positions of word trigrams that occur more than once, in ascending order.

    ``packed_ngrams`` holds sorted integers with the hash in the high bits and the position in the
    low bits. Only n-grams that share a hash are then sorted by text, which rules out collisions.
    """

    def unpack_ngram(packed: Column) -> Column:
        pos = packed.bitwiseAND(2**31 - 1).cast("int")
        ngram_words = (words[pos + offset] for offset in range(_NGRAM_SIZE))
        return _named_struct(words=F.concat_ws(" ", *ngram_words), at=pos)

    candidates = _keep_adjacent_duplicates(
        packed_ngrams, lambda a, b: F.shiftright(a.bitwiseXOR(b), 31) == 0
    )
    ngrams = F.sort_array(F.transform(candidates, unpack_ngram))
    return F.sort_array(
        _keep_adjacent_duplicates(ngrams, lambda a, b: a.words == b.words)["at"]
    )


def _keep_adjacent_duplicates(
    items: Column, are_equal: Callable[[Column, Column], Column]
) -> Column:
    """Return the elements of a sorted array that match an adjacent element under ``are_equal``."""

    def find_duplicates(ordered: Column) -> Column:
        indices = F.sequence(F.lit(0), F.size(ordered) - 1)
        pair_starts = F.filter(
            indices, lambda i: are_equal(F.get(ordered, i), F.get(ordered, i + 1))
        )
        dup_indices = F.array_distinct(
            F.flatten(F.transform(pair_starts, lambda i: F.array(i, i + 1)))
        )
        return F.transform(dup_indices, lambda i: ordered[i])

    return bind(items, find_duplicates)


def _count_covered_words(starts: Column) -> Column:
    new_word_counts = F.transform(
        starts,
        lambda start, i: F.least(start - F.get(starts, i - 1), F.lit(_NGRAM_SIZE)),
    )
    return F.aggregate(
        new_word_counts, F.lit(0).cast("long"), lambda total, count: total + count
    )
