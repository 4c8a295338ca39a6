"""Lag and running totals for skewed keys that may be too large for one task.

A window processes each key in a single task. ``partition_by_range_if_skewed`` range-partitions the
ordered rows instead. The other functions then run within each partition and carry one value across
each boundary. Only one key can span a boundary, so there are fewer carry-over values than
partitions, and they can be broadcast.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from hirescope.operators.reuse import materialize
from hirescope.operators.skew import hot_keys

_RANGE_COLUMN = "_range"


def partition_by_range(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Split rows into balanced range partitions by non-null ``keys`` and a unique ``order``."""
    partitioned = rows.repartitionByRange(*keys, *order).withColumn(
        _RANGE_COLUMN, F.spark_partition_id()
    )
    # Range boundaries are sampled, so materialize to give all consumers the same partitioning.
    return materialize(partitioned)


def partition_by_range_if_skewed(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    skewed_like: DataFrame | None = None,
) -> DataFrame:
    """Apply ``partition_by_range`` only if there is a hot key; plain windows are cheaper otherwise.

    If ``skewed_like`` is given, it is used for hot key detection, as in ``lookup_join``.
    """
    hot_key_hashes = hot_keys(rows if skewed_like is None else skewed_like, keys)
    return partition_by_range(rows, keys, order) if hot_key_hashes else rows


def with_previous_row(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    columns: Sequence[str],
    name: str,
) -> DataFrame:
    """Add a struct ``name`` with ``columns`` from the key's previous row, or null on its first."""
    value = F.struct(*columns)
    lagged = rows.withColumn(
        name, F.lag(value).over(_range_partition_window(rows, keys, order))
    )
    if _RANGE_COLUMN not in rows.columns:
        return lagged
    last_value = F.max_by(value, F.struct(*order))
    with_carry = _with_prior_range_aggregate(
        rows, lagged, keys, last_value, F.last("_summary")
    )
    return with_carry.withColumn(name, F.coalesce(name, "_carried")).drop("_carried")


def with_running_total(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    amount: Column,
    name: str,
) -> DataFrame:
    """Add a column ``name`` with the running total of ``amount`` per key, including this row."""
    window = _range_partition_window(rows, keys, order).rowsBetween(
        Window.unboundedPreceding, 0
    )
    local_totals = rows.withColumn(name, F.sum(amount).over(window))
    if _RANGE_COLUMN not in rows.columns:
        return local_totals
    with_carry = _with_prior_range_aggregate(
        rows, local_totals, keys, F.sum(amount), F.sum("_summary")
    )
    return with_carry.withColumn(name, F.col(name) + F.zeroifnull("_carried")).drop(
        "_carried"
    )


def _range_partition_window(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> WindowSpec:
    partition_columns = (
        [_RANGE_COLUMN, *keys] if _RANGE_COLUMN in rows.columns else keys
    )
    return Window.partitionBy(*partition_columns).orderBy(*order)


def _with_prior_range_aggregate(
    rows: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    partial_agg: Column,
    merge_agg: Column,
) -> DataFrame:
    """Add ``_carried`` to ``target``: the merged partial aggregates of the key's earlier ranges."""
    prior_ranges = (
        Window.partitionBy(*keys)
        .orderBy(_RANGE_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carry_values = (
        rows.groupBy(_RANGE_COLUMN, *keys)
        .agg(partial_agg.alias("_summary"))
        .select(_RANGE_COLUMN, *keys, merge_agg.over(prior_ranges).alias("_carried"))
        .filter(F.isnotnull("_carried"))
    )
    return target.join(F.broadcast(carry_values), [_RANGE_COLUMN, *keys], "left")
