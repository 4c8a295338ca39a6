"""Streaming job that detects when an offer expires and when it reappears.

Each offer's state is a list of activity intervals (``stretches``): runs of observations with no
long gap. Late data can only add, extend or merge intervals, so individual observations need not be
stored, and the date range bounds the state size. Offers that receive no new rows must also expire,
so online offers are tracked in a separate table that each batch checks against the latest event date.
"""

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState

from hirescope.operators.reuse import materialize
from hirescope.plans.lifecycle import STILL_OPEN_DAYS
from hirescope.sources.keyed_table import KeyedTable
from hirescope.sources.tables import stream_table
from hirescope.sources.warehouse import Warehouse
from hirescope.streaming.runner import run_foreach_batch

_EPOCH = "timestamp_ntz '1970-01-01 00:00:00'"
_MICROSECONDS_PER_DAY = 86_400_000_000

# Times are epoch microseconds. The last three fields describe the interval's last observation.
_INTERVALS_SCHEMA = (
    "stretches array<struct<first long, last long, seq long, code_departement string>>"
)


def stream_offer_expiry(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Emit a signal whenever an offer goes unseen for seven full days, with its return time if any.

    Inactivity is measured up to the stream's latest event date. Late-arriving rows correct or
    retract the signals they invalidate.
    """
    warehouse = Warehouse(spark, output_dir)
    seen_micros = F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), "fetched_at").alias(
        "seen"
    )
    updates = (
        stream_table(spark, data_dir, "offer_deliveries")
        .select("id", seen_micros, "seq", "code_departement")
        .groupBy("id")
        .applyInPandasWithState(
            _update_intervals,
            f"id string, {_INTERVALS_SCHEMA}",
            _INTERVALS_SCHEMA,
            "update",
            "NoTimeout",
        )
    )
    online_offers = warehouse.table("online_offers", updates.schema, ["id"])
    signals_schema = updates.select("id", _build_expiry_signals(F.lit(True))).schema
    signals = warehouse.table("expiry_signals", signals_schema, ["id"])
    run_foreach_batch(
        updates,
        warehouse,
        "expiry",
        lambda batch: _write_expiry_signals(batch, online_offers, signals),
    )
    return signals.read().select("id", F.inline("signals"))


def _update_intervals(
    key: tuple, sightings: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    intervals = [tuple(interval) for interval in state.get[0]] if state.exists else []
    for pdf in sightings:
        columns = (
            pdf[name].tolist() for name in ("seen", "seen", "seq", "code_departement")
        )
        sorted_intervals, intervals = (
            sorted([*intervals, *zip(*columns)], key=lambda x: x[0]),
            [],
        )
        for start, *end in sorted_intervals:
            if (
                intervals
                and _to_epoch_day(start) - _to_epoch_day(intervals[-1][1])
                <= STILL_OPEN_DAYS
            ):
                start, *previous_end = intervals.pop()
                end = max(end, previous_end, key=lambda observation: observation[:2])
            intervals.append((start, *end))
    state.update((intervals,))
    fields = ("first", "last", "seq", "code_departement")
    yield pd.DataFrame(
        {
            "id": key,
            "stretches": [[dict(zip(fields, interval)) for interval in intervals]],
        }
    )


def _to_epoch_day(microseconds: int) -> int:
    return microseconds // _MICROSECONDS_PER_DAY


def _to_timestamp(microseconds: Column) -> Column:
    return F.timestamp_add("MICROSECOND", microseconds, F.expr(_EPOCH))


def _build_expiry_signals(is_online: Column) -> Column:
    """Build one expiry signal per interval, skipping the last if the offer is still online."""

    def build_signal(interval: Column, index: Column) -> Column:
        return F.struct(
            _to_timestamp(interval["last"]).alias("last_seen_at"),
            interval["code_departement"].alias("code_departement"),
            F.date_add(_to_timestamp(interval["last"]), STILL_OPEN_DAYS + 1).alias(
                "expired_on"
            ),
            _to_timestamp(F.get("stretches", index + 1)["first"]).alias("returned_at"),
        )

    n_expired = F.size("stretches") - is_online.cast("int")
    return F.slice(F.transform("stretches", build_signal), 1, n_expired).alias(
        "signals"
    )


def _write_expiry_signals(
    updates: DataFrame, online_offers: KeyedTable, signals: KeyedTable
) -> None:
    """Upsert signals for updated and newly expired offers. Idempotent if a batch is replayed."""
    updates = materialize(updates).withColumn("is_changed", F.lit(True))
    unchanged = online_offers.read().join(updates, "id", "left_anti")
    offers = materialize(
        updates.union(unchanged.withColumn("is_changed", F.lit(False)))
    )
    last_seen_date = _to_timestamp(F.element_at("stretches", -1)["last"]).cast("date")
    # These offers always include the one with the stream's latest observation.
    max_event_date = offers.agg(F.max(last_seen_date)).first()[0]
    is_online = F.datediff(F.lit(max_event_date), last_seen_date) <= STILL_OPEN_DAYS
    signals.merge(
        offers.where(F.col("is_changed") | ~is_online).select(
            "id", _build_expiry_signals(is_online)
        )
    )
    online_offers.replace(offers.where(is_online).drop("is_changed"))
