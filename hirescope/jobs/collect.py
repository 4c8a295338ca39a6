"""Ingest raw responses into the landing tables using a caller-supplied transport.

A transport makes one request and returns its HTTP status and body, or raises ``OSError`` if there
is no response. It handles credentials, endpoints and rate limiting, and runs on the executors with
a parallelism of ``tasks``. Each job appends one run to its landing table, including failed
requests; a later run must have a higher ``run_id``.
"""

import json
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from hirescope.codes import MANUFACTURING_SECTORS
from hirescope.plans.api_pages import LAST_START_INDEX, PAGE_SIZE, PARTIAL_CONTENT
from hirescope.plans.board_crawls import THROTTLED_STATUSES
from hirescope.schemas import TABLES

Transport = Callable[..., tuple[int, str | None]]

MAX_TRIES = 3

# A fetch id packs the run id, then the partition id and row offset with these bit widths.
_TASK_BITS, _PLACE_BITS = 10, 30

# Pending id ranges are distributed across tasks in chunks of this size.
_IDS_PER_CHUNK = 1000


def collect_offer_pages(
    spark: SparkSession,
    data_dir: str,
    run_id: int,
    transport: Transport,
    sectors: Sequence[str] = MANUFACTURING_SECTORS,
    tasks: int = 1,
) -> None:
    """Paginate each sector with ``transport(sector, first, last)`` until a short or final page."""

    def fetch_sector(sector: str) -> Iterator[dict]:
        for start in range(0, LAST_START_INDEX + 1, PAGE_SIZE):
            attempts = _request_with_retries(
                transport, sector, start, start + PAGE_SIZE - 1
            )
            yield from (
                attempt | {"sector": sector, "start_index": start}
                for attempt in attempts
            )
            if attempts[-1]["status"] != PARTIAL_CONTENT or not _is_full_page(
                attempts[-1]["body"]
            ):
                return

    requests = spark.tvf.explode(F.lit(list(sectors))).toDF("sector")
    _fetch_to_landing(requests, fetch_sector, data_dir, "offer_pages", run_id, tasks)


def collect_statistics(
    request_grid: DataFrame,
    data_dir: str,
    run_id: int,
    transport: Transport,
    tasks: int = 1,
) -> None:
    """Call ``transport(body)`` for each request built by ``stat_request_grid``."""

    def fetch_statistics(
        code_rome: str, code_departement: str, body: str
    ) -> Iterator[dict]:
        for attempt in _request_with_retries(transport, body):
            yield attempt | {"rome_query": code_rome, "dept_query": code_departement}

    requests = request_grid.select("code_rome", "code_departement", "body")
    _fetch_to_landing(
        requests, fetch_statistics, data_dir, "stat_responses", run_id, tasks
    )


def collect_board_pages(
    ranges: DataFrame, data_dir: str, run_id: int, transport: Transport, tasks: int = 1
) -> None:
    """Call ``transport(offer_id)`` for each id in ``ranges``, such as ``board_pending_ranges``."""

    def fetch_chunk(first_id: int, last_id: int) -> Iterator[dict]:
        for offer_id in range(first_id, min(first_id + _IDS_PER_CHUNK, last_id + 1)):
            for attempt in _request_with_retries(transport, offer_id):
                yield attempt | {"offer_id": offer_id, "html": attempt["body"]}

    chunk_start = F.explode(F.sequence("first_id", "last_id", F.lit(_IDS_PER_CHUNK)))
    chunks = ranges.select(chunk_start.alias("first_id"), "last_id")
    _fetch_to_landing(chunks, fetch_chunk, data_dir, "board_pages", run_id, tasks)


def _is_full_page(body: str | None) -> bool:
    try:
        offers = json.loads(body, parse_int=str)["resultats"]
    except RecursionError:
        # Too deeply nested to parse. Assume a full page: an extra request is better than a gap.
        return True
    except (ValueError, TypeError, KeyError):
        return False
    return isinstance(offers, list) and len(offers) >= PAGE_SIZE


def _request_with_retries(transport: Transport, *request_args: object) -> list[dict]:
    """Send a request, retrying timeouts, throttling and server errors, and return all attempts."""
    attempts = []
    for attempt in range(1, MAX_TRIES + 1):
        try:
            status, body = transport(*request_args)
        except OSError:
            status, body = None, None
        now = datetime.now(UTC).replace(tzinfo=None)
        attempts.append(
            {"attempt": attempt, "fetched_at": now, "status": status, "body": body}
        )
        if status is not None and status < 500 and status not in THROTTLED_STATUSES:
            break
    return attempts


def _fetch_to_landing(
    requests: DataFrame,
    fetch: Callable[..., Iterator[dict]],
    data_dir: str,
    table: str,
    run_id: int,
    tasks: int,
) -> None:
    """Call ``fetch`` for each row of ``requests`` and append the results to a landing table."""
    if not 0 < tasks <= 1 << _TASK_BITS:
        raise ValueError(f"Use between 1 and {1 << _TASK_BITS} tasks")
    arrow_schema = to_arrow_schema(TABLES[table])

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                yield pa.RecordBatch.from_pylist(list(fetch(**row)), arrow_schema)

    run_id_col = F.lit(run_id).cast("bigint")
    task_id = run_id_col * (1 << _TASK_BITS) + F.spark_partition_id()
    row_offset = F.monotonically_increasing_id().bitwiseAND((1 << _PLACE_BITS) - 1)
    id_columns = {
        "fetch_id": task_id * (1 << _PLACE_BITS) + row_offset,
        "run_id": run_id_col,
    }
    responses = requests.repartition(tasks).mapInArrow(fetch_partition, TABLES[table])
    responses.withColumns(id_columns).write.mode("append").parquet(
        f"{data_dir}/{table}.parquet"
    )
