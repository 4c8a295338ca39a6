"""Jobs that extract job board pages to JSON Lines and load them into the board table.

Extraction appends its output in parts, each committed atomically. A part's label identifies its
input files and id range, so a restart never appends duplicates. Load progress is tracked
separately, and loading a part is idempotent.
"""

import hashlib
import math
import re
from collections import Counter
from dataclasses import dataclass, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from hirescope.functions.dates import run_timestamp
from hirescope.functions.ranges import within
from hirescope.jobs.concurrency import run_concurrently
from hirescope.operators.keyed import latest_per_key
from hirescope.operators.reuse import materialize, materialize_and_count
from hirescope.operators.sizing import estimate_input_bytes
from hirescope.operators.skew import lookup_join
from hirescope.plans.board_crawls import outcome_counts
from hirescope.plans.board_lines import (
    DATE_COLUMNS,
    to_json_lines,
    get_rejected_lines,
    check_lines,
    get_valid_lines,
)
from hirescope.plans.board_pages import (
    get_error_pages,
    judge_pages,
    get_final_attempts,
    get_parsed_offers,
)
from hirescope.schemas import APPENDED_LINES
from hirescope.sources.backlog import Backlog
from hirescope.sources.files import read_line_file
from hirescope.sources.tables import (
    MissingInputError,
    read_table,
    read_table_or_empty,
    open_keyed_table,
)
from hirescope.sources.warehouse import Warehouse
from hirescope.storage import folders
from hirescope.storage.commits import CommitFolder, WriteResult, commit_number

# Sort key for lines: those in the data directory are part 0, followed by the appended parts.
_LINE_ORDER = ("part", "line_no")


@dataclass(frozen=True)
class CrawlScope:
    """Selection of pages to extract: an inclusive id range, starting at run ``first_run``.

    ``resume`` skips ids that already have a valid line. ``only_new`` extracts incrementally, from
    the earliest run with new files since the last incremental extraction finished. A part is
    committed for roughly every ``bytes_per_part`` of input, which bounds the work lost on failure.
    """

    first_id: int | None = None
    last_id: int | None = None
    first_run: int | None = None
    resume: bool = False
    only_new: bool = False
    bytes_per_part: int = 1 << 40

    def __post_init__(self) -> None:
        if None not in (self.first_id, self.last_id) and self.first_id > self.last_id:
            raise ValueError(f"The id range {self.first_id} to {self.last_id} is empty")


def next_part_number(warehouse: Warehouse) -> int:
    """Return the number of the next part to be appended."""
    return _parts_folder(warehouse).next_number()


def read_lines(warehouse: Warehouse, data_dir: str, first_part: int = 0) -> DataFrame:
    """Read the JSON lines from ``first_part`` onward, with ``part`` and ``line_no`` columns."""
    spark = warehouse.spark
    paths = [
        part.path
        for part in _parts_folder(warehouse).commits()
        if part.number >= first_part
    ]
    # Within an appended part, ids are unique per run and every line starts with its run_id.
    run_id = F.regexp_extract("value", r'\A\{"run_id":(-?\d+)', 1).try_cast("bigint")
    appended_lines = spark.read.text(paths).select(
        commit_number().alias("part"),
        run_id.alias("line_no"),
        F.col("value").alias("line"),
    )
    if first_part > 0:
        return appended_lines
    base_lines = read_table_or_empty(spark, data_dir, "board_lines").withColumn(
        "part", F.lit(0)
    )
    return appended_lines.unionByName(base_lines)


def extract_pages(warehouse: Warehouse, data_dir: str, scope: CrawlScope) -> DataFrame:
    """Append one JSON line per parsed offer and run, and read the new lines back from storage.

    A resumed extraction skips already written ids before parsing any HTML, and appends only the
    latest run of each remaining id. Error pages are quarantined with their failure reasons.
    """
    spark = warehouse.spark
    counts = Counter()
    paths = []
    for label, pages in _pending_parts(warehouse, data_dir, scope).items():
        classified = judge_pages(pages)
        final_attempts, part_counts = materialize_and_count(
            get_final_attempts(classified),
            *outcome_counts(),
            apart=F.col("outcome") == "error",
        )
        offers = get_parsed_offers(final_attempts, "run_id")
        if scope.resume:
            offers = latest_per_key(offers, ["id"], ["run_id"])
        warehouse.keep_rejects("board_pages", get_error_pages(final_attempts))
        # Commit the lines last, because a restart skips any part that is already committed.
        write_result = _parts_folder(warehouse).write(
            to_json_lines(offers), label, "text"
        )
        counts.update(part_counts, appended=write_result.count)
        paths.append(write_result.path)
    warehouse.report("board_extract", **counts)
    return spark.read.schema(APPENDED_LINES).json(paths)


def load_lines(warehouse: Warehouse, data_dir: str) -> WriteResult:
    """Incrementally load new JSON lines and export the board table."""
    backlog = Backlog(warehouse, data_dir, "board_lines", "line_no")
    checkpoint_match = backlog.record and re.fullmatch(
        r"before_part_(\d+)", backlog.record.label
    )
    # Lines in the data directory precede all appended parts, so changing them forces a full reload.
    first_part = (
        int(checkpoint_match[1]) if checkpoint_match and not backlog.has_work else 0
    )
    if first_part == (end_part := next_part_number(warehouse)):
        table = open_keyed_table(warehouse, data_dir, "board_offres")
        return warehouse.export_table("board_offres", table)
    export = _load(warehouse, data_dir, read_lines(warehouse, data_dir, first_part))
    backlog.record_as_loaded(f"before_part_{end_part}")
    return export


def load_line_files(warehouse: Warehouse, data_dir: str, path: str) -> WriteResult:
    """Load a JSON Lines file or directory (in filename order) and export the board table."""
    if not folders.exists(warehouse.spark, path):
        raise MissingInputError(f"There is no file or folder {path}")
    return _load(warehouse, data_dir, read_line_file(warehouse.spark, path))


def _load(warehouse: Warehouse, data_dir: str, lines: DataFrame) -> WriteResult:
    """Upsert the latest valid line per id, quarantine invalid lines and export the board table."""
    validated = materialize(check_lines(lines), apart=F.col("verdict") != "ok")
    table = open_keyed_table(warehouse, data_dir, "board_offres")
    offers = get_valid_lines(validated).withColumn("inserted_at", run_timestamp())
    results = run_concurrently(
        warehouse.spark,
        rejects=lambda: warehouse.keep_rejects(
            "board_lines", get_rejected_lines(validated)
        ),
        merge=lambda: table.merge(offers, _LINE_ORDER),
    )
    export = warehouse.export_table("board_offres", table)
    warehouse.report(
        "board_load", n_bad_lines=results["rejects"].count, n_stored=export.count
    )
    return export


def _parts_folder(warehouse: Warehouse) -> CommitFolder:
    return warehouse.folder("lines", "board_offres")


def _pending_parts(
    warehouse: Warehouse, data_dir: str, scope: CrawlScope
) -> dict[str, DataFrame]:
    """Return the pages of each pending part, keyed by part label."""
    if not scope.only_new:
        return _pages_by_part(warehouse, data_dir, scope)
    committed_labels = {part.label for part in _parts_folder(warehouse).commits()}
    backlog = Backlog(
        warehouse, data_dir, "board_pages", "run_id", confirmed=committed_labels
    )
    if not backlog.has_work:
        return {}
    prev_label = backlog.record and backlog.record.label
    parts = _pages_by_part(
        warehouse, data_dir, replace(scope, first_run=backlog.start), prev_label
    )
    backlog.record_as_loaded(label=list(parts)[-1])
    return {
        label: pages for label, pages in parts.items() if label not in committed_labels
    }


def _pages_by_part(
    warehouse: Warehouse,
    data_dir: str,
    scope: CrawlScope,
    prev_label: str | None = None,
) -> dict[str, DataFrame]:
    """Split the pages in scope into similarly sized id ranges, labeled by input hash and range."""
    pages = read_table(warehouse.spark, data_dir, "board_pages").filter(
        within("offer_id", scope.first_id, scope.last_id)
        & within("run_id", scope.first_run)
    )
    digest = hashlib.sha1(
        repr([prev_label, scope, sorted(pages.inputFiles())]).encode()
    ).hexdigest()
    n_parts = math.ceil(estimate_input_bytes(pages) / scope.bytes_per_part)
    probs = [part / n_parts for part in range(1, n_parts)]
    bounds = (
        sorted(set(map(int, pages.approxQuantile("offer_id", probs, 0.001))))
        if probs
        else []
    )
    if scope.resume:
        existing_ids = get_valid_lines(
            check_lines(read_lines(warehouse, data_dir))
        ).select("id")
        keyed_pages = pages.withColumn("id", F.col("offer_id").cast("string"))
        pages = lookup_join(
            keyed_pages, materialize(existing_ids.distinct()), ["id"], "left_anti"
        )
    return {
        f"of_{digest[:16]}_ids_{start}_to_{end}".replace("-", "minus"): pages.filter(
            within("offer_id", start, None if end is None else end - 1)
        )
        for start, end in pairwise([None, *bounds, None])
    }


def board_crawl_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_id: int | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Run the daily board extraction, appending offers from landed pages as JSON lines."""
    return extract_pages(
        Warehouse(spark, output_dir), data_dir, CrawlScope(first_id, last_id)
    )


def board_crawl_resume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_id: int | None = None,
    last_id: int | None = None,
) -> DataFrame:
    """Resume an interrupted crawl, appending one line for each offer not yet written."""
    scope = CrawlScope(first_id, last_id, resume=True)
    return extract_pages(Warehouse(spark, output_dir), data_dir, scope)


def board_load_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSON lines into the board table and export it, skipping extraction."""
    return load_lines(Warehouse(spark, output_dir), data_dir).rows


def board_ingest_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: CrawlScope | None = None,
) -> DataFrame:
    """Run board ingestion end to end: extract new pages, load them and export the board table."""
    warehouse = Warehouse(spark, output_dir)
    extract_pages(warehouse, data_dir, scope or CrawlScope(only_new=True))
    return load_lines(warehouse, data_dir).rows


def board_lines_scan(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the data directory's JSON lines without loading, and quarantine invalid ones."""
    fields = ("id", "nombre_postes", "alternance", "accessible_th", *DATE_COLUMNS)
    masked_cols = (
        F.when(F.col("verdict") == "ok", F.col(name)).alias(name) for name in fields
    )
    validated = check_lines(read_table(spark, data_dir, "board_lines"))
    results = materialize(validated.select("line_no", "line", "verdict", *masked_cols))
    Warehouse(spark, output_dir).keep_rejects(
        "board_lines", get_rejected_lines(results)
    )
    return results.drop("line")
