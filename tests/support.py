"""Helpers for building small test inputs and comparing results."""

import json
import math
import uuid
from collections import Counter
from contextlib import suppress
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from hirescope.schemas import TABLES

JSON_COLUMNS = {"payload", "posting", "raw_data"}


def table(spark, table_name, *rows):
    """Create a DataFrame with the named table's schema. Columns omitted from a row are null."""
    return spark.createDataFrame(_to_arrow_table(table_name, rows), TABLES[table_name])


def land_rows(data_dir, table_name, *rows):
    """Append the rows to a table in ``data_dir`` as one Parquet file, and return ``data_dir``."""
    table_dir = Path(data_dir, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        _to_arrow_table(table_name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
    )
    return str(data_dir)


def evaluate(spark, expression, inputs):
    """Evaluate an expression over the string column ``x`` and map each input to its result."""
    df = spark.createDataFrame(pa.table({"x": pa.array(list(inputs), pa.string())}))
    return dict(df.select("x", expression).collect())


def collect_sorted_tuples(df, *columns):
    """Collect the given columns (all by default) as tuples, sorted with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return sorted(map(tuple, selected_df.collect()), key=_nulls_first_key)


def read_last_report(output_dir, job):
    """Return the metrics from a job's latest run report."""
    return json.loads(max(Path(output_dir, "reports", job).glob("*.json")).read_text())


def assert_same_rows(actual, expected):
    """Assert rows are equal as multisets, comparing JSON by value and floats within a tolerance."""
    actual, expected = (
        Counter(map(_normalize_record, _records(rows))) for rows in (actual, expected)
    )
    extra, missing = (
        sorted(difference.elements(), key=_rounded_sort_key)
        for difference in (actual - expected, expected - actual)
    )
    assert len(extra) == len(
        missing
    ), f"unexpected: {extra[:2]}\nmissing: {missing[:2]}"
    for actual_row, expected_row in zip(extra, missing):
        mismatches = [
            pair
            for pair in zip(actual_row, expected_row, strict=True)
            if not _is_close(*pair)
        ]
        assert not mismatches, f"{mismatches} in {expected_row}"


def _to_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(TABLES[table_name]))


def _records(rows):
    return (
        [row.asDict() for row in rows.collect()]
        if isinstance(rows, DataFrame)
        else rows
    )


def _normalize_record(record):
    def normalize_value(column, value):
        if column in JSON_COLUMNS and value is not None:
            with suppress(ValueError):
                return json.dumps(json.loads(value), sort_keys=True)
        return value

    return tuple(
        (column, normalize_value(column, record[column])) for column in sorted(record)
    )


def _nulls_first_key(row):
    return [(value is not None, value) for value in row]


def _rounded_sort_key(row):
    return repr(
        [f"{value:.6g}" if isinstance(value, float) else value for _, value in row]
    )


def _is_close(actual, expected):
    if (
        actual[0] == expected[0]
        and isinstance(actual[1], float)
        and isinstance(expected[1], float)
    ):
        return math.isclose(actual[1], expected[1], rel_tol=1e-9)
    return actual == expected
