"""Test that every query and job in the catalog runs on empty input tables."""

import inspect

import pytest

from hirescope.catalog import get_runnables
from hirescope.schemas import TABLES
from tests.support import land_rows

# These results describe their inputs, so they have rows even when the inputs are empty.
FIXED_ROW_COUNTS = {
    "board_report_job": 5,
    "models_build_job": 3,
    "snapshot_export_job": 75,
    "source_completeness": 16,
    "stat_request_grid": 2475,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLES:
        land_rows(data_dir, table_name)
    return str(data_dir)


@pytest.mark.parametrize("function", get_runnables().values())
def test_runs_on_empty_tables(spark, empty_dir, tmp_path, function):
    writes_output = "output_dir" in inspect.signature(function).parameters
    rows = function(
        spark, empty_dir, **{"output_dir": str(tmp_path)} if writes_output else {}
    ).collect()
    assert len(rows) == FIXED_ROW_COUNTS.get(function.__name__, 0)
    # n_bytes may be null because it is only computed for string columns.
    null_columns = {
        name for row in rows for name, value in row.asDict().items() if value is None
    }
    assert null_columns <= {"n_bytes"}
