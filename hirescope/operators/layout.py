"""Schema alignment and constraint checks."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def add_missing_columns(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object] | None = None
) -> DataFrame:
    """Return ``df`` with the columns of ``schema`` in order, followed by any extra columns.

    Missing columns are filled with their default, or null. Nulls in existing columns are preserved.
    """
    existing_columns = df.columns
    missing_columns = {
        field.name: F.lit((defaults or {}).get(field.name)).cast(field.dataType)
        for field in schema
        if field.name not in existing_columns
    }
    extra_columns = [name for name in existing_columns if name not in schema.names]
    return df.withColumns(missing_columns).select(*schema.names, *extra_columns)


def first_not_null_violation(required: Sequence[str]) -> Column:
    """Return an error message for a row's first null ``required`` column, or null if it has none."""
    return F.coalesce(
        *(F.when(F.isnull(name), f"{name} is required") for name in required)
    )


def find_invalid_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return keys that contain a null or are duplicated, with ``n_rows`` and ``problem`` columns."""
    violation = F.when(first_not_null_violation(keys).isNotNull(), "null_key").when(
        F.col("n_rows") > 1, "repeated"
    )
    key_counts = df.groupBy(*keys).agg(F.count("*").alias("n_rows"))
    return key_counts.withColumn("problem", violation).filter(F.isnotnull("problem"))
