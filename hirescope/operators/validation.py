"""Schema validation and type conversion for JSON records, run entirely in the JVM."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hirescope.functions.json_values import as_object, as_text, is_present
from hirescope.functions.text import null_if_empty
from hirescope.operators.reuse import compute_once

# The value of ``bad_keys`` for a record that is not a JSON object.
NOT_AN_OBJECT = "$"


@dataclass(frozen=True)
class Field:
    """A mapping from a JSON ``key`` to a typed ``column``.

    ``convert`` returns null for a value it rejects, which makes the record invalid unless the field
    is ``lenient``. The field falls back to ``other_key``, and then to ``default``, only if the key
    is absent: an explicit JSON ``null`` stays null.
    """

    key: str
    column: str
    convert: Callable[[Column], Column] = as_text
    required: bool = False
    lenient: bool = False
    other_key: str | None = None
    default: Column | str | int | bool | None = None


def validate(df: DataFrame, record_col: str, fields: Sequence[Field]) -> DataFrame:
    """Parse the variant column ``record_col`` into one typed column per field and add ``bad_keys``.

    ``bad_keys`` is null for a valid record. Otherwise it is a sorted, comma-separated list of the
    keys that have the wrong type or are required but missing. No rows are dropped.
    """
    keys = dict.fromkeys(
        key for field in fields for key in (field.key, field.other_key) if key
    )
    typed_columns, errors = {}, {}
    for field in fields:
        value = F.col(f"_members.`{field.key}`")
        if field.other_key:
            value = F.coalesce(value, f"_members.`{field.other_key}`")
        converted = field.convert(value)
        if field.default is not None:
            converted = F.nvl2(value, converted, F.lit(field.default))
        typed_columns[field.column] = converted
        if not field.lenient:
            is_null = F.isnull(field.column)
            is_invalid = is_null if field.required else is_null & is_present(value)
            errors[field.key] = F.when(is_invalid, field.key)
    error_keys = null_if_empty(
        F.concat_ws(",", *(errors[key] for key in sorted(errors)))
    )
    parsed = compute_once(df, _members=as_object(F.col(record_col), keys)).withColumns(
        typed_columns
    )
    bad_keys = F.nvl2("_members", error_keys, F.lit(NOT_AN_OBJECT))
    return compute_once(parsed, bad_keys=bad_keys).drop("_members")
