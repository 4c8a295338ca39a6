"""Serialise, parse and validate the JSON lines used to load extracted job board offers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hirescope.functions.dates import parse_date
from hirescope.functions.json_values import (
    as_count,
    as_spelt_boolean,
    as_written,
    is_present,
    merge_objects,
    parse_document,
)
from hirescope.functions.text import is_blank
from hirescope.operators.sizing import repartition_small_input
from hirescope.operators.validation import NOT_AN_OBJECT, Field, validate
from hirescope.schemas import BOARD_OFFERS

DATE_COLUMNS = ("date_publication", "date_creation", "date_modification")

# Fields that can cause a line to be rejected. Other fields are loaded if their value is a string.
_VALIDATED_FIELDS = (
    Field("id", "id", required=True),
    Field("nombre_postes", "nombre_postes", as_count),
    Field("alternance", "alternance", as_spelt_boolean),
    Field("accessible_th", "accessible_th", as_spelt_boolean),
)


def to_json_lines(offers: DataFrame) -> DataFrame:
    """Serialise each row to a JSON object in ``line``, keeping nulls and nesting ``raw_data``."""
    columns_json = F.to_json(
        F.struct(*offers.drop("raw_data").columns), {"ignoreNullFields": "false"}
    )
    payload_json = F.concat(
        F.lit('{"raw_data":'), F.coalesce("raw_data", F.lit("null")), F.lit("}")
    )
    return offers.select(
        columns_json.alias("columns"), payload_json.alias("payload")
    ).select(merge_objects(F.col("columns"), F.col("payload")).alias("line"))


def parse_json_lines(lines: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse and validate each non-blank ``line``, extracting ``raw_data`` as a JSON string."""
    payload_field = Field(
        "raw_data", "raw_data", lambda value: F.when(is_present(value), value)
    )
    records = repartition_small_input(lines.filter(~is_blank("line"))).withColumn(
        "record", parse_document("line")
    )
    typed = validate(records, "record", [*fields, payload_field]).drop("record")
    payload_text = F.from_json("line", "raw_data string")["raw_data"]
    return typed.withColumn("raw_data", as_written(F.col("raw_data"), payload_text))


def check_lines(lines: DataFrame) -> DataFrame:
    """Validate non-blank lines, adding a ``verdict`` and the typed board table columns.

    The verdict is 'malformed' if the line is not exactly one JSON object, 'no_id' if it has no
    string id, 'bad_type' if a count or flag cannot be parsed, and 'ok' otherwise. Invalid dates
    become null and do not cause a rejection. The original text is kept only for rejected lines.
    """
    strict_columns = [field.column for field in _VALIDATED_FIELDS]
    string_columns = [
        name for name in BOARD_OFFERS.names if name not in (*strict_columns, "raw_data")
    ]
    fields = [
        *_VALIDATED_FIELDS,
        *(Field(name, name, lenient=True) for name in string_columns),
    ]
    validation_status = (
        F.when(F.isnull("bad_keys"), "ok")
        .when(F.col("bad_keys") == NOT_AN_OBJECT, "malformed")
        .when(F.isnull("id"), "no_id")
        .otherwise("bad_type")
    )
    typed = parse_json_lines(lines, fields).withColumns(
        {name: parse_date(name) for name in DATE_COLUMNS}
    )
    validated = typed.withColumn("line", F.when(F.isnotnull("bad_keys"), F.col("line")))
    return validated.select(
        *lines.columns, validation_status.alias("verdict"), *BOARD_OFFERS.names
    )


def get_valid_lines(validated: DataFrame) -> DataFrame:
    """Return the rows from ``check_lines`` that passed validation."""
    return validated.filter(F.col("verdict") == "ok").drop("line", "verdict")


def get_rejected_lines(validated: DataFrame) -> DataFrame:
    """Return rows rejected by ``check_lines`` with their original text and ``verdict``."""
    return validated.filter(F.col("verdict") != "ok").drop(*BOARD_OFFERS.names)
