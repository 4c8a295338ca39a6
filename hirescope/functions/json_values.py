"""Strict parsing and casting of JSON in variant columns.

Spark's built-in JSON casts are lenient: they coerce 2.5 to 2, 7 to true and any value to a string.
The ``as_*`` functions here return null on a type mismatch, so that callers can reject the value.
A missing key is read as SQL null, and an explicit JSON ``null`` as a variant null.
"""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.arrays import bind

# Accepted boolean strings (case-insensitive).
_TRUE_WORDS = ("1", "true", "t", "yes", "y", "on")
_FALSE_WORDS = ("0", "false", "f", "no", "n", "off")

_INTEGER = r"\A[+-]?\d+\z"
_DIGITS = r"\A\d+\z"
_NUMBER = r"\A[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d+)?\z"

# Matches a string literal, a bracket, brace or comma, or a run of any other characters.
_JSON_TOKEN = r'(?s)"(?:[^"\\]++|\\.)*+"?|[\[\]{},]|[^"\[\]{},]++'

# Approximate limit of Spark's JSON parser on both number length and nesting depth.
_PARSER_LIMIT = 990


def parse_document(text: Column | str, data_type: str = "variant") -> Column:
    """Parse ``text`` as exactly one JSON value of type ``data_type``; null otherwise.

    Spark stops reading after the first value, so it would accept two concatenated records. To
    detect this, the text is wrapped in an array with its own hash appended as a sentinel: the
    sentinel is the second element only if the value has no trailing content.
    """
    sentinel = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), sentinel.cast("string"), F.lit("]")
    )

    def unwrap(parsed: Column) -> Column:
        is_single_value = F.try_variant_get(parsed, "$[1]", "bigint") == sentinel
        return F.when(is_single_value, F.try_variant_get(parsed, "$[0]", data_type))

    return bind(F.try_parse_json(wrapped), unwrap)


def may_exceed_parser(text: Column) -> Column:
    """Check whether ``text`` may exceed Spark's parser limits even if it is valid JSON."""
    n_brackets = F.regexp_count(text, F.lit(r"[\[{]"))
    return (n_brackets >= _PARSER_LIMIT) | text.rlike(
        rf"(?<![\d.])[\d.]{{{_PARSER_LIMIT}}}"
    )


def split_json_array(text: Column, key: str) -> Column:
    """Split the array under the top-level ``key`` into unparsed JSON strings.

    Return null unless the rest of the text is exactly one JSON object.
    """

    def make_state(
        depth: Column, chars_read: Column, in_target: Column, offsets: Column
    ) -> Column:
        fields = {
            "depth": depth,
            "read": chars_read,
            "is_wanted": in_target,
            "cuts": offsets,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    def consume_token(acc: Column, token: Column) -> Column:
        at_root = acc.depth == 1
        is_start = at_root & (token == "[")
        is_delimiter = (acc.depth == 2) & token.isin(",", "]")
        is_boundary = acc.is_wanted & (is_start | is_delimiter)
        return make_state(
            acc.depth
            + token.isin("[", "{").cast("int")
            - token.isin("]", "}").cast("int"),
            acc.read + F.length(token),
            F.when(at_root & token.startswith('"'), token == f'"{key}"').otherwise(
                acc.is_wanted
            ),
            F.when(is_boundary, F.array_append(acc.cuts, acc.read + 1)).otherwise(
                acc.cuts
            ),
        )

    def split_at_offsets(offsets: Column) -> Column:
        envelope = F.concat(
            F.left(text, F.array_min(offsets)), F.substr(text, F.array_max(offsets))
        )
        is_valid = F.array_size(as_array(member(parse_document(envelope), key))) == 0
        ends = F.slice(offsets, 2, F.size(offsets))
        elements = F.zip_with(
            offsets, ends, lambda pos, end: F.substr(text, pos + 1, end - pos - 1)
        )
        return F.when(is_valid, F.array_compact(elements))

    initial_state = make_state(
        F.lit(0), F.lit(0), F.lit(False), F.array().cast("array<int>")
    )
    tokens = F.regexp_extract_all(text, F.lit(_JSON_TOKEN), 0)
    return bind(
        F.aggregate(tokens, initial_state, consume_token).cuts, split_at_offsets
    )


def member(value: Column | str, *keys: str) -> Column:
    """Return the value at the nested path ``keys``; null if the path does not exist."""
    return F.try_variant_get(
        value, "$" + "".join(f"['{key}']" for key in keys), "variant"
    )


def json_type(value: Column | str) -> Column:
    """Return 'string', 'number', 'boolean', 'object', 'array' or 'null'; SQL null if missing."""
    spark_type = F.lower(F.substring_index(F.schema_of_variant(value), "<", 1))
    normalized_type = F.regexp_replace(
        spark_type, r"\A(?:bigint|double|decimal.*)", "number"
    )
    return F.replace(normalized_type, F.lit("void"), F.lit("null"))


def is_present(value: Column) -> Column:
    """Check whether a value is neither missing nor JSON ``null``."""
    return F.isnotnull(value) & ~F.is_variant_null(value)


def as_object(value: Column, keys: Iterable[str]) -> Column:
    """Cast a JSON object to a struct with one variant field per key. Keys are case-sensitive."""
    return value.try_cast(f"struct<{', '.join(f'`{key}`: variant' for key in keys)}>")


def is_object(value: Column) -> Column:
    """Check whether a value is a JSON object; never null."""
    return as_object(value, ()).isNotNull()


def as_array(value: Column) -> Column:
    """Cast a JSON array to an array of variants."""
    return value.try_cast("array<variant>")


def as_text(value: Column) -> Column:
    """Cast a JSON string to a Spark string."""
    return F.when(F.schema_of_variant(value) == "STRING", value.cast("string"))


def as_boolean(value: Column) -> Column:
    """Cast a JSON boolean to a Spark boolean."""
    return F.when(F.schema_of_variant(value) == "BOOLEAN", value.try_cast("boolean"))


def as_spelt_boolean(value: Column) -> Column:
    """Cast a JSON boolean, or the string "true" or "false", to a boolean."""
    return F.regexp_extract(value.cast("string"), r"\A(?:true|false)\z", 0).try_cast(
        "boolean"
    )


def as_flag(value: Column) -> Column:
    """Cast a JSON boolean, 0 or 1, or a string such as "yes" or "OFF" to a boolean."""
    text = value.cast("string")
    is_true, is_false = (
        text.rlike(rf"(?i)\A(?:{'|'.join(words)})\z")
        for words in (_TRUE_WORDS, _FALSE_WORDS)
    )
    return F.when(is_true, True).when(is_false, False)


def as_whole_number(value: Column) -> Column:
    """Cast a whole JSON number, such as 2 or 2.0, to a 32-bit int; null on overflow."""
    number = F.to_json(value).try_cast("double")
    return F.when(number == F.rint(number), number.try_cast("int"))


def as_integer(value: Column) -> Column:
    """Cast a whole number or an integer string to a 32-bit int; null on overflow."""
    integer_text = F.regexp_extract(value.cast("string"), _INTEGER, 0)
    return F.coalesce(integer_text.try_cast("int"), as_whole_number(value))


def as_count(value: Column) -> Column:
    """Cast a whole number or a digits-only string to a 32-bit int; null on overflow."""
    digits = F.regexp_extract(value.cast("string"), _DIGITS, 0)
    return F.coalesce(digits.try_cast("int"), as_whole_number(value))


def as_number(value: Column) -> Column:
    """Cast a number or a numeric string to a double. The decimal separator must be a point."""
    return F.regexp_extract(value.cast("string"), _NUMBER, 0).try_cast("double")


def as_written(value: Column, text: Column) -> Column:
    """Serialize ``value`` to JSON, reusing the raw ``text`` for objects and arrays.

    ``text`` is the same value read as a string by ``from_json``. Unlike a variant, it preserves the
    source's key order and number formatting, but it unquotes strings and is null for ``null``.
    """
    is_container = is_object(value) | as_array(value).isNotNull()
    return F.coalesce(F.when(is_container, text), F.to_json(value))


def merge_objects(first: Column, second: Column) -> Column:
    """Merge two compact JSON objects, preserving key order. Only ``second`` may be empty."""
    prefix = F.left(first, F.length(first) - 1)
    merged = F.concat(prefix, F.lit(","), F.substr(second, F.lit(2)))
    return F.when(second == "{}", first).otherwise(merged)
