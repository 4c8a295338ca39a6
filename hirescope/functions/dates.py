"""Date and timestamp expressions that are independent of the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from hirescope.functions.arrays import bind

# An ISO 8601 calendar date with an optional time and zone, with or without separators.
_ISO_8601 = (
    r"(?!0000)(?<year>\d{4})(?<dash>-?)(?<month>\d\d)\k<dash>(?<day>\d\d)"
    r"(?:[T ](?<hour>[01]\d|2[0-3])(?<colon>:?)(?<minute>[0-5]\d)"
    r"(?:\k<colon>(?<second>[0-5]\d)(?:[.,](?<fraction>\d+))?)?"
    r"(?:Z|(?<hoursEast>[+-](?:[01]\d|2[0-3]))(?::?(?<minutesEast>[0-5]\d))?)?)?"
)
_CLOCK_DIGITS = "${year}${month}${day}${hour}${minute}${second}${fraction}"
_OFFSET_DIGITS = "${hoursEast}${minutesEast}"


def _extract_iso_parts(text: Column | str, template: str) -> Column:
    """Fill ``template`` with the ISO 8601 capture groups, which are empty for invalid input."""
    return F.regexp_replace(text, rf"(?s)\A(?:{_ISO_8601}\z|.*)", template)


def _parse_local_timestamp(digits: Column) -> Column:
    """Parse a digit string as ``timestamp_ntz``.

    Padding or truncating to 20 digits defaults the time to midnight and caps the precision at
    microseconds.
    """
    pattern = r"\A(....)(..)(..)(..)(..)(..)"
    formatted = F.regexp_replace(F.rpad(digits, 20, "0"), pattern, "$1-$2-$3 $4:$5:$6.")
    return formatted.try_cast("timestamp_ntz")


def parse_local_date(text: Column | str) -> Column:
    """Parse the date of an ISO 8601 string, ignoring any UTC offset; null if invalid."""
    return _parse_local_timestamp(_extract_iso_parts(text, _CLOCK_DIGITS)).cast("date")


def parse_utc_timestamp(text: Column | str) -> Column:
    """Parse an ISO 8601 string as a UTC timestamp; null if invalid. The zone defaults to UTC."""

    def to_utc(parts: Column) -> Column:
        offset = F.rpad(parts[1], 5, "0").cast("int")
        offset_interval = F.make_dt_interval(
            F.lit(0), (offset / 100).cast("int"), offset % 100
        )
        return _parse_local_timestamp(parts[0]) - offset_interval

    utc_ts = bind(
        F.split(_extract_iso_parts(text, f"{_CLOCK_DIGITS} {_OFFSET_DIGITS}"), " "),
        to_utc,
    )
    return bind(utc_ts, lambda ts: F.when(F.year(ts).between(1, 9999), ts))


def parse_date(text: Column | str) -> Column:
    """Parse a date in strict yyyy-mm-dd format; null if invalid."""
    return F.regexp_extract(text, r"\A(?!0000)\d{4}-\d\d-\d\d\z", 0).try_cast("date")


def from_utc(utc_ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` in UTC to a time-zone-aware timestamp."""
    since_epoch = utc_ts - F.expr("timestamp_ntz '1970-01-01 00:00:00'")
    return F.timestamp_seconds(since_epoch.cast("decimal(20, 6)"))


def run_timestamp(run_at: datetime | None = None) -> Column:
    """Return ``run_at`` (default: now) as a ``timestamp_ntz`` literal in UTC.

    A naive datetime is assumed to be in UTC.
    """
    run_at = run_at or datetime.now(UTC)
    if run_at.tzinfo:
        run_at = run_at.astimezone(UTC).replace(tzinfo=None)
    return F.lit(run_at.isoformat()).cast("timestamp_ntz")
