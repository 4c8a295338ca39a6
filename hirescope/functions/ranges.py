"""Range filters with optional bounds."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def within(column: str, lower: int | None, upper: int | None = None) -> Column:
    """Check whether ``column`` is in an inclusive range. ``None`` leaves that side unbounded."""
    meets_lower_bound = F.lit(True) if lower is None else F.col(column) >= lower
    return (
        meets_lower_bound
        if upper is None
        else meets_lower_bound & (F.col(column) <= upper)
    )
