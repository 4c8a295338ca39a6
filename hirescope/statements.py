"""Plain DuckDB statements of what the queries compute, which the tests compare them with.

Each lies in the ``sql`` folder of its query's package and reads the tables of a data folder as
views. They are written to be obvious, not fast: where a query filters candidates, they try every
pair.
"""

import re
from pathlib import Path

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def load_statement(name: str) -> str:
    """The statement in ``<name>.sql``, with each ``{{other}}`` expanded to that subquery."""
    (path,) = Path(__file__).parent.glob(f"*/sql/{name}.sql")
    return _INCLUDE.sub(
        lambda other: f"(\n{load_statement(other[1])})", path.read_text("utf-8")
    )
