"""Loader for the DuckDB reference queries that define each job's expected result.

The ``.sql`` files live next to the code they describe and read the tables as views of the same
names. Tests compare the Spark output against them. ``${name}`` includes another SQL file.
"""

from pathlib import Path
from string import Template


def plain_sql(query_name: str) -> str:
    """Load ``<query_name>.sql`` and recursively expand its includes."""
    (path,) = Path(__file__).parent.rglob(f"{query_name}.sql")
    template = Template(path.read_text(encoding="utf-8"))
    return template.safe_substitute(
        {include: plain_sql(include) for include in template.get_identifiers()}
    )
