"""Small building blocks for column expressions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, array_join, col, explode, transform

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column; return a Column unchanged."""
    return col(value) if isinstance(value, str) else value


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value``, evaluating ``value`` once however often it is referenced."""
    return transform(array(value), body)[0]


def once(value: Column) -> Column:
    """Wrap an expensive expression so that downstream filters reuse its result.

    Predicate pushdown inlines a projected expression into the filter, which would parse the same
    JSON once per condition. The optimizer cannot do this through a generator.
    """
    return explode(array(value))


def join_with_commas(values: ColumnOrName) -> Column:
    """Format an array as a comma-separated string."""
    return array_join(as_column(values).cast("array<string>"), ",")
