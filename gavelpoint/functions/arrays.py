"""Arrays as constants of a plan."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def constant_array(numbers: Iterable[int]) -> Column:
    """An array of 64-bit integers that is one node of the plan, however long it is."""
    return from_json(lit(str(list(numbers))), "array<long>")
