"""Column expressions for arrays of bounded length."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def run_boundaries(values: Column) -> Column:
    """Return the start index of each run of equal values, followed by the array length."""
    indices = F.sequence(F.lit(0), F.size(values))
    return F.filter(
        indices, lambda i: ~F.get(values, i).eqNullSafe(F.get(values, i - 1))
    )


def run_lengths(values: Column, boundaries: Column) -> Column:
    """Run-length encode an array into ``value`` and ``length`` structs, given its ``run_boundaries``."""
    return F.transform(
        F.slice(boundaries, 2, F.size(boundaries)),
        lambda end, i: F.struct(
            values[end - 1].alias("value"), (end - boundaries[i]).alias("length")
        ),
    )
