"""Statistics over small arrays."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def array_median(values: Column | str) -> Column:
    """Return the median of an array, averaging the two middle values if its length is even."""
    sorted_values = F.sort_array(values).cast("array<double>")
    size = F.array_size(values)
    return (
        F.get(sorted_values, F.shiftright(size - 1, 1))
        + F.get(sorted_values, F.shiftright(size, 1))
    ) / 2
