"""Array functions that Spark does not provide."""

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfworks.functions.binding import let


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = add
) -> Column:
    """Compute an inclusive prefix scan of an integer array, by default a cumulative sum.

    ``combine`` must have 0 as its identity. The scan doubles its stride on each pass, because
    appending each total to an array would take quadratic time.
    """

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), level)
        return F.transform(
            acc, lambda x, i: combine(x, F.zeroifnull(F.get(acc, i - stride)))
        )

    def scan(initial: Column) -> Column:
        levels = F.sequence(F.lit(0), F.length(F.bin(F.array_size(initial))) - 1)
        return F.aggregate(levels, initial.cast("array<int>"), scan_step)

    return let(values, scan)
