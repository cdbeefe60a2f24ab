"""Building blocks for native expressions over arrays."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_CHUNK_SIZE = 256

MergeFunction = Callable[[Column, Column], Column]


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for all its uses in ``body``, even those inside lambdas."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def prefix_scan(values: Column, merge: MergeFunction) -> Column:
    """Compute an integer array's prefix scan using an associative ``merge``, with a leading 0.

    Appending to an array copies it, so long arrays are scanned in chunks.
    """

    def scan(items: Column, initial: Column) -> Column:
        def append_next(acc: Column, x: Column) -> Column:
            return F.concat(acc, F.array(merge(F.element_at(acc, -1), x)))

        return F.aggregate(items, F.array(initial), append_next)

    def split_into_chunks(items: Column) -> Column:
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(items), F.lit(1)), F.lit(_SCAN_CHUNK_SIZE)
        )
        return F.transform(
            starts, lambda start: F.slice(items, start, _SCAN_CHUNK_SIZE)
        )

    def scan_chunks(chunks: Column) -> Column:
        def scan_from(initial_values: Column) -> Column:
            return F.transform(
                chunks,
                lambda chunk, i: F.slice(
                    scan(chunk, initial_values[i]), 2, _SCAN_CHUNK_SIZE
                ),
            )

        chunk_totals = F.transform(
            chunks, lambda chunk: F.aggregate(chunk, F.lit(0), merge)
        )
        return F.flatten(let(scan(chunk_totals, F.lit(0)), scan_from))

    return F.concat(F.array(F.lit(0)), let(let(values, split_into_chunks), scan_chunks))
