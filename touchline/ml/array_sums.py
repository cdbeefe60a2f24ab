"""Sum small arrays, such as a gradient or a scatter matrix, over all rows of a DataFrame."""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from touchline.session import ROW_LIMITED_ARROW_SETTINGS, with_session_settings
from touchline.shipping import ship_library

# Each task returns one array, so this bounds the data collected regardless of the input size.
_TASKS_PER_CORE = 2


class ArraySumAggregator:
    """Aggregate numeric rows into an array, with each task summing its per-batch results."""

    def __init__(self, rows: DataFrame) -> None:
        ship_library(rows.sparkSession)
        num_tasks = _TASKS_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
        self._rows = with_session_settings(rows, ROW_LIMITED_ARROW_SETTINGS).coalesce(
            num_tasks
        )

    def of(
        self, term: Callable[[pa.RecordBatch], np.ndarray], *shape: int
    ) -> np.ndarray:
        """Sum ``term`` over all batches. It must return an array of the given ``shape``."""
        sums = self._rows.mapInArrow(
            partial(_sum_batches, term, shape), "total binary"
        ).collect()
        return sum(
            (np.frombuffer(total).reshape(shape) for (total,) in sums), np.zeros(shape)
        )


def to_design_matrix(arrays: pa.ListArray) -> np.ndarray:
    """Stack equal-length arrays as matrix rows and append an intercept column of ones."""
    values = arrays.flatten().to_numpy().reshape(len(arrays), -1)
    return np.column_stack([values, np.ones(len(arrays))])


def _sum_batches(
    term: Callable[[pa.RecordBatch], np.ndarray],
    shape: tuple[int, ...],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    total = sum(map(term, filter(len, batches)), np.zeros(shape))
    yield pa.record_batch({"total": [total.tobytes()]})
