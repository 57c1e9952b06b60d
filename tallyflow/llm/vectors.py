"""Vectors as exact integers, and the sums that move centres, shared by the vector jobs."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Integers stay below this size, so that squared distances of 64 components fit 63 bits.
LIMIT = 1 << 26


def integer_rows(column: pa.Array, size: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors of a column are usable, and those as rows of integers ``floor(scale * x)``.

    Usable vectors have exactly ``size`` components, none of them null, infinite or not a number.
    """
    usable = pc.list_value_length(column).fill_null(-1).to_numpy(zero_copy_only=False) == size
    values = column.filter(pa.array(usable)).flatten().to_numpy(zero_copy_only=False)
    rows = values.astype(np.float64).reshape(-1, size)  # nulls become NaN
    finite = np.isfinite(rows).all(axis=1)
    usable[usable] = finite
    rows = np.floor(rows[finite] * scale)
    if len(rows) and np.abs(rows).max() >= LIMIT:
        raise ValueError(f"a component of {np.abs(rows).max() / scale:g} is too large for exact distances")
    return usable, rows.astype(np.int64)


def moved_centres(data: DataFrame, assign: Callable[[pa.RecordBatch], tuple[np.ndarray, np.ndarray]],
                  centres: np.ndarray) -> np.ndarray:
    """``centres`` with each one replaced by the floored mean of the rows assigned to it.

    ``assign`` gives the centre's number and the integers of every row of a batch. Each task sends
    one sum and one count per centre, whatever its number of rows. A centre without rows stays.
    """
    many, size = centres.shape

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count, total = np.zeros(many, np.int64), np.zeros((many, size), np.int64)
        for batch in batches:
            nearest, rows = assign(batch)
            count += np.bincount(nearest, minlength=many)
            # Sums over one batch stay below 2 ** 53, so they are exact as floats.
            total += np.stack([np.bincount(nearest, one, many) for one in rows.T], axis=1).astype(np.int64)
        yield pa.RecordBatch.from_pydict({
            "centre": pa.array(np.arange(many), pa.int32()), "n": pa.array(count),
            "total": pa.array(list(total), pa.list_(pa.int64()))})

    sums = (data.mapInArrow(add, "centre int, n bigint, total array<bigint>").groupBy("centre")
            .agg(F.sum("n"), *[F.sum(F.get("total", F.lit(i))) for i in range(size)])
            .where("`sum(n)` > 0").collect())
    moved = centres.copy()
    for centre, n, *total in sums:
        moved[centre] = [one // n for one in total]
    return moved
