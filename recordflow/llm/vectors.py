"""Reading of vector columns inside Arrow tasks, shared by the operators on embeddings."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Integers are made of an entry times this number, rounded down.
SCALE = 1024


def scaled_vectors(column: pa.Array, dimensions: int, limit: int) -> tuple[pa.Array, np.ndarray]:
    """A mask of the usable rows, and their vectors as whole numbers, one row each.

    Usable are vectors with ``dimensions`` entries, none of them null or non-finite. An entry whose
    integer is not below ``limit`` raises an error, since sums over it would not be exact.
    """
    long_enough = pc.fill_null(pc.equal(pc.list_value_length(column), dimensions), False)
    entries = column.filter(long_enough).flatten().cast(pa.float64())
    values = entries.to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    finite = np.isfinite(values).all(axis=1)
    usable = np.zeros(len(column), bool)
    usable[np.flatnonzero(long_enough.to_numpy(zero_copy_only=False))[finite]] = True
    scaled = np.floor(SCALE * values[finite])
    if len(scaled) and np.abs(scaled).max() >= limit:
        raise ValueError(f"vector entries must be below {limit / SCALE:g} in size")
    return pa.array(usable), scaled.astype(np.int64)
