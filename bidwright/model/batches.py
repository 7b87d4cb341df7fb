"""Convert Arrow batches to one NumPy array per feature on the executors."""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast

# Unpacks the single Arrow column passed by Spark into one array per feature.
Unpacker = Callable[[pa.Array], Sequence[np.ndarray]]


def from_arrays(arrays: pa.Array) -> np.ndarray:
    """Transpose equal-length arrays of doubles into feature columns. Nulls become NaN."""
    return (
        arrays.flatten()
        .to_numpy(zero_copy_only=False)
        .reshape(len(arrays), -1)
        .T.copy()
    )


def from_uncoded(levels: Broadcast, rows: pa.StructArray) -> list[np.ndarray]:
    """Encode structs of `categories`, `numbers` and `fold` using `LevelCodes.broadcast`.

    Missing numeric values and unseen category levels are both encoded as 0.
    """
    categorical, numeric, folds = rows.flatten()
    values = categorical.flatten()
    folds = folds.to_numpy()
    encoded = []
    for column_no, (known_levels, codes) in enumerate(levels.value):
        column_values = values.take(
            np.arange(column_no, len(values), len(levels.value))
        )
        indices = (
            pc.index_in(column_values, known_levels)
            .fill_null(len(known_levels))
            .to_numpy()
        )
        encoded.append(codes.take(indices * codes.shape[1] + folds))
    numeric = from_arrays(numeric)
    numeric[np.isnan(numeric)] = 0.0
    return [*encoded, *numeric]
