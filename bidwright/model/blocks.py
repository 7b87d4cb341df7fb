"""Pack training rows into blocks of bin indices, optionally stored as memory-mapped files."""

import pickle
import uuid
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from bidwright.model.batches import Unpacker, from_arrays
from bidwright.model.bundles import Bundles

_BLOCK_BYTES = 1 << 22
_GRID_CELLS = 1 << 14


class Block(NamedTuple):
    """A block of training rows: one code array per feature bundle, plus the labels."""

    codes: list[np.ndarray]
    # For compact rows this is 0, and predictions are stored relative to the label.
    labels: np.ndarray | float

    def without_labels(self) -> "Block":
        return self._replace(labels=0.0)


class MappedBlock(NamedTuple):
    """A `Block` in a memory-mapped Arrow file. Unlike a cached block, it is read zero-copy."""

    path: str
    has_labels: bool = True

    @classmethod
    def write(cls, block: Block, folder: str) -> "MappedBlock":
        """Write the block to a uniquely named file so that task retries cannot conflict."""
        columns = [*block.codes, block.labels]
        batch = pa.record_batch(
            {str(index): values for index, values in enumerate(columns)}
        )
        path = f"{folder}/{uuid.uuid4().hex}.arrow"
        with pa.OSFile(path, "wb") as file, pa.ipc.new_file(
            file, batch.schema
        ) as writer:
            writer.write_batch(batch)
        return cls(path)

    @property
    def codes(self) -> list[np.ndarray]:
        return self._columns()[:-1]

    @property
    def labels(self) -> np.ndarray | float:
        return self._columns()[-1] if self.has_labels else 0.0

    def without_labels(self) -> "MappedBlock":
        return self._replace(has_labels=False)

    def _columns(self) -> list[np.ndarray]:
        with pa.memory_map(self.path) as file:
            return [
                values.to_numpy()
                for values in pa.ipc.open_file(file).get_batch(0).columns
            ]


class BinFinder:
    """A faster `np.searchsorted` over one feature's bin edges.

    A uniform lookup grid avoids the binary search for most values.
    """

    def __init__(self, edges: Sequence[float]):
        self._edges = np.array([*edges, np.inf])
        finite_edges = self._edges[np.isfinite(self._edges)].tolist() or [0.0]
        self._low = finite_edges[0]
        self._cell_width = np.clip(
            (finite_edges[-1] - finite_edges[0]) / _GRID_CELLS, 1e-300, 1e300
        )
        n_edges_before_cell = self._cells(self._edges).searchsorted(
            np.arange(_GRID_CELLS + 2)
        )
        self._lowest_bins = n_edges_before_cell.astype(np.min_scalar_type(len(edges)))

    def find(self, values: np.ndarray) -> np.ndarray:
        """Return each value's bin index (the number of edges below it). Values must be finite."""
        bins = self._lowest_bins.take(self._cells(values)).astype(np.intp)
        bins += values > self._edges.take(bins)
        unresolved = np.flatnonzero(values > self._edges.take(bins))
        bins[unresolved] = self._edges.searchsorted(values[unresolved])
        return bins

    def _cells(self, values: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            positions = (values - self._low) / self._cell_width
        return positions.clip(0, _GRID_CELLS + 1).astype(np.intp)


def pack(
    batches: Iterator[pa.RecordBatch],
    edges: Sequence[Sequence[float]],
    bundles: Bundles,
    folder: str | None = None,
    unpack: Unpacker = from_arrays,
) -> Iterator[pa.RecordBatch]:
    """Bin the features and pack them with their labels into rows of pickled `block` and `n_rows`.

    If `folder` is set, blocks are written there and only references to the files are serialized.
    """

    def serialize_block(parts: list[list[np.ndarray]]) -> pa.RecordBatch:
        *codes, labels = map(np.concatenate, zip(*parts))
        block = Block(codes, labels)
        payload = MappedBlock.write(block, folder) if folder else block
        return pa.record_batch(
            {"block": [pickle.dumps(payload)], "n_rows": [len(labels)]}
        )

    finders, buffer = list(map(BinFinder, edges)), []
    for batch in batches:
        features = unpack(batch[0])
        if not all(np.isfinite(feature).all() for feature in features):
            raise ValueError("Cannot train on a feature with infinite values")
        codes = bundles.encode(list(map(BinFinder.find, finders, features)))
        buffer.append([*codes, batch[1].to_numpy().astype(float)])
        if sum(array.nbytes for part in buffer for array in part) >= _BLOCK_BYTES:
            yield serialize_block(buffer)
            buffer = []
    if buffer:
        yield serialize_block(buffer)
