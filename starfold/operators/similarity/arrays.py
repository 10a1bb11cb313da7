"""NumPy helpers for computation within a task and conversion to and from Arrow."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from starfold import rules

SCORE_STEP = 10.0**-rules.DECIMALS
# Entries copied or compared per batch, to keep temporary memory small relative to a block.
SLICE = 1 << 17
# Above this length, copying rows as slices is faster than gathering individual entries.
_LONG_ROW_THRESHOLD = 128


class SparseRows:
    """A compressed sparse row (CSR) matrix with the given row ``lengths``."""

    def __init__(
        self, lengths: np.ndarray, columns: np.ndarray, values: np.ndarray, width: int
    ):
        self.columns = columns
        self.values = values
        self.width = width
        self.starts = np.concatenate([[0], np.cumsum(lengths)])
        self.lengths = np.diff(self.starts)

    def row(self, index: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the column indices and values of one row."""
        span = slice(self.starts[index], self.starts[index + 1])
        return self.columns[span], self.values[span]

    def take(self, rows: np.ndarray, row_scalars: np.ndarray) -> tuple[np.ndarray, ...]:
        """Gather the entries of ``rows`` as (``row_scalars`` repeated per entry, columns, values)."""
        starts = self.starts[rows]
        lengths = self.lengths[rows]
        repeated = np.repeat(row_scalars, lengths)
        if len(repeated) <= _LONG_ROW_THRESHOLD * len(rows):
            indices = _concat_ranges(starts, lengths)
            return repeated, self.columns.take(indices), self.values.take(indices)
        spans = list(map(slice, starts.tolist(), (starts + lengths).tolist()))
        return (
            repeated,
            np.concatenate([self.columns[span] for span in spans]),
            np.concatenate([self.values[span] for span in spans]),
        )

    def only(self, mask: np.ndarray) -> "SparseRows":
        """Return a matrix of the same shape with only the entries selected by ``mask``."""
        indices = np.flatnonzero(mask)
        lengths = np.diff(np.searchsorted(indices, self.starts))
        return SparseRows(
            lengths, self.columns[indices], self.values[indices], self.width
        )

    def transposed(self) -> "SparseRows":
        """Return the transpose, sorting entries by column one batch at a time."""
        lengths = np.zeros(self.width, np.int64)
        for start in range(0, len(self.columns), SLICE):
            np.add.at(lengths, self.columns[start : start + SLICE], 1)
        buffers = np.empty_like(self.columns), np.empty_like(self.values)
        result = SparseRows(lengths, *buffers, len(self.lengths))
        write_offsets = result.starts[:-1].copy()
        for rows in batch_row_indices(self.lengths):
            row_indices, columns, values = self.take(rows, rows)
            # NumPy uses radix sort for 16-bit keys, which is several times faster.
            order = np.argsort(
                columns.astype(np.min_scalar_type(self.width)), kind="stable"
            )
            group_starts = np.flatnonzero(np.diff(columns[order], prepend=-1))
            unique_columns = columns[order[group_starts]]
            counts = np.diff(group_starts, append=len(order))
            indices = _concat_ranges(write_offsets[unique_columns], counts)
            result.columns[indices], result.values[indices] = (
                row_indices[order],
                values[order],
            )
            write_offsets[unique_columns] += counts
        return result


def build_rating_matrix(
    vectors: pa.Table, order: np.ndarray, kind: type = np.float64
) -> tuple[np.ndarray, SparseRows]:
    """Return the sorted movie ids and a matrix with a column per id and rows in ``order``."""
    flat_movie_ids = pc.list_flatten(vectors["movie_ids"])
    movie_ids = pc.unique(flat_movie_ids).sort()
    columns = pc.index_in(flat_movie_ids, movie_ids)
    lengths = pc.list_value_length(vectors["ratings"])
    lengths = lengths.to_numpy()
    ratings = pc.list_flatten(vectors["ratings"])
    buffers = np.empty(len(flat_movie_ids), np.int32), np.empty(
        len(flat_movie_ids), kind
    )
    matrix = SparseRows(lengths[order], *buffers, len(movie_ids))
    starts = matrix.starts[np.argsort(order)]
    n_read = 0
    for rows in batch_row_indices(lengths):
        indices = _concat_ranges(starts[rows], lengths[rows])
        matrix.columns[indices] = columns.slice(n_read, len(indices)).to_numpy()
        matrix.values[indices] = ratings.slice(n_read, len(indices)).to_numpy()
        n_read += len(indices)
    return movie_ids.to_numpy(), matrix


def batch_row_indices(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Yield batches of consecutive row indices, each covering about ``SLICE`` entries."""
    batch_starts = np.flatnonzero(
        np.diff((np.cumsum(lengths) - lengths) // SLICE, prepend=-1)
    )
    return (np.arange(*bounds) for bounds in pairwise([*batch_starts, len(lengths)]))


def rank_within_groups(group_ids: np.ndarray) -> np.ndarray:
    """Return each entry's 1-based rank in its group. ``group_ids`` must be sorted ascending."""
    sizes = np.bincount(group_ids)
    return _concat_ranges(np.ones_like(sizes), sizes).astype(np.int32)


def _concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)``."""
    indices = np.repeat(starts - np.cumsum(lengths) + lengths, lengths)
    indices += np.arange(len(indices))
    return indices


def flatten_column(table: pa.Table, column: str) -> np.ndarray:
    """Flatten an array column into a single NumPy array."""
    return pc.list_flatten(table[column]).to_numpy()


def parent_row_indices(table: pa.Table, column: str) -> np.ndarray:
    """Return the parent row index of each element returned by ``flatten_column``."""
    lengths = pc.list_value_length(table[column]).to_numpy()
    return np.repeat(np.arange(table.num_rows, dtype=np.int32), lengths)


def factorize_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique ids and the index of each input id among them."""
    unique_ids = pc.unique(ids).sort()
    return unique_ids.to_numpy(), pc.index_in(ids, unique_ids).to_numpy()


def find_in_sorted(
    sorted_ids: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a mask of the ``ids`` found in ``sorted_ids``, and their indices in that array."""
    indices = np.searchsorted(sorted_ids, ids).clip(max=len(sorted_ids) - 1)
    is_found = sorted_ids[indices] == ids
    return is_found, indices[is_found]


def round_scores(scores: np.ndarray) -> np.ndarray:
    """Round half away from zero to ``rules.DECIMALS``, the precision used to detect ties."""
    scale = 10.0**rules.DECIMALS
    return np.trunc(scores * scale + np.copysign(0.5, scores)) / scale + 0.0


def kth_largest(values: np.ndarray, k: int) -> float:
    """Return the k-th largest value, or negative infinity if there are fewer than ``k``."""
    return np.partition(values, -k)[-k] if len(values) >= k else -np.inf


def top_k_indices(scores: np.ndarray, k: int, floor: float) -> np.ndarray:
    """Return indices of the top ``k`` rounded scores at or above ``floor``, ties broken by index."""
    candidates = np.flatnonzero(
        scores >= max(floor, kth_largest(scores, k)) - SCORE_STEP
    )
    rounded = round_scores(scores[candidates])
    return candidates[
        np.argsort(-rounded, kind="stable")[
            : min(k, np.count_nonzero(rounded >= floor))
        ]
    ]


def concat_to_table(chunks: list[tuple], schema: pa.Schema) -> pa.Table:
    """Concatenate tuples of equal-length column arrays into one Arrow table."""
    if not chunks:
        return schema.empty_table()
    return pa.table([np.concatenate(column) for column in zip(*chunks)], schema=schema)
