"""Executor-side gradient boosting: bin a partition's training rows and build per-node histograms.

A block is a tuple of its training set index, a matrix and each model's margins. The matrix is
feature-major: it has one vector ("line") of bin indices per feature, followed by a vector of
labels. A margin is half the log-odds.

A tree's structure is its list of splits, each ``(node, feature, highest bin of the left child)``.
The root is node 0, and the children of split k are the nodes 2k + 1 and 2k + 2.

This module is sent to the executors with each task, so it imports nothing from the package.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import reduce
from math import prod

import numpy as np
import pyarrow as pa

# Residuals lie in [-4, 4] and are quantised to fixed point with a scale of at most MAX_UNITS. This
# keeps a block's sums exact in doubles, so totals do not depend on how the rows are partitioned.
MAX_UNITS = 2**34
BLOCK_ROWS = 2**17

# Freeing an array this large raises glibc's mmap threshold, so smaller allocations are reused.
# Otherwise memory is remapped for every block, which takes about as long as aggregating it.
REUSED_BYTES = 30 * 2**20

# Features share one pass over the rows as long as their joint histogram fits in the CPU cache.
MAX_CELLS = 2**16
MAX_COUNTED_CELLS = 2**12

LABELS = -1

# A block's matrix, or a subset of its feature and label vectors keyed by index.
Lines = np.ndarray | Mapping[int, np.ndarray]

PIECES_SCHEMA = "piece_no int, lines int, dtype string, matrix binary"


def binned(
    thresholds: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin features and pack them with labels into matrices. Upper bin edges are inclusive."""
    dtype = np.min_scalar_type(max(map(len, thresholds)))
    pieces = (
        b.slice(i, BLOCK_ROWS) for b in batches for i in range(0, len(b), BLOCK_ROWS)
    )
    for piece_no, piece in enumerate(pieces):
        *columns, labels = (
            column.to_numpy(zero_copy_only=False) for column in piece.columns
        )
        if not np.isin(labels, (0, 1)).all():
            raise ValueError("Labels must be 0 or 1.")
        if not all(np.isfinite(column).all() for column in columns):
            raise ValueError("Features must not be NaN or infinite.")
        matrix = np.array([*map(bin_numbers, thresholds, columns), labels], dtype)
        yield pa.record_batch(
            {
                "piece_no": pa.array([piece_no], pa.int32()),
                "lines": pa.array([len(matrix)], pa.int32()),
                "dtype": [dtype.str],
                "matrix": [matrix.tobytes()],
            }
        )


def bin_numbers(thresholds: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Return each value's bin index: the number of sorted ``thresholds`` below it.

    Uses a branchless binary search vectorised over all values. Searching one value at a time, as
    ``np.searchsorted`` does, takes a branch at every step that the CPU cannot predict.
    """
    step = 2 ** len(thresholds).bit_length()
    padded = np.full(step, np.inf)
    padded[: len(thresholds)] = thresholds
    bin_indices = np.zeros(len(values), np.intp)
    while step := step // 2:
        bin_indices += (
            padded[step - 1 :].take(bin_indices, mode="wrap") < values
        ) * step
    return bin_indices


def blocks_of(pieces: Iterable[tuple]) -> Iterator[tuple]:
    """Concatenate each training set's packed matrices into blocks with empty margins."""
    buffers = defaultdict(list)
    for set_no, _, num_vectors, dtype, packed in pieces:
        matrix = np.frombuffer(packed, dtype).reshape(num_vectors, -1)
        if sum(m.shape[1] for m in (*buffers[set_no], matrix)) > BLOCK_ROWS:
            yield set_no, np.hstack(buffers.pop(set_no)), {}
        buffers[set_no].append(matrix)
    for set_no, matrices in buffers.items():
        yield set_no, np.hstack(matrices), {}


def with_trees(trees: Mapping[int, Mapping[str, Sequence]], block: tuple) -> tuple:
    """Update a block's margins with ``trees``, which are keyed by training set and model."""
    set_no, matrix, margins = block
    updates = trees[set_no].items()
    return (
        set_no,
        matrix,
        {
            name: _update_margins(matrix, margins.get(name), new)
            for name, new in updates
        },
    )


def node_totals(
    requests: Mapping[int, Mapping[str, tuple]], block: tuple
) -> dict[str, np.ndarray]:
    """Compute each model's row counts and residual sums by target node, feature and bin.

    A request holds the finished trees not yet applied to the margins, the current tree's splits,
    the target nodes, the fixed-point scale of the residuals, and the number of bins for each of
    the model's features. All roots hold the same rows, so only the first tree's root is counted.
    """
    np.empty(REUSED_BYTES, np.uint8)
    set_no, matrix, margins = block
    totals = {}
    for name, (trees, splits, targets, scale, num_bins) in requests[set_no].items():
        lines, model_margins = matrix, margins.get(name)
        if splits:
            rows, node_idx = _rows_in_nodes(matrix, splits, targets)
            lines = {i: matrix[i].take(rows, mode="wrap") for i in (*num_bins, LABELS)}
            model_margins = (
                None if model_margins is None else model_margins.take(rows, mode="wrap")
            )
        else:
            node_idx = np.zeros(matrix.shape[1], np.uint8)
        model_margins = _update_margins(lines, model_margins, trees)
        residuals = _residuals(lines[LABELS], model_margins, scale)
        count_rows = bool(splits) or model_margins is None
        totals[name] = _build_histograms(
            lines, num_bins, node_idx, len(targets), residuals, count_rows
        )
    return totals


def add_totals(
    left: dict[str, np.ndarray], right: dict[str, np.ndarray]
) -> dict[str, np.ndarray]:
    """Merge two ``node_totals`` results by summing each model's histograms."""
    return left | {name: left.get(name, 0) + totals for name, totals in right.items()}


def group_by_joint_bins(num_bins: Mapping[int, int], max_cells: int) -> list[list[int]]:
    """Greedily group features by ascending bin count, up to ``max_cells`` joint bins per group."""
    groups, cells = [], 0
    for feature in sorted(num_bins, key=num_bins.get):
        cells *= num_bins[feature]
        if not 0 < cells <= max_cells:
            groups.append([])
            cells = num_bins[feature]
        groups[-1].append(feature)
    return groups


def _build_histograms(
    lines: Lines,
    num_bins: Mapping[int, int],
    node_idx: np.ndarray,
    nodes: int,
    residuals: np.ndarray,
    count_rows: bool,
) -> np.ndarray:
    """Aggregate row counts (if ``count_rows``) and residual sums by node index, feature and bin."""
    if count_rows:
        # Complex weights accumulate the residual (real) and the count (imaginary) in one pass.
        weights = np.empty(len(node_idx), complex)
        weights.real, weights.imag = residuals, 1
    sums = np.zeros((len(num_bins), nodes, max(num_bins.values())), complex)
    sums_by_feature = dict(zip(num_bins, sums))
    max_cells = min(len(node_idx), MAX_COUNTED_CELLS if count_rows else MAX_CELLS)
    for group in group_by_joint_bins(num_bins, max_cells // nodes):
        size = nodes * prod(num_bins[feature] for feature in group)
        cell_idx = node_idx.astype(
            np.min_scalar_type(max(size - 1, num_bins[group[-1]]))
        )
        for feature in group:
            cell_idx *= num_bins[feature]
            cell_idx += lines[feature]
        if count_rows:
            joint = np.zeros(size, complex)
            np.add.at(joint, cell_idx.astype(np.intp), weights)
        else:
            joint = np.bincount(cell_idx, residuals, size)
        for feature in group:
            joint = joint.reshape(nodes, num_bins[feature], -1)
            sums_by_feature[feature][:, : num_bins[feature]] = joint.sum(axis=2)
            joint = joint.sum(axis=1)
    return np.stack([sums.imag, sums.real], axis=-1).astype(np.int64).swapaxes(0, 1)


def _rows_in_nodes(
    matrix: np.ndarray, splits: Sequence, targets: Sequence[int]
) -> tuple:
    """Return the indices of rows in the target nodes, and each row's node index in ``targets``."""
    leaf_idx, leaves = _assign_leaves(matrix, splits)
    rows = np.flatnonzero(
        reduce(np.logical_or, (leaf_idx == leaves.index(node) for node in targets))
    )
    leaf_to_target = np.zeros(len(leaves), np.min_scalar_type(len(targets)))
    leaf_to_target[[leaves.index(node) for node in targets]] = range(len(targets))
    return rows, leaf_to_target.take(leaf_idx.take(rows, mode="wrap"), mode="wrap")


def _assign_leaves(
    lines: Lines, splits: Sequence[tuple[int, int, int]]
) -> tuple[np.ndarray, list[int]]:
    """Return each row's leaf index, counted from the left, and the leaf node ids in that order."""
    if not splits:
        return np.zeros(len(lines[LABELS]), np.uint8), [0]
    split_by_node = {
        node: (2 * i + 1, *condition) for i, (node, *condition) in enumerate(splits)
    }
    return _assign_subtree_leaves(lines, split_by_node, 0)


def _assign_subtree_leaves(
    lines: Lines, split_by_node: Mapping[int, tuple], node: int
) -> tuple:
    """Assign leaves in a subtree. Right leaves have higher indices, so a maximum picks the side."""
    if node not in split_by_node:
        return 0, [node]
    left_child, feature, max_left_bin = split_by_node[node]
    left, left_leaves = _assign_subtree_leaves(lines, split_by_node, left_child)
    right, right_leaves = _assign_subtree_leaves(lines, split_by_node, left_child + 1)
    leaves = left_leaves + right_leaves
    leaf_idx = (lines[feature] > max_left_bin).view(np.uint8)
    leaf_idx = leaf_idx.astype(np.min_scalar_type(len(split_by_node)), copy=False)
    if len(leaves) > 2:
        right += len(left_leaves)
        leaf_idx *= right
    if len(left_leaves) > 1:
        np.maximum(leaf_idx, left, out=leaf_idx)
    return leaf_idx, leaves


def _update_margins(
    lines: Lines, margins: np.ndarray | None, trees: Sequence
) -> np.ndarray | None:
    """Add each ``(splits, node values)`` tree's output to the margins, which start as ``None``."""
    for splits, values in trees:
        leaf_idx, leaves = _assign_leaves(lines, splits)
        tree_output = values[leaves].take(leaf_idx, mode="wrap")
        margins = (
            tree_output
            if margins is None
            else np.add(margins, tree_output, out=tree_output)
        )
    return margins


def _residuals(
    labels: np.ndarray, margins: np.ndarray | None, scale: int
) -> np.ndarray:
    """Return scaled pseudo-residuals: -1/1 labels at first, then the negative log loss gradient."""
    twice_signs = (4 * labels.astype(np.int8) - 2).astype(float)
    if margins is None:
        return twice_signs * (scale / 2)
    # 4 * sign / (1 + exp(2 * sign * margin)), in place: allocation costs more than the arithmetic.
    result = twice_signs * margins
    with np.errstate(over="ignore"):
        np.exp(result, out=result)
    result += 1
    twice_signs *= 2 * scale
    return np.rint(np.divide(twice_signs, result, out=result), out=result)
