"""Histogram-based gradient boosting with logistic loss, using one distributed pass per tree.

Tasks sum gradients and Hessians per node and bin as fixed-point integers. These sums are order-
independent, so the trees depend only on the data, not on file layout, parallelism or task retries.
Spark ML's ``GBTClassifier`` samples split thresholds per partition and needs a pass per tree level.

Training is pipelined: each pass adds one level to each of the next few trees. A tree's upper splits
therefore use slightly stale gradients, while its last split and leaves reflect all earlier trees.
"""

from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import accumulate
from operator import add
from typing import NamedTuple

import numpy as np
from pyspark import RDD, StorageLevel

MAX_DEPTH = 4
LEARNING_RATE = 0.05

# L2 penalty on leaf values, and the minimum Hessian sum required in a leaf.
LEAF_L2_PENALTY = 10.0
MIN_LEAF_HESSIAN = 5.0

# Values are multiplied by this factor and rounded to integers before summing.
_FIXED_POINT_SCALE = 2**20

# Update the cached log-odds after this many trees. Newer trees are reapplied on every pass.
_TREES_PER_UPDATE = 20


class Block(NamedTuple):
    """A batch of rows: ``bins[feature, row]``, bad-outcome labels and current log-odds."""

    bins: np.ndarray
    bad: np.ndarray
    log_odds: np.ndarray


class Tree(NamedTuple):
    """Per-level ``(feature, low, high)`` splits and leaf values. Bins in [low, high] go right."""

    levels: Sequence[Sequence[Sequence[int]]] = ()
    values: Sequence[float] = (0.0,)

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        rows = np.arange(bins.shape[1])
        node = np.zeros_like(rows)
        for level in self.levels:
            feature_idx, low, high = np.array(level).T
            row_bins = bins[feature_idx[node], rows]
            node = 2 * node + ((low[node] <= row_bins) & (row_bins <= high[node]))
        return node


def _iter_staged_log_odds(
    bins: np.ndarray, log_odds: np.ndarray, trees: Sequence[Tree]
) -> Iterator[np.ndarray]:
    """Yield the rows' log-odds before the first tree and after each tree."""
    tree_outputs = (np.array(tree.values)[tree.leaves(bins)] for tree in trees)
    return accumulate(tree_outputs, initial=log_odds)


def _predict_log_odds(
    bins: np.ndarray, log_odds: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    return deque(_iter_staged_log_odds(bins, log_odds, trees), maxlen=1).pop()


def _update_log_odds(block: Block, trees: Sequence[Tree]) -> Block:
    return block._replace(log_odds=_predict_log_odds(block.bins, block.log_odds, trees))


def predict_probabilities(
    bins: np.ndarray, log_odds: np.ndarray, trees: Sequence[Tree]
) -> np.ndarray:
    """Return each row's probability after adding the tree outputs to its log-odds."""
    return 1 / (1 + np.exp(-_predict_log_odds(bins, log_odds, trees)))


def _build_histograms(
    block: Block, newest: Sequence[Tree], growing: Sequence[Tree], n_bins: Sequence[int]
) -> np.ndarray:
    """Sum negative gradients and Hessians per feature bin for each leaf of the ``growing`` trees."""
    probs = predict_probabilities(block.bins, block.log_odds, newest)
    grad_hess = np.rint(
        np.tile([block.bad - probs, probs * (1 - probs)], len(growing))
        * _FIXED_POINT_SCALE
    )
    *offsets, n_leaves = np.cumsum([0, *(len(tree.values) for tree in growing)])
    leaves = np.array(
        [offset + tree.leaves(block.bins) for offset, tree in zip(offsets, growing)]
    )
    histograms = []
    for bins, width in zip(block.bins, n_bins, strict=True):
        flat_idx = (leaves * width + bins).ravel()
        bin_sums = [
            np.bincount(flat_idx, weights, n_leaves * width) for weights in grad_hess
        ]
        histograms.append(np.reshape(bin_sums, (2, n_leaves, width)))
    return np.concatenate(histograms, axis=2).astype(np.int64)


def _split_leaves(tree: Tree, histograms: np.ndarray, n_bins: Sequence[int]) -> Tree:
    """Split each leaf for maximum gain, by bin threshold or one-vs-rest on the last feature."""
    *numeric, categorical = np.split(histograms, np.cumsum(n_bins)[:-1], axis=2)
    suffix_sums = [np.cumsum(hist[:, :, ::-1], axis=2)[:, :, ::-1] for hist in numeric]
    # The first candidate sends every row left; it is the fallback when no split has positive gain.
    right = np.concatenate(
        [np.zeros_like(histograms[:, :, :1]), *suffix_sums, categorical], axis=2
    )
    candidates = [(0, 1, 0)]
    candidates += [
        (i, low, width) for i, width in enumerate(n_bins[:-1]) for low in range(width)
    ]
    candidates += [(len(numeric), category, category) for category in range(n_bins[-1])]

    left = categorical.sum(axis=2, keepdims=True) - right
    neg_gradient, hessian = np.stack([left, right], axis=-1) / _FIXED_POINT_SCALE
    newton_steps = neg_gradient / (hessian + LEAF_L2_PENALTY)
    is_valid = hessian.min(axis=-1) >= MIN_LEAF_HESSIAN
    is_valid[:, 0] = True
    best_splits = np.where(
        is_valid, (neg_gradient * newton_steps).sum(axis=-1), -1
    ).argmax(axis=1)
    leaf_values = LEARNING_RATE * newton_steps[np.arange(len(best_splits)), best_splits]
    return Tree(
        [*tree.levels, [candidates[i] for i in best_splits]],
        leaf_values.ravel().tolist(),
    )


def grow_trees(blocks: RDD, n_bins: Sequence[int], n_trees: int) -> list[Tree]:
    """Grow ``n_trees`` trees on an RDD of ``Block``, treating the last feature as categorical."""
    trees, growing, n_applied = [], [], 0
    blocks = blocks.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while len(trees) < n_trees:
            if len(trees) - n_applied == _TREES_PER_UPDATE:
                stale_blocks, blocks = blocks, blocks.map(
                    partial(_update_log_odds, trees=trees[n_applied:])
                )
                blocks.persist(StorageLevel.MEMORY_AND_DISK).count()
                stale_blocks.unpersist()
                n_applied = len(trees)
            growing = [*growing, Tree()]
            histogram_fn = partial(
                _build_histograms,
                newest=trees[n_applied:],
                growing=growing,
                n_bins=n_bins,
            )
            histograms = blocks.map(histogram_fn).treeReduce(add)
            tree_hists = np.split(
                histograms, np.cumsum([len(tree.values) for tree in growing]), axis=1
            )
            growing = [
                _split_leaves(tree, hist, n_bins)
                for tree, hist in zip(growing, tree_hists)
            ]
            if len(growing[0].levels) == MAX_DEPTH:
                trees.append(growing.pop(0))
    finally:
        blocks.unpersist()
    return trees


def select_tree_count(blocks: RDD, trees: Sequence[Tree]) -> int:
    """Return the number of trees (at least one) that minimises the loss on ``blocks``."""

    def compute_staged_losses(block: Block) -> np.ndarray:
        stages = _iter_staged_log_odds(block.bins, block.log_odds, trees)
        row_losses = (
            np.logaddexp(0, log_odds) - block.bad * log_odds for log_odds in stages
        )
        return np.array(
            [np.rint(loss * _FIXED_POINT_SCALE).sum() for loss in row_losses], np.int64
        )

    return 1 + int(blocks.map(compute_staged_losses).treeReduce(add)[1:].argmin())
