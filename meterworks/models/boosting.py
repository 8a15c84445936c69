"""Gradient-boosted regression trees with squared error loss.

Binned rows stay in their partitions. Spark aggregates residual histograms, from which the splits
are chosen. Row sampling is hash-based and sums are exact, so the model depends only on the data
and hyperparameters. Multiple groups can be trained in the same passes.

Tree construction is pipelined: each pass starts one tree, adds a level to those in progress, and
finishes one. This takes one pass per tree instead of one per level. A tree's final splits and leaf
values fit the current residuals, while its upper splits were chosen on slightly stale residuals.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import reduce
from typing import Self

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from meterworks.domain import SEED
from meterworks.functions.hashing import lots
from meterworks.models.arrays import cells
from meterworks.models.base import LoadModel, Scorer
from meterworks.models.binning import (
    BINS,
    FLEET_GROUP_ID,
    BinnedRows,
    Grid,
    binned_row_dtype,
)
from meterworks.models.cuts import Slots, cuts_from_left_sums
from meterworks.models.trees import LEAF, Trees
from meterworks.operators.features import FEATURE_COLUMNS
from meterworks.sources.files import Files

# Refresh the cached residuals after this many trees. Each pass applies newer trees on the fly.
# Refreshes are incremental, with a periodic rebuild from the stored rows to truncate the lineage.
TREES_PER_REFRESH = 8
REFRESHES_PER_REBUILD = 16
FAN_IN = 64

# Each 64-bit sum packs the row count into this many low bits and the residual sum into the rest.
COUNT_BITS = 19

# Arrays of this length fit in the CPU cache.
STRIDE = 32_768

# Trees share a joint histogram as long as each node combination averages at least this many rows.
ROWS_PER_COMBINATION = 512

# Up to this many rows, NumPy call overhead dominates the cost of a pass.
FEW_ROWS = 2048


@dataclass(frozen=True)
class BoostedModel(LoadModel):
    """An additive ensemble of shallow trees whose size depends only on the hyperparameters."""

    kind = "boosted"
    trees: Trees

    @property
    def scorer(self) -> Scorer:
        return self.trees.total

    def write(self, spark: SparkSession, folder: str) -> None:
        Files(spark).write_json(f"{folder}/trees.json", self.trees.as_lists())

    @classmethod
    def read(cls, spark: SparkSession, folder: str, inputs: tuple[str, ...]) -> Self:
        return cls(inputs, Trees.of(**Files(spark).read_json(f"{folder}/trees.json")))


# Levels holds each node's split feature and last left bin. A Stage is a finished tree:
# (levels, leaf values). A Block is a chunk of rows: (bins by feature, residuals, row hashes).
Levels = list[tuple[np.ndarray, np.ndarray]]
Stage = tuple[Levels, np.ndarray]
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

# A tree in progress: (levels, tree index, mask of eligible features).
PartialTree = tuple[Levels, int, np.ndarray]

# Keyed by group: finished trees, partial trees, and cumulative row counts and residual sums per
# slot for each frontier node, in tree order. An aggregator's float is the row sampling fraction.
FinishedStages = dict[int, list[Stage]]
PartialTreesByGroup = dict[int, list[PartialTree]]
ResidualSums = dict[int, np.ndarray]
ResidualAggregator = Callable[
    [FinishedStages, PartialTreesByGroup, float], ResidualSums
]


def _as_blocks(rows: np.ndarray) -> list[Block]:
    chunks = np.array_split(rows, len(rows) // (2**COUNT_BITS - 1) + 1)
    return [
        (chunk["bins"].T.copy(), chunk["target"].copy(), chunk["ticket"].copy())
        for chunk in chunks
    ]


def _used_bins(grid: Grid) -> np.ndarray:
    """Return a mask of usable bins per feature. Bins that repeat an edge are always empty."""
    return np.pad(
        grid.edges[:, 1:] != grid.edges[:, :-1], ((0, 0), (1, 0)), constant_values=True
    )


def _nodes(bins: np.ndarray, levels: Levels) -> np.ndarray:
    node = np.zeros(bins.shape[1], np.uint8 if len(levels) < 8 else int)
    for feature, last_bin in levels:
        if len(feature) <= 16:
            # With few nodes, scanning all rows per node is faster than looking up each row's split.
            goes_right = np.zeros(len(node), bool)
            for node_id, (split_feature, split_bin) in enumerate(
                zip(feature.tolist(), last_bin.tolist())
            ):
                goes_right |= (bins[split_feature] > split_bin) & (node == node_id)
        else:
            goes_right = (
                cells(bins, feature[node], np.arange(len(node))) > last_bin[node]
            )
        node += node + goes_right.view(np.uint8)
    return node


def _after(block: Block, stages: Sequence[Stage]) -> Block:
    bins, residuals, row_hashes = block
    for levels, leaf_values in stages:
        residuals = residuals - leaf_values.take(_nodes(bins, levels))
    return bins, residuals, row_hashes


def _joint_histograms(
    bins: np.ndarray, node: np.ndarray, n: int, weights: np.ndarray
) -> np.ndarray:
    """Sum ``weights`` by feature, node and bin, where ``n`` is the number of nodes."""
    sums = np.zeros((len(bins), n * BINS), np.int64)
    for start in range(0, len(node), STRIDE):
        offset = node[start : start + STRIDE] * np.intp(BINS)
        chunk_weights = weights[start : start + STRIDE]
        for feature_sums, column in zip(sums, bins[:, start : start + STRIDE]):
            np.add.at(feature_sums, offset + column, chunk_weights)
    return sums


def _compute_cumulative_histograms(
    block: Block,
    partial_trees: Sequence[PartialTree],
    bin_mask: np.ndarray,
    seed: int,
    row_share: float,
) -> np.ndarray:
    """Compute cumulative counts and residual sums of the sampled rows for each frontier node.

    Only bins in ``bin_mask`` are returned. All trees share the same residuals, so rows are
    aggregated once into a joint histogram keyed by their nodes in several trees. Each tree's
    histograms are then obtained by marginalizing over the nodes of the other trees.
    """
    bins, residuals, row_hashes = block
    tree_indices = np.array([[tree_index] for _, tree_index, _ in partial_trees])
    step = STRIDE // len(partial_trees)
    hash_chunks = (
        row_hashes[start : start + step] for start in range(0, len(row_hashes), step)
    )
    sample_masks = np.concatenate(
        [lots(chunk, seed, tree_indices) < row_share for chunk in hash_chunks], axis=1
    )
    tree_batches = []
    for (levels, _, _), is_sampled in zip(partial_trees, sample_masks):
        # Node 0 holds the rows that were not sampled for this tree.
        shape = [2 ** len(levels) + 1]
        node = (_nodes(bins, levels) + 1) * is_sampled
        if tree_batches and math.prod(
            tree_batches[-1][0] + shape
        ) * ROWS_PER_COMBINATION <= len(node):
            batch_shape, joint_node = tree_batches.pop()
            shape, node = batch_shape + shape, joint_node * np.int32(shape[0]) + node
        tree_batches.append((shape, node))

    packed = (residuals.astype(np.int64) << COUNT_BITS) + 1
    histograms = []
    for shape, node in tree_batches:
        joint = _joint_histograms(bins, node, math.prod(shape), packed)
        for n in shape:
            joint = joint.reshape(len(bins), n, -1, BINS)
            histograms.append(joint[:, 1:].sum(axis=2).transpose(1, 0, 2))
            joint = joint.sum(axis=1)
    left_sums = (
        np.concatenate(histograms)
        .cumsum(axis=2)
        .reshape(-1, bin_mask.size)
        .compress(bin_mask.ravel(), 1)
    )
    return np.array([left_sums & 2**COUNT_BITS - 1, left_sums >> COUNT_BITS])


def _merge_sums(sums: ResidualSums, more: ResidualSums) -> ResidualSums:
    return sums | {
        group: sums.get(group, 0) + partial_sum for group, partial_sum in more.items()
    }


class _DistributedResiduals:
    """Aggregates residuals over cached partitions, recomputing lost ones from the stored blocks.

    Uses an RDD because training takes hundreds of passes, and for many of them query planning
    would take longer than the pass itself.
    """

    def __init__(self, binned: BinnedRows, n_inputs: int, seed: int):
        row_dtype = binned_row_dtype(n_inputs)
        blocks_rdd = binned.blocks.rdd
        self._stored = blocks_rdd.flatMapValues(
            lambda b: _as_blocks(np.frombuffer(b, row_dtype))
        )
        self._cached = self._stored.map(tuple).cache()
        self._applied = 0
        self._refreshes = 0
        self._depth = max(
            1, math.ceil(math.log(self._stored.getNumPartitions(), FAN_IN))
        )
        self._used = {group: _used_bins(grid) for group, grid in binned.grids.items()}
        self._seed = seed

    def __call__(
        self,
        finished: FinishedStages,
        in_progress: PartialTreesByGroup,
        row_share: float,
    ) -> ResidualSums:
        n_stages = max(map(len, finished.values()))
        stale_rdd = self._cached
        if n_stages < self._applied + TREES_PER_REFRESH:
            return self._measure(finished, in_progress, row_share)
        self._refreshes += 1
        is_incremental = self._refreshes % REFRESHES_PER_REBUILD
        base_rdd, n_applied = (
            (stale_rdd, self._applied) if is_incremental else (self._stored, 0)
        )
        pending_stages = {group: trees[n_applied:] for group, trees in finished.items()}
        refreshed_rdd = base_rdd.map(
            lambda pair: (pair[0], _after(pair[1], pending_stages[pair[0]]))
        )
        self._cached, self._applied = refreshed_rdd.cache(), n_stages
        try:
            return self._measure(finished, in_progress, row_share)
        finally:
            stale_rdd.unpersist()

    def _measure(
        self,
        finished: FinishedStages,
        in_progress: PartialTreesByGroup,
        row_share: float,
    ) -> ResidualSums:
        pending_stages = {
            group: trees[self._applied :] for group, trees in finished.items()
        }
        bin_masks, seed = self._used, self._seed

        def aggregate_partition(
            blocks: Iterable[tuple[int, Block]],
        ) -> list[ResidualSums]:
            sums = defaultdict(int)
            for group, cached_block in blocks:
                block = _after(cached_block, pending_stages[group])
                sums[group] += _compute_cumulative_histograms(
                    block, in_progress[group], bin_masks[group], seed, row_share
                )
            return [sums]

        partial_sums_rdd = self._cached.mapPartitions(aggregate_partition)
        if self._depth > 1:
            return partial_sums_rdd.treeReduce(_merge_sums, self._depth)
        return reduce(_merge_sums, partial_sums_rdd.collect())

    def close(self) -> None:
        self._cached.unpersist()


class _LocalResiduals:
    """Aggregates a small group's residuals within one task, for all trees and features at once."""

    def __init__(self, grid: Grid, rows: np.ndarray, n_trees: int, seed: int):
        slots = Slots(*np.nonzero(_used_bins(grid)))
        self._bins = rows["bins"].copy()
        self._n_slots = len(slots.bin)
        self._row_starts = np.arange(len(rows)) * len(grid.edges)
        self._slot_of = slots.of_rows(self._bins).T.astype(int, order="C")
        self._input_ends = np.bincount(slots.feature).cumsum()
        self._packed = (rows["target"].astype(np.int64) << COUNT_BITS) + 1
        self._lots = lots(rows["ticket"], seed, np.arange(max(n_trees, 1))[:, None])
        self._nodes, self._applied = {}, 0

    def _moved_on(self, number: int, levels: Levels) -> np.ndarray:
        """Return each row's node in tree ``number``, which is one level deeper than last time."""
        if not levels:
            return np.zeros(len(self._bins), int)
        node, (feature, last_bin) = self._nodes.pop(number), levels[-1]
        return (
            node
            + node
            + (self._bins.take(self._row_starts + feature[node]) > last_bin[node])
        )

    def __call__(
        self,
        finished: FinishedStages,
        in_progress: PartialTreesByGroup,
        row_share: float,
    ) -> ResidualSums:
        # The first stage is the target mean, which has no tree index.
        for levels, leaf_values in finished[FLEET_GROUP_ID][self._applied :]:
            leaf = self._moved_on(self._applied - 1, levels)
            self._packed -= (leaf_values.astype(np.int64) << COUNT_BITS)[leaf]
            self._applied += 1
        indices, weights = np.empty(
            (2, len(in_progress[FLEET_GROUP_ID]), *self._slot_of.shape), np.int64
        )
        n_nodes, feature_ends = 0, self._input_ends
        for i, (levels, tree_index, _) in enumerate(in_progress[FLEET_GROUP_ID]):
            self._nodes[tree_index] = node = self._moved_on(tree_index, levels)
            np.add(self._slot_of, (node + n_nodes) * self._n_slots, out=indices[i])
            weights[i] = self._packed * (self._lots[tree_index] < row_share)
            n_nodes += 2 ** len(levels)
        histograms = np.zeros((n_nodes, self._n_slots), np.int64)
        np.add.at(histograms.ravel(), indices.ravel(), weights.ravel())
        histograms[:, feature_ends[:-1]] -= histograms[:, : feature_ends[0]].sum(
            axis=1, keepdims=True
        )
        left_sums = histograms.cumsum(axis=1)
        return {
            FLEET_GROUP_ID: np.array(
                [left_sums & 2**COUNT_BITS - 1, left_sums >> COUNT_BITS]
            )
        }


@dataclass(frozen=True)
class GradientBoosting:
    """Estimator for ``BoostedModel``. Starts from the target mean and samples features per tree."""

    reads_rows_once = False
    n_trees: int = 300
    max_depth: int = 3
    learning_rate: float = 0.05
    row_share: float = 0.9
    input_share: float = 1.0
    seed: int = SEED

    def fit(
        self, rows: DataFrame, inputs: Sequence[str] = FEATURE_COLUMNS
    ) -> BoostedModel:
        """Fit on all feature rows, which are scanned several times and should be materialized."""
        with BinnedRows.briefly(rows, inputs) as binned:
            return self.fit_binned(binned, inputs)

    def fit_binned(self, binned: BinnedRows, inputs: Sequence[str]) -> BoostedModel:
        """Fit the same model as ``fit`` on rows that are already binned."""
        return BoostedModel(tuple(inputs), self.fit_groups(binned)[FLEET_GROUP_ID])

    def fit_groups(self, binned: BinnedRows) -> dict[int, Trees]:
        """Fit one model per group, sharing each pass over the data."""
        n_inputs = len(next(iter(binned.grids.values())).edges)
        with closing(_DistributedResiduals(binned, n_inputs, self.seed)) as aggregator:
            return self._boost(binned.grids, n_inputs, aggregator)

    def fit_in_task(self, grid: Grid, rows: np.ndarray) -> Trees:
        """Fit one group in memory within a task, producing the same model as ``fit_groups``."""
        if len(rows) <= FEW_ROWS:
            aggregator = _LocalResiduals(grid, rows, self.n_trees, self.seed)
            return self._boost({FLEET_GROUP_ID: grid}, len(grid.edges), aggregator)[
                FLEET_GROUP_ID
            ]
        blocks, n_applied, bin_mask = _as_blocks(rows), 0, _used_bins(grid)

        def aggregate_residuals(
            finished: FinishedStages, in_progress: PartialTreesByGroup, row_share: float
        ) -> ResidualSums:
            nonlocal blocks, n_applied
            blocks = [
                _after(block, finished[FLEET_GROUP_ID][n_applied:]) for block in blocks
            ]
            n_applied, partial_trees = (
                len(finished[FLEET_GROUP_ID]),
                in_progress[FLEET_GROUP_ID],
            )
            partial_sums = (
                _compute_cumulative_histograms(
                    block, partial_trees, bin_mask, self.seed, row_share
                )
                for block in blocks
            )
            return {FLEET_GROUP_ID: reduce(np.add, partial_sums)}

        return self._boost(
            {FLEET_GROUP_ID: grid}, len(grid.edges), aggregate_residuals
        )[FLEET_GROUP_ID]

    def _boost(
        self, grids: dict[int, Grid], n_inputs: int, measure: ResidualAggregator
    ) -> dict[int, Trees]:
        finished, in_progress = ({group: [] for group in grids} for _ in range(2))
        slots = {
            group: Slots(*np.nonzero(_used_bins(grid))) for group, grid in grids.items()
        }
        root_only_trees = {group: [([], 0, np.ones(n_inputs, bool))] for group in grids}
        for group, (counts, target_sums) in measure(
            finished, root_only_trees, 1.0
        ).items():
            finished[group].append(
                ([], np.rint(target_sums[:, -1] / counts[:, -1]).astype(np.int32))
            )

        rng = np.random.default_rng(self.seed)
        n_sampled_features = max(1, int(self.input_share * n_inputs))
        for tree_index in range(self.n_trees + self.max_depth - 1):
            if tree_index < self.n_trees:
                feature_mask = np.zeros(n_inputs, bool)
                feature_mask[
                    rng.choice(n_inputs, n_sampled_features, replace=False)
                ] = True
                for partial_trees in in_progress.values():
                    partial_trees.append(([], tree_index, feature_mask))
            if any(in_progress.values()):
                for group, sums in measure(
                    finished, in_progress, self.row_share
                ).items():
                    finished[group] += self._deepen(
                        in_progress[group], sums, slots[group]
                    )
        return {
            group: _as_trees(stages, grids[group]) for group, stages in finished.items()
        }

    def _deepen(
        self, partial_trees: list[PartialTree], sums: np.ndarray, slots: Slots
    ) -> list[Stage]:
        """Add a level to each tree, then pop and return the oldest if it reached ``max_depth``."""
        (counts, residual_sums), widths = sums.astype(float), [
            2 ** len(levels) for levels, _, _ in partial_trees
        ]
        eligible = np.array([feature_mask for *_, feature_mask in partial_trees]).take(
            slots.feature, 1
        )
        eligible = eligible.repeat(widths, 0)
        splits = cuts_from_left_sums(counts, counts, residual_sums, slots, 1, eligible)
        # A node with no useful split sends all rows left, using one of its tree's sampled features.
        feature = np.where(
            splits.worth_it, splits.feature, slots.feature[eligible.argmax(axis=1)]
        )
        last_bin = np.where(splits.worth_it, splits.last_bin, BINS)
        offset = 0
        for (levels, _, _), width in zip(partial_trees, widths):
            levels.append(
                (feature[offset : offset + width], last_bin[offset : offset + width])
            )
            offset += width
        if len(partial_trees[0][0]) < self.max_depth:
            return []
        levels = partial_trees.pop(0)[0]
        return [(levels, self._outputs(sums[:, : widths[0]], slots, *levels[-1]))]

    def _outputs(
        self, sums: np.ndarray, slots: Slots, feature: np.ndarray, last_bin: np.ndarray
    ) -> np.ndarray:
        """Compute each leaf's value as its mean residual scaled by the learning rate."""
        split_keys = feature * BINS + np.minimum(last_bin, BINS - 1)
        last_slot = (slots.feature * BINS + slots.bin).searchsorted(
            split_keys, "right"
        ) - 1
        left_sums = sums[:, np.arange(len(split_keys)), last_slot]
        counts, residual_sums = np.stack(
            [left_sums, sums[:, :, -1] - left_sums], axis=2
        ).reshape(2, -1)
        return np.rint(
            self.learning_rate * residual_sums / np.maximum(counts, 1)
        ).astype(np.int32)


DEEP_BOOSTING = GradientBoosting(n_trees=400, max_depth=5, input_share=0.9)


def _as_trees(stages: Sequence[Stage], grid: Grid) -> Trees:
    trees = []
    for levels, leaf_values in stages:
        feature, value = map(
            np.concatenate, zip(*levels, (np.full(len(leaf_values), LEAF), leaf_values))
        )
        trees.append(Trees.of([0], feature, value, 2 * np.arange(len(feature)) + 1))
    unbounded_grid = grid._replace(
        edges=np.pad(grid.edges, ((0, 0), (0, 1)), constant_values=np.inf)
    )
    offset_tree = Trees.of([0], [LEAF], [grid.low], [0])
    return Trees.joined([offset_tree, unbounded_grid.decode(Trees.joined(trees))])
