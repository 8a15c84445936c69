"""A deep random forest whose trees are stored in a DataFrame.

MLlib keeps the whole forest in one process and ships it to the tasks on every pass, which does not
scale to 200 trees of depth 18. Here, as in PLANET (Panda et al., 2009), Spark builds each tree's
top levels (the trunk) from histograms until the rows of each frontier node fit in one task. Tasks
then build a subtree under each frontier node. Both phases use the same bootstrap weights and split
criterion, so the switchover point does not affect the forest. Every tree needs its own copy of its
bootstrap sample, so subtrees are built for one batch of trees at a time, and each batch's copies
are deleted before the next starts.

For prediction, a small forest is broadcast whole. For a large forest, a small input is broadcast
to the tree partitions, while a large input stays in place and the trees are broadcast in rounds.
"""

import math
from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from functools import cached_property, partial
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    floor,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    size,
    sort_array,
    try_divide,
)

from meterworks.domain import SEED
from meterworks.models import bagging
from meterworks.models.arrays import (
    get_list_cell,
    to_matrix,
    to_single_row_table,
    group_indices_by_key,
)
from meterworks.models.base import LoadModel, Scorer
from meterworks.models.binning import (
    FLEET_GROUP_ID,
    GROUP,
    BinnedRows,
    Grid,
    binned_row_dtype,
)
from meterworks.models.trees import TREES_SCHEMA, Trees
from meterworks.models.trunk import NODE, NODE_SCHEMA, TrunkGrower, Trunks
from meterworks.operators.features import FEATURE_COLUMNS
from meterworks.plans.batches import limit_arrow_batch_size
from meterworks.plans.joins import broadcast_limit
from meterworks.plans.spreading import cogroup_in_shards, repartition_by_keys
from meterworks.plans.workspace import (
    COMPACT_WRITE_OPTIONS,
    RollingCheckpoint,
    materialize_parts,
)

FOREST_SCHEMA = (
    f"{GROUP} long, tree long, n_nodes long, gains array<double>, {TREES_SCHEMA}"
)
PARTIAL_SUMS_SCHEMA = "_row long, part double"
NODE_BYTES = 14

# At depth 18, a batch of this many trees takes at most 60 MB.
TREES_PER_BATCH = 8

# Maximum bytes per broadcast round, since every Python worker holds a copy. A round always
# includes at least one tree.
TURN_BYTES = 32 << 20

# Enough for any single forest of 200 trees of depth 18. Larger sets of trees are not broadcast.
MAX_BROADCAST_ROUNDS = 64

# Target array length when fitting several trees at once on a small sample.
STRIDE = 262_144

# Target shuffle size per training batch. A batch may exceed it to give every core a frontier node.
WAVE_BYTES = 512 << 20
IN_BAG_FRACTION = 1 - 1 / math.e

# The inclusive range of tree IDs in each broadcast round.
BroadcastRounds = list[tuple[int, int]]


def with_tree_sums(
    rows: DataFrame, trees: DataFrame, key: str, inputs: Sequence[str]
) -> DataFrame:
    """Add ``predicted``: the summed outputs of the numbered ``trees`` matching each row's ``key``."""
    limit_arrow_batch_size(rows.sparkSession)
    checkpoint = RollingCheckpoint("scored-rows")
    indexed_df = checkpoint.store(
        rows.withColumn("_row", monotonically_increasing_id())
    )
    can_broadcast_rows = indexed_df.count() * 8 * (len(inputs) + 2) <= broadcast_limit(
        rows.sparkSession
    )
    if not can_broadcast_rows and (rounds := _plan_broadcast_rounds(trees)):
        return _sum_with_broadcast_trees(
            indexed_df.drop("_row"), trees, key, inputs, rounds, checkpoint
        )
    compute_partial_sums = (
        _sum_with_broadcast_rows if can_broadcast_rows else _sum_in_shards
    )
    partial_sums = compute_partial_sums(
        indexed_df.select(key, "_row", *inputs), trees, key, inputs
    )
    total = aggregate(
        sort_array(collect_list("part")), lit(0.0), lambda acc, x: acc + x
    )
    return indexed_df.join(
        partial_sums.groupBy("_row").agg(total.alias("predicted")), "_row"
    ).drop("_row")


def _sum_with_broadcast_rows(
    rows: DataFrame, trees: DataFrame, key: str, inputs: Sequence[str]
) -> DataFrame:
    """Broadcast a small input, such as a forecast step, and sum the outputs per tree partition."""
    table = rows.toArrow()
    row_ids = np.asarray(table["_row"])
    x = to_matrix(table, inputs)
    by_key = {
        group: (row_ids[idx], x[idx])
        for group, idx in group_indices_by_key(np.asarray(table[key]))
    }
    broadcast_rows = rows.sparkSession.sparkContext.broadcast(by_key)

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = defaultdict(float)
        rows_by_key = broadcast_rows.value
        for batch in batches:
            for row, group in enumerate(batch[key].to_pylist()):
                if group in rows_by_key:
                    sums[group] += Trees.from_row(batch, row).total(
                        rows_by_key[group][1]
                    )
        for group, partial_sum in sums.items():
            yield pa.record_batch({"_row": rows_by_key[group][0], "part": partial_sum})

    # Each task emits a partial sum for every row, so cap the task count at the default parallelism.
    trees = trees.coalesce(rows.sparkSession.sparkContext.defaultParallelism)
    return trees.select(key, *Trees._fields).mapInArrow(
        compute_partial_sums, PARTIAL_SUMS_SCHEMA
    )


def _plan_broadcast_rounds(trees: DataFrame) -> BroadcastRounds | None:
    """Split the trees into broadcast rounds, or return None if a size or round limit is exceeded."""
    sizes = trees.groupBy("tree").agg(F.sum(size("feature")).alias("n_nodes"))
    max_tree_id, max_nodes = sizes.agg(F.max("tree"), F.max("n_nodes")).first()
    limit = broadcast_limit(trees.sparkSession)
    if not max_nodes or max_nodes * NODE_BYTES > limit:
        return None
    round_size = max(1, min(limit, TURN_BYTES) // (max_nodes * NODE_BYTES))
    rounds = [
        (first, first + round_size - 1)
        for first in range(0, max_tree_id + 1, round_size)
    ]
    return rounds if len(rounds) <= MAX_BROADCAST_ROUNDS else None


def _broadcast_by_key(trees: DataFrame, key: str) -> Broadcast:
    """Broadcast the tree arrays by key. They are copied once, and no copy outlives the call."""
    table = trees.select(key, "tree", *Trees._fields).toArrow()
    by_key = defaultdict(list)
    for row in np.argsort(table["tree"].to_numpy(), kind="stable").tolist():
        by_key[table[key][row].as_py()].append(Trees.from_row(table, row))
    forests = {
        group: tuple(Trees.joined(group_trees)) for group, group_trees in by_key.items()
    }
    return trees.sparkSession.sparkContext.broadcast(forests)


def _sum_with_broadcast_trees(
    rows: DataFrame,
    trees: DataFrame,
    key: str,
    inputs: Sequence[str],
    rounds: BroadcastRounds,
    checkpoint: RollingCheckpoint,
) -> DataFrame:
    """Broadcast the trees in rounds, keeping a running sum per row. Neither side is shuffled."""
    rows = rows.withColumn("predicted", lit(0.0))
    for first, last in rounds:
        # A range predicate on the tree ID can be pushed down to Parquet to skip the other trees.
        broadcast_trees = _broadcast_by_key(
            trees.filter(col("tree").between(first, last)), key
        )
        # The first round includes tree 0 of every key, so rows it does not match have no trees.
        add_outputs = partial(
            _add_tree_outputs, broadcast_trees, key, inputs, first == 0
        )
        rows = checkpoint.store(rows.mapInArrow(add_outputs, rows.schema))
        broadcast_trees.destroy()
    return rows


def _add_tree_outputs(
    shared: Broadcast,
    key: str,
    inputs: Sequence[str],
    drop_unknown: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        x = to_matrix(batch, inputs)
        sums = np.array(batch["predicted"])
        keep_mask = np.full(len(batch), not drop_unknown)
        for group, idx in group_indices_by_key(np.asarray(batch[key])):
            if group in shared.value:
                sums[idx] += Trees(*shared.value[group]).total(x[idx])
                keep_mask[idx] = True
        column_idx = batch.schema.get_field_index("predicted")
        yield batch.set_column(column_idx, "predicted", pa.array(sums)).filter(
            keep_mask
        )


def _sum_in_shards(
    rows: DataFrame, trees: DataFrame, key: str, inputs: Sequence[str]
) -> DataFrame:
    """Compute partial sums by cogrouping each shard of a large input with each batch of trees."""
    last_batch = (trees.agg(F.max("tree")).first()[0] or 0) // TREES_PER_BATCH
    replicated = rows.withColumn("_batch", explode(sequence(lit(0), lit(last_batch))))
    batched = trees.withColumn("_batch", floor(col("tree") / TREES_PER_BATCH))
    join_key = concat_ws(":", "_batch", key).alias("_meeting")

    def compute_partial_sums(shard: pa.Table, batch: pa.Table) -> pa.Table:
        sums = Trees.from_table(batch.sort_by("tree")).total(to_matrix(shard, inputs))
        return pa.table({"_row": shard["_row"], "part": sums})

    sides = replicated.select(join_key, "_row", *inputs), batched.select(
        join_key, "tree", *Trees._fields
    )
    return cogroup_in_shards(*sides, "_meeting", ["_row"]).applyInArrow(
        compute_partial_sums, PARTIAL_SUMS_SCHEMA
    )


@dataclass(frozen=True)
class ForestModel(LoadModel):
    """A fitted forest with one row per tree. Leaf values are already divided by the tree count."""

    kind = "forest"
    trees: DataFrame

    @cached_property
    def scorer(self) -> Scorer | None:
        spark = self.trees.sparkSession
        n_nodes = self.trees.agg(F.sum("n_nodes")).first()[0]
        if n_nodes * NODE_BYTES > broadcast_limit(spark):
            return None
        table = self.trees.select("tree", *Trees._fields).toArrow().sort_by("tree")
        broadcast_trees = spark.sparkContext.broadcast(tuple(Trees.from_table(table)))
        return lambda x: Trees(*broadcast_trees.value).total(x)

    def _predict(self, rows: DataFrame) -> DataFrame:
        if self.scorer:
            return super()._predict(rows)
        keyed_df = rows.withColumn(GROUP, lit(FLEET_GROUP_ID))
        return with_tree_sums(keyed_df, self.trees, GROUP, self.inputs).drop(GROUP)

    def importances(self) -> DataFrame:
        """Return each feature's share of a tree's squared error reduction, averaged over trees."""
        share = try_divide("gain", F.sum("gain").over(Window.partitionBy("tree")))
        return (
            self.trees.select("tree", posexplode("gains").alias("input", "gain"))
            .withColumn("share", share)
            .groupBy(get(lit(list(self.inputs)), "input").alias("feature"))
            .agg(coalesce(avg("share"), lit(0.0)).alias("importance"))
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        self.trees.write.options(**COMPACT_WRITE_OPTIONS).parquet(f"{folder}/trees")

    @classmethod
    def read(cls, spark: SparkSession, folder: str, inputs: tuple[str, ...]) -> Self:
        return cls(inputs, spark.read.schema(FOREST_SCHEMA).parquet(f"{folder}/trees"))


@dataclass(frozen=True)
class RandomForest:
    """Learner for ``ForestModel``. Every feature is considered at every split.

    ``cell_rows`` caps the rows per tree in a task. It affects the execution plan, not the model.
    """

    reads_rows_once = False
    n_trees: int = 200
    max_depth: int = 18
    min_leaf: int = 2
    seed: int = SEED
    cell_rows: int = 524_288

    def fit(
        self, rows: DataFrame, inputs: Sequence[str] = FEATURE_COLUMNS
    ) -> ForestModel:
        """Fit on all feature rows, which are scanned several times and should be materialized."""
        with BinnedRows.briefly(rows, inputs) as binned:
            return self.fit_binned(binned, inputs)

    def fit_binned(self, binned: BinnedRows, inputs: Sequence[str]) -> ForestModel:
        """Fit on rows that are already binned."""
        return ForestModel(tuple(inputs), self.fit_groups(binned))

    def fit_groups(self, binned: BinnedRows) -> DataFrame:
        """Fit one forest per group in shared passes and return a ``FOREST_SCHEMA`` DataFrame."""
        n_inputs = len(next(iter(binned.grids.values())).edges)
        grower = TrunkGrower(n_inputs=n_inputs, **asdict(self))
        trunks = grower.grow(binned)
        n_in_bag = IN_BAG_FRACTION * sum(binned.sizes.values())
        n_cores = binned.blocks.sparkSession.sparkContext.defaultParallelism
        min_batch_size = math.ceil(n_cores / math.ceil(n_in_bag / self.cell_rows))
        bytes_per_tree = n_in_bag * binned_row_dtype(n_inputs).itemsize
        n_batches = math.ceil(
            self.n_trees / max(min_batch_size, WAVE_BYTES // bytes_per_tree)
        )
        batches = (
            {
                key: trunk
                for key, trunk in trunks.items()
                if key[1] % n_batches == batch_id
            }
            for batch_id in range(n_batches)
        )
        return materialize_parts(
            (self._crowned(binned, grower, batch) for batch in batches), "forest"
        )

    def _crowned(
        self, binned: BinnedRows, grower: TrunkGrower, trunks: Trunks
    ) -> DataFrame:
        """Fit a subtree under each frontier node of ``trunks`` and return the complete trees."""
        grids = binned.grids

        def fit_subtree(blocks: pa.Table) -> pa.Table:
            node_key = blocks.select(NODE)[:1].to_pylist()[0]
            rows = grower.rows_in(blocks)
            depth = trunks[node_key[GROUP], node_key["tree"]].cells[node_key["node"]]
            subtree, (gains,) = self._grow(rows, [node_key["tree"]], depth)
            return to_single_row_table(**node_key, gains=gains, **subtree._asdict())

        def assemble_tree(key: tuple, _: pa.Table, subtrees: pa.Table) -> pa.Table:
            group, tree_id = (part.as_py() for part in key)
            trunk, subtrees = trunks[group, tree_id], subtrees.sort_by("node")
            tree = trunk.tree.grafted(
                np.asarray(subtrees["node"]), Trees.from_table(subtrees)
            )
            return to_single_row_table(
                **{GROUP: group, "tree": tree_id, "n_nodes": len(tree.value)},
                gains=sum(
                    (get_list_cell(subtrees, "gains", i) for i in range(len(subtrees))),
                    trunk.gains,
                ),
                **self._decoded(tree, grids[group])._asdict(),
            )

        subtrees_df = (
            repartition_by_keys(
                grower.cell_rows_of(binned, trunks), *NODE, tasks_per_core=4
            )
            .groupBy(*NODE)
            .applyInArrow(
                fit_subtree, f"{NODE_SCHEMA}, gains array<double>, {TREES_SCHEMA}"
            )
        )
        # A trunk that reached the maximum depth has no subtrees, so cogroup with all tree keys.
        keys = pa.table(list(np.array(list(trunks)).T), [GROUP, "tree"])
        grouped_keys, grouped_subtrees = (
            repartition_by_keys(df, GROUP, "tree", tasks_per_core=1).groupBy(
                GROUP, "tree"
            )
            for df in (subtrees_df.sparkSession.createDataFrame(keys), subtrees_df)
        )
        return grouped_keys.cogroup(grouped_subtrees).applyInArrow(
            assemble_tree, FOREST_SCHEMA
        )

    def fit_in_task(self, grid: Grid, rows: np.ndarray) -> Trees:
        """Fit the same forest as ``fit_groups`` locally, for a group that fits in one task."""
        tree_ids = range(self.n_trees)
        batch_size = max(1, STRIDE // len(rows))
        batches = [
            self._grow(rows, tree_ids[i : i + batch_size], 0)[0]
            for i in tree_ids[::batch_size]
        ]
        return self._decoded(Trees.joined(batches), grid)

    def _grow(
        self, rows: np.ndarray, tree_ids: Sequence[int], depth: int
    ) -> tuple[Trees, np.ndarray]:
        weights = np.stack(
            [bagging.bootstrap(rows, self.seed, tree_id) for tree_id in tree_ids]
        )
        return bagging.grow(rows, weights, self.max_depth - depth, self.min_leaf)

    def _decoded(self, trees: Trees, grid: Grid) -> Trees:
        return grid.decode(trees).with_outputs(
            lambda output: (grid.low + output) / self.n_trees
        )
