"""Batch training of gradient-boosted trees and random forests.

MLlib scans the data once per level of every tree of every boosted model, about 450,000 passes for
a search of 50 candidates with 5-fold cross-validation. This module shares that work across folds
and candidates. Rows are binned once, and rows with the same bins, label and fold are aggregated
into one weighted row. Trees are grown level-wise from per-node residual histograms:

* If the binned data is small enough, it is broadcast to the executors and each task trains
  complete models. On small datasets, the folds of a boosted model are batched together.
* Otherwise the data stays partitioned. Each pass builds per-partition histograms for the next
  level of many models, reduces them by model, and selects splits from the totals. The histograms
  for a tree's final splits also determine its leaf values.

To score forests that differ only in size, both strategies train the largest and prune it.

Histograms use exact integer sums, so both strategies produce identical trees. The passes use the
RDD API because their state consists of arrays that are passed between tasks hundreds of times.
"""

import math
import operator
import pickle
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark import RDD, Broadcast, SparkContext, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from returnscope.functions.points import coordinates
from returnscope.models.families import (
    BoostingSettings,
    ForestSettings,
    BatchedBoosting,
    TreeSettings,
)
from returnscope.models.trees import (
    BLOCK_LINES,
    BLOCK_ROWS,
    Bins,
    Block,
    Frontier,
    Grower,
    Level,
    Step,
    add_leaves,
    pruned_margins,
)
from returnscope.operators.matrix import Matrix, MatrixEncoder
from returnscope.operators.skew import broadcast_limit
from returnscope.schema import LABEL, PROBABILITY
from returnscope.sources import outputs
from returnscope.sources.scratch import checkpoint, get_checkpoint_dir, stage_as_parquet

# Limits memory use: each model in a shared pass caches an 8-byte margin per row.
_MAX_SHARED_FITS = 64
# Completed trees are added to the cached margins every few passes. The margins are checkpointed
# periodically to limit recomputation after an executor is lost.
_PASSES_PER_UPDATE = 5
_PASSES_PER_CHECKPOINT = 100
# A pass collects at most this many histogram entries (64 KB) to the driver and uses a shuffle
# above that. A single fit runs hundreds of passes.
_MAX_COLLECTED_SUMS = 4_000
# Maximum number of partitions whose histograms are merged by one reduce task.
_MAX_FAN_IN = 2_000
# Sorting makes duplicate rows adjacent: minimum row count worth sorting, and maximum per task.
_MIN_SORTED_ROWS = 50_000
_MAX_SORTED_TASK_ROWS = 1_000_000
# Task startup overhead exceeds the cost of aggregating this many blocks for one tree.
_MIN_TASK_BLOCKS = 8
_MAX_TASK_BLOCKS = 256
# Per-step overhead dominates on small data, so folds are batched up to this many input rows.
_MAX_BATCHED_FIT_ROWS = 2**17
# Prediction buffers this many rows, deduplicates them by bin codes, and scores them in chunks
# that fit in the CPU cache.
_PREDICTED_LINES = 2**19
_PREDICTED_RUN = 2**13
_TASKS_PER_CORE = 16
_MAX_TASK_BYTES = 2**28
_NO_FOLD = -1
# A serialised cache would be decompressed in every pass.
_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
_FAMILIES = {family.__name__: family for family in (BoostingSettings, ForestSettings)}


class Fit(NamedTuple):
    """A model to train, optionally holding out one value of the ``fold`` column."""

    settings: TreeSettings
    held_out_fold: int | None = None

    @property
    def passes(self) -> int:
        """Estimated number of passes needed to train on partitioned data."""
        rounds = next(
            round_index
            for round_index in count()
            if not self.settings.trees_in(round_index)
        )
        return rounds * self.settings.max_depth


@dataclass(frozen=True)
class TreeEnsemble:
    """A fitted tree ensemble. A row's margin is ``first_margin`` plus one leaf value per tree."""

    settings: TreeSettings
    bins: Bins
    first_margin: float
    levels: list[Level]
    gains: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load a model written by ``save``."""
        payload = outputs.read_json(spark, path)
        settings = _FAMILIES[payload["family"]](**payload["settings"])
        levels = [
            Level(np.int32(splits), np.float32(values))
            for splits, values in payload["levels"]
        ]
        bins = Bins(**payload["bins"])
        gains = np.array(payload["gains"])
        return cls(settings, bins, payload["first_margin"], levels, gains)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to ``path`` as JSON."""
        payload = {
            "family": type(self.settings).__name__,
            "settings": asdict(self.settings),
            "bins": {"categories": self.bins.categories, "edges": self.bins.edges},
            "first_margin": self.first_margin,
            "gains": self.gains.tolist(),
            "levels": [
                [splits.tolist(), values.tolist()] for splits, values in self.levels
            ],
        }
        outputs.write_json(spark, payload, path)

    def importances(self) -> list[float]:
        """Return each feature's fraction of the total split gain, or zeros if there are no splits."""
        return (self.gains / (self.gains.sum() or 1)).tolist()

    def with_probability(self, rows: DataFrame, encoder: MatrixEncoder) -> DataFrame:
        """Add the ``return_probability`` column to encoded rows."""

        @F.arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            buffered, num_rows = [], 0
            for points in batches:
                buffered.append(self.bins.encode(coordinates(points)))
                if (num_rows := num_rows + len(points)) >= _PREDICTED_LINES:
                    yield pa.array(self._probabilities(np.hstack(buffered)))
                    buffered, num_rows = [], 0
            if num_rows:
                yield pa.array(self._probabilities(np.hstack(buffered)))

        return rows.withColumn(PROBABILITY, probability(encoder.point()))

    def extend(self, level: Level, gains: np.ndarray) -> None:
        """Append a tree level during training and accumulate its split gains."""
        self.levels.append(level)
        np.add(self.gains, gains, out=self.gains)

    def _probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Predict a probability per row, scoring rows with identical ``codes`` only once."""
        order = np.lexsort(codes)
        sorted_codes = codes.take(order, axis=1)
        is_first = np.append(
            True, (sorted_codes[:, 1:] != sorted_codes[:, :-1]).any(axis=0)
        )
        unique_codes = sorted_codes.compress(is_first, axis=1)
        margins = np.full(unique_codes.shape[1], self.first_margin)
        for start in range(0, len(margins), _PREDICTED_RUN):
            chunk = slice(start, start + _PREDICTED_RUN)
            add_leaves(
                margins[chunk], self.levels, self.bins, unique_codes[:, chunk].copy()
            )
        probs = np.empty(len(order))
        probs[order] = self.settings.probabilities(margins)[is_first.cumsum() - 1]
        return probs


def fit_ensembles(matrix: Matrix, fits: Sequence[Fit]) -> list[TreeEnsemble]:
    """Train one model per spec in ``fits``. All specs must use the same number of ``bins``."""
    job = _Job.of(matrix, fits)
    if job.is_small:
        arrays = job.grow_in_tasks().map(
            lambda model: ([*map(tuple, model.levels)], model.gains)
        )
        return [
            replace(
                job.seedling(index), levels=[*map(Level._make, levels)], gains=gains
            )
            for index, (levels, gains) in enumerate(arrays.collect())
        ]
    return job.grow_in_passes()


def score_held_out(matrix: Matrix, fits: Sequence[Fit]) -> DataFrame:
    """Return out-of-fold predictions: zero-based ``fit`` index, label and ``score`` per row.

    All fits must use the same number of ``bins``. The trained models are discarded.
    """
    job = _Job.of(matrix, fits)

    def score_block(
        block: Block, margins_by_fit: Mapping[int, np.ndarray]
    ) -> Iterator[tuple]:
        for index, margins in margins_by_fit.items():
            is_held_out = block["folds"] == fits[index].held_out_fold
            probs = fits[index].settings.probabilities(margins[is_held_out])
            labels = block["labels"][is_held_out]
            row_counts = block["lines"][is_held_out]
            yield index, labels.repeat(row_counts).tolist(), probs.repeat(
                row_counts
            ).tolist()

    def stage_scores(margins_rdd: RDD) -> DataFrame:
        scores_rdd = margins_rdd.flatMap(lambda entry: score_block(*entry))
        return stage_as_parquet(
            scores_rdd.toDF(f"fit int, {LABEL} array<int>, score array<double>")
        )

    if job.is_small:
        score_dfs = [stage_scores(job.margins_in_tasks())]
    else:
        score_dfs = []
        for fit_groups in job.sharing_passes():
            with job.margins_in_passes(fit_groups) as margins_rdd:
                score_dfs.append(stage_scores(margins_rdd))
    return reduce(DataFrame.union, score_dfs).select(
        "fit", F.inline(F.arrays_zip(LABEL, "score"))
    )


class _Progress(NamedTuple):
    """Training state sent to tasks: the frontier of the cached margins and the levels added since.

    A forest trained to cover several sub-forests (``parts``) has one row of margins for each.
    """

    fit: Fit
    cached: Frontier
    now: Frontier
    pending: tuple[Level, ...] = ()
    parts: tuple[ForestSettings, ...] = ()

    @property
    def finished_levels(self) -> tuple[Level, ...]:
        return self.pending[: len(self.pending) - self.now.step]

    def after(self, level: Level) -> Self:
        """Return the state advanced by one level."""
        return self._replace(now=self.now.after(level), pending=(*self.pending, level))

    def updated(self) -> Self:
        """Return the state after all completed rounds are applied to the cached margins."""
        cached = Frontier.at_round(self.fit.settings, self.now.number)
        return self._replace(
            cached=cached, pending=self.pending[len(self.finished_levels) :]
        )


@dataclass(frozen=True)
class _Job:
    """Binned training data and the specs of the models to train on it."""

    blocks: RDD
    bins: Bins
    fits: Sequence[Fit]
    first_margins: Sequence[float]
    lines: int
    is_small: bool

    @classmethod
    def of(cls, matrix: Matrix, fits: Sequence[Fit]) -> Self:
        (bin_count,) = {fit.settings.bins for fit in fits}
        fold = F.col("fold") if "fold" in matrix.rows.columns else F.lit(_NO_FOLD)
        point = matrix.encoder.point().alias("point")
        row_hash = F.hash("id").alias("lot")
        rows = matrix.rows.select(point, LABEL, fold.alias("fold"), row_hash)
        counts = rows.groupBy("fold", LABEL).count().collect()
        initial_margins = [
            fit.settings.first_margin(*_label_counts(counts, fit)) for fit in fits
        ]
        bins = _compute_quantile_bins(matrix, bin_count)
        get_checkpoint_dir(rows.sparkSession)
        num_rows = sum(size for *_, size in counts)
        binned_bytes = num_rows * 4 * (bins.features + 2)
        # Growing a tree takes about twice as much memory as the binned data.
        training_bytes = (
            2 * binned_bytes * max(fit.settings.trees_in(0) for fit in fits)
        )
        can_broadcast = binned_bytes <= broadcast_limit(rows.sparkSession)
        is_small = can_broadcast and training_bytes <= _MAX_TASK_BYTES
        blocks_df = _blocks(
            rows, num_rows, bins, any(fit.settings.draws_rows for fit in fits)
        )
        if not is_small and num_rows >= _MIN_SORTED_ROWS:
            blocks_df = _repartition_for_training(blocks_df, fits[:_MAX_SHARED_FITS])
        blocks_rdd = blocks_df.rdd.map(lambda row: pickle.loads(row.block))
        return cls(blocks_rdd, bins, fits, initial_margins, num_rows, is_small)

    def grow_in_tasks(self) -> RDD:
        """Train on broadcast data and return an RDD of models in the order of ``fits``."""

        def train_model(
            blocks: Sequence[Block], fold: int | None, model: TreeEnsemble
        ) -> Iterator:
            for level, gains in _grow_excluding_fold(blocks, fold, model):
                model.extend(level, gains)
            yield model

        work_items = [
            (fit.held_out_fold, self.seedling(index))
            for index, fit in enumerate(self.fits)
        ]
        return self._in_tasks(train_model, work_items)

    def margins_in_tasks(self) -> RDD:
        """Train on broadcast data and return an RDD of (held-out block, margins by fit index)."""
        work_items = []
        boosted_by_settings = defaultdict(list)
        for group in self._lineages():
            settings, fold = self.fits[group[0]]
            models = {index: self.seedling(index) for index in group}
            if isinstance(settings, ForestSettings):
                work_items.append((_forest_margins, fold, models))
            else:
                boosted_by_settings[settings] += [
                    (index, fold, model) for index, model in models.items()
                ]
        batch_size = max(1, _MAX_BATCHED_FIT_ROWS // self.lines)
        for fits in boosted_by_settings.values():
            work_items += [
                (_boosted_margins, fits[i:][:batch_size])
                for i in range(0, len(fits), batch_size)
            ]
        return self._in_tasks(
            lambda blocks, margin_func, *args: margin_func(blocks, *args), work_items
        )

    def grow_in_passes(self) -> list[TreeEnsemble]:
        """Train on partitioned data and return the models in the order of ``fits``."""
        models = {index: self.seedling(index) for index in range(len(self.fits))}
        with self._in_passes({index: self._start([index]) for index in models}, models):
            return list(models.values())

    def sharing_passes(self) -> Iterator[list[list[int]]]:
        """Yield batches of fit groups whose margins can be cached together."""
        batch = []
        # A batch takes as many passes as its longest fit, so batch fits of similar length.
        for group in sorted(self._lineages(), key=lambda g: -self._start(g).fit.passes):
            for start in range(0, len(group), _MAX_SHARED_FITS):
                indexes = group[start:][:_MAX_SHARED_FITS]
                if sum(map(len, batch)) + len(indexes) > _MAX_SHARED_FITS:
                    yield batch
                    batch = []
                batch.append(indexes)
        yield batch

    @contextmanager
    def margins_in_passes(self, fit_groups: Sequence[Sequence[int]]) -> Iterator[RDD]:
        """Yield an RDD of (block, margins by fit index), discarding trees once they are applied."""

        def key_by_fit(
            margins_by_group: Mapping[int, np.ndarray],
        ) -> dict[int, np.ndarray]:
            return {
                index: margins
                for group in fit_groups
                for index, margins in zip(
                    group, np.atleast_2d(margins_by_group[group[0]]), strict=True
                )
            }

        with self._in_passes(
            {group[0]: self._start(group) for group in fit_groups}, {}
        ) as margins_rdd:
            yield margins_rdd.mapValues(key_by_fit)

    def _lineages(self) -> list[list[int]]:
        """Group the indexes of fits that can share one forest. Other fits get their own group."""
        groups = defaultdict(list)
        num_features = len(self.bins.sizes)
        for index, (settings, fold) in enumerate(self.fits):
            is_forest = isinstance(settings, ForestSettings)
            groups[
                (fold, settings.lineage(num_features)) if is_forest else index
            ].append(index)
        return list(groups.values())

    def _start(self, group: Sequence[int]) -> _Progress:
        """Return the initial state of the single fit that covers every fit in ``group``."""
        fit, subforests = self.fits[group[0]], ()
        if len(group) > 1:
            subforests = tuple(self.fits[index].settings for index in group)
            fit = fit._replace(settings=ForestSettings.enclosing(subforests))
        roots = Frontier.at_round(fit.settings)
        return _Progress(fit, roots, roots, parts=subforests)

    @contextmanager
    def _in_passes(
        self, progress: dict[int, _Progress], models: Mapping[int, TreeEnsemble]
    ) -> Iterator[RDD]:
        """Run passes until all fits finish, then yield an RDD of blocks with their final margins.

        Any models supplied in ``models`` are extended in place with their trees.
        """
        sc, bins = self.blocks.context, self.bins
        initial_margins = {index: self.first_margins[index] for index in progress}
        state = self.blocks.map(lambda block: (block, initial_margins)).persist(
            _STORAGE_LEVEL
        )
        try:
            for pass_number in count(1):
                previous_state = state
                if pass_number % _PASSES_PER_UPDATE == 0:
                    state = state.map(
                        partial(
                            _update_margins, _broadcast_progress(sc, progress), bins
                        )
                    )
                    state.persist(_STORAGE_LEVEL)
                    progress = {
                        index: fit_state.updated()
                        for index, fit_state in progress.items()
                    }
                if pass_number % _PASSES_PER_CHECKPOINT == 0:
                    state.checkpoint()
                active = {
                    index: fit_state
                    for index, fit_state in progress.items()
                    if len(fit_state.now.depths)
                }
                for index, levels in _run_pass(state, active, bins).items():
                    for splits, values, gains in levels:
                        level = Level(splits, values)
                        if index in models:
                            models[index].extend(level, gains)
                        progress[index] = progress[index].after(level)
                if previous_state is not state:
                    previous_state.unpersist()
                if not any(
                    len(fit_state.now.depths) for fit_state in progress.values()
                ):
                    break
            yield state.map(
                partial(_update_margins, _broadcast_progress(sc, progress), bins)
            )
        finally:
            state.unpersist()

    def seedling(self, index: int) -> TreeEnsemble:
        """Create an empty ensemble for the fit at ``index``."""
        settings = self.fits[index].settings
        gains = np.zeros(len(self.bins.sizes))
        return TreeEnsemble(settings, self.bins, self.first_margins[index], [], gains)

    def _in_tasks(
        self, func: Callable[..., Iterator], work_items: Sequence[tuple]
    ) -> RDD:
        """Broadcast the blocks and flat-map ``func(blocks, *entry)`` over ``work_items``."""
        sc = self.blocks.context
        broadcast_blocks = sc.broadcast(self.blocks.collect())
        num_partitions = min(len(work_items), _TASKS_PER_CORE * sc.defaultParallelism)
        work_rdd = sc.parallelize(work_items, num_partitions)
        return work_rdd.flatMap(lambda entry: func(broadcast_blocks.value, *entry))


def _grow_levels(
    settings: TreeSettings,
    bins: Bins,
    entries: Iterable[tuple[Block, np.ndarray | float]],
) -> Iterator[tuple[Level, np.ndarray]]:
    """Train on all rows of the (block, initial margins) pairs, yielding each level and its gains."""
    frontier = Frontier.at_round(settings)
    growers = [
        Grower(frontier, bins, block, None, margins) for block, margins in entries
    ]
    while len(frontier.depths):
        step = Step(frontier, bins)
        level, gains = step.decide(reduce(operator.iadd, map(step.sums, growers)))
        yield level, gains
        frontier = frontier.after(level)
        for grower in growers:
            grower.follow(level, frontier)


def _grow_excluding_fold(
    blocks: Sequence[Block], fold: int | None, model: TreeEnsemble
) -> Iterator[tuple[Level, np.ndarray]]:
    if fold is not None:
        blocks = [_filter_block(block, block["folds"] != fold) for block in blocks]
    return _grow_levels(
        model.settings, model.bins, [(block, model.first_margin) for block in blocks]
    )


def _forest_margins(
    blocks: Sequence[Block], fold: int | None, models: Mapping[int, TreeEnsemble]
) -> Iterator[tuple[Block, dict[int, np.ndarray]]]:
    """Train one enclosing forest and yield the rows of ``fold`` with each sub-forest's margins."""
    subforests = [model.settings for model in models.values()]
    full_forest = replace(
        next(iter(models.values())), settings=ForestSettings.enclosing(subforests)
    )
    levels = [level for level, _ in _grow_excluding_fold(blocks, fold, full_forest)]
    for block in blocks:
        held_out = _filter_block(block, block["folds"] == fold)
        margins = pruned_margins(
            levels, subforests, full_forest.bins, held_out["codes"]
        )
        yield held_out, dict(zip(models, margins, strict=True))


def _boosted_margins(
    blocks: Sequence[Block], turns: Sequence[tuple[int, int | None, TreeEnsemble]]
) -> Iterator[tuple[Block, dict[int, np.ndarray]]]:
    """Batch-train boosted fits that differ only by fold, yielding held-out rows and margins."""
    indexes, folds, models = zip(*turns, strict=True)
    settings = BatchedBoosting(**asdict(models[0].settings), models=len(models))
    bins = models[0].bins
    initial_margins = np.array([model.first_margin for model in models])
    train_blocks = (
        _stack_model_rows(block, [block["folds"] != fold for fold in folds])
        for block in blocks
    )
    entries = ((block, initial_margins[block["roots"]]) for block in train_blocks)
    levels = [level for level, _ in _grow_levels(settings, bins, entries)]
    for block in blocks:
        rows = _stack_model_rows(block, [block["folds"] == fold for fold in folds])
        margins = add_leaves(
            initial_margins[rows["roots"]], levels, bins, rows["codes"], rows["roots"]
        )
        for root, index in enumerate(indexes):
            yield _filter_block(rows, rows["roots"] == root), {
                index: margins[rows["roots"] == root]
            }


def _stack_model_rows(block: Block, masks: Sequence[np.ndarray]) -> Block:
    """Concatenate the rows selected by each model's mask, storing the model index in ``roots``."""
    parts = [_filter_block(block, mask) for mask in masks]
    stacked = {
        name: np.concatenate([part[name] for part in parts], axis=-1) for name in block
    }
    roots = np.arange(len(parts), dtype=np.min_scalar_type(len(parts)))
    return stacked | {"roots": roots.repeat([len(part["lines"]) for part in parts])}


def _filter_block(block: Block, mask: np.ndarray) -> Block:
    input_row_mask = mask.repeat(block["lines"])
    return {
        name: values.compress(input_row_mask if name == "lots" else mask, axis=-1)
        for name, values in block.items()
    }


def _run_pass(state: RDD, active: Mapping[int, _Progress], bins: Bins) -> dict:
    """Compute the splits, values and gains for the next one or two levels of each active fit."""
    progress_broadcast = _broadcast_progress(state.context, active)
    frontiers = {index: progress.now for index, progress in active.items()}

    def select_splits(keyed_histogram: tuple[int, np.ndarray]) -> tuple:
        index, histogram = keyed_histogram
        step = Step(frontiers[index], bins, with_leaves=True)
        level, gains = step.decide(histogram)
        levels = [(*level, gains)]
        if leaves := step.leaves_below(level, histogram):
            levels.append((*leaves, np.zeros_like(gains)))
        return index, levels

    def estimate_max_entries(frontier: Frontier) -> float:
        num_parents = np.count_nonzero(frontier.depths < frontier.settings.max_depth)
        return (2 * len(frontier.depths) + bins.count * num_parents) * (
            1.5 if frontier.is_last_split else 1
        )

    histograms = state.mapPartitions(partial(_sum_partition, progress_broadcast, bins))
    entries_per_partition = sum(map(estimate_max_entries, frontiers.values()))
    try:
        if state.getNumPartitions() * entries_per_partition <= _MAX_COLLECTED_SUMS:
            return dict(
                map(select_splits, histograms.reduceByKeyLocally(operator.add).items())
            )
        return (
            _sum_by_key(histograms, min(len(active), state.getNumPartitions()))
            .map(select_splits)
            .collectAsMap()
        )
    finally:
        progress_broadcast.destroy()


def _broadcast_progress(
    sc: SparkContext, progress: Mapping[int, _Progress]
) -> Broadcast:
    """Broadcast training state with its class definitions, so executors need not install them."""
    return sc.broadcast(cloudpickle.dumps(progress))


def _sum_by_key(rdd: RDD, num_partitions: int) -> RDD:
    """Sum values by key, using two-stage aggregation above ``_MAX_FAN_IN`` input partitions."""
    num_groups = math.ceil(rdd.getNumPartitions() / _MAX_FAN_IN)
    if num_groups > 1:
        salted = rdd.mapPartitionsWithIndex(
            lambda partition_id, items: (
                ((key, partition_id % num_groups), value) for key, value in items
            )
        )
        partial_sums = salted.reduceByKey(operator.add, num_partitions * num_groups)
        rdd = partial_sums.map(lambda item: (item[0][0], item[1]))
    return rdd.reduceByKey(operator.add, num_partitions)


def _current_margins(
    progress: _Progress, bins: Bins, block: Block, cached
) -> np.ndarray:
    if progress.parts:
        levels = progress.finished_levels
        first_round = progress.cached.number
        return cached + pruned_margins(
            levels, progress.parts, bins, block["codes"], first_round
        )
    margins = np.full(len(block["labels"]), cached, float)
    return add_leaves(margins, progress.finished_levels, bins, block["codes"])


def _update_margins(progress: Broadcast, bins: Bins, entry: tuple[Block, dict]):
    block, cached = entry
    return block, {
        index: _current_margins(fit_state, bins, block, cached[index])
        for index, fit_state in pickle.loads(progress.value).items()
    }


def _sum_partition(
    shared: Broadcast, bins: Bins, entries: Iterable[tuple[Block, dict]]
):
    """Aggregate one partition into a histogram for each active fit."""
    active = pickle.loads(shared.value)
    steps = {
        index: Step(fit_state.now, bins, with_leaves=True)
        for index, fit_state in active.items()
    }
    histograms = {}
    for block, cached in entries:
        for index, fit_state in active.items():
            fit, frontier, _, pending_levels, _ = fit_state.updated()
            margins = 0.0
            if fit.settings.learns_from_margins:
                margins = _current_margins(fit_state, bins, block, cached[index])
            grower = Grower(frontier, bins, block, fit.held_out_fold, margins)
            for level in pending_levels:
                frontier = frontier.after(level)
                grower.follow(level, frontier)
            histograms[index] = histograms.get(index, 0) + steps[index].sums(grower)
    return histograms.items()


def _compute_quantile_bins(matrix: Matrix, max_bins: int) -> Bins:
    """Compute approximately equal-frequency bins for each numeric feature."""
    probs = [i / max_bins for i in range(1, max_bins)]
    numeric_df = matrix.rows.select(matrix.encoder.numbers())
    quantiles = numeric_df.approxQuantile(numeric_df.columns, probs, 0.1 / max_bins)
    return Bins(
        matrix.encoder.indicator_counts, [sorted(set(edges)) for edges in quantiles]
    )


def _label_counts(counts: Sequence[tuple[int, int, int]], fit: Fit) -> list[int]:
    """Count the negative (kept) and positive (returned) training rows of ``fit``."""
    train_counts = [
        (label, size) for fold, label, size in counts if fold != fit.held_out_fold
    ]
    if not train_counts:
        raise ValueError("There are no labelled rows to fit on")
    return [
        sum(size for label, size in train_counts if label == target)
        for target in (0, 1)
    ]


def _blocks(
    rows: DataFrame, num_rows: int, bins: Bins, include_row_hashes: bool
) -> DataFrame:
    """Bin rows in Arrow batches and pack them into pickled blocks, dropping raw feature values."""
    key_dtype = np.dtype(
        [
            ("codes", bins.code_type, (bins.features,)),
            ("labels", np.int8),
            ("folds", np.int16),
        ]
    )
    key_arrow_type = pa.binary(key_dtype.itemsize)

    def bin_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = np.empty(len(batch), key_dtype)
            keys["codes"] = bins.encode(coordinates(batch["point"])).T
            keys["labels"], keys["folds"] = (
                batch[LABEL].to_numpy(),
                batch["fold"].to_numpy(),
            )
            packed = pa.Array.from_buffers(
                key_arrow_type, len(keys), [None, pa.py_buffer(keys)]
            )
            to_single_row = partial(pa.ListArray.from_arrays, [0, len(keys)])
            columns = {"key": packed.cast(pa.binary()), "lot": batch["lot"]}
            yield pa.record_batch(
                {name: to_single_row(values) for name, values in columns.items()}
            )

    def build_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch(batches):
            packed = table["key"].cast(key_arrow_type).combine_chunks()
            keys = np.frombuffer(packed.buffers()[1], key_dtype)[packed.offset :][
                : len(packed)
            ]
            row_hashes = (
                table["lot"].to_numpy().astype(np.uint32)
                if include_row_hashes
                else None
            )
            for block in _merge_runs(keys, row_hashes):
                yield pa.record_batch({"block": [pickle.dumps(block)]})

    binned_df = rows.mapInArrow(bin_batches, "key array<binary>, lot array<int>")
    should_sort = num_rows >= _MIN_SORTED_ROWS
    # Range partitioning rescans the keys to sample boundaries, which is cheap from a checkpoint.
    keyed_df = (checkpoint(binned_df) if should_sort else binned_df).select(
        F.inline(F.arrays_zip("key", "lot"))
    )
    if should_sort:
        num_partitions = _task_count(
            rows, num_rows / BLOCK_LINES, num_rows / _MAX_SORTED_TASK_ROWS
        )
        # Including the row hash lets a hot key span multiple partitions, which avoids skew.
        keyed_df = keyed_df.repartitionByRange(
            num_partitions, "key", "lot"
        ).sortWithinPartitions("key")
    return keyed_df.mapInArrow(build_blocks, "block binary")


def _merge_runs(keys: np.ndarray, lots: np.ndarray | None) -> Iterator[Block]:
    """Run-length encode ``keys`` into evenly sized blocks with one weighted row per run."""
    bounds = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    num_runs = len(bounds) - 1
    for start, end in pairwise(
        np.linspace(0, num_runs, math.ceil(num_runs / BLOCK_ROWS) + 1, dtype=int)
    ):
        block = {name: keys[name][bounds[start:end]] for name in keys.dtype.names}
        block["codes"] = np.ascontiguousarray(block["codes"].T)
        block["lines"] = np.diff(bounds[start : end + 1]).astype(np.int32)
        if lots is not None:
            block["lots"] = lots[bounds[start] : bounds[end]]
        yield block


def _repartition_for_training(blocks: DataFrame, fits: Sequence[Fit]) -> DataFrame:
    """Repartition the blocks so that a pass usually runs in a single wave of tasks."""
    checkpointed_df = checkpoint(
        blocks.withColumn("number", F.monotonically_increasing_id())
    )
    num_blocks = checkpointed_df.count()
    num_trees = sum(fit.settings.trees_in(0) for fit in fits)
    num_partitions = _task_count(
        checkpointed_df,
        num_blocks * num_trees / _MIN_TASK_BLOCKS,
        num_blocks / _MAX_TASK_BLOCKS,
    )
    # Each pass waits for its largest partition, and a plain repartition is uneven on so few rows.
    return checkpointed_df.repartitionByRange(min(num_partitions, num_blocks), "number")


def _task_count(df: DataFrame, max_useful: float, needed: float) -> int:
    """Return a task count of one per core, capped at ``max_useful`` but at least ``needed``."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    return math.ceil(max(min(cores, max_useful), needed))


def _rebatch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup record batches into tables of ``BLOCK_LINES`` rows. The last may be shorter."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) > BLOCK_LINES:
            yield table[:BLOCK_LINES]
            table = table[BLOCK_LINES:]
        buffered = table.to_batches()
    if buffered:
        yield pa.Table.from_batches(buffered)
