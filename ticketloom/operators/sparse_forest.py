"""A random forest trainer that reads only non-zero features and returns a standard MLlib model.

MLlib's trainer densifies every row, which takes 20 kB for 5,000 terms. This trainer builds the same kind of trees:
each uses a Poisson bootstrap of all rows, Gini gain, and sqrt(number of features) candidates per node. All trees are
trained together, one level per pass. Tasks build partial histograms of their rows, which are then merged by tree.
"""

import json
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unwrap_udt

from ticketloom.functions.vectors import from_matrix, list_lengths, unflatten, to_matrix
from ticketloom.scaling.partial_sums import PartialSums
from ticketloom.scaling.storage import materialize, new_scratch_path, scratch_scope

_QUANTIZATION_STEPS = 255
_ROWS_PER_BLOCK = 200_000
_NODES_PER_PASS = 65_536
# Maps 16 random bits to a Poisson(1) count: how often a row appears in a tree's bootstrap sample.
_POISSON_TABLE = np.searchsorted(
    np.cumsum([2**16 / math.e / math.factorial(n) for n in range(12)]),
    np.arange(2**16) + 0.5,
)
_BOOTSTRAP_COUNT_BITS = 4
# A row's `slot` identifies its node in a tree. A left child inherits its parent's slot, so rows without the split
# feature need no update.
_NODE_DTYPE = np.dtype(
    [
        (name, "<i4")
        for name in ("tree", "id", "slot", "depth", "feature", "step", "left")
    ]
)


class SparseForest(NamedTuple):
    """An MLlib `model`, with its splits per pass (`moves`) and class probabilities by tree and slot (`shares`)."""

    model: RandomForestClassificationModel
    moves: list[np.ndarray]
    shares: np.ndarray

    def transform(self, rows: DataFrame) -> DataFrame:
        """Replace the sparse `features` with a `prediction`, evaluating only splits on each row's non-zero features."""
        splits_by_pass = self.moves
        leaf_probabilities = self.shares
        width = self.model.numFeatures
        passthrough_columns = rows.drop("features").columns

        def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for table in _coalesce_batches(batches):
                vectors = table["features"].combine_chunks()
                features, values = (
                    vectors.field(name).flatten().to_numpy()
                    for name in ("indices", "values")
                )
                steps = np.searchsorted(
                    np.arange(_QUANTIZATION_STEPS) / _QUANTIZATION_STEPS, values
                )
                entries = unflatten(
                    features.astype(np.int64) << 8 | steps,
                    list_lengths(vectors.field("values")),
                )
                leaf_slots = _RowBlock(
                    entries, width, len(leaf_probabilities), splits_by_pass
                ).slots.T
                votes = sum(
                    tree_probabilities.take(slots, axis=0)
                    for tree_probabilities, slots in zip(leaf_probabilities, leaf_slots)
                )
                predictions = pa.array(votes.argmax(axis=1).astype(float))
                yield from table.select(passthrough_columns).append_column(
                    "prediction", predictions
                ).to_batches()

        schema = f"{rows.select(passthrough_columns).schema.toNullable().toDDL()}, prediction double"
        return rows.withColumn("features", unwrap_udt("features")).mapInArrow(
            predict, schema
        )


def fit_sparse_forest(
    estimator: RandomForestClassifier, train_df: DataFrame, class_weights: list[float]
) -> RandomForestClassificationModel:
    """Fit a forest on sparse `features` in [0, 1], a `label` and a random sampling key `lot`.

    The result does not depend on how the input is partitioned.
    """
    return train_forest(estimator, train_df, class_weights).model


def train_forest(
    estimator: RandomForestClassifier, train_df: DataFrame, class_weights: list[float]
) -> SparseForest:
    """Fit a forest like `fit_sparse_forest`, but return a `SparseForest` that also supports batch prediction."""
    spark = train_df.sparkSession
    weights = np.array(class_weights)
    num_trees = estimator.getNumTrees()
    num_bins = min(estimator.getMaxBins(), _QUANTIZATION_STEPS + 1)
    rng = np.random.default_rng(estimator.getSeed() % 2**64)
    width = train_df.first()["features"].size
    salts = rng.integers(2**64, size=num_trees, dtype=np.uint64) | np.uint64(1)

    with scratch_scope(spark):
        unwrapped_df = train_df.select(
            "lot", "label", unwrap_udt("features").alias("x")
        ).select("lot", "label", "x.*")
        quantized_df = materialize(
            unwrapped_df.mapInArrow(
                _quantize_features, "lot bigint, label int, entries array<bigint>"
            )
        )
        bin_lookup, class_counts = _survey(
            PartialSums(quantized_df), width, num_bins, salts, len(weights)
        )
        nodes, splits_by_pass, next_node = np.zeros(num_trees, _NODE_DTYPE), [], 0
        nodes["tree"] = np.arange(num_trees)
        while True:
            is_splittable = (nodes["depth"] < estimator.getMaxDepth()) & (
                np.count_nonzero(class_counts, axis=1) > 1
            )
            if not len(
                frontier := next_node
                + np.flatnonzero(is_splittable[next_node:])[:_NODES_PER_PASS]
            ):
                model = _to_mllib_model(
                    spark, estimator, nodes, class_counts, weights, width
                )
                return SparseForest(
                    model,
                    splits_by_pass,
                    _leaf_probabilities(nodes, class_counts * weights),
                )
            feature_subsets = [
                rng.choice(width, math.ceil(math.sqrt(width)), replace=False)
                for _ in frontier
            ]
            candidates = np.array(feature_subsets, np.min_scalar_type(width))
            splits = _find_best_splits(
                quantized_df,
                splits_by_pass,
                nodes[frontier],
                class_counts[frontier],
                candidates,
                bin_lookup,
                salts,
                weights,
            )
            parents, next_node = frontier[splits["node"].to_numpy()], frontier[-1] + 1
            nodes = _apply_splits(nodes, parents, splits)
            right_counts = to_matrix(splits["right"].combine_chunks(), len(weights))
            class_counts = np.vstack(
                [class_counts, class_counts[parents] - right_counts, right_counts]
            )
            splits_by_pass.append(np.sort(nodes[parents], order="feature"))


def _leaf_probabilities(nodes: np.ndarray, weighted_counts: np.ndarray) -> np.ndarray:
    leaves = nodes[nodes["left"] == 0]
    weighted_counts = weighted_counts[nodes["left"] == 0]
    probabilities = np.zeros(
        (leaves["tree"].max() + 1, leaves["slot"].max() + 1, weighted_counts.shape[1])
    )
    probabilities[leaves["tree"], leaves["slot"]] = weighted_counts / np.maximum(
        weighted_counts.sum(axis=1, keepdims=True), 1e-300
    )
    return probabilities


def _quantize_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pack each feature index and value into one integer, whose low byte is the quantization step, rounded up."""
    for batch in batches:
        features, values = (
            batch[name].flatten().to_numpy() for name in ("indices", "values")
        )
        entries = features.astype(np.int64) << 8 | np.ceil(
            values * _QUANTIZATION_STEPS
        ).clip(0, _QUANTIZATION_STEPS).astype(np.int64)
        yield batch.select(["lot", "label"]).append_column(
            "entries", unflatten(entries, list_lengths(batch["values"]))
        )


def _bootstrap_counts(sampling_keys: np.ndarray, salts: np.ndarray) -> np.ndarray:
    return _POISSON_TABLE[
        (sampling_keys.view(np.uint64) * salts >> np.uint64(48)).view(np.int64)
    ]


def _survey(
    aggregator: PartialSums,
    width: int,
    num_bins: int,
    salts: np.ndarray,
    num_classes: int,
) -> tuple[np.ndarray, ...]:
    """Return a (feature, step) to bin lookup, from quantiles of non-zero values, and bootstrap class counts per tree."""

    def accumulate(sums: np.ndarray, batch: pa.RecordBatch) -> None:
        np.add.at(sums, batch["entries"].flatten().to_numpy(), 1.0)
        class_counts = (
            _bootstrap_counts(batch["lot"].to_numpy(), salts[:, None])
            @ np.eye(num_classes)[batch["label"].to_numpy()]
        )
        sums[width << 8 :] += class_counts.ravel()

    step_counts, class_counts = np.split(
        aggregator.run(((width << 8) + len(salts) * num_classes,), accumulate),
        [width << 8],
    )
    step_counts = step_counts.reshape(width, -1)[:, 1:]
    quantiles = (step_counts.cumsum(axis=1) - step_counts) / (
        step_counts.sum(axis=1, keepdims=True) + 1
    )
    return np.pad(1 + quantiles * (num_bins - 1), [(0, 0), (1, 0)]).astype(
        np.uint8
    ), class_counts.reshape(-1, num_classes)


class _RowBlock:
    """A block of quantized rows indexed by feature. `slots` holds each row's node per tree after the given splits."""

    def __init__(
        self,
        rows: pa.Array,
        width: int,
        num_trees: int,
        splits_by_pass: list[np.ndarray],
    ):
        entries = pc.list_flatten(rows).to_numpy()
        order = np.argsort(
            (entries >> 8).astype(np.min_scalar_type(width)), kind="stable"
        )
        self._rows = np.repeat(np.arange(len(rows)), list_lengths(rows))[order]
        self._steps = entries.astype(np.uint8)[order]
        self._starts = np.append(0, np.bincount(entries >> 8, minlength=width).cumsum())
        max_slot = max(
            (splits["left"].max(initial=0) + 1 for splits in splits_by_pass), default=0
        )
        # Applying splits reads a few trees for many rows, while building histograms reads most trees for each row.
        # Use column-major layout for the former, then convert to row-major for the latter.
        self.slots = np.zeros((num_trees, len(rows)), np.min_scalar_type(max_slot)).T
        for splits in splits_by_pass:
            features, offsets = np.unique(splits["feature"], return_index=True)
            for feature, feature_splits in zip(features, np.split(splits, offsets[1:])):
                tree_ids = feature_splits["tree"].astype(np.int64)
                thresholds = feature_splits["step"]
                right_slots = feature_splits["left"] + 1
                for node_indices, row_indices, steps in self.members(
                    feature, tree_ids, feature_splits["slot"]
                ):
                    right_indices = np.flatnonzero(
                        steps > thresholds.take(node_indices)
                    )
                    node_indices = node_indices.take(right_indices)
                    self.slots.T.put(
                        tree_ids.take(node_indices) * len(rows)
                        + row_indices.take(right_indices),
                        right_slots.take(node_indices),
                    )
        self.slots = np.ascontiguousarray(self.slots)

    def members(
        self, feature: int, tree_ids: np.ndarray, slots: np.ndarray
    ) -> Iterator[tuple[np.ndarray, ...]]:
        """Yield chunks of (node indices, row indices, steps) for the rows in the given nodes that have `feature`."""
        start, stop = self._starts[feature : feature + 2]
        slots = slots.astype(self.slots.dtype)[:, None]
        chunk_size = max(1, 2**17 // max(len(tree_ids), 32))
        for offset in range(start, stop, chunk_size):
            rows = self._rows[offset : min(offset + chunk_size, stop)]
            if self.slots.flags.c_contiguous:
                row_slots = self.slots.take(rows, axis=0).T[tree_ids]
            else:
                row_slots = self.slots.T.take(
                    tree_ids[:, None] * len(self.slots) + rows
                )
            matches = np.flatnonzero(row_slots == slots)
            node_indices = matches // len(rows)
            positions = matches - node_indices * len(rows)
            yield node_indices, rows.take(positions), self._steps[offset:].take(
                positions
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _sum_by_cell(
    cells: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct cells and their summed counts. `cells` must be sorted in ascending order."""
    offsets = np.flatnonzero(np.diff(cells, prepend=-1))
    return cells[offsets], np.add.reduceat(counts, offsets)


def _weighted_purity(weighted_counts: np.ndarray) -> np.ndarray:
    """Return each node's total weight multiplied by (1 - Gini impurity)."""
    return (weighted_counts**2).sum(axis=1) / np.maximum(
        weighted_counts.sum(axis=1), 1e-300
    )


def _find_best_splits(
    rows: DataFrame,
    splits_by_pass: list[np.ndarray],
    nodes: np.ndarray,
    class_counts: np.ndarray,
    candidates: np.ndarray,
    bin_lookup: np.ndarray,
    salts: np.ndarray,
    class_weights: np.ndarray,
) -> pa.Table:
    """Find the best split of each node in one pass over the data.

    Returns the `feature`, threshold `step` and `right` child class counts for each `node` with a positive gain.
    """
    tree_order = np.argsort(nodes["tree"], kind="stable")
    tree_ids, slots, class_counts, candidates = (
        array[tree_order]
        for array in (nodes["tree"], nodes["slot"], class_counts, candidates)
    )
    # A histogram cell encodes (node, candidate feature, bin, class) as one integer. Only non-empty cells are shuffled.
    num_candidates = candidates.shape[1]
    num_bins = int(bin_lookup.max()) + 1
    num_classes = len(class_weights)
    tree_cell_offsets = (
        np.searchsorted(tree_ids, np.arange(len(salts) + 1))
        * num_candidates
        * num_bins
        * num_classes
    )

    def build_histograms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        order = np.argsort(candidates.ravel(), kind="stable")
        feature_counts = np.bincount(candidates.ravel())
        candidates_by_feature = [
            (feature, ids)
            for feature, ids in enumerate(np.split(order, feature_counts.cumsum()))
            if len(ids)
        ]
        for table in _coalesce_batches(batches):
            block = _RowBlock(
                table["entries"], len(bin_lookup), len(salts), splits_by_pass
            )
            packed_counts = [np.zeros(0, np.int64)]
            sampling_keys = table["lot"].to_numpy()
            labels = table["label"].to_numpy()
            for feature, candidate_ids in candidates_by_feature:
                candidate_trees = tree_ids[candidate_ids // num_candidates]
                for positions, row_indices, steps in block.members(
                    feature, candidate_trees, slots[candidate_ids // num_candidates]
                ):
                    counts = _bootstrap_counts(
                        sampling_keys[row_indices], salts[candidate_trees][positions]
                    )
                    cells = (
                        candidate_ids[positions] * num_bins + bin_lookup[feature][steps]
                    ) * num_classes + labels[row_indices]
                    packed_counts.append(
                        (cells << _BOOTSTRAP_COUNT_BITS | counts).compress(counts > 0)
                    )
            packed_counts = np.concatenate(packed_counts)
            packed_counts.sort()
            cells, counts = _sum_by_cell(
                packed_counts >> _BOOTSTRAP_COUNT_BITS,
                packed_counts & 2**_BOOTSTRAP_COUNT_BITS - 1,
            )
            offsets = np.searchsorted(cells, tree_cell_offsets)
            nonempty_trees = np.flatnonzero(np.diff(offsets))
            histograms = [
                _compress_histogram(cells[start:stop], counts[start:stop])
                for start, stop in zip(
                    offsets[nonempty_trees], offsets[nonempty_trees + 1]
                )
            ]
            columns = [
                nonempty_trees,
                np.diff(offsets)[nonempty_trees],
                pa.array(histograms, pa.binary()),
            ]
            yield pa.record_batch(columns, ["tree", "cells", "tally"])

    def select_splits(histograms: pa.Table) -> pa.Table:
        cells, counts = np.hstack(
            list(
                map(
                    _decompress_histogram,
                    histograms["tally"].to_pylist(),
                    histograms["cells"].to_pylist(),
                )
            )
        )
        order = np.argsort(cells, kind="stable")
        cells, counts = _sum_by_cell(cells[order], counts[order])
        split_ids, bin_counts = _sum_by_cell(
            cells // num_classes,
            counts[:, None] * np.eye(num_classes)[cells % num_classes],
        )
        candidate_ids = split_ids // num_bins
        cumulative_counts = bin_counts.cumsum(axis=0)
        right_counts = (
            cumulative_counts[
                np.searchsorted(candidate_ids, candidate_ids, "right") - 1
            ]
            - cumulative_counts
            + bin_counts
        )
        node_indices = candidate_ids // num_candidates
        parent_weights = class_counts[node_indices] * class_weights
        gains = (
            _weighted_purity(right_counts * class_weights)
            + _weighted_purity(
                (class_counts[node_indices] - right_counts) * class_weights
            )
            - _weighted_purity(parent_weights)
        ) / parent_weights.sum(1)
        best_gains = np.full(len(tree_ids), 1e-12)
        np.maximum.at(best_gains, node_indices, gains)
        best_indices = np.flatnonzero(gains == best_gains[node_indices])
        best_indices = best_indices[
            np.unique(node_indices[best_indices], return_index=True)[1]
        ]
        features = candidates.ravel()[candidate_ids[best_indices]].astype(np.int64)
        steps = (bin_lookup[features] < split_ids[best_indices, None] % num_bins).sum(
            axis=1
        ) - 1
        columns = [
            tree_order[node_indices[best_indices]],
            features,
            steps,
            from_matrix(right_counts[best_indices]),
        ]
        return pa.table(columns, ["node", "feature", "step", "right"])

    histograms_df = rows.mapInArrow(
        build_histograms, "tree bigint, cells bigint, tally binary"
    )
    grouped_by_tree = histograms_df.repartition(
        rows.sparkSession.sparkContext.defaultParallelism, "tree"
    ).groupBy("tree")
    splits_df = grouped_by_tree.applyInArrow(
        select_splits, "node bigint, feature bigint, step bigint, right array<double>"
    )
    return splits_df.toArrow().sort_by("node")


def _compress_histogram(cells: np.ndarray, counts: np.ndarray) -> bytes:
    return pa.compress(
        np.append(np.diff(cells, prepend=0), counts), "zstd", asbytes=True
    )


def _decompress_histogram(tally: bytes, cells: int) -> np.ndarray:
    deltas, counts = np.frombuffer(
        pa.decompress(tally, 16 * cells, "zstd"), np.int64
    ).reshape(2, -1)
    return np.stack([deltas.cumsum(), counts])


def _apply_splits(
    nodes: np.ndarray, parents: np.ndarray, splits: pa.Table
) -> np.ndarray:
    """Return a copy of `nodes` with the parents' splits set, followed by all left children, then all right children."""
    nodes, tree_sizes = nodes.copy(), np.bincount(nodes["tree"])
    nodes["feature"][parents], nodes["step"][parents] = (
        splits["feature"].to_numpy(),
        splits["step"].to_numpy(),
    )
    for parent, tree_id in zip(parents, nodes["tree"][parents]):
        nodes["left"][parent] = tree_sizes[tree_id]
        tree_sizes[tree_id] += 2
    parent_nodes = nodes[parents]
    children = np.zeros((2, len(parents)), _NODE_DTYPE)
    children["tree"], children["depth"] = (
        parent_nodes["tree"],
        parent_nodes["depth"] + 1,
    )
    children["id"], children["slot"] = [
        parent_nodes["left"],
        parent_nodes["left"] + 1,
    ], [parent_nodes["slot"], parent_nodes["left"] + 1]
    return np.concatenate([nodes, *children])


def _to_mllib_model(
    spark: SparkSession,
    estimator: RandomForestClassifier,
    nodes: np.ndarray,
    class_counts: np.ndarray,
    class_weights: np.ndarray,
    width: int,
) -> RandomForestClassificationModel:
    """Write the trees in MLlib's persistence format and load them back, as MLlib has no other way to import trees."""
    order = np.lexsort([nodes["id"], nodes["tree"]])
    nodes = nodes[order]
    class_counts = class_counts[order]
    weighted_counts = class_counts * class_weights
    is_split = nodes["left"] > 0
    total_weights = np.maximum(weighted_counts.sum(axis=1), 1e-300)
    purity = _weighted_purity(weighted_counts)
    left_indices = np.arange(len(nodes)) - nodes["id"] + nodes["left"]

    def mask_leaves(values: np.ndarray) -> np.ndarray:
        return np.where(is_split, values, -1)

    split_data = {
        "featureIndex": mask_leaves(nodes["feature"]),
        "leftCategoriesOrThreshold": unflatten(
            pa.array(nodes["step"][is_split] / _QUANTIZATION_STEPS), is_split
        ),
        "numCategories": np.full(len(nodes), -1, np.int32),
    }
    node_data = {
        "id": nodes["id"].copy(),
        "prediction": weighted_counts.argmax(axis=1).astype(float),
        "impurity": 1 - purity / total_weights,
        "impurityStats": from_matrix(weighted_counts),
        "rawCount": class_counts.sum(axis=1).astype(np.int64),
        "gain": mask_leaves(
            (purity[left_indices] + purity[left_indices + is_split] - purity)
            / total_weights
        ),
        "leftChild": mask_leaves(nodes["left"]),
        "rightChild": mask_leaves(nodes["left"] + 1),
        "split": pa.record_batch(split_data).to_struct_array(),
    }

    def build_metadata(class_name: str, params: dict, **dimensions: int) -> str:
        header = {
            "class": f"org.apache.spark.ml.classification.{class_name}",
            "sparkVersion": spark.version,
            "timestamp": 0,
        }
        return json.dumps(
            {
                **header,
                "uid": estimator.uid,
                "paramMap": params,
                "defaultParamMap": {},
                **dimensions,
            }
        )

    num_trees = estimator.getNumTrees()
    path = new_scratch_path(spark)
    tree_estimator = DecisionTreeClassifier()
    forest_params = {
        param.name: value for param, value in estimator.extractParamMap().items()
    }
    tree_metadata = build_metadata(
        "DecisionTreeClassificationModel",
        {
            name: forest_params[name]
            for name in filter(tree_estimator.hasParam, forest_params)
        },
    )
    dimensions = {
        "numFeatures": width,
        "numClasses": len(class_weights),
        "numTrees": num_trees,
    }
    tables = {
        "data": {
            "treeID": nodes["tree"].copy(),
            "nodeData": pa.record_batch(node_data).to_struct_array(),
        },
        "treesMetadata": {
            "treeID": np.int32(range(num_trees)),
            "metadata": [tree_metadata] * num_trees,
            "weights": [1.0] * num_trees,
        },
        "metadata": {
            "value": [
                build_metadata(
                    "RandomForestClassificationModel", forest_params, **dimensions
                )
            ]
        },
    }
    for name, columns in tables.items():
        df = spark.createDataFrame(pa.table(columns)).coalesce(1)
        df.write.save(f"{path}/{name}", "text" if name == "metadata" else "parquet")
    return RandomForestClassificationModel.load(path)
