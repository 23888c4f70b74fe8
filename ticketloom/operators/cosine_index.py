"""An exact cosine similarity index that prunes candidates using the triangle inequality.

Each point is assigned to its nearest pivot, and a pivot's points are bucketed into cells by their angle to it. Cells
are packed into blocks, and a block that holds one oversized cell is split into tiles. Within a tile, near-duplicate
points are grouped into a ball.

A query is compared only with the tiles that have a cell within its range. Within a tile, pairs of balls that are fully
in or fully out of range are resolved from their centroids, and only the remaining pairs are compared point by point.
Sparse vectors use an inverted index on their nonzero dimensions instead. The cost therefore depends on how clustered
the data is: for uncorrelated vectors, neither this nor any other exact method can prune anything.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    acos,
    col,
    explode,
    get,
    greatest,
    least,
    lit,
    pi,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from ticketloom.functions.arrays import typed_literal
from ticketloom.functions.batches import batch_udf
from ticketloom.functions.vectors import (
    Entries,
    NearestNeighbourIndex,
    chunk_slices,
    argmax_with_score,
    unflatten,
    to_matrix,
    normalize_rows,
    vector_chunk_slices,
)
from ticketloom.operators.sparse_cosines import count_sparse_neighbors
from ticketloom.scaling.ranking import first_per_key
from ticketloom.scaling.storage import materialize

TILE_POINTS = 2_048
MAX_PIVOTS = 4_096
SAMPLE_PER_PIVOT = 8

# Angular boundaries between a pivot's cells, so that outliers do not widen the cell of its closest points.
_RING_ANGLES = np.radians([30, 60])
_BALL_COSINE = 0.95
_QUERY_TILES_PER_TASK = 4
_BALL_BATCH_SIZE = 16
_BUNDLE_BYTES = 12 * 2**20
_ROW_OVERHEAD_BYTES = 48
_SPARSE_DENSITY_THRESHOLD = 1 / 8
# Safety margin for the pruning bounds, much larger than their floating-point error.
_TOLERANCE = 1e-4


@dataclass(frozen=True, eq=False)
class CosineIndex:
    """Holds the materialized `points`, unit-length `pivots`, cell-to-block mapping and tile count per block.

    An exact count task loads one bundle of about `bundle_points` indexed points and one of about as many queries.
    """

    points: DataFrame
    pivots: np.ndarray
    blocks: np.ndarray
    tiles: np.ndarray
    tile_points: int
    bundle_points: int

    @classmethod
    def build(
        cls,
        points: DataFrame,
        tile_points: int = TILE_POINTS,
        query_flag_col: str | None = None,
    ) -> "CosineIndex":
        """Build an index from a materialized DataFrame of unique integer `key`, `embedding`, `weight` and `near`.

        A point represents `weight` rows and is a neighbor of any vector whose cosine similarity to it is at least
        its `near` threshold. Indexed points keep their columns and gain several more, including `rows`: the total
        weight of their neighbors in the same tile. Pivots are selected from a bounded, hash-based sample; they affect
        performance but never results. If `query_flag_col` names a boolean column, `rows` is computed only for the
        points where it is true.
        """
        num_points = points.count()
        num_pivots = min(math.isqrt(num_points), MAX_PIVOTS)
        key_hash = xxhash64("key")
        # Pre-filter by hash so that tasks send only the rows likely to end up in the sample.
        candidates = points.filter(
            (key_hash / 2.0**64 + 0.5) * num_points <= 2 * SAMPLE_PER_PIVOT * num_pivots
        )
        sample = (
            candidates.orderBy(key_hash)
            .limit(SAMPLE_PER_PIVOT * num_pivots)
            .select("embedding")
            .toArrow()
        )
        pivots = _select_farthest_points(normalize_embeddings(sample), num_pivots)
        bundle_points = math.ceil(
            _BUNDLE_BYTES / (sample.nbytes / max(len(sample), 1) + _ROW_OVERHEAD_BYTES)
        )
        pivot_index = NearestNeighbourIndex(pivots)

        @batch_udf("cell int, angle double")
        def assign_cells(embeddings: pa.Array) -> pa.Array:
            vectors = (
                Entries.of(embeddings[chunk], pivots.shape[1])
                for chunk in vector_chunk_slices(embeddings)
            )
            pivot_ids, cosines = map(
                np.concatenate, zip(*map(pivot_index.nearest, vectors))
            )
            cells = (
                np.searchsorted(_RING_ANGLES + _TOLERANCE, _cosines_to_angles(cosines))
                * len(pivots)
                + pivot_ids
            )
            return pa.StructArray.from_arrays(
                [cells.astype(np.int32), _cosines_to_angles(cosines)], ["cell", "angle"]
            )

        typed = points.withColumns(
            {name: col(name).cast("bigint") for name in ("key", "weight")}
        )
        with_cells = typed.withColumn("_place", assign_cells("embedding")).select(
            *points.columns, "_place.*"
        )
        cell_sizes = dict(with_cells.groupBy("cell").count().collect())
        blocks, tiles = _pack_cells(
            [
                cell_sizes.get(cell, 0)
                for cell in range((len(_RING_ANGLES) + 1) * len(pivots))
            ],
            tile_points,
        )

        partitioned = with_cells.withColumn("block", _lookup_by_index(blocks, "cell"))
        partitioned = partitioned.withColumn(
            "tile", pmod(xxhash64("key"), _lookup_by_index(tiles, "block")).cast("int")
        )
        schema = partitioned.withColumns(
            {name: lit(None).cast("bigint") for name in ("ball", "rows")}
        ).schema
        indexed = partitioned.groupBy("block", "tile").applyInArrow(
            lambda tile: _assign_balls_in_tile(tile, query_flag_col), schema
        )
        return cls(
            materialize(indexed), pivots, blocks, tiles, tile_points, bundle_points
        )

    def rows_around(
        self, askers: DataFrame, probes: int | None = None, route_to_tiles: bool = False
    ) -> DataFrame:
        """Return the total neighbor weight as `rows` for each query `key` that has neighbors.

        The queries, `askers`, are a subset of the indexed points. With `probes`, each query probes only the cells of
        that many nearest pivots. The cost is then roughly linear in the number of points regardless of their
        distribution, but counts may be too low. An exact count cross joins all bundles, unless `route_to_tiles` is
        set, in which case each query is replicated to the tiles in its range.
        """
        queries = askers.select("key", "ball", "embedding")
        schema = "key bigint, rows bigint"
        if probes or route_to_tiles:
            counts = self._visit(
                queries.withColumn("radius", lit(0.0)), _count_in_tile, schema, probes
            )
        else:
            counts = self._bundle_pairs(queries).mapInArrow(
                partial(_count_in_bundles, self.pivots), schema
            )
        return counts.groupBy("key").agg(F.sum("rows").alias("rows"))

    def nearest(self, askers: DataFrame) -> DataFrame:
        """Return the key of the `nearest` point and its `cosine` similarity for each query.

        `askers` is a materialized DataFrame of `key`, `embedding` and `barred`. The point whose key equals `barred` is
        excluded, and ties go to the smallest key. Null vectors are treated as zero vectors. A first pass probes each
        query's nearest pivot to get a lower bound on the cosine, which the second pass uses to prune the other cells.
        """
        schema = f"key {askers.schema['key'].dataType.simpleString()}, nearest bigint, cosine double"

        def search(rows: DataFrame, radius: Column, probes: int | None) -> DataFrame:
            queries = rows.select(
                "key",
                col("key").alias("ball"),
                "embedding",
                "barred",
                radius.alias("radius"),
            )
            return self._visit(queries, _find_nearest_in_tile, schema, probes)

        lower_bounds = (
            search(askers, pi(), 1).groupBy("key").agg(F.max("cosine").alias("bar"))
        )
        radius = acos(least(greatest("bar", lit(-1.0)), lit(1.0)))
        candidates = search(
            materialize(askers.join(lower_bounds, "key", "left")), radius, None
        )
        return first_per_key(
            candidates, ["key"], struct(-F.round("cosine", 12), "nearest")
        )

    def _bundle_pairs(self, askers: DataFrame) -> DataFrame:
        """Cross join query bundles with bundles of whole tiles, producing one pair per task.

        A query may be in range of every tile, so queries are not replicated per tile. Instead, each side is written
        once and each task reads the two bundles it needs.
        """
        num_cores = askers.sparkSession.sparkContext.defaultParallelism
        num_tiles = int(self.tiles.sum())
        num_query_bundles = max(1, math.ceil(askers.count() / self.bundle_points))
        num_candidate_bundles = min(
            num_tiles,
            math.ceil(
                max(
                    num_tiles * self.tile_points / self.bundle_points,
                    num_cores / num_query_bundles,
                )
            ),
        )
        global_tile_id = _lookup_by_index(
            self.tiles.cumsum() - self.tiles, "block"
        ) + col("tile")
        candidates = self.points.select(
            "key",
            "ball",
            "embedding",
            "weight",
            "near",
            "cell",
            "angle",
            global_tile_id.alias("tile"),
        )
        candidates = _serialize_bundles(
            candidates,
            col("tile").cast("bigint") * num_candidate_bundles / num_tiles,
            num_candidate_bundles,
            "hosts",
        )
        queries = _serialize_bundles(
            askers,
            pmod(xxhash64("ball"), lit(num_query_bundles)),
            num_query_bundles,
            "askers",
        )
        return candidates.hint("shuffle_replicate_nl").crossJoin(queries)

    @cached_property
    def _cells(self) -> pa.Table:
        """Each non-empty `cell` and its `extent`, the maximum angle from its pivot at which a neighbor can lie."""
        extent = F.max(col("angle") + acos(least("near", lit(1.0)))).alias("extent")
        return self.points.groupBy("cell").agg(extent).toArrow().sort_by("cell")

    def _blocks_in_range(self, probes: int | None) -> Column:
        """Return an array column of the blocks that have a cell within `radius` of the row's `embedding`."""
        cells, extents = (self._cells[name].to_numpy() for name in ("cell", "extent"))
        pivot_ids, cell_to_pivot = np.unique(
            cells % max(len(self.pivots), 1), return_inverse=True
        )
        pivots, (blocks, first_cells) = self.pivots[pivot_ids], np.unique(
            self.blocks[cells], return_index=True
        )

        def find_blocks(embeddings: pa.Array, radii: pa.Array) -> pa.Array:
            angles = _cosines_to_angles(
                _cosines(normalize_rows(to_matrix(embeddings, pivots.shape[1])), pivots)
            )
            if probes and probes < len(pivots):
                angles[
                    angles > np.partition(angles, probes - 1, axis=1)[:, [probes - 1]]
                ] = np.inf
            cell_in_range = (
                angles[:, cell_to_pivot]
                <= radii.to_numpy()[:, None] + extents + _TOLERANCE
            )
            block_in_range = np.logical_or.reduceat(cell_in_range, first_cells, axis=1)
            return unflatten(
                pa.array(blocks[np.nonzero(block_in_range)[1]]),
                block_in_range.sum(axis=1),
            )

        @batch_udf("array<int>")
        def route(embeddings: pa.Array, radii: pa.Array) -> pa.Array:
            return pa.concat_arrays(
                [
                    find_blocks(embeddings[chunk], radii[chunk])
                    for chunk in chunk_slices(len(radii))
                ]
            )

        return route("embedding", "radius")

    def _visit(
        self,
        askers: DataFrame,
        compare: Callable[[pa.Table, pa.Table], pa.Table],
        schema: str,
        probes: int | None,
    ) -> DataFrame:
        """Call `compare(queries, points)` per tile, salting tiles with many queries to process them in parallel."""
        routed = askers.withColumn("block", self._blocks_in_range(probes)).withColumn(
            "block", explode("block")
        )
        query_counts = dict(routed.groupBy("block").count().collect())
        queries_per_task = _QUERY_TILES_PER_TASK * self.tile_points
        num_salts = _lookup_by_index(
            np.array(
                [
                    math.ceil(query_counts.get(n, 1) / queries_per_task)
                    for n in range(len(self.tiles))
                ]
            ),
            "block",
        )

        def explode_range(stop: Column) -> Column:
            return explode(sequence(lit(0), stop - 1))

        queries = routed.withColumn(
            "tile", explode_range(_lookup_by_index(self.tiles, "block"))
        )
        queries = queries.withColumn(
            "shift", pmod(xxhash64("ball"), num_salts).cast("int")
        )
        candidates = self.points.select(
            "key", "ball", "embedding", "weight", "near", "block", "tile"
        )
        group_keys = "block", "tile", "shift"
        cogrouped = queries.groupBy(*group_keys).cogroup(
            candidates.withColumn("shift", explode_range(num_salts)).groupBy(
                *group_keys
            )
        )
        return cogrouped.applyInArrow(compare, schema)


def normalize_embeddings(points: pa.Table, width: int | None = None) -> np.ndarray:
    """Return the `embedding` column as a matrix of L2-normalized rows."""
    return normalize_rows(to_matrix(points["embedding"].combine_chunks(), width))


def _cosines(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left @ right.T


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))


def _lookup_by_index(values: np.ndarray, index_col: str) -> Column:
    return get(typed_literal(values.tolist(), "array<int>"), col(index_col))


def _select_farthest_points(sample: np.ndarray, max_points: int) -> np.ndarray:
    """Select vectors by farthest-first traversal (Gonzalez 1985), ordered so that similar ones are adjacent."""
    max_cosines = np.full(len(sample), -np.inf)
    nearest_pivots = np.full(len(sample), -1)
    tree_paths: dict[int, tuple] = {}
    transposed = np.ascontiguousarray(sample.T)
    while (
        len(tree_paths) < max_points
        and max_cosines[idx := int(max_cosines.argmin())] < _BALL_COSINE
    ):
        tree_paths[idx] = (*tree_paths.get(nearest_pivots[idx], ()), idx)
        dims = np.flatnonzero(sample[idx])
        dims = (
            dims
            if len(dims) <= _SPARSE_DENSITY_THRESHOLD * len(transposed)
            else slice(None)
        )
        cosines = _cosines(transposed[dims].T, sample[[idx]][:, dims])[:, 0]
        cosines[idx] = 1
        nearest_pivots[cosines > max_cosines], max_cosines = idx, np.maximum(
            max_cosines, cosines
        )
    return sample[sorted(tree_paths, key=tree_paths.get)]


def _pack_cells(sizes: list[int], tile_points: int) -> tuple[np.ndarray, np.ndarray]:
    """Pack cells in order into blocks of about `tile_points`; return each cell's block and each block's tile count."""
    blocks, block_sizes = [], [0]
    for size in sizes:
        if size and block_sizes[-1] and block_sizes[-1] + size > tile_points:
            block_sizes.append(0)
        blocks.append(len(block_sizes) - 1)
        block_sizes[-1] += size
    return np.array(blocks, np.int32), np.array(
        [max(1, math.ceil(block_size / tile_points)) for block_size in block_sizes]
    )


def _assign_balls_in_tile(tile: pa.Table, query_flag_col: str | None) -> pa.Table:
    tile = tile.sort_by("key")
    unit_vectors = normalize_embeddings(tile)
    balls = np.arange(len(tile))
    counts = np.zeros(len(tile), np.int64)
    query_indices = (
        np.flatnonzero(tile[query_flag_col].to_numpy())
        if query_flag_col
        else np.arange(len(tile))
    )
    # Iterate in reverse so that each point ends up in the ball of the first query close to it.
    for chunk in reversed(chunk_slices(len(query_indices))):
        chunk_indices = query_indices[chunk]
        cosines = _cosines(unit_vectors[chunk_indices], unit_vectors)
        counts[chunk_indices] = (cosines >= tile["near"].to_numpy()) @ tile[
            "weight"
        ].to_numpy()
        is_close = cosines >= _BALL_COSINE
        balls = np.where(
            is_close.any(axis=0), chunk_indices[is_close.argmax(axis=0)], balls
        )
    return tile.append_column("ball", tile["key"].take(balls)).append_column(
        "rows", pa.array(counts)
    )


def _serialize_bundles(
    rows: DataFrame, bundle: Column, num_bundles: int, output_col: str
) -> DataFrame:
    """Serialize the rows of each `bundle` into a single Arrow IPC binary value, one bundle per partition."""

    def serialize(group: pa.Table) -> pa.Table:
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, group.schema) as stream:
            stream.write_table(group)
        return pa.table(
            {"bundle": group["bundle"][:1], output_col: [sink.getvalue().to_pybytes()]}
        )

    groups = rows.withColumn("bundle", bundle.cast("int")).groupBy("bundle")
    return (
        groups.applyInArrow(serialize, f"bundle int, {output_col} binary")
        .repartitionById(num_bundles, "bundle")
        .select(output_col)
    )


def _count_in_bundles(
    pivots: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["askers"], batch["hosts"]):
            queries, candidates = (
                pa.ipc.open_stream(side.as_buffer()).read_all().sort_by("ball")
                for side in pair
            )
            counts = _count_by_inverted_index(queries, candidates, pivots.shape[1])
            counts = (
                _count_by_tiles(queries, candidates, pivots)
                if counts is None
                else counts
            )
            yield from pa.table({"key": queries["key"], "rows": counts}).filter(
                pa.array(counts > 0)
            ).to_batches()


def _count_by_inverted_index(
    askers: pa.Table, candidates: pa.Table, width: int
) -> np.ndarray | None:
    if (
        np.count_nonzero(
            sample := normalize_embeddings(candidates[:TILE_POINTS], width)
        )
        > _SPARSE_DENSITY_THRESHOLD * sample.size
    ):
        return None
    entries = (
        Entries.of(side["embedding"].combine_chunks(), width)
        for side in (askers, candidates)
    )
    return count_sparse_neighbors(
        *entries, candidates["near"].to_numpy(), candidates["weight"].to_numpy()
    )


def _count_by_tiles(
    askers: pa.Table, candidates: pa.Table, pivots: np.ndarray
) -> np.ndarray:
    """Sum each query's neighbor weights over the tiles with a cell in range. Both tables must be sorted by `ball`."""
    counts = np.zeros(len(askers), np.int64)
    tile_ids = candidates["tile"].to_numpy()
    tiles = [candidates.filter(tile_ids == tile_id) for tile_id in np.unique(tile_ids)]
    for chunk in chunk_slices(len(askers), _QUERY_TILES_PER_TASK * TILE_POINTS):
        unit_vectors = normalize_embeddings(askers[chunk], pivots.shape[1])
        for tile in tiles:
            thresholds = tile["near"].to_numpy()
            weights = tile["weight"].to_numpy()
            pivot_ids, point_to_pivot = np.unique(
                tile["cell"].to_numpy() % len(pivots), return_inverse=True
            )
            extents = np.zeros(len(pivot_ids))
            np.maximum.at(
                extents,
                point_to_pivot,
                tile["angle"].to_numpy() + _cosines_to_angles(thresholds),
            )
            in_range = (
                _cosines_to_angles(_cosines(unit_vectors, pivots[pivot_ids]))
                <= extents + _TOLERANCE
            ).any(axis=1)
            if len(query_indices := chunk.start + np.flatnonzero(in_range)):
                counts[query_indices] += _count_neighbors(
                    _BallIndex(askers.take(query_indices), 0.0),
                    _BallIndex(tile, _cosines_to_angles(thresholds)),
                    thresholds,
                    weights,
                )
    return counts


class _BallIndex:
    """Groups points sorted by `ball`. `inner` and `outer` bound the members' angular ranges from each centroid."""

    def __init__(self, points: pa.Table, radii: np.ndarray | float):
        self.directions = normalize_embeddings(points)
        _, self.starts, self.owners = np.unique(
            points["ball"].to_numpy(), return_index=True, return_inverse=True
        )
        centroids = normalize_rows(np.add.reduceat(self.directions, self.starts))
        centroid_angles = _cosines_to_angles(
            np.einsum("ij,ij->i", self.directions, centroids[self.owners])
        )
        self.centres = centroids.astype(np.float32)
        self.inner = np.minimum.reduceat(radii - centroid_angles, self.starts).astype(
            np.float32
        )
        self.outer = np.maximum.reduceat(radii + centroid_angles, self.starts).astype(
            np.float32
        )


def _count_in_tile(visitors: pa.Table, points: pa.Table) -> pa.Table:
    visitors, points = (
        side.sort_by([("ball", "ascending"), ("key", "ascending")])
        for side in (visitors, points)
    )
    counts = np.zeros(len(visitors), np.int64)
    if len(visitors) and len(points):
        thresholds = points["near"].to_numpy()
        counts = _count_neighbors(
            _BallIndex(visitors, 0.0),
            _BallIndex(points, _cosines_to_angles(thresholds)),
            thresholds,
            points["weight"].to_numpy(),
        )
    return pa.table({"key": visitors["key"], "rows": counts}).filter(
        pa.array(counts > 0)
    )


def _count_neighbors(
    askers: _BallIndex, candidates: _BallIndex, near: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """For each query, sum the weights of the candidates whose cosine similarity meets their `near` threshold."""
    ball_counts = np.zeros(len(askers.starts), np.int64)
    point_counts = np.zeros(len(askers.owners), np.int64)
    ball_weights = np.add.reduceat(weights, candidates.starts)

    def to_cosines(angles: np.ndarray) -> np.ndarray:
        return np.cos(angles.clip(0, math.pi))

    for chunk in chunk_slices(len(ball_counts)):
        cosines = _cosines(askers.centres[chunk], candidates.centres)
        may_overlap = (
            cosines
            >= to_cosines(askers.outer[chunk].max() + candidates.outer) - _TOLERANCE
        ).any(axis=1)
        balls = chunk.start + np.flatnonzero(may_overlap)
        cosines = cosines[may_overlap]
        is_inside = (
            cosines
            >= to_cosines(askers.inner[balls, None] + candidates.inner) + _TOLERANCE
        )
        is_unresolved = ~is_inside & (
            cosines
            >= to_cosines(askers.outer[balls, None] + candidates.outer) - _TOLERANCE
        )
        ball_counts[balls] = is_inside @ ball_weights
        unresolved = np.flatnonzero(is_unresolved.any(axis=1))
        for batch in chunk_slices(len(unresolved), _BALL_BATCH_SIZE):
            query_mask = np.isin(askers.owners, balls[unresolved[batch]])
            candidate_mask = is_unresolved[unresolved[batch]].any(axis=0)[
                candidates.owners
            ]
            needs_check = is_unresolved[
                np.ix_(
                    np.searchsorted(balls, askers.owners[query_mask]),
                    candidates.owners[candidate_mask],
                )
            ]
            is_neighbor = (
                _cosines(
                    askers.directions[query_mask], candidates.directions[candidate_mask]
                )
                >= near[candidate_mask]
            )
            point_counts[query_mask] = (needs_check & is_neighbor) @ weights[
                candidate_mask
            ]
    return ball_counts[askers.owners] + point_counts


def _find_nearest_in_tile(askers: pa.Table, points: pa.Table) -> pa.Table:
    best_indices = np.zeros(len(askers), np.int64)
    best_cosines = np.full(len(askers), -np.inf)
    points = points.sort_by("key")
    keys = points["key"].to_numpy()
    unit_vectors = normalize_embeddings(points)
    for chunk in chunk_slices(len(askers) if len(points) else 0):
        cosines = _cosines(
            normalize_embeddings(askers[chunk], unit_vectors.shape[1]), unit_vectors
        )
        cosines[askers["barred"][chunk].to_numpy()[:, None] == keys] = -np.inf
        best_indices[chunk], best_cosines[chunk] = argmax_with_score(cosines)
    matched = np.flatnonzero(best_cosines > -np.inf)
    return pa.table(
        {
            "key": askers["key"].take(matched),
            "nearest": keys[best_indices[matched]],
            "cosine": best_cosines[matched],
        }
    )
