"""Connected components of a graph stored as an edge list."""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, count, explode, least

from ticketloom.scaling.lookups import join_lookup
from ticketloom.scaling.storage import materialize_and_clean_up, materialize

EDGE_SCHEMA = "node bigint, root bigint"
EDGES_PER_TASK = 1_000_000


def contract_to_stars(src: np.ndarray, dst: np.ndarray) -> pa.Table:
    """Contract edges to a star forest in `EDGE_SCHEMA`, linking each non-root node to its component's minimum node."""
    nodes, edges = np.unique(
        np.concatenate([src, dst]).astype(np.int64), return_inverse=True
    )
    edges = edges.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        edges = roots[edges]
    non_roots = np.flatnonzero(roots != np.arange(len(nodes)))
    return pa.table({"node": nodes[non_roots], "root": nodes[roots[non_roots]]})


def connected_components(
    links: DataFrame, links_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Map each `node` to the minimum node of its component as `root`. Root nodes themselves are omitted.

    Each partition contracts its edges locally. Components that span partitions are merged by large-star and small-star
    steps (Kiveris et al. 2014), which only aggregate a minimum per node and so never collect an adjacency list.
    """
    spark = links.sparkSession
    links = materialize(links.select("node", "root"))
    while True:
        num_partitions = max(1, math.ceil(links.count() / links_per_task))
        links = materialize(
            links.repartition(num_partitions).mapInArrow(
                _contract_partition, EDGE_SCHEMA
            )
        )
        if num_partitions == 1 or _is_star_forest(links):
            return links
        links = materialize_and_clean_up(spark, partial(_star_step, links))


def _star_step(links: DataFrame) -> DataFrame:
    large_stars = _with_min_neighbour(_symmetrize_edges(links)).filter("root > node")
    small_stars = _with_min_neighbour(
        materialize(large_stars.select("root", "least").toDF("node", "root"))
    )
    new_edges = small_stars.select(explode(array("node", "root")), "least").toDF(
        "node", "root"
    )
    return new_edges.filter("node != root").distinct()


def _contract_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        edges = pa.Table.from_batches(batch_list)
        yield from contract_to_stars(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _symmetrize_edges(links: DataFrame) -> DataFrame:
    return links.union(links.select("root", "node"))


def _with_min_neighbour(links: DataFrame) -> DataFrame:
    node_stats = links.groupBy("node").agg(
        least(F.min("root"), "node").alias("least"), count("*").alias("degree")
    )
    return join_lookup(links, node_stats, ["node"], "inner", "degree")


def _is_star_forest(links: DataFrame) -> bool:
    """Check that every node with a smaller neighbour has exactly one edge."""
    nodes = (
        _symmetrize_edges(links)
        .groupBy("node")
        .agg(F.min("root").alias("least"), count("*").alias("degree"))
    )
    return nodes.filter("least < node and degree > 1").isEmpty()
