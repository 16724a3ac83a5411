"""Connected components by iterative graph contraction."""

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.algorithms.slicing import get_rows_per_task
from tripwright.functions.geo import cell_id
from tripwright.storage import materialize


def connected_components(edges: DataFrame, _depth: int = 0) -> DataFrame:
    """Return each `node` of the undirected edges (`a`, `b`) with its `component`, labeled by a member node.

    Each task contracts a bounded chunk of edges into star graphs. Nodes that appear in multiple chunks link
    the star centers, and this much smaller graph is contracted recursively. Centers are chosen by a new random
    rank at each level, so the graph shrinks by a constant factor even if it is a single long chain.
    """
    spark = edges.sparkSession
    node_type = dict(edges.dtypes)["a"]
    chunk_size = get_rows_per_task(spark)
    edges = materialize(edges.select("a", "b"))
    edge_count = edges.count()
    if edge_count == 0:
        return edges.toDF("node", "component")

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return map(_contract_to_stars, _coalesce_batches(batches, chunk_size))

    ranked_edges = edges.withColumns(
        {f"rank_{endpoint}": F.xxhash64(endpoint, F.lit(_depth)) for endpoint in "ab"}
    )
    schema = f"node {node_type}, component {node_type}"
    if edge_count <= chunk_size:
        return ranked_edges.coalesce(1).mapInPandas(contract_partition, schema)

    # Skip repartitioning on the first pass, so high-degree nodes are reduced to one edge per chunk before any shuffle.
    if _depth:
        ranked_edges = ranked_edges.repartition(
            math.ceil(edge_count / chunk_size), F.greatest("rank_a", "rank_b")
        )
    stars = materialize(ranked_edges.mapInPandas(contract_partition, schema))
    centers = materialize(stars.groupBy("node").agg(F.min("component").alias("centre")))
    center_edges = (
        stars.join(centers, "node")
        .where("component != centre")
        .selectExpr("centre AS a", "component AS b")
    )
    components = connected_components(
        center_edges.distinct(), _depth + 1
    ).withColumnRenamed("node", "centre")
    return centers.join(components, "centre", "left").selectExpr(
        "node", "coalesce(component, centre) AS component"
    )


def build_adjacent_cell_edges(cells: DataFrame) -> DataFrame:
    """Return edges between grid cells that share a side or a corner. The `cell` column holds the cell ID."""
    # Undirected edges need only half of the neighbors; the self-loop keeps isolated cells in the graph.
    offsets = F.array(
        *(cell_id(str(y), str(x)) for y, x in ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1)))
    )
    candidates = cells.select("cell", F.explode(offsets).alias("step")).selectExpr(
        "cell AS a", "cell + step AS b"
    )
    return candidates.join(cells.selectExpr("cell AS b"), "b", "semi")


def _coalesce_batches(
    batches: Iterator[pd.DataFrame], min_rows: int
) -> Iterator[pd.DataFrame]:
    """Concatenate consecutive batches into chunks of at least `min_rows` rows. The last chunk may be smaller."""
    buffer, row_count = [], 0
    for batch in batches:
        buffer.append(batch)
        row_count += len(batch)
        if row_count >= min_rows:
            yield pd.concat(buffer)
            buffer, row_count = [], 0
    if row_count:
        yield pd.concat(buffer)


def _contract_to_stars(edges: pd.DataFrame) -> pd.DataFrame:
    """Map each node to the lowest-ranked node of its connected component within the chunk."""
    endpoints = pd.concat([edges["a"], edges["b"]]).to_numpy()
    rank_order = np.argsort(
        np.concatenate([edges["rank_a"], edges["rank_b"]]), kind="stable"
    )
    codes = np.empty(len(endpoints), dtype=np.int64)
    codes[rank_order], nodes = pd.factorize(endpoints[rank_order])
    a, b = np.split(codes, 2)

    root = np.arange(len(nodes))
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root[root] != root).any():
            root = root[root]
    return pd.DataFrame({"node": nodes, "component": nodes[root]})
