"""Multi-source shortest paths on a graph partitioned into tiles."""

import heapq
from collections import defaultdict
from itertools import cycle

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripwright.storage import materialize, replace_table, scratch_path

_REACHED_COLUMNS = ("node", "tile", "cost", "source", "unexplored")


def nearest_source(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return the minimum `cost` and nearest `source` for each reachable `node`, breaking ties by lowest `source`.

    `edges` has `node`, `tile`, `to_node`, `to_tile` and a non-negative `cost`; `sources` has `node`,
    `tile` and `source`. All columns are integers, and the caller must choose tiles of bounded size. Each pass
    runs Dijkstra's algorithm within the tiles where a cheaper incoming path was found, so the number of
    passes scales with the number of tiles a path crosses rather than its number of edges.
    """
    edges = materialize(edges)
    candidates = sources.selectExpr(
        "node", "tile", "0L AS cost", "source", "true AS unexplored"
    )
    # Each pass reads only the previous pass's output, so alternate between two scratch directories.
    for scratch_dir in cycle(
        [scratch_path(edges.sparkSession, "reached") for _ in range(2)]
    ):
        # Ties on cost and source go to the already explored row, since false sorts first.
        best = candidates.groupBy("node", "tile").agg(
            F.min(F.struct("cost", "source", "unexplored")).alias("best")
        )
        reached = replace_table(best.select("node", "tile", "best.*"), scratch_dir)
        frontier = reached.where("unexplored")
        if frontier.isEmpty():
            return reached.select("node", "cost", "source")
        active_edges = edges.join(
            frontier.selectExpr("tile AS entered"), F.expr("tile = entered"), "semi"
        )
        tile_paths = (
            frontier.groupBy("tile")
            .cogroup(active_edges.groupBy("tile"))
            .applyInPandas(
                _shortest_paths_in_tile,
                "node long, tile long, cost long, source long, unexplored boolean",
            )
        )
        candidates = reached.where("NOT unexplored").unionByName(tile_paths)


def _shortest_paths_in_tile(entries: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Run Dijkstra's algorithm from the entry nodes to all reachable nodes in the tile or one edge outside it."""
    outgoing_edges = defaultdict(list)
    for edge in edges.itertuples():
        outgoing_edges[edge.node].append(edge)
    current_tile = entries["tile"].iloc[0]
    queue = sorted(
        entries[["cost", "source", "node", "tile"]].itertuples(index=False, name=None)
    )
    settled = {}
    while queue:
        cost, source, node, tile = heapq.heappop(queue)
        if node not in settled:
            settled[node] = (node, tile, cost, source, tile != current_tile)
            for edge in outgoing_edges[node]:
                heapq.heappush(
                    queue, (cost + edge.cost, source, edge.to_node, edge.to_tile)
                )
    return pd.DataFrame(settled.values(), columns=_REACHED_COLUMNS)
