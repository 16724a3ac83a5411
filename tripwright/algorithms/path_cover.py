"""Minimum vertex-disjoint path cover (Fulkerson, 1956) for a DAG that fits in a single task."""

from collections import deque
from collections.abc import Callable

import numpy as np

# Given a node and an array of higher-numbered nodes, returns a boolean mask of those it has an edge to.
EdgePredicate = Callable[[int, np.ndarray], np.ndarray]

_UNMATCHED = -1


def minimum_path_cover(num_nodes: int, has_edge: EdgePredicate) -> np.ndarray:
    """Return each node's path ID, numbered from 1 in start node order. Edges must go from lower to higher nodes.

    Each node assigned a successor reduces the path count by one, so this is a maximum bipartite matching of nodes
    to successors. Edges are evaluated lazily and never stored, so memory is linear in the number of nodes.
    """
    matching = _BipartiteMatching(num_nodes, has_edge)
    for node in reversed(range(num_nodes)):
        matching.add(node)
    path_ids = np.cumsum(matching.predecessor == _UNMATCHED)
    for node in np.flatnonzero(matching.predecessor != _UNMATCHED):
        path_ids[node] = path_ids[matching.predecessor[node]]
    return path_ids


class _BipartiteMatching:
    def __init__(self, num_nodes: int, has_edge: EdgePredicate):
        self.predecessor, self._successor = np.full((2, num_nodes), _UNMATCHED)
        self._leads_to = has_edge
        self._searchable = np.ones(num_nodes, bool)
        self._reached_from = np.full(num_nodes, _UNMATCHED)

    def add(self, root: int) -> None:
        """Match `root` to a successor if a breadth-first search finds an augmenting path.

        Nodes visited by a failed search can never be on an augmenting path, so all later searches skip them.
        """
        queue = deque([root])
        searchable = self._searchable.copy()
        while queue:
            node = queue.popleft()
            candidates = node + 1 + np.flatnonzero(searchable[node + 1 :])
            neighbors = candidates[self._leads_to(node, candidates)]
            self._reached_from[neighbors], searchable[neighbors] = node, False
            if len(unmatched := neighbors[self.predecessor[neighbors] == _UNMATCHED]):
                self._hand_over(unmatched[0])
                return
            queue.extend(self.predecessor[neighbors])
        self._searchable = searchable

    def _hand_over(self, free_node: int) -> None:
        """Augment the matching by reassigning successors along the path from `free_node` back to the search root."""
        while free_node != _UNMATCHED:
            node = self.predecessor[free_node] = self._reached_from[free_node]
            self._successor[node], free_node = free_node, self._successor[node]
