"""Minimum-cost binary labelling of a graph's nodes using max-flow/min-cut.

The reduction is from Greig, Porteous and Seheult, "Exact Maximum A Posteriori Estimation for
Binary Images" (1989).
"""

from collections import deque
from collections.abc import Iterable, Sequence


def find_source_side(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut.

    A positive terminal capacity runs from the source to the node, and a negative one from the node
    to the sink. An edge `(a, b, capacity)` gives the cost of separating two nodes. If there are
    several minimum cuts, the one with the smallest source side is chosen.
    """
    supply = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in supply]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity

    # Nodes visited by a failed search can never reach the sink again, so their labels are final.
    on_source_side = [False] * len(supply)
    for start in range(len(supply)):
        while supply[start] > 0 and not on_source_side[start]:
            parents, end = _search_for_sink(start, supply, residual, on_source_side)
            if end is None:
                for node in parents:
                    on_source_side[node] = True
                break
            path, node = [], end
            while node != start:
                path.append((parents[node], node))
                node = parents[node]
            flow = min(supply[start], -supply[end], *(residual[a][b] for a, b in path))
            supply[start] -= flow
            supply[end] += flow
            for a, b in path:
                residual[a][b] -= flow
                residual[b][a] += flow
    return on_source_side


def _search_for_sink(
    start: int,
    supply: list[int],
    residual: list[dict[int, int]],
    on_source_side: list[bool],
) -> tuple[dict[int, int], int | None]:
    """Run a breadth-first search for the nearest node with residual capacity to the sink."""
    parents, queue = {start: start}, deque([start])
    while queue:
        node = queue.popleft()
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in parents and not on_source_side[neighbour]:
                parents[neighbour] = node
                if supply[neighbour] < 0:
                    return parents, neighbour
                queue.append(neighbour)
    return parents, None
