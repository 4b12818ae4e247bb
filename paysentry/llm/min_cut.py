"""Binary labelling of graph nodes by minimum cut."""

from collections.abc import Iterable, Sequence


def solve_min_cut(
    gains: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return the minimum-cost labelling, breaking ties by the fewest true labels.

    A positive gain is the capacity of an edge from the source: the cost of labelling that node
    false. A negative gain is an edge to the sink: the cost of labelling it true. An edge (a, b,
    capacity) costs its capacity if the two labels differ. The maximum flow is computed with Dinic's
    algorithm.
    """
    excess = list(gains)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for a, b, capacity in edges:
        residual[a][b] = residual[b][a] = residual[a].get(b, 0) + capacity
    while True:
        sources = [node for node, amount in enumerate(excess) if amount > 0]
        level = _bfs_levels(sources, residual)
        if not any(excess[node] < 0 for node in level):
            return [node in level for node in range(len(excess))]
        level_graph = {
            a: [b for b in residual[a] if level.get(b) == level[a] + 1] for a in level
        }
        for source in sources:
            _push_flow(source, excess, residual, level_graph)


def _bfs_levels(sources: list[int], residual: list[dict[int, int]]) -> dict[int, int]:
    """Return each reachable node's distance from the nearest source in the residual graph."""
    level = dict.fromkeys(sources, 0)
    queue = list(sources)
    for node in queue:
        for neighbour, capacity in residual[node].items():
            if capacity and neighbour not in level:
                level[neighbour] = level[node] + 1
                queue.append(neighbour)
    return level


def _push_flow(
    source: int,
    excess: list[int],
    residual: list[dict[int, int]],
    level_graph: dict[int, list[int]],
) -> None:
    """Push a node's excess to the sink through `level_graph`, pruning dead-end edges."""
    path = [source]
    while path and excess[source]:
        node = path[-1]
        if excess[node] < 0:
            edges = list(zip(path, path[1:], strict=False))
            flow = min(
                excess[source], -excess[node], *(residual[a][b] for a, b in edges)
            )
            for a, b in edges:
                residual[a][b] -= flow
                residual[b][a] += flow
            excess[source] -= flow
            excess[node] += flow
            path = [source]
        elif not level_graph[node]:
            path.pop()
            if path:
                level_graph[path[-1]].pop()
        elif residual[node][level_graph[node][-1]]:
            path.append(level_graph[node][-1])
        else:
            level_graph[node].pop()
