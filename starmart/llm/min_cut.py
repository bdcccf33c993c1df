"""Minimum s-t cut solver, used to label the blocks of a single page."""

from collections.abc import Iterable, Sequence


def find_min_cut(
    terminal_capacities: Sequence[int], edges: Iterable[tuple[int, int, int]]
) -> list[bool]:
    """Return whether each node is on the source side of the minimum cut. Ties favour the largest source side.

    A positive value in ``terminal_capacities`` is the capacity of the node's edge from the source, and a negative
    value gives the capacity of its edge to the sink. ``edges`` are undirected ``(u, v, capacity)`` tuples.

    Uses push-relabel with global relabelling. Source edges start saturated. Each phase computes every node's
    distance to the sink in the residual graph and pushes excess towards the sink, farthest nodes first. When no
    excess can reach the sink the flow is maximal, and the nodes that can still reach it form the sink side.
    """
    excess = list(terminal_capacities)
    residual: list[dict[int, int]] = [{} for _ in excess]
    for u, v, capacity in edges:
        residual[u][v] = residual[v][u] = residual[u].get(v, 0) + capacity
    while True:
        bfs_order = [node for node, amount in enumerate(excess) if amount < 0]
        distance = dict.fromkeys(bfs_order, 0)
        for node in bfs_order:
            for neighbour in residual[node]:
                if neighbour not in distance and residual[neighbour][node]:
                    distance[neighbour] = distance[node] + 1
                    bfs_order.append(neighbour)
        if all(excess[node] <= 0 for node in bfs_order):
            return [node not in distance for node in range(len(excess))]
        for node in reversed(bfs_order):
            for neighbour, capacity in residual[node].items():
                if excess[node] > 0 and distance.get(neighbour) == distance[node] - 1:
                    flow = min(excess[node], capacity)
                    residual[node][neighbour] -= flow
                    residual[neighbour][node] += flow
                    excess[node] -= flow
                    excess[neighbour] += flow
