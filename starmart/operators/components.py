"""Connected components, used to group members that are transitively connected by shared links.

Uses local contraction (Łącki, Mirrokni and Włodarczyk, "Connected components at scale via
local contractions", 2018): in each iteration, every node merges into the node with the lowest hash within two
hops. A star collapses in one iteration, a path shrinks to about a third, and the graph never grows. Every join
spreads the edges of high-degree nodes across many tasks to avoid skew.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from starmart.execution import materialize, release
from starmart.operators.skew import skew_aware_lookup


def group_by_shared_links(
    memberships: DataFrame, member_col: str, link_col: str
) -> DataFrame:
    """Assign a ``component`` (the id of one of the group's members) to every member that shares a link with another.

    Each member is connected only to the link's smallest member, so a link with n members yields n edges, not n².
    ``memberships`` is read twice, and neither column may be null.
    """
    member_bounds = memberships.groupBy(link_col).agg(
        F.min(member_col).alias("a"), F.max(member_col).alias("_last")
    )
    shared_links = member_bounds.filter("a < _last").drop("_last")
    edges = skew_aware_lookup(
        memberships.select(link_col, col(member_col).alias("b")),
        shared_links,
        [link_col],
        ["b"],
        "inner",
    )
    return connected_components(edges.select("a", "b")).withColumnRenamed(
        "node", member_col
    )


def connected_components(
    edges: DataFrame,
    small_graph_solver: Callable[[DataFrame], DataFrame] | None = None,
    edge_threshold: int = 1,
) -> DataFrame:
    """Return the ``component`` of each ``node`` connected to another node by an undirected edge (``a``, ``b``).

    ``small_graph_solver`` is an optional faster implementation for small graphs, used once fewer than
    ``edge_threshold`` edges remain. Only the result table is left in the shared folder.
    """
    edges = _normalize_edges(edges)
    mappings: list[DataFrame] = []
    while (edge_count := edges.count()) >= edge_threshold:
        mappings.append(
            materialize(_lowest_within_two_steps(edges, seed=len(mappings)))
        )
        # After remapping ``a``, only its original value distinguishes the edges of a high-degree node.
        partly_remapped = _remap_nodes(
            edges.withColumn("_old_a", col("a")), "a", mappings[-1]
        )
        contracted = _normalize_edges(
            _remap_nodes(partly_remapped, "b", mappings[-1], counted_in=edges)
        )
        release(edges)
        edges = contracted
    if edge_count or not mappings:
        mappings.append(
            materialize(
                small_graph_solver(edges)
                if edge_count
                else edges.toDF("node", "component")
            )
        )
    release(edges)
    return mappings[0] if len(mappings) == 1 else _resolve_merges(mappings)


def _resolve_merges(mappings: list[DataFrame]) -> DataFrame:
    """Compose the per-iteration mappings, smallest first to keep the work proportional to the original graph."""
    components = mappings[-1]
    for mapping in reversed(mappings[:-1]):
        components = _remap_nodes(mapping, "component", components)
    components = materialize(components)
    release(*mappings)
    return components


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _lowest_within_two_steps(edges: DataFrame, seed: int) -> DataFrame:
    """Map each ``node`` to the ``component`` it merges into: the node with the lowest hash within two hops."""
    a, b = (
        f"struct(xxhash64({seed}, {endpoint}) AS hash, {endpoint} AS id)"
        for endpoint in "ab"
    )
    directed_edges = edges.selectExpr(
        "stack(2, a, b, b, a) AS (node, neighbour)", f"least({a}, {b}) AS lowest"
    )
    one_hop_min = directed_edges.groupBy("neighbour").agg(
        F.min("lowest").alias("lowest")
    )
    candidates = skew_aware_lookup(
        directed_edges.drop("lowest"), one_hop_min, ["neighbour"], spread_by=["node"]
    )
    return candidates.groupBy("node").agg(
        F.min("lowest").getField("id").alias("component")
    )


def _remap_nodes(
    df: DataFrame, name: str, mapping: DataFrame, counted_in: DataFrame | None = None
) -> DataFrame:
    """Replace each node in the column ``name`` with the node it was merged into."""
    joined = skew_aware_lookup(
        df, mapping.toDF(name, "_into"), [name], df.columns, counted_in=counted_in
    )
    return joined.withColumn(name, coalesce("_into", name)).drop("_into")
