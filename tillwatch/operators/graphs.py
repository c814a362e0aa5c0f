"""Graph algorithms for members connected by shared values, such as clients sharing a phone number.

The input is a membership table of ``member`` and ``tie`` (the shared value). A tie with n members
becomes a star of n edges and is never expanded into n^2 pairs. Every step is either an aggregation
with a map-side combine or a join that adaptive execution can split, so high-degree nodes are not a
bottleneck. Each iteration is written to shared storage, which keeps plans short and survives
executor loss.
"""

from pyspark.sql import DataFrame

from tillwatch.functions import to_columns
from tillwatch.operators.joins import broadcast_if_small, join_lookup
from tillwatch.session import materialize, materialize_all, union_all

# Steps within a pass reuse the same shuffle or broadcast of the edges.
_STEPS_PER_PASS = 6


def _get_shared_memberships(memberships: DataFrame) -> DataFrame:
    """Return memberships of multi-member ties, with each tie's ``size`` and min (``low``) and max (``high``) member."""
    deduplicated = materialize(memberships.distinct())
    tie_stats = deduplicated.groupBy("tie").agg(
        *to_columns("count(1) AS size", "min(member) AS low", "max(member) AS high")
    )
    return join_lookup(deduplicated, tie_stats.filter("size > 1"), "tie")


def find_component_roots(memberships: DataFrame) -> DataFrame:
    """Map each non-root ``member`` to its ``root``, the smallest member of its connected component."""
    return contract_to_stars(
        _get_shared_memberships(memberships)
        .filter("member > low")
        .selectExpr("member", "low AS root")
    )


def contract_to_stars(edges: DataFrame) -> DataFrame:
    """Contract ``edges`` from a ``member`` to a smaller ``root`` into one star per connected component.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), so that a chain of n members takes about log n iterations.
    """
    while True:
        edges = materialize(edges.distinct())
        if _is_star_forest(edges):
            return edges
        edges = _small_star(materialize(_large_star(edges)))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each member to its parent's smallest parent, if there is one."""
    min_parents = (
        edges.groupBy("member")
        .agg(*to_columns("min(root) AS least"))
        .toDF("root", "least")
    )
    return join_lookup(edges, min_parents, "root", "left").selectExpr(
        "member", "coalesce(least, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Attach each member and its other parents to its smallest parent."""
    min_parents = edges.groupBy("member").agg(*to_columns("min(root) AS least"))
    return join_lookup(edges, min_parents, "member").selectExpr(
        "IF(root = least, member, root) AS member", "least AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr("stack(2, member, true, root, false) AS (node, hangs)")
    node_roles = endpoints.groupBy("node").agg(
        *to_columns("any(hangs) AND count(1) > 1 AS is_inner")
    )
    return node_roles.filter("is_inner").isEmpty()


def nearest_origins(memberships: DataFrame, origins: DataFrame) -> DataFrame:
    """Return ``member``, ``hops`` and ``origin`` for every member reachable from ``origins``.

    ``origin`` is the nearest origin, or the smallest if several are equidistant. Chains of degree-2 nodes
    are first contracted to single edges, so the search crosses each in one step. Their interior nodes then
    take the shorter path through either endpoint.
    """
    # Costs are in half hops. A two-member tie becomes an edge of cost 2 in each direction.
    # A larger tie becomes a node at cost 1 from each of its members.
    member_node = "concat('m', member)"
    tie_node = "concat('t', tie)"
    neighbour = f"IF(size = 2, concat('m', IF(member = low, high, low)), {tie_node})"
    edges_expr = f"stack(2, {member_node}, {neighbour}, {neighbour}, {member_node}) AS (node, target)"
    edges, sources = materialize_all(
        _get_shared_memberships(memberships)
        .selectExpr(edges_expr, "IF(size = 2, 2L, 1L) AS cost")
        .distinct(),
        origins.distinct().selectExpr(
            f"{member_node} AS node", "struct(0L AS cost, member AS origin) AS way"
        ),
    )
    interior_nodes = (
        edges.groupBy("node")
        .count()
        .filter("count = 2")
        .join(sources, "node", "left_anti")
        .select("node")
    )
    interior_nodes = materialize(interior_nodes)
    edges = _contract_chains(edges, interior_nodes)
    paths = _find_shortest_paths(
        join_lookup(edges, interior_nodes, "node", "left_anti").filter(
            "node <> target"
        ),
        sources,
    )
    inward_edges = join_lookup(edges, interior_nodes, "node", "left_semi").selectExpr(
        "target AS node", "node AS target", "cost"
    )
    members = paths.unionByName(_expand_frontier(inward_edges, paths)).filter(
        "node LIKE 'm%'"
    )
    return members.selectExpr(
        "substr(node, 2) AS member", "CAST(way.cost DIV 2 AS INT) AS hops", "way.origin"
    )


def _contract_chains(edges: DataFrame, interior_nodes: DataFrame) -> DataFrame:
    """Extend each edge entering one of the degree-2 ``interior_nodes`` to the far end of its chain.

    Uses pointer jumping: each iteration doubles a walk's length by appending the walk that starts with
    its last edge. Iteration stops once every walk has ended, apart from those in cycles.
    """
    outgoing = join_lookup(edges, interior_nodes, "node", "left_semi").toDF(
        "entered", "target", "further"
    )
    incoming = edges.selectExpr("node", "target AS entered")
    walks = join_lookup(incoming, outgoing, "entered", also="target <> node")
    walks = materialize(walks.selectExpr("*", "entered AS before"))
    prev_active_count = None
    active_count = walks.count()
    while active_count not in (0, prev_active_count):
        successors = walks.selectExpr(
            "node AS before",
            "entered AS target",
            "struct(before, target, further) AS sequel",
        )
        doubled = walks.join(successors, ["before", "target"], "left").selectExpr(
            "node",
            "entered",
            "coalesce(sequel.before, before) AS before",
            "coalesce(sequel.target, target) AS target",
            "further + coalesce(sequel.further, 0) AS further",
            "sequel IS NOT NULL AS went_on",
        )
        walks = materialize(doubled)
        prev_active_count = active_count
        active_count = walks.filter("went_on").count()
    extended = edges.withColumnRenamed("target", "entered").join(
        walks, ["node", "entered"], "left"
    )
    return materialize(
        extended.selectExpr(
            "node",
            "coalesce(target, entered) AS target",
            "cost + coalesce(further, 0) AS cost",
        )
    )


def _expand_frontier(edges: DataFrame, paths: DataFrame) -> DataFrame:
    best_path_expr = "min(struct(way.cost + cost AS cost, way.origin AS origin))"
    return (
        join_lookup(edges, paths, "node")
        .groupBy("target")
        .agg(*to_columns(best_path_expr))
        .toDF("node", "way")
    )


def _find_shortest_paths(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Find shortest paths by expanding from nodes whose ``way`` improved in the last pass, until convergence.

    A node no farther away than every improved node cannot improve again. It is settled and its edges are
    dropped, so each pass materializes only the nodes near the frontier and the graph keeps shrinking.
    """
    settled = []
    unsettled = sources.selectExpr("*", "true AS is_news")
    while True:
        frontier = unsettled.filter("is_news").select("node", "way")
        self_loops = (
            edges.select("node")
            .union(frontier.select("node"))
            .distinct()
            .selectExpr("node", "node", "0L")
        )
        edges_with_loops = materialize(edges.union(self_loops))
        for _ in range(_STEPS_PER_PASS):
            frontier = _expand_frontier(edges_with_loops, frontier)
        candidates = unsettled.selectExpr("node", "way", "false AS is_news").union(
            frontier.selectExpr("*", "true")
        )
        best = candidates.groupBy("node").agg(
            *to_columns("min(struct(way, is_news)) AS best")
        )
        paths = materialize(best.select("node", "best.*"))
        [(min_frontier_cost,)] = (
            paths.filter("is_news").selectExpr("min(way.cost)").collect()
        )
        if min_frontier_cost is None:
            return union_all([*settled, paths]).drop("is_news")
        is_settled = f"NOT is_news AND way.cost <= {min_frontier_cost}"
        settled.append(paths.filter(is_settled))
        unsettled = paths.filter(f"NOT ({is_settled})")
        edges = edges_with_loops.filter("cost > 0")
        for endpoint in ("node", "target"):
            edges = join_lookup(
                edges,
                settled[-1].selectExpr(f"node AS {endpoint}"),
                endpoint,
                "left_anti",
            )


def _assign_node_ids(edges: DataFrame, side: str) -> DataFrame:
    nodes = edges.groupBy(side).agg(*to_columns("count(1) AS neighbours"))
    return nodes.selectExpr("*", f"monotonically_increasing_id() AS {side}_no")


def propagate_scores(
    edges: DataFrame, seeds: DataFrame, iterations: int, restart: float
) -> tuple[DataFrame, DataFrame]:
    """Propagate scores over a bipartite graph of distinct ``edges`` between ``left`` and ``right`` nodes.

    Each left node starts at its ``seed`` in ``seeds``, or at 0. In each iteration, every right node
    takes the mean score of its neighbours; then every left node takes a weighted average of its seed
    (with weight ``restart``) and its neighbours' mean. Returns both sides with their degree
    (``neighbours``) and ``score``.

    Nodes are assigned numeric ids first, so the iterations avoid reading, hashing and shuffling strings.
    """
    if iterations < 1:
        raise ValueError("scores need at least one sweep to reach the right side")
    edges, seeds = materialize_all(edges, seeds)
    left_nodes, right_nodes = materialize_all(
        _assign_node_ids(edges, "left"), _assign_node_ids(edges, "right")
    )
    node_counts = {"left_no": left_nodes.count(), "right_no": right_nodes.count()}
    seeded = left_nodes.join(seeds, "left", "left").fillna(0, "seed")
    indexed_edges = materialize(
        join_lookup(join_lookup(edges, seeded, "left"), right_nodes, "right").select(
            *node_counts, "seed"
        )
    )

    def propagate(
        scores: DataFrame, source: str, target: str, score_expr: str
    ) -> DataFrame:
        scored_edges = join_lookup(
            indexed_edges, broadcast_if_small(scores, node_counts[source]), source
        )
        return scored_edges.groupBy(target).agg(*to_columns(f"{score_expr} AS score"))

    def propagate_left(right_scores: DataFrame) -> DataFrame:
        return propagate(
            right_scores,
            "right_no",
            "left_no",
            f"{restart}D * max(seed) + {1 - restart}D * avg(score)",
        )

    right_scores = indexed_edges.groupBy("right_no").agg(
        *to_columns("avg(seed) AS score")
    )
    for iteration in range(2, iterations + 1):
        right_scores = propagate(
            propagate_left(right_scores), "left_no", "right_no", "avg(score)"
        )
        if (iterations - iteration) % (_STEPS_PER_PASS // 2) == 0:
            right_scores = materialize(right_scores)
    return left_nodes.join(propagate_left(right_scores), "left_no").drop(
        "left_no"
    ), right_nodes.join(right_scores, "right_no").drop("right_no")
