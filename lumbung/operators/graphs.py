"""Hierarchy traversal, shortest paths and connected components for graphs of any depth.

The number of iterations is logarithmic in the path length. Each iteration is materialized to a
scratch table, which keeps query plans short and limits recomputation after an executor failure to
one iteration.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    least,
    lit,
    min_by,
    row_number,
    struct,
    when,
    xxhash64,
)

from lumbung.operators.joins import fits_broadcast, lookup
from lumbung.sources.scratch import materialize, materialize_counted

# BFS levels to run before switching to path doubling, and shortcut edges kept per node after that.
_PLAIN_LEVELS, _SHORTCUTS = 16, 3


def follow_chains(nodes: DataFrame, node: str, parent: str) -> DataFrame:
    """Resolve each node to its topmost ancestor. Node IDs must be unique.

    ``outcome`` is ``root`` if that ancestor has no parent, ``orphan`` if its parent does not exist,
    and ``cycle`` if the chain never terminates. ``top_id`` is the ancestor's ID and ``depth`` the
    number of hops to it; both are null for a cycle.
    """
    nodes = nodes.select(col(node).alias("node"), col(parent).alias("at"))
    node_ids = nodes.select(col("node").alias("at"), lit(True).alias("known"))
    outcome = when(col("at").isNull(), "root").when(col("known").isNull(), "orphan")
    paths = lookup(nodes, node_ids, "at", "left").select(
        "node",
        when(outcome.isNull(), col("at")).otherwise(col("node")).alias("at"),
        outcome.isNull().cast("bigint").alias("depth"),
        outcome.alias("outcome"),
    )

    # Pointer jumping: extend each unresolved path with the path of its end node, doubling its
    # length. If an iteration resolves no paths, all remaining ones lead into a cycle.
    paths, unresolved_count = materialize_counted(paths, "outcome IS NULL")
    previous_count, resolved_dfs = None, []
    while unresolved_count not in (0, previous_count):
        next_paths = reduce(DataFrame.union, resolved_dfs, paths)
        next_paths = next_paths.toDF("at", "next_at", "next_depth", "next_outcome")
        extended = lookup(paths.filter("outcome IS NULL"), next_paths, "at").selectExpr(
            "node",
            "next_at AS at",
            "depth + next_depth AS depth",
            "next_outcome AS outcome",
        )
        previous_count = unresolved_count
        resolved_dfs.append(paths.filter("outcome IS NOT NULL"))
        paths, unresolved_count = materialize_counted(extended, "outcome IS NULL")
    paths = reduce(DataFrame.union, resolved_dfs, paths)

    is_resolved = col("outcome").isNotNull()
    return paths.select(
        col("node").alias(node),
        coalesce("outcome", lit("cycle")).alias("outcome"),
        when(is_resolved, col("at")).alias("top_id"),
        when(is_resolved, col("depth").cast("int")).alias("depth"),
    )


def shortest_paths(links: DataFrame, source: str, target: str) -> DataFrame:
    """Return the shortest ``distance`` for every node pair connected by one or more edges.

    A node is paired with itself only if it is part of a cycle.
    """
    links = links.select(col(source).alias("start"), col(target).alias("end")).dropna()
    new_paths, frontier_size = materialize_counted(
        links.distinct().withColumn("distance", lit(1))
    )
    path_dfs, max_distance = [new_paths], 1

    # Once all paths up to ``max_distance`` are known, any longer shortest path of up to twice that
    # length is a prefix of exactly ``max_distance`` followed by a known path.
    while frontier_size:
        known_paths = reduce(DataFrame.union, path_dfs)
        prefixes = new_paths.filter(col("distance") == max_distance).select(
            "start", col("end").alias("via")
        )
        extended = (
            lookup(prefixes, known_paths.withColumnRenamed("start", "via"), "via")
            .groupBy("start", "end")
            .agg((F.min("distance") + max_distance).alias("distance"))
            .join(known_paths, ["start", "end"], "left_anti")
        )
        max_distance *= 2
        new_paths, frontier_size = materialize_counted(
            extended, f"distance = {max_distance}"
        )
        path_dfs.append(new_paths)
    return reduce(DataFrame.union, path_dfs).toDF(source, target, "distance")


def shortest_distances_to(links: DataFrame, targets: DataFrame) -> DataFrame:
    """Return each ``node`` that can reach one of ``targets``, with its minimum number of ``steps``.

    ``links`` has two columns, source and destination. Out-degree should be small; in-degree is
    unbounded. Runs a reverse breadth-first search (BFS) from the targets, where each level only
    matches the edges into the current frontier. Switches to path doubling after 16 levels.
    """
    links = links.toDF("node", "next").filter("node != next")
    links = materialize(links.withColumn("length", lit(1).cast("bigint")))
    seeds = targets.toDF("node").distinct().withColumn("steps", lit(0).cast("bigint"))
    frontier, frontier_size = materialize_counted(seeds)
    levels = [frontier]
    while frontier_size and len(levels) <= _PLAIN_LEVELS:
        candidates = _expand_one_hop(links, frontier).distinct()
        visited = reduce(DataFrame.union, levels)
        frontier, frontier_size = materialize_counted(
            candidates.join(visited, "node", "left_anti")
        )
        levels.append(frontier)
    visited = reduce(DataFrame.union, levels)
    if not frontier_size:
        return visited
    remaining_links = materialize(links.join(visited, "node", "left_anti"))
    return reduce(
        DataFrame.union,
        levels[:-1],
        _distances_by_path_doubling(remaining_links, frontier),
    )


def _expand_one_hop(links: DataFrame, distances: DataFrame) -> DataFrame:
    joined = lookup(links, distances.selectExpr("node AS next", "steps"), "next")
    return joined.selectExpr("node", "length + steps AS steps")


def _distances_by_path_doubling(links: DataFrame, distances: DataFrame) -> DataFrame:
    """Run Bellman-Ford relaxation until convergence, using path doubling to add shortcut edges.

    Each node keeps only its longest shortcuts, which bounds their number. Doubling restarts when
    they no longer speed up convergence. Shortcuts only reduce the iteration count: the original
    edges are also relaxed in every iteration, so the result is exact.
    """
    augmented_links = links
    updated_count = 1
    previous_count = 0
    longest_first = Window.partitionBy("node").orderBy(desc("length"), "next")
    while updated_count:
        next_hops = augmented_links.toDF("via", "next", "rest")
        two_hop_paths = lookup(
            augmented_links.toDF("node", "via", "length"), next_hops, "via"
        )
        shortcuts = (
            two_hop_paths.selectExpr("node", "next", "length + rest AS length")
            .filter("node != next")
            .union(augmented_links)
            .groupBy("node", "next")
            .agg(F.min("length").alias("length"))
            .filter(col("length").between(2, 2**60))
            .withColumn("rank", row_number().over(longest_first))
        )
        augmented_links = links.union(
            materialize(shortcuts.filter(col("rank") <= _SHORTCUTS).drop("rank"))
        )
        relaxed = (
            distances.selectExpr("node", "steps", "steps AS before")
            .unionByName(
                _expand_one_hop(augmented_links, distances), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(F.min("steps").alias("steps"), F.min("before").alias("before"))
        )
        distances, updated_count = materialize_counted(relaxed, "NOT steps <=> before")
        augmented_links, previous_count = (
            (augmented_links, updated_count)
            if updated_count > previous_count
            else (links, 0)
        )
    return distances.drop("before")


def connected_components(links: DataFrame, one: str, other: str) -> DataFrame:
    """Return each linked ``node`` with its ``component`` (minimum node ID), the component ``size``
    and its degree (``neighbours``). Edge direction, duplicate edges and self-loops are ignored.

    Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020): each node merges into the node with the lowest hash among itself and its
    neighbours. The graph shrinks by a constant factor per iteration regardless of its topology,
    and no adjacency lists are built.
    """
    edges, edge_count = materialize_counted(_to_undirected_edges(links, one, other))
    degrees = _symmetrize_edges(edges).groupBy("a").agg(count("*").alias("neighbours"))

    merge_maps = []
    while edge_count:
        priority = xxhash64(lit(len(merge_maps)), "b")
        representatives = (
            _symmetrize_edges(edges, with_self=True)
            .groupBy("a")
            .agg(min_by("b", priority))
        )
        merge_map = materialize(representatives.toDF("node", "into"))
        relabelled = lookup(edges, merge_map.toDF("a", "new_a"), "a")
        relabelled = lookup(
            relabelled, merge_map.toDF("b", "new_b"), "b", skew_of=edges
        )
        edges, edge_count = materialize_counted(
            _to_undirected_edges(relabelled, "new_a", "new_b")
        )
        merge_maps.append(merge_map)

    labels = (
        _resolve_merged_nodes(merge_maps) if merge_maps else edges.toDF("node", "into")
    )
    components = labels.groupBy("into").agg(
        F.min("node").alias("component"), count("*").alias("size")
    )
    return (
        lookup(labels, components, "into")
        .join(degrees.withColumnRenamed("a", "node"), "node")
        .select("node", "component", "size", "neighbours")
    )


def _resolve_merged_nodes(merge_maps: list[DataFrame]) -> DataFrame:
    """Map each original node to its final representative by composing the merge maps in reverse.

    The maps from the last iterations are small enough to broadcast and apply in a single stage.
    """
    pending_maps: list[DataFrame] = []
    for merge_map in reversed(merge_maps):
        if merge_map is not merge_maps[0] and fits_broadcast(merge_map):
            pending_maps.insert(0, merge_map)
            continue
        resolved = merge_map
        for next_map in pending_maps:
            resolved = lookup(resolved, next_map.toDF("into", "next"), "into", "left")
            resolved = resolved.select("node", coalesce("next", "into").alias("into"))
        pending_maps = [materialize(resolved) if pending_maps else merge_map]
    return pending_maps[0]


def _to_undirected_edges(links: DataFrame, one: str, other: str) -> DataFrame:
    non_loops = links.filter(col(one) != col(other))
    return (
        non_loops.select(least(one, other), greatest(one, other))
        .toDF("a", "b")
        .distinct()
    )


def _symmetrize_edges(edges: DataFrame, with_self: bool = False) -> DataFrame:
    column_pairs = ["ab", "ba", "aa", "bb"] if with_self else ["ab", "ba"]
    edge_structs = (
        struct(col(a).alias("a"), col(b).alias("b")) for a, b in column_pairs
    )
    return edges.select(inline(array(*edge_structs)))
