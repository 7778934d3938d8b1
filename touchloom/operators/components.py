"""Connected components of a graph, by repeated contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from touchloom.operators.joins import skew_join, union_by_name
from touchloom.sources.scratch import materialize


def with_connected_components(
    rows: DataFrame, node: str, edges: DataFrame
) -> DataFrame:
    """Add ``component``, which is equal for rows whose ``node`` values are connected by chains of ``edges``.

    ``edges`` has two columns of the type of ``node``. Each pass merges every node into its best-connected
    neighbour and keeps only the edges between different merged nodes, so hubs absorb their spokes at once and
    chains shrink geometrically. The passes run until no edge is left; each is stored, which keeps plans short.
    """
    merges: list[DataFrame] = []
    edges = _deduplicate_edges(edges.toDF("one", "other"))
    while not edges.isEmpty():
        leaders = materialize(_select_representatives(edges, seed=len(merges)))
        merges.append(leaders)
        edges = _deduplicate_edges(
            _replace_with_representatives(
                _replace_with_representatives(edges, "one", leaders), "other", leaders
            )
        )

    rows = rows.withColumn("component", F.col(node))
    if not merges:
        return rows
    # Later passes are smaller, so the merges are composed backwards and meet the rows only once.
    final = merges.pop()
    for earlier in reversed(merges):
        final = materialize(_replace_with_representatives(earlier, "leader", final))
    return _replace_with_representatives(rows, "component", final)


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.filter("one != other").selectExpr(
        "least(one, other) AS one", "greatest(one, other) AS other"
    )
    return materialize(ordered.distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Point each node at the best-connected of itself and its neighbours, then at that one's own choice."""
    arcs = edges.selectExpr("stack(2, one, other, other, one) AS (node, leader)")
    degrees = arcs.groupBy("leader").count()
    candidates = union_by_name(
        [
            skew_join(arcs, degrees, ["leader"]),
            degrees.withColumn("node", F.col("leader")),
        ]
    )
    rank = F.struct("count", F.xxhash64("leader", F.lit(seed)), "leader")
    chosen = candidates.groupBy("node").agg(F.max(rank)["leader"].alias("leader"))
    return _replace_with_representatives(chosen, "leader", chosen)


def _replace_with_representatives(
    rows: DataFrame, column: str, leaders: DataFrame
) -> DataFrame:
    """Replace the nodes in ``column`` by their leaders, where they have one."""
    steps = leaders.selectExpr(f"node AS {column}", "leader AS next_node")
    stepped = skew_join(rows, steps, [column], "left")
    return stepped.withColumn(column, F.ifnull("next_node", column)).drop("next_node")
