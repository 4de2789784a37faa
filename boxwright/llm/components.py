"""Connected components for graphs of any size, implemented with joins and aggregations."""

from pyspark.sql import DataFrame

from boxwright.functions.sql import named
from boxwright.llm.plans import stored
from boxwright.plans.crowds import Crowds
from boxwright.plans.limits import Limits
from boxwright.plans.workspace import release


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return each ``node`` in columns ``a`` and ``b`` with the smallest node in its component as ``root``.

    Edges point from the larger node to the smaller. Each iteration links all of a node's targets to the smallest
    one, then applies pointer jumping. This halves path lengths without collecting a node's neighbours in one task.
    """
    directed_edges = pairs.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root", "true AS moved"
    )
    edges = stored(directed_edges.distinct())
    while not edges.filter("moved").isEmpty():
        edges, previous = stored(_deduplicate_edges(compress_paths(edges))), edges
        release(previous)
    return edges.select("node", "root").unionByName(
        edges.selectExpr("root AS node", "root").distinct()
    )


def compress_paths(edges: DataFrame) -> DataFrame:
    """Run one path compression pass over materialised edges from ``node`` to ``root``.

    Skewed join keys (high-degree nodes and the roots of large components) are salted.
    """
    limit = Limits.of(edges).window_rows
    may_be_skewed = edges.count() > limit

    def salted_join(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
        skewed_keys = (
            Crowds.find(left, [key], limit) if may_be_skewed else Crowds([key], None)
        )
        return skewed_keys.join(left, right, "left")

    min_roots = edges.groupBy("node").agg(*named(best="min(root)"))
    # Many nodes may emit the same edge; ``giver`` keeps those rows distinct so that salting distributes them too.
    relinked = salted_join(edges, min_roots, "node").selectExpr(
        "IF(root = best, node, root) AS node",
        "best",
        "root != best AS moved",
        "node AS giver",
    )
    compressed = salted_join(
        relinked, min_roots.selectExpr("node AS best", "best AS next"), "best"
    )
    return compressed.selectExpr(
        "node", "coalesce(next, best) AS root", "moved OR next IS NOT NULL AS moved"
    )


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node", "root").agg(*named(moved="bool_or(moved)"))
