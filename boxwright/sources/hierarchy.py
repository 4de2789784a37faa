"""Flatten the Open Images class hierarchies into a table of nodes."""

from pyspark.sql import DataFrame

from boxwright.functions.sql import exprs, named
from boxwright.plans.ordered import over
from boxwright.plans.workspace import materialize
from boxwright.sources.open_images import select_edition_documents

_NODE_SCHEMA = "'LabelName string, Subcategory array<string>'"
_LEVELS_PER_JOB = 8


def parse_hierarchy(documents: DataFrame) -> DataFrame:
    """Return each edition's nodes, with pre-order ``node_no``, ``code``, ``parent_no``, ``depth`` and ``n_below``.

    A schema cannot describe a tree of unknown depth, so children remain JSON strings until their level is expanded. A
    node's ``route`` is its path of child indexes from the root, so sorting by route gives a pre-order traversal.
    """
    root_cols = named(
        route="cast(array() AS array<int>)", node=f"from_json(content, {_NODE_SCHEMA})"
    )
    nodes = select_edition_documents(documents, "hierarchy.json").select(
        "edition", *root_cols
    )
    while True:
        for _ in range(_LEVELS_PER_JOB):
            nodes = _expand_level(nodes)
        nodes = materialize(nodes)
        if nodes.filter("size(node.Subcategory) > 0").isEmpty():
            break

    numbered_nodes = nodes.withColumns(
        exprs(node_no=f"row_number() {over(['edition'], ['route'])} - 1L")
    )
    # Pair each node with itself and every ancestor, so that grouping by route prefix aggregates a full subtree.
    ancestor_pairs = numbered_nodes.withColumns(
        exprs(depth="explode(sequence(0, size(route)))")
    )
    subtrees = ancestor_pairs.groupBy(
        "edition", "depth", *named(route="slice(route, 1, depth)")
    ).agg(
        *named(
            node_no="min(node_no)",
            code="min_by(node.LabelName, node_no)",
            n_below="count(*) - 1",
        )
    )
    # In pre-order, a parent comes just before its first child.
    sibling_window = (
        "OVER (PARTITION BY edition, depth, slice(route, 1, greatest(depth - 1, 0)))"
    )
    parent_no_expr = (
        f"IF(depth = 0, NULL, min(node_no) {sibling_window} - 1) AS parent_no"
    )
    return subtrees.selectExpr(
        "edition", "node_no", "code", parent_no_expr, "depth", "n_below"
    )


def _expand_level(nodes: DataFrame) -> DataFrame:
    """Expand the tree by one level, parsing each unexpanded child into its own row."""
    childless_node_expr = "named_struct('LabelName', node.LabelName, 'Subcategory', cast(NULL AS array<string>))"
    child_expr = f"struct(array_append(route, n) AS route, from_json(text, {_NODE_SCHEMA}) AS node)"
    children_expr = (
        f"transform(coalesce(node.Subcategory, array()), (text, n) -> {child_expr})"
    )
    return nodes.selectExpr(
        "edition",
        f"inline(concat(array(struct(route, {childless_node_expr} AS node)), {children_expr}))",
    )
