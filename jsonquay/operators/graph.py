"""Graph traversal over DataFrames in a number of iterations logarithmic in the depth."""

from functools import reduce

from pyspark.sql import DataFrame

from jsonquay.functions.sql import aliased_columns
from jsonquay.scratch import materialize_and_measure

# Joins per iteration. They reuse one shuffle or broadcast; each iteration writes a scratch table.
_JUMPS_PER_STEP = 3


def find_roots(links: DataFrame) -> DataFrame:
    """Find the ``root`` and ``depth`` of each ``node``; both are NULL if it leads to a cycle.

    ``links`` has one row per ``node``, whose ``parent`` is another row's node, or NULL for a root.
    Uses pointer jumping: each node's ancestor is repeatedly replaced by that ancestor's pointer.
    """
    pointers, counts = _materialize_pointers(
        links.selectExpr(
            "node",
            "coalesce(parent, node) AS ancestor",
            "bigint(parent IS NOT NULL) AS depth",
            "parent IS NULL AS arrived",
        )
    )
    while counts["travelling"]:
        next_hops = pointers.selectExpr(
            "node AS ancestor",
            "ancestor AS next",
            "depth AS further",
            "arrived AS next_arrived",
        )
        unresolved = pointers.filter("NOT arrived")
        for _ in range(_JUMPS_PER_STEP):
            unresolved = unresolved.join(next_hops, "ancestor").selectExpr(
                "node",
                "next AS ancestor",
                "depth + further AS depth",
                "next_arrived AS arrived",
            )
        previous_counts = counts
        pointers, counts = _materialize_pointers(
            pointers.filter("arrived").union(unresolved)
        )
        # The pending node nearest a root always resolves, so no progress means only cycles remain.
        if counts == previous_counts:
            break
    return pointers.selectExpr(
        "node",
        "IF(arrived, ancestor, NULL) AS root",
        "IF(arrived, depth, NULL) AS depth",
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``a``, ``b``) edges with the minimum node of its ``component``.

    Self-loops are ignored. Each pass attaches every node to the tree of its minimum neighbor and
    contracts the trees into the nodes of a smaller graph. Every two passes at least halve the
    number of nodes that still have an edge.
    """
    edges, counts = materialize_and_measure(edges.filter("a != b"), edges="count(*)")
    nodes = edges.selectExpr("explode(array(a, b)) AS node").distinct()
    root_mappings = []
    while counts["edges"]:
        neighbors = edges.selectExpr("stack(2, a, b, b, a) AS (node, other)")
        links = neighbors.groupBy("node").agg(
            *aliased_columns(parent="min(IF(other < node, other, NULL))")
        )
        roots = find_roots(links)
        root_mappings.append(roots)
        contracted = (
            _replace_with_roots(_replace_with_roots(edges, "a", roots), "b", roots)
            .filter("a != b")
            .distinct()
        )
        edges, counts = materialize_and_measure(contracted, edges="count(*)")
    initial_labels = nodes.selectExpr("node", "node AS component")
    return reduce(
        lambda labels, roots: _replace_with_roots(labels, "component", roots),
        root_mappings,
        initial_labels,
    )


def _materialize_pointers(pointers: DataFrame) -> tuple[DataFrame, dict[str, int]]:
    return materialize_and_measure(pointers, travelling="count_if(NOT arrived)")


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, if it has one."""
    joined = df.join(roots.selectExpr(f"node AS {column}", "root"), column, "left")
    return joined.selectExpr(
        *(
            f"coalesce(root, {name}) AS {name}" if name == column else name
            for name in df.columns
        )
    )
