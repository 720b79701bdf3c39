"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020), with DataFrame operations only."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.scratch import materialise


def deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges, dropping self-loops and edges with a null endpoint."""
    valid_edges = edges.filter("source != target")
    return valid_edges.selectExpr(
        "least(source, target) AS source", "greatest(source, target) AS target"
    ).distinct()


def choose_representatives(edges: DataFrame, order: int) -> DataFrame:
    """Map each node to the node with the lowest hash among itself and its neighbours. `order` seeds the hash."""
    pairs = edges.selectExpr(
        "stack(4, source, source, source, target, target, source, target, target) AS (node, near)"
    )
    return pairs.groupBy("node").agg(
        expr(f"min_by(near, xxhash64({order}, near)) AS component")
    )


def relabel(rows: DataFrame, name: str, labels: DataFrame, n_edges: int) -> DataFrame:
    """Replace the nodes in column `name` with their labels, if any. `labels` has at most `2 * n_edges` rows."""
    lookup_df = labels.selectExpr(f"node AS {name}", "component AS label")
    joined_df = join_lookup(rows, lookup_df, [name], "left", at_most=2 * n_edges)
    return joined_df.selectExpr(
        f"* EXCEPT ({name}, label)", f"coalesce(label, {name}) AS {name}"
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node, component` for `source, target` edges, identifying each component by one of its nodes.

    Node IDs must be of a fixed-width type. Each step merges every node into its representative, which shrinks the graph
    by a constant factor on average, regardless of path length. Each random ordering is used for two steps, because that
    collapses a star graph of any size. Frequent join keys are salted, so a giant component doesn't cause skew.
    """
    edges = materialise(deduplicate_edges(edges))
    steps = []
    while n_edges := edges.count():
        steps.append(
            (materialise(choose_representatives(edges, len(steps) // 2)), n_edges)
        )
        edges = materialise(
            deduplicate_edges(
                relabel(relabel(edges, "source", *steps[-1]), "target", *steps[-1])
            )
        )
    if not steps:
        return edges.selectExpr("source AS node", "target AS component")

    labels, n_edges = steps.pop()
    for representatives, n_previous_edges in reversed(steps):
        labels = relabel(representatives, "component", labels, n_edges)
        n_edges = n_previous_edges
    return materialise(labels) if steps else labels
