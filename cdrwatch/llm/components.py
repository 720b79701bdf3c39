"""Propagate the minimum id or minimum mark of each connected component to all of its nodes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from cdrwatch.operators.components import (
    choose_representatives,
    connected_components,
    relabel,
    deduplicate_edges,
)
from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.scratch import materialise


def assign_component_ids(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `component_id`, the minimum `first_id` in the node's connected component, to unique `node, first_id` rows."""
    labels = connected_components(edges)
    labelled_nodes = nodes.join(labels, "node")
    min_ids = materialise(
        labelled_nodes.groupBy("component").agg(F.min("first_id").alias("component_id"))
    )
    component_ids = join_lookup(labels, min_ids, ["component"]).select(
        "node", "component_id"
    )
    return nodes.join(component_ids, "node", "left").withColumn(
        "component_id", coalesce("component_id", "first_id")
    )


def propagate_min_marks(
    edges: DataFrame, marks: DataFrame, max_broadcast_marks: int
) -> DataFrame:
    """Return the minimum `mark` in each `node`'s component of the `source, target` graph, omitting unmarked components.

    The graph is contracted as in `connected_components`, and each representative takes the minimum mark of the nodes
    merged into it. The backward pass propagates only marks, so unmarked components incur no further cost.
    """
    edges = materialise(deduplicate_edges(edges))
    mappings = []
    while n_edges := edges.count():
        mappings.append(
            mapping := materialise(choose_representatives(edges, len(mappings) // 2))
        )
        marks = materialise(
            relabel(marks, "node", mapping, n_edges)
            .groupBy("node")
            .agg(F.min("mark").alias("mark"))
        )
        contracted_edges = relabel(
            relabel(edges, "source", mapping, n_edges), "target", mapping, n_edges
        )
        edges = materialise(deduplicate_edges(contracted_edges))
    for mapping in reversed(mappings):
        component_marks = marks.withColumnRenamed("node", "component")
        inherited_marks = join_lookup(
            mapping,
            component_marks,
            ["component"],
            max_broadcast_rows=max_broadcast_marks,
        )
        marks = materialise(
            marks.join(mapping, "node", "left_anti").unionByName(
                inherited_marks.drop("component")
            )
        )
    return marks
