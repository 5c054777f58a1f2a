"""Compute distributed connected components, labelling each component with its smallest node."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cabshare.kernels.graphs import component_labels
from cabshare.operators.skew import lookup
from cabshare.settings import TASK_ROWS
from cabshare.sources.storage import materialize, releases_intermediates


@releases_intermediates
def component_roots(edges: DataFrame) -> DataFrame:
    """Return ``node`` and its component ``root`` for every node connected to a smaller one.

    ``edges`` must have two numeric, string or binary columns. Edges are treated as undirected;
    self-loops and edges with a null endpoint are ignored. Root nodes get no row of their own.

    Each iteration hooks every node to its smallest neighbour, applies path halving and reattaches
    the remaining edges to the parents (Liu and Tarjan, 2019), until every component is a star.
    Neighbours are aggregated with ``min`` rather than collected, so high-degree nodes do not
    overload a single task.
    """
    edges = _orient_edges(edges.toDF("node", "root"))
    while True:
        edges = _contract_locally(materialize(edges, "edges"))
        unconverged_nodes = (
            edges.selectExpr("stack(2, node, 1, root, 0) AS (node, is_child)")
            .groupBy("node")
            .agg(F.expr("max(is_child) = 1 AND count(*) > 1 AS unsettled"))
            .where("unsettled")
        )
        if unconverged_nodes.isEmpty():
            return edges
        edges = _hook_and_halve(edges)


def _hook_and_halve(edges: DataFrame) -> DataFrame:
    parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
    # Force a sort-merge join. Node IDs compress so well that Spark underestimates the table size
    # and would otherwise broadcast it through the driver twice per iteration.
    parents = parents.hint("merge")
    joined = lookup(
        lookup(edges, parents, ["node"]), parents.toDF("root", "above"), ["root"]
    )
    return _orient_edges(
        joined.selectExpr(
            "if(root = parent, node, parent) AS node", "nvl(above, root) AS root"
        )
    )


def _orient_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("node != root")
        .selectExpr("greatest(node, root) AS node", "least(node, root) AS root")
        .distinct()
    )


def _contract_locally(edges: DataFrame) -> DataFrame:
    """Contract each batch of ``TASK_ROWS`` edges into stars map-side, to reduce iterations."""
    rows_per_task = TASK_ROWS.of(edges)

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            while (
                len(batch) < rows_per_task
                and (next_batch := next(batches, None)) is not None
            ):
                batch = pa.concat_batches([batch, next_batch])
            nodes = pa.concat_arrays(batch.columns).unique().sort()
            endpoints = (
                pc.index_in(column, nodes).to_numpy() for column in batch.columns
            )
            roots = nodes.take(component_labels(len(nodes), *endpoints))
            yield pa.record_batch({"node": nodes, "root": roots}).filter(
                pc.not_equal(nodes, roots)
            )

    coalesced = edges.coalesce(edges.count() // rows_per_task + 1)
    return materialize(coalesced.mapInArrow(contract_partition, edges.schema), "stars")
