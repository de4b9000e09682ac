"""Connected components for graphs with arbitrarily high-degree nodes."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, least, struct, when

from forwardbook.functions.groups import with_group_aggregates


def find_connected_components(
    edges: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Reduce edges from ``node`` to a smaller ``other`` to one edge per node, pointing to its component's minimum.

    Each distinct value of ``group_cols`` is a separate graph. Duplicate edges are allowed, and empty input gives
    empty output.

    Uses the alternating large-star/small-star algorithm (Kiveris et al.), which never increases the edge count and
    converges in few iterations even on long chains.
    """
    node_key = [*group_cols, "node"]
    min_neighbour = F.min("other").alias("least")
    # Edge rows are narrow and read repeatedly. One task per core limits the number of shuffle files.
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    while True:
        edges = edges.distinct().checkpoint().coalesce(parallelism)
        reverse_edge = struct(col("other").alias("node"), col("node").alias("other"))
        symmetric_edges = edges.select(
            *group_cols, inline(array(struct("node", "other"), reverse_edge))
        )
        adjacency = (
            with_group_aggregates(symmetric_edges, node_key, "other", min_neighbour)
            .checkpoint()
            .coalesce(parallelism)
        )
        # At convergence, each component is a star: only its centre has multiple neighbours, all greater than it.
        if adjacency.filter(col("least") < col("node")).isEmpty():
            return edges
        large_star_edges = adjacency.filter(col("other") > col("node")).select(
            *group_cols,
            col("other").alias("node"),
            least("node", "least").alias("other"),
        )
        is_above_min = col("other") > col("least")
        edges = with_group_aggregates(
            large_star_edges, node_key, "other", min_neighbour
        ).select(
            *group_cols,
            when(is_above_min, col("other")).otherwise(col("node")).alias("node"),
            least("other", "least").alias("other"),
        )
