"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, when

from contractlake.functions.columns import build_struct
from contractlake.operators.skew import LOAD_COLUMN, ROWS_PER_TASK, join_salted
from contractlake.sources.scratch import IterationCheckpoints, staged


def contract_to_stars(edges: DataFrame, per_task: int = ROWS_PER_TASK) -> DataFrame:
    """Reduce edges (`high`, `low`) to one edge from each node to its component's minimum node.

    Every edge must have `high` > `low`; a component's minimum node gets no row. The edge count
    never grows, and a chain converges in a logarithmic number of iterations. Adjacency lists are
    never collected: each node's minimum neighbour is computed by partial aggregation and joined
    back with a salted join of about `per_task` edges per task. Each step is checkpointed to the
    shared directory and deleted once the next checkpoint is written.
    """
    high, low, min_neighbour = map(col, ("high", "low", "lowest"))
    endpoints = inline(
        array(build_struct(high=high, low=low), build_struct(high=low, low=None))
    )
    checkpoints = IterationCheckpoints("links")
    edges = checkpoints.store(edges)
    while True:
        with staged(_find_min_neighbours(edges.select(endpoints))) as nodes:
            # Convergence check: in a star, a node with a smaller neighbour has no other edges.
            if nodes.filter(
                min_neighbour.isNotNull() & (col(LOAD_COLUMN) > 1)
            ).isEmpty():
                return edges
            # Large-star: reconnect each node's larger neighbours to its minimum neighbour.
            low_nodes = nodes.withColumnRenamed("high", "low")
            edges = join_salted(edges, low_nodes, ["low"], per_task=per_task)
            edges = checkpoints.store(
                edges.select(high, coalesce(min_neighbour, low).alias("low"))
            )
        with staged(_find_min_neighbours(edges)) as nodes:
            # Small-star: keep the edge to the minimum and reconnect other smaller neighbours to it.
            new_high = when(low == min_neighbour, high).otherwise(low)
            edges = join_salted(edges, nodes, ["high"], per_task=per_task)
            edges = checkpoints.store(
                edges.select(
                    new_high.alias("high"), min_neighbour.alias("low")
                ).distinct()
            )


def _find_min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("high").agg(
        F.min("low").alias("lowest"), count("*").alias(LOAD_COLUMN)
    )
