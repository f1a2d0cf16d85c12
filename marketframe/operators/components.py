"""Connected components of a graph stored as a DataFrame of edges.

Uses the alternating large-star and small-star passes of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of passes grows with the logarithm of a component's size
rather than with its diameter, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketframe.operators.skew import salted_join
from marketframe.session import write_scratch


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, its component's smallest node. Edges must have ``low`` < ``high``."""
    edges = edges.select("low", "high")
    while True:
        edges = write_scratch(edges.distinct(), "edges")
        adjacency = edges.selectExpr(
            "stack(2, low, high, high, low) AS (node, neighbour)"
        )
        nodes = adjacency.groupBy("node").agg(
            F.expr("least(node, min(neighbour)) AS root"), F.expr("count(*) AS degree")
        )
        # Converged when every component is a star centered on its smallest node.
        if nodes.filter("root < node AND degree > 1").isEmpty():
            return nodes.select("node", "root")
        edges = _small_star(_large_star(edges, nodes))


def _large_star(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Connect each node's larger neighbors to the smallest node in its neighborhood, including itself."""
    roots = nodes.selectExpr("node AS low", "root")
    return salted_join(edges, roots, ["low"], ["high"]).selectExpr(
        "root AS low", "high"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbors to the smallest of them."""
    roots = edges.groupBy("high").agg(F.min("low").alias("root"))
    return salted_join(edges, roots, ["high"], ["low"]).selectExpr(
        "root AS low", "if(low = root, high, low) AS high"
    )
