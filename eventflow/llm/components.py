"""Connected components of a graph too large for one machine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.llm.common import stored


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """``node`` and ``component``, its smallest reachable node, for every linked node.

    ``links`` has two columns of integer ids.  Each round hangs every node's
    larger neighbours on its smallest neighbour, then its smaller ones, until
    all nodes of a component hang on the smallest.  A round's links are written to
    the shared folder, so a lost executor costs no earlier round.
    """
    a, b = links.columns
    down = links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("least")).where("node <> least").distinct()
    down = stored(spark, down, "links")
    while True:
        # Both directions: larger neighbours of a node move to its smallest neighbour.
        both = down.unionByName(down.select(F.col("least").alias("node"), F.col("node").alias("least")))
        smallest = both.groupBy("node").agg(F.least(F.min("least"), F.col("node")).alias("root"))
        large = both.where("least > node").join(smallest, "node").select(F.col("least").alias("node"), F.col("root").alias("least"))
        # A smallest node has no smaller neighbour; its own star is kept by the lines above.
        large = stored(spark, large.where("node <> least").distinct(), "links")
        # Downwards: smaller neighbours of a node, and the node itself, move to the smallest of them.
        least = large.groupBy("node").agg(F.min("least").alias("root"))
        small = large.join(least, "node").select(F.explode(F.array("node", "least")).alias("node"), F.col("root").alias("least"))
        small = stored(spark, small.where("node <> least").distinct(), "links")
        settled = small.groupBy("node").count().where("count > 1").isEmpty() and (
            small.join(small.select(F.col("node").alias("least")).distinct(), "least", "left_semi").isEmpty()
        )
        if settled:
            return small.select("node", F.col("least").alias("component"))
        down = small
