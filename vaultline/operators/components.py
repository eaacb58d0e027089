"""Connected components of a graph given as edges.

Every round gives each vertex's larger neighbours its smallest one (large star),
then each vertex's smaller neighbours too (small star). The edges shrink to stars
around the smallest vertex of each component in a logarithmic number of rounds,
however long the paths are. Each round is written, so lost executors repeat at
most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import new_run_dir
from vaultline.sources.store import write_table


def smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """(vertex, component) for every vertex of the edges (u, v); a component is its smallest vertex.

    Direction, repeats and loops do not matter; edges with a null end are ignored.
    """
    folder = new_run_dir(edges.sparkSession, "components")
    ends = F.least("u", "v").alias("v"), F.greatest("u", "v").alias("u")
    edges = write_table(edges.filter("u <> v").select(*ends).distinct().select("u", "v"), f"{folder}/0")
    changed, turn = True, 0
    while changed:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = both.join(smallest_neighbour(both), "u").filter("v > u").select(
            F.col("v").alias("u"), F.least("u", "least").alias("v"))
        large = write_table(large.distinct(), f"{folder}/large{turn}")
        least = smallest_neighbour(large)
        small = large.join(least, "u").filter("v <> least").select(F.col("v").alias("u"),
                                                                   F.col("least").alias("v"))
        turn += 1
        after = write_table(small.unionByName(least.select("u", F.col("least").alias("v"))).distinct(),
                            f"{folder}/{turn}")
        changed = not after.exceptAll(edges).isEmpty() or after.count() != edges.count()
        edges = after
    return edges.select(F.col("u").alias("vertex"), F.col("v").alias("component")).unionByName(
        edges.select(F.col("v").alias("vertex"), F.col("v").alias("component")).distinct())
