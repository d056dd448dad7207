"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalspark.session import materialize, run_folder

TURNS = 1000


def connected_components(links: DataFrame) -> DataFrame:
    """For each linked node, the smallest node that links reach: columns node, component.

    `links` has two integer columns; direction, repeats, self-links and nulls do not matter. A
    node without links to others is not listed. Each round writes its links to the shared folder:
    first every node passes its larger neighbours on to its smallest one, then every node its
    smaller neighbours. The rounds end when nothing changes, with each node linked to its
    component alone. The number of rounds grows with the logarithm of the number of nodes; if TURNS do
    not suffice, an error is raised.
    """
    folder = run_folder(links.sparkSession, "components")
    a, b = (F.col(f"`{c}`").cast("long") for c in links.columns)
    edges = (links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to"), (a != b).alias("other"))
             .where("other").select("node", "to").distinct())
    before = None
    for turn in range(TURNS):
        edges = materialize(edges if before is None else _small_star(_large_star(edges)), f"{folder}/{turn}")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            break
        before = now
    else:
        raise RuntimeError(f"links still change after {TURNS} rounds")
    return edges.select("node", F.col("to").alias("component"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("to"), F.col("node")))
    least = both.groupBy("node").agg(F.min("to").alias("least"))
    return (both.join(least, "node").where("to > node")
            .select(F.col("to").alias("node"), F.least("least", "node").alias("to")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("node").agg(F.min("to").alias("least"))
    moved = edges.join(least, "node").where("to > least").select(F.col("to").alias("node"), F.col("least").alias("to"))
    return moved.union(least).distinct()
