"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import stored


def components(links: DataFrame) -> DataFrame:
    """node, component for every node of links (a, b: longs); the component is
    named by its smallest node. A table without links gives no rows.

    Alternating star steps: every node hands its larger neighbours to its
    smallest one, then its smaller neighbours likewise, until each component is
    a star around its smallest node. Rounds grow with the logarithm of the
    longest path, and links never grow in number."""
    # Written first: a round reads its links a dozen times, and each time their whole
    # plan would be in that of the round.
    stars = stored(links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "stars")
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _star(both, larger=True)
        stars = stored(_star(large, larger=False), "stars")
        now = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Links of neighbours to the smallest node next to them (links: a to b).

    larger: each node a passes on its neighbours b > a; otherwise links lead
    from larger to smaller nodes, and a passes on itself and all of them."""
    smallest = links.groupBy("a").agg(F.least("a", F.min("b")).alias("_low"))
    passed = links.join(smallest, "a")
    if larger:
        moved = passed.where("b > a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
    else:
        moved = passed.select(F.col("b").alias("a"), F.col("_low").alias("b")).unionByName(
            smallest.select("a", F.col("_low").alias("b"))
        )
    return moved.where("a != b").distinct()
