"""Even shards that keep linked documents together: balanced label propagation.

Documents start in shards of equal row counts. In each round every linked document
asks for the shard where most of its neighbours are, and each shard admits as many
as its quota of rows allows, those with the most neighbours first. A full shard is
closed to documents that rank behind its last one, so they ask elsewhere, and
their neighbours follow. Rounds end when they bring no more neighbours together.
Documents without links may live anywhere and fill the places that stay open, so
the shards keep their row counts, whatever the links look like.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.tables import numbered, partitions, stored

#: Rounds without a better placement after which the best one is taken.
PATIENCE = 3

#: Documents with more neighbours than this are ranked in several tasks.
MANY = 10_000


def balanced_shards(nodes: DataFrame, shards: int, links: DataFrame | None = None) -> DataFrame:
    """nodes with columns shard (0 to shards - 1) and slot (from 0 without gaps
    in each shard). The shards' row counts differ by one at most.

    nodes: `id`, a unique long. links: `id` and `link`, a value that neighbours
    share: two rows for a pair, or one for each member of a group. A document may
    have many links. Without links, the column `link` of nodes holds one for each
    row. A null link stands for none, and links of ids not in nodes are ignored.
    Groups that exceed a shard's size spread over as few shards as have room. An
    empty table gives no rows."""
    spark = nodes.sparkSession
    lanes = partitions(spark)
    by_id, order = F.pmod(F.xxhash64("id"), F.lit(lanes)), [F.xxhash64("id"), "id"]

    start = numbered(stored(nodes.withColumn("_all", F.lit(0)), "shard-nodes"), ["_all"], by_id, order, "_n")
    start = stored(start.withColumn("_home", (F.col("_n") % shards).cast("int")).drop("_n", "_all"), "shard-homes")
    rows = start.count()
    quotas = [rows // shards + (s < rows % shards) for s in range(shards)]

    places = _propagated(start.select("id", "_home"), start if links is None else links, quotas)
    taken = {r["_shard"]: r["count"] for r in places.groupBy("_shard").count().collect()}
    open_places, first = [], 0
    for s, quota in enumerate(quotas):
        free = quota - taken.get(s, 0)
        open_places.append((first, first + free, s))
        first += free
    open_places = F.broadcast(spark.createDataFrame(open_places, "_first long, _last long, _open int"))

    placed = stored(start.drop("_home").join(places, "id", "left").withColumn("_all", F.lit(0)), "shard-places")
    columns = [*nodes.columns, "shard"]
    settled = placed.where("_shard IS NOT NULL").withColumnRenamed("_shard", "shard").select(columns)
    others = numbered(placed.where("_shard IS NULL"), ["_all"], by_id, order, "_n")
    dealt = others.join(open_places, F.expr("_n >= _first AND _n < _last")).withColumnRenamed("_open", "shard").select(columns)
    return numbered(stored(settled.unionByName(dealt), "shards"), ["shard"], by_id, order, "slot")


def _propagated(homes: DataFrame, links: DataFrame, quotas: list[int]) -> DataFrame:
    """id and _shard of linked documents; those that found no place are missing."""
    named = links.where("link IS NOT NULL").select("id", F.xxhash64("link").alias("_link")).distinct()
    named = stored(named.join(homes, "id", "left_semi"), "shard-links")
    sizes = named.groupBy("_link").agg(F.count(F.lit(1)).alias("_size")).where("_size > 1")
    linked = stored(named.join(sizes, "_link"), "shard-links")
    # Who goes first: more neighbours, then by link, so that a group stays together.
    ranks = linked.groupBy("id").agg((-F.sum("_size")).alias("_rank"), F.min("_link").alias("_main"))
    places = stored(ranks.join(homes.withColumnRenamed("_home", "_shard"), "id"), "shard-round")
    linked = linked.select("id", "_link")

    best, most, since, turn = places, -1, 0, 0
    bars: dict[int, tuple[int, int]] = {}
    while True:
        asks = stored(_asked(places, linked, len(quotas), bars, turn), "shard-asks")
        together = asks.agg(F.sum("_together")).first()[0] or 0
        best, most, since = (places, together, 0) if together > most else (best, most, since + 1)
        if since == PATIENCE or asks.where("NOT _wish <=> _shard").isEmpty():
            return best.where("_shard IS NOT NULL").select("id", "_shard")
        places = stored(_admitted(asks, quotas), "shard-round")
        last = places.where("_shard IS NOT NULL").groupBy("_shard").agg(
            F.count(F.lit(1)).alias("n"), F.max(F.struct("_rank", "_main")).alias("last")
        )
        bars = {r["_shard"]: tuple(r["last"]) for r in last.collect() if r["n"] == quotas[r["_shard"]]}
        turn += 1


def _asked(places: DataFrame, linked: DataFrame, shards: int, bars: dict, turn: int) -> DataFrame:
    """places with _wish, the shard that each document asks for, and _together,
    how many neighbours share its present one.

    A document counts itself once, so members of a group see the same counts and
    agree. Ties are drawn anew each turn, alike for all documents of a link."""
    here = linked.join(places.select("id", "_shard"), "id")
    counts = here.groupBy("_link").agg(*[F.count_if(F.col("_shard") == s).alias(f"_in{s}") for s in range(shards)])
    votes = linked.join(counts, "_link").groupBy("id").agg(
        F.count(F.lit(1)).alias("_links"), *[F.sum(f"_in{s}").alias(f"_in{s}") for s in range(shards)]
    )

    def wish(s: int) -> Column:
        at_home = F.coalesce(F.col("_shard") == s, F.lit(False))
        found = F.col(f"_in{s}") - F.when(at_home, F.col("_links") - 1).otherwise(0)
        choice = F.struct(found.alias("votes"), F.xxhash64("_main", F.lit(s), F.lit(turn)).alias("draw"), F.lit(s).alias("shard"))
        if s not in bars:
            return choice
        rank, main = bars[s]
        ahead = (F.col("_rank") < rank) | ((F.col("_rank") == rank) & (F.col("_main") < main))
        return F.when(at_home | ahead, choice)

    together = sum((F.when(F.col("_shard") == s, F.col(f"_in{s}") - F.col("_links")).otherwise(0) for s in range(shards)), F.lit(0))
    return places.join(votes, "id").select(
        *places.columns, F.array_max(F.array(*map(wish, range(shards))))["shard"].alias("_wish"), together.alias("_together")
    )


def _admitted(asks: DataFrame, quotas: list[int]) -> DataFrame:
    """The next places: each shard takes those that rank first among all who ask
    for it. The others have no shard until the next round."""
    lanes = partitions(asks.sparkSession)
    many, moves = F.col("_rank") < -MANY, (~F.col("_wish").eqNullSafe(F.col("_shard"))).cast("long")
    # Lanes follow the order of ranks. Large groups take several, residents first.
    lane = F.struct(
        F.col("_rank"), F.when(many, F.col("_main")).otherwise(F.shiftright("_main", 57)),
        F.when(many, moves * lanes + F.pmod(F.xxhash64("id"), F.lit(lanes))).otherwise(0),
    )
    ranked = numbered(asks.where("_wish IS NOT NULL"), ["_wish"], lane, ["_main", moves, "id"], "_n")
    quota = F.element_at(F.array(*map(F.lit, quotas)), F.col("_wish") + 1)
    taken = ranked.select("id", "_rank", "_main", F.when(F.col("_n") < quota, F.col("_wish")).alias("_shard"))
    return taken.unionByName(asks.where("_wish IS NULL").select(taken.columns))


def cut_links(placed: DataFrame) -> DataFrame:
    """Per link of several rows: link, n_rows, n_shards, and n_cut, the rows
    outside the link's largest part. A measure of what the sharding cuts."""
    parts = placed.where("link IS NOT NULL").groupBy("link", "shard").agg(F.count(F.lit(1)).alias("_n"))
    return (
        parts.groupBy("link")
        .agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_shards"), F.max("_n").alias("_top"))
        .where("n_rows > 1").select("link", "n_rows", "n_shards", (F.col("n_rows") - F.col("_top")).alias("n_cut"))
    )
