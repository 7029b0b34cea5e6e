"""Put rows into shards of equal size and keep linked rows together, by balanced label propagation.

Rows that share a value are linked.  Linked rows start dealt out evenly.  In each
round every group of linked rows names the shard that holds most of it (a group too
large for one shard names as many as it needs), and its rows elsewhere ask to
move there; a small group whose shard is full meets in one with room.  Quotas hold
at all times: a shard takes no more rows than its final size allows after those
that leave it.  Rounds end when nobody may move.  Rows without links fill the
shards up at the end.

Every step is a join, an aggregate or a sort over ids; only the numbers of wishes
between two shards, ``shards`` squared of them, are read by the driver.

Defined results: sizes differ by one row at most; rows whose link values are all
null are linked to none; repeated rows are rows of their own; an empty table
gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logbeacon.llm.frames import free_name, stored, table
from logbeacon.llm.ranks import numbered

SHARDS = 8
ROUNDS = 12


def even(total: int, shards: int) -> list[int]:
    """``total`` in whole parts that differ by one at most."""
    return [total // shards + (k < total % shards) for k in range(shards)]


def within_quotas(wishes: list[list[int]], room: list[int]) -> list[list[int]]:
    """How many of the wishes to move from one shard to another can be granted.

    ``room`` is the free space of each shard.  Rows that leave make room, so a
    refused wish may in turn take room from another shard; refusals go on until
    all shards fit.
    """
    granted, shards = [list(row) for row in wishes], range(len(room))

    def spare(to: int) -> int:
        return room[to] + sum(granted[to]) - sum(granted[s][to] for s in shards)

    while spare(fullest := min(shards, key=spare)) < 0:
        # Refuse rows of the shards that can best keep them.
        for s in sorted(shards, key=spare, reverse=True):
            granted[s][fullest] -= min(granted[s][fullest], max(-spare(fullest), 0))
    return granted


def _pick(values: list[int], at: Column) -> Column:
    """The element of a short list at a position."""
    return F.element_at(F.array(*[F.lit(v).cast("long") for v in values]), at.cast("int") + 1)


def _linked(nodes: DataFrame, node: str, links: list[str]) -> DataFrame:
    """``(node, team, size)`` for every row and every value it shares with others."""
    values = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(c).cast("string").alias("value")) for k, c in enumerate(links)])
    held = nodes.select(F.col(node).alias("node"), F.explode(values).alias("link")).where("link.value IS NOT NULL")
    teams = held.groupBy("link").agg(F.min("node").alias("team"), F.count(F.lit(1)).alias("size")).where("size > 1")
    team = F.struct("link.kind", "team").alias("team")
    return held.join(teams, "link").select("node", team, "size")


def _wishes(linked: DataFrame, quotas: list[int], held: list[int], turn: int) -> DataFrame:
    """``(node, shard, to, team)`` of the rows whose groups are mostly elsewhere."""
    quota = max(min(quotas), 1)
    inside = linked.groupBy("team", "size", "shard").agg(F.count(F.lit(1)).alias("n"))
    # A divided group meets in a shard with room, if it is small; ties fall otherwise in every round.
    room = _pick([int(q > h) for q, h in zip(quotas, held, strict=True)], F.col("shard"))
    fits = (F.col("n") == F.col("size")) | (room > 0) | (F.col("size") * 2 > quota)
    tie = F.xxhash64("team", "shard", F.lit(turn))
    order = F.sort_array(F.collect_list(F.struct(fits.alias("fits"), "n", tie.alias("tie"), "shard")), asc=False)
    leads = inside.groupBy("team", "size").agg(order.alias("leads"))
    leads = leads.select("team", F.slice("leads", 1, F.ceil(F.col("size") / quota).cast("int")).alias("leads"))
    here = F.filter("leads", lambda lead: lead["shard"] == F.col("shard"))
    dealt = F.element_at("leads", (F.pmod(F.xxhash64("node"), F.size("leads")) + 1).cast("int"))
    offers = linked.join(leads, "team").select("node", "shard", "team", F.coalesce(F.try_element_at(here, F.lit(1)), dealt).alias("lead"))
    votes = offers.groupBy("node", "shard", F.col("lead.shard").alias("to")).agg(F.sum("lead.n").alias("n"), F.min("team").alias("team"))
    best = votes.groupBy("node", "shard").agg(F.max(F.struct("n", F.expr("to = shard"), "to", "team")).alias("best"))
    return best.select("node", "shard", "best.to", "best.team").where("to <> shard")


def _moves(wishes: DataFrame, held: list[int], quotas: list[int]) -> DataFrame | None:
    """The wishes that are granted, as ``(node, to)``; updates ``held``.  None when there are none."""
    shards = range(len(held))
    asked = [[0] * len(held) for _ in shards]
    for r in wishes.groupBy("shard", "to").count().collect():
        asked[r["shard"]][r["to"]] = r["count"]
    granted = within_quotas(asked, [q - h for q, h in zip(quotas, held, strict=True)])
    if not any(map(sum, granted)):
        return None
    for s in shards:
        held[s] += sum(granted[k][s] for k in shards) - sum(granted[s])
    if granted == asked:
        return wishes.select("node", "to")
    # Wishes are numbered by kind and group, so that groups move as a whole.
    flat = [n for row in asked for n in row]
    before = [sum(flat[:k]) for k in range(len(flat))]
    kind = F.col("shard") * len(held) + F.col("to")
    limit = _pick([b + g for b, g in zip(before, (n for row in granted for n in row), strict=True)], kind)
    return numbered(wishes, "place", "shard", "to", "team", "node").where(F.col("place") < limit).select("node", "to")


def place_in_shards(rows: DataFrame, links: list[str], shards: int = SHARDS, rounds: int = ROUNDS) -> DataFrame:
    """``rows`` with a struct column ``place`` of ``shard`` and ``slot``, the row's number in its shard.

    Rows equal in any column of ``links`` are linked.  The struct takes another
    name if ``rows`` has a column ``place``; it is always the last one.
    """
    node, shard, slot = (free_name(rows.columns, c) for c in ("node", "shard", "slot"))
    nodes = stored(rows.withColumn(node, F.monotonically_increasing_id()), "rows")
    quotas = even(nodes.count(), shards)
    linked = stored(_linked(nodes, node, links), "linked")
    start = numbered(linked.select("node").distinct(), "number", "node").select("node", (F.col("number") % shards).cast("int").alias("shard"))
    start = stored(start, "start")
    held = even(start.count(), shards)
    linked = stored(linked.join(start, "node"), "linked")
    for turn in range(rounds):
        wishes = stored(_wishes(linked, quotas, held, turn), "wishes")
        moves = _moves(wishes, held, quotas)
        if moves is None:
            break
        moved = linked.join(moves, "node", "left").withColumn("shard", F.coalesce("to", "shard")).drop("to")
        linked = stored(moved, "linked")
    placed = linked.select(F.col("node").alias(node), F.col("shard").alias(shard)).distinct()

    # Linked rows come first in their shard; the others fill the shards in order.
    ordered = numbered(nodes.join(placed, node, "left"), slot, F.asc_nulls_last(shard), node)
    free = [q - h for q, h in zip(quotas, held, strict=True)]
    before = [sum(held[:k]) for k in range(shards)]
    filled = [sum(held) + sum(free[:k]) for k in range(shards)]
    full = F.size(F.filter(F.array(*[F.lit(n).cast("long") for n in filled]), lambda n: n <= F.col(slot))) - 1
    own = F.struct(F.col(shard).cast("int").alias("shard"), (F.col(slot) - _pick(before, F.col(shard))).alias("slot"))
    other = F.struct(full.cast("int").alias("shard"), (F.col(slot) - _pick(filled, full) + _pick(held, full)).alias("slot"))
    place = F.when(F.col(shard).isNotNull(), own).otherwise(other)
    return ordered.select(*rows.columns, place.alias(free_name(rows.columns, "place")))


def run_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document; shards hold equal numbers of rows, and equal texts stay together."""
    text = F.coalesce("text", F.lit(""))
    sizes = table(spark, data_dir, "documents").select(
        "doc_id", (F.octet_length(text) + F.lit(1)).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"), F.sha2(text, 256).alias("same")
    )
    placed = place_in_shards(sizes, ["same"])
    return placed.select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "place.shard", "place.slot", F.lit(None).cast("int").alias("grown_shard")
    )
