"""Shards of even size that keep linked documents together, by balanced label propagation."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalflow.llm.steps import open_table, running_total, stored

SHARDS = 40
#: Pieces per shard into which the copies of one text may be cut, so that a text
#: with a third of all rows can still be spread evenly.
PIECES = 64
#: A unit with more than this part of a shard's even share is placed by itself, so there are
#: fewer than HEAVY such units per shard.
HEAVY = 64
#: How far over its even share a shard may fill up while groups gather; the last step evens it out.
SLACK = 1.25


def _pick(values: dict[int, float], index: Column) -> Column:
    """The number that the shard `index` has in a per-shard table."""
    return F.element_at(F.array(*[F.lit(float(values.get(s, 0.0))) for s in range(len(values))]), index + 1)


def _per_shard(df: DataFrame, shard: str, size: str, shards: int) -> dict[int, float]:
    found = {r[0]: float(r[1] or 0) for r in df.groupBy(shard).agg(F.sum(size)).collect() if r[0] is not None}
    return {s: found.get(s, 0.0) for s in range(shards)}


def place_heavy(units: list[tuple[int, int, int]], shards: int, capacity: float) -> tuple[list[tuple], list[float]]:
    """(link, piece, shard) for heavy units (link, piece, bytes), and the bytes in each shard.

    Groups of linked units go, largest first, where most room is left; a group goes
    on to the next such shard when one is full.
    """
    groups: dict[int, list[tuple[int, int]]] = {}
    for link, piece, size in sorted(units):
        groups.setdefault(link, []).append((size, piece))
    load, placed = [0.0] * shards, []
    for link, members in sorted(groups.items(), key=lambda group: (-sum(size for size, _ in group[1]), group[0])):
        shard = load.index(min(load))
        for size, piece in members:
            if load[shard] and load[shard] + size > capacity:
                shard = load.index(min(load))
            load[shard] += size
            placed.append((link, piece, shard))
    return placed, load


def propagate_labels(units: DataFrame, shards: int, capacity: dict[int, float], rounds: int = 8) -> DataFrame:
    """Move linked units to the shard that holds most of their group, within each shard's room.

    `units` has (link, piece, bytes, shard). In every round a group proposes
    the shard with room where most of its bytes lie, and its units elsewhere
    move there if fewer bytes of the group lie where they are. A shard takes
    only the share of the proposals that fits into its room, chosen by hash.
    """
    for turn in range(rounds):
        load = _per_shard(units, "shard", "bytes", shards)
        room = {s: capacity[s] - load[s] for s in load}
        votes = (units.groupBy("link", "shard").agg(F.sum("bytes").alias("votes"))
                 .withColumn("open", _pick(room, F.col("shard")) > 0))
        group = Window.partitionBy("link")
        # Ties go by a hash, so that no shard draws more groups than another.
        ranked = votes.withColumn("rank", F.struct("votes", F.xxhash64("link", "shard").alias("tie"), "shard"))
        ranked = ranked.withColumn("best", F.max(F.when(F.col("open"), F.col("rank"))).over(group))
        plan = ranked.filter("best > rank").select("link", "shard", F.col("best.shard").alias("target"))
        proposed = stored(units.join(plan, ["link", "shard"], "left"), "shard-proposals")
        inflow = _per_shard(proposed, "target", "bytes", shards)
        if not any(inflow.values()):
            return proposed.drop("target")
        share = {s: min(1.0, max(0.0, room[s]) / inflow[s]) if inflow[s] else 0.0 for s in room}
        draw = F.pmod(F.xxhash64("link", "piece", F.lit(turn)), F.lit(1 << 30)) / float(1 << 30)
        taken = F.col("target").isNotNull() & (draw < _pick(share, F.coalesce("target", F.lit(0))))
        units = proposed.withColumn("shard", F.when(taken, F.col("target")).otherwise(F.col("shard"))).drop("target")
    return units


def assign_units(units: DataFrame, shards: int) -> DataFrame:
    """Give every unit (link, piece, bytes, linked) a shard; all shards get about equal bytes."""
    total, rows = units.agg(F.sum("bytes"), F.count(F.lit(1))).first()
    even = float(total or 0) / shards
    is_heavy = F.col("bytes") * HEAVY > even
    # Fewer than HEAVY * shards rows, whatever the data.
    heavy, load = place_heavy([tuple(r) for r in units.filter(is_heavy).select("link", "piece", "bytes").collect()], shards, even)
    placed = units.sparkSession.createDataFrame(heavy, "link long, piece int, shard int")
    capacity = {s: max(0.0, even - load[s]) for s in range(shards)}
    units = units.filter(~is_heavy).withColumn("shard", F.pmod("piece", F.lit(shards)).cast("int"))
    linked = propagate_labels(units.filter("linked"), shards, {s: SLACK * room for s, room in capacity.items()})
    # Linked units come first in each shard, then single ones from large to small, so
    # those that give way to even out sizes are small and cut no link.
    ordered = linked.unionByName(units.filter("NOT linked")).withColumns({
        "class": F.when(F.col("linked"), 0).otherwise(64 - F.floor(F.log2(F.greatest("bytes", F.lit(1)))).cast("int")),
        "place": F.xxhash64("link", F.when(~F.col("linked"), F.col("piece")))})
    filled = stored(running_total(ordered, ["shard"], ["class", "place"], F.col("bytes"), "reached", rows), "shard-fill")
    stays = F.col("reached") - F.col("bytes") / 2 <= _pick(capacity, F.col("shard"))
    held = _per_shard(filled.filter(stays), "shard", "bytes", shards)
    spare = filled.filter(~stays).drop("reached")
    pool = spare.agg(F.sum("bytes")).first()[0]
    kept = filled.filter(stays).select("link", "piece", "shard").unionByName(placed)
    if not pool:
        return kept
    gaps = [max(0.0, capacity[s] - held[s]) for s in range(shards)]
    scale = sum(gaps) / float(pool)
    edges = [sum(gaps[:s + 1]) for s in range(shards - 1)]
    spare = running_total(spare.withColumn("all", F.lit(0)), ["all"], ["class", "place"], F.col("bytes"), "reached", rows)
    middle = (F.col("reached") - F.col("bytes") / 2) * scale
    into = sum((F.when(middle > edge, 1).otherwise(0) for edge in edges), F.lit(0))
    return kept.unionByName(spare.select("link", "piece", into.cast("int").alias("shard")))


def assign_shards(rows: DataFrame, link: Column, spread: Column, size: Column, shards: int = SHARDS) -> DataFrame:
    """Add `shard` (0 to shards - 1) to `rows`: even sums of `size`, rows of equal `link` together.

    Rows whose `link` is null have no neighbours. `spread` (an id) tells the
    rows of a group apart; rows equal in both go to the same shard. A group
    larger than a shard fills as few shards as it needs. A column `shard` that
    `rows` already has is replaced. An empty table stays empty.
    """
    piece = F.pmod(F.xxhash64(spread, F.lit(7)), F.lit(shards * PIECES)).cast("int")
    rows = rows.drop("shard").withColumns({
        "__link": F.coalesce(link, F.xxhash64(spread, F.lit(3))),
        "__piece": piece, "__size": F.coalesce(size, F.lit(0)).cast("long")})
    units = (rows.groupBy(F.col("__link").alias("link"), F.col("__piece").alias("piece"))
             .agg(F.sum("__size").alias("bytes"))
             .withColumn("linked", F.count(F.lit(1)).over(Window.partitionBy("link")) > 1))
    found = assign_units(stored(units, "shard-units"), shards)
    found = found.select(F.col("link").alias("__link"), F.col("piece").alias("__piece"), "shard")
    return rows.join(found, ["__link", "__piece"]).drop("__link", "__piece", "__size")


def text_link(text: Column) -> Column:
    """A 64-bit key that equal texts share; null for a missing text."""
    return F.when(text.isNotNull(), F.xxhash64(text))


def text_size(text: Column) -> Column:
    """What a document takes up in a shard: the UTF-8 bytes of its text and 16 for the record."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 16).cast("long")


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and the place in it of every document, by even bytes; copies of a text share a shard."""
    text = F.col("text")
    docs = open_table(spark, folder, "documents").select(
        "doc_id", text_size(text).alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        text_link(text).alias("link"))
    docs = stored(docs, "shard-documents")
    placed = assign_shards(docs, F.col("link"), F.col("doc_id"), F.col("size"))
    placed = placed.withColumns({"part": F.lit(0), "order": F.xxhash64("doc_id")})
    placed = running_total(placed, ["shard"], ["part", "order"], F.lit(1), "slot", docs.count())
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         (F.col("slot") - 1).cast("long").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))
