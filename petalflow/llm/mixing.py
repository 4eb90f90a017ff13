"""Mix sources to target weights by Sainte-Laguë apportionment of equal-token blocks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalflow.llm.steps import open_table, row_key, stored

WORD = r"[^\x20\x09-\x0D]+"
#: Relative weights dealt to the sources in name order, over and over.
WEIGHTS = (5, 2, 1)
#: Size of the mix as a share of all words, and how often a source may be repeated.
SHARE, REPEATS = 1.5, 2
#: Words in a block, the unit that is apportioned.
BLOCK_WORDS = 16
#: Rows of a shard on average, and the fewest that a source is dealt into shards by.
SHARD_ROWS, LEAST_ROWS = 20_000, 1_000


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = WEIGHTS, share: float = SHARE) -> DataFrame:
    """Add `target` to (source, source_size): words the mix should take from each source.

    Sources take weights in code-point order, null last, and share `share` of
    all words by weight. A source gives REPEATS times its size at most; what it
    cannot give is shared out among the others by weight. Sources are sorted by
    the level at which they run dry, which gives the final level in one pass.
    """
    named = Window.orderBy(F.col("source").asc_nulls_last())
    place = (F.row_number().over(named) - 1) % len(weights) + 1
    most = F.col("source_size") * float(REPEATS)
    table = (sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), place))
             .withColumn("dry", most / F.col("weight")))
    drier = Window.orderBy("dry", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    table = table.withColumn("level", (
        F.sum("source_size").over(everything) * share - F.coalesce(F.sum(most).over(drier), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(drier), F.lit(0))))
    level = F.min(F.when(F.col("level") <= F.col("dry"), F.struct("dry", "level"))).over(everything)["level"]
    target = F.coalesce(F.least(most, level * F.col("weight")), most)
    return table.withColumn("target", target).select("source", "source_size", "target")


def apportioned(claims: DataFrame, group: str, claim: str, seats: str, name: str, least: int = 0) -> DataFrame:
    """Add `name`: how many of its group's `seats` each row gets by Sainte-Laguë.

    Seats go to the highest quotients claim / (2k - 1), where k counts a row's own
    seats; each row has `least` beforehand if it claims anything, for which
    `seats` must suffice. Rounding all claims for somewhat fewer and somewhat more
    seats bounds what each row can get, so only about four quotients a row are
    ranked, however many seats there are. Ties go to equal rows in column order.
    """
    everyone = Window.partitionBy(group)
    rows, share = F.count(F.lit(1)).over(everyone), F.try_divide(F.col(claim), F.sum(claim).over(everyone))
    bounded = claims.withColumns({"__rows": rows, "__share": F.coalesce(share, F.lit(0.0))}).withColumn(
        "__sure", F.greatest(F.when(F.col(claim) > 0, least).otherwise(0), F.floor(
            F.col("__share") * F.greatest(F.col(seats) - 2 * F.col("__rows"), F.lit(0)) + 0.5))).withColumn(
        "__most", F.greatest("__sure", F.floor(F.col("__share") * (F.col(seats) + 2 * F.col("__rows")) + 0.5)))
    left = F.col(seats) - F.sum("__sure").over(everyone)
    # The first entry of a row stands for its sure seats; it ranks before all quotients.
    entries = bounded.withColumn("__left", left).withColumn("__k", F.explode(F.sequence("__sure", "__most"))).withColumn(
        "__quotient", F.when(F.col("__k") > F.col("__sure"), F.col(claim) / (2 * F.col("__k") - 1)))
    ranked = entries.withColumn("__rank", F.row_number().over(
        everyone.orderBy(F.col("__quotient").desc_nulls_first(), *claims.columns)))
    return (ranked.filter(F.col("__rank") <= F.col("__rows") + F.col("__left"))
            .groupBy(*claims.columns).agg(F.max("__k").alias(name)))


def source_blocks(targets: DataFrame) -> DataFrame:
    """Add `blocks` to the sources of `source_targets`: their parts of all blocks of the mix, one at least."""
    everything = Window.partitionBy()
    total = F.greatest(F.floor(F.sum("target").over(everything) / BLOCK_WORDS + 0.5), F.count(F.lit(1)).over(everything))
    claims = targets.withColumns({"__mix": F.lit(0), "__blocks": total})
    return apportioned(claims, "__mix", "target", "__blocks", "blocks", least=1).drop("__mix", "__blocks")


def with_taken(rows: DataFrame, seed: int = 11) -> DataFrame:
    """Add source_size, target and taken (words the mix takes, repeats counted) to rows (doc_id, source, size).

    The mix has a fixed number of blocks of BLOCK_WORDS, which go to the sources
    by highest quotients of their targets. A source is dealt into shards of
    bounded size by hash, which get its blocks by highest quotients of their
    sizes. A shard's documents, laid end to end in a seeded order, form its
    blocks; it takes them from the start and starts over when they run out, so
    documents stay whole but for the last one. Nothing is taken more than REPEATS
    times, so a source whose blocks reach that limit gives all it has. Null
    sources count as one source, a null size as 0. Columns of `rows` with these
    names are replaced; others are kept. An empty table stays empty.
    """
    named = F.xxhash64(F.col("source").isNull(), "source")
    rows = rows.drop("source_size", "target", "taken").withColumns({
        "size": F.coalesce("size", F.lit(0)).cast("long"), "__source": named})
    counted = stored(rows.groupBy("source", "__source").agg(
        F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("__rows")), "mix-sources")
    shards = (counted.agg(F.sum("__rows")).first()[0] or 0) // SHARD_ROWS + 1
    targets = source_blocks(source_targets(counted.select("source", "source_size"))).withColumn("__source", named)
    # A small source stays together, however large the table is.
    dealt = counted.select("__source", F.least(F.lit(shards), F.floor(F.col("__rows") / LEAST_ROWS) + 1).alias("__shards"))
    rows = rows.join(dealt, "__source").withColumn(
        "__shard", F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.col("__shards"))).drop("__shards")
    cell = ["__source", "__shard"]
    claims = rows.groupBy(*cell).agg(F.sum("size").alias("__size")).join(targets.drop("source"), "__source")
    most = F.col("__size") * REPEATS
    quota = F.when(F.col("blocks") * BLOCK_WORDS >= F.col("source_size") * REPEATS, most).otherwise(
        F.least(F.col("__own") * BLOCK_WORDS, most))
    quotas = apportioned(claims, "__source", "__size", "blocks", "__own").withColumn("__quota", quota).drop("blocks", "__own")
    order = Window.partitionBy(*cell).orderBy(F.xxhash64("doc_id", F.lit(seed + 1)), "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, 0)
    left = F.col("__quota") % F.greatest("__size", F.lit(1))
    rounds = F.floor(F.col("__quota") / F.greatest("__size", F.lit(1)))
    part = F.greatest(F.lit(0), F.least(F.col("size"), left - (F.col("__end") - F.col("size"))))
    return (rows.join(quotas, cell).withColumn("__end", F.sum("size").over(order))
            .withColumn("taken", (rounds * F.col("size") + part).cast("long"))
            .drop("__source", "__shard", "__size", "__quota", "__end"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The mix itself: each document as often as it is taken, the last copy cut after the words taken of it.

    Returns the columns of `docs`, with `n_chars` counted anew where a text is
    cut; all others are passed on as they are, whatever their names.
    """
    text = F.col("text")
    rows = docs.select(row_key(F.col("doc_id"), text).alias("doc_id"), "source", word_count(text).alias("size"), F.struct(
        *[docs[f"`{name}`"].alias(f"c{i}") for i, name in enumerate(docs.columns)]).alias("row"))
    taken = with_taken(rows)
    copies = F.ceil(F.col("taken") / F.col("size")).cast("int")
    rows = taken.filter("taken > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), copies)))
    words = F.least(F.col("size"), F.col("taken") - (F.col("copy") - 1) * F.col("size")).cast("int")
    whole = F.col("row")[f"c{docs.columns.index('text')}"]
    pieces = F.regexp_extract_all(whole, F.lit(r"[\x20\x09-\x0D]*" + WORD), F.lit(0))
    cut = words < F.col("size")
    rows = rows.select("row", cut.alias("cut"), F.when(cut, F.array_join(F.slice(pieces, F.lit(1), words), "")).otherwise(
        whole).alias("text"))
    columns = {name: F.col("row")[f"c{i}"] for i, name in enumerate(docs.columns)} | {"text": F.col("text")}
    if "n_chars" in columns:
        columns["n_chars"] = F.when(F.col("cut"), F.length("text")).otherwise(columns["n_chars"])
    return rows.select(*[column.alias(name) for name, column in columns.items()])


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the mix takes, with its source's size and target."""
    docs = open_table(spark, folder, "documents").select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return with_taken(stored(docs, "mix-documents")).select("doc_id", "size", "source_size", "target", "taken", "source")
