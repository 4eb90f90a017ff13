"""From raw documents to training shards.

Toxic documents go, one of each group of near copies stays, documents that hold
benchmark questions go, sources are mixed to their target weights, and what is
left is dealt into shards of even size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm import decontamination, mixing, near_duplicates, sharding, toxicity
from petalflow.llm.steps import open_table, row_key, split_by_members, stored, without_members


#: Shorter questions also stand in clean documents by chance, so they remove none.
LEAST_QUESTION_WORDS = 5


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(key, text, row): each document's key and text, and all its columns as they are."""
    return docs.select(row_key(F.col("doc_id"), F.col("text")).alias("key"), "text", F.struct(
        *[docs[f"`{name}`"].alias(f"c{i}") for i, name in enumerate(docs.columns)]).alias("row"))


def plain_rows(keyed: DataFrame, names: list[str]) -> DataFrame:
    """The documents of `keyed_rows` in their own columns."""
    return keyed.select(*[F.col("row")[f"c{i}"].alias(name) for i, name in enumerate(names)])


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that the toxicity model, learned from the labelled ones, rejects."""
    return toxicity.without_toxic(docs, toxicity.learn(docs, open_table(spark, sf_dir, "labels")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near copies, and one of equal rows."""
    keyed = keyed_rows(docs)
    found = near_duplicates.near_duplicates(keyed.select(F.col("key").alias("doc_id"), "text"))
    copies = stored(found.filter("NOT kept").select("doc_id"), "pipeline-copies")
    return plain_rows(one_of_each(without_members(keyed, "key", copies)), docs.columns)


def one_of_each(keyed: DataFrame) -> DataFrame:
    """One row of those with equal key and text; only keys that occur again are shuffled with their texts."""
    again = stored(keyed.groupBy("key").count().filter("count > 1").select("key"), "pipeline-repeated")
    may, others = split_by_members(keyed, "key", again)
    # As text, rows can be ordered whatever their columns hold.
    single = may.groupBy("key", "text").agg(F.min_by("row", F.to_json("row")).alias("row"))
    return single.unionByName(others)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove documents that hold a benchmark question."""
    keyed = keyed_rows(docs)
    found = decontamination.contaminated(keyed.select(F.col("key").alias("doc_id"), "text"),
                                         open_table(spark, sf_dir, "benchmark"), LEAST_QUESTION_WORDS)
    leaks = stored(found.select("doc_id").distinct(), "pipeline-leaks")
    return plain_rows(without_members(keyed, "key", leaks), docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents until each source has its target share."""
    return mixing.mixed_documents(docs)


def deal_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add the shard of each document and bring the documents of a shard together, ready to be written as its files."""
    text = F.col("text")
    dealt = sharding.assign_shards(docs, sharding.text_link(text), F.col("doc_id"), sharding.text_size(text))
    # Large shards are cut into several partitions.
    return dealt.hint("rebalance", F.col("shard"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", deal_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents; each stage starts from the files that the one before it wrote.

    The last files are the training shards: each shard has a folder of its own and can be read alone.
    """
    docs = open_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage(spark, docs, sf_dir)
        docs = stored(docs, "pipeline-" + name.replace(" ", "-"), folders=["shard"] if stage is deal_into_shards else [])
    return docs
