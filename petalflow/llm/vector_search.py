"""Exact top-k search by inner product: blocks in order of their bounds, until none can reach the k-th score."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.steps import open_table, stored

NEIGHBOURS = 10
SCALE = 1024
#: Every row whose id is divisible by this is a query.
QUERY_STEP = 100
#: Rows and queries that one task holds, and rows per block.
SHARD_ROWS, QUERY_ROWS, BLOCK_ROWS = 8_192, 4_096, 64


def block_order(vectors: np.ndarray) -> np.ndarray:
    """An order in which similar rows lie together: halves are cut at the widest component, over and over."""
    out, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= BLOCK_ROWS:
            out.append(rows)
            continue
        widest = int(np.argmax(vectors[rows].std(0)))
        cut = -(-len(rows) // (2 * BLOCK_ROWS)) * BLOCK_ROWS
        rows = rows[np.argsort(vectors[rows, widest], kind="stable")]
        todo += [rows[cut:], rows[:cut]]
    return np.concatenate(out)


def best_matches(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray,
                 k: int = NEIGHBOURS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query number, id, score) of the k best rows for each query, itself left out; ties go to smaller ids.

    Each block keeps the largest and smallest value of every component. Their
    products with a query, summed, are more than any row of the block can
    score, so blocks are scored from the highest bound down, and the rest are
    skipped once the k-th best score is above their bound.
    """
    order = np.lexsort([ids])
    order = order[block_order(vectors[order])]
    vectors, ids = vectors[order], ids[order]
    cuts = np.arange(0, len(ids), BLOCK_ROWS)
    high, low = np.maximum.reduceat(vectors, cuts), np.minimum.reduceat(vectors, cuts)
    bounds = np.maximum(queries, 0) @ high.T + np.minimum(queries, 0) @ low.T
    found = []
    for q, (query, bound) in enumerate(zip(queries, bounds)):
        blocks = np.argsort(-bound, kind="stable")
        got_ids, got, at, step = ids[:0], vectors[:0, 0], 0, 2
        while at < len(blocks):
            if len(got) >= k:
                blocks = blocks[:np.searchsorted(-bound[blocks], -got[-1], "right")]
            take = blocks[at:at + step]
            if not len(take):
                break
            rows = (cuts[take][:, None] + np.arange(BLOCK_ROWS)).ravel()
            rows = rows[rows < len(ids)]
            rows = rows[ids[rows] != query_ids[q]]
            got_ids, got = np.concatenate([got_ids, ids[rows]]), np.concatenate([got, vectors[rows] @ query])
            top = np.lexsort([got_ids, -got])[:k]
            got_ids, got = got_ids[top], got[top]
            at, step = at + step, step * 2
        found.append((np.full(len(got), q), got_ids, got))
    return tuple(map(np.concatenate, zip(*found)))


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.combine_chunks()
    out = np.zeros((len(rows), width))
    sizes = rows.value_lengths().to_numpy(zero_copy_only=False)
    filled = np.arange(width) < sizes[:, None]
    out[filled] = rows.flatten().to_numpy(zero_copy_only=False)
    # Sums below 2**53 are exact as doubles; larger ones need integers.
    return out if np.abs(out).max(initial=0) ** 2 * width < 1 << 53 else out.astype(np.int64)


def _search(table: pa.Table) -> pa.Table:
    ask = table["is_query"].to_numpy()
    width = max([1, *table["vector"].combine_chunks().value_lengths().to_pylist()])
    vectors, ids = _matrix(table["vector"], width), table["vec_id"].to_numpy()
    empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                      "score": pa.array([], pa.int64())})
    if not ask.any() or ask.all():
        return empty
    query, near, score = best_matches(vectors[ask], ids[ask], vectors[~ask], ids[~ask])
    return pa.table({"query_id": ids[ask][query], "vec_id": near, "score": score.astype(np.int64)})


def usable(vector: Column) -> Column:
    """True for vectors without null, NaN or infinite components."""
    return vector.isNotNull() & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_matches(rows: DataFrame, queries: Column, k: int = NEIGHBOURS) -> DataFrame:
    """(query_id, rank, vec_id, score) for rows (vec_id, embedding) and the condition that makes a row a query.

    Components are scaled by 1024 and rounded down; the score is the inner
    product of these integers. Every query meets all other rows in tiles of
    SHARD_ROWS by QUERY_ROWS. Vectors with unusable components and null ids
    take no part, and shorter vectors count as filled up with zeros. A repeated
    row is found once per repeat, and asks once. Other columns are ignored.
    """
    embedding = F.col("embedding")
    rows = rows.filter(F.col("vec_id").isNotNull() & usable(embedding)).select(
        F.col("vec_id").cast("long").alias("vec_id"), queries.alias("asks"),
        F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE).cast("double")).alias("vector"))
    rows = stored(rows, "search-vectors")
    count, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, groups = count // SHARD_ROWS + 1, asking // QUERY_ROWS + 1
    deal = F.xxhash64("vec_id", F.lit(5))
    
    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    tiles = (rows.select("vec_id", "vector", F.lit(False).alias("is_query"), F.pmod(deal, F.lit(shards)).alias("shard"),
                         every(groups).alias("ask_group"))
             .unionByName(rows.filter("asks").dropDuplicates(["vec_id"]).select(
                 "vec_id", "vector", F.lit(True).alias("is_query"), every(shards).alias("shard"),
                 F.pmod(deal, F.lit(groups)).alias("ask_group"))))
    near = tiles.groupBy("shard", "ask_group").applyInArrow(_search, "query_id long, vec_id long, score long")
    best = near.groupBy("query_id").agg(F.slice(F.array_sort(F.collect_list(F.struct(
        (-F.col("score")).alias("below"), "vec_id"))), 1, k).alias("best"))
    return best.select("query_id", F.posexplode("best").alias("place", "hit")).select(
        "query_id", (F.col("place") + 1).cast("int").alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score"))


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The ten most similar vectors of every hundredth embedding, over all embeddings."""
    return top_matches(open_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
