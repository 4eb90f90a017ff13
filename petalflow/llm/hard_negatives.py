"""Hard negatives for contrastive training: rows of other labels that score nearly as high as an anchor's positives."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from petalflow.llm.steps import stored
from petalflow.llm.vector_search import usable

SCALE = 256
POSITIVES, NEGATIVES = 5, 3
#: Per cent of the positive's score that a negative must reach, and may reach.
LEAST_SHARE, MOST_SHARE = 50, 95
#: Candidates and anchors that one task multiplies.
CANDIDATE_ROWS, ANCHOR_ROWS = 4_096, 1_024
#: Matrices with a side up to this are multiplied directly.
DIRECT = 32
#: Partial heaps that one step merges.
MERGED = 256
_NONE = np.iinfo(np.int64).min
_HITS = "anchor_id long, place int, vec_id long, score long, shard long"


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b in doubles where every sum stays exact (below 2**53), in integers otherwise."""
    largest = float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[1]
    if largest < 1 << 53:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """a @ b of int64 matrices by Strassen's recursion: seven half-sized products in place of eight.

    Odd sides are filled up with zeros. Additions are exact integers modulo
    2**64, so every score that fits 64 bits comes out right.
    """
    rows, inner, columns = *a.shape, b.shape[1]
    if min(rows, inner, columns) <= DIRECT:
        return _direct(a, b)
    a = np.pad(a, ((0, rows % 2), (0, inner % 2)))
    b = np.pad(b, ((0, inner % 2), (0, columns % 2)))
    i, j, k = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:i, :j], a[:i, j:], a[i:, :j], a[i:, j:]
    b11, b12, b21, b22 = b[:j, :k], b[:j, k:], b[j:, :k], b[j:, k:]
    m1 = product(a11 + a22, b11 + b22)
    m2 = product(a21 + a22, b11)
    m3 = product(a11, b12 - b22)
    m4 = product(a22, b21 - b11)
    m5 = product(a11 + a12, b22)
    m6 = product(a21 - a11, b11 + b12)
    m7 = product(a12 - a22, b21 + b22)
    out = np.empty((2 * i, 2 * k), np.int64)
    out[:i, :k], out[:i, k:] = m1 + m4 - m5 + m7, m3 + m5
    out[i:, :k], out[i:, k:] = m2 + m4, m1 - m2 + m3 + m6
    return out[:rows, :columns]


def highest(scores: np.ndarray, allowed: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """(row, column) of the k highest allowed scores of each row; of equal ones, the first columns."""
    left = np.where(allowed, scores, _NONE)
    every, rows, columns = np.arange(len(left)), [], []
    for _ in range(min(k, left.shape[1])):
        best = left.argmax(1)
        found = left[every, best] > _NONE
        if not found.any():
            break
        rows.append(every[found])
        columns.append(best[found])
        left[every, best] = _NONE
    none = np.zeros(0, np.int64)
    return np.concatenate([none, *rows]), np.concatenate([none, *columns])


def _matrix(column: pa.ChunkedArray, width: int) -> np.ndarray:
    rows = column.combine_chunks()
    out = np.zeros((len(rows), width), np.int64)
    out[np.arange(width) < rows.value_lengths().to_numpy()[:, None]] = rows.flatten().to_numpy()
    return out


def _hits(anchors: pa.Table, others: pa.Table, found: Sequence[tuple[int, np.ndarray, np.ndarray]],
          scores: np.ndarray) -> pa.Table:
    rows, columns = (np.concatenate([hit[part] for hit in found]) for part in (1, 2))
    return pa.table({
        "anchor_id": anchors["vec_id"].to_numpy()[rows],
        "place": np.concatenate([np.full(len(hit[1]), hit[0], np.int32) for hit in found]),
        "vec_id": others["vec_id"].to_numpy()[columns],
        "score": scores[rows, columns],
        "shard": np.full(len(rows), others["shard"][0].as_py() if len(others) else 0, np.int64)})


def _scored(tile: pa.Table) -> tuple[pa.Table, pa.Table, np.ndarray, np.ndarray, np.ndarray]:
    """Anchors, other rows by id, their scores, and which pairs are two rows of the same label or of different ones."""
    tile = tile.sort_by("vec_id")
    asks = tile["is_anchor"].to_numpy()
    anchors, others = tile.filter(pa.array(asks)), tile.filter(pa.array(~asks))
    width = max([1, *tile["vector"].combine_chunks().value_lengths().to_pylist()])
    scores = product(_matrix(anchors["vector"], width), _matrix(others["vector"], width).T)
    other = anchors["vec_id"].to_numpy()[:, None] != others["vec_id"].to_numpy()
    labels = pa.chunked_array([*anchors["label"].chunks, *others["label"].chunks]).combine_chunks().dictionary_encode()
    codes = labels.indices.to_numpy()
    alike = codes[:len(anchors), None] == codes[len(anchors):]
    return anchors, others, scores, other & alike, other & ~alike


def _nearest_alike(tile: pa.Table) -> pa.Table:
    anchors, others, scores, alike, _ = _scored(tile)
    return _hits(anchors, others, [(0, *highest(scores, alike, POSITIVES))], scores)


def _nearest_in_windows(tile: pa.Table) -> pa.Table:
    anchors, others, scores, _, different = _scored(tile)
    positives = _matrix(anchors["positives"], POSITIVES)
    known = np.arange(POSITIVES) < anchors["positives"].combine_chunks().value_lengths().to_numpy()[:, None]
    found = []
    for place in range(POSITIVES):
        score = positives[:, place]
        least, most = -(-LEAST_SHARE * score // 100), MOST_SHARE * score // 100
        inside = different & known[:, place, None] & (scores >= least[:, None]) & (scores <= most[:, None])
        found.append((place, *highest(scores, inside, NEGATIVES)))
    return _hits(anchors, others, found, scores)


def _by_tiles(rows: DataFrame, shards: int, anchors: DataFrame, groups: int,
              search: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Run `search` on every tile of rows and anchors, dealt into `shards` and `groups`."""
    deal = F.xxhash64("vec_id", F.lit(5))

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n - 1).cast("long")))

    columns = ["vec_id", "label", "vector", "positives"]
    tiles = (rows.withColumn("positives", F.lit(None).cast("array<long>"))
             .select(*columns, F.lit(False).alias("is_anchor"), F.pmod(deal, F.lit(shards)).alias("shard"),
                     every(groups).alias("anchor_group"))
             .unionByName(anchors.select(*columns, F.lit(True).alias("is_anchor"), every(shards).alias("shard"),
                                         F.pmod(deal, F.lit(groups)).alias("anchor_group"))))
    found = tiles.groupBy("shard", "anchor_group").applyInArrow(search, _HITS)
    return found.withColumn("heap", F.array(F.struct((-F.col("score")).alias("below"), "vec_id")))


def _merged(found: DataFrame, shards: int, k: int) -> DataFrame:
    """(anchor_id, place, heap): the k best hits, merged from those of the shards in steps of bounded size."""
    while True:
        last = shards <= MERGED
        found = (found.withColumn("shard", F.lit(0) if last else F.col("shard") % (shards // MERGED + 1))
                 .groupBy("anchor_id", "place", "shard")
                 .agg(F.slice(F.array_sort(F.flatten(F.collect_list("heap"))), 1, k).alias("heap")))
        if last:
            return found.drop("shard")
        shards = shards // MERGED + 1


def hard_negatives(rows: DataFrame, anchors: Column) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for rows (vec_id, embedding, label).

    The condition `anchors` makes a row an anchor. Components are scaled by
    SCALE and rounded down; a score is the inner product of these integers, and
    equal scores go by smaller id. An anchor's positives are its POSITIVES best
    other rows of its label. For each, the NEGATIVES best rows of other labels
    between LEAST_SHARE and MOST_SHARE per cent of its score are returned.

    Rows take no part if their id, label or vector is missing or a component is
    missing or not finite. Shorter vectors count as filled up with zeros. A
    repeated row is found once per repeat, and asks once. Other columns are ignored.
    """
    embedding = F.col("embedding")
    known = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & usable(embedding)
    rows = stored(rows.filter(known).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        anchors.alias("asks"), F.transform(embedding, lambda x: F.floor(x.cast("double") * SCALE)).alias("vector")),
        "negatives-vectors")
    count, asks = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, groups = count // CANDIDATE_ROWS + 1, asks // ANCHOR_ROWS + 1
    asking = (rows.filter("asks").groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
              .select("vec_id", "row.*"))
    unknown = asking.withColumn("positives", F.lit(None).cast("array<long>"))
    first = _by_tiles(rows, shards, unknown, groups, _nearest_alike)
    positives = stored(_merged(first, shards, POSITIVES).select(
        F.col("anchor_id").alias("vec_id"), F.transform("heap", lambda hit: -hit.below).alias("positives"),
        F.transform("heap", lambda hit: hit.vec_id).alias("positive_ids")), "negatives-positives")
    second = _by_tiles(rows, shards, asking.join(positives, "vec_id"), groups, _nearest_in_windows)
    hits = _merged(second, shards, NEGATIVES).join(positives.withColumnRenamed("vec_id", "anchor_id"), "anchor_id")
    at = F.col("place") + 1
    return hits.select(
        "anchor_id", F.element_at("positive_ids", at).alias("positive_id"),
        F.element_at("positives", at).alias("positive_score"), F.posexplode("heap").alias("above", "hit")).select(
        "anchor_id", "positive_id", (F.col("above") + 1).cast("int").alias("rank"), F.col("hit.vec_id").alias("negative_id"),
        "positive_score", (-F.col("hit.below")).alias("negative_score"))
