"""Near-duplicate documents: b-bit MinHash signatures, a multi-index Hamming join, exact confirmation."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.components import components
from petalflow.llm.steps import in_tiles, open_table, split_by_members, stored
from petalflow.llm.words import mixed, powers, shingle_sets

SHINGLE_WORDS = 5
SIMILARITY = 0.75
#: Minima per signature, 16 bits of each kept. The signature is split into chunks of
#: CHUNK minima. Two signatures that differ in fewer than 2 * HASHES / CHUNK minima
#: have a chunk with one difference at most, so they share a key that leaves one out.
HASHES = 64
CHUNK = 4
#: Signatures further apart than this are not followed up; all pairs up to it share a key.
#: At the similarity asked for, 16 of 64 minima differ on average, and more than 31 in
#: 1.5 of 100,000 pairs.
FARTHEST = 2 * HASHES // CHUNK - 1
#: Members of a group that one task compares; larger groups are compared tile by tile.
TILE = 8192

SIGNATURES = "doc long, n_shingles long, set_a long, set_b long, signature binary, keys array<long>"


def signatures(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """16 bits of each of HASHES minima for each non-empty set (rows of `bounds`)."""
    out = np.empty((len(bounds) - 1, HASHES), np.uint16)
    for k, factor in enumerate(mixed(powers(0xD6E8FEB86659FD93, HASHES + 1)[1:]) | np.uint64(1)):
        out[:, k] = mixed(np.minimum.reduceat(values * factor, bounds[:-1])) >> np.uint64(48)
    return out


def chunk_keys(signature: np.ndarray) -> np.ndarray:
    """For each chunk of each signature, one key per minimum that may differ."""
    wide = signature.astype(np.uint64).reshape(len(signature), HASHES // CHUNK, CHUNK)
    salt = mixed(np.arange(1, HASHES + 1, dtype=np.uint64)).reshape(HASHES // CHUNK, CHUNK)
    parts = mixed(wide + salt)
    keys = parts.sum(2, dtype=np.uint64)[:, :, None] - parts + salt
    return mixed(keys).reshape(len(signature), HASHES).view(np.int64)


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, values, bounds in shingle_sets(batch.column("text"), SHINGLE_WORDS):
            sizes = np.diff(bounds)
            full = np.flatnonzero(sizes)
            if not len(full):
                continue
            cuts = np.concatenate([bounds[full], bounds[-1:]])
            signature = signatures(values, cuts)
            keys = chunk_keys(signature)
            yield pa.record_batch([
                batch.column("doc").take(pa.array(full + first)), pa.array(sizes[full]),
                pa.array(np.add.reduceat(values, cuts[:-1]).view(np.int64)),
                pa.array(np.add.reduceat(mixed(values), cuts[:-1]).view(np.int64)),
                pa.array([row.tobytes() for row in signature], pa.binary()),
                pa.ListArray.from_arrays(pa.array(np.arange(0, keys.size + 1, HASHES, dtype=np.int32)),
                                         pa.array(keys.ravel()))],
                names=["doc", "n_shingles", "set_a", "set_b", "signature", "keys"])


def hubs(ids: np.ndarray, groups: np.ndarray, near: Callable[[int, np.ndarray], np.ndarray]) -> np.ndarray:
    """Within each run of equal `groups`, the smallest id that chains of near members lead to.

    `near(i, rest)` tells which rows of `rest` are near row i. Members leave
    the search once they are reached, so a group of mutual copies costs little
    more than one pass over it.
    """
    out = ids.copy()
    cuts = np.flatnonzero(np.diff(groups, prepend=groups[:1] - 1, append=groups[-1:] + 1))
    for start, end in zip(cuts[:-1].tolist(), cuts[1:].tolist()):
        rest = np.arange(start, end)
        while len(rest) > 1:
            found, todo, rest = [rest[:1]], [int(rest[0])], rest[1:]
            while todo and len(rest):
                hit = near(todo.pop(), rest)
                if hit.any():
                    found.append(rest[hit])
                    todo.extend(rest[hit].tolist())
                    rest = rest[~hit]
            members = np.concatenate(found)
            out[members] = ids[members].min()
    return out


def _signature_hubs(table: pa.Table) -> pa.Table:
    """Edges from documents to the first document of their run of near signatures under one key."""
    table = table.sort_by([("group", "ascending"), ("doc", "ascending")])
    ids, groups = table["doc"].to_numpy(), table["group"].to_numpy()
    signs = np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint16).reshape(-1, HASHES)
    hub = hubs(ids, groups, lambda i, rest: (signs[rest] != signs[i]).sum(1) <= FARTHEST)
    return _edges(ids, hub)


def _text_hubs(table: pa.Table) -> pa.Table:
    """Edges from documents to the first document that confirmed links lead to, within each group."""
    table = table.sort_by([("group", "ascending"), ("doc", "ascending")])
    ids, groups = table["doc"].to_numpy(), table["group"].to_numpy()
    sets = []
    for _, values, bounds in shingle_sets(table["text"], SHINGLE_WORDS):
        sets += np.split(values, bounds[1:-1])
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    codes = np.unique(np.concatenate(sets), return_inverse=True)[1].astype(np.int32)
    own = np.zeros(len(codes) + 1, bool)

    def near(i: int, rest: np.ndarray) -> np.ndarray:
        mine = codes[bounds[i]:bounds[i + 1]]
        own[mine] = True
        if len(rest) == rest[-1] - rest[0] + 1:
            marks, at = own[codes[bounds[rest[0]]:bounds[rest[-1] + 1]]], bounds[rest] - bounds[rest[0]]
        else:
            marks = own[np.concatenate([codes[bounds[j]:bounds[j + 1]] for j in rest])]
            at = np.concatenate([[0], np.cumsum(sizes[rest])[:-1]])
        own[mine] = False
        both = np.add.reduceat(marks, at, dtype=np.int64)
        return 100 * both >= round(100 * SIMILARITY) * (sizes[i] + sizes[rest] - both)

    return _edges(ids, hubs(ids, groups, near))


def _edges(ids: np.ndarray, hub: np.ndarray) -> pa.Table:
    real = ids != hub
    return pa.table({"a": ids[real], "b": hub[real]})


def _compared(members: DataFrame, rows_per_task: int, function: Callable[[pa.Table], pa.Table]) -> DataFrame:
    """Run `function` over whole groups, many small groups to a task."""
    members = stored(members, "near-members")
    parts = members.count() // rows_per_task + 1
    return (members.groupBy(F.pmod(F.xxhash64("group", F.lit(5)), F.lit(parts)).alias("part"))
            .applyInArrow(function, "a long, b long").distinct())


def near_duplicates(docs: DataFrame) -> DataFrame:
    """For rows (doc_id, text): doc_id, n_shingles, component_id and kept.

    Documents are linked when their sets of distinct 5-word shingles have a
    Jaccard similarity of 0.75 or more; a component holds all that links lead
    to, and its smallest doc_id is kept. Null, empty and wordless texts have no
    shingles and no links. Rows with equal doc_id and text are one document and
    get equal results; other columns of `docs` are ignored, and an empty table
    gives an empty result. A null doc_id gives a null component_id and is kept.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc"), "text")
    signed = stored(docs.filter("doc IS NOT NULL").mapInArrow(_sign, SIGNATURES), "near-signatures")
    same = ["n_shingles", "set_a", "set_b"]
    firsts = signed.groupBy(*same).agg(F.min_by(F.struct("doc", "signature", "keys"), "doc").alias("first")).select(
        *same, "first.*")
    firsts = stored(firsts, "near-sets")
    keyed = in_tiles(firsts.select("doc", F.explode("keys").alias("key")), "key", "doc", TILE, 2)
    likely = components(_compared(keyed.join(firsts.select("doc", "signature"), "doc").select(
        "group", "doc", "signature"), 100_000, _signature_hubs))
    likely = likely.select(F.col("node").alias("doc"), "component")
    texts = split_by_members(docs, "doc", likely.select("doc"))[0].join(
        in_tiles(likely, "component", "doc", TILE, 2), "doc")
    linked = components(_compared(texts.select("group", "doc", "text"), 2_000, _text_hubs))
    sets = (firsts.select(*same, "doc").join(linked.withColumnRenamed("node", "doc"), "doc", "left")
            .select(*same, F.coalesce("component", "doc").alias("component")))
    found = signed.select("doc", *same).join(sets, same).select("doc", "n_shingles", "component").distinct()
    return (docs.select("doc").join(found, "doc", "left")
            .select(F.col("doc").alias("doc_id"), F.coalesce("n_shingles", F.lit(0)).cast("long").alias("n_shingles"),
                    F.coalesce("component", "doc").alias("component_id"),
                    F.coalesce(F.coalesce("component", "doc") == F.col("doc"), F.lit(True)).alias("kept")))


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Component and keep flag of every document, to remove near copies."""
    return near_duplicates(open_table(spark, folder, "documents"))
