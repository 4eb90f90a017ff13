"""Remove long byte strings that occur more than once in a corpus, with suffix arrays.

A window is a string of LENGTH bytes. Its anchor is the part of ANCHOR bytes
with the smallest hash, so equal windows have equal anchors. Neighbouring
windows with one anchor form a strip. Strips whose anchor occurs once hold
nothing repeated and are left out early; the others are dealt out by anchor,
which brings all equal windows together, and suffix arrays find them.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.steps import in_tiles, open_table, split_by_members, stored
from petalflow.llm.words import BASE, BASE_INVERSE, mixed, powers, text_chunks

LENGTH, ANCHOR = 200, 50
#: Strips that one task takes, and bytes of text per suffix array.
TASK_STRIPS, SHARD_BYTES = 20_000, 8 << 20
#: Strips of one anchor that are compared in one task; more are compared tile by tile.
TILE = 8_192

STRIPS = "key long, start int, size int, anchor long, strip long"


def strips_of(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, size, anchor hash, content hash) of all strips of some texts."""
    width = LENGTH - ANCHOR + 1
    none = np.zeros(0, np.int64)
    if len(data) < LENGTH:
        return none, none, none, none, none
    total = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * powers(BASE, len(data)), out=total[1:])
    back = powers(BASE_INVERSE, len(data) + 1)
    anchors = mixed((total[ANCHOR:] - total[:-ANCHOR]) * back[:len(data) - ANCHOR + 1])
    # The place in the low half makes the first of equal hashes the smallest.
    least = (anchors & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(anchors), dtype=np.uint64)
    reach = 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    if reach < width:
        least = np.minimum(least[:len(least) - (width - reach)], least[width - reach:])
    at = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
    text = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))[:len(at)]
    valid = np.flatnonzero(np.arange(len(at)) + LENGTH <= bounds[1:][text])
    if not len(valid):
        return none, none, none, none, none
    new = np.flatnonzero((np.diff(at[valid], prepend=-1) != 0) | (np.diff(valid, prepend=-2) != 1))
    start = valid[new]
    size = valid[np.append(new[1:], len(valid)) - 1] + LENGTH - start
    strip = mixed((total[start + size] - total[start]) * back[start] + size.astype(np.uint64))
    return text[start], start - bounds[text[start]], size, anchors[at[start]].view(np.int64), strip.view(np.int64)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, data, bounds in text_chunks(batch.column("text")):
            text, start, size, anchor, strip = strips_of(data, bounds)
            yield pa.record_batch([batch.column("key").take(pa.array(text + first)), pa.array(start.astype(np.int32)),
                                   pa.array(size.astype(np.int32)), pa.array(anchor), pa.array(strip)],
                                  names=["key", "start", "size", "anchor", "strip"])


def suffix_array(data: np.ndarray) -> np.ndarray:
    """All places of `data`, sorted by the bytes that follow them.

    Larsson-Sadakane refinement: suffixes sorted by h bytes are sorted by 2h
    with the rank of the suffix h further on, and only groups that still hold
    several suffixes are sorted again, each within its own range of the array.
    """
    n = len(data)
    # Seven bytes of nine bits each, so that the end of the data sorts before any byte.
    padded = np.concatenate([data.astype(np.uint64) + np.uint64(1), np.zeros(7, np.uint64)])
    first = np.zeros(n, np.uint64)
    for k in range(7):
        first = (first << np.uint64(9)) | padded[k:k + n]
    order = np.argsort(first)
    first = first[order]
    new = np.ones(n, bool)
    np.not_equal(first[1:], first[:-1], out=new[1:])
    # A rank is the first place, counted from 1, of the group in the array.
    rank = np.zeros(n + 1, np.int64)
    rank[order] = np.maximum.accumulate(np.where(new, np.arange(1, n + 1), 0))
    depth = 7
    while True:
        # Only places in groups of two or more, which are those next to a place of equal rank.
        alone = new & np.append(new[1:], True)
        places = np.flatnonzero(~alone)
        if not len(places):
            return order
        rows = order[places]
        key = (rank[rows] << 31) | rank[np.minimum(rows + depth, n)]
        sort = np.argsort(key)
        key, rows = key[sort], rows[sort]
        order[places] = rows
        fresh = np.ones(len(key), bool)
        np.not_equal(key[1:], key[:-1], out=fresh[1:])
        new[places] = fresh
        rank[rows] = np.maximum.accumulate(np.where(fresh, places + 1, 0))
        depth *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """Bytes, up to LENGTH, that each window shares with the one before it in `order`, by place.

    `order` sorts the places at which a window lies inside one of the strips `cuts`.
    Kasai's method: a window shares at least one byte less than the one before it
    in the text did, if the text after that one's partner starts a window too. All
    strips advance side by side.
    """
    before = np.full(len(data) + 1, -1, np.int64)
    before[order[1:]] = order[:-1]
    starts = np.zeros(len(data) + 1, bool)
    starts[order] = True
    shared = np.zeros(len(data), np.int16)
    long = np.diff(cuts) >= LENGTH
    at, end = cuts[:-1][long], cuts[1:][long] - LENGTH + 1
    have = np.zeros(len(at), np.int64)
    while len(at):
        other = before[at]
        live = np.flatnonzero((other >= 0) & (have < LENGTH))
        while len(live):
            live = live[data[at[live] + have[live]] == data[other[live] + have[live]]]
            have[live] += 1
            live = live[have[live] < LENGTH]
        have[other < 0] = 0
        shared[at] = have
        have = np.where(starts[other + 1], np.maximum(have - 1, 0), 0)
        at = at + 1
        on = at < end
        at, end, have = at[on], end[on], have[on]
    return shared


class Shard:
    """The distinct windows of some strips in sorted order, each with how often it occurs."""

    def __init__(self, data: np.ndarray, cuts: np.ndarray, times: np.ndarray):
        self.data = data
        order = suffix_array(data)
        strip = np.repeat(np.arange(len(times)), np.diff(cuts))
        order = order[order + LENGTH <= cuts[1:][strip[order]]]
        fresh = common_prefixes(data, order, cuts)[order] < LENGTH
        kind = np.cumsum(fresh) - 1
        self.window = np.full(len(data), -1, np.int64)
        self.window[order] = kind
        self.total = np.bincount(kind, times[strip[order]]).astype(np.int64)
        self.place = order[fresh]

    def find(self, other: Shard) -> np.ndarray:
        """For each window of `other`, the number of the same window here, or -1, by binary search."""
        low, high = np.zeros(len(other.place), np.int64), np.full(len(other.place), len(self.place))
        found = np.full(len(other.place), -1, np.int64)
        live = np.flatnonzero(low < high)
        while len(live):
            middle = (low[live] + high[live]) // 2
            sign = _compare(other.data, other.place[live], self.data, self.place[middle])
            found[live[sign == 0]] = middle[sign == 0]
            low[live[sign > 0]] = middle[sign > 0] + 1
            high[live[sign < 0]] = middle[sign < 0]
            live = live[(sign != 0)]
            live = live[low[live] < high[live]]
        return found


def _compare(a: np.ndarray, at: np.ndarray, b: np.ndarray, there: np.ndarray) -> np.ndarray:
    """Signs of the comparison of windows of `a` and `b`, byte by byte."""
    sign, live = np.zeros(len(at), np.int8), np.arange(len(at))
    for k in range(LENGTH):
        x, y = a[at[live] + k], b[there[live] + k]
        sign[live] = (x > y).astype(np.int8) - (x < y)
        live = live[x == y]
        if not len(live):
            break
    return sign


def repeated_windows(data: np.ndarray, cuts: np.ndarray, times: np.ndarray, shard_bytes: int = SHARD_BYTES) -> np.ndarray:
    """Which places of the strips data[cuts[i]:cuts[i+1]], seen times[i] times, start a window that occurs twice.

    Strips are sorted in shards of bounded size; each later shard then looks up
    its windows in the earlier ones, and counts are added up on both sides.
    """
    shards, first = [], 0
    while first < len(times):
        last = max(first + 1, int(np.searchsorted(cuts, cuts[first] + shard_bytes, "right")) - 1)
        shards.append(Shard(data[cuts[first]:cuts[last]], cuts[first:last + 1] - cuts[first], times[first:last]))
        first = last
    counts = [shard.total.copy() for shard in shards]
    for j, later in enumerate(shards):
        for i in range(j):
            same = shards[i].find(later)
            hit = same >= 0
            counts[j][hit] += shards[i].total[same[hit]]
            counts[i][same[hit]] += later.total[hit]
    return np.concatenate([np.append(count, 0)[shard.window] > 1 for count, shard in zip(counts, shards)])


def _search(table: pa.Table) -> pa.Table:
    """For each strip, the runs of places at which repeated windows start."""
    anchor, strip = table["anchor"].to_numpy(), table["strip"].to_numpy()
    # A strip comes once for each pair of tiles that it is in.
    order = np.lexsort([strip, anchor])
    again = (np.diff(anchor[order], prepend=0) == 0) & (np.diff(strip[order], prepend=0) == 0)
    again[:1] = False
    one = order[~again]
    texts = table["bytes"].combine_chunks().take(pa.array(one))
    sizes = np.fromiter((len(t.as_buffer()) for t in texts), np.int64, len(texts))
    cuts = np.concatenate([[0], np.cumsum(sizes)])
    data = np.frombuffer(b"".join(texts.to_pylist()), np.uint8)
    twice = repeated_windows(data, cuts, table["times"].to_numpy()[one])
    edges = np.flatnonzero(np.diff(twice, prepend=False, append=False))
    start, end = edges[::2], edges[1::2]
    # Windows never reach over a strip's end, so no run does.
    owner = np.searchsorted(cuts, start, "right") - 1
    return pa.table({"anchor": anchor[one][owner], "strip": strip[one][owner],
                     "first": (start - cuts[owner]).astype(np.int32), "last": (end - 1 - cuts[owner]).astype(np.int32)})


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = {"anchor": [], "strip": [], "times": [], "bytes": []}
        for text, wanted in zip(batch.column("text").to_pylist(), batch.column("wanted").to_pylist()):
            data = text.encode("utf-8", "surrogatepass")
            for w in wanted:
                for name in ("anchor", "strip", "times"):
                    rows[name].append(w[name])
                rows["bytes"].append(data[w["start"]:w["start"] + w["size"]])
        yield pa.record_batch([pa.array(rows["anchor"], pa.int64()), pa.array(rows["strip"], pa.int64()),
                               pa.array(rows["times"], pa.int64()), pa.array(rows["bytes"], pa.binary())],
                              names=list(rows))


def _rest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge the runs of each text and take them out of it."""
    for batch in batches:
        out = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
            data, kept, spans, at = text.encode(), [], [], 0
            for start, end in sorted((r["first"], r["last"] + LENGTH) for r in runs or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            for start, end in spans:
                kept.append(data[at:start])
                at = end
            out.append((len(data), spans, b"".join([*kept, data[at:]])))
        sizes, spans, kept = zip(*out) if out else ([],) * 3
        yield pa.record_batch([batch.column("doc_id"), pa.array(sizes, pa.int64()),
                               pa.array(spans, pa.list_(pa.list_(pa.int32()))), pa.array(kept, pa.binary())],
                              names=["doc_id", "n_bytes", "spans", "kept"])


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(key, runs) for rows (key, text): where windows start that occur twice or more in all texts."""
    strips = stored(texts.mapInArrow(_cut, STRIPS), "repeat-strips")
    anchors = stored(strips.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("anchor"),
                     "repeat-anchors")
    shared = stored(split_by_members(strips, "anchor", anchors)[0].join(anchors, "anchor"), "repeat-shared")
    # Equal strips are sorted once, with the number of times they occur.
    kinds = shared.groupBy("anchor", "strip").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("key", "start", "size")).alias("at"))
    wanted = stored(kinds.groupBy("at.key").agg(F.collect_list(
        F.struct("anchor", "strip", "times", "at.start", "at.size")).alias("wanted")), "repeat-wanted")
    holders = split_by_members(texts, "key", wanted.select("key"))[0].join(wanted, "key")
    pieces = stored(holders.select("text", "wanted").mapInArrow(
        _pieces, "anchor long, strip long, times long, bytes binary"), "repeat-pieces")
    parts = pieces.count() // TASK_STRIPS + 1
    # Written, so that the join below finds both sides as they are and can split a very common strip.
    found = stored(in_tiles(pieces, "anchor", "strip", TILE, 1)
                   .groupBy(F.pmod(F.xxhash64("group"), F.lit(parts)).alias("part"))
                   .applyInArrow(_search, "anchor long, strip long, first int, last int")
                   .groupBy("anchor", "strip").agg(F.collect_set(F.struct("first", "last")).alias("found")), "repeat-found")
    runs = shared.join(found, ["anchor", "strip"]).select("key", "start", F.explode("found").alias("f"))
    return stored(runs.groupBy("key").agg(F.collect_set(F.struct(
        (F.col("start") + F.col("f.first")).alias("first"), (F.col("start") + F.col("f.last")).alias("last")))
        .alias("runs")), "repeat-runs")


def without_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, spans, kept) for rows (doc_id, text).

    Every byte that a repeated 200-byte string covers is removed, wherever the
    string lies; repeats are judged on the whole input, so no copy stays. `spans`
    are the removed [start, end) runs and `kept` is what is left, as bytes,
    since a cut may split a character. Null texts count as empty. Repeated rows
    repeat each other's text. Other columns are ignored.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "key", F.xxhash64("doc_id", "text"))
    runs = repeated_runs(docs.select("key", "text"))
    touched, others = split_by_members(docs, "key", runs.select("key"))
    cut = touched.join(runs, "key", "left").select("doc_id", "text", "runs").mapInArrow(
        _rest, "doc_id long, n_bytes long, spans array<array<int>>, kept binary")
    return cut.unionByName(others.select(
        "doc_id", F.octet_length("text").cast("long").alias("n_bytes"),
        F.array().cast("array<array<int>>").alias("spans"), F.col("text").cast("binary").alias("kept")))


def document_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without repeated passages, as sizes and a digest."""
    return without_repeats(open_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).cast("long").alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
