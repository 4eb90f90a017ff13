"""Collocations: phrases whose words occur together far more often than by chance, counted exactly."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from petalflow.llm.steps import open_table, stored

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
#: Bytes of text counted together before they go into the trie; a longer piece is counted alone.
CHUNK_BYTES = 2 << 20
#: Phrases in one hash container before it bursts into one per next word.
BURST = 8_192
#: Phrases, and different words, that a task holds before it spills: some 150 bytes each.
HELD_PHRASES, HELD_WORDS = 500_000, 500_000
#: Phrases that a sorted run holds, about.
RUN_PHRASES = 100_000
#: Bits of the filters that tell which words and pairs are frequent: 8 MB, whatever the data.
FILTER_BITS = 26
#: A candidate goes if a longer one has this percentage of its count or more.
ABSORBED_SHARE = 100
#: Ranking starts with this many parts of each language.
PARTS = 64
_RUN = pa.schema([("lang", pa.string()), ("phrase", pa.string()), ("f", pa.int64())])

#: Ends a piece: these bytes part phrases. A-Z become a-z, and tabs spaces.
_BREAKS = b".,;:!?\n\x0b\x0c\r"
_LETTERS = bytes(range(65, 91))
_TABLE = bytes.maketrans(_BREAKS + _LETTERS + b"\t", b"\n" * len(_BREAKS) + _LETTERS.lower() + b" ")


def spoken(chunk: bytes) -> tuple[list[bytes], np.ndarray]:
    """The different words of a chunk, and which of them stands at each place; between pieces stands their count."""
    data = np.frombuffer(chunk + b"\n", np.uint8)
    inside = (data != 32) & (data != 10)
    edges = np.flatnonzero(np.diff(inside, prepend=False))
    starts, ends = edges[::2], edges[1::2]
    if not len(starts):
        return [], np.zeros(0, np.int32)
    # Each word keeps one separator, so that words lie side by side.
    inside[ends] = True
    packed = data[inside]
    bounds = np.concatenate([[0], np.cumsum(ends - starts + 1)]).astype(np.int32)
    packed[bounds[1:] - 1] = 32
    said = pa.Array.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(packed)])
    said = said.dictionary_encode()
    kinds = len(said.dictionary)
    piece = np.searchsorted(np.flatnonzero(data == 10), starts)
    place = np.arange(len(starts)) + np.cumsum(np.diff(piece, prepend=piece[0]) > 0)
    out = np.full(place[-1] + 1, kinds, np.int32)
    out[place] = said.indices.to_numpy()
    return said.dictionary.buffers()[2].to_pybytes().split(b" ", kinds)[:kinds], out


class Words(dict):
    """Number of each word, given out as words come; 0 is the end of a piece."""

    def __init__(self):
        super().__init__({b"\xff": 0})
        self.words = [b"\xff"]

    def __missing__(self, word: bytes) -> int:
        self[word] = number = len(self.words)
        self.words.append(word)
        return number

    def numbers(self, chunk: bytes) -> np.ndarray:
        """The words of a chunk in order, by number, with a 0 between pieces."""
        return self.numbered(*spoken(chunk))

    def numbered(self, different: list[bytes], places: np.ndarray) -> np.ndarray:
        """Numbers for the places of `spoken`; only different words are looked up, and only those that have a place."""
        used = np.bincount(places, minlength=len(different) + 1)[:-1] > 0
        known = np.zeros(len(different) + 1, np.int64)
        known[:-1][used] = np.fromiter(map(self.__getitem__, compress(different, used.tolist())), np.int64, used.sum())
        return known[places]


def chunks(texts: Iterable[bytes | None]) -> Iterator[bytes]:
    """Lower-cased text with line feeds between pieces, in chunks of whole pieces."""
    waiting, size = [], 0
    for text in texts:
        data, at = (text or b"").translate(_TABLE), 0
        while len(data) - at > CHUNK_BYTES:
            end = data.find(b"\n", at + CHUNK_BYTES)
            end = len(data) if end < 0 else end
            yield data[at:end]
            at = end
        waiting.append(data[at:])
        size += len(waiting[-1]) + 1
        if size > CHUNK_BYTES:
            yield b"\n".join(waiting)
            waiting, size = [], 0
    if waiting:
        yield b"\n".join(waiting)


def counted(ids: np.ndarray, shortest: int, longest: int, known_pair: np.ndarray | None = None
            ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """(phrases as rows of word numbers, counts) for each length, of the phrases in `ids`.

    A phrase is numbered by the number of its first words and its last word, so
    equal numbers mean equal phrases. `known_pair` says where pairs of words
    start that longer phrases may hold; without it, they may hold all.
    """
    at = np.flatnonzero(ids)
    node = ids[at]
    for length in range(1, longest + 1):
        if length > 1:
            last = at + length - 1
            inside = last < len(ids)
            at, node, last = at[inside], node[inside], last[inside]
            going = ids[last] > 0
            if known_pair is not None:
                going &= known_pair[last - 1]
            at, node = at[going], node[going] << 32 | ids[last[going]]
        if not len(at):
            return
        _, first, node, counts = np.unique(node, return_index=True, return_inverse=True, return_counts=True)
        if length >= shortest:
            yield ids[at[first][:, None] + np.arange(length)], counts


class PhraseTrie:
    """Counts of phrases in a shallow trie over word numbers, whose leaves are hash containers.

    A container belongs to a path, the first words of its phrases, and maps the
    rest of each phrase to its count; words are four bytes each. All phrases begin
    in one container. One that grows beyond BURST is dealt out to containers whose
    paths are a word longer, unless only single words are left in it.
    """

    def __init__(self):
        self.containers: dict[bytes, dict[bytes, int]] = {}
        self.burst: set[bytes] = set()

    def __len__(self) -> int:
        return sum(map(len, self.containers.values()))

    def add(self, phrases: np.ndarray, counts: np.ndarray) -> None:
        keys, width = phrases.astype(">u4").tobytes(), 4 * phrases.shape[1]
        grown = set()
        for start, count in zip(range(0, len(keys), width), counts.tolist()):
            at, end, path = start, start + width, b""
            while path in self.burst and at < end:
                at += 4
                path = keys[start:at]
            container = self.containers.get(path)
            if container is None:
                container = self.containers[path] = {}
            rest = keys[at:end]
            container[rest] = container.get(rest, 0) + count
            if len(container) > BURST and end - at > 4:
                grown.add(path)
        while grown:
            grown = {longer for path in grown for longer in self._burst(path)}

    def _burst(self, path: bytes) -> Iterator[bytes]:
        """Deal a container out by the next word; yields the new paths that must burst in turn."""
        self.burst.add(path)
        container = self.containers.pop(path)
        if b"" in container:
            self.containers[path] = {b"": container.pop(b"")}
        dealt = set()
        for rest, count in container.items():
            longer = path + rest[:4]
            dealt.add(longer)
            self.containers.setdefault(longer, {})[rest[4:]] = count
        return (longer for longer in dealt if len(self.containers[longer]) > BURST
                and any(len(rest) > 4 for rest in self.containers[longer]))

    def spill(self, keep: int) -> Iterator[tuple[bytes, dict[bytes, int]]]:
        """Take phrases out, largest containers first, until at most `keep` are left.

        Phrases that came once go first: the others are likelier to come again,
        and would then stand in several runs.
        """
        held = len(self)
        for least in (2, 0):
            for path in sorted(self.containers, key=lambda path: -len(self.containers[path])):
                if held <= keep:
                    return
                container = self.containers.pop(path)
                kept = {rest: count for rest, count in container.items() if count >= least} if least else {}
                if kept:
                    self.containers[path] = kept
                    container = {rest: count for rest, count in container.items() if count < least}
                held -= len(container)
                if container:
                    yield path, container


def _run(lang: str, spilled: Iterable[tuple[bytes, dict[bytes, int]]], words: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Sorted runs of phrases and their counts."""
    known, keys, counts = pa.array(words, pa.binary()), [], []
    for path, container in spilled:
        keys += [path + rest for rest in container]
        counts += container.values()
        if len(keys) >= RUN_PHRASES:
            yield _sorted_batch(lang, keys, counts, known)
            keys, counts = [], []
    if keys:
        yield _sorted_batch(lang, keys, counts, known)


def _sorted_batch(lang: str, keys: list[bytes], counts: list[int], words: pa.Array) -> pa.RecordBatch:
    """Phrases, given by the numbers of their words, written out and sorted."""
    said = words.take(pa.array(np.frombuffer(b"".join(keys), ">u4").astype(np.int64)))
    bounds = np.cumsum([0, *map(len, keys)]) // 4
    phrases = pa.compute.binary_join(pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), said), b" ").cast(pa.string())
    return pa.RecordBatch.from_arrays(
        [pa.repeat(lang, len(phrases)), phrases, pa.array(counts, pa.int64())], schema=_RUN).sort_by("phrase")


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit in the bitmap of `phrase_filter`."""
    bits = hashes >> np.uint64(64 - FILTER_BITS)
    return marks[bits >> np.uint64(6)] >> (bits & np.uint64(63)) & np.uint64(1) > 0


def _counts(chunk: bytes, words: Words, shortest: int, longest: int, marks: np.ndarray | None
            ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """What `counted` gives for a chunk. Words that `marks` keeps out of all phrases get no number, so none is held."""
    different, places = spoken(chunk)
    if marks is None:
        return counted(words.numbered(different, places), shortest, longest)
    # Spark's xxhash64 of each word.
    hashes = np.fromiter((xxhash.xxh64_intdigest(word, 42) for word in [*different, b"\xff"]), np.uint64)[places]
    known_pair = None
    if shortest == 2:
        known = _marked(marks, hashes)
    else:
        known_pair = _marked(marks, hashes[:-1] << np.uint64(1) ^ hashes[1:])
        known = np.append(known_pair, False) | np.append(False, known_pair)
    return counted(words.numbered(different, np.where(known, places, len(different))), shortest, longest, known_pair)


def counted_runs(batches: Iterable[pa.RecordBatch], shortest: int, longest: int, marks: np.ndarray | None
                 ) -> Iterator[pa.RecordBatch]:
    """Sorted runs for batches of documents (lang, text).

    What is held stays within HELD_WORDS and HELD_PHRASES, but for the phrases
    of one length in one chunk.
    """
    words, tries = Words(), {}
    for batch in batches:
        table = pa.table({"lang": batch["lang"], "text": batch["text"].cast(pa.binary())})
        for lang in batch["lang"].unique().to_pylist():
            mine = table.filter(pa.compute.equal(table["lang"], lang))
            for chunk in chunks(text.as_py() for text in mine["text"]):
                trie = tries.setdefault(lang, PhraseTrie())
                for phrases, counts in _counts(chunk, words, shortest, longest, marks):
                    trie.add(phrases, counts)
                    if sum(map(len, tries.values())) > HELD_PHRASES:
                        for other, full in tries.items():
                            yield from _run(other, full.spill(len(full) // 2), words.words)
                if len(words) > HELD_WORDS:
                    for other, full in tries.items():
                        yield from _run(other, full.spill(0), words.words)
                    words, tries = Words(), {}
    for lang, trie in tries.items():
        yield from _run(lang, trie.spill(0), words.words)


def phrase_runs(docs: DataFrame, shortest: int, longest: int, marks: np.ndarray | None = None) -> DataFrame:
    """(lang, phrase, f) for documents (lang, text): counts of each task, several per phrase.

    `marks` is the `phrase_filter` of words if `shortest` is two, and of pairs
    if it is more; phrases that hold others are skipped.
    """
    return docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text").mapInArrow(
        lambda batches: counted_runs(batches, shortest, longest, marks), "lang string, phrase string, f long")


def merged(runs: DataFrame, least: int) -> DataFrame:
    """Whole counts of the phrases with `least` or more.

    Sorted runs are cut into ranges of equal size by how phrases begin, and each
    range is merged by itself. A very common beginning is split over several.
    """
    return (runs.repartitionByRange("lang", "phrase").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))
            .filter(F.col("f") >= least).withColumn("n_words", F.size(F.split("phrase", " "))))


def phrase_filter(phrases: DataFrame, length: int) -> np.ndarray:
    """A bitmap of fixed size with a bit for each of these phrases, all of one word or all of two."""
    hashed = F.xxhash64("phrase")
    if length == 2:
        first, second = (F.xxhash64(F.split("phrase", " ")[i]) for i in (0, 1))
        hashed = F.shiftleft(first, 1).bitwiseXOR(second)
    bits = phrases.select(F.shiftrightunsigned(hashed, 64 - FILTER_BITS).alias("bit"))
    cells = bits.groupBy(F.shiftright("bit", 6).alias("cell")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(bit & 63 as int))")).alias("bits")).toArrow()
    out = np.zeros(1 << FILTER_BITS - 6, np.uint64)
    out[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)
    return out


def frequent_phrases(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to `longest` words that occur `least` times or more, and the word count n of each language.

    A phrase can only be frequent if its parts are. So words are counted first,
    then pairs of frequent words, then longer phrases made of frequent pairs.
    """
    runs = stored(phrase_runs(docs, 1, 1), "phrases-word-runs", "zstd")
    totals = runs.groupBy("lang").agg(F.sum("f").alias("n"))
    found = stored(merged(runs, least), "phrases-words")
    every = found
    for shortest, most in ((2, 2), (3, longest)):
        runs = stored(phrase_runs(docs, shortest, most, phrase_filter(found, shortest - 1)), "phrases-runs", "zstd")
        found = stored(merged(runs, least), "phrases-frequent")
        every = every.unionByName(found)
    return every, totals


def _first_rows(df: DataFrame, groups: list[str], order: list[Column], n: int) -> DataFrame:
    ranked = df.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order)))
    return ranked.filter(F.col("rank") <= n)


def collocations(docs: DataFrame, least: int = LEAST_COUNT, best: int = BEST) -> DataFrame:
    """(lang, rank, phrase, a, l, r, n, score): the `best` phrases of two to LONGEST words of each language.

    `docs` has lang and text; a missing lang is `und`, a missing text is empty,
    and other columns are ignored. A-Z are lower-cased, punctuation and line
    breaks end a piece, and phrases lie within pieces. A phrase that occurs a
    times, in a language of n words, is cut where its parts, with counts l and
    r, explain it best: score is the lowest 1000 * a * n / (l * r), rounded
    down. Phrases inside a longer one that is as frequent are left out. Equal
    scores go by count, then by phrase.
    """
    phrases, totals = frequent_phrases(docs, least)
    words = F.split("phrase", " ")
    found = phrases.filter("n_words > 1").withColumnRenamed("f", "a")
    cuts = found.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1))).select(
        "lang", "phrase", "a", "cut", F.array_join(F.slice(words, F.lit(1), F.col("cut")), " ").alias("left"),
        F.array_join(F.slice(words, F.col("cut") + 1, F.col("n_words")), " ").alias("right"))
    left = phrases.select("lang", F.col("phrase").alias("left"), F.col("f").alias("l"))
    right = phrases.select("lang", F.col("phrase").alias("right"), F.col("f").alias("r"))
    big = "cast({} as decimal(19, 0))".format
    score = F.expr(f"({big('a')} * {big('n')} * 1000BD) div ({big('l')} * {big('r')})")
    scored = (cuts.join(left, ["lang", "left"]).join(right, ["lang", "right"]).join(totals, "lang")
              .withColumn("score", score).groupBy("lang", "phrase")
              .agg(F.min(F.struct("score", "cut", "l", "r", "a", "n")).alias("cut")).select("lang", "phrase", "cut.*"))
    inner = found.filter("n_words > 2").select("lang", F.explode(F.array(
        F.array_join(F.slice(words, F.lit(1), F.col("n_words") - 1), " "),
        F.array_join(F.slice(words, F.lit(2), F.col("n_words") - 1), " "))).alias("phrase"), F.col("a").alias("longer"))
    # A part is at least as frequent as the whole, so phrases one word longer tell of all longer ones.
    absorbed = inner.groupBy("lang", "phrase").agg(F.max("longer").alias("longer"))
    kept = scored.join(absorbed, ["lang", "phrase"], "left").filter(
        F.col("longer").isNull() | (100 * F.col("longer") < ABSORBED_SHARE * F.col("a")))
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    parts = kept.withColumn("part", F.pmod(F.xxhash64("phrase"), F.lit(PARTS)))
    return _first_rows(_first_rows(parts, ["lang", "part"], order, best), ["lang"], order, best).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(open_table(spark, folder, "documents"))
