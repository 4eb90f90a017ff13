"""Documents that hold benchmark questions, also with other numbers, names and units."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.steps import open_table, stored
from petalflow.llm.words import BASE, BASE_INVERSE, letter_table, mixed, powers

#: Tokens per template window, and how many of them must be plain words.
WINDOW, PLAIN = 8, 5
#: Words of the shortest question that is told from a common phrase.
SHORTEST = 3
#: Share of a question's windows that a document must hold, and share of the
#: question's slot values that must keep to one value in the document.
COVERAGE, CONSISTENT = 0.5, 0.8
NUMBER_WORDS = """two three four five six seven eight nine ten eleven twelve dozen twenty thirty forty fifty hundred
    thousand million billion""".split()
UNITS = """mm cm m km inch inches foot feet yard yards mile miles mg g kg gram grams kilogram kilograms pound pounds
    ounce ounces ml l liter liters litre litres gallon gallons second seconds minute minutes hour hours day days week
    weeks month months year years dollar dollars cent cents euro euros percent degree degrees meter meters metre metres
    kilometer kilometers kilometre kilometres mph kph watt watts volt volts""".split()
NUMBER, UNIT, NAME = (np.uint64(n) for n in (1, 2, 3))
BITS = 24
#: Bytes of text that are worked on together. Arrays take about 45 times that in each Python worker.
BATCH_BYTES = 1 << 18
WINDOWS = "key long, hash long, place int, slots array<long>, width int, verbatim boolean, opening long"


@lru_cache(maxsize=1)
def lower_table() -> np.ndarray:
    """The lower-case code point of every code point that has a single one."""
    return np.fromiter((ord(low) if len(low := chr(c).lower()) == 1 else c for c in range(0x110000)), np.uint32, 0x110000)


@lru_cache(maxsize=1)
def _known_words() -> tuple[np.ndarray, np.ndarray]:
    return tuple(np.unique(tokens([" ".join(words)])[0]) for words in (NUMBER_WORDS, UNITS))


def tokens(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words without case, their text numbers, and whether each has a digit or is written like a name."""
    texts = [text or "" for text in texts]
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    edge = np.flatnonzero(np.diff(letter_table()[codes], prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    low = lower_table()[codes]
    total = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum((low + np.uint64(1)) * powers(BASE, len(codes)), out=total[1:])
    hashes = mixed((total[ends] - total[starts]) * powers(BASE_INVERSE, len(codes) + 1)[starts])
    digits = np.concatenate([[0], np.cumsum((codes >= 48) & (codes <= 57))])
    stops = np.concatenate([[0], np.cumsum(np.isin(codes, [ord(c) for c in ".!?:\n"]))])
    opens = stops[starts] > stops[np.concatenate([[0], ends[:-1]])] if len(starts) else starts > 0
    opens[:1] = True
    second = np.minimum(starts + 1, ends - 1)
    named = (codes[starts] != low[starts]) & (codes[second] == low[second]) & (ends - starts > 1) & ~opens
    return hashes, np.searchsorted(bounds, starts, "right") - 1, digits[ends] > digits[starts], named


def _totals(words: np.ndarray) -> np.ndarray:
    """Running totals from which `_hashes` tells the hash of any run of words."""
    total = np.zeros(len(words) + 1, np.uint64)
    np.cumsum(words * powers(BASE, len(words)), out=total[1:])
    return total


def _hashes(total: np.ndarray, start: np.ndarray, width: np.ndarray | int) -> np.ndarray:
    """Hash of `width` words from each start on."""
    return mixed((total[start + width] - total[start]) * powers(BASE_INVERSE, len(total))[start])


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether each hash has its bit in the bitmap of `_marks`."""
    cell = hashes >> np.uint64(64 - BITS)
    return (marks[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1)) > 0


def template_windows(texts: Sequence[str | None], marks: np.ndarray | None = None,
                     shapes: Sequence[tuple[int, bool]] = ()) -> Iterator[tuple[np.ndarray, ...]]:
    """(text, window hash, place, width, verbatim, opening, slot bounds, slot values) of windows, in several parts.

    Numbers, the units after them and names become placeholders; several in a
    row become one. The values they stood for are the window's slots. A window
    needs PLAIN plain words, unless it is `verbatim`: those are words as they
    stand. Without `marks`, the windows are those to search a question by:
    WINDOW tokens each, or, where none of these has enough plain words, the
    whole question, both verbatim and with placeholders; `opening` is the hash
    of its first SHORTEST tokens. With `marks`, a bitmap of hashes and openings,
    the windows are those of each (width, verbatim) in `shapes` that may be
    marked. Lengths other than WINDOW are only tried where an opening is found,
    so many lengths cost no more than one.
    """
    words, said, digit, named = tokens(texts)
    numbers, units = _known_words() if len(words) else (words, words)
    number = digit | np.isin(words, numbers)
    unit = np.isin(words, units)
    unit[1:] &= number[:-1] & (said[1:] == said[:-1])
    unit[:1] = False
    kind = np.where(number, NUMBER, np.where(unit, UNIT, np.where(named, NAME, np.uint64(0))))
    again = np.zeros(len(kind), bool)
    again[1:] = (kind[1:] > 0) & (kind[1:] == kind[:-1]) & (said[1:] == said[:-1])
    keep, token = np.flatnonzero(~again), np.cumsum(~again) - 1
    value = np.add.reduceat(words, keep) if len(keep) else words
    kind, text = kind[keep], said[keep]
    template = np.where(kind > 0, kind, value)
    plain = np.concatenate([[0], np.cumsum(kind == 0)])
    slots = np.flatnonzero(kind > 0)

    totals = {True: _totals(words), False: _totals(template)}

    def opening(start: np.ndarray, verbatim: bool) -> np.ndarray:
        hashes = _hashes(totals[verbatim], start, SHORTEST)
        return ~hashes if verbatim else hashes

    def part(start: np.ndarray, width: np.ndarray, verbatim: bool, whole: bool = False) -> tuple[np.ndarray, ...]:
        if not verbatim:
            enough = plain[start + width] - plain[start] >= PLAIN
            start, width = start[enough], width[enough]
        hashes = _hashes(totals[verbatim], start, width)
        hashes = ~hashes if verbatim else hashes
        if marks is not None:
            hit = _marked(marks, hashes)
            start, width, hashes = start[hit], width[hit], hashes[hit]
        if verbatim:
            place, first, last = token[start], np.zeros(len(start), np.int64), np.zeros(len(start), np.int64)
        else:
            place, first, last = start, np.searchsorted(slots, start), np.searchsorted(slots, start + width)
        return (text[place], hashes, place - np.searchsorted(text, text[place]), width, np.full(len(place), verbatim),
                opening(start, verbatim) if whole else hashes, first, last, value[slots])

    def within(owner: np.ndarray, start: np.ndarray, width: int) -> np.ndarray:
        """Those starts from which `width` tokens lie in one text."""
        start = start[start + width <= len(owner)]
        return start[owner[start] == owner[start + width - 1]]

    if marks is None or (WINDOW, False) in shapes:
        start = within(text, np.arange(len(text)), WINDOW)
        found = part(start, np.full(len(start), WINDOW), False)
        yield found
    for owner, verbatim in ((said, True), (text, False)):
        if marks is None:
            name, start, width = np.unique(owner, return_index=True, return_counts=True)
            short = ~np.isin(name, found[0]) & (np.bincount(said, minlength=len(texts))[name] >= SHORTEST)
            yield part(start[short], width[short], verbatim, whole=True)
        elif widths := [width for width, exact in shapes if exact == verbatim and (width, exact) != (WINDOW, False)]:
            opens = within(owner, np.arange(len(owner)), SHORTEST)
            opens = opens[_marked(marks, opening(opens, verbatim))]
            for width in widths:
                start = within(owner, opens, width)
                yield part(start, np.full(len(start), width), verbatim)


def _window_rows(marks: np.ndarray | None = None, shapes: Sequence[tuple[int, bool]] = ()):
    """A function that turns batches (key, text) into template windows; with marks, only those that may be marked."""
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.binary_length(batch.column("text")).fill_null(0).to_numpy(zero_copy_only=False)
            bounds = np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
            start = 0
            while start < batch.num_rows:
                end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + BATCH_BYTES, "right")) - 1)
                texts = batch.column("text").slice(start, end - start).to_pylist()
                for text, windows, place, width, verbatim, opening, first, last, values in template_windows(
                        texts, marks, shapes):
                    slots = [values[a:b].view(np.int64) for a, b in zip(first, last)]
                    yield pa.record_batch([
                        batch.column("key").take(pa.array(text + start)), pa.array(windows.view(np.int64)),
                        pa.array(place.astype(np.int32)), pa.array(slots, pa.list_(pa.int64())),
                        pa.array(width.astype(np.int32)), pa.array(verbatim),
                        pa.array(opening.view(np.int64))],
                        names=["key", "hash", "place", "slots", "width", "verbatim", "opening"])
                start = end
    return rows


def _marks(windows: DataFrame) -> np.ndarray:
    """A bitmap of window hashes and openings, 2 MB whatever the number of questions."""
    windows = windows.select(F.explode(F.array("hash", "opening")).alias("hash"))
    cell = F.shiftrightunsigned("hash", 64 - BITS)
    bits = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(hash, {64 - BITS}) & 63 as int))")
    out = np.zeros(1 << (BITS - 6), np.uint64)
    for cells, marks in windows.groupBy(F.shiftright(cell, 6)).agg(F.bit_or(bits)).collect():
        out[cells] = np.int64(marks).view(np.uint64)
    return out


def _occurrences(start: Column, span: Column) -> Column:
    """Names of the occurrences that a window may belong to, by where the question would start.

    These are the very start, for copies word by word; two overlapping
    stretches of starts, for copies with words put in or left out; and the whole
    document, for copies in scattered pieces. Copies that follow each other
    never share the first, and never all of the second.
    """
    half = F.greatest(F.lit(1), F.floor(span / 2))
    stretch = F.floor(start / half)
    names = [(0, F.lit(0)), (1, start), (2, stretch), (2, stretch - 1)]
    return F.array(*[F.struct(F.lit(kind).alias("kind"), name.cast("long").alias("name")) for kind, name in names])


def contaminated(docs: DataFrame, benchmark: DataFrame, least_words: int = 1) -> DataFrame:
    """(doc_id, item_id, windows, coverage, exact) for rows (doc_id, text) that hold a question (item_id, text).

    A question counts as held when at least half of its template windows are in
    the document and its numbers, names and units are replaced consistently:
    one value always by the same other. Each occurrence in a document is judged
    by itself, and the fullest one that counts is given. `exact` tells that no
    value was replaced in it.
    A question too short or too full of numbers for such windows is searched as
    a whole. Null and empty texts hold nothing, and questions of one or two
    words cannot be told from common phrases. Rows with equal doc_id count as one document, null included;
    other columns are ignored. Clean documents have no row. Questions with fewer than
    `least_words` words are not searched.
    """
    long = F.regexp_count("text", F.lit(r"\S+")) >= least_words
    items = stored(benchmark.filter(long).select(F.col("item_id").cast("long").alias("key"), "text")
                   .mapInArrow(_window_rows(), WINDOWS), "benchmark-windows")
    # One row per length of question at most.
    shapes = [tuple(row) for row in items.select("width", "verbatim").distinct().collect()]
    shared = docs.sparkSession.sparkContext.broadcast((_marks(items), shapes))

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _window_rows(*shared.value)(batches)

    held = docs.select(F.col("doc_id").cast("long").alias("key"), "text").mapInArrow(likely, WINDOWS)
    # The tokens that a question's windows span: copies of it in a document begin no closer together.
    whole = items.groupBy("key").agg(
        F.count_distinct("hash").alias("all"),
        F.max(F.col("place") + F.when(F.col("verbatim"), 2).otherwise(F.col("width"))).alias("span"),
    ).withColumnRenamed("key", "item_id")
    asked = items.select(F.col("key").alias("item_id"), "hash", F.col("slots").alias("asked"), "verbatim",
                         F.col("place").alias("at")).join(whole.select("item_id", "span"), "item_id")
    pairs = (held.select("key", "hash", "slots", "place").join(asked, "hash")
             .withColumn("occurrence", F.explode(_occurrences(F.col("place") - F.col("at"), F.col("span"))))
             .withColumn("same", F.col("slots") == F.col("asked")))
    # Copies of a window within an occurrence say the same, so each is compared once per set of values.
    occurrence = ["key", "item_id", "occurrence"]
    pairs = stored(pairs.select(*occurrence, "hash", "slots", "asked", "verbatim", "same").distinct(), "benchmark-matches")
    found = pairs.groupBy(*occurrence).agg(F.count_distinct("hash").alias("windows"), F.count_distinct(
        F.when(F.col("same"), F.col("hash"))).alias("unchanged"), F.max("verbatim").alias("verbatim"))
    values = (pairs.select(*occurrence, F.explode(F.arrays_zip("asked", "slots")).alias("slot"))
              .groupBy(*occurrence, "slot.asked").agg(F.min("slot.slots").alias("one"), F.max("slot.slots").alias("other"),
                                                      F.max((F.col("slot.asked") == F.col("slot.slots"))).alias("kept"))
              .groupBy(*occurrence).agg(F.avg(((F.col("one") == F.col("other")) | F.col("kept")).cast("int")).alias("steady")))
    match = [found["item_id"] == values["item_id"], found["occurrence"] == values["occurrence"],
             found["key"].eqNullSafe(values["key"])]
    exact = F.col("verbatim") | (F.col("unchanged") == F.col("windows"))
    return (found.join(values, match, "left").select(
        found["key"].alias("doc_id"), found["item_id"], "windows", "unchanged", "verbatim", "steady").join(whole, "item_id")
        .withColumn("coverage", F.col("windows") / F.col("all"))
        .filter((F.col("coverage") >= COVERAGE) & (F.coalesce("steady", F.lit(1.0)) >= CONSISTENT) | F.col("verbatim"))
        .groupBy("doc_id", "item_id").agg(F.max(F.struct("windows", "coverage", exact.alias("exact"))).alias("best"))
        .select("doc_id", "item_id", "best.*"))


def document_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """All documents that hold a benchmark question, with the question."""
    return contaminated(open_table(spark, folder, "documents"), open_table(spark, folder, "benchmark"))
