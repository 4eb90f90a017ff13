"""Toxic documents: a learned lexicon, matched with misspellings, and scores of the words around each hit."""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import lru_cache
from math import lgamma, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from petalflow.llm.labelled import fold, labelled_sample
from petalflow.llm.steps import open_table
from petalflow.llm.words import letter_table

#: Documents of each label to learn from, and the longest text among them.
PER_CLASS, LONGEST = 2_500, 50_000
FOLDS, HELD_OUT, THRESHOLD = 4, 2, 0.3
#: Shortest stem that stands for all words that begin with it.
STEM = 4
#: Words whose hashes tell copies of a document apart from other documents.
SKETCH = 24
#: Terms at least this long also match with one letter added, dropped or changed.
ONE_ERROR_FROM = 5
#: How much a misspelled term counts, against the term itself, before any example of it is seen.
MISSPELLED = 0.6
#: Texts that are searched together.
TEXTS_AT_ONCE = 500
#: Hits within this many words of each other add up; a hit between quotation marks
#: at most QUOTE_REACH characters away counts QUOTED as much.
WINDOW_WORDS, QUOTE_REACH, QUOTED = 50, 60, 0.25
QUOTES = "\"\u201c\u201d\u201e\u00ab\u00bb"


@dataclass(frozen=True)
class Term:
    """A word of the lexicon, or the stem of words."""

    text: str
    stem: bool = False

    @property
    def errors(self) -> int:
        return int(len(self.text) >= ONE_ERROR_FROM)


class Matcher:
    """Levenshtein automata of all terms, run together over the lexicon's trie as one table of states.

    A state is a set of (trie node, errors so far). `table[state, letter]` is
    the next state, 0 when no term can be reached any more. `hit[state]` is the
    term a word that ends there stands for, twice its number plus 1 if misspelled; -1 is none.
    """

    def __init__(self, terms: Sequence[Term]):
        self.letters = {c: i + 1 for i, c in enumerate(sorted({c for t in terms for c in t.text}))}
        below: list[dict[int, int]] = [{}]
        ends: dict[int, int] = {}
        errors = [0]
        for number, term in enumerate(terms):
            node = 0
            errors[0] = max(errors[0], term.errors)
            for c in term.text:
                if self.letters[c] not in below[node]:
                    below[node][self.letters[c]] = len(below)
                    below.append({})
                    errors.append(0)
                node = below[node][self.letters[c]]
                errors[node] = max(errors[node], term.errors)
            ends.setdefault(node, number)

        def closed(places: set[tuple[int, int]]) -> frozenset:
            todo = list(places)
            while todo:
                node, wrong = todo.pop()
                if node < 0:
                    continue
                number = ends.get(node)
                new = [(child, wrong + 1) for child in below[node].values() if wrong < errors[child]]
                if number is not None and terms[number].stem and wrong <= terms[number].errors:
                    new.append((-1 - number, wrong))
                for place in new:
                    if place not in places:
                        places.add(place)
                        todo.append(place)
            return frozenset(places)

        def after(state: frozenset, letter: int) -> frozenset:
            found = set()
            for node, wrong in state:
                if node < 0:
                    found.add((node, wrong))
                    continue
                if letter in below[node]:
                    found.add((below[node][letter], wrong))
                if wrong < errors[node]:
                    found.add((node, wrong + 1))
                found.update((child, wrong + 1) for child in below[node].values() if wrong < errors[child])
            return closed(found)

        def outcome(state: frozenset) -> int:
            hits = [(wrong, -1 - node if node < 0 else ends[node]) for node, wrong in state
                    if node < 0 or node in ends and wrong <= terms[ends[node]].errors]
            return 2 * min(hits)[1] + (min(hits)[0] > 0) if hits else -1

        states = {frozenset(): 0, closed({(0, 0)}): 1}
        order, rows = list(states), []
        for state in order:
            row = []
            for letter in range(len(self.letters) + 1):
                follow = after(state, letter) if state else state
                if follow not in states:
                    states[follow] = len(order)
                    order.append(follow)
                row.append(states[follow])
            rows.append(row)
        self.table = np.array(rows, np.int32)
        self.hit = np.array([outcome(state) for state in order], np.int32)

    def classes(self) -> np.ndarray:
        out = np.zeros(0x110000, np.int32)
        out[[ord(c) for c in self.letters]] = list(self.letters.values())
        return out

    def match(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(word numbers, hits) of the words codes[start:end] that match a term."""
        if not hasattr(self, "_classes"):
            self._classes = self.classes()
        live, state = np.arange(len(starts)), np.ones(len(starts), np.int32)
        at, found, hits = starts, [live[:0]], [state[:0]]
        while len(live):
            state = self.table[state, self._classes[codes[at]]]
            at = at + 1
            done = at == ends[live]
            hit = self.hit[state[done]]
            found.append(live[done][hit >= 0])
            hits.append(hit[hit >= 0])
            on = (state > 0) & ~done
            live, state, at = live[on], state[on], at[on]
        return np.concatenate(found), np.concatenate(hits)


def hits_in(matcher: Matcher, texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(text, word number within it, hit, quoted) of every lexicon hit in whole texts."""
    texts = [(text or "").lower() for text in texts]
    bounds = np.cumsum([0, *(len(text) + 1 for text in texts)])
    codes = np.frombuffer("\n".join([*texts, ""]).encode("utf-32-le", "surrogatepass"), np.uint32)
    inside = letter_table()[codes]
    edge = np.flatnonzero(np.diff(inside, prepend=False, append=False))
    starts, ends = edge[::2], edge[1::2]
    word, hit = matcher.match(codes, starts, ends)
    order = np.argsort(word)
    word, hit = word[order], hit[order]
    text = np.searchsorted(bounds, starts[word], "right") - 1
    marks = np.flatnonzero(np.isin(codes, [ord(c) for c in QUOTES])) if len(word) else word
    marks = np.concatenate([[-1 << 40], marks, [1 << 40]])
    after = np.searchsorted(marks, starts[word])
    opened, closed = marks[after - 1], marks[after]
    quoted = ((starts[word] - opened <= QUOTE_REACH) & (closed - ends[word] <= QUOTE_REACH)
              & (opened >= bounds[text]) & (closed < bounds[text + 1]))
    return text, word - np.searchsorted(starts, bounds[text]), hit, quoted


def _chance(toxic: int, clean: int, rate: float) -> float:
    """Logarithm of the chance that `toxic` of the documents with a term are toxic if it means nothing."""
    n = toxic + clean
    return lgamma(n + 1) - lgamma(toxic + 1) - lgamma(clean + 1) + toxic * log(rate) + clean * log(1 - rate)


def learn_terms(texts: Sequence[str], labels: Sequence[int]) -> list[Term]:
    """Words, and stems of words, that stand in toxic documents far more often than chance allows."""
    counts = {False: defaultdict(Counter), True: defaultdict(Counter)}
    known: set[tuple[int, int, int]] = set()
    for text, label in zip(texts, labels):
        words = set(re.findall(r"[^\W\d_]+", text.lower()))
        # Copies of one document would make its rare words look telling.
        sketch = sorted(crc32(word.encode()) for word in words)[:SKETCH]
        marks = set(zip(sketch, sketch[1:], sketch[2:]))
        copied = len(marks & known) > len(marks) // 4
        known |= marks
        if copied:
            continue
        for word in words:
            counts[False][label][word] += 1
        for stem in {word[:n] for word in words for n in range(STEM, min(len(word), STEM + 4))}:
            counts[True][label][stem] += 1
    rate = min(0.9, max(0.01, sum(labels) / max(1, len(labels))))
    scores = {}
    for stem, seen in counts.items():
        limit = log(0.1 / max(1, sum(n > 1 for n in (seen[0] + seen[1]).values())))
        for text, toxic in seen[1].items():
            clean = seen[0][text]
            if toxic >= 3 and toxic >= 2 * clean and _chance(toxic, clean, rate) < limit:
                scores[text, stem] = toxic
    terms: list[Term] = []
    covered: set[str] = set()
    for (text, stem), toxic in sorted(scores.items(), key=lambda item: (len(item[0][0]), item[0])):
        if any(text.startswith(t) for t in covered):
            continue
        if stem:
            # A stem is kept only if no single word accounts for it.
            whole = max((n for (word, is_stem), n in scores.items() if not is_stem and word.startswith(text)), default=0)
            if whole >= 0.8 * toxic:
                continue
            covered.add(text)
        terms.append(Term(text, stem))
    return [t for t in terms if t.stem or not any(t.text.startswith(c) for c in covered)]


@dataclass(frozen=True)
class ToxicityModel:
    """The lexicon, how sure each kind of hit is, and the share of toxic documents without any hit."""

    terms: tuple[Term, ...]
    sure: tuple[float, ...]
    base: float

    @property
    def matcher(self) -> Matcher:
        return _matcher(self.terms)

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        """The surest window of each text: 1 minus the chance that all its hits mean nothing."""
        out = np.full(len(texts), self.base)
        if not self.terms:
            return out
        text, word, hit, quoted = hits_in(self.matcher, texts)
        sure = np.array(self.sure)[hit] * np.where(quoted, QUOTED, 1.0)
        for shift in (0, WINDOW_WORDS // 2):
            window = (text << 32) + (word + shift) // WINDOW_WORDS
            first = np.flatnonzero(np.diff(window, prepend=-1))
            if len(first):
                doubt = np.add.reduceat(np.log1p(-sure), first)
                np.maximum.at(out, text[first], 1 - (1 - self.base) * np.exp(doubt))
        return out


@lru_cache(maxsize=4)
def _matcher(terms: tuple[Term, ...]) -> Matcher:
    return Matcher(terms)


def fit(texts: Sequence[str], labels: Sequence[int], weights: Sequence[float]) -> ToxicityModel:
    """Learn the lexicon, then how often each term, spelled right or wrong, marks a toxic document."""
    y, w = np.array(labels, float), np.array(weights, float)
    rate = float((y * w).sum() / w.sum()) if len(y) else 0.0
    terms = tuple(learn_terms(texts, labels))
    if not terms:
        return ToxicityModel((), (), rate)
    parts = [hits_in(_matcher(terms), texts[i:i + TEXTS_AT_ONCE]) for i in range(0, len(texts), TEXTS_AT_ONCE)]
    text = np.concatenate([part[0] + i * TEXTS_AT_ONCE for i, part in enumerate(parts)])
    hit = np.concatenate([part[2] for part in parts])
    exact = np.zeros(len(y), bool)
    exact[text[hit % 2 == 0]] = True
    sure = []
    for kind in range(2 * len(terms)):
        docs = np.unique(text[hit == kind])
        expected = rate
        if kind % 2:
            docs = docs[~exact[docs]]
            expected = MISSPELLED * sure[-1]
        share = ((y * w)[docs].sum() + expected) / (w[docs].sum() + 1)
        sure.append(float(np.clip((share - rate) / (1 - rate), 0, 0.99)) if share > 2 * rate else 0.0)
    rest = ~exact
    return ToxicityModel(terms, tuple(sure), float(((y * w)[rest].sum() + 0.01) / (w[rest].sum() + 1)))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """(doc_id, score) for rows (doc_id, text): how likely a reader would call the text toxic.

    Whole texts are read. Null and empty texts have no hits and get the share
    of toxic documents among those without hits. Other columns are ignored;
    repeated rows repeat.
    """
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _scorer(model, ["doc_id"]), "doc_id long, score double")


def _scorer(model: ToxicityModel, keep: list[str]):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
                part = batch.slice(start, TEXTS_AT_ONCE)
                scores = model.scores(part.column("text").to_pylist())
                yield pa.record_batch([*(part.column(c) for c in keep), pa.array(scores)], names=[*keep, "score"])
    return score


def without_toxic(docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs`, with all their columns, but for texts that score `threshold` or more.

    Texts without any sign of toxicity stay, however many of the labelled ones are toxic.
    """
    names = [f"c{i}" for i in range(len(docs.columns))]
    text = names[docs.columns.index("text")]
    plain = docs.toDF(*names).withColumnRenamed(text, "text")
    scored = StructType([*plain.schema.fields, StructField("score", DoubleType())])
    kept = plain.mapInArrow(_scorer(model, plain.columns), scored)
    kept = kept.filter((F.col("score") < threshold) | (F.col("score") <= model.base))
    return kept.drop("score").toDF(*docs.columns)


def learn(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out fold."""
    labels = labels.select("doc_id", F.col("toxic").cast("int").alias("label"))
    return fit(*labelled_sample(docs, labels.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT), PER_CLASS, LONGEST))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document, learned from labelled documents outside the held-out fold."""
    docs = open_table(spark, folder, "documents")
    model = learn(docs, open_table(spark, folder, "labels"))
    return score_toxicity(docs, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= THRESHOLD, 1).otherwise(0).alias("predicted"))
