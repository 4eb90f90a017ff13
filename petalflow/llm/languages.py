"""Languages of a document: proportions by expectation-maximisation over letter n-grams."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.labelled import fold
from petalflow.llm.steps import open_table
from petalflow.llm.words import alphabet_table

#: Documents per language to learn from, on average, and the longest text among them.
PER_LANGUAGE, LONGEST = 800, 50_000
FOLDS, HELD_OUT = 3, 1
UNKNOWN = "und"
#: Letter trigrams are hashed into so many cells.
CELL_BITS = 16
#: Letters that are taken to be in one language together, and steps of the estimation.
PIECE, STEPS = 48, 12
#: Characters worked on at once.
BATCH_CHARS = 1 << 20


def trigrams(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Cells of the letter trigrams of all texts, and the bounds of each text's own.

    Case is ignored; whatever is not a letter counts as one kind of gap.
    """
    lowered = [(text or "").lower() for text in texts]
    codes = np.frombuffer("\n".join([*lowered, "\n"]).encode("utf-32-le", "surrogatepass"), np.uint32)
    bounds = np.cumsum([0, *(len(text) + 1 for text in lowered)])
    codes = np.where(alphabet_table()[codes], codes, np.uint32(32))
    cells = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    told = np.flatnonzero(codes[1:-1] != 32)
    return (cells[told] >> np.uint32(32 - CELL_BITS)).astype(np.int64), np.searchsorted(told, bounds - 1)


@dataclass(frozen=True)
class LanguageModel:
    """Logarithms of trigram probabilities: one row per cell, one column per language."""

    languages: tuple[str, ...]
    table: np.ndarray

    def mixtures(self, texts: Sequence[str | None]) -> np.ndarray:
        """Share of each language in each text; all zero for texts without letters.

        Every piece of a text is drawn from one language. The shares are fitted
        by expectation-maximisation for the best one, two, ... languages, and
        the set with the highest likelihood after a penalty per language is kept.
        Languages are added until two more in a row help no text.
        """
        cells, bounds = trigrams(texts)
        out = np.zeros((len(texts), len(self.languages)))
        sizes = np.diff(bounds)
        full = np.flatnonzero(sizes)
        if not len(full) or not self.languages:
            return out
        pieces = -(-sizes[full] // PIECE)
        first = np.cumsum([0, *pieces])
        doc = np.repeat(np.arange(len(full)), pieces)
        starts = bounds[full][doc] + (np.arange(first[-1]) - first[doc]) * PIECE
        fit = np.add.reduceat(self.table[cells], starts, axis=0, dtype=np.float64)
        best = fit.max(1, keepdims=True)
        fit = np.exp(fit - best)
        share = self._estimate(fit, doc, first[:-1], pieces, np.full((len(full), fit.shape[1]), 1 / fit.shape[1]))
        rank = np.argsort(np.argsort(-share, axis=1, kind="stable"), axis=1)
        score, idle = np.full(len(full), -np.inf), 0
        for count in range(1, fit.shape[1] + 1):
            some = np.where(rank < count, share + 1e-9, 0)
            some = self._estimate(fit, doc, first[:-1], pieces, some / some.sum(1, keepdims=True))
            likely = np.add.reduceat(np.log((fit * some[doc]).sum(1) + 1e-300), first[:-1])
            likely -= (count - 1) * (np.log(sizes[full]) + 1)
            better = likely > score
            score[better] = likely[better]
            out[full[better]] = some[better]
            idle = 0 if better.any() else idle + 1
            if idle == 2:
                break
        return out

    @staticmethod
    def _estimate(fit: np.ndarray, doc: np.ndarray, first: np.ndarray, pieces: np.ndarray, share: np.ndarray) -> np.ndarray:
        for _ in range(STEPS):
            belongs = fit * share[doc]
            belongs /= belongs.sum(1, keepdims=True) + 1e-300
            share = np.add.reduceat(belongs, first, axis=0) / pieces[:, None] + 1e-12 * (share > 0)
        return share


def learn(docs: DataFrame) -> LanguageModel:
    """Count trigrams per language over a hashed sample of rows (doc_id, text, lang) with a language.

    A word that occurs n times counts about log2(n) times, so a passage that many
    documents quote, perhaps in another language, does not shape the profile.
    """
    named = docs.filter("lang IS NOT NULL AND doc_id IS NOT NULL")
    # One number per language, like the profiles that the model is made of.
    sizes = {r["lang"]: r["count"] for r in named.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel((), np.zeros((1 << CELL_BITS, 0), np.float32))
    size = F.element_at(F.create_map(*[F.lit(x) for item in sizes.items() for x in item]), F.col("lang"))
    draw = F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(1 << 30)) / float(1 << 30)
    sample = named.filter((draw * size < PER_LANGUAGE) & F.length("text").between(1, LONGEST)).select("lang", "text")

    def count(table: pa.Table) -> pa.Table:
        words = Counter(word for text in table["text"].to_pylist() for word in text.lower().split())
        cells, _ = trigrams([" ".join(" ".join([word] * n.bit_length()) for word, n in words.items())])
        counts = np.bincount(cells, minlength=1 << CELL_BITS).astype(np.float32)
        return pa.table({"lang": [table["lang"][0].as_py()], "counts": [counts.tobytes()]})

    rows = sorted(sample.groupBy("lang").applyInArrow(count, "lang string, counts binary").collect())
    counts = np.array([np.frombuffer(r["counts"], np.float32) for r in rows]).reshape(len(rows), 1 << CELL_BITS)
    # Unseen trigrams get what they would have if all languages were one.
    overall = (counts.sum(0) + 0.05) / (counts.sum() + 0.05 * (1 << CELL_BITS))
    smooth = 200.0
    shares = (counts + smooth * overall) / (counts.sum(1, keepdims=True) + smooth)
    return LanguageModel(tuple(r["lang"] for r in rows), np.ascontiguousarray(np.log(shares).T.astype(np.float32)))


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """(doc_id, lang_pred, score, languages, shares) for rows (doc_id, text).

    `lang_pred` has the largest share, `score`; `languages` lists all that are
    present, largest first. Null texts and texts without a letter are `und` with
    score 0. Equal shares go to the name that sorts first. Whole texts are read;
    other columns are ignored and repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            start = 0
            while start < len(texts):
                end, size = start, 0
                while end < len(texts) and (end == start or size + len(texts[end] or "") <= BATCH_CHARS):
                    size += len(texts[end] or "")
                    end += 1
                mix = shared.value.mixtures(texts[start:end])
                order = np.argsort(-mix, axis=1, kind="stable")
                top = np.take_along_axis(mix, order, 1)
                some = [int(n) for n in (top > 0.01).sum(1)]
                yield pa.record_batch([
                    batch.column("doc_id").slice(start, end - start),
                    pa.array([names[o[0]] if n else UNKNOWN for o, n in zip(order, some)], pa.string()),
                    pa.array(np.clip(top[:, 0], 0, 1) if mix.shape[1] else np.zeros(end - start)),
                    pa.array([list(names[o[:n]]) for o, n in zip(order, some)], pa.list_(pa.string())),
                    pa.array([list(t[:n]) for t, n in zip(top, some)], pa.list_(pa.float64()))],
                    names=["doc_id", "lang_pred", "score", "languages", "shares"])
                start = end

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        predict, "doc_id long, lang_pred string, score double, languages array<string>, shares array<double>")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Main language of every document, learned from documents outside the held-out fold."""
    docs = open_table(spark, folder, "documents")
    model = learn(docs.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT))
    return identify(docs, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"),
        "lang_pred", "score", "languages", "shares")
