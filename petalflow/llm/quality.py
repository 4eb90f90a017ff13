"""Quality scores from how well text compresses with dictionaries of good and of bad text."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.labelled import fold, labelled_sample, logistic, logistic_fit
from petalflow.llm.steps import open_table

#: Documents of each label to learn from, and the longest text among them.
PER_CLASS, LONGEST = 2_000, 50_000
DICTIONARY_BYTES = 112_640
FOLDS, HELD_OUT = 3, 1


#: The layout of a text: its capitals, digits, marks and white space, without what words are made of.
CAPITALS = bytes(b"A"[0] if 65 <= c <= 90 else b"0"[0] if 48 <= c <= 57 else c for c in range(256))
SMALL = bytes([*range(97, 123), *range(128, 256)])


@dataclass(frozen=True)
class CompressionModel:
    """zstandard dictionaries of good and bad text, of wording and of layout, and their calibration."""

    dictionaries: tuple[tuple[bytes, bytes], ...]
    beta: tuple[float, ...]

    def scores(self, texts: Sequence[str | None]) -> np.ndarray:
        return logistic(size_features(texts, self.dictionaries), np.array(self.beta))


def views(text: str | None) -> tuple[bytes, bytes]:
    """The text as bytes, and its layout."""
    data = (text or "").encode("utf-8", "replace")
    return data, data.translate(CAPITALS, SMALL)


def size_features(texts: Sequence[str | None], dictionaries: Sequence[tuple[bytes, bytes]]) -> np.ndarray:
    """Per text and view: normalised difference of the two compressed sizes, and how far the view shrinks."""
    packers = [[zstandard.ZstdCompressor(level=1, dict_data=_dictionary(content), write_content_size=False,
                                         write_dict_id=False) for content in pair] for pair in dictionaries]
    out = np.zeros((len(texts), 2 * len(packers)))
    for i, text in enumerate(texts):
        for k, (data, pair) in enumerate(zip(views(text), packers)):
            if data:
                good, bad = (len(p.compress(data)) for p in pair)
                out[i, 2 * k:2 * k + 2] = 10 * (bad - good) / (good + bad), np.log(len(data) / min(good, bad))
    return out


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict:
    return zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)


def _shared_content(parts: list[bytes]) -> bytes:
    """Even-sized pieces of all parts, up to the dictionary size."""
    each = max(64, DICTIONARY_BYTES // max(1, len(parts)))
    pieces = []
    for i, data in enumerate(parts):
        start = (i * 7919) % max(1, len(data) - each)
        pieces.append(data[start:start + each])
    return b"\n".join(pieces)[:DICTIONARY_BYTES]


def fit(texts: list[str], labels: list[int], weights: list[float]) -> CompressionModel:
    """Build the dictionaries from half of the texts and calibrate on the other half.

    Without examples of both labels there is nothing to compare, and every text gets the same score.
    """
    y, w = np.array(labels), np.array(weights)
    teach = np.arange(len(y)) % 2 == 0
    if len(set(y[teach])) < 2 or len(set(y[~teach])) < 2:
        sure = float(np.clip(y.mean() if len(y) else 0.5, 0.01, 0.99))
        return CompressionModel((), (float(np.log(sure / (1 - sure))),))
    seen = [views(text) for text in texts]
    dictionaries = tuple(
        tuple(_shared_content([seen[i][k] for i in np.flatnonzero(teach & (y == label))]) for label in (1, 0))
        for k in range(2))
    rest = np.flatnonzero(~teach)
    beta = logistic_fit(size_features([texts[i] for i in rest], dictionaries), y[rest], w[rest])
    return CompressionModel(dictionaries, tuple(map(float, beta)))


def score_documents(docs: DataFrame, model: CompressionModel) -> DataFrame:
    """(doc_id, score) for rows (doc_id, text): how likely a reader would call the text good.

    Whole texts are compressed. Null and empty texts get the score of a text
    without evidence. Other columns are ignored; repeated rows repeat.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            yield pa.record_batch([batch.column("doc_id"), pa.array(shared.value.scores(texts))],
                                  names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        score, "doc_id long, score double")


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from labelled documents outside the held-out fold."""
    docs = open_table(spark, folder, "documents")
    labels = open_table(spark, folder, "labels").select("doc_id", F.col("quality").cast("int").alias("label"))
    model = fit(*labelled_sample(docs, labels.filter(fold(F.col("doc_id"), FOLDS) != HELD_OUT), PER_CLASS, LONGEST))
    return score_documents(docs, model).select(
        "doc_id", F.coalesce(fold(F.col("doc_id"), FOLDS) == HELD_OUT, F.lit(False)).alias("held_out"), "score",
        F.when(F.col("score") >= 0.5, 1).otherwise(0).alias("predicted"))
