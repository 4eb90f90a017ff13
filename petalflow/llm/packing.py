"""Pack documents into token windows of one length, with sum-of-squares placement."""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from petalflow.llm.steps import open_table

WINDOW = 1024
#: Follows every document, and fills windows up.
END_ID = 0
#: Tokens that a task keeps in windows that are not full yet; beyond that, they are closed.
OPEN_TOKENS = 4 << 20
#: Tokens of finished windows that a task hands to Spark at once.
BATCH_TOKENS = 1 << 20
TOKENIZER = "byte_bpe_50k"
#: How the tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Runs of white space from this length on overflow the stack of the fast encoder.
LONG_SPACE = 50_000
_NEVER = np.iinfo(np.int64).max
PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()),
                   ("offset", pa.int64())])
SCHEMA = pa.schema([("sequence_id", pa.int64()), ("ids", pa.binary()), ("pieces", pa.list_(PIECE))])
SPARK_SCHEMA = ("sequence_id long, ids binary, "
                "pieces array<struct<doc_id: long, start: long, length: long, doc_tokens: long, offset: long>>")


@lru_cache(maxsize=1)
def _encoders(ranks: bytes, model: str):
    import tiktoken
    from tokenizers import Tokenizer

    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    careful = Tokenizer.from_str(model)
    careful.encode_special_tokens = True
    return tiktoken.Encoding(TOKENIZER, pat_str=SPLIT, mergeable_ranks=table, special_tokens={}), careful


class Encoder:
    """Token ids of texts by a byte-level BPE vocabulary, read once and sent to every task (3 MB).

    `folder` holds the vocabulary twice, as ranks for a fast encoder and as the
    model of a slower one, which takes texts with very long white space. Both
    give the same ids. Names of special tokens inside a text are ordinary text.
    """

    def __init__(self, folder: str | None = None):
        folder = folder or os.environ["TOKENIZER_DIR"]
        with open(os.path.join(folder, TOKENIZER + ".tiktoken"), "rb") as file:
            self.ranks = file.read()
        with open(os.path.join(folder, TOKENIZER + ".json"), encoding="utf-8") as file:
            self.model = file.read()

    def __call__(self, text: str) -> np.ndarray:
        fast, careful = _encoders(self.ranks, self.model)
        # A long run covers two neighbours of a sparse sample.
        if re.search(r"\s\s", text[::LONG_SPACE // 2]) and re.search(rf"\s{{{LONG_SPACE},}}", text):
            return np.array(careful.encode(text, add_special_tokens=False).ids, np.uint32)
        return np.array(fast.encode_ordinary(text), np.uint32)


class Piece:
    """Part of a document: `ids` are its tokens from `start` on."""

    __slots__ = ("doc_id", "doc_tokens", "start", "ids")

    def __init__(self, doc_id: int | None, doc_tokens: int, start: int, ids: np.ndarray):
        self.doc_id, self.doc_tokens, self.start, self.ids = doc_id, doc_tokens, start, ids

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return (Piece(self.doc_id, self.doc_tokens, self.start, self.ids[:length]),
                Piece(self.doc_id, self.doc_tokens, self.start + length, self.ids[length:]))


Window = list[Piece]


def filled(window: Window) -> int:
    return sum(len(piece.ids) for piece in window)


class OpenWindows:
    """Partly filled windows by fill level.

    A piece goes to the level at which the sum of the squared numbers of
    windows per level ends up smallest. That keeps windows spread over many
    levels, so later pieces find one that they fill exactly.
    """

    def __init__(self, size: int = WINDOW):
        self.size = size
        self.counts = np.zeros(size + 1, np.int64)
        self.levels: list[list[Window]] = [[] for _ in range(size + 1)]
        self.tokens = 0

    def place(self, piece: Piece) -> Window | None:
        """Put a piece shorter than a window somewhere; returns the window if that fills it."""
        length, counts = len(piece.ids), self.counts
        # Growth of the sum for each level to start from; level 0 is a new window, and a full one no longer counts.
        before = counts[:self.size + 1 - length]
        growth = 2 * (counts[length:] - before) + 2
        growth[-1] -= 1
        growth[before == 0] = _NEVER
        growth[0] = 2 * counts[length] + 1
        level = int(growth.argmin())
        window = self.levels[level].pop() if level else []
        window.append(piece)
        counts[level] -= level > 0
        if level + length == self.size:
            self.tokens -= level
            return window
        counts[level + length] += 1
        self.levels[level + length].append(window)
        self.tokens += length
        return None

    def close(self) -> Iterator[Window]:
        """Fill the fullest windows with pieces from the emptiest, cut where needed.

        The tokens left at last make windows whose lengths are powers of two, which need no padding.
        """
        left = [window for level in self.levels for window in level]
        self.__init__(self.size)
        while left:
            window = left.pop()
            room, taken = self.size - filled(window), 0
            while room and taken < len(left):
                piece = left[taken].pop()
                if len(piece.ids) > room:
                    piece, rest = piece.cut(room)
                    left[taken].append(rest)
                window.append(piece)
                room -= len(piece.ids)
                taken += not left[taken]
            del left[:taken]
            if not room:
                yield window
            else:
                yield from powers_of_two(window)


def powers_of_two(window: Window) -> Iterator[Window]:
    """Cut a window into windows whose lengths are powers of two, longest first."""
    pieces, length = window[::-1], filled(window)
    while length:
        room = 1 << length.bit_length() - 1
        length -= room
        part = []
        while room:
            piece = pieces.pop()
            if len(piece.ids) > room:
                piece, rest = piece.cut(room)
                pieces.append(rest)
            part.append(piece)
            room -= len(piece.ids)
        yield part


def packed_windows(documents: Iterable[tuple[int | None, np.ndarray]], size: int = WINDOW) -> Iterator[Window]:
    """Windows for (id, tokens) of documents; a document fills whole windows first, and its rest is placed."""
    waiting = OpenWindows(size)
    for doc_id, ids in documents:
        piece = Piece(doc_id, len(ids), 0, ids)
        while len(piece.ids) >= size:
            full, piece = piece.cut(size)
            yield [full]
        if len(piece.ids):
            window = waiting.place(piece)
            if window:
                yield window
            if waiting.tokens > OPEN_TOKENS:
                yield from waiting.close()
    yield from waiting.close()


def _batch(windows: list[Window], first: int) -> pa.RecordBatch:
    pieces = [piece for window in windows for piece in window]
    offsets = [at for window in windows for at in accumulate((len(piece.ids) for piece in window[:-1]), initial=0)]
    lists = np.cumsum([0, *map(len, windows)]).astype(np.int32)
    columns = [pa.array([piece.doc_id for piece in pieces], pa.int64()), [piece.start for piece in pieces],
               [len(piece.ids) for piece in pieces], [piece.doc_tokens for piece in pieces], offsets]
    structs = pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], fields=list(PIECE))
    ids = [np.concatenate([piece.ids for piece in window]).astype("<u4").tobytes() for window in windows]
    return pa.RecordBatch.from_arrays([pa.array(range(first, first + len(windows)), pa.int64()), pa.array(ids, pa.binary()),
                                       pa.ListArray.from_arrays(pa.array(lists), structs)], schema=SCHEMA)


def pack(docs: DataFrame, encoder: Encoder, size: int = WINDOW) -> DataFrame:
    """(sequence_id, ids, pieces) for documents (doc_id: long, text): windows of at most `size` tokens.

    `ids` are the window's tokens as little-endian unsigned 32-bit numbers, and
    `pieces` says which part of which document lies where. Each document ends
    with END_ID; an empty or missing text is that id alone. Every token lies in
    exactly one window. Windows are full, but for a few per task whose lengths
    are powers of two; pad them with `padded`, or train them as they are.

    Each task packs its own input as it reads it, so nothing is shuffled and
    memory is bounded by OPEN_TOKENS and the longest text. Repeated rows and
    missing ids are packed like others; further columns are ignored. The result
    repeats if `docs` are read from files; write it before using it twice if they are not.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def documents() -> Iterator[tuple[int | None, np.ndarray]]:
            for batch in batches:
                for doc_id, text in zip(batch["doc_id"], batch["text"]):
                    yield doc_id.as_py(), np.append(encoder(text.as_py() or ""), np.uint32(END_ID))

        ready, tokens, number = [], 0, TaskContext.get().partitionId() << 40
        for window in packed_windows(documents(), size):
            ready.append(window)
            tokens += filled(window)
            if tokens >= BATCH_TOKENS:
                yield _batch(ready, number)
                ready, tokens, number = [], 0, number + len(ready)
        if ready:
            yield _batch(ready, number)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(run, SPARK_SCHEMA)


def padded(windows: DataFrame, size: int = WINDOW) -> DataFrame:
    """The windows of `pack`, all filled up to `size` tokens with END_ID."""
    return windows.withColumn("ids", F.expr(f"rpad(ids, {4 * size}, X'00')"))


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each part of each document lies in windows of 1,024 tokens, with a checksum of its ids."""
    windows = pack(open_table(spark, folder, "documents"), Encoder())
    ids = F.expr("substring(ids, cast(4 * piece.offset + 1 as int), cast(4 * piece.length as int))")
    return windows.select("sequence_id", "ids", F.explode("pieces").alias("piece")).select(
        "piece.doc_id", "piece.start", "piece.length", F.crc32(ids).alias("ids_crc32"), "piece.doc_tokens",
        "sequence_id", "piece.offset")
