"""Pack tokenised documents into training sequences of one length.

Texts become token ids, and ids longer than a sequence are split into pieces that
together are the whole document. Pieces are packed best fit decreasing: the longest
first, each into the open sequence with the least room that still holds it. Open sequences are
found by their room in a segment tree. Documents are spread evenly over tasks, and each task
packs its share in batches of bounded size.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

SEQUENCE = 2_048
#: Tokens packed together by a task.
BATCH_TOKENS = 4_000_000

_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_SCHEMA = "ids array<int>, segments array<int>, positions array<int>, doc_ids array<bigint>, offsets array<bigint>"
_ENCODERS: dict[int, tiktoken.Encoding] = {}


def _encoder(ranks: bytes) -> tiktoken.Encoding:
    """The encoder for the content of a rank file, built once in each worker."""
    key = hash(ranks)
    if key not in _ENCODERS:
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        _ENCODERS[key] = tiktoken.Encoding("ranks", pat_str=_PATTERN, mergeable_ranks=table, special_tokens={})
    return _ENCODERS[key]


class Rooms:
    """A segment tree over capacities: how many open sequences have each room left."""

    def __init__(self, capacity: int) -> None:
        self.size = 1 << capacity.bit_length()
        self.count = [0] * (2 * self.size)
        self.open: list[list[int]] = [[] for _ in range(capacity + 1)]

    def add(self, room: int, sequence: int) -> None:
        self.open[room].append(sequence)
        self._change(room, 1)

    def take(self, least: int) -> tuple[int, int] | None:
        """Remove and return the (room, sequence) with the least room of at least ``least``."""
        at = least + self.size
        if not self.count[at]:
            # Up to the first right-hand neighbour that has anything, then down its left side.
            while at > 1 and (at & 1 or not self.count[at + 1]):
                at >>= 1
            if at <= 1:
                return None
            at += 1
            while at < self.size:
                at = 2 * at if self.count[2 * at] else 2 * at + 1
        room = at - self.size
        self._change(room, -1)
        return room, self.open[room].pop()

    def _change(self, room: int, by: int) -> None:
        at = room + self.size
        while at:
            self.count[at] += by
            at >>= 1


def best_fit(lengths: list[int], capacity: int) -> list[list[int]]:
    """Indices of the pieces in each sequence, packed best fit decreasing."""
    rooms, sequences = Rooms(capacity), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = rooms.take(lengths[piece])
        if found is None:
            found = capacity, len(sequences)
            sequences.append([])
        room, sequence = found
        sequences[sequence].append(piece)
        if room > lengths[piece]:
            rooms.add(room - lengths[piece], sequence)
    return sequences


def _packed(pieces: list[tuple[int, int, np.ndarray]], length: int, fill: int) -> pa.RecordBatch:
    """One row for each sequence of the pieces (doc_id, offset, ids)."""
    columns: list[list] = [[], [], [], [], []]
    for own in best_fit([len(p[2]) for p in pieces], length):
        parts = [pieces[i] for i in own]
        sizes = [len(p[2]) for p in parts]
        ids = np.full(length, fill, np.int32)
        positions = np.zeros(length, np.int32)
        ends = np.cumsum([0, *sizes])
        for (_, _, tokens), start, end in zip(parts, ends, ends[1:], strict=False):
            ids[start:end] = tokens
            positions[start:end] = np.arange(end - start)
        for column, value in zip(columns, (ids, ends.astype(np.int32), positions, [p[0] for p in parts], [p[1] for p in parts]), strict=True):
            column.append(value)
    kinds = [pa.int32(), pa.int32(), pa.int32(), pa.int64(), pa.int64()]
    return pa.RecordBatch.from_arrays([pa.array(c, pa.list_(k)) for c, k in zip(columns, kinds, strict=True)], ["ids", "segments", "positions", "doc_ids", "offsets"])


def packed_sequences(documents: DataFrame, ranks: bytes, length: int = SEQUENCE) -> DataFrame:
    """One row for each training sequence.

    ``ids`` has ``length`` token ids, filled up with the id after the last rank. ``segments`` are the
    cumulative lengths of its pieces from 0 on, ``positions`` count from 0 in each piece,
    ``doc_ids`` and ``offsets`` say where each piece comes from. A null or
    empty text has no tokens and no piece; rows that share a doc_id stay separate pieces.
    """
    fill = ranks.count(b"\n") + (not ranks.endswith(b"\n"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(ranks)
        pieces: list[tuple[int, int, np.ndarray]] = []
        size = 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.array(encoder.encode_ordinary(text.as_py() or ""), np.int32)
                pieces.extend((doc_id, at, ids[at : at + length]) for at in range(0, len(ids), length))
                size += len(ids)
                if size >= BATCH_TOKENS:
                    yield _packed(pieces, length, fill)
                    pieces, size = [], 0
        if pieces:
            yield _packed(pieces, length, fill)

    return documents.select("doc_id", "text").mapInArrow(pack, _SCHEMA)


def training_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """The documents as packed training sequences, with the ranks of ``byte_bpe_50k.tiktoken`` in ``TOKENIZER_DIR``."""
    import os

    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    return packed_sequences(spark.read.parquet(f"{tables}/documents.parquet"), ranks)
