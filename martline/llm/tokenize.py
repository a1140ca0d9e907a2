"""Byte-pair encoding and decoding of whole texts with a pair occurrence index.

The vocabulary is a ``tokenizers`` JSON file: lower-cased, white space
dropped, BPE over byte symbols with a word-end suffix. Its file is read once
by the driver program and travels with the task code, so executors need no copy.

Encoding works on the words of a whole record batch at once. New words are
laid out in one symbol list, and an index maps each mergeable pair to all its
positions. Ranks with positions are taken in ascending order from a heap; each
merge joins its pair everywhere and moves the neighbouring pairs to their
new entries. Words already seen by the worker come from a bounded cache.
"""

from __future__ import annotations

import heapq
import json
import os
import unicodedata
import zlib
from collections.abc import Callable
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from martline.llm.shared import bounded_batches

#: Words kept by a worker before its cache starts afresh (about 200 bytes each).
CACHED_WORDS = 150_000
#: Characters whose words are encoded together.
GROUP_CHARS = 3_000_000

_PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
_SPACES = regex.compile(r"\p{White_Space}+")
#: Characters that str.split() takes for white space and the vocabulary does not.
_SEPARATORS = regex.compile("[\x1c-\x1f]")


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


def _chunks(text: str) -> list[str]:
    """The normalised text, cut at white space."""
    if not text.isascii():
        # One character at a time, as a final sigma is lower-cased like any other.
        text = unicodedata.normalize("NFC", text).replace("Σ", "σ")
    text = text.lower()
    return [c for c in _SPACES.split(text) if c] if _SEPARATORS.search(text) else text.split()


def _leftmost(positions: list[int], after: np.ndarray, symbols: np.ndarray, symbol: int) -> list[int]:
    """Of sorted positions, those whose symbol pairs with the next one, none taken twice."""
    out, taken = [], -1
    for at in positions:
        right = int(after[at])
        if at != taken and symbols[at] == symbol and symbols[right] == symbol:
            out.append(at)
            taken = right
    return out


class Vocabulary:
    """A BPE vocabulary; pickles as its JSON text and builds its tables on first use."""

    def __init__(self, text: str) -> None:
        self.text = text

    def __getstate__(self) -> dict:
        return {"text": self.text}

    @classmethod
    def load(cls, path: str) -> Vocabulary:
        with open(path, encoding="utf-8") as file:
            return cls(file.read())

    @cached_property
    def _tables(self) -> dict:
        spec = json.loads(self.text)
        model = spec["model"]
        ids = dict(model["vocab"])
        suffix = model["end_of_word_suffix"]
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks, pairs, joined = {}, [], []
        for rank, (left, right) in enumerate(model["merges"]):
            ranks[ids[left] << 32 | ids[right]] = rank
            pairs.append((ids[left], ids[right]))
            joined.append(ids[left + right])
        shown = _byte_symbols()
        names = {i: name for name, i in (ids | special).items()}
        return {
            "keys": np.array(sorted(ranks)),
            "order": np.array([ranks[key] for key in sorted(ranks)]),
            "pairs": pairs,
            "joined": joined,
            "inner": np.array([ids[c] for c in shown]),
            "final": np.array([ids[c + suffix] for c in shown]),
            "special": special,
            "special_pattern": regex.compile("(" + "|".join(map(regex.escape, special)) + ")") if special else None,
            "names": [names.get(i, "") for i in range(max(names) + 1)],
        }

    @cached_property
    def _seen(self) -> dict[str, bytes]:
        return {}

    def merge(self, words: list[bytes]) -> list[bytes]:
        """Packed ids of each word (non-empty UTF-8), all merged through one pair index."""
        t = self._tables
        pairs, joined = t["pairs"], t["joined"]
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        ends = np.cumsum(lengths + 1) - 1  # one -1 after each word: no pair crosses it
        symbols = np.full(int(ends[-1]) + 1, -1, np.int64)
        inside = np.ones(len(symbols), bool)
        inside[ends] = False
        symbols[inside] = t["inner"][np.frombuffer(b"".join(words), np.uint8)]
        symbols[ends - 1] = t["final"][np.frombuffer(bytes([w[-1] for w in words]), np.uint8)]
        after = np.arange(1, len(symbols) + 1, dtype=np.int32)
        before = np.arange(-1, len(symbols) - 1, dtype=np.int32)

        # The index: first positions sorted by rank, and positions that merges add later.
        ranks = self._ranks(symbols[:-1], symbols[1:])
        at = np.flatnonzero(ranks >= 0)
        at = at[np.argsort(ranks[at], kind="stable")]
        active, begins = np.unique(ranks[at], return_index=True)
        index = dict(zip(active.tolist(), np.split(at, begins[1:]), strict=False))
        added: dict[int, list[int]] = {}
        heap = active.tolist()
        while heap:
            rank = heapq.heappop(heap)
            first, second = pairs[rank]
            positions = index.pop(rank, at[:0])
            if rank in added:
                positions = np.concatenate([positions, added.pop(rank)])
            rights = after[positions]
            if first == second:  # a run of one symbol joins from the left
                positions = np.array(_leftmost(sorted(positions.tolist()), after, symbols, first), np.int64)
                rights = after[positions]
            else:
                here = (symbols[positions] == first) & (symbols[rights] == second)
                positions, rights = positions[here], rights[here]
            if not len(positions):
                continue
            symbols[positions] = joined[rank]
            symbols[rights] = -2
            following = after[rights]
            after[positions] = following
            before[following] = positions
            previous = np.maximum(before[positions], 0)
            lefts = np.concatenate([positions, previous])
            fresh = self._ranks(symbols[lefts], symbols[np.concatenate([following, positions])])
            found = np.flatnonzero(fresh >= 0)
            for new, left in zip(fresh[found].tolist(), lefts[found].tolist(), strict=True):
                if new in added:
                    added[new].append(left)
                else:
                    added[new] = [left]
                    if new not in index:
                        heapq.heappush(heap, new)
        kept = symbols >= 0
        packed = symbols[kept].astype("<u4").tobytes()
        stops = (4 * np.cumsum(kept)[ends]).tolist()
        return [packed[a:b] for a, b in zip([0, *stops], stops, strict=False)]

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The merge rank of each pair of symbols, or -1."""
        keys, order = self._tables["keys"], self._tables["order"]
        wanted = left << 32 | right
        at = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
        return np.where((keys[at] == wanted) & (left >= 0) & (right >= 0), order[at], -1)

    def _learn(self, chunks: set[str]) -> None:
        """Add the packed ids of white-space separated chunks to the cache."""
        seen = self._seen
        pieces = {c: [c] if c.isalpha() else _PIECES.findall(c) for c in chunks}
        words = list({p for found in pieces.values() for p in found if p not in seen})
        if words:
            seen.update(zip(words, self.merge([w.encode() for w in words]), strict=True))
        for chunk, found in pieces.items():
            seen[chunk] = b"".join([seen[p] for p in found])

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers; null is empty."""
        seen, out = self._seen, []
        at = 0
        while at < len(texts):
            begin, chars, fresh = at, 0, set()
            while at < len(texts) and chars < GROUP_CHARS:
                text = texts[at] or ""
                for part in self._parts(text):
                    if isinstance(part, str):
                        fresh.update(_chunks(part))
                chars += len(text)
                at += 1
            if len(seen) > CACHED_WORDS:
                seen.clear()
            self._learn(fresh.difference(seen))
            for text in texts[begin:at]:
                out.append(b"".join(
                    b"".join(map(seen.__getitem__, _chunks(part))) if isinstance(part, str) else np.uint32(part).astype("<u4").tobytes()
                    for part in self._parts(text or "")
                ))
        return out

    def _parts(self, text: str) -> list[str | int]:
        """The text between special tokens, and the ids of these."""
        special, pattern = self._tables["special"], self._tables["special_pattern"]
        if pattern is None or "<|" not in text:
            return [text]
        return [special.get(part, part) for part in pattern.split(text)]

    def decode(self, packed: bytes | None) -> str:
        """The token strings of a packed id list, joined by spaces."""
        return " ".join(map(self._tables["names"].__getitem__, np.frombuffer(packed or b"", "<u4").tolist()))


def _sliced(values: pa.Array, convert: Callable[[list], list], kind: pa.DataType, rows: int = 500) -> pa.Array:
    """Convert an array some rows at a time, so that few Python copies of its texts exist at once."""
    parts = [pa.array(convert(values.slice(at, rows).to_pylist()), kind) for at in range(0, len(values), rows)]
    return pa.concat_arrays(parts) if parts else pa.array([], kind)


_LOADED: dict[int, Vocabulary] = {}


def _shared(vocabulary: Vocabulary) -> Vocabulary:
    """The worker's own copy, so that tables and cached words outlive a task."""
    return _LOADED.setdefault(zlib.crc32(vocabulary.text.encode()), vocabulary)


def encode_text(text: Column, vocabulary: Vocabulary) -> Column:
    """Binary column: ids of the whole text, packed as little-endian unsigned 32-bit integers.

    Special tokens are never added; their strings in a text become their ids.
    A null or blank text gives an empty value.
    """

    def encode(texts: pa.Array) -> pa.Array:
        return _sliced(texts, _shared(vocabulary).encode, pa.binary())

    # Not deterministic to the optimiser: it would run the encoder once for each use of its result.
    return F.arrow_udf(encode, "binary").asNondeterministic()(text)


def decode_ids(ids: Column, vocabulary: Vocabulary) -> Column:
    """Text column: the strings of packed ids, special tokens included, joined by spaces.

    The vocabulary file names no decoder, so word-end suffixes stay visible.
    Null ids give an empty text.
    """

    def decode(packed: pa.Array) -> pa.Array:
        own = _shared(vocabulary)
        return _sliced(packed, lambda ids: [own.decode(i) for i in ids], pa.string())

    return F.arrow_udf(decode, "string")(ids)


def encode_and_decode(text: Column, vocabulary: Vocabulary) -> Column:
    """Struct column (ids, decoded): both steps in one Python worker, as two would each hold a vocabulary and cache."""

    def both(texts: pa.Array) -> pa.Array:
        own = _shared(vocabulary)
        ids = _sliced(texts, own.encode, pa.binary())
        return pa.StructArray.from_arrays([ids, _sliced(ids, lambda packed: [own.decode(i) for i in packed], pa.string())], ["ids", "decoded"])

    return F.arrow_udf(both, "struct<ids: binary, decoded: string>").asNondeterministic()(text)


def token_digests(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """One row per document row: number of tokens and digests of its ids and of the decoded text."""
    both = documents.select("doc_id", encode_and_decode(F.col("text"), vocabulary).alias("both")).select("doc_id", "both.*")
    return both.select(
        "doc_id",
        F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )


def token_round_trip(spark: SparkSession, tables: str, vocabulary_path: str | None = None) -> DataFrame:
    """Encode and decode every whole text, to check a tokenised copy of the corpus against its source.

    The vocabulary defaults to ``word_bpe_49k.json`` in the folder that
    ``TOKENIZER_DIR`` names.
    """
    return token_digests(spark.read.parquet(f"{tables}/documents.parquet"), Vocabulary.load(vocabulary_path or default_path()))


def tokenized(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents as packed token ids, without those whose ids do not decode to any text."""
    bounded_batches(spark)
    vocabulary = Vocabulary.load(default_path())
    both = docs.select("doc_id", "lang", "source", encode_and_decode(F.col("text"), vocabulary).alias("both"))
    both = both.select("doc_id", "lang", "source", "both.*").where(F.length("decoded") > 0)
    return both.select("doc_id", "lang", "source", F.expr("CAST(octet_length(ids) DIV 4 AS BIGINT)").alias("n_tokens"), "ids")


def default_path() -> str:
    """The vocabulary in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
