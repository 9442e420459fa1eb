"""Byte-level BPE with a queue of merge ranks.

A piece of text starts as single bytes in a linked list.  Every neighbouring
pair that the vocabulary can merge waits in the bucket of its rank.  A bitmap over
the buckets, and one over the words of the first, give the lowest rank by finding
the first set bit, so a merge costs the same in a piece of ten
bytes or ten million.  Pairs that a merge has changed stay in their bucket and
are skipped when their turn comes.

The short pieces of many texts share one queue: laid end to end they form one
long list, with a gap between pieces that nothing merges across, and each turn
of a rank merges its first pair in every piece at once.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, StructField, StructType

from tabml.sources.tables import read_table

#: How the vocabulary's texts are split before merging.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
VOCABULARY = "byte_bpe_50k.tiktoken"

REMEMBERED, REMEMBERED_LENGTH, LONG_TEXT = 200_000, 48, 1_000_000
#: Characters whose texts are encoded and handed on at a time.
TOGETHER = 1 << 22


class Codec(dict):
    """A vocabulary; as a dict, pieces of text and their ids as packed ints.

    Only short pieces are remembered.  When there are many, they become the older
    half of the memory and those before them are forgotten, so its size has a
    bound and pieces that keep coming up stay."""

    def __init__(self, vocabulary: bytes, pattern: str = PATTERN):
        super().__init__()
        lines = (line.split() for line in vocabulary.splitlines() if line)
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        size = max(self.ranks.values()) + 1
        self.tokens = [b""] * size
        for token, rank in self.ranks.items():
            self.tokens[rank] = token
        #: A bit for each rank; all are clear between pieces.
        self._bits = [0] * ((size >> 8) + 1)
        self._pattern = regex.compile(pattern)
        self._older: dict[str, bytes] = {}
        #: All pairs of tokens that merge, as left * base + right in order, and the ranks they merge to.
        self._base = size + 1
        pairs = sorted((self.ranks[token[:cut]] * self._base + self.ranks[token[cut:]], rank)
                       for token, rank in self.ranks.items() for cut in range(1, len(token))
                       if token[:cut] in self.ranks and token[cut:] in self.ranks)
        self._pairs = np.array([*pairs, (self._base ** 2, size)], dtype=np.int64).T.copy()

    def _make_room(self, n: int) -> None:
        if len(self) + n > REMEMBERED:
            self._older = dict(self)
            self.clear()

    def __missing__(self, piece: str) -> bytes:
        ids = self._older.get(piece) or array("i", self.merge(piece.encode())).tobytes()
        if len(piece) <= REMEMBERED_LENGTH:
            self._make_room(1)
            self[piece] = ids
        return ids

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        if piece in self.ranks:
            return [self.ranks[piece]]
        ranks, n, bits = self.ranks, len(piece), self._bits
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        waiting: list[int | None] = [None] * n
        buckets: dict[int, list[int]] = {}
        get, summary = ranks.get, 0
        pairs = [(left, left + 2) for left in range(n - 1)]
        while True:
            for left, end in pairs:
                rank = waiting[left] = get(piece[left:end])
                if rank is None:
                    continue
                if rank in buckets:
                    heappush(buckets[rank], left)
                    continue
                buckets[rank] = [left]
                word = rank >> 8
                if not bits[word]:
                    summary |= 1 << word
                bits[word] |= 1 << (rank & 255)
            while summary:
                word = (summary & -summary).bit_length() - 1
                lowest = bits[word] & -bits[word]
                rank = (word << 8) + lowest.bit_length() - 1
                bucket = buckets[rank]
                left = heappop(bucket)
                if not bucket:
                    del buckets[rank]
                    bits[word] ^= lowest
                    if not bits[word]:
                        summary ^= 1 << word
                if waiting[left] == rank:
                    break
            else:
                break
            right = after[left]
            end = after[left] = after[right]
            waiting[left] = waiting[right] = None
            pairs = []
            if end < n:
                before[end] = left
                pairs.append((left, after[end]))
            if before[left] >= 0:
                pairs.append((before[left], end))
        ids, at = [], 0
        while at < n:
            ids.append(ranks[piece[at:after[at]]])
            at = after[at]
        return ids

    def merge_all(self, pieces: list[bytes]) -> list[bytes]:
        """The packed ids of many short pieces, as ``merge`` finds them for each."""
        base, bits, (keys, merged) = self._base, self._bits, self._pairs
        none = base - 1
        lengths = np.fromiter(map(len, pieces), np.int64, len(pieces))
        ends = np.cumsum(lengths)
        n = int(ends[-1])
        owner = np.repeat(np.arange(len(pieces)), lengths)
        single = np.array([self.ranks.get(bytes([b]), none) for b in range(256)])
        # Place n stands before and after every piece; its token merges with nothing.
        token = np.append(single[np.frombuffer(b"".join(pieces), np.uint8)], none)
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = before[ends - lengths] = n

        def ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            pair = token[left] * base + token[right]
            at = np.searchsorted(keys, pair)
            return np.where(keys[at] == pair, merged[at], none)

        waiting = np.append(ranks(np.arange(n), after[:n]), none)
        alive = np.ones(n + 1, dtype=bool)
        alive[n] = False
        buckets: dict[int, list[np.ndarray]] = {}
        summary = 0
        new, places = waiting, np.arange(n + 1)
        while True:
            found = np.flatnonzero(new < none)
            found = found[np.argsort(new[found], kind="stable")]
            new, places = new[found], places[found]
            edges = [0, *(np.flatnonzero(new[1:] != new[:-1]) + 1).tolist(), len(new)]
            for rank, start, end in zip(new[edges[:-1]].tolist() if len(new) else (), edges, edges[1:]):
                if rank in buckets:
                    buckets[rank].append(places[start:end])
                    continue
                buckets[rank] = [places[start:end]]
                summary |= 1 << (rank >> 8)
                bits[rank >> 8] |= 1 << (rank & 255)
            if not summary:
                break
            word = (summary & -summary).bit_length() - 1
            lowest = bits[word] & -bits[word]
            rank = (word << 8) + lowest.bit_length() - 1
            bits[word] ^= lowest
            if not bits[word]:
                summary ^= 1 << word
            left = np.concatenate(buckets.pop(rank))
            left = left[waiting[left] == rank]
            later = left[:0]
            if len(left) > 1:
                left.sort()
                again = np.append(False, owner[left[1:]] == owner[left[:-1]])
                left, later = left[~again], left[again]
            right = after[left]
            end = after[right]
            token[left], after[left], before[end] = rank, end, left
            waiting[right], alive[right] = none, False
            places = np.concatenate([left, before[left]])
            new = waiting[places] = ranks(places, np.concatenate([end, left]))
            if len(later):
                later = later[waiting[later] == rank]
                places, new = np.concatenate([places, later]), np.concatenate([new, np.full(len(later), rank)])
        ids = token[alive].astype(np.int32).tobytes()
        cuts = (4 * np.cumsum(np.bincount(owner[alive[:n]], minlength=len(pieces)))).tolist()
        return [ids[a:b] for a, b in zip([0, *cuts], cuts)]

    def encode_all(self, texts: list[str]) -> list[np.ndarray]:
        """The ids of each text; new short pieces of all texts are merged together."""
        split = [self._pattern.findall(text) if len(text) < LONG_TEXT else None for text in texts]
        fresh = [piece for piece in set().union(*filter(None, split)).difference(self)
                 if len(piece) <= REMEMBERED_LENGTH and piece not in self._older]
        raw = [piece.encode() for piece in fresh]
        whole = {piece: array("i", [self.ranks[r]]).tobytes() for piece, r in zip(fresh, raw) if r in self.ranks}
        parts = [(piece, r) for piece, r in zip(fresh, raw) if piece not in whole]
        self._make_room(len(fresh))
        self.update(whole)
        if parts:
            self.update(zip([piece for piece, _ in parts], self.merge_all([r for _, r in parts])))
        return [self.encode(text) if pieces is None
                else np.frombuffer(b"".join(map(self.__getitem__, pieces)), dtype=np.int32)
                for text, pieces in zip(texts, split)]

    def encode(self, text: str) -> np.ndarray:
        pieces = (self._pattern.findall(text) if len(text) < LONG_TEXT
                  else (m[0] for m in self._pattern.finditer(text)))
        return np.frombuffer(b"".join(map(self.__getitem__, pieces)), dtype=np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.tokens.__getitem__, ids.tolist()))


@lru_cache(maxsize=2)
def _codec(vocabulary: bytes, pattern: str) -> Codec:
    return Codec(vocabulary, pattern)


def _read(vocabulary: str | None) -> bytes:
    with open(vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as file:
        return file.read()


def encode(text: Column, vocabulary: str | None = None, pattern: str = PATTERN) -> Column:
    """The token ids of a text, an array of ints; none for null and empty texts.

    ``vocabulary`` is the path of a rank file, by default the 50k one in the
    folder that TOKENIZER_DIR names.  The calling process reads it once.  No
    special tokens are added, and their names in a text are ordinary text."""
    ranks = _read(vocabulary)

    @F.arrow_udf("array<int>")
    def ids(texts: pa.Array) -> pa.Array:
        codec = _codec(ranks, pattern)
        found = [codec.encode(t.as_py() or "") for t in texts]
        offsets = np.concatenate([[0], np.cumsum([len(x) for x in found], dtype=np.int64)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                        pa.array(np.concatenate([np.zeros(0, np.int32), *found])))

    return ids(text)


def decode(ids: Column, vocabulary: str | None = None) -> Column:
    """The bytes that token ids stand for; none for null."""
    ranks = _read(vocabulary)

    @F.arrow_udf("binary")
    def text(arrays: pa.Array) -> pa.Array:
        codec = _codec(ranks, PATTERN)
        return pa.array([codec.decode(a.values.to_numpy()) if a.is_valid else b"" for a in arrays],
                        pa.binary())

    return text(ids)


def _tokens_and_bytes(ranks: bytes, pattern: str, text: int) -> Callable:
    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(ranks, pattern)

        def add(part: pa.RecordBatch, ids: list[np.ndarray]) -> pa.RecordBatch:
            offsets = np.concatenate([[0], np.cumsum([len(x) for x in ids])]).astype(np.int32)
            return pa.record_batch(
                [*part.columns, pa.ListArray.from_arrays(offsets, pa.array(np.concatenate(ids))),
                 pa.array([codec.decode(x) for x in ids], pa.binary())],
                names=[*part.schema.names, "token_ids", "decoded"])

        for batch in batches:
            start, size, texts = 0, 0, []
            for at, value in enumerate(batch.column(text), 1):
                texts.append(value.as_py() or "")
                size += len(texts[-1])
                if size >= TOGETHER or at == len(batch):
                    yield add(batch.slice(start, at - start), codec.encode_all(texts))
                    start, size, texts = at, 0, []
    return convert


def with_tokens(docs: DataFrame, text: str = "text", vocabulary: str | None = None,
                pattern: str = PATTERN) -> DataFrame:
    """``docs`` with ``token_ids`` (see ``encode``) and ``decoded``, the bytes that
    they stand for, from one pass over the texts.  Columns of these names are
    replaced."""
    docs = docs.drop("token_ids", "decoded")
    schema = StructType([*docs.schema.fields, StructField("token_ids", ArrayType(IntegerType())),
                         StructField("decoded", BinaryType())])
    return docs.mapInArrow(_tokens_and_bytes(_read(vocabulary), pattern, docs.columns.index(text)), schema)


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Encode all documents and decode them again, with digests of both."""
    return with_tokens(read_table(spark, folder, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))
