"""Token ids in files from which single short documents can be read.

A token file is a folder with two Parquet tables, so that any storage Spark
knows can hold it and a lost executor leaves no half-written part:

* ``dictionary``: one zstandard dictionary, trained on the ids of a sample;
* ``blocks``: rows of about 1 MB, each with the dictionary's hash, the ids of
  its documents, their token counts, the offset of each one's frame, and the
  frames.  A frame is one document's ids as little-endian unsigned 32-bit
  integers, compressed by itself with the dictionary.

Blocks are in ascending document order across shards and within them.
"""

from __future__ import annotations

import hashlib
import os
import re
from array import array
from collections.abc import Callable, Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tabml.session import new_folder, shuffle_partitions
from tabml.sources.tables import read_table

TOKENIZER, END = "word_bpe_49k.json", 2
#: The dictionary is trained on this many documents of at most this many bytes.
SAMPLE_DOCUMENTS, SAMPLE_BYTES, DICTIONARY_BYTES = 1_000, 8_192, 65_536
BLOCK_BYTES, REMEMBERED, REMEMBERED_LENGTH = 1 << 20, 500_000, 48
BLOCKS = ("shard int, block int, dictionary string, doc_ids array<long>, n_tokens array<int>, "
          "offsets array<int>, frames binary")


def _class(chars: list[str]) -> str:
    return re.escape("".join(chars))


#: Printable Latin characters.  An apostrophe may join letters, "<" may open a
#: special token, and a capital I with a dot becomes a letter and a mark.
_LATIN = [c for c in map(chr, range(33, 0x180)) if c.isprintable() and c not in "'<\u0130"]
_LETTERS, _NUMBERS = _class([c for c in _LATIN if c.isalpha()]), _class([c for c in _LATIN if c.isnumeric()])
_PLAIN = re.compile(f"[{_class(_LATIN)}]+")
_PIECES = re.compile(f"[{_LETTERS}]+|[{_NUMBERS}]|[^{_LETTERS}{_NUMBERS}]+")


class Words(dict):
    """Words and their packed ids.

    The tokenizer lowers letters, splits at white space and between letters, single
    digits and marks, then merges within each piece.  So a text's ids are those of
    its space-separated words in turn, and a plain word's those of its pieces.  The
    merges alone take a fifth of the time of the whole tokenizer, which encodes all
    other words."""

    def __init__(self, tokenizer: str):
        super().__init__()
        self._tokenizer = Tokenizer.from_str(tokenizer)
        self._model, self._bytes = self._tokenizer.model, ByteLevel(add_prefix_space=False, use_regex=False)

    def _merged(self, piece: str) -> bytes:
        if not piece.isascii():
            piece = self._bytes.pre_tokenize_str(piece)[0][0]
        return array("I", [token.id for token in self._model.tokenize(piece)]).tobytes()

    def __missing__(self, word: str) -> bytes:
        if not _PLAIN.fullmatch(word):
            ids = array("I", self._tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        else:
            pieces = _PIECES.findall(word.lower())
            ids = self._merged(word) if pieces == [word] else b"".join(map(self.__getitem__, pieces))
        if len(word) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: str | None, end: int) -> bytes:
        """The packed ids of a text, followed by ``end``."""
        words = (text or "").replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words)) + array("I", [end]).tobytes()


@lru_cache(maxsize=2)
def _words(tokenizer: str) -> Words:
    # Tasks already use all cores.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Words(tokenizer)


def train_dictionary(samples: Sequence[bytes]) -> bytes:
    """A dictionary for ids like these; empty if they are too few to train one."""
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, list(samples)).as_bytes()
    except zstandard.ZstdError:
        return b""


def _options(dictionary: bytes) -> dict:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def _block_writer(tokenizer: str, dictionary: bytes, end: int) -> Callable:
    digest = hashlib.sha256(dictionary).hexdigest()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, press = _words(tokenizer), zstandard.ZstdCompressor(**_options(dictionary))
        shard, number = TaskContext.get().partitionId(), 0
        ids, counts, offsets, frames = [], [], [0], []

        def block() -> pa.RecordBatch:
            row = [shard, number, digest, ids, counts, offsets[:-1], b"".join(frames)]
            kinds = [pa.int32(), pa.int32(), pa.string(), pa.list_(pa.int64()), pa.list_(pa.int32()),
                     pa.list_(pa.int32()), pa.binary()]
            return pa.record_batch([pa.array([v], k) for v, k in zip(row, kinds)],
                                   names=["shard", "block", "dictionary", "doc_ids", "n_tokens", "offsets", "frames"])

        for batch in batches:
            for id, text in zip(batch.column(0), batch.column(1)):
                packed = words.encode(text.as_py(), end)
                frames.append(press.compress(packed))
                ids.append(id.as_py())
                counts.append(len(packed) // 4)
                offsets.append(offsets[-1] + len(frames[-1]))
                if offsets[-1] >= BLOCK_BYTES:
                    yield block()
                    number += 1
                    ids, counts, offsets, frames = [], [], [0], []
        if ids:
            yield block()
    return write


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end: int = END,
                 id: str = "doc_id", text: str = "text") -> None:
    """Write the ids of all texts, each followed by ``end``, as a token file.

    ``tokenizer`` is the path of a tokenizer's JSON, by default one in the folder
    that TOKENIZER_DIR names.  Null and empty texts have the end id alone.  Rows
    are ordered by id, then text; null ids come first.  The folder must be new."""
    spark = docs.sparkSession
    with open(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        model = file.read()
    rows = docs.select(F.col(id).cast("long").alias("id"), F.col(text).alias("text"))
    short = rows.where(F.octet_length("text").between(1, SAMPLE_BYTES))
    draw = F.shiftrightunsigned(F.xxhash64("id"), 1) / F.lit(2.0 ** 63)
    # Ids are chosen first, so that only the texts of the sample are sent to the driver.
    chosen = (short.select("id").where(draw <= 2 * SAMPLE_DOCUMENTS / max(short.count(), 1)).distinct()
              .orderBy(draw, "id").limit(SAMPLE_DOCUMENTS))
    sample = (short.join(F.broadcast(chosen), "id").select("id", "text").distinct()
              .orderBy("id", "text").limit(SAMPLE_DOCUMENTS).collect())
    dictionary = train_dictionary([_words(model).encode(r.text, end) for r in sample])
    (spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), dictionary)], "hash string, dictionary binary")
     .coalesce(1).write.parquet(f"{folder}/dictionary"))
    (rows.repartitionByRange(shuffle_partitions(spark), "id").sortWithinPartitions("id", "text")
     .mapInArrow(_block_writer(model, dictionary, end), BLOCKS).write.parquet(f"{folder}/blocks"))


def _block_reader(dictionary: bytes, wanted: frozenset | None) -> Callable:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpress = zstandard.ZstdDecompressor(**_options(dictionary))
        digest = hashlib.sha256(dictionary).hexdigest()
        for batch in batches:
            for first, hash, ids, counts, offsets, frames in zip(*batch.columns):
                if hash.as_py() != digest:
                    raise ValueError("a block was written with another dictionary")
                ids, counts, data = ids.as_py(), counts.as_py(), memoryview(frames.as_buffer())
                offsets = [*offsets.as_py(), len(data)]
                starts = first.as_py() + np.cumsum([0, *counts])
                at = [k for k, i in enumerate(ids) if wanted is None or i in wanted]
                tokens = [unpress.decompress(data[offsets[k]:offsets[k + 1]]) for k in at]
                yield pa.record_batch([
                    pa.array([ids[k] for k in at], pa.int64()), pa.array(starts[at].astype(np.int64)),
                    pa.array([counts[k] for k in at], pa.int64()), pa.array(tokens, pa.binary())],
                    names=["doc_id", "start", "n_tokens", "tokens"])
    return read


def read_tokens(spark: SparkSession, folder: str, only: Sequence[int] | None = None) -> DataFrame:
    """``doc_id, start, n_tokens, tokens`` of a token file: how many ids all
    earlier documents have, and the document's own ids, packed.

    With ``only``, just these documents' frames are read and decompressed."""
    dictionary = spark.read.parquet(f"{folder}/dictionary").first()["dictionary"]
    blocks = spark.read.parquet(f"{folder}/blocks")
    size = F.aggregate("n_tokens", F.lit(0).cast("long"), lambda total, n: total + n)
    sizes = blocks.select("shard", "block", size.alias("size"))
    earlier = lambda w: w.rowsBetween(Window.unboundedPreceding, -1)
    shards = sizes.groupBy("shard").agg(F.sum("size").alias("size")).select(
        "shard", F.coalesce(F.sum("size").over(earlier(Window.orderBy("shard"))), F.lit(0)).alias("before"))
    starts = sizes.join(shards, "shard").select("shard", "block", (F.col("before") + F.coalesce(
        F.sum("size").over(earlier(Window.partitionBy("shard").orderBy("block"))), F.lit(0))).alias("first"))
    if only is not None:
        blocks = blocks.where(F.arrays_overlap("doc_ids", F.array(*[F.lit(int(i)).cast("long") for i in only])))
    return (blocks.join(starts, ["shard", "block"])
            .select("first", "dictionary", "doc_ids", "n_tokens", "offsets", "frames")
            .mapInArrow(_block_reader(dictionary, None if only is None else frozenset(only)),
                        "doc_id long, start long, n_tokens long, tokens binary"))


def write_and_read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents as a token file and describe what it holds."""
    target = new_folder(spark, "tokens")
    write_tokens(read_table(spark, folder, "documents"), target)
    return read_tokens(spark, target).select("doc_id", "start", "n_tokens", F.crc32("tokens").alias("ids_crc32"))
