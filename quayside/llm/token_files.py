"""Token ids of documents in compact binary files.

Every id takes as many bits as the largest id of the vocabulary needs. Ids are packed in blocks of
``BLOCK`` ids, and a file lists its documents and where its blocks begin, so any range of ids is read by
unpacking only the blocks that hold it, with a few numpy calls.

A file is laid out as follows, in little-endian order::

    magic, width in bits, number of documents, of blocks and of ids     HEADER
    id of each document                                                 int64 (NO_ID for null)
    number of ids up to the end of each document                        int64
    place of each block, from the start of the file                     int64
    the blocks

Spark's text writer puts the files into the folder, one file per row, so a lost task leaves no half a file
and any store that Spark writes to will do. It ends each file with a line feed, which belongs to no block.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.session import ship_package, work_dir
from quayside.sources.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2

HEADER = struct.Struct("<4sIQQQ")
MAGIC = b"QSTK"
BLOCK = 1 << 16
FILE_IDS = 1 << 23      # a file is closed once it has so many ids
NO_ID = -(1 << 63)
KNOWN_WORDS = 1_000_000


def pack(ids: np.ndarray, width: int) -> bytes:
    """Ids in ``width`` bits each, lowest bit first."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(data, n: int, width: int) -> np.ndarray:
    """The first ``n`` ids of packed data."""
    bits = np.zeros((n, 32), np.uint8)
    bits[:, :width] = np.unpackbits(np.frombuffer(data, np.uint8), count=n * width, bitorder="little").reshape(n, width)
    return np.packbits(bits, axis=1, bitorder="little").view("<u4").ravel()


def token_file(doc_ids: list[int | None], encoded: list[bytes], width: int) -> bytes:
    """The content of one file for documents whose ids are given as 32-bit integers."""
    ids = np.frombuffer(b"".join(encoded), "<u4")
    blocks = [pack(ids[i: i + BLOCK], width) for i in range(0, len(ids), BLOCK)]
    first = HEADER.size + 8 * (2 * len(doc_ids) + len(blocks))
    places = first + np.cumsum([0, *map(len, blocks)])[:-1]
    named = np.array([NO_ID if i is None else i for i in doc_ids], "<i8")
    ends = np.cumsum([len(x) // 4 for x in encoded]).astype("<i8")
    return b"".join([HEADER.pack(MAGIC, width, len(doc_ids), len(blocks), len(ids)), named.tobytes(), ends.tobytes(),
                     places.astype("<i8").tobytes(), *blocks])


class TokenFile:
    """Reads a file from anything that acts like bytes, such as ``numpy.memmap(path)``."""

    def __init__(self, data):
        self.data = memoryview(data)
        magic, self.width, n_docs, n_blocks, self.n_ids = HEADER.unpack_from(self.data)
        if magic != MAGIC:
            raise ValueError("not a token file")
        lists = np.frombuffer(self.data, "<i8", 2 * n_docs + n_blocks, HEADER.size)
        self.doc_ids, self.ends, self.places = np.split(lists, [n_docs, 2 * n_docs])

    def ids(self, start: int, stop: int) -> np.ndarray:
        """The ids at the places ``start`` to ``stop`` (not included) of the file."""
        stop = min(stop, self.n_ids)
        if start >= stop:
            return np.zeros(0, np.uint32)
        first, last = start // BLOCK, (stop - 1) // BLOCK
        found = [unpack(self.data[self.places[k]: self.places[k] + -(-n * self.width // 8)], n, self.width)
                 for k in range(first, last + 1) for n in [min(BLOCK, self.n_ids - k * BLOCK)]]
        return np.concatenate(found)[start - first * BLOCK: stop - first * BLOCK]

    def documents(self) -> Iterator[tuple[int | None, int, np.ndarray]]:
        """Each document's id, the place of its first token id and its token ids."""
        held, low = np.zeros(0, np.uint32), 0       # ids that are unpacked, and the place of the first of them
        start = 0
        for doc_id, stop in zip(self.doc_ids.tolist(), self.ends.tolist()):
            if stop > low + len(held):
                kept = held[start - low:]
                low, done = start, low + len(held)
                held = np.concatenate([kept, self.ids(done, max(stop, done + 4 * BLOCK))])
            yield None if doc_id == NO_ID else doc_id, start, held[start - low: stop - low]
            start = stop


@lru_cache(maxsize=2)
def _tokenizer(spec: str) -> tuple[Tokenizer, dict[bytes, bytes]]:
    """A tokenizer and the ids of the words that it has met in this worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"      # Spark runs a worker per core
    return Tokenizer.from_str(spec), {}


def _learn(tokenizer: Tokenizer, known: dict[bytes, bytes], words: list[bytes]) -> None:
    """Encode words as one text and share the ids out by where they come from."""
    text = b" ".join(words).decode()
    encoding = tokenizer.encode(text, add_special_tokens=False)
    ids = np.array(encoding.ids, "<u4")
    starts = np.array([start for start, _ in encoding.offsets], np.int64)
    ends = np.cumsum([len(word.decode()) + 1 for word in words])
    cuts = np.searchsorted(starts, ends)
    for word, low, high in zip(words, [0, *cuts[:-1]], cuts):
        known[word] = ids[low:high].tobytes()


def encode_texts(tokenizer: Tokenizer, texts: list[str | None], known: dict[bytes, bytes] | None) -> list[bytes]:
    """The ids of each text as 32-bit integers.

    ``known`` is given for tokenizers that drop white space and join nothing across it. Every
    word is then encoded once and kept there.
    """
    if known is None:
        found = tokenizer.encode_batch_fast([t or "" for t in texts], add_special_tokens=False)
        return [np.array(e.ids, "<u4").tobytes() for e in found]
    if len(known) > KNOWN_WORDS:
        known.clear()
    split = [(t or "").encode().split() for t in texts]
    new = list(set().union(*split).difference(known))
    for i in range(0, len(new), 1000):
        _learn(tokenizer, known, new[i: i + 1000])
    return [b"".join(map(known.__getitem__, words)) for words in split]


def _write(spec, width: int, end_id: int, words_apart: bool) -> Callable:
    """``(doc_id, text)`` in order to whole files of token ids."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, known = _tokenizer(spec.value)
        end = np.array([end_id], "<u4").tobytes()
        doc_ids, encoded, size = [], [], 0

        def file() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([token_file(doc_ids, encoded, width)], pa.binary())], ["file"])

        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                found = encode_texts(tokenizer, part.column(1).to_pylist(), known if words_apart else None)
                for doc_id, ids in zip(part.column(0).to_pylist(), found):
                    doc_ids.append(doc_id)
                    encoded.append(ids + end)
                    size += len(encoded[-1]) // 4
                    if size >= FILE_IDS:
                        yield file()
                        doc_ids, encoded, size = [], [], 0
        if doc_ids:
            yield file()
    return run


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str | None = None, end_id: int = END_ID,
                      words_apart: bool = False) -> None:
    """Encode all texts and write their ids to files in ``folder``, in ascending order of ``doc_id``.

    ``end_id`` closes every document, also one whose text is null or empty. Null ids come first; rows that share
    an id are written one by one, in the order of a hash of their texts. Other columns are ignored. ``words_apart``
    promises that the tokenizer drops white space and joins nothing across it, which lets
    every word be encoded only once. ``tokenizer_file`` defaults to TOKENIZER_FILE in the folder that TOKENIZER_DIR
    names; only the driver reads it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as file:
        spec = file.read()
    width = max(Tokenizer.from_str(spec).get_vocab_size(with_added_tokens=True) - 1, end_id).bit_length()
    # the last key spreads rows that are equal in id and text
    order = ["doc_id", "text_key", "place"]
    rows = (docs.select(F.col("doc_id").cast("long"), "text", F.xxhash64("text").alias("text_key"),
                        F.monotonically_increasing_id().alias("place"))
            .repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text"))
    files = rows.mapInArrow(_write(spark.sparkContext.broadcast(spec), width, end_id, words_apart), "file binary")
    files.select(F.col("file").cast("string")).write.option("maxRecordsPerFile", 1).text(folder)


def _read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(path, content)`` to a row per document."""
    for batch in batches:
        for path, content in zip(batch.column(0).to_pylist(), batch.column(1)):
            part, number = re.search(r"part-(\d+)-.*-c(\d+)[^/]*$", path).groups()
            doc_ids, starts, sizes, sums = [], [], [], []
            for doc_id, start, ids in TokenFile(content.as_buffer()).documents():
                doc_ids.append(doc_id)
                starts.append(start)
                sizes.append(len(ids))
                sums.append(zlib.crc32(ids.astype("<u4").tobytes()))
            n = len(doc_ids)
            yield pa.RecordBatch.from_arrays(
                [pa.array([int(part)] * n, pa.int64()), pa.array([int(number)] * n, pa.int64()),
                 *(pa.array(x, pa.int64()) for x in (doc_ids, starts, sizes, sums))],
                ["part", "number", "doc_id", "start", "n_tokens", "ids_crc32"])


def token_file_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``(doc_id, start, n_tokens, ids_crc32)`` for every document of a folder of token files, read from the files.

    ``start`` counts the ids of all documents before it, in all files. The check sum is of the document's
    ids as 32-bit integers.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(folder).where("length > 1").select("path", "content")
    docs = files.mapInArrow(_read, "part long, number long, doc_id long, start long, n_tokens long, ids_crc32 long")
    in_order = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)      # a row for each file
    before = (docs.groupBy("part", "number").agg(F.sum("n_tokens").alias("n"))
              .select("part", "number", F.coalesce(F.sum("n").over(in_order), F.lit(0)).alias("before")))
    return docs.join(before, ["part", "number"]).select("doc_id", (F.col("before") + F.col("start")).alias("start"),
                                                        "n_tokens", "ids_crc32")


def token_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the token ids of all documents to files, and report what the files hold."""
    folder = work_dir(spark, "token-files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder, words_apart=True)
    return token_file_documents(spark, folder)
