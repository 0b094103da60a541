"""Token counts of documents and of their sections.

A document is encoded once and whole, as a model would see it. The byte lengths of
its tokens give each token's span, and the spans are joined with the sections by
binary search. A token that crosses a section boundary counts for the section that holds its
middle byte (the earlier one of two), so the counts of sections that cover a text add up to its total.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.spans import chunks
from quayside.session import ship_package
from quayside.sources.tables import read_table

RANKS_FILE = "byte_bpe_50k.tiktoken"
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# The pattern's engine gives up on white space of some 800,000 characters. Such runs are one piece, but for a last
# character that belongs to the word behind them.
_LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{100000,}")

_SECTION = pa.struct([("start", pa.int64()), ("end", pa.int64()), ("n_tokens", pa.int64())])


@lru_cache(maxsize=2)
def _encoding(ranks: bytes) -> tuple[tiktoken.Encoding, np.ndarray]:
    """The encoder of a rank file, and the byte length of every token."""
    table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    lengths = np.zeros(max(table.values()) + 1, np.int64)
    for token, rank in table.items():
        lengths[rank] = len(token)
    return tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={}), lengths


def encode_text(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """The tokens of a whole text, with white space of any length."""
    parts, at = [], 0
    for run in _LONG_SPACE.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[at: run.start()], disallowed_special=()),
                  np.array(encoding._encode_single_piece(text[run.start(): end]), np.uint32)]
        at = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[at:], disallowed_special=())])


def section_of(token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each token the section that holds its middle byte, -1 for none; sections are in order and apart."""
    middles = (np.r_[0, token_ends[:-1]] + token_ends - 1) // 2
    at = np.searchsorted(starts, middles, side="right") - 1
    return np.where((at >= 0) & (middles < ends[at]), at, -1) if len(starts) else np.full(len(middles), -1)


def _count(ranks, with_sections: bool) -> Callable:
    """``(doc_id, text[, sections])`` to token counts; without sections every line is one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding, lengths = _encoding(ranks.value)
        for batch in batches:
            totals, sizes, starts_out, ends_out, counts_out = [], [], [], [], []
            given = batch.column(2).to_pylist() if with_sections else None
            texts = batch.column(1).to_pylist()
            for chunk in chunks(batch.column(1)):
                points = np.r_[0, np.cumsum((chunk.data & 0xC0) != 0x80)]
                breaks = np.flatnonzero(chunk.data == 10) + 1
                for i in range(len(chunk)):
                    low, high = chunk.bounds[i], chunk.bounds[i + 1]
                    own = points[low: high + 1] - points[low]
                    if with_sections:
                        # code points to bytes; the first byte of a character is where its number first appears
                        spans = np.array(sorted((s["start"], s["end"]) for s in given[chunk.first + i] or ()),
                                         np.int64).reshape(-1, 2)
                        starts, ends = (np.searchsorted(own, x) for x in spans.T)
                    else:
                        cuts = breaks[np.searchsorted(breaks, low, "right"): np.searchsorted(breaks, high)] - low
                        starts, ends = (np.r_[0, cuts], np.r_[cuts, high - low]) if high > low else (cuts[:0], cuts[:0])
                    tokens = encode_text(encoding, texts[chunk.first + i] or "")
                    at = section_of(np.cumsum(lengths[tokens]), starts, ends)
                    totals.append(len(tokens))
                    sizes.append(len(starts))
                    starts_out.append(own[starts])
                    ends_out.append(own[ends])
                    counts_out.append(np.bincount(at[at >= 0], minlength=len(starts)))
            flat = [pa.array(np.concatenate(x).astype(np.int64) if x else [], pa.int64())
                    for x in (starts_out, ends_out, counts_out)]
            sections = pa.ListArray.from_arrays(pa.array(np.r_[0, np.cumsum(sizes)].astype(np.int32)),
                                                pa.StructArray.from_arrays(flat, fields=list(_SECTION)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(totals, pa.int64()), sections],
                                             ["doc_id", "n_tokens", "sections"])
    return run


def count_tokens(docs: DataFrame, ranks_file: str | None = None, sections_col: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, sections)`` for every row; ``sections`` has start, end and token count of each.

    Positions count code points, ends are exclusive. ``sections_col`` names an array of ``(start, end)``
    structs that do not overlap; what lies between them counts in the total only. Without it the lines
    are the sections, each with its line break. Null and empty texts have no tokens and no sections. Repeated
    rows are counted one by one. ``ranks_file`` defaults to ``RANKS_FILE`` in the folder
    that TOKENIZER_DIR names; only the driver reads it.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        ranks = spark.sparkContext.broadcast(file.read())
    rows = docs.select(F.col("doc_id"), F.col("text"), *[F.col(c).alias("sections") for c in [sections_col] if c])
    kind = rows.schema["doc_id"].dataType.simpleString()
    return rows.mapInArrow(_count(ranks, sections_col is not None),
                           f"doc_id {kind}, n_tokens long, sections array<struct<start:long,end:long,n_tokens:long>>")


def token_counts_query(spark, tables_dir):
    """Tokens of every document and of each of its lines."""
    return count_tokens(read_table(spark, tables_dir, "documents"))
