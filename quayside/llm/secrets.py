"""Find secrets in texts: known forms by pattern, unknown ones by how random they look.

Every long unbroken token gets an encoding by its characters and three
tests for being drawn at random from that alphabet: a chi-squared test of uniform
use, a runs test around the middle of the alphabet and a serial
correlation test. Their p-values are combined by Fisher's method. A random token has a
uniformly distributed p-value and a made-up name or path one near zero, so
the histogram of all p-values of an encoding and length class shows how many of
the tokens above a cut are not random. The cut is set where that false
discovery rate falls to ``MAX_FALSE``. Short tokens, on which the tests have little
power, thereby need more.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.spans import IDENTITY, LOWER, chunks
from quayside.session import ship_package, stored
from quayside.sources.tables import read_table

KINDS = ("assign", "access", "hex", "random")
MAX_FALSE = 0.1
P_BINS = 20
MIN_TOKEN = 20
# What is taken to be known of a group before any of its tokens: as many random ones in each bin, and so many others, which
# fall into the lowest bin. So a lone token is judged like those of a large group.
PRIOR_RANDOM, PRIOR_OTHERS = 1, 10

_WORD = re.compile(rb"password|passwd|secret|token|api_?key|akia")
_ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I)
_ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_HEX = np.isin(IDENTITY, np.frombuffer(b"0123456789abcdef", np.uint8))
_TOKEN = np.isin(IDENTITY, np.frombuffer(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_-", np.uint8))

# encodings from the narrowest; '-' and '_' stand for '+' and '/' in the URL form
ENCODINGS = (
    ("hex", b"0123456789abcdef"),
    ("upper hex", b"0123456789ABCDEF"),
    ("base32", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("lower base32", b"abcdefghijklmnopqrstuvwxyz234567"),
    ("base36", b"0123456789abcdefghijklmnopqrstuvwxyz"),
    ("upper base36", b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
    ("base62", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"),
    ("base64", b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"),
)
_PLACES = {name: {c: i for i, c in enumerate(alphabet)} for name, alphabet in ENCODINGS}


def _tail(z: float) -> float:
    """Chance of a standard normal value above z."""
    return 0.5 * math.erfc(z / math.sqrt(2))


def infer_encoding(token: bytes) -> str | None:
    """The narrowest alphabet that holds a token; none for plain words and numbers."""
    kinds = (any(65 <= c <= 90 for c in token), any(97 <= c <= 122 for c in token), any(48 <= c <= 57 for c in token))
    if sum(kinds) < 2:
        return None
    used = set(token)
    return next((name for name, _ in ENCODINGS if used <= _PLACES[name].keys()), None)


def randomness(token: bytes, encoding: str) -> float:
    """Combined p-value of the battery under the hypothesis of a uniformly random token."""
    x = np.array([_PLACES[encoding][c] for c in token])
    n, k = len(x), len(_PLACES[encoding])
    counts = np.bincount(x, minlength=k)
    chi = float((counts.astype(float) ** 2).sum()) * k / n - n
    uniform = _tail((chi - (k - 1)) / math.sqrt(2 * (k - 1) * (n - 1) / n))
    high = x >= k / 2
    up = int(high.sum())
    down = n - up
    if up and down:
        runs = 1 + int((high[1:] != high[:-1]).sum())
        mean = 1 + 2 * up * down / n
        spread = math.sqrt(max((mean - 1) * (mean - 2) / (n - 1), 1e-9))
        in_runs = 2 * _tail(abs(runs - mean) / spread)
    else:
        in_runs = 2.0 ** (1 - n)
    centred = x - (k - 1) / 2
    serial = float((centred[1:] * centred[:-1]).sum()) / ((k * k - 1) / 12 * math.sqrt(n - 1))
    serial_p = 2 * _tail(abs(serial))
    half = -sum(math.log(max(p, 1e-300)) for p in (uniform, min(in_runs, 1.0), serial_p))
    return math.exp(-half) * (1 + half + half * half / 2)


def length_class(n: int) -> int:
    """Lengths in steps of half an octave."""
    return int(2 * math.log2(n))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(doc_id, text)`` to base spans and random-looking candidates, in code points."""
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("start", pa.int64()), ("end", pa.int64())]))
    more = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64()), ("group", pa.string()), ("p", pa.float64())]))
    for batch in batches:
        base: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        extra: list[list[dict]] = [[] for _ in range(batch.num_rows)]
        for chunk in chunks(batch.column(1)):
            found: list[tuple[int, int, int]] = []
            whole = chunk.data.tobytes()
            hits = np.unique(chunk.owner(np.array([m.start() for m in _WORD.finditer(LOWER[chunk.data].tobytes())],
                                                  np.int64)))
            for i in hits:
                low, high = chunk.bounds[i], chunk.bounds[i + 1]
                found += [(0, low + m.start(), low + m.end()) for m in _ASSIGN.finditer(whole[low:high])
                          if len(m[2]) >= 6]
                found += [(1, low + m.start(), low + m.end()) for m in _ACCESS.finditer(whole[low:high])
                          if len(m[0]) >= 20]
            starts, ends = chunk.ranges(_HEX[chunk.data])
            found += [(2, int(a), int(b)) for a, b in zip(starts, ends) if b - a >= 24]
            starts, ends = chunk.ranges(_TOKEN[chunk.data])
            long = ends - starts >= MIN_TOKEN
            points = np.r_[0, np.cumsum((chunk.data & 0xC0) != 0x80)]
            taken: dict[int, list[tuple[int, int]]] = {}
            for k, a, b in found:
                i = int(chunk.owner(np.array([a]))[0])
                taken.setdefault(i, []).append((a, b))
                zero = points[chunk.bounds[i]]
                base[chunk.first + i].append({"kind": k, "start": int(points[a] - zero), "end": int(points[b] - zero)})
            for a, b in zip(starts[long].tolist(), ends[long].tolist()):
                token = whole[a:b].replace(b"-", b"+").replace(b"_", b"/")
                encoding = infer_encoding(token) if len(token) >= MIN_TOKEN else None
                i = int(chunk.owner(np.array([a]))[0])
                if encoding is None or any(x < b and a < y for x, y in taken.get(i, ())):
                    continue
                zero = points[chunk.bounds[i]]
                extra[chunk.first + i].append({
                    "start": int(points[a] - zero), "end": int(points[b] - zero),
                    "group": f"{encoding}/{length_class(len(token))}", "p": randomness(token, encoding)})
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(base, kind), pa.array(extra, more)],
                                         ["doc_id", "base", "extra"])


def learn_cuts(found: DataFrame) -> dict[str, float]:
    """Lowest p-value to report by encoding and length class.

    Random tokens fill all bins evenly and the upper half of the bins holds hardly any others, so it
    tells how many random ones to expect in each bin.
    """
    binned = (found.select(F.explode("extra").alias("e"))
              .groupBy(F.col("e.group").alias("group"),
                       F.least(F.floor(F.col("e.p") * P_BINS), F.lit(P_BINS - 1)).cast("int").alias("bin"))
              .count().collect())         # some dozens of groups of P_BINS bins
    counts: dict[str, np.ndarray] = {}
    for row in binned:
        if row["group"] not in counts:
            counts[row["group"]] = np.full(P_BINS, float(PRIOR_RANDOM))
            counts[row["group"]][0] += PRIOR_OTHERS
        counts[row["group"]][row["bin"]] += row["count"]
    cuts = {}
    for group, seen in counts.items():
        expected = seen[P_BINS // 2:].mean()
        for low in range(P_BINS):
            if 1 - expected * (P_BINS - low) / seen[low:].sum() <= MAX_FALSE:
                cuts[group] = low / P_BINS
                break
    return cuts


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        columns = [[], [], [], [], []]
        for base, extra in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            spans = sorted((s["start"], s["kind"], s["end"]) for s in base)
            every = sorted(spans + [(s["start"], 3, s["end"]) for s in extra])
            text, more = (",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in x) for x in (spans, every))
            for column, value in zip(columns, (*(sum(k == i for _, k, _ in spans) for i in range(3)),
                                               hashlib.sha256(text.encode()).hexdigest(), more)):
                column.append(value)
        kinds = [pa.int64()] * 3 + [pa.string()] * 2
        yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, columns, kinds)],
                                         ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def secret_spans(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """``(doc_id, base, extra)`` for every row: spans of known forms, and of random tokens with their p-values.

    Positions count code points, the end is exclusive. Kinds are numbered as in KINDS. A null text
    is empty and has no spans; repeated rows are scanned one by one. A token that overlaps a
    known form is not reported again.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("doc_id"), "text")
    kind = rows.schema["doc_id"].dataType.simpleString()
    found = stored(rows.mapInArrow(_scan, f"doc_id {kind}, base array<struct<kind:int,start:long,end:long>>, "
                                          "extra array<struct<start:long,end:long,`group`:string,p:double>>"), "secrets")
    cuts = learn_cuts(found)
    if not cuts:
        return found.withColumn("extra", F.slice("extra", 1, 0))
    cut = F.create_map(*[F.lit(x) for pair in sorted(cuts.items()) for x in pair])
    return found.withColumn("extra", F.filter("extra", lambda e: e["p"] >= F.coalesce(cut[e["group"]], F.lit(2.0))))


def secrets_query(spark, tables_dir):
    """Secrets in every document, as counts, a digest and positions."""
    spans = secret_spans(read_table(spark, tables_dir, "documents"))
    return spans.mapInArrow(_digest, "doc_id long, n_assign long, n_access long, n_hex long, "
                                     "base_sha256 string, spans string")
