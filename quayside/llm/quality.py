"""Quality rules for documents with thresholds learnt from the documents' own language and source.

Fixed limits that suit one language or crawl reject good text of another, so
only the base rules (too short, mostly repetition) are fixed. Every other limit
is a fence around the middle half of a metric among the documents of the same
language and source. The quartiles come from a mergeable quantile sketch: counts
per logarithmic bin, 2 percent wide. Sketches merge by adding counts, in any
order and with the same result, so reruns agree. A group with few documents takes
the limits of its language, and a language with few those of all documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from quayside.llm.spans import IDENTITY, WHITE, Chunk, chunks, windows
from quayside.session import ship_package, stored
from quayside.sources.tables import read_table

SYMBOLS = np.isin(IDENTITY, np.frombuffer(b"#*$%&|<>", np.uint8))
REPEAT_WINDOW = 8

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_echo_words"]

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
MIN_GROUP = 200      # documents that a group needs for limits of its own
FENCE = 3.0          # widths of the middle half that a value may lie outside it
BIN_WIDTH = 1.02
BIN_FLOOR = 0.01

# name: (value, slack added to the fence so that groups without any spread keep normal text)
METRICS = {
    "word_length": ("word_chars / greatest(n_words, 1)", 1.5),
    "symbols": ("n_symbols / greatest(n_words, 1)", 0.2),
    "dup_lines": ("n_dup_lines / (n_lines + 4)", 0.3),
    "echo_words": ("n_echo_words / greatest(n_words, 1)", 0.2),
}


def _per_text(chunk: Chunk, marks: np.ndarray) -> np.ndarray:
    """How many marked bytes each text has."""
    return np.diff(np.r_[0, np.cumsum(marks)][chunk.bounds])


def _earlier_equal(owner: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each item whether its text has an equal earlier one, and whether it has any other equal one."""
    n = len(hashes)
    order = np.lexsort((hashes, owner))  # stable: equal items stay in text order
    same = np.r_[False, (hashes[order][1:] == hashes[order][:-1]) & (owner[order][1:] == owner[order][:-1])]
    earlier, other = np.zeros(n, bool), np.zeros(n, bool)
    earlier[order] = same
    other[order] = same | np.r_[same[1:], False]
    return earlier, other


def chunk_counts(chunk: Chunk) -> dict[str, np.ndarray]:
    """The COUNTS of every text of a chunk."""
    solid = ~WHITE[chunk.data]
    starts, ends = chunk.ranges(solid)
    n_words = chunk.counts(starts)
    words, owner = chunk.hashes(starts, ends), chunk.owner(starts)

    line_starts, line_ends = chunk.ranges(chunk.data != 10)
    total = np.r_[0, np.cumsum(solid)]
    filled = total[line_ends] > total[line_starts]
    line_starts, line_ends = line_starts[filled], line_ends[filled]
    line_owner = chunk.owner(line_starts)
    repeated_line, _ = _earlier_equal(line_owner, chunk.hashes(line_starts, line_ends))

    runs = windows(words, REPEAT_WINDOW)
    covered = np.zeros(len(words), bool)
    if len(runs):
        whole = np.flatnonzero(owner[: len(runs)] == owner[REPEAT_WINDOW - 1:])
        _, again = _earlier_equal(owner[whole], runs[whole])
        steps = np.zeros(len(words) + 1, np.int64)
        steps[whole[again]] += 1
        np.add.at(steps, whole[again] + REPEAT_WINDOW, -1)
        covered = np.cumsum(steps)[:-1] > 0
    return {"n_words": n_words,
            "word_chars": _per_text(chunk, solid & ((chunk.data & 0xC0) != 0x80)),
            "n_symbols": _per_text(chunk, SYMBOLS[chunk.data]),
            "n_dup_lines": np.bincount(line_owner[repeated_line], minlength=len(chunk)),
            "n_repeat_words": np.bincount(owner[covered], minlength=len(chunk)),
            "n_lines": np.bincount(line_owner, minlength=len(chunk)),
            "n_echo_words": np.bincount(owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])],
                                        minlength=len(chunk))}


@F.arrow_udf(StructType([StructField(c, LongType()) for c in COUNTS]))
def _count(texts: pa.Array) -> pa.Array:
    """The COUNTS of each text."""
    parts = [chunk_counts(c) for c in chunks(texts)]
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate([p[k] for p in parts]) if parts else [], pa.int64()) for k in COUNTS], COUNTS)


def text_counts(docs: DataFrame, carry: Column, text_col: str = "text") -> DataFrame:
    """``(carried, lang, source)`` and the COUNTS of every text; ``carry`` is passed through as it is.

    Only the texts go to Python, once: filters on the counts are not pushed below a function that may vary.
    """
    ship_package(docs.sparkSession)
    return docs.select(carry.alias("carried"), F.col("lang").cast("string"), F.col("source").cast("string"),
                       _count.asNondeterministic()(text_col).alias("counts")).select("carried", "lang", "source", "counts.*")


def _quartiles(sketch: DataFrame, keys: list[str]) -> DataFrame:
    """Merge the sketches of each key and read the quartiles of every metric."""
    value = F.pow(F.lit(BIN_WIDTH), F.col("bin")) - BIN_FLOOR
    return (sketch.groupBy(*keys, "metric")
            .agg(F.percentile(value, F.array(F.lit(0.25), F.lit(0.75)), F.col("seen")).alias("q"),
                 F.sum("seen").alias("seen")))


def learn_limits(counts: DataFrame) -> DataFrame:
    """``(lang, source, limits)``: for each group a map from metric to its lowest and highest normal value.

    Documents that fail the base rules take no part.
    """
    values = F.explode(F.create_map(*[x for name, (value, _) in METRICS.items() for x in (F.lit(name), F.expr(value))]))
    binned = F.floor(F.log(F.col("value") + BIN_FLOOR) / F.log(F.lit(BIN_WIDTH)) + 0.5)
    sketch = stored(counts.where(~base_failed()).select("lang", "source", values.alias("metric", "value"))
                    .groupBy("lang", "source", "metric", binned.alias("bin")).agg(F.count("*").alias("seen")),
                    "quality-sketches")
    own = _quartiles(sketch, ["lang", "source"])
    language = _quartiles(sketch, ["lang"]).withColumnsRenamed({"q": "lang_q", "seen": "lang_seen", "lang": "l",
                                                               "metric": "m"})
    overall = _quartiles(sketch, []).withColumnsRenamed({"q": "all_q", "seen": "all_seen", "metric": "am"})
    q = (F.when(F.col("seen") >= MIN_GROUP, F.col("q")).when(F.col("lang_seen") >= MIN_GROUP, F.col("lang_q"))
         .otherwise(F.col("all_q")))
    slack = F.create_map(*[F.lit(x) for name, (_, extra) in METRICS.items() for x in (name, extra)])[F.col("metric")]
    room = (F.col("used")[1] - F.col("used")[0]) * FENCE + slack
    return (own.join(language, own["lang"].eqNullSafe(F.col("l")) & (own["metric"] == F.col("m")))
            .join(overall, F.col("metric") == F.col("am"))
            .select("lang", "source", "metric", q.alias("used"))
            .groupBy("lang", "source")
            .agg(F.map_from_entries(F.collect_list(F.struct(
                "metric", F.struct((F.col("used")[0] - room).alias("low"), (F.col("used")[1] + room).alias("high")))))
                .alias("limits")))


def base_failed() -> Column:
    """The fixed rules: too few words, or too many of them in repeated passages."""
    return ((F.col("n_words") < MIN_WORDS)
            | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")))


def judge(counts: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``broken_limits`` (the metrics outside their fences) and ``kept``."""
    limits = limits.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), "limits")
    outside = F.array_compact(F.array(*[
        F.when((F.expr(value) < F.col("limits")[name]["low"]) | (F.expr(value) > F.col("limits")[name]["high"]),
               F.lit(name)) for name, (value, _) in METRICS.items()]))
    return (counts.join(limits, counts["lang"].eqNullSafe(F.col("of_lang"))
                        & counts["source"].eqNullSafe(F.col("of_source")), "left")
            .withColumn("base_failed", base_failed())
            .withColumn("broken_limits", outside)
            .withColumn("kept", ~F.col("base_failed") & (F.size("broken_limits") == 0))
            .drop("of_lang", "of_source", "limits"))


def rate_documents(docs: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per document with its counts and the verdict.

    A null text counts as an empty one and fails the base rules. Null languages
    and sources form groups of their own. Repeated rows are rated alike, each on
    its own row. Of ``docs`` only the id, ``text``, ``lang`` and ``source`` are read.
    """
    counts = stored(text_counts(docs, F.col(id_col)), "quality-counts")
    return (judge(counts, learn_limits(counts))
            .select(F.col("carried").alias("doc_id"), "n_words", "word_chars", "n_symbols", "n_dup_lines",
                    "n_repeat_words", "base_failed", "kept", "n_lines", "n_echo_words", "broken_limits",
                    "lang", "source"))


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that pass, with all their columns unchanged."""
    limits = stored(learn_limits(text_counts(docs, F.lit(True))), "quality-limits")
    return (judge(text_counts(docs, F.struct(*[docs[f"`{c}`"] for c in docs.columns])), limits)
            .where("kept").select("carried.*"))


def quality_query(spark, tables_dir):
    """Counts and quality verdict of every document."""
    return rate_documents(read_table(spark, tables_dir, "documents"))
