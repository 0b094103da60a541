"""Delete later copies of passages: runs of whole lines that stand elsewhere too.

Prefix doubling names every run of 1, 2, 4, ... lines: the name of a run is made of
the names of its halves, so equal runs have equal names. Suffixes that share a name
of length n form an interval of the suffix array whose longest common prefix is
at least n lines; as only equality is asked for, names are hashes instead of places in a
global sort order. Two overlapping names give any length in between.

A repeated run counts if it has ``MIN_WORDS`` words. Any such run is covered by the
shortest runs of that size that start or end at its lines, so only these are
compared. Each interval keeps its first copy, which a map-side combined minimum
finds however often the passage occurs. A copy that overlaps the first one stays too, as
deleting it would cut the first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import stored
from quayside.sources.tables import read_table

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _named_lines(docs: DataFrame, min_words: int) -> tuple[DataFrame, int]:
    """Non-blank lines with the names of the runs that start there, and the ends of the shortest long runs."""
    line = F.posexplode(F.array_append(F.split("text", "\n", -1), F.lit(None))).alias("line_no", "line")
    lines = (docs.select("doc_id", "doc_key", line)
             .select("doc_id", "doc_key", "line_no", F.xxhash64("line").alias("r0"),
                     # a line counts for min_words at most, so the next row that far on is less than twice as far
                     F.least(F.coalesce(F.regexp_count("line", F.lit(WORD)), F.lit(0)), F.lit(min_words)).alias("words"),
                     F.col("line").isNull().alias("last"))
             .where("words > 0 OR last"))
    by_line = Window.partitionBy("doc_key").orderBy("line_no")
    named = (lines.withColumn("at", F.row_number().over(by_line) - 1)
             .withColumn("before", F.coalesce(F.sum("words").over(by_line.rowsBetween(Window.unboundedPreceding, -1)),
                                              F.lit(0))))
    rounds = min_words.bit_length()      # a line has a word at least, so no run needs more than min_words lines
    for k in range(1, rounds):
        half = F.lead(f"r{k - 1}", 1 << (k - 1)).over(by_line)
        named = named.withColumn(f"r{k}", F.xxhash64(f"r{k - 1}", half))
    by_words = Window.partitionBy("doc_key").orderBy("before")
    return (named.withColumn("run_end", F.min("at").over(by_words.rangeBetween(min_words, 2 * min_words - 1)))
            .withColumn("run_start", F.max("at").over(by_words.rangeBetween(1 - 2 * min_words, -min_words)))), rounds


def _long_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``(run, doc_id, doc_key, start, end)``: the shortest long runs from and up to each line, named by content."""
    named, rounds = _named_lines(docs, min_words)
    row = F.struct("at", "line_no", "run_end", "run_start", F.array(*[f"r{k}" for k in range(rounds)]).alias("r"))
    per_doc = named.groupBy("doc_key").agg(F.first("doc_id").alias("doc_id"), F.array_sort(F.collect_list(row)).alias("l"))
    return (per_doc.select("doc_id", "doc_key", "l", F.explode(F.expr("""
                array_distinct(concat(
                    transform(filter(l, x -> x.run_end IS NOT NULL), x -> struct(x.at AS start, x.run_end AS end)),
                    transform(filter(l, x -> x.run_start IS NOT NULL), x -> struct(x.run_start AS start, x.at AS end))))
                """)).alias("run"))
            .withColumn("level", F.expr("int(floor(log2(run.end - run.start)))"))
            .select("doc_id", "doc_key", F.expr("""xxhash64(run.end - run.start, l[run.start].r[level],
                                                            l[run.end - shiftleft(1, level)].r[level])""").alias("run"),
                    F.expr("transform(slice(l, run.start + 1, run.end - run.start), x -> x.line_no)").alias("lines")))


def drop_repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``(doc_id, text, n_lines, n_removed)`` for every row of ``docs``.

    Lines end at ``\\n`` and are compared as they are. Of every passage of whole lines with
    ``min_words`` words or more, the copy with the smallest id (and the first within a
    document) stays, and later ones that don't overlap it go. So of ten equal lines where five make a
    passage, the first five stay. A copy that stays may still lose lines to an earlier passage
    that overlaps it; each line deleted is left in an earlier place. Blank lines neither count nor end a passage, and are kept. A null text stays null and
    has no lines. Rows that are equal in id and text are one document: they
    are treated alike.
    """
    keyed = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("doc_key"))
    runs = stored(_long_runs(keyed.where("text IS NOT NULL").dropDuplicates(["doc_key"]), min_words), "line-runs")
    place = F.struct("doc_id", "doc_key", F.col("lines")[0].alias("line"), F.element_at("lines", -1).alias("last"))
    overlaps = (F.col("doc_key") == F.col("first.doc_key")) & (F.col("lines")[0] <= F.col("first.last"))
    first = runs.groupBy("run").agg(F.min(place).alias("first"), F.count("*").alias("copies")).where("copies > 1")
    removed = (runs.join(first, "run").where((place > F.col("first")) & ~overlaps)
               .select("doc_key", F.explode("lines").alias("line_no")).distinct()
               .groupBy("doc_key").agg(F.map_from_arrays(F.collect_list("line_no"), F.collect_list(F.lit(True))).alias("gone")))
    lines = F.split("text", "\n", -1)
    left = F.filter(lines, lambda line, i: F.col("gone")[i].isNull())
    return (keyed.join(removed, "doc_key", "left")
            .select("doc_id", F.when(F.col("gone").isNull(), F.col("text")).otherwise(F.array_join(left, "\n")).alias("text"),
                    F.coalesce(F.size(lines), F.lit(0)).cast("long").alias("n_lines"),
                    F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_removed")))


def line_dedup_query(spark, tables_dir):
    """All documents without later copies of repeated passages."""
    return drop_repeated_runs(read_table(spark, tables_dir, "documents"))
