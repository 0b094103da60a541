"""Mix document sources to target weights, measured in words.

Every source gets a budget of words. Its documents are put into a random order by
a hash of their content, running sums of their sizes say where the budget
ends, and the order is run through again (a new epoch) when the budget is larger
than the source. The random keys depend on the documents alone, so reruns agree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.prefix_sums import ranges_for, with_sum_before
from quayside.session import stored
from quayside.sources.tables import read_table

WEIGHTS = (1, 2, 3)
MAX_EPOCHS = 3
SEED = 17

WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """``(source, source_no, source_size, target)`` from rows of ``(source, size)``.

    Sources in code point order, null last, weigh ``weights`` in turn and share the
    total size by weight. A target stops at ``max_epochs`` times its source's size, and
    what is left is shared again by weight among the others. In the order of size
    per weight the sources at their limit come first, so one running sum
    finds the share per weight of the rest.
    """
    total = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    numbered = total.withColumn("source_no", F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1)
    weighed = numbered.withColumn("weight", F.array(*map(F.lit, weights))[F.col("source_no") % len(weights)])
    limited = weighed.withColumn("most", F.col("source_size") * max_epochs)
    order = Window.orderBy(F.col("most") / F.col("weight"), "source_no")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    share = (F.sum("source_size").over(everything) - F.coalesce(F.sum("most").over(before), F.lit(0))) \
        / F.sum("weight").over(after)
    return (limited.withColumn("share", share)
            .withColumn("share", F.max(F.when(F.col("most") >= F.col("share") * F.col("weight"), F.col("share")))
                        .over(everything))
            .select("source", "source_no", "source_size",
                    F.least(F.col("most").cast("double"), F.col("share") * F.col("weight")).alias("target")))


def _with_taken(rows: DataFrame, sizes: DataFrame) -> DataFrame:
    """Add ``taken``, ``source_size`` and ``target`` to rows with ``source``, ``size`` and ``mix_key``."""
    targets = stored(source_targets(sizes), "mix-targets")
    named = targets.withColumnRenamed("source", "of_source")

    def numbered(df: DataFrame) -> DataFrame:
        return df.join(named, df["source"].eqNullSafe(named["of_source"])).drop("of_source")

    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - epochs * F.col("source_size")
    placed = with_sum_before(numbered(rows), numbered(sizes), "source_no", "mix_key", "size", ["doc_id", "size"],
                             "size_before", ranges_for(sizes.count()))
    return placed.withColumn("taken", epochs * F.col("size") + F.greatest(
        F.lit(0), F.least(F.col("size"), rest - F.col("size_before"))))


def _sized(docs: DataFrame) -> DataFrame:
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    return docs.withColumns({"size": words, "mix_key": F.xxhash64(F.lit(SEED), "doc_id", "text")})


def mix_sources(docs: DataFrame) -> DataFrame:
    """``(doc_id, size, source_size, target, taken, source)`` for every row of ``docs``.

    ``size`` counts the words of the text (a null text has none) and ``taken`` the words
    that the mix takes, repeats counted. The taken words of a source add up to its
    target, rounded; the document at the cut gives only the words that
    fit. Documents without words are never taken. A null source is a source of
    its own. Repeated rows are taken one by one.
    """
    sizes = stored(_sized(docs.select("doc_id", "source", "text")).drop("text"), "mix-sizes")
    return _with_taken(sizes, sizes).select("doc_id", "size", "source_size", "target", "taken", "source")


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of the mix with the columns of ``docs``, each as often as it is taken.

    Documents stay whole: the one at the cut is included if half its words fit.
    """
    rows = docs.select("doc_id", "source", "text", F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("carried"))
    sizes = stored(_sized(docs.select("doc_id", "source", "text")).drop("text"), "mix-sizes")
    copies = F.when(F.col("size") > 0, F.round(F.col("taken") / F.col("size"))).otherwise(0).cast("int")
    return (_with_taken(_sized(rows).drop("text"), sizes).select(F.explode(F.array_repeat("carried", copies)))
            .select("col.*"))


def mixing_query(spark, tables_dir):
    """Words that a mix of all sources at weights 1, 2, 3 takes from every document."""
    return mix_sources(read_table(spark, tables_dir, "documents"))
