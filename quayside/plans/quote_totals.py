"""Distinct customers and quotes over any grouping, from summaries that merge, and what customers could have saved."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.ranking import earlier_sums
from quayside.plans.quotes import broker_key, link_quotes
from quayside.session import stored, work_dir
from quayside.sources.tables import read_table, spread
from quayside.streaming.jobs import decoded_events

HLL_BITS = 14       # customers are counted within about 1 percent
KLL_SIZE = 2000     # premiums are ranked within about 0.2 percent
SPANS = (1, 7, 28)

DIMENSIONS = ["day", "product", "channel"]


def daily_summaries(quotes: DataFrame) -> DataFrame:
    """One row per day with quotes: their number, and sketches of their customers and premiums."""
    return quotes.groupBy(F.to_date("quoted_at").alias("day")).agg(
        F.count("*").alias("n_quotes"), F.hll_sketch_agg("phone_hash", HLL_BITS).alias("customers"),
        F.kll_sketch_agg_double(F.when(~F.isnan("annual_premium"), F.col("annual_premium")), KLL_SIZE).alias("premiums"))


def span_totals(summaries: DataFrame, spans: tuple[int, ...] = SPANS) -> DataFrame:
    """For each day with quotes and each span of days that ends on it: quotes, customers and premiums.

    Only the daily summaries are read. Each is merged into all spans that hold its day.
    """
    ends = summaries.select(F.col("day").alias("last_day"))
    merged = (summaries.withColumn("n_days", F.explode(F.array(*map(F.lit, spans))))
              .withColumn("last_day", F.explode(F.sequence("day", F.date_add("day", F.col("n_days") - 1))))
              .join(ends, "last_day", "left_semi").groupBy("last_day", "n_days")
              .agg(F.sum("n_quotes").alias("n_quotes"), F.hll_union_agg("customers").alias("customers"),
                   F.kll_merge_agg_double("premiums", KLL_SIZE).alias("premiums")))

    def quantile(rank: float):
        return F.when(F.kll_sketch_get_n_double("premiums") > 0, F.kll_sketch_get_quantile_double("premiums", F.lit(rank)))

    return merged.select("last_day", "n_days", "n_quotes", F.hll_sketch_estimate("customers").alias("est_customers"),
                         quantile(0.5).alias("median_premium"), quantile(0.9).alias("p90_premium"))


def activity_cube(events: DataFrame) -> DataFrame:
    """Messages and different quotes for every combination of DIMENSIONS, with all subtotals.

    ``events`` has DIMENSIONS and ``quote_id``. Quotes are numbered without gaps, and each finest group gets bitmaps of their
    numbers. A subtotal joins the bitmaps of its parts, so a quote counts once in it and the events are read once.
    ``gid`` tells subtotals from NULL values: 4, 2 and 1 stand for a day, product and channel rolled up.
    """
    events = stored(events.select(*DIMENSIONS, "quote_id"), "cube-events")
    numbers = earlier_sums(events.select("quote_id", F.lit(1).alias("one")).distinct(), [], ["quote_id"], {"number": "one"})
    finest = stored(events.join(numbers, "quote_id").groupBy(*DIMENSIONS, F.bitmap_bucket_number("number").alias("bucket"))
                    .agg(F.count("*").alias("n"), F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("quotes")),
                    "cube-bitmaps")
    rolled = [F.when(F.col("gid").bitwiseAND(4 >> i) == 0, F.col(c)).alias(c) for i, c in enumerate(DIMENSIONS)]
    return (finest.withColumn("gid", F.explode(F.sequence(F.lit(0), F.lit(7)))).select("gid", *rolled, "bucket", "n", "quotes")
            .groupBy("gid", *DIMENSIONS, "bucket").agg(F.sum("n").alias("n"), F.bitmap_or_agg("quotes").alias("quotes"))
            .groupBy("gid", *DIMENSIONS).agg(F.sum("n").alias("n_messages"), F.sum(F.bitmap_count("quotes")).alias("n_quotes"))
            .select(*DIMENSIONS, "gid", "n_messages", "n_quotes"))


def best_prices(quotes: DataFrame) -> DataFrame:
    """Each sold quote beside all offers that the same customer had for the product."""
    priced = (F.col("annual_premium") > 0) & (F.col("annual_premium") < float("inf"))
    offers = stored(quotes.where(priced).join(link_quotes(quotes).select("quote_id", F.col("group_id").alias("customer_id")), "quote_id")
                    .select("quote_id", "customer_id", "product", "annual_premium", "converted",
                            broker_key(F.col("broker")).alias("broker_key")), "offers")
    choice = offers.groupBy("customer_id", "product").agg(
        F.count("*").alias("n_offers"), F.count_distinct("broker_key").alias("n_brokers"),
        F.min("annual_premium").alias("best_premium"))
    return offers.where("converted").join(choice, ["customer_id", "product"]).select(
        "quote_id", "customer_id", "n_offers", "n_brokers", "best_premium",
        (F.col("annual_premium") - F.col("best_premium")).alias("overpaid"))


def span_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a summary of each day's quotes, then answer all spans from these alone."""
    table = work_dir(spark, "daily-summaries")
    daily_summaries(read_table(spark, tables_dir, "quote_seed")).write.parquet(table)
    return span_totals(spark.read.parquet(table))


def activity_cube_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages and different quotes per day, product and channel with all subtotals."""
    events = decoded_events(spread(read_table(spark, tables_dir, "messages"))).where(F.col("event_time").isNotNull())
    products = read_table(spark, tables_dir, "quote_seed").select("quote_id", "product")
    return activity_cube(events.withColumn("day", F.to_date("event_time")).join(products, "quote_id", "left"))


def best_prices_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much cheaper each sold quote could have been."""
    return best_prices(read_table(spark, tables_dir, "quote_seed"))
