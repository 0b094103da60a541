"""Are prices right? Policies against offers, offers against the market and against those of other ages.

Also says how busy the feeds are that deliver them. All reports look at rows before or around each row;
``operators.ordered`` does so without pairs and without a task that holds everything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators.ordered import as_of_join, lower_in_both, overlaps, trailing_sums
from quayside.session import stored
from quayside.sources.tables import read_table, spread
from quayside.streaming.jobs import decoded_events, feed_sessions
from quayside.streaming.offers import BOUND, OFFER, offered_prices, price_periods

# Premiums are summed up exactly, to ten places.
EXACT = "decimal(28,10)"


def policy_price_check(messages: DataFrame) -> DataFrame:
    """Each policy with the offer that was valid for its quote when it was bound, and how much the premiums differ."""
    policies = decoded_events(messages).where((F.col("event") == BOUND) & F.col("event_time").isNotNull()).select(
        "message_id", "quote_id", F.col("event_time").alias("bound_at"), F.col("premium").alias("bound_premium"))
    # a quote's price periods leave no gap, so the last one to begin is the valid one
    periods = price_periods(offered_prices(messages)).select("quote_id", "valid_from", "premium")
    return as_of_join(policies, periods, ["quote_id"], "bound_at", "valid_from", "offer").select(
        "message_id", "quote_id", "bound_at", "bound_premium", F.col("offer.valid_from").alias("offered_at"),
        F.col("offer.premium").alias("offered_premium"),
        (F.col("bound_premium") - F.col("offer.premium")).alias("difference"))


def offer_market_level(messages: DataFrame, width: str = "1 hour") -> DataFrame:
    """Each offer beside the number and mean premium of all offers in the time before it, itself included."""
    offers = stored(decoded_events(messages).where(
        (F.col("event") == OFFER) & F.col("event_time").isNotNull() & F.col("premium").isNotNull())
        .select("message_id", "event_time", "premium"), "offers")
    market = trailing_sums(offers.select("event_time", F.lit(1).alias("one"), F.col("premium").cast(EXACT).alias("exact")),
                           "event_time", width, {"n_offers": "one", "total": "exact"})
    return offers.join(market, "event_time").select(
        "message_id", "event_time", "premium", "n_offers",
        (F.col("total").cast("double") / F.col("n_offers")).alias("market_premium"))


def price_fairness(quotes: DataFrame) -> DataFrame:
    """Per quote, the quotes of the same product for younger drivers, and those of them with a lower premium."""
    rows = stored(quotes.where(F.col("driver_age").isNotNull() & ~F.isnan(F.coalesce("annual_premium", F.lit(float("nan")))))
                  .select("quote_id", "product", "driver_age", "annual_premium"), "priced-quotes")
    by_age = Window.partitionBy("product").orderBy("driver_age").rowsBetween(Window.unboundedPreceding, -1)
    ages = rows.groupBy("product", "driver_age").agg(F.count("*").alias("n")).select(       # a row for each year of age
        "product", "driver_age", F.coalesce(F.sum("n").over(by_age), F.lit(0)).alias("n_younger"))
    cheaper = lower_in_both(rows, "quote_id", ["product"], "driver_age", "annual_premium", "n_younger_cheaper")
    return rows.join(ages, ["product", "driver_age"]).join(cheaper, "quote_id").select(
        "quote_id", "n_younger", "n_younger_cheaper")


def session_overlaps(sessions: DataFrame) -> DataFrame:
    """Each feed session with the sessions of other feeds that overlap it, and the most that run at once during it."""
    rows = stored(sessions.select("ordering_key", "session_start", "session_end",
                                  F.monotonically_increasing_id().alias("session_id")), "sessions")
    return rows.join(overlaps(rows, "session_id", "session_start", "session_end"), "session_id").select(
        "ordering_key", "session_start", "session_end", "n_overlapping", F.col("peak").alias("peak_sessions"))


def _messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spread(read_table(spark, tables_dir, "messages"))


def policy_price_check_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All policies of the message table beside the offers that were valid."""
    return policy_price_check(_messages(spark, tables_dir))


def offer_market_level_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All offers beside the market of the hour before."""
    return offer_market_level(_messages(spark, tables_dir))


def price_fairness_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quotes for younger drivers below each quote's age and premium."""
    return price_fairness(read_table(spark, tables_dir, "quote_seed"))


def session_overlaps_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Overlaps among the sessions of all feeds."""
    return session_overlaps(feed_sessions(read_table(spark, tables_dir, "messages")))


# The same reports as SQL (DuckDB dialect) where plain tables suffice.

PRICE_FAIRNESS_SQL = """
WITH q AS (SELECT quote_id, product, driver_age, annual_premium FROM quote_seed
           WHERE driver_age IS NOT NULL AND annual_premium IS NOT NULL AND NOT isnan(annual_premium))
SELECT a.quote_id, count(b.quote_id) AS n_younger,
       count(b.quote_id) FILTER (WHERE b.annual_premium < a.annual_premium) AS n_younger_cheaper
FROM q a LEFT JOIN q b ON a.product = b.product AND b.driver_age < a.driver_age GROUP BY a.quote_id
"""

SESSION_OVERLAPS_SQL = """
WITH m AS (SELECT DISTINCT message_id, ordering_key, publish_time FROM messages WHERE ordering_key != ''),
gaps AS (SELECT *, coalesce(publish_time - lag(publish_time) OVER w >= INTERVAL 30 MINUTE, true) AS opens
         FROM m WINDOW w AS (PARTITION BY ordering_key ORDER BY publish_time, message_id)),
numbered AS (SELECT *, count(*) FILTER (WHERE opens) OVER (PARTITION BY ordering_key ORDER BY publish_time, message_id) AS no
             FROM gaps),
s AS (SELECT ordering_key, min(publish_time) AS session_start, max(publish_time) + INTERVAL 30 MINUTE AS session_end
      FROM numbered GROUP BY ordering_key, no),
running AS (SELECT a.session_start AS moment, count(*) AS n FROM (SELECT DISTINCT session_start FROM s) a
            JOIN s b ON b.session_start <= a.session_start AND a.session_start < b.session_end GROUP BY 1)
SELECT s.ordering_key, s.session_start, s.session_end,
       (SELECT count(*) FROM s o WHERE o.ordering_key != s.ordering_key
        AND o.session_start < s.session_end AND s.session_start < o.session_end) AS n_overlapping,
       (SELECT max(n) FROM running WHERE moment >= s.session_start AND moment < s.session_end) AS peak_sessions
FROM s
"""
