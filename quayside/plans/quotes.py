"""Reports and jobs over the insurance quote table.

The broker column is heavily skewed (one broker holds about half of all
quotes); every per-key report here is a map-side-combined aggregation or a
salted two-phase ranking, never a whole-group window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import draws
from quayside.operators.components import link_components
from quayside.operators.ranking import top_k_per_group
from quayside.operators.replicate import prepend_columns, refuse_existing_names, replicate_rows
from quayside.session import fresh_database
from quayside.sinks.tables import append_by_name, overwrite_staged
from quayside.sources.tables import read_table

DEFAULT_SEED = 20210101
AMPLIFY_COPIES = 20
QUOTE_SEED = "quote_seed"


def _quotes(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, QUOTE_SEED)


# --- projections -----------------------------------------------------------

def prepend_columns_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quote day and a source label in front of every quote column."""
    quotes = _quotes(spark, tables_dir)
    return prepend_columns(quotes, [F.to_date("quoted_at").alias("quote_day"),
                                    F.lit(QUOTE_SEED).alias("row_source")])


def vehicle_flatten(quotes: DataFrame) -> DataFrame:
    """The nested vehicle record as plain columns (all NULL without a vehicle)."""
    return quotes.select("quote_id", "vehicle.make", "vehicle.model", "vehicle.year", "vehicle.reg_hash")


def vehicle_flatten_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quote's vehicle flattened into columns."""
    return vehicle_flatten(_quotes(spark, tables_dir))


def addon_rows(quotes: DataFrame) -> DataFrame:
    """One row per element of each quote's add-on list (none for NULL or empty)."""
    return quotes.select("quote_id", F.explode("addons").alias("addon"))


def addon_rows_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per add-on of each quote."""
    return addon_rows(_quotes(spark, tables_dir))


# --- repeatable draws ------------------------------------------------------

def rand_date_query(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable uniform response date per quote."""
    return _quotes(spark, tables_dir).select(
        "quote_id", draws.rand_date(draws.DATE_LOW, draws.DATE_HIGH, seed, F.col("quote_id")).alias("draw"))


def rand_range_query(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED) -> DataFrame:
    """A repeatable, exact, uniform 17-18 digit integer per quote."""
    return _quotes(spark, tables_dir).select(
        "quote_id", draws.rand_range(draws.ID_LOW, draws.ID_HIGH, seed, F.col("quote_id")).alias("draw"))


def id_to_string_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each quote id rendered as exact decimal text."""
    return _quotes(spark, tables_dir).select("quote_id", draws.id_to_string(F.col("quote_id")).alias("id_text"))


def replicate_rows_query(spark: SparkSession, tables_dir: str, n: int = AMPLIFY_COPIES) -> DataFrame:
    """Every quote repeated n times with its copy number."""
    return replicate_rows(_quotes(spark, tables_dir), n)


def amplified_rows(seed_rows: DataFrame, key_col: str, copies: int = AMPLIFY_COPIES,
                   seed: int = DEFAULT_SEED) -> DataFrame:
    """``copies`` copies of every seed row, each with a fresh date and transaction id in front."""
    refuse_existing_names(seed_rows, ["response_todaysdatetime", "TransactionID", "_copy_no"])
    replicated = replicate_rows(seed_rows, copies, copy_col="_copy_no")
    key = F.col(key_col)
    drawn = prepend_columns(replicated, [
        draws.rand_date(draws.DATE_LOW, draws.DATE_HIGH, seed, key, F.col("_copy_no"))
        .alias("response_todaysdatetime"),
        draws.id_to_string(draws.rand_range(draws.ID_LOW, draws.ID_HIGH, seed, key, F.col("_copy_no")))
        .alias("TransactionID"),
    ])
    return drawn.drop("_copy_no")


def amplify_table(seed_rows: DataFrame, target: str, key_col: str, copies: int = AMPLIFY_COPIES,
                  seed: int = DEFAULT_SEED) -> DataFrame:
    """Append all copies to ``target`` in one write; returns the appended rows (lazy).

    The seed is dealt out first, so that a task writes about as much as a scan task reads.
    """
    dealt = seed_rows.repartition(max(1, copies * seed_rows.rdd.getNumPartitions()))
    rows = amplified_rows(dealt, key_col, copies, seed)
    append_by_name(rows, target)
    return rows


def amplify_table_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Amplify the quote table twenty-fold into a new target table; the appended rows."""
    database = fresh_database(spark, "amplify")
    target = f"{database}.quotes_amplified"
    amplify_table(_quotes(spark, tables_dir), target, key_col="quote_id")
    return spark.table(target)


def register_draw_functions(spark: SparkSession, database: str) -> None:
    """Store ``rand_date`` and ``rand_range`` in the catalog under ``database``.

    Each takes the bounds, a row key and an optional seed, and gives the same
    draws as ``functions.draws`` for that key.
    """
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {database}.rand_date(lo DATE, hi DATE, row_key STRING,
                                                         seed BIGINT DEFAULT {DEFAULT_SEED})
        RETURNS DATE
        RETURN date_add(lo, CAST(pmod(
            CAST(conv(substring(md5(concat_ws('|', CAST(seed AS STRING), 'rand_date', row_key, '0')), 1, 15), 16, 10)
                 AS DECIMAL(38,0)) * CAST('1152921504606846976' AS DECIMAL(38,0))
            + CAST(conv(substring(md5(concat_ws('|', CAST(seed AS STRING), 'rand_date', row_key, '0')), 16, 15), 16, 10)
                 AS DECIMAL(38,0)),
            CAST(datediff(hi, lo) + 1 AS DECIMAL(38,0))) AS INT))""")
    spark.sql(f"""
        CREATE OR REPLACE FUNCTION {database}.rand_range(lo BIGINT, hi BIGINT, row_key STRING,
                                                          seed BIGINT DEFAULT {DEFAULT_SEED})
        RETURNS BIGINT
        RETURN CAST(CAST(lo AS DECIMAL(38,0)) + pmod(
            CAST(conv(substring(md5(concat_ws('|', CAST(seed AS STRING), 'rand_range', row_key, '0')), 1, 15), 16, 10)
                 AS DECIMAL(38,0)) * CAST('1152921504606846976' AS DECIMAL(38,0))
            + CAST(conv(substring(md5(concat_ws('|', CAST(seed AS STRING), 'rand_range', row_key, '0')), 16, 15), 16, 10)
                 AS DECIMAL(38,0)),
            CAST(hi AS DECIMAL(38,0)) - CAST(lo AS DECIMAL(38,0)) + 1) AS BIGINT)""")


def catalog_function_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Call the stored draw functions by qualified name from SQL over the quotes."""
    database = fresh_database(spark, "draws")
    register_draw_functions(spark, database)
    _quotes(spark, tables_dir).createOrReplaceTempView("quote_seed_for_draws")
    return spark.sql(f"""
        SELECT quote_id,
               {database}.rand_date(DATE'{draws.DATE_LOW}', DATE'{draws.DATE_HIGH}', CAST(quote_id AS STRING))
                   AS response_date,
               CAST({database}.rand_range({draws.ID_LOW}, {draws.ID_HIGH}, CAST(quote_id AS STRING)) AS STRING)
                   AS transaction_id
        FROM quote_seed_for_draws""")


# --- reports ---------------------------------------------------------------

def broker_key(broker) -> F.Column:
    """Broker name trimmed, inner white space collapsed to one space, lower-cased."""
    trimmed = F.regexp_replace(broker, r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def premium_by_broker(quotes: DataFrame) -> DataFrame:
    """Quote counts and premium statistics per normalised broker."""
    return (quotes.groupBy(broker_key(F.col("broker")).alias("broker_key"))
            .agg(F.count(F.lit(1)).alias("n_quotes"), F.count("annual_premium").alias("n_priced"),
                 F.avg("annual_premium").alias("avg_premium"), F.min("annual_premium").alias("min_premium"),
                 F.max("annual_premium").alias("max_premium")))


def premium_cube(quotes: DataFrame) -> DataFrame:
    """Counts and premium totals for every product x area combination and all subtotals."""
    return (quotes.cube("product", "postcode_area")
            .agg(F.grouping_id().cast("int").alias("gid"), F.count(F.lit(1)).alias("n_quotes"),
                 F.sum("annual_premium").alias("total_premium"))
            .select("product", "postcode_area", "gid", "n_quotes", "total_premium"))


def top_in_area(quotes: DataFrame, k: int = 3) -> DataFrame:
    """The k highest-priced quotes per postcode area (ties: lower quote id first)."""
    priced = quotes.where(F.col("postcode_area").isNotNull() & F.col("annual_premium").isNotNull())
    ranked = top_k_per_group(priced.select("postcode_area", "quote_id", "annual_premium"), ["postcode_area"],
                             [F.col("annual_premium").desc(), F.col("quote_id").asc()], k)
    return ranked.select("postcode_area", F.col("rank").cast("int"), "quote_id", "annual_premium")


def latest_version(quotes: DataFrame) -> DataFrame:
    """Per quote reference, the latest version (ties to the greater quote id) and the version count."""
    latest = F.max_by(F.struct("quote_id", "quoted_at", "annual_premium"), F.struct("quoted_at", "quote_id"))
    return (quotes.groupBy("quote_ref")
            .agg(latest.alias("v"), F.count(F.lit(1)).alias("n_versions"))
            .select("quote_ref", "v.quote_id", "v.quoted_at", "v.annual_premium", "n_versions"))


def addon_counts(quotes: DataFrame) -> DataFrame:
    """Per product and add-on, the number of distinct quotes carrying it."""
    pairs = quotes.select("product", "quote_id", F.explode("addons").alias("addon")).distinct()
    return pairs.groupBy("product", "addon").agg(F.count(F.lit(1)).alias("n_quotes"))


def conversion_by_band(quotes: DataFrame, width: int = 100) -> DataFrame:
    """Conversion rate per premium band of ``width``."""
    decided = quotes.where(F.col("annual_premium").isNotNull() & F.col("converted").isNotNull())
    band = (F.floor(F.col("annual_premium") / width) * width).cast("bigint")
    return (decided.groupBy(band.alias("band"))
            .agg(F.count(F.lit(1)).alias("n_quotes"), F.count_if("converted").alias("n_converted"))
            .withColumn("rate", F.col("n_converted") / F.col("n_quotes")))


def premium_quantiles(quotes: DataFrame, probabilities=(0.5, 0.9, 0.99), accuracy: int = 10000) -> DataFrame:
    """Approximate premium quantiles from a mergeable sketch (rank error <= n / accuracy)."""
    probs = F.array(*[F.lit(p) for p in probabilities])
    est = quotes.agg(F.percentile_approx("annual_premium", probs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "premium")).select(
        F.element_at(probs, F.col("i") + 1).alias("q"), "premium")


def link_quotes(quotes: DataFrame) -> DataFrame:
    """Groups of quotes sharing a phone or vehicle registration, transitively."""
    records = quotes.select("quote_id", "phone_hash", F.col("vehicle.reg_hash").alias("reg_hash"))
    return link_components(records, "quote_id", ["phone_hash", "reg_hash"])


def premium_by_broker_query(spark, tables_dir):
    """Premium statistics per normalised broker."""
    return premium_by_broker(_quotes(spark, tables_dir))


def premium_cube_query(spark, tables_dir):
    """Product x area cube of quote counts and premiums."""
    return premium_cube(_quotes(spark, tables_dir))


def top_in_area_query(spark, tables_dir):
    """Three highest-priced quotes per postcode area."""
    return top_in_area(_quotes(spark, tables_dir))


def latest_version_query(spark, tables_dir):
    """Latest version of each re-quoted reference."""
    return latest_version(_quotes(spark, tables_dir))


def addon_counts_query(spark, tables_dir):
    """Quotes per product and add-on."""
    return addon_counts(_quotes(spark, tables_dir))


def conversion_by_band_query(spark, tables_dir):
    """Conversion rate by premium band."""
    return conversion_by_band(_quotes(spark, tables_dir))


def premium_quantiles_query(spark, tables_dir):
    """Approximate median, 90th and 99th premium percentiles."""
    return premium_quantiles(_quotes(spark, tables_dir))


def link_components_query(spark, tables_dir):
    """Customer groups of quotes linked by phone or vehicle."""
    return link_quotes(_quotes(spark, tables_dir))


# --- copying ---------------------------------------------------------------

def table_copy(spark: SparkSession, source: str, destination: str) -> DataFrame:
    """Make ``destination`` hold exactly the rows and schema of ``source``.

    Staged: the copy is written to a new folder and the destination switched
    to it only afterwards, so a failure keeps the old rows. Self-copy and a
    destination with another schema are refused. Rerunning gives the same rows.
    """
    overwrite_staged(spark.table(source), destination, source_table=source)
    return spark.table(destination)


def table_copy_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Copy the quote table to a new destination table, twice; the second run changes nothing."""
    database = fresh_database(spark, "copy")
    source = f"{database}.quote_source"
    spark.catalog.createTable(source, path=f"{tables_dir}/{QUOTE_SEED}.parquet", source="parquet")
    destination = f"{database}.quote_copy"
    table_copy(spark, source, destination)
    return table_copy(spark, source, destination)


def table_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row and column of the quote table, unchanged."""
    return _quotes(spark, tables_dir)


# --- text export -------------------------------------------------------------

JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "false"}


def export_json_lines(df: DataFrame, folder: str) -> None:
    """Write every row as one JSON object per line into sharded text files under ``folder``.

    Timestamps are ISO-8601 text in UTC; structs become objects and lists arrays.
    """
    line = F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns]), JSON_OPTIONS)
    df.select(line.alias("value")).write.mode("errorifexists").text(folder)


def text_export_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the quote table as JSON lines, then list each exported line with its quote id."""
    from quayside.session import work_dir
    folder = work_dir(spark, "quote-export")
    export_json_lines(_quotes(spark, tables_dir), folder)
    lines = spark.read.text(folder)
    return lines.select(F.get_json_object("value", "$.quote_id").cast("bigint").alias("quote_id"),
                        F.col("value").alias("line"))


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the table ``quote_seed``, stating what
# the reports above return; the tests compare the Spark plans with them.
# ---------------------------------------------------------------------------

QUOTE_TABLE_SQL = "SELECT * FROM quote_seed"

ID_TEXT_SQL = "SELECT quote_id, CAST(quote_id AS VARCHAR) AS id_text FROM quote_seed"

VEHICLE_COLUMNS_SQL = """
SELECT quote_id, vehicle.make AS make, vehicle.model AS model, vehicle.year AS year,
       vehicle.reg_hash AS reg_hash FROM quote_seed
"""

ADDON_ROWS_SQL = "SELECT quote_id, unnest(addons) AS addon FROM quote_seed"

PREMIUM_BY_BROKER_SQL = r"""
SELECT lower(regexp_replace(regexp_replace(broker, '^\s+|\s+$', '', 'g'), '\s+', ' ', 'g')) AS broker_key,
       count(*) AS n_quotes, count(annual_premium) AS n_priced, avg(annual_premium) AS avg_premium,
       min(annual_premium) AS min_premium, max(annual_premium) AS max_premium
FROM quote_seed GROUP BY 1
"""

PREMIUM_CUBE_SQL = """
SELECT product, postcode_area, CAST(grouping(product, postcode_area) AS INTEGER) AS gid,
       count(*) AS n_quotes, sum(annual_premium) AS total_premium
FROM quote_seed GROUP BY CUBE (product, postcode_area)
"""

TOP_IN_AREA_SQL = """
SELECT postcode_area, CAST(rank AS INTEGER) AS rank, quote_id, annual_premium FROM (
  SELECT postcode_area, quote_id, annual_premium,
         row_number() OVER (PARTITION BY postcode_area ORDER BY annual_premium DESC, quote_id) AS rank
  FROM quote_seed WHERE postcode_area IS NOT NULL AND annual_premium IS NOT NULL) WHERE rank <= 3
"""

LATEST_VERSION_SQL = """
SELECT quote_ref, v.quote_id AS quote_id, v.quoted_at AS quoted_at, v.annual_premium AS annual_premium, n_versions
FROM (SELECT quote_ref, arg_max({'quote_id': quote_id, 'quoted_at': quoted_at, 'annual_premium': annual_premium},
                                (quoted_at, quote_id)) AS v,
             count(*) AS n_versions
      FROM quote_seed GROUP BY quote_ref)
"""

ADDON_COUNTS_SQL = """
SELECT product, addon, count(DISTINCT quote_id) AS n_quotes
FROM (SELECT product, quote_id, unnest(addons) AS addon FROM quote_seed) GROUP BY product, addon
"""

CONVERSION_BY_BAND_SQL = """
SELECT CAST(floor(annual_premium / 100) * 100 AS BIGINT) AS band, count(*) AS n_quotes,
       count(*) FILTER (WHERE converted) AS n_converted,
       count(*) FILTER (WHERE converted) / count(*) AS rate
FROM quote_seed WHERE annual_premium IS NOT NULL AND converted IS NOT NULL GROUP BY 1
"""

REPLICATED_ROWS_SQL = "SELECT CAST(c.copy_no AS INTEGER) AS copy_no, q.* FROM quote_seed q, range(1, 21) AS c(copy_no)"

# The same MD5 arithmetic as ``functions.draws``: a 120-bit integer from two
# 15-hex-digit slices of md5('seed|name|key|copy'), reduced modulo the range.
_DRAW_SOURCE_SQL = """(('0x' || substr(md5(concat_ws('|', '{seed}', '{name}', CAST(quote_id AS VARCHAR), '0')), 1, 15))::UBIGINT::HUGEINT
      * 1152921504606846976
      + ('0x' || substr(md5(concat_ws('|', '{seed}', '{name}', CAST(quote_id AS VARCHAR), '0')), 16, 15))::UBIGINT::HUGEINT)"""

RAND_RANGE_SQL = f"""
SELECT quote_id, CAST({draws.ID_LOW} + {_DRAW_SOURCE_SQL.format(seed=DEFAULT_SEED, name="rand_range")}
                      % {draws.ID_HIGH - draws.ID_LOW + 1} AS BIGINT) AS draw
FROM quote_seed
"""

RAND_DATE_SQL = f"""
SELECT quote_id, CAST(DATE '{draws.DATE_LOW}'
                      + CAST({_DRAW_SOURCE_SQL.format(seed=DEFAULT_SEED, name="rand_date")}
                             % {draws.days_between(draws.DATE_LOW, draws.DATE_HIGH)} AS INTEGER) AS DATE) AS draw
FROM quote_seed
"""
