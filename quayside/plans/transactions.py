"""Headered transaction CSV files: parsing, audits, alignment by name, reports.

Files arrive as ``(file_id, path, body)`` rows — whole files, as a
whole-file read yields them. Each file is parsed within one task (small inputs
are first dealt out over all cores);
records become rows with ``posexplode``. Reports that span files (one
transaction counted once, per-day totals) are map-side-combined
aggregations, so a hot account or day is never gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.session import fresh_database, stored, work_dir
from quayside.sinks.tables import append_by_name
from quayside.sources import delimited as csv
from quayside.sources.tables import read_table, spread

EXPECTED_HEADER = ",".join(csv.TXN_COLUMNS)
# A plain decimal amount: optional sign, digits, optional fraction.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
# An amount that can be posted to an account: at most 16 digits before the point and two behind it.
POSTABLE_AMOUNT = r"^[+-]?[0-9]{1,16}(\.[0-9]{1,2})?\z"


def parse_files(files: DataFrame) -> DataFrame:
    """One row per file with its header names and records."""
    records = csv.split_records(F.col("body"))
    parsed = spread(files).select("file_id", csv.has_bom(F.col("body")).alias("has_bom"), records.alias("_records"))
    header = F.element_at(F.col("_records"), 1)
    return parsed.select(
        "file_id", "has_bom",
        header.alias("header_text"),
        csv.header_names(header).alias("names"),
        csv.data_records(F.col("_records")).alias("records"))


def record_rows(parsed: DataFrame, keep=None) -> DataFrame:
    """One row per data record: file_id, 1-based record_no, names and field values.

    Only files that meet ``keep`` contribute. The condition is applied inside
    the explode rather than as a filter, so the parsing it depends on stays in
    the parallel stage.
    """
    records = F.col("records") if keep is None else F.when(keep, F.col("records"))
    return (parsed.select("file_id", "names", F.posexplode(records).alias("pos", "record"))
            .select("file_id", (F.col("pos") + 1).cast("int").alias("record_no"), "names",
                    csv.record_fields(F.col("record")).alias("fields")))


def header_is_expected(names) -> F.Column:
    """The six expected names, each exactly once, in any order."""
    expected = F.array(*[F.lit(c) for c in csv.TXN_COLUMNS])
    return (F.size(names) == len(csv.TXN_COLUMNS)) & (F.size(F.array_distinct(names)) == len(csv.TXN_COLUMNS)) \
        & (F.size(F.array_except(names, expected)) == 0)


def records_as_json(files: DataFrame) -> DataFrame:
    """Each record as a JSON object from column name to value, in header order, NULLs included."""
    rows = record_rows(parse_files(files))
    n = F.size("names")
    values = csv.values_for(F.col("names"), F.col("fields"), n)
    line = F.to_json(F.map_from_arrays(F.col("names"), values))
    return rows.select("file_id", "record_no", line.alias("line"))


def export_records_as_text(files: DataFrame, folder: str) -> DataFrame:
    """Write one JSON text line per record as sharded text files under ``folder``."""
    lines = records_as_json(files)
    lines.select("line").write.mode("errorifexists").text(folder)
    return lines


def header_audit(files: DataFrame) -> DataFrame:
    """Per file: header shape, byte-order mark, and record counts by shape."""
    parsed = parse_files(files)
    expected = F.array(*[F.lit(c) for c in csv.TXN_COLUMNS])
    n_cols = F.size("names")
    counts = F.transform("records", lambda r: F.size(csv.record_fields(r)))
    return parsed.select(
        "file_id", n_cols.cast("int").alias("n_columns"),
        header_is_expected(F.col("names")).alias("header_ok"),
        (F.col("names") == expected).alias("in_order"),
        "has_bom",
        F.size("records").cast("bigint").alias("n_records"),
        F.size(F.filter(counts, lambda c: c < n_cols)).cast("bigint").alias("n_short"),
        F.size(F.filter(counts, lambda c: c > n_cols)).cast("bigint").alias("n_long"))


def header_scan(files: DataFrame) -> DataFrame:
    """Records of files whose header is exactly the six columns in the usual order."""
    rows = record_rows(parse_files(files), keep=F.col("header_text") == EXPECTED_HEADER)
    return rows.select("file_id", *[F.get(F.col("fields"), i).alias(c) for i, c in enumerate(csv.TXN_COLUMNS)])


def union_by_name(files: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records of all files with the six expected names, aligned by name.

    Returns ``(records, skipped)``; ``skipped`` lists the files with other headers.
    """
    parsed = parse_files(files)
    usable = header_is_expected(F.col("names"))
    rows = record_rows(parsed, keep=usable)
    records = rows.select("file_id", "record_no",
                          *[csv.value_by_name(F.col("names"), F.col("fields"), c).alias(c)
                            for c in csv.TXN_COLUMNS])
    skipped = parsed.where(~usable).select(
        "file_id", F.lit("unexpected header").alias("reason"), F.col("header_text").alias("header"))
    return records, skipped


def first_per_txn(records: DataFrame, columns: list[str]) -> DataFrame:
    """``columns`` of each transaction once: its first record by (file_id, record_no).

    A record without a txn_id is a transaction of its own. ``min_by`` is map-side
    combined, so a repeated id costs one partial row per task.
    """
    place = F.struct("file_id", "record_no")
    return (records.groupBy("txn_id", F.when(F.col("txn_id").isNull(), place).alias("_own"))
            .agg(F.min_by(F.struct(*columns), place).alias("r")).select("r.*"))


def plain_amount(amount) -> F.Column:
    """The amount as decimal(38,10) when it is an optionally signed plain decimal, else NULL."""
    text = F.col(amount) if isinstance(amount, str) else amount
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast("decimal(38,10)"))


def txn_date(text_col: str) -> F.Column:
    """A date from ``YYYY-MM-DD`` or ``DD/MM/YYYY`` text, else NULL."""
    text = F.col(text_col)
    return (F.when(text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_date(text, "yyyy-MM-dd"))
            .when(text.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"), F.try_to_date(text, "dd/MM/yyyy")))


def currency_code() -> F.Column:
    """The currency trimmed and in upper case, NULL if nothing is left."""
    return F.nullif(F.upper(F.regexp_replace("currency", r"^\s+|\s+$", "")), F.lit(""))


def daily_totals(records: DataFrame) -> DataFrame:
    """Per day and currency, the number of transactions and their exact total."""
    once = first_per_txn(records, ["txn_date", "currency", "amount"])
    valued = once.select(txn_date("txn_date").alias("txn_date"), currency_code().alias("currency"),
                         plain_amount("amount").alias("amount"))
    valued = valued.where(F.col("txn_date").isNotNull() & F.col("amount").isNotNull())
    return (valued.groupBy("txn_date", "currency")
            .agg(F.count(F.lit(1)).alias("n_txn"),
                 F.sum("amount").cast("decimal(18,2)").alias("total_amount")))


def duplicate_txn_ids(records: DataFrame) -> DataFrame:
    """Transaction ids found in two or more records, with record and file counts."""
    keyed = records.where(F.col("txn_id").isNotNull())
    return (keyed.groupBy("txn_id")
            .agg(F.count(F.lit(1)).alias("n_records"), F.count_distinct("file_id").alias("n_files"))
            .where(F.col("n_records") >= 2))


def account_activity(records: DataFrame) -> DataFrame:
    """Per account: transactions, those with a plain amount, and their net total."""
    once = first_per_txn(records, ["account_no", "amount"]).where(F.col("account_no").isNotNull())
    amount = plain_amount("amount")
    return (once.groupBy("account_no")
            .agg(F.count(F.lit(1)).alias("n_txn"), F.count(amount).alias("n_valued"),
                 F.sum(amount).cast("decimal(18,2)").alias("net_amount")))


def account_statements(records: DataFrame, quarantine: str) -> DataFrame:
    """Per account, currency and day: transactions posted, their sum, and the balance at the end of the day.

    Each transaction counts once. Those without an account, a real date or a postable amount are
    appended to the table ``quarantine`` with the reason. Balances run over an account's days, of
    which there are few however many transactions it has.
    """
    columns = ["file_id", "record_no", "txn_id", "account_no", "txn_date", "amount", "currency"]
    day = txn_date("txn_date")
    postable = F.col("amount").rlike(POSTABLE_AMOUNT)
    reason = (F.when(F.col("account_no").isNull(), "no account").when(day.isNull(), "no real date")
              .when(postable.isNull() | ~postable, "no plain amount"))
    counted = stored(first_per_txn(records, columns).withColumn("reason", reason), "counted-records")
    append_by_name(counted.where(F.col("reason").isNotNull()), quarantine)

    posted = counted.where(F.col("reason").isNull()).select(
        "account_no", currency_code().alias("currency"), day.alias("txn_date"),
        F.col("amount").try_cast("decimal(18,2)").alias("amount"))
    days = (posted.groupBy("account_no", "currency", "txn_date")
            .agg(F.count(F.lit(1)).alias("n_txn"), F.sum("amount").cast("decimal(38,2)").alias("movement")))
    so_far = (Window.partitionBy("account_no", "currency").orderBy("txn_date")
              .rowsBetween(Window.unboundedPreceding, 0))
    return days.withColumn("closing_balance", F.sum("movement").over(so_far))


def csv_roundtrip(records: DataFrame, folder: str) -> DataFrame:
    """Write records as headered CSV and read them back with every column a string.

    Quotes are escaped by doubling, white space is written as is, and quoted
    fields may span lines, so commas, quotes, newlines and padding survive.
    """
    options = {"header": "true", "quote": '"', "escape": '"', "multiLine": "true",
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "encoding": "UTF-8", "lineSep": "\n"}
    records.write.mode("errorifexists").options(**options).csv(folder)
    spark = records.sparkSession
    schema = ", ".join(f"`{c}` STRING" for c in records.columns)
    back = spark.read.schema(schema).options(**options).option("mode", "FAILFAST").csv(folder)
    return back.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in records.schema.fields])


# ---------------------------------------------------------------------------
# Named queries
# ---------------------------------------------------------------------------


def _files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "csv_files").select("file_id", "body")


def _union(spark: SparkSession, tables_dir: str) -> DataFrame:
    return union_by_name(_files(spark, tables_dir))[0]


def csv_to_text_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export every transaction record as one JSON text line into a new folder."""
    return export_records_as_text(_files(spark, tables_dir), work_dir(spark, "csv_to_text"))


def header_audit_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Header and record-shape audit of every transaction file."""
    return header_audit(_files(spark, tables_dir))


def header_scan_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the files with the standard header, values as strings."""
    return header_scan(_files(spark, tables_dir))


def union_by_name_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All transaction files combined by column name; skipped files go to a report table."""
    records, skipped = union_by_name(_files(spark, tables_dir))
    database = fresh_database(spark, "csv_union")
    skipped.write.format("parquet").saveAsTable(f"{database}.skipped_files")
    return records


def roundtrip_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The combined records after a CSV write and read-back."""
    return csv_roundtrip(_union(spark, tables_dir), work_dir(spark, "csv_roundtrip"))


def daily_totals_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction totals per day and currency."""
    return daily_totals(_union(spark, tables_dir))


def duplicate_records_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids occurring in more than one record."""
    return duplicate_txn_ids(_union(spark, tables_dir))


def account_activity_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-account transaction counts and net amounts."""
    return account_activity(_union(spark, tables_dir))


def account_statements_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily statements with running balances; records that cannot be posted go to a quarantine table."""
    return account_statements(_union(spark, tables_dir), f"{fresh_database(spark, 'statements')}.unposted_records")
