"""P&L text files as lines: text ingest, bulk CSV load and file audits.

A P&L file arrives as lines ``(file_name, line_no, line)`` — the form that
``sources.text.read_lines`` produces from real files and that the landing
table ``pl_lines`` already holds. Every job here works on that lines frame,
so a file is never read whole into one task: per-file decisions (a file
loads all or nothing) are per-file aggregates joined back to the lines, and
Spark's adaptive execution broadcasts the per-file verdicts only when their
measured size allows, falling back to a skew-split sort-merge join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions import fields as fx
from quayside.session import fresh_database, stored
from quayside.sinks.tables import append_by_name, append_counted, table_exists
from quayside.sources.tables import read_table, spread

# ---------------------------------------------------------------------------
# Text-ingest rules: split at every comma, then convert
# ---------------------------------------------------------------------------


def split_lines(lines: DataFrame) -> DataFrame:
    """``line_id`` and the list of comma-separated pieces of each line."""
    return lines.select("line_id", fx.split_fields(F.col("line")).alias("fields"))


def name_line_fields(lines: DataFrame) -> DataFrame:
    """The first four pieces of each line as named strings, NULL past the end."""
    return lines.select("line_id", *fx.name_fields(fx.split_fields(F.col("line"))))


def conform_lines(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Typed P&L values for every line plus the first column that fails.

    Empty numeric fields are NULL; an unconvertible value is NULL and named
    in ``error``.
    """
    named = lines.select(*keep, *fx.name_fields(fx.split_fields(F.col("line"))))
    return named.select(*keep, *fx.conform_pl_fields(
        F.col("jobid"), F.col("scenarioid"), F.col("migration_pl"), F.col("default_pl")))


def ingest_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows the text ingest appends: lines of files in which every field converts.

    A file with any unconvertible field contributes nothing; the verdict is a
    per-file aggregate (map-side combined), anti-joined back to the lines.
    """
    typed = conform_lines(lines, keep=("file_name", *keep))
    good = typed.join(clean_files(typed, F.col("error").isNotNull()), "file_name", "left_semi")
    return good.select(*keep, *fx.PL_COLUMNS)


def clean_files(parsed: DataFrame, is_bad) -> DataFrame:
    """Names of files with no bad line, as a per-file aggregate over all lines.

    An aggregate (rather than a filter on bad lines) keeps the parsing in
    the parallel stage: a filter would be pushed down into the scan task.
    """
    verdict = parsed.groupBy("file_name").agg(F.bool_or(is_bad).alias("_failed"))
    return verdict.where(~F.col("_failed")).select("file_name")


def quarantine_lines(lines: DataFrame) -> DataFrame:
    """Every line with ``status`` ok/bad and the reason for a bad one."""
    typed = conform_lines(lines, keep=("line_id", "file_name"))
    return typed.select(
        "line_id", "file_name",
        F.when(F.col("error").isNull(), F.lit("ok")).otherwise(F.lit("bad")).alias("status"),
        F.when(F.col("error").isNotNull(), F.concat(F.lit("bad_"), F.col("error"))).alias("reason"))


def text_ingest(lines: DataFrame, table: str) -> tuple[int, int]:
    """Append the ingestable rows of all files to ``table`` by column name.

    Each file is one run: a file with an unconvertible field appends nothing.
    All files are applied in a single atomic append. Returns
    ``(rows_appended, table_total_rows)``.
    """
    return append_counted(ingest_rows(lines), table)


# ---------------------------------------------------------------------------
# CSV-load rules: quoted fields, exactly four per record, strict numbers
# ---------------------------------------------------------------------------


def parse_csv_lines(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Parse each line as a headerless four-column CSV record.

    Blank lines are marked ``blank`` and carry no record. A record is bad when
    its quoting is malformed, it has other than four fields, or a number does
    not match the strict CSV-load forms (optionally signed integer without
    spaces; decimal or exponent notation, or exactly ``NaN``).
    """
    fields = fx.csv_record_fields(F.col("line"))
    parsed = lines.select(
        "file_name", *keep,
        (F.col("line") == "").alias("blank"),
        fx.csv_record_is_wellformed(F.col("line")).alias("wellformed"),
        fields.alias("raw"))
    values = [fx.csv_unquote(F.get(F.col("raw"), i)) for i in range(4)]
    shaped = parsed.select(
        "file_name", *keep, "blank",
        (F.col("wellformed") & (F.size("raw") == 4)).alias("shape_ok"),
        *[v.alias(f"_{name}") for v, name in zip(values, fx.PL_COLUMNS)])
    ok = (F.col("shape_ok")
          & fx.strict_long_ok(F.col("_scenarioid"))
          & fx.strict_double_ok(F.col("_migration_pl"))
          & fx.strict_double_ok(F.col("_default_pl")))
    return shaped.select(
        "file_name", *keep, "blank",
        (~F.col("blank") & ~ok).alias("bad"),
        F.col("_jobid").alias("jobid"),
        F.col("_scenarioid").try_cast("bigint").alias("scenarioid"),
        fx.strict_double(F.col("_migration_pl")).alias("migration_pl"),
        fx.strict_double(F.col("_default_pl")).alias("default_pl"))


def csv_load_rows(lines: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Rows a per-file all-or-nothing CSV load adds: records of files with no bad record."""
    return rows_of_clean_files(parse_csv_lines(lines, keep=keep), keep)


def rows_of_clean_files(parsed: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The records, among lines parsed by ``parse_csv_lines``, of files with no bad record."""
    good = parsed.where(~F.col("blank")).join(clean_files(parsed, F.col("bad")), "file_name", "left_semi")
    return good.select("file_name", *keep, *fx.PL_COLUMNS)


def file_manifest(lines: DataFrame) -> DataFrame:
    """Per file: line count, blank lines, load verdict and the first bad line."""
    parsed = parse_csv_lines(lines, keep=("line_no",))
    return (parsed.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("n_lines"),
                 F.count_if(F.col("blank")).alias("n_blank"),
                 F.min(F.when(F.col("bad"), F.col("line_no"))).cast("int").alias("first_bad_line"))
            .select("file_name", "n_lines", "n_blank",
                    F.when(F.col("first_bad_line").isNull(), F.lit("loaded"))
                    .otherwise(F.lit("rejected")).alias("status"),
                    "first_bad_line"))


def file_verdicts(parsed: DataFrame) -> DataFrame:
    """Per file of parsed lines with their ``line_id``: its first line, loaded or rejected, and the rows it adds."""
    bad = F.bool_or("bad")
    return parsed.groupBy("file_name").agg(
        F.min("line_id").alias("first_line_id"),
        F.when(bad, "rejected").otherwise("loaded").alias("status"),
        F.when(bad, 0).otherwise(F.count_if(~F.col("blank"))).alias("rows_loaded"))


def load_report(parsed: DataFrame, rows_before: int, loads_before: int = 0) -> DataFrame:
    """Per file of parsed lines, in the order of their first lines: load number, verdict, rows added, the table's total then.

    Only this narrow table, a row per file, is put in one order.
    """
    order = Window.orderBy("first_line_id", "file_name")
    return file_verdicts(parsed).select(
        "file_name", (F.row_number().over(order) + loads_before).cast("bigint").alias("load_no"), "status", "rows_loaded",
        (F.sum("rows_loaded").over(order.rowsBetween(Window.unboundedPreceding, 0)) + rows_before).alias("table_total"))


def csv_bulk_load(lines: DataFrame, table: str) -> DataFrame:
    """Load every file into ``table``, all or nothing per file, and report on these files.

    Each line is parsed once. All loadable files go in one atomic append (created if missing). The report
    (see ``load_report``) is added to a table of its own, named after ``table`` with ``_loads``
    behind it, where load numbers go on from one call to the next.
    """
    spark, log = lines.sparkSession, f"{table}_loads"
    parsed = stored(parse_csv_lines(lines, keep=("line_id",)), "parsed-lines")
    loaded, total = append_counted(rows_of_clean_files(parsed).select(*fx.PL_COLUMNS), table)
    before = spark.table(log).agg(F.coalesce(F.max("load_no"), F.lit(0))).first()[0] if table_exists(spark, log) else 0
    append_by_name(load_report(parsed, total - loaded, before), log)
    return spark.table(log).where(F.col("load_no") > before)


def duplicate_files(lines: DataFrame) -> DataFrame:
    """Files delivered more than once with identical content.

    Each file gets an order-aware fingerprint from two independent 64-bit
    hashes of ``(line_no, line)`` summed exactly, plus its line count and
    total length — all map-side combinable, so a huge file never lands in
    one task. Files sharing a fingerprint are then verified line by line
    against the group's original (smallest ``line_id``): one comparison per
    file, never all pairs. A file that fails verification stays an original.
    """
    h1 = F.xxhash64("line_no", "line").cast("decimal(38,0)")
    h2 = F.xxhash64(F.lit("second"), "line", "line_no").cast("decimal(38,0)")
    prints = (lines.groupBy("file_name")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("line")).alias("chars"),
                   F.sum(h1).alias("h1"), F.sum(h2).alias("h2"),
                   F.min("line_id").alias("first_line_id")))
    originals = (prints.groupBy("n", "chars", "h1", "h2")
                 .agg(F.min(F.struct("first_line_id", "file_name")).alias("orig"))
                 .select("n", "chars", "h1", "h2", F.col("orig.file_name").alias("original")))
    candidates = (prints.join(originals, ["n", "chars", "h1", "h2"])
                  .where(F.col("file_name") != F.col("original"))
                  .select("file_name", "original"))
    mine = lines.select("file_name", "line_no", "line")
    theirs = lines.select(F.col("file_name").alias("original"), "line_no",
                          F.col("line").alias("orig_line"))
    mismatched = (candidates.join(mine, "file_name")
                  .join(theirs, ["original", "line_no"], "left")
                  .where(~F.col("line").eqNullSafe(F.col("orig_line")))
                  .select("file_name").distinct())
    confirmed = candidates.join(mismatched, "file_name", "left_anti")
    return (prints.select("file_name")
            .join(confirmed, "file_name", "left")
            .select("file_name", F.col("original").alias("duplicate_of")))


# ---------------------------------------------------------------------------
# Named queries over the P&L tables
# ---------------------------------------------------------------------------


def split_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each P&L line split at every comma into its list of fields."""
    return split_lines(spread(read_table(spark, tables_dir, "pl_lines")))


def name_fields_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first four comma-separated fields of each P&L line, by name."""
    return name_line_fields(spread(read_table(spark, tables_dir, "pl_lines")))


def conform_schema_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed P&L values per line, with the first column that fails to convert."""
    return conform_lines(spread(read_table(spark, tables_dir, "pl_lines")))


def line_quarantine_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every P&L line as ok or bad, writing bad lines to a quarantine table."""
    verdicts = quarantine_lines(spread(read_table(spark, tables_dir, "pl_lines")))
    database = fresh_database(spark, "pl_quarantine")
    (verdicts.where(F.col("status") == "bad")
     .write.format("parquet").saveAsTable(f"{database}.bad_lines"))
    return verdicts


def text_ingest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ingest all P&L files as plain comma text into a new P&L table; its rows."""
    database = fresh_database(spark, "pl_ingest")
    table = f"{database}.pl"
    text_ingest(spread(read_table(spark, tables_dir, "pl_lines")), table)
    return spark.table(table)


def csv_bulk_load_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load all P&L files as CSV into a new P&L table; the rows it added."""
    database = fresh_database(spark, "pl_load")
    table = f"{database}.pl"
    csv_bulk_load(spread(read_table(spark, tables_dir, "pl_lines")), table)
    return spark.table(table)


def load_report_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all P&L files on top of the P&L table's rows and report each file's load."""
    table = f"{fresh_database(spark, 'pl_report')}.pl"
    append_by_name(read_table(spark, tables_dir, "pl_loaded"), table)
    return csv_bulk_load(spread(read_table(spark, tables_dir, "pl_lines")), table)


def load_summary_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the P&L files, then count and total the loaded rows per job."""
    loaded = csv_bulk_load_query(spark, tables_dir)
    return (loaded.groupBy("jobid")
            .agg(F.count(F.lit(1)).alias("n_rows"),
                 F.sum("migration_pl").alias("migration_total"),
                 F.sum("default_pl").alias("default_total")))


def file_manifest_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Audit each P&L file: size, blank lines and whether a CSV load accepts it."""
    return file_manifest(spread(read_table(spark, tables_dir, "pl_lines")))


def dedup_files_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each P&L file to the original it duplicates, if any."""
    return duplicate_files(spread(read_table(spark, tables_dir, "pl_lines")))


def row_count_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load all P&L files into a table already holding the P&L table's rows.

    Reports the rows the load added and the table's total afterwards.
    """
    database = fresh_database(spark, "pl_count")
    table = f"{database}.pl"
    read_table(spark, tables_dir, "pl_loaded").write.format("parquet").saveAsTable(table)
    rows = csv_load_rows(spread(read_table(spark, tables_dir, "pl_lines"))).select(*fx.PL_COLUMNS)
    loaded, total = append_counted(rows, table)
    return spark.createDataFrame([(loaded, total)], "loaded_rows BIGINT, total_rows BIGINT")


# ---------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) over the table ``pl_lines``.
# ---------------------------------------------------------------------------

LINE_FIELDS_SQL = "SELECT line_id, string_split(line, ',') AS fields FROM pl_lines"

NAMED_LINE_FIELDS_SQL = """
SELECT line_id, f[1] AS jobid, f[2] AS scenarioid, f[3] AS migration_pl, f[4] AS default_pl
FROM (SELECT line_id, string_split(line, ',') AS f FROM pl_lines)
"""
