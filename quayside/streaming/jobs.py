"""Structured Streaming jobs over the quote-event message feed.

The feed arrives as files of envelope rows (``message_id``, ``ordering_key``,
``publish_time``, ``attributes``, ``data``). Every job reads it with the file
stream source, commits progress to a checkpoint after each micro-batch, and
writes through a sink that makes replays harmless:

* file sinks (Parquet, text) record committed batches in their own log, so a
  restarted query never writes a batch twice;
* ``foreachBatch`` sinks write each batch to a folder named by its batch id
  (overwritten on replay), or merge with an idempotent max-merge.

Redeliveries are dropped with Spark's stateful ``dropDuplicates`` on
``message_id`` (state kept in the checkpoint, so a restart remembers ids it
has seen). Aggregations that must not drop late data run in complete mode.
Jobs run with ``availableNow`` by default: they drain what has arrived and
stop, and can be restarted at any time.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.functions import payload
from quayside.operators.ranking import earlier_maximum
from quayside.operators.udf import LifecycleFunction, run_with_lifecycle
from quayside.session import work_dir

ENVELOPE_DDL = ("message_id STRING, ordering_key STRING, publish_time TIMESTAMP, "
                "attributes MAP<STRING, STRING>, data BINARY")
ENVELOPE = ["message_id", "ordering_key", "publish_time", "attributes", "data"]
DELIVERY_DDL = "delivery_id BIGINT, received_at TIMESTAMP, ordering_key STRING, publish_time TIMESTAMP"
STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def message_stream(spark: SparkSession, source: str, files_per_batch: int | None = None) -> DataFrame:
    """The feed as a streaming frame with the envelope schema (Parquet files, arrival order)."""
    reader = spark.readStream.schema(ENVELOPE_DDL).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.load(source).select(*ENVELOPE)


def use_disk_state(spark: SparkSession) -> None:
    """Keep large streaming state (seen ids) in RocksDB unless the session chose a store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def run(writer, until_drained: bool = True) -> StreamingQuery:
    """Start a configured ``DataStreamWriter``; drain available input and stop when asked."""
    if until_drained:
        writer = writer.trigger(availableNow=True)
    query = writer.start()
    if until_drained:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def decoded_events(stream: DataFrame) -> DataFrame:
    """Distinct messages whose payload decodes, with the decoded fields."""
    deduped = stream.dropDuplicates(["message_id"])
    decoded = payload.with_decoded(deduped)
    return decoded.where(F.col("d").isNotNull()).select(
        "message_id", "ordering_key", "publish_time", *[F.col(f"d.{c}").alias(c) for c in payload.DECODED_FIELDS])


# --- jobs writing every delivery -----------------------------------------------

def ingest(spark: SparkSession, source: str, sink: str, checkpoint: str,
           files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Land every delivery, unchanged, in a Parquet folder table, exactly once."""
    stream = message_stream(spark, source, files_per_batch)
    return run(stream.writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint), until_drained)


class _Taken(Exception):
    """Ends a run that has its batch; the next batch stays unacknowledged."""


def take_batch(spark: SparkSession, source: str, sink: str, checkpoint: str, time_limit: float = 30.0,
               files_per_batch: int | None = None) -> int | None:
    """Take the next non-empty batch of deliveries whole, acknowledge it and end; its run number, from 1.

    Returns None if nothing arrives within ``time_limit`` seconds after the source was first read. The batch is written
    to a folder of its own before its progress is committed, and written again if a crash comes in between.
    """
    taken: list[int] = []

    def write(batch: DataFrame, batch_id: int) -> None:
        if taken:
            raise _Taken
        batch.write.mode("overwrite").parquet(f"{sink}/run_no={batch_id + 1}")
        taken.append(batch_id + 1)

    query = (message_stream(spark, source, files_per_batch).writeStream.foreachBatch(write)
             .trigger(processingTime="2 seconds").option("checkpointLocation", checkpoint).start())
    deadline = None
    try:
        # a batch is committed when its progress is reported, or when the next one is offered
        while query.isActive and not any(p["numInputRows"] for p in query.recentProgress):
            if deadline is None and query.recentProgress:
                deadline = time.monotonic() + time_limit
            if not taken and deadline and time.monotonic() > deadline and not query.status["isTriggerActive"]:
                break
            query.awaitTermination(0.1)
    except StreamingQueryException:
        if not taken:
            raise
    query.stop()
    return taken[0] if taken else None


def passthrough(spark: SparkSession, source: str, sink: str, checkpoint: str,
                make_function: Callable[[], LifecycleFunction] = LifecycleFunction,
                files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Every delivery through a lifecycle user function, emitted unchanged."""
    stream = run_with_lifecycle(message_stream(spark, source, files_per_batch), make_function)
    return run(stream.writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint), until_drained)


def log_line(stream: DataFrame) -> DataFrame:
    """One text line per delivery: id, publish time, attributes and the payload as hex."""
    line = F.concat_ws("\t", F.col("message_id"),
                       F.date_format("publish_time", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"),
                       F.to_json("attributes"), F.concat(F.lit("data="), F.hex("data")))
    return stream.select(line.alias("value"))


def log_sink(spark: SparkSession, source: str, sink: str, checkpoint: str,
             files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Write each delivery as one line to a text sink."""
    lines = log_line(message_stream(spark, source, files_per_batch))
    return run(lines.writeStream.format("text").option("path", sink)
               .option("checkpointLocation", checkpoint), until_drained)


def read_log_lines(spark: SparkSession, sink: str) -> DataFrame:
    """The text sink's lines with the message id they start with."""
    return spark.read.text(sink).select(F.substring_index("value", "\t", 1).alias("message_id"),
                                        F.col("value").alias("line"))


# --- jobs over distinct messages -------------------------------------------------

def dedup(spark: SparkSession, source: str, sink: str, checkpoint: str,
          files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Each message_id once, across batches and restarts."""
    use_disk_state(spark)
    stream = message_stream(spark, source, files_per_batch).dropDuplicates(["message_id"])
    return run(stream.writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint), until_drained)


def decode_with_quarantine(spark: SparkSession, source: str, sink: str, quarantine: str, checkpoint: str,
                           files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Decoded events to ``sink``; messages that do not decode, with their envelope, to ``quarantine``.

    Each batch is written to ``batch=<id>`` folders, overwritten on replay,
    so a restarted batch never duplicates rows.
    """
    use_disk_state(spark)
    deduped = message_stream(spark, source, files_per_batch).dropDuplicates(["message_id"])
    tagged = payload.with_decoded(deduped)

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        good = batch.where(F.col("d").isNotNull()).select(
            "message_id", "ordering_key", "publish_time", *[F.col(f"d.{c}").alias(c) for c in payload.DECODED_FIELDS])
        good.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        batch.where(F.col("d").isNull()).select(*ENVELOPE).write.mode("overwrite").parquet(
            f"{quarantine}/batch={batch_id}")
        batch.unpersist()

    return run(tagged.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint), until_drained)


def events_to_folders(spark: SparkSession, source: str, sink: str, checkpoint: str,
                      files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Decoded distinct events into Parquet folders partitioned by event date, exactly once."""
    use_disk_state(spark)
    events = decoded_events(message_stream(spark, source, files_per_batch)).select(
        "message_id", "quote_id", "event", "premium", "event_time", F.to_date("event_time").alias("event_date"))
    return run(events.writeStream.format("parquet").partitionBy("event_date").option("path", sink)
               .option("checkpointLocation", checkpoint), until_drained)


def enrich_with_quotes(spark: SparkSession, source: str, quotes: DataFrame, sink: str, checkpoint: str,
                       files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Decoded distinct events joined to the quote table (stream-static left join) for broker and product."""
    use_disk_state(spark)
    events = decoded_events(message_stream(spark, source, files_per_batch))
    # files may look small enough to be sent whole to every task and take many times their size there
    lookup = quotes.select("quote_id", "broker", "product").hint("merge")
    joined = events.join(lookup, "quote_id", "left").select(
        "message_id", "quote_id", "event", "premium", "broker", "product")
    return run(joined.writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint), until_drained)


# --- aggregations over event time -----------------------------------------------

def _complete_to_folder(result: DataFrame, sink: str, checkpoint: str, until_drained: bool) -> StreamingQuery:
    """Write a complete-mode result; each batch adds the full current answer as a version folder.

    Read it with ``latest_version``: a crash during a write leaves the version before it.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/v={batch_id}")

    return run(result.writeStream.outputMode("complete").foreachBatch(write)
               .option("checkpointLocation", checkpoint), until_drained)


def window_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                  files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Distinct messages per five-minute event-time window and event; no event dropped for lateness."""
    use_disk_state(spark)
    events = decoded_events(message_stream(spark, source, files_per_batch)).where(F.col("event_time").isNotNull())
    counts = (events.groupBy(F.window("event_time", "5 minutes"), "event")
              .agg(F.count(F.lit(1)).alias("n_events"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "event", "n_events"))
    return _complete_to_folder(counts, sink, checkpoint, until_drained)


def sliding_premium(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Mean quoted premium in one-hour windows sliding every fifteen minutes."""
    use_disk_state(spark)
    events = decoded_events(message_stream(spark, source, files_per_batch)).where(
        (F.col("event") == "quote_returned") & F.col("event_time").isNotNull() & F.col("premium").isNotNull())
    result = (events.groupBy(F.window("event_time", "1 hour", "15 minutes"))
              .agg(F.count(F.lit(1)).alias("n_quotes"), F.avg("premium").alias("avg_premium"))
              .select(F.col("window.start").alias("window_start"), F.col("window.end").alias("window_end"),
                      "n_quotes", "avg_premium"))
    return _complete_to_folder(result, sink, checkpoint, until_drained)


def approx_quotes_per_hour(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Estimated distinct quotes per event-time hour (HyperLogLog++ state; redeliveries are harmless)."""
    stream = message_stream(spark, source, files_per_batch)
    decoded = payload.with_decoded(stream.select("data")).where(
        F.col("d").isNotNull() & F.col("d.event_time").isNotNull())
    result = (decoded.groupBy(F.window("d.event_time", "1 hour"))
              .agg(F.approx_count_distinct("d.quote_id", 0.01).alias("est_quotes"))
              .select(F.col("window.start").alias("hour_start"), "est_quotes"))
    return _complete_to_folder(result, sink, checkpoint, until_drained)


def feed_sessions(messages: DataFrame, gap: str = "30 minutes") -> DataFrame:
    """Per ordering key, sessions of messages separated by ``gap`` of silence or more (publish time).

    Session windows that only touch are merged, so the window is a microsecond shorter than the gap.
    Works on a stream and on a table.
    """
    keyed = messages.dropDuplicates(["message_id"]).where(F.col("ordering_key") != "")
    return (keyed.groupBy("ordering_key", F.session_window("publish_time", f"{gap} -1 microseconds"))
            .agg(F.count(F.lit(1)).alias("n_messages"))
            .select("ordering_key", F.col("session_window.start").alias("session_start"),
                    (F.col("session_window.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("session_end"), "n_messages"))


def sessions(spark: SparkSession, source: str, sink: str, checkpoint: str, gap: str = "30 minutes",
             files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Keep the ``feed_sessions`` of the stream."""
    use_disk_state(spark)
    result = feed_sessions(message_stream(spark, source, files_per_batch), gap)
    return _complete_to_folder(result, sink, checkpoint, until_drained)


# --- per-quote status table ---------------------------------------------------------

def _status_rank() -> F.Column:
    """Latest event time first (NULL earliest), then later publish time, then greater message id."""
    return F.struct(F.col("event_time").isNotNull().alias("has_time"),
                    F.coalesce("event_time", F.lit(0).cast("timestamp")).alias("t"),
                    F.col("publish_time").alias("p"), F.col("message_id").alias("m"))


def quote_status(spark: SparkSession, source: str, table: str, checkpoint: str,
                 files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Upsert a per-quote status table with the latest event after each batch.

    The status is a max-merge keyed on quote_id: merging a batch twice gives
    the same table, so a replayed batch changes nothing. Each batch writes a
    new version folder ``v=<batch id>``; readers take the newest.
    """
    events = payload.with_decoded(message_stream(spark, source, files_per_batch)).where(
        F.col("d").isNotNull()).select("message_id", "publish_time", "d.quote_id", "d.event", "d.event_time")

    def merge(batch: DataFrame, batch_id: int) -> None:
        current = latest_version(spark, table, before=batch_id)
        rows = batch.select("quote_id", "event", "event_time", "message_id", "publish_time")
        if current is not None:
            rows = rows.unionByName(current)
        best = (rows.groupBy("quote_id")
                .agg(F.max_by(F.struct("event", "event_time", "message_id", "publish_time"), _status_rank()).alias("b"))
                .select("quote_id", "b.event", "b.event_time", "b.message_id", "b.publish_time"))
        best.write.mode("overwrite").parquet(f"{table}/v={batch_id}")

    return run(events.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint), until_drained)


def latest_version(spark: SparkSession, table: str, before: int | None = None) -> DataFrame | None:
    """The newest ``v=<n>`` version folder of a versioned table (optionally with n < before)."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    versions = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("v=") and name[2:].isdigit():
            number = int(name[2:])
            if before is None or number < before:
                if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                    versions.append(number)
    if not versions:
        return None
    return spark.read.parquet(f"{table}/v={max(versions)}")


# --- lateness against the event-time high-water mark -----------------------------------

def late_events(spark: SparkSession, source: str, sink: str, checkpoint: str, max_lag: str = "10 minutes",
                files_per_batch: int | None = 1, until_drained: bool = True) -> StreamingQuery:
    """Report messages whose event time is more than ``max_lag`` behind the high-water mark.

    The mark is the greatest event time among earlier first deliveries (in
    arrival order) of decodable messages with an event time. Arrival order
    is (batch id, time and name of the file, position in the file). The mark at the end of each batch and the ids seen so far
    are stored per batch id, so a replayed batch recomputes the same answer.
    """
    reader = spark.readStream.schema(ENVELOPE_DDL).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    file = F.struct("_metadata.file_modification_time", "_metadata.file_name", "_metadata.file_block_start")
    stream = reader.load(source).select("message_id", "data", file.alias("_file"))
    lag_seconds = F.expr(f"INTERVAL {max_lag}")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # tasks may read the files of a batch in any order; the row id only orders the rows of one block of a file
        batch = batch.select("message_id", "data", F.struct("_file", F.monotonically_increasing_id().alias("row")).alias("_pos"))
        state = f"{sink}/_state"
        seen = _read_versions_before(spark, f"{state}/seen", batch_id)
        marks = _read_versions_before(spark, f"{state}/mark", batch_id)
        first = (batch.groupBy("message_id").agg(F.min_by(F.struct("data", "_pos"), "_pos").alias("f"))
                 .select("message_id", "f.data", "f._pos"))
        if seen is not None:
            first = first.join(seen, "message_id", "left_anti")
        first = first.persist()
        first.select("message_id").write.mode("overwrite").parquet(f"{state}/seen/v={batch_id}")
        events = (payload.with_decoded(first)
                  .where(F.col("d").isNotNull() & F.col("d.event_time").isNotNull())
                  .select("message_id", "_pos", F.col("d.event_time").alias("event_time")))
        prior = (marks.agg(F.max("mark").alias("mark")) if marks is not None
                 else spark.createDataFrame([(None,)], "mark TIMESTAMP"))
        with_mark = (earlier_maximum(events, [], ["_pos"], "event_time", "_in_batch")
                     .crossJoin(F.broadcast(prior))
                     .withColumn("high_water", F.greatest("_in_batch", "mark")))
        late = with_mark.where(F.col("event_time") < F.col("high_water") - lag_seconds).select(
            "message_id", "event_time", "high_water",
            F.floor(F.col("high_water").cast("double") - F.col("event_time").cast("double"))
            .cast("bigint").alias("lag_seconds"))
        late.write.mode("overwrite").parquet(f"{sink}/batch={batch_id}")
        events.agg(F.max("event_time").alias("mark")).write.mode("overwrite").parquet(f"{state}/mark/v={batch_id}")
        first.unpersist()

    return run(stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint), until_drained)


def _read_versions_before(spark: SparkSession, folder: str, batch_id: int) -> DataFrame | None:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(folder)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return None
    paths = []
    for status in fs.listStatus(path):
        name = status.getPath().getName()
        if name.startswith("v=") and name[2:].isdigit() and int(name[2:]) < batch_id:
            if fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
                paths.append(status.getPath().toString())
    return spark.read.parquet(*paths) if paths else None


# --- lag behind publish order, per ordering key ------------------------------------------

def land_deliveries(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    files_per_batch: int | None = None, until_drained: bool = True) -> StreamingQuery:
    """Land the receipt log of the feed in a Parquet folder table, exactly once, in whatever order it comes."""
    reader = spark.readStream.schema(DELIVERY_DDL).format("parquet")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return run(reader.load(source).writeStream.format("parquet").option("path", sink)
               .option("checkpointLocation", checkpoint), until_drained)


def ordering_key_lag(deliveries: DataFrame) -> DataFrame:
    """Per ordering key, how many deliveries came after a later-published one, and how far they lagged.

    Deliveries arrive in the order of ``received_at``, then ``delivery_id``. The lag of a late one
    is the latest ``publish_time`` that arrived before it, minus its own.
    """
    marked = earlier_maximum(deliveries.select("ordering_key", "received_at", "delivery_id", "publish_time"),
                             ["ordering_key"], ["received_at", "delivery_id"], "publish_time", "newest")
    lag = F.when(F.col("newest") > F.col("publish_time"), F.unix_micros("newest") - F.unix_micros("publish_time"))
    return (marked.withColumn("lag", lag).groupBy("ordering_key")
            .agg(F.count(F.lit(1)).alias("n_deliveries"), F.count("lag").alias("n_late"),
                 F.sum("lag").alias("total"), F.max("lag").alias("longest"))
            .select("ordering_key", "n_deliveries", "n_late",
                    F.when(F.col("n_late") > 0, F.col("total") / (F.col("n_late") * 1e6)).alias("mean_lag_seconds"),
                    (F.col("longest") / 1e6).alias("max_lag_seconds")))


def ordering_key_lag_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lag per ordering key over the receipt log, read as a stream."""
    root = work_dir(spark, "delivery-lag")
    # the braces make the path a pattern: the file stream source takes a table of a single file only as one
    land_deliveries(spark, f"{tables_dir}/{{deliveries.parquet}}", f"{root}/landed", f"{root}/checkpoint")
    return ordering_key_lag(spark.read.parquet(f"{root}/landed"))


# The same lags as SQL (DuckDB dialect) over the table ``deliveries``.
ORDERING_KEY_LAG_SQL = """
WITH marked AS (
    SELECT ordering_key, publish_time,
           max(publish_time) OVER (PARTITION BY ordering_key ORDER BY received_at, delivery_id
                                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS newest
    FROM deliveries),
lags AS (
    SELECT ordering_key, CASE WHEN newest > publish_time THEN epoch_us(newest) - epoch_us(publish_time) END AS lag
    FROM marked)
SELECT ordering_key, count(*) AS n_deliveries, count(lag) AS n_late,
       sum(lag)::DOUBLE / nullif(count(lag), 0) / 1e6 AS mean_lag_seconds, max(lag) / 1e6 AS max_lag_seconds
FROM lags GROUP BY ordering_key
"""
