"""A log consumed as a message queue: rows have positions, and are acknowledged after they are stored.

``number_log`` gives every row its position once. ``take`` stores the next rows in a folder named by their first
position and then writes down the last one. A stop in between leaves the acknowledgement as it was; the next
run starts at the same position and replaces that folder, so no row is lost or stored twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators.ranking import earlier_sums
from quayside.session import work_dir
from quayside.sources.tables import read_table


def number_log(log: DataFrame, order: list[str], folder: str) -> None:
    """Write the rows with ``position``, from 1 without gaps in the order of the columns ``order`` (no ties)."""
    placed = earlier_sums(log.withColumn("_one", F.lit(1)), [], order, {"_earlier": "_one"})
    (placed.select((F.col("_earlier") + 1).alias("position"), *log.columns)
     .repartitionByRange("position").sortWithinPartitions("position").write.parquet(folder))


def acknowledged(spark: SparkSession, consumer: str) -> int:
    """The last position that a consumer has acknowledged, 0 at first."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{consumer}/acknowledged")
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return max((int(f.getPath().getName()) for f in files.listStatus(path)), default=0) if files.exists(path) else 0


def acknowledge(spark: SparkSession, consumer: str, position: int) -> None:
    """Write down a position as the name of an empty file, which is there or not, but never in part."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{consumer}/acknowledged/{position}")
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(path, True).close()


def take(spark: SparkSession, log: str, consumer: str, most: int) -> int:
    """Store the next rows, at most ``most``, and acknowledge them; returns how many there were."""
    done = acknowledged(spark, consumer)
    # the condition reaches the scan, which skips the files of other positions
    rows = spark.read.parquet(log).where(F.col("position").between(done + 1, done + most))
    target = f"{consumer}/stored/first={done + 1}"
    rows.write.mode("overwrite").parquet(target)
    last = spark.read.parquet(target).agg(F.max("position")).first()[0]
    if last is None:
        return 0
    acknowledge(spark, consumer, last)
    return last - done


def consumed(spark: SparkSession, consumer: str) -> DataFrame:
    """All acknowledged rows; those of a run that stopped before are not among them."""
    rows = spark.read.option("basePath", f"{consumer}/stored").parquet(f"{consumer}/stored")
    return rows.where(F.col("position") <= acknowledged(spark, consumer)).drop("first")


def consume_deliveries_query(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Consume the whole receipt log in the order received, a tenth at a time."""
    root = work_dir(spark, "queue")
    deliveries = read_table(spark, tables_dir, "deliveries")
    number_log(deliveries, ["received_at", "delivery_id"], f"{root}/log")
    most = deliveries.count() // 10 + 1
    while take(spark, f"{root}/log", f"{root}/consumer", most):
        pass
    return consumed(spark, f"{root}/consumer").select(
        "position", "delivery_id", "received_at", "message_id", "ordering_key", "publish_time")
