"""Catching up on a backlog of messages in batches bounded by bytes.

The limits of a file stream work on whole files: one large file is one large
micro-batch.  Here a micro-batch takes everything that waits, and is then cut by
running sums of the payload sizes in ``seq_no`` order, wherever files begin and end.
The batches are landed one after another as in ``ingest``, each with a row in a log.

A batch is named by its first ``seq_no``.  After a stop, the micro-batch runs again
over the batches that it had cut: those in the log are done, the one that was
interrupted replaces its own output and row.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prodflow import session as S
from prodflow.functions import envelope as E
from prodflow.streaming import ingest as I

DEFAULT_BATCH_BYTES = 64 * 1024 * 1024
MESSAGES = f"seq_no BIGINT, shard_key STRING, payload STRING, {I.BATCH_TS} TIMESTAMP, task INT"
BATCHES = "first_seq_no BIGINT, last_seq_no BIGINT, payload_bytes BIGINT, first_task INT, last_task INT"
LOG = "first_seq_no BIGINT, last_seq_no BIGINT, messages BIGINT, payload_bytes BIGINT, landed BIGINT, dead_lettered BIGINT"


def byte_bounded_batches(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """``(first_seq_no, last_seq_no, payload_bytes, first_task, last_task)`` for batches of ``sizes (task, seq_no, bytes)``.

    ``task`` numbers ranges of ``seq_no`` in ascending order.  A batch takes messages
    that follow each other and at most ``max_bytes``, unless it is a single message.

    Messages of more than an eighth of the limit are batches of their own.  The others
    are cut wherever the sum of sizes before them passes a multiple of the remaining
    seven eighths, so a batch exceeds those by less than its last message.  That makes
    each cut independent of the ones before, and all of them one parallel job.
    """
    large = F.col("bytes") > max_bytes / 8
    rows = sizes.select("task", "seq_no", "bytes", large.cast("bigint").alias("large"))
    earlier = Window.rowsBetween(Window.unboundedPreceding, -1)
    total = lambda column, window: F.coalesce(F.sum(column).over(window), F.lit(0))
    tasks = rows.groupBy("task").agg(F.sum("bytes").alias("b"), F.sum("large").alias("l"))  # one row for each task
    tasks = tasks.select("task", total("b", earlier.orderBy("task")).alias("bytes_before"), total("l", earlier.orderBy("task")).alias("large_before"))
    own = earlier.partitionBy("task").orderBy("seq_no")
    rows = rows.withColumn("b", total("bytes", own)).withColumn("l", total("large", own)).join(tasks, "task")
    step = F.floor((F.col("bytes_before") + F.col("b")) / F.lit(max(1.0, max_bytes * 7 / 8)))
    return rows.groupBy(F.when(F.col("large") == 0, step).alias("step"), (F.col("large_before") + F.col("l")).alias("after"), "large").agg(
        F.min("seq_no").alias("first_seq_no"), F.max("seq_no").alias("last_seq_no"),
        F.sum("bytes").alias("payload_bytes"), F.min("task").alias("first_task"), F.max("task").alias("last_task")).drop("step", "after", "large")


def _cut(batch: DataFrame, folder: str, max_bytes: int) -> DataFrame:
    """Stores the messages of a micro-batch in order, with a table of the batches to land, and returns that; an earlier attempt's table is kept."""
    spark = batch.sparkSession
    if not _is_empty(spark, f"{folder}/batches", BATCHES):
        return spark.read.schema(BATCHES).parquet(f"{folder}/batches")
    ordered = batch.select("seq_no", "shard_key", "payload", I.BATCH_TS).repartitionByRange("seq_no").withColumn("task", F.spark_partition_id())
    ordered.sortWithinPartitions("task", "seq_no").write.mode("overwrite").partitionBy("task").parquet(f"{folder}/messages")
    sizes = spark.read.schema(MESSAGES).parquet(f"{folder}/messages").select("task", "seq_no", F.octet_length("payload").cast("bigint").alias("bytes"))
    byte_bounded_batches(sizes, max_bytes).write.mode("overwrite").parquet(f"{folder}/batches")
    return spark.read.schema(BATCHES).parquet(f"{folder}/batches")


def _is_empty(spark: SparkSession, path: str, schema: str) -> bool:
    try:
        return spark.read.schema(schema).parquet(path).isEmpty()
    except AnalysisException:  # there is no such folder yet
        return True


def run_backlog_ingest(messages: DataFrame, landing: I.Landing, max_batch_bytes: int = DEFAULT_BATCH_BYTES,
                       after_landing: I.AfterLanding | None = None) -> StreamingQuery:
    """Start landing everything that waits in a stream of ``seq_no, shard_key, payload`` messages, and stop.

    ``read_backlog_log`` tells what each batch held.  ``seq_no`` must be unique.
    """
    spark = messages.sparkSession
    S.configure(spark)
    log = f"{landing.root}/log"

    def each_micro_batch(micro_batch: DataFrame, number: int) -> None:
        folder = f"{landing.root}/backlog/micro_batch={number}"
        batches = _cut(micro_batch, folder, max_batch_bytes)
        if not _is_empty(spark, log, LOG):
            batches = batches.join(spark.read.schema(LOG).parquet(log).select("first_seq_no"), "first_seq_no", "left_anti")
        stored = spark.read.schema(MESSAGES).parquet(f"{folder}/messages")
        for row in batches.orderBy("first_seq_no").toLocalIterator():
            name = row["first_seq_no"]
            own = stored.where(F.col("task").between(row["first_task"], row["last_task"]) & F.col("seq_no").between(name, row["last_seq_no"]))
            I.land_messages(own, name, None, landing, after_landing)
            judged = spark.read.schema(I.JOURNAL_SCHEMA).parquet(landing.journal).where(F.col("batch_id") == name)
            ok = F.count_if(F.col("result") == E.OK)
            judged.agg(F.lit(row["last_seq_no"]).alias("last_seq_no"), F.count(F.lit(1)).alias("messages"), F.lit(row["payload_bytes"]).alias("payload_bytes"),
                       ok.alias("landed"), (F.count(F.lit(1)) - ok).alias("dead_lettered"), F.lit(name).alias("first_seq_no")).write.mode(
                "overwrite").partitionBy("first_seq_no").parquet(log)

    stamped = messages.withColumn(I.BATCH_TS, F.current_timestamp())
    return stamped.writeStream.foreachBatch(each_micro_batch).option("checkpointLocation", landing.checkpoint).trigger(availableNow=True).start()


def read_backlog_log(spark: SparkSession, landing: I.Landing) -> DataFrame:
    """One row per landed batch: its range of messages, their number and size, and how many were landed and dead-lettered."""
    if _is_empty(spark, f"{landing.root}/log", LOG):
        return spark.createDataFrame([], LOG)
    return spark.read.schema(LOG).parquet(f"{landing.root}/log").select(
        "first_seq_no", "last_seq_no", "messages", "payload_bytes", "landed", "dead_lettered")
