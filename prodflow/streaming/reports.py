"""Running aggregates over the message stream.

Aggregates keep their state in the checkpoint (partial sums and counts per
group), and reports read it there: a read costs as much as there are groups,
however many micro-batches made them, and a replayed micro-batch counts once.

Where others follow the changes, ``run_updates`` writes the groups that each
micro-batch changed under ``batch_id=N/``; a replayed batch overwrites its own
folder.  Reading all groups from these folders covers every update so far.
"""

from __future__ import annotations

from pyspark.errors import SparkRuntimeException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from prodflow import session as S
from prodflow.operators import records as R
from prodflow.operators import reports as RP


# Grouping columns of the running reports, and what their state holds for each group.
BRAND_STATE = ("Company STRING", "total_modelos BIGINT, price_sum DOUBLE, prices BIGINT, precio_mas_alto DOUBLE")
OPSYS_STATE = ("OpSys STRING", "cantidad_dispositivos BIGINT, price_sum DOUBLE, prices BIGINT, coste_minimo DOUBLE, coste_maximo DOUBLE")
ARRIVALS_STATE = ("window STRUCT<start: TIMESTAMP, end: TIMESTAMP>", "messages BIGINT, payload_bytes BIGINT, max_payload_bytes BIGINT")
KEYS_STATE = ("shard_key STRING", "messages BIGINT")


def keep_in_state(agg: DataFrame, checkpoint: str, available_now: bool = False, trigger_seconds: int = 60) -> StreamingQuery:
    """Keep a streaming aggregate up to date in its checkpoint; nothing else is written."""
    trigger = {"availableNow": True} if available_now else {"processingTime": f"{trigger_seconds} seconds"}
    return agg.writeStream.outputMode("update").format("noop").option("checkpointLocation", checkpoint).trigger(**trigger).start()


def groups_in_state(spark: SparkSession, checkpoint: str, key: str, value: str) -> DataFrame:
    """Every group of a running aggregate as of its last finished micro-batch.

    ``key`` and ``value`` list the grouping columns and the aggregates' buffers with
    their types, in order.  A stream that has finished no micro-batch has no groups.
    """
    try:
        state = spark.read.format("statestore").load(checkpoint)
    except SparkRuntimeException as error:
        if error.getCondition() != "STDS_COMMITTED_BATCH_UNAVAILABLE":
            raise
        return spark.createDataFrame([], f"{key}, {value}")
    fields = [F.col(part).cast(f"struct<{names}>").alias(part) for part, names in (("key", key), ("value", value))]
    return state.select(*fields).select("key.*", "value.*")


def mean_price(name: str) -> Column:
    """The mean of the prices that a group's state has summed up; null without a price."""
    return F.try_divide("price_sum", "prices").alias(name)


def run_updates(agg: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
                trigger_seconds: int | None = 60) -> StreamingQuery:
    """Run a streaming aggregate in update mode, writing each batch's changed groups."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")

    writer = agg.writeStream.outputMode("update").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()


def latest_per_group(spark: SparkSession, out_path: str, keys: list[str]) -> DataFrame:
    """The current value of every group: its row from the latest batch that changed it.

    One aggregation (``max_by`` over the batch id), combined per partition before
    the shuffle.
    """
    updates = spark.read.parquet(out_path)
    values = [c for c in updates.columns if c not in keys and c != "batch_id"]
    latest = updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("v"))
    return latest.select(*keys, *[F.col("v")[c].alias(c) for c in values])


def message_products(messages: DataFrame) -> DataFrame:
    """Product rows of the messages whose payload is one JSON object."""
    S.configure(messages.sparkSession)
    return R.products_from_lines(messages, "payload")


def brand_report_stream(messages: DataFrame) -> DataFrame:
    """The brand report's measures, kept up to date as messages arrive."""
    return RP.grouped_stats(
        message_products(messages), ["Company"],
        stats={"ids": "total_modelos", "avg": "precio_promedio", "max": "precio_mas_alto"},
    )


def opsys_report_stream(messages: DataFrame) -> DataFrame:
    """The operating-system report's measures, kept up to date as messages arrive."""
    return RP.grouped_stats(
        message_products(messages), ["OpSys"],
        stats={"ids": "cantidad_dispositivos", "avg": "coste_promedio", "min": "coste_minimo", "max": "coste_maximo"},
    )


def arrival_counts(messages: DataFrame, width: str = "1 minute") -> DataFrame:
    """Messages, payload bytes and largest payload per arrival window.

    No watermark: a message that arrives out of order still counts in its own
    window.  State holds one row per window.
    """
    size = F.octet_length("payload")
    return messages.groupBy(F.window("arrived_at", width)).agg(
        F.count(F.lit(1)).alias("messages"),
        F.sum(size).cast("bigint").alias("payload_bytes"),
        F.max(size).cast("bigint").alias("max_payload_bytes"),
    ).select(F.col("window.start").alias("window_start"), "messages", "payload_bytes", "max_payload_bytes")


def key_counts(messages: DataFrame) -> DataFrame:
    return messages.groupBy("shard_key").agg(F.count(F.lit(1)).alias("messages"))


def key_skew(counts: DataFrame) -> DataFrame:
    """Share and rank of each key in a snapshot of per-key counts (one row per key)."""
    total = counts.select(F.sum("messages")).scalar()
    return counts.select(
        "shard_key", "messages", (F.col("messages") / total).alias("share"),
        F.row_number().over(Window.orderBy(F.col("messages").desc(), F.col("shard_key").asc()))
        .cast("int").alias("rank"),
    )


def message_digests(messages: DataFrame) -> DataFrame:
    """``seq_no, shard_key, digest`` of each message: what finding re-sends needs, without the text or any state."""
    return messages.select("seq_no", "shard_key", F.sha2(F.col("payload"), 256).alias("digest"))


def resent_messages(digests: DataFrame) -> DataFrame:
    """Messages repeating an earlier (shard_key, byte-identical payload) pair, earlier by ``seq_no``.

    Ranks the landed digests when they are read, so messages that arrived out of
    order, in whatever micro-batch, count in the order of their numbers.
    """
    same = Window.partitionBy("shard_key", "digest").orderBy("seq_no")
    ranked = digests.withColumn("first_seq_no", F.first("seq_no").over(same)).withColumn("copies_so_far", F.row_number().over(same).cast("bigint"))
    return ranked.where("copies_so_far >= 2").select("seq_no", "first_seq_no", "shard_key", "copies_so_far")


def run_append(df: DataFrame, out_path: str, checkpoint: str, available_now: bool = False,
               trigger_seconds: int | None = 60) -> StreamingQuery:
    """Append a stream's rows to Parquet, one folder per micro-batch (replays overwrite it)."""
    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{out_path.rstrip('/')}/batch_id={batch_id}")

    writer = df.writeStream.outputMode("append").foreachBatch(each_batch).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif trigger_seconds:
        writer = writer.trigger(processingTime=f"{trigger_seconds} seconds")
    return writer.start()
