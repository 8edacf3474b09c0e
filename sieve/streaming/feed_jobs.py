"""Structured Streaming jobs over the comment feed.

Spark's own keyed state (RocksDB) remembers the earliest delivery of every event.  A
micro-batch passes on only events that are new or turn out to have arrived earlier, and
jobs append what they make of them to plain Parquet tables.  The last row written for an
event is the current one, so a replayed batch changes nothing, and what a job reports
equals the answer over the whole feed at once, whatever the batches were.  Progress is
kept in the stream's checkpoint.

Jobs use the ``availableNow`` trigger: they process everything present, then stop.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sieve.functions.timeutil import utc_hour_start
from sieve.operators.text_models import score_text
from sieve.operators.versions import latest_per_key
from sieve.sources.tables import COMMENT_FEED_SCHEMA

FLAG_THRESHOLD = 0.5
# A window is settled once the feed has been read this far past its end: the
# feed's stated maximum arrival delay.
FINAL_AFTER = "3 DAYS"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition's store would otherwise reserve several megabytes of disk at once.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
EVENT_COLUMNS = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in COMMENT_FEED_SCHEMA)


@contextmanager
def state_on_disk(spark: SparkSession, partitions: int | None = None) -> Iterator[None]:
    """Streams started within keep their state in RocksDB; the session's settings come back afterwards.

    New streams divide their state into ``partitions`` stores (default: the session's shuffle partitions).
    """
    settings = STATE_SETTINGS | ({"spark.sql.shuffle.partitions": str(partitions)} if partitions else {})
    before = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)


def feed_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path``, a Parquet file or a folder of them, as a stream."""
    reader = spark.readStream.schema(COMMENT_FEED_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # A stream takes a plain path for a folder; as a pattern it may name a single file too.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def first_deliveries(source: DataFrame) -> DataFrame:
    """The events whose earliest delivery so far came with the current micro-batch.

    All rows of a micro-batch carry its time, which also a replay repeats; as the last field
    of what is compared, it tells in which batch the earliest delivery was met.
    """
    others = [c for c in source.columns if c not in ("event_id", "ingest_time")]
    timed = source.withColumn("_batch_time", F.current_timestamp())
    first = timed.groupBy("event_id").agg(F.min(F.struct("ingest_time", *others, "_batch_time")).alias("first"))
    return first.where(F.col("first._batch_time") == F.current_timestamp()).select("event_id", "first.*").drop("_batch_time")


def stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at ``path``; made empty if it isn't there yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def keep_events(
    source: DataFrame,
    root: str,
    schema: str = EVENT_COLUMNS,
    enrich: Callable[[DataFrame], DataFrame] | None = None,
    after_batch: Callable[[], None] | None = None,
) -> DataFrame:
    """Append the events of ``source`` to the table at ``root`` and return all events it holds.

    ``enrich`` computes further columns of ``schema``; it sees every event once, and again
    only if an earlier delivery of it turns up.
    """
    spark = source.sparkSession
    events(spark, root, schema)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = enrich(batch) if enrich else batch
        rows.withColumn("batch_id", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(f"{root}/events")
        if after_batch:
            after_batch()

    with state_on_disk(spark):
        query = (
            first_deliveries(source)
            .writeStream.outputMode("update")
            .foreachBatch(append)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    return events(spark, root, schema)


def events(spark: SparkSession, root: str, schema: str = EVENT_COLUMNS) -> DataFrame:
    """The events kept at ``root``, each as the last batch that had news of it left it."""
    return latest_per_key(stored(spark, f"{root}/events", f"{schema}, batch_id bigint"), "event_id", ["batch_id"]).drop("batch_id")


def score_schema(labels: Sequence[str]) -> str:
    columns = "event_id bigint, comment_id string, thread_id bigint, event_time timestamp, ingest_time timestamp"
    return ", ".join([columns, *(f"{label} float" for label in labels)])


def scored_events(
    source: DataFrame, model: PipelineModel, labels: Sequence[str], root: str, after_batch: Callable[[], None] | None = None
) -> DataFrame:
    """The events with one 32-bit probability per label instead of the text."""
    keys = ["event_id", "comment_id", "thread_id", "event_time", "ingest_time"]
    return keep_events(source, root, score_schema(labels), lambda rows: score_text(model, rows, labels, keys), after_batch)


# ---------------------------------------------------------------- windows


def flag_windows(scored: DataFrame, threshold: float = FLAG_THRESHOLD) -> DataFrame:
    """Events and flagged events per thread and UTC hour of event time."""
    return (
        scored.where("event_time is not null")
        .groupBy("thread_id", utc_hour_start(F.col("event_time")).alias("window_start"))
        .agg(F.count("*").alias("n_events"), F.count_if(F.col("toxic") >= threshold).alias("n_flagged"))
    )


def settled_windows(spark: SparkSession, root: str) -> DataFrame:
    """The windows that ``thread_flag_stream`` has emitted, each once."""
    return stored(spark, f"{root}/settled", "thread_id bigint, window_start timestamp, n_events bigint, n_flagged bigint")


def thread_flag_stream(
    source: DataFrame,
    model: PipelineModel,
    labels: Sequence[str],
    root: str,
    threshold: float = FLAG_THRESHOLD,
    final_after: str = FINAL_AFTER,
) -> DataFrame:
    """Hourly per-thread event and flagged-event counts; every event counts, however late.

    Besides, each window is emitted once to ``settled_windows``, when the greatest
    ingest time read is more than ``final_after`` past its end.
    """
    spark = source.sparkSession

    def emit() -> None:
        scored = events(spark, root, score_schema(labels))
        until = stored(spark, f"{root}/events", "ingest_time timestamp").agg(
            F.max("ingest_time") - F.expr(f"INTERVAL {final_after} 1 HOUR")
        ).first()[0]
        since = settled_windows(spark, root).agg(F.max("window_start")).first()[0]
        if until is None:
            return
        # Hours up to the last one emitted are settled; only those that have come due since are counted.
        due = flag_windows(scored.where(F.col("event_time").isNotNull()), threshold).where(F.col("window_start") <= F.lit(until))
        if since is not None:
            due = due.where(F.col("window_start") > F.lit(since))
        due.write.mode("append").parquet(f"{root}/settled")

    return flag_windows(scored_events(source, model, labels, root, emit), threshold)


# ---------------------------------------------------------------- comment state


def comment_state(kept: DataFrame) -> DataFrame:
    """The current version of each comment, its number of versions and its first arrival."""
    current = latest_per_key(
        kept.select("comment_id", "event_time", "event_id", "comment_text"), "comment_id", ["event_time", "event_id"], "n_versions"
    )
    first = kept.groupBy("comment_id").agg(F.min("ingest_time").alias("first_ingest"))
    return current.join(first, "comment_id").select(
        "comment_id", "event_id", "event_time", "comment_text", "n_versions", "first_ingest"
    )


# ---------------------------------------------------------------- watermark


def watermark_drops(source: DataFrame, arrived: DataFrame, root: str, delay: str = "1 hour") -> DataFrame:
    """Per thread and event-time hour: events a stream with this watermark counts, and those it drops.

    ``source`` is the stream and ``arrived`` the same events as a table.  Spark drops an event
    whose hour had ended before the watermark in force when it came, so what is missing from
    the streamed counts is what the watermark cost.
    """
    spark = source.sparkSession
    schema = "thread_id bigint, window_start timestamp, n_counted bigint, batch_id bigint"
    stored(spark, f"{root}/counts", schema)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select("thread_id", "window.start", "n_counted", F.lit(batch_id).cast("bigint").alias("batch_id"))
        rows.withColumnRenamed("start", "window_start").write.mode("append").parquet(f"{root}/counts")

    counts = source.withWatermark("event_time", delay).groupBy("thread_id", F.window("event_time", "1 hour")).agg(F.count("*").alias("n_counted"))
    # Every store is saved after every micro-batch, however little it holds, so more of them than run at once only cost time.
    stores = min(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    with state_on_disk(spark, stores):
        query = (
            counts.writeStream.outputMode("update")
            .foreachBatch(append)
            .option("checkpointLocation", f"{root}/checkpoint")
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
    counted = stored(spark, f"{root}/counts", schema).groupBy("thread_id", "window_start").agg(F.max("n_counted").alias("n_counted"))
    total = arrived.where("event_time is not null").groupBy("thread_id", utc_hour_start(F.col("event_time")).alias("window_start"))
    found = F.coalesce("n_counted", F.lit(0))
    return total.agg(F.count("*").alias("n")).join(counted, ["thread_id", "window_start"], "left").select(
        "thread_id", "window_start", found.alias("n_counted"), (F.col("n") - found).alias("n_dropped")
    )
