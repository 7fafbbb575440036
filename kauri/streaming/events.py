"""Machine event counts kept current by Structured Streaming.

Each stream reads the event table's files as they land, in any order, and
writes what every micro-batch adds to a sink folder in a partition named after
the stream's progress and the batch id. Reading the result adds the batches up.
No state is kept and no watermark set, so no event is ever too late. Replaying a
batch after a failure overwrites that batch's partition, so nothing counts twice.
A stopped stream resumes from its checkpoint and reads only unseen files.

Results belong to the progress that they were written with. If the checkpoint is
lost, the stream starts anew and what it wrote before no longer counts. From
time to time a batch takes in all that came before it, so reading a result takes
a bounded number of batches, however long the stream has run.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

from kauri.plans.events import utc_hour
from kauri.session import checkpoint_root
from kauri.sources.lake import layer_path, read_if_present, source_key
from kauri.sources.tables import table_path

#: Every so many batches, one takes in all that came before it.
MERGE_EVERY = 64


def event_stream(spark: SparkSession, root: str, table: str = "machine_events") -> DataFrame:
    """The event table read as a stream of its files, in the order they land."""
    path = table_path(root, table)
    batch = spark.read.parquet(path)
    reader = spark.readStream.schema(batch.schema).option("maxFilesPerTrigger", 64)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if any(f"/{name}/" in f for f in batch.inputFiles()):
        return reader.parquet(path)
    # A table stored as a single file: watch its folder for that file name.
    return reader.option("pathGlobFilter", name).parquet(path.rstrip("/").rsplit("/", 1)[0])


def written_batches(spark: SparkSession, sink: str, progress: str, schema: str, before: int | None = None) -> DataFrame:
    """What the batches (``before`` one, if given) have written to ``sink`` with the given progress."""
    rows = read_if_present(spark, sink)
    if rows is None:
        return spark.createDataFrame([], schema)
    rows = rows.where(F.col("progress") == progress)
    rows = rows if before is None else rows.where(F.col("batch_id") < before)
    merged = rows.where("merged = 'true'").agg(F.max("batch_id")).first()[0]
    return (rows if merged is None else rows.where(F.col("batch_id") >= merged)).drop("progress", "batch_id", "merged")


def run_until_caught_up(events: DataFrame, summarize: Callable[[DataFrame], DataFrame], combine: Callable[[DataFrame], DataFrame],
                        sink: str, checkpoint: str, name: str, merge_every: int = MERGE_EVERY) -> DataFrame:
    """Write ``summarize`` of each micro-batch of all files available, then stop and return the result.

    ``combine`` joins the summaries of several batches into one. Progress
    survives in ``checkpoint``.
    """
    spark = events.sparkSession

    def write(batch: DataFrame, batch_id: int) -> None:
        rows, merged = summarize(batch), (batch_id + 1) % merge_every == 0
        progress = json.loads(spark.read.text(f"{checkpoint}/metadata").first()[0])["id"]
        if merged:
            rows = combine(rows.unionByName(written_batches(spark, sink, progress, rows.schema, batch_id))).checkpoint()
        (rows.withColumns({"progress": F.lit(progress), "batch_id": F.lit(batch_id).cast("bigint"), "merged": F.lit(str(merged).lower())})
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("progress", "batch_id", "merged").parquet(sink))

    query = (events.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).queryName(name)
             .trigger(availableNow=True).start())
    query.awaitTermination()
    return combine(written_batches(spark, sink, str(query.id), summarize(spark.createDataFrame([], events.schema)).schema))


def _locations(spark: SparkSession, name: str, root: str) -> tuple[str, str]:
    key = source_key(root)
    return f"{layer_path(spark, f'streams/{name}', key)}/batches", f"{checkpoint_root(spark)}/streams/{name}/{key}"


def hourly_ingestion_counts_stream(spark: SparkSession, root: str) -> DataFrame:
    """Hourly arrival counts kept current as machine events land, every delivery counted."""
    sink, checkpoint = _locations(spark, "hourly_arrivals", root)

    def count(batch: DataFrame) -> DataFrame:
        return (batch.groupBy(F.window("ingestion_time", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("ingestion_count"))
                .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "ingestion_count"))

    def add_up(counts: DataFrame) -> DataFrame:
        return counts.groupBy("window_start", "window_end").agg(F.sum("ingestion_count").alias("ingestion_count"))

    return run_until_caught_up(event_stream(spark, root).select("ingestion_time"), count, add_up, sink, checkpoint,
                               f"hourly_arrivals_{source_key(root)}")


def machine_hourly_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Per machine and hour of measurement: distinct events, reading sum and late arrivals.

    Redeliveries are identical rows, which can land in different batches. Each
    batch therefore keeps its distinct events, and repeats across batches are
    removed on reading.
    """
    sink, checkpoint = _locations(spark, "machine_events_seen", root)
    events = event_stream(spark, root).select("event_id", "machine_id", "reading", "event_time", "ingestion_time")
    seen = run_until_caught_up(events, DataFrame.distinct, DataFrame.distinct, sink, checkpoint, f"machine_events_seen_{source_key(root)}")
    hour = utc_hour("event_time")
    late = F.col("ingestion_time") > hour + F.expr("INTERVAL 2 HOURS")
    return (seen.groupBy("machine_id", hour.alias("hour"))
            .agg(F.count(F.lit(1)).alias("readings"), F.sum("reading").cast("bigint").alias("reading_sum"), F.count_if(late).alias("late_events")))


def latest_machine_readings_stream(spark: SparkSession, root: str) -> DataFrame:
    """Each machine's newest value of every reading, by time of measurement and then by event id.

    A batch keeps its newest event per machine and reading, and reading the
    result takes the newest of those, so late or repeated events change nothing.
    """
    sink, checkpoint = _locations(spark, "latest_readings", root)
    keys = ["machine_id", "reading_name"]

    def newest(batch: DataFrame) -> DataFrame:
        last = F.max(F.struct("event_time", "event_id", "reading")).alias("last")
        return batch.groupBy(*keys).agg(last).select(*keys, "last.event_id", "last.reading", "last.event_time")

    events = event_stream(spark, root).where("reading is not null").select(*keys, "event_id", "reading", "event_time")
    return run_until_caught_up(events, newest, newest, sink, checkpoint, f"latest_readings_{source_key(root)}")


def machine_outages_stream(spark: SparkSession, root: str) -> DataFrame:
    """Times of more than six hours without an event of a machine, corrected as late events arrive.

    Events within one block of six hours can't be an outage apart. So a batch keeps
    only the first and last event of each machine and block, and outages are the
    long gaps between one block's last event and the next one's first.
    """
    sink, checkpoint = _locations(spark, "event_blocks", root)

    def combine(blocks: DataFrame) -> DataFrame:
        return blocks.groupBy("machine_id", "block").agg(F.min("first").alias("first"), F.max("last").alias("last"))

    def summarize(batch: DataFrame) -> DataFrame:
        return combine(batch.select("machine_id", F.window("event_time", "6 hours").start.alias("block"),
                                    F.col("event_time").alias("first"), F.col("event_time").alias("last")))

    blocks = run_until_caught_up(event_stream(spark, root).select("machine_id", "event_time"), summarize, combine,
                                 sink, checkpoint, f"event_blocks_{source_key(root)}")
    before = F.lag("last").over(W.partitionBy("machine_id").orderBy("block"))
    return (blocks.select("machine_id", before.alias("outage_start"), F.col("first").alias("outage_end"))
            .where("outage_end > outage_start + INTERVAL 6 HOURS")
            .withColumn("outage_seconds", F.expr("(unix_micros(outage_end) - unix_micros(outage_start)) div 1000000")))


# Reference SQL (DuckDB dialect) for the final state of each stream.
MACHINE_OUTAGES_STREAM_SQL = """
WITH e AS (SELECT machine_id, event_time, lag(event_time) OVER (PARTITION BY machine_id ORDER BY event_time) AS before FROM machine_events)
SELECT machine_id, before AS outage_start, event_time AS outage_end, (epoch_us(event_time) - epoch_us(before)) // 1000000 AS outage_seconds
FROM e WHERE event_time > before + INTERVAL 6 HOUR
"""

LATEST_MACHINE_READINGS_STREAM_SQL = """
SELECT DISTINCT machine_id, reading_name, event_id, reading, event_time FROM machine_events WHERE reading IS NOT NULL
QUALIFY rank() OVER (PARTITION BY machine_id, reading_name ORDER BY event_time DESC, event_id DESC) = 1
"""

HOURLY_INGESTION_COUNTS_STREAM_SQL = """
SELECT date_trunc('hour', ingestion_time) AS window_start,
       date_trunc('hour', ingestion_time) + INTERVAL 1 HOUR AS window_end,
       count(*) AS ingestion_count
FROM machine_events GROUP BY 1, 2
"""

MACHINE_HOURLY_READINGS_STREAM_SQL = """
WITH e AS (SELECT DISTINCT event_id, machine_id, reading, event_time, ingestion_time FROM machine_events)
SELECT machine_id, date_trunc('hour', event_time) AS hour, count(*) AS readings,
       CAST(sum(reading) AS BIGINT) AS reading_sum,
       count(*) FILTER (WHERE ingestion_time > date_trunc('hour', event_time) + INTERVAL 2 HOUR) AS late_events
FROM e GROUP BY 1, 2
"""
