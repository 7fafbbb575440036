"""Streams resume from their checkpoints: a second run reads only new files and double-counts nothing."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from oracle import assert_same_rows
from kauri.streaming.events import (HOURLY_INGESTION_COUNTS_STREAM_SQL, MACHINE_HOURLY_READINGS_STREAM_SQL, MACHINE_OUTAGES_STREAM_SQL,
                                    event_stream, hourly_ingestion_counts_stream, machine_hourly_readings_stream,
                                    machine_outages_stream, run_until_caught_up)


def _as_set(df, cols):
    return {tuple(r[c] for c in cols) for r in df.collect()}


def test_streams_count_every_event_in_any_landing_order(spark, small_root):
    """Two hundred files land shuffled, in two runs; each hour's events are spread over many of them."""
    events = spark.read.parquet(os.path.join(small_root, "machine_events.parquet")).withColumn("n", F.monotonically_increasing_id())
    root = tempfile.mkdtemp(prefix="kauri-stream-")
    rows = events.withColumn("part", F.pmod(F.xxhash64("n"), F.lit(200))).drop("n")
    path = os.path.join(root, "machine_events.parquet")
    rows.where("part >= 60").repartition(140, "part").drop("part").write.parquet(path)
    hourly_ingestion_counts_stream(spark, root)
    machine_hourly_readings_stream(spark, root)
    rows.where("part < 60").repartition(60, "part").drop("part").write.mode("append").parquet(path)
    assert_same_rows(hourly_ingestion_counts_stream(spark, root), HOURLY_INGESTION_COUNTS_STREAM_SQL, small_root)
    assert_same_rows(machine_hourly_readings_stream(spark, root), MACHINE_HOURLY_READINGS_STREAM_SQL, small_root)


def test_outages_match_reference_sql(spark, medium_root, odd_root):
    for root in (medium_root, odd_root):
        assert_same_rows(machine_outages_stream(spark, root), MACHINE_OUTAGES_STREAM_SQL, root, ["machine_id", "outage_start"])


def test_late_events_correct_outages(spark, tmp_path):
    """Made-up events: a late one removes the first outage; exactly six hours is none."""
    path = str(tmp_path / "machine_events.parquet")

    def land(*hours):
        times = [(1, dt.datetime(2024, 1, 1) + dt.timedelta(hours=h)) for h in hours]
        spark.createDataFrame(times, "machine_id long, event_time timestamp").coalesce(1).write.mode("append").parquet(path)
        return sorted(r["outage_seconds"] // 3600 for r in machine_outages_stream(spark, str(tmp_path)).collect())

    assert land(20, 1, 8) == [7, 12]
    assert land(4, 26) == [12]
    assert land(13) == [7]


def test_lost_progress_counts_nothing_twice(spark, small_root, tmp_path):
    """Sixty files in several batches, some of them merged; then the stream starts anew with another checkpoint folder."""
    root, path = str(tmp_path / "source"), str(tmp_path / "source" / "machine_events.parquet")
    spark.read.parquet(os.path.join(small_root, "machine_events.parquet")).repartition(60).write.parquet(path)
    stream = event_stream(spark, root).select("machine_id")

    def count(rows):
        return rows.groupBy("machine_id").agg(F.count(F.lit(1)).alias("n"))

    def add_up(rows):
        return rows.groupBy("machine_id").agg(F.sum("n").alias("n"))

    want = _as_set(count(spark.read.parquet(path)), ["machine_id", "n"])
    limited = spark.readStream.schema(stream.schema).option("maxFilesPerTrigger", 7).parquet(path)
    for checkpoint in ("first", "first", "second"):
        got = run_until_caught_up(limited, count, add_up, str(tmp_path / "sink"), str(tmp_path / checkpoint), "counts", merge_every=3)
        assert _as_set(got, ["machine_id", "n"]) == want
    merged = spark.read.parquet(str(tmp_path / "sink")).where("merged = 'true'").select("progress", "batch_id").distinct().count()
    assert merged == 6
