"""Streaming jobs: exactly-once restarts, incremental archive loads and late rows."""

import datetime as dt
import glob
import os
import uuid

import pandas as pd
from pyspark.sql import functions as F

from ridelake import jobs
from tests.conftest import data_dir


def fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_trip_dedup_keeps_one_input_row_per_id_and_restarts_cleanly(spark, scratch):
    folder = data_dir("sf0.01")
    root = fresh(scratch, "lake")
    out = jobs.streaming_trip_dedup(spark, folder, root).toPandas()
    src = pd.read_parquet(f"{folder}/trips.parquet")
    assert out["trip_id"].is_unique
    assert set(out["trip_id"]) == set(src["trip_id"])
    key = list(src.columns)
    merged = out.merge(src.drop_duplicates(), on=key, how="left", indicator=True)
    assert (merged["_merge"] == "both").all()
    again = jobs.streaming_trip_dedup(spark, folder, root).toPandas()
    assert len(again) == len(out)


def write_listing(spark, folder, name, entries):
    rows = [(p, dt.datetime(2023, 1, 2, 6, 0), len(c), bytearray(c)) for p, c in entries]
    df = spark.createDataFrame(rows, "path string, modification_time timestamp, length bigint, content binary")
    df.coalesce(1).write.parquet(os.path.join(folder, name))


def test_gold_stream_takes_part_files_late_rows_and_restarts(spark, scratch):
    source, root = fresh(scratch, "landing"), fresh(scratch, "lake")
    landed = jobs.landing(spark, data_dir("sf0.001"))
    landed.riders.write.parquet(f"{source}/riders.parquet")
    early = F.substring("start_at", 7, 4) == "2021"
    landed.trips.where(~early).repartition(2).write.parquet(f"{source}/trips.parquet")
    jobs.streaming_fact_trips(spark, source, root)
    landed.trips.where(early).write.mode("append").parquet(f"{source}/trips.parquet")
    found = jobs.streaming_fact_trips(spark, source, root).collect()
    assert sorted(map(str, found)) == sorted(map(str, jobs.star(spark, data_dir("sf0.001")).trips.collect()))


def test_small_part_files_share_a_batch(spark, scratch):
    source, root = fresh(scratch, "landing"), fresh(scratch, "lake")
    trips = jobs.landing(spark, data_dir("sf0.001")).trips
    trips.repartition(12).write.parquet(f"{source}/trips.parquet")
    found = jobs.streaming_station_hourly_starts(spark, source, root)
    assert found.agg(F.sum("starts")).first()[0] == trips.where("start_station_id IS NOT NULL").count()
    (commits,) = glob.glob(f"{root}/_stream_checkpoints/*/commits")
    assert len([name for name in os.listdir(commits) if name.isdigit()]) <= 2  # the rows, and the windows that they close
