"""Publishing tables: a failed write keeps the previous contents, and reruns repeat exactly."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from ridelake import jobs
from ridelake.operators.contracts import enforce_varchar
from ridelake.sources.landing import csv_scan
from ridelake.sources.tables import path_overwrite, read_dataset, table_overwrite, write_partitioned
from ridelake.specs import ENTITY_COLUMNS, silver_spec
from tests.conftest import data_dir


def stations(spark, rows):
    schema = ", ".join(f"`{c.name}` string" for c in ENTITY_COLUMNS["stations"])
    return spark.createDataFrame(rows, schema)


def test_overlong_value_fails_and_previous_table_stays(spark, scratch):
    root = os.path.join(scratch, "lake-" + uuid.uuid4().hex[:8])
    spec = silver_spec("stations")
    good = stations(spark, [("1", "Short St & Long Ave" + " " * 70, "41.8", "-87.6")])
    first = table_overwrite(enforce_varchar(good, spec), spec, root)
    assert [len(r.name) for r in first.collect()] == [75]
    bad = stations(spark, [("2", "x" * 76, "41.8", "-87.6")])
    with pytest.raises(Exception, match="exceeds VARCHAR"):
        table_overwrite(enforce_varchar(bad, spec), spec, root)
    assert [r.station_id for r in spark.table(spec.name).collect()] == ["1"]


def test_failed_path_overwrite_keeps_dataset(spark, scratch):
    path = os.path.join(scratch, "ds-" + uuid.uuid4().hex[:8])
    with pytest.raises(FileNotFoundError):
        read_dataset(spark, path)
    path_overwrite(spark.range(3), path)
    failing = spark.range(5).selectExpr("raise_error('boom') AS id")
    with pytest.raises(Exception, match="boom"):
        path_overwrite(failing, path)
    assert read_dataset(spark, path).count() == 3
    path_overwrite(spark.range(7), path)
    assert read_dataset(spark, path).count() == 7


@pytest.mark.parametrize("marked", ["true", "false"])
def test_only_the_last_file_of_a_write_switches_readers(spark, scratch, marked):
    """A writer that stops just before its marker has changed nothing; one that stops after it has changed all."""
    path = os.path.join(scratch, "ds-" + uuid.uuid4().hex[:8])
    path_overwrite(spark.range(3), path)
    reader = read_dataset(spark, path)
    settings = spark._jsc.hadoopConfiguration()
    settings.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", marked)
    try:
        written = path_overwrite(spark.range(7), path)
    finally:
        settings.unset("mapreduce.fileoutputcommitter.marksuccessfuljobs")
    assert os.path.exists(f"{written}/_SUCCESS") == (marked == "true")
    assert read_dataset(spark, path).count() == (7 if marked == "true" else 3)
    assert reader.count() == 3
    path_overwrite(spark.range(9), path)
    assert read_dataset(spark, path).count() == 9


def test_csv_rows_are_padded_or_cut(spark, scratch):
    folder = os.path.join(scratch, "csv-" + uuid.uuid4().hex[:8])
    os.makedirs(folder)
    with open(os.path.join(folder, "stations.csv"), "w") as f:
        f.write('1,"Lake, Pine",41.8,-87.6\n2,Short\n3,Long,1,2,extra,more\n4,,5,6\n')
    names = [c.name for c in ENTITY_COLUMNS["stations"]]
    rows = {r.station_id: r for r in csv_scan(spark, folder, names).collect()}
    assert rows["1"].name == "Lake, Pine"
    assert rows["2"].latitude is None and rows["2"].longitude is None
    assert (rows["3"].latitude, rows["3"].longitude) == ("1", "2")
    assert rows["4"].name is None


def test_full_refresh_twice_gives_identical_tables(spark, scratch):
    root = os.path.join(scratch, "lake-" + uuid.uuid4().hex[:8])
    folder = data_dir("sf0.001")
    first = {r.table_name: r.row_count for r in jobs.full_refresh(spark, folder, root).collect()}
    gold_before = spark.table("gold_trips").collect()
    second = {r.table_name: r.row_count for r in jobs.full_refresh(spark, folder, root).collect()}
    assert first == second and len(first) == 14
    assert first["gold_date"] == 18628 and first["gold_time"] == 86400
    assert sorted(map(tuple, spark.table("gold_trips").collect())) == sorted(map(tuple, gold_before))


def test_failed_gold_write_keeps_previous_gold(spark, scratch):
    root = os.path.join(scratch, "lake-" + uuid.uuid4().hex[:8])
    folder = data_dir("sf0.001")
    published = jobs.fact_trips(spark, folder, root).count()
    from ridelake.operators.star import fact_trips
    from ridelake.specs import GOLD_TRIPS

    src = jobs.landing(spark, folder)
    known = src.trips.join(src.riders.select("rider_id"), "rider_id", "left_semi")
    broken = known.limit(5).selectExpr(
        "trip_id", "rideable_type", "'31/02/2021 10:00' AS start_at", "ended_at", "start_station_id",
        "end_station_id", "rider_id",
    )
    with pytest.raises(Exception, match="NULL in required column"):
        table_overwrite(fact_trips(src.trips.unionByName(broken), src.riders), GOLD_TRIPS, root)
    assert spark.table("gold_trips").count() == published


def test_readers_find_the_old_or_the_new_version_whole(spark, scratch):
    root = os.path.join(scratch, "lake-" + uuid.uuid4().hex[:8])
    spec = silver_spec("stations")
    spark.sql(f"DROP VIEW IF EXISTS {spec.name}")
    table_overwrite(stations(spark, [("1", "a", "1", "2")]), spec, root)
    reader = spark.table(spec.name)
    table_overwrite(stations(spark, [("2", "b", "1", "2"), ("3", "c", "1", "2")]), spec, root)
    assert [r.station_id for r in reader.collect()] == ["1"]
    assert sorted(r.station_id for r in spark.table(spec.name).collect()) == ["2", "3"]


def test_questions_read_only_their_columns_and_their_own_sources(spark, scratch):
    source = os.path.join(scratch, "landed-" + uuid.uuid4().hex[:8])
    for entity in ("riders", "stations", "payments", "trips"):
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{entity}.parquet")
        if entity == "trips":  # made up for the test: no month has 31 days in February
            rows = rows.withColumn("start_at", F.lit("31/02/2021 10:00"))
        rows.write.parquet(f"{source}/{entity}.parquet")
    assert jobs.dim_stations(spark, source).count() and jobs.spend_by_year(spark, source).count()
    assert jobs.primary_key_violations(spark, source).columns
    with pytest.raises(Exception, match="NULL in required column"):
        jobs.ride_time_by_hour(spark, source).collect()
    plan = jobs.ride_time_by_hour(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<trip_counter:int,start_at_time_id:int,total_trip_time_seconds:int>" in plan


def test_a_day_with_many_rows_is_written_by_many_tasks(spark, scratch):
    path = os.path.join(scratch, "days-" + uuid.uuid4().hex[:8])
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        rows = spark.range(0, 200_000, 1, 32).select(F.lit(1).alias("day"), F.sha2(F.col("id").cast("string"), 256).alias("text"))
        write_partitioned(rows, path, ("day",))
    finally:
        spark.conf.set(size, before)
    written = spark.read.parquet(path)
    assert written.count() == 200_000 and len(written.inputFiles()) == 32
