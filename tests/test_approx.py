"""Approximate and sampled answers stay within their stated error against exact counts."""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from ridelake import jobs
from ridelake.functions.keys import calendar_weekday, date_of_key
from ridelake.operators.quantiles import counted_quantiles
from ridelake.plans import approx
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def star(spark):
    return jobs.star(spark, data_dir("sf0.01"))


@pytest.fixture(scope="module")
def rides(star):
    return star.trips.select(
        "user_id", "start_station_id", "end_station_id", "start_at_date_id", "total_trip_time_seconds"
    ).toPandas()


def test_distinct_riders_within_error(star, rides):
    got = approx.approx_distinct_riders_per_station_month(star).toPandas()
    r = rides.dropna(subset=["start_station_id"]).copy()
    d = pd.to_datetime(r["start_at_date_id"], unit="s")
    r["year"], r["month"] = d.dt.year, d.dt.month
    exact = r.groupby(["start_station_id", "year", "month"])["user_id"].nunique().rename("exact").reset_index()
    m = got.merge(exact, left_on=["station_id", "year", "month"], right_on=["start_station_id", "year", "month"], how="outer")
    assert len(m) == len(got) == len(exact)
    err = (m["riders_estimate"] - m["exact"]).abs() / m["exact"]
    assert (err <= 0.05).mean() >= 0.99 and (err <= 0.15).all()


def test_duration_quantiles_rule(star, rides):
    got = approx.approx_duration_quantiles_per_station(star).toPandas()
    r = rides.dropna(subset=["start_station_id"])
    for row in got.itertuples():
        d = r.loc[r["start_station_id"] == row.station_id, "total_trip_time_seconds"].to_numpy()
        assert row.rides == len(d)
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            assert v in set(d)
            assert (d <= v).mean() >= q - 0.01 and (d < v).mean() <= q + 0.01


def test_top_routes_rule(star, rides):
    got = approx.approx_top_routes(star).toPandas()
    r = rides.dropna(subset=["start_station_id", "end_station_id"])
    n = len(r)
    exact = r.groupby(["start_station_id", "end_station_id"]).size()
    assert len(got) == min(20, len(exact))
    for row in got.itertuples():
        assert abs(row.rides_estimate - exact[(row.start_station_id, row.end_station_id)]) <= 0.001 * n
    twentieth = exact.sort_values(ascending=False).iloc[min(20, len(exact)) - 1]
    chosen = set(zip(got.start_station_id, got.end_station_id))
    for key, count in exact.items():
        if count > twentieth + 0.002 * n:
            assert key in chosen


def test_sampled_weekday_within_error(star):
    got = approx.sampled_ride_time_by_weekday(star, seed=11).toPandas().set_index("day_of_week")
    exact = (
        star.trips.select(calendar_weekday(date_of_key("start_at_date_id")).alias("d"), "total_trip_time_seconds")
        .toPandas()
        .groupby("d")["total_trip_time_seconds"]
        .agg(["count", "mean", "std"])
    )
    for day, row in got.iterrows():
        e = exact.loc[day]
        assert abs(row.est_rides - e["count"]) <= 40 * math.sqrt(e["count"])
        assert abs(row.est_avg_seconds - e["mean"]) <= 4 * e["std"] / math.sqrt(row.sampled)
    assert np.isclose(got["est_rides"].sum() / 100, got["sampled"].sum())


def test_quantiles_need_no_summary_for_each_station(spark, star):
    plan = approx.approx_duration_quantiles_per_station(star)._jdf.queryExecution().executedPlan().toString()
    assert "ObjectHashAggregate" not in plan and "SortAggregate" not in plan


def test_quantiles_are_values_of_their_key(spark):
    rows = spark.createDataFrame([("a", 5)] * 5 + [("a", 7)] * 4 + [("a", 9), ("a", None), (None, 1), ("b", None)], "k string, v int")
    got = counted_quantiles(rows, "k", "v", {"low": 0.5, "high": 0.9, "most": 0.99}, F.sum("n").alias("rows")).collect()
    assert {tuple(r) for r in got} == {("a", 5, 7, 9, 11), (None, 1, 1, 1, 1), ("b", None, None, None, 1)}
