"""Plan shape: questions stay in built-in JVM expressions, never pair rows blindly,
and read only the columns they need."""

import re
from dataclasses import replace

import pytest

from ridelake import jobs
from ridelake.operators.star import Star, fact_payments, fact_trips
from ridelake.plans import spend
from ridelake.plans.audits import primary_key_violations
from ridelake.plans.network import day_paths
from ridelake.plans.privacy import release_reidentification_risk
from ridelake.plans.reference_sql import reference_queries
from ridelake.plans.riders import rider_ride_gaps
from ridelake.session import materialize
from tests.conftest import data_dir

WRITES = {"fact_trips", "fact_payments", "dim_stations", "dim_users", "load_bronze", "load_silver", "full_refresh",
          "trips_rejected", "payments_rejected", "streaming_station_hourly_starts", "streaming_sliding_ride_time",
          "streaming_rider_sessions", "streaming_daily_spend", "streaming_fact_trips"}
QUESTIONS = sorted(set(reference_queries()) - WRITES)


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", QUESTIONS)
def test_no_python_and_no_cartesian(spark, name):
    plan = plan_of(getattr(jobs, name)(spark, data_dir("sf0.001")))
    for banned in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert banned not in plan, f"{name}: {banned}"


def test_spend_reads_only_payment_and_rider_columns(spark):
    star = Star.build(jobs.landing(spark, data_dir("sf0.001")))
    plan = plan_of(spend.spend_by_month(star))
    assert "ReadSchema: struct<rider_id:string>" in plan
    assert "first" not in plan and "address" not in plan


def test_equal_trips_are_dropped_after_one_shuffle_only(spark):
    plan = plan_of(Star.build(jobs.landing(spark, data_dir("sf0.001"))).trips)
    above, _ = plan.split("REPARTITION_BY_NUM")
    assert above.count("HashAggregate") == 2 and "ENSURE_REQUIREMENTS" not in above


def test_larger_sources_drop_equal_trips_in_more_parts(spark):
    source = jobs.landing(spark, data_dir("sf0.001"))
    few, many = (fact_trips(source.trips.repartition(n), source.riders).rdd.getNumPartitions() for n in (2, 6))
    assert many == 3 * few


def test_rides_meet_many_riders_without_being_sorted(spark):
    source = jobs.landing(spark, data_dir("sf0.001"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = plan_of(fact_trips(source.trips, source.riders))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "ShuffledHashJoin" in plan and "Sort" not in plan


def test_reidentification_risk_shuffles_no_riders_of_groups(spark):
    star = Star.build(jobs.landing(spark, data_dir("sf0.001")))
    dealt = re.findall(r"hashpartitioning\((.*)\), ", plan_of(release_reidentification_risk(star)))
    later = [keys for keys in dealt if "place" in keys]
    assert later and not any("user_id" in keys for keys in later)


def test_more_trips_have_their_gaps_found_by_more_tasks(spark):
    star = Star.build(jobs.landing(spark, data_dir("sf0.001")))
    trips = materialize(star.trips)
    few, many = (rider_ride_gaps(replace(star, trips=trips.coalesce(n))).rdd.getNumPartitions() for n in (1, 3))
    assert many == 3 * few


def test_more_trips_are_put_in_order_by_more_tasks(spark):
    star = Star.build(jobs.landing(spark, data_dir("sf0.001")))
    trips = materialize(star.trips)
    few, many = (day_paths(replace(star, trips=trips.coalesce(n))).rdd.getNumPartitions() for n in (1, 3))
    assert many == 3 * few


def test_more_keys_are_counted_by_more_tasks(spark):
    source = jobs.landing(spark, data_dir("sf0.001"))
    plan = plan_of(primary_key_violations(replace(source, trips=source.trips.repartition(5))))
    assert re.search(r"hashpartitioning\(key_value#\d+, 40\), REPARTITION_BY_NUM", plan)


def test_larger_sources_drop_equal_payments_in_more_parts(spark):
    source = jobs.landing(spark, data_dir("sf0.001"))
    few, many = (fact_payments(source.payments.repartition(n), source.riders).rdd.getNumPartitions() for n in (2, 6))
    assert many == 3 * few
