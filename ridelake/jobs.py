"""Runnable jobs: each takes a SparkSession and the folder holding the landed
sources (``riders``, ``stations``, ``trips``, ``payments``, ``trip_archives``)
and returns the job's result as a DataFrame.

Questions are answered over the gold tables derived lazily from the sources,
so each job is one Spark plan from the landed files to the answer.  Jobs that
publish tables write under the lake root (see :mod:`ridelake.session`) and
return what they published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridelake.operators.star import DEFAULT_AS_OF, Landing, Star, parts_for
from ridelake.operators.star import rider_history as build_rider_history
from ridelake.plans.gold import SourceStar
from ridelake.plans import approx, audits, changes, network, pipeline, privacy, rides, riders, spend, stations
from ridelake.operators import learn, linkage, upsert
from ridelake.operators.contracts import enforce_varchar
from ridelake.session import lake_root, materialize, source_tag, stream_checkpoint
from ridelake.sources import archives
from ridelake.streaming import archives as stream_archives
from ridelake.streaming import trips as stream_trips
from ridelake.streaming.common import entity_stream, run_until_caught_up, table_glob
from ridelake.sources.landing import read_entity, read_landing
from ridelake.sources.tables import path_overwrite, table_overwrite
from ridelake.specs import (
    ENTITIES,
    GOLD_PAYMENTS,
    GOLD_RIDER_HISTORY,
    GOLD_RIDER_SEGMENTS,
    GOLD_STATIONS,
    GOLD_TRIPS,
    GOLD_USERS,
    PUBLIC_TRIPS,
    QUARANTINE_PAYMENTS,
    QUARANTINE_TRIPS,
)

LANDING_FORMAT = "parquet"


def landing(spark: SparkSession, source_dir: str) -> Landing:
    """The landed sources."""
    return read_landing(spark, source_dir, LANDING_FORMAT)


def star(spark: SparkSession, source_dir: str) -> SourceStar:
    """The gold tables of the sources under ``source_dir``; each is built when first read."""
    return SourceStar(spark, source_dir, LANDING_FORMAT)


# Ride time ------------------------------------------------------------------

def ride_time_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_by_weekday(star(spark, source_dir))


def ride_time_by_hour(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_by_hour(star(spark, source_dir))


def ride_time_by_start_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_by_start_station(star(spark, source_dir))


def ride_time_by_end_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_by_end_station(star(spark, source_dir))


def ride_time_by_route(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_by_route(star(spark, source_dir))


def ride_time_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_by_age(star(spark, source_dir))


def ride_time_by_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_by_membership(star(spark, source_dir))


def ride_time_by_rideable_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_by_rideable_type(star(spark, source_dir))


def ride_time_weekday_hour_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_weekday_hour_rollup(star(spark, source_dir))


def ride_time_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_by_month(star(spark, source_dir))


def trip_duration_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.trip_duration_histogram(star(spark, source_dir))


def ride_time_by_age_band_and_membership(spark: SparkSession, source_dir: str) -> DataFrame:
    return rides.ride_time_by_age_band_and_membership(star(spark, source_dir))


# Spending -------------------------------------------------------------------

def spend_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.spend_by_month(star(spark, source_dir))


def spend_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.spend_by_quarter(star(spark, source_dir))


def spend_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.spend_by_year(star(spark, source_dir))


def member_spend_by_start_age(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.member_spend_by_start_age(star(spark, source_dir))


def member_spend_by_monthly_rides(spark: SparkSession, source_dir: str, width: int = 1) -> DataFrame:
    return spend.member_spend_by_monthly_rides(star(spark, source_dir), width)


def member_spend_by_monthly_minutes(spark: SparkSession, source_dir: str, width: int = 10) -> DataFrame:
    return spend.member_spend_by_monthly_minutes(star(spark, source_dir), width)


def top_members_by_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.top_members_by_spend(star(spark, source_dir))


def rider_running_spend(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.rider_running_spend(star(spark, source_dir))


def revenue_per_ride_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return spend.revenue_per_ride_by_month(star(spark, source_dir))


# Riders ---------------------------------------------------------------------

def monthly_active_riders(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.monthly_active_riders(star(spark, source_dir))


def rider_cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_cohort_retention(star(spark, source_dir))


def account_closures_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.account_closures_by_month(star(spark, source_dir))


def rider_ride_gaps(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_ride_gaps(star(spark, source_dir))


def rider_trip_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_trip_chains(star(spark, source_dir))


def rider_first_ride(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_first_ride(star(spark, source_dir))


def rider_lifetime_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.rider_lifetime_summary(star(spark, source_dir))


def overlapping_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.overlapping_rides(star(spark, source_dir))


def account_survival(spark: SparkSession, source_dir: str) -> DataFrame:
    return riders.account_survival(star(spark, source_dir))


def riders_registered_twice(spark: SparkSession, source_dir: str) -> DataFrame:
    """Riders who also opened an account at a kiosk."""
    kiosk = spark.read.parquet(f"{source_dir.rstrip('/')}/kiosk_accounts.parquet")
    return linkage.riders_registered_twice(read_entity(spark, source_dir, "riders", LANDING_FORMAT), kiosk)


# Stations -------------------------------------------------------------------

def station_daily_flow(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.station_daily_flow(star(spark, source_dir))


def station_rebalancing_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.station_rebalancing_plan(star(spark, source_dir))


def public_trip_release(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish all rides for the public, without anything about the riders."""
    return table_overwrite(stations.public_trips(star(spark, source_dir)), PUBLIC_TRIPS, lake_root(spark, root))


def station_rolling_7day_rides(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.station_rolling_7day_rides(star(spark, source_dir))


def top_routes_per_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.top_routes_per_month(star(spark, source_dir))


def round_trip_share_by_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.round_trip_share_by_station(star(spark, source_dir))


def station_hour_of_week_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.station_hour_of_week_profile(star(spark, source_dir))


def ride_speed_by_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.ride_speed_by_type(star(spark, source_dir))


def unusual_station_days(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.unusual_station_days(star(spark, source_dir))


def frequent_station_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.frequent_station_sequences(star(spark, source_dir))


def station_travel_times(spark: SparkSession, source_dir: str) -> DataFrame:
    return network.station_travel_times(star(spark, source_dir))


def release_reidentification_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    return privacy.release_reidentification_risk(star(spark, source_dir))


def station_version_conflicts(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.station_version_conflicts(star(spark, source_dir))


# Audits ---------------------------------------------------------------------

def varchar_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.varchar_violations(landing(spark, source_dir))


def source_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.source_profile(landing(spark, source_dir))


def gold_not_null_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.gold_not_null_violations(landing(spark, source_dir), DEFAULT_AS_OF)


def primary_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Audited on unguarded gold rows, so that the rows an audit looks for don't stop it."""
    gold = SourceStar(spark, source_dir, LANDING_FORMAT, checked=False)
    return audits.primary_key_violations(landing(spark, source_dir), DEFAULT_AS_OF, gold)


def foreign_key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return audits.foreign_key_violations(landing(spark, source_dir))


def trips_rejected(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine of trip rows that cannot enter gold_trips, written under the lake and read back."""
    rejected = audits.trips_rejected(landing(spark, source_dir))
    return table_overwrite(rejected, QUARANTINE_TRIPS, lake_root(spark, root))


def payments_rejected(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Quarantine of payment rows that cannot enter gold_payments or enter it damaged."""
    rejected = audits.payments_rejected(landing(spark, source_dir))
    return table_overwrite(rejected, QUARANTINE_PAYMENTS, lake_root(spark, root))


# Loads ----------------------------------------------------------------------

def load_bronze(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    written = pipeline.load_bronze(landing(spark, source_dir), lake_root(spark, root))
    return pipeline.row_counts(spark, "bronze", written)


def load_silver(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Silver tables from the bronze form of the sources (the landed tables as given)."""
    src = landing(spark, source_dir)
    bronze = {f"bronze_{e}": src.table(e) for e in ENTITIES}
    return pipeline.row_counts(spark, "silver", pipeline.load_silver(bronze, lake_root(spark, root)))


def _publish_gold(spark: SparkSession, source_dir: str, spec, root: str | None) -> DataFrame:
    """Publish one gold table; its required columns and text limits are checked as it is written."""
    column = {GOLD_TRIPS: "trips", GOLD_PAYMENTS: "payments", GOLD_USERS: "users", GOLD_STATIONS: "stations"}[spec]
    built = getattr(star(spark, source_dir), column)
    return table_overwrite(enforce_varchar(built, spec), spec, lake_root(spark, root))


def fact_trips(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _publish_gold(spark, source_dir, GOLD_TRIPS, root)


def fact_payments(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _publish_gold(spark, source_dir, GOLD_PAYMENTS, root)


def dim_stations(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _publish_gold(spark, source_dir, GOLD_STATIONS, root)


def dim_users(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return _publish_gold(spark, source_dir, GOLD_USERS, root)


def rider_history(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish what each landed rider extract changed: one row per user and stretch of time with the same values."""
    files = spark.read.parquet(f"{source_dir.rstrip('/')}/landing_files.parquet")
    lake = lake_root(spark, root)
    path = path_overwrite(pipeline.landed_rider_extracts(files), f"{lake}/bronze/rider_extracts")
    return table_overwrite(build_rider_history(spark.read.parquet(path)), GOLD_RIDER_HISTORY, lake)


def gold_publish(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish every gold table that keeps its contract, and report on all four."""
    source = landing(spark, source_dir)
    tables = Star.build(source, DEFAULT_AS_OF, checked=False)
    return pipeline.publish_gold(spark, tables, lake_root(spark, root), parts_for(source.trips))


def full_refresh(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    return pipeline.full_refresh(spark, landing(spark, source_dir), lake_root(spark, root), DEFAULT_AS_OF)


# Archives -------------------------------------------------------------------

def archives_path(source_dir: str) -> str:
    return f"{source_dir.rstrip('/')}/trip_archives.parquet"


def trip_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(archives_path(source_dir))


def landing_manifest(spark: SparkSession, source_dir: str) -> DataFrame:
    return archives.landing_manifest(trip_archives(spark, source_dir))


def landing_to_bronze(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load the newest version of every landed CSV and ZIP file into the bronze datasets of its entity."""
    files = spark.read.parquet(f"{source_dir.rstrip('/')}/landing_files.parquet")
    return pipeline.load_landed_files(files, lake_root(spark, root))


def landing_to_gold(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Carry the landed files of all entities into the silver and gold tables."""
    files = spark.read.parquet(f"{source_dir.rstrip('/')}/landing_files.parquet")
    return pipeline.landing_to_gold(files, lake_root(spark, root), DEFAULT_AS_OF)


def gold_change_feed(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Rows that each landing date added to and removed from the gold tables."""
    files = spark.read.parquet(f"{source_dir.rstrip('/')}/landing_files.parquet")
    return changes.gold_change_feed(files, lake_root(spark, root), DEFAULT_AS_OF)


def csv_row_width_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    return archives.csv_row_width_audit(trip_archives(spark, source_dir))


def zip_archives_to_bronze(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Parse every archive and replace the bronze archive-trips dataset with its lines."""
    rows = archives.archive_trip_rows(trip_archives(spark, source_dir))
    path = path_overwrite(rows, f"{lake_root(spark, root)}/bronze/bronze_archive_trips")
    return spark.read.parquet(path)


def _stream_paths(spark: SparkSession, job: str, source_dir: str, root: str | None) -> tuple[str, str]:
    """Sink folder and checkpoint of one streaming job over one source folder."""
    tag = source_tag(source_dir)
    return f"{lake_root(spark, root)}/streams/{job}-{tag}", stream_checkpoint(spark, job, source_dir, root)


def archive_incremental_load(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Load archives not loaded before into bronze, resumable; returns the whole bronze archive dataset."""
    folder = f"{lake_root(spark, root)}/bronze/archive_trips-{source_tag(source_dir)}"
    return stream_archives.load_new_archives(trip_archives(spark, source_dir), folder)


def streaming_archive_ingest(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Continuous archive ingest, drained until caught up and stopped; restartable from its checkpoint."""
    sink, checkpoint = _stream_paths(spark, "streaming_archive_ingest", source_dir, root)
    stream = stream_archives.archive_stream(spark, table_glob(source_dir, "trip_archives"))
    run_until_caught_up(stream_archives.start_archive_ingest(stream, sink, checkpoint, available_now=False))
    return stream_archives.archive_rows_result(spark, sink)


def trips_batch_upsert(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish gold_trips from the sources, then merge the archive batch into it by trip_id."""
    lake = lake_root(spark, root)
    src = landing(spark, source_dir)
    table_overwrite(pipeline.gold_tables(spark, src, DEFAULT_AS_OF)[GOLD_TRIPS], GOLD_TRIPS, lake)
    batch = archives.archive_trip_rows(trip_archives(spark, source_dir))
    return upsert.merge_trips(spark, batch, src.riders, lake, DEFAULT_AS_OF)


def _trips_stream(spark: SparkSession, source_dir: str) -> DataFrame:
    return entity_stream(spark, table_glob(source_dir, "trips"), "trips")


def streaming_station_hourly_starts(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    sink, checkpoint = _stream_paths(spark, "streaming_station_hourly_starts", source_dir, root)
    run_until_caught_up(stream_trips.start_station_hourly_starts(_trips_stream(spark, source_dir), sink, checkpoint))
    return stream_trips.station_hourly_starts_result(spark, sink, checkpoint)


def streaming_sliding_ride_time(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    sink, checkpoint = _stream_paths(spark, "streaming_sliding_ride_time", source_dir, root)
    run_until_caught_up(stream_trips.start_sliding_ride_time(_trips_stream(spark, source_dir), sink, checkpoint))
    return stream_trips.sliding_ride_time_result(spark, sink, checkpoint)


def streaming_rider_sessions(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    sink, checkpoint = _stream_paths(spark, "streaming_rider_sessions", source_dir, root)
    run_until_caught_up(stream_trips.start_rider_sessions(_trips_stream(spark, source_dir), sink, checkpoint))
    return stream_trips.rider_sessions_result(spark, sink, checkpoint)


def streaming_trip_dedup(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    sink, checkpoint = _stream_paths(spark, "streaming_trip_dedup", source_dir, root)
    run_until_caught_up(stream_trips.start_trip_dedup(_trips_stream(spark, source_dir), sink, checkpoint))
    return stream_trips.trip_dedup_result(spark, sink)


def streaming_daily_spend(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    sink, checkpoint = _stream_paths(spark, "streaming_daily_spend", source_dir, root)
    payments = entity_stream(spark, table_glob(source_dir, "payments"), "payments")
    run_until_caught_up(stream_trips.start_daily_spend(payments, sink, checkpoint))
    return stream_trips.daily_spend_result(spark, sink, checkpoint)


def streaming_fact_trips(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    sink, checkpoint = _stream_paths(spark, "streaming_fact_trips", source_dir, root)
    quarantine = sink + "-quarantine"
    riders_table = read_entity(spark, source_dir, "riders", LANDING_FORMAT)
    query = stream_trips.start_fact_trips(
        _trips_stream(spark, source_dir), riders_table, sink, quarantine, checkpoint, DEFAULT_AS_OF
    )
    run_until_caught_up(query)
    return stream_trips.fact_trips_result(spark, sink)


# Approximate, sampled and graph questions -----------------------------------

def approx_distinct_riders_per_station_month(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_riders_per_station_month(star(spark, source_dir))


def approx_duration_quantiles_per_station(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_duration_quantiles_per_station(star(spark, source_dir))


def approx_top_routes(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_top_routes(star(spark, source_dir))


def sampled_ride_time_by_weekday(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.sampled_ride_time_by_weekday(star(spark, source_dir))


def station_pagerank(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.station_pagerank(star(spark, source_dir))


def station_route_components(spark: SparkSession, source_dir: str) -> DataFrame:
    return stations.station_route_components(star(spark, source_dir))


# Learning -------------------------------------------------------------------

def membership_classifier(spark: SparkSession, source_dir: str) -> DataFrame:
    return learn.membership_classifier(star(spark, source_dir))


def trip_duration_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return learn.trip_duration_model(star(spark, source_dir))


def station_demand_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return learn.station_demand_forecast(star(spark, source_dir))


def churn_prediction(spark: SparkSession, source_dir: str) -> DataFrame:
    return learn.churn_prediction(star(spark, source_dir))


def rider_segments(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Publish every rider's segment as a dimension for the ride and spend questions."""
    patterns = materialize(learn.riding_pattern(star(spark, source_dir)))
    return table_overwrite(learn.rider_segments(patterns), GOLD_RIDER_SEGMENTS, lake_root(spark, root))


def station_zones_clustering(spark: SparkSession, source_dir: str) -> DataFrame:
    return learn.station_zones(star(spark, source_dir))
