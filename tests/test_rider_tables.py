"""Rider history from successive extracts, rider segments and the public release.

The riders below are made up for the test.
"""

import datetime as dt
import uuid
from types import SimpleNamespace

import numpy as np
import pandas as pd

from ridelake import jobs
from ridelake.plans.riders import overlapping_rides
from ridelake.operators.star import rider_history
from tests.conftest import data_dir

DAYS = [dt.date(2023, 1, 31), dt.date(2023, 2, 28), dt.date(2023, 3, 31), dt.date(2023, 4, 30)]


def line(user, address, member="True"):
    return f"{user},Ada,Lane,{address},1990-06-15,2019-04-23,,{member}\n"


def test_landed_history_has_one_open_row_per_listed_rider(spark, scratch):
    found = jobs.rider_history(spark, data_dir("sf0.01"), f"{scratch}/{uuid.uuid4().hex}").toPandas()
    assert not found.duplicated(["user_id", "valid_from"]).any()
    assert not found[found.is_current].duplicated("user_id").any()
    assert (found.valid_to.isna() == found.is_current).all() and not found.is_current.all()


def test_segments_are_as_tight_as_many_plain_runs_find(spark, scratch):
    found = jobs.rider_segments(spark, data_dir("sf0.01"), f"{scratch}/{uuid.uuid4().hex}").toPandas()
    points = found[["commute_share", "weekend_share", "long_share"]].to_numpy()
    best, random = np.inf, np.random.default_rng(0)
    for _ in range(30):
        centres = points[random.choice(len(points), 3, replace=False)]
        for _ in range(40):
            nearest = ((points[:, None] - centres) ** 2).sum(2).argmin(1)
            centres = np.array([points[nearest == k].mean(0) if (nearest == k).any() else centres[k] for k in range(3)])
        best = min(best, ((points - centres[nearest]) ** 2).sum())
    means = found.groupby("segment")[["commute_share", "weekend_share", "long_share"]].mean()
    assert ((points - means.loc[found.segment].to_numpy()) ** 2).sum() <= 1.02 * best
    assert means.long_share.idxmax() == "tourist" and means.commute_share["commute"] > means.commute_share["weekend"]


def test_public_release_keeps_every_trip_and_no_rider(spark, scratch):
    folder = data_dir("sf0.01")
    released = jobs.public_trip_release(spark, folder, f"{scratch}/{uuid.uuid4().hex}")
    known = set(pd.read_parquet(f"{folder}/riders.parquet").rider_id)
    trips = pd.read_parquet(f"{folder}/trips.parquet")
    assert {r.trip_id for r in released.select("trip_id").distinct().collect()} == set(trips.trip_id[trips.rider_id.isin(known)])
    assert not any(word in c for c in released.columns for word in ("rider_", "user", "birth", "age", "first", "second"))


def test_overlaps_of_short_and_endless_rides_match_all_pairs(spark):
    """The rides are made up; some have ends that are days or decades off."""
    random = np.random.default_rng(2)
    rides = []
    for i in range(300):
        start = int(random.integers(0, 40 * 86400)) // 60 * 60
        rides.append((int(random.integers(0, 3)), f"T{i % 290:03}", start, start + int(random.choice([60, 3600, 90000, 5 * 86400, 60 * 365 * 86400]))))
    rows = [(u, t, s // 86400 * 86400, s % 86400, e // 86400 * 86400, e % 86400, e - s) for u, t, s, e in rides]
    columns = "user_id int, trip_id string, start_at_date_id bigint, start_at_time_id int, end_at_date_id bigint, end_at_time_id int, total_trip_time_seconds int"
    expected = {}
    for u, t, s, e in rides:
        for v, o, b, d in rides:
            if u == v and t < o and max(s, b) < min(e, d):
                expected[u, t, o] = max(expected.get((u, t, o), 0), min(e, d) - max(s, b))
    found = overlapping_rides(SimpleNamespace(trips=spark.createDataFrame(rows, columns))).collect()
    assert {tuple(r[:3]): r.overlap_seconds for r in found} == expected and len(found) == len(expected)
