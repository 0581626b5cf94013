"""Journeys over several rides or routes against plain searches over made-up rides."""

import itertools
import random
from collections import defaultdict
from statistics import median
from types import SimpleNamespace

from ridelake.plans.network import frequent_station_sequences, station_travel_times

RIDES = "user_id int, trip_id string, start_station_id string, end_station_id string, start_at_date_id bigint, start_at_time_id int, end_at_date_id bigint, end_at_time_id int, total_trip_time_seconds int"


def rides(choose, n, stations, users, days):
    rows = []
    for i in range(n):
        start, seconds, day = choose.randrange(80_000), choose.choice([-60, 0, 300, 420, 600, 3600]), 86400 * choose.randrange(days)
        a, b = (choose.choice([*stations, None]) for _ in range(2))
        rows.append((choose.randrange(users), f"t{i}", a, b, day, start, day, start + seconds, seconds))
    return rows


def test_sequences_match_a_search_of_all_combinations(spark):
    rows = rides(random.Random(4), 420, "ABCD", 12, 4)
    days = defaultdict(list)
    for user, trip, a, b, day, start, _, end, _ in rows:
        days[user, day].append((day + start, day + end, trip, a, b))
    riders = defaultdict(set)
    for (user, _), listed in days.items():
        stops = [s for ride in sorted(listed, key=lambda r: r[:3]) for s in ride[3:] if s]
        path = [s for s, _ in itertools.groupby(stops)]
        for size in range(3, len(path) + 1):
            for combination in itertools.combinations(path, size):
                if all(x != y for x, y in zip(combination, combination[1:])):
                    riders[combination].add(user)
    star = SimpleNamespace(trips=spark.createDataFrame(rows, RIDES))
    for share, least in ((0.0005, 7), (0.75, 5)):
        found = {tuple(r.stations): r.riders for r in frequent_station_sequences(star, least, share).collect()}
        assert found == {s: len(u) for s, u in riders.items() if len(u) >= max(least, share * 12)}
        assert max(map(len, found)) > 3


def test_travel_times_are_the_shortest_paths(spark):
    choose = random.Random(9)
    pairs = [*zip("ABCDEF", "BCDEFG"), *((a, b) for a in "ABCDEFG" for b in "ABCDEFG" if choose.random() < 0.1)]
    rows = [
        (1, f"{a}{b}{i}", a, b, 0, 0, 0, 0, choose.randrange(60, 3000)) for a, b in pairs for i in range(choose.choice([4, 5, 6, 8]))
    ] + rides(choose, 20, "H", 3, 1)
    times = defaultdict(list)
    for _, _, a, b, *_, seconds in rows:
        if a and b and a != b and seconds > 0:
            times[a, b].append(seconds)
    routes = {pair: median(t) for pair, t in times.items() if len(t) >= 5}
    best = {pair: (t, 1) for pair, t in routes.items()}
    for via, a, b in itertools.product("ABCDEFG", repeat=3):
        if a != b and (a, via) in best and (via, b) in best:
            one, two = best[a, via], best[via, b]
            best[a, b] = min(best.get((a, b), (9e9, 0)), (one[0] + two[0], one[1] + two[1]))
    found = station_travel_times(SimpleNamespace(trips=spark.createDataFrame(rows, RIDES))).collect()
    assert {(r.from_station_id, r.to_station_id): (r.seconds, r.legs) for r in found} == best
    assert all(r.direct_seconds == routes.get((r.from_station_id, r.to_station_id)) for r in found)
    assert any(r.legs > 2 for r in found)
