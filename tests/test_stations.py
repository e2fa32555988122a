"""Station checks, exposure, history and episodes against plain Python over the samples' odd rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import defaultdict

import pytest

from airpanel.operators.quality import latest_as_of
from airpanel.plans import history, jobs
from tests.builders import readings as built

DAY = dt.timedelta(days=1)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def rows(spark, tables):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/readings.parquet").collect()]


@pytest.fixture(scope="module")
def listed(spark, tables):
    return [r.asDict() for r in spark.read.parquet(f"{tables}/stations.parquet").collect()]


def name(city):
    return None if city is None else city.strip().lower()


def known(x):
    return x is not None and not math.isnan(x)


def collected(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def close(got, want):
    assert len(got) == len(want)
    for a, b in zip(got, sorted(want, key=str)):
        assert all(x == y or isinstance(x, float) and math.isclose(x, y, rel_tol=1e-9) for x, y in zip(a, b)), (a, b)


def test_coverage_counts_days_in_service(spark, tables, rows, listed):
    last = max(r["reading_date"] for r in rows)
    seen, want = {(r["station_id"], r["reading_date"]) for r in rows}, defaultdict(lambda: [0, 0])
    for s in listed:
        end, day = min(last, (s["decommissioned"] or dt.date.max) - DAY), s["commissioned"]
        while day <= end:
            found = want[s["station_id"], s["city"], day.year]
            found[0] += 1
            found[1] += (s["station_id"], day) in seen
            day += DAY
    close(collected(jobs.station_coverage(spark, tables)), [(*k, n, hit, hit / n) for k, (n, hit) in want.items()])


def test_register_check_finds_every_disagreement(spark, tables, rows, listed):
    days, entry = defaultdict(lambda: defaultdict(set)), {s["station_id"]: s for s in listed}
    for r in rows:
        if r["station_id"] is not None:
            days[r["station_id"]][r["reading_date"]].add(name(r["city"]))
    want = []
    for i in {*days, *entry}:
        s, own = entry.get(i), days.get(i, {})
        outside = sum(d < s["commissioned"] or d >= (s["decommissioned"] or dt.date.max) for d in own) if s else 0
        elsewhere = sum(any(c and name(s["city"]) and c != name(s["city"]) for c in own[d]) for d in own) if s else 0
        if not s or not own or outside or elsewhere:
            want.append((i, s is not None, len(own), min(own, default=None), max(own, default=None), outside, elsewhere))
    assert collected(jobs.station_register_check(spark, tables)) == sorted(want, key=str)


def city_days(rows, counts=lambda r: True):
    values = defaultdict(list)
    for r in rows:
        if r["city"] is not None and known(r["aqi"]) and counts(r):
            values[name(r["city"]), r["reading_date"]].append(round(r["aqi"] * 10_000))
    rint = lambda x: round(x * 100) / 100
    return {k: rint(sum(v) / 10_000 / len(v)) for k, v in values.items()}


def test_exposure_weighs_by_population(spark, tables, rows):
    cities, want = spark.read.parquet(f"{tables}/cities.parquet").collect(), defaultdict(lambda: [set(), 0, 0, 0.0])
    by_name = defaultdict(list)
    for (city, day), value in city_days(rows).items():
        by_name[city].append((day.year, value))
    for c in cities:
        for year, value in by_name[name(c.city)] if c.population is not None else ():
            found = want[c.state, year]
            found[0].add(c.city_id)
            found[1] += c.population
            found[2] += c.population * (value > 200)
            found[3] += c.population * value
    close(collected(jobs.population_exposure(spark, tables)), [(*k, len(ids), n, poor, total / n if n else None) for k, (ids, n, poor, total) in want.items()])


def test_episodes_close_when_the_air_clears(spark, tables, rows):
    days, want = defaultdict(dict), []
    for (city, day), value in city_days(rows, lambda r: (r["received_at"].date() - r["reading_date"]).days <= 7).items():
        days[city][day] = value
    for city, own in days.items():
        run = []
        for day in sorted(own):
            if own[day] > 200:
                run.append(day)
            elif run:
                want.append((city, run[0], run[-1], len(run), max(own[d] for d in run), day))
                run = []
        if run:
            want.append((city, run[0], run[-1], len(run), max(own[d] for d in run), None))
    assert collected(jobs.stream_pollution_episodes(spark, tables)) == sorted(want, key=str)


def test_alerts_match_plain_grouping(spark, tables, rows):
    want = {}
    for r in rows:
        if r["city"] is not None and known(r["aqi"]) and r["aqi"] > 200 and (r["received_at"].date() - r["reading_date"]).days <= 7:
            first, peak = want.get((r["city"], r["reading_date"]), (r["received_at"], r["aqi"]))
            want[r["city"], r["reading_date"]] = min(first, r["received_at"]), max(peak, r["aqi"])
    assert collected(jobs.stream_poor_air_alerts(spark, tables)) == sorted(((*k, *v) for k, v in want.items()), key=str)


def test_history_returns_any_past_moment(spark, tables, scratch):
    readings = spark.read.parquet(f"{tables}/readings.parquet")
    found = jobs.readings_history(spark, tables).cache()
    assert found.count() == readings.where("station_id is not null").select(*history.KEYS).distinct().count()
    for moment in ("2020-03-01 12:00:00", "2022-07-01 00:00:00", "2030-01-01 00:00:00"):
        then = found.where(f"received_at <= timestamp_ntz'{moment}' and (valid_to is null or valid_to > timestamp_ntz'{moment}')")
        keys = ["station_id", "reading_date", "received_at", "source_file"]
        assert then.select(*keys).exceptAll(latest_as_of(readings, moment).select(*keys)).isEmpty()
        assert then.count() == latest_as_of(readings, moment).count()


def test_history_closes_versions_and_takes_a_batch_once(spark, scratch):
    at = [dt.datetime(2024, 1, d) for d in range(1, 5)]
    row = lambda aqi, received, file="a": ("A", "2023-01-01", aqi, 1.0, 1, received, file)
    first, second = built(spark, [row(1.0, at[0]), row(3.0, at[2]), row(float("nan"), at[2]), row(9.0, at[2], "0")]), built(spark, [row(2.0, at[1])])
    for batch in (first, second, second, built(spark, []), first):
        found = history.update_history(spark, f"{scratch}/history", batch)
    assert [(r.aqi, r.version, r.valid_to) for r in found.orderBy("version").collect()] == [(1.0, 1, at[1]), (2.0, 2, at[2]), (3.0, 3, None)]


def test_level_shifts_are_dated(spark):
    data = []
    for month in range(24):
        for day in range(1, 12):
            date = f"{2020 + month // 12}-{month % 12 + 1:02}-{day:02}"
            level = 100.0 + day
            data += [("A", date, level, 1.0, s) for s in (1, 2, 3)] + [("a ", date, level * (2 if month >= 15 else 1), 1.0, 4)]
    from airpanel.operators.stations import station_level_shifts

    found = {r.station_id: r for r in station_level_shifts(built(spark, data)).collect()}
    shift = found[4]
    assert set(found) == {1, 2, 3, 4} and (shift.city, shift.shift_month) == ("a", dt.date(2021, 4, 1))
    assert math.isclose(shift.level_before, 1) and math.isclose(shift.change, 1)
