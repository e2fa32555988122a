"""Small readings frames built inside tests."""

from __future__ import annotations

import datetime as dt

from airpanel.sources.tables import READINGS_SCHEMA

_T0 = dt.datetime(2024, 1, 1, 12, 0, 0)


def readings(spark, rows):
    """Rows of (city, 'yyyy-mm-dd', aqi[, pm25[, station_id[, received_at[, source_file]]]])."""
    full = []
    for r in rows:
        city, day, aqi = r[0], dt.date.fromisoformat(r[1]), r[2]
        pm25 = r[3] if len(r) > 3 else 10.0
        station = r[4] if len(r) > 4 else 1
        received = r[5] if len(r) > 5 else _T0
        source = r[6] if len(r) > 6 else "drop/a.csv"
        full.append((city, day, aqi, pm25, 20.0, 30.0, station, received, source, None))
    return spark.createDataFrame(full, READINGS_SCHEMA)


def monthly_rows(spark, rows):
    """Monthly frames from (city, year, month, avg_aqi[, days_poor])."""
    from airpanel.functions.bands import SEASONS

    def season(m):
        return next(name for name, ms in SEASONS.items() if m in ms)

    data = [(c, y, m, season(m), a, a, a, (r[4] if len(r) > 4 else 0), None, None) for r in rows for c, y, m, a in [r[:4]]]
    schema = (
        "city string, year bigint, month bigint, season string, avg_aqi double, max_aqi double, "
        "min_aqi double, days_poor bigint, avg_pm25 double, rolling_3m double"
    )
    return spark.createDataFrame(data, schema)


def annual_rows(spark, rows):
    """Annual frames from (city, year, annual_avg_aqi[, total_poor_days])."""
    data = [(r[0], r[1], r[2], r[3] if len(r) > 3 else 0) for r in rows]
    return spark.createDataFrame(data, "city string, year bigint, annual_avg_aqi double, total_poor_days bigint")
