"""Landing latency against a brute-force computation over the same rows."""

import duckdb

from roadmart.plans import catalog


def test_landing_latency_ranks(spark, small):
    got = {r["site_id"]: r for r in catalog.landing_latency(spark, small).collect()}
    source = catalog.load_source(spark, small).toPandas()
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    con.register("src", source)
    lags = con.execute("""
        SELECT site_id, (epoch_us(landed_at) - epoch_us(TRY_CAST(try_strptime(date_time, '%Y-%m-%d %H:%M:%S') AS TIMESTAMP))) / 3.6e9 AS lag
        FROM src WHERE regexp_full_match(date_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
          AND try_strptime(date_time, '%Y-%m-%d %H:%M:%S') IS NOT NULL""").fetchdf()
    assert set(got) == set(lags["site_id"])
    for site, group in lags.groupby("site_id"):
        values = sorted(group["lag"])
        n = len(values)
        row = got[site]
        assert row["readings"] == n
        for q, col in ((0.5, "median_lag_hours"), (0.95, "p95_lag_hours")):
            positions = [i + 1 for i, v in enumerate(values) if abs(v - row[col]) < 1e-9]
            assert positions and min(abs(p - q * n) for p in positions) <= max(1, 0.01 * n)
        late = sum(1 for v in values if v > 24)
        assert abs(float(row["late_share_percent"]) - 100 * late / n) <= 0.05 + 1e-9
