"""The volume model on held-out, later readings."""

from roadmart.operators import forecast
from roadmart.plans import catalog


def test_forecast_explains_held_out_volume(spark, medium):
    holdout = catalog.volume_forecast(spark, medium)
    fact = catalog.fact(spark, medium)
    rows = holdout.count()
    assert 0.15 * fact.count() <= rows <= 0.25 * fact.count()
    latest_train = fact.join(holdout.select("observation_id"), "observation_id", "left_anti") \
        .agg({"observed_at": "max"}).first()[0]
    assert holdout.agg({"observed_at": "min"}).first()[0] >= latest_train
    s = forecast.score(holdout).first()
    assert s["rows"] == rows
    assert s["r2"] > 0.5
    assert s["rmse"] < 1.1 * s["baseline_rmse"]
