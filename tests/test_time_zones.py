"""Wall-clock reports give the same answer whatever the session time zone."""

from __future__ import annotations

import pytest

from pluvio.plans import climate, quality, temperature
from tests.helpers import assert_matches_sql


@pytest.mark.parametrize("run,sql", [
    (quality.run_observation_gaps, quality.OBSERVATION_GAPS_SQL),
    (quality.run_neighbor_temperature_check, quality.NEIGHBOR_TEMPERATURE_CHECK_SQL),
    (climate.run_peak_rainfall_by_duration, climate.PEAK_RAINFALL_BY_DURATION_SQL),
    (temperature.run_daily_temperature_report, temperature.DAILY_TEMPERATURE_REPORT_SQL),
])
def test_daylight_saving_zone(spark, sf0001, run, sql):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        df = run(spark, sf0001)
        rows = df.toPandas()
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert_matches_sql(spark.createDataFrame(rows, df.schema), sf0001, sql)
