"""The forecast and the customer segments against brute-force recomputation."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from martlet.plans import forecast
from martlet.plans.mart import SalesMart


@pytest.fixture(scope="module")
def mart(spark, small_dir):
    return SalesMart.from_sources(spark, small_dir)


def test_forecast_matches_numpy_fit(mart):
    ot = mart.order_totals.select(
        "territory_id", (F.year("order_date") * 12 + F.month("order_date") - 1).alias("m"),
        "subtotal", "tax_amount", "freight").toPandas()
    ot["sales"] = (ot.subtotal.astype(float) + ot.tax_amount.fillna(0).astype(float)
                   + ot.freight.fillna(0).astype(float))
    monthly = ot.groupby(["territory_id", "m"]).sales.sum()
    last = int(ot.m.max())
    expected = {}
    for tid, series in monthly.groupby(level=0):
        series = series.droplevel(0)
        months = np.arange(int(series.index.min()), last + 1)
        y = np.array([series.get(m, 0.0) for m in months])
        slope, intercept = np.polyfit(months, y, 1)
        resid = y - (intercept + slope * months)
        season = {k: resid[months % 12 == k].mean() for k in range(12) if (months % 12 == k).any()}
        for h in range(1, 7):
            m = last + h
            expected[(tid, m // 12, m % 12 + 1)] = max(
                0.0, intercept + slope * m + season.get(m % 12, 0.0))
    got = {(r.territory_id, r.year, r.month): r.forecast_sales
           for r in forecast.monthly_sales_forecast(mart).collect()}
    assert set(got) == set(expected)
    for k, v in expected.items():
        assert got[k] == pytest.approx(v, rel=1e-6, abs=1e-4)
