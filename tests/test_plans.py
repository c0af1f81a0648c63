"""Physical plans: the DataFrame jobs stay in the JVM (no Python UDF) and filters reach the scan."""

import pytest

from kiln.plans import  logs


def test_log_filters_reach_the_scan(spark, root):
    plan = logs.recent_predictions(spark, root)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(prediction_timestamp), IsNotNull(model_version)" in plan
    assert "TakeOrderedAndProject" in plan
