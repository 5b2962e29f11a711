"""Plan checks over every batch job: no Python evaluation, no cartesian products, pruned scans."""

import inspect
import re

import pytest

from roomwise.plans import jobs

# Jobs that run Spark actions while building their result (fitting, writing a store).
EAGER = {"train_occupancy_model", "compact_minute_store"}
NAMES = sorted(n for n, f in inspect.getmembers(jobs, inspect.isfunction)
               if f.__module__ == jobs.__name__ and not n.startswith("_") and n not in {"trained_model"} | EAGER)


@pytest.mark.parametrize("name", NAMES)
def test_plan_is_jvm_only_and_pruned(spark, sf0001, name):
    plan = getattr(jobs, name)(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    for node in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert node not in plan, node
    for schema in re.findall(r"ReadSchema: struct<([^>]*)>", plan):
        # message scans never read the unused key column
        assert "key:binary" not in schema


def test_history_page_limits_each_site_before_the_shuffle(spark, sf0001):
    plan = jobs.history_page(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_recent_window_limits_each_room_before_the_shuffle(spark, sf0001):
    plan = jobs.recent_light_window(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan
