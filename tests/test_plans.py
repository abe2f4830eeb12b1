"""Physical-plan checks: the plans the jobs are designed to produce."""

import pytest

from tidewater.plans import cells, devices, goods, installs, people, topics

PYTHON_OPS = ("ArrowEvalPython", "BatchEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_json_is_parsed_without_python(spark, odd):
    plan = plan_of(people.json_scan(spark, odd))
    assert not any(op in plan for op in PYTHON_OPS), plan


@pytest.mark.parametrize("job", [installs.top_packages_per_country, installs.lookup_country_names,
                                 installs.enrich_metrics, topics.unread_records],
                         ids=lambda j: j.__name__)
def test_lookup_sides_are_broadcast(spark, odd, job):
    plan = plan_of(job(spark, odd))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_most_devices_are_sent_once_to_count_their_moves(spark, odd):
    plan = plan_of(devices.country_moves(spark, odd))
    assert plan[plan.index("Union"):plan.index("LeftAnti")].count("Exchange ") == 1


def test_profiles_join_devices_where_they_were_counted(spark, odd):
    plan = plan_of(devices.device_profiles(spark, odd))
    assert "SortMergeJoin" in plan and plan.count("Exchange ") == 3, plan


def test_top_n_is_limited_before_the_shuffle(spark, odd):
    plan = plan_of(installs.top_packages_per_code(spark, odd))
    assert "WindowGroupLimit" in plan
    assert "TakeOrderedAndProject" in plan_of(goods.top_priced_goods(spark, odd))


def test_scans_read_only_needed_columns(spark, odd):
    plan = plan_of(installs.installs_per_country(spark, odd))
    schemas = [line for line in plan.splitlines() if "ReadSchema" in line]
    assert schemas and all("struct<country:string>" in s for s in schemas)
