import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from tidewater.plans import installs as p

SQL_PAIRS = [
    (p.top_packages_per_country, p.TOP_PACKAGES_PER_COUNTRY_SQL),
    (p.top_packages_per_code, p.TOP_PACKAGES_PER_CODE_SQL),
    (p.enrich_installs, p.ENRICH_INSTALLS_SQL),
    (p.enrich_metrics, p.ENRICH_METRICS_SQL),
    (p.lookup_country_names, p.LOOKUP_COUNTRY_NAMES_SQL),
    (p.devices_per_country, p.DEVICES_PER_COUNTRY_SQL),
    (p.device_first_last_country, p.DEVICE_FIRST_LAST_COUNTRY_SQL),
    (p.count_device_groups, p.COUNT_DEVICE_GROUPS_SQL),
    (p.distinct_device_categories, p.DISTINCT_DEVICE_CATEGORIES_SQL),
    (p.installs_per_country, p.INSTALLS_PER_COUNTRY_SQL),
    (p.normalize_country, p.NORMALIZE_COUNTRY_SQL),
    (p.empty_counts, p.EMPTY_COUNTS_SQL),
    (p.type_mean_by_category, p.TYPE_MEAN_BY_CATEGORY_SQL),
    (p.hourly_installs, p.HOURLY_INSTALLS_SQL),
    (p.package_templates, p.PACKAGE_TEMPLATES_SQL),
    (p.select_alias, p.SELECT_ALIAS_SQL),
    (p.country_messages, p.COUNTRY_MESSAGES_SQL),
]


@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=[j.__name__ for j, _ in SQL_PAIRS])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(duck_odd, sql))


@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=[j.__name__ for j, _ in SQL_PAIRS])
def test_matches_sql_at_scale(spark, sf001, duck001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck001, sql))
