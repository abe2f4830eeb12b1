import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from tidewater.plans import dictionaries as d
from tidewater.plans import goods as g
from tidewater.plans import seeds as s

SQL_PAIRS = [
    (g.price_pairs, g.PRICE_PAIRS_SQL),
    (g.cheap_even_goods, g.CHEAP_EVEN_GOODS_SQL),
    (g.names_containing, g.NAMES_CONTAINING_SQL),
    (g.name_lines, g.NAME_LINES_SQL),
    (g.ids_by_last_digit, g.IDS_BY_LAST_DIGIT_SQL),
    (g.price_sum_by_serial, g.PRICE_SUM_BY_SERIAL_SQL),
    (g.top_priced_goods, g.TOP_PRICED_GOODS_SQL),
    (s.seed_join, s.SEED_JOIN_SQL),
    (s.seeds_with_queue, s.SEEDS_WITH_QUEUE_SQL),
    (s.priorities_per_digest, s.PRIORITIES_PER_DIGEST_SQL),
    (s.daily_max_priority_sum, s.DAILY_MAX_PRIORITY_SUM_SQL),
    (s.daily_priority_fold, s.DAILY_PRIORITY_FOLD_SQL),
    (s.queued_union, s.QUEUED_UNION_SQL),
    (s.queued_by_both, s.QUEUED_BY_BOTH_SQL),
    (s.queued_only_from_sitemaps, s.QUEUED_ONLY_FROM_SITEMAPS_SQL),
    (s.priority_total_while_writing, s.PRIORITY_TOTAL_SQL),
    (s.crawl_plan, s.CRAWL_PLAN_SQL),
    (d.load_dictionary, d.LOAD_DICTIONARY_SQL),
    (d.names_folded_by_initial, d.NAMES_FOLDED_BY_INITIAL_SQL),
]
IDS = [j.__name__ for j, _ in SQL_PAIRS]


@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=IDS)
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(duck_odd, sql))


@pytest.mark.parametrize("job,sql", SQL_PAIRS, ids=IDS)
def test_matches_sql_at_scale(spark, sf001, duck001, job, sql):
    assert_same_rows(spark_rows(job(spark, sf001)), duck_rows(duck001, sql))


def test_bucketed_tables_join_without_a_shuffle(spark, odd, tmp_path):
    from tidewater.sources.catalog import create_database

    create_database(spark, "crawl_test", str(tmp_path))
    seeds, entries = s.save_crawl_tables(spark, odd, "crawl_test", buckets=8)
    joined = seeds.hint("merge").join(entries, "digest")
    assert joined.count() > 0
    assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
