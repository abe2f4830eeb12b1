import pytest

from tests.helpers import assert_same_rows, duck_rows, spark_rows
from tidewater.plans import streams as s

PAIRS = [
    (s.stream_enrich_refresh, s.STREAM_ENRICH_REFRESH_SQL),
    (s.stream_match_metrics, s.STREAM_MATCH_METRICS_SQL),
    (s.stream_hourly_sink, s.STREAM_HOURLY_SINK_SQL),
    (s.stream_resume, s.STREAM_RESUME_SQL),
    (s.stream_union, s.STREAM_UNION_SQL),
    (s.stream_files_ingest, s.STREAM_FILES_INGEST_SQL),
    (s.stream_cogroup, s.STREAM_COGROUP_SQL),
]


@pytest.mark.parametrize("job,sql", PAIRS, ids=[j.__name__ for j, _ in PAIRS])
def test_stream_results(spark, odd, duck_odd, job, sql):
    assert_same_rows(spark_rows(job(spark, odd)), duck_rows(duck_odd, sql))


def test_lookup_reloads_when_stale_or_empty(spark):
    from tidewater.streaming.lookup import RefreshingLookup

    now = [0.0]
    loads = []

    def loader():
        loads.append(now[0])
        rows = [] if len(loads) == 1 else [("US", "United States")]
        return spark.createDataFrame(rows, "code string, name string")

    lookup = RefreshingLookup(loader, max_age_s=10.0, clock=lambda: now[0])
    lookup.current()          # first load: empty
    now[0] = 1.0
    lookup.current()          # empty snapshot: reload
    now[0] = 5.0
    lookup.current()          # fresh: keep
    now[0] = 11.0
    lookup.current()          # 10 s old: reload
    assert loads == [0.0, 1.0, 11.0]
    assert lookup.rows == 1
