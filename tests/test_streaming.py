"""Streaming jobs: final state equals the batch jobs, whatever the arrival order and restarts."""

import os

import pytest
from pyspark.sql import functions as F

from matchframe.plans import news, store
from matchframe.sources.tables import read_table, table_path
from matchframe.streaming import fixture_results, headline_categories, live_standings
from matchframe.streaming.live_standings import league_tables
from matchframe.sources.fixture_feed import stored_matches
from tests.compare import assert_same


def _same(a, b):
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def _split_table(spark, root, name, out_root, parts, order_col, descending):
    """Land a table as several files so a stream sees it arrive in pieces, in the given order."""
    df = read_table(spark, root, name)
    bucket = F.ntile(parts).over(__import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(
        F.desc(order_col) if descending else F.asc(order_col)))
    tagged = df.withColumn("_b", bucket).cache()
    folder = table_path(out_root, name)
    for i in range(1, parts + 1):
        tagged.filter(F.col("_b") == i).drop("_b").coalesce(1).write.mode("append").parquet(folder)
    return folder


def _expected_results(spark, root):
    m = store.ingest_fixture_feed_job(spark, root)
    return m.select(*fixture_results.RESULT_COLUMNS)


def test_fixture_results_equal_batch_store(spark, root):
    _same(fixture_results.stream_fixture_results(spark, root), _expected_results(spark, root))


def test_fixture_results_late_arrivals_and_restart(spark, root, scratch_dir):
    # the newest fetches land first, so older fetches arrive late
    _split_table(spark, root, "fixture_feed", scratch_dir, 4, "fetched_at", descending=True)
    run_dir = os.path.join(scratch_dir, "run")
    q_store = fixture_results.start_fixture_results(spark, scratch_dir, run_dir, max_files_per_trigger=1)
    # a second start on the same checkpoint resumes and must change nothing
    fixture_results.start_fixture_results(spark, scratch_dir, run_dir, max_files_per_trigger=1)
    _same(q_store.latest(), _expected_results(spark, root))


def test_live_standings_equal_batch_tables(spark, root, scratch_dir):
    _split_table(spark, root, "fixture_feed", scratch_dir, 3, "fetched_at", descending=True)
    run_dir = os.path.join(scratch_dir, "run")
    tables = live_standings.start_live_standings(spark, scratch_dir, run_dir, max_files_per_trigger=1)
    expected = league_tables(stored_matches(read_table(spark, root, "fixture_feed")))
    _same(tables.latest(), expected)


def test_headline_categories_equal_batch_counts(spark, root, scratch_dir):
    _split_table(spark, root, "news_pages", scratch_dir, 3, "page_id", descending=True)
    run_dir = os.path.join(scratch_dir, "run")
    out = headline_categories.start_headline_categories(spark, scratch_dir, run_dir, max_files_per_trigger=1)
    headline_categories.start_headline_categories(spark, scratch_dir, run_dir, max_files_per_trigger=1)
    cat = news.news_category(spark, root).join(news.extract_headlines(spark, root), ["page_id", "position", "title"])
    expected = cat.groupBy("team_name", "category").agg(
        F.count(F.lit(1)).alias("headlines"), F.countDistinct("page_id").alias("pages"),
        F.max("fetched_at").alias("last_fetched"))
    _same(out.latest(), expected)


REF = [
    (fixture_results.stream_fixture_results, fixture_results.STREAM_FIXTURE_RESULTS_SQL),
    (live_standings.stream_live_standings, live_standings.STREAM_LIVE_STANDINGS_SQL),
    (headline_categories.stream_headline_categories, headline_categories.STREAM_HEADLINE_CATEGORIES_SQL),
]


@pytest.mark.parametrize("job,sql", REF, ids=[c[0].__name__ for c in REF])
def test_stream_matches_reference(spark, root, duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0


def test_current_standings_match_reference(spark, root, duck):
    from matchframe.plans.table import current_standings
    assert assert_same(current_standings(spark, root), duck, live_standings.STREAM_LIVE_STANDINGS_SQL) > 0
