"""News jobs against reference SQL, plus made-up pages for markup edge cases."""

import pytest

from matchframe.operators import text
from matchframe.plans import news
from tests.compare import assert_same

CASES = [
    (news.extract_headlines, news.EXTRACT_HEADLINES_SQL),
    (news.extract_article_text, news.EXTRACT_ARTICLE_TEXT_SQL),
    (news.news_category, news.NEWS_CATEGORY_SQL),
    (news.player_mentions, news.PLAYER_MENTIONS_SQL),
    (news.recent_player_news, news.RECENT_PLAYER_NEWS_SQL),
    (news.news_sentiment, news.NEWS_SENTIMENT_SQL),
    (news.ingest_news_pages, news.INGEST_NEWS_PAGES_SQL),
    (news.team_news_feed, news.TEAM_NEWS_FEED_SQL),
    (news.news_before_match, news.NEWS_BEFORE_MATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference(spark, root, duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same(job(spark, odd_root), odd_duck, sql)


def _pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, source string, team_name string, url string, "
                                       "fetched_at timestamp_ntz, html string")


def test_markup_edge_cases(spark):
    import datetime
    t = datetime.datetime(2025, 1, 1)
    # made-up pages: entities, a script holding markup, an entry without a link, relative and absolute links
    listing = ('<html><script>var s = \'<div class="promo-stack"><a href="/x">fake</a></div>\';</script><body>'
               '<div class="promo-stack"><span>no link here</span></div>'
               '<div class="promo-stack other"><a href="/news/1"><b>Tom &amp; Jerry</b> sign</a><time>07 Jan</time></div>'
               '<div class="promo-stack"><a href="https://else.example/news/2"> Second </a></div></body></html>')
    article = ('<html><style>p{}</style><body><div class="story-body"><p>One <b>bold</b></p> <p>Two unclosed '
               '<p>&eacute;t&eacute;</p></div><article></article></body></html>')
    empty = '<html><body><section><p>not a container</p></section></body></html>'
    pages = _pages(spark, [(1, "wire", "A", "https://wire.example/search?q=A", t, listing),
                           (2, "wire", "A", "https://wire.example/news/9", t, article),
                           (3, "wire", "A", "https://wire.example/news/8", t, empty)])
    h = [r.asDict() for r in text.extract_headlines(pages).orderBy("position").collect()]
    assert [(r["position"], r["title"], r["link"], r["date_text"]) for r in h] == [
        (1, "Tom & Jerry sign", "https://wire.example/news/1", "07 Jan"),
        (2, "Second", "https://else.example/news/2", None)]
    bodies = {r["page_id"]: r["body"] for r in text.extract_article_text(pages).collect()}
    # an empty article element comes first in priority, so page 2 has no paragraph
    assert bodies == {2: None, 3: None}


def test_category_rules_and_case(spark):
    # made-up headlines, one per rule (the second shows a substring hit inside a word)
    df = spark.createDataFrame([("Club SIGN striker",), ("Southampton draw",), ("Goal of the month",),
                                ("New formation",), ("Weather report",)], "title string")
    got = [r[0] for r in df.select(text.news_category("title")).collect()]
    assert got == ["Transfer", "Injury", "Performance", "Tactical", "General"]


def test_sentiment_bounds_and_labels(spark, root):
    rows = news.news_sentiment(spark, root).collect()
    assert rows
    for r in rows:
        assert -1.0 <= r["sentiment"] <= 1.0
        want = "Positive" if r["sentiment"] > 0.1 else "Negative" if r["sentiment"] < -0.1 else "Neutral"
        assert r["sentiment_label"] == want


def test_team_news_feed_caps_per_source(spark, root):
    from pyspark.sql import functions as F
    feed = news.team_news_feed(spark, root)
    assert feed.groupBy("team_name", "source").count().agg(F.max("count")).first()[0] <= 5
    assert feed.count() > 0


def test_news_before_a_match_ends_at_kick_off_and_spans_a_week(spark):
    import datetime
    kickoff = datetime.datetime(2025, 1, 8, 15)
    ages = {"just before": datetime.timedelta(seconds=1), "a week": datetime.timedelta(days=7), "older": datetime.timedelta(days=7, seconds=1),
            "at kick-off": datetime.timedelta(0)}
    # made-up headlines: one for each age, and a copy of the first on another page with a differently written team name
    rows = [("wire", title, None, kickoff - age, "Ayr ") for title, age in ages.items()] + [("wire", "just before", None, kickoff - datetime.timedelta(days=2), " AYR")]
    headlines = spark.createDataFrame(rows, "source string, title string, link string, fetched_at timestamp_ntz, team_name string")
    fixtures = spark.createDataFrame([(1, kickoff, 7, 8), (2, kickoff, 7, 7), (3, None, 7, None)], "match_id long, kickoff timestamp_ntz, home_team_id long, away_team_id long")
    teams = spark.createDataFrame([(7, "ayr"), (8, "Bray")], "team_id long, team_name string")
    got = {(r["match_id"], r["team_id"]): (r["headlines"], r["general"], r["sentiment"]) for r in news.news_before(fixtures, teams, headlines).collect()}
    assert got == {(1, 7): (2, 2, 0.0), (1, 8): (0, 0, None), (2, 7): (2, 2, 0.0), (3, 7): (0, 0, None)}
