"""News jobs over fetched pages: headlines, article text, categories, sentiment, team feeds, mentions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchframe.operators import text
from matchframe.plans.feed_sql import with_fixture_ctes
from matchframe.plans.fixtures import BOTH_FEEDS, all_fixtures
from matchframe.sources.feeds import PLAYER_BODY_SCHEMA
from matchframe.sources.fixture_feed import latest_states
from matchframe.sources.tables import read_table


def _pages(spark, root):
    return read_table(spark, root, "news_pages")


def extract_headlines(spark: SparkSession, root: str) -> DataFrame:
    """The first ten headline entries of every listing page: title, absolute link, date text."""
    return text.extract_headlines(_pages(spark, root))


def extract_article_text(spark: SparkSession, root: str) -> DataFrame:
    """Body text of every article page, or null without a container or paragraph."""
    return text.extract_article_text(_pages(spark, root))


def news_category(spark: SparkSession, root: str) -> DataFrame:
    """Every extracted headline classified Transfer, Injury, Performance, Tactical or General."""
    h = text.extract_headlines(_pages(spark, root))
    return h.select("page_id", "position", "title", text.news_category("title").alias("category"))


def news_sentiment(spark: SparkSession, root: str) -> DataFrame:
    """Every headline's lexicon polarity in [-1, 1] and its Positive / Negative / Neutral label."""
    h = text.extract_headlines(_pages(spark, root))
    s = h.select("page_id", "position", "title", text.sentiment_score("title").alias("sentiment"))
    return s.withColumn("sentiment_label", text.sentiment_label("sentiment"))


def team_news(pages: DataFrame) -> DataFrame:
    """The team news table: every headline with team, source, link, date, sentiment, category."""
    h = text.extract_headlines(pages)
    return h.select(
        "team_name", "source", "page_id", "position", "title", "link", "date_text",
        text.sentiment_score("title").alias("sentiment"), text.news_category("title").alias("category"),
        F.col("fetched_at").alias("scraped_at"),
    ).withColumn("sentiment_label", text.sentiment_label("sentiment"))


def ingest_news_pages(spark: SparkSession, root: str) -> DataFrame:
    """Fetched pages turned into the team news table (an injury view is ``injury_news``)."""
    return team_news(_pages(spark, root))


def injury_news(news: DataFrame) -> DataFrame:
    """The injury-only view of a team news table."""
    return news.filter(F.col("category") == "Injury")


def team_news_feed(spark: SparkSession, root: str, per_source: int = 5) -> DataFrame:
    """Per team, up to five latest headlines from each source with sentiment, category and scrape time.

    The per-(team, source) top-k is a ranking window that Spark limits on each
    partition before the shuffle, so a heavily covered team does not move all
    of its headlines.
    """
    news = team_news(_pages(spark, root))
    w = Window.partitionBy("team_name", "source").orderBy(F.desc("scraped_at"), F.desc("page_id"), F.asc("position"))
    top = news.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= per_source)
    return top.select("team_name", "source", F.col("rank").cast("int"), "title", "link", "date_text", "sentiment",
                      "sentiment_label", "category", (F.col("category") == "Injury").alias("is_injury"), "scraped_at")


def team_players(spark: SparkSession, root: str) -> DataFrame:
    """Distinct (team, player id, player name) from each player body's first statistics entry."""
    b = read_table(spark, root, "player_feed").select(
        F.explode(F.from_json("body", PLAYER_BODY_SCHEMA).getField("response")).alias("r"))
    return b.select(F.get(F.col("r.statistics"), 0)["team"]["id"].alias("team_id"),
                    F.col("r.player.id").alias("player_id"), F.col("r.player.name").alias("player_name")
                    ).filter(F.col("team_id").isNotNull()).distinct()


def player_mentions(spark: SparkSession, root: str) -> DataFrame:
    """Headlines on a team's pages whose title contains one of that team's players' names (any case).

    Headlines join their team's squad on team id (a squad-sized group), then
    the name test runs on each candidate pair.
    """
    h = text.extract_headlines(_pages(spark, root))
    teams = read_table(spark, root, "teams").select("team_id", "team_name")
    ht = h.join(teams, "team_name")
    players = team_players(spark, root)
    j = ht.join(players, "team_id")
    hit = F.lower("title").contains(F.lower("player_name"))
    return j.filter(hit).select("page_id", "position", "player_id", "player_name", "title", "fetched_at")


def recent_player_news(spark: SparkSession, root: str, days: int = 7) -> DataFrame:
    """Per player, the mentions of the seven days before the latest fetch, newest first."""
    m = player_mentions(spark, root)
    as_of = _pages(spark, root).agg(F.max("fetched_at").alias("as_of"))
    recent = m.crossJoin(F.broadcast(as_of)).filter(
        F.col("fetched_at") >= F.col("as_of") - F.expr(f"INTERVAL {days} DAYS"))
    w = Window.partitionBy("player_id").orderBy(F.desc("fetched_at"), F.desc("page_id"), F.asc("position"))
    return recent.select("player_id", F.row_number().over(w).cast("int").alias("rank"), "page_id", "position",
                         "title", "fetched_at")


CATEGORIES = ("Transfer", "Injury", "Performance", "Tactical", "General")


def news_before(fixtures: DataFrame, teams: DataFrame, headlines: DataFrame) -> DataFrame:
    """What was written about each side of a fixture in the seven days before kick-off.

    ``fixtures`` holds match_id, kickoff and both team ids, ``teams`` the name searched for, ``headlines`` the extracted entries.
    A headline seen on several pages counts once.  Sides without news keep a row of zeros without a sentiment.

    Fixtures and headlines meet by team and calendar week, a headline standing in its own week and the next one, so a
    team that fills the news is compared week by week and not over its whole history.
    """
    def week(time):
        return F.floor(F.datediff(F.to_date(time), F.lit("1970-01-01").cast("date")) / 7)

    def name(column):
        return F.lower(F.regexp_replace(column, r"^\s+|\s+$", ""))

    sides = fixtures.select("match_id", F.col("kickoff").cast("timestamp_ntz").alias("kickoff"),
                            F.explode(F.array_distinct(F.array_compact(F.array("home_team_id", "away_team_id")))).alias("team_id"))
    named = sides.join(teams.select("team_id", name("team_name").alias("name")), "team_id").withColumn("week", week("kickoff"))
    pages = headlines.select("source", "title", "link", "fetched_at", name("team_name").alias("name"),
                             F.explode(F.array(week("fetched_at"), week("fetched_at") + 1)).alias("week"))
    recent = (F.col("fetched_at") < F.col("kickoff")) & (F.col("fetched_at") >= F.col("kickoff") - F.expr("INTERVAL 7 DAYS"))
    once = named.join(pages, ["name", "week"]).where(recent).select("match_id", "team_id", "source", "title", "link").distinct()
    scored = once.select("match_id", "team_id", text.news_category("title").alias("category"), text.sentiment_score("title").alias("score"))
    counts = scored.groupBy("match_id", "team_id").agg(
        F.count(F.lit(1)).alias("headlines"), *[F.count_if(F.col("category") == c).alias(c.lower()) for c in CATEGORIES], F.avg("score").alias("sentiment"))
    found = sides.select("match_id", "team_id").join(counts, ["match_id", "team_id"], "left")
    return found.select("match_id", "team_id", *[F.coalesce(c, F.lit(0)).cast("int").alias(c) for c in ("headlines", *map(str.lower, CATEGORIES))], "sentiment")


def news_before_match(spark: SparkSession, root: str) -> DataFrame:
    """News of each side in the week before every fixture, played or not: how much, on what and in what tone."""
    fixtures = latest_states(all_fixtures(spark, root), ("kickoff", "home_team_id", "away_team_id"))
    return news_before(fixtures, read_table(spark, root, "teams"), text.extract_headlines(_pages(spark, root)))


# --- Reference SQL (DuckDB, RE2 regular expressions) -------------------------------------------

_UNESCAPE = ("replace(replace(replace(replace(replace(replace({x}, '&lt;', '<'), '&gt;', '>'), '&quot;', '\"'), "
             "'&#39;', ''''), '&nbsp;', chr(160)), '&amp;', '&')")


def _text(x):
    stripped = f"regexp_replace({x}, '<[^>]*>', '', 'g')"
    return f"regexp_replace({_UNESCAPE.format(x=stripped)}, '^\\s+|\\s+$', '', 'g')"


def _cls(token):
    return f"""class\\s*=\\s*["'](?:[^"']*\\s)?{token}(?:\\s[^"']*)?["']"""


_CLEAN = r"""regexp_replace(html, '(?is)<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>', ' ', 'g')"""
_HREF = r"""regexp_extract({t}, '(?is)\bhref\s*=\s*["'']([^"'']*)["'']', 1)"""


def _sql_quote(s):
    return s.replace("'", "''")


_WIRE_ENTRY = f"(?is)<div\\b[^>]*{_cls('promo-stack')}[^>]*>.*?</div\\s*>"
_DAILY_ENTRY = f"(?is)<div\\b[^>]*{_cls('feed-list__item')}[^>]*>.*?</div\\s*>"
_HUB_ENTRY = f"(?is)<a\\b[^>]*{_cls('tile__title')}[^>]*>.*?</a\\s*>"
_ANY_A = r"(?is)(<a\b[^>]*>)(.*?)</a\s*>"
_DAILY_A = f"(?is)(<a\\b[^>]*{_cls('feed-list__link')}[^>]*>)(.*?)</a\\s*>"
_TIME = r"(?is)<time\b[^>]*>(.*?)</time\s*>"
_STAMP = f"(?is)<span\\b[^>]*{_cls('feed-list__stamp')}[^>]*>(.*?)</span\\s*>"

EXTRACT_HEADLINES_SQL = f"""
WITH pages AS (
  SELECT *, {_CLEAN} AS clean FROM news_pages WHERE contains(url, '/search?q=')
),
entries AS (
  SELECT page_id, source, team_name, url, fetched_at,
    CASE source WHEN 'wire' THEN regexp_extract_all(clean, '{_sql_quote(_WIRE_ENTRY)}')
                WHEN 'daily' THEN regexp_extract_all(clean, '{_sql_quote(_DAILY_ENTRY)}')
                WHEN 'hub' THEN regexp_extract_all(clean, '{_sql_quote(_HUB_ENTRY)}') END AS es
  FROM pages
),
flat AS (
  SELECT page_id, source, team_name, url, fetched_at, i, es[i] AS e
  FROM entries, LATERAL (SELECT unnest(generate_series(1, len(es))) AS i)
),
parsed AS (
  SELECT *,
    CASE WHEN source = 'daily' THEN regexp_matches(e, '{_sql_quote(_DAILY_A)}') ELSE regexp_matches(e, '{_sql_quote(_ANY_A)}') END AS has_a,
    CASE WHEN source = 'daily' THEN regexp_extract(e, '{_sql_quote(_DAILY_A)}', 1) ELSE regexp_extract(e, '{_sql_quote(_ANY_A)}', 1) END AS tag,
    CASE WHEN source = 'daily' THEN regexp_extract(e, '{_sql_quote(_DAILY_A)}', 2) ELSE regexp_extract(e, '{_sql_quote(_ANY_A)}', 2) END AS content,
    CASE WHEN source = 'wire' AND regexp_matches(e, '{_sql_quote(_TIME)}') THEN regexp_extract(e, '{_sql_quote(_TIME)}', 1)
         WHEN source = 'daily' AND regexp_matches(e, '{_sql_quote(_STAMP)}') THEN regexp_extract(e, '{_sql_quote(_STAMP)}', 1) END AS d
  FROM flat
),
kept AS (SELECT *, row_number() OVER (PARTITION BY page_id ORDER BY i) AS position FROM parsed WHERE has_a),
linked AS (
  SELECT *, {_HREF.format(t='tag')} AS href,
    regexp_extract(url, '^([A-Za-z][A-Za-z0-9+.-]*)://', 1) AS scheme, regexp_extract(url, '^[A-Za-z][A-Za-z0-9+.-]*://([^/?#:]*)', 1) AS host
  FROM kept WHERE position <= 10
)
SELECT page_id, CAST(position AS INTEGER) AS position, source, team_name, {_text('content')} AS title,
  CASE WHEN regexp_matches(href, '^[A-Za-z][A-Za-z0-9+.-]*:') THEN href
       WHEN starts_with(href, '//') THEN scheme || ':' || href
       WHEN starts_with(href, '/') THEN scheme || '://' || host || href
       ELSE scheme || '://' || host || '/' || href END AS link,
  CASE WHEN d IS NOT NULL THEN {_text('d')} END AS date_text, fetched_at
FROM linked"""

_ARTICLE = r"(?is)<article\b[^>]*>(.*?)(?:</article\s*>|$)"
_DIV = r"""(?s)<div\b[^>]*\bclass\s*=\s*["'][^"']*(?:article|content|story)[^"']*["'][^>]*>(.*?)(?:</div\s*>|$)"""

EXTRACT_ARTICLE_TEXT_SQL = f"""
WITH pages AS (SELECT page_id, team_name, url, {_CLEAN} AS clean FROM news_pages WHERE contains(url, '/news/')),
c AS (
  SELECT *, CASE WHEN regexp_matches(clean, '(?is)<article\\b') THEN regexp_extract(clean, '{_sql_quote(_ARTICLE)}', 1)
                 WHEN regexp_matches(clean, '{_sql_quote(r'''(?s)<div\b[^>]*\bclass\s*=\s*["'][^"']*(?:article|content|story)''')}')
                   THEN regexp_extract(clean, '{_sql_quote(_DIV)}', 1) END AS content
  FROM pages
),
ps AS (
  SELECT page_id, team_name, url, string_split_regex(content, '(?i)<p\\b[^>]*>') AS pieces FROM c
),
t AS (
  SELECT page_id, team_name, url,
    list_filter(list_transform(list_slice(pieces, 2, len(pieces)),
                               lambda x: {_text("regexp_replace(x, '(?is)</p\\s*>.*', '')")}), lambda y: y <> '') AS texts
  FROM ps
)
SELECT page_id, team_name, url, CASE WHEN len(texts) > 0 THEN array_to_string(texts, ' ') END AS body FROM t"""


def _category_sql(col):
    parts = []
    for name, words in text.CATEGORY_KEYWORDS:
        cond = " OR ".join(f"contains(lower({col}), '{w}')" for w in words)
        parts.append(f"WHEN {cond} THEN '{name}'")
    return "CASE " + " ".join(parts) + " ELSE 'General' END"


NEWS_CATEGORY_SQL = f"""
WITH h AS ({EXTRACT_HEADLINES_SQL})
SELECT page_id, position, title, {_category_sql('title')} AS category FROM h"""

_PLAYER_JSON = '{"response":[{"player":{"id":"BIGINT","name":"VARCHAR"},"statistics":[{"team":{"id":"BIGINT"}}]}]}'

PLAYER_MENTIONS_SQL = f"""
WITH h AS ({EXTRACT_HEADLINES_SQL}),
pl AS (
  SELECT DISTINCT r.statistics[1].team.id AS team_id, r.player.id AS player_id, r.player.name AS player_name
  FROM (SELECT unnest(from_json(body, '{_PLAYER_JSON}').response) AS r FROM player_feed)
  WHERE r.statistics[1].team.id IS NOT NULL
)
SELECT h.page_id, h.position, pl.player_id, pl.player_name, h.title, h.fetched_at
FROM h JOIN teams t ON t.team_name = h.team_name JOIN pl ON pl.team_id = t.team_id
WHERE contains(lower(h.title), lower(pl.player_name))"""

RECENT_PLAYER_NEWS_SQL = f"""
WITH m AS ({PLAYER_MENTIONS_SQL}),
r AS (SELECT * FROM m WHERE fetched_at >= (SELECT max(fetched_at) FROM news_pages) - INTERVAL 7 DAY)
SELECT player_id, CAST(row_number() OVER (PARTITION BY player_id ORDER BY fetched_at DESC, page_id DESC, position) AS INTEGER) AS rank,
  page_id, position, title, fetched_at
FROM r"""


def injury_news_feed(spark: SparkSession, root: str) -> DataFrame:
    """The injury-only view of the team news table."""
    return injury_news(team_news(_pages(spark, root)))


_LEXICON_VALUES = ", ".join(f"('{w}', {v})" for w, v in text.SENTIMENT_LEXICON.items())

# headlines with their lexicon sentiment (mean polarity of lexicon words, 4 places) and category
_SCORED = f"""
WITH h AS ({EXTRACT_HEADLINES_SQL}),
lex AS (SELECT * FROM (VALUES {_LEXICON_VALUES}) v(word, score)),
tok AS (
  SELECT page_id, position, unnest(string_split_regex(lower(coalesce(title, '')), '[^\\p{{L}}\\p{{N}}'']+')) AS word
  FROM h
),
s AS (
  SELECT t.page_id, t.position, round(avg(l.score), 4) AS sentiment
  FROM tok t JOIN lex l ON l.word = t.word GROUP BY t.page_id, t.position
),
scored AS (
  SELECT h.*, coalesce(s.sentiment, 0.0) AS sentiment, {_category_sql('h.title')} AS category
  FROM h LEFT JOIN s ON s.page_id = h.page_id AND s.position = h.position
)"""


def _label(col):
    return f"CASE WHEN {col} > 0.1 THEN 'Positive' WHEN {col} < -0.1 THEN 'Negative' ELSE 'Neutral' END"


NEWS_SENTIMENT_SQL = _SCORED + f"""
SELECT page_id, position, title, sentiment, {_label('sentiment')} AS sentiment_label FROM scored"""

INGEST_NEWS_PAGES_SQL = _SCORED + f"""
SELECT team_name, source, page_id, position, title, link, date_text, sentiment, category, fetched_at AS scraped_at,
  {_label('sentiment')} AS sentiment_label
FROM scored"""

TEAM_NEWS_FEED_SQL = _SCORED + f""",
r AS (SELECT *, row_number() OVER (PARTITION BY team_name, source ORDER BY fetched_at DESC, page_id DESC, position) AS rnk
      FROM scored)
SELECT team_name, source, CAST(rnk AS INTEGER) AS rank, title, link, date_text, sentiment, {_label('sentiment')} AS sentiment_label,
  category, category = 'Injury' AS is_injury, fetched_at AS scraped_at
FROM r WHERE rnk <= 5"""

# News of each side before every fixture: each side is compared with all headlines of its team.
NEWS_BEFORE_MATCH_SQL = with_fixture_ctes(f""",
latest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn FROM fixture_objects) WHERE rn = 1
),
sides AS (
  SELECT match_id, kickoff, home_team_id AS team_id FROM latest WHERE home_team_id IS NOT NULL
  UNION SELECT match_id, kickoff, away_team_id FROM latest WHERE away_team_id IS NOT NULL
),
scored_headlines AS ({_SCORED} SELECT * FROM scored),
found AS (
  SELECT DISTINCT s.match_id, s.team_id, h.source, h.title, h.link, h.category, h.sentiment
  FROM sides s JOIN teams t ON t.team_id = s.team_id
  JOIN scored_headlines h ON lower(regexp_replace(h.team_name, '^\\s+|\\s+$', '', 'g')) = lower(regexp_replace(t.team_name, '^\\s+|\\s+$', '', 'g'))
    AND h.fetched_at < s.kickoff AND h.fetched_at >= s.kickoff - INTERVAL 7 DAY
)
SELECT s.match_id, s.team_id, CAST(count(f.match_id) AS INTEGER) AS headlines,
  {", ".join(f"CAST(count(*) FILTER (WHERE f.category = '{c}') AS INTEGER) AS {c.lower()}" for c in CATEGORIES)}, avg(f.sentiment) AS sentiment
FROM sides s LEFT JOIN found f ON f.match_id = s.match_id AND f.team_id = s.team_id GROUP BY s.match_id, s.team_id""").replace(
    "FROM fixture_feed", BOTH_FEEDS, 1)
