"""News page jobs: headline and article extraction, keyword categories and lexicon sentiment.

Everything is column expressions over the page table (regular expressions,
higher-order array functions, map lookups), so extraction runs inside Spark's
JVM with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.functions.html import class_attr, element_text, href_of, resolve_link, without_scripts

LISTING_MARK = "/search?q="
ARTICLE_MARK = "/news/"
MAX_HEADLINES = 10

# Listing markup of each news source: the entry element, the headline link inside it (tag and
# content as groups 1 and 2) and the date element (content as group 1), or None.
SOURCE_RULES = {
    "wire": (rf"(?is)<div\b[^>]*{class_attr('promo-stack')}[^>]*>.*?</div\s*>",
             r"(?is)(<a\b[^>]*>)(.*?)</a\s*>",
             r"(?is)<time\b[^>]*>(.*?)</time\s*>"),
    "daily": (rf"(?is)<div\b[^>]*{class_attr('feed-list__item')}[^>]*>.*?</div\s*>",
              rf"(?is)(<a\b[^>]*{class_attr('feed-list__link')}[^>]*>)(.*?)</a\s*>",
              rf"(?is)<span\b[^>]*{class_attr('feed-list__stamp')}[^>]*>(.*?)</span\s*>"),
    "hub": (rf"(?is)<a\b[^>]*{class_attr('tile__title')}[^>]*>.*?</a\s*>",
            r"(?is)(<a\b[^>]*>)(.*?)</a\s*>",
            None),
}


def _entries(clean, rule):
    entry_pat, link_pat, date_pat = rule

    def parse(e):
        return F.struct(
            F.regexp_extract(e, link_pat, 1).alias("tag"),
            F.regexp_extract(e, link_pat, 2).alias("content"),
            (F.regexp_extract(e, date_pat, 1) if date_pat else F.lit(None).cast("string")).alias("date"),
            F.when(F.lit(date_pat is not None), e.rlike(date_pat or "^$")).alias("has_date"),
            e.rlike(link_pat).alias("has_link"),
        )

    return F.transform(F.regexp_extract_all(clean, F.lit(entry_pat), 0), parse)


def headline_arrays(pages: DataFrame, max_headlines: int = MAX_HEADLINES) -> DataFrame:
    """Listing pages with their first headline entries as an array column ``headlines``
    (title, link, date_text), in document order; one row per page, no shuffle."""
    listing = pages.filter(F.col("url").contains(LISTING_MARK))
    clean = without_scripts("html")
    by_source = None
    for source, rule in SOURCE_RULES.items():
        expr = _entries(clean, rule)
        by_source = (F.when(F.col("source") == source, expr) if by_source is None
                     else by_source.when(F.col("source") == source, expr))
    kept = F.slice(F.filter(by_source, lambda s: s["has_link"]), 1, max_headlines)
    url = F.col("url")
    items = F.transform(kept, lambda e: F.struct(
        element_text(e["content"]).alias("title"),
        resolve_link(href_of(e["tag"]), url).alias("link"),
        F.when(e["has_date"], element_text(e["date"])).alias("date_text")))
    return listing.select("page_id", "source", "team_name", "url", "fetched_at", items.alias("headlines"))


def extract_headlines(pages: DataFrame, max_headlines: int = MAX_HEADLINES) -> DataFrame:
    """First headline entries of every listing page by its source's markup rule."""
    rows = headline_arrays(pages, max_headlines).select(
        "page_id", "source", "team_name", "fetched_at", F.posexplode("headlines").alias("p", "h"))
    return rows.select("page_id", (F.col("p") + 1).cast("int").alias("position"), "source", "team_name",
                       "h.title", "h.link", "h.date_text", "fetched_at")


ARTICLE_CONTAINER = r"(?is)<article\b[^>]*>(.*?)(?:</article\s*>|\z)"
DIV_CONTAINER = r"""(?s)<div\b[^>]*\bclass\s*=\s*["'][^"']*(?:article|content|story)[^"']*["'][^>]*>(.*?)(?:</div\s*>|\z)"""
HAS_ARTICLE = r"(?is)<article\b"
HAS_DIV = r"""(?s)<div\b[^>]*\bclass\s*=\s*["'][^"']*(?:article|content|story)"""


def extract_article_text(pages: DataFrame) -> DataFrame:
    """Body text of every article page: its main container's paragraphs joined by single spaces."""
    articles = pages.filter(F.col("url").contains(ARTICLE_MARK))
    clean = without_scripts("html")
    content = (F.when(clean.rlike(HAS_ARTICLE), F.regexp_extract(clean, ARTICLE_CONTAINER, 1))
               .when(clean.rlike(HAS_DIV), F.regexp_extract(clean, DIV_CONTAINER, 1)))
    pieces = F.split(content, r"(?i)<p\b[^>]*>")
    paragraphs = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    texts = F.transform(paragraphs, lambda x: element_text(F.regexp_replace(x, r"(?is)</p\s*>.*", "")))
    texts = F.filter(texts, lambda t: t != "")
    body = F.when(F.size(texts) > 0, F.array_join(texts, " "))
    return articles.select("page_id", "team_name", "url", body.alias("body"))


# Headline categories, tested in this order on the lower-cased title as plain substrings.
CATEGORY_KEYWORDS = (
    ("Transfer", ("transfer", "sign", "signing", "deal", "move", "join")),
    ("Injury", ("injury", "injured", "fitness", "doubt", "out", "ruled out", "sidelined")),
    ("Performance", ("goal", "assist", "performance", "rating", "star", "hero")),
    ("Tactical", ("tactical", "formation", "strategy", "lineup")),
)


def news_category(title) -> F.Column:
    """First category whose keyword occurs in the lower-cased title, else General."""
    t = F.lower(F.col(title) if isinstance(title, str) else title)
    expr = None
    for name, words in CATEGORY_KEYWORDS:
        cond = None
        for w in words:
            c = t.contains(w)
            cond = c if cond is None else (cond | c)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr.otherwise("General")


# A small polarity lexicon for football headlines: word -> polarity in [-1, 1].
SENTIMENT_LEXICON = {
    "win": 0.6, "wins": 0.6, "won": 0.6, "victory": 0.7, "superb": 0.9, "brilliant": 0.9, "great": 0.8,
    "thriller": 0.5, "stunning": 0.7, "hero": 0.7, "star": 0.5, "boost": 0.5, "record": 0.3, "unbeaten": 0.6,
    "complete": 0.2, "signing": 0.2, "scores": 0.4, "twice": 0.2, "again": 0.1, "back": 0.2, "return": 0.3,
    "fit": 0.4, "praise": 0.6, "best": 0.9, "happy": 0.8, "strong": 0.5, "new": 0.1,
    "defeat": -0.6, "loss": -0.6, "lose": -0.6, "lost": -0.5, "dismal": -0.8, "crisis": -0.8, "deepens": -0.3,
    "injury": -0.5, "injured": -0.6, "ruled": -0.2, "sidelined": -0.6, "doubt": -0.4, "miss": -0.4,
    "suffer": -0.6, "blow": -0.6, "poor": -0.7, "worst": -1.0, "sacked": -0.8, "ban": -0.5, "banned": -0.5,
    "late": -0.1, "fears": -0.5, "fourth": -0.1,
}


def sentiment_score(text) -> F.Column:
    """Mean polarity of the lexicon words in the text, rounded to 4 places; 0 with none."""
    t = F.col(text) if isinstance(text, str) else text
    lex = F.create_map(*[x for k, v in SENTIMENT_LEXICON.items() for x in (F.lit(k), F.lit(v))])
    tokens = F.split(F.lower(F.coalesce(t, F.lit(""))), r"[^\p{L}\p{N}']+")
    scores = F.filter(F.transform(tokens, lambda w: F.try_element_at(lex, w)), lambda s: s.isNotNull())
    total = F.aggregate(scores, F.lit(0.0), lambda acc, s: acc + s)
    return F.round(F.when(F.size(scores) > 0, total / F.size(scores)).otherwise(F.lit(0.0)), 4)


def sentiment_label(score) -> F.Column:
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s > 0.1, "Positive").when(s < -0.1, "Negative").otherwise("Neutral")
