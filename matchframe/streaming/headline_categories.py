"""Running headline counts per team and category from a stream of news pages.

Each page row is self-contained: its headlines are extracted and classified
with column expressions and reduced inside the row to one (category, count)
pair per category.  The stateful aggregate per (team, category) then only
sums counts, counts contributing pages and keeps the latest fetch, so its
state is one small row per (team, category).  The state is checkpointed: a
restart never counts a page twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.text import headline_arrays, news_category
from matchframe.streaming.sink import VersionedTable, new_run_dir, read_table_stream, run_available


def page_category_counts(pages: DataFrame) -> DataFrame:
    """Per listing page and category: the number of its headlines (row-local, stream-safe)."""
    cats = F.transform(F.col("headlines"), lambda h: news_category(h["title"]))
    pairs = F.transform(F.array_distinct(cats), lambda c: F.struct(
        c.alias("category"), F.size(F.filter(cats, lambda x: x == c)).cast("long").alias("n")))
    rows = headline_arrays(pages).select("page_id", "team_name", "fetched_at", F.explode(pairs).alias("c"))
    return rows.select("page_id", "team_name", "fetched_at", "c.category", "c.n")


def category_totals(counts: DataFrame) -> DataFrame:
    return counts.groupBy("team_name", "category").agg(
        F.sum("n").alias("headlines"), F.count(F.lit(1)).alias("pages"), F.max("fetched_at").alias("last_fetched"))


def start_headline_categories(spark: SparkSession, root: str, run_dir: str, max_files_per_trigger=None):
    out = VersionedTable(spark, f"{run_dir}/categories", ["team_name", "category"])
    totals = category_totals(page_category_counts(read_table_stream(spark, root, "news_pages",
                                                                     max_files_per_trigger)))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        out.replace_keys(batch, batch_id)

    run_available(totals.writeStream.outputMode("update").foreachBatch(upsert), f"{run_dir}/checkpoint")
    return out


def stream_headline_categories(spark: SparkSession, root: str) -> DataFrame:
    """Headline counts per team and category after streaming every news page."""
    run_dir = new_run_dir(spark, "headline_categories")
    return start_headline_categories(spark, root, run_dir).latest()


def _reference_sql() -> str:
    from matchframe.plans.news import EXTRACT_HEADLINES_SQL, _category_sql
    return f"""
WITH h AS ({EXTRACT_HEADLINES_SQL})
SELECT team_name, {_category_sql('title')} AS category, count(*) AS headlines, count(DISTINCT page_id) AS pages,
  max(fetched_at) AS last_fetched
FROM h GROUP BY team_name, {_category_sql('title')}"""


# Final counts of the stream, stated in DuckDB SQL over all news pages.
STREAM_HEADLINE_CATEGORIES_SQL = _reference_sql()
