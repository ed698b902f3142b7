"""Filter captures with dated domain lists, as the lists stood when each page was fetched.

A list is a log of dated entries that add a domain or take it off again.  Each entry holds from its date to
the domain's next entry, which makes validity intervals.  A capture is looked up under its host and all
parent domains, and the entry that held at its fetch time decides.

Intervals are cut at month ends, so captures and intervals meet in an equality join on (domain, month).  A
domain that changes for years never meets all its captures at once, and a host with a third of all captures
is spread over its months; within a month, Spark splits what is still too large.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#]*@)?([^/?#:@]+)"


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without a closing dot; null if it has none."""
    host = F.rtrim(F.lower(F.regexp_extract(url, HOST, 1)), F.lit("."))
    return F.when(host != "", host)


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (domain, category, since, until) in which a domain is listed; ``until`` is exclusive and may be null.

    ``entries`` has domain, listed_at, action (``add`` or ``remove``) and category.  Of several entries of a
    domain at one time, a removal wins, then the greatest category.  Entries without domain or date are void.
    """
    valid = entries.where(F.col("domain").isNotNull() & F.col("listed_at").isNotNull()).select(
        F.rtrim(F.lower("domain"), F.lit(".")).alias("domain"), F.col("listed_at").alias("since"), "action", "category")
    one = valid.groupBy("domain", "since").agg(F.max(F.struct((F.col("action") == "remove").alias("removed"), "category")).alias("e"))
    following = F.lead("since").over(Window.partitionBy("domain").orderBy("since"))
    return one.withColumn("until", following).where(~F.coalesce(F.col("e.removed"), F.lit(False))).select(
        "domain", F.col("e.category").alias("category"), "since", "until")


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched_at: str = "fetched_at") -> DataFrame:
    """``captures`` with listed_domain, listed_category, listed_since and blocked.

    The most specific listed domain decides.  Captures without a host or fetch time are not blocked.  All rows
    and columns of ``captures`` stay; one that is named like an added column is replaced.
    """
    added = ["listed_domain", "listed_category", "listed_since", "blocked"]
    row = F.struct(*[F.col(c) for c in captures.columns if c not in added])
    keyed = captures.select(row.alias("row"), host_of(F.col(url)).alias("host"), F.col(fetched_at).alias("at"))
    # the verdict depends on host and time alone
    asked = keyed.where("host is not null and at is not null").select("host", "at").distinct()
    span = asked.agg(F.min("at"), F.max("at")).first()  # two values
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    lookups = asked.select("host", "at", F.trunc("at", "month").alias("month"), F.explode(parents).alias("domain"))
    intervals = validity_intervals(entries)
    first, last = F.greatest("since", F.lit(span[0])), F.least(F.coalesce("until", F.lit(span[1])), F.lit(span[1]))
    monthly = intervals.where(first <= last).select(
        "domain", "category", "since", "until",
        F.explode(F.sequence(F.trunc(first, "month"), F.trunc(last, "month"), F.expr("interval 1 month"))).alias("month"))
    held = (lookups.join(monthly, ["domain", "month"])
            .where((F.col("since") <= F.col("at")) & (F.col("until").isNull() | (F.col("at") < F.col("until")))))
    verdicts = held.groupBy("host", "at").agg(F.max(F.struct(F.length("domain"), "domain", "category", "since")).alias("v"))
    return keyed.join(verdicts, ["host", "at"], "left").select(
        "row.*", F.col("v.domain").alias("listed_domain"), F.col("v.category").alias("listed_category"),
        F.col("v.since").alias("listed_since"), F.col("v").isNotNull().alias("blocked"))
