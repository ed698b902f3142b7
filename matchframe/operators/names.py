"""Entity resolution of team names onto the canonical team dimension.

Exact matches (ignoring case) are an equi-join.  The remaining names are
scored against every canonical name with the gestalt ratio 2M/T (M: characters
in the longest common block, earliest on ties, plus those found recursively
left and right of it), the best score winning and ties going to the smaller
team id.  Both lists are cut into blocks of bounded size, and every pair of
blocks is a piece of work for some task.  It yields each name's best match in
the block, starting at its own length and ending where the length alone rules
out a better score; the best of those is the result of a full comparison.
"""

from __future__ import annotations

import difflib

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchframe.operators.indexing import shared

FUZZY_THRESHOLD = 0.6
TEAM_BLOCK = 8192   # canonical names compared at a time, about
NAME_BLOCK = 512    # source names compared with them, at most about


def by_length(candidates) -> dict:
    """Candidates (team_id, team_name) grouped by the length of their name."""
    groups: dict = {}
    for team in candidates:
        groups.setdefault(len(team[1]), []).append(team)
    return groups


def best_match(name: str, groups: dict) -> tuple:
    """(team_id, team_name, score) of the best gestalt ratio, ties to the smaller id; ``groups`` comes from ``by_length``.

    A ratio is at most 2 * shorter / (both lengths).  Names are taken from the nearest length on, and the
    search ends where this bound falls below the best score so far.
    """
    best = (None, None, -1.0)
    sm = difflib.SequenceMatcher(None, autojunk=False)
    sm.set_seq2(name)  # the matcher keeps what it learns about its second text
    own = len(name)
    bounds = sorted(((2.0 * min(own, n) / (own + n) if own + n else 1.0, n) for n in groups), reverse=True)
    for bound, n in bounds:
        if bound < best[2]:
            break
        for team_id, team_name in groups[n]:
            sm.set_seq1(team_name)
            if sm.quick_ratio() < best[2]:
                continue
            # the longest common block depends on the order of the texts, which is name first
            r = difflib.SequenceMatcher(None, name, team_name, autojunk=False).ratio()
            if r > best[2] or r == best[2] and team_id < best[0]:
                best = (team_id, team_name, r)
    return best


def resolve_names(sources: DataFrame, teams: DataFrame, threshold: float = FUZZY_THRESHOLD) -> DataFrame:
    """Map each distinct ``source_name`` onto (team_id, team_name, score, method).

    ``teams`` holds team_id and team_name (trimmed here).  Methods: exact (case-insensitive equality,
    smallest id), fuzzy (best ratio >= threshold), unmatched (ids null, best score kept).
    """
    names = sources.select("source_name").distinct()
    canon = teams.select("team_id", F.regexp_replace("team_name", r"^\s+|\s+$", "").alias("team_name"))
    exact = (names.join(canon, F.lower(names["source_name"]) == F.lower(canon["team_name"]))
             .groupBy("source_name").agg(F.min_by(F.struct("team_id", "team_name"), "team_id").alias("t"))
             .select("source_name", "t.team_id", "t.team_name", F.lit(1.0).alias("score"),
                     F.lit("exact").alias("method")))
    rest = shared(names.join(exact.select("source_name"), "source_name", "left_anti"))
    best = _best_matches(rest, canon).groupBy("source_name").agg(
        F.min(F.struct((-F.col("score")).alias("distance"), "team_id", "team_name")).alias("t"))
    score = -F.col("t.distance")
    fuzzy = best.select("source_name", *[F.when(score >= threshold, F.col(f"t.{c}")).alias(c) for c in ("team_id", "team_name")],
                        score.alias("score"), F.when(score >= threshold, "fuzzy").otherwise("unmatched").alias("method"))
    return exact.unionByName(fuzzy)


def _best_matches(names: DataFrame, canon: DataFrame) -> DataFrame:
    """Best match of every name in every block of canonical names: source_name, team_id, team_name, score."""
    tasks = int(names.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    team_blocks = 1 + canon.count() // TEAM_BLOCK
    name_blocks = max(1 + names.count() // NAME_BLOCK, 4 * tasks)
    teams = (canon.where("team_id is not null and team_name is not null")
             .groupBy(F.pmod(F.xxhash64("team_id", "team_name"), F.lit(team_blocks)).alias("team_block"))
             .agg(F.array_sort(F.collect_list(F.struct(F.col("team_id").cast("long").alias("team_id"), "team_name"))).alias("teams")))
    pieces = (names.groupBy(F.pmod(F.xxhash64("source_name"), F.lit(name_blocks)).alias("name_block"))
              .agg(F.collect_list("source_name").alias("names"))
              .withColumn("team_block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(team_blocks - 1).cast("long"))))
              .join(teams, "team_block", "left")
              .repartition(max(tasks, name_blocks * team_blocks // 64), "name_block", "team_block"))

    def score(batches):
        for batch in batches:
            for some, teams in zip(batch.column("names"), batch.column("teams")):
                candidates = by_length((t["team_id"], t["team_name"]) for t in teams.as_py() or [])
                found = [(name, *best_match(name, candidates)) for name in some.as_py()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in zip(zip(*found), (pa.string(), pa.int64(), pa.string(), pa.float64()))],
                    ["source_name", "team_id", "team_name", "score"])

    return pieces.select("names", "teams").mapInArrow(score, "source_name string, team_id long, team_name string, score double")


def apply_aliases(df: DataFrame, column: str, aliases: DataFrame) -> DataFrame:
    """Replace whole names in ``column`` that appear in an alias table (alias, name); others pass through.

    The alias table may have any size; Spark picks the join by what it measures.
    """
    lookup = aliases.select(F.col("alias").alias("_alias"), F.col("name").alias("_name")).dropDuplicates(["_alias"])
    j = df.join(lookup, df[column] == F.col("_alias"), "left")
    return j.withColumn(column, F.coalesce(F.col("_name"), F.col(column))).drop("_alias", "_name")
