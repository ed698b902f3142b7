"""Scalar football expressions: outcomes, points, seasons and lenient parsing.

All are plain Column expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def outcome_letter(home_goals, away_goals) -> Column:
    """'H', 'D' or 'A' from the two scores; null when either score is null."""
    h, a = _col(home_goals), _col(away_goals)
    return (F.when(h.isNull() | a.isNull(), F.lit(None).cast("string"))
            .when(h > a, "H").when(h == a, "D").otherwise("A"))


def outcome_numeric(outcome) -> Column:
    """Store code of an outcome letter: D=0, H=1, A=2."""
    o = _col(outcome)
    return F.when(o == "D", 0).when(o == "H", 1).when(o == "A", 2).cast("int")


def points(goals_for, goals_against) -> Column:
    """League points of one side: 3 for a win, 1 for a draw, 0 for a loss."""
    gf, ga = _col(goals_for), _col(goals_against)
    return F.when(gf > ga, 3).when(gf == ga, 1).otherwise(0)


def season_of_date(date) -> Column:
    """Season start year: the date's year from August on, else the year before."""
    d = _col(date)
    return F.when(F.month(d) >= 8, F.year(d)).otherwise(F.year(d) - 1).cast("int")


def whole_number(text) -> Column:
    """A whole number >= 0 written as digits with an optional '.0', else null."""
    t = _col(text)
    return F.when(t.rlike(r"^[0-9]+(\.0)?\z"),
                  F.regexp_extract(t, r"^([0-9]+)", 1).try_cast("int"))


def day_first_date(text) -> Column:
    """Parse dd/MM/yyyy, or dd/MM/yy meaning 20yy; any other text gives null."""
    t = _col(text)
    four = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"), t)
    two = F.when(t.rlike(r"^[0-9]{2}/[0-9]{2}/[0-9]{2}\z"),
                 F.concat(F.substring(t, 1, 6), F.lit("20"), F.substring(t, 7, 2)))
    return F.try_to_date(F.coalesce(four, two), "dd/MM/yyyy")


def goal_range(total_goals) -> Column:
    """Goal band of a match total: '0-1', '2-3' or '4+'."""
    t = _col(total_goals)
    return F.when(t <= 1, "0-1").when(t <= 3, "2-3").when(t.isNotNull(), "4+")


def clip_round_goals(raw) -> Column:
    """Raw model goals clipped below at 0 and rounded half to even, as an int."""
    r = _col(raw)
    return F.when(r.isNotNull(), F.bround(F.greatest(r, F.lit(0.0)), 0).cast("int"))
