"""Form jobs against brute-force reference SQL on the sf0.01 and odd tables."""

import pytest

from matchframe.plans import form
from tests.compare import assert_same

CASES = [
    (form.rolling_form, form.ROLLING_FORM_SQL),
    (form.form_totals, form.FORM_TOTALS_SQL),
    (form.momentum, form.MOMENTUM_SQL),
    (form.multi_horizon_goals, form.MULTI_HORIZON_GOALS_SQL),
    (form.scoring_consistency, form.SCORING_CONSISTENCY_SQL),
    (form.weighted_form, form.WEIGHTED_FORM_SQL),
    (form.rest_and_points, form.REST_AND_POINTS_SQL),
    (form.venue_form, form.VENUE_FORM_SQL),
    (form.venue_balanced_form, form.VENUE_BALANCED_FORM_SQL),
    (form.head_to_head_report, form.HEAD_TO_HEAD_SQL),
    (form.features_cleaner, form.FEATURES_CLEANER_SQL),
    (form.last_n_matches, form.LAST_N_MATCHES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_form_matches_reference(spark, root, duck, job, sql):
    assert assert_same(job(spark, root), duck, sql) > 0


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_form_on_odd_rows(spark, odd_root, odd_duck, job, sql):
    assert_same(job(spark, odd_root), odd_duck, sql)


def test_side_without_team_id_has_no_history(spark):
    """A match side with no team id sees no earlier matches and is seen by no one."""
    import datetime
    from pyspark.sql import functions as F
    from matchframe.operators.history import team_history
    t = datetime.datetime(2024, 1, 1)
    # made-up played matches: team 1 three times, team 2 twice, two sides without an id
    rows = [(10, t, 1, 2, 1, 0), (11, t + datetime.timedelta(days=7), None, 1, 3, 1),
            (12, t + datetime.timedelta(days=14), 1, None, 2, 2), (13, t + datetime.timedelta(days=21), None, 2, 0, 0)]
    m = spark.createDataFrame(rows, "match_id long, kickoff timestamp, home_team_id long, away_team_id long, "
                                    "home_goals int, away_goals int")
    m = m.withColumns({"league_id": F.lit(1), "season": F.lit(2023), "match_date": F.to_date("kickoff")})
    h = {(r["match_id"], r["is_home"]): r for r in team_history(m).collect()}
    assert h[(11, True)]["n_all"] == 0 and h[(13, True)]["n_all"] == 0
    assert h[(12, True)]["n_all"] == 2 and h[(12, True)]["gf5"] == 1 + 1
    assert h[(13, False)]["n_all"] == 1
