"""DuckDB SQL stating the fixture-feed match sets, used as an independent check.

The CTEs below restate, in plain SQL over the landed ``fixture_feed`` table,
what "stored" and "played" matches are; the reference SQL of each job starts
from them.  They are tests of the Spark jobs, not part of their execution.
"""

# The fixture object fields read from every fetched body, as a DuckDB JSON structure.
FIXTURE_JSON_STRUCTURE = (
    '{"response":[{"fixture":{"id":"BIGINT","date":"VARCHAR","venue":{"name":"VARCHAR","city":"VARCHAR"},'
    '"status":{"short":"VARCHAR"}},"league":{"id":"BIGINT","season":"INTEGER","round":"VARCHAR"},'
    '"teams":{"home":{"id":"BIGINT","name":"VARCHAR","logo":"VARCHAR"},'
    '"away":{"id":"BIGINT","name":"VARCHAR","logo":"VARCHAR"}},'
    '"goals":{"home":"INTEGER","away":"INTEGER"},"score":{"halftime":{"home":"INTEGER","away":"INTEGER"}}}]}'
)

# fixture_objects: every fixture object of every body, typed, with its fetch order.
# stored: latest FT object per fixture id; played: stored with both goals.
FIXTURE_CTES = f"""
fixture_raw AS (
  SELECT fetch_id, fetched_at, from_json(body, '{FIXTURE_JSON_STRUCTURE}').response AS r FROM fixture_feed
),
fixture_objects AS (
  SELECT fetch_id, fetched_at, i AS pos,
         r[i].fixture.id AS match_id,
         r[i].fixture.date AS date_text,
         CAST(substr(r[i].fixture.date, 1, 19) AS TIMESTAMP)
           - to_minutes((CASE WHEN substr(r[i].fixture.date, 20, 1) = '-' THEN -1 ELSE 1 END)
                        * (CAST(substr(r[i].fixture.date, 21, 2) AS INTEGER) * 60
                           + CAST(substr(r[i].fixture.date, 24, 2) AS INTEGER))) AS kickoff,
         CAST(substr(r[i].fixture.date, 1, 19) AS TIMESTAMP) AS fixture_date,
         CAST(substr(r[i].fixture.date, 1, 10) AS DATE) AS match_date,
         r[i].fixture.venue.name AS venue_name, r[i].fixture.venue.city AS venue_city,
         r[i].fixture.status.short AS match_status,
         r[i].league.id AS league_id, r[i].league.season AS season, r[i].league.round AS round,
         r[i].teams.home.id AS home_team_id, r[i].teams.home.name AS home_team_name,
         r[i].teams.home.logo AS home_team_logo,
         r[i].teams.away.id AS away_team_id, r[i].teams.away.name AS away_team_name,
         r[i].teams.away.logo AS away_team_logo,
         r[i].goals.home AS home_goals, r[i].goals.away AS away_goals,
         r[i].score.halftime.home AS home_halftime_goals, r[i].score.halftime.away AS away_halftime_goals
  FROM fixture_raw, LATERAL (SELECT unnest(generate_series(1, len(r))) AS i)
),
stored AS (
  SELECT * EXCLUDE (rn),
         CASE WHEN home_goals IS NULL OR away_goals IS NULL THEN NULL
              WHEN home_goals > away_goals THEN 'H' WHEN home_goals = away_goals THEN 'D' ELSE 'A' END AS outcome
  FROM (SELECT *, row_number() OVER (PARTITION BY match_id ORDER BY fetched_at DESC, fetch_id DESC, pos DESC) AS rn
        FROM fixture_objects WHERE match_status = 'FT')
  WHERE rn = 1
),
played AS (SELECT * FROM stored WHERE home_goals IS NOT NULL AND away_goals IS NOT NULL),
team_rows AS (
  SELECT match_id, league_id, season, kickoff, match_date, home_team_id AS team_id, away_team_id AS opponent_id,
         TRUE AS is_home, home_goals AS gf, away_goals AS ga FROM played
  UNION ALL
  SELECT match_id, league_id, season, kickoff, match_date, away_team_id, home_team_id,
         FALSE, away_goals, home_goals FROM played
),
team_pts AS (
  SELECT *, CASE WHEN gf > ga THEN 3 WHEN gf = ga THEN 1 ELSE 0 END AS pts FROM team_rows
)"""


def with_fixture_ctes(body: str) -> str:
    """Prefix a query with the fixture-feed CTEs; ``body`` may start with more CTEs (", x AS (...)")."""
    return "WITH " + FIXTURE_CTES.strip() + "\n" + body
