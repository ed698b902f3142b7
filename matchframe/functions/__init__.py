"""Column expressions shared by matchframe jobs (built-in Spark functions only)."""

from matchframe.functions.football import (
    outcome_letter, outcome_numeric, points, season_of_date, whole_number, day_first_date,
    goal_range, clip_round_goals,
)
