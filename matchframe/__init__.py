"""matchframe: football match analytics as composable Spark DataFrame jobs.

Landed season files, API feed payloads, news pages and a prediction ledger are
turned into point-in-time team features (form, head-to-head, league tables,
Elo ratings), reports, model inputs and settled prediction benchmarks.  Every
job is a function from DataFrames (or a table folder) to a DataFrame, so it
chains with ``DataFrame.transform`` and lets Catalyst plan the whole flow.
"""

__version__ = "0.1.0"
