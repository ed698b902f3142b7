"""The outcome model beside the bookmakers: the same matches judged by both."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchframe.operators.indexing import shared
from matchframe.operators.odds import SIDES, consensus_prices
from matchframe.plans import store
from matchframe.plans.matching import beside_feed
from matchframe.plans.models import PROBABILITIES, likeliest, walk_forward_backtest
from matchframe.sources import season_files as sf
from matchframe.sources.tables import read_table

PRICES = tuple(f"{side}_odds_avg" for side in SIDES)
MARKET_CHANCES = tuple(f"{side}_prob_norm" for side in SIDES)


def market_chances(spark: SparkSession, root: str, matches: DataFrame) -> DataFrame:
    """Consensus prices and margin-free probabilities of the stored ``matches`` that a fully priced file match meets.

    Where several file matches meet one stored match, the first by home and away name counts.
    """
    keys = ["match_date", "home_team", "away_team"]
    files = shared(consensus_prices(sf.kept_rows(read_table(spark, root, "season_rows")))
                   .select(*keys, "home_goals", "away_goals", *PRICES, *MARKET_CHANCES))
    met = beside_feed(spark, root, files, matches).where("home_team is not null and match_id is not null").select(*keys, "match_id")
    priced = files.dropna(subset=list(MARKET_CHANCES)).join(met, keys)
    return (priced.groupBy("match_id").agg(F.min_by(F.struct(*PRICES, *MARKET_CHANCES), F.struct("home_team", "away_team")).alias("m"))
            .select("match_id", "m.*"))


def compare_with_market(predictions: DataFrame, market: DataFrame, seasons: DataFrame) -> DataFrame:
    """Per season and predictor: accuracy, Brier score, log loss and return on equal stakes, over the matches that both predict.

    ``predictions`` are rows of the walk-forward backtest, ``market`` those of ``market_chances``, ``seasons`` holds match_id and season.
    """
    def predictor(name, predicted, chances):
        return F.struct(F.lit(name).alias("predictor"), predicted.alias("predicted"), F.array(*chances).alias("p"))

    both = F.array(predictor("model", F.col("predicted"), PROBABILITIES), predictor("market", likeliest(MARKET_CHANCES), MARKET_CHANCES))
    rows = (predictions.join(market, "match_id").join(seasons.select("match_id", "season"), "match_id")
            .select("season", "actual", F.array(*PRICES).alias("prices"), F.inline(both)))
    outcomes = F.array(*[F.lit(o) for o in "HDA"])
    happened = F.get("p", F.array_position(outcomes, F.col("actual")) - 1)
    right = F.col("predicted") == F.col("actual")
    misses = [F.pow(F.get("p", F.lit(i)) - (F.col("actual") == o).cast("double"), F.lit(2.0)) for i, o in enumerate("HDA")]
    won = F.when(right, F.get("prices", F.array_position(outcomes, F.col("predicted")) - 1)).otherwise(0.0)
    return (rows.groupBy("season", "predictor")
            .agg(F.count(F.lit(1)).alias("matches"), F.count_if(right).alias("correct"), F.avg(right.cast("double")).alias("accuracy"),
                 F.avg(misses[0] + misses[1] + misses[2]).alias("brier"), F.avg(-F.log(F.greatest(happened, F.lit(1e-15)))).alias("log_loss"),
                 (F.avg(won) - 1).alias("return_rate")))


def model_against_market(spark: SparkSession, root: str) -> DataFrame:
    """The backtested outcome model beside the bookmakers' prices on the same matches, season by season."""
    matches = shared(store.ingest_fixture_feed_job(spark, root))
    return compare_with_market(walk_forward_backtest(spark, root), market_chances(spark, root, matches), matches)
