"""Fair betting odds computed from the first minute of a match."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlygame.game import SAMPLE_INTERVAL_SECONDS
from earlygame.models import evaluation, logistic
from earlygame.models.calibration import Calibration
from earlygame.operators.features import feature_set
from earlygame.operators.splits import FOLDS, SEED, with_split
from earlygame.sources.logs import MatchLogs
from earlygame.sources.storage import checkpointed, resolve_output_folder, materialize


def price_first_minute_wagers(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoff: int = SAMPLE_INTERVAL_SECONDS,
    folds: int = FOLDS,
    seed: int = SEED,
) -> DataFrame:
    """Compute each match's calibrated first-minute win probability and fair odds for each side.

    To avoid label leakage, training matches get their out-of-fold probability, and only those are
    used to fit the calibration. Holdout and undecided matches are scored by a model trained on all
    folds. Odds are decimal (the payout on a winning stake of 1) and null for a side with zero
    probability. Writes `odds`, plus the `model` and `calibration` needed to price new matches.
    """
    logs = MatchLogs(spark, data_dir)
    output_path = resolve_output_folder(spark, output_dir, "wagers")
    wealth = feature_set(logs, "features_wealth", cutoff).transform(checkpointed)
    examples, _ = evaluation.deal(wealth, folds, seed)
    oof_predictions = checkpointed(
        logistic.out_of_fold(examples, [logistic.RIDGE], folds)
    )
    model = logistic.fit(examples)
    calibration = Calibration.fit(oof_predictions)
    model.save(spark, f"{output_path}/model")
    calibration.save(spark, f"{output_path}/calibration")

    scored = with_split(model.predict(wealth), seed=seed)
    out_of_sample = scored.where("label IS NULL OR split = 'test'")
    odds = calibration.apply(
        oof_predictions.unionByName(out_of_sample, allowMissingColumns=True)
    ).select(
        "match_id",
        "label",
        "fold",
        "probability",
        "calibrated",
        F.try_divide(F.lit(1), "calibrated").alias("radiant_odds"),
        F.try_divide(F.lit(1), 1 - F.col("calibrated")).alias("dire_odds"),
    )
    return materialize(odds, f"{output_path}/odds")
