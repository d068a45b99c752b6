"""Train/test splits and cross-validation folds are balanced, random and reproducible."""

import pandas as pd
import pytest

from earlygame.models import evaluation
from earlygame.operators.features import FeatureSet
from earlygame.operators.splits import SEED, with_folds, with_split
from earlygame.plans import studies


@pytest.fixture(scope="module")
def matches(spark):
    return spark.range(50_003).selectExpr(
        "id * 5 AS match_id", "int(id % 3 = 0) AS label"
    )


def table(df) -> pd.DataFrame:
    return df.toPandas().sort_values("match_id", ignore_index=True)


def with_training_folds(matches, folds=10, seed=SEED):
    """Assign folds the way the studies do; holdout matches get a null fold."""
    training_set, holdout_df = evaluation.deal(FeatureSet((), (), matches), folds, seed)
    return training_set.rows.unionByName(holdout_df, allowMissingColumns=True)


def test_holdout_is_20_percent_regardless_of_label_or_id(matches):
    split = table(with_split(matches))
    for subset in (split, split[split.label == 1], split[:25_000], split[25_000:]):
        assert (
            abs((subset.split == "test").sum() - len(subset) / 5)
            <= 2 * len(subset) ** 0.5
        )


@pytest.mark.parametrize("deal", [with_folds, with_training_folds])
def test_folds_are_stratified_and_shuffled(matches, deal):
    assignments = table(deal(matches, 8)).dropna()
    sizes = pd.crosstab(assignments.fold, assignments.label, margins=True)[:-1]
    assert len(sizes) == 8 and (sizes.max() - sizes.min()).max() <= 1
    step_frequencies = (
        assignments[assignments.label == 1].fold.diff() % 8
    ).value_counts(normalize=True)
    assert step_frequencies.to_numpy() == pytest.approx(1 / 8, abs=0.02)


def test_fold_assignment_depends_on_seed_not_partitioning(matches):
    assignments = table(with_training_folds(matches))
    assert assignments.equals(table(with_training_folds(matches.repartition(7))))
    assert not assignments.equals(table(with_training_folds(matches, seed=1)))


def test_jobs_return_exactly_the_labeled_matches(spark, logs_of):
    outcomes = enumerate([True, False, None, True])
    logs_dir = logs_of(
        match_results=[{"match_id": i, "radiant_win": won} for i, won in outcomes]
    )
    for job in (studies.split_matches, studies.stratified_folds):
        assert sorted(row[:2] for row in job(spark, logs_dir).collect()) == [
            (0, 1),
            (1, 0),
            (3, 1),
        ]
    assert table(studies.stratified_folds(spark, logs_dir)).fold.nunique() == 3
