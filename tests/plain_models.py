"""Unoptimised NumPy reference implementations of the models, and a synthetic dataset builder."""

import numpy as np

from earlygame.operators.features import FeatureSet
from earlygame.sources.storage import checkpointed


def make_synthetic_dataset(
    spark, matches=240, picks=8, measures=3, folds=3, partitions=3, seed=1
):
    """Generate random examples with a known signal; return (feature set, features, labels, folds)."""
    rng = np.random.default_rng(seed)
    pick_flags = rng.random((matches, picks)) < 0.3
    values = rng.integers(0, 12, (matches, measures)) * 100.0
    x = np.hstack([pick_flags, values])
    signal = (
        1.5 * pick_flags[:, 0]
        + (values[:, :1].sum(axis=1) - 550 * bool(measures)) / 300
    )
    y = (signal + rng.logistic(size=matches) > 0).astype(int)
    fold_ids = np.arange(matches) % folds
    rows = [
        (i, int(y[i]), int(fold_ids[i]), np.flatnonzero(pick_flags[i]).tolist())
        + ([value or None for value in values[i].tolist()],)
        for i in range(matches)
    ]
    schema = (
        "match_id BIGINT, label INT, fold INT, picks ARRAY<INT>, measures ARRAY<DOUBLE>"
    )
    df = checkpointed(spark.createDataFrame(rows, schema).repartition(partitions))
    feature_names = tuple(f"pick_{i}" for i in range(picks)), tuple(
        f"size_{i}" for i in range(measures)
    )
    return FeatureSet(*feature_names, df), x, y, fold_ids


def sigmoid(logits):
    return (1 + np.tanh(logits / 2)) / 2


def add_intercept(x):
    return np.column_stack([np.ones(len(x)), x])


def fit_l2_logistic(x, y, c=1.0):
    """Fit L2-regularised logistic regression by damped Newton steps; return intercept and weights."""
    x = add_intercept(x)
    penalty = np.append(0, np.ones(x.shape[1] - 1)) / c
    weights = np.zeros(x.shape[1])
    for _ in range(70):
        p = sigmoid(x @ weights)
        hessian = (x.T * (p * (1 - p))) @ x + np.diag(penalty)
        weights -= np.linalg.solve(hessian, x.T @ (p - y) + penalty * weights) / 2
    return weights


def compute_l1_kkt_violation(x, y, weights, c):
    """Return the largest violation of the L1 objective's KKT conditions, relative to feature scale."""
    x = add_intercept(x)
    penalty = np.append(0, np.ones(x.shape[1] - 1)) / c
    gradient = x.T @ (sigmoid(x @ weights) - y)
    violation = np.where(
        weights != 0,
        abs(gradient + penalty * np.sign(weights)),
        abs(gradient) - penalty,
    )
    return (violation / np.maximum(abs(x).max(axis=0), 1)).max()


def fit_predict_tree(
    x, target, unseen, score_fn, leaf_value_fn, depth=np.inf, tried=None, rng=None
):
    """Fit a decision tree by exhaustive threshold search and return its predictions for `unseen`."""
    predictions = np.zeros(len(unseen))

    def split_node(train_idx, test_idx, remaining_depth):
        best_split = None
        feature_order = rng.permutation(x.shape[1]) if rng else range(x.shape[1])
        for num_tried, feature in enumerate(
            feature_order if remaining_depth and np.ptp(target[train_idx]) else []
        ):
            if tried and num_tried >= tried and best_split:
                break
            sorted_idx = train_idx[np.argsort(x[train_idx, feature])]
            splits = np.flatnonzero(np.diff(x[sorted_idx, feature]))
            if len(splits):
                left_sums = target[sorted_idx].cumsum()[splits]
                total = target[train_idx].sum()
                scores = score_fn(splits + 1, left_sums) + score_fn(
                    len(train_idx) - splits - 1, total - left_sums
                )
                split = splits[scores.argmax()]
                if not best_split or scores.max() > best_split[0]:
                    best_split = (
                        scores.max(),
                        feature,
                        x[sorted_idx[split : split + 2], feature].mean(),
                    )
        if not best_split:
            predictions[test_idx] = leaf_value_fn(train_idx)
            return
        _, feature, threshold = best_split
        for compare in (np.less_equal, np.greater):
            child_test_idx = test_idx[compare(unseen[test_idx, feature], threshold)]
            if len(child_test_idx):
                split_node(
                    train_idx[compare(x[train_idx, feature], threshold)],
                    child_test_idx,
                    remaining_depth - 1,
                )

    split_node(np.arange(len(x)), np.arange(len(unseen)), depth)
    return predictions


def forest_probabilities(x, y, unseen, trees, tried, seed=0):
    """Return the mean prediction of unpruned, entropy-split trees fitted on bootstrap samples."""
    rng = np.random.default_rng(seed)

    def negative_entropy(count, positives):
        return sum(
            n * np.log(np.maximum(n, 1) / count) for n in (positives, count - positives)
        )

    def predict_with_tree(bootstrap_idx):
        def positive_rate(leaf_idx):
            return y[bootstrap_idx[leaf_idx]].mean()

        sample = x[bootstrap_idx], y[bootstrap_idx]
        return fit_predict_tree(
            *sample, unseen, negative_entropy, positive_rate, np.inf, tried, rng
        )

    return np.mean(
        [predict_with_tree(rng.integers(0, len(x), len(x))) for _ in range(trees)],
        axis=0,
    )


def boosted_probabilities(x, y, unseen, trees, rate, depth):
    """Predict probabilities by gradient boosting with log loss and one Newton step per leaf."""
    x_all = np.vstack([x, unseen])
    logits = np.full(len(x_all), np.log(y.mean() / (1 - y.mean())))

    def newton_step(leaf_idx):
        p = sigmoid(logits[leaf_idx])
        return (y[leaf_idx] - p).sum() / max((p * (1 - p)).sum(), 1e-150)

    def explained_sum_of_squares(count, total):
        return total * total / count

    for _ in range(trees):
        residual = y - sigmoid(logits[: len(x)])
        logits += rate * fit_predict_tree(
            x, residual, x_all, explained_sum_of_squares, newton_step, depth
        )
    return sigmoid(logits[len(x) :])


def compute_hamming_distances(flags):
    """Return the pairwise Hamming distances between the rows of a binary matrix."""
    row_sums = flags.sum(axis=1)
    return (row_sums[:, None] + row_sums - 2 * flags @ flags.T).astype(int)


def mean_fold_accuracy(fold_ids, labels, predictions):
    return np.mean(
        [
            (labels == predictions)[fold_ids == fold].mean()
            for fold in np.unique(fold_ids)
        ]
    )
