"""Risk that a promised order line arrives late: a logistic regression fitted by sums over all training rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dcflow.functions.stats import join_one_row, rank_sum_test
from dcflow.operators.model import RidgeModel, add_interactions, is_train, line_features, modeling_sample, unfitted
from dcflow.sources.sinks import materialize

PENALTY = 1.0
# Newton steps, and the step length at which the fit has converged.
MOST_STEPS = 50
CONVERGED = 1e-9


def late_sample(lines: DataFrame) -> DataFrame:
    """Delivered lines with a promise: model features, ``late`` (0 or 1) and ``train``."""
    sample = add_interactions(modeling_sample(lines).where("promise_days is not null"))
    late = (F.col("hours_to_delivery") > 24 * F.col("promise_days")).cast("long")
    return sample.withColumns({"late": late, "train": is_train()})


def newton_sums(rows: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log loss, gradient and curvature over all ``rows`` (``x`` features, ``y`` target) at given weights, the intercept first."""
    m = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((m + 1, m))
        loss = 0.0
        for batch in batches:
            x = batch.column("x").flatten().to_numpy().reshape(batch.num_rows, m - 1)
            x = np.hstack([np.ones((len(x), 1)), x])
            y, score = batch.column("y").to_numpy(), x @ weights
            p = 1 / (1 + np.exp(-score))
            loss += float((np.logaddexp(0, score) - y * score).sum())
            total[0] += (p - y) @ x
            total[1:] += (x * (p * (1 - p))[:, None]).T @ x
        yield pa.RecordBatch.from_pydict({"i": np.arange(total.size + 1), "value": np.append(total.ravel(), loss)})

    sums = rows.mapInArrow(add, "i long, value double").groupBy("i").agg(F.sum("value")).orderBy("i").collect()
    values = np.array([v for _, v in sums]) if sums else np.zeros((m + 1) * m + 1)
    total = values[:-1].reshape(m + 1, m)
    return float(values[-1]), total[0], total[1:]


def fit(sample: DataFrame, penalty: float = PENALTY) -> RidgeModel:
    """Minimize log loss plus half the squared coefficients, the intercept left free, by Newton steps.

    Every step is one pass that returns sums as large as the feature list. A
    step that does not lower the loss is halved.
    """
    train = sample.where("train")
    model = unfitted(train, "late")
    rows = materialize(train.select(F.array(*model.design_columns()).alias("x"), F.col("late").cast("double").alias("y")))
    weights = np.zeros(1 + len(model.coefficients()))
    ridge = penalty * np.append(0.0, np.ones(len(weights) - 1))
    loss, gradient, curvature = newton_sums(rows, weights)
    for _ in range(MOST_STEPS):
        # With one class only the intercept has no optimum; the small term keeps its steps finite.
        step = np.linalg.solve(curvature + np.diag(ridge + 1e-9), gradient + ridge * weights)
        while np.abs(step).max() > CONVERGED:
            moved = weights - step
            sums = newton_sums(rows, moved)
            if sums[0] + ridge @ moved**2 / 2 <= loss + ridge @ weights**2 / 2:
                break
            step /= 2
        else:
            break
        weights, (loss, gradient, curvature) = moved, sums
    return model.with_coefficients(weights[0], weights[1:])


def late_probability(model: RidgeModel) -> Column:
    """Probability of a late arrival, for rows with the model's features."""
    return 1 / (1 + F.exp(-model.log_prediction()))


def evaluation(sample: DataFrame, model: RidgeModel) -> DataFrame:
    """Holdout quality in one row: late share, exact AUC (equal probabilities count half) and mean log loss."""
    test = sample.where("not train").select("late", model.log_prediction().alias("score"), late_probability(model).alias("p"))
    loss = F.log1p(F.exp(-F.abs("score"))) + F.greatest("score", F.lit(0.0)) - F.col("late") * F.col("score")
    counts = sample.agg(F.count_if("train").alias("train_rows"), F.count_if(~F.col("train")).alias("test_rows"))
    means = test.agg(F.avg("late").alias("late_share"), F.avg(loss).alias("log_loss"))
    ranks = rank_sum_test(test, "late", "p", 1, 0, "greater").select((F.col("u_statistic") / (F.col("n1") * F.col("n2"))).alias("auc"))
    return join_one_row(join_one_row(counts, means), ranks).select("train_rows", "test_rows", "late_share", "auc", "log_loss")


def promised_line_risks(lines: DataFrame, model: RidgeModel) -> DataFrame:
    """Late probability of every line with a promise, delivered or not."""
    features = add_interactions(line_features(lines.where("promise_days is not null")))
    return features.select("order_line_id", late_probability(model).alias("late_probability"))
