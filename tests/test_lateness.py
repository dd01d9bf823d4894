"""Lateness model against a direct fit and a pairwise AUC."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from dcflow.operators import lateness
from dcflow.plans import jobs
from dcflow.sources.sinks import job_folder, latest_run, read_table


def test_risks_and_evaluation(spark, small_dir):
    found = jobs.late_delivery_risk(spark, small_dir).first()
    folder = job_folder(spark, "late_delivery_risk", small_dir)
    model, run = jobs.saved_model(spark, folder), latest_run(spark, folder)
    sample = read_table(spark, f"{run}/sample")
    rows = sample.select("train", "late", F.array(*model.design_columns()).alias("x"), lateness.late_probability(model).alias("p")).toPandas()
    x, y, p = np.array(rows.x.tolist()), rows.late.to_numpy(), rows.p.to_numpy()
    train = rows.train.to_numpy()
    weights = np.array(model.coefficients())
    assert 1 / (1 + np.exp(-(x @ weights + model.intercept))) == pytest.approx(p)
    # At the minimum the gradient of the penalized loss vanishes.
    assert np.abs((p - y)[train] @ x[train] + weights).max() < 1e-5 and abs((p - y)[train].sum()) < 1e-5

    p, y = p[~train], y[~train]
    above = np.sign(p[y == 1][:, None] - p[y == 0][None, :])
    assert (found.train_rows, found.test_rows, found.late_share) == (train.sum(), len(y), pytest.approx(y.mean()))
    assert found.auc == pytest.approx((above + 1).mean() / 2)
    assert found.log_loss == pytest.approx(-np.log(np.where(y == 1, p, 1 - p)).mean())

    risks, lines = read_table(spark, f"{run}/risks"), read_table(spark, f"{run}/lines")
    assert risks.count() == lines.where("promise_days is not null").count()
    assert risks.where("late_probability is null or late_probability not between 0 and 1").isEmpty()


def test_one_class_only(spark, small_dir):
    sample = lateness.late_sample(read_table(spark, f"{latest_run(spark, job_folder(spark, 'late_delivery_risk', small_dir))}/lines"))
    model = lateness.fit(sample.where("late = 0"))
    assert lateness.evaluation(sample.where("late = 0"), model).first().auc is None
