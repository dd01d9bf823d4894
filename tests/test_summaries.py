"""Promotion summaries and fulfillment studies against their SQL, over whole extracts."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from sql import assert_same

from dcflow.operators import fulfillment as f
from dcflow.operators import model
from dcflow.operators import promotions as p
from dcflow.plans import queries as q

SUMMARIES = [
    (q.promo_lines, p.PROMO_LINES_SQL, ["source_seq"]),
    (q.reconcile_summary, p.RECONCILE_SUMMARY_SQL, ["count"]),
    (q.discount_bin_summary, p.DISCOUNT_BIN_SUMMARY_SQL, ["bin_order"]),
    (q.promoted_bin_summary, p.PROMOTED_BIN_SUMMARY_SQL, ["bin_order"]),
    (q.discount_frequency, p.DISCOUNT_FREQUENCY_SQL, ["discount_type"]),
    (q.discount_amount, p.DISCOUNT_AMOUNT_SQL, ["discount_type"]),
    (q.seller_summary, p.SELLER_SUMMARY_SQL, ["seller_type"]),
    (q.seller_discount_usage, p.SELLER_DISCOUNT_USAGE_SQL, ["seller_type", "discount_type"]),
    (q.seller_discount_amount, p.SELLER_DISCOUNT_AMOUNT_SQL, ["seller_type", "discount_type"]),
    (q.seller_discount_pivots, p.SELLER_DISCOUNT_PIVOTS_SQL, ["discount_type"]),
    (q.cross_dc_comparison, f.CROSS_DC_COMPARISON_SQL, ["u_statistic"]),
    (q.product_type_comparison, f.PRODUCT_TYPE_COMPARISON_SQL, ["u_statistic"]),
    (q.stocked_local_vs_remote, f.STOCKED_LOCAL_VS_REMOTE_SQL, ["u_statistic"]),
    (q.promise_attainment, f.PROMISE_ATTAINMENT_SQL, ["status"]),
    (q.inventory_group_performance, f.INVENTORY_GROUP_PERFORMANCE_SQL, ["group_order"]),
    (q.missing_profile, f.MISSING_PROFILE_SQL, ["lines"]),
    (q.dc_daily_fulfillment, f.DC_DAILY_FULFILLMENT_SQL, ["dc_ori", "order_date"]),
]


@pytest.mark.parametrize(("query", "sql", "keys"), SUMMARIES, ids=lambda v: getattr(v, "__name__", ""))
def test_summary_equals_sql(spark, data_root, query, sql, keys):
    folder = os.path.join(data_root, "sf0.01")
    found = query(spark, folder).drop("p_value")
    assert not found.isEmpty()
    assert_same(found, folder, sql, keys)


def test_ridge_model_equals_direct_fit(spark, small_dir):
    sample = q.modeling_sample(spark, small_dir)
    fitted = model.fit(sample)
    rows = model.add_interactions(sample).select("log_hours_to_delivery", model.is_train().alias("train"), F.array(*fitted.design_columns()).alias("x"), *model.NUMERIC_FEATURES, fitted.log_prediction().alias("found")).toPandas()
    train = rows[rows.train]
    filled = train[list(model.NUMERIC_FEATURES)].astype(float)
    filled = filled.fillna(filled.median().fillna(0))
    assert filled.median().to_dict() == pytest.approx(fitted.medians)
    x = np.array(train.x.tolist())
    assert x[:, : len(filled.columns)] == pytest.approx(((filled - filled.mean()) / filled.std(ddof=0).replace(0, 1)).to_numpy(), abs=1e-9)
    y, centred = train.log_hours_to_delivery.to_numpy(), x - x.mean(axis=0)
    weights = np.linalg.solve(centred.T @ centred + fitted.alpha * np.eye(x.shape[1]), centred.T @ (y - y.mean()))
    everything = np.array(rows.x.tolist())
    assert rows.found.to_numpy() == pytest.approx(y.mean() + (everything - x.mean(axis=0)) @ weights, abs=1e-8)
