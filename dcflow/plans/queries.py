"""Named queries: each is a function of (spark, data_dir) returning a DataFrame.

``data_dir`` is a folder holding one Parquet extract per table
(``order_lines.parquet``, ``delivery.parquet``, ...). Every query reads the
whole tables and returns a lazy plan; nothing is collected except a handful of
scalar statistics that steer a plan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.operators import assignment, balancing, baskets, cleaning, evaluation, facts, fulfillment, lanes, model, promotions, sourcing
from dcflow.plans.pipeline import Processed, clean_tables, processed
from dcflow.plans.study import Study
from dcflow.sources.sinks import file_times, materialize, shared_folder
from dcflow.sources.tables import RAW_TABLES, read_raw, table_path


def _select(df: DataFrame, cols) -> DataFrame:
    return df.select(*cols)


# ---- cleaning -------------------------------------------------------------


def clean_order_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_order_lines(read_raw(spark, data_dir, "order_lines"))


def clean_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_delivery(read_raw(spark, data_dir, "delivery"))


def clean_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_inventory(read_raw(spark, data_dir, "inventory"))


def clean_network(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_network(read_raw(spark, data_dir, "network"))


def clean_users(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_users(read_raw(spark, data_dir, "users"))


def clean_skus(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_skus(read_raw(spark, data_dir, "skus"))


# ---- processed tables -------------------------------------------------------


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.delivery_summary(clean_delivery(spark, data_dir))


def join_cardinality_check(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_tables(spark, data_dir)
    return facts.join_cardinality_check(c.users, c.skus, c.network)


# Columns of the line table with stock features, its fact columns aside.
LINE_STOCK_COLUMNS = ("order_line_id", *facts.INVENTORY_FEATURE_COLUMNS, "remote_fulfillment_flag", "hours_to_delivery")


def order_line_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select(processed(spark, data_dir).order_line_fact, facts.FACT_COLUMNS)


def order_line_with_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select(processed(spark, data_dir).order_line_with_inventory, LINE_STOCK_COLUMNS)


def assignment_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return processed(spark, data_dir).assignment_candidates


def quality_checks_of(tables: dict[str, DataFrame]) -> DataFrame:
    rows = [facts.grain_check(df, name, facts.GRAINS[name]) for name, df in tables.items()]
    return reduce(DataFrame.unionByName, rows)


def quality_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality_checks_of(processed(spark, data_dir).tables())


def availability_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return facts.availability_counts(processed(spark, data_dir).assignment_candidates)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = processed(spark, data_dir)
    c = p.clean
    tables = {
        "orders": c.orders, "delivery": c.delivery, "inventory": c.inventory,
        "network": c.network, "users": c.users, "skus": c.skus, **p.tables(),
        "order_line_fact": _select(p.order_line_fact, facts.FACT_COLUMNS),
        "order_line_with_inventory": _select(p.order_line_with_inventory, LINE_STOCK_COLUMNS),
    }
    return reduce(DataFrame.unionByName, [facts.table_profile_row(df, n) for n, df in tables.items()])


# ---- package-level studies ----------------------------------------------------


# ---- fulfillment ------------------------------------------------------------


def _measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return processed(spark, data_dir).fulfillment_measures


def fulfillment_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select(_measures(spark, data_dir), fulfillment.MEASURE_COLUMNS)


def missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.missing_profile(_measures(spark, data_dir))


def cross_dc_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.cross_dc_comparison(_measures(spark, data_dir))


def product_type_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.product_type_comparison(_measures(spark, data_dir))


def promise_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.promise_attainment(_measures(spark, data_dir))


def inventory_group_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.inventory_group_performance(_measures(spark, data_dir))


def stocked_local_vs_remote(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.stocked_local_vs_remote(_measures(spark, data_dir))


def delivery_hours_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.delivery_hours_histogram(_measures(spark, data_dir))


def delivery_hours_distribution_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.delivery_hours_distribution_profile(_measures(spark, data_dir))


def delivery_hours_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.delivery_hours_quantiles_approx(_measures(spark, data_dir))


def dc_daily_fulfillment(spark: SparkSession, data_dir: str) -> DataFrame:
    return fulfillment.dc_daily_fulfillment(processed(spark, data_dir).order_line_with_inventory)


# ---- promotions -------------------------------------------------------------


def _promo(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.promo_lines(clean_order_lines(spark, data_dir))


def promo_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select(_promo(spark, data_dir), promotions.PROMO_LINE_COLUMNS)


def reconcile_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.reconcile_summary(_promo(spark, data_dir))


def reconcile_bad_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.reconcile_bad_ratio(_promo(spark, data_dir))


def discount_pearson(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.discount_pearson(_promo(spark, data_dir))


def discount_spearman(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.discount_spearman(_promo(spark, data_dir))


def discount_bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.discount_bin_summary(_promo(spark, data_dir))


def promoted_bin_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.promoted_bin_summary(_promo(spark, data_dir))


def discount_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.discount_frequency(_promo(spark, data_dir))


def discount_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.discount_amount(_promo(spark, data_dir))


def discount_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.discount_overview(_promo(spark, data_dir))


def seller_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.seller_summary(_promo(spark, data_dir))


def seller_discount_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.seller_discount_usage(_promo(spark, data_dir))


def seller_discount_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.seller_discount_amount(_promo(spark, data_dir))


def seller_discount_pivots(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.seller_discount_pivots(_promo(spark, data_dir))


# ---- baskets and sourcing ------------------------------------------------------


def bundle_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.bundle_candidates(clean_order_lines(spark, data_dir))


def repeat_purchase_after_promotion(spark: SparkSession, data_dir: str) -> DataFrame:
    return baskets.repeat_purchase_after_promotion(clean_order_lines(spark, data_dir))


def avoidable_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_tables(spark, data_dir)
    return sourcing.avoidable_splits(c.orders, c.inventory, c.network)


def dc_outage_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    c = clean_tables(spark, data_dir)
    return sourcing.dc_outage_impact(c.orders, c.inventory, c.network)


# ---- lanes and order timing -------------------------------------------------------


def late_delivery_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return lanes.late_delivery_sources(clean_order_lines(spark, data_dir), delivery_summary(spark, data_dir))


def remote_delay_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    return lanes.remote_delay_effect(clean_order_lines(spark, data_dir), delivery_summary(spark, data_dir))


def promotion_order_timing(spark: SparkSession, data_dir: str) -> DataFrame:
    return promotions.promotion_order_timing(clean_order_lines(spark, data_dir))


# ---- delivery-time model ----------------------------------------------------

# Line tables, fitted models and studies of this process, by the data they were made from.
_LINES: dict[tuple, Processed] = {}
_MODELS: dict[tuple, model.RidgeModel] = {}
_STUDIES: dict[tuple, Study] = {}


def _data_version(spark: SparkSession, data_dir: str) -> tuple:
    """Changes whenever a file of a raw table does."""
    times = tuple(tuple(sorted(file_times(spark, table_path(data_dir, table)))) for table in RAW_TABLES)
    return spark.sparkContext.applicationId, shared_folder(spark), data_dir, times


def written_lines(spark: SparkSession, data_dir: str) -> Processed:
    """Processed tables over stocked lines that are written once per application and state of the input.

    Fitting and the policies read the lines many times; each would join the raw tables again.
    Only the columns that these read are joined and written, and of the stocked DCs those of the line's region.
    """
    key = _data_version(spark, data_dir)
    if key not in _LINES:
        tables = processed(spark, data_dir)
        lines = facts.with_stock_features(tables.stocked_lines).select(*model.LINE_COLUMNS)
        tables.stocked_lines = materialize(lines.withColumn("_stocked_dcs", F.array_intersect("_stocked_dcs", "_region_dcs")))
        tables.order_line_with_inventory = tables.stocked_lines.drop("_stocked_dcs", "_region_dcs")
        _LINES[key] = tables
    return _LINES[key]


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return written_lines(spark, data_dir).order_line_with_inventory


def _sample(spark: SparkSession, data_dir: str, preset: model.Preset = model.ANALYSIS) -> DataFrame:
    return model.modeling_sample(_lines(spark, data_dir), preset)


def fitted_model(spark: SparkSession, data_dir: str, preset: model.Preset = model.ANALYSIS) -> model.RidgeModel:
    """Fit once per application and state of the input; the fit is a pure function of the data."""
    key = (*_data_version(spark, data_dir), preset.name)
    if key not in _MODELS:
        _MODELS[key] = model.fit(_sample(spark, data_dir, preset), preset)
    return _MODELS[key]


def modeling_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    return _sample(spark, data_dir)


def target_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.target_profile(_lines(spark, data_dir), _sample(spark, data_dir))


def delivery_time_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.evaluation(_sample(spark, data_dir), fitted_model(spark, data_dir))


def policy_delivery_model(spark: SparkSession, data_dir: str) -> DataFrame:
    sample = _sample(spark, data_dir, model.POLICY)
    fit = fitted_model(spark, data_dir, model.POLICY)
    return model.evaluation(sample, fit)


def ridge_alpha_search(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.alpha_search(spark, fitted_model(spark, data_dir))


def coefficient_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.coefficient_report(spark, fitted_model(spark, data_dir))


def residual_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return model.residual_histogram(_sample(spark, data_dir), fitted_model(spark, data_dir))


def score_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    p = written_lines(spark, data_dir)
    return model.score_written_lines(p.stocked_lines, _sample(spark, data_dir), fitted_model(spark, data_dir))


# ---- warehouse assignment ---------------------------------------------------


def _costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignment.candidate_costs(processed(spark, data_dir).assignment_candidates)


def candidate_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select(_costs(spark, data_dir), assignment.COST_COLUMNS)


def min_cost_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignment.min_cost_assignment(_costs(spark, data_dir))


def capacitated_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    p = processed(spark, data_dir)
    capacity = read_raw(spark, data_dir, "dc_capacity")
    return assignment.capacitated_assignment(_costs(spark, data_dir), capacity, p.clean.network)


def _study(spark: SparkSession, data_dir: str) -> Study:
    """The policy study of a folder. Queries of one application share the tables it has written."""
    key = _data_version(spark, data_dir)
    if key not in _STUDIES:
        _STUDIES[key] = Study(spark, written_lines(spark, data_dir), lambda: fitted_model(spark, data_dir))
    return _STUDIES[key]


def sample_pool(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).pool


def package_complexity(spark: SparkSession, data_dir: str) -> DataFrame:
    return assignment.package_complexity(processed(spark, data_dir).order_line_with_inventory)


def historical_status(spark: SparkSession, data_dir: str) -> DataFrame:
    p = processed(spark, data_dir)
    return assignment.historical_status(p.order_line_with_inventory, p.assignment_candidates)


def decision_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    return _select(_study(spark, data_dir).decision, assignment.DECISION_COLUMNS)


def strict_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).baseline


def service_optimum(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).service


def lexicographic_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).lexicographic


def workload_caps(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).caps


def overload_relief(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).relief


def workload_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).workload


def policy_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).comparison


def policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).summary


def workload_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).detail


def workload_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).workload_summary


def assignment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.assignment_changes(_study(spark, data_dir).policies())


def top_dc_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.top_dc_loads(_study(spark, data_dir).detail)


def sample_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return evaluation.sample_summary(s.pool, assignment.selected_dates(s.lines), assignment.selected_regions(s.lines), s.decision, s.baseline, s.status)


def baseline_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return evaluation.baseline_status_summary(s.decision, s.status)


def lexicographic_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return evaluation.lexicographic_summary(s.service, s.lexicographic, assignment.LEXICOGRAPHIC_TOLERANCE_HOURS)


def workload_policy_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return evaluation.workload_policy_summary(
        s.relief, s.workload, balancing.WORKLOAD_GAMMA, balancing.WORKLOAD_FLOOR, balancing.WORKLOAD_TOLERANCE_HOURS
    )


def candidate_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).spread


def baseline_optimality(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).optimality


def local_remote_tradeoff(spark: SparkSession, data_dir: str) -> DataFrame:
    return _study(spark, data_dir).tradeoff


def remote_switch_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.remote_switch_histogram(_study(spark, data_dir).tradeoff)


def policy_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    s = _study(spark, data_dir)
    return evaluation.policy_diagnostics(s.decision, s.baseline, s.optimality, s.spread, s.tradeoff, s.workload_summary, s.summary)
