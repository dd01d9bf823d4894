"""Whole jobs: run a family of queries and write every result as its own table.

Every job takes the folder that keeps its outputs; without one it uses a folder
of its own for each input folder, inside the shared checkpoint folder
(``spark.checkpoint.dir``). A rerun replaces what readers get from
``sinks.read_output(spark, folder, name)``. Returned row counts are those of the
committed tables.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dcflow.operators import audit, cleaning, consolidation, demand, facts, fulfillment, lanes, lateness, model, packages, promotions, sourcing
from dcflow.plans import queries as q
from dcflow.plans.pipeline import Clean, Processed, clean_tables
from dcflow.plans.study import Study
from dcflow.sources.sinks import Run, job_folder, latest_run
from dcflow.sources.tables import read_raw


def start(spark: SparkSession, job: str, data_dir: str, folder: str | None) -> Run:
    return Run(spark, folder or job_folder(spark, job, data_dir))


def clean_outputs(c: Clean) -> dict[str, DataFrame]:
    return {
        "order_lines": c.orders, "delivery": c.delivery, "inventory": c.inventory,
        "network": c.network, "users": c.users, "skus": c.skus,
    }


def ingest_raw_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Conform, validate and clean the six raw extracts, write them, profile the results."""
    run = start(spark, "ingest_raw_tables", data_dir, folder)
    written = run.write(clean_outputs(clean_tables(spark, data_dir)))
    run.finish()
    rows = [(n, df.count(), len(df.columns)) for n, df in written.items()]
    return spark.createDataFrame(rows, "table_name string, rows bigint, columns bigint")


def ingest_csv_extracts(spark: SparkSession, csv_dir: str, folder: str | None = None) -> DataFrame:
    """Find the six tables' CSV files in a folder, clean and write them, and count rows and nulls.

    Returns ``table_name``, ``rows`` and ``null_cells`` (nulls in the cleaned
    columns, the row position aside) of each written table.
    """
    run = start(spark, "ingest_csv_extracts", csv_dir, folder)
    written = run.write(clean_outputs(clean_tables(spark, csv_dir, "csv")))
    run.finish()

    def profile(name: str, df: DataFrame) -> DataFrame:
        cells = [F.count_if(F.col(c).isNull()) for c in df.columns if c != "source_seq"]
        return df.agg(F.count(F.lit(1)).alias("rows"), sum(cells, F.lit(0)).cast("long").alias("null_cells")).select(
            F.lit(name).alias("table_name"), "rows", "null_cells"
        )

    return reduce(DataFrame.unionByName, [profile(*table) for table in written.items()])


def build_processed_tables(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Clean the raw tables, build and write the four processed tables, check their grains.

    The processed tables are built from the written cleaned tables, so the
    expensive joins read committed inputs.
    """
    run = start(spark, "build_processed_tables", data_dir, folder)
    cleaned = run.write(clean_outputs(clean_tables(spark, data_dir)))
    c = Clean(
        orders=cleaned["order_lines"], delivery=cleaned["delivery"], inventory=cleaned["inventory"],
        network=cleaned["network"], users=cleaned["users"], skus=cleaned["skus"],
    )
    bad_keys = facts.join_cardinality_check(c.users, c.skus, c.network)
    if not bad_keys.isEmpty():
        raise ValueError("many-to-one join keys repeat after cleaning; see join_cardinality_check")
    written = run.write(Processed(c).tables())
    run.finish()
    return q.quality_checks_of(written)


def fulfillment_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every fulfillment study over the written table of processed lines."""
    run = start(spark, "fulfillment_report", data_dir, folder)
    lines = run.write({"order_line_with_inventory": q.processed(spark, data_dir).order_line_with_inventory}, listed=False)
    measures = fulfillment.fulfillment_measures(lines["order_line_with_inventory"])
    run.write({
        "fulfillment_measures": measures.select(*fulfillment.MEASURE_COLUMNS),
        "cross_dc_comparison": fulfillment.cross_dc_comparison(measures),
        "product_type_comparison": fulfillment.product_type_comparison(measures),
        "promise_attainment": fulfillment.promise_attainment(measures),
        "inventory_group_performance": fulfillment.inventory_group_performance(measures),
        "stocked_local_vs_remote": fulfillment.stocked_local_vs_remote(measures),
        "delivery_hours_histogram": fulfillment.delivery_hours_histogram(measures),
        "delivery_hours_distribution_profile": fulfillment.delivery_hours_distribution_profile(measures),
    })
    return run.finish()


def legacy_package_study(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the package master and the two package-hour studies built on it."""
    run, c = start(spark, "legacy_package_study", data_dir, folder), clean_tables(spark, data_dir)
    master = packages.package_master(c.orders, c.skus, c.inventory, c.network, c.delivery)
    master = run.write({"package_master": master})["package_master"]
    run.write({
        "post_ship_comparisons": packages.post_ship_comparisons(master),
        "stock_availability_effect": packages.stock_availability_effect(master),
    })
    return run.finish()


def promo_report(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the promotion line table and every promotion summary built from it."""
    run, p = start(spark, "promo_report", data_dir, folder), promotions
    orders = cleaning.clean_order_lines(read_raw(spark, data_dir, "order_lines"))
    promo = run.write({"promo_lines": p.promo_lines(orders)})["promo_lines"]
    run.write({
        "reconcile_summary": p.reconcile_summary(promo),
        "reconcile_bad_ratio": p.reconcile_bad_ratio(promo),
        "discount_pearson": p.discount_pearson(promo),
        "discount_spearman": p.discount_spearman(promo),
        "discount_bin_summary": p.discount_bin_summary(promo),
        "discount_frequency": p.discount_frequency(promo),
        "discount_amount": p.discount_amount(promo),
        "discount_overview": p.discount_overview(promo),
        "seller_summary": p.seller_summary(promo),
        "seller_discount_usage": p.seller_discount_usage(promo),
        "seller_discount_amount": p.seller_discount_amount(promo),
        "seller_discount_pivots": p.seller_discount_pivots(promo),
        "promoted_bin_summary": p.promoted_bin_summary(promo),
        "correlations": p.correlations(promo),
    })
    return run.finish("result_name")


MODEL_OUTPUTS = (
    "modeling_sample", "target_profile", "ridge_alpha_search", "delivery_time_model",
    "coefficient_report", "residual_histogram", "score_candidates",
)


def _save_model(spark: SparkSession, data_dir: str, run: Run) -> model.RidgeModel:
    """Fit the delivery-time model, save it in the run's folder, and load it back for scoring."""
    path = os.path.join(run.path, "model")
    model.save_model(spark, q.fitted_model(spark, data_dir), path)
    return model.load_model(spark, path)


def saved_model(spark: SparkSession, folder: str) -> model.RidgeModel:
    """The delivery-time model of the latest finished run in a job's folder."""
    return model.load_model(spark, os.path.join(latest_run(spark, folder), "model"))


def delivery_model_job(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the modeling sample, fit, evaluation, coefficients, residuals and scored candidates.

    The fitted model is saved beside them; ``saved_model`` loads it for later scoring.
    """
    run = start(spark, "delivery_model_job", data_dir, folder)
    _save_model(spark, data_dir, run)
    run.write({name: getattr(q, name)(spark, data_dir) for name in MODEL_OUTPUTS})
    return run.finish()


def assignment_study(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Score candidates with the saved model, build the decision set, run the three
    policies and every evaluation, and write each table; decision lines that a policy
    leaves without a DC are written as ``unassigned_lines``."""
    run = start(spark, "assignment_study", data_dir, folder)
    saved = _save_model(spark, data_dir, run)
    study = Study(spark, q.written_lines(spark, data_dir), lambda: saved)
    run.write(study.outputs())
    run.write({"unassigned_lines": study.unassigned}, listed=False)
    return run.finish()


def restock_plan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the replenishment plan of every destination DC and return it."""
    run, c = start(spark, "restock_plan", data_dir, folder), clean_tables(spark, data_dir)
    written = run.write({"restock_plan": sourcing.restock_plan(c.orders, c.inventory, c.network)})
    run.finish()
    return written["restock_plan"]


def order_consolidation_plan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the DC chosen for every order line so that orders ship from as few DCs as possible; return it."""
    run, c = start(spark, "order_consolidation_plan", data_dir, folder), clean_tables(spark, data_dir)
    written = run.write({"consolidation_plan": consolidation.order_consolidation_plan(c.orders, c.inventory, c.network)})
    run.finish()
    return written["consolidation_plan"]


def lane_promise_plan(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the promise that each lane from shipping to destination DC can keep, and return it."""
    run = start(spark, "lane_promise_plan", data_dir, folder)
    plan = lanes.lane_promise_plan(q.clean_order_lines(spark, data_dir), q.delivery_summary(spark, data_dir))
    written = run.write({"promise_plan": plan})
    run.finish()
    return written["promise_plan"]


def demand_forecast(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the expected daily units per destination DC and product, and the error of each weighting tried; return the forecasts."""
    run = start(spark, "demand_forecast", data_dir, folder)
    daily = run.write({"daily_units": demand.daily_units(q.clean_order_lines(spark, data_dir))}, listed=False)["daily_units"]
    forecasts, errors = demand.demand_forecast(daily)
    written = run.write({"forecasts": forecasts, "decay_errors": errors})
    run.finish()
    return written["forecasts"]


def promotion_demand_study(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write the daily sales panel and the demand slopes estimated from it; return the slopes."""
    run = start(spark, "promotion_demand_study", data_dir, folder)
    panel = run.write({"sales_panel": demand.sales_panel(q.clean_order_lines(spark, data_dir))})["sales_panel"]
    slopes = run.write({"demand_slopes": demand.demand_slopes(panel)})["demand_slopes"]
    run.finish()
    return slopes


def raw_data_audit(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write every offending row of the raw extracts to a quarantine table, and the report of counts; return the report."""
    run = start(spark, "raw_data_audit", data_dir, folder)
    tables = {
        "order_lines": q.clean_order_lines(spark, data_dir),
        "delivery": q.clean_delivery(spark, data_dir),
        "inventory": cleaning.inventory_rows(read_raw(spark, data_dir, "inventory")),
        "network": q.clean_network(spark, data_dir),
        "users": q.clean_users(spark, data_dir),
        "skus": cleaning.sku_rows(read_raw(spark, data_dir, "skus")),
    }
    offending = run.write({"quarantine": audit.offending_rows(*tables.values())})["quarantine"]
    report = run.write({"audit_report": audit.audit_report(offending, tables)})["audit_report"]
    run.finish()
    return report


def late_delivery_risk(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Fit the lateness model, save it, write its evaluation and the risk of every promised line; return the evaluation.

    ``saved_model`` loads the model, with which ``lateness.late_probability`` scores lines without refitting.
    """
    run = start(spark, "late_delivery_risk", data_dir, folder)
    lines = run.write({"lines": q.processed(spark, data_dir).order_line_with_inventory}, listed=False)["lines"]
    sample = run.write({"sample": lateness.late_sample(lines)}, listed=False)["sample"]
    model.save_model(spark, lateness.fit(sample), os.path.join(run.path, "model"))
    fitted = model.load_model(spark, os.path.join(run.path, "model"))
    evaluation = run.write({"evaluation": lateness.evaluation(sample, fitted), "risks": lateness.promised_line_risks(lines, fitted)})["evaluation"]
    run.finish()
    return evaluation
