"""Policy queries share one study, and changed data gets a new model and study."""

from __future__ import annotations

import shutil

from dcflow.plans import queries


def test_changed_data_is_fitted_again(spark, small_dir, tmp_path):
    folder = str(tmp_path / "data")
    shutil.copytree(small_dir, folder, copy_function=shutil.copyfile)
    before = queries.fitted_model(spark, folder)
    assert queries.fitted_model(spark, folder) is before
    decision = queries.decision_candidates(spark, folder)
    assert queries.service_optimum(spark, folder).count() == decision.select("order_line_id").distinct().count()
    assert queries._study(spark, folder) is queries._study(spark, folder)
    half = spark.read.parquet(f"{small_dir}/order_lines.parquet").where("source_seq % 2 = 0").toPandas()
    half.to_parquet(f"{folder}/order_lines.parquet", coerce_timestamps="us")
    after = queries.fitted_model(spark, folder)
    assert after.train_rows < before.train_rows


def test_lines_are_joined_once(spark, small_dir):
    """Model and policies read written lines, not the raw tables again."""
    lines = queries.written_lines(spark, small_dir)
    assert queries.written_lines(spark, small_dir) is lines
    assert not any(small_dir in file for file in lines.order_line_with_inventory.inputFiles())
    assert lines.order_line_with_inventory.count() == queries.order_line_with_inventory(spark, small_dir).count()
