"""Runs in one session read their current input, and a failed run leaves the files of the one before."""

import os

import pytest

from compare import scale_folder
from retailiq import jobs
from retailiq.sources import files


def test_replaced_sales_give_new_results(spark, scratch_dir):
    folder = os.path.join(scratch_dir, "star")
    os.makedirs(folder)
    source = scale_folder("sf0.001")
    for name in os.listdir(source):
        if name != "fact_sales.parquet":
            os.symlink(os.path.join(source, name), os.path.join(folder, name))
    sales = spark.read.parquet(os.path.join(source, "fact_sales.parquet"))
    runs = {
        "scores": lambda: jobs.rfm_scores(spark, folder, as_of="2025-01-01").count(),
        "rankings": lambda: jobs.customer_rankings(spark, folder).count(),
        "kpi": lambda: jobs.kpi_summary(spark, folder, as_of="2025-01-01").first()[0],
    }
    seen = []
    for part in (sales, sales.where("order_id % 4 = 0")):
        part.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, "fact_sales.parquet"))
        spark.catalog.refreshByPath(folder)
        seen.append({name: run() for name, run in runs.items()})
        assert seen[-1]["scores"] == jobs.rfm_base_cleaned(spark, folder, as_of="2025-01-01").count()
    assert all(seen[0][name] > seen[1][name] for name in runs)
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


@pytest.mark.parametrize("step", [(files, "export_retention"), (files, "export_rules"), (files, "publish")])
def test_a_stopped_analysis_leaves_the_previous_run_in_force(spark, scratch_dir, monkeypatch, step):
    folder, out = scale_folder("sf0.001"), os.path.join(scratch_dir, "run")
    jobs.customer_analytics_batch(spark, folder, as_of="2025-01-01", output_dir=out)

    def texts():
        run = files.current_run(spark, out)
        return {name: sorted(r[0] for r in spark.read.text(f"{run}/{name}").collect()) for name in ("profiles", "retention", "rules")}

    before = texts()

    def fail(*args, **kwargs):
        raise RuntimeError("failed for the test")

    with monkeypatch.context() as failing:
        failing.setattr(*step, fail)
        with pytest.raises(RuntimeError):
            jobs.customer_analytics_batch(spark, folder, as_of="2024-01-01", output_dir=out)
    assert texts() == before
    if step == (files, "publish"):
        jobs.customer_analytics_batch(spark, folder, as_of="2024-01-01", output_dir=out)
        assert texts()["profiles"] != before["profiles"]
