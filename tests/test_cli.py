"""The command line: a report written as Parquet, a load over an empty window, a report over Silver."""

from tests.oracle import spark_rows
from triphase import jobs
from triphase.__main__ import main


def test_report_command_writes_the_report(spark, tables, scratch_dir):
    main(["report", "fleet_daily_rollup", tables["sf0.01"], f"{scratch_dir}/fleet"])
    written = sorted(spark_rows(spark.read.parquet(f"{scratch_dir}/fleet")))
    assert written == sorted(spark_rows(jobs.fleet_daily_rollup(spark, tables["sf0.01"])))


def test_load_and_silver_report_commands(spark, scratch_dir):
    main(["load", f"{scratch_dir}/no-bronze", "silver_cli", f"{scratch_dir}/silver",
          "--as-of", "2024-03-10T12:30:00Z"])
    assert spark.table("silver_cli").count() == 0
    main(["silver-report", "silver_row_count", "silver_cli", f"{scratch_dir}/count",
          "--as-of", "2024-03-10T12:30:00Z"])
    assert spark.read.parquet(f"{scratch_dir}/count").first()["silver_rows"] == 0
