"""The scheduler-facing command line, run in-process against the test session."""

from socialmart.__main__ import main
from socialmart.plans import jobs
from socialmart.session import new_run_dir
from socialmart.sources.warehouse import Warehouse


def test_daily_refresh_command_is_restartable(spark, sf0001):
    root = new_run_dir(spark, "test-cli")
    wh = Warehouse(spark, root)
    assert main(["create-tables", "--warehouse", root], spark=spark) == 0
    jobs.seed_table(spark, sf0001, wh, "dim_users")
    argv = ["daily-refresh", "--source", sf0001, "--warehouse", root,
            "--as-of", "2024-05-01T00:00:00Z", "--load", "once", "--shuffle-partitions", "8"]
    assert main(argv, spark=spark) == 0
    first = sorted(wh.read(jobs.ENGAGEMENT_TABLE).collect(), key=str)
    snaps = len(wh.snapshots("dim_users"))
    assert main(argv, spark=spark) == 0
    assert sorted(wh.read(jobs.ENGAGEMENT_TABLE).collect(), key=str) == first
    assert len(wh.snapshots("dim_users")) == snaps
