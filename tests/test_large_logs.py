"""What keeps jobs over large logs within a task's memory and a cluster's time."""
from pulsewatch.sources.archive import read_beat_log
from tests.test_streaming import write_batches


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_small_logs_are_spread_without_a_sort(spark, tmp_path):
    write_batches(spark, [[("a", 1), ("b", 2), ("a", 3)]], f"{tmp_path}/log")
    log = read_beat_log(spark, f"{tmp_path}/log")
    assert "Exchange" in plan_of(log) and "RoundRobinPartitioning" not in plan_of(log)
    assert log.count() == 3
