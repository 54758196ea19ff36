"""Physical plans: filters reach the scan, no Python evaluation on report paths, top-k is partial."""

from __future__ import annotations

import pytest

from eventlake.plans import event_table_jobs, landing_jobs, queue_jobs


def plan(df) -> str:
    """The formatted physical plan, as ``df.explain("formatted")`` prints it."""
    return df.sparkSession._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def test_visible_filter_reaches_the_scan(spark, sf001):
    text = plan(event_table_jobs.elearn_daily_type_counts(spark, sf001))
    assert "EqualTo(application,elearn)" in text
    read_schema = [line for line in text.splitlines() if line.startswith("ReadSchema")][0]
    assert "timestamp:" not in read_schema


@pytest.mark.parametrize(
    "job",
    [
        event_table_jobs.daily_type_counts,
        event_table_jobs.event_count_rollup,
        queue_jobs.late_event_report,
        queue_jobs.top_error_messages,
        queue_jobs.assign_batches,
        queue_jobs.decode_typed_events,
        landing_jobs.scan_event_batches,
        landing_jobs.corrupt_landing_report,
    ],
)
def test_no_python_evaluation(spark, sf001, job):
    text = plan(job(spark, sf001))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize("job", [queue_jobs.top_error_messages])
def test_top_k_is_limited_before_the_shuffle(spark, sf001, job):
    df = job(spark, sf001)
    df.collect()
    assert "WindowGroupLimit" in plan(df)
