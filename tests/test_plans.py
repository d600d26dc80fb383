"""Physical plans: no cross products, no Python in the hot path, filters that
reach the scan, repeated deliveries dropped before the shuffle, and a bounded
number of shuffles for the flagship."""

from __future__ import annotations

import pytest

from yearpanel.plans import areas, ingest, labels, releases, series, summary, trends

NATIVE_JOBS = [
    ingest.typed_cases,
    ingest.typed_suspects,
    ingest.panel,
    ingest.panel_as_of,
    ingest.join_loss,
    summary.ingest_summary,
    releases.revision_log,
    releases.late_rows,
    releases.duplicate_deliveries,
    labels.latest_labels,
    labels.label_catalog,
    series.series_count,
    series.series_gaps,
    series.year_coverage,
    trends.trend_curves,
    trends.measure_trends,
    trends.chart_series,
    trends.approx_yearly_median,
    trends.approx_series_count,
    areas.state_rollup_check,
    areas.case_rates,
]


def physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("job", NATIVE_JOBS, ids=lambda j: j.__name__)
def test_native_plans(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir))
    for node in ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython"]:
        assert node not in plan, node


def test_release_filter_reaches_the_scan(spark, small_dir):
    plan = physical_plan(ingest.panel_as_of(spark, small_dir))
    assert "PushedFilters: [IsNotNull(released_at), LessThanOrEqual(released_at" in plan


def test_repeats_are_dropped_before_the_shuffle(spark, small_dir):
    plan = physical_plan(ingest.panel(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 4


def test_jobs_shuffle_only_the_measures_they_need(spark, small_dir):
    cells = physical_plan(series.complete_series(spark, small_dir))
    assert "released_at" not in cells and "Window" not in cells
    curves = physical_plan(trends.trend_curves(spark, small_dir))
    assert "age_under_6 DESC" not in curves and "attempts DESC" not in curves


@pytest.mark.parametrize("job, joins", [(series.complete_series, 0), (labels.label_catalog, 1)], ids=lambda j: getattr(j, "__name__", None))
def test_complete_series_hold_each_cell_once(spark, small_dir, job, joins):
    plan = physical_plan(job(spark, small_dir))
    assert len([line for line in plan.splitlines() if "Join" in line]) == joins
    # The catalogue joins its labels. A distinct count of years would keep a row per cell up to the last shuffle.
    assert "distinct" not in plan.lower()


@pytest.mark.parametrize("job", [labels.latest_labels, labels.label_catalog], ids=lambda j: j.__name__)
def test_labels_are_summed_up_before_any_sort(spark, small_dir, job):
    plan = physical_plan(job(spark, small_dir)).splitlines()
    # Children print below their parents: what follows the last shuffle runs on every row of the cases.
    last = max(i for i, line in enumerate(plan) if "Exchange hashpartitioning" in line)
    assert "HashAggregate" in plan[last + 1]
    assert not [line for line in plan[last:] if "Sort" in line]


def test_scan_reads_only_needed_columns(spark, small_dir):
    plan = physical_plan(trends.trend_curves(spark, small_dir))
    case_scan = [line for line in plan.splitlines() if "FileScan parquet" in line and "case_rows" in line][0]
    for unused in ["per_100k", "weapon_used", "cleared", "source_file", "offence"]:
        assert unused not in case_scan


def test_flagship_shuffles(spark, small_dir):
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = physical_plan(trends.trend_curves(spark, small_dir))
    finally:
        spark.conf.unset("spark.sql.adaptive.enabled")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Two release windows (one per side, reused by the join), one series
    # window and one aggregate for the means, which reads the series' shuffle again.
    shuffles = [line for line in plan.splitlines() if "Exchange hashpartitioning" in line]
    reused = [line for line in shuffles if "ReusedExchange" in line]
    assert len(shuffles) - len(reused) <= 4 and len(reused) == 1


def test_python_only_where_needed(spark, small_dir):
    plan = physical_plan(labels.label_conflicts(spark, small_dir))
    assert "ArrowEvalPython" in plan


def test_trend_years_are_clipped_before_the_release_shuffle(spark, small_dir):
    plan = physical_plan(trends.trend_curves(spark, small_dir)).splitlines()
    release_shuffle = next(i for i, line in enumerate(plan) if "Exchange hashpartitioning(area_id" in line and "year" in line)
    clip = [i for i, line in enumerate(plan) if "Filter" in line and "2005" in line and "2017" in line]
    # Children print below their parents: a clip under the shuffle runs before it.
    assert any(i > release_shuffle for i in clip)
