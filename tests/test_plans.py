"""Tests for the physical plans and skew handling that the jobs rely on at scale."""

import io
import re
import uuid
from contextlib import contextmanager, redirect_stdout

import pytest
from pyspark.sql.functions import spark_partition_id

from epimart.jobs import JOBS
from epimart.operators.graphs import (
    connected_components,
    resolve_chains,
    subtree_totals,
)
from epimart.operators.joins import join_spread, latest_per_key, lookup_left
from epimart.operators.ordering import sort_by_key
from epimart.operators.recoding import suggest_nearest_names
from epimart.operators.series import daily_max, daily_series
from epimart.plans.doses.courses import get_course_boundary_doses
from epimart.sources import feeds
from epimart.sources.inputs import read_feed
from epimart.storage.warehouse import Warehouse
from tests.support import add_rows, day, collect_sorted_rows, sample_dir

# Simulate a cluster where nothing is small enough to broadcast and skewed partitions are huge.
LARGE_DATA_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.shuffle.partitions": "64",
}
# With AQE disabled, only the library's own salting can split a hot key.
NO_AQE_CONF = {
    **LARGE_DATA_CONF,
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "32",
    "spark.sql.files.minPartitionNum": "32",
}
ROW_COUNT = 60_000


def explain_plan(df, mode="formatted"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def explain_job(spark, name):
    return explain_plan(JOBS[name](spark, sample_dir("sf0.001")))


def count_shuffles(plan):
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


def max_partition_share(df):
    """Return the fraction of rows in the DataFrame's largest partition."""
    partition_ids = df.withColumn("task", spark_partition_id()).toArrow()["task"]
    return max(partition_ids.value_counts().field("counts").to_pylist()) / len(
        partition_ids
    )


@contextmanager
def task_figures(spark, figures):
    """Apply ``figures`` to the metrics of each task run in the block, grouping results by stage."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    stages = []
    sc.setJobGroup(job_group, "measured")
    yield stages
    sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    for stage_id in {stage_id for job in jobs for stage_id in job.stageIds}:
        tasks = status_store.taskList(stage_id, 0, 1_000)
        task_metrics = [tasks.apply(i).taskMetrics().get() for i in range(tasks.size())]
        stages.append([figures(task) for task in task_metrics])


def track_rows_read(spark):
    """Track input and shuffle records read per task for each stage run in the block."""

    def get_records_read(task):
        return (
            task.inputMetrics().recordsRead(),
            task.shuffleReadMetrics().recordsRead(),
        )

    return task_figures(spark, get_records_read)


def groups_held(task):
    """Return the number of shuffle records a task wrote, or 0 if it used no execution memory."""
    return (
        task.shuffleWriteMetrics().recordsWritten() if task.peakExecutionMemory() else 0
    )


def max_task_shuffle_rows(stages):
    return max(shuffle_rows for tasks in stages for _, shuffle_rows in tasks)


@pytest.fixture
def skewed(spark, configure):
    """Return a DataFrame in which a third of the rows share the same key and time."""
    configure(LARGE_DATA_CONF)
    df = spark.range(ROW_COUNT, numPartitions=16)
    return df.selectExpr(
        "if(id % 3 = 0, 0, id) AS k", "1 + id div 1e6BD AS t", "md5(string(id)) AS v"
    )


def test_scan_uses_predicate_pushdown_and_column_pruning(spark):
    plan = explain_job(spark, "surge_episodes")
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(new_cases_smoothed_per_million", plan
    )
    assert (
        "struct<location:string,date:date,new_cases_smoothed_per_million:double>"
        in plan
    )


@pytest.mark.parametrize(
    "name",
    [
        "smoothed_daily_vaccinations",
        "backlog_spikes",
        "case_death_lag",
        "surge_episodes",
    ],
)
def test_series_shuffles_once_for_aggregation_and_once_for_all_windows(spark, name):
    plan = explain_job(spark, name)
    assert count_shuffles(plan) == 2
    assert "partial_max" in plan
    assert "Join" not in plan


@pytest.mark.parametrize(
    ("name", "series_stages"),
    [
        ("state_reproduction_number", 3),
        ("reports_to_wide_series", 2),
        ("backlog_spikes", 2),
        ("repair_cumulative_cases", 2),
        ("forecast_confirmed_cases", 2),
    ],
)
def test_task_count_scales_with_report_count(
    spark, data_dir, monkeypatch, name, series_stages
):
    monkeypatch.setattr("epimart.operators.series.ROWS_PER_TASK", 300, raising=False)
    places = [
        {"country_region": "A", "province_state": f"State {n}"} for n in range(500)
    ]
    reports = [
        {"report_date": day(n, month=3), "confirmed": 100 * n} for n in range(1, 25)
    ]
    add_rows(
        data_dir,
        "global_cases",
        [place | report for place in places for report in reports],
    )
    with track_rows_read(spark) as stages:
        JOBS[name](spark, data_dir).collect()
    reducer_counts = [
        sum(shuffle_rows > 0 for _, shuffle_rows in tasks) for tasks in stages
    ]
    assert (
        sum(count >= len(places) * len(reports) / 300 for count in reducer_counts)
        == series_stages
    )


@pytest.mark.parametrize(
    "name",
    [
        "reports_to_wide_series",
        "backlog_spikes",
        "repair_cumulative_cases",
        "forecast_confirmed_cases",
    ],
)
def test_no_single_task_aggregates_all_weeks_in_a_file(
    spark, data_dir, monkeypatch, name
):
    monkeypatch.setattr("epimart.operators.series.ROWS_PER_TASK", 600)
    places = [
        {"country_region": "A", "province_state": f"State {n}"} for n in range(100)
    ]
    reports = [{"report_date": day(n), "confirmed": 100 * n} for n in range(1, 91)]
    add_rows(
        data_dir,
        "global_cases",
        [place | report for report in reports for place in places],
    )
    with task_figures(spark, groups_held) as stages:
        JOBS[name](spark, data_dir).collect()
    assert 0 < max(group_count for tasks in stages for group_count in tasks) <= 600


def test_large_input_is_repartitioned_without_buffering(spark, data_dir, monkeypatch):
    monkeypatch.setattr("epimart.operators.series.ROWS_PER_TASK", 40)
    states = [f"State {n:03}" for n in range(900)]
    places = [{"country_region": "A", "province_state": state} for state in states]
    reports = [
        {"report_date": day(n), "confirmed": 10 * n + 90 * (n >= 9)}
        for n in range(1, 11)
    ]
    add_rows(
        data_dir,
        "global_cases",
        [place | report for report in reports for place in places],
    )
    with task_figures(spark, groups_held) as stages:
        spikes = collect_sorted_rows(JOBS["backlog_spikes"](spark, data_dir))
    assert spikes == [("A", state, None, day(9), 100, 10) for state in states]
    assert (
        0 < max(group_count for tasks in stages for group_count in tasks) <= len(places)
    )


def test_task_count_scales_for_series_spanning_many_weeks(spark, monkeypatch):
    monkeypatch.setattr("epimart.operators.series.ROWS_PER_TASK", 40)
    monkeypatch.setattr("epimart.operators.series.WEEKS_PER_TASK", 30)
    reports_df = spark.range(9_000, numPartitions=2).selectExpr(
        "id div 30 AS k", "date_add(DATE '2021-01-01', int(id % 30 * 7)) AS date"
    )
    series_df = daily_max(reports_df, ["k"], "date", [])
    with track_rows_read(spark) as stages:
        assert collect_sorted_rows(series_df) == collect_sorted_rows(reports_df)
    assert max(map(len, stages)) == 9_000 / 40


def test_repair_cumulative_cases_sorts_once(spark, data_dir, monkeypatch):
    monkeypatch.setattr(
        "epimart.plans.cases.history.replace_table_as", lambda df, table: df
    )
    reports = [
        {"report_date": day(n), "confirmed": total}
        for n, total in ((1, 3), (2, 50), (9, 7))
    ]
    add_rows(data_dir, "global_cases", reports)
    repaired_df = JOBS["repair_cumulative_cases"](spark, data_dir)
    assert (
        len(re.findall(r"^\(\d+\) Sort\b", explain_plan(repaired_df), re.MULTILINE))
        == 1
    )
    assert [row[4:] for row in collect_sorted_rows(repaired_df)] == [
        (3, 3, None),
        (50, 7, 4),
        (7, 7, 0),
    ]


@pytest.mark.parametrize("columns", [["total"], []], ids=["totals", "dates"])
@pytest.mark.parametrize("reduce", [daily_max, daily_series])
def test_daily_aggregation_avoids_skew_on_hot_key(spark, monkeypatch, reduce, columns):
    monkeypatch.setattr("epimart.operators.series.ROWS_PER_TASK", 4_000)
    reports_df = spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "if(id % 3 = 0, NULL, id) AS k", "DATE '2021-01-01' AS date", "id AS total"
    )
    series_df = reduce(reports_df, ["k"], "date", columns)
    with track_rows_read(spark) as stages:
        actual = collect_sorted_rows(series_df)
    expected = [
        (None, day(1), ROW_COUNT - 3),
        *((k, day(1), k) for k in range(ROW_COUNT) if k % 3),
    ]
    assert actual == [row[: 2 + len(columns)] for row in expected]
    assert max_task_shuffle_rows(stages) <= 4_000


def test_forecast_evaluation_is_distributed(
    spark, data_dir, output_dir, configure, monkeypatch
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    monkeypatch.setattr("epimart.operators.series.ROWS_PER_TASK", 300)
    places = [
        {"country_region": "A", "province_state": f"State {n}"} for n in range(250)
    ]
    places += [{"country_region": "A", "admin2": f"State {n}"} for n in range(250)]
    reports = [
        {"report_date": day(n, month=3), "confirmed": 100 * n} for n in range(22, 32)
    ]
    add_rows(
        data_dir,
        "global_cases",
        [place | report for place in places for report in reports],
    )
    with track_rows_read(spark) as stages:
        JOBS["forecast_confirmed_cases"](spark, data_dir, output_dir)
    assert collect_sorted_rows(
        Warehouse(spark, output_dir).audit("case_forecast").read()
    ) == [(3_500, 0, 400)]
    assert max_task_shuffle_rows(stages) < 1_000


@pytest.mark.parametrize("name", ["top_states_by_day", "doses_to_daily_series"])
def test_window_group_limit_is_applied_before_shuffle(spark, name):
    assert re.search(r"row_number\(\), \d+, Partial", explain_job(spark, name))


def test_doses_and_people_are_counted_from_one_scan(spark, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    plan = explain_job(spark, "doses_to_daily_series")
    assert len(re.findall(r"^\(\d+\) Scan parquet", plan, re.MULTILINE)) == 1


@pytest.mark.parametrize(
    "name",
    [
        "vaccinations_per_hundred",
        "cases_with_vaccination_coverage",
        "suggest_country_recodes",
        "place_freshness",
        "approx_busiest_sites",
    ],
)
def test_plan_has_no_forced_broadcast_cross_join_or_python_udf(spark, configure, name):
    configure(LARGE_DATA_CONF)
    assert not re.search("Broadcast|Cartesian|Python", explain_job(spark, name))


@pytest.mark.parametrize(
    "feed", [feeds.GLOBAL_CASES, feeds.US_CASES], ids=lambda feed: feed.name
)
def test_parsing_avoids_shuffle_and_fits_jit_method_size_limit(spark, configure, feed):
    configure({"spark.sql.adaptive.enabled": "false"})
    df = read_feed(spark, sample_dir("sf0.001"), feed).filter("confirmed > 0")
    assert count_shuffles(explain_plan(df)) == 0
    assert not re.search(r"Condition : .*split\(", explain_plan(df))
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", explain_plan(df, "codegen"))
    assert max(map(int, method_sizes)) <= 8000


def test_lookup_join_splits_hot_key(spark, skewed):
    lookup_df = spark.range(ROW_COUNT).selectExpr("id AS k", "-id AS population")
    assert max_partition_share(lookup_left(skewed, lookup_df, ["k"])) < 0.1


def test_latest_per_key_splits_ties_across_partitions(skewed):
    assert max_partition_share(latest_per_key(skewed, ["k"], "t")) < 0.1


def test_hot_key_is_salted_without_aqe(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    joined_df = join_spread(
        skewed, spark.range(ROW_COUNT).toDF("k"), ["k"], "left_semi", limit_bytes=100
    )
    assert "Broadcast" not in explain_plan(joined_df)
    assert max_partition_share(joined_df) < 0.1


def test_duplicate_rows_are_salted_and_match_exactly_once(spark, skewed, configure):
    configure({"spark.sql.adaptive.enabled": "false"})
    lookup_df = spark.range(ROW_COUNT).selectExpr("int(id) AS k", "-id AS population")
    joined_df = join_spread(skewed.drop("v"), lookup_df, ["k"], "left")
    assert max_partition_share(joined_df) < 0.1
    assert joined_df.filter("population = -k").count() == joined_df.count() == ROW_COUNT


def test_latest_per_key_does_not_shuffle_fact_table(skewed, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "1"})
    assert count_shuffles(explain_plan(latest_per_key(skewed, ["k"], "t"))) == 0


def test_sort_splits_duplicate_rows_across_partitions(skewed):
    assert max_partition_share(sort_by_key(skewed.drop("v"), "k")) < 0.1


def test_course_boundaries_avoid_skew_on_hot_person_id_with_long_course(
    spark, configure
):
    configure({**LARGE_DATA_CONF, "spark.sql.shuffle.partitions": "16"})
    doses_df = spark.range(ROW_COUNT, numPartitions=16).selectExpr(
        "id AS dose_id",
        "if(id % 3 = 0, 0, id) AS person_id",
        "make_timestamp_ntz(2021, 1, 1, 0, int(id % 2), 0) AS given_at",
        "if(id % 3 = 0, 1001, 2) AS doses_required",
    )
    with track_rows_read(spark) as stages:
        completions = collect_sorted_rows(
            get_course_boundary_doses(doses_df, 1001).filter("completes"),
            "person_id",
            "dose_id",
        )
    assert completions == [(0, 6_000)]
    assert max_task_shuffle_rows(stages) < 0.15 * ROW_COUNT


@pytest.mark.parametrize("hub", [-1, 2 * ROW_COUNT], ids=["least", "greatest"])
def test_connected_components_avoids_skew_on_high_degree_node(spark, configure, hub):
    configure(NO_AQE_CONF)
    edges_df = spark.range(ROW_COUNT, numPartitions=32).selectExpr(
        "id AS a", f"if(id % 3 = 0, {hub}, id + {ROW_COUNT}) AS b"
    )
    with track_rows_read(spark) as stages:
        sizes_df = connected_components(edges_df).groupBy("component").count()
        assert collect_sorted_rows(sizes_df.filter("count > 2")) == [
            (min(hub, 0), ROW_COUNT // 3 + 1)
        ]
    assert max_task_shuffle_rows(stages) < 0.15 * ROW_COUNT


def test_subtree_totals_avoids_skew_on_hot_and_null_parents(spark, configure):
    configure(NO_AQE_CONF)
    nodes_df = spark.range(ROW_COUNT, numPartitions=32).selectExpr(
        "id AS node", "if(id % 3 = 1, 0L, NULL) AS parent", "2L AS weight"
    )
    with track_rows_read(spark) as stages:
        actual = collect_sorted_rows(
            subtree_totals(nodes_df).filter("members > 1"), "node", "members", "total"
        )
    assert actual == [(0, 20_001, 40_002)]
    assert max_task_shuffle_rows(stages) < 0.15 * ROW_COUNT


def test_resolve_chains_avoids_skew_on_hot_target(spark, configure):
    configure(NO_AQE_CONF)
    edges_df = spark.range(ROW_COUNT, numPartitions=32).selectExpr(
        "id AS node", "if(id % 3 = 0, -1, -id - 1) AS target"
    )
    with track_rows_read(spark) as stages:
        assert (
            resolve_chains(edges_df).filter("target = -1 AND hops = 1").count()
            == ROW_COUNT // 3
        )
    assert max_task_shuffle_rows(stages) < 0.15 * ROW_COUNT


def test_fuzzy_matching_is_distributed_with_few_candidates(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    words_df, names_df = (
        spark.range(count).selectExpr("string(id) AS word") for count in (8_000, 20)
    )
    with track_rows_read(spark) as stages:
        assert (
            len(collect_sorted_rows(suggest_nearest_names(words_df, "word", names_df)))
            == 8_000
        )
    # Distances are computed in the join stage, the only one that reads both words and names.
    [join_stage] = [
        tasks
        for tasks in stages
        if sum(shuffle_rows for _, shuffle_rows in tasks) > 8_000
    ]
    assert max_task_shuffle_rows([join_stage]) < 0.35 * 8_000


def test_validation_scans_reports_twice_and_output_once(spark):
    report_count = spark.read.parquet(
        f"{sample_dir('sf0.001')}/global_cases.parquet"
    ).count()
    with track_rows_read(spark) as stages:
        JOBS["validate_case_reports"](spark, sample_dir("sf0.001")).collect()
    assert (
        sum(input_rows for tasks in stages for input_rows, _ in tasks)
        < 3.1 * report_count
    )
