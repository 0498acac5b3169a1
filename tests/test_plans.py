"""Plan checks: work stays in the JVM, scans read only what a job needs."""

import pytest

from tallyflow.plans import cells, employees, ingest, log_reports, people, terms, visitors, words


def executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


JVM_ONLY = [
    visitors.daily_top_pages, visitors.city_daily_top_pages, visitors.daily_page_unique_visitors,
    visitors.daily_page_unique_visitors_approx, visitors.top_visitors, visitors.visit_line_quality,
    visitors.page_rank_day_over_day, visitors.late_visit_lines,
    words.word_count, words.word_count_non_blank, words.token_bucket_sort, words.words_by_length,
    words.top_words, words.sorted_vocabulary,
    terms.term_score_owner_full_join, terms.term_cogroup, terms.word_count_with_scores,
    people.mean_age_by_address, people.people_average_age, people.people_age_row_number,
    people.age_percentiles_by_address,
    cells.wide_column_people_decode, cells.cell_latest_values,
    employees.employee_salary_by_department, employees.department_job_grid,
]


@pytest.mark.parametrize("job", JVM_ONLY, ids=[j.__name__ for j in JVM_ONLY])
def test_no_python_evaluation(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    for node in ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "MapInArrow",
                 "FlatMapGroupsInPandas", "AggregateInPandas"):
        assert node not in plan


def test_batch_tokenising_is_the_only_python_step(spark, sf0001):
    plan = executed_plan(words.per_partition_tokens(spark, sf0001))
    assert "MapInArrow" in plan and "BatchEvalPython" not in plan


def test_flagship_reads_one_column_and_filters_before_shuffling(spark, sf0001):
    plan = executed_plan(visitors.daily_top_pages(spark, sf0001))
    assert "ReadSchema: struct<value:string>" in plan
    scan_stage = plan[plan.rindex("Exchange"):]
    assert "larkmoor" in scan_stage
    assert "WindowGroupLimit" in plan


def test_word_count_combines_before_the_shuffle(spark, sf0001):
    plan = executed_plan(words.word_count(spark, sf0001))
    assert plan.count("Exchange") == 1
    assert "partial_count" in plan


def test_distinct_lines_are_compared_in_bounded_tasks(spark, tmp_path):
    # Log lines made up for the test: repeats within and across files, an empty line and missing fields.
    rows = [(f"logs/{i % 5}", f"line {i % 30}") for i in range(80)] + [("logs/0", ""), ("logs/0", ""), (None, "line 1"), ("logs/1", None)]
    lines = spark.createDataFrame(rows, "path string, value string")
    lines.repartition(12).write.parquet(f"{tmp_path}/visit_lines.parquet")
    spark.sparkContext.setJobGroup("distinct-lines", "distinct lines")
    counts = visitors.distinct_visit_lines(spark, str(tmp_path), lines_per_task=7)
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [s for job in tracker.getJobIdsForGroup("distinct-lines") for s in tracker.getJobInfo(job).stageIds]
    assert max(tracker.getStageInfo(s).numTasks for s in stages if tracker.getStageInfo(s)) == 12
    plan = executed_plan(counts)
    assert "12), REPARTITION_BY_NUM" in plan
    assert "Aggregate" not in plan[plan.index("REPARTITION_BY_NUM"):]
    assert [tuple(r) for r in counts.collect()] == [(84, 33, 31)]


def test_log_file_names_are_taken_from_paths_once(spark, tmp_path):
    # Log lines made up for the test: a repeated line, names without a real hour, no path and no text.
    rows = [("logs/2024030100_a.log", "x"), ("logs/2024030100_a.log", "x"), ("2024022923_b.log", None), ("logs/2024030124_a.log", "x"),
            ("logs/2024023000_a.log", "x"), ("logs/2024030100_a.log/", "x"), ("", "x"), (None, "x")]
    spark.createDataFrame(rows, "path string, value string").write.parquet(f"{tmp_path}/lines")
    named = ingest.named_lines(spark.read.parquet(f"{tmp_path}/lines"))
    accepted = named.where("accepted")
    assert executed_plan(accepted).count("substring_index") == 1
    assert "ReadSchema: struct<path:string>" in executed_plan(named.where("NOT accepted").select("path"))
    assert sorted(map(str, accepted.select("value", "date", "hour").collect())) == [
        "Row(value='x', date='20240301', hour='00')"] * 2 + ["Row(value=None, date='20240229', hour='23')"]


def test_sessions_shuffle_counts_from_one_scan(spark, sf0001):
    plan = executed_plan(log_reports.visitor_sessions(spark, sf0001))
    assert plan.count("FileScan parquet") == 1
    assert "Join" not in plan and "Expand" not in plan


def test_terms_are_salted_however_few_are_hot(spark, sf001):
    for rows_per_task in (100, 1_000_000):
        plan = executed_plan(terms.term_score_owner_left_join(spark, sf001, rows_per_task=rows_per_task))
        assert plan.count("Generate explode(sequence") == 2


def test_uncut_ranking_totals_are_aggregated(spark, sf0001):
    plan = executed_plan(visitors.daily_pages_from_third_rank(spark, sf0001))
    window_lines = [line for line in plan.splitlines() if "Window [" in line]
    assert not any("sum(uv" in line for line in window_lines)
    assert "functions=[partial_sum(uv" in plan


def test_day_folder_filter_reaches_the_scan(spark, sf0001):
    from tallyflow.plans.ingest import day_folder_lines

    plan = executed_plan(day_folder_lines(spark, sf0001, "20240301"))
    assert "StringStartsWith(path,logs/20240301/)" in plan


@pytest.mark.parametrize("job", [cells.wide_column_people_decode, cells.cell_latest_values],
                         ids=["decode", "latest"])
def test_cell_decoders_combine_before_shuffling(spark, sf0001, job):
    plan = executed_plan(job(spark, sf0001))
    assert "partial_max" in plan
