"""Command-line runner: run one job over a data folder and write its result.

    python -m tallyflow list
    python -m tallyflow run daily_top_pages --data /data/tables --out /out/top_pages
    python -m tallyflow run word_count --data /data/tables --show 20

The session comes from the environment (``spark-submit`` settings or a local
master); ``spark.checkpoint.dir`` must name shared storage on a cluster.
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tallyflow.plans import cells, employees, ingest, layout, log_reports, people, terms, text_reports, visitors, words
from tallyflow.session import build_session
from tallyflow.streaming import jobs as streaming

Job = Callable[[SparkSession, str], DataFrame]


def available_jobs() -> dict[str, Job]:
    """Every job that takes only a session and a data folder, by name."""
    modules = (visitors, log_reports, words, text_reports, terms, people, cells, employees, ingest, layout, streaming)
    names = {
        visitors: [
            "daily_top_pages", "daily_pages_from_third_rank", "daily_top_pages_preview",
            "daily_top_page_lists", "city_daily_top_pages", "daily_page_unique_visitors",
            "daily_page_unique_visitors_approx", "weekly_page_visitors_approx",
            "daily_unique_visitors", "city_daily_unique_visitors", "visit_log_parse",
            "top_visitors", "visitor_first_last_day", "late_visit_lines", "visit_line_quality",
            "page_rank_day_over_day", "distinct_visit_lines", "visit_line_sample",
        ],
        log_reports: [
            "host_log_completeness", "visitor_sessions", "visitor_retention", "nightly_visitor_refresh",
            "visit_typed_load", "visit_page_sketches", "daily_top_page_detail",
        ],
        text_reports: ["watched_word_report", "file_keywords"],
        words: [
            "word_count", "word_count_non_blank", "line_tokens", "lines_containing",
            "token_bucket_sort", "cached_line_stats", "per_partition_tokens", "sorted_vocabulary",
            "words_by_length", "words_in_length_order", "word_count_by_file", "top_words", "word_document_frequency",
            "distinct_words_per_file_approx", "partition_line_counts", "visit_and_text_lines_union",
        ],
        terms: [
            "term_score_owner_join", "term_score_owner_left_join", "term_score_owner_right_join",
            "term_score_owner_full_join", "term_cogroup", "term_values", "term_score_totals", "common_terms",
            "word_count_with_scores",
        ],
        people: [
            "teenage_people_copy", "address_length_export", "people_average_age",
            "people_age_row_number", "mean_age_by_address", "people_save_and_load",
            "age_percentiles_by_address",
        ],
        cells: ["wide_column_people_decode", "cell_latest_values", "people_merge_from_cells", "people_profile_history"],
        employees: [
            "employee_typed_scan", "department_headcount", "employees_unknown_department",
            "employee_salary_by_department", "employee_rank_in_department",
            "employee_reporting_depth", "manager_span_of_control", "department_job_grid",
            "employee_hire_cohorts",
        ],
        ingest: ["hourly_log_ingest", "list_log_partitions", "hourly_partition_counts"],
        layout: ["visit_lines_repartition", "visit_lines_coalesce"],
        streaming: ["streaming_word_count", "streaming_daily_page_uv", "streaming_daily_top_pages"],
    }
    return {name: getattr(module, name) for module in modules for name in names[module]}


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="tallyflow", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("list", help="list the jobs")
    run = commands.add_parser("run", help="run one job")
    run.add_argument("job")
    run.add_argument("--data", required=True, help="folder holding the input tables")
    run.add_argument("--out", help="write the result here")
    run.add_argument("--format", default="parquet", help="output format (default parquet)")
    run.add_argument("--show", type=int, default=0, help="print this many result rows")
    args = parser.parse_args(argv)

    jobs = available_jobs()
    if args.command == "list":
        print("\n".join(sorted(jobs)))
        return 0
    if args.job not in jobs:
        parser.error(f"unknown job {args.job!r}; see 'tallyflow list'")
    spark = build_session()
    result = jobs[args.job](spark, args.data)
    if args.out:
        result.write.mode("errorifexists").format(args.format).save(args.out)
    if args.show:
        result.show(args.show, truncate=False)
    if not args.out and not args.show:
        result.write.format("noop").mode("overwrite").save()
    return 0


if __name__ == "__main__":
    sys.exit(main())
