"""Visitor jobs against SQL statements of their results on the generated tables."""

import os

import pytest

from tallyflow.plans import visitors, visitors_sql
from tests.oracle import assert_same_rows

CASES = [
    (visitors.daily_top_pages, visitors_sql.DAILY_TOP_PAGES_SQL, True),
    (visitors.daily_pages_from_third_rank, visitors_sql.DAILY_PAGES_FROM_THIRD_RANK_SQL, True),
    (visitors.daily_top_pages_preview, visitors_sql.DAILY_TOP_PAGES_PREVIEW_SQL, True),
    (visitors.daily_top_page_lists, visitors_sql.DAILY_TOP_PAGE_LISTS_SQL, True),
    (visitors.city_daily_top_pages, visitors_sql.CITY_DAILY_TOP_PAGES_SQL, False),
    (visitors.daily_page_unique_visitors, visitors_sql.DAILY_PAGE_UNIQUE_VISITORS_SQL, False),
    (visitors.daily_unique_visitors, visitors_sql.DAILY_UNIQUE_VISITORS_SQL, False),
    (visitors.city_daily_unique_visitors, visitors_sql.CITY_DAILY_UNIQUE_VISITORS_SQL, False),
    (visitors.visit_log_parse, visitors_sql.VISIT_LOG_PARSE_SQL, False),
    (visitors.top_visitors, visitors_sql.TOP_VISITORS_SQL, False),
    (visitors.visitor_first_last_day, visitors_sql.VISITOR_FIRST_LAST_DAY_SQL, False),
    (visitors.late_visit_lines, visitors_sql.LATE_VISIT_LINES_SQL, False),
    (visitors.visit_line_quality, visitors_sql.VISIT_LINE_QUALITY_SQL, False),
    (visitors.page_rank_day_over_day, visitors_sql.PAGE_RANK_DAY_OVER_DAY_SQL, False),
    (visitors.distinct_visit_lines, visitors_sql.DISTINCT_VISIT_LINES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, job, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)
