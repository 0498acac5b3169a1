"""People, cell, employee, ingest and streaming jobs against SQL statements of their results."""

import os

import pytest

from tallyflow.plans import (
    cells, cells_sql, employees, employees_sql, ingest, ingest_sql, people, people_sql,
    visitors_sql, words_sql,
)
from tallyflow.streaming import jobs as streaming
from tests.oracle import assert_same_rows

CASES = [
    (people.teenage_people_copy, people_sql.TEENAGE_PEOPLE_COPY_SQL),
    (people.address_length_export, people_sql.ADDRESS_LENGTH_EXPORT_SQL),
    (people.people_average_age, people_sql.PEOPLE_AVERAGE_AGE_SQL),
    (people.people_age_row_number, people_sql.PEOPLE_AGE_ROW_NUMBER_SQL),
    (people.mean_age_by_address, people_sql.MEAN_AGE_BY_ADDRESS_SQL),
    (people.people_save_and_load, people_sql.PEOPLE_SAVE_AND_LOAD_SQL),
    (cells.wide_column_people_decode, cells_sql.WIDE_COLUMN_PEOPLE_DECODE_SQL),
    (cells.cell_latest_values, cells_sql.CELL_LATEST_VALUES_SQL),
    (cells.people_merge_from_cells, cells_sql.PEOPLE_MERGE_FROM_CELLS_SQL),
    (employees.employee_typed_scan, employees_sql.EMPLOYEE_TYPED_SCAN_SQL),
    (employees.department_headcount, employees_sql.DEPARTMENT_HEADCOUNT_SQL),
    (employees.employees_unknown_department, employees_sql.EMPLOYEES_UNKNOWN_DEPARTMENT_SQL),
    (employees.employee_salary_by_department, employees_sql.EMPLOYEE_SALARY_BY_DEPARTMENT_SQL),
    (employees.employee_rank_in_department, employees_sql.EMPLOYEE_RANK_IN_DEPARTMENT_SQL),
    (employees.employee_reporting_depth, employees_sql.EMPLOYEE_REPORTING_DEPTH_SQL),
    (employees.manager_span_of_control, employees_sql.MANAGER_SPAN_OF_CONTROL_SQL),
    (employees.department_job_grid, employees_sql.DEPARTMENT_JOB_GRID_SQL),
    (employees.employee_hire_cohorts, employees_sql.EMPLOYEE_HIRE_COHORTS_SQL),
    (ingest.hourly_log_ingest, ingest_sql.HOURLY_LOG_INGEST_SQL),
    (ingest.list_log_partitions, ingest_sql.LIST_LOG_PARTITIONS_SQL),
    (ingest.hourly_partition_counts, ingest_sql.HOURLY_PARTITION_COUNTS_SQL),
    (streaming.streaming_word_count, words_sql.WORD_COUNT_SQL),
    (streaming.streaming_daily_page_uv, visitors_sql.DAILY_PAGE_UNIQUE_VISITORS_SQL),
    (streaming.streaming_daily_top_pages, visitors_sql.DAILY_TOP_PAGES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, job, sql, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, data_dir), data_dir, sql)
