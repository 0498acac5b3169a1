"""Log and text reports against SQL statements of their results, and their side tables."""

import datetime as dt
import os

import pytest

from tallyflow.plans import cells, cells_sql, log_reports, log_reports_sql, text_reports, text_reports_sql, visitors
from tallyflow.session import run_database
from tests.oracle import assert_same_rows

CASES = [
    (log_reports.host_log_completeness, log_reports_sql.HOST_LOG_COMPLETENESS_SQL, False),
    (log_reports.visitor_sessions, log_reports_sql.VISITOR_SESSIONS_SQL, False),
    (log_reports.visitor_retention, log_reports_sql.VISITOR_RETENTION_SQL, False),
    (log_reports.nightly_visitor_refresh, log_reports_sql.NIGHTLY_VISITOR_REFRESH_SQL, False),
    (log_reports.visit_typed_load, log_reports_sql.VISIT_TYPED_LOAD_SQL, False),
    (log_reports.daily_top_page_detail, log_reports_sql.DAILY_TOP_PAGE_DETAIL_SQL, True),
    (text_reports.watched_word_report, text_reports_sql.WATCHED_WORD_REPORT_SQL, False),
    (text_reports.file_keywords, text_reports_sql.FILE_KEYWORDS_SQL, False),
    (cells.people_profile_history, cells_sql.PEOPLE_PROFILE_HISTORY_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, job, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


def test_typed_load_sets_misfits_aside(spark, tmp_path):
    # Log lines made up for the test.
    lines = ["7\t2023-05-01\tx", "-12\t2023-02-30", "3000000000\t2023-05-01", "8", "\t\t", "9\t2023-05-02\n"]
    spark.createDataFrame([("f", line) for line in lines], "path string, value string").write.parquet(
        f"{tmp_path}/visit_lines.parquet")
    loaded = log_reports.visit_typed_load(spark, str(tmp_path), "n INT, day DATE", f"{tmp_path}/rejected")
    assert loaded.schema.simpleString() == "struct<n:int,day:date>"
    assert [tuple(r) for r in loaded.collect()] == [(7, dt.date(2023, 5, 1))]
    rejected = {r["value"]: r["failed_column"] for r in spark.read.parquet(f"{tmp_path}/rejected").collect()}
    assert rejected == {lines[1]: "day", lines[2]: "n", lines[3]: "day", lines[4]: "n", lines[5]: "day"}


def test_sessions_count_each_page_once(spark, tmp_path):
    # Log lines made up for the test: pages seen again within a session, across midnight and after a break.
    seen = [("2024022822", "a"), ("2024022823", "b"), ("2024022900", "a"), ("2024022900", "a"), ("2024022900", "c"),
            ("2024022902", "a"), ("2024022902", "d"), ("1969123123", "a"), ("1970010100", "a")]
    spark.createDataFrame([(f"logs/{hour}_x.log", f"10.0.0.1\t2024-02-28\t{page}\tx") for hour, page in seen],
                          "path string, value string").write.parquet(f"{tmp_path}/visit_lines.parquet")
    sessions = log_reports.visitor_sessions(spark, str(tmp_path))
    assert sorted(tuple(r)[1:] for r in sessions.collect()) == [
        ("1969123123", "1970010100", 2, 2, 1), ("2024022822", "2024022900", 3, 5, 3), ("2024022902", "2024022902", 1, 2, 2)]


def test_stored_sketches_tell_visitors(spark, sf001, tmp_path):
    path = f"{tmp_path}/sketches"
    told = {(r["date"], r["page"]): r["uv_estimate"] for r in log_reports.visit_page_sketches(spark, sf001, path).collect()}
    exact = {(r["date"], r["page"]): r["uv"] for r in visitors.daily_page_unique_visitors(spark, sf001).collect()}
    assert told.keys() == exact.keys()
    assert all(told[k] == n if n < 100 else abs(told[k] - n) <= 0.1 * n for k, n in exact.items())
    seen = visitors.read_visits(spark, sf001).where("date BETWEEN '2024-03-04' AND '2024-03-09'")
    several = {r["page"]: r["uv"] for r in visitors.unique_visitors(seen, ["page"]).collect()}
    combined = {r["page"]: r["visitors_estimate"] for r in
                log_reports.visitors_on_dates(spark, path, "2024-03-04", "2024-03-09").collect()}
    assert combined.keys() == several.keys()
    assert all(abs(combined[p] - n) <= 0.1 * n for p, n in several.items())


def test_words_of_text_files(spark, tmp_path):
    # Text made up for the test: each kind of line break, and a file that another pattern would take.
    (tmp_path / "a.txt").write_bytes(b"plum fig\r\nfig \rkiwi\n\n")
    (tmp_path / "b.txt").write_bytes(b"kiwi")
    (tmp_path / "c.log").write_bytes(b"plum")
    counts = {r["word"]: r["count"] for r in text_reports.text_file_word_count(spark, f"{tmp_path}/*.txt").collect()}
    assert counts == {"plum": 1, "fig": 2, "kiwi": 2, "": 1}


def test_empty_watch_list(spark, sf0001):
    assert text_reports.watched_word_report(spark, sf0001, []).count() == 0


def test_visitor_refresh_in_any_order_equals_a_fresh_start(spark, sf001):
    database = run_database(spark, "refresh_test")

    def refresh(as_of, into=None):
        return sorted(map(tuple, log_reports.nightly_visitor_refresh(spark, sf001, as_of, into).collect()))

    # A skipped week, a repeated night, the next one, and an earlier one after them.
    for as_of in ("2024-03-08", "2024-03-15", "2024-03-15", "2024-03-16", "2024-03-10"):
        assert refresh(as_of, database) == refresh(as_of) != []
    stored = sorted(map(tuple, spark.table(f"{database}.visitor_counts").collect()))
    refresh("2024-03-16", database)
    assert stored == sorted(map(tuple, spark.table(f"{database}.visitor_counts").collect()))
