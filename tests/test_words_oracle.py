"""Word and term jobs against SQL statements of their results on the generated tables."""

import os

import pytest

from tallyflow.plans import layout, terms, terms_sql, words, words_sql
from tests.oracle import assert_same_rows

CASES = [
    (words.word_count, words_sql.WORD_COUNT_SQL, False),
    (words.word_count_non_blank, words_sql.WORD_COUNT_NON_BLANK_SQL, False),
    (words.line_tokens, words_sql.LINE_TOKENS_SQL, False),
    (words.lines_containing, words_sql.LINES_CONTAINING_SQL, False),
    (words.per_partition_tokens, words_sql.PER_PARTITION_TOKENS_SQL, False),
    (words.token_bucket_sort, words_sql.TOKEN_BUCKET_SORT_SQL, False),
    (words.cached_line_stats, words_sql.CACHED_LINE_STATS_SQL, False),
    (words.sorted_vocabulary, words_sql.SORTED_VOCABULARY_SQL, True),
    (words.words_by_length, words_sql.WORDS_BY_LENGTH_SQL, False),
    (words.words_in_length_order, words_sql.WORDS_IN_LENGTH_ORDER_SQL, False),
    (words.word_count_by_file, words_sql.WORD_COUNT_BY_FILE_SQL, False),
    (words.top_words, words_sql.TOP_WORDS_SQL, False),
    (words.word_document_frequency, words_sql.WORD_DOCUMENT_FREQUENCY_SQL, False),
    (words.visit_and_text_lines_union, words_sql.VISIT_AND_TEXT_LINES_UNION_SQL, False),
    (layout.visit_lines_repartition, words_sql.VISIT_LINES_REPARTITION_SQL, False),
    (layout.visit_lines_coalesce, words_sql.VISIT_LINES_COALESCE_SQL, False),
    (terms.term_score_owner_join, terms_sql.TERM_SCORE_OWNER_JOIN_SQL, False),
    (terms.term_score_owner_left_join, terms_sql.TERM_SCORE_OWNER_LEFT_JOIN_SQL, False),
    (terms.term_score_owner_right_join, terms_sql.TERM_SCORE_OWNER_RIGHT_JOIN_SQL, False),
    (terms.term_score_owner_full_join, terms_sql.TERM_SCORE_OWNER_FULL_JOIN_SQL, False),
    (terms.term_cogroup, terms_sql.TERM_COGROUP_SQL, False),
    (terms.term_values, terms_sql.TERM_VALUES_SQL, True),
    (terms.term_score_totals, terms_sql.TERM_SCORE_TOTALS_SQL, False),
    (terms.owner_score_totals, terms_sql.OWNER_SCORE_TOTALS_SQL, False),
    (terms.term_typical_scores, terms_sql.TERM_TYPICAL_SCORES_SQL, False),
    (terms.term_score_lists, terms_sql.TERM_SCORE_LISTS_SQL, False),
    (terms.common_terms, terms_sql.COMMON_TERMS_SQL, False),
    (terms.word_count_with_scores, terms_sql.WORD_COUNT_WITH_SCORES_SQL, False),
]


@pytest.mark.parametrize("job,sql,ordered", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_matches_result_sql(spark, data_root, job, sql, ordered, folder):
    data_dir = f"{data_root}/{folder}"
    if not os.path.isdir(data_dir):
        pytest.skip(f"no {folder} tables")
    assert_same_rows(job(spark, data_dir), data_dir, sql, ordered=ordered)


SALTED = [
    (terms.term_score_owner_join, terms_sql.TERM_SCORE_OWNER_JOIN_SQL),
    (terms.term_score_owner_left_join, terms_sql.TERM_SCORE_OWNER_LEFT_JOIN_SQL),
    (terms.term_score_owner_right_join, terms_sql.TERM_SCORE_OWNER_RIGHT_JOIN_SQL),
    (terms.term_score_owner_full_join, terms_sql.TERM_SCORE_OWNER_FULL_JOIN_SQL),
]


@pytest.mark.parametrize("job,sql", SALTED, ids=[c[0].__name__ for c in SALTED])
def test_salted_term_joins(spark, data_root, job, sql):
    # A small task size makes the most frequent term hot at this scale.
    data_dir = f"{data_root}/sf0.01"
    assert_same_rows(job(spark, data_dir, rows_per_task=100), data_dir, sql)
