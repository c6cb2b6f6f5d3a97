from __future__ import annotations

import pytest

from panelrisk.llm import queries, queries_sql
from tests.helpers import assert_same_table, run_sql

CASES = {
    queries.archived_pages: queries_sql.ARCHIVED_PAGES,
    queries.best_matching_vectors: queries_sql.BEST_MATCHING_VECTORS,
    queries.source_mix: queries_sql.SOURCE_TARGETS,
    queries.near_duplicate_classes: queries_sql.NEAR_DUPLICATE_CLASSES,
}


@pytest.mark.parametrize("job", CASES, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, small, job):
    expected = run_sql(CASES[job], small)
    assert_same_table(job(spark, small).select(expected.column_names), expected)
