"""Tests that corpus jobs expressible in SQL match their reference queries."""

import pytest

from tablevet.llm import jobs, restated
from tests.support import assert_matches_sql, warehouse_views


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (jobs.near_duplicates, restated.NEAR_DUPLICATES_SQL),
        (jobs.nearest_vectors, restated.NEAREST_VECTORS_SQL),
        (jobs.repeated_passages, restated.REPEATED_PASSAGES_SQL),
    ],
    ids=["near_duplicates", "nearest_vectors", "repeated_passages"],
)
def test_job_matches_sql_on_sample_data(spark, data_root, job, sql):
    warehouse_dir = str(data_root / "sf0.01")
    assert_matches_sql(
        job(spark, warehouse_dir), warehouse_views(warehouse_dir).sql(sql)
    )
