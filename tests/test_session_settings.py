"""Results do not depend on the caller's shuffle and adaptive-execution settings."""

from __future__ import annotations

import pytest

from cinelytics import jobs
from cinelytics.plans import people, ratings, steps
from tests.compare import assert_same_rows

SETTINGS = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.shuffle.partitions": "37",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture
def other_settings(spark):
    before = {k: spark.conf.get(k) for k in SETTINGS}
    for k, v in SETTINGS.items():
        spark.conf.set(k, v)
    yield
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.rank_all_titles, ratings.RANK_ALL_TITLES_SQL),
        (jobs.rating_bucket_per_title, ratings.RATING_BUCKET_PER_TITLE_SQL),
        (steps.row_number_global, steps.ROW_NUMBER_GLOBAL_SQL),
        (jobs.cast_list_bracketed, people.CAST_LIST_BRACKETED_SQL),
        (jobs.top_billed_cast, people.TOP_BILLED_CAST_SQL),
    ],
    ids=["rank_all_titles", "rating_bucket_per_title", "row_number_global", "cast_list_bracketed", "top_billed_cast"],
)
def test_same_rows_under_other_settings(spark, data_root, other_settings, job, sql):
    tables = f"{data_root}/sf0.01"
    assert_same_rows(job(spark, tables), sql, tables)
