"""Physical plans have the shapes the jobs are designed for."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from cinelytics import jobs
from cinelytics.plans import publishing
from cinelytics.sources import Catalog


def _plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


# Jobs that write files or run to completion on their own (streams, model
# fitting, iterative rounds, reports that collect) are left out; their plans
# are made of the same operators.
_ACTIVE = {
    "stats_report",
    "partition_profile",
    "export_samples",
    "quarantine_malformed_values",
    "streaming_load_principals",
    "streaming_credit_counts",
    "streaming_genre_ratings",
    "degrees_of_separation",
    "collaboration_components",
    "person_rank",
    "rating_predictor",
    "upsert_ratings_snapshot",
}
LAZY_JOBS = sorted(n for n in jobs.available_jobs() if n not in _ACTIVE)


@pytest.mark.parametrize("name", LAZY_JOBS)
def test_no_python_evaluation(spark, tables, name):
    plan = _plan(getattr(jobs, name)(spark, tables))
    for node in ("EvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas", "applySchemaToPythonRDD"):
        assert node not in plan, node


def test_top_n_is_a_per_task_top_k(spark, tables):
    assert "TakeOrderedAndProject" in _plan(jobs.top_n_by_genre(spark, tables))


def test_per_genre_top_n_limits_before_the_shuffle(spark, tables):
    assert "WindowGroupLimit" in _plan(jobs.top_n_every_genre(spark, tables))


def test_ranks_read_only_needed_columns(spark, tables):
    plan = _plan(jobs.rank_all_titles(spark, tables))
    # Positions come from rows written before; the ranks' histogram needs the rating alone.
    assert "ReadSchema: struct<averageRating:string>" in plan
    assert "numVotes" not in plan


@pytest.mark.parametrize("name", ["title_name_index", "career_span", "duplicate_key_report", "person_filmography"])
def test_grouped_rows_use_all_shuffle_partitions(spark, tables, name):
    # Spark merges partitions by compressed size unless their number is given.
    plan = _plan(getattr(jobs, name)(spark, tables))
    assert "REPARTITION_BY_NUM" in plan
    assert "REPARTITION_BY_COL" not in plan


@pytest.fixture
def large_tables(spark, tables):
    """Plans as for tables too large to broadcast."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield tables
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_published_credits_are_shuffled_once(spark, large_tables):
    plan = _plan(publishing.mark_orphans(Catalog(spark, large_tables), "title_principals"))
    assert len(re.findall(r"Exchange\nInput .*characters", plan)) == 1


def test_titles_are_not_shuffled_with_each_credit(spark, large_tables):
    plan = _plan(jobs.person_filmography(spark, large_tables))
    assert len(re.findall(r"Exchange\nInput .*primaryTitle", plan)) == 1
