"""Any earlier dump can be given back from the history, and series on air equal a count per year."""

from __future__ import annotations

import random
from decimal import Decimal

import pytest

from cinelytics.plans import rating_history
from cinelytics.sources.releases import Release

SCHEMA = "tconst string, averageRating decimal(3,1), numVotes int"
M = "\\N"


def dumps(seed: int, days: int) -> list[list[tuple]]:
    """Made-up ratings dumps: titles come and go, and some change or lose their rating."""
    rng = random.Random(seed)
    return [
        [(f"tt{i}", rng.choice([None, Decimal("5.0"), Decimal("6.5")]), rng.choice([None, 10, 11])) for i in range(40) if rng.random() < 0.7]
        for _ in range(days)
    ]


def rows(df) -> list[str]:
    return sorted(map(repr, map(tuple, df.collect())))


def test_every_refresh_can_be_rebuilt(spark, scratch):
    days = dumps(5, 4)
    for number, day in enumerate(days, 1):
        rating_history.take_in_ratings(spark, scratch, spark.createDataFrame(day + day[:3], SCHEMA), number)
    for number, day in enumerate(days, 1):
        assert rows(rating_history.ratings_as_of(spark, scratch, number)) == sorted(map(repr, day))
    history = rows(rating_history.read_history(spark, scratch))
    again = rating_history.take_in_ratings(spark, scratch, spark.createDataFrame(days[-1], SCHEMA), len(days))
    assert rows(again) == history
    # A title's rows follow each other, and neighbours differ.
    by_title = {}
    for r in sorted(map(tuple, rating_history.read_history(spark, scratch).collect()), key=lambda r: r[:2]):
        before = by_title.get(r[0])
        assert before is None or before[2] < r[1] or (before[2] == r[1] and before[3:] != r[3:])
        by_title[r[0]] = r


def test_a_run_that_broke_off_is_made_up_for(spark, scratch, monkeypatch):
    first, second = (spark.createDataFrame(day, SCHEMA) for day in dumps(6, 2))
    rating_history.take_in_ratings(spark, scratch, first, 1)
    before = rows(rating_history.read_history(spark, scratch))

    def fail(_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(Release, "publish", fail)
        with pytest.raises(OSError):
            rating_history.take_in_ratings(spark, scratch, second, 2)
    assert rows(rating_history.read_history(spark, scratch)) == before
    rating_history.take_in_ratings(spark, scratch, second, 2)
    assert rows(rating_history.ratings_as_of(spark, scratch, 2)) == rows(second)
