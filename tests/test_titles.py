"""Complete title records from small invented tables."""

from __future__ import annotations

from decimal import Decimal

from cinelytics import jobs
from tests.fixtures import write_tables

M = "\\N"


def test_pages_gather_everything_about_a_title(spark, scratch):
    # Made-up titles, people and credits.
    write_tables(
        spark,
        scratch,
        {
            "title_basics": [
                ("tt1", "tvSeries", "Show", "Show", "0", "2000", M, M, "News"),
                ("tt2", "tvEpisode", "First", "First", "0", M, M, M, M),
            ],
            "title_ratings": [("tt2", "7.5", "10"), ("tt9", "1.0", "5")],
            "title_episode": [("tt2", "tt1", "1", "3")],
            "title_principals": [
                ("tt2", "10", "nm2", "self", M, '["Host"]'),
                ("tt2", "2", "nm1", "actor", M, '["A \\"B\\"","C"]'),
                ("tt2", "2", "nm1", "actor", M, '["A \\"B\\"","C"]'),
                ("tt2", "3", "nm1", "composer", M, M),
            ],
            "title_akas": [("tt2", "2", "Erste", "DE", "de", M, M, "0"), ("tt2", "1", "First", M, M, "original", M, "1")],
            "title_crew": [("tt2", "nm2,nm1,nm2", M)],
            "name_basics": [("nm1", "One", M, M, "", M), ("nm1", "One", M, M, "", M)],
        },
    )
    show, first = sorted(jobs.title_pages(spark, scratch).collect())
    assert tuple(show)[:7] == ("tt1", "tvSeries", "Show", 2000, ["News"], None, None)
    assert tuple(show)[7:] == (None, None, None, None, [], [], [], [])
    assert tuple(first)[5:11] == (Decimal("7.5"), 10, "tt1", "Show", 1, 3)
    assert first["directors"] == [("nm2", None), ("nm1", "One"), ("nm2", None)]
    assert first["writers"] == []
    assert first["performers"] == [(2, "nm1", "One", "actor", ['A "B"', "C"]), (10, "nm2", None, "self", ["Host"])]
    assert first["localized"] == [(1, "First", None, None), (2, "Erste", "DE", "de")]
