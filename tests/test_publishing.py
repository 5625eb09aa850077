"""Published tables link up, and a run that breaks off leaves what was there before."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinelytics.plans import credit_refresh, publishing
from cinelytics.sources import DUMPS, Catalog
from cinelytics.sources.releases import Release
from tests.compare import assert_same_rows
from tests.fixtures import write_tables

M = "\\N"
# Made-up rows: tt3 and nm3 exist nowhere, and some lines repeat.
TABLES = {
    "title_basics": [(t, "movie", "T", "T", "0", "1999", M, M, "Drama") for t in ("tt1", "tt2", "tt2")],
    "title_ratings": [("tt1", "5.0", "10"), ("tt3", "5.0", "10")],
    "title_episode": [("tt2", "tt1", "1", "1"), ("tt1", "tt3", "1", "2"), ("tt2", None, "1", "3")],
    "title_principals": [("tt1", "1", "nm1", "actor", M, M)] * 2 + [("tt1", "2", "nm3", "actor", M, M), ("tt3", "1", "nm1", "actor", M, M)],
    "title_crew": [("tt1", "nm2,nm3,nm1,nm3", "nm3"), ("tt3", "nm3", M)],
    "name_basics": [("nm1", "A", M, M, "", "tt3,tt2,tt1"), ("nm2", "B", M, M, "", M)],
}


def test_rows_that_lead_nowhere_are_set_aside(spark, scratch):
    store = f"{scratch}/store"
    report = publishing.publish_catalog(write_tables(spark, scratch, TABLES), store)
    found = {r["table_name"]: tuple(r)[1:] for r in report.collect()}
    assert found == {
        "title_basics": (3, 1, 0, 2, 0),
        "title_ratings": (2, 0, 1, 1, 0),
        "title_episode": (3, 0, 2, 1, 0),
        "title_principals": (4, 1, 2, 1, 0),
        "title_akas": (0, 0, 0, 0, 0),
        "title_crew": (2, 0, 1, 1, 3),
        "name_basics": (2, 0, 0, 2, 1),
    }
    crew = publishing.read_published(spark, store, "title_crew").first()
    assert (crew["directors"], crew["writers"]) == (["nm2", "nm1"], [])
    assert publishing.read_orphans(spark, store, "title_crew").first()["directors"] == ["nm3"]


def test_people_without_an_id_lose_their_missing_titles_only(spark, scratch):
    # Made-up people: three have no id, two of them are copies.
    people = [(None, "A", M, M, "", "tt3,tt1,tt3")] * 2 + [(None, "B", M, M, "", "tt2,tt4"), ("nm1", "C", M, M, "", M)]
    catalog = write_tables(spark, scratch, TABLES | {"name_basics": people})
    found = {r["table_name"]: tuple(r)[1:] for r in publishing.publish_catalog(catalog, f"{scratch}/store").collect()}
    assert found["name_basics"] == (4, 1, 0, 3, 3)
    published = publishing.read_published(spark, f"{scratch}/store", "name_basics").collect()
    assert {r["primaryName"]: r["knownForTitles"] for r in published} == {"A": ["tt1"], "B": ["tt2"], "C": []}


def test_every_published_id_leads_to_a_published_row(spark, data_root, scratch):
    catalog = Catalog(spark, f"{data_root}/odd")
    assert_same_rows(publishing.publish_catalog(catalog, scratch), publishing.PUBLISH_CATALOG_SQL, f"{data_root}/odd")
    tables = {t: publishing.read_published(spark, scratch, t) for t in DUMPS}
    for table, links in publishing.LINKS.items():
        for column, target in links.items():
            ids = tables[table].select(F.explode(column) if column in ("directors", "writers", "knownForTitles") else column).toDF("id")
            assert ids.join(tables[target].toDF("id", *tables[target].columns[1:]), "id", "left_anti").isEmpty(), (table, column)
    before = {t: sorted(map(repr, df.collect())) for t, df in tables.items()}
    publishing.publish_catalog(catalog, scratch)
    assert {t: sorted(map(repr, publishing.read_published(spark, scratch, t).collect())) for t in DUMPS} == before


def test_a_broken_run_leaves_the_earlier_tables(spark, scratch, monkeypatch):
    store = f"{scratch}/store"
    catalog = write_tables(spark, scratch, TABLES)
    with pytest.raises(ValueError, match="nothing is published"):
        publishing.read_published(spark, store, "title_ratings")
    publishing.publish_catalog(catalog, store)
    first = Release.current(spark, store).folder

    def fail(*_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(publishing, "drop_missing_ids", fail)
        with pytest.raises(OSError):
            publishing.publish_catalog(catalog, store)
    assert Release.current(spark, store).folder == first
    assert publishing.read_published(spark, store, "title_ratings").count() == 1
    publishing.publish_catalog(catalog, store)
    assert Release.current(spark, store).folder != first


def test_the_log_leads_from_one_dump_to_the_next(spark, data_root, scratch):
    folder = f"{data_root}/odd"
    dump = Catalog(spark, folder).raw("title_principals")
    later = Catalog(spark, folder, suffix="_next").raw("title_principals")
    assert credit_refresh.refresh_credits(spark, scratch, dump).where("change <> 'added'").isEmpty()
    stored = {tuple(r)[:2]: r["credit"] for r in credit_refresh.read_credits(spark, scratch).collect()}
    log = credit_refresh.refresh_credits(spark, scratch, later)
    assert_same_rows(log, credit_refresh.CREDITS_REFRESH_SQL, folder)
    for r in log.collect():
        key = (r["tconst"], r["ordering"])
        assert stored.pop(key, None) == r["before"]
        if r["after"] is not None:
            stored[key] = r["after"]
    assert {tuple(r)[:2]: r["credit"] for r in credit_refresh.read_credits(spark, scratch).collect()} == stored
    assert stored == {tuple(r)[:2]: r["credit"] for r in credit_refresh.decode_credits(later).collect()}
    current = Release.current(spark, scratch).folder
    assert credit_refresh.refresh_credits(spark, scratch, later).isEmpty()
    assert Release.current(spark, scratch).folder == current


def test_a_refresh_that_broke_off_is_made_up_for(spark, scratch, monkeypatch):
    schema = DUMPS["title_principals"].wire_schema
    # Made-up credits: one goes, one changes its role, one is new.
    old = spark.createDataFrame([("tt1", "1", "nm1", "actor", M, '["A"]'), ("tt1", "2", "nm2", "actor", M, M)], schema)
    new = spark.createDataFrame([("tt1", "1", "nm1", "actor", M, '["B"]'), ("tt2", "1", "nm2", "actor", "", None)] * 2, schema)
    credit_refresh.refresh_credits(spark, scratch, old)

    def fail(_):
        raise OSError("disk full")

    with monkeypatch.context() as broken:
        broken.setattr(Release, "publish", fail)
        with pytest.raises(OSError):
            credit_refresh.refresh_credits(spark, scratch, new)
    assert credit_refresh.read_credits(spark, scratch).count() == 2
    log = {(r["tconst"], r["ordering"]): r["change"] for r in credit_refresh.refresh_credits(spark, scratch, new).collect()}
    assert log == {("tt1", "1"): "changed", ("tt1", "2"): "removed", ("tt2", "1"): "added"}
