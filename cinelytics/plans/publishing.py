"""Turning the seven dumps into one clean set of typed tables in which every id leads somewhere.

The dumps are cut at different moments, so some rows point to titles or people that
another dump lacks.  Such orphans are set aside next to the published table, exact
repeats are dropped, and ids that lead nowhere are taken out of lists.  Titles and
people themselves are never orphans, so one pass over each table is enough.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.operators.iterative import materialize
from cinelytics.operators.layout import spread_by
from cinelytics.operators.skew import hot_keys, salted_lookup
from cinelytics.sources.catalog import Catalog
from cinelytics.sources.releases import Release
from cinelytics.sources.schemas import DUMPS, LIST, duckdb_decoded_views

#: Which column or list of a dump points to which other dump (to the first column of that).
LINKS: dict[str, dict[str, str]] = {
    "title_basics": {},
    "title_ratings": {"tconst": "title_basics"},
    "title_episode": {"tconst": "title_basics", "parentTconst": "title_basics"},
    "title_principals": {"tconst": "title_basics", "nconst": "name_basics"},
    "title_akas": {"titleId": "title_basics"},
    "title_crew": {"tconst": "title_basics", "directors": "name_basics", "writers": "name_basics"},
    "name_basics": {"knownForTitles": "title_basics"},
}

REPORT_SCHEMA = "table_name string, rows bigint, repeats bigint, orphans bigint, published bigint, removed_ids bigint"


def _ids(catalog: Catalog, dump: str, name: str) -> DataFrame:
    """The distinct ids of ``dump``, in a column called ``name``."""
    return catalog.table(dump).select(F.col(DUMPS[dump].key[0]).alias(name)).distinct()


def _lists(table: str) -> list[str]:
    """The lists of ``table`` whose elements point to another dump."""
    return [c for c, kind in DUMPS[table].columns if kind == LIST and c in LINKS[table]]


def _rows(catalog: Catalog, table: str) -> tuple[DataFrame, str]:
    """The decoded rows of ``table``, and the column by which what is missing from their lists finds them.

    That is the key, if a row without one is an orphan anyway.  No join finds a null key,
    so the others get a hash of all columns, ``__row``.
    """
    rows, key = catalog.table(table), DUMPS[table].key[0]
    if key in LINKS[table] or not _lists(table):
        return rows, key
    return rows.withColumn("__row", F.xxhash64(*rows.columns)), "__row"


def mark_orphans(catalog: Catalog, table: str) -> DataFrame:
    """The distinct decoded rows of ``table``, with ``orphan``: whether an id of theirs leads nowhere."""
    rows, place = _rows(catalog, table)
    ids = [c for c in LINKS[table] if c not in _lists(table)]
    # Equal rows have equal ids, so they are found in the partitions that the next join uses.
    rows = spread_by(rows, *ids or [place]).dropDuplicates()
    if not ids:
        return rows.withColumn("orphan", F.lit(False))
    known = {c: _ids(catalog, LINKS[table][c], c).withColumn(f"__{c}_found", F.lit(True)) for c in ids}
    missing = reduce(or_, [F.col(f"__{c}_found").isNull() for c in ids])
    if len(ids) == 1:
        return rows.join(known[ids[0]], ids, "left").select(*rows.columns, missing.alias("orphan"))
    # Rows with several ids stay where they are: only the ids are sent to each dump they point to.
    links = catalog.table(table).select(*ids).dropna()
    for column in ids:
        # A title has a bounded number of rows; a person or a series may have a tenth of all.
        own_key = column == DUMPS[table].key[0]
        hot = [] if own_key else hot_keys(catalog.table(table), column)
        links = salted_lookup(links, known[column], column, hot=hot)
    lost = links.where(missing).select(*ids).distinct().withColumn("__lost", F.lit(True))
    orphan = reduce(or_, [F.col(c).isNull() for c in ids], F.col("__lost").isNotNull())
    # Distinct ids are spread evenly: a hash table of them takes less memory than sorting the rows.
    return rows.join(lost.hint("shuffle_hash"), ids, "left").select(*rows.columns, orphan.alias("orphan"))


def drop_missing_ids(catalog: Catalog, table: str, marked: DataFrame) -> DataFrame:
    """The rows of :func:`mark_orphans`, those to publish without the list elements that lead nowhere.

    The other elements keep their order.  ``removed`` says how many were taken out of a row.
    """
    lists = _lists(table)
    (target,) = {LINKS[table][c] for c in lists}
    rows, place = _rows(catalog, table)
    listed = rows.select(place, F.explode(F.array_distinct(F.concat(*lists))).alias("id"))
    known = _ids(catalog, target, "id").withColumn("__found", F.lit(True))
    missing = salted_lookup(listed, known, "id").where("__found is null")
    # Should two rows share a place, both lose the same missing ids, as they must.
    gone = missing.groupBy(place).agg(F.collect_set("id").alias("__gone"))
    stays = F.col("orphan") | F.col("__gone").isNull()
    kept = {c: F.when(stays, F.col(c)).otherwise(F.filter(c, lambda x: ~F.array_contains("__gone", x))) for c in lists}
    removed = sum((F.size(c) - F.size(kept[c]) for c in lists), F.lit(0))
    columns = [kept[c].alias(c) if c in lists else F.col(c) for c in DUMPS[table].column_names]
    return marked.join(gone, place, "left").select(*columns, "orphan", removed.alias("removed"))


def publish_catalog(catalog: Catalog, store: str) -> DataFrame:
    """Publish all seven dumps in ``store``, in place of what an earlier run published there.

    Returns one row for each dump: all its ``rows``, ``repeats`` (further copies of a row),
    ``orphans``, ``published`` rows, and ``removed_ids``, the elements taken out of lists of
    published rows.  Rows count as copies if they are equal after decoding.  Read the
    tables with :func:`read_published` and :func:`read_orphans`.
    """
    release = Release(catalog.spark, store)
    report = []
    for table in DUMPS:
        rows = mark_orphans(catalog, table)
        removed = 0
        if _lists(table):
            rows = materialize(drop_missing_ids(catalog, table, rows))
            removed = rows.agg(F.sum("removed")).first()[0] or 0
            rows = rows.drop("removed")
        written = release.write(table, rows, by="orphan")
        kept, orphaned = written.agg(F.count_if(~F.col("orphan")), F.count_if("orphan")).first()
        total = catalog.raw(table).count()
        report.append((table, total, total - kept - orphaned, orphaned, kept, removed))
    release.publish()
    columns = [c.split() for c in REPORT_SCHEMA.split(", ")]
    lines = [F.struct(*[F.lit(v).cast(kind).alias(c) for v, (c, kind) in zip(line, columns)]) for line in report]
    return catalog.spark.range(1).select(F.inline(F.array(*lines)))


def _read(spark: SparkSession, store: str, table: str, orphan: bool) -> DataFrame:
    release = Release.current(spark, store)
    if release is None:
        raise ValueError(f"nothing is published in {store}")
    schema = T.StructType([*DUMPS[table].decoded_schema, T.StructField("orphan", T.BooleanType())])
    return release.read(table, schema).where(F.col("orphan") == orphan).drop("orphan")


def read_published(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The published rows of ``table``."""
    return _read(spark, store, table, False)


def read_orphans(spark: SparkSession, store: str, table: str) -> DataFrame:
    """The rows of ``table`` that were set aside because an id of theirs leads nowhere."""
    return _read(spark, store, table, True)


# --- reference SQL (DuckDB, over the raw tables) -------------------------------


def _publish_sql(table: str) -> str:
    kinds = dict(DUMPS[table].columns)
    known = {c: f"(SELECT {DUMPS[target].key[0]} FROM {target})" for c, target in LINKS[table].items()}
    linked = " AND ".join([f'coalesce("{c}" IN {ids}, false)' for c, ids in known.items() if kinds[c] != LIST] or ["true"])
    removed = [f'(SELECT count(*) FROM (SELECT unnest("{c}") AS id FROM p) WHERE id NOT IN {ids})' for c, ids in known.items() if kinds[c] == LIST]
    return (
        f"(WITH u AS (SELECT DISTINCT * FROM d_{table}), p AS (SELECT * FROM u WHERE {linked}) "
        f"SELECT '{table}' AS table_name, (SELECT count(*) FROM {table}) AS rows, "
        f"(SELECT count(*) FROM {table}) - (SELECT count(*) FROM u) AS repeats, "
        f"(SELECT count(*) FROM u) - (SELECT count(*) FROM p) AS orphans, "
        f"(SELECT count(*) FROM p) AS published, {' + '.join(removed or ['0'])} :: BIGINT AS removed_ids)"
    )


PUBLISH_CATALOG_SQL = duckdb_decoded_views(*DUMPS) + "\nUNION ALL\n".join(_publish_sql(t) for t in DUMPS)
