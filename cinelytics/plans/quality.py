"""Data-quality reports over the dumps: markers, duplicates, dangling references, malformed values.

Each report scans a table once per measure group and aggregates with
map-side combining; only per-table or per-column summary rows are shuffled
to the final stage.  Reports over raw rows take the wire text as stored.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import NULL_MARKER, parse_int, parse_rating
from cinelytics.operators import spread_by, union_all
from cinelytics.sources import DUMPS
from cinelytics.sources.schemas import FLAG, RATING, WHOLE, duckdb_decoded_views

log = logging.getLogger(__name__)


def null_marker_profile(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """For every column of every dump: rows, true nulls, ``\\N`` markers and empty strings.

    One aggregation per table computes all of its columns' counts at once;
    the wide result row is then turned into one row per column.
    """
    frames = []
    for table, df in raw_tables.items():
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for i, c in enumerate(df.columns):
            v = F.col(f"`{c}`")
            aggs += [
                F.count(F.when(v.isNull(), F.lit(1))).alias(f"n{i}"),
                F.count(F.when(v == F.lit(NULL_MARKER), F.lit(1))).alias(f"m{i}"),
                F.count(F.when(v == F.lit(""), F.lit(1))).alias(f"e{i}"),
            ]
        wide = df.agg(*aggs)
        per_column = F.array(
            *[
                F.struct(
                    F.lit(c).alias("column_name"),
                    F.col(f"n{i}").alias("nulls"),
                    F.col(f"m{i}").alias("markers"),
                    F.col(f"e{i}").alias("empties"),
                )
                for i, c in enumerate(df.columns)
            ]
        )
        frames.append(
            wide.select(F.lit(table).alias("table_name"), F.col("__rows").alias("rows"), F.explode(per_column).alias("s"))
            .select("table_name", "s.column_name", "rows", "s.nulls", "s.markers", "s.empties")
        )
    return union_all(*frames)


def duplicate_key_report(raw_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per dump: rows, distinct documented keys, keys on several rows, and exact repeated rows."""
    frames = []
    for table, df in raw_tables.items():
        key = list(DUMPS[table].key)
        # One shuffle by key: whole rows group within their key's partition,
        # so both counts below reuse the same partitioning.
        by_row = spread_by(df, *key).groupBy(*[F.col(f"`{c}`") for c in df.columns]).agg(
            F.count(F.lit(1)).alias("c")
        )
        by_key = by_row.groupBy(*key).agg(F.sum("c").alias("c"), F.count(F.lit(1)).alias("d"))
        frames.append(
            by_key.agg(
                F.lit(table).alias("table_name"),
                F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("rows"),
                F.count(F.lit(1)).alias("keys"),
                F.count(F.when(F.col("c") >= 2, F.lit(1))).alias("repeated_keys"),
                (F.coalesce(F.sum("c"), F.lit(0)) - F.coalesce(F.sum("d"), F.lit(0))).cast("long").alias("exact_repeats"),
            )
        )
    return union_all(*frames)


def _reference_checks(refs: DataFrame, targets: DataFrame) -> DataFrame:
    """``relation, references, missing, distinct_missing`` for tagged ids against one target table.

    ``refs`` holds ``relation, id`` rows of every relation pointing at the
    same target.  Ids are counted per ``(relation, id)`` first (map-side), so
    a very common id crosses the shuffle as one row per task, and a single
    join matches them against the distinct target ids.
    """
    per_id = refs.groupBy("relation", "id").agg(F.count(F.lit(1)).alias("c"))
    known = targets.select("id").distinct().withColumn("hit", F.lit(True))
    matched = per_id.join(known, "id", "left")
    miss = F.col("hit").isNull()
    return matched.groupBy("relation").agg(
        F.coalesce(F.sum("c"), F.lit(0)).cast("long").alias("references"),
        F.coalesce(F.sum(F.when(miss, F.col("c"))), F.lit(0)).cast("long").alias("missing"),
        F.count(F.when(miss & F.col("id").isNotNull(), F.lit(1))).alias("distinct_missing"),
    )


def _tagged(relation: str, ids: DataFrame) -> DataFrame:
    return ids.select(F.lit(relation).alias("relation"), "id")


def _tagged_many(df: DataFrame, relations: dict[str, Column]) -> DataFrame:
    """``relation, id`` rows for several id columns or lists of one table, from a single scan."""
    def tag(relation: str):
        return lambda x: F.struct(F.lit(relation).alias("relation"), x.alias("id"))

    tagged = [F.transform(ids, tag(relation)) for relation, ids in relations.items()]
    row = F.explode(F.flatten(F.array(*tagged))).alias("t")
    return df.select(row).select("t.relation", "t.id")


def referential_integrity_report(catalog) -> DataFrame:
    """For each documented reference between dumps: references, dangling ones, and distinct dangling ids.

    The nine relations point at two tables, so they are checked in two
    joins (one against title ids, one against person ids).  A relation with
    no referencing rows still gets its row, with zero counts.
    """
    c = catalog
    spark = c.spark
    to_titles = union_all(
        _tagged("ratings_title", c.ratings.select(F.col("tconst").alias("id"))),
        _tagged_many(
            c.episodes,
            {"episode_title": F.array(F.col("tconst")), "episode_parent": F.array(F.col("parentTconst"))},
        ),
        _tagged("principals_title", c.principals.select(F.col("tconst").alias("id"))),
        _tagged("akas_title", c.akas.select(F.col("titleId").alias("id"))),
        _tagged("known_for_title", c.names.select(F.explode("knownForTitles").alias("id"))),
    )
    to_people = union_all(
        _tagged("principals_person", c.principals.select(F.col("nconst").alias("id"))),
        _tagged_many(c.crew, {"crew_director": F.col("directors"), "crew_writer": F.col("writers")}),
    )
    found = union_all(
        _reference_checks(to_titles, c.basics.select(F.col("tconst").alias("id"))),
        _reference_checks(to_people, c.names.select(F.col("nconst").alias("id"))),
    )
    relations = spark.range(1).select(F.explode(F.array(*[F.lit(r) for r in REFERENCE_RELATIONS])).alias("relation"))
    return relations.join(found, "relation", "left").select(
        "relation",
        F.coalesce("references", F.lit(0)).cast("long").alias("references"),
        F.coalesce("missing", F.lit(0)).cast("long").alias("missing"),
        F.coalesce("distinct_missing", F.lit(0)).cast("long").alias("distinct_missing"),
    )


#: The documented references between dumps, as reported.
REFERENCE_RELATIONS = (
    "ratings_title",
    "episode_title",
    "episode_parent",
    "principals_title",
    "principals_person",
    "akas_title",
    "crew_director",
    "crew_writer",
    "known_for_title",
)


_PARSERS = {WHOLE: parse_int, FLAG: parse_int, RATING: parse_rating}


def checked_fields(table: str) -> list[str]:
    """The numeric and flag columns of a dump, whose text must parse."""
    return [c for c, kind in DUMPS[table].columns if kind in _PARSERS]


def malformed(table: str, column: str) -> Column:
    """True when the raw text is present (not null, marker or empty) but its decoder gives null."""
    kind = dict(DUMPS[table].columns)[column]
    raw = F.col(column)
    present = raw.isNotNull() & (raw != F.lit(NULL_MARKER)) & (raw != F.lit(""))
    return present & _PARSERS[kind](raw).isNull()


def quarantine_malformed_values(raw_tables: Mapping[str, DataFrame], quarantine_dir: str | None = None) -> DataFrame:
    """Report malformed numeric and flag values and set the offending rows aside.

    Returns one row per ``(table_name, column_name, raw_value)`` with the
    number of rows holding it.  With ``quarantine_dir`` every raw row with at
    least one malformed field is written unchanged, as parquet, to
    ``{quarantine_dir}/{table}``, and the report counts the written rows, so
    that every dump is read once.
    """
    frames = []
    for table, df in raw_tables.items():
        fields = checked_fields(table)
        if not fields:
            continue
        if quarantine_dir is not None:
            any_bad = F.lit(False)
            for c in fields:
                any_bad = any_bad | malformed(table, c)
            path = f"{quarantine_dir.rstrip('/')}/{table}"
            df.where(any_bad).write.mode("errorifexists").parquet(path)
            log.info("quarantined malformed rows of %s to %s", table, path)
            df = df.sparkSession.read.schema(df.schema).parquet(path)
        bad = F.array(
            *[
                F.when(malformed(table, c), F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")))
                for c in fields
            ]
        )
        found = df.select(F.explode(F.filter(bad, lambda s: s.isNotNull())).alias("s"))
        frames.append(
            found.groupBy(F.lit(table).alias("table_name"), "s.column_name", "s.raw_value").agg(
                F.count(F.lit(1)).alias("rows")
            )
        )
    return union_all(*frames)


# --- reference SQL (DuckDB, over the raw tables) -------------------------------
# Written out per table and column from the dump specs.


def _q(c: str) -> str:
    return '"' + c + '"'


NULL_MARKER_PROFILE_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, "
    f"count(*) FILTER (WHERE {_q(c)} IS NULL) AS nulls, "
    f"count(*) FILTER (WHERE {_q(c)} = '\\N') AS markers, "
    f"count(*) FILTER (WHERE {_q(c)} = '') AS empties FROM {t}"
    for t, spec in DUMPS.items()
    for c in spec.column_names
)

DUPLICATE_KEY_REPORT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, (SELECT count(*) FROM {t}) AS rows, "
    f"(SELECT count(*) FROM (SELECT DISTINCT {', '.join(map(_q, spec.key))} FROM {t})) AS keys, "
    f"(SELECT count(*) FROM (SELECT 1 FROM {t} GROUP BY {', '.join(map(_q, spec.key))} HAVING count(*) >= 2)) AS repeated_keys, "
    f"(SELECT count(*) FROM {t}) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeats"
    for t, spec in DUMPS.items()
)

_REFERENCES = (
    ("ratings_title", "SELECT tconst AS id FROM d_title_ratings", "d_title_basics", "tconst"),
    ("episode_title", "SELECT tconst AS id FROM d_title_episode", "d_title_basics", "tconst"),
    ("episode_parent", "SELECT parentTconst AS id FROM d_title_episode", "d_title_basics", "tconst"),
    ("principals_title", "SELECT tconst AS id FROM d_title_principals", "d_title_basics", "tconst"),
    ("principals_person", "SELECT nconst AS id FROM d_title_principals", "d_name_basics", "nconst"),
    ("akas_title", "SELECT titleId AS id FROM d_title_akas", "d_title_basics", "tconst"),
    ("crew_director", "SELECT unnest(directors) AS id FROM d_title_crew", "d_name_basics", "nconst"),
    ("crew_writer", "SELECT unnest(writers) AS id FROM d_title_crew", "d_name_basics", "nconst"),
    ("known_for_title", "SELECT unnest(knownForTitles) AS id FROM d_name_basics", "d_title_basics", "tconst"),
)

REFERENTIAL_INTEGRITY_REPORT_SQL = duckdb_decoded_views(*DUMPS) + "\nUNION ALL\n".join(
    f"SELECT '{rel}' AS relation, count(*) AS \"references\", count(*) FILTER (WHERE t.id IS NULL) AS missing, "
    f"count(DISTINCT r.id) FILTER (WHERE t.id IS NULL) AS distinct_missing "
    f"FROM ({refs}) r LEFT JOIN (SELECT DISTINCT {key} AS id FROM {target}) t ON r.id = t.id"
    for rel, refs, target, key in _REFERENCES
)

_DUCKDB_PARSE = {
    WHOLE: "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END",
    FLAG: "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END",
    RATING: "CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9])?') THEN TRY_CAST({c} AS DECIMAL(3,1)) END",
}

QUARANTINE_MALFORMED_VALUES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_q(c)} AS raw_value, count(*) AS rows FROM {t} "
    f"WHERE {_q(c)} IS NOT NULL AND {_q(c)} <> '\\N' AND {_q(c)} <> '' "
    f"AND ({_DUCKDB_PARSE[kind].format(c=_q(c))}) IS NULL GROUP BY {_q(c)}"
    for t, spec in DUMPS.items()
    for c, kind in spec.columns
    if kind in _DUCKDB_PARSE
)
