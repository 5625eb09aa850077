"""One declarative spec per dump: wire columns, decoding and encoding.

A dump is read *by position* with its fixed wire schema (every column is
text), then decoded with a single ``select`` of column expressions.  The
specs drive reading, decoding and the reverse encoding used for export, so a
table's shape is written down exactly once.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cinelytics.functions import (
    boolean_to_flag,
    clean_null_marker,
    flag_to_boolean,
    join_list,
    parse_int,
    parse_rating,
    split_list,
)

# Decoder kinds: how a wire text column becomes a typed column.
TEXT = "text"          # copied unchanged
OPTIONAL = "optional"  # marker removed, empty gives null
WHOLE = "whole"        # whole number as int
RATING = "rating"      # decimal(3,1)
FLAG = "flag"          # 0/1 flag as boolean
LIST = "list"          # comma-joined list as array<string>

_DECODERS: dict[str, Callable[[Column], Column]] = {
    TEXT: lambda c: c,
    OPTIONAL: clean_null_marker,
    WHOLE: parse_int,
    RATING: parse_rating,
    FLAG: flag_to_boolean,
    LIST: split_list,
}

_DECODED_TYPES: dict[str, T.DataType] = {
    TEXT: T.StringType(),
    OPTIONAL: T.StringType(),
    WHOLE: T.IntegerType(),
    RATING: T.DecimalType(3, 1),
    FLAG: T.BooleanType(),
    LIST: T.ArrayType(T.StringType(), containsNull=False),
}

# Encoders back to wire-ready values.  Numbers stay numbers so that a writer
# renders them as digits; flags become 1/0 and lists comma-joined text.
_ENCODERS: dict[str, Callable[[Column], Column]] = {
    TEXT: lambda c: c,
    OPTIONAL: lambda c: c,
    WHOLE: lambda c: c,
    RATING: lambda c: c,
    FLAG: boolean_to_flag,
    LIST: join_list,
}


@dataclass(frozen=True)
class DumpSpec:
    """Name, file stem and ordered ``(column, decoder kind)`` pairs of one dump."""

    name: str
    stem: str
    columns: tuple[tuple[str, str], ...]
    key: tuple[str, ...] = field(default=())

    @property
    def column_names(self) -> list[str]:
        return [c for c, _ in self.columns]

    @property
    def marked_columns(self) -> list[str]:
        """Columns that are copied unchanged, so that the missing marker is a value in them."""
        return [c for c, kind in self.columns if kind == TEXT]

    @property
    def wire_schema(self) -> T.StructType:
        """All-text schema in file order, used to read the dump by position."""
        return T.StructType([T.StructField(c, T.StringType(), True) for c, _ in self.columns])

    @property
    def decoded_schema(self) -> T.StructType:
        return T.StructType([T.StructField(c, _DECODED_TYPES[k], True) for c, k in self.columns])

    def decode(self, raw: DataFrame) -> DataFrame:
        """Typed rows from wire rows, one output row per input row."""
        return raw.select([_DECODERS[k](F.col(c)).alias(c) for c, k in self.columns])

    def encode(self, decoded: DataFrame) -> DataFrame:
        """Wire-ready rows from typed rows: flags to 1/0, lists to text."""
        return decoded.select([_ENCODERS[k](F.col(c)).alias(c) for c, k in self.columns])


TITLE_BASICS = DumpSpec(
    "title_basics",
    "title.basics",
    (
        ("tconst", TEXT),
        ("titleType", TEXT),
        ("primaryTitle", TEXT),
        ("originalTitle", TEXT),
        ("isAdult", FLAG),
        ("startYear", WHOLE),
        ("endYear", WHOLE),
        ("runtimeMinutes", WHOLE),
        ("genres", LIST),
    ),
    key=("tconst",),
)

TITLE_RATINGS = DumpSpec(
    "title_ratings",
    "title.ratings",
    (("tconst", TEXT), ("averageRating", RATING), ("numVotes", WHOLE)),
    key=("tconst",),
)

TITLE_EPISODE = DumpSpec(
    "title_episode",
    "title.episode",
    (("tconst", TEXT), ("parentTconst", TEXT), ("seasonNumber", WHOLE), ("episodeNumber", WHOLE)),
    key=("tconst",),
)

TITLE_PRINCIPALS = DumpSpec(
    "title_principals",
    "title.principals",
    (
        ("tconst", TEXT),
        ("ordering", WHOLE),
        ("nconst", TEXT),
        ("category", TEXT),
        ("job", OPTIONAL),
        ("characters", OPTIONAL),
    ),
    key=("tconst", "ordering"),
)

TITLE_AKAS = DumpSpec(
    "title_akas",
    "title.akas",
    (
        ("titleId", TEXT),
        ("ordering", WHOLE),
        ("title", TEXT),
        ("region", OPTIONAL),
        ("language", OPTIONAL),
        ("types", LIST),
        ("attributes", LIST),
        ("isOriginalTitle", FLAG),
    ),
    key=("titleId", "ordering"),
)

TITLE_CREW = DumpSpec(
    "title_crew",
    "title.crew",
    (("tconst", TEXT), ("directors", LIST), ("writers", LIST)),
    key=("tconst",),
)

NAME_BASICS = DumpSpec(
    "name_basics",
    "name.basics",
    (
        ("nconst", TEXT),
        ("primaryName", TEXT),
        ("birthYear", WHOLE),
        ("deathYear", WHOLE),
        ("primaryProfession", LIST),
        ("knownForTitles", LIST),
    ),
    key=("nconst",),
)

#: All seven dumps, in the order reports list them.
DUMPS: dict[str, DumpSpec] = {
    s.name: s
    for s in (
        TITLE_BASICS,
        TITLE_RATINGS,
        TITLE_EPISODE,
        TITLE_PRINCIPALS,
        TITLE_AKAS,
        TITLE_CREW,
        NAME_BASICS,
    )
}


# --- the same decoding as DuckDB SQL -----------------------------------------
#
# Reference SQL for the queries states their results over the raw tables.  It
# starts from these views, which decode a dump with DuckDB's own functions
# following the same rules as the column expressions above.

_DUCKDB_DECODERS: dict[str, str] = {
    TEXT: "{c}",
    OPTIONAL: "nullif(replace({c}, '\\N', ''), '')",
    WHOLE: "CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END",
    RATING: "CASE WHEN regexp_full_match({c}, '[0-9]+(\\.[0-9])?') THEN TRY_CAST({c} AS DECIMAL(3,1)) END",
    FLAG: "(CASE WHEN regexp_full_match({c}, '[+-]?[0-9]+') THEN TRY_CAST({c} AS INTEGER) END) > 0",
    LIST: "list_filter(string_split(regexp_replace(coalesce({c}, ''), '[\\[\\]]|\\\\N', '', 'g'), ','), lambda x: x <> '')",
}


def duckdb_decoded_views(*names: str) -> str:
    """``WITH d_<name> AS (SELECT <decoded columns> FROM <name>), ...`` for DuckDB."""
    views = []
    for name in names:
        spec = DUMPS[name]
        cols = ", ".join(
            f'{_DUCKDB_DECODERS[kind].format(c=chr(34) + c + chr(34))} AS "{c}"' for c, kind in spec.columns
        )
        views.append(f"d_{name} AS (SELECT {cols} FROM {name})")
    return "WITH " + ",\n".join(views) + "\n"


# Reference SQL of the loaders: each dump decoded, one row per input row.
LOAD_TITLE_BASICS_SQL = duckdb_decoded_views("title_basics") + "SELECT * FROM d_title_basics"
LOAD_TITLE_RATINGS_SQL = duckdb_decoded_views("title_ratings") + "SELECT * FROM d_title_ratings"
LOAD_TITLE_PRINCIPALS_SQL = duckdb_decoded_views("title_principals") + "SELECT * FROM d_title_principals"
LOAD_TITLE_EPISODE_SQL = duckdb_decoded_views("title_episode") + "SELECT * FROM d_title_episode"
LOAD_NAME_BASICS_SQL = duckdb_decoded_views("name_basics") + "SELECT * FROM d_name_basics"
LOAD_TITLE_AKAS_SQL = duckdb_decoded_views("title_akas") + "SELECT * FROM d_title_akas"
LOAD_TITLE_CREW_SQL = duckdb_decoded_views("title_crew") + "SELECT * FROM d_title_crew"

# Reference SQL of the encoders back to wire form.
ENCODE_TITLE_BASICS_SQL = duckdb_decoded_views("title_basics") + """
SELECT tconst, titleType, primaryTitle, originalTitle, CAST(isAdult AS INTEGER) AS isAdult,
       startYear, endYear, runtimeMinutes, array_to_string(genres, ',') AS genres
FROM d_title_basics
"""
ENCODE_NAME_BASICS_SQL = duckdb_decoded_views("name_basics") + """
SELECT nconst, primaryName, birthYear, deathYear,
       array_to_string(primaryProfession, ',') AS primaryProfession,
       array_to_string(knownForTitles, ',') AS knownForTitles
FROM d_name_basics
"""
