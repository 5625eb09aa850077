"""People-centred queries: professions, lifespans, credits and collaborators.

One person holds about a tenth of all credit rows in real dumps (a host of a
daily show).  Per-person aggregates therefore combine rows map-side before
the shuffle, and distinct counts first shuffle on ``(person, title)`` so the
hot person's rows spread over many tasks.  Names are attached after
aggregating, so a join on person id carries one row per person.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators import exact_mean, first_n_per_group, hot_keys, salted_lookup, semi_join, spread_by, top_k
from cinelytics.plans.analytics import rated_titles
from cinelytics.sources.schemas import duckdb_decoded_views

#: Credit categories that count as acting, compared as exact text.
ACTING_CATEGORIES = ("actor", "actress", "self")


def acting_credits(principals: DataFrame, categories: Sequence[str] = ACTING_CATEGORIES) -> DataFrame:
    """Credit rows whose category is exactly one of ``categories``."""
    return principals.where(F.col("category").isin(*categories))


def person_names(names: DataFrame) -> DataFrame:
    """``nconst, primaryName`` once per person (repeated people rows are exact copies)."""
    return names.select("nconst", "primaryName").dropDuplicates(["nconst"])


def distinct_people(names: DataFrame) -> DataFrame:
    """People rows with exact repeats counted once."""
    return names.dropDuplicates()


def profession_counts(names: DataFrame) -> DataFrame:
    """People per listed profession, and how many of them are alive by the data."""
    people = distinct_people(names)
    living = F.col("birthYear").isNotNull() & F.col("deathYear").isNull()
    g = people.select(F.explode(F.array_distinct("primaryProfession")).alias("profession"), living.alias("alive"))
    return g.groupBy("profession").agg(
        F.count(F.lit(1)).alias("people"),
        F.count(F.when(F.col("alive"), F.lit(1))).alias("living"),
    )


def lifespan_by_birth_decade(names: DataFrame) -> DataFrame:
    """Mean and longest lifespan of deceased people per birth decade."""
    people = distinct_people(names).where(
        F.col("birthYear").isNotNull()
        & F.col("deathYear").isNotNull()
        & (F.col("deathYear") >= F.col("birthYear"))
    )
    g = people.select(
        (F.col("birthYear") - F.col("birthYear") % 10).cast("int").alias("birth_decade"),
        (F.col("deathYear") - F.col("birthYear")).alias("lifespan"),
    )
    return g.groupBy("birth_decade").agg(
        F.count(F.lit(1)).alias("people"),
        F.avg(F.col("lifespan").cast("double")).alias("mean_lifespan"),
        F.max("lifespan").cast("int").alias("max_lifespan"),
    )


def crew_members(crew: DataFrame, role: str) -> DataFrame:
    """``tconst, nconst`` for each distinct person listed in a crew role (``directors``/``writers``)."""
    return crew.select("tconst", F.explode(F.array_distinct(role)).alias("nconst"))


def people_without_credits(names: DataFrame, principals: DataFrame, crew: DataFrame) -> DataFrame:
    """People rows (exact repeats once) whose id occurs in no credit row and no crew list."""
    referenced = (
        principals.select("nconst")
        .unionByName(crew.select(F.explode(F.concat("directors", "writers")).alias("nconst")))
        .where(F.col("nconst").isNotNull())
        .distinct()
    )
    people = spread_by(names.select("nconst", "primaryName"), "nconst").dropDuplicates()
    return people.join(referenced, "nconst", "left_anti")


def known_for_titles_resolved(names: DataFrame, basics: DataFrame) -> DataFrame:
    """Each person's known-for title ids resolved to titles; unmatched ids keep null details."""
    pairs = names.select("nconst", F.explode("knownForTitles").alias("tconst")).dropDuplicates()
    titles = basics.select("tconst", "primaryTitle", "titleType", "startYear")
    return pairs.join(titles, "tconst", "left").select("nconst", "tconst", "primaryTitle", "titleType", "startYear")


def credits_per_person(principals: DataFrame) -> DataFrame:
    """Per person and category: credit rows (repeats included) and distinct titles."""
    return principals.groupBy("nconst", "category").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct("tconst").alias("titles"),
    )


def top_credited_people(principals: DataFrame, names: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` people credited on the most distinct titles, cutting through ties by id.

    Only the ``k`` winners are joined to people, via a broadcast of at most
    ``k`` ids, so the people table is scanned once without a shuffle.
    """
    per_person = principals.select("nconst", "tconst").distinct().groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles")
    )
    top = top_k(per_person, [F.col("titles").desc(), F.col("nconst").asc()], k)
    # At most k rows remain, so numbering them in one window is cheap.
    position = F.row_number().over(Window.orderBy(F.col("titles").desc(), F.col("nconst").asc()))
    top = top.withColumn("position", position.cast("int"))
    # Narrow the people table to the winners first (a broadcast of at most k
    # ids), then drop repeated people rows among those few.
    named = semi_join(names.select("nconst", "primaryName"), top, "nconst", right_row_bound=k).dropDuplicates(["nconst"])
    return top.join(named, "nconst", "left").select("position", "nconst", "titles", "primaryName")


def person_genre_counts(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Per performer and genre: distinct titles they act on.

    Acting credits are deduplicated to ``(person, title)`` before the join,
    so several roles in one title count once.
    """
    credits = acting_credits(principals).select("nconst", "tconst")
    # Partition by title once: the dedupe and the join to titles both reuse it.
    credits = spread_by(credits, "tconst").distinct()
    titled = credits.join(basics.select("tconst", "genres"), "tconst", "inner")
    g = titled.select("nconst", F.explode(F.array_distinct("genres")).alias("genre"), "tconst")
    return g.groupBy("nconst", "genre").agg(F.count(F.lit(1)).alias("titles"))


def career_span(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Per person: distinct credited titles, and the first and last release year among them.

    Credits are reduced to distinct ``(person, title)`` pairs (partitioned by
    title, which the join to titles reuses) before the per-person
    aggregation combines rows map-side.  Titles without a release year count
    as titles but not towards the years; people whose titles are all missing
    from the titles dump are absent.
    """
    pairs = spread_by(principals.select("nconst", "tconst"), "tconst").distinct()
    dated = pairs.join(basics.select("tconst", "startYear"), "tconst", "inner")
    return dated.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles"),
        F.min("startYear").alias("first_year"),
        F.max("startYear").alias("last_year"),
    )


def credits_by_decade(principals: DataFrame, basics: DataFrame) -> DataFrame:
    """Per release decade and credit category: credit rows and distinct people.

    Credits of titles missing from the titles dump or without a release
    year are left out.  The distinct count first shuffles on
    ``(decade, category, person)``, so the few large groups are spread by
    person before being combined.
    """
    dated = basics.where(F.col("startYear").isNotNull()).select(
        "tconst", (F.col("startYear") - F.col("startYear") % 10).cast("int").alias("decade")
    )
    credits = principals.select("tconst", "nconst", "category").join(dated, "tconst", "inner")
    return credits.groupBy("decade", "category").agg(
        F.count(F.lit(1)).alias("credits"),
        F.count_distinct("nconst").alias("people"),
    )


def crew_size_by_title_type(crew: DataFrame, basics: DataFrame) -> DataFrame:
    """Per title type: titles with a crew row, and the mean and largest numbers of directors and writers."""
    sized = crew.select("tconst", F.size("directors").alias("d"), F.size("writers").alias("w")).join(
        basics.select("tconst", "titleType"), "tconst", "inner"
    )
    return sized.groupBy("titleType").agg(
        F.count(F.lit(1)).alias("titles"),
        F.avg(F.col("d").cast("double")).alias("mean_directors"),
        F.max("d").cast("int").alias("max_directors"),
        F.avg(F.col("w").cast("double")).alias("mean_writers"),
        F.max("w").cast("int").alias("max_writers"),
    )


def _rating_by_crew_role(crew: DataFrame, ratings: DataFrame, names: DataFrame, role: str) -> DataFrame:
    rated = rated_titles(ratings).select("tconst", "averageRating")
    members = crew_members(crew, role).join(rated, "tconst", "inner")
    per_person = members.groupBy("nconst").agg(
        F.count(F.lit(1)).alias("titles"),
        exact_mean("averageRating").alias("mean_rating"),
    )
    return per_person.join(person_names(names), "nconst", "left").select("nconst", "primaryName", "titles", "mean_rating")


def avg_rating_by_director(crew: DataFrame, ratings: DataFrame, names: DataFrame) -> DataFrame:
    """Rated titles and mean rating per director (each person-title pair once)."""
    return _rating_by_crew_role(crew, ratings, names, "directors")


def avg_rating_by_writer(crew: DataFrame, ratings: DataFrame, names: DataFrame) -> DataFrame:
    """Rated titles and mean rating per writer; long writer lists count in full."""
    return _rating_by_crew_role(crew, ratings, names, "writers")


def top_billed_cast(principals: DataFrame, names: DataFrame, n: int = 3) -> DataFrame:
    """Each title's first ``n`` acting credits by billing order, with performer names.

    Repeated credits count once.  Credits move between tasks once, by title.
    """
    # Partition by title once: dropping repeats and the per-title window both reuse it.
    credits = acting_credits(principals).select("tconst", "ordering", "nconst", "category")
    credits = spread_by(credits, "tconst").dropDuplicates()
    order = [F.col("ordering").asc_nulls_last(), F.col("nconst").asc()]
    top = first_n_per_group(credits, ["tconst"], order, n, "position")
    # A host credited on every episode of a daily show tops many titles;
    # salt that person's rows so the name lookup stays balanced.
    hot = hot_keys(principals, "nconst")
    lookup = names.select("nconst", "primaryName")
    return salted_lookup(top, lookup, "nconst", "left", hot, dedupe_dim=True).select(
        "tconst", F.col("position").cast("int").alias("position"), "nconst", "ordering", "category", "primaryName"
    )


def cast_list_bracketed(principals: DataFrame, names: DataFrame) -> DataFrame:
    """Per title, its credited people's names as ``[a,b,...]`` in billing order.

    Credits without a people row contribute nothing; repeated credits and a
    person credited twice appear twice.  The name lookup salts the few
    people holding a large share of all credits.
    """
    credits = principals.select("tconst", "ordering", "nconst")
    # One person may hold a tenth of all credits: their rows are salted over
    # many tasks for the name lookup instead of landing on one.
    named = salted_lookup(credits, names.select("nconst", "primaryName"), "nconst", "left", dedupe_dim=True)
    entry = F.struct(F.col("ordering").alias("o"), F.col("nconst").alias("n"), F.col("primaryName").alias("v"))
    per_title = named.groupBy("tconst").agg(F.sort_array(F.collect_list(entry)).alias("__e"))
    names_arr = F.filter(F.transform("__e", lambda s: s["v"]), lambda v: v.isNotNull())
    text = F.concat(F.lit("["), F.array_join(names_arr, ","), F.lit("]"))
    return per_title.select("tconst", text.alias("names"))


def role_names(characters: Column) -> Column:
    """The strings of a JSON array of strings, escapes resolved; an empty list for anything else."""
    value = F.try_parse_json(characters)
    roles = F.when(F.schema_of_variant(value) == "ARRAY<STRING>", value.cast("array<string>"))
    return F.array_compact(F.coalesce(roles, F.array().cast("array<string>")))


def person_filmography(
    principals: DataFrame, crew: DataFrame, names: DataFrame, basics: DataFrame, ratings: DataFrame
) -> DataFrame:
    """One row per person and title, from the credits and the crew lists together.

    ``jobs`` holds the distinct categories, ``characters`` the distinct roles, both sorted.
    The person's name, the title's name, type and year, and its rating are null where
    their tables don't have them.
    """
    work = principals.select("nconst", "tconst", F.col("category").alias("job"), "characters")
    for role, job in (("directors", "director"), ("writers", "writer")):
        listed = crew.select(F.explode(role).alias("nconst"), "tconst", F.lit(job).alias("job"), F.lit(None).cast("string").alias("characters"))
        work = work.unionByName(listed)
    # Names come first: a credit is still short then, while titles would make each one several times as long.
    # A host may hold a tenth of all credits.
    hot = hot_keys(principals, "nconst")
    named = salted_lookup(
        work.where("nconst is not null"), names.select("nconst", "primaryName"), "nconst", "left", hot, salt_by=["tconst"], dedupe_dim=True
    )
    # Partitioned by title once, for grouping and for looking titles and ratings up.
    films = spread_by(named, "tconst").groupBy("tconst", "nconst").agg(
        F.first("primaryName").alias("primaryName"),
        F.sort_array(F.collect_set("job")).alias("jobs"),
        F.sort_array(F.array_distinct(F.flatten(F.transform(F.collect_set("characters"), role_names)))).alias("characters"),
    )
    films = films.join(basics.select("tconst", "primaryTitle", "titleType", "startYear"), "tconst", "left")
    films = films.join(ratings.select("tconst", "averageRating"), "tconst", "left")
    return films.select(
        "nconst", "tconst", "primaryName", "primaryTitle", "titleType", "startYear", "averageRating", "jobs", "characters"
    )


# --- reference SQL (DuckDB, over the raw tables) -------------------------------

_NAMES_ONCE_SQL = "(SELECT DISTINCT nconst, primaryName FROM d_name_basics)"

PROFESSION_COUNTS_SQL = duckdb_decoded_views("name_basics") + """,
p AS (SELECT DISTINCT * FROM d_name_basics),
g AS (SELECT unnest(list_distinct(primaryProfession)) AS profession,
             birthYear IS NOT NULL AND deathYear IS NULL AS alive FROM p)
SELECT profession, count(*) AS people, count(*) FILTER (WHERE alive) AS living FROM g GROUP BY profession
"""

LIFESPAN_BY_BIRTH_DECADE_SQL = duckdb_decoded_views("name_basics") + """,
p AS (SELECT DISTINCT * FROM d_name_basics)
SELECT CAST(birthYear - birthYear % 10 AS INTEGER) AS birth_decade, count(*) AS people,
       CAST(avg(deathYear - birthYear) AS DOUBLE) AS mean_lifespan,
       CAST(max(deathYear - birthYear) AS INTEGER) AS max_lifespan
FROM p WHERE birthYear IS NOT NULL AND deathYear IS NOT NULL AND deathYear >= birthYear
GROUP BY 1
"""

PEOPLE_WITHOUT_CREDITS_SQL = duckdb_decoded_views("name_basics", "title_principals", "title_crew") + """,
refs AS (SELECT nconst AS id FROM d_title_principals
         UNION ALL SELECT unnest(directors) FROM d_title_crew
         UNION ALL SELECT unnest(writers) FROM d_title_crew)
SELECT DISTINCT nconst, primaryName FROM d_name_basics
WHERE nconst NOT IN (SELECT id FROM refs WHERE id IS NOT NULL)
"""

KNOWN_FOR_TITLES_RESOLVED_SQL = duckdb_decoded_views("name_basics", "title_basics") + """,
k AS (SELECT DISTINCT nconst, unnest(knownForTitles) AS tconst FROM d_name_basics)
SELECT k.nconst, k.tconst, b.primaryTitle, b.titleType, b.startYear
FROM k LEFT JOIN d_title_basics b ON k.tconst = b.tconst
"""

CREDITS_PER_PERSON_SQL = duckdb_decoded_views("title_principals") + """
SELECT nconst, category, count(*) AS credits, count(DISTINCT tconst) AS titles
FROM d_title_principals GROUP BY nconst, category
"""

TOP_CREDITED_PEOPLE_SQL = duckdb_decoded_views("title_principals", "name_basics") + f""",
t AS (SELECT nconst, count(DISTINCT tconst) AS titles FROM d_title_principals GROUP BY nconst),
top AS (SELECT CAST(row_number() OVER (ORDER BY titles DESC, nconst) AS INTEGER) AS position, nconst, titles
        FROM t QUALIFY position <= 100)
SELECT top.position, top.nconst, top.titles, n.primaryName
FROM top LEFT JOIN {_NAMES_ONCE_SQL} n ON top.nconst = n.nconst
"""

PERSON_GENRE_COUNTS_SQL = duckdb_decoded_views("title_principals", "title_basics") + """,
c AS (SELECT DISTINCT nconst, tconst FROM d_title_principals WHERE category IN ('actor', 'actress', 'self')),
g AS (SELECT tconst, unnest(list_distinct(genres)) AS genre FROM d_title_basics)
SELECT c.nconst, g.genre, count(DISTINCT c.tconst) AS titles FROM c JOIN g ON c.tconst = g.tconst GROUP BY c.nconst, g.genre
"""


def _crew_rating_sql(role: str) -> str:
    return duckdb_decoded_views("title_crew", "title_ratings", "name_basics") + f""",
m AS (SELECT DISTINCT tconst, unnest({role}) AS nconst FROM d_title_crew),
j AS (SELECT m.nconst, r.averageRating FROM m JOIN d_title_ratings r ON m.tconst = r.tconst
      WHERE r.averageRating IS NOT NULL),
a AS (SELECT nconst, count(*) AS titles, CAST(avg(averageRating) AS DOUBLE) AS mean_rating FROM j GROUP BY nconst)
SELECT a.nconst, n.primaryName, a.titles, a.mean_rating FROM a LEFT JOIN {_NAMES_ONCE_SQL} n ON a.nconst = n.nconst
"""


AVG_RATING_BY_DIRECTOR_SQL = _crew_rating_sql("directors")
AVG_RATING_BY_WRITER_SQL = _crew_rating_sql("writers")

TOP_BILLED_CAST_SQL = duckdb_decoded_views("title_principals", "name_basics") + f""",
c AS (SELECT tconst, ordering, nconst, category
      FROM (SELECT DISTINCT * FROM d_title_principals WHERE category IN ('actor', 'actress', 'self'))),
t AS (SELECT *, row_number() OVER (PARTITION BY tconst ORDER BY ordering ASC NULLS LAST, nconst) AS position FROM c)
SELECT t.tconst, CAST(t.position AS INTEGER) AS position, t.nconst, t.ordering, t.category, n.primaryName
FROM t LEFT JOIN {_NAMES_ONCE_SQL} n ON t.nconst = n.nconst WHERE t.position <= 3
"""

CAST_LIST_BRACKETED_SQL = duckdb_decoded_views("title_principals", "name_basics") + f"""
SELECT p.tconst, '[' || coalesce(string_agg(n.primaryName, ',' ORDER BY p.ordering ASC NULLS FIRST, p.nconst ASC NULLS FIRST), '') || ']' AS names
FROM d_title_principals p LEFT JOIN {_NAMES_ONCE_SQL} n ON p.nconst = n.nconst
GROUP BY p.tconst
"""

CAREER_SPAN_SQL = duckdb_decoded_views("title_principals", "title_basics") + """,
p AS (SELECT DISTINCT nconst, tconst FROM d_title_principals)
SELECT p.nconst, count(*) AS titles, min(b.startYear) AS first_year, max(b.startYear) AS last_year
FROM p JOIN d_title_basics b ON p.tconst = b.tconst GROUP BY p.nconst
"""

CREW_SIZE_BY_TITLE_TYPE_SQL = duckdb_decoded_views("title_crew", "title_basics") + """
SELECT b.titleType, count(*) AS titles,
       CAST(avg(len(c.directors)) AS DOUBLE) AS mean_directors, CAST(max(len(c.directors)) AS INTEGER) AS max_directors,
       CAST(avg(len(c.writers)) AS DOUBLE) AS mean_writers, CAST(max(len(c.writers)) AS INTEGER) AS max_writers
FROM d_title_crew c JOIN d_title_basics b ON c.tconst = b.tconst GROUP BY b.titleType
"""

CREDITS_BY_DECADE_SQL = duckdb_decoded_views("title_principals", "title_basics") + """
SELECT CAST(b.startYear - b.startYear % 10 AS INTEGER) AS decade, p.category,
       count(*) AS credits, count(DISTINCT p.nconst) AS people
FROM d_title_principals p JOIN d_title_basics b ON p.tconst = b.tconst
WHERE b.startYear IS NOT NULL
GROUP BY 1, 2
"""

PERSON_FILMOGRAPHY_SQL = duckdb_decoded_views(
    "title_principals", "title_crew", "name_basics", "title_basics", "title_ratings"
) + f""",
work AS (
  SELECT nconst, tconst, category AS job,
         CASE WHEN json_valid(characters) AND characters LIKE '[%' THEN from_json(characters, '["VARCHAR"]') ELSE [] END AS roles
  FROM d_title_principals
  UNION ALL SELECT unnest(directors), tconst, 'director', [] FROM d_title_crew
  UNION ALL SELECT unnest(writers), tconst, 'writer', [] FROM d_title_crew),
films AS (
  SELECT nconst, tconst, list_sort(list_distinct(list(job))) AS jobs, list_sort(list_distinct(flatten(list(roles)))) AS characters
  FROM work WHERE nconst IS NOT NULL GROUP BY nconst, tconst)
SELECT f.nconst, f.tconst, primaryName, primaryTitle, titleType, startYear, averageRating, jobs, characters
FROM films f LEFT JOIN {_NAMES_ONCE_SQL} n ON f.nconst = n.nconst
LEFT JOIN d_title_basics b ON f.tconst = b.tconst LEFT JOIN d_title_ratings r ON f.tconst = r.tconst
"""
