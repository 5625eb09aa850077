"""Column expressions that decode and encode the dump wire format.

Every helper takes and returns a ``Column`` built only from Spark's native
functions, so decoding stays inside whole-stage code generation and never
starts a Python worker.  Each one is a pure per-row expression: decoding a
table is a single ``select`` over its scan.

Wire conventions of the dumps:

* ``\\N`` (a backslash followed by a capital N) marks a missing value;
* whole numbers, years and 0/1 flags are digit text;
* lists are comma-joined text, sometimes wrapped in square brackets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: The two-character marker the dumps use for a missing value.
NULL_MARKER = "\\N"

# A whole number: optional sign, then ASCII decimal digits, nothing else.
_WHOLE_NUMBER = r"^[+-]?[0-9]+\z"
# A rating: digits with at most one decimal place.
_ONE_DECIMAL = r"^[0-9]+(\.[0-9])?\z"
# What a list cleaner deletes: either bracket, or the two-character marker.
_LIST_NOISE = r"[\[\]]|\\N"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def clean_null_marker(c: Column | str) -> Column:
    """Optional text: delete every ``\\N``; an empty result or null gives null."""
    c = _col(c)
    return F.nullif(F.replace(c, F.lit(NULL_MARKER), F.lit("")), F.lit(""))


def split_list(c: Column | str) -> Column:
    """List text to ``array<string>``, never null.

    Deletes brackets and markers in one left-to-right pass, splits on commas
    without trimming and drops empty elements, so ``\\N``, ``""`` and null all
    give ``[]`` and ``a,,b,`` gives ``[a, b]``.
    """
    c = _col(c)
    cleaned = F.regexp_replace(F.coalesce(c, F.lit("")), _LIST_NOISE, "")
    return F.array_remove(F.split(cleaned, ",", -1), "")


def parse_int(c: Column | str) -> Column:
    """Whole number within int range, else null (markers, empty, ``19x5``, overflow)."""
    c = _col(c)
    return F.when(c.rlike(_WHOLE_NUMBER), c.try_cast("int"))


def parse_rating(c: Column | str) -> Column:
    """Rating text with at most one decimal place as ``decimal(3,1)``, else null."""
    c = _col(c)
    return F.when(c.rlike(_ONE_DECIMAL), c.try_cast("decimal(3,1)"))


def flag_to_boolean(c: Column | str) -> Column:
    """0/1 flag text to boolean: true above zero, false at or below, null otherwise."""
    return parse_int(c) > F.lit(0)


def boolean_to_flag(c: Column | str) -> Column:
    """Boolean back to a 1/0 flag; null stays null."""
    return _col(c).cast("int")


def join_list(c: Column | str, sep: str = ",") -> Column:
    """``array<string>`` back to comma-joined text; ``[]`` gives ``""``."""
    return F.array_join(_col(c), sep)


def current_year() -> Column:
    """The calendar year of the query's start, fixed once per query."""
    return F.year(F.current_date())


def age_if_living(birth: Column | str, death: Column | str, as_of_year: int | None = None) -> Column:
    """Age in years when a birth year is known and no death year is, else null.

    There is deliberately no upper bound: someone born in 1900 with no death
    year counts as living.
    """
    birth, death = _col(birth), _col(death)
    year = current_year() if as_of_year is None else F.lit(int(as_of_year))
    return F.when(birth.isNotNull() & death.isNull(), year - birth).cast("int")


#: SQL text of the age function, so SQL users get the same rule with no Python worker.
AGE_FUNCTION_SQL = (
    "CREATE OR REPLACE TEMPORARY FUNCTION age_if_living("
    "birth_year INT, death_year INT, as_of_year INT) RETURNS INT "
    "RETURN CASE WHEN birth_year IS NOT NULL AND death_year IS NULL "
    "THEN as_of_year - birth_year END"
)


def register_sql_functions(spark) -> None:
    """Register ``age_if_living(birth, death, as_of_year)`` as a SQL function."""
    spark.sql(AGE_FUNCTION_SQL)
