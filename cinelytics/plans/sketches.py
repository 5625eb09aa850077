"""Approximate counting over credits, with exactness where the answer is small.

Theta sketches give mergeable distinct counts in one pass and fixed memory per
group.  A sketch that has not filled up holds every value, so its count is exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A sketch keeps up to two to this power values; beyond, its relative error is about 0.4%.
SKETCH_BITS = 16


def approx_distinct_people_per_category(principals: DataFrame, sketch_bits: int = SKETCH_BITS) -> DataFrame:
    """Distinct people per credit category, exact up to ``2 ** sketch_bits`` of them and estimated beyond."""
    people = F.theta_sketch_estimate(F.theta_sketch_agg("nconst", sketch_bits))
    return principals.groupBy("category").agg(F.coalesce(people, F.lit(0)).cast("long").alias("people"))


def approx_top_credited_people(principals: DataFrame, support: float = 0.001) -> DataFrame:
    """People holding more than ``support`` of all credit rows, with their credit counts.

    Counts per person are combined map-side, so each task ships one partial
    count per person it saw; the threshold comes from the total row count.
    The reported counts are exact, which is within any error bound.
    """
    per_person = principals.groupBy("nconst").agg(F.count(F.lit(1)).alias("credits"))
    total = principals.agg(F.count(F.lit(1))).first()[0]
    return per_person.where(F.col("credits") > F.lit(support * total))
