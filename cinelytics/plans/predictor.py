"""Predicting a title's rating from its type, year, runtime, genres and leading people.

A title has levels: its type, its decade, a band of runtimes, each genre and each of
its first credited people.  How much better or worse than the mean the rated titles of
a level are is one number, so levels need no vocabulary and there may be any number of
them.  A linear regression then learns how much each kind of level tells.  To be of use
for titles it hasn't seen, it learns from numbers in which a title's own rating is
left out.
"""

from __future__ import annotations

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinelytics.operators.iterative import materialize
from cinelytics.operators.skew import salted_lookup

#: Kinds of levels.
KINDS = ["type", "decade", "runtime", "genre", "person"]
#: People up to this place in the credits count as leading.
LEADING = 5
#: Ratings at the mean that every level has besides its own, so that few titles say little.
PRIOR_RATINGS = 3.0


def title_levels(basics: DataFrame, principals: DataFrame) -> DataFrame:
    """``tconst``, ``kind`` and ``level`` for everything that a title's rating may depend on."""

    def one(kind: str, value: Column) -> Column:
        return F.array(F.struct(F.lit(kind).alias("kind"), value.cast("string").alias("level")))

    runtime = F.floor(4 * F.log2(F.when(F.col("runtimeMinutes") > 0, F.col("runtimeMinutes"))))
    own = F.concat(
        one("type", F.col("titleType")),
        one("decade", F.floor(F.col("startYear") / 10)),
        one("runtime", runtime),
        F.transform(F.array_distinct("genres"), lambda g: F.struct(F.lit("genre").alias("kind"), g.alias("level"))),
    )
    of_titles = basics.select("tconst", F.explode(own).alias("one")).select("tconst", "one.kind", "one.level")
    leading = principals.where(F.col("ordering") <= LEADING).select("tconst", F.lit("person").alias("kind"), F.col("nconst").alias("level"))
    return of_titles.union(leading.distinct()).where("level is not null")


def level_means(levels: DataFrame, known: DataFrame) -> DataFrame:
    """``tconst`` and, for each kind, how far the titles of its levels in ``known`` are from the mean.

    ``known`` has ``tconst`` and ``rating`` (less the mean).  A title that is in there
    doesn't count for itself.  Kinds without a level are 0.
    """
    keyed = levels.select("tconst", "kind", F.concat_ws(" ", "kind", "level").alias("key"))
    rated = keyed.join(known, "tconst", "left")
    sums = rated.where("rating is not null").groupBy("key").agg(F.sum("rating").alias("total"), F.count("*").alias("titles"))
    own = F.col("rating").isNotNull().cast("int")
    others = (F.col("total") - F.coalesce("rating", F.lit(0.0))) / (F.col("titles") - own + PRIOR_RATINGS)
    return (
        salted_lookup(rated, sums, "key")
        .withColumn("mean", F.coalesce(others, F.lit(0.0)))
        .groupBy("tconst")
        .agg(*[F.coalesce(F.avg(F.when(F.col("kind") == k, F.col("mean"))), F.lit(0.0)).alias(k) for k in KINDS])
    )


def is_held_out() -> Column:
    """Titles whose id ends in 0: their ratings are kept to measure the error with."""
    return F.coalesce(F.col("tconst").endswith("0"), F.lit(False))


def rating_predictor(basics: DataFrame, ratings: DataFrame, principals: DataFrame) -> DataFrame:
    """Predicted ratings of all titles in ``basics`` that are unrated or held out.

    Returns ``tconst``, ``held_out`` and ``predicted_rating``.  Nothing is learned from the
    ratings of held-out titles.  A title of which nothing is known gets the mean, and so do
    all if there is nothing to learn from (5.5 if there is no rating at all).
    """
    rated = ratings.where("averageRating is not null").groupBy("tconst").agg(F.avg("averageRating").cast("double").alias("rating"))
    titles = basics.select("tconst").join(rated, "tconst", "left").withColumn("held_out", F.col("rating").isNotNull() & is_held_out())
    learned = titles.where("rating is not null and not held_out").select("tconst", "rating").distinct()
    mean, count = learned.agg(F.coalesce(F.avg("rating"), F.lit(5.5)), F.count("*")).first()
    known = learned.withColumn("rating", F.col("rating") - mean)
    means = materialize(level_means(title_levels(basics, principals), known))
    assembler = VectorAssembler(inputCols=KINDS, outputCol="features")
    wanted = titles.where("rating is null or held_out").select("tconst", "held_out").join(means, "tconst", "left").fillna(0.0, KINDS)
    if count == 0:
        return wanted.select("tconst", "held_out", F.lit(mean).alias("predicted_rating"))
    model = LinearRegression(labelCol="rating", regParam=0.001, solver="normal").fit(assembler.transform(known.join(means, "tconst", "left").fillna(0.0, KINDS)))
    weights = [F.lit(float(w)) * F.col(k) for k, w in zip(KINDS, model.coefficients)]
    return wanted.select("tconst", "held_out", sum(weights, F.lit(mean + float(model.intercept))).alias("predicted_rating"))
