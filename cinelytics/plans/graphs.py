"""The co-acting graph: distances, connected groups and importance scores.

Performers are linked when they act on the same title.  Materialising those
links would emit every pair of performers of every title, so all three
algorithms work on the *bipartite* graph instead: one ``(person, title)``
edge per distinct acting credit.  A step "person -> neighbours" becomes
"person -> titles -> persons", two joins and two aggregations, and the work
per round is linear in the number of credits.

Each round is a Spark job; its result is checkpointed to the reliable
checkpoint folder so plans stay short and a lost executor costs at most one
round.  Rounds stop when nothing changes (or the scores converge).  The
joins of edges to per-performer state salt the few performers holding a
large share of all edges (found once from a sample), so the busiest
performer's edges are spread over many tasks every round.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinelytics.operators import hot_keys, salted_lookup, top_k, union_all
from cinelytics.operators.iterative import materialize
from cinelytics.plans.people import acting_credits

log = logging.getLogger(__name__)

DAMPING = 0.85


def acting_edges(principals: DataFrame) -> DataFrame:
    """``nconst, tconst`` once per performer and title they act on (exact categories)."""
    return acting_credits(principals).select("nconst", "tconst").distinct()


def most_connected_performer(edges: DataFrame) -> DataFrame:
    """One row: the performer on the most distinct titles, ties to the smallest id."""
    per_person = edges.groupBy("nconst").agg(F.count(F.lit(1)).alias("titles"))
    return top_k(per_person, [F.col("titles").desc(), F.col("nconst").asc()], 1).select("nconst")


def degrees_of_separation(principals: DataFrame, source: str | None = None, max_rounds: int | None = None) -> DataFrame:
    """Least number of co-acting links from ``source`` to every reachable performer.

    Breadth-first search level by level: the titles of the current frontier
    that were not expanded before, then their performers not reached before.
    Each level is checkpointed; the visited set is the union of the levels.
    ``source`` defaults to the performer on the most titles.  ``max_rounds``
    asks only for performers within that many links.
    """
    spark = principals.sparkSession
    edges = materialize(acting_edges(principals))
    if source is None:
        start = most_connected_performer(edges)
    else:
        start = spark.range(1).select(F.lit(source).cast("string").alias("nconst"))
        start = start.join(edges.select("nconst"), "nconst", "left_semi").distinct()
    frontier = materialize(start.select("nconst", F.lit(0).alias("distance")))
    hot = hot_keys(edges, "nconst")
    levels = [frontier]
    expanded_titles: list[DataFrame] = []
    depth = 0
    while frontier.limit(1).count() > 0 and (max_rounds is None or depth < max_rounds):
        titles = salted_lookup(edges, frontier.select("nconst"), "nconst", "left_semi", hot).select("tconst").distinct()
        if expanded_titles:
            titles = titles.join(union_all(*expanded_titles), "tconst", "left_anti")
        titles = materialize(titles)
        expanded_titles.append(titles)
        reached = edges.join(titles, "tconst", "left_semi").select("nconst").distinct()
        reached = reached.join(union_all(*levels).select("nconst"), "nconst", "left_anti")
        depth += 1
        frontier = materialize(reached.withColumn("distance", F.lit(depth)))
        levels.append(frontier)
        log.info("distance %d reached", depth)
    return union_all(*levels).select("nconst", F.col("distance").cast("int").alias("distance"))


def collaboration_components(principals: DataFrame) -> DataFrame:
    """Connected groups of performers, labelled by their smallest id, with group sizes.

    Minimum-label propagation over the bipartite graph: a title takes the
    smallest label of its performers, a performer the smallest label of its
    titles.  After each round labels are shortcut (a performer takes its
    label's label), which collapses long chains quickly.  Labels only ever
    decrease, and the loop stops when a round changes none.  Most performers
    may end up with one label, so joins on labels spread such a label's rows.
    """
    edges = materialize(acting_edges(principals))
    labels = materialize(edges.select("nconst").distinct().withColumn("component", F.col("nconst")))
    hot = hot_keys(edges, "nconst")
    of_title = Window.partitionBy("tconst")
    changed = True
    while changed:
        # A performer is on each of their titles, so a title's smallest label is never above their own.
        labelled = salted_lookup(edges, labels, "nconst", "inner", hot)
        stepped = materialize(
            labelled.withColumn("lowest", F.min("component").over(of_title))
            .groupBy("nconst")
            .agg(F.min("lowest").alias("component"), F.min("component").alias("old"))
        )
        hop = stepped.select(F.col("nconst").alias("component"), F.col("component").alias("hop"))
        shortcut = salted_lookup(stepped, hop, "component", "inner").select("nconst", F.col("hop").alias("component"), "old")
        shortcut = materialize(shortcut)
        changed = not shortcut.where(F.col("component") != F.col("old")).isEmpty()
        labels = shortcut.drop("old")
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return salted_lookup(labels, sizes, "component", "inner").select("nconst", "component", "component_size")


def _numbered(ids: DataFrame, number: str) -> DataFrame:
    """Distinct ids with a number each; written once, so that the numbers never change."""
    return materialize(ids.distinct().withColumn(number, F.monotonically_increasing_id()))


def person_rank(
    principals: DataFrame,
    damping: float = DAMPING,
    tolerance: float = 1e-5,
    max_rounds: int = 300,
    check_every: int = 1,
) -> DataFrame:
    """Stationary importance of each linked performer in the weighted co-acting graph.

    The weight of two performers is the number of titles they share, so a
    performer ``u`` passes ``score(u) / W(u)`` along each shared title, where
    ``W(u)`` sums ``u``'s weights.  Per title the passed amounts are summed
    once, and every performer on it receives that sum minus its own share:
    exactly ``sum_u score(u) * w(u, v) / W(u)`` without forming any pair.
    Performers with no link are left out.

    Solves ``score = (1 - d)/N + d * received``.  Weights are symmetric, so a
    round can go further than the equation's right side, by the Chebyshev
    iteration for eigenvalues between ``-d`` and ``d``: the error shrinks to
    0.56 of itself a round at ``d = 0.85``, not to 0.85.  Rounds end when the
    two sides of the equation differ by less than ``tolerance``, relative to
    the score (the remaining error is then within about
    ``tolerance * d / (1 - d)``), measured every ``check_every`` rounds.
    Every round is checkpointed: a round's plan reads the previous scores
    several times, so without a cut the plan would grow exponentially.
    Performers and titles are numbered first, since each round sorts by them.
    """
    by_title = Window.partitionBy("tconst")
    sized = acting_edges(principals).withColumn("size", F.count(F.lit(1)).over(by_title))
    named = materialize(sized.where(F.col("size") >= 2))
    people = _numbered(named.select("nconst"), "person")
    n = people.count()
    if n == 0:
        return people.select("nconst", F.lit(None).cast("double").alias("score"))
    links = named.join(_numbered(named.select("tconst"), "title"), "tconst")
    links = materialize(salted_lookup(links, people, "nconst", "inner", hot_keys(named, "nconst")).select("person", "title", "size"))
    weights = links.groupBy("person").agg(F.sum(F.col("size") - 1).cast("double").alias("W"))
    start = F.lit(1.0 / n)
    state = materialize(weights.select("person", "W", start.alias("score"), start.alias("previous")))
    links = links.select("person", "title")
    hot = hot_keys(links, "person")
    of_title = Window.partitionBy("title")
    base = (1.0 - damping) / n
    step = 1.0
    for i in range(max_rounds):
        contribution = state.select("person", (F.col("score") / F.col("W")).alias("c"))
        share = salted_lookup(links, contribution, "person", "inner", hot)
        passed = share.withColumn("r", F.sum("c").over(of_title) - F.col("c"))
        received = passed.groupBy("person").agg(F.sum("r").alias("r"))
        right_side = F.lit(base) + F.lit(damping) * F.col("r")
        state = materialize(
            state.join(received, "person").select(
                "person",
                "W",
                (F.lit(step) * (right_side - F.col("previous")) + F.col("previous")).alias("score"),
                F.col("score").alias("previous"),
                # No final score is below the base, though one on the way may be.
                (F.abs(right_side - F.col("score")) / F.greatest(F.col("score"), F.lit(base))).alias("change"),
            )
        )
        step = 1.0 / (1.0 - damping**2 * (step / 4 if i else 0.5))
        if (i + 1) % check_every:
            continue
        delta = state.agg(F.max("change")).first()[0]
        log.info("rank round %d: largest relative change %.3g", i + 1, delta)
        if delta < tolerance:
            return state.join(people, "person").select("nconst", "score")
    raise RuntimeError(f"scores still change by more than {tolerance} after {max_rounds} rounds")
