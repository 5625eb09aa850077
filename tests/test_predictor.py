"""The rating model learns planted effects, from nothing but the ratings it may use."""

from __future__ import annotations

import random

from cinelytics.plans import predictor
from tests.fixtures import write_tables

M = "\\N"


def planted(seed: int, count: int = 1500) -> dict[str, list[tuple]]:
    """Made-up titles whose ratings depend on genre, type and the first person, plus noise; the last fifth is unrated."""
    rnd = random.Random(seed)
    skill = {f"nm{i:07d}": rnd.uniform(-1, 1) for i in range(60)}
    basics, ratings, principals = [], [], []
    for i in range(count):
        tconst, genre, ttype, person = f"tt{i:07d}", rnd.choice(["Drama", "Comedy"]), rnd.choice(["movie", "short"]), rnd.choice(list(skill))
        basics.append((tconst, ttype, "T", "T", "0", str(1950 + i % 70), M, str(60 + i % 90), genre))
        principals += [(tconst, "1", person, "actor", M, M)] * 2
        if i < count * 4 // 5:
            rating = 5.0 + 2.0 * (genre == "Drama") + 1.0 * (ttype == "movie") + skill[person] + rnd.uniform(-0.3, 0.3)
            ratings.append((tconst, f"{rating:.1f}", "10"))
    return {"title_basics": basics, "title_ratings": ratings, "title_principals": principals}


def test_learns_planted_effects(spark, scratch):
    tables = planted(3)
    cat = write_tables(spark, scratch, tables)
    found = {r["tconst"]: r for r in predictor.rating_predictor(cat.basics, cat.ratings, cat.principals).collect()}
    true = {t: float(r) for t, r, _ in tables["title_ratings"]}
    held_out = {t for t in true if t.endswith("0")}
    assert set(found) == held_out | {t for t, *_ in tables["title_basics"]} - set(true)
    assert {t for t, r in found.items() if r["held_out"]} == held_out
    learned = [r for t, r in true.items() if t not in held_out]
    mean = sum(learned) / len(learned)
    error = sum(abs(found[t]["predicted_rating"] - true[t]) for t in held_out)
    assert error < 0.4 * sum(abs(mean - true[t]) for t in held_out)


def test_held_out_ratings_have_no_influence(spark, scratch):
    tables = planted(4, 300)
    changed = {**tables, "title_ratings": [(t, "1.0" if t.endswith("0") else r, n) for t, r, n in tables["title_ratings"]]}
    results = []
    for i, some in enumerate((tables, changed)):
        cat = write_tables(spark, f"{scratch}/{i}", some)
        results.append({r["tconst"]: round(r["predicted_rating"], 9) for r in predictor.rating_predictor(cat.basics, cat.ratings, cat.principals).collect()})
    assert results[0] == results[1]


def test_titles_of_which_nothing_is_known(spark, scratch):
    nothing = ("tt1", None, None, None, None, None, None, None, None)
    cat = write_tables(spark, scratch, {"title_basics": [nothing, ("tt2", *nothing[1:])], "title_ratings": [("tt2", "7.0", "9")]})
    (row,) = predictor.rating_predictor(cat.basics, cat.ratings, cat.principals).collect()
    assert (row["tconst"], row["held_out"], round(row["predicted_rating"], 6)) == ("tt1", False, 7.0)
    empty = cat.ratings.where("false")
    assert {r["predicted_rating"] for r in predictor.rating_predictor(cat.basics, empty, cat.principals).collect()} == {5.5}
