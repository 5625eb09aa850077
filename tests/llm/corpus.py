"""Small invented corpora: prose with copies, near copies, shared passages and odd rows."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, size string, shard string, row string"

SYLLABLES = {"en": "the and er ing on th re at".split(), "de": "der und ung sch ein lich zu ie".split()}


def prose(rng: random.Random, words: int, lang: str = "en") -> list[str]:
    return ["".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words)]


def texts(seed: int = 7) -> list[tuple]:
    """Rows (doc_id, text, lang, source): the last ones have nulls, empty texts, repeated rows and repeated ids."""
    rng = random.Random(seed)
    passage = " ".join(prose(rng, 60))
    rows = []
    for i in range(40):
        lang = rng.choice(["en", "de"])
        words = prose(rng, rng.choice([3, 12, 80, 300]), lang)
        if i % 7 == 0:
            words.insert(rng.randrange(len(words)), passage)
        rows.append((i, " ".join(words), lang, f"s{i % 4}"))
    for i in range(40, 60):
        _, text, lang, source = rows[i - 40]
        words = text.split(" ")
        for _ in range(rng.randint(0, 1 + len(words) // 40)):
            words[rng.randrange(len(words))] = "Änderung"
        rows.append((i, " ".join(words), lang, source))
    long = " ".join(prose(rng, 20_000))
    odd = [(60, None, None, None), (61, "", "en", None), (62, " \n\t", "en", "s0"), (63, "é" * 700, None, "s1"), (64, long, "en", "s2"), (65, "!? 12", "de", "s2")]
    return rows + odd + [rows[3], rows[3], (3, "Another text under the same id.", "en", "s1"), (None, rows[5][1], "en", "s1"), (None, None, None, None)]


def documents(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    """The rows with further columns whose names operators also use."""
    return spark.createDataFrame([(*r, "x", "y", "z") for r in (texts() if rows is None else rows)], SCHEMA)
