"""Reading dumps in their text dialect and writing them back without loss."""

from __future__ import annotations

import gzip
import os

import pytest
from pyspark.sql import functions as F

from cinelytics.sources import DUMPS, Catalog, write_delimited

HEADER = "tconst\ttitleType\tprimaryTitle\toriginalTitle\tisAdult\tstartYear\tendYear\truntimeMinutes\tgenres\n"
# Made-up title lines covering the dialect's awkward cases.
LINES = [
    'tt0000001\tmovie\t"Unclosed start\t"Unclosed start\t0\t1999\t\\N\t90\tDrama,Comedy\n',
    "tt0000002\tshort\tCommas, in, title\tOriginal\t1\t19x5\t\\N\t40000\t[Action,Sci-Fi]\n",
    "tt0000003\tmovie\t  Padded  \tPadded\t2\t2001\t\\N\t1h30\t\\N\n",
    "tt0000004\ttvSeries\tΚαλημέρα キ\tКино\t\\N\t2010\t2015\t\t\n",
    "tt0000005\tmovie\tShort line\n",
]


def _write(path, text, compress=False):
    if compress:
        with gzip.open(path, "wt", encoding="utf-8") as f:
            f.write(text)
    else:
        with open(path, "w", encoding="utf-8") as f:
            f.write(text)


def _rows(df):
    return {r["tconst"]: r.asDict() for r in df.collect()}


def test_tsv_dialect(spark, scratch):
    _write(os.path.join(scratch, "title.basics.tsv"), HEADER + "".join(LINES))
    rows = _rows(Catalog(spark, scratch, fmt="tsv").basics)
    assert rows["tt0000001"]["primaryTitle"] == '"Unclosed start'
    assert rows["tt0000001"]["genres"] == ["Drama", "Comedy"]
    assert rows["tt0000002"]["primaryTitle"] == "Commas, in, title"
    assert rows["tt0000002"]["startYear"] is None
    assert rows["tt0000002"]["runtimeMinutes"] == 40000
    assert rows["tt0000002"]["genres"] == ["Action", "Sci-Fi"]
    assert rows["tt0000003"]["primaryTitle"] == "  Padded  "
    assert rows["tt0000003"]["isAdult"] is True
    assert rows["tt0000003"]["runtimeMinutes"] is None
    assert rows["tt0000004"]["primaryTitle"] == "Καλημέρα キ"
    assert rows["tt0000004"]["isAdult"] is None
    assert rows["tt0000004"]["runtimeMinutes"] is None
    assert rows["tt0000004"]["genres"] == []
    assert rows["tt0000005"]["originalTitle"] is None
    assert rows["tt0000005"]["genres"] == []


def test_gzip_dump(spark, scratch):
    _write(os.path.join(scratch, "title.basics.tsv.gz"), HEADER + "".join(LINES), compress=True)
    assert Catalog(spark, scratch, fmt="tsv").basics.count() == len(LINES)


def test_write_and_read_back(spark, scratch):
    _write(os.path.join(scratch, "title.basics.tsv"), HEADER + "".join(LINES))
    decoded = Catalog(spark, scratch, fmt="tsv").basics.where(F.col("tconst") != "tt0000005")
    spec = DUMPS["title_basics"]
    for fmt in ("tsv", "csv"):
        out = os.path.join(scratch, f"out-{fmt}")
        write_delimited(spec.encode(decoded), f"{out}/title.basics.{fmt}", fmt)
        back = Catalog(spark, out, fmt=fmt).basics
        assert sorted(map(tuple, back.collect())) == sorted(map(tuple, decoded.collect()))
        # A second write overwrites the folder rather than adding to it.
        write_delimited(spec.encode(decoded), f"{out}/title.basics.{fmt}", fmt)
        assert Catalog(spark, out, fmt=fmt).basics.count() == decoded.count()


@pytest.mark.parametrize("fmt", ["tsv", "csv"])
def test_a_null_in_any_column_survives(spark, scratch, fmt):
    for name, spec in DUMPS.items():
        # Made-up rows: one null each, one without any, one with markers and, where it is quoted, empty text.
        full = ["1", *("x y" for _ in spec.columns[1:])]
        rows = [tuple(None if i == j else v for j, v in enumerate(full)) for i in range(len(full))]
        rows += [tuple(full), ("\\N",) * len(full), (None,) * len(full)] + [("1", *[""] * len(full[1:]))] * (fmt == "csv")
        decoded = spec.decode(spark.createDataFrame(rows, spec.wire_schema))
        write_delimited(spec.encode(decoded), f"{scratch}/{spec.stem}.{fmt}", fmt, marked=spec.marked_columns)
        back = Catalog(spark, scratch, fmt=fmt).table(name)
        assert sorted(map(repr, back.collect())) == sorted(map(repr, decoded.collect())), name


@pytest.mark.parametrize("fmt", ["tsv", "csv"])
@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
def test_every_dump_through_text(spark, data_root, scratch, tables, fmt):
    source = Catalog(spark, f"{data_root}/{tables}")
    for name, spec in DUMPS.items():
        # The stored rows, unchanged, in a text form.
        write_delimited(source.raw(name), f"{scratch}/{tables}/{spec.stem}.{fmt}", fmt, files=None)
    text = Catalog(spark, f"{scratch}/{tables}", fmt=fmt)
    for name in DUMPS:
        got = sorted(map(repr, text.table(name).collect()))
        want = sorted(map(repr, source.table(name).collect()))
        assert got == want, name
