"""Reading the seven dumps: tab-separated text, comma-separated text or parquet.

``Catalog`` opens each dump lazily at ``{root}/{file}`` and hands out either
the raw wire rows (every column text, named by position) or the decoded
rows.  Nothing is read until a query runs, and the scan only ever reads the
columns a query selects (parquet prunes them; text formats parse them).

Dialects
--------
``tsv``
    The dumps' own format: tab-separated, one header line, no quoting at all
    (a title may start with an unclosed ``"``), ``\\N`` for a missing value.
    An empty field and one that a short line lacks are null, and so is the marker
    twice, which only this library writes.
    Gzipped files are read directly.
``csv``
    Comma-separated with RFC-4180 quoting (``"`` doubled inside quotes), as
    written by :func:`cinelytics.sources.writers.write_delimited`.
``parquet``
    Columnar copies of the dumps whose columns are all text.  Columns are
    bound by position, exactly as for the text formats.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinelytics.session import path_exists
from cinelytics.sources.schemas import DUMPS, DumpSpec
from cinelytics.sources.writers import NULL_TEXT

# Setting the quote character to NUL switches quoting off.
_NO_QUOTE = "\u0000"

TEXT_DIALECTS: dict[str, dict[str, str]] = {
    "tsv": {
        "sep": "\t",
        "header": "true",
        "quote": _NO_QUOTE,
        "escape": _NO_QUOTE,
        "nullValue": NULL_TEXT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
        "encoding": "UTF-8",
    },
    "csv": {
        "sep": ",",
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_TEXT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "PERMISSIVE",
        "encoding": "UTF-8",
    },
}

FORMATS = ("parquet", "tsv", "csv")


def dump_path(root: str, spec: DumpSpec, fmt: str, suffix: str = "") -> str:
    """Where a dump lives under ``root``.

    Parquet copies are ``{name}.parquet`` (``title_basics.parquet``); text dumps
    are ``{stem}{suffix}.{fmt}`` (a file or a folder of parts); :func:`read_raw` also
    finds a file with a further ``.gz``.
    """
    root = root.rstrip("/")
    if fmt == "parquet":
        return f"{root}/{spec.name}{suffix}.parquet"
    if fmt in TEXT_DIALECTS:
        return f"{root}/{spec.stem}{suffix}.{fmt}"
    raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")


def read_raw(spark: SparkSession, path: str, spec: DumpSpec, fmt: str) -> DataFrame:
    """Wire rows of one dump, every column text and named by position.

    A text dump may be stored plain or gzipped (``path`` plus ``.gz``), but not both,
    since it would be unclear which one counts.
    """
    if fmt == "parquet":
        df = spark.read.parquet(path)
        present = df.columns
        cols = []
        for i, name in enumerate(spec.column_names):
            # A copy with fewer columns behaves like a dump of short lines.
            src = F.col(f"`{present[i]}`") if i < len(present) else F.lit(None)
            cols.append(src.cast("string").alias(name))
        return df.select(cols)
    forms = [p for p in (path, f"{path}.gz") if path_exists(spark, p)]
    if len(forms) > 1:
        raise ValueError(f"{forms[0]} and {forms[1]} both exist; keep one of them")
    options = TEXT_DIALECTS[fmt]
    return spark.read.schema(spec.wire_schema).options(**options).csv(forms[0] if forms else path)


class Catalog:
    """Lazily opened dumps under one root folder.

    ``raw(name)`` gives wire rows and ``table(name)`` decoded rows.  With
    ``persist=True`` each decoded table is cached on first use so that
    several reports share one read and decode; call :meth:`release` after.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        fmt: str = "parquet",
        suffix: str = "",
        persist: bool = False,
    ) -> None:
        if fmt not in FORMATS:
            raise ValueError(f"unknown format {fmt!r}; expected one of {FORMATS}")
        self.spark = spark
        self.root = root
        self.fmt = fmt
        self.suffix = suffix
        self.persist = persist
        self._raw: dict[str, DataFrame] = {}
        self._decoded: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return dump_path(self.root, DUMPS[name], self.fmt, self.suffix)

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            spec = DUMPS[name]
            self._raw[name] = read_raw(self.spark, self.path(name), spec, self.fmt)
        return self._raw[name]

    def table(self, name: str) -> DataFrame:
        if name not in self._decoded:
            df = DUMPS[name].decode(self.raw(name))
            if self.persist:
                df = df.persist(StorageLevel.MEMORY_AND_DISK)
            self._decoded[name] = df
        return self._decoded[name]

    def release(self) -> None:
        """Drop cached decoded tables (a no-op unless ``persist=True``)."""
        if self.persist:
            for df in self._decoded.values():
                df.unpersist()
        self._decoded.clear()

    # Short names for the seven decoded tables.
    @property
    def basics(self) -> DataFrame:
        return self.table("title_basics")

    @property
    def ratings(self) -> DataFrame:
        return self.table("title_ratings")

    @property
    def episodes(self) -> DataFrame:
        return self.table("title_episode")

    @property
    def principals(self) -> DataFrame:
        return self.table("title_principals")

    @property
    def akas(self) -> DataFrame:
        return self.table("title_akas")

    @property
    def crew(self) -> DataFrame:
        return self.table("title_crew")

    @property
    def names(self) -> DataFrame:
        return self.table("name_basics")
