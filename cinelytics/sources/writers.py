"""Writing tables as delimited text folders in the dump dialects.

Spark's CSV writer rejects arrays, so callers encode first
(:meth:`cinelytics.sources.schemas.DumpSpec.encode`).  Output keeps leading
and trailing spaces, writes ``\\N`` for null and, for ``tsv``, never quotes,
so the dump loaders read every value back unchanged.

Some text columns hold the marker itself, as the dumps do for a missing title.  There
a null is written as the marker twice.  The loaders read that back as null, and
whoever deletes markers finds nothing there either.  An empty text comes back as null
from ``tsv``, where nothing tells the two apart; ``csv`` quotes it.
"""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinelytics.functions import NULL_MARKER

_NO_QUOTE = "\u0000"

#: A null in a text column that may also hold the marker.
NULL_TEXT = 2 * NULL_MARKER

WRITE_DIALECTS: dict[str, dict[str, str]] = {
    "tsv": {
        "sep": "\t",
        "header": "true",
        "quote": _NO_QUOTE,
        "escape": _NO_QUOTE,
        "nullValue": NULL_MARKER,
        # Spark writes an empty string as "" by default; unquoted dumps need it bare.
        "emptyValue": "",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    },
    "csv": {
        "sep": ",",
        "header": "true",
        "quote": '"',
        "escape": '"',
        "nullValue": NULL_MARKER,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "encoding": "UTF-8",
    },
}


def write_delimited(df: DataFrame, path: str, fmt: str = "tsv", files: int | None = 1, marked: Collection[str] = ()) -> None:
    """Overwrite the folder ``path`` with ``df`` as header-topped delimited text.

    ``files=1`` gives one part file (a single header line), which suits small
    exports such as samples; pass ``None`` to keep the DataFrame's own
    partitioning for large outputs, one part file per partition.  ``marked`` names the
    text columns that may hold the missing marker as a value of its own
    (:attr:`cinelytics.sources.schemas.DumpSpec.marked_columns`).
    """
    if fmt not in WRITE_DIALECTS:
        raise ValueError(f"unknown text format {fmt!r}")
    df = df.withColumns({c: F.coalesce(c, F.lit(NULL_TEXT)) for c in marked})
    out = df if files is None else df.repartition(files)
    out.write.mode("overwrite").options(**WRITE_DIALECTS[fmt]).csv(path)
