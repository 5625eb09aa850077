"""Dump specs, the catalog that reads them and the writers that export them."""

from cinelytics.sources.catalog import FORMATS, TEXT_DIALECTS, Catalog, dump_path, read_raw
from cinelytics.sources.schemas import (
    DUMPS,
    NAME_BASICS,
    TITLE_AKAS,
    TITLE_BASICS,
    TITLE_CREW,
    TITLE_EPISODE,
    TITLE_PRINCIPALS,
    TITLE_RATINGS,
    DumpSpec,
)
from cinelytics.sources.writers import WRITE_DIALECTS, write_delimited

__all__ = [
    "DUMPS",
    "FORMATS",
    "NAME_BASICS",
    "TEXT_DIALECTS",
    "TITLE_AKAS",
    "TITLE_BASICS",
    "TITLE_CREW",
    "TITLE_EPISODE",
    "TITLE_PRINCIPALS",
    "TITLE_RATINGS",
    "WRITE_DIALECTS",
    "Catalog",
    "DumpSpec",
    "dump_path",
    "read_raw",
    "write_delimited",
]
