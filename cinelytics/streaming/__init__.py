"""Structured Streaming versions of the loaders and running statistics."""

from cinelytics.streaming.jobs import (
    dump_stream,
    read_credit_counts,
    read_genre_ratings,
    run_credit_counts,
    run_genre_ratings,
    run_load_principals,
    start_credit_counts,
    start_genre_ratings,
    start_load_principals,
)

__all__ = [
    "dump_stream",
    "read_credit_counts",
    "read_genre_ratings",
    "run_credit_counts",
    "run_genre_ratings",
    "run_load_principals",
    "start_credit_counts",
    "start_genre_ratings",
    "start_load_principals",
]
