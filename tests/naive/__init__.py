"""Brute-force reference implementations of the queries in plain Python. They share no code with the library."""

from __future__ import annotations

from functools import cache

from tests.naive.duplicates import Duplicates
from tests.naive.flights import Flights


class NaiveReference(Duplicates, Flights):
    """Compute expected rows for a directory of tables. Each query is implemented by the method of the same name."""


@cache
def naive(folder: str) -> NaiveReference:
    return NaiveReference(folder)
