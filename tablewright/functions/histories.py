"""Reads free-text work histories such as ``Host at B (2010-2012); Editor at A (2001-2005)``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import _col, canonical_company, strip_edges

# Role, employer (after the last ' at '), first and last year.
ROLE_AT_EMPLOYER = r"(?s)\A(.*) at (.*) \(([0-9]{4})-([0-9]{4})\)\z"


def history_pieces(history: Column | str) -> Column:
    """The pieces between semicolons without edge white space, as an array of
    text, ``readable``, ``employer`` (folded), ``first_year`` and ``last_year``.
    The last three mean nothing where a piece is not readable. Null stays null."""

    def read(piece: Column) -> Column:
        part = lambda i: F.regexp_extract(piece, ROLE_AT_EMPLOYER, i)
        return F.struct(piece.alias("text"), piece.rlike(ROLE_AT_EMPLOYER).alias("readable"), canonical_company(part(2)).alias("employer"),
                        part(3).alias("first_year"), part(4).alias("last_year"))

    return F.transform(F.split(_col(history), ";"), lambda piece: read(strip_edges(piece)))


def employers_in_order(pieces: Column, present: Column) -> Column:
    """Folded employers by first year, last year and place in the text, and the
    ``present`` one last. Unreadable pieces and missing employers are left out."""
    placed = F.transform(pieces, lambda p, i: F.struct(
        p["first_year"].alias("first_year"), p["last_year"].alias("last_year"), i.alias("place"), p["employer"].alias("employer"),
        p["readable"].alias("readable")))
    earlier = F.transform(F.array_sort(F.filter(placed, lambda p: p["readable"])), lambda p: p["employer"])
    none = F.array().cast("array<string>")
    return F.filter(F.concat(F.coalesce(earlier, none), F.array(canonical_company(present))), lambda e: e.isNotNull())


def moves(employers: Column) -> Column:
    """Each two neighbours that differ, as an array of ``from_employer`` and ``to_employer``."""
    pairs = F.transform(employers, lambda e, i: F.struct(F.get(employers, i - 1).alias("from_employer"), e.alias("to_employer")))
    return F.filter(pairs, lambda p: p["from_employer"] != p["to_employer"])
