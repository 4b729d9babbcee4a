"""Readers that turn typed-in text into numbers.

Spark 4 runs with ANSI mode on, where ``cast('10+' as double)`` raises, so
every reader here goes through ``try_cast`` behind an explicit syntax check.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.text import _col

# A plain decimal floating-point literal: optional sign, digits with an
# optional fraction (or a bare fraction), optional exponent.
DECIMAL_LITERAL = r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?"


def decimal_number(c: Column | str, trim: bool = True) -> Column:
    """Read text as a double when the whole text is one decimal literal, else null.

    With ``trim`` leading and trailing white space is ignored, so ``' 3 '`` gives
    3.0; ``'10+'``, ``'5 years'``, ``'NaN'``, ``'5d'`` and ``''`` give null.
    """
    text = _col(c)
    # \A and \z anchor at the very ends; Java's $ would also match before a
    # final line terminator such as U+0085.
    pattern = r"\A\s*" + DECIMAL_LITERAL + r"\s*\z" if trim else r"\A" + DECIMAL_LITERAL + r"\z"
    body = F.regexp_replace(text, r"\A\s+|\s+\z", "") if trim else text
    return F.when(text.rlike(pattern), body.try_cast("double"))


def salary_number(c: Column | str) -> Column:
    """Read a typed salary the survey's way: cut from the first '.' to the end of
    that line, keep only the digits 0-9, read them as a number.

    Cents are cut, signs, units and currency are lost, and the two ends of a
    range run together: ``'$52,000.75'`` gives 52000, ``'65k'`` 65,
    ``'40,000-45,000'`` 4000045000. No digits left gives null.
    """
    digits = F.regexp_replace(F.regexp_replace(_col(c), r"\..*", ""), r"[^0-9]", "")
    return F.when(digits != "", digits.try_cast("double"))
