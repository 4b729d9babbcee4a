"""Text builders: the survey tokenizer and string normalisers.

All builders return Spark ``Column`` expressions, so they run inside the JVM
and fuse into the surrounding projection.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Token separators: every Java white-space character (space, tab, line feed,
# vertical tab, form feed, carriage return) and the slash.
TOKEN_SEPARATORS = r"[\s/]"
# Characters that are neither kept inside a token after lower-casing nor separate tokens.
NOT_TOKEN_TEXT = r"[^a-z\s/]+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def tokenize(c: Column | str) -> Column:
    """Lower-case, split at white space and '/', keep empty pieces, keep a-z only.

    ``'Editor / Writer'`` gives ``['editor', '', '', 'writer']``; null stays null.
    The number of tokens is one more than the number of separators.
    """
    # Dropping other characters first takes one pass over the text instead of one per piece.
    return F.split(F.regexp_replace(F.lower(_col(c)), NOT_TOKEN_TEXT, ""), TOKEN_SEPARATORS, -1)


def token_stats(tokens: Column | str) -> tuple[Column, Column, Column]:
    """Return (pieces, non-empty pieces, total letters) of a token array.

    Built from array built-ins (no lambda), so it stays in generated code.
    A null array gives null for all three.
    """
    t = _col(tokens)
    pieces = F.size(t)
    nonempty = F.size(F.array_remove(t, ""))
    letters = F.length(F.array_join(t, "")).cast("bigint")
    none = t.isNull()
    return (
        F.when(none, None).otherwise(pieces),
        F.when(none, None).otherwise(nonempty),
        F.when(none, None).otherwise(letters),
    )


def strip_edges(c: Column | str) -> Column:
    """Remove leading and trailing white space (all of ``\\s``, not only spaces)."""
    # \z is the very end; Java's $ would also match before a final line
    # terminator (U+0085, U+2028, U+2029), leaving white space inside.
    return F.regexp_replace(_col(c), r"\A\s+|\s+\z", "")


def canonical_company(c: Column | str) -> Column:
    """Fold an employer name: lower-case, trim, collapse inner white space,
    drop one leading ``'the '``. Null, or empty after folding, gives null."""
    folded = F.regexp_replace(strip_edges(F.lower(_col(c))), r"\s+", " ")
    folded = F.regexp_replace(folded, r"^the ", "")
    return F.when(folded == "", None).otherwise(folded)
