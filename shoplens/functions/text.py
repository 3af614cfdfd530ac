"""Label normalisation as native string expressions (no Python UDF)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any Unicode white space: Java's \s, the Unicode separators and the ASCII
# information separators and NEL that Python's str.strip also removes.
_SPACE = r"[\s\p{Z}\x{1c}-\x{1f}\x{85}]"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_text(c: str | Column) -> Column:
    """Remove leading and trailing white space of any kind; null stays null."""
    return F.regexp_replace(_col(c), rf"^{_SPACE}+|{_SPACE}+$", "")


def title_case(c: str | Column) -> Column:
    """Strip, then upper-case each letter that starts the text or follows a
    non-letter and lower-case the other letters.

    'same-day ' gives 'Same-Day', "men's" gives "Men'S", 'UPI' gives 'Upi'.
    The text is split after every non-letter, so each piece holds at most one
    word start, and Spark's ``initcap`` is applied piece by piece.
    """
    stripped = strip_text(c)
    pieces = F.split(stripped, r"(?<=\P{L})")
    titled = F.concat_ws("", F.transform(pieces, lambda p: F.initcap(p)))
    return F.when(stripped.isNotNull(), titled)
