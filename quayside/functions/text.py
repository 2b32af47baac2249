"""Text expressions.

Spark's ``trim`` removes only the space character, while exported labels are padded
with tabs and no-break spaces as well.  These helpers use Java's Unicode-aware regular
expressions so that every whitespace character (and the ASCII separators 0x1C-0x1F,
which Python's ``str.strip`` also removes) is treated alike.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode whitespace plus the four ASCII information separators.
WHITESPACE_CLASS = r"[\s\x1c-\x1f]"
STRIP_PATTERN = r"(?U)^" + WHITESPACE_CLASS + r"+|" + WHITESPACE_CLASS + r"+$"
INNER_RUN_PATTERN = r"(?U)" + WHITESPACE_CLASS + r"+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


# Every character Python's str.isspace() accepts: ASCII controls and separators, the
# space, next line, no-break space, ogham space, the typographic spaces U+2000-U+200A,
# line and paragraph separators, narrow no-break, medium mathematical and ideographic.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def strip(c: Column | str) -> Column:
    """Remove surrounding Unicode whitespace; null stays null.

    Uses ``trim`` with an explicit character set, which avoids a regular expression
    per value; it removes the same characters as ``STRIP_PATTERN``.  As ``trim`` looks up
    every character of a text in that set, a text that begins and ends with a visible
    ASCII character, which has nothing to remove, is passed on as it is.
    """
    text = _col(c)
    bare = [F.substring(text, place, 1).between("!", "~") for place in (1, -1)]
    return F.when(bare[0] & bare[1], text).otherwise(F.trim(text, F.lit(WHITESPACE_CHARS)))


def collapse_spaces(c: Column | str) -> Column:
    """Strip, then turn every inner run of whitespace into one space."""
    return F.regexp_replace(strip(c), INNER_RUN_PATTERN, " ")


def title_label(c: Column | str) -> Column:
    """Normalise a label: collapse whitespace, lower-case, then title-case.

    A letter that follows any non-letter starts a word, so ``home-office`` becomes
    ``Home-Office`` (``initcap`` alone would give ``Home-office``).  The string is
    split after every non-letter, each piece is capitalised, and the pieces rejoined.
    """
    lowered = F.lower(collapse_spaces(c))
    pieces = F.split(lowered, r"(?<=\P{L})")
    return F.when(lowered.isNull(), F.lit(None).cast("string")).otherwise(
        F.array_join(F.transform(pieces, lambda p: F.initcap(p)), "")
    )
