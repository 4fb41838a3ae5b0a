"""Text normalisation expressions.

Spark's ``trim`` removes only the space character. Request fields arrive
padded with tabs, line breaks and Unicode spaces, so trimming here uses an
explicit class: ASCII white space, every Unicode space or separator, and the
byte-order mark.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space (tab, line feed, vertical tab, form feed, carriage
# return, space), Unicode separators (category Z) and U+FEFF.
WHITE_SPACE = r"[\t\n\x0B\f\r\p{Z}\x{FEFF}]"

_LOWER = "abcdefghijklmnopqrstuvwxyz"
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def trim_space(c: Column) -> Column:
    """Remove leading and trailing white space of every kind."""
    return F.regexp_replace(c, rf"^{WHITE_SPACE}+|{WHITE_SPACE}+\z", "")


def strip_all_space(c: Column) -> Column:
    """Remove every white-space character, inner ones included."""
    return F.regexp_replace(c, WHITE_SPACE, "")


def ascii_upper(c: Column) -> Column:
    """Upper-case ASCII letters only; other characters are unchanged."""
    return F.translate(c, _LOWER, _UPPER)


def normalize_region_code(c: Column) -> Column:
    """Trimmed, ASCII-upper-cased region code; null when empty."""
    s = ascii_upper(trim_space(c))
    return F.when(s != "", s)
