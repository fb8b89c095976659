"""Text labels derived from codes and names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def short_label(c: Column, max_len: int = 50) -> Column:
    """The text itself up to ``max_len`` characters, else its start plus ``...``."""
    return F.when(F.length(c) > max_len, F.concat(F.substring(c, 1, max_len - 3), F.lit("..."))).otherwise(c)


def slug(c: Column) -> Column:
    """Spaces to underscores, then lower case (``North Cape`` -> ``north_cape``)."""
    return F.lower(F.translate(c, " ", "_"))


def readable(c: Column) -> Column:
    """Underscores to spaces, first letter upper case, the rest lower case.

    ``NO_DIALOGUE`` -> ``No dialogue``. Built by hand because ``initcap``
    capitalises every word.
    """
    spaced = F.translate(c, "_", " ")
    return F.concat(F.upper(F.substring(spaced, 1, 1)), F.lower(F.substring(spaced, 2, 1 << 30)))


def strip_whitespace(c: Column) -> Column:
    """Trim leading and trailing white space, tabs and newlines included."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")
