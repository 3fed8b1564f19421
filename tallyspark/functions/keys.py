"""Text cleaning for ledger cells: order keys and money amounts.

Order numbers arrive as text in many shapes (``1001.0``, ``1001-2``, a leading tab,
a full-width space, scientific notation). Keys are normalised as text and never
passed through a number, so leading zeros survive.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing white space of any Unicode kind (tab, U+3000, no-break space).
_EDGE_SPACE = r"(?U)^\s+|\s+$"
# A plain decimal number with an optional sign and exponent.
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def strip_unicode_space(c: Column) -> Column:
    return F.regexp_replace(c, _EDGE_SPACE, "")


def normalize_key(c: Column, strip_suffix: bool = True) -> Column:
    """Cut at the first '.', then at the first '-', strip white space; '' becomes null.

    ``strip_suffix=False`` keeps a ``-n`` line suffix.
    """
    text = F.substring_index(c.cast("string"), ".", 1)
    if strip_suffix:
        text = F.substring_index(text, "-", 1)
    text = strip_unicode_space(text)
    return F.when(text != "", text)


def parse_amount(c: Column) -> Column:
    """A money cell read as a number after trimming; '', '—' or other text gives null."""
    text = strip_unicode_space(c)
    return F.when(text.rlike(_NUMBER), text.try_cast("double"))
