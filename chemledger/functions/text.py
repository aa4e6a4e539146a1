"""Native column expressions with the string semantics spreadsheet cleaning needs.

Spark's ``trim`` removes only spaces; spreadsheet text also holds tabs, no-break spaces and
separator controls. Everything stays inside Catalyst: no Python UDF runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space as Python's str.isspace() sees it: Unicode white space plus the
# information-separator controls.
_WS = r"(?U)[\s\x1c-\x1f]"


def strip_ws(col: Column) -> Column:
    """Remove leading and trailing white space (Python ``str.strip()``)."""
    return F.regexp_replace(col, rf"^{_WS}+|{_WS}+$", "")


def first_match(col: Column, pattern: str) -> Column:
    """The first whole match of ``pattern`` in ``col``, or null."""
    return F.try_element_at(F.regexp_extract_all(col, F.lit(pattern), 0), F.lit(1))


def count_upper(col: Column) -> Column:
    """Number of upper-case letters."""
    return F.length(col) - F.length(F.regexp_replace(col, r"\p{Lu}", ""))
