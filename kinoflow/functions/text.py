"""Text cleaning expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python's str.strip() removes: the Unicode White_Space set plus
# the ASCII information separators U+001C..U+001F.
_SPACE = r"[\s\x{1C}-\x{1F}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"
_EDGE_SPACE = rf"(?U)^{_SPACE}+|{_SPACE}+$"


def strip_unicode(s: Column) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(s, _EDGE_SPACE, "")


def split_terms(text: str) -> list[str]:
    """Split a comma-separated facet value without trimming the parts."""
    return text.split(",")
