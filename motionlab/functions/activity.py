"""Expressions over activity names."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Default keywords that mark an activity as eating.
EATING_KEYWORDS = ("eating",)


def name_matches(name: Column | str, keywords: Sequence[str] = EATING_KEYWORDS) -> Column:
    """True when the lower-cased name contains any lower-cased keyword.

    Substrings count ("Reheating" matches "eating").  A null name or an empty
    keyword list gives false, never null.
    """
    col = F.col(name) if isinstance(name, str) else name
    if not keywords:
        return F.lit(False)
    lowered = F.lower(col)
    hit = F.lit(False)
    for k in keywords:
        hit = hit | lowered.contains(F.lower(F.lit(k)))
    return F.coalesce(hit, F.lit(False))


def name_contains(name: Column | str, text: str) -> Column:
    """True when the lower-cased name contains the lower-cased text; null names never match."""
    return name_matches(name, [text])
