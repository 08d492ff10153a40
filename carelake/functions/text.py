"""String expressions."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F


def full_name(first: str | Column, last: str | Column, sep: str = " ") -> Column:
    """first + sep + last where a NULL part counts as empty.

    ``F.concat`` would return NULL for a NULL part, and ``concat_ws(sep, ...)``
    would drop the separator too; here 'Ada' and NULL give 'Ada '.
    """
    return F.concat_ws("", F.col(first) if isinstance(first, str) else first, F.lit(sep),
                       F.col(last) if isinstance(last, str) else last)


def contains_any(text: str | Column, keywords: Iterable[str], ignore_case: bool = False) -> Column:
    """True when ``text`` holds any keyword as a substring (not a whole word).

    NULL text gives NULL, which a filter treats as false. The case-sensitive
    form compiles to a ``Contains`` predicate that Parquet readers can evaluate.
    """
    col = F.col(text) if isinstance(text, str) else text
    if ignore_case:
        col = F.lower(col)
    words = [k.lower() if ignore_case else k for k in keywords]
    if not words:
        return F.lit(False)
    cond = col.contains(words[0])
    for w in words[1:]:
        cond = cond | col.contains(w)
    return cond


def normalized_code(code: str | Column) -> Column:
    """Diagnosis code compared loosely: surrounding spaces removed, upper case."""
    return F.upper(F.trim(F.col(code) if isinstance(code, str) else code))


def normalized_drug(name: str | Column) -> Column:
    """Drug name compared loosely: surrounding spaces removed, lower case."""
    return F.lower(F.trim(F.col(name) if isinstance(name, str) else name))


def normalized_email(email: str | Column) -> Column:
    """E-mail compared loosely: surrounding spaces removed, lower case."""
    return F.lower(F.trim(F.col(email) if isinstance(email, str) else email))


def normalized_label(value: str | Column) -> Column:
    """Label compared loosely: surrounding spaces removed, lower case, spaces and hyphens read as underscores."""
    return F.translate(F.lower(F.trim(F.col(value) if isinstance(value, str) else value)), " -", "__")
