"""Event-code expressions.

An event code is ``//``-separated text: ``<family>//<term>//<source code>`` for mapped
events, ``medcodeid//<id>`` or ``prodcodeid//<id>`` for raw ones and ``MEDS_BIRTH`` for
births. A term may contain a single ``/``, so codes are only ever split on ``//``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

BIRTH_CODE = "MEDS_BIRTH"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def prefixed(prefix: str, col: Column | str) -> Column:
    """``<prefix>//<value>``; null when the value is null."""
    return F.concat(F.lit(prefix + "//"), _c(col))


def mapped_code(family: Column, term: Column, source: Column) -> Column:
    return F.concat(family, F.lit("//"), term, F.lit("//"), source)


def code_family(code: Column | str) -> Column:
    """Text before the first ``//`` (the whole code when it has none)."""
    return F.element_at(F.split(_c(code), "//"), 1)


def code_segment2(code: Column | str) -> Column:
    """Text between the first and second ``//`` (to the end when there is no second); null if absent."""
    parts = F.split(_c(code), "//")
    return F.when(F.size(parts) >= 2, F.element_at(parts, 2))


def code_term(code: Column | str) -> Column:
    """The term segment with every ``/`` removed; null when absent or empty."""
    return F.nullif(F.replace(code_segment2(code), F.lit("/"), F.lit("")), F.lit(""))


def code_key(code: Column | str) -> Column:
    """The code up to and including its second ``//``, or the whole code if it has fewer."""
    c = _c(code)
    head = F.regexp_extract(c, r"^(.*?//.*?//)", 1)
    return F.when(head == "", c).otherwise(head)


def code_term_key(code: Column | str) -> Column:
    """Text between the first ``//`` and the next ``//``, that ``//`` included; null if absent."""
    return F.nullif(F.regexp_extract(_c(code), r"//(.*?//)", 1), F.lit(""))


def code_source(code: Column | str) -> Column:
    """Text after the second ``//``; null when absent or empty."""
    return F.nullif(F.regexp_extract(_c(code), r"^.*?//.*?//(.*)$", 1), F.lit(""))


def raw_source(code: Column | str) -> Column:
    """The raw id after the first ``//`` of a ``medcodeid//<id>`` code; null when absent."""
    return F.nullif(F.regexp_extract(_c(code), r"//(.*)$", 1), F.lit(""))


def contains_any(col: Column | str, needles: Iterable[str]) -> Column:
    """True when the text holds any needle as a case-sensitive substring (null stays null)."""
    c = _c(col)
    out = None
    for n in needles:
        term = c.contains(n)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)


def starts_with_any(col: Column | str, prefixes: Iterable[str]) -> Column:
    c = _c(col)
    out = None
    for p in prefixes:
        term = c.startswith(p)
        out = term if out is None else (out | term)
    return out if out is not None else F.lit(False)
