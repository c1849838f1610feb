"""Small column helpers shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def n_elements(arr: Column) -> Column:
    """Number of elements, 0 for a NULL array (independent of ANSI settings)."""
    return F.when(arr.isNull(), F.lit(0)).otherwise(F.size(arr))


def canonical_json(text: Column) -> Column:
    """JSON text rewritten with sorted members and no spacing, NULL when it does
    not parse.  Equal JSON values give equal texts, so the result can be
    grouped and joined on."""
    return F.to_json(F.try_parse_json(text))


def utf8_text(binary: Column) -> Column:
    """Bytes decoded as UTF-8 (NULL stays NULL)."""
    return F.decode(binary, "UTF-8")


def decimal_text(num: Column) -> Column:
    """An integer as decimal text, '' when NULL."""
    return F.coalesce(num.cast("string"), F.lit(""))


def is_unsafe_label(label: Column) -> Column:
    """True when a class label cannot be used as a folder name: NULL, or holding
    a path separator or a parent reference."""
    return (label.isNull() | label.contains("/") | label.contains("\\")
            | label.contains(".."))
