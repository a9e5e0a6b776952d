"""Scalar text functions as Spark column expressions.

All but ``normalize_text`` are built-in JVM expressions and stay inside
whole-stage codegen. ``normalize_text`` needs Unicode compatibility
decomposition and canonical combining classes, which Spark SQL does not
expose, so it is an Arrow-batched pandas UDF; callers apply it to distinct
values only.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.functions import pandas_udf

# White space as Python's str.isspace() defines it: tab to carriage return,
# the information separators 0x1C-0x1F, NEL, and every Unicode space or line /
# paragraph separator. The zero-width space U+200B is not white space.
WS_CLASS = r"[\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]"
_EDGE_WS = f"^{WS_CLASS}+|{WS_CLASS}+$"

# Ship this module's Python functions to executors by value, so workers need
# no installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_ws(c) -> Column:
    """Remove leading and trailing white space (tabs and Unicode spaces too)."""
    return F.regexp_replace(_col(c), _EDGE_WS, "")


def split_ws(c) -> Column:
    """Split on runs of white space, dropping empty pieces (like ``str.split()``)."""
    return F.filter(F.split(_col(c), f"{WS_CLASS}+"), lambda t: t != F.lit(""))


def clean_text(c) -> Column:
    """Embedding-ready text: null to '', lower-case, punctuation to spaces, spaces collapsed.

    A character that is neither a word character (Unicode letter, digit or
    '_') nor white space becomes a space; combining marks and zero-width
    spaces are not word characters.
    """
    lowered = F.lower(F.coalesce(_col(c).cast("string"), F.lit("")))
    spaced = F.regexp_replace(lowered, r"[^\p{L}\p{N}_\t\n\x{0B}\f\r\x{1C}-\x{1F}\x{85}\p{Z}]", " ")
    collapsed = F.regexp_replace(spaced, f"{WS_CLASS}+", " ")
    return trim_ws(collapsed)


def split_labels(c, lower: bool = True, drop_empty: bool = True) -> Column:
    """Comma list to array of trimmed items; null gives an empty array."""
    items = F.split(F.coalesce(_col(c), F.lit("")), ",")
    items = F.transform(items, lambda x: F.lower(trim_ws(x)) if lower else trim_ws(x))
    if drop_empty:
        items = F.filter(items, lambda x: x != F.lit(""))
    return items


def _without_unit(c, unit: str) -> Column:
    return trim_ws(F.replace(_col(c), F.lit(unit), F.lit("")))


def is_unit_number(c, unit: str = "Dakika") -> Column:
    """Whether only ASCII digits remain without ``unit`` and surrounding white space; false for null."""
    return F.coalesce(_without_unit(c, unit).rlike(r"\A[0-9]+\z"), F.lit(False))


def parse_unit_int(c, unit: str = "Dakika") -> Column:
    """Integer from text like '20 Dakika': remove every ``unit``, trim, digits only.

    Returns null where the rest is not one or more ASCII digits (see
    :func:`is_unit_number`), or is too large for an int.
    """
    return F.when(is_unit_number(c, unit), _without_unit(c, unit).try_cast("int"))


def strip_unit_to_int(c, unit: str = "Dakika") -> Column:
    """Strict form of :func:`parse_unit_int`: a cell that does not parse fails the job."""
    parsed = parse_unit_int(c, unit)
    return F.when(parsed.isNotNull(), parsed).otherwise(
        F.raise_error(F.concat(F.lit("cannot parse minutes from "), F.coalesce(_col(c), F.lit("null")))).cast("int")
    )


def _fold(text):
    if text is None:
        return None
    decomposed = unicodedata.normalize("NFKD", text)
    stripped = "".join(ch for ch in decomposed if unicodedata.combining(ch) == 0)
    return stripped.lower().strip()


@pandas_udf(T.StringType())
def _normalize_udf(s: pd.Series) -> pd.Series:
    return s.map(_fold, na_action="ignore")


def normalize_text(c) -> Column:
    """NFKD, drop characters with a non-zero combining class, lower-case, strip.

    'ğ' becomes 'g', 'ﬁ' becomes 'fi', 'İ' becomes 'i', dotless 'ı' stays.
    Null stays null. Apply to distinct values: it leaves the JVM.
    """
    return _normalize_udf(_col(c))
