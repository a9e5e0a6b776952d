"""Shared fragments for the DuckDB reference SQL that documents what jobs return.

DuckDB lower-cases 'İ' to a single 'i', while Spark (like Python) yields 'i'
plus a combining dot above; the fragment below spells out the latter.
"""

WS = r"[\s\x{0B}\x{85}\x{1C}-\x{1F}\p{Z}]"


def trim_sql(x: str) -> str:
    return f"regexp_replace({x}, '^{WS}+|{WS}+$', '', 'g')"


def lower_sql(x: str) -> str:
    return f"lower(replace({x}, 'İ', 'i' || chr(775)))"
