"""SQL expressions for parsing and validating feature values.

They are built as SQL strings because a wide table needs hundreds of them, and each ``Column``
operator costs a call into the JVM.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable

# Accepted number formats: ASCII digits only, and no special literals such as NaN.
INTEGER_PATTERN = "[+-]?+[0-9]++"
DECIMAL_PATTERN = "[+-]?+(?:[0-9]++[.]?+[0-9]*+|[.][0-9]++)(?:[eE][+-]?+[0-9]++)?+"


def is_finite(value: str) -> str:
    """Return a SQL predicate that is false for infinities and NaN (Spark orders it above inf)."""
    return f"abs({value}) < double('inf')"


def finite_or_null(value: str) -> str:
    """Return SQL that replaces a NaN or infinite double with null."""
    return f"if({is_finite(value)}, {value}, NULL)"


def matches(text: str, pattern: str) -> str:
    """Return a SQL predicate testing whether ``text`` fully matches a regular expression."""
    return rf"{text} RLIKE '\\A(?:{pattern})\\z'"


def parse_integer(text: str) -> str:
    """Return SQL that parses ``text`` as a 32-bit integer, or yields null if it is invalid."""
    return f"if({matches(text, INTEGER_PATTERN)}, try_cast({text} AS INT), NULL)"


def parse_decimal(text: str) -> str:
    """Return SQL that parses ``text`` as a double, or yields null if it is invalid.

    Surrounding spaces are allowed. The result may overflow to infinity.
    """
    return f"if({matches(text, f' *+{DECIMAL_PATTERN} *+')}, try_cast({text} AS DOUBLE), NULL)"


def is_in_ids(column: str, ids: Iterable[int]) -> str:
    """Return a SQL predicate testing whether an integer column's value is in ``ids``."""
    id_list = format_id_list(ids)
    return f"{column} IN ({id_list})" if id_list else "false"


def format_id_list(ids: Iterable[int]) -> str:
    """Format feature ids as a sorted, comma-separated string, as shown in reports."""
    return ",".join(str(int(feature_id)) for feature_id in sorted(ids))


def digest(*parts: object) -> str:
    """Return an MD5 hash as a pseudo-random key, reproducible in Python, Spark and plain SQL."""
    return hashlib.md5(
        ":".join(map(str, parts)).encode(), usedforsecurity=False
    ).hexdigest()


def value_column(feature_id: int) -> str:
    """Return a feature's column name in a wide table (one row per object)."""
    return f"f{feature_id}".replace("-", "_")


def quoted(column: str) -> str:
    """Quote a column name as a SQL identifier."""
    return "`" + column.replace("`", "``") + "`"
