"""Text helpers that follow Python's notion of white space."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.isspace() accepts.
PY_SPACE = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x1F \\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)


def py_strip(text: Column) -> Column:
    """Remove leading and trailing white space, as Python's str.strip() does."""
    return F.regexp_replace(text, F.lit(f"^{PY_SPACE}+|{PY_SPACE}+\\z"), F.lit(""))
