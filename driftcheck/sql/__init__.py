"""DuckDB statements that state what some queries return, used to test them.

Each ``<query>.sql`` file in this folder reads the landed tables as views
under their own names.  A statement may use another one as a subquery by
writing its name between at-signs, such as ``@normalize_repositories@``.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_REF = re.compile(r"@([a-z_]+)@")


def _expand(name: str, raw: dict[str, str], seen: tuple[str, ...] = ()) -> str:
    if name in seen:
        raise ValueError(f"statement {name} refers to itself")
    return _REF.sub(lambda m: "(" + _expand(m.group(1), raw, (*seen, name)) + ")", raw[name])


def statements() -> dict[str, str]:
    """Query name to its DuckDB statement, for every ``.sql`` file here."""
    raw = {p.stem: p.read_text().strip().rstrip(";") for p in sorted(_HERE.glob("*.sql"))}
    return {name: _expand(name, raw) for name in raw}
