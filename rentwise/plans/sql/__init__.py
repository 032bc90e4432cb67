"""Reference SQL (DuckDB dialect) stating what some jobs return.

Each file computes one result over the source tables registered as views
under their own names.  A file may refer to another file as ``{name}``;
``load`` inlines it as a subquery, so every loaded statement is
self-contained.  ``{name|table:other}`` inlines it with the table ``table``
read from ``other`` instead (for example a CTE holding a changed copy).
The test suite runs them to check the Spark plans.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_SHARED = (
    "revenue_fact", "active_revenue", "finalised_revenue", "order_touches", "order_attribution", "hot_window",
    "stage_orders_appended", "stage_lines_appended", "merged_orders",
)
_RENAMED = re.compile(r"\{(\w+)\|([\w:,]+)\}")


def _raw(name: str) -> str:
    return (_HERE / f"{name}.sql").read_text()


def _renamed(match: re.Match) -> str:
    text = load(match.group(1))
    for pair in match.group(2).split(","):
        old, new = pair.split(":")
        text = re.sub(rf"\b{old}\b", new, text)
    return f"({text})"


def load(name: str) -> str:
    text = _RENAMED.sub(_renamed, _raw(name))
    for shared in reversed(_SHARED):
        token = "{" + shared + "}"
        if token in text:
            text = text.replace(token, f"({load(shared)})")
    return text


def available() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
