"""Reference SQL for the operators, for checking them against DuckDB.

Each ``<query>.sql`` file beside the operators (and the stream functions) states in plain SQL what the
query returns, over views named after the raw tables.  Files may use the
cleaned tables (``clean_orders`` and so on) and ``parsed_orders`` as if they
were tables; ``reference_sql`` inlines their definitions as common table
expressions so that the result is one self-contained statement.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent
_FOLDERS = (_HERE, _HERE.parent / "streaming")
_BUILDING_BLOCKS = (
    "clean_vendors", "clean_products", "clean_customers", "clean_orders", "clean_payments", "clean_order_items", "parsed_orders",
    "parsed_events", "event_orders", "judged_events", "message_orders",
)


def _read(name: str, folder: Path | None = None) -> str:
    for f in _FOLDERS:
        path = f / f"{name}.sql"
        if path.exists():
            return path.read_text()
    raise FileNotFoundError(name)


def _uses(text: str, block: str) -> bool:
    return re.search(rf"\b{block}\b", text) is not None


def compose(text: str, folder: Path = _HERE) -> str:
    """Prefix ``text`` with the building blocks it (transitively) uses."""
    needed: list[str] = []

    def visit(body: str) -> None:
        for block in _BUILDING_BLOCKS:
            if block not in needed and _uses(body, block):
                visit(_read(block, _HERE))
                if block not in needed:
                    needed.append(block)

    visit(text)
    if not needed:
        return text
    ctes = ",\n".join(f"{b} AS (\n{_read(b, _HERE)}\n)" for b in needed)
    return f"WITH {ctes},\nquery_result AS (\n{text}\n)\nSELECT * FROM query_result"


def available() -> list[str]:
    """Names of the queries that have reference SQL (building blocks excluded)."""
    names = {p.stem for f in _FOLDERS for p in f.glob("*.sql")}
    return sorted(names - set(_BUILDING_BLOCKS))


def reference_sql(name: str) -> str:
    """The self-contained DuckDB statement for query ``name``."""
    return compose(_read(name))
