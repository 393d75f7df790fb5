"""DuckDB statements stating what some jobs return, used to cross-check them.

Each ``NAME.sql`` states the result of the job of the same name over views named after the
landed tables. ``{{name}}`` expands to the shared fragment ``_name.sql`` or to the statement of job ``name``.
"""

from __future__ import annotations

import os
import re

_HERE = os.path.dirname(__file__)
_TOKEN = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    with open(os.path.join(_HERE, f"{name}.sql"), encoding="utf-8") as fh:
        return fh.read().strip().rstrip(";")


def _fragment(name: str) -> str:
    """A shared fragment ``_NAME.sql``, or another job's statement ``NAME.sql``."""
    private = os.path.join(_HERE, f"_{name}.sql")
    return _read(f"_{name}") if os.path.exists(private) else _read(name)


def load_sql(name: str) -> str:
    """The statement with every ``{{fragment}}`` expanded (fragments may use other fragments)."""
    text = _read(name)
    for _ in range(10):
        expanded = _TOKEN.sub(lambda m: "(" + _fragment(m.group(1)) + ")", text)
        if expanded == text:
            break
        text = expanded
    return text


def available() -> list[str]:
    return sorted(f[:-4] for f in os.listdir(_HERE) if f.endswith(".sql") and not f.startswith("_"))
