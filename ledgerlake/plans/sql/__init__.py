"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<query>.sql`` file reads the raw tables by name (and may use another
query's result written as ``{{name}}``) and computes the same
result as the Spark job of that query, written independently and directly
from the definition (windows and correlated filters instead of the
pre-aggregations the Spark jobs use for scale).  Tests run both and compare.
"""

from __future__ import annotations

import os
import re

_DIR = os.path.dirname(os.path.abspath(__file__))
_REF = re.compile(r"\{\{(\w+)\}\}")


def _raw() -> dict[str, str]:
    out = {}
    for name in sorted(os.listdir(_DIR)):
        if name.endswith(".sql"):
            with open(os.path.join(_DIR, name), encoding="utf-8") as fh:
                out[name[:-4]] = fh.read()
    return out


def oracle_queries() -> dict[str, str]:
    """Every reference query; ``{{other}}`` inside a file stands for the query ``other`` as a subquery."""
    raw = _raw()

    def expand(text: str, depth: int = 0) -> str:
        if depth > 10:
            raise ValueError("reference SQL nests too deeply")
        return _REF.sub(lambda m: "(" + expand(raw[m.group(1)], depth + 1) + "\n)", text)
    return {name: expand(text) for name, text in raw.items()}
