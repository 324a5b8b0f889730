"""Reference SQL (DuckDB dialect) that states what several jobs return.

Each ``<name>.sql`` file beside the operator modules is one query over the
stored tables, registered as views under their table names.  A file may use
the result of another such query by name; its first lines then say so with
``-- uses: name, other``.  ``reference_sql(name)`` expands those into a
self-contained statement with one common table expression per dependency.
The tests run these statements in DuckDB and compare them with the Spark jobs.
"""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).resolve().parent
_USES = re.compile(r"^--\s*uses:\s*(.+)$", re.MULTILINE)


def _sql_files() -> dict[str, Path]:
    return {p.stem: p for p in _HERE.rglob("*.sql")}


def available() -> list[str]:
    """Names of the jobs that have reference SQL."""
    return sorted(_sql_files())


def _body(path: Path) -> str:
    return path.read_text().strip().rstrip(";")


def _deps(text: str) -> list[str]:
    out = []
    for m in _USES.finditer(text):
        out += [d.strip() for d in m.group(1).split(",") if d.strip()]
    return out


def reference_sql(name: str) -> str:
    """The self-contained DuckDB statement for job ``name``."""
    files = _sql_files()
    order: list[str] = []

    def visit(n: str, stack: tuple = ()):
        if n in order:
            return
        if n in stack:
            raise ValueError(f"circular reference in {n}")
        for d in _deps(files[n].read_text()):
            visit(d, stack + (n,))
        order.append(n)

    visit(name)
    ctes = [f"{n} AS (\n{_body(files[n])}\n)" for n in order[:-1]]
    main = _body(files[name])
    if not ctes:
        return main
    return "WITH " + ",\n".join(ctes) + "\nSELECT * FROM (\n" + main + "\n)"
