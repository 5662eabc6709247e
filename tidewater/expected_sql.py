"""Plain-SQL statements of what the jobs compute, for cross-checking them in tests.

Each ``<name>.sql`` file beside the job's code states one result in portable SQL over
the stage tables registered as views under their own names (tested with DuckDB). A file
may begin with ``-- with: a, b``; the statements of those files, themselves SQL files
that may name further files, are put in front as common table expressions.
"""

from __future__ import annotations

import re
from functools import lru_cache
from pathlib import Path

_PACKAGE = Path(__file__).resolve().parent
_WITH = re.compile(r"^--\s*with:\s*(.+)$")


@lru_cache(maxsize=8)
def _files(extra: tuple[str, ...] = ()) -> dict[str, Path]:
    found: dict[str, Path] = {}
    for folder in (_PACKAGE, *map(Path, extra)):
        for path in sorted(folder.rglob("*.sql")):
            if path.stem in found:
                raise ValueError(f"two SQL files named {path.stem}")
            found[path.stem] = path
    return found


def _parse(name: str, extra: tuple[str, ...] = ()) -> tuple[list[str], str]:
    text = _files(extra)[name].read_text(encoding="utf-8")
    uses: list[str] = []
    body: list[str] = []
    for line in text.splitlines():
        m = _WITH.match(line.strip())
        if m and not body:
            uses += [u.strip() for u in m.group(1).split(",") if u.strip()]
        elif body or (line.strip() and not line.startswith("--")):
            body.append(line)
    return uses, "\n".join(body).strip().rstrip(";")


def names(extra: tuple[str, ...] = ()) -> list[str]:
    """Names of all statements, including those in the ``extra`` folders."""
    return sorted(_files(tuple(extra)))


def statement(name: str, extra: tuple[str, ...] = ()) -> str:
    """The complete statement for ``name`` with every named fragment in front.

    ``extra`` names further folders of SQL files, searched after the package's own.
    """
    extra = tuple(extra)
    order: list[str] = []

    def visit(n: str, path: tuple[str, ...]) -> None:
        if n in path:
            raise ValueError(f"SQL fragments refer to each other: {' -> '.join(path + (n,))}")
        if n in order:
            return
        for dep in _parse(n, extra)[0]:
            visit(dep, path + (n,))
        order.append(n)

    visit(name, ())
    fragments = order[:-1]
    body = _parse(name, extra)[1]
    if not fragments:
        return body
    ctes = ",\n".join(f"{n} AS (\n{_parse(n, extra)[1]}\n)" for n in fragments)
    recursive = re.match(r"(?is)^with\s+recursive\s", body)
    if recursive:
        return f"WITH RECURSIVE {ctes},\n{body[recursive.end():].lstrip()}"
    if re.match(r"(?is)^with\s", body):
        return f"WITH {ctes},\n{body[4:].lstrip()}"
    return f"WITH {ctes}\n{body}"
