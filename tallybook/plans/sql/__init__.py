"""Reference SQL (DuckDB dialect) stating what each model and report returns.

Each model is one named common table expression in ``models.sql``; a query's
statement is the chain of expressions it depends on followed by its own final
select from ``<name>.sql``. The raw feeds are expected as tables or views under
their feed names, and so are models that have no expression here (``given``). The statements are used by the tests to check the Spark jobs
on real feed files; the library never runs them.
"""

from __future__ import annotations

import re
from functools import lru_cache
from importlib import resources

_CTE_HEADER = re.compile(r"^-- model: (\w+)(?: needs: ([\w ,]*))?$")


@lru_cache(maxsize=1)
def _models() -> dict[str, tuple[list[str], str]]:
    text = resources.files(__package__).joinpath("models.sql").read_text()
    out: dict[str, tuple[list[str], str]] = {}
    name, needs, body = None, [], []
    for line in text.splitlines():
        m = _CTE_HEADER.match(line.strip())
        if m:
            if name:
                out[name] = (needs, "\n".join(body).strip())
            name = m.group(1)
            needs = [n.strip() for n in (m.group(2) or "").split(",") if n.strip()]
            body = []
        elif name:
            body.append(line)
    if name:
        out[name] = (needs, "\n".join(body).strip())
    return out


def _order(names: list[str]) -> list[str]:
    models, seen, out = _models(), set(), []

    def visit(n: str) -> None:
        if n in seen or n not in models:
            return
        seen.add(n)
        for d in models[n][0]:
            visit(d)
        out.append(n)

    for n in names:
        visit(n)
    return out


def given(query: str) -> set[str]:
    """Models that the statement of ``query`` expects as tables."""
    models, needs, todo = _models(), set(), _needs(query)[0]
    while todo:
        n, *todo = todo
        if n in models:
            todo += models[n][0]
        else:
            needs.add(n)
    return needs


def _needs(query: str) -> tuple[list[str], str]:
    """The models that a query's final select starts from, and that select."""
    final = resources.files(__package__).joinpath(f"{query}.sql")
    if not final.is_file():
        return [query], f"SELECT * FROM {query}"
    first, _, rest = final.read_text().partition("\n")
    m = re.match(r"^-- needs: ([\w ,]*)$", first.strip())
    return ([n.strip() for n in m.group(1).split(",") if n.strip()], rest) if m else ([], final.read_text())


def statement(query: str) -> str:
    """Full DuckDB statement for ``query``: its model chain plus its final select."""
    needs, select = _needs(query)
    chain = _order(needs)
    if not chain:
        return select
    ctes = ",\n".join(f"{n} AS (\n{_models()[n][1]}\n)" for n in chain)
    return f"WITH {ctes}\n{select}"


def compose(needs: list[str], select: str) -> str:
    """A statement made of the named models' chain followed by ``select``."""
    chain = _order(needs)
    ctes = ",\n".join(f"{n} AS (\n{_models()[n][1]}\n)" for n in chain)
    return f"WITH {ctes}\n{select}" if chain else select
