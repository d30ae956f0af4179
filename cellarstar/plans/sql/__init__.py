"""Reference SQL (DuckDB dialect) stating what some queries return.

Each ``<name>.sql`` file is one SELECT over the raw tables registered as
views under their own names. A file may use the result of another one by
writing ``{{other_name}}`` where a table would go; :func:`reference_sql`
inlines it as a common table expression. Tests compare the Spark queries
with these statements.
"""

from __future__ import annotations

import re
from importlib import resources

_REF = re.compile(r"\{\{([a-z_0-9]+)\}\}")


def raw_sql(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def available() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def reference_sql(name: str) -> str:
    """The statement for ``name`` with every ``{{dependency}}`` inlined."""
    order: list[str] = []

    def visit(n: str, stack: tuple[str, ...]) -> None:
        if n in order:
            return
        if n in stack:
            raise ValueError(f"cyclic reference through {n}")
        for dep in _REF.findall(raw_sql(n)):
            visit(dep, stack + (n,))
        order.append(n)

    visit(name, ())
    deps = order[:-1]
    body = _REF.sub(lambda m: f"ref_{m.group(1)}", raw_sql(name)).strip().rstrip(";")
    if not deps:
        return body
    if body.lstrip().upper().startswith("WITH"):
        body = f"SELECT * FROM (\n{body}\n)"
    ctes = []
    for d in deps:
        text = _REF.sub(lambda m: f"ref_{m.group(1)}", raw_sql(d)).strip().rstrip(";")
        ctes.append(f"ref_{d} AS (\n{text}\n)")
    return "WITH " + ",\n".join(ctes) + "\n" + body
