"""Reference SQL for the batch queries, as plain DuckDB-compatible SELECTs.

Each ``<name>.sql`` file states what the query of that name returns, over
the landed tables registered as views under their own names. A file may
use ``{{other}}`` to include another file as a common table expression
named ``other``; ``reference_sql`` expands these recursively. The library's
Spark jobs are tested against these statements.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).resolve().parent
_INCLUDE = re.compile(r"\{\{(\w+)\}\}")
# ``{{avg2 col}}``: the mean of ``col`` rounded half away from zero to two
# places, computed exactly in integers (a DOUBLE mean can sit just below a
# half and round the wrong way).
_AVG2 = re.compile(r"\{\{avg2 ([\w.]+)\}\}")
_AVG2_EXPR = ("CAST(sign(CAST(sum(CAST({c} AS DECIMAL(20,6))) * 1000000 AS HUGEINT)) * "
              "((2 * abs(CAST(sum(CAST({c} AS DECIMAL(20,6))) * 1000000 AS HUGEINT)) + count({c}) * 10000) "
              "// (2 * count({c}) * 10000)) AS DOUBLE) / 100")


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql") if not p.stem.startswith("_"))


# ``{{ratio2 num | den}}``: num / den (den an integer) rounded half away from
# zero to two places, exactly; NULL when den is 0 or NULL.
_RATIO2 = re.compile(r"\{\{ratio2 (.+?) \| (.+?)\}\}")
_RATIO2_EXPR = ("CASE WHEN ({d}) <> 0 THEN CAST(sign(CAST(CAST({n} AS DECIMAL(20,6)) * 1000000 AS HUGEINT)) * "
                "((2 * abs(CAST(CAST({n} AS DECIMAL(20,6)) * 1000000 AS HUGEINT)) + abs({d}) * 10000) "
                "// (2 * abs({d}) * 10000)) * sign({d}) AS DOUBLE) / 100 END")


def _raw(name: str) -> str:
    text = (_DIR / f"{name}.sql").read_text()
    text = _AVG2.sub(lambda m: _AVG2_EXPR.format(c=m.group(1)), text)
    return _RATIO2.sub(lambda m: _RATIO2_EXPR.format(n=m.group(1), d=m.group(2)), text)


def reference_sql(name: str) -> str:
    """The self-contained SELECT for ``name`` (includes expanded into a WITH clause)."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _INCLUDE.findall(_raw(n)):
            if dep not in order:
                visit(dep)
                if dep not in order:
                    order.append(dep)

    visit(name)
    body = _INCLUDE.sub(lambda m: m.group(1), _raw(name)).strip().rstrip(";")
    if not order:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_INCLUDE.sub(lambda m: m.group(1), _raw(d)).strip().rstrip(';')}\n)"
                      for d in order)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"
