"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``NAME.sql`` file computes one query's result from the stored tables,
registered as views under their table names. A file may read other queries'
results by name; its first line lists them (``-- needs: a, b``), and
:func:`reference_sql` inlines them as common table expressions.
"""

from __future__ import annotations

from pathlib import Path

_DIR = Path(__file__).resolve().parent


def available() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def _body(name: str) -> tuple[list[str], str]:
    text = (_DIR / f"{name}.sql").read_text()
    first = text.splitlines()[0] if text else ""
    needs: list[str] = []
    if first.startswith("-- needs:"):
        needs = [n.strip() for n in first[len("-- needs:"):].split(",") if n.strip()]
    return needs, text


def reference_sql(name: str) -> str:
    """Self-contained SQL for ``name``, with every needed result inlined."""
    order: list[str] = []

    def visit(n: str) -> None:
        for dep in _body(n)[0]:
            visit(dep)
        if n not in order:
            order.append(n)

    visit(name)
    deps = order[:-1]
    body = _strip(_body(name)[1])
    if not deps:
        return body
    ctes = ",\n".join(f"{d} AS (\n{_strip(_body(d)[1])}\n)" for d in deps)
    if body[:5].upper() == "WITH ":
        return f"WITH {ctes},\n{body[5:]}"
    return f"WITH {ctes}\n{body}"


def _strip(text: str) -> str:
    lines = [ln for ln in text.splitlines() if not ln.lstrip().startswith("--")]
    return "\n".join(lines).strip().rstrip(";")
