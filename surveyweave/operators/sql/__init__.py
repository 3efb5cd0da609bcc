"""Reference SQL (DuckDB dialect) stating what the named queries return, one ``<query>.sql`` file
each, over the archive tables registered as views under their table names. Used as test oracles.

A query file may start with ``-- with: a b c``: the common table expressions in
``fragments/a.sql`` ... are placed in front of it, in that order, as one ``WITH`` clause; the
query's own body may continue that clause with further definitions before its ``SELECT``.
"""

from __future__ import annotations

from importlib import resources

_HEADER = "-- with:"


def _fragment(name: str) -> str:
    return resources.files(__name__).joinpath("fragments", f"{name}.sql").read_text(encoding="utf-8").strip()


def expand(text: str) -> str:
    """Resolve the headers of one query file into a complete statement.

    ``-- with: a b`` places fragments before the query's own definitions; ``-- after: c`` places
    fragments after them, in which case a line ``-- select`` separates the query's own definitions
    from its final statement.
    """
    lines = text.strip().splitlines()
    before: list[str] = []
    after: list[str] = []
    while lines and lines[0].startswith(("-- with:", "-- after:")):
        head = lines.pop(0)
        target = before if head.startswith("-- with:") else after
        target.extend(head.split(":", 1)[1].split())
    body = "\n".join(lines).strip()
    if not before and not after:
        return body
    own, final = "", body
    if "\n-- select\n" in "\n" + body + "\n":
        own, _, final = body.partition("-- select")
        own, final = own.strip().rstrip(","), final.strip()
    elif not body.upper().startswith("SELECT"):
        own, final = body, ""
    parts = [_fragment(n) for n in before] + ([own] if own else []) + [_fragment(n) for n in after]
    ctes = ",\n".join(parts)
    return f"WITH {ctes}\n{final}"


def oracle_queries() -> dict[str, str]:
    """Map of query name to complete SQL text, for every ``.sql`` file in this package."""
    out = {}
    for entry in resources.files(__name__).iterdir():
        if entry.name.endswith(".sql"):
            out[entry.name[: -len(".sql")]] = expand(entry.read_text(encoding="utf-8"))
    return dict(sorted(out.items()))
