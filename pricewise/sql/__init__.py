"""DuckDB SQL stating what some audit queries return, one ``.sql`` file per
query, named after it.  The SQL reads the landed tables as views named after
them; tests compare each query with its SQL.  Files starting with ``_`` hold
a shared sub-query, spliced in where ``{name}`` appears; ``{QUARTER_STRICT}``
stands for the pattern of that name."""

from __future__ import annotations

from pathlib import Path

from pricewise.functions.text import QUARTER_STRICT

_HERE = Path(__file__).parent


def load() -> dict[str, str]:
    """Query name -> SQL text, with shared sub-queries spliced in."""
    parts = {p.stem: p.read_text() for p in sorted(_HERE.glob("_*.sql"))}
    out = {}
    for p in sorted(_HERE.glob("[!_]*.sql")):
        text = p.read_text()
        while any("{" + name + "}" in text for name in parts):
            for name, body in parts.items():
                text = text.replace("{" + name + "}", body)
        out[p.stem] = text.replace("{QUARTER_STRICT}", QUARTER_STRICT)
    return out


ORACLE_SQL = load()
