"""Reference SQL (DuckDB dialect) stating the expected result of some queries.

Each ``<query>.sql`` file lies beside the module that implements the query and
reads the input tables as views named after them. Tests run both and compare.
A file may name a shared fragment as ``{{fragment}}``; the fragment is the
text of ``<fragment>.sql`` (a file whose name is not a job, such as
``deduped_cards.sql``).
"""

from __future__ import annotations

import re
from pathlib import Path

PACKAGE = Path(__file__).parent


def _expand(text: str, texts: dict[str, str], depth: int = 0) -> str:
    if depth > 12:
        raise ValueError("SQL fragments nest too deeply")
    for name in re.findall(r"\{\{(\w+)\}\}", text):
        text = text.replace("{{" + name + "}}", _expand(texts[name], texts, depth + 1))
    return text


def oracle_queries() -> dict[str, str]:
    from chainstat import jobs

    texts = {p.stem: p.read_text() for p in sorted(PACKAGE.rglob("*.sql"))}
    return {name: _expand(text, texts) for name, text in texts.items() if hasattr(jobs, name)}


def fragment(name: str) -> str:
    """The expanded text of any ``<name>.sql`` file, job or fragment."""
    texts = {p.stem: p.read_text() for p in sorted(PACKAGE.rglob("*.sql"))}
    return _expand(texts[name], texts)
