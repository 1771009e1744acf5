"""Reference SQL for queries whose result SQL can state: one file per query, named for
what it computes, over the input tables registered as views under their own names.
A ``{name}`` placeholder stands for the text of another file, as a subquery."""

from __future__ import annotations

import re
from pathlib import Path

_HERE = Path(__file__).parent


def names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))


def load(name: str) -> str:
    """SQL text of ``name`` with ``{other}`` placeholders expanded."""
    text = (_HERE / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\{([a-z][a-z_0-9]*)\}", lambda m: load(m.group(1)), text)
