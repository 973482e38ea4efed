"""Independent SQL statements of what some jobs return, for cross-checking.

Each ``sql/<name>.sql`` file states one job's result over the raw tables,
registered as views under their table names, in DuckDB's dialect. A file may
embed another with a ``{other_name}`` marker. They are test material: the jobs
never run them.
"""

from __future__ import annotations

import re
from pathlib import Path

_DIR = Path(__file__).with_name("sql")
_MARKER = re.compile(r"\{([a-z_0-9]+)\}")


def names() -> list[str]:
    return sorted(p.stem for p in _DIR.glob("*.sql"))


def load(name: str) -> str:
    """The SQL text of ``name`` with embedded statements expanded."""
    text = (_DIR / f"{name}.sql").read_text()
    return _MARKER.sub(lambda m: load(m.group(1)) if (_DIR / f"{m.group(1)}.sql").exists()
                       else m.group(0), text)
