"""Reference SQL (DuckDB dialect) stating what the models return.

Each ``<name>.sql`` computes one query over the raw tables registered as views
under their own names. Files starting with ``_`` are shared fragments, pulled
in where a file says ``{{fragment}}``. Tests run these in DuckDB and compare
them with the Spark queries.
"""

from __future__ import annotations

import re
from importlib import resources

_INCLUDE = re.compile(r"\{\{(\w+)\}\}")


def _read(name: str) -> str:
    return resources.files(__package__).joinpath(f"{name}.sql").read_text()


def load_sql(name: str) -> str:
    """The text of ``<name>.sql`` with its fragments expanded."""
    text = _read(name)
    while _INCLUDE.search(text):
        text = _INCLUDE.sub(lambda m: "(" + _read("_" + m.group(1)).strip() + ")", text)
    return text


def available() -> list[str]:
    """Names of the reference queries in this folder."""
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql") and not p.name.startswith("_"))
