"""Reference implementations of the queries in plain DuckDB SQL, used as an independent check and not tuned for scale.

``sql/NAME.sql`` implements the query ``NAME`` over views named after the tables. ``$fragment`` expands to the contents
of ``sql/shared/fragment.sql``, and ``$fragment(name)`` also substitutes ``name`` for ``<column>``. If a query's first
column numbers its rows in arbitrary order, ``sql/unnumbered/NAME.sql`` computes the remaining columns.
"""

import re
from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"


def has_plain_sql(name: str) -> bool:
    """Return whether a SQL file exists for ``name``."""
    return (_SQL_FOLDER / f"{name}.sql").is_file()


def load_plain_sql(name: str, column: str = "") -> str:
    """Load a SQL statement and recursively expand the shared fragments it references."""
    template = (
        (_SQL_FOLDER / f"{name}.sql").read_text("utf-8").replace("<column>", column)
    )
    return re.sub(
        r"\$([a-z_]+)(?:\((\w+)\))?",
        lambda match: load_plain_sql(f"shared/{match[1]}", match[2] or ""),
        template,
    )
