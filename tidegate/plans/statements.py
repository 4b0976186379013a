"""Load the reference SQL statements stored alongside the queries.

Statements reference the input tables by name. The ``{{as_of_ms}}`` placeholder expands to ``as_of``
in epoch milliseconds; any other ``{{name}}`` expands to the named statement as a subquery.
"""

import re
from datetime import datetime
from pathlib import Path

from tidegate.clock import epoch_ms
from tidegate.plans import DEFAULT_AS_OF

_SQL_FILES = {path.stem: path for path in sorted(Path(__file__).parent.glob("*/*.sql"))}
_PLACEHOLDER = re.compile(r"\{\{(\w+)\}\}")


def list_sql_queries() -> dict[str, str]:
    """Map the name of each query with a SQL file to the module that defines the query."""
    return {
        name: f"{__package__}.{path.parent.name}"
        for name, path in _SQL_FILES.items()
        if not name.startswith("_")
    }


def render_sql(name: str, as_of: datetime = DEFAULT_AS_OF) -> str:
    """Return a query's reference SQL with all placeholders expanded."""

    def expand(placeholder: re.Match) -> str:
        if placeholder[1] == "as_of_ms":
            return str(epoch_ms(as_of))
        return f"(\n{render_sql(placeholder[1], as_of)})"

    return _PLACEHOLDER.sub(expand, _SQL_FILES[name].read_text(encoding="utf-8"))
