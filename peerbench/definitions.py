"""Plain SQL statements of what the queries return, in DuckDB's dialect.

Each package keeps them in its `sql` folder, one file per result. They favour clarity over speed,
assume the default rules and are never run by the jobs; the tests compare the two. A file uses
another one by writing `{{its_name}}`.
"""

import functools
import re
from pathlib import Path


def load_sql_definition(name: str) -> str:
    """The self-contained statement for `name`, over views named like the source tables."""
    text = _find_sql_files()[name].read_text(encoding="utf-8")
    return re.sub(
        r"\{\{(\w+)\}\}", lambda used: f"(\n{load_sql_definition(used[1])})", text
    )


@functools.cache
def _find_sql_files() -> dict[str, Path]:
    return {path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")}
