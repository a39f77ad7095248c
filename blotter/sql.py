"""Reference implementations of the jobs in plain DuckDB SQL over a dataset's tables.

The `.sql` files are stored next to the jobs. They favor clarity over performance, and the tests
compare job output against them. In a file, `{name}` expands to `name.sql` as a subquery.
"""

import re
from pathlib import Path


def statement(name: str) -> str:
    """Load the query in `<name>.sql`, recursively inlining the queries it references."""
    (path,) = Path(__file__).parent.rglob(f"{name}.sql")
    template = path.read_text(encoding="utf-8")
    return re.sub(
        r"\{([a-z_]+)\}", lambda match: f"(\n{statement(match[1])})", template
    )
