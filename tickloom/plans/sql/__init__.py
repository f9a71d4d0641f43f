"""Reference implementations of the queries in plain DuckDB SQL, over views of the input tables.

The tests compare each query with the SQL file of the same name. A file references another as `${name}`.
"""

import re
from importlib.resources import files


def names() -> set[str]:
    return {
        path.name.removesuffix(".sql")
        for path in files(__name__).iterdir()
        if path.name.endswith(".sql")
    }


def load_sql(name: str) -> str:
    """Load the SQL for `name`, recursively inlining each referenced file as a subquery."""
    sql = files(__name__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", sql)
