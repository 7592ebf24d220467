"""Reference implementations of the jobs in DuckDB SQL, over the same tables.

The tests compare job output with these queries. A query may reference ``view_<name>``, a typed view in
``views``, or ``result_<name>``, the result of another job.
"""

import re
from pathlib import Path

SQL_DIR = Path(__file__).parent


def load_statement(name: str, folder: Path = SQL_DIR) -> str:
    """Load a job's SQL statement with its dependencies inlined."""
    return inline_dependencies((folder / f"{name}.sql").read_text(encoding="utf-8"))


def inline_dependencies(sql: str) -> str:
    """Prepend the views and results that a statement depends on as CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(alias: str, body: str) -> None:
        for kind, name in re.findall(r"\b(view|result)_(\w+)", body):
            if f"{kind}_{name}" not in ctes:
                path = (
                    SQL_DIR / "views" if kind == "view" else SQL_DIR
                ) / f"{name}.sql"
                add_cte(f"{kind}_{name}", path.read_text(encoding="utf-8"))
        ctes[alias] = f"{alias} AS (\n{body.strip()}\n)"

    add_cte("answer", sql)
    return "WITH " + ",\n".join(ctes.values()) + "\nSELECT * FROM answer"
