"""Reference DuckDB queries that define the expected output of some jobs, for tests and documentation."""

import re
from importlib.resources import files


def load_statement(name: str) -> str:
    """Load the query in ``<name>.sql``, which reads a data folder's tables as views with the same names."""
    return expand_shared_ctes(
        files(__name__).joinpath(f"{name}.sql").read_text("utf-8")
    )


def expand_shared_ctes(sql: str) -> str:
    """Replace a first-line directive such as ``-- with: changes, verdicts`` with the named CTEs from ``shared/``."""
    if directive := re.match(r"-- with: (.*)\n", sql):
        ctes = ",\n".join(
            load_statement(f"shared/{cte_name}").strip()
            for cte_name in directive[1].split(", ")
        )
        return f"WITH {ctes}\n{sql[directive.end() :]}"
    return sql
