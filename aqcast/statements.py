"""Reference SQL for each job, which the tests run on DuckDB and compare with the job's output.

Each statement is named after its job and stored in the ``sql`` directory next to it. It reads the
input tables and any other statements declared as dependencies in a ``-- uses:`` line.
"""

import re
from pathlib import Path


def load_sql_statements(*extra_dirs: Path) -> dict[str, str]:
    """Load all statements, keyed by name, with their dependencies prepended as CTEs."""
    search_dirs = (Path(__file__).parent, *extra_dirs)
    sql_texts = {
        file.stem: file.read_text()
        for root in search_dirs
        for file in root.rglob("*.sql")
    }

    def resolve_deps(name: str) -> list[str]:
        uses = ",".join(re.findall(r"^-- uses:(.*)$", sql_texts[name], re.MULTILINE))
        return [
            *(cte for dep in re.findall(r"\w+", uses) for cte in resolve_deps(dep)),
            name,
        ]

    def build_query(name: str) -> str:
        ctes = ",\n".join(
            f"{cte} AS (\n{sql_texts[cte]})"
            for cte in dict.fromkeys(resolve_deps(name))
        )
        return f"WITH {ctes}\nSELECT * FROM {name}"

    return {name: build_query(name) for name in sql_texts}
