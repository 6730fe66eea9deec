"""Reference DuckDB SQL that defines the jobs' expected output over a dataset's tables.

The statements favor readability over scalability, and the tests compare job output against them.
`<job>.sql` defines one job. A `${fragment}` placeholder expands to the shared `_<fragment>.sql`.
"""

import re
from importlib.resources import files


def list_sql_jobs() -> list[str]:
    """Return the sorted names of the jobs that have a reference SQL statement."""
    filenames = (file.name for file in files(__name__).iterdir())
    return sorted(
        name[:-4] for name in filenames if name.endswith(".sql") and name[0] != "_"
    )


def load_statement(job_name: str) -> str:
    """Load a job's SQL statement with all fragments expanded."""
    return expand_fragments(
        files(__name__).joinpath(f"{job_name}.sql").read_text(encoding="utf-8")
    )


def expand_fragments(sql: str) -> str:
    """Recursively replace `${fragment}` placeholders with the shared SQL they refer to."""
    return re.sub(r"\$\{(\w+)\}", lambda match: load_statement(f"_{match[1]}"), sql)
