"""DuckDB reference queries for cross-checking job results on small datasets.

Each file is named after a job and selects from the input tables, or from the common table
expressions in `shared_terms.sql`. The queries favour ease of verification over performance.
"""

from importlib.resources import files

_SHARED_TERMS_NAME = "shared_terms"


def list_statement_names() -> list[str]:
    """Return the sorted names of the jobs that have a reference query."""
    names = (
        file.name for file in files(__name__).iterdir() if file.name.endswith(".sql")
    )
    return sorted({name.removesuffix(".sql") for name in names} - {_SHARED_TERMS_NAME})


def load_statement(name: str) -> str:
    """Load a job's reference query with the shared CTEs prepended."""
    shared_ctes, query = (
        files(__name__).joinpath(f"{n}.sql").read_text("utf-8")
        for n in (_SHARED_TERMS_NAME, name)
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"
