"""Reference implementations of the exact corpus queries in plain DuckDB SQL, not optimised for scale."""

from importlib import resources


def get_reference_sql(query_name: str) -> str:
    """Return the reference SQL that defines the expected output of the named query function."""
    return (
        resources.files(__name__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
