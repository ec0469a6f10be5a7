"""DuckDB SQL reference implementations of each exact query over the captured tables.

The statements favor clarity over scalability, and the tests compare the Spark results against them.
``<name>.sql`` corresponds to the query function of the same name and may use the common table
expressions (CTEs) in ``_accepted_records.sql``.
"""

from importlib import resources

_SHARED_CTE_FILE = "_accepted_records.sql"


def prepend_shared_ctes(query: str) -> str:
    """Return ``query`` with the shared CTEs prepended."""
    shared_ctes = (
        resources.files(__name__).joinpath(_SHARED_CTE_FILE).read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def load_statements() -> dict[str, str]:
    """Load the complete SQL statements, keyed by query name."""
    return {
        file.name.removesuffix(".sql"): prepend_shared_ctes(
            file.read_text(encoding="utf-8")
        )
        for file in sorted(
            resources.files(__name__).iterdir(), key=lambda file: file.name
        )
        if file.name.endswith(".sql") and file.name != _SHARED_CTE_FILE
    }
