"""Size-checked broadcasts for join inputs whose size is not bounded by a parameter."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, octet_length, struct, to_json, when

from topupwatch.storage import materialize

MAX_LOOKUP_ROWS = 10_000
MAX_BROADCAST_BYTES = 64 * 2**20

_CELL_BYTES = 16


def materialize_lookup(
    lookup: DataFrame,
    max_rows: int = MAX_LOOKUP_ROWS,
    max_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Eagerly load a lookup table so that a stream does not re-read it for every micro-batch.

    A small lookup is embedded in the query plan and broadcast. One with too many or oversized rows
    falls back to :func:`broadcast_if_small`. Values from oversized rows are never collected here.
    """
    row_fits = _estimate_row_bytes(lookup) <= max_bytes // max_rows
    columns = [when(row_fits, col(name)).alias(name) for name in lookup.columns]
    arrow_table = (
        lookup.select(*columns, row_fits.alias("_narrow")).limit(max_rows + 1).toArrow()
    )
    if arrow_table.num_rows > max_rows or not all(arrow_table["_narrow"].to_pylist()):
        return broadcast_if_small(lookup, max_bytes)
    return broadcast(
        lookup.sparkSession.createDataFrame(
            arrow_table.drop_columns("_narrow"), lookup.schema
        )
    )


def broadcast_if_small(
    rows: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Materialize a join input and broadcast it only if its estimated size is at most ``max_bytes``.

    Adaptive execution would make the same choice, but only after shuffling the large side. Larger
    inputs use a shuffle join, where adaptive execution splits skewed partitions.
    """
    rows = materialize(rows)
    size_bytes = rows.agg(F.sum(_estimate_row_bytes(rows))).first()[0] or 0
    return broadcast(rows) if size_bytes <= max_bytes else rows


def _estimate_row_bytes(rows: DataFrame) -> Column:
    """Estimate row size as a fixed overhead per column plus the JSON length, to cover variable-length values."""
    return _CELL_BYTES * len(rows.columns) + octet_length(to_json(struct("*")))
