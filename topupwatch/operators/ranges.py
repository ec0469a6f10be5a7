"""Operations on 64-bit positions, such as partition offsets, that avoid sorting all rows of a key."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrays_zip,
    bit_count,
    bit_or,
    bitwise_not,
    call_function,
    col,
    explode,
    getbit,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    sequence,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    try_subtract,
    when,
)

from topupwatch.operators.lookups import broadcast_if_small

_WORD_BITS = 6
_TREE_BITS = 7
_TREE_SHIFTS = range(0, 63, _TREE_BITS)
_NEIGHBOUR_SHIFTS = (18, 41)
_COVER_SHIFTS = range(4, 64, 10)


def build_position_bitmaps(
    df: DataFrame, keys: Sequence[str], position_col: str, *aggregates: Column
) -> DataFrame:
    """Pack the distinct positions of each key into 64-bit bitmap words before the shuffle.

    Bit ``i`` of ``bits`` is set if position ``64 * word + i`` occurs. This deduplicates positions and
    compresses dense ones 64-fold. ``aggregates`` are computed per word.
    """
    bit = call_function(
        "shiftleft", lit(1).cast("long"), col(position_col).bitwiseAND(63).cast("int")
    )
    word = shiftright(position_col, _WORD_BITS).alias("word")
    return df.groupBy(*keys, word).agg(bit_or(bit).alias("bits"), *aggregates)


def pair_with_previous(
    df: DataFrame, keys: Sequence[str], position_col: str, head: str, tail: str
) -> DataFrame:
    """Pair each row with the previous one, ordered by ``position_col``, which must be unique per key.

    Returns the keys and ``position_col``, with the previous row's ``tail`` as ``before`` and the current
    row's ``head`` as ``after``. Both must be non-null. The first row of each key is omitted.

    Rows are paired within blocks of positions. Each block is then reduced to one row with its first head
    and last tail, and the process repeats at the next level. No task sorts more than a few million rows.
    """

    def pair_adjacent(spans: DataFrame, *block_cols: str) -> DataFrame:
        previous_tail = lag("tail").over(
            Window.partitionBy(*keys, *block_cols).orderBy(position_col)
        )
        return spans.select(
            *keys,
            position_col,
            previous_tail.alias("before"),
            col("head").alias("after")
        )

    spans = df.select(
        *keys, position_col, col(head).alias("head"), col(tail).alias("tail")
    )
    pair_dfs = []
    for shift in _NEIGHBOUR_SHIFTS:
        spans = spans.withColumn("block", shiftright(position_col, shift))
        pair_dfs.append(pair_adjacent(spans, "block"))
        spans = spans.groupBy(*keys, "block").agg(
            F.min(position_col).alias(position_col),
            min_by("head", position_col).alias("head"),
            max_by("tail", position_col).alias("tail"),
        )
    return reduce(DataFrame.unionByName, pair_dfs, pair_adjacent(spans)).where(
        col("before").isNotNull()
    )


def find_gaps(df: DataFrame, keys: Sequence[str], position_col: str) -> DataFrame:
    """Find gaps in each key's positions, returning the keys and the positions ``before`` and ``after`` each gap."""
    runs = _find_set_bit_runs(build_position_bitmaps(df, keys, position_col), keys)
    boundaries = pair_with_previous(runs, keys, "first", head="first", tail="last")
    return boundaries.where(col("before") + 1 < col("after")).drop("first")


def prefilter_by_ranges(
    df: DataFrame, ranges: DataFrame, key: str, position_col: str
) -> DataFrame:
    """Keep rows with ``low <= position < high`` for any range of their key, plus some nearby false positives.

    Each range is covered by at most about a thousand aligned blocks, sized to suit its width, and the
    rows are semi-joined to those blocks. A row matching blocks of several sizes is returned once per size.
    """
    low = col("low")
    last = col("high") - 1
    shift = col("shift")

    def fits_block_limit(bits: Column) -> Column:
        return (
            _shift_right(last, bits) - _shift_right(low, bits) <= 2**_COVER_SHIFTS.step
        )

    ranges_with_shift = ranges.withColumn(
        "shift", F.filter(lit(list(_COVER_SHIFTS)), fits_block_limit)[0]
    )
    block_id = explode(sequence(_shift_right(low, shift), _shift_right(last, shift)))
    blocks = broadcast_if_small(
        ranges_with_shift.select(key, shift, block_id.alias("block")).distinct()
    )
    shifts = lit(
        [bits for (bits,) in ranges_with_shift.select(shift).distinct().collect()]
    ).cast("array<int>")
    binned_df = df.withColumn("shift", explode(shifts)).withColumn(
        "block", _shift_right(col(position_col), shift)
    )
    return binned_df.join(blocks, [key, "shift", "block"], "left_semi").select(
        *df.columns
    )


def range_sums(
    points: DataFrame,
    ranges: DataFrame,
    key: str,
    position_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Sum ``measures`` over the points with ``low <= position < high``, for each distinct range.

    ``points`` has one row per key and position; ``ranges`` has the key, ``low`` and ``high``.
    Ranges that contain no points are omitted.

    Points are aggregated into a segment tree of aligned blocks with a fan-out of 128. Each range is
    decomposed into fully covered blocks whose parent is not fully covered. At each level, only the
    parents at the range's two endpoints have such children. This turns the range join into an
    equi-join whose cost does not depend on range width or overlap.
    """
    low = col("low")
    last = col("high") - 1
    shift = col("shift")
    parent_shift = shift + _TREE_BITS
    boundary_parents = array_distinct(
        array(_shift_right(low, parent_shift), _shift_right(last, parent_shift))
    )
    probes = (
        ranges.select(key, "low", "high")
        .distinct()
        .withColumn("shift", explode(lit(list(_TREE_SHIFTS))))
        .where(_shift_right(low, shift) < _shift_right(col("high"), shift))
        .withColumn("parent", explode(boundary_parents))
        .where(~_covers_block(low, last, col("parent"), parent_shift))
    )
    return (
        _block_sums(points, key, position_col, measures)
        .withColumn("parent", shiftright("block", _TREE_BITS))
        .join(probes, [key, "shift", "parent"])
        .where(_covers_block(low, last, col("block"), shift))
        .groupBy(key, "low", "high")
        .agg(*_sum_aggregates(measures))
    )


def _find_set_bit_runs(bitmaps: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``first`` and ``last`` position of each run of set bits in each word."""

    def find_set_bits(mask: Column) -> Column:
        # Fast path: most words hold a single run, whose boundary can be computed without testing all 64 bits.
        single_index = array(bit_count(try_subtract(mask, lit(1))))
        all_indices = F.filter(
            sequence(lit(0), lit(63)), lambda index: getbit(mask, index) == 1
        )
        return (
            when(mask == -(2**63), lit([63]))
            .when(bit_count(mask) == 1, single_index)
            .otherwise(all_indices)
        )

    bits = col("bits")
    base = shiftleft("word", _WORD_BITS)
    run_starts = find_set_bits(bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))).alias(
        "first"
    )
    run_ends = find_set_bits(
        bits.bitwiseAND(bitwise_not(shiftrightunsigned(bits, 1)))
    ).alias("last")
    runs = bitmaps.select(*keys, "word", inline(arrays_zip(run_starts, run_ends)))
    return runs.select(
        *keys, (base + col("first")).alias("first"), (base + col("last")).alias("last")
    )


def _block_sums(
    points: DataFrame, key: str, position_col: str, measures: Sequence[str]
) -> DataFrame:
    """Build the segment tree by summing each ``block`` of ``2 ** shift`` positions, for every ``shift``."""
    leaves = points.select(
        key, lit(0).alias("shift"), col(position_col).alias("block"), *measures
    )
    internal_nodes = (
        points.groupBy(key, shiftright(position_col, _TREE_BITS).alias("block"))
        .agg(*_sum_aggregates(measures))
        .withColumn("shift", explode(lit(list(_TREE_SHIFTS[1:]))))
        .groupBy(
            key,
            "shift",
            _shift_right(col("block"), col("shift") - _TREE_BITS).alias("block"),
        )
        .agg(*_sum_aggregates(measures))
    )
    return leaves.unionByName(internal_nodes)


def _covers_block(low: Column, last: Column, block: Column, shift: Column) -> Column:
    block_first = call_function("shiftleft", block, shift)
    block_last = block_first.bitwiseOR(
        bitwise_not(call_function("shiftleft", lit(-1).cast("long"), shift))
    )
    return (low <= block_first) & (block_last <= last)


def _shift_right(value: Column, bits: Column) -> Column:
    return call_function("shiftright", value, bits)


def _sum_aggregates(measures: Sequence[str]) -> list[Column]:
    return [F.sum(name).alias(name) for name in measures]
