"""Exact k-nearest-neighbour search for points in or near a plane, without a cross join.

1. Points that share a position are capped at k + 1, the most that any query could need.
2. The remaining points are sorted along a Z-order curve. A position's neighbours on the curve give
   an upper bound on the radius that contains its true neighbours.
3. Each position searches the grid cells that this radius overlaps (at most four), on a grid whose
   cells are about as wide as the radius. Dense regions use finer grids, so each cell is searched
   from only a few positions and the work scales linearly with the number of points.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    ceil,
    col,
    collect_list,
    conv,
    explode,
    floor,
    least,
    lit,
    log2,
    posexplode,
    row_number,
    sequence,
    shiftright,
    sort_array,
    sqrt,
    struct,
    transform,
)

from tilth.functions.columns import nested_literal
from tilth.operators.joins import null_safe_join
from tilth.operators.ordering import with_row_number
from tilth.workspace import checkpoint_rows

# The curve is partitioned into blocks of this many points; the last can be up to twice as large.
_CURVE_BLOCK_SIZE = 1024
# Two sort keys with this many bits per axis distinguish all but the closest doubles.
_Z_ORDER_BITS = 28


def _distance(left: Column, right: Column, coordinate_cols: Sequence[str]) -> Column:
    deltas = [left[name] - right[name] for name in coordinate_cols]
    return sqrt(sum(delta * delta for delta in deltas))


def _z_order_keys(axes: Sequence[Column], extent: float) -> list[Column]:
    """Build Z-order sort keys by interleaving the bits of the two axes."""
    scale = 2.0 ** (2 * _Z_ORDER_BITS - math.frexp(extent)[1])
    x, y = ((axis * scale).cast("bigint") for axis in axes)

    def spread_bits(value: Column, shift: int) -> Column:
        """Insert a zero between adjacent bits by parsing the binary digits as base 4."""
        bits = shiftright(value, shift).bitwiseAND(2**_Z_ORDER_BITS - 1)
        return conv(F.bin(bits), 4, 10).cast("bigint")

    return [
        spread_bits(x, shift) * 2 + spread_bits(y, shift)
        for shift in (_Z_ORDER_BITS, 0)
    ]


def _with_search_radius(
    z_ordered: DataFrame, coordinate_cols: Sequence[str], k: int, extent: float
) -> DataFrame:
    """Add a ``radius`` containing ``k`` other points and a ``cell_size`` covering its diameter."""
    numbered = with_row_number(z_ordered)
    last_block_id = max(numbered.count() // _CURVE_BLOCK_SIZE - 1, 0)
    block_id = least(floor((col("row_no") - 1) / _CURVE_BLOCK_SIZE), lit(last_block_id))
    window = Window.partitionBy(block_id).orderBy("row_no").rowsBetween(-2 * k, 2 * k)
    position = col("position")
    distances = transform(
        "nearby", lambda other: _distance(position, other, coordinate_cols)
    )
    kth_distance = array_max(F.slice(sort_array(distances), 1, k + 1))
    # Add a margin so rounding error cannot exclude a point exactly on the boundary.
    radius = kth_distance * (1 + 1e-9) + 4 * math.ulp(extent)
    return (
        numbered.withColumn("nearby", collect_list("position").over(window))
        .select(*z_ordered.columns, radius.alias("radius"))
        .withColumn("cell_size", F.pow(2, ceil(log2(2 * col("radius")))))
    )


def _find_neighbours_within_radius(
    points: DataFrame, axes: Sequence[Column], coordinate_cols: Sequence[str]
) -> DataFrame:
    """Pair each distinct ``position`` with every ``neighbour`` in its radius, including itself."""
    # Cell sizes are powers of two, so at most about fifty are collected.
    sizes = [row.cell_size for row in points.select("cell_size").distinct().collect()]
    radius = col("radius")
    cell_size = col("cell_size")
    queries = points.filter(col("twin_no") == 1)
    candidates = points.withColumn(
        "cell_size", explode(nested_literal(sizes, "array<double>"))
    )
    for name, axis in zip(("across", "up"), axes, strict=True):
        first = floor((axis - radius) / cell_size)
        last = floor((axis + radius) / cell_size)
        queries = queries.withColumn(name, explode(sequence(first, last)))
        candidates = candidates.withColumn(name, floor(axis / cell_size))
    join_keys = ["cell_size", "across", "up"]
    candidates = candidates.select(
        *join_keys, "neighbour", col("position").alias("there")
    )
    return (
        null_safe_join(
            queries.select(*join_keys, "position", radius),
            candidates,
            join_keys,
            "inner",
        )
        .withColumn(
            "distance", _distance(col("position"), col("there"), coordinate_cols)
        )
        .filter(col("distance") <= radius)
    )


def nearest_neighbours(
    points: DataFrame,
    id_col: str,
    coordinate_cols: Sequence[str],
    k: int,
    extent: float,
) -> DataFrame:
    """Return each point's ``k`` nearest neighbours as ``rank_no``, ``neighbour`` and ``distance``.

    Self-matches are excluded and ties go to the smaller ID. Coordinates range from 0 to ``extent``.
    The search uses the first two; distances use all of them. The input is scanned twice;
    materialise it first.
    """
    if not 0 < k < _CURVE_BLOCK_SIZE:
        raise ValueError(
            f"the number of neighbours must be from 1 to {_CURVE_BLOCK_SIZE - 1}"
        )
    positions = points.select(id_col, struct(*coordinate_cols).alias("position"))
    axes = [col("position")[name] for name in coordinate_cols[:2]]
    position_window = Window.partitionBy("position")

    # Spark applies both row-number limits in each task, before the shuffle.
    capped = (
        positions.withColumnRenamed(id_col, "neighbour")
        .withColumn("twin_no", row_number().over(position_window.orderBy("neighbour")))
        .filter(col("twin_no") <= k + 1)
    )
    z_ordered = capped.orderBy(*_z_order_keys(axes, extent), "position", "neighbour")
    with_radius = checkpoint_rows(
        _with_search_radius(z_ordered, coordinate_cols, k, extent)
    )
    nearest = (
        _find_neighbours_within_radius(with_radius, axes, coordinate_cols)
        .withColumn(
            "place", row_number().over(position_window.orderBy("distance", "neighbour"))
        )
        .filter(col("place") <= k + 1)
        .groupBy("position")
        .agg(sort_array(collect_list(struct("distance", "neighbour"))).alias("nearest"))
    )
    excluding_self = F.filter(
        "nearest", lambda candidate: candidate["neighbour"] != col(id_col)
    )
    return (
        null_safe_join(
            points, nearest.select("position.*", "nearest"), coordinate_cols, "inner"
        )
        .select(
            id_col, posexplode(F.slice(excluding_self, 1, k)).alias("place", "found")
        )
        .select(
            id_col,
            (col("place") + 1).alias("rank_no"),
            "found.neighbour",
            "found.distance",
        )
    )
