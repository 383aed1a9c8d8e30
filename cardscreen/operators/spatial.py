"""Fixed-radius neighbour search using a grid-based spatial join."""

import itertools
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, expr, floor, struct

from cardscreen.functions.geo import KM_PER_DEGREE, great_circle_km, unit_vector

_ADJACENT_CELLS = ", ".join(
    f"array{offset}" for offset in itertools.product((-1, 0, 1), repeat=3)
)


def find_neighbours_within(points: DataFrame, radius_km: float) -> DataFrame:
    """Pair each distinct ``point`` with every row within ``radius_km``, returned as ``neighbour``.

    Self-pairs are included. Points are bucketed into an Earth-centred 3D grid and compared only
    with the same or adjacent cells, which also works at the poles and across the antimeridian.
    """
    cell_size = math.radians(radius_km / KM_PER_DEGREE) + 1e-7
    cell = [floor(coordinate / cell_size) for coordinate in unit_vector(col("point"))]
    offsets = expr(f"explode(array({_ADJACENT_CELLS})) AS step")
    adjacent_cell = array(
        *[index + col("step")[axis] for axis, index in enumerate(cell)]
    )

    query_points = points.select("point", offsets).select(
        "point", adjacent_cell.alias("cell")
    )
    candidates = points.select(
        array(*cell).alias("cell"), struct("*").alias("neighbour")
    )
    distance = great_circle_km(col("point"), col("neighbour.point"))
    return (
        query_points.join(candidates, "cell").filter(distance <= radius_km).drop("cell")
    )
