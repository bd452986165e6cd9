"""Three-dimensional Pareto tiers (non-dominated sorting) without comparing every pair of rows.

When points are sorted by descending coordinates, a point can only be dominated by earlier ones,
so the first coordinate can be ignored. A sweep maintains a 2D frontier per tier over the other
two coordinates and finds each new point's tier by binary search over those frontiers.

Each group is partitioned into slabs of ``rowsPerTask`` points along the first axis, and again
along the second. The resulting grid is processed in diagonal wavefronts. Cells in one wavefront
cannot dominate each other, so they run in parallel, and each passes its two successors only the
frontier of the points that precede them. A frontier holds at most one slab's points plus one per
tier. A small group is a single-cell grid.
"""

import math
import sys
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scopeline.operators.joins import lookup_join
from scopeline.operators.ordering import with_window_columns
from scopeline.operators.unions import union_by_name
from scopeline.scratch import materialize
from scopeline.session import rows_per_task

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_AXES = ("_x", "_y", "_z")
_SLABS = ("_x_slab", "_y_slab")
# ``_along`` holds the axis along which a frontier point is propagated, or this sentinel for a cell's own points.
_LOCAL_POINT = -1


class ParetoFrontier:
    """A 2D Pareto frontier: the points that no other point matches or exceeds in both coordinates."""

    def __init__(self):
        self._reaches: list[float] = []
        self._depths: list[float] = []

    def height(self, x: float) -> float:
        """Return the maximum second coordinate among points whose first is at least ``x``."""
        index = bisect_left(self._reaches, x)
        return -self._depths[index] if index < len(self._depths) else -math.inf

    def add(self, x: float, y: float) -> None:
        if self.height(x) < y:
            dominated = slice(
                bisect_left(self._depths, -y), bisect_right(self._reaches, x)
            )
            self._reaches[dominated], self._depths[dominated] = [x], [-y]


def with_pareto_tier(
    rows: DataFrame, by: Sequence[str], axes: Sequence[str]
) -> DataFrame:
    """Add ``tier``: 1 for a row that is non-dominated in its group, else the highest dominating tier plus 1.

    A row dominates another if it is at least as high on all three ``axes`` and higher on one. The
    axes must not be null. Null keys form a regular group.
    """
    # Adding zero normalizes -0.0 to 0.0, so that equal points are deduplicated.
    keyed = materialize(
        rows.withColumns(
            {name: F.col(axis) + 0.0 for name, axis in zip(_AXES, axes, strict=True)}
        )
    )
    points = materialize(_assign_grid_cells(keyed.select(*by, *_AXES).distinct(), by))
    last_wave = points.agg(F.expr("max(_x_slab + _y_slab)")).first()[0] or 0
    frontiers, tiers = [], []
    for wave in range(last_wave + 1):
        cells = union_by_name(
            [points.filter(f"_x_slab + _y_slab = {wave}"), *frontiers]
        ).groupBy(*by, *_SLABS)
        wave_result = materialize(cells.applyInArrow(_sweep_cell, points.schema))
        frontiers = [wave_result.filter(F.col("_along") != _LOCAL_POINT)]
        tiers.append(
            wave_result.filter(F.col("_along") == _LOCAL_POINT).select(
                *by, *_AXES, "tier"
            )
        )
    return lookup_join(keyed, union_by_name(tiers), [*by, *_AXES], null_safe=True).drop(
        *_AXES
    )


def _assign_grid_cells(points: DataFrame, by: Sequence[str]) -> DataFrame:
    """Assign slab indexes by descending value, breaking ties so that no point precedes one that dominates it."""
    slab_size = rows_per_task(points.sparkSession)
    one = F.lit(1)
    x, y, z = map(F.desc, _AXES)
    points = with_window_columns(
        points, by, [x, y, z], running={"_x_slab": one}, totals={"_last_slab": one}
    )
    points = with_window_columns(points, by, [y, x, z], running={"_y_slab": one})
    slab_cols = {
        name: F.expr(f"({name} - 1) DIV {slab_size}")
        for name in (*_SLABS, "_last_slab")
    }
    return points.withColumns(
        {**slab_cols, "tier": F.lit(0), "_along": F.lit(_LOCAL_POINT)}
    )


def _with_max_dominating_tier(
    points: Iterable[tuple], axis: int
) -> Iterator[tuple[tuple, int]]:
    """Yield each ``(x, y, z, tier)`` with the highest tier among other points at least as high on ``axis`` and z."""
    tier_frontier = ParetoFrontier()
    for point in sorted(
        points, key=lambda point: (point[axis], *point[2:]), reverse=True
    ):
        yield point, max(tier_frontier.height(point[2]), 0)
        tier_frontier.add(*point[2:])


def _assign_tiers(external_tiers: dict[tuple, int]) -> Iterator[tuple]:
    """Assign each point a tier, given the highest tier that dominates it from outside the cell."""
    frontiers: dict[int, ParetoFrontier] = defaultdict(ParetoFrontier)
    max_tier = 0
    for (x, y, z, _), external_tier in sorted(external_tiers.items(), reverse=True):
        candidates = range(external_tier + 1, max_tier + 1)
        tier = (
            external_tier
            + 1
            + bisect_left(
                candidates, True, key=lambda t, y=y, z=z: frontiers[t].height(y) < z
            )
        )
        frontiers[tier].add(y, z)
        max_tier = max(max_tier, tier)
        yield x, y, z, tier


def _sweep_cell(cell: pa.Table) -> pa.Table:
    """Return a cell's local points with their tiers, plus the frontier for the next cell along each axis."""
    inputs = defaultdict(list)
    for axis, *point in zip(
        *cell.select(["_along", *_AXES, "tier"]).to_pydict().values(), strict=True
    ):
        inputs[axis].append(tuple(point))
    external_tiers = dict.fromkeys(inputs[_LOCAL_POINT], 0)
    for axis in (0, 1):
        for point, tier in _with_max_dominating_tier(
            inputs[axis] + inputs[_LOCAL_POINT], 1 - axis
        ):
            if point in external_tiers:
                external_tiers[point] = max(external_tiers[point], tier)
    local_points = list(_assign_tiers(external_tiers))
    metadata = cell.slice(0, 1).to_pylist()[0]

    results = [
        _to_arrow_table(local_points, metadata | {"_along": _LOCAL_POINT}, cell.schema)
    ]
    for axis, slab in enumerate(_SLABS):
        if metadata[slab] < metadata["_last_slab"]:
            # All these points precede the next slab on this axis, so treat that coordinate as infinite.
            projected = {
                (*point[:axis], math.inf, *point[axis + 1 :])
                for point in local_points + inputs[0] + inputs[1]
            }
            frontier = [
                point
                for point, tier in _with_max_dominating_tier(projected, 1 - axis)
                if point[3] > tier
            ]
            results.append(
                _to_arrow_table(
                    frontier,
                    metadata | {"_along": axis, slab: metadata[slab] + 1},
                    cell.schema,
                )
            )
    return pa.concat_tables(results)


def _to_arrow_table(
    points: list[tuple], shared_values: dict, schema: pa.Schema
) -> pa.Table:
    columns = {name: [value] * len(points) for name, value in shared_values.items()}
    columns |= {
        name: [point[index] for point in points]
        for index, name in enumerate((*_AXES, "tier"))
    }
    return pa.table(columns, schema)
