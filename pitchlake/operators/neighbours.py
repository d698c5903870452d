"""A k-nearest-neighbour join that never compares all pairs.

The candidates are cut into cells of bounded size, one axis after another at quantiles. Each target first
searches the cell it falls in. The k-th distance found there is a radius, and the target then visits only the
cells that its ball reaches. The cut points are tables that rows join against, so nothing is collected.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from pitchlake.functions.columns import alias_columns, asc_nulls_last, union_all
from pitchlake.functions.vectors import to_matrix
from pitchlake.operators.joins import lookup_join
from pitchlake.operators.ranking import top_n_per_group
from pitchlake.sources.scratch import ScratchTables

CELL_SIZE = 1024
# One comparison in memory pairs a cell of candidates with up to this many cells' worth of targets.
CELLS_PER_LANE = 4
MAX_SLABS = 64
# Levels beyond one per axis, for cells that tied values or the limit on slabs have left too large.
EXTRA_LEVELS = 4
# A target that has not found k candidates yet multiplies its radius by this until it has.
RADIUS_GROWTH_FACTOR = 4
# A generous limit on the error of an estimated squared distance, relative to the two squared norms.
DISTANCE_ESTIMATE_TOLERANCE = 1e-12


def find_nearest_neighbours(
    targets: DataFrame,
    candidates: DataFrame,
    k: int,
    reach: float = 1.0,
    cell_size: int = CELL_SIZE,
) -> DataFrame:
    """The k nearest candidates of every target by Euclidean distance, ties by id with nulls last.

    Both inputs are read several times and have these columns:
      id      a struct that identifies the row
      scope   a non-null number; a target sees only the candidates of its own scope
      label   text; a target skips the candidates that carry its own non-null label
      vector  array<double> without nulls

    With `reach` 1 the result is exact. A smaller one shrinks each ball by that factor, trading a few true
    neighbours for far fewer visited cells; the returned distances are always true.

    Returns `target`, `target_label`, `candidate`, `candidate_label`, `distance` and `rank` from 1.
    """
    ties = _id_order(candidates, "candidate")

    def nearest(pairs: DataFrame) -> DataFrame:
        return top_n_per_group(pairs, ["target"], ["distance", *ties], k, "rank")

    norm = "sqrt(aggregate(vector, 0D, (total, x) -> total + x * x))"
    everyone = targets.select("vector").union(candidates.select("vector"))
    rows, dimensions, diameter = everyone.selectExpr(
        "count(*)", "max(size(vector))", f"2 * max({norm})"
    ).first()

    # A target has `searched` all cells up to one distance and goes up to `radius` next. No candidate beyond its
    # `bound`, the k-th distance found so far, can matter any more.
    columns = ("id", "label", "vector", "string(scope) AS cell")
    candidates = candidates.selectExpr(*columns)
    pending = targets.selectExpr(
        *columns, "double('inf') AS bound", "-1D AS searched", "0D AS radius"
    )
    # Only an exact search may skip the cells, since it alone gives the same answer without them.
    if not rows or (reach >= 1 and rows <= CELLS_PER_LANE * cell_size):
        return nearest(_search_blocks(pending, candidates, ["cell"], k))

    with ScratchTables(targets.sparkSession) as scratch:
        members, levels = _partition_into_cells(
            prune_tied_candidates(candidates, ["cell", "vector"], k),
            dimensions,
            cell_size,
            scratch,
        )
        found = None
        while found is None or not pending.isEmpty():
            visits = scratch.store(_find_cells_in_radius(pending, levels, dimensions))
            pairs = _search_blocks(
                *_in_blocks(visits, members, cell_size), ["cell", "lane", "page"], k
            )
            found = scratch.store(
                nearest(pairs if found is None else pairs.union(found.drop("rank")))
            )
            pending = scratch.store(
                _expand_search_radius(
                    pending, found.filter(f"rank = {k}"), reach, diameter
                )
            )
        return scratch.result(found)


def prune_tied_candidates(
    candidates: DataFrame, equal_in: Sequence[str], k: int
) -> DataFrame:
    """Of candidates that are equally far from any target, all that can be among its first k.

    A target skips one label at most. Keeping k rows of each label and 2k in all thus leaves it the same first
    k, however many rows coincide.
    """
    order = _id_order(candidates, "id")
    return top_n_per_group(
        top_n_per_group(candidates, [*equal_in, "label"], order, k),
        equal_in,
        order,
        2 * k,
    )


def _id_order(candidates: DataFrame, column: str) -> list[Column]:
    return asc_nulls_last(
        *(f"{column}.{field}" for field in candidates.schema["id"].dataType.names)
    )


def _partition_into_cells(
    members: DataFrame, dimensions: int, cell_size: int, scratch: ScratchTables
) -> tuple[DataFrame, list[DataFrame]]:
    """The candidates with their final `cell`, and for each level the `cuts` of the cells split there."""
    members, levels = scratch.store(members), []
    quantiles = ", ".join(f"{step / MAX_SLABS}D" for step in range(MAX_SLABS))
    for level in range(dimensions + EXTRA_LEVELS):
        axis = level % dimensions
        axes_left = max(dimensions - level, 1)
        crowded = (
            members.groupBy("cell")
            .agg(
                *alias_columns(
                    size="count(*)",
                    quantiles=f"percentile_approx(vector[{axis}], array({quantiles}), 500)",
                )
            )
            .filter(f"size > {cell_size}")
            .withColumn(
                "slabs",
                expr(
                    f"least(ceil(pow(size / {cell_size}, 1 / {axes_left})), {MAX_SLABS})"
                ),
            )
        )
        evenly = f"transform(sequence(1, slabs - 1), slab -> quantiles[int(slab * {MAX_SLABS} DIV slabs)])"
        cuts = scratch.store(
            crowded.select("cell", *alias_columns(cuts=f"array_distinct({evenly})"))
        )
        if cuts.isEmpty():
            break
        levels.append(cuts)
        slab = f"array_size(filter(cuts, cut -> cut < vector[{axis}]))"
        placed = lookup_join(members, cuts, ["cell"]).withColumn(
            "cell", expr(f"concat_ws('/', cell, {slab})")
        )
        members = scratch.store(placed.drop("cuts"))
    return members, levels


def _find_cells_in_radius(
    targets: DataFrame, levels: Sequence[DataFrame], dimensions: int
) -> DataFrame:
    """One row for each target and cell that lies within its `radius` but beyond what it has `searched`."""
    visits = targets.select(
        "*", *alias_columns(**{f"gap_{axis}": "0D" for axis in range(dimensions)})
    )
    to_cell = (
        f"sqrt({' + '.join(f'gap_{axis} * gap_{axis}' for axis in range(dimensions))})"
    )
    for level, cuts in enumerate(levels):
        axis = level % dimensions
        gap = f"greatest(gap_{axis}, get(cuts, slab - 1) - vector[{axis}], vector[{axis}] - get(cuts, slab))"
        visits = (
            lookup_join(visits, cuts, ["cell"])
            .withColumn("slab", expr("explode_outer(sequence(0, array_size(cuts)))"))
            .withColumns(
                {f"gap_{axis}": expr(gap), "cell": expr("concat_ws('/', cell, slab)")}
            )
            .filter(f"{to_cell} <= radius")
            .drop("cuts", "slab")
        )
    return visits.filter(f"{to_cell} > searched").select(
        "id", "label", "vector", "cell", "bound"
    )


def _expand_search_radius(
    targets: DataFrame, kth_found: DataFrame, reach: float, diameter: float
) -> DataFrame:
    """The targets whose nearest candidates may still lie beyond their radius, with the next radius."""
    first_step = diameter / RADIUS_GROWTH_FACTOR**4
    bounds = kth_found.selectExpr("target AS id", "distance AS kth")
    widened = lookup_join(targets, bounds, ["id"]).withColumns(
        {
            "bound": expr("coalesce(kth, bound)"),
            "searched": col("radius"),
            "radius": expr(
                f"coalesce(kth * {reach!r}D, greatest(radius * {RADIUS_GROWTH_FACTOR}, {first_step!r}D))"
            ),
        }
    )
    return widened.filter(f"radius > searched AND searched <= {diameter!r}D").drop(
        "kth"
    )


def _in_blocks(
    visits: DataFrame, members: DataFrame, cell_size: int
) -> tuple[DataFrame, DataFrame]:
    """Split a cell's visitors into lanes and its members into pages, so that any one pairing is small."""
    visited = visits.groupBy("cell").agg(
        *alias_columns(lanes=f"ceil(count(*) / {CELLS_PER_LANE * cell_size})")
    )
    filled = members.groupBy("cell").agg(
        *alias_columns(pages=f"ceil(count(*) / {cell_size})")
    )
    grid = visited.join(filled, "cell")

    def spread(rows: DataFrame, own: str, other: str) -> DataFrame:
        block = {
            own: f"pmod(xxhash64(id), {own}s)",
            other: f"explode(sequence(0L, {other}s - 1))",
        }
        return lookup_join(rows, grid, ["cell"]).select(
            *rows.columns, *alias_columns(**block)
        )

    return spread(visits, "lane", "page"), spread(members, "page", "lane")


def _search_blocks(
    visits: DataFrame, members: DataFrame, block: Sequence[str], k: int
) -> DataFrame:
    """For each visitor of a block, its k nearest members within its bound, and any that tie with them."""

    def nearest_in_block(rows: pa.Table) -> pa.Table:
        # Only visitors have a bound.
        visitors = rows.filter(rows["bound"].is_valid())
        residents = rows.filter(rows["bound"].is_null())
        target, candidate, distance = _find_nearest_pairs(visitors, residents, k)
        return pa.table(
            {
                "target": visitors["id"].take(target),
                "target_label": visitors["label"].take(target),
                "candidate": residents["id"].take(candidate),
                "candidate_label": residents["label"].take(candidate),
                "distance": distance,
            }
        )

    id_type = members.schema["id"].dataType.simpleString()
    schema = f"target {id_type}, target_label string, candidate {id_type}, candidate_label string, distance double"
    return (
        union_all([visits, members])
        .groupBy(*block)
        .applyInArrow(nearest_in_block, schema)
    )


def _find_nearest_pairs(
    visitors: pa.Table, residents: pa.Table, k: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A matrix product estimates all distances quickly; only the pairs that may qualify are measured exactly."""
    if not len(visitors) or not len(residents):
        return np.empty(0, int), np.empty(0, int), np.empty(0)
    here = to_matrix(visitors["vector"])
    there = to_matrix(residents["vector"])
    here_norms = np.square(here).sum(axis=1)
    there_norms = np.square(there).sum(axis=1)
    estimates = here @ (-2 * there.T)
    estimates += here_norms[:, None]
    estimates += there_norms

    margin = DISTANCE_ESTIMATE_TOLERANCE * (here_norms + there_norms.max())[:, None]
    qualifies = estimates <= np.square(visitors["bound"].to_numpy())[:, None] + margin
    qualifies &= _label_mismatch_mask(visitors["label"], residents["label"])
    too_many = qualifies.sum(axis=1) > k
    if too_many.any():
        kth = np.partition(
            np.where(qualifies[too_many], estimates[too_many], np.inf), k - 1, axis=1
        )[:, [k - 1]]
        qualifies[too_many] &= estimates[too_many] <= kth + margin[too_many]

    target, candidate = np.nonzero(qualifies)
    return target, candidate, np.sqrt(sum(np.square(here[target] - there[candidate]).T))


def _label_mismatch_mask(left: pa.ChunkedArray, right: pa.ChunkedArray) -> np.ndarray:
    """A matrix that is false where two labels are equal and not null."""
    codes = pa.concat_arrays([*left.chunks, *right.chunks]).dictionary_encode().indices
    return np.not_equal.outer(
        codes[: len(left)].fill_null(-1).to_numpy(),
        codes[len(left) :].fill_null(-2).to_numpy(),
    )
