"""Connected-component labelling on a sparse grid, without shuffling every pair of neighbours.

The grid is partitioned into tiles that overlap by one cell, so any two neighbours share a tile. The tile size bounds
its cell count, so one task can label its local components. Only local components that meet in an overlap need to be
merged by distributed graph contraction.
"""

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cdrwatch.functions.sql import list_sql, aliased_columns
from cdrwatch.kernels.regions import label_connected_regions
from cdrwatch.operators.components import connected_components
from cdrwatch.operators.joins import join_lookup
from cdrwatch.sources.scratch import materialise


def _label_within_tiles(cells: DataFrame, tile_sizes: Mapping[str, int]) -> DataFrame:
    """Return each cell's coordinates and `pieces`: the minimum node of its component in each tile containing it."""
    axes = list(tile_sizes)

    def label_tile(tile_cells: pa.Table) -> pa.Table:
        tile_cells = tile_cells.sort_by("node")
        root_indices = label_connected_regions(
            np.column_stack([tile_cells[axis].to_numpy() for axis in axes])
        )
        return tile_cells.select(axes).append_column(
            "piece", tile_cells["node"].take(root_indices)
        )

    for axis, size in tile_sizes.items():
        corners = list_sql(
            f"{coord} - pmod({coord}, {size})" for coord in (axis, f"{axis} - 1")
        )
        cells = cells.selectExpr(
            "*", f"explode(array_distinct(array({corners}))) AS corner_{axis}"
        )
    tiles = cells.groupBy(*(f"corner_{axis}" for axis in axes))
    local_labels = tiles.applyInArrow(
        label_tile, list_sql(f"{name} bigint" for name in (*axes, "piece"))
    )
    return local_labels.groupBy(*axes).agg(
        *aliased_columns(pieces="sort_array(collect_set(piece))")
    )


def label_regions(cells: DataFrame, tile_sizes: Mapping[str, int]) -> DataFrame:
    """Return each cell's coordinates and `region`, a representative node of its connected component.

    `tile_sizes` maps each coordinate column to the tile size along that axis; the sizes do not affect the regions.
    Cells must be distinct and have a unique `node`, and all these columns must be non-null longs. Diagonal neighbours
    are connected.
    """
    local_labels = materialise(_label_within_tiles(cells, tile_sizes))
    components = connected_components(
        local_labels.selectExpr("pieces[0] AS source", "explode(pieces) AS target")
    )
    labelled = join_lookup(
        local_labels.selectExpr(*tile_sizes, "pieces[0] AS node"),
        components,
        ["node"],
        "left",
    )
    return labelled.selectExpr(*tile_sizes, "coalesce(component, node) AS region")
