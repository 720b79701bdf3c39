"""Test that tiled region labelling matches a flood fill over the whole grid."""

import itertools

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from cdrwatch.kernels.regions import label_connected_regions
from cdrwatch.operators import regions
from cdrwatch.sources.scratch import create_local_df


def flood_fill(cells) -> set[frozenset]:
    unvisited, components = set(cells), set()
    while unvisited:
        region = [unvisited.pop()]
        for cell in region:
            neighbours = unvisited & set(
                itertools.product(*(range(coord - 1, coord + 2) for coord in cell))
            )
            unvisited -= neighbours
            region += neighbours
        components.add(frozenset(region))
    return components


def group_cells_by_label(cells, labels) -> set[frozenset]:
    cells_by_label = {}
    for cell, label in zip(cells, labels, strict=True):
        cells_by_label.setdefault(label, set()).add(cell)
    return set(map(frozenset, cells_by_label.values()))


def compute_tiled_regions(spark, cells, tile_size: int) -> set[frozenset]:
    cells_df = create_local_df(
        spark,
        [(*cell, -i) for i, cell in enumerate(cells)],
        "x long, y long, slot long, node long",
    )
    labelled = regions.label_regions(
        cells_df, {"x": tile_size, "y": tile_size, "slot": tile_size + 1}
    ).collect()
    assert len(labelled) == len(cells)
    return group_cells_by_label(
        [row[:3] for row in labelled], [row.region for row in labelled]
    )


@settings(deadline=None)
@given(
    st.lists(st.tuples(*[st.integers(-4, 4)] * 3), min_size=1, max_size=80, unique=True)
)
def test_region_label_is_index_of_first_cell(cells):
    labels = label_connected_regions(np.array(cells))
    assert group_cells_by_label(cells, labels) == flood_fill(cells)
    assert (labels <= np.arange(len(cells))).all() and (labels[labels] == labels).all()


def test_regions_merge_across_tile_faces_edges_and_corners(spark):
    random_cells = map(
        tuple, np.random.default_rng(5).integers(-8, 8, (250, 3)).tolist()
    )
    diagonals = [
        (100 + step, sign * step, -step) for step in range(-9, 9) for sign in (-1, 1)
    ]
    cells = sorted({*random_cells, *diagonals, (2**31 - 1, -(2**31), 0)})
    assert compute_tiled_regions(spark, cells, 3) == flood_fill(cells)


def test_solid_block_reduces_to_one_graph_node_per_tile(spark, monkeypatch):
    edge_dfs = []
    original_components = regions.connected_components
    monkeypatch.setattr(
        regions,
        "connected_components",
        lambda edges: edge_dfs.append(edges) or original_components(edges),
    )
    cells = list(itertools.product(range(1, 20), repeat=3))
    assert compute_tiled_regions(spark, cells, 10) == {frozenset(cells)}
    assert edge_dfs[0].select("target").distinct().count() == 8


def test_handles_empty_input(spark):
    assert compute_tiled_regions(spark, [], 3) == set()
