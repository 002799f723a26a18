"""Exact similarity matching within large candidate groups, identified by the ``crowd`` column.

A group contains many shingle sets that share their rarest shingles but are not yet known to be connected. No filter
can prune its pairs, so they are never enumerated. Instead, members are hash-partitioned into blocks of bounded size
(the ``side`` column). Each pair of blocks forms a tile, and a task computes all intersection sizes in a tile by matrix
multiplication, returning at most one edge per member. Blocks from a group's largest component are already connected,
so they are not compared with each other.
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, greatest, least

from holdfast.llm.batches import lengths_to_offsets, run_starts, working_memory
from holdfast.llm.scratch import Store

# Target number of sets per block. A block holds fewer if their total shingle count exceeds SIDE_SHINGLES.
SIDE_SETS = 500
SIDE_SHINGLES = 250_000
SHINGLES_AT_ONCE = 2048


def _intersection_sizes(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of distinct sets indexed by ``left`` and ``right``."""
    shingles = sets.flatten().to_numpy()
    order = np.argsort(shingles)
    counts = np.diff(run_starts(shingles[order]), append=len(order))
    set_ids = np.repeat(np.arange(len(sets)), sets.value_lengths())[
        order[np.repeat(counts > 1, counts)]
    ]
    offsets = lengths_to_offsets(counts[counts > 1])
    overlaps = np.zeros((len(left), len(right)), np.int64)
    for start in range(0, len(offsets) - 1, SHINGLES_AT_ONCE):
        chunk = offsets[start : start + SHINGLES_AT_ONCE + 1]
        incidence = np.zeros((len(sets), len(chunk) - 1), np.float32)
        incidence[
            set_ids[chunk[0] : chunk[-1]],
            np.repeat(np.arange(len(chunk) - 1), np.diff(chunk)),
        ] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps


def _label_components(n_nodes: int, edges: np.ndarray) -> np.ndarray:
    """Label each node with the minimum node in its connected component. ``edges`` has shape (2, n_edges)."""
    roots = np.arange(n_nodes)
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while (roots[roots] != roots).any():
            roots = roots[roots]
        edges = roots[edges]
    return roots


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    with working_memory():
        num, denom = threshold.as_integer_ratio()
        block_ids = tile["side"].to_numpy()
        sizes = tile["size"].to_numpy()
        left, right = (
            np.flatnonzero(block_ids == tile[name][0].as_py())
            for name in ("low_side", "high_side")
        )
        overlaps = _intersection_sizes(tile["shared"].combine_chunks(), left, right)
        rows, columns = np.nonzero(
            overlaps * (num + denom) >= np.add.outer(sizes[left], sizes[right]) * num
        )
        components, node_ids = np.unique(
            tile["component"].to_numpy(), return_inverse=True
        )
        roots = components[
            _label_components(
                len(components), node_ids[np.stack([left[rows], right[columns]])]
            )
        ]
        return pa.table({"low": roots, "high": components}).filter(roots != components)


def _build_tiles(members: DataFrame, sets: DataFrame, store: Store) -> DataFrame:
    """Replicate each member, with its shingles and block ID, to each of its (``low_side``, ``high_side``) tiles."""
    load_expr = f"least(greatest(size, {SIDE_SHINGLES // SIDE_SETS}), {SIDE_SHINGLES})"
    component_loads = members.groupBy("crowd", "component").agg(
        expr(f"sum({load_expr}) AS load")
    )
    block_layouts = component_loads.groupBy("crowd").agg(
        expr("max(struct(load, component)).component AS largest"),
        expr(f"ceil(max(load) / {SIDE_SHINGLES}) AS n_settled"),
        expr(f"ceil((sum(load) - max(load)) / {SIDE_SHINGLES}) AS n_mixed"),
    )
    block_id = "if(component = largest, n_mixed + pmod(xxhash64(id), n_settled), pmod(xxhash64(id), n_mixed))"
    paired_blocks = "sequence(0, n_mixed + if(component = largest, 0, n_settled) - 1)"
    return (
        members.join(store(block_layouts), "crowd")
        .join(sets.select("id", "shared"), "id")
        .selectExpr(
            "crowd",
            "component",
            "size",
            "shared",
            f"{block_id} AS side",
            f"explode({paired_blocks}) AS faced",
        )
        .withColumns(
            {"low_side": least("side", "faced"), "high_side": greatest("side", "faced")}
        )
    )


def link_candidate_groups(
    members: DataFrame, sets: DataFrame, threshold: Fraction, store: Store
) -> DataFrame:
    """Return (``low``, ``high``) component edges with the same connectivity as all matching pairs within the groups.

    ``members`` has the columns ``crowd``, ``id``, ``size`` and ``component``, with multiple components per group.
    ``sets`` has the ``shared`` shingles for each ``id``.
    """
    tiles = _build_tiles(members, sets, store).groupBy("crowd", "low_side", "high_side")
    return tiles.applyInArrow(
        lambda tile: _link_tile(tile, threshold), "low bigint, high bigint"
    )
