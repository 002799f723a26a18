"""Decision trees as flat arrays, which tasks use to score batches of rows."""

from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Number of levels to traverse before dropping rows that have reached a leaf from the active set.
LEVELS_PER_PASS = 5


class Trees(NamedTuple):
    """A subset of a forest's trees. A leaf's child indices point to the leaf itself."""

    names: list[str]
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    weight: np.ndarray
    share: np.ndarray

    @classmethod
    def from_nodes(cls, nodes: pa.Table) -> "Trees":
        """Build trees from a node table. A node missing a feature, a threshold or a child is treated as a leaf."""
        nodes = nodes.sort_by("tree_name")

        def build_keys(suffix: str) -> pa.Array:
            return pc.binary_join_element_wise(
                nodes["node_path"], nodes["tree_name"], f"{suffix}/"
            )

        node_keys = build_keys("")
        children = np.column_stack(
            [pc.index_in(build_keys(side), node_keys).fill_null(-1) for side in "LR"]
        )
        encoded = nodes["feature"].combine_chunks().dictionary_encode()
        feature = encoded.indices.fill_null(-1).to_numpy()
        threshold = nodes["threshold"].to_numpy()
        is_split = (feature >= 0) & ~np.isnan(threshold) & (children >= 0).all(axis=1)
        return cls(
            names=encoded.dictionary.to_pylist(),
            roots=np.flatnonzero(pc.equal(nodes["node_path"], "T")),
            feature=np.where(is_split, feature, -1),
            threshold=np.where(is_split, threshold, np.inf),
            children=np.where(
                is_split[:, None],
                children,
                np.arange(len(nodes), dtype=np.int32)[:, None],
            ),
            weight=nodes["node_weight"].to_numpy(),
            share=nodes["churn_share"].to_numpy(),
        )

    @classmethod
    def joined(cls, parts: Sequence["Trees"]) -> "Trees":
        """Concatenate the trees of all parts, preserving their order."""
        name_to_index = {
            name: i
            for i, name in enumerate(
                dict.fromkeys(name for part in parts for name in part.names)
            )
        }
        reindexed, offset = [], 0
        for part in parts:
            feature = np.array([*map(name_to_index.get, part.names), -1], np.int32)[
                part.feature
            ]
            reindexed.append(
                part._replace(
                    roots=part.roots + offset,
                    feature=feature,
                    children=part.children + offset,
                )[1:]
            )
            offset += len(feature)
        return cls(
            list(name_to_index), *map(np.concatenate, zip(*reindexed, strict=True))
        )

    def split_levels(self, root: int) -> Iterator[np.ndarray]:
        """Yield the split nodes reachable from ``root``, one level at a time."""
        level = np.array([root])
        while len(level := level[self.feature[level] >= 0]):
            yield level
            level = self.children[level].ravel()


def share_sums(trees: Trees, values: np.ndarray) -> np.ndarray:
    """Sum each customer's leaf churn shares across all trees, returning a single-row array.

    ``values`` has one row per customer and one column per name in ``trees.names``. Tree traversal is vectorized
    across customers, one level at a time.
    """
    # All indices are in range, and NumPy is nearly twice as fast in "wrap" mode, which raises no out-of-bounds errors.
    take = partial(np.ndarray.take, mode="wrap")
    num_rows, num_features = values.shape
    flat_values = values.ravel()
    children = trees.children.ravel()
    sums = np.zeros((1, num_rows))
    for root in trees.roots:
        rows = np.arange(num_rows)
        node = node_by_row = np.full(num_rows, root)
        while len(active := np.flatnonzero(take(trees.feature, node) >= 0)):
            rows = take(rows, active)
            node = take(node, active)
            row_offsets = rows * num_features
            for _ in range(LEVELS_PER_PASS):
                goes_right = take(
                    flat_values, row_offsets + take(trees.feature, node)
                ) > take(trees.threshold, node)
                node = take(children, 2 * node + goes_right).astype(np.intp)
            node_by_row[rows] = node
        sums += take(trees.share, node_by_row)
    return sums


def gain_shares(nodes: pa.Table) -> pa.Table:
    """Return each feature's share of one tree's weighted Gini impurity decrease, or no rows if there is no decrease."""
    tree = Trees.from_nodes(nodes)
    splits = np.concatenate(
        [[], *(level for root in tree.roots for level in tree.split_levels(root))]
    ).astype(int)
    impurity = tree.weight * 2 * tree.share * (1 - tree.share)
    left, right = tree.children[splits].T
    gains = np.bincount(
        tree.feature[splits], impurity[splits] - impurity[left] - impurity[right]
    )
    split_features = np.unique(tree.feature[splits]) if gains.sum() > 0 else []
    return pa.table(
        {
            "tree_name": pa.repeat(nodes["tree_name"][0], len(split_features)),
            "feature": pa.array(
                [tree.names[index] for index in split_features], pa.string()
            ),
            "share": pa.array(
                [gains[index] / gains.sum() for index in split_features], pa.float64()
            ),
        }
    )
