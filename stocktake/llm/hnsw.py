"""A hierarchical navigable small world (HNSW) index (Malkov and Yashunin, 2018) over the unit vectors of one shard.

Inserts and searches are batched so that each step is a single vectorized operation.
"""

import numpy as np

from stocktake.llm.arrays import run_start_mask, expand_ranges, run_offsets

_NO_NODE = -1
_BATCH_SIZE = 256

# Packed beam entry with an infinite distance and no node.
_EMPTY_BEAM_ENTRY = np.int64(0x7F800000_FFFFFFFE)


class Hnsw:
    """An HNSW graph stored as layers of adjacency lists, padded with -1. The vectors must be in random order.

    Each layer holds a prefix of the layer below, ``degree`` times shorter, so node 0 is every layer's entry point.
    """

    def __init__(self, vectors: np.ndarray, layers: list[np.ndarray]):
        self.vectors = vectors.astype(np.float32)
        self.layers = layers

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam_width: int) -> "Hnsw":
        """Build the index, linking each vector to ``degree`` diverse neighbours among the ``beam_width`` nearest."""
        layers = [np.full((len(vectors), 2 * degree), _NO_NODE, np.int32)]
        while len(layers[-1]) > degree:
            layers.append(
                np.full((len(layers[-1]) // degree, degree), _NO_NODE, np.int32)
            )
        graph, n_inserted = cls(vectors, layers), 1
        while n_inserted < len(vectors):
            batch = np.arange(
                n_inserted,
                min(n_inserted + min(n_inserted + degree, _BATCH_SIZE), len(vectors)),
            )
            graph._insert(batch, degree, beam_width)
            n_inserted += len(batch)
        # Pruning around a hub can leave nodes with no incoming edges. Link all nodes in a ring, grouped by
        # nearest neighbour, to keep every node reachable.
        ring = np.argsort(layers[0][:, 0], kind="stable")
        layers[0][ring, -1] = np.roll(ring, 1)
        return graph

    def search(
        self, queries: np.ndarray, beam_width: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return up to ``beam_width`` neighbours per query and their similarities, best first, padded with -1/-inf."""
        queries = queries.astype(np.float32)
        nodes = np.zeros((len(queries), 1), np.int32)
        for layer in self.layers[:0:-1]:
            nodes, _ = self._search_layer(
                layer, queries, nodes, max(1, beam_width // 16)
            )
        if beam_width >= len(self.vectors):
            # If the beam can hold every node, use them all as entry points so that none is missed.
            nodes = np.tile(
                np.arange(len(self.vectors), dtype=np.int32), (len(queries), 1)
            )
        return self._search_layer(self.layers[0], queries, nodes, beam_width)

    def _insert(self, batch: np.ndarray, degree: int, beam_width: int) -> None:
        found = np.zeros((len(batch), 1), np.int32)
        for layer in reversed(self.layers):
            nodes = batch[batch < len(layer)]
            found, similarities = self._search_layer(
                layer, self.vectors[batch], found, beam_width if len(nodes) else 1
            )
            if len(nodes):
                # Nodes in the same batch can't reach each other through the graph yet, so compare them directly.
                pairwise = self.vectors[nodes] @ self.vectors[nodes].T
                np.fill_diagonal(pairwise, -np.inf)
                candidates = np.hstack(
                    [found[: len(nodes)], np.where(pairwise > -np.inf, nodes, _NO_NODE)]
                )
                nearest = _top_k(
                    np.hstack([similarities[: len(nodes)], pairwise]),
                    beam_width,
                    candidates,
                )
                neighbours = self._diverse(*nearest, degree)
                layer[nodes, : neighbours.shape[1]] = neighbours
                self._link_back(layer, nodes, neighbours)

    def _link_back(
        self, layer: np.ndarray, new_nodes: np.ndarray, neighbours: np.ndarray
    ) -> None:
        """Add reverse edges for the new nodes and prune any adjacency lists that overflow."""
        rows, columns = np.nonzero(neighbours != _NO_NODE)
        sources = new_nodes[rows]
        targets = neighbours[rows, columns]
        order = np.flatnonzero((layer[targets] != sources[:, None]).all(axis=1))
        if not len(order):
            return
        order = order[np.argsort(targets[order], kind="stable")]
        offsets = run_offsets(run_start_mask(targets[order]))
        nodes = targets[order][offsets[:-1]]
        counts = np.diff(offsets)
        width = layer.shape[1]
        lengths = (layer[nodes] != _NO_NODE).sum(axis=1)
        adjacency = np.pad(
            layer[nodes], ((0, 0), (0, counts.max())), constant_values=_NO_NODE
        )
        adjacency[
            np.repeat(np.arange(len(nodes)), counts), expand_ranges(lengths, counts)
        ] = sources[order]
        overflowing = np.flatnonzero(lengths + counts > width)
        for chunk in np.array_split(overflowing, len(overflowing) // _BATCH_SIZE + 1):
            similarities = self._similarities(
                self.vectors[nodes[chunk]], adjacency[chunk]
            )
            adjacency[chunk, :width] = self._diverse(
                *_top_k(similarities, 2 * width, adjacency[chunk]), width
            )
        layer[nodes] = adjacency[:, :width]

    def _diverse(
        self, similarities: np.ndarray, candidates: np.ndarray, k: int
    ) -> np.ndarray:
        """Select ``k`` candidates per row, preferring those closer to the query than to any already selected."""
        vectors = self.vectors[candidates]
        occludes = vectors @ vectors.transpose(0, 2, 1) > similarities[:, None, :]
        selected = candidates != _NO_NODE
        for rank in range(candidates.shape[1] - 1):
            selected[:, rank + 1 :] &= ~(
                occludes[:, rank, rank + 1 :] & selected[:, rank, None]
            )
        order = np.argsort(~selected, axis=1, kind="stable")[:, :k]
        return np.take_along_axis(candidates, order, axis=1)

    def _search_layer(
        self,
        layer: np.ndarray,
        queries: np.ndarray,
        entry_points: np.ndarray,
        beam_width: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        # Each beam entry packs a distance, a node and an "unexpanded" flag, so a single sort orders all three.
        beams = np.full((len(queries), beam_width), _EMPTY_BEAM_ENTRY)
        stride = len(layer) + 1
        # Each query's first slot represents adjacency list padding and is marked as visited up front.
        unvisited = np.ones(len(queries) * stride, bool)
        unvisited[::stride] = False
        rows = np.arange(len(queries))
        frontier = entry_points
        while len(rows):
            slots = (frontier + (rows * stride + 1)[:, None]).ravel()
            slots = np.sort(slots[unvisited[slots]])
            slots = slots[run_start_mask(slots)]
            unvisited[slots] = False
            rows = slots // stride
            nodes = slots - rows * stride - 1
            distances = 2 - paired_dot_products(queries, rows, self.vectors, nodes)
            entries = distances.view(np.int32).astype(np.int64) << 32 | nodes << 1 | 1
            is_closer = entries < beams[:, -1][rows]
            _merge_into_beams(beams, rows[is_closer], entries[is_closer])
            unexpanded = np.flatnonzero(beams & 1 == 1)
            offsets = run_offsets(run_start_mask(unexpanded // beam_width))
            to_expand = unexpanded[
                expand_ranges(
                    offsets[:-1], np.minimum(np.diff(offsets), beam_width // 4 + 1)
                )
            ]
            beams.ravel()[to_expand] -= 1
            rows = to_expand // beam_width
            frontier = layer[beams.ravel()[to_expand].astype(np.int32) >> 1]
        return beams.astype(np.int32) >> 1, 2 - (beams >> 32).astype(np.int32).view(
            np.float32
        )

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        similarities = np.full(nodes.shape, -np.inf, np.float32)
        rows, columns = np.nonzero(nodes != _NO_NODE)
        similarities[rows, columns] = paired_dot_products(
            queries, rows, self.vectors, nodes[rows, columns]
        )
        return similarities


def paired_dot_products(
    left: np.ndarray, left_rows: np.ndarray, right: np.ndarray, right_rows: np.ndarray
) -> np.ndarray:
    """Compute the dot product of each pair of rows, in chunks that fit in the CPU cache."""
    dots = np.empty(len(left_rows), left.dtype)
    chunk_size = 2**17 // left.shape[1] + 1
    for start in range(0, len(dots), chunk_size):
        chunk = slice(start, start + chunk_size)
        dots[chunk] = np.einsum(
            "ij,ij->i",
            left.take(left_rows[chunk], axis=0),
            right.take(right_rows[chunk], axis=0),
        )
    return dots


def _merge_into_beams(beams: np.ndarray, rows: np.ndarray, entries: np.ndarray) -> None:
    """Merge new entries into the beams in place, keeping the smallest. The entries must be sorted by row."""
    offsets = run_offsets(run_start_mask(rows))
    width = beams.shape[1]
    updated_rows = rows[offsets[:-1]]
    counts = np.diff(offsets)
    merged = np.full(
        (len(updated_rows), width + counts.max(initial=0)), _EMPTY_BEAM_ENTRY
    )
    merged[:, :width] = beams[updated_rows]
    merged.ravel()[
        expand_ranges(np.arange(len(updated_rows)) * merged.shape[1] + width, counts)
    ] = entries
    merged.sort(axis=1)
    beams[updated_rows] = merged[:, :width]


def _top_k(similarities: np.ndarray, k: int, nodes: np.ndarray) -> list[np.ndarray]:
    """Return the ``k`` largest similarities of each row in descending order, and their nodes."""
    order = np.argsort(-similarities, axis=1)[:, :k]
    return [
        np.take_along_axis(values, order, axis=1) for values in (similarities, nodes)
    ]
