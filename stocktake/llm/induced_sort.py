"""Build suffix and longest common prefix (LCP) arrays in external memory by induced sorting.

This is a block-wise implementation of Bingmann, Fischer and Osipov, "Inducing suffix and LCP arrays in external
memory" (2013). A *seed* is an LMS (leftmost S-type) suffix: one that is smaller than both its neighbours in the text.
Given the sorted seeds, one upward and one downward induction pass over a priority queue sort all suffixes, with each
suffix enqueueing its predecessor in the text. An initial pair of passes names the LMS substrings between seeds.
Recursively sorting the string of those names, which is at most half as long, sorts the seeds. The recursion ends
when the names fit in one queue block.

The text is never accessed randomly. Each queued record holds everything needed to process its suffix:

- ``key``: its *bucket* and its sequence number within that bucket. Each first symbol has a bucket of induced
  suffixes, followed by a bucket of the suffixes that the pass starts from;
- ``position``, and ``run``, the run length of its first symbol;
- ``chain``, the symbols from the previous seed onward, of which ``left`` still precede the suffix;
- ``carried``, the LCP with its neighbour in the bucket, or an equivalence class, depending on the pass.
"""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view

from stocktake.llm.arrays import run_start_mask, pack_binary, window_ranks
from stocktake.llm.spill import PriorityQueue, SpillSpace, FifoSpillQueue

MAX_TEXT_BYTES = 2**31 - 2**8

_SEQUENCE_NUMBER_MASK = 2**32 - 1
_END_SYMBOL = -(2**30) + 1
_UPWARD, _DOWNWARD = 1, -1

# Approximate cap on how much induced suffixes may grow a block. Only long runs of one symbol would exceed it.
_EXPANSION_FACTOR = 4

# Drains a queue in the given direction, yielding blocks along with one value per suffix.
_InductionPass = Callable[
    [PriorityQueue, int], Iterator[tuple[pa.RecordBatch, np.ndarray]]
]


def sort_suffixes(
    text: Iterable[np.ndarray], depth: int, space: SpillSpace
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Sort the suffixes of a text, given as blocks of bytes, in descending order.

    The text is consumed eagerly. Returns blocks of suffix positions along with each suffix's LCP with the previous
    one. Suffixes are only guaranteed to be ordered by their first ``depth`` bytes, and LCPs are capped at ``depth``.
    """
    sorted_blocks = _RecursionLevel(space, depth, outermost=True).sort(text)
    return ((block["position"].to_numpy(), lcp) for block, lcp in sorted_blocks)


class _RecursionLevel:
    """Sorts the suffixes of one string: the original text, or the LMS substring names from the level above."""

    def __init__(self, space: SpillSpace, depth: int, outermost: bool = False):
        self._space = space
        self._depth = depth
        self._outermost = outermost
        self._symbol_type = np.dtype(np.uint8 if outermost else np.int32)
        self._block_rows = max(4, space.memory_bytes // 1024)

    def sort(
        self, text: Iterable[np.ndarray]
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        seeds = FifoSpillQueue(self._space)
        distinct_seeds = FifoSpillQueue(self._space)
        code_blocks = FifoSpillQueue(self._space)
        n_seeds = 0
        for block in self._scan(text):
            seeds.append(block)
            # The text before the first seed needs no name, and duplicate LMS substrings in a block are named once.
            substrings = block if n_seeds else block.slice(1)
            n_seeds += len(block)
            if len(substrings):
                codes, unique = _deduplicate_lms_substrings(substrings)
                code_blocks.append(pa.record_batch({"code": codes}))
                distinct_seeds.append(
                    _build_seed_records(
                        unique, unique["position"].to_numpy(), np.zeros(len(unique))
                    )
                )
        class_pass = partial(_induce_equivalence_classes, self._symbol_type)
        read_names = _make_block_reader(
            self._name_stretches(self._induce(distinct_seeds, class_pass))
        )
        names = (
            read_names(codes.max() + 1)[codes]
            for codes in (block["code"].to_numpy() for block in code_blocks)
        )
        sorted_seeds = self._order_seeds(seeds, self._sort_names(names, n_seeds))
        return self._induce(
            sorted_seeds,
            partial(_induce_lcp, self._depth) if self._outermost else class_pass,
        )

    def _queue(self, blocks: Iterable[pa.RecordBatch] = ()) -> PriorityQueue:
        queue = PriorityQueue(self._space, self._block_rows)
        for block in blocks:
            queue.push(block)
        return queue

    def _scan(self, text: Iterable[np.ndarray]) -> Iterator[pa.RecordBatch]:
        """Yield the seeds in text order. The last is the empty suffix, whose chain covers the end of the text."""
        lookahead = self._depth if self._outermost else 0
        pending = np.empty(0, self._symbol_type)
        offset = 0
        for chunk in text:
            for start in range(0, len(chunk), 12 * self._block_rows):
                pending = np.concatenate(
                    [pending, chunk[start : start + 12 * self._block_rows]]
                )
                if offset + len(pending) > MAX_TEXT_BYTES:
                    raise ValueError(f"A text may have at most {MAX_TEXT_BYTES} bytes")
                block = _find_seeds(pending, offset, lookahead, is_last=False)
                if len(block):
                    last_position = block["position"][-1].as_py()
                    pending = pending[last_position - offset :]
                    offset = last_position
                    yield block
        yield _find_seeds(pending, offset, lookahead, is_last=True)

    def _induce(
        self, seeds: Iterable[pa.RecordBatch], run_pass: _InductionPass
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
        """Run an upward pass from the seeds, then a downward pass from the suffixes it induced."""
        downward_queue = self._queue()
        seq_num = _SEQUENCE_NUMBER_MASK
        for block, values in run_pass(self._queue(seeds), _UPWARD):
            buckets = block["key"].to_numpy() >> 32
            induced = np.flatnonzero(buckets & 1 == 0)[::-1]
            if len(induced):
                seq_num -= len(induced)
                keys = (1 - buckets[induced]) << 32 | np.arange(
                    seq_num, seq_num + len(induced)
                )
                columns = block.take(induced).columns
                downward_queue.push(
                    pa.record_batch([keys, values[induced], *columns[2:]], block.schema)
                )
        return run_pass(downward_queue, _DOWNWARD)

    def _name_stretches(
        self, sorted_blocks: Iterable[tuple[pa.RecordBatch, np.ndarray]]
    ) -> Iterator[np.ndarray]:
        """Assign an order-preserving integer name to each LMS substring and return the names in text order."""
        name_queue = self._queue()
        last_name = 0
        last_class = -1
        for block, classes in sorted_blocks:
            positions = block["position"].to_numpy()
            is_seed = (block["left"].to_numpy() == 0) & (positions > 0)
            if is_seed.any():
                classes = classes[is_seed]
                names = last_name - np.cumsum(
                    classes != _shift_right(last_class, classes), dtype=np.int32
                )
                name_queue.push(
                    pa.record_batch(
                        {"key": positions[is_seed].astype(np.int64), "name": names}
                    )
                )
                last_name, last_class = names[-1], classes[-1]
        return (block["name"].to_numpy() for block in name_queue.drain())

    def _sort_names(
        self, names: Iterable[np.ndarray], n_seeds: int
    ) -> Iterator[np.ndarray]:
        """Yield seed indices in descending suffix order. Names span at least two symbols, so the depth is halved."""
        depth = self._depth // 2 + 1
        if n_seeds <= self._block_rows:
            yield np.argsort(
                window_ranks(np.concatenate([np.empty(0, np.int32), *names]), depth)
            )[::-1]
        else:
            yield from (
                block["position"].to_numpy()
                for block, _ in _RecursionLevel(self._space, depth).sort(names)
            )
        yield np.array([n_seeds - 1])

    def _order_seeds(
        self, seeds: FifoSpillQueue, order: Iterable[np.ndarray]
    ) -> Iterator[pa.RecordBatch]:
        """Yield seed records with their final sequence numbers and their LCP with the next larger seed."""
        by_index, n_ranked = self._queue(), 0
        for indices in order:
            ranks = np.arange(n_ranked, n_ranked + len(indices))
            by_index.push(
                pa.record_batch({"key": indices.astype(np.int64), "place": ranks})
            )
            n_ranked += len(indices)
        by_rank = self._queue()
        read_ranks = _make_block_reader(
            block["place"].to_numpy() for block in by_index.drain()
        )
        for block in seeds:
            by_rank.push(block.add_column(0, "key", pa.array(read_ranks(len(block)))))
            text_end = block["position"][-1].as_py()
        last_prefix = np.zeros((1, self._depth), np.uint8)
        last_length = 0
        for block in by_rank.drain():
            lcp = np.zeros(len(block))
            if self._outermost:
                prefixes = _to_byte_matrix(block["prefix"])
                lengths = np.minimum(
                    text_end - block["position"].to_numpy(), self._depth
                )
                mismatches = prefixes != np.concatenate([last_prefix, prefixes[:-1]])
                lcp = np.where(
                    mismatches.any(axis=1), mismatches.argmax(axis=1), self._depth
                )
                lcp = np.minimum(
                    lcp, np.minimum(lengths, _shift_right(last_length, lengths))
                )
                last_prefix = prefixes[-1:]
                last_length = lengths[-1]
            yield _build_seed_records(
                block, _SEQUENCE_NUMBER_MASK - block["key"].to_numpy(), lcp
            )[::-1]


def _induce_equivalence_classes(
    symbol_type: np.dtype, queue: PriorityQueue, direction: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Run an induction pass that gives the same class to suffixes that match up to and including their next seed.

    Each suffix enqueues its predecessor if that sorts later in this direction. With a large alphabet it often falls
    within the same block, so these *early* descendants are merged into the block and only the rest are enqueued.
    For an induced suffix, ``carried`` is the class of the suffix that follows its first run.
    """
    seq_num = 0
    last_rank = -(2**63)
    last_carried = 0
    last_class = 0
    n_rows = 2**31
    while (block := queue.peek()) is not None:
        expanded = _InducedSuffixBlock(
            block.slice(0, 8 * n_rows + 4096), symbol_type, direction
        )
        order, inverse_order = expanded.in_order()
        ranks = expanded.ranks[order]
        carried = block["carried"].to_numpy()[expanded.origins[order]]
        is_new_rank = ranks != _shift_right(last_rank, ranks)
        rebucketed = expanded.early[
            expanded.lanes[expanded.early]
            != expanded.lanes[expanded.origins[expanded.early]]
        ]
        descendants = inverse_order[rebucketed]
        ancestors = inverse_order[expanded.ancestors[rebucketed]]
        # Iterate to a fixed point. Each iteration resolves the classes of one more run along every induction path.
        while True:
            classes = last_class + (
                is_new_rank | (carried != _shift_right(last_carried, carried))
            ).cumsum(dtype=np.int32)
            if np.array_equal(carried[descendants], classes[ancestors]):
                break
            carried[descendants] = classes[ancestors]

        n_rows = expanded.n_rows
        parents = inverse_order[expanded.parents[expanded.late]]
        propagated = np.where(
            expanded.ranks[expanded.late] & _SEQUENCE_NUMBER_MASK == 1,
            classes[parents],
            carried[parents],
        )
        queue.drop(n_rows)
        queue.push(expanded.tuples(expanded.late, seq_num + parents, propagated))
        seq_num = seq_num + len(order)
        last_rank = ranks[-1]
        last_carried = carried[-1]
        last_class = classes[-1]
        yield expanded.tuples(order, 0, carried), classes


class _InducedSuffixBlock:
    """A block of suffixes followed by the suffixes they induce (their descendants), indexed in that order.

    Each suffix has a rank, which packs its bucket (see ``lanes``) and, if it is induced, its run length; an origin
    row in the block; a parent; and its nearest ancestor that is in the block or in another bucket. The block's first
    ``n_rows`` and the ``early`` descendants are emitted now. Their ``late`` children are deferred to the queue.
    """

    def __init__(self, block: pa.RecordBatch, symbol_type: np.dtype, direction: int):
        self._block = block
        remaining = block["left"].to_numpy()
        buckets = block["key"].to_numpy() >> 32
        symbols, ends = _chain_ends(block, symbol_type)
        ranks = buckets << 32 | block["run"].to_numpy() * (~buckets & 1)
        limit = buckets[-1] << 32
        size = len(block)
        origins = indices = ancestors = np.arange(size)
        generations = [(ranks, origins, indices, ancestors)]
        while len(origins) and size <= _EXPANSION_FACTOR * len(block):
            step = len(generations)
            sources = np.flatnonzero(remaining[origins] >= step)
            targets = (
                symbols[ends[origins[sources]] - step] * np.int64(2 * direction) << 32
            )
            inducible = np.flatnonzero(
                targets | _SEQUENCE_NUMBER_MASK >= ranks[sources]
            )
            sources = sources[inducible]
            targets = targets[inducible]
            ancestors = np.where(
                targets > ranks[sources], indices[sources], ancestors[sources]
            )
            ranks = np.maximum(targets, ranks[sources]) + 1
            origins = origins[sources]
            generations.append((ranks, origins, indices[sources], ancestors))
            early = np.flatnonzero(ranks < limit)
            ranks = ranks[early]
            origins = origins[early]
            ancestors = ancestors[early]
            indices = size + early
            size += len(sources)
        limit = ranks.min(initial=limit)

        self.ranks, self.origins, self.parents, self.ancestors = map(
            np.concatenate, zip(*generations, strict=True)
        )
        self._steps = np.repeat(
            np.arange(len(generations), dtype=np.int32),
            [len(gen[0]) for gen in generations],
        )
        self.lanes = self.ranks >> 32
        self.n_rows = buckets.searchsorted(limit >> 32, "right")
        is_emitted = self.ranks < limit
        is_emitted[: self.n_rows] = True
        self.early = np.flatnonzero(is_emitted[len(block) :]) + len(block)
        self.late = np.flatnonzero(
            is_emitted[self.parents[len(block) :]] > is_emitted[len(block) :]
        ) + len(block)

    def in_order(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the emitted suffixes in queue order, and the inverse mapping from index to position."""
        # Within a rank, runs that had advanced furthest before this block sort first, and runs that start here last.
        continues_run = self.lanes[self.early] == self.lanes[self.origins[self.early]]
        ranks = self.ranks[self.early]
        tiebreaks = np.where(continues_run, self._steps[self.early], len(self.lanes))
        order = np.lexsort((tiebreaks, ranks))
        early = self.early[order]
        groups = (
            np.cumsum(run_start_mask(ranks[order]) | run_start_mask(tiebreaks[order]))
            << 32
        )
        indices = np.append(np.arange(self.n_rows), early)
        inverse_order = np.empty(len(self.lanes), np.int64)
        indices = indices[self.lanes[indices].argsort(kind="stable")]
        inverse_order[indices] = np.arange(len(indices))
        slots = inverse_order[early]
        ancestors = self.ancestors[early]
        while not np.array_equal(
            ordered := early[np.argsort(groups | inverse_order[ancestors])],
            indices[slots],
        ):
            indices[slots], inverse_order[ordered] = ordered, slots
        return indices, inverse_order

    def tuples(
        self, indices: np.ndarray, seq_nums: np.ndarray | int, carried: np.ndarray
    ) -> pa.RecordBatch:
        """Build queue records for the suffixes at the given indices."""
        origins = self.origins[indices]
        steps = self._steps[indices]
        ranks = self.ranks[indices]
        positions, remaining = [
            self._block[name].to_numpy()[origins] - steps
            for name in ("position", "left")
        ]
        keys = ranks & ~_SEQUENCE_NUMBER_MASK | seq_nums
        chains = self._block["chain"].take(origins)
        return pa.record_batch(
            [keys, carried, positions, ranks.astype(np.int32), remaining, chains],
            self._block.schema,
        )


class _LcpTracker:
    """Computes each suffix's LCP with the previous suffix during an induction pass over bytes."""

    def __init__(self, depth: int):
        self._depth = depth
        self._last = 0
        self._last_run = 0
        self._least_since = np.zeros(256, np.int32)

    def settle(
        self,
        buckets: np.ndarray,
        prev_buckets: np.ndarray,
        carried: np.ndarray,
        runs: np.ndarray,
    ) -> np.ndarray:
        # The LCPs of the suffixes that a pass starts from were computed in the opposite direction.
        within_bucket = np.where(
            buckets & 1, _shift_right(self._last, carried), carried
        )
        # Across a symbol's two buckets, one suffix continues with a smaller symbol and the other with a larger one.
        across_buckets = np.minimum(runs, _shift_right(self._last_run, runs)) * (
            buckets >> 1 == prev_buckets >> 1
        )
        self._last, self._last_run = carried[-1], runs[-1]
        return np.minimum(
            np.where(buckets == prev_buckets, within_bucket, across_buckets),
            self._depth,
        )

    def pass_on(
        self, lcp: np.ndarray, sources: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the induced LCPs: one plus the minimum LCP since the last suffix that enqueued the same symbol."""
        padded = np.append(lcp, np.int32(self._depth))
        min_lcp = _shift_right(0, np.minimum.reduceat(padded, sources + 1))
        is_first = run_start_mask(symbols)
        min_lcp[is_first] = np.minimum(
            self._least_since[symbols[is_first]],
            np.minimum.accumulate(lcp)[sources[is_first]],
        )
        min_to_end = np.minimum.accumulate(padded[::-1])[::-1]
        is_last = run_start_mask(symbols[::-1])[::-1]
        np.minimum(self._least_since, min_to_end[0], out=self._least_since)
        self._least_since[symbols[is_last]] = min_to_end[sources[is_last] + 1]
        return min_lcp + 1


def _induce_lcp(
    depth: int, queue: PriorityQueue, direction: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Run an induction pass over bytes, yielding each suffix's LCP with the previous one, capped at ``depth``."""
    tracker = _LcpTracker(depth)
    seq_num = 0
    last_bucket = 2 * _END_SYMBOL - 2
    n_rows = 2**31
    while (block := queue.peek()) is not None:
        block = block.slice(0, 8 * n_rows + 4096)
        keys, carried, positions, runs, remaining = [
            column.to_numpy() for column in block.columns[:5]
        ]
        buckets = keys >> 32
        chains = block["chain"]
        sources = remaining.nonzero()[0]
        chain_symbols, ends = _chain_ends(block, np.dtype(np.uint8))
        symbols = chain_symbols[ends[sources] - 1]
        targets = symbols * np.int64(2 * direction)
        inducible = targets >= buckets[sources]
        sources = sources[inducible]
        symbols = symbols[inducible]
        targets = targets[inducible]

        # Truncate the block where a newly induced suffix would sort ahead of the remaining rows.
        n_rows = buckets.searchsorted(targets.min(initial=buckets[-1]), "right")
        order = (symbols if direction == _UPWARD else ~symbols)[
            : sources.searchsorted(n_rows)
        ].argsort(kind="stable")
        sources = sources[order]
        symbols = symbols[order]
        targets = targets[order]
        buckets = buckets[:n_rows]
        lcp = tracker.settle(
            buckets, _shift_right(last_bucket, buckets), carried[:n_rows], runs[:n_rows]
        )
        induced_lcp = tracker.pass_on(lcp, sources, symbols)
        queue.drop(n_rows)
        if len(sources):
            keys = targets << 32 | np.arange(seq_num, seq_num + len(sources))
            runs = runs[sources] * (targets == buckets[sources]) + 1
            columns = [
                keys,
                induced_lcp,
                positions[sources] - 1,
                runs,
                remaining[sources] - 1,
                chains.take(sources),
            ]
            queue.push(pa.record_batch(columns, block.schema))
        seq_num = seq_num + len(sources)
        last_bucket = buckets[-1]
        yield block.slice(0, n_rows), lcp


def _chain_ends(
    block: pa.RecordBatch, symbol_type: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return the block's flattened chain symbols and, for each suffix, the end offset of those that precede it."""
    chains = block["chain"]
    starts = (
        np.frombuffer(chains.buffers()[1], np.int32, len(chains), 4 * chains.offset)
        // symbol_type.itemsize
    )
    return (
        np.frombuffer(chains.buffers()[2], symbol_type),
        starts + block["left"].to_numpy(),
    )


def _find_seeds(
    symbols: np.ndarray, offset: int, lookahead: int, is_last: bool
) -> pa.RecordBatch:
    """Return the seeds detectable in a chunk that starts at a seed, each with its first ``lookahead`` symbols."""
    starts = np.flatnonzero(run_start_mask(symbols))
    run_symbols = symbols[starts]
    minima = (
        np.flatnonzero(
            (run_symbols[1:-1] < run_symbols[:-2])
            & (run_symbols[1:-1] < run_symbols[2:])
        )
        + 1
    )
    if not is_last:
        minima = minima[starts[minima] + lookahead <= len(symbols)]
    positions = starts[minima]
    heads = run_symbols[minima].astype(np.int32)
    runs = starts[minima + 1] - starts[minima]
    if is_last:
        positions = np.append(positions, len(symbols))
        heads = np.append(heads, _END_SYMBOL)
        runs = np.append(runs, 0)
    seeds = {
        "symbol": heads.astype(np.int32),
        "position": (positions + offset).astype(np.int32),
        "run": runs.astype(np.int32),
        "left": np.diff(positions, prepend=0).astype(np.int32),
        "chain": pack_binary(symbols, np.append(0, positions)),
    }
    if lookahead:
        prefixes = sliding_window_view(np.pad(symbols, (0, lookahead)), lookahead)[
            positions
        ].ravel()
        seeds["prefix"] = pa.Array.from_buffers(
            pa.binary(lookahead), len(positions), [None, pa.py_buffer(prefixes)]
        )
    return pa.record_batch(seeds)


def _deduplicate_lms_substrings(
    seeds: pa.RecordBatch,
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Dictionary-encode the LMS substring ending at each seed. Return the codes and the first seed of each code."""
    keys = (
        seeds["chain"].dictionary_encode().indices.to_numpy() * np.int64(2**32)
        + seeds["symbol"].to_numpy()
    )
    codes = pa.array(keys).dictionary_encode().indices.to_numpy()
    return codes, seeds.filter(run_start_mask(np.maximum.accumulate(codes)))


def _make_block_reader(blocks: Iterator[np.ndarray]) -> Callable[[int], np.ndarray]:
    """Return a function that reads the next ``count`` values from the blocks."""
    buffer = []

    def read(count: int) -> np.ndarray:
        while sum(map(len, buffer)) < count:
            buffer.append(next(blocks))
        values, remainder = np.split(np.concatenate(buffer), [count])
        buffer[:] = [remainder]
        return values

    return read


def _build_seed_records(
    seeds: pa.RecordBatch, seq_nums: np.ndarray, carried: np.ndarray
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": (seeds["symbol"].to_numpy() * np.int64(2) + 1) << 32 | seq_nums,
            "carried": carried.astype(np.int32),
            **{name: seeds[name] for name in ("position", "run", "left", "chain")},
        }
    )


def _to_byte_matrix(column: pa.FixedSizeBinaryArray) -> np.ndarray:
    width = column.type.byte_width
    return np.frombuffer(
        column.buffers()[1], np.uint8, len(column) * width, column.offset * width
    ).reshape(-1, width)


def _shift_right(first: int, values: np.ndarray) -> np.ndarray:
    """Shift ``values`` right by one, filling the first element with ``first``."""
    shifted = np.empty_like(values)
    shifted[:1], shifted[1:] = first, values[:-1]
    return shifted
