"""FIFO and priority queues of Arrow rows that spill to disk when they exceed their memory budget."""

import uuid
from collections import deque
from collections.abc import Iterable, Iterator
from contextlib import suppress

import numpy as np
import pyarrow as pa

from stocktake.transfer.folders import Files

# Maximum number of spill files a queue reads at once, buffering one page from each.
_MERGE_FAN_IN = 32


class SpillSpace:
    """A per-task spill directory under ``parent``, created on first use and deleted when the ``with`` block exits.

    Each queue buffers about ``memory_bytes`` before spilling. Files are only written and read sequentially, so any
    file system supported by Arrow works.
    """

    def __init__(self, parent: str, memory_bytes: int):
        self.memory_bytes = memory_bytes
        self.n_files = 0
        self._file_system = None
        self._folder = f"{parent.rstrip('/')}/spill-{uuid.uuid4().hex}"

    def __enter__(self) -> "SpillSpace":
        return self

    def __exit__(self, *_) -> None:
        if self.n_files:
            with suppress(OSError):
                self._file_system.delete_dir(self._folder)

    def park(
        self, batches: Iterable[pa.RecordBatch], schema: pa.Schema
    ) -> Iterator[pa.RecordBatch]:
        """Eagerly write the batches to a spill file, and return a single-use iterator that reads them back."""
        if not self.n_files:
            self._file_system, self._folder = Files().resolve(self._folder)
            self._file_system.create_dir(self._folder)
        self.n_files += 1
        path = f"{self._folder}/{self.n_files}.arrows"
        with self._file_system.open_output_stream(path) as sink:
            options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
            with pa.ipc.new_stream(sink, schema, options=options) as writer:
                for batch in batches:
                    writer.write_batch(batch)
        return self._read(path)

    def _read(self, path: str) -> Iterator[pa.RecordBatch]:
        with self._file_system.open_input_stream(path) as source:
            yield from pa.ipc.open_stream(
                source, options=pa.ipc.IpcReadOptions(use_threads=False)
            )
        self._file_system.delete_file(path)


class FifoSpillQueue:
    """A spillable queue of record batches that are appended and then read once, in insertion order."""

    def __init__(self, spill_space: SpillSpace):
        self._space = spill_space
        self._parked = []
        self._held = deque()
        self._held_bytes = 0

    def append(self, batch: pa.RecordBatch) -> None:
        """Append a batch, spilling the buffer if it exceeds the memory budget."""
        self._held.append(batch)
        self._held_bytes += batch.get_total_buffer_size()
        if self._held_bytes > self._space.memory_bytes:
            self._parked.append(self._space.park(self._held, batch.schema))
            self._held, self._held_bytes = deque(), 0

    def __iter__(self) -> Iterator[pa.RecordBatch]:
        for spilled_batches in self._parked:
            yield from spilled_batches
        while self._held:
            yield self._held.popleft()


class PriorityQueue:
    """A spillable min-priority queue of rows, keyed by the first column, which must hold distinct 64-bit integers.

    Roughly the smallest ``batch_size`` rows are kept in a sorted front buffer. The rest are stored in sorted runs,
    which are merged into a spill file when they exceed the memory budget.
    """

    def __init__(self, spill_space: SpillSpace, batch_size: int):
        self._space = spill_space
        self._block_rows = batch_size
        self._front: pa.RecordBatch | None = None
        self._inbox: list[pa.RecordBatch] = []
        self._runs: list[_SortedRun] = []

    def push(self, batch: pa.RecordBatch) -> None:
        """Add a batch of rows, which need not be sorted."""
        if self._front is not None and len(self._front) and len(batch):
            batch = _merge_sorted_blocks([batch])
            n_front = _keys(batch).searchsorted(_keys(self._front)[-1])
            if n_front:
                self._front, batch = _merge_sorted_blocks(
                    [self._front, batch.slice(0, n_front)]
                ), batch.slice(n_front)
        if len(batch):
            self._inbox.append(batch)
            if sum(map(len, self._inbox)) >= self._block_rows:
                self._close_run()

    def peek(self) -> pa.RecordBatch | None:
        """Return a sorted batch of the smallest rows without removing them, or None if the queue is empty."""
        if self._front is None or not len(self._front):
            self._close_run()
            self._front = _pop_smallest(self._runs, self._block_rows)
        return self._front

    def drop(self, n_rows: int) -> None:
        """Remove the first ``n_rows`` rows of the batch just returned by :meth:`peek`."""
        self._front = self._front.slice(n_rows)

    def drain(self) -> Iterator[pa.RecordBatch]:
        """Remove and yield all rows in key order."""
        while (batch := self.peek()) is not None:
            self.drop(len(batch))
            yield batch

    def _close_run(self) -> None:
        if self._inbox:
            self._runs.append(
                _SortedRun(iter([_merge_sorted_blocks(self._inbox)]), on_disk=False)
            )
            self._inbox = []
        if (
            sum(run.page_bytes for run in self._runs if not run.on_disk)
            > self._space.memory_bytes
        ):
            self._merge_to_disk(on_disk=False)
            if len(self._runs) > _MERGE_FAN_IN:
                self._merge_to_disk(on_disk=True)

    def _merge_to_disk(self, on_disk: bool) -> None:
        runs_to_merge = [run for run in self._runs if run.on_disk == on_disk]
        self._runs = [run for run in self._runs if run.on_disk != on_disk]

        def iter_merged_pages() -> Iterator[pa.RecordBatch]:
            while runs_to_merge:
                yield _pop_smallest(runs_to_merge, self._block_rows)

        self._runs.append(
            _SortedRun(
                self._space.park(iter_merged_pages(), runs_to_merge[0].page.schema),
                on_disk=True,
            )
        )


class _SortedRun:
    """A sorted run of rows, with one page loaded in memory at a time."""

    def __init__(self, pages: Iterator[pa.RecordBatch], on_disk: bool):
        self._pages, self.on_disk = pages, on_disk
        self._turn_page()

    def take_through(self, max_key: int) -> pa.RecordBatch:
        n_rows = self.keys.searchsorted(max_key, "right")
        head, self.page, self.keys = (
            self.page.slice(0, n_rows),
            self.page.slice(n_rows),
            self.keys[n_rows:],
        )
        if not len(self.keys):
            self._turn_page()
        return head

    def _turn_page(self) -> None:
        self.page = next(self._pages, None)
        if self.page is not None:
            self.keys, self.page_bytes = (
                _keys(self.page),
                self.page.get_total_buffer_size(),
            )


def _keys(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).to_numpy()


def _merge_sorted_blocks(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    batch = pa.concat_batches(batches) if len(batches) > 1 else batches[0]
    keys = _keys(batch)
    n_descents = np.count_nonzero(keys[1:] < keys[:-1])
    # Stable sort is fast at merging a few presorted runs, but slower than the default on unordered rows.
    return (
        batch.take(keys.argsort(stable=n_descents <= 4 * _MERGE_FAN_IN))
        if n_descents
        else batch
    )


def _pop_smallest(runs: list[_SortedRun], n_rows: int) -> pa.RecordBatch | None:
    """Pop roughly the ``n_rows`` smallest rows across ``runs``, removing exhausted runs from the list in place."""
    if not runs:
        return None
    stride = n_rows // _MERGE_FAN_IN + 1
    sampled_keys = np.sort(
        np.concatenate([run.keys[stride - 1 : n_rows : stride] for run in runs])
    )
    # Stop at the end of each spilled run's current page: its next page may hold smaller keys than the other runs.
    upper_bounds = [run.keys[-1] for run in runs if run.on_disk] + sampled_keys[
        n_rows // stride - 1 :
    ][:1].tolist()
    max_key = min(upper_bounds, default=np.iinfo(np.int64).max)
    batches = [run.take_through(max_key) for run in runs if run.keys[0] <= max_key]
    runs[:] = [run for run in runs if run.page is not None]
    return _merge_sorted_blocks(batches)
