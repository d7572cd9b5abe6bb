"""Split files into byte ranges that can be transferred in parallel."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from stocktake.cluster.shared import materialize
from stocktake.cluster.skew import join_lookup, with_running_totals
from stocktake.functions import parts
from stocktake.functions.basics import div
from stocktake.operators.inventory import Side, files

UPLOAD_PART_BYTES = 96 * parts.MIB
DOWNLOAD_CHUNK_BYTES = 32 * parts.MIB

# Ranges are exploded in blocks of this many, so that array length does not grow with file size.
_BLOCK_SIZE = 65_536


def split_into_ranges(objects: DataFrame, range_bytes: Column) -> DataFrame:
    """Explode each row into ranges of ``range_bytes`` covering its ``size``, with their ``number`` and bounds."""
    with_counts = objects.withColumn("step", range_bytes).withColumn(
        "n_ranges", parts.count_parts("size", "step")
    )
    return (
        with_counts.filter("n_ranges > 0")
        .withColumn("block", expr(f"explode(sequence(1L, n_ranges, {_BLOCK_SIZE}))"))
        .withColumn(
            "number",
            expr(
                f"explode(sequence(block, least(block + {_BLOCK_SIZE - 1}, n_ranges)))"
            ),
        )
        .withColumns(parts.byte_range("number", "size", "step"))
        .drop("step", "n_ranges", "block")
    )


def plan_upload_parts(
    inventory: DataFrame, src: str, part_bytes: int = UPLOAD_PART_BYTES
) -> DataFrame:
    """Return the named upload parts of every file in ``src``. The part size grows to stay within the part limit."""
    effective_part_bytes = parts.part_bytes("size", _require_positive(part_bytes))
    return split_into_ranges(
        _select_side_files(inventory, src), effective_part_bytes
    ).select(
        "entry_id",
        col("number").cast("int").alias("part_number"),
        "range_start",
        "range_end",
        parts.part_name("number").alias("part_name"),
    )


def plan_download_ranges(
    inventory: DataFrame, src: str, chunk_bytes: int = DOWNLOAD_CHUNK_BYTES
) -> DataFrame:
    """Return the range requests that download every file in ``src``, with the fraction completed after each."""
    return split_into_ranges(
        _select_side_files(inventory, src), lit(_require_positive(chunk_bytes))
    ).select(
        "entry_id",
        col("number").alias("chunk_number"),
        "range_start",
        "range_end",
        parts.range_header().alias("range_header"),
        expr("range_end / size as fraction_done"),
    )


def _select_side_files(inventory: DataFrame, side: str) -> DataFrame:
    return files(inventory.filter(Side.parse(side).holds()), "entry_id", "size")


def _require_positive(n_bytes: int) -> int:
    if n_bytes <= 0:
        raise ValueError(f"A range must have at least one byte, not {n_bytes}")
    return n_bytes


def with_merged_spans(slices: DataFrame, file_keys: Sequence[str]) -> DataFrame:
    """Add the ``span_start`` and ``span_end`` of each (start, end) slice's merged interval, null for an empty slice.

    Overlapping or adjacent slices with the same ``file_keys`` are merged transitively, using a sweep line: a span
    continues while any slice is open. The running count is computed in blocks, so a file can have any number of slices.
    """
    endpoints_expr = "inline(array(struct(start as position, 1L as step), struct(end as position, -1L as step)))"
    endpoints = slices.filter("start < end").selectExpr(*file_keys, endpoints_expr)
    endpoints = endpoints.groupBy(*file_keys, "position").agg(
        F.sum("step").alias("step")
    )
    block = div("position", parts.MIB)
    open_counts = with_running_totals(
        endpoints.withColumn("n_open", col("step")),
        file_keys,
        "position",
        block,
        ["n_open"],
    )
    start_flags = materialize(
        open_counts.selectExpr(
            *file_keys, "position", "bigint(n_open = step) as stretch"
        )
    )
    with_span_ids = materialize(
        with_running_totals(start_flags, file_keys, "position", block, ["stretch"])
    )
    spans = with_span_ids.groupBy(*file_keys, "stretch").agg(
        F.min("position").alias("span_start"), F.max("position").alias("span_end")
    )
    spans_by_endpoint = join_lookup(with_span_ids, spans, [*file_keys, "stretch"]).drop(
        "stretch"
    )
    keyed_slices = slices.withColumn("position", expr("if(start < end, start, null)"))
    return join_lookup(
        keyed_slices, spans_by_endpoint, [*file_keys, "position"], "left"
    ).drop("position")
