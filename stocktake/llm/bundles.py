"""Hash-partition a corpus into bundles of a few megabytes, cogroup them with messages, and report the spans found."""

from collections.abc import Callable
from functools import partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
    zeroifnull,
)

from stocktake.cluster.skew import join_lookup
from stocktake.llm.arrays import TextBuffer, merge_spans
from stocktake.llm.corpus import standardize_documents, get_shuffle_partitions

SPAN_SCHEMA = "bundle int, start bigint, end bigint"

_ROW_OVERHEAD_BYTES = 64
_DOCUMENT_KEY = ["doc_id", "variant"]


class PartitionLayout(NamedTuple):
    """Partitioning settings, which never affect results. An anchor with more than ``crowd`` occurrences is a hot key."""

    bundle_bytes: int = 4 * 1024**2
    bundles_per_shard: int = 3
    crowd: int = 500


class Bundle:
    """The documents of one bundle, sorted deterministically so that buffer positions match across stages and retries."""

    def __init__(self, rows: pa.Table):
        self.number = rows["bundle"][0].as_py()
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.texts = TextBuffer(self.rows["text"])
        # Documents with a null id sort last and are excluded from matching.
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()


class BundledCorpus:
    """A corpus (doc_id, variant, text) of ``n_bytes`` bytes, hash-partitioned into bundles by document key."""

    def __init__(self, texts_df: DataFrame, n_bytes: int, layout: PartitionLayout):
        n_shards = ceil(n_bytes / layout.bundle_bytes / layout.bundles_per_shard)
        self.layout, self.n_buckets = layout, 2 * n_shards
        self.n_tasks = max(n_shards, get_shuffle_partitions(texts_df.sparkSession))
        self._texts, self._count = texts_df, self.n_tasks * ceil(
            n_bytes / layout.bundle_bytes / self.n_tasks
        )

    def by(self, key: str, rows: DataFrame) -> GroupedData:
        """Group ``rows`` by the bundle or bucket id in column ``key``, distributing the ids evenly across tasks."""
        return rows.repartitionById(self.n_tasks, key).groupBy(key)

    def each(self, func: Callable[[Bundle], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every bundle."""
        return self._grouped().applyInArrow(lambda rows: func(Bundle(rows)), schema)

    def deliver(
        self,
        messages_df: DataFrame,
        func: Callable[[Bundle, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the corpus with ``messages_df`` on ``bundle`` and apply ``func`` to each bundle and its messages."""
        cogrouped = self._grouped().cogroup(self.by("bundle", messages_df))
        return cogrouped.applyInArrow(
            lambda rows, messages: func(Bundle(rows), messages), schema
        )

    def _grouped(self) -> GroupedData:
        bundle_id = pmod(xxhash64(*_DOCUMENT_KEY), lit(self._count)).cast("int")
        return self.by(
            "bundle",
            self._texts.select(bundle_id, "*").toDF("bundle", *self._texts.columns),
        )


# Called with a bundle's document ids and texts, and the start and end positions of its merged spans.
SpanReporter = Callable[[pa.ChunkedArray, TextBuffer, np.ndarray, np.ndarray], pa.Table]


def report_spans(
    docs_df: DataFrame,
    find_spans: Callable[[BundledCorpus], DataFrame],
    report: SpanReporter,
    schema: str,
    layout: PartitionLayout,
) -> DataFrame:
    """Apply ``report`` to each bundle of ``docs_df`` with the spans (bundle, start, end) returned by ``find_spans``."""
    texts_df = standardize_documents(docs_df).select(
        "doc_id", "doc.variant", col("text").cast("binary")
    )
    total_size = F.sum(octet_length("text") + _ROW_OVERHEAD_BYTES)
    key_stats_df = texts_df.groupBy(_DOCUMENT_KEY).agg(
        count("*").alias("n_rows"), total_size.alias("size")
    )
    max_rows_per_key, n_bytes = key_stats_df.agg(
        zeroifnull(F.max("n_rows")), F.sum("size")
    ).first()

    def build_report(rows: DataFrame) -> DataFrame:
        corpus = BundledCorpus(rows, n_bytes or 1, layout)
        return corpus.deliver(
            find_spans(corpus),
            partial(_report_bundle, report),
            f"{schema}, variant bigint",
        )

    if max_rows_per_key <= layout.crowd:
        return build_report(texts_df).drop("variant")
    # Rows with the same id and text hash to the same bundle, so deduplicate them to avoid skew and join the results back.
    return join_lookup(
        texts_df.select(_DOCUMENT_KEY), build_report(texts_df.distinct()), _DOCUMENT_KEY
    ).drop("variant")


def _report_bundle(report: SpanReporter, bundle: Bundle, spans: pa.Table) -> pa.Table:
    starts, ends = merge_spans(spans["start"].to_numpy(), spans["end"].to_numpy())
    return report(bundle.rows["doc_id"], bundle.texts, starts, ends).append_column(
        "variant", bundle.rows["variant"]
    )
