"""Tests for the predefined queries and the corpus pipeline, run against data directories."""

import hashlib
import random
import shutil
import zlib
from math import sqrt

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from stocktake.llm import queries
from tests.llm.corpora import frame, in_order, make_random_text

RNG = random.Random(1)
ESSAY = make_random_text(RNG, 300, 40)
QUESTION = "what is the name of the longest river on the moon"

# "zarg" is a synthetic toxic word.
LABELLED_DOCUMENTS = [
    (100 + i, make_random_text(RNG, 40, 40) + " zarg" * (i % 4 == 0))
    for i in range(120)
]
DOCUMENTS = [
    (1, f"{ESSAY}\nAll rights reserved"),
    (2, f"{ESSAY}\nAll rights reserved"),
    (3, f"{ESSAY} and a coda"),
    (4, "See the MIT License or the Apache License\nAll rights reserved"),
    (5, f"Quiz: {QUESTION.upper()}?"),
    (6, None),
    *LABELLED_DOCUMENTS,
]


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    tables = {
        "documents": [
            {"doc_id": doc_id, "text": text, "n_chars": len(text or "")}
            for doc_id, text in DOCUMENTS
        ],
        "labels": [
            {"doc_id": doc_id, "toxic": int("zarg" in text)}
            for doc_id, text in LABELLED_DOCUMENTS
        ],
        "benchmark": [
            {"item_id": 9, "text": QUESTION},
            {"item_id": 10, "text": "on the moon"},
        ],
    }
    path = tmp_path_factory.mktemp("corpus")
    for name, rows in tables.items():
        pq.write_table(pa.Table.from_pylist(rows), path / f"{name}.parquet")
    return str(path)


def collect_by_id(df):
    return {row[0]: row[1:] for row in df.collect()}


def test_pipeline_applies_every_stage(spark, folder):
    decoded = dict(
        corpus_pipeline.run(spark, folder).select("doc_id", "decoded").collect()
    )
    assert decoded.keys() == {1, 4, 6} | {
        doc_id for doc_id, text in LABELLED_DOCUMENTS if "zarg" not in text
    }
    assert (
        decoded[1].endswith("reserved</w>")
        and decoded[4].endswith("license</w>")
        and decoded[6] == ""
    )


def test_filter_stages_preserve_edge_case_rows_and_schema(spark, folder):
    docs_df = frame(
        spark, [(None, None), (None, "no id"), (1, ""), (1, "one id"), (1, "two texts")]
    )
    for _, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = stage(spark, docs_df, folder)
        assert (filtered_df.dtypes, in_order(filtered_df.collect())) == (
            docs_df.dtypes,
            in_order(docs_df.collect()),
        )
    encoded = (
        corpus_pipeline.tokenize(spark, docs_df, folder)
        .select("doc_id", "n_tokens")
        .collect()
    )
    assert in_order(encoded) == in_order([(None, 0), (None, 2), (1, 0), (1, 2), (1, 2)])


def copy_with_replaced_tables(source_dir, target_dir, **tables):
    """Copy a data directory, overwrite the given tables in the copy, and return its path."""
    shutil.copytree(source_dir, target_dir, dirs_exist_ok=True)
    for name, table in tables.items():
        pq.write_table(table, target_dir / f"{name}.parquet")
    return str(target_dir)


def test_pipeline_handles_empty_input(spark, folder, tmp_path):
    empty_table = pq.read_table(f"{folder}/documents.parquet").slice(0, 0)
    assert (
        corpus_pipeline.run(
            spark, copy_with_replaced_tables(folder, tmp_path, documents=empty_table)
        ).collect()
        == []
    )


def test_pipeline_preserves_long_text_and_deduplicates_rows(spark, folder, tmp_path):
    documents = pa.table(
        {"doc_id": [1, 2, 2, 2], "text": ["long " * 200_000, *["three times over"] * 3]}
    )
    encoded_df = corpus_pipeline.run(
        spark, copy_with_replaced_tables(folder, tmp_path, documents=documents)
    )
    assert in_order(encoded_df.select("doc_id", "n_tokens").collect()) == [
        (1, 200_000),
        (2, 3),
    ]


def test_line_dedup_and_near_duplicate_queries(spark, folder):
    deduped = collect_by_id(queries.line_dedup(spark, folder))
    assert (deduped[2][:2], deduped[4][:2]) == (
        ("", 2),
        ("See the MIT License or the Apache License", 1),
    )
    classes = collect_by_id(queries.minhash_near_duplicates(spark, folder))
    assert [classes[doc_id] for doc_id in (1, 2, 3, 4)] == [
        (1, 3, True),
        (1, 3, False),
        (1, 3, False),
        (4, 1, True),
    ]


def test_embedding_near_duplicates_at_similarity_threshold_boundary(
    spark, folder, tmp_path
):
    above, below = 0.93 + 1e-12, 0.93 - 1e-12
    vectors = [[1.0, 0.0], [above, sqrt(1 - above**2)], [below, -sqrt(1 - below**2)]]
    embeddings = pa.table(
        {"vec_id": [1, 2, 3], "embedding": vectors, "label": [0, 0, 0]}
    )
    actual = collect_by_id(
        queries.embedding_near_duplicates(
            spark, copy_with_replaced_tables(folder, tmp_path, embeddings=embeddings)
        )
    )
    assert [actual[vec_id][:3] for vec_id in (1, 2, 3)] == [
        (1, 1, True),
        (1, 1, False),
        (0, 3, True),
    ]


def test_held_out_labels_do_not_leak_into_toxicity_scores(spark, folder, tmp_path):
    flipped_labels = [
        {
            "doc_id": doc_id,
            "toxic": int(
                ("zarg" in text) != (zlib.crc32(str(doc_id).encode()) % 3 == 1)
            ),
        }
        for doc_id, text in LABELLED_DOCUMENTS
    ]
    flipped_dir = copy_with_replaced_tables(
        folder, tmp_path, labels=pa.Table.from_pylist(flipped_labels)
    )
    assert collect_by_id(queries.toxicity_scores(spark, flipped_dir)) == collect_by_id(
        queries.toxicity_scores(spark, folder)
    )


def test_dedup_queries_return_digests_of_retained_text(spark, folder):
    n_bytes = len(ESSAY.encode())
    assert collect_by_id(queries.suffix_array_dedup(spark, folder))[3] == (
        n_bytes + 11,
        n_bytes,
        1,
        sha256(" and a coda"),
    )
    assert collect_by_id(queries.substring_dedup(spark, folder))[3] == (
        303,
        300,
        sha256("and a coda"),
    )


def test_license_and_contamination_summaries(spark, folder):
    licenses = collect_by_id(queries.license_scan(spark, folder))
    hits = collect_by_id(queries.benchmark_contamination(spark, folder))
    assert licenses[4][:6] == (11, 2, 2, 6, "apache,mit", "apache,mit")
    assert licenses[6] == (0, 0, None, None, "", "", 0.0)
    assert (hits[5], hits[6]) == (
        (12, 11, 2, sha256("10,9"), True),
        (0, 0, 0, sha256(""), False),
    )


def test_bpe_digests_match_reference_tokenizer(spark, folder, tokenizer_dir):
    tokenizer = Tokenizer.from_file(str(tokenizer_dir / queries.TOKENIZER_FILE))
    ids = tokenizer.encode(DOCUMENTS[0][1], add_special_tokens=False).ids
    encoded = collect_by_id(queries.bpe_round_trip(spark, folder))
    assert encoded[1] == (
        len(ids),
        sha256(" ".join(map(str, ids))),
        sha256(tokenizer.decode(ids)),
    )
    assert encoded[6] == (0, sha256(""), sha256(""))


def test_toxicity_precision_and_recall_on_held_out_sample_documents(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    scored = (
        queries.toxicity_scores(spark, data_dir)
        .join(queries.load(spark, data_dir, "labels"), "doc_id")
        .toPandas()
    )
    assert list(scored.held_out) == [
        zlib.crc32(str(doc_id).encode()) % 3 == 1 for doc_id in scored.doc_id
    ]
    held_out = scored[scored.held_out]
    assert held_out.toxic[held_out.predicted == 1].mean() > 0.95
    assert held_out.predicted[held_out.toxic == 1].mean() > 0.85
