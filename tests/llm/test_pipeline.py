"""End-to-end pipeline tests on a small corpus. The insults, benchmark question and password are synthetic."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from screenlens.llm.selection import deduplicate_kept_documents
from screenlens.session import BATCH_BYTES_SETTING
from tests.llm.documents import (
    make_benchmark_df,
    make_docs_df,
    make_labels_df,
    edge_case_rows,
    prose,
)
from tests.support.compare import collect_rows

QUESTION = prose(30, 1000)
CLEAN = [(number, prose(60, 100 + number)) for number in range(90)]
TOXIC = [
    (n, f"{prose(20, 100 + n)} ba blockhead. {prose(20, 500 + n)} blockhead.")
    for n in range(90, 120)
]
DUPLICATES = [(200, CLEAN[0][1]), (201, CLEAN[1][1] + " One more.")]
CONTAMINATED = (300, f"{prose(50, 300)} {QUESTION}")
SECRET = (400, f"{prose(50, 400)} password=hunter22 here")


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("corpus")
    labels = make_labels_df(spark, {row[0]: int(row in TOXIC) for row in CLEAN + TOXIC})
    make_docs_df(
        spark, [*CLEAN, *TOXIC, *DUPLICATES, CONTAMINATED, SECRET, *edge_case_rows()]
    ).write.parquet(f"{folder}/documents.parquet")
    labels.withColumnRenamed("label", "toxic").write.parquet(f"{folder}/labels.parquet")
    make_benchmark_df(spark, [QUESTION]).write.parquet(f"{folder}/benchmark.parquet")
    return str(folder)


def test_each_stage_drops_only_expected_documents(spark, folder, tmp_path):
    docs = input_docs = spark.read.parquet(f"{folder}/documents.parquet")
    expected_ids = Counter(row["doc_id"] for row in collect_rows(docs))
    dropped_ids_by_stage = [
        [doc_id for doc_id, _ in TOXIC],
        [200, 201, 9010, -5],
        [300],
        [],
    ]
    for (name, stage), dropped_ids in zip(
        corpus_pipeline.STAGES[:-1], dropped_ids_by_stage, strict=True
    ):
        stage(spark, docs, folder).write.parquet(f"{tmp_path}/{name}")
        docs, expected_ids = spark.read.parquet(
            f"{tmp_path}/{name}"
        ), expected_ids - Counter(dropped_ids)
        assert (
            docs.schema == input_docs.schema
            and Counter(row["doc_id"] for row in collect_rows(docs)) == expected_ids
        )

    input_rows = collect_rows(input_docs)
    (redacted,) = (row for row in collect_rows(docs) if row not in input_rows)
    assert redacted["text"].endswith(" [REDACTED] here") and redacted["n_chars"] == len(
        redacted["text"]
    )
    pieces = collect_rows(corpus_pipeline.STAGES[-1][1](spark, docs, folder))
    assert Counter(row["doc_id"] for row in pieces if row["start"] == 0) == expected_ids


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_large_partition_is_sent_to_python_in_small_batches(
    spark, folder, tmp_path, batch_bytes, name
):
    rows = [(number, f"{prose(200, number)} " * 80) for number in range(70)]
    skewed_docs = make_docs_df(spark, rows).repartition(
        spark.sparkContext.defaultParallelism, "source"
    )
    dict(corpus_pipeline.STAGES)[name](spark, skewed_docs, folder).write.parquet(
        f"{tmp_path}/result"
    )
    assert sum(batch_bytes("in")) > sum(len(text) for _, text in rows) > 5 << 20
    assert max(batch_bytes("in")) < 3 << 20
    assert spark.conf.get(BATCH_BYTES_SETTING, None) is None


def test_parquet_row_group_size_is_bounded_for_mixed_length_pieces(
    spark, folder, tmp_path, settings
):
    settings({"spark.sql.shuffle.partitions": "1"})
    docs = make_docs_df(
        spark,
        [(number, "word " * (2000 if number % 2 else 1)) for number in range(1200)],
    )
    corpus_pipeline.pack(spark, docs, folder).write.option(
        "parquet.block.size", 1 << 18
    ).parquet(f"{tmp_path}/pieces")
    (file,) = map(pq.ParquetFile, tmp_path.glob("pieces/*.parquet"))
    row_group_sizes = [
        file.read_row_group(group)["ids"].nbytes for group in range(file.num_row_groups)
    ]
    assert sum(row_group_sizes) > 4 << 20
    assert max(row_group_sizes) < 1 << 20


def test_deduplication_keeps_min_text_per_doc_id(spark):
    docs = make_docs_df(spark, [(1, "b"), (1, "a"), (1, "c"), (2, "d")])
    deduplicated_docs = deduplicate_kept_documents(
        docs, docs.selectExpr("doc_id", "true AS kept")
    )
    assert sorted(deduplicated_docs.select("doc_id", "text").collect()) == [
        (1, "a"),
        (2, "d"),
    ]


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    make_docs_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_labels_df(spark, {}).write.parquet(f"{tmp_path}/labels.parquet")
    make_benchmark_df(spark, []).write.parquet(f"{tmp_path}/benchmark.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
