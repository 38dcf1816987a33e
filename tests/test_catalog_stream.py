"""Tests for reading the streaming catalog from its stored blocks, using synthetic credits."""

import pyarrow.parquet as pq
import pytest

from screenlens.catalog.works import WORK_KEY
from screenlens.plans.streams_sql import MAINTAINED_CATALOG_SQL
from screenlens.streaming.catalog import BLOCK_BITS, TitleCatalog
from tests.support.compare import assert_same_rows
from tests.support.plans import executed_plan_nodes, count_shuffled_rows
from tests.support.tables import arrow_table


def make_credit_row(block, offset, title, person, role="Guest"):
    return (
        (block << BLOCK_BITS) + offset,
        None,
        f"{block}%",
        title,
        role,
        "-",
        "2019, 2017",
        person,
    )


INITIAL_CREDITS = [
    *(make_credit_row(1 + n % 20, n, "Talk", f"Person {n}") for n in range(200)),
    *(
        make_credit_row(1 + n % 7, 200 + n, f"Film {n % 30}", f"Person {n}")
        for n in range(90)
    ),
    make_credit_row(30, 0, "Talk", "Late"),
    make_credit_row(31, 0, "Film 0", "Late"),
    make_credit_row(32, 0, None, None, None),
    make_credit_row(33, 0, "", ""),
]

# These late-arriving rows empty some blocks, add to others, and duplicate credits that are already stored.
LATE_CREDITS = [
    make_credit_row(0, 0, "Talk", "Late", "Host"),
    make_credit_row(0, 1, "Film 0", "Late", None),
    make_credit_row(1, 500, "Talk", None),
    make_credit_row(1, 501, "Film 0", ""),
    make_credit_row(1, 501, "Film 0", ""),
    make_credit_row(40, 0, "Talk", "Person 0"),
]


@pytest.fixture(scope="module")
def stream(spark, tmp_path_factory):
    input_dir = tmp_path_factory.mktemp("inbox")
    job = TitleCatalog(spark, str(tmp_path_factory.mktemp("catalog")))
    for batch_id, credits in enumerate([INITIAL_CREDITS, LATE_CREDITS]):
        pq.write_table(
            arrow_table("credits", credits), input_dir / f"{batch_id}.parquet"
        )
        job.start(str(input_dir)).awaitTermination()
    return job


def test_blocks_without_hot_keys_are_shuffled_once(stream):
    assert (
        count_shuffled_rows(stream.result())
        == stream.spark.read.parquet(f"{stream.folder}/works/*").count()
    )


def test_hot_key_is_preaggregated_to_one_row_before_final_shuffle(stream):
    shuffles = [
        node
        for node in executed_plan_nodes(stream.result(heavy_rows=64))
        if node.nodeName() == "Exchange"
    ]
    work_key_shuffles = [
        node
        for node in shuffles
        if node.outputPartitioning().expressions().size() == len(WORK_KEY)
    ]
    n_shuffled = sum(
        node.metrics().apply("shuffleRecordsWritten").value()
        for node in work_key_shuffles
    )
    blocks_df = stream.spark.read.parquet(f"{stream.folder}/works/*")
    assert n_shuffled == blocks_df.filter("title != 'Talk'").count() + 1


@pytest.mark.parametrize("heavy_rows", [1, 64, 100_000])
def test_hot_key_threshold_does_not_change_catalog(stream, built, heavy_rows):
    expected = built.query(
        MAINTAINED_CATALOG_SQL,
        credits=INITIAL_CREDITS + LATE_CREDITS[:4] + LATE_CREDITS[5:],
    ).to_pylist()
    assert_same_rows(stream.result(heavy_rows), expected)


def test_empty_stream_returns_empty_catalog(spark, tmp_path):
    assert TitleCatalog(spark, str(tmp_path)).result().isEmpty()
