"""Tests that prepared copies ingest new source files incrementally and match a full rebuild."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from screenlens.collection.search import SearchIndex, resolve_titles
from screenlens.pages.captures import (
    attach_current_ids,
    attach_pages,
    get_candidate_pages,
    get_current_page_ids,
    fetch_history,
)
from screenlens.pages.store import PageStore
from screenlens.plans import prepared
from screenlens.plans.inputs import read_captures, read_title_index
from screenlens.plans.prepared_sql import (
    ADDRESS_HISTORIES_SQL,
    BEST_HITS_SQL,
    STORED_PAGES_SQL,
)
from screenlens.sources.prepared import get_or_create_prepared_copy
from screenlens.sources.tables import read_table
from tests.support import by_hand
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.plans import sum_scan_metric, count_shuffled_rows
from tests.support.tables import arrow_table


def write_parquet_batch(folder: Path, table_name: str, file_name: str, batch) -> None:
    (folder / f"{table_name}.parquet").mkdir(parents=True, exist_ok=True)
    pq.write_table(batch, folder / f"{table_name}.parquet" / f"{file_name}.parquet")


def split_into_random_batches(table, *fractions: float) -> list:
    """Randomly reorder the rows and split them at the given cumulative fractions."""
    shuffled = table.take(random.Random(5).sample(range(len(table)), len(table)))
    boundaries = [
        0,
        *(int(fraction * len(table)) for fraction in fractions),
        len(table),
    ]
    return [shuffled[start:end] for start, end in zip(boundaries, boundaries[1:])]


def make_search_hits_table(*ranks: int):
    return arrow_table(
        "title_index", [("Harbor", "Cy", rank, f"hit {rank}") for rank in ranks]
    )


def generate_title_pages_df(spark, start: int, end: int):
    columns = [
        "string(id) AS url",
        "200 AS status",
        "'' AS html",
        "'title' AS page_kind",
        "now() AS fetched_at",
    ]
    return spark.range(start, end).selectExpr("id AS page_id", *columns)


def test_out_of_order_incremental_loads_match_full_load(spark, built, tmp_path):
    data_dir = tmp_path / "data 100%"
    prepared_dir = f"{tmp_path}/prepared"
    for name in ("people", "titles"):
        write_parquet_batch(data_dir, name, "all", built.arrow(name))
    for name, read_fn in (
        ("captured_pages", read_captures),
        ("title_index", read_title_index),
    ):
        for day, batch in enumerate(
            split_into_random_batches(built.arrow(name), 0.8, 0.88)
        ):
            write_parquet_batch(data_dir, name, f"day [{day}]", batch)
            read_fn(spark, str(data_dir), prepared_dir)
    store = read_captures(spark, str(data_dir), prepared_dir)
    captures_df = read_table(spark, built.folder, "captured_pages")
    assert len(store.parts) == len(store.addresses.layers) == 2
    assert_same_rows(
        get_current_page_ids(store), collect_rows(get_current_page_ids(captures_df))
    )
    for job, sql in [
        (prepared.store_pages, STORED_PAGES_SQL),
        (prepared.index_addresses, ADDRESS_HISTORIES_SQL),
        (prepared.index_titles, BEST_HITS_SQL),
    ]:
        assert_same_rows(
            job(spark, str(data_dir), tmp_path), built.query(sql).to_pylist()
        )
    assert_same_rows(
        prepared.credits_from_store(spark, str(data_dir), tmp_path),
        by_hand.run_profile_pipeline(built)[1],
    )
    assert_same_rows(
        prepared.reviews_from_store(spark, str(data_dir), tmp_path),
        by_hand.run_review_pipeline(built)[0],
    )


def test_incremental_load_reads_only_new_files_and_reuses_only_valid_copies(
    spark, tmp_path
):
    calls = []

    def record_write(df, folder, previous_dir):
        n_files = sum_scan_metric(df, "numFiles")
        calls.append(
            (sorted(row.hit_rank for row in df.collect()), n_files, previous_dir)
        )

    def write_then_fail(df, folder, previous_dir):
        df.write.parquet(f"{folder}/files")
        raise InterruptedError

    def prepare_copy(write_fn):
        return get_or_create_prepared_copy(
            spark, str(tmp_path), "title_index", f"{tmp_path}/prepared", write_fn
        )

    write_parquet_batch(tmp_path, "title_index", "a", make_search_hits_table(1, 2))
    first_copy = prepare_copy(record_write)
    write_parquet_batch(tmp_path, "title_index", "b", make_search_hits_table(3))
    with pytest.raises(InterruptedError):
        prepare_copy(write_then_fail)
    write_parquet_batch(tmp_path, "title_index", "c", make_search_hits_table(4))
    assert prepare_copy(record_write) == prepare_copy(record_write)
    write_parquet_batch(tmp_path, "title_index", "b", make_search_hits_table(5, 6))
    prepare_copy(record_write)
    write_parquet_batch(tmp_path, "title_index", "a", make_search_hits_table(7))
    prepare_copy(record_write)
    assert calls == [
        ([1, 2], 1, None),
        ([3, 4], 2, first_copy),
        ([4, 5, 6], 2, first_copy),
        ([4, 5, 6, 7], 3, None),
    ]


def test_compaction_limits_part_count_and_preserves_previous_versions(spark, tmp_path):
    end_ids = [1000, 1010, 1020, 1020, 1025, 1100]
    previous_dir = None
    for day, (start, end) in enumerate(zip([0, *end_ids], end_ids)):
        PageStore.write(
            generate_title_pages_df(spark, start, end),
            f"{tmp_path}/{day}",
            previous_dir,
        )
        previous_dir = f"{tmp_path}/{day}"
    stores = [PageStore.open(spark, f"{tmp_path}/{day}") for day in range(len(end_ids))]
    part_sizes = [[part.n_pages for part in store.parts] for store in stores]
    assert part_sizes == [
        [1000],
        [1000, 10],
        [1000, 20],
        [1000, 20, 0],
        [1000, 20, 5],
        [1000, 100],
    ]
    assert [
        (store.pages.count(), fetch_history(store).count()) for store in stores
    ] == list(zip(end_ids, end_ids))
    pages_df = get_candidate_pages(
        stores[4], spark.range(3, 1025, 1020).toDF("page_id"), "title"
    )
    assert sum_scan_metric(pages_df, "numFiles", "html") == 2 and sorted(
        row.page_id for row in pages_df.collect()
    ) == [3, 1023]


def test_small_hit_batches_are_written_as_deltas_and_merged_on_read(
    spark, tmp_path, settings
):
    def generate_hits_df(start, end, rank):
        columns = [
            "string(id) AS title",
            "'Cy' AS person",
            f"{rank} AS hit_rank",
            f"'rank {rank}' AS title_url",
        ]
        return spark.range(start, end).selectExpr(*columns)

    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    batches = [
        generate_hits_df(0, 20_000, 5),
        generate_hits_df(0, 10, 1),
        generate_hits_df(5, 15, 9),
        generate_hits_df(19_999, 20_002, 3),
    ]
    for day, batch_df in enumerate(batches):
        SearchIndex.write(
            batch_df, f"{tmp_path}/{day}", f"{tmp_path}/{day - 1}" if day else None
        )
    indexes = [
        SearchIndex.open(spark, f"{tmp_path}/{day}") for day in range(len(batches))
    ]
    layer_sizes = [
        [layer.table.rows.count() for layer in index.table.layers] for index in indexes
    ]
    assert layer_sizes == [[20_000], [20_000, 10], [20_000, 15], [20_000, 15, 3]]
    assert [len(collect_rows(index.best_hits)) for index in indexes] == [
        20_000,
        20_000,
        20_000,
        20_002,
    ]

    expected = {
        "7": "rank 1",
        "12": "rank 5",
        "19999": "rank 3",
        "20001": "rank 3",
        "unknown": None,
    }
    worklist_df = spark.createDataFrame(
        [(title, "Cy") for title in expected], "title STRING, lead_name STRING"
    )
    resolved_df = resolve_titles(worklist_df, indexes[-1], "left").select(
        "title", "title_url"
    )
    assert count_shuffled_rows(resolved_df) < 50 and sorted(
        map(tuple, resolved_df.collect())
    ) == sorted(expected.items())


def test_store_lookup_shuffles_only_worklist_urls(spark, tmp_path, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    PageStore.write(
        captures_df := generate_title_pages_df(spark, 0, 20_000),
        str(tmp_path),
        max_ranges=2,
    )
    store = PageStore.open(spark, str(tmp_path))
    worklist_df = spark.createDataFrame(
        [("7",), ("7",), ("19999",), ("never tried",), (None,)], "url STRING"
    )
    for lookup_fn in (
        attach_pages,
        lambda df, source: attach_current_ids(df, source, "url", "found", "title"),
    ):
        assert_same_rows(
            lookup_fn(worklist_df, store).drop("last_tried_at"),
            collect_rows(lookup_fn(worklist_df, captures_df)),
        )
        assert (
            count_shuffled_rows(lookup_fn(worklist_df, store)) < 30
            and count_shuffled_rows(lookup_fn(worklist_df, captures_df)) >= 20_000
        )
