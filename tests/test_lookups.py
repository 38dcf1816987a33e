"""Check that worklist lookups avoid shuffling HTML, scanning unrelated pages and shuffling the search index."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from screenlens.collection import reviews
from screenlens.collection.search import (
    SearchIndex,
    resolve_titles,
    build_review_worklist,
)
from screenlens.operators.membership import (
    KEYS_PER_WORD,
    MAX_FILTER_WORDS,
    possibly_in,
    surely_not_in,
)
from screenlens.pages.captures import (
    FILTER_WORDS_SETTING,
    get_candidate_pages,
    get_pages_by_id,
)
from screenlens.pages.extraction import extract_raw_fields
from screenlens.pages.store import PageStore
from screenlens.plans import collection, pages, prepared
from screenlens.plans.collection_sql import RESOLVE_TITLES_SQL
from screenlens.plans.inputs import read_captures
from screenlens.sources.prepared import PREPARED_DIR_SETTING
from screenlens.sources.tables import read_table, read_tables
from screenlens.sources.workspace import checkpoint
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.plans import exchanged_columns, sum_scan_metric

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture(params=[MAX_FILTER_WORDS, 64], ids=["by ids", "by filter"])
def either_way(request, spark):
    """Run with both ID and Bloom filter lookups. The test tables are small, so the filter needs a low size limit."""
    spark.conf.set(FILTER_WORDS_SETTING, request.param)
    yield
    spark.conf.unset(FILTER_WORDS_SETTING)


@pytest.fixture
def checkpointed(monkeypatch):
    """Record the intermediate DataFrames checkpointed during collection runs."""
    recorded = []
    for module in ("collection.profiles", "collection.reviews", "pages.captures"):
        monkeypatch.setattr(
            f"screenlens.{module}.checkpoint",
            lambda df: recorded.append(df) or checkpoint(df),
        )
    return recorded


def make_pages_df(spark, ids):
    columns = [
        "string(id) AS url",
        "200 AS status",
        "'' AS html",
        "'title' AS page_kind",
        "now() AS fetched_at",
    ]
    return spark.createDataFrame(
        [(page_id,) for page_id in ids], "id BIGINT"
    ).selectExpr("id AS page_id", *columns)


@pytest.mark.parametrize(
    ("max_words", "most_others"), [(5000 // KEYS_PER_WORD, 950), (1, 95_000)]
)
def test_bloom_filter_has_no_false_negatives_or_duplicates(
    spark, max_words, most_others
):
    df = spark.range(100_000).selectExpr("nullif(id, 0) AS key")
    lookup_keys = spark.range(10_000).selectExpr("int(nullif(id DIV 2 * 20, 0)) AS key")
    accepted, rejected = (
        [
            row.key or 0
            for row in filter_fn(df, lookup_keys, ["key"], max_words).collect()
        ]
        for filter_fn in (possibly_in, surely_not_in)
    )
    assert (
        set(range(0, 100_000, 20)) <= set(accepted)
        and len(accepted) <= 5000 + most_others
    )
    assert sorted(accepted + rejected) == list(range(100_000))


def test_html_is_never_shuffled(spark, built, settings, checkpointed, either_way):
    settings(NO_BROADCAST_CONF)
    assert_same_rows(
        collection.profiles_and_credits(spark, built.folder),
        by_hand.run_profile_pipeline(built)[1],
    )
    assert_same_rows(
        collection.review_dataset(spark, built.folder),
        by_hand.run_review_pipeline(built)[0],
    )
    dfs = [*checkpointed, pages.extract_links(spark, built.folder)]
    assert "html" not in set().union(
        *(columns for df in dfs for columns in exchanged_columns(df))
    )


@pytest.mark.parametrize(("n_wanted", "n_parsed"), [(900, 1000), (200, 200)])
def test_lookup_is_exact_with_saturated_bloom_filter(spark, n_wanted, n_parsed):
    session = spark.newSession()
    session.conf.set(FILTER_WORDS_SETTING, "1")
    captures = make_pages_df(session, range(1000))
    page_ids = session.range(n_wanted).toDF("page_id")
    assert get_candidate_pages(captures, page_ids, "title").count() == n_parsed
    extracted = extract_raw_fields(
        get_pages_by_id(captures, page_ids, "title"), ["url"], ["reviews"]
    )
    assert sorted(int(row.url) for row in extracted.collect()) == list(range(n_wanted))


def test_page_store_runs_match_reference(spark, tables, tmp_path):
    assert_same_rows(
        prepared.credits_from_store(spark, tables.folder, tmp_path),
        by_hand.run_profile_pipeline(tables)[1],
    )
    assert_same_rows(
        prepared.reviews_from_store(spark, tables.folder, tmp_path),
        by_hand.run_review_pipeline(tables)[0],
    )


def test_small_worklist_prunes_page_files(
    spark, sample, tmp_path, settings, checkpointed, either_way
):
    settings(NO_BROADCAST_CONF)
    title_rows = sorted(tuple(row.values()) for row in sample.rows("titles"))
    title = next(
        row
        for row, visit in zip(title_rows, by_hand.run_review_pipeline(sample)[1])
        if visit[0] == "completed"
    )
    titles, title_index = read_tables(spark, sample.folder, "titles", "title_index")
    store = read_captures(spark, sample.folder, tmp_path)
    run = reviews.ReviewRun(titles.filter(f"seq = {title[0]}"), title_index, store)
    assert_same_rows(
        run.reviews, by_hand.run_review_pipeline(sample, titles=[title])[0]
    )
    assert (
        sum(sum_scan_metric(df.select("*"), "numFiles", "html") for df in checkpointed)
        == 2
    )
    assert len(list(tmp_path.glob("*/*/pages/*/*/*.parquet"))) > 30


def test_page_store_handles_extreme_int64_ids(spark, tmp_path):
    ids = [-(2**63), -1, 0, 2**63 - 1]
    PageStore.write(make_pages_df(spark, ids), str(tmp_path))
    result = get_candidate_pages(
        PageStore.open(spark, str(tmp_path)),
        make_pages_df(spark, ids).select("page_id"),
        "title",
    )
    assert sorted(row.page_id for row in result.collect()) == ids


@pytest.mark.parametrize("n_buckets", [3, 20])
def test_join_does_not_shuffle_reopened_bucketed_index(
    spark, built, tmp_path, settings, n_buckets
):
    settings(NO_BROADCAST_CONF)
    SearchIndex.write(
        read_table(spark, built.folder, "title_index"),
        f"{tmp_path}/it's here",
        n_buckets=n_buckets,
    )
    for table in spark.catalog.listTables():
        spark.sql(f"DROP TABLE {table.name}")
    index = SearchIndex.open(spark, f"{tmp_path}/it's here")
    worklist = build_review_worklist(read_table(spark, built.folder, "titles"))
    shuffled_columns = exchanged_columns(
        index.hits_for(worklist.drop("seq").distinct())
    )
    assert shuffled_columns and all(
        columns == {"title", "lead_name"} for columns in shuffled_columns
    )
    assert_same_rows(
        resolve_titles(worklist, index), built.query(RESOLVE_TITLES_SQL).to_pylist()
    )


def test_prepared_table_is_reused_until_source_changes(spark, make_tables, tmp_path):
    session = spark.newSession()
    session.conf.set(PREPARED_DIR_SETTING, str(tmp_path))
    hits = [("Harbor", "Cy", 1, "first"), ("Harbor", "Cy", 2, "second")]
    tables = make_tables(titles=[(1, "Harbor", "Cy", *[None] * 5)], title_index=hits)

    def resolve():
        return collection.resolve_titles(session, tables.folder).first().title_url, set(
            tmp_path.rglob("*.parquet")
        )

    title_url, files = resolve()
    assert title_url == "first" and files and resolve() == (title_url, files)
    pq.write_table(
        tables.arrow("title_index")[1:], Path(tables.folder) / "title_index.parquet"
    )
    assert resolve()[0] == "second"
