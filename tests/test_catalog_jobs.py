"""Tests for hot key handling, duplicate work merging and linked tables, using synthetic credits."""

import pytest

from screenlens.catalog.linked import build_linked_tables
from screenlens.catalog.merging import group_duplicate_works
from screenlens.catalog.works import CATALOG_COLUMNS, aggregate_casts
from screenlens.operators.groups import build_hot_key_predicate
from screenlens.plans import catalog
from screenlens.plans.catalog_sql import MERGED_WORKS_SQL, TITLE_CATALOG_SQL
from screenlens.plans.steps_sql import JOINED_CASTS_SQL
from screenlens.sources.tables import read_table, read_tables
from tests.support.compare import assert_same_rows, read_csv_files, collect_rows
from tests.support.plans import count_shuffled_rows


def generate_credits_df(spark, n_rows, **column_exprs):
    defaults = dict.fromkeys(
        [
            "critic_score",
            "audience_score",
            "title",
            "role_name",
            "box_office",
            "release_year",
        ],
        "''",
    )
    return spark.range(n_rows).selectExpr(
        "id AS seq",
        *(f"string({v}) AS {k}" for k, v in (defaults | column_exprs).items()),
    )


def test_hot_key_predicate_detects_skew_and_matches_all_above_max_groups(spark):
    df = spark.range(90_000).selectExpr(
        "CASE WHEN id % 3 = 0 THEN NULL WHEN id % 30 = 1 THEN -1 ELSE id END AS key"
    )
    assert set(
        df.filter(build_hot_key_predicate(df, ["key"], 2000)).distinct().collect()
    ) == {(None,), (-1,)}
    assert build_hot_key_predicate(df, ["key"], 2000, max_groups=1) == "true"
    assert build_hot_key_predicate(df, ["key"], 10**6) == "false"


@pytest.mark.parametrize("heavy_rows", [1, 14])
def test_hot_key_threshold_does_not_change_results(spark, built, heavy_rows):
    works_df = aggregate_casts(
        read_table(spark, built.folder, "credits"), heavy_rows=heavy_rows
    )
    assert_same_rows(
        works_df.selectExpr("seq AS first_seq", *CATALOG_COLUMNS),
        built.query(JOINED_CASTS_SQL).to_pylist(),
    )


def test_only_hot_key_credits_are_shuffled_more_than_once(spark):
    credits_df = generate_credits_df(
        spark, 90_000, title="if(id % 3 = 0, -1, id % 9001)", person="id"
    )
    shuffled_one_key, shuffled_all_keys = (
        count_shuffled_rows(aggregate_casts(credits_df, True, threshold))
        for threshold in (5000, 1)
    )
    assert 90_000 < shuffled_one_key < 90_100 and shuffled_all_keys > 105_000


def test_merge_split_works_on_known_cases(spark, make_tables, tmp_path):
    works = {
        ("Harbor", "90%", "$1M", "2001"): "abcd",
        (
            "HARBOR\xa0",
            "91%",
            "$1M, $2M",
            "2001, 2003",
        ): "exy",  # Same year and box office as the first work.
        ("harbor", "50%", "-", "2010"): "xyz",  # Shares most of the second work's cast.
        (
            "Harbor",
            "10%",
            "$9M",
            "2020",
        ): "abqr",  # Shares only half of the first work's cast, so it is a remake.
        ("Lantern", "90%", "$1M", "2001"): "abcd",
        # The first two versions match even though each shared cast member also appears in a larger work.
        ("Tide", "1%", "-", None): "fg",
        ("Tide", "2%", "-", None): "fgh",
        ("Tide", "3%", "-", None): "fijk",
        ("Tide", "4%", "-", None): "glmn",
    }
    credits = [
        (c, None, t, "r", b, y, person)
        for (t, c, b, y), cast in works.items()
        for person in [*cast, None]
    ]
    tables = make_tables(credits=[(seq, *credit) for seq, credit in enumerate(credits)])
    result_df = catalog.merge_split_works(spark, tables.folder, tmp_path)
    assert_same_rows(result_df, tables.query(MERGED_WORKS_SQL).to_pylist())
    written_rows = sorted(
        record[:4]
        for records in read_csv_files(tmp_path / "titles")
        for record in records[1:]
    )
    assert [
        (title, cast.replace(", ", ""), score) for _, title, cast, score in written_rows
    ] == [
        ("Harbor", "abqr", "10%"),
        ("Harbor", "abcdexyz", "90%"),
        ("Lantern", "abcd", "90%"),
        ("Tide", "fgh", "2%"),
        ("Tide", "fijk", "3%"),
        ("Tide", "glmn", "4%"),
    ]


def test_duplicate_grouping_avoids_pairwise_join_explosion(spark):
    """Self-joining the 40,000 versions on their three regular cast members would produce over two billion rows."""
    person_expr = "if(id % 4 = 0, id, id % 4)"
    credits_df = generate_credits_df(
        spark, 160_000, title="'Talk'", critic_score="id DIV 4", person=person_expr
    )
    assert group_duplicate_works(credits_df).select(
        "n_works", "n_persons"
    ).distinct().collect() == [(40_000, 40_003)]


def test_linked_tables_keep_works_and_persons_without_a_role(spark, built, tmp_path):
    catalog.publish_linked_tables(spark, built.folder, tmp_path)
    works_df, persons_df, quarantine_df = (
        spark.read.parquet(f"{tmp_path}/{n}")
        for n in ("works", "persons", "quarantine")
    )
    assert_same_rows(
        works_df.withColumnRenamed("work_id", "row_index"),
        built.query(TITLE_CATALOG_SQL).to_pylist(),
    )
    names = {row["person"] for row in built.rows("credits")} | {
        row["name"] for row in built.rows("person_profiles")
    }
    assert sorted(
        (row["person_id"], row["person"]) for row in collect_rows(persons_df)
    ) == [*enumerate(sorted(filter(None, names)))]
    assert_same_rows(
        quarantine_df, [row for row in built.rows("credits") if not row["person"]]
    )


def test_integrity_check_detects_duplicate_and_missing_keys(spark, built):
    tables = build_linked_tables(
        *read_tables(spark, built.folder, "credits", "person_profiles")
    )
    persons_with_duplicate_df = tables.persons.union(
        tables.persons.filter("person_id = 2")
    )
    work_id = tables.roles.first().work_id
    invalid_tables = tables._replace(
        works=tables.works.filter(f"work_id != {work_id}"),
        persons=persons_with_duplicate_df,
    )
    assert sorted(invalid_tables.faults().collect()) == [
        ("person_id", 2, 2),
        ("work_id", work_id, 0),
    ]
