"""Tests for the jobs that read archived CSV files, using Python's CSV reader as the reference."""

from screenlens.functions.text import NA_TOKENS
from screenlens.plans import files
from screenlens.plans.catalog_sql import TITLE_CATALOG_SQL
from screenlens.plans.sentiment_sql import REVIEW_SENTIMENT_SQL
from tests.support import by_hand
from tests.support.compare import assert_same_rows

NULL_TOKENS = {"", *NA_TOKENS}


def test_review_scan_reads_missing_values_as_null(spark, tables):
    assert_same_rows(
        files.scan_csv(spark, tables.folder),
        by_hand.get_valid_records(tables, "reviews", NULL_TOKENS),
    )


def test_catalog_scan_reads_columns_as_raw_strings(spark, tables):
    records = by_hand.get_valid_records(tables, "titles")
    expected = [
        row | {"lead_name": row["cast_list"].partition(", ")[0]} for row in records
    ]
    assert_same_rows(files.scan_csv_columns(spark, tables.folder), expected)


def test_people_scan_adds_profile_urls(spark, tables):
    expected = [
        row
        | {
            "url": "https://critics.example/celebrity/"
            + by_hand.fold_accents(row["slug"])
        }
        for row in by_hand.get_valid_records(tables, "people")
    ]
    assert_same_rows(files.scan_people_csv(spark, tables.folder), expected)


def test_validation_report(spark, tables):
    expected = []
    for file in by_hand.get_latest_files(tables):
        header, data_records = file["header"], file["records"][1:]
        header_ok = file["records"][:1] == [header]
        checked_records = data_records if header_ok else []
        error_counts = {
            "n_short": sum(len(record) < len(header) for record in checked_records),
            "n_wide": sum(len(record) > len(header) for record in checked_records),
            "n_header_repeats": checked_records.count(header),
        }
        n_valid = len(checked_records) - sum(error_counts.values())
        expected.append(
            file
            | error_counts
            | {
                "header_ok": header_ok,
                "n_records": len(data_records),
                "n_sound": n_valid,
            }
        )
    assert_same_rows(files.validate_csv_exports(spark, tables.folder), expected)


def test_ordered_union_appends_shards_after_stored_profiles(spark, tables):
    rows = sorted(tables.rows("person_profiles"), key=lambda row: row["seq"])
    rows += by_hand.get_valid_records(tables, "profiles", NULL_TOKENS)
    expected = [
        row | {"row_index": n, "origin": row.get("file_path", "person_profiles")}
        for n, row in enumerate(rows)
    ]
    assert_same_rows(files.union_ordered(spark, tables.folder), expected)


def test_title_catalog_from_csv(spark, tables):
    credits = by_hand.to_table_rows(
        by_hand.get_valid_records(tables, "credits", NULL_TOKENS),
        by_hand.CREDIT_COLUMNS,
    )
    expected = tables.query(TITLE_CATALOG_SQL, credits=credits).to_pylist()
    assert_same_rows(files.title_catalog_from_csv(spark, tables.folder), expected)


def test_review_sentiment_from_csv(spark, tables):
    records = by_hand.get_valid_records(tables, "reviews", NULL_TOKENS)
    # Dates read from CSV remain strings, so the reference SQL only needs to know whether each one is null.
    reviews = [row | {"review_date": row["review_date"] and 0} for row in records]
    labelled = tables.query(
        REVIEW_SENTIMENT_SQL,
        reviews=by_hand.to_table_rows(reviews, by_hand.REVIEW_COLUMNS),
    )
    expected = [
        records[row["seq"]] | row
        for row in labelled.drop_columns("review_date").to_pylist()
    ]
    assert_same_rows(files.review_sentiment_from_csv(spark, tables.folder), expected)
