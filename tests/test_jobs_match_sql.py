"""Check that each job with a SQL equivalent returns the same columns and rows as its DuckDB reference query."""

import pytest

from screenlens.plans import (
    catalog,
    catalog_sql,
    collection,
    collection_sql,
    files,
    files_sql,
    merges,
    merges_sql,
    network,
    network_sql,
    pages,
    pages_sql,
    prepared,
    prepared_sql,
    sentiment,
    sentiment_sql,
    steps,
    steps_sql,
    streams,
    streams_sql,
)
from tests.support.compare import assert_same_rows

JOBS_AND_SQL = {
    pages.route_by_status: pages_sql.ROUTE_BY_STATUS_SQL,
    collection.profile_worklist: collection_sql.PROFILE_WORKLIST_SQL,
    collection.resume_profile_run: collection_sql.RESUME_PROFILE_RUN_SQL,
    collection.distinct_profiles: collection_sql.DISTINCT_PROFILES_SQL,
    collection.review_worklist: collection_sql.REVIEW_WORKLIST_SQL,
    collection.split_title_worklist: collection_sql.SPLIT_TITLE_WORKLIST_SQL,
    collection.resolve_titles: collection_sql.RESOLVE_TITLES_SQL,
    collection.resume_review_run: collection_sql.RESUME_REVIEW_RUN_SQL,
    collection.cap_reviews: collection_sql.CAP_REVIEWS_SQL,
    collection.distinct_reviews: collection_sql.DISTINCT_REVIEWS_SQL,
    prepared.store_pages: prepared_sql.STORED_PAGES_SQL,
    prepared.index_addresses: prepared_sql.ADDRESS_HISTORIES_SQL,
    prepared.index_titles: prepared_sql.BEST_HITS_SQL,
    prepared.resolve_titles_indexed: collection_sql.RESOLVE_TITLES_SQL,
    catalog.title_catalog: catalog_sql.TITLE_CATALOG_SQL,
    catalog.cast_by_title: catalog_sql.CAST_BY_TITLE_SQL,
    catalog.typed_titles: catalog_sql.TYPED_TITLES_SQL,
    catalog.count_non_null: catalog_sql.COUNT_NON_NULL_SQL,
    catalog.head_rows: catalog_sql.HEAD_ROWS_SQL,
    catalog.sample_rows: catalog_sql.SAMPLE_ROWS_SQL,
    catalog.filter_roles: catalog_sql.FILTER_ROLES_SQL,
    catalog.validate_credits: catalog_sql.VALIDATE_CREDITS_SQL,
    catalog.title_identity_conflicts: catalog_sql.TITLE_IDENTITY_CONFLICTS_SQL,
    catalog.merge_split_works: catalog_sql.MERGED_WORKS_SQL,
    catalog.publish_linked_tables: catalog_sql.LINKED_ROLES_SQL,
    catalog.person_careers: catalog_sql.PERSON_CAREERS_SQL,
    catalog.top_titles_by_year: catalog_sql.TOP_TITLES_BY_YEAR_SQL,
    catalog.box_office_rollup: catalog_sql.BOX_OFFICE_ROLLUP_SQL,
    catalog.cast_age_by_origin: catalog_sql.CAST_AGE_BY_ORIGIN_SQL,
    sentiment.score_sentiment: sentiment_sql.SCORE_SENTIMENT_SQL,
    sentiment.review_sentiment: sentiment_sql.REVIEW_SENTIMENT_SQL,
    sentiment.expand_negations: sentiment_sql.EXPAND_NEGATIONS_SQL,
    sentiment.footer_leak_audit: sentiment_sql.FOOTER_LEAK_AUDIT_SQL,
    sentiment.title_sentiment_summary: sentiment_sql.TITLE_SENTIMENT_SUMMARY_SQL,
    sentiment.headline_body_agreement: sentiment_sql.HEADLINE_BODY_AGREEMENT_SQL,
    sentiment.monthly_sentiment_trend: sentiment_sql.MONTHLY_SENTIMENT_TREND_SQL,
    sentiment.negative_review_bursts: sentiment_sql.NEGATIVE_REVIEW_BURSTS_SQL,
    sentiment.reviewer_summary: sentiment_sql.REVIEWER_SUMMARY_SQL,
    sentiment.lexicon_accuracy: sentiment_sql.LEXICON_ACCURACY_SQL,
    sentiment.title_sentiment_words: sentiment_sql.TITLE_SENTIMENT_WORDS_SQL,
    sentiment.approx_lexicon_gaps: sentiment_sql.LEXICON_GAPS_SQL,
    sentiment.learned_lexicon: sentiment_sql.LEARNED_LEXICON_SQL,
    sentiment.title_scorecard: sentiment_sql.TITLE_SCORECARD_SQL,
    sentiment.score_correlations: sentiment_sql.SCORE_CORRELATIONS_SQL,
    sentiment.person_sentiment: sentiment_sql.PERSON_SENTIMENT_SQL,
    files.write_csv: files_sql.EXPORTED_REVIEWS_SQL,
    files.write_csv_indexed: files_sql.EXPORTED_PROFILES_SQL,
    merges.upsert_title_catalog: merges_sql.UPSERT_TITLE_CATALOG_SQL,
    network.frequent_costars: network_sql.FREQUENT_COSTARS_SQL,
    network.similar_casts: network_sql.SIMILAR_CASTS_SQL,
    streams.stream_first_credits: steps_sql.DEDUPLICATED_CREDITS_SQL,
    streams.stream_title_catalog: streams_sql.MAINTAINED_CATALOG_SQL,
    streams.stream_review_sentiment: streams_sql.SCORED_REVIEWS_SQL,
    streams.stream_title_sentiment: streams_sql.WEEKLY_SENTIMENT_SQL,
    streams.stream_crawl_health: streams_sql.CRAWL_HEALTH_SQL,
    streams.stream_block_episodes: streams_sql.BLOCK_EPISODES_SQL,
    streams.stream_review_fetch_lag: streams_sql.REVIEW_FETCH_LAG_SQL,
    steps.slugify_names: steps_sql.NAME_SLUGS_SQL,
    steps.number_rows: steps_sql.NUMBERED_PEOPLE_SQL,
    steps.fold_accents: steps_sql.FOLDED_SLUGS_SQL,
    steps.attach_pages: steps_sql.FETCH_HISTORY_SQL,
    steps.clean_field_text: steps_sql.CLEANED_FIELDS_SQL,
    steps.parse_birth_dates: steps_sql.BIRTH_DATES_SQL,
    steps.rename_and_drop: steps_sql.RENAMED_CREDITS_SQL,
    steps.fill_missing: steps_sql.FILLED_CREDITS_SQL,
    steps.dedup_keep_first: steps_sql.DEDUPLICATED_CREDITS_SQL,
    steps.concat_by_group: steps_sql.JOINED_CASTS_SQL,
    steps.first_token_by_group: steps_sql.FIRST_VALUES_SQL,
    steps.sort_by_keys: steps_sql.SORTED_TITLES_SQL,
    steps.canonical_title_urls: steps_sql.TITLE_URLS_SQL,
    steps.flatten_newlines: steps_sql.ONE_LINE_TEXTS_SQL,
    steps.drop_incomplete: sentiment_sql.COMPLETE_REVIEWS_SQL,
    steps.strip_vote_footer: steps_sql.TEXTS_WITHOUT_FOOTERS_SQL,
    steps.label_polarity: sentiment_sql.STORED_TEXT_LABELS_SQL,
}


@pytest.mark.parametrize("job", JOBS_AND_SQL, ids=lambda job: job.__name__)
def test_job_matches_reference_sql(spark, tables, job):
    result = job(spark, tables.folder)
    expected = tables.query(JOBS_AND_SQL[job])
    assert result.columns == expected.column_names
    assert_same_rows(result, expected.to_pylist())


def test_sort_by_keys_orders_titles_with_nulls_first(spark, tables):
    rows = steps.sort_by_keys(spark, tables.folder).collect()
    keys = [
        [
            (row[key] is not None, row[key])
            for key in ("title", "critic_score", "box_office")
        ]
        for row in rows
    ]
    assert keys == sorted(keys)
