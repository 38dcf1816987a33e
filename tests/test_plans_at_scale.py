"""Test the physical plan properties that let jobs scale to large, skewed inputs."""

import pytest
from pyspark.sql.functions import expr

from screenlens.catalog.works import WORK_KEY, aggregate_casts
from screenlens.operators.groups import top_per_group
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.overlap import find_overlapping_pairs
from screenlens.operators.partitions import rebalance_scan
from screenlens.plans import collection, pages, sentiment
from screenlens.sentiment.labelling import label_reviews
from screenlens.sentiment.lexicon import LOOKUPS, Lexicon
from screenlens.sentiment.tokens import TOKEN_PATTERN
from screenlens.sources.tables import read_table, read_tables


@pytest.fixture
def plan_of(capsys, settings):
    """Return a function that executes a DataFrame and returns its final physical plan."""
    settings({"spark.sql.maxMetadataStringLength": "1000"})

    def get_executed_plan(df):
        df.collect()
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_executed_plan


def test_skew_join_splits_hot_key_between_aggregations_on_join_key(
    spark, settings, plan_of
):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
        }
    )
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined = skew_safe_join(df, df.groupBy("key").count(), ["key"])
    assert "skew=true" in plan_of(joined.groupBy("key").agg(expr("sum(id * count)")))


def test_overlapping_pairs_avoid_join_explosion_on_large_casts(spark):
    """Self-joining the casts of the two works that credit everyone would produce 40 billion rows."""
    n_people = 200_000
    works_expr = (
        f"stack(3, -1L, {n_people}, -2L, {n_people}, id DIV 2, 2) AS (item, item_count)"
    )
    members = spark.range(n_people).selectExpr(
        "id AS set_id", "3 AS set_size", works_expr
    )
    assert find_overlapping_pairs(members, 3).count() == n_people // 2


def test_labelling_uses_no_shuffle_or_python_udf(spark, built, plan_of):
    reviews, lexicon = read_tables(spark, built.folder, "reviews", "lexicon")
    plan = plan_of(label_reviews(reviews, Lexicon(lexicon)))
    assert not any(
        marker in plan for marker in ("Exchange", "Python", "Arrow", *LOOKUPS)
    )


@pytest.mark.parametrize(
    ("job", "n_texts"),
    [
        (sentiment.title_sentiment_summary, 1),
        (sentiment.negative_review_bursts, 1),
        (sentiment.score_correlations, 1),
        (sentiment.headline_body_agreement, 2),
        (sentiment.lexicon_accuracy, 2),
    ],
)
def test_report_tokenises_only_required_text_columns_once(
    spark, built, plan_of, job, n_texts
):
    assert plan_of(job(spark, built.folder)).count(TOKEN_PATTERN) == n_texts


@pytest.mark.parametrize("job", [pages.route_by_status, collection.profile_worklist])
def test_metadata_jobs_prune_html_column(spark, built, plan_of, job):
    assert "html" not in plan_of(job(spark, built.folder))


def test_filters_are_pushed_down_and_pages_are_parsed_once(spark, built, plan_of):
    plan = plan_of(pages.extract_reviews(spark, built.folder))
    assert "EqualTo(status,200)" in plan and "EqualTo(page_kind,reviews)" in plan
    assert plan.count("MapInArrow") == 1


def test_sorting_the_catalog_adds_no_shuffle(spark, built, plan_of):
    works = aggregate_casts(
        read_table(spark, built.folder, "credits"), for_sorting=True
    )
    assert plan_of(works.orderBy(*WORK_KEY)).count("Exchange") == plan_of(works).count(
        "Exchange"
    )


def test_top_per_group_applies_limit_before_shuffle(spark, plan_of):
    df = spark.range(1000).selectExpr("id", "id % 2 AS key")
    pre_shuffle_plan = plan_of(top_per_group(df, ["key"], ["id"], 5)).split("Exchange")[
        -1
    ]
    assert "WindowGroupLimit" in pre_shuffle_plan


def test_rebalance_scan_is_noop_with_enough_partitions(spark):
    df = spark.range(1000, numPartitions=spark.sparkContext.defaultParallelism)
    assert rebalance_scan(df) is df
