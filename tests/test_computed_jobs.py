"""Tests that compare search, iterative and approximate jobs with brute-force and dense linear algebra solutions."""

import math
from collections import Counter
from operator import itemgetter

import numpy as np
import pytest

from screenlens.operators.graph import find_communities
from screenlens.plans import collection, network, sentiment
from screenlens.plans.collection_sql import RESOLVE_TITLES_SQL, REVIEW_WORKLIST_SQL
from screenlens.plans.streams_sql import SCORED_REVIEWS_SQL
from tests.support.by_hand import edit_distance, group_by
from tests.support.compare import assert_same_rows, collect_rows


def get_casts(tables) -> list[set[str]]:
    valid_credits = [
        row for row in tables.rows("credits") if row["person"] and row["title"]
    ]
    works = group_by(
        valid_credits,
        lambda row: (row["title"], row["critic_score"] or "", row["box_office"] or ""),
    )
    return [{row["person"] for row in credits} for credits in works.values()]


def compute_shortest_distances(person: str, casts: list[set[str]]) -> dict[str, int]:
    distances, frontier = {}, {person}
    while frontier:
        distances |= dict.fromkeys(frontier, max(distances.values(), default=-1) + 1)
        frontier = (
            set().union(*(cast for cast in casts if cast & frontier)) - distances.keys()
        )
    return distances


def test_connected_components(spark, tables):
    casts, expected = get_casts(tables), {}
    for person in sorted(set().union(*casts)):
        if person not in expected:
            members = compute_shortest_distances(person, casts)
            for name in members:
                expected[name] = {
                    "person": name,
                    "component": person,
                    "component_size": len(members),
                }
    assert_same_rows(
        network.costar_components(spark, tables.folder), list(expected.values())
    )


def test_degrees_of_separation(spark, tables):
    casts = get_casts(tables)
    n_works = Counter(person for cast in casts for person in cast)
    hub = min(n_works, key=lambda person: (-n_works[person], person), default=None)
    distances = compute_shortest_distances(hub, casts)
    expected = [
        {"person": person, "hub_person": hub, "distance": distances.get(person)}
        for person in n_works
    ]
    assert_same_rows(network.degrees_of_separation(spark, tables.folder), expected)


def test_influence_matches_exact_pagerank(spark, tables):
    casts = get_casts(tables)
    n_works = Counter(person for cast in casts for person in cast)
    person_index = {person: index for index, person in enumerate(n_works)}
    transition_matrix = np.zeros((len(person_index), len(person_index)))
    for cast in casts:
        cast_indices = [person_index[person] for person in cast]
        transition_matrix[np.ix_(cast_indices, cast_indices)] += [
            1 / n_works[person] / len(cast) for person in cast
        ]
    ranks = np.linalg.solve(
        np.eye(len(person_index)) - 0.85 * transition_matrix,
        np.full(len(person_index), 0.15),
    )
    expected = [
        {"person": person, "n_works": n, "influence": ranks[person_index[person]]}
        for person, n in n_works.items()
    ]
    assert_same_rows(
        network.person_influence(spark, tables.folder), expected, tolerance=1e-3
    )


def test_communities_cover_all_persons_and_do_not_span_components(spark, tables):
    casts = get_casts(tables)
    rows = collect_rows(network.cast_communities(spark, tables.folder))
    assert sorted(row["person"] for row in rows) == sorted(set().union(*casts))
    for community, members in group_by(rows, itemgetter("community")).items():
        names = {row["person"] for row in members}
        assert community == min(names)
        assert all(
            row["community_size"] == len(names) and 0 < row["inside_share"] <= 1
            for row in members
        )
        assert (
            len(names) == 1
            or names <= compute_shortest_distances(community, casts).keys()
        )


def test_community_detection_iterates_until_convergence(spark):
    # In this synthetic ring graph each work has two neighbours, so communities grow only slightly per pass.
    ring_df = spark.range(4000).selectExpr(
        "(id + 1) DIV 2 % 2000 AS node", "id DIV 2 AS hub"
    )
    ring_df = ring_df.selectExpr("*", "2L AS node_degree", "2L AS hub_degree")
    with pytest.raises(RuntimeError, match="did not settle"):
        find_communities(ring_df, max_passes=4)
    assert (
        sum(row.n_inside for row in find_communities(ring_df).collect()) > 0.95 * 4000
    )


def test_fuzzy_title_matches(spark, tables):
    def normalise_title(title):
        return "".join(
            char for char in title.lower() if char.isalpha() or char in "0123456789"
        )

    hits = group_by(
        (hit for hit in tables.rows("title_index") if hit["title_url"] is not None),
        itemgetter("person"),
    )
    unmatched = tables.query(
        f"FROM ({REVIEW_WORKLIST_SQL}) ANTI JOIN ({RESOLVE_TITLES_SQL}) USING (seq)"
    ).to_pylist()
    expected = []
    for row in unmatched:
        candidates = [
            (
                distance,
                math.inf if hit["hit_rank"] is None else hit["hit_rank"],
                hit["title_url"],
                hit["title"],
            )
            for hit in hits[row["lead_name"]]
            if normalise_title(row["title"]) and normalise_title(hit["title"])
            if (
                distance := edit_distance(
                    normalise_title(row["title"]), normalise_title(hit["title"])
                )
            )
            <= 2
        ]
        if candidates:
            expected.append(
                row
                | dict(
                    zip(
                        ("edit_count", "hit_rank", "title_url", "matched_title"),
                        min(candidates),
                    )
                )
            )
    assert_same_rows(collection.fuzzy_title_matches(spark, tables.folder), expected)


def test_bias_adjusted_scores(spark, tables):
    reviews = tables.query(SCORED_REVIEWS_SQL).to_pylist()
    global_mean = sum(row["text_score"] for row in reviews) / max(len(reviews), 1)
    effect_index = {}
    factors = ("url", "review_author")
    index_pairs = [
        [
            effect_index.setdefault((factor, row[factor]), len(effect_index))
            for factor in factors
        ]
        for row in reviews
    ]
    normal_matrix = 5 * np.eye(len(effect_index))
    rhs = np.zeros(len(effect_index))
    for pair, row in zip(index_pairs, reviews):
        normal_matrix[np.ix_(pair, pair)] += 1
        rhs[pair] += row["text_score"] - global_mean
    effects = np.linalg.solve(normal_matrix, rhs)
    expected = [
        {
            "url": url,
            "n_reviews": len(rows),
            "raw_rating": 50 * (1 + np.mean([row["text_score"] for row in rows])),
            "adjusted_rating": 50
            * (1 + global_mean + effects[effect_index["url", url]]),
        }
        for url, rows in group_by(reviews, itemgetter("url")).items()
    ]
    result_df = sentiment.bias_adjusted_title_scores(spark, tables.folder)
    assert_same_rows(result_df.drop("adjusted_rating"), expected)
    assert_same_rows(result_df, expected, tolerance=1e-3)


def test_score_quantiles(spark, tables):
    reviews_by_url = group_by(
        tables.query(SCORED_REVIEWS_SQL).to_pylist(), itemgetter("url")
    )
    rows = collect_rows(sentiment.approx_sentiment_quantiles(spark, tables.folder))
    counts = [(url, len(reviews)) for url, reviews in reviews_by_url.items()]
    assert sorted(map(itemgetter("url", "n_reviews"), rows)) == sorted(counts)
    for row in rows:
        scores = sorted(review["text_score"] for review in reviews_by_url[row["url"]])
        for percentile in (10, 50, 90):
            rank = math.ceil(percentile * len(scores) / 100)
            tolerance = math.ceil(len(scores) / 100)
            assert (
                row[f"p{percentile}"]
                in scores[max(rank - tolerance - 1, 0) : rank + tolerance]
            )


def test_distinct_reviewer_estimates(spark, tables):
    exact = tables.query(
        """SELECT period, count(*) AS n_reviews, count(DISTINCT review_author) AS approx_authors,
                  count(DISTINCT url) AS approx_titles
           FROM (SELECT *, unnest([strftime(review_date, '%Y-%m'), strftime(review_date, '%Y'), 'all']) AS period
                 FROM reviews WHERE review_date IS NOT NULL)
           GROUP BY period ORDER BY period"""
    ).to_pylist()
    estimated = sorted(
        collect_rows(collection.approx_distinct_reviewers(spark, tables.folder)),
        key=itemgetter("period"),
    )
    for row, expected in zip(estimated, exact, strict=True):
        assert (row["period"], row["n_reviews"]) == (
            expected["period"],
            expected["n_reviews"],
        )
        for name in ("approx_authors", "approx_titles"):
            assert abs(row[name] - expected[name]) <= max(2, 0.05 * expected[name])
