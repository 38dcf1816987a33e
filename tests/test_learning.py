"""Test model quality on held-out sample data and model behaviour on edge cases and very small inputs."""

import json
import math
import random
from collections import Counter
from datetime import date
from itertools import product
from operator import itemgetter

import pytest

from screenlens.learning.classifier import classify_reviews
from screenlens.learning.recommendations import recommend, split_pairs
from screenlens.learning.topics import fit_review_topics
from screenlens.plans import learning
from screenlens.plans.catalog_sql import TYPED_TITLES_SQL
from screenlens.plans.sentiment_sql import COMPLETE_REVIEWS_SQL
from screenlens.sentiment.labelling import POLARITIES
from screenlens.sources.tables import read_table
from tests.support.by_hand import group_by
from tests.support.compare import assert_same_rows, collect_rows


def read_report(folder):
    (report_path,) = (folder / "report").glob("*.json")
    return json.loads(report_path.read_text())


def make_review_row(seq, text, url="url", author="author"):
    return seq, url, "Title", "Headline", text, author, date(2020, 1, 1)


class TestClassifier:
    def test_beats_majority_baseline_and_can_be_reloaded(self, spark, sample, tmp_path):
        rows = collect_rows(
            learning.sentiment_classifier(spark, sample.folder, tmp_path)
        )
        test_rows = [row for row in rows if row["split_name"] == "test"]
        accuracy = sum(
            row["label_polarity"] == row["predicted_polarity"] for row in test_rows
        ) / len(test_rows)
        baseline = max(
            Counter(row["label_polarity"] for row in test_rows).values()
        ) / len(test_rows)
        assert accuracy > baseline + 0.1
        assert read_report(tmp_path) == {
            "n_test": len(test_rows),
            "accuracy": accuracy,
            "majority_share": baseline,
        }
        reloaded_predictions = classify_reviews(
            read_table(spark, sample.folder, "reviews"), f"{tmp_path}/model"
        )
        assert_same_rows(reloaded_predictions.select("seq", "predicted_polarity"), rows)

    def test_assigns_split_and_label_to_every_complete_review(self, spark, built):
        result = learning.sentiment_classifier(spark, built.folder)
        expected = built.query(
            f"""SELECT seq, polarity AS label_polarity,
                       CASE held_out WHEN true THEN 'test' WHEN false THEN 'train' ELSE 'unlabelled' END AS split_name
                FROM ({COMPLETE_REVIEWS_SQL})
                     LEFT JOIN review_labels ON seq = review_seq AND polarity IN {POLARITIES}"""
        )
        assert_same_rows(result.drop("predicted_polarity"), expected.to_pylist())
        assert {row["predicted_polarity"] for row in collect_rows(result)} <= set(
            POLARITIES
        )

    @pytest.mark.parametrize(
        ("judgements", "expected"),
        [
            ([(1, "positive", True)], "neutral"),
            ([(1, "negative", True), (2, "positive", False)], "positive"),
        ],
    )
    def test_excludes_held_out_labels_from_training(
        self, spark, make_tables, judgements, expected
    ):
        tables = make_tables(
            reviews=[make_review_row(1, "dull dull"), make_review_row(2, "?")],
            review_labels=judgements,
        )
        rows = learning.sentiment_classifier(spark, tables.folder).collect()
        assert [row.predicted_polarity for row in rows] == [expected] * 2


class TestAudienceModel:
    def test_beats_training_mean_baseline(self, spark, sample, tmp_path):
        rows = collect_rows(
            learning.audience_score_model(spark, sample.folder, tmp_path)
        )
        splits = group_by(rows, itemgetter("split_name"))
        mean = sum(row["audience_pct"] for row in splits["train"]) / len(
            splits["train"]
        )
        actual, predicted = zip(
            *map(itemgetter("audience_pct", "predicted_pct"), splits["test"])
        )
        rmse, baseline = (
            math.dist(actual, preds) / len(actual) ** 0.5
            for preds in (predicted, [mean] * len(actual))
        )
        assert rmse <= 0.9 * baseline
        assert read_report(tmp_path) == pytest.approx(
            {"n_test": len(actual), "rmse": rmse, "baseline_rmse": baseline}
        )

    def test_assigns_split_and_valid_percentage_to_every_title(self, spark, built):
        result = learning.audience_score_model(spark, built.folder)
        split_expr = """CASE WHEN audience_pct + title_year IS NULL THEN 'unlabelled'
                        WHEN title_year < 2015 THEN 'train' ELSE 'test' END"""
        expected = built.query(
            f"SELECT *, {split_expr} AS split_name FROM ({TYPED_TITLES_SQL})"
        )
        assert_same_rows(result.drop("predicted_pct"), expected.to_pylist())
        assert all(0 <= row["predicted_pct"] <= 100 for row in collect_rows(result))

    @pytest.mark.parametrize(
        ("older_scores", "expected"),
        [([], 50), (["70%"], 70), (["0%", "0%"], 0), (["20%", "40%"], 30)],
    )
    def test_handles_empty_or_tiny_training_set(
        self, spark, make_tables, older_scores, expected
    ):
        credits = [
            (n, None, score, f"Old {n}", None, "-", "2001", "Cy")
            for n, score in enumerate(older_scores)
        ]
        tables = make_tables(
            credits=[*credits, (9, "5%", "99%", "New", None, "$1M", "2015", "Cy")]
        )
        predicted = [
            row.predicted_pct
            for row in learning.audience_score_model(spark, tables.folder).collect()
        ]
        assert predicted == pytest.approx([expected] * (len(credits) + 1))


class TestRecommendations:
    @staticmethod
    def split(tables):
        interactions = [
            itemgetter("review_author", "review_date", "url")(row)
            for row in tables.rows("reviews")
        ]
        held_out, train_urls = {}, {}
        for author, history in group_by(
            (row for row in interactions if None not in row), itemgetter(0)
        ).items():
            train_urls[author] = {url for _, _, url in history}
            if len(train_urls[author]) >= 3:
                held_out[author] = max(history)[2]
                train_urls[author].remove(held_out[author])
        return (
            held_out,
            train_urls,
            Counter(url for urls in train_urls.values() for url in urls),
        )

    def test_recommends_full_list_of_unseen_titles_per_eligible_author(
        self, spark, tables
    ):
        held_out, train_urls, counts = self.split(tables)
        recs = group_by(
            collect_rows(learning.title_recommendations(spark, tables.folder)),
            itemgetter("review_author"),
        )
        assert recs.keys() <= held_out.keys()
        for author in held_out:
            candidates = counts.keys() - train_urls[author]
            recommended = {row["url"] for row in recs[author]}
            assert recommended <= candidates and len(recommended) == min(
                10, len(candidates)
            )
            assert sorted(row["place"] for row in recs[author]) == list(
                range(1, len(recommended) + 1)
            )

    @pytest.mark.parametrize("entries_per_piece", [10_000, 2])
    def test_matches_brute_force_ranking(self, spark, sample, entries_per_piece):
        pairs = split_pairs(read_table(spark, sample.folder, "reviews"))
        train = sorted(
            pairs.filter("NOT held_out")
            .select("review_author", "review_date", "url")
            .collect()
        )
        histories = {
            author: [row.url for row in rows]
            for author, rows in group_by(train, itemgetter(0)).items()
        }
        counts = Counter(row.url for row in train)
        cooccurrences = Counter()
        for urls in histories.values():
            cooccurrences.update(
                frozenset(pair) for gap in (1, 2, 3) for pair in zip(urls, urls[gap:])
            )

        def ranking_key(url, history):
            scores = [
                cooccurrences[frozenset((seen, url))]
                / (counts[seen] + 5)
                * counts[url] ** 0.35
                * 0.5 ** max(age - 2, 0)
                for age, seen in enumerate(reversed(history))
            ]
            return -max(scores), -counts[url], url

        expected = []
        for author in self.split(sample)[0]:
            urls = histories[author]
            top_k = sorted(ranking_key(url, urls) for url in counts.keys() - urls)[:10]
            expected += [
                {"review_author": author, "place": n, "url": url}
                for n, (*_, url) in enumerate(top_k, 1)
            ]
        assert_same_rows(
            recommend(pairs, entries_per_piece=entries_per_piece), expected
        )

    def test_oldest_title_in_long_history_affects_ranking(self, spark, make_tables):
        pairs = [("bot", f"title {i:04d}") for i in range(1200)] + [
            ("fan", "title 0000"),
            ("fan", "related"),
        ]
        pairs += [(f"passer-by {i}", "popular") for i in range(5)]
        tables = make_tables(
            reviews=[
                make_review_row(seq, "", url, author)
                for seq, (author, url) in enumerate(pairs)
            ]
        )
        recs = recommend(split_pairs(read_table(spark, tables.folder, "reviews")))
        assert sorted(recs.collect()) == [("bot", 1, "related"), ("bot", 2, "popular")]

    def test_beats_popularity_baseline(self, spark, sample, tmp_path):
        held_out, train_urls, counts = self.split(sample)
        popular = sorted(counts, key=lambda url: (-counts[url], url))
        unseen = {
            author: [url for url in popular if url not in train_urls[author]]
            for author in held_out
        }
        baseline = sum(url in unseen[author][:10] for author, url in held_out.items())
        rows = collect_rows(
            learning.title_recommendations(spark, sample.folder, tmp_path)
        )
        hits = sum(held_out[row["review_author"]] == row["url"] for row in rows)
        assert hits > 1.3 * baseline
        assert read_report(tmp_path) == {
            "n_authors": len(held_out),
            "n_hits": hits,
            "hit_rate": hits / len(held_out),
        }


class TestTopics:
    def test_recovers_synthetic_topics_without_stop_words(self, spark, make_tables):
        topics = [
            {"orbit", "comet", "robot", "airlock"},
            {"ranch", "saddle", "canyon", "sheriff"},
            {"dragon", "quest", "rune", "castle"},
            {"alibi", "clue", "witness", "motive"},
        ]
        rng = random.Random(1)
        texts = [
            " ".join(["the film was about", *rng.sample(sorted(topics[n % 4]), 3)])
            for n in range(400)
        ]
        tables = make_tables(
            reviews=[
                make_review_row(n, text, url=str(n % 40))
                for n, text in enumerate(texts)
            ]
        )
        reviews = read_table(spark, tables.folder, "reviews")
        distributions = group_by(
            collect_rows(fit_review_topics(reviews, n_topics=8)), itemgetter("url")
        )
        assert len(distributions) == 40
        for url, distribution in distributions.items():
            dominant_topic = max(distribution, key=itemgetter("share"))
            assert (
                set(dominant_topic["top_words"].split(", ")[:4]) == topics[int(url) % 4]
            )

    def test_recovers_rarest_topic_when_vocabulary_exceeds_max_features(
        self, spark, make_tables
    ):
        common = ["".join(letters) for letters in product("abcdefgh", repeat=5)][
            :21_000
        ]
        rare = [f"zz{letter}" for letter in "abcdefgh"]
        bodies = {f"common {n}": common[n % 7 :: 7] for n in range(28)} | {
            f"rare {n}": rare for n in range(3)
        }
        corpus = [
            (url, " ".join(words))
            for url, words in bodies.items()
            for _ in range(2 if words != rare else 8)
        ]
        tables = make_tables(
            reviews=[
                make_review_row(seq, text, url)
                for seq, (url, text) in enumerate(corpus)
            ]
        )
        rows = collect_rows(
            fit_review_topics(
                read_table(spark, tables.folder, "reviews"),
                n_topics=24,
                max_features=20_000,
            )
        )
        dominant_topic = max(
            (row for row in rows if row["url"] == "rare 0"), key=itemgetter("share")
        )
        assert dominant_topic["share"] > 0.5 and set(
            dominant_topic["top_words"].split(", ")
        ) == set(rare)

    def test_topic_shares_sum_to_one_for_every_title_with_review_text(
        self, spark, tables
    ):
        distributions = group_by(
            collect_rows(learning.review_topics(spark, tables.folder)),
            itemgetter("url"),
        )
        assert distributions.keys() >= set(
            tables.query(COMPLETE_REVIEWS_SQL)["url"].to_pylist()
        )
        assert all(
            sum(row["share"] for row in rows) == pytest.approx(1)
            for rows in distributions.values()
        )
