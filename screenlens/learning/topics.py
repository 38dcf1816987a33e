"""Topic modeling of review text, with a topic mixture for each title.

All reviews of a title form one bag-of-words document. The model is probabilistic latent semantic analysis
(Hofmann, 1999), fitted with expectation-maximization (EM) until the log-likelihood converges.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, desc, expr, get, lit, lower, pmod, xxhash64

from screenlens.functions.text import VOTE_FOOTER_WITH_COMMAS, strip_vote_footer
from screenlens.operators.columns import drop_incomplete
from screenlens.operators.groups import top_per_group
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.ordering import number_rows
from screenlens.sources.workspace import checkpoint, distribute_package

N_TOPICS = 16
N_TOP_WORDS = 8

# Number of hash buckets for topic words, regardless of vocabulary size. The model has one row per non-empty bucket.
MAX_FEATURES = 1 << 18

# A topic word must appear in MIN_TITLES titles and be shared by same-title review pairs at MIN_LIFT times chance.
MIN_TITLES = 3
MIN_LIFT = 2.5

# EM has converged when an iteration's relative gain in log-likelihood falls below this threshold.
MIN_GAIN = 1e-3
MAX_ITERATIONS = 200

# A title's mixture has converged when an update changes every topic proportion by less than this.
MIXTURE_TOLERANCE = 2e-3

_SMOOTHING = 0.01
_TITLES_PER_CHUNK = 256

# Sentinel word added to every review, so the word count aggregation also counts reviews per title.
_WILDCARD_WORD = "*"
_IS_TITLE_TOTAL = f"word = '{_WILDCARD_WORD}'"


def fit_review_topics(
    reviews: DataFrame,
    n_topics: int = N_TOPICS,
    max_features: int = MAX_FEATURES,
    seed: int = 42,
) -> DataFrame:
    """Fit the topic model and return one row per ``url`` and ``topic`` with its ``share`` and ``top_words``.

    Each title's shares sum to 1. They are uniform if its reviews contain no topic words.
    """
    word_counts = checkpoint(_count_words(reviews))
    titles = word_counts.filter(_IS_TITLE_TOTAL).selectExpr("url", "n AS n_reviews")
    hashed_words = checkpoint(
        _select_topic_words(word_counts, titles).withColumn(
            "slot", pmod(xxhash64("word"), max_features)
        )
    )
    features = number_rows(hashed_words.select("slot").distinct(), ["slot"], "feature")
    n_features = features.count()
    if not n_features:
        return titles.selectExpr("url", "0 AS topic", "1D AS share", "'' AS top_words")

    # Log-scale the counts so that a single heavily reviewed title does not dominate every topic.
    vocabulary = hashed_words.join(features, "slot")
    word_weights = skew_safe_join(word_counts, vocabulary, ["word"]).selectExpr(
        "url", "word", "feature", "floor(log2(n)) + 1D AS weight"
    )
    mixtures = checkpoint(
        _fit_topic_mixtures(
            checkpoint(_build_document_features(word_weights)),
            n_features,
            n_topics,
            seed,
        )
    )
    top_words = lit(
        _get_top_words(skew_safe_join(word_weights, mixtures, ["url"]), n_topics)
    )
    mixture_expr = f"ifnull(mix, array_repeat(1D / {n_topics}, {n_topics}))"
    shares = titles.join(mixtures, "url", "left").selectExpr(
        "url", f"posexplode({mixture_expr}) AS (topic, share)"
    )
    return shares.withColumn("top_words", get(top_words, "topic"))


def _count_words(reviews: DataFrame) -> DataFrame:
    """Count the reviews that contain each word, per title."""
    bodies = drop_incomplete(reviews, ["url", "review_text"]).select(
        "url",
        lower(strip_vote_footer("review_text", VOTE_FOOTER_WITH_COMMAS)).alias("body"),
    )
    words_expr = rf"array_union(regexp_extract_all(body, r'\p{{L}}{{3,}}', 0), array('{_WILDCARD_WORD}'))"
    return (
        bodies.selectExpr("url", f"explode({words_expr}) AS word")
        .groupBy("url", "word")
        .agg(expr("count(*) AS n"))
    )


def _select_topic_words(word_counts: DataFrame, titles: DataFrame) -> DataFrame:
    """Select words that cluster by title. Function words and generic praise do not, so no stop word list is needed."""
    n_reviews, n_titles = titles.selectExpr(
        "ifnull(sum(n_reviews), 1)", "count(*)"
    ).first()
    word_stats = (
        skew_safe_join(word_counts.filter(f"NOT {_IS_TITLE_TOTAL}"), titles, ["url"])
        .groupBy("word")
        .agg(
            expr("count(*) AS n_titles"),
            expr("sum(n / n_reviews * (n - 1)) AS shared"),
            expr(f"pow(sum(n) / {n_reviews}, 2) * {n_reviews - n_titles} AS by_chance"),
        )
    )
    return word_stats.filter(
        f"n_titles >= {MIN_TITLES} AND shared >= {MIN_LIFT} * by_chance"
    ).select("word")


def _build_document_features(word_weights: DataFrame) -> DataFrame:
    """Build each title's sparse ``features`` and ``weights`` arrays. Their length is bounded by the feature count."""
    feature_weights = word_weights.groupBy("url", "feature").agg(
        expr("sum(weight) AS weight")
    )
    bags = feature_weights.groupBy("url").agg(
        expr("sort_array(collect_list(struct(feature, weight))) AS bag")
    )
    return bags.selectExpr("url", "bag.feature AS features", "bag.weight AS weights")


def _fit_topic_mixtures(
    documents: DataFrame, n_features: int, n_topics: int, seed: int
) -> DataFrame:
    """Run EM and return each title's converged ``mix``. Each iteration collects one row per feature to the driver."""
    spark = documents.sparkSession
    distribute_package(spark)
    expected_counts = np.random.default_rng(seed).exponential(
        size=(n_features, n_topics)
    )
    log_likelihood = -np.inf
    for _ in range(MAX_ITERATIONS):
        topics = spark.sparkContext.broadcast(
            (expected_counts + _SMOOTHING) / (expected_counts + _SMOOTHING).sum(axis=0)
        )
        stats = _compute_expected_counts(documents, topics)
        prev_log_likelihood = log_likelihood
        log_likelihood = stats[:, -1].sum()
        expected_counts = stats[:, :-1]
        if log_likelihood - prev_log_likelihood <= MIN_GAIN * abs(log_likelihood):
            break
        topics.destroy()
    else:
        raise RuntimeError(f"The topics did not settle in {MAX_ITERATIONS} passes.")

    def predict_mixtures(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk, mixtures, _, _ in _run_e_step(batches, topics.value):
            yield pa.record_batch({"url": chunk["url"], "mix": mixtures.tolist()})

    return documents.mapInArrow(predict_mixtures, "url STRING, mix ARRAY<DOUBLE>")


def _compute_expected_counts(documents: DataFrame, topics: Broadcast) -> np.ndarray:
    """Return each feature's expected count per topic, with its log-likelihood in the last column."""
    n_features, n_topics = topics.value.shape
    sum_cols = [f"sum_{i}" for i in range(n_topics + 1)]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_features, len(sum_cols)))
        for _, _, features, stats in _run_e_step(batches, topics.value):
            np.add.at(sums, features, stats)
        seen_features = np.flatnonzero(sums.any(axis=1))
        yield pa.record_batch(
            [seen_features, *sums[seen_features].T], names=["feature", *sum_cols]
        )

    partial_sums = documents.mapInArrow(
        aggregate_partition,
        ", ".join(["feature BIGINT", *(f"{name} DOUBLE" for name in sum_cols)]),
    )
    totals = partial_sums.groupBy("feature").sum(*sum_cols).toArrow().sort_by("feature")
    return np.column_stack(totals.columns[1:])


def _run_e_step(
    batches: Iterator[pa.RecordBatch], topics: np.ndarray
) -> Iterator[tuple]:
    """Yield each chunk of titles with its mixtures, features, and per-feature topic weights and log-likelihood."""
    for batch in batches:
        for offset in range(0, len(batch), _TITLES_PER_CHUNK):
            chunk = batch.slice(offset, _TITLES_PER_CHUNK)
            features, weights = (
                chunk[name].flatten().to_numpy() for name in ("features", "weights")
            )
            sizes = chunk["features"].value_lengths().to_numpy()
            mixtures = _infer_mixtures(topics[features], weights, sizes)
            topic_weights, marginal_probs = _allocate_topic_weights(
                mixtures, topics[features], weights, sizes
            )
            yield chunk, mixtures, features, np.column_stack(
                [topic_weights, weights * np.log(marginal_probs)]
            )


def _infer_mixtures(
    feature_probs: np.ndarray, weights: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Update each title's mixture until it converges, which is guaranteed as every update increases its likelihood."""
    mixtures = np.full((len(sizes), feature_probs.shape[1]), 1 / feature_probs.shape[1])
    active = np.arange(len(sizes))
    while len(active):
        topic_weights, _ = _allocate_topic_weights(
            mixtures[active], feature_probs, weights, sizes
        )
        updated = np.add.reduceat(topic_weights, np.cumsum(sizes) - sizes) + _SMOOTHING
        updated /= updated.sum(axis=1, keepdims=True)
        unconverged = (
            np.abs(updated - mixtures[active]).max(axis=1) >= MIXTURE_TOLERANCE
        )
        mixtures[active] = updated
        feature_mask = np.repeat(unconverged, sizes)
        active = active[unconverged]
        sizes = sizes[unconverged]
        feature_probs = feature_probs[feature_mask]
        weights = weights[feature_mask]
    return mixtures


def _allocate_topic_weights(
    mixtures: np.ndarray,
    feature_probs: np.ndarray,
    weights: np.ndarray,
    sizes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return each feature's weight split across topics, and its marginal probability under its title's mixture."""
    joint_probs = np.repeat(mixtures, sizes, axis=0) * feature_probs
    marginal_probs = joint_probs.sum(axis=1)
    return joint_probs * (weights / marginal_probs)[:, None], marginal_probs


def _get_top_words(word_weights: DataFrame, n_topics: int) -> list[str]:
    """Return each topic's top words, comma-separated, weighting titles by their squared topic proportion."""
    topic_scores = array(
        *(expr(f"sum(weight * pow(mix[{topic}], 2))") for topic in range(n_topics))
    )
    word_scores = (
        word_weights.groupBy("word")
        .agg(topic_scores.alias("all"))
        .selectExpr("word", "posexplode(all) AS (topic, n)")
    )
    ranked = top_per_group(word_scores, ["topic"], [desc("n"), "word"], N_TOP_WORDS)
    top_rows = sorted(ranked.select("place", "topic", "word").collect())
    return [
        ", ".join(row.word for row in top_rows if row.topic == topic)
        for topic in range(n_topics)
    ]
