"""Recommend titles to regular review authors using item-based collaborative filtering.

Two titles are related when they co-occur within a short window of an author's review history. A title's score for an
author is its highest recency-weighted affinity to any title they reviewed, with popularity as the tie-breaker and
fallback. This avoids an all-pairs join over an author's titles or a title's authors.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import asc, col, desc, expr

from screenlens.operators.groups import top_per_group
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.ordering import number_rows
from screenlens.sources.workspace import checkpoint

MIN_TITLES = 3
N_RECOMMENDATIONS = 10

# Co-occurrence window size: each title is paired with this many of the author's subsequent titles.
CONTEXT_SIZE = 3

# Most title pairs co-occur only once, so a small popularity boost breaks the ties.
POPULARITY_EXPONENT = 0.35

# Beyond an author's most recent titles, the weight halves with each older title. Strengths are fixed-point base-2
# logarithms, so halving is a subtraction and the weights of old titles never underflow.
_LOG2_SCALE = 1 << 32
_UNRELATED_SCORE = -(1 << 62)

# Long ranges of a ranking are split into chunks of this many entries, so that a bot account does not skew one task.
ENTRIES_PER_CHUNK = 10_000

_PAIR_KEY = ["review_author", "url"]


def split_pairs(reviews: DataFrame, min_titles: int = MIN_TITLES) -> DataFrame:
    """Return one row per author and title with its latest date; a regular author's latest title is ``held_out``."""
    valid_reviews = reviews.dropna(subset=[*_PAIR_KEY, "review_date"])
    pairs = valid_reviews.groupBy(*_PAIR_KEY).agg(
        expr("max(review_date) AS review_date")
    )
    authors = pairs.groupBy("review_author").agg(
        expr("count(*) AS n_titles"),
        expr(f"count(*) >= {min_titles} AS is_regular"),
        expr("max_by(url, struct(review_date, url)) AS latest_url"),
    )
    flagged = skew_safe_join(pairs, authors, ["review_author"]).selectExpr(
        "*", "is_regular AND url = latest_url AS held_out"
    )
    return checkpoint(flagged.drop("latest_url"))


def recommend(
    pairs: DataFrame,
    n: int = N_RECOMMENDATIONS,
    entries_per_piece: int = ENTRIES_PER_CHUNK,
) -> DataFrame:
    """Return the top ``n`` unseen titles for each regular author, excluding held-out pairs from training.

    The result is identical to scoring every title. The first pass scans the top of each of an author's rankings. The
    second continues only those whose next entry could still beat the author's ``n``-th best score, scanning deep
    enough to cover ``n`` unseen titles.
    """
    train = pairs.filter("NOT held_out")
    titles = train.groupBy("url").agg(expr("count(*) AS n_authors"))
    history = number_rows(
        skew_safe_join(train, titles, ["url"]),
        ["review_author", "review_date", "url"],
        "step",
    )
    rankings = _rank_related_titles(history, titles)
    sources = checkpoint(
        _get_author_sources(history, rankings).withColumn(
            "next", col("head") + n + 2 * CONTEXT_SIZE
        )
    )

    def get_candidates(ranges: DataFrame, start: str, end: str) -> DataFrame:
        entries = skew_safe_join(
            _entries(ranges, start, f"least(tail, {end})", entries_per_piece),
            rankings,
            ["entry"],
        )
        return entries.selectExpr(
            *_PAIR_KEY, "n_authors", "strength + weight AS strength"
        )

    def select_top_unseen(candidates: DataFrame) -> DataFrame:
        scores = candidates.groupBy(*_PAIR_KEY, "n_authors").agg(
            expr("max(strength) AS strength")
        )
        return top_per_group(
            scores.join(train, _PAIR_KEY, "left_anti"),
            ["review_author"],
            _get_ranking_order(),
            n,
        )

    initial_top_n = checkpoint(
        select_top_unseen(get_candidates(sources, "head", "next - 1"))
    )
    thresholds = initial_top_n.filter(f"place = {n}").selectExpr(
        "review_author", "strength AS bar"
    )
    remaining = skew_safe_join(
        sources.filter("next <= tail"),
        rankings.selectExpr("entry AS next", "strength AS hope"),
        ["next"],
    )
    unpruned = skew_safe_join(remaining, thresholds, ["review_author"], "left").filter(
        "bar IS NULL OR hope + weight >= bar"
    )
    extra_candidates = get_candidates(
        unpruned, "next", f"greatest(next, head + n_titles + {n})"
    )
    return select_top_unseen(
        extra_candidates.unionByName(initial_top_n.drop("place"))
    ).select("review_author", "place", "url")


def compute_held_out_hit_rate(
    pairs: DataFrame, recommendations: DataFrame
) -> DataFrame:
    """Compute the fraction of regular authors whose held-out title appears in their recommendations."""
    joined = pairs.filter("held_out").join(recommendations, _PAIR_KEY, "left")
    return joined.selectExpr(
        "count(*) AS n_authors",
        "count(place) AS n_hits",
        "try_divide(count(place), count(*)) AS hit_rate",
    )


def _rank_related_titles(history: DataFrame, titles: DataFrame) -> DataFrame:
    """Rank the titles related to each ``source``, best first by ``entry``. The null source ranks all titles."""
    title = "struct(url, n_authors)"
    next_steps = f"sequence(step + 1, step + {CONTEXT_SIZE})"
    earlier = history.selectExpr(
        "review_author", f"{title} AS earlier", f"explode({next_steps}) AS step"
    )
    later = history.selectExpr("review_author", f"{title} AS later", "step")
    affinity = (
        f"count / (source.n_authors + 5) * pow(other.n_authors, {POPULARITY_EXPONENT})"
    )
    strength = f"bigint(rint(log2({affinity}) * {_LOG2_SCALE})) AS strength"
    related = (
        earlier.join(later, ["review_author", "step"])
        .selectExpr("stack(2, earlier, later, later, earlier) AS (source, other)")
        .groupBy("source", "other")
        .count()
        .selectExpr("source.url AS source", "other.*", strength)
    )
    unrelated = titles.selectExpr(
        "string(NULL) AS source", "*", f"{_UNRELATED_SCORE}L AS strength"
    )
    return number_rows(
        related.union(unrelated), ["source", *_get_ranking_order()], "entry"
    )


def _get_author_sources(history: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return each regular author's sources with their ranking bounds (``head``, ``tail``) and recency ``weight``."""
    regular_history = history.filter("is_regular")
    latest_steps = regular_history.groupBy("review_author").agg(
        expr("max(step) AS newest")
    )
    sources = skew_safe_join(
        regular_history, latest_steps, ["review_author"]
    ).selectExpr(
        "review_author",
        "n_titles",
        f"-{_LOG2_SCALE}L * greatest(newest - step - {CONTEXT_SIZE - 1}, 0) AS weight",
        "explode(if(step = newest, array(url, NULL), array(url))) AS source",
    )
    bounds = rankings.groupBy("source").agg(
        expr("min(entry) AS head"), expr("max(entry) AS tail")
    )
    return skew_safe_join(sources, bounds, ["source"])


def _entries(ranges: DataFrame, start: str, end: str, chunk_size: int) -> DataFrame:
    """Explode each range into one row per ``entry``. ``start`` and ``end`` are SQL expressions, both inclusive."""
    chunks = ranges.selectExpr(
        "review_author",
        "weight",
        f"explode(sequence({start}, {end}, {chunk_size})) AS low",
        f"{end} AS high",
    )
    entries_sql = (
        f"explode(sequence(low, least(high, low + {chunk_size - 1}))) AS entry"
    )
    return chunks.repartition("review_author", "low").selectExpr(
        "review_author", "weight", entries_sql
    )


def _get_ranking_order() -> list[Column]:
    return [desc("strength"), desc("n_authors"), asc("url")]
