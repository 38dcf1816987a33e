"""Collocation extraction: find frequent phrases whose parts are strongly associated at every split point."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, expr

from screenlens.llm.phrase_counts import count_frequent_phrases
from screenlens.operators.groups import keep_first, top_per_group
from screenlens.operators.joins import skew_safe_join
from screenlens.sources.tables import write_table
from screenlens.sources.workspace import new_scratch_folder

# The score is Dice's coefficient in millionths.
_SCORE_SCALE = 2_000_000


def find_collocations(
    docs: DataFrame, min_count: int = 30, max_words: int = 4, nested_percent: int = 80
) -> DataFrame:
    """Score each ``phrase`` of 2 to ``max_words`` words whose count ``a`` within a ``lang`` is at least ``min_count``.

    Each two-way split has left and right counts ``l`` and ``r``, and a ``score`` of floor(2,000,000 * a / (l + r)).
    The lowest-scoring split is used, taking the first on ties. ``n`` is the language's total word count. A phrase is
    dropped if it is nested in a longer frequent phrase that has at least ``nested_percent`` percent of its count.

    See ``count_frequent_phrases`` for tokenization and the handling of nulls, duplicate rows and other columns. Texts
    are not truncated, and empty input produces empty output.
    """
    scratch_dir = new_scratch_folder(docs.sparkSession, "phrase-counts")
    counts = write_table(
        count_frequent_phrases(docs, min_count, max_words), scratch_dir
    )
    phrases = counts.selectExpr(
        "lang", "phrase", "count AS a", "split(phrase, ' ') AS words"
    )
    candidates = phrases.filter("size(words) > 1")
    totals = counts.filter("phrase = ''").selectExpr("lang", "count AS n")
    scored = _find_weakest_splits(
        _drop_nested_phrases(candidates, nested_percent), counts
    )
    return skew_safe_join(scored, totals, ["lang"]).select(
        "lang", "phrase", "a", "l", "r", "n", "score"
    )


def get_top_collocations(collocations: DataFrame, n: int = 2000) -> DataFrame:
    """Return the top ``n`` per language by score, then count, then UTF-8 phrase order, with a 1-based ``rank``."""
    ranked = top_per_group(
        collocations, ["lang"], [desc("score"), desc("a"), "phrase"], n, "rank"
    )
    return ranked.selectExpr("lang", "bigint(rank) AS rank", "* EXCEPT (lang, rank)")


def _drop_nested_phrases(candidates: DataFrame, nested_percent: int) -> DataFrame:
    subphrases = (
        candidates.filter("size(words) > 2")
        .selectExpr("*", "explode(sequence(2, size(words) - 1)) AS n_words")
        .selectExpr("*", "explode(sequence(1, size(words) - n_words + 1)) AS first")
        .groupBy(
            "lang", expr("array_join(slice(words, first, n_words), ' ') AS phrase")
        )
        .agg(expr("max(a) AS longer"))
    )
    is_standalone = f"longer IS NULL OR 100 * {_widen_count('longer')} < {nested_percent} * {_widen_count('a')}"
    return (
        skew_safe_join(candidates, subphrases, ["lang", "phrase"], "left")
        .filter(is_standalone)
        .drop("longer")
    )


def _find_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return the lowest-scoring split of each phrase.

    A subphrase occurs at least as often as the full phrase, so ``counts`` always contains both sides of a split.
    """
    splits = candidates.selectExpr(
        "*", "explode(sequence(1, size(words) - 1)) AS k"
    ).selectExpr(
        "* EXCEPT (words)",
        "substring_index(phrase, ' ', k) AS l_part",
        "substring_index(phrase, ' ', k - size(words)) AS r_part",
    )
    for side in "lr":
        part_counts = counts.selectExpr(
            "lang", f"phrase AS {side}_part", f"count AS {side}"
        )
        splits = skew_safe_join(splits, part_counts, ["lang", f"{side}_part"]).drop(
            f"{side}_part"
        )
    score = expr(
        f"({_SCORE_SCALE} * {_widen_count('a')}) DIV ({_widen_count('l')} + r)"
    )
    return keep_first(
        splits.withColumn("score", score), ["lang", "phrase"], ["score", "k"]
    )


def _widen_count(count: str) -> str:
    """Return SQL that casts the count to a decimal, to avoid overflow in multiplication."""
    return f"CAST({count} AS DECIMAL(20))"
