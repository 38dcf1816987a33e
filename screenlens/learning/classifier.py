"""A three-class sentiment classifier trained on human-labelled reviews.

It uses naive Bayes over the words of the headline and body. The model is a table with one row per term, so it scales
to any vocabulary size: training is a single aggregation, and prediction joins a review's terms to the table.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from screenlens.operators.joins import skew_safe_join
from screenlens.sentiment.labelling import POLARITIES, clean_reviews, with_judgements
from screenlens.sentiment.tokens import CONTRACTION, let, tokenize_lowercase_sql
from screenlens.sources.workspace import checkpoint

MIN_REVIEWS_PER_TERM = 3

# Log-likelihoods are stored as fixed-point integers, so that their sum does not depend on the order of addition.
_FIXED_POINT_SCALE = "1e9D"

# A word becomes a separate, negated feature when one of these appears within the three preceding tokens.
NEGATIONS = (
    "not",
    "no",
    "never",
    "neither",
    "nor",
    "nothing",
    "nowhere",
    "cannot",
    "without",
    "dont",
    "isnt",
)


def split_reviews(reviews: DataFrame, judgements: DataFrame) -> DataFrame:
    """Clean the reviews and add ``label_polarity`` and ``split_name`` (train, test or unlabelled)."""
    return with_judgements(clean_reviews(reviews), judgements, "left").selectExpr(
        "* EXCEPT (polarity, held_out)",
        "CASE WHEN polarity IS NULL THEN 'unlabelled' WHEN held_out THEN 'test' ELSE 'train' END AS split_name",
        "polarity AS label_polarity",
    )


def train_classifier(labelled: DataFrame) -> DataFrame:
    """Train on cleaned reviews with a ``polarity``, and return each ``term`` with its log-likelihood per label.

    The empty term also encodes the class priors. A label with no training reviews gets null weights.
    """
    count_exprs = [
        expr(f"count_if(polarity = '{label}') AS {label}") for label in POLARITIES
    ]
    counts = (
        labelled.selectExpr("polarity", f"explode({_build_terms_sql()}) AS term")
        .groupBy("term")
        .agg(*count_exprs)
    )
    counts = checkpoint(
        counts.filter(
            f"term = '' OR {' + '.join(POLARITIES)} >= {MIN_REVIEWS_PER_TERM}"
        )
    )
    total_exprs = [
        f"struct(sum({label}) + count(*), max(if(term = '', {label}, 0))) AS {label}"
        for label in POLARITIES
    ]

    def build_weight_sql(label: str, smoothed_total: int, n_reviews: int) -> str:
        likelihood = (
            f"({label} + 1) / {smoothed_total} * if(term = '', {n_reviews}, 1)"
            if n_reviews
            else "NULL"
        )
        return f"bigint(ln({likelihood}) * {_FIXED_POINT_SCALE}) AS {label}"

    label_totals = counts.selectExpr(*total_exprs).first()
    return counts.selectExpr(
        "term", *(build_weight_sql(label, *label_totals[label]) for label in POLARITIES)
    )


def predict(reviews: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_polarity`` to cleaned reviews. A model trained on no labelled reviews predicts ``neutral``."""
    term_weights = skew_safe_join(
        reviews.selectExpr("seq", f"explode({_build_terms_sql()}) AS term"),
        model,
        ["term"],
    )
    label_scores = ", ".join(
        f"struct(sum({label}) AS total, '{label}' AS label)" for label in POLARITIES
    )
    predictions = term_weights.groupBy("seq").agg(
        expr(f"greatest({label_scores}).label AS predicted_polarity")
    )
    return reviews.join(predictions, "seq", "left").fillna(
        {"predicted_polarity": "neutral"}
    )


def classify_reviews(reviews: DataFrame, model_folder: str) -> DataFrame:
    """Clean the reviews and add ``predicted_polarity`` using a saved model, without retraining."""
    return predict(
        clean_reviews(reviews), reviews.sparkSession.read.parquet(model_folder)
    )


def compute_held_out_accuracy(predictions: DataFrame) -> DataFrame:
    """Compute the test-set accuracy of the model and of always predicting the test set's majority class."""
    by_label = (
        predictions.filter("split_name = 'test'")
        .groupBy("label_polarity")
        .agg(
            expr("count(*) AS n"),
            expr("count_if(predicted_polarity = label_polarity) AS n_correct"),
        )
    )
    return by_label.selectExpr(
        "ifnull(sum(n), 0) AS n_test",
        "sum(n_correct) / sum(n) AS accuracy",
        "max(n) / sum(n) AS majority_share",
    )


def _build_terms_sql() -> str:
    """Build the SQL expression for a review's distinct terms, which always include the empty term.

    Headline words appear twice, once with a prefix, because they carry more signal than body words.
    """
    return let(
        "array_distinct(array('') || headline || transform(headline, term -> 'headline ' || term) || said)",
        headline=_mark_negated_words("review_title"),
        said=_mark_negated_words("review_text"),
    )


def _mark_negated_words(text: str) -> str:
    is_negation = f"word IN {NEGATIONS!r} OR endswith(word, {CONTRACTION}) OR endswith(word, 'n’t')"
    is_negated = " OR ".join(
        f"get(negations, i - {distance})" for distance in (1, 2, 3)
    )
    return let(
        f"transform(words, (word, i) -> if({is_negated}, 'not ' || word, word))",
        words=tokenize_lowercase_sql(text),
        negations=f"transform(words, word -> {is_negation})",
    )
