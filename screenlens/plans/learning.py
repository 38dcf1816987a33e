"""Model training and inference jobs. Jobs with a held-out set write evaluation metrics to ``report``."""

from pyspark.sql import DataFrame, SparkSession

from screenlens.learning import audience, classifier, recommendations, topics
from screenlens.plans.catalog import typed_titles
from screenlens.plans.inputs import read_reviews
from screenlens.sentiment.labelling import clean_reviews, with_judgements
from screenlens.sources.tables import read_table, write_report, write_table
from screenlens.sources.workspace import checkpoint, resolve_output_folder


def sentiment_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a classifier on human labels, save it as ``model`` and predict sentiment for every complete review."""
    folder = resolve_output_folder(spark, output_dir)
    reviews = read_reviews(spark, data_dir)
    labels = read_table(spark, data_dir, "review_labels")
    model = classifier.train_classifier(
        clean_reviews(with_judgements(reviews, labels.filter("NOT held_out")))
    )
    model = write_table(model, f"{folder}/model")
    predictions = classifier.predict(classifier.split_reviews(reviews, labels), model)
    predictions = checkpoint(
        predictions.select("seq", "split_name", "label_polarity", "predicted_polarity")
    )
    write_report(classifier.compute_held_out_accuracy(predictions), f"{folder}/report")
    return predictions


def audience_score_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict every work's audience score with a model trained on works released before 2015."""
    predictions = audience.predict_audience_scores(typed_titles(spark, data_dir))
    write_report(
        audience.compute_held_out_rmse(predictions),
        f"{resolve_output_folder(spark, output_dir)}/report",
    )
    return predictions.select(
        "row_index", "title", "split_name", "audience_pct", "predicted_pct"
    )


def title_recommendations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recommend ten new titles to each author who has reviewed at least three.

    Each author's most recently reviewed title is held out from training.
    """
    interactions = recommendations.split_pairs(read_table(spark, data_dir, "reviews"))
    recommended_titles = checkpoint(recommendations.recommend(interactions))
    write_report(
        recommendations.compute_held_out_hit_rate(interactions, recommended_titles),
        f"{resolve_output_folder(spark, output_dir)}/report",
    )
    return recommended_titles


def review_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a topic model on review bodies and return each title's topic distribution with the topic terms."""
    return topics.fit_review_topics(read_reviews(spark, data_dir))
