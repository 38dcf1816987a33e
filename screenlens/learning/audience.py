"""Predict a work's audience score from its critic score, box office and cast size."""

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, lit

# Temporal split: works from this year on are held out, so the test set is newer than the training set.
FIRST_TEST_YEAR = 2015

DEFAULT_PCT = 50.0

# Missing values are imputed as 0 and flagged by an indicator feature, whose coefficient captures their effect.
_FEATURES = {
    "critic_level": "ifnull(critic_pct, 0)",
    "no_critic_score": "int(critic_pct IS NULL)",
    "takings": "ln(1 + ifnull(box_office_usd, 0))",
    "no_box_office": "int(box_office_usd IS NULL)",
    "cast_level": "ln(1 + cast_size)",
}


def predict_audience_scores(
    works: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> DataFrame:
    """Add ``split_name`` and ``predicted_pct`` to typed works, using a ridge regression fit on the older works.

    The normal equations take one pass, and their size depends only on the number of features.
    """
    split_sql = f"""
        CASE WHEN audience_pct IS NULL OR title_year IS NULL THEN 'unlabelled'
             WHEN title_year < {first_test_year} THEN 'train' ELSE 'test' END AS split_name"""
    with_features = works.selectExpr(
        "*", split_sql, *(f"{expr} AS {name}" for name, expr in _FEATURES.items())
    )
    examples = VectorAssembler(
        inputCols=list(_FEATURES), outputCol="features"
    ).transform(with_features)
    train = examples.filter("split_name = 'train'")
    if train.isEmpty():
        predictions = examples.withColumn("prediction", lit(DEFAULT_PCT))
    else:
        regression = LinearRegression(
            labelCol="audience_pct", regParam=0.1, solver="normal"
        )
        predictions = regression.fit(train).transform(examples)
    return predictions.selectExpr(
        *works.columns,
        "split_name",
        "greatest(0D, least(100D, prediction)) AS predicted_pct",
    )


def compute_held_out_rmse(predictions: DataFrame) -> DataFrame:
    """Compute the test-set RMSE of the model and of a baseline that always predicts the training mean."""
    train_mean = (
        predictions.filter("split_name = 'train'").select(avg("audience_pct")).scalar()
    )
    return (
        predictions.filter("split_name = 'test'")
        .withColumn("train_mean", train_mean)
        .selectExpr(
            "count(*) AS n_test",
            "sqrt(avg(pow(predicted_pct - audience_pct, 2))) AS rmse",
            "sqrt(avg(pow(train_mean - audience_pct, 2))) AS baseline_rmse",
        )
    )
