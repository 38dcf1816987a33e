"""Review activity metrics: distinct reviewers and reviewed titles."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

# 2 ** 14 HyperLogLog registers give a standard error of 0.8% using at most 8 kB per sketch.
SKETCH_BITS = 14


def estimate_distinct_reviewers(reviews: DataFrame) -> DataFrame:
    """Compute exact review counts and approximate distinct author and title counts by month, by year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall estimates.
    """

    def build_sketch(column: str) -> Column:
        # Sketches ignore empty strings, which must be counted here. A prefix includes them while preserving nulls.
        return expr(f"hll_sketch_agg(concat('=', {column}), {SKETCH_BITS}) AS {column}")

    monthly_sketches = (
        reviews.filter("review_date IS NOT NULL")
        .groupBy(expr("trunc(review_date, 'month') AS month"))
        .agg(
            expr("count(*) AS n_reviews"),
            build_sketch("review_author"),
            build_sketch("url"),
        )
    )
    periods_expr = "explode(array(date_format(month, 'yyyy-MM'), date_format(month, 'yyyy'), 'all')) AS period"
    return (
        monthly_sketches.selectExpr("*", periods_expr)
        .groupBy("period")
        .agg(
            expr("sum(n_reviews) AS n_reviews"),
            expr("hll_sketch_estimate(hll_union_agg(review_author)) AS approx_authors"),
            expr("hll_sketch_estimate(hll_union_agg(url)) AS approx_titles"),
        )
    )
