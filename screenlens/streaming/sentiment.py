"""Streaming jobs that label reviews with their sentiment. Each review is scored once, on ingestion."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, trunc
from pyspark.sql.streaming import DataStreamWriter

from screenlens.collection.reviews import REVIEW_COLUMNS, REVIEW_DEDUP_KEY
from screenlens.operators.partitions import rebalance_scan
from screenlens.sentiment.labelling import label_reviews
from screenlens.sentiment.lexicon import Lexicon
from screenlens.sources.stored_tables import AppendOnlyTable, KeyedTable
from screenlens.sources.tables import SCHEMAS
from screenlens.streaming.first_rows import DeduplicatingStream
from screenlens.streaming.job import StreamJob, build_upsert_writer


class ReviewSentiment(StreamJob):
    """Cleans, scores and labels every complete review, and appends it to a table."""

    table = "reviews"
    columns = ["seq", *REVIEW_COLUMNS]

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        label_schema = "title_score DOUBLE, text_score DOUBLE, title_polarity STRING, text_polarity STRING"
        self._labelled = AppendOnlyTable(
            spark, f"{folder}/labelled", f"{SCHEMAS['reviews']}, {label_schema}"
        )

    def writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._labelled.read()

    def _store(self, reviews: DataFrame, batch_no: int) -> None:
        self._labelled.write(
            label_reviews(rebalance_scan(reviews), self._lexicon), batch_no
        )


class WeeklySentiment(DeduplicatingStream):
    """Counts reviews per title, week and polarity, keeping only the lowest ``seq`` among duplicates.

    If a late duplicate supersedes a counted review, its label is added to the counts and the old label is retracted.
    """

    table = "reviews"
    columns = ["seq", *REVIEW_COLUMNS]
    keys = REVIEW_DEDUP_KEY
    row_schema = "url STRING, review_author STRING, review_date DATE, review_title STRING, seq BIGINT, text_polarity STRING"

    def __init__(self, spark: SparkSession, folder: str, lexicon: Lexicon):
        super().__init__(spark, folder)
        self._lexicon = lexicon
        schema = "url STRING, week_start DATE, n_reviews BIGINT, n_positive BIGINT, n_neutral BIGINT, n_negative BIGINT"
        self._weeks = KeyedTable(
            spark, f"{folder}/weeks", schema, ["url", "week_start"]
        )

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return label_reviews(rebalance_scan(batch_df), self._lexicon).select(
            *REVIEW_DEDUP_KEY, "seq", "text_polarity"
        )

    def results_writer(self, changes: DataFrame) -> DataStreamWriter:
        polarities = ("positive", "neutral", "negative")
        counts = [
            expr(f"sum(if(text_polarity = '{polarity}', change, 0)) AS n_{polarity}")
            for polarity in polarities
        ]
        by_title_week = changes.groupBy(
            "url", trunc("review_date", "week").alias("week_start")
        )
        return build_upsert_writer(
            self._weeks, by_title_week.agg(expr("sum(change) AS n_reviews"), *counts)
        )

    def result(self) -> DataFrame:
        return self._weeks.read()
