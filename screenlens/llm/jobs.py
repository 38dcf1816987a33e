"""Corpus jobs. Each reads its tables from ``data_dir``, applies one operator to all rows and returns a report."""

from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, concat_ws, lit, sha2, size, transform

from screenlens.llm.backoff import score_with_backoff
from screenlens.llm.chat_readback import format_and_read_back
from screenlens.llm.clustering import (
    assign_clusters,
    fit_centroids,
    quantise,
    with_inertia,
)
from screenlens.llm.collocations import get_top_collocations, find_collocations
from screenlens.llm.compression_quality import score_quality, train_quality_model
from screenlens.llm.corpus import read_corpus_table
from screenlens.llm.decontamination import flag_matches, search_benchmark
from screenlens.llm.labelled import is_held_out, get_training_labels
from screenlens.llm.line_rules import clean_lines
from screenlens.llm.main_text import extract_main_text, train_block_labeller
from screenlens.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from screenlens.llm.packing import pack_documents
from screenlens.llm.secret_scan import find_secrets
from screenlens.llm.token_files import read_token_files, write_token_files
from screenlens.llm.tokenizing import TokenizerFile
from screenlens.llm.toxicity import score_toxicity, train_toxicity_model
from screenlens.sources.tables import write_table
from screenlens.sources.workspace import resolve_output_folder

STORAGE_TOKENIZER = TokenizerFile("byte_bpe_50k.json", end_id=2)
PACKING_TOKENIZER = TokenizerFile("word_bpe_49k.json", end_id=1)
CHAT_TOKENIZER = TokenizerFile("byte_bpe_50k.json", end_id=50256, special_as_text=True)

TOXICITY_THRESHOLD = 0.5
QUALITY_THRESHOLD = 0.3

_GENERIC_SECRET_KINDS = ("assign", "access", "hex")


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing boilerplate such as menus, ads and comments."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return extract_main_text(pages, train_block_labeller(pages))


def token_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write entropy-coded token files, then read them back and report each document's offset and checksum."""
    folder = f"{resolve_output_folder(spark, output_dir)}/tokens"
    write_token_files(
        read_corpus_table(spark, data_dir, "documents"), folder, STORAGE_TOKENIZER
    )
    return read_token_files(spark, folder).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def line_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which documents pass line-level quality filtering, with the metrics behind each decision."""
    return clean_lines(read_corpus_table(spark, data_dir, "documents")).drop(
        "clean_text"
    )


def backoff_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a leave-one-out trigram backoff model."""
    return score_with_backoff(read_corpus_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity classifier on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_toxicity_model(
        docs, get_training_labels(read_corpus_table(spark, data_dir, "labels"), "toxic")
    )
    return _with_predictions(score_toxicity(docs, model), TOXICITY_THRESHOLD)


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates at 85% three-word shingle similarity and mark one document to keep per cluster."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=3, min_percent=85))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secrets in each document by kind and span, with counts and a digest for the three generic kinds."""
    scan_results = find_secrets(read_corpus_table(spark, data_dir, "documents"))

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    return scan_results.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in _GENERIC_SECRET_KINDS
        ),
        sha2(format_spans(filter_by_kind(*_GENERIC_SECRET_KINDS)), 256).alias(
            "base_sha256"
        ),
        format_spans(col("secrets")).alias("spans"),
    )


def benchmark_leaks(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units.

    Also writes an ``items`` table with the evidence type used for each item.
    """
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    matches, items = search_benchmark(docs, benchmark)
    write_table(items, f"{resolve_output_folder(spark, output_dir)}/items")
    return flag_matches(docs, matches)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a compression-based quality model on the training split and score every document."""
    docs = read_corpus_table(spark, data_dir, "documents")
    model = train_quality_model(
        docs,
        get_training_labels(read_corpus_table(spark, data_dir, "labels"), "quality"),
    )
    return _with_predictions(score_quality(docs, model), QUALITY_THRESHOLD)


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences and report the position of each chunk."""
    return pack_documents(
        read_corpus_table(spark, data_dir, "documents"), PACKING_TOKENIZER
    ).drop("ids")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 frequent phrases of two to four words per language, ranked by association score."""
    return get_top_collocations(
        find_collocations(read_corpus_table(spark, data_dir, "documents"))
    )


def embedding_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each embedding to one of 16 clusters and report its distance, the inertia and its centroid's digest."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    centroids = fit_centroids(vectors)
    digests = [
        sha256(",".join(map(str, centroid)).encode()).hexdigest()
        for centroid in centroids.tolist()
    ]
    digest = lit(digests).cast("array<string>")[col("cluster")]
    return with_inertia(assign_clusters(vectors, centroids)).withColumn(
        "centroid_sha256", digest
    )


def chat_trees(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write conversations as token prefix trees, then read them back and report counts and digests for each."""
    conversations = read_corpus_table(spark, data_dir, "conversations")
    return format_and_read_back(
        conversations,
        f"{resolve_output_folder(spark, output_dir)}/chat_trees",
        CHAT_TOKENIZER,
    )


def _with_predictions(scores: DataFrame, threshold: float) -> DataFrame:
    predicted = (col("score") >= threshold).cast("int")
    return scores.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
