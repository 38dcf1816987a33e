"""Five-stage pipeline from raw documents to packed training tokens. Each stage reads the previous stage's full output.

A stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the ``documents``, ``labels`` and ``benchmark`` tables.
All stages except the last preserve the input columns, including any extra ones. Every stage treats null text as
empty, processes long texts without truncation and returns an empty result for empty input.

Every stage sends text to Python in small Arrow batches. Large batches are copied several times in off-heap memory,
and the executor retains some of that memory afterwards. The batch size limit only applies to work executed before
the stage returns, so each stage materializes its Python steps instead of leaving them for the caller to evaluate.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from screenlens.llm.corpus import read_corpus_table
from screenlens.llm.decontamination import find_contamination
from screenlens.llm.jobs import PACKING_TOKENIZER, TOXICITY_THRESHOLD
from screenlens.llm.labelled import get_training_labels
from screenlens.llm.near_duplicates import find_near_duplicates
from screenlens.llm.packing import pack_documents
from screenlens.llm.secret_scan import redact_secrets
from screenlens.llm.selection import deduplicate_kept_documents, exclude_documents
from screenlens.llm.toxicity import score_toxicity, train_toxicity_model
from screenlens.session import limit_arrow_batch_size
from screenlens.sources.tables import write_table
from screenlens.sources.workspace import new_scratch_folder

# Executor heaps are fully grown by the last stage, so limit Python worker memory with small slices and a small cache.
_PACKING_SLICE_BYTES = 2 << 20
_SMALL_CACHE_TOKENIZER = replace(PACKING_TOKENIZER, max_known_words=300_000)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Empty texts are kept, and rows that share an id are dropped together."""
    labels = get_training_labels(read_corpus_table(spark, sf_dir, "labels"), "toxic")
    model = train_toxicity_model(read_corpus_table(spark, sf_dir, "documents"), labels)
    with limit_arrow_batch_size(spark):
        return exclude_documents(
            docs, score_toxicity(docs, model).filter(col("score") >= TOXICITY_THRESHOLD)
        )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Empty texts and null ids are kept.

    If several rows share an id, keep the one whose text sorts first.
    """
    with limit_arrow_batch_size(spark):
        return deduplicate_kept_documents(docs, find_near_duplicates(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item. Empty texts are kept, and rows sharing an id are dropped together."""
    with limit_arrow_batch_size(spark):
        return exclude_documents(
            docs,
            find_contamination(docs, read_corpus_table(spark, sf_dir, "benchmark")),
        )


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``. All rows are kept, including duplicates."""
    with limit_arrow_batch_size(spark):
        return write_table(redact_secrets(docs), new_scratch_folder(spark, "masked"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize every row and return its chunks, with their ids and positions in 2,048-token sequences.

    Duplicate rows are packed as separate documents.
    """
    with limit_arrow_batch_size(spark):
        return pack_documents(
            docs, _SMALL_CACHE_TOKENIZER, slice_bytes=_PACKING_SLICE_BYTES
        )


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("secrets", mask_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``. Each result is written to the shared folder and read back by the next stage."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    scratch_dir = new_scratch_folder(spark, "corpus")
    for name, stage in STAGES:
        docs = write_table(stage(spark, docs, sf_dir), f"{scratch_dir}/{name}")
    return docs
