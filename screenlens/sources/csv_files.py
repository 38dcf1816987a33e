"""Write CSV that spreadsheets and DataFrame libraries read losslessly, and read CSV that may be malformed.

Quotes are escaped by doubling, backslashes are literal and quoted fields may contain line breaks. The validating
reader splits, validates and numbers a small file's records in one task, without a shuffle. Large files are streamed
by line and distributed in blocks of complete records, which are validated by the same rules. ``read_written_csv``
streams files without validation.
"""

from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    expr,
    isnull,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from screenlens.functions.text import missing_as_null
from screenlens.operators.columns import fill_missing
from screenlens.operators.joins import skew_safe_join
from screenlens.operators.ordering import number_rows
from screenlens.sources.layouts import INDEX, Layout, data_columns
from screenlens.sources.workspace import checkpoint

# A field is an optional quoted part, whose closing quote may be missing, then text up to a comma or line end.
_QUOTED_CONTENT = r'(?:[^"]++|"")*+'
_FIELD = rf'(?:"{_QUOTED_CONTENT}"?)?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = rf"(?:\A\uFEFF)?+({_FIELD}(?:,{_FIELD})*+)(?:\r?\n|\z)"

# Patterns for text with no unclosed quotes, and for the remainder of a record that was split inside quotes.
_CLOSED_FIELD = rf'(?:"{_QUOTED_CONTENT}"|(?!"))[^,\n]*+'
_ALL_QUOTES_CLOSED = rf"\A{_CLOSED_FIELD}(?:[,\n]{_CLOSED_FIELD})*+\z"
_REST_OF_RECORD = rf'\A{_QUOTED_CONTENT}"?+[^,\n]*+(?:,{_FIELD})*+(?:\r?\n|\z)'

# File extensions that Spark recognizes as compressed.
_COMPRESSED_SUFFIX = r"\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"

_DIALECT = {
    "escape": '"',
    # By default this is NUL, which the parser then drops from quoted fields.
    "charToEscapeQuoteEscaping": '"',
    "lineSep": "\n",
    "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd",
}
_WRITE_OPTIONS = {
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(
    df: DataFrame, folder: str, layout: Layout, split_by: Sequence[str] = ()
) -> None:
    """Overwrite ``folder`` with CSV files that each start with the layout's header.

    Null and ``''`` are both written as empty fields. The output is partitioned by the ``split_by`` columns.
    """
    renamed_df = df.select(*layout, *split_by).toDF(*layout.values(), *split_by)
    writer = renamed_df.write.mode("overwrite").partitionBy(*split_by)
    writer.options(header=True, **_DIALECT, **_WRITE_OPTIONS).csv(folder)


def write_csv_indexed(
    df: DataFrame, folder: str, layout: Layout, order_by: Sequence[str], start: int = 0
) -> None:
    """Write CSV with a consecutive row index in the unnamed first field, preserving row order across files."""
    write_csv(number_rows(df, order_by, INDEX, start), folder, layout)


def read_written_csv(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    types: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read the output of ``write_csv``. Empty fields become null, and column types default to string."""
    types = {INDEX: "BIGINT", **(types or {})}
    schema = ", ".join(
        f"`{header}` {types.get(column, 'STRING')}" for column, header in layout.items()
    )
    return (
        spark.read.schema(schema)
        .options(header=True, multiLine=True, **_DIALECT)
        .csv(folder)
        .toDF(*layout)
    )


def scan_records(
    spark: SparkSession,
    folder: str,
    layout: Layout,
    path_field: str = "file_path",
    max_whole_bytes: int = 8 << 20,
    block_bytes: int = 1 << 20,
) -> DataFrame:
    """Recursively read all CSV records under ``folder`` as strings and validate them against the layout.

    In addition to the layout's columns, where empty fields are null, each record has:

    * ``file_path``: the source file's full path, or just its name with ``path_field='file_name'``;
    * ``record_no``: its zero-based index in the file, ignoring blank lines;
    * ``verdict``: its shape from ``parse_records``, except ``repeated_header`` for a later header, and
      ``wrong_header`` for all records of a file that does not start with the layout's header;
    * ``pos``: its zero-based index among the file's valid records;
    * ``unparsed``: its raw text, if it has the wrong number of fields.

    Files larger than ``max_whole_bytes``, and compressed files of any size, are processed in blocks of about
    ``block_bytes``, with identical results.
    """
    records_col = parse_records("value", header_fields(layout)).alias("records")
    is_compressed = col("_metadata.file_name").rlike(_COMPRESSED_SUFFIX)
    is_large = (col("_metadata.file_size") > max_whole_bytes) | is_compressed
    raw_files = spark.read.text(folder, wholetext=True, recursiveFileLookup=True)
    small_files = raw_files.filter(~is_large).select(
        col(f"_metadata.{path_field}").alias("file_path"), records_col
    )
    blocks = small_files.selectExpr(
        "*", "get(records, 0).shape AS opening", "0L AS first_no", "0L AS first_pos"
    )
    if raw_files.filter(is_large).rdd.getNumPartitions():
        lines = spark.read.text(folder, lineSep="\n", recursiveFileLookup=True).filter(
            is_large
        )
        chunks = _chunk_lines(lines, block_bytes)
        fields = spark.read.text(folder, lineSep=",", recursiveFileLookup=True).filter(
            is_compressed
        )
        if fields.rdd.getNumPartitions():
            chunks = _with_uncompressed_sizes(chunks, fields)
        aligned = _align_to_record_boundaries(chunks).select(
            "file", "block", records_col
        )
        blocks = blocks.union(
            _with_block_offsets(aligned)
            .withColumn("file_path", col("file")[path_field])
            .select(blocks.columns)
        )

    valid_first = "filter(records, one -> one.shape = 'sound') || filter(records, one -> one.shape != 'sound')"
    records = blocks.selectExpr(
        "* EXCEPT (records)", f"posexplode({valid_first}) AS (pos, record)"
    )
    return records.selectExpr(
        "file_path",
        "first_no + record.record_no AS record_no",
        *(
            f"nullif(get(record.fields, {index}), '') AS {column}"
            for index, column in enumerate(layout)
        ),
        "record.unparsed",
        """CASE WHEN opening != 'header' THEN 'wrong_header'
                WHEN record.shape = 'header' AND first_no + record.record_no > 0 THEN 'repeated_header'
                ELSE record.shape END AS verdict""",
        "first_pos + pos AS pos",
    )


def parse_records(text_col: str, header: Column) -> Column:
    """Parse a column of file contents into records with ``record_no``, ``fields``, ``unparsed`` and ``shape``.

    The shape is ``header``, ``sound`` (valid), ``short`` (too few fields) or ``wide`` (too many). Records end at an
    unquoted LF or CRLF, any other CR is literal, and a leading byte-order mark is skipped.
    """

    def parse_fields(record: Column) -> Column:
        raw_fields = regexp_extract_all(
            concat(lit(","), record), lit(f",({_FIELD})"), 1
        )
        return struct(
            record.alias("text"), transform(raw_fields, _unquote).alias("fields")
        )

    def classify_record(record: Column, index: Column) -> Column:
        size_diff = size(record.fields) - size(header)
        shape = (
            when(record.fields == header, "header")
            .when(size_diff == 0, "sound")
            .when(size_diff < 0, "short")
        )
        return struct(
            index.alias("record_no"),
            record.fields.alias("fields"),
            when(size_diff != 0, record.text).alias("unparsed"),
            shape.otherwise("wide").alias("shape"),
        )

    raw_records = array_remove(regexp_extract_all(text_col, lit(_RECORD), 1), "")
    return transform(transform(raw_records, parse_fields), classify_record)


def header_fields(layout: Layout) -> Column:
    """Return the layout's headers as an array literal."""
    return lit(list(layout.values()))


def select_valid_rows(records: DataFrame, layout: Layout) -> DataFrame:
    """Select a scan's valid records without the saved index, converting empty fields and NA tokens to null."""
    value_cols = [
        missing_as_null(col(column)).alias(column) for column in data_columns(layout)
    ]
    return records.filter("verdict = 'sound'").select("file_path", "pos", *value_cols)


def with_file_order_seq(df: DataFrame) -> DataFrame:
    """Replace ``file_path`` and ``pos`` with a composite sort key, ``seq``, as the saved index restarts per file."""
    return df.selectExpr("struct(file_path, pos) AS seq", "* EXCEPT (file_path, pos)")


def read_csv_table(spark: SparkSession, folder: str, layout: Layout) -> DataFrame:
    """Read the valid rows of a CSV file or folder as an input table with a ``seq`` column."""
    return with_file_order_seq(
        select_valid_rows(scan_records(spark, folder, layout), layout)
    )


def select_raw_columns(
    records: DataFrame, layout: Layout, headers: Sequence[str]
) -> DataFrame:
    """Select the columns for ``headers`` from valid records as raw strings, without null conversion."""
    header_to_column = {header: column for column, header in layout.items()}
    columns = [header_to_column[header] for header in headers]
    return fill_missing(
        records.filter("verdict = 'sound'").select("file_path", "pos", *columns)
    )


def select_invalid_records(records: DataFrame) -> DataFrame:
    """Select a scan's invalid records, with the rejection reason in ``verdict``."""
    return records.filter("verdict NOT IN ('sound', 'header')").drop("pos")


def _chunk_lines(lines: DataFrame, chunk_bytes: int) -> DataFrame:
    """Join LF-terminated lines into ``text`` chunks of about ``chunk_bytes``, ordered by ``run`` within a ``file``."""

    def concat_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            path_ids = batch["file"].field("file_path").dictionary_encode().indices
            bins = (
                np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
                // chunk_bytes
            )
            starts = np.flatnonzero(
                np.diff(
                    [path_ids.to_numpy(), batch["split"].to_numpy(), bins], prepend=-1
                ).any(0)
            )
            line_groups = pa.LargeListArray.from_arrays(
                np.append(starts, len(batch)), batch["text"]
            )
            joined = pc.binary_join(line_groups, pa.scalar(b"", batch["text"].type))
            yield pa.record_batch(
                [*batch.drop_columns("text").take(starts).columns, joined],
                schema=batch.schema,
            )

    lines_with_metadata = lines.select(
        struct(
            "_metadata.file_path", "_metadata.file_name", "_metadata.file_size"
        ).alias("file"),
        col("_metadata.file_block_start").alias("split"),
        concat("value", lit("\n")).cast("binary").alias("text"),
    )
    chunks = lines_with_metadata.mapInArrow(concat_lines, lines_with_metadata.schema)
    return checkpoint(
        chunks.selectExpr(
            "file",
            "struct(split, monotonically_increasing_id()) AS run",
            "string(text) AS text",
        )
    )


def _with_uncompressed_sizes(chunks: DataFrame, fields: DataFrame) -> DataFrame:
    """Set each compressed file's ``file_size`` to its uncompressed size, which is needed to detect a trailing LF.

    The text reader does not report whether a file ends in its separator, so the byte count is one too high if it does
    not. No file ends in both an LF and a comma, so it ends in an LF exactly when the byte count from lines is less
    than the byte count from ``fields``.
    """
    line_bytes = chunks.groupBy("file.file_path").agg(
        expr("sum(octet_length(text)) AS size")
    )
    field_bytes = fields.groupBy("_metadata.file_path").agg(
        expr("sum(octet_length(value) + 1) AS size")
    )
    byte_counts = field_bytes.toDF("path", "by_fields").join(
        line_bytes.toDF("path", "by_lines"), "path"
    )
    sizes = byte_counts.selectExpr(
        "path", "by_lines - int(by_lines >= by_fields) AS size"
    )
    joined = skew_safe_join(
        chunks.withColumn("path", col("file.file_path")), sizes, ["path"], "left"
    )
    file_col = col("file").withField("file_size", coalesce("size", "file.file_size"))
    return joined.select(file_col.alias("file"), "run", "text")


def _align_to_record_boundaries(chunks: DataFrame) -> DataFrame:
    """Move chunk boundaries that fall inside quotes to the record's end; return ``file``, ``block`` and ``value``.

    Each chunk is evaluated for both initial states, outside and inside quotes, so only a few flags per chunk need to
    be propagated through a file. A chunk either ends in the same state in both cases, or preserves or inverts its
    initial state.
    """
    text = col("text")
    remainder = regexp_extract(text, _REST_OF_RECORD, 0)
    quote_flags = chunks.select(
        "file",
        "run",
        octet_length("text").alias("n_bytes"),
        (~text.rlike(_ALL_QUOTES_CLOSED)).alias("opens"),
        (~concat(lit('"'), "text").rlike(_ALL_QUOTES_CLOSED)).alias("stays_open"),
        concat(lit('"'), remainder).rlike(_ALL_QUOTES_CLOSED).alias("ends_record"),
    )
    window = "OVER (PARTITION BY file ORDER BY run)"
    quote_states = (
        quote_flags.selectExpr("*", f"count_if(opens = stays_open) {window} AS stretch")
        .selectExpr(
            "*",
            "count_if(opens) OVER (PARTITION BY file, stretch ORDER BY run) % 2 = 1 AS ends_open",
        )
        .selectExpr("*", f"lag(ends_open, 1, false) {window} AS starts_open")
        .selectExpr(
            "file",
            "run",
            "starts_open",
            "ends_record",
            f"count_if(NOT starts_open OR ends_record) {window} AS block",
            # An added trailing LF makes the total one byte too high, minus three if a byte-order mark was skipped.
            f"lead(run) {window} IS NULL AND sum(n_bytes) {window} - file.file_size IN (1, -2) AS has_extra_lf",
        )
    )
    parts = (
        chunks.join(quote_states, ["file", "run"])
        .withColumn(
            "text",
            when(col("has_extra_lf"), regexp_replace(text, r"\n\z", "")).otherwise(
                text
            ),
        )
        .withColumn("head", when(col("starts_open") & col("ends_record"), remainder))
        .withColumn(
            "tail",
            when(isnull("head"), text).otherwise(
                regexp_replace(text, _REST_OF_RECORD, "")
            ),
        )
        .selectExpr(
            "file", "run", "stack(2, block - 1, head, block, tail) AS (block, part)"
        )
        .filter("part != ''")
    )
    sorted_parts = sort_array(collect_list(struct("run", "part")))
    # Prepend a blank line so that a U+FEFF at the start of a block is not mistaken for a byte-order mark.
    return parts.groupBy("file", "block").agg(
        concat_ws("", lit("\n"), sorted_parts["part"]).alias("value")
    )


def _with_block_offsets(blocks: DataFrame) -> DataFrame:
    """Add the shape of each file's first record, and the total and valid record counts preceding each block."""
    blocks = checkpoint(blocks)
    counts = blocks.selectExpr(
        "file",
        "block",
        "get(records, 0).shape AS shape",
        "size(records) AS n_records",
        "size(filter(records, one -> one.shape = 'sound')) AS n_sound",
    )
    window = "OVER (PARTITION BY file ORDER BY block)"
    offsets = counts.selectExpr(
        "file",
        "block",
        f"first(shape, true) {window} AS opening",
        f"sum(n_records) {window} - n_records AS first_no",
        f"sum(n_sound) {window} - n_sound AS first_pos",
    )
    return blocks.join(offsets, ["file", "block"])


def _unquote(field: Column) -> Column:
    content = replace(
        regexp_extract(field, f'^"({_QUOTED_CONTENT})', 1), lit('""'), lit('"')
    )
    suffix = regexp_extract(field, f'(?s)^"{_QUOTED_CONTENT}"?(.*)', 1)
    return when(field.startswith('"'), concat(content, suffix)).otherwise(field)
