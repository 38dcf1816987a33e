"""Streaming jobs that incrementally maintain the deduplicated credits and the title catalog."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode_outer, expr, shiftright, split
from pyspark.sql.streaming import DataStreamWriter

from screenlens.catalog.works import (
    CATALOG_COLUMNS,
    WORK_KEY,
    truncate_to_single_values,
    deduplicate_credits,
)
from screenlens.collection.credits import CREDIT_COLUMNS
from screenlens.functions.text import LIST_SEPARATOR
from screenlens.operators.columns import fill_missing
from screenlens.operators.groups import (
    HOT_KEY_MIN_ROWS,
    concat_by_group,
    build_hot_key_predicate,
)
from screenlens.sources.stored_tables import KeyedTable
from screenlens.sources.tables import SCHEMAS
from screenlens.streaming.first_rows import DeduplicatingStream
from screenlens.streaming.job import build_upsert_writer

# A work's lists are stored in blocks, each covering a range of 2 ** BLOCK_BITS ``seq`` values.
BLOCK_BITS = 12


class _CreditStream(DeduplicatingStream):
    table = "credits"
    columns = ["seq", *CREDIT_COLUMNS]
    keys = [*WORK_KEY, "person"]
    row_schema = SCHEMAS["credits"]

    def prepare(self, batch_df: DataFrame) -> DataFrame:
        return fill_missing(batch_df)


class CreditDeduplicator(_CreditStream):
    """Deduplicates credits by work and person, keeping the one with the lowest ``seq``."""

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._credits = KeyedTable(
            spark, f"{folder}/credits", self.row_schema, self.keys, ["~seq"]
        )

    def results_writer(self, changes: DataFrame) -> DataStreamWriter:
        return changes.filter("change = 1").writeStream.foreachBatch(self._store)

    def result(self) -> DataFrame:
        return self._credits.read()

    def _store(self, credits: DataFrame, batch_no: int) -> None:
        self._credits.write(deduplicate_credits(credits), batch_no)


class TitleCatalog(_CreditStream):
    """Maintains each work's cast and role lists as pre-aggregated blocks, recomputing only those a batch affects.

    Deduplication keeps a person's credit with the lowest ``seq``, regardless of arrival order. A late credit is
    inserted in order into its block, and the credit it supersedes is retracted from its own block. The aggregation
    state of a block holds its inserted and retracted credits.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._blocks = KeyedTable(
            spark,
            f"{folder}/works",
            f"{SCHEMAS['titles']}, block BIGINT",
            [*WORK_KEY, "block"],
        )

    def results_writer(self, changes: DataFrame) -> DataStreamWriter:
        credit_struct = "struct(seq, person, role_name, audience_score, release_year)"
        block_changes = changes.groupBy(
            *WORK_KEY, shiftright("seq", BLOCK_BITS).alias("block")
        ).agg(
            expr(f"collect_list(if(change = 1, {credit_struct}, NULL)) AS came"),
            expr("collect_list(if(change = -1, seq, NULL)) AS went"),
        )
        active_credits = expr(
            "sort_array(filter(came, credit -> NOT array_contains(went, credit.seq)))"
        )
        blocks = block_changes.withColumn("entries", active_credits).selectExpr(
            *WORK_KEY,
            "block",
            *(
                f"get(entries, 0).{name} AS {name}"
                for name in ("seq", "audience_score", "release_year")
            ),
            f"array_join(entries.person, '{LIST_SEPARATOR}') AS cast_list",
            f"array_join(entries.role_name, '{LIST_SEPARATOR}') AS role_list",
        )
        return build_upsert_writer(self._blocks, blocks)

    def result(self, heavy_rows: int = HOT_KEY_MIN_ROWS) -> DataFrame:
        """Return the catalog, concatenating each work's blocks in a single shuffle.

        Only hot keys (works with roughly ``heavy_rows`` or more stored names) take the slower skew-handling path.
        """
        cast_names = self._blocks.read_versions().select(
            *WORK_KEY, explode_outer(split("cast_list", LIST_SEPARATOR))
        )
        regular_blocks, hot_blocks = self._blocks.read_by_group(
            WORK_KEY, build_hot_key_predicate(cast_names, WORK_KEY, heavy_rows)
        )
        works = _concat_blocks(regular_blocks, heavy="false").unionByName(
            _concat_blocks(hot_blocks, heavy="true")
        )
        return truncate_to_single_values(works).selectExpr(
            "seq AS first_seq", *CATALOG_COLUMNS
        )


def _concat_blocks(blocks: DataFrame, heavy: str) -> DataFrame:
    list_columns = {name: name for name in ("cast_list", "role_list")}
    first_value_columns = ["audience_score", "release_year"]
    return concat_by_group(
        blocks.filter("seq IS NOT NULL"),
        WORK_KEY,
        "seq",
        list_columns,
        first_value_columns,
        heavy=heavy,
    )
