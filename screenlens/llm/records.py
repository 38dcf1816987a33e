"""A ``mapInArrow`` wrapper for tasks that produce records one at a time, with widely varying sizes."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from screenlens.llm.corpus import SLICE_BYTES
from screenlens.sources.workspace import distribute_package


def map_records(
    df: DataFrame,
    generate_records: Callable[[Iterator[pa.RecordBatch]], Iterator[tuple[dict, int]]],
    schema: str,
) -> DataFrame:
    """Apply ``generate_records`` to each partition and emit its records in size-bounded batches.

    ``generate_records`` yields each record together with its estimated size in bytes.
    """
    use_large_types = (
        df.sparkSession.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, n_bytes = [], 0
        for record, size in generate_records(batches):
            buffer.append(record)
            n_bytes += size
            if n_bytes >= SLICE_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, n_bytes = [], 0
        if buffer:
            yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    distribute_package(df.sparkSession)
    return df.mapInArrow(process_partition, schema)
