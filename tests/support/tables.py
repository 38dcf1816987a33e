"""A directory of Parquet input tables that tests can read as Python rows or query with DuckDB."""

from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq

from screenlens.sources.tables import SCHEMAS

_ARROW_TYPES = {
    "BIGINT": pa.int64(),
    "INT": pa.int32(),
    "STRING": pa.string(),
    "BOOLEAN": pa.bool_(),
    "DATE": pa.date32(),
    "TIMESTAMP": pa.timestamp("us", "UTC"),
    "DECIMAL(4,2)": pa.decimal128(4, 2),
}


def arrow_table(name: str, rows: list[tuple]) -> pa.Table:
    schema = pa.schema(
        (column, _ARROW_TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[name].split(", "))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


class Tables:
    def __init__(self, folder: Path):
        self.folder = str(folder)

    @classmethod
    def write(cls, folder: Path, **rows_by_table: list[tuple]) -> "Tables":
        for name in SCHEMAS:
            pq.write_table(
                arrow_table(name, rows_by_table.get(name, [])),
                folder / f"{name}.parquet",
            )
        return cls(folder)

    def arrow(self, name: str) -> pa.Table:
        return pq.read_table(f"{self.folder}/{name}.parquet")

    def rows(self, name: str) -> list[dict]:
        return self.arrow(name).to_pylist()

    def query(self, sql: str, **overrides: list[tuple]) -> pa.Table:
        """Run SQL over the tables in DuckDB. ``overrides`` maps table names to replacement rows."""
        with duckdb.connect() as conn:
            for name in SCHEMAS:
                conn.register(
                    name,
                    (
                        arrow_table(name, overrides[name])
                        if name in overrides
                        else self.arrow(name)
                    ),
                )
            return conn.sql(sql).to_arrow_table()
