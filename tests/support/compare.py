"""Comparing results without regard to row order."""

import csv
import math
from pathlib import Path

from pyspark.sql import DataFrame


def collect_rows(result: DataFrame) -> list[dict]:
    return result.toArrow().to_pylist()


def assert_same_rows(
    result: DataFrame, expected: list[dict], tolerance: float = 1e-9
) -> None:
    """The result has exactly the expected rows, in its own columns; floats may differ by the tolerance."""
    columns = result.columns

    def in_order(rows: list[dict]) -> list[tuple]:
        return sorted(
            (tuple(row[column] for column in columns) for row in rows), key=_sort_key
        )

    found = in_order(collect_rows(result))
    wanted = in_order(expected)
    for found_row, wanted_row in zip(found, wanted):
        for column, a, b in zip(columns, found_row, wanted_row):
            close = (
                isinstance(a, float)
                and b is not None
                and math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-9)
            )
            assert (
                a == b or close
            ), f"{column}: {a!r} != {b!r}\n found {found_row}\nwanted {wanted_row}"
    assert len(found) == len(wanted)


def read_csv_files(folder: Path) -> list[list[list[str]]]:
    """The records of each CSV file under the folder, as another tool would read them."""
    files = []
    for path in sorted(folder.rglob("*.csv")):
        with path.open(encoding="utf-8", newline="") as lines:
            files.append(list(csv.reader(lines)))
    return files


def _sort_key(row: tuple) -> tuple:
    exact = [
        (value is not None, value) if not isinstance(value, float) else (True, 0)
        for value in row
    ]
    return exact, [value for value in row if isinstance(value, float)]
