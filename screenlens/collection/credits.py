"""Parse filmography table rows into credits.

Film rows have six cells. TV rows have five because they omit the box office.
"""

from pyspark.sql import DataFrame

from screenlens.sources.layouts import CREDITS, data_columns

CREDIT_COLUMNS = data_columns(CREDITS)

TOO_MANY_CELLS = "size(array_remove(cells, '')) > 6"

_WITH_BOX_OFFICE = "if(size(cells) = 5, array_insert(cells, 5, '-'), cells)"


def credits_from_cells(df: DataFrame) -> DataFrame:
    """Replace ``cells`` and ``name`` with the credit columns, assigning non-empty cells from left to right.

    This matches how the stored credits were produced: an empty cell shifts later values left and leaves ``person``
    null. Rows with too many cells are dropped.
    """
    values_expr = f"array_append(array_remove({_WITH_BOX_OFFICE}, ''), name)"
    return _assign_credit_columns(df.filter(f"NOT {TOO_MANY_CELLS}"), values_expr)


def shape_credit_rows(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return credits with their columns aligned despite empty cells, and the rows rejected for their cell count."""
    has_valid_cell_count = "size(cells) IN (5, 6)"
    valid_rows = df.filter(has_valid_cell_count).selectExpr(
        "*", "array_contains(cells, '') AS had_empty_cell"
    )
    credits = _assign_credit_columns(
        valid_rows, f"array_append({_WITH_BOX_OFFICE}, name)"
    )
    reason_expr = "if(size(cells) < 5, 'too_few_cells', 'too_many_cells') AS reason"
    return (
        credits.selectExpr("* EXCEPT (had_empty_cell)", "had_empty_cell"),
        df.filter(f"NOT {has_valid_cell_count}").selectExpr("*", reason_expr),
    )


def _assign_credit_columns(df: DataFrame, values_expr: str) -> DataFrame:
    column_exprs = [
        f"get(_values, {index}) AS {column}"
        for index, column in enumerate(CREDIT_COLUMNS)
    ]
    return df.selectExpr("*", f"{values_expr} AS _values").selectExpr(
        "* EXCEPT (cells, name, _values)", *column_exprs
    )
