"""Row reshaping: aligning parallel arrays by position."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def zip_explode(df: DataFrame, id_col: str, array_cols: list[str], id_out: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per array position, the i-th value of each array on row i (NULL when shorter).

    The id is wrapped in a one-element array and zipped too, so it lands on the first row only.
    A NULL array makes the whole zip NULL and the input row produces no output row. Columns in ``keep`` are on every row.
    """
    id_out = id_out or id_col
    arrays = df.select(F.array(F.col(id_col)).alias(id_out), *[F.col(c) for c in (*array_cols, *keep)])
    return arrays.select(*keep, F.inline(F.arrays_zip(*[F.col(c) for c in (id_out, *array_cols)])))
