"""Unpivot of the wide marketing-spend sheet into (channel, day, amount) rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ID_COLUMNS = ("Channel", "ingest_date")


def header_day(name: str) -> dt.date:
    """Day encoded in a sheet header: ``yyyy_MM_dd`` after any leading underscores.

    Raises ``ValueError`` for a header that is not such a date.
    """
    text = name.lstrip("_")
    try:
        return dt.datetime.strptime(text, "%Y_%m_%d").date()
    except ValueError as exc:
        raise ValueError(f"spend sheet column {name!r} is not a yyyy_MM_dd day") from exc


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def unpivot_days(sheet: DataFrame, ids: tuple[str, ...] = ID_COLUMNS) -> DataFrame:
    """One row per sheet row and non-NULL day cell: ids, ``day`` DATE, ``cell`` text.

    Headers are parsed once from the schema. Each row becomes an array of
    ``(day, cell)`` structs, NULL cells are dropped inside the array and the rest are
    expanded with ``inline``: one generator, linear in the number of columns. The
    expression is handed to Spark as one SQL string, because building it column by
    column from Python costs a round trip per column (seconds for a two-year sheet).
    Cells are cast to text, so a numeric day column keeps its values.
    """
    present_ids = [i for i in ids if i in sheet.columns]
    day_cols = [c for c in sheet.columns if c not in ids]
    cells = ", ".join(f"named_struct('day', DATE'{header_day(c).isoformat()}', "
                      f"'cell', CAST({_quoted(c)} AS STRING))" for c in day_cols)
    array = f"array({cells})" if day_cols else "CAST(array() AS ARRAY<STRUCT<day: DATE, cell: STRING>>)"
    return sheet.selectExpr(*[_quoted(i) for i in present_ids],
                            f"inline(filter({array}, x -> x.cell IS NOT NULL))")


def cell_amount(cell: str = "cell"):
    """Sheet cell text to a number: commas removed, strict cast ("9,864" -> 9864.0)."""
    return F.replace(F.col(cell), F.lit(","), F.lit("")).cast("double")
