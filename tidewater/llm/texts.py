"""Running a text function inside tasks, Arrow batch by Arrow batch.

Every operator that needs Python takes its documents through :func:`map_texts`: only the
key and the text leave the JVM, whatever else the table holds, and a batch is handed over
in slices of bounded size so that very long texts do not pile up in a worker.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

#: Bytes of text that a function sees at once, unless one text alone is longer.
SLICE_BYTES = 4_000_000

TextFunction = Callable[[list[str]], dict[str, list]]


def slices(sizes: list[int], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive ranges whose sizes add up to ``most`` at most, one item at least."""
    start, total = 0, 0
    for i, size in enumerate(sizes):
        if i > start and total + size > most:
            yield start, i
            start, total = i, 0
        total += size
    if start < len(sizes):
        yield start, len(sizes)


def map_texts(docs: DataFrame, columns: str, start: Callable[[], TextFunction],
              key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key`` and the ``columns`` (a DDL list) that a function computes from each text.

    ``start`` runs once per task and returns the function, which maps a list of texts to
    equally long lists by column name. A NULL text is handed over as an empty one.
    """
    source = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    schema = StructType([source.schema[0], *StructType.fromDDL(columns)])
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = start()
        for batch in batches:
            for a, b in slices(pc.binary_length(batch.column(1)).to_pylist()):
                found = compute(batch.column(1).slice(a, b - a).to_pylist())
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(a, b - a).cast(arrow.field(0).type),
                     *(pa.array(found[f.name], f.type) for f in list(arrow)[1:])], schema=arrow)

    return source.mapInArrow(run, schema)
