"""Running a numpy or text function over a DataFrame's texts in Arrow batches.

Every operator here that needs Python goes through :func:`map_texts`: Spark keeps
the partitioning, rows stream through the Python worker in slices of bounded
size, and nothing is grouped or collected.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

#: Bytes of text handled at once. A longer text makes a slice of its own.
SLICE_BYTES = 1_000_000


def slices(lengths: Sequence[int], most: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of at most ``most`` bytes, or of one row."""
    start = total = 0
    for i, n in enumerate(lengths):
        if i > start and total + n > most:
            yield start, i
            start, total = i, 0
        total += n
    if start < len(lengths):
        yield start, len(lengths)


def _length(column: pa.Array) -> pa.Array:
    return pc.list_value_length(column) if pa.types.is_list(column.type) else pc.binary_length(column)


def map_texts(df: DataFrame, fields: Sequence[T.StructField], texts: Sequence[str],
              function: Callable[[], Callable[..., list]]) -> DataFrame:
    """``df`` with the columns of ``fields`` added, computed from its ``texts`` columns.

    ``function`` is called once per task and returns what turns lists of strings
    (one list per text column, None for NULL) into one Arrow array or list per field.
    Columns already called like a new one are replaced.
    """
    new = [f.name.lower() for f in fields]
    rest = df.drop(*[n for n in df.columns if n.lower() in new and n not in texts])
    kept = [f for f in rest.schema.fields if f.name.lower() not in new]
    schema = T.StructType([*kept, *fields])
    names = [f.name for f in kept]
    kinds = [to_arrow_type(f.dataType) for f in fields]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compute = function()
        for batch in batches:
            columns = [batch.column(batch.schema.get_field_index(t)) for t in texts]
            if not batch.num_rows:
                continue
            sizes = [pc.fill_null(_length(c), 0).to_numpy() for c in columns]
            for start, end in slices(sum(sizes).tolist()):
                part = batch.slice(start, end - start)
                made = compute(*[c.slice(start, end - start).to_pylist() for c in columns])
                arrays = [m if isinstance(m, pa.Array) else pa.array(m, k) for m, k in zip(made, kinds, strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [*[part.column(part.schema.get_field_index(n)) for n in names], *arrays],
                    names=[*names, *[f.name for f in fields]])

    return rest.mapInArrow(run, schema)
