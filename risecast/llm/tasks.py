"""Run Python over the texts of a task, in pieces of bounded size."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from risecast.llm.corpus import text_or_empty, with_struct_fields
from risecast.sources.scratch import distribute_package

# Working arrays are some tens of times as large as the texts that they describe.
CHUNK_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]


def text_bytes() -> Column:
    return text_or_empty().cast("binary")


def iter_chunks(texts: pa.Array) -> Iterator[slice]:
    """Cut a batch into runs of whole texts with about ``PIECE_BYTES`` each."""
    piece_no = (
        np.cumsum(pc.binary_length(texts).to_numpy(), dtype=np.int64) // CHUNK_BYTES
    )
    starts = np.flatnonzero(np.diff(piece_no, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


def map_texts(
    docs: DataFrame,
    compute: Callable[..., Iterable[tuple]],
    columns: str,
    *more: Column
) -> DataFrame:
    """Add the ``columns`` (DDL) that ``compute`` makes of a list of UTF-8 texts, a tuple for each.

    Only the texts and the values of ``more``, as further lists, travel to Python.
    """
    schema = StructType.fromDDL(columns)
    record = to_arrow_type(schema)

    def over_batch(*values: pa.Array) -> pa.Array:
        results = []
        for piece in iter_chunks(values[0]):
            results += compute(*[column[piece].to_pylist() for column in values])
        return pa.array(results, record)

    distribute_package(docs.sparkSession)
    return with_struct_fields(
        docs, F.arrow_udf(over_batch, schema)(text_bytes(), *more)
    )


def map_batches(
    rows: DataFrame, convert: Callable[[Batches], Batches], columns: str
) -> DataFrame:
    """``mapInArrow`` for functions of this package."""
    distribute_package(rows.sparkSession)
    return rows.mapInArrow(convert, columns)
