"""Process text in Python using size-bounded Arrow batches."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gazeloom.session import register_module_by_value

register_module_by_value(__name__)

_SLICE_BYTES = 1 << 20


def iter_text_slices(texts: pa.Array, max_bytes: int = _SLICE_BYTES) -> Iterator[slice]:
    """Yield row slices with at most ``max_bytes`` of text. An oversized text gets its own slice."""
    offsets = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    start = 0
    while start < len(texts):
        candidate_end = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, side="right")) - 1
        )
        end = max(candidate_end, start + 1)
        yield slice(start, end)
        start = end


def map_texts(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Mapping[str, object]],
    schema: str,
) -> DataFrame:
    """Apply ``batch_fn`` to batches of about 1 MB of text, with ``text`` as UTF-8 bytes.

    ``text`` must not be null. ``batch_fn`` returns the columns of ``schema``, keyed by name.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_text_slices(batch["text"]):
                yield pa.RecordBatch.from_pydict(
                    batch_fn(batch[row_slice]), arrow_schema
                )

    return df.withColumn("text", col("text").cast("binary")).mapInArrow(
        process_batches, schema
    )
