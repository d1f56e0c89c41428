"""Helpers for processing text in Python workers in size-bounded Arrow chunks."""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

import carrel.llm

# Pickle this package by value so that it does not have to be installed on executors.
cloudpickle.register_pickle_by_value(carrel.llm)

# Bounds task memory, since intermediate arrays take tens of bytes per byte of text.
CHUNK_BYTES = 2 << 20

_MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

ChunkFunction = Callable[[pa.Array], pa.Array]


def with_arrow_column(
    df: DataFrame,
    name: str,
    result_type: str,
    make_chunk_fn: Callable[[], ChunkFunction],
    *,
    source: str = "text"
) -> DataFrame:
    """Add a column computed by an Arrow UDF from ``source``, which must be non-null. Only that column is sent to Python.

    Each task calls ``make_chunk_fn`` once and applies the returned function to every chunk.
    """

    def compute(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        chunk_fn = make_chunk_fn()
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch):
                yield chunk_fn(batch[chunk_slice])

    limit_arrow_batch_size(df)
    # The UDF is deterministic, but marking it nondeterministic stops Spark from re-evaluating it for a filter.
    return df.withColumn(
        name, F.arrow_udf(compute, result_type).asNondeterministic()(source)
    )


def limit_arrow_batch_size(df: DataFrame) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a limit."""
    conf = df.sparkSession.conf
    if conf.get(_MAX_BATCH_BYTES_KEY, None) is None:
        conf.set(_MAX_BATCH_BYTES_KEY, str(4 * CHUNK_BYTES))


def iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    """Return slices that divide a string or list array into chunks of about ``CHUNK_BYTES``, never splitting a value."""
    if pa.types.is_list(values.type):
        sizes = pc.list_value_length(values).to_numpy().astype(np.int64) * 4
    else:
        sizes = pc.binary_length(values).to_numpy().astype(np.int64)
    # Add a fixed overhead per value, since even an empty one takes a row in the intermediate arrays.
    chunk_ids = lengths_to_offsets(sizes + 256)[:-1] // CHUNK_BYTES
    boundaries = [*np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(), len(values)]
    return map(slice, boundaries, boundaries[1:])


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each flattened element belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build an Arrow list array from offsets and flattened values."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``i`` is ``ids[offsets[i]:offsets[i + 1]]``, as indices into ``vocabulary``."""

    vocabulary: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so per-word results can be computed once per chunk."""
    token_lists = pc.ascii_split_whitespace(texts)
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.filter(is_word).dictionary_encode()
    return TokenizedTexts(
        encoded.dictionary,
        encoded.indices.to_numpy(),
        lengths_to_offsets(is_word)[token_lists.offsets.to_numpy()],
    )
