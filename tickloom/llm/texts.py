"""Running array code over a column of texts, and cutting such a column into words and lines."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.session import ship_package

# Array code needs some tens of bytes per byte of text, so it gets about this much text at a time.
SLICE_BYTES = 1024**2

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
NOT_SPACE = ~np.isin(np.arange(256), list(b" \t\n\v\f\r"))

# The odd 64-bit number nearest to 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Columns = dict[str, np.ndarray | pa.Array | list]


def text_or_empty(column: str = "text") -> Column:
    """The text, with null read as empty."""
    return coalesce(col(column), lit(""))


def annotate_texts(
    rows: DataFrame, column: str, measure: Callable[[pa.Array], Columns], yields: str
) -> DataFrame:
    """Add the columns `yields`, which `measure` computes from arrays of the texts in `column`.

    Only the texts travel to Python, nulls as empty strings. Existing columns of the same names are replaced.
    """
    struct = StructType.fromDDL(yields)
    schema = to_arrow_schema(struct)

    def measure_texts(texts: pa.Array) -> pa.Array:
        parts = [
            to_record_batch(measure(texts[start:stop]), schema)
            for start, stop in iter_slice_bounds(texts)
        ]
        return pa.concat_batches(parts).to_struct_array()

    ship_package(rows.sparkSession)
    holder = struct.names[0]
    measured = rows.withColumn(
        holder, arrow_udf(measure_texts, struct)(text_or_empty(column))
    )
    return measured.withColumns({name: col(holder)[name] for name in struct.names})


def map_batches(
    rows: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    yields: str,
) -> DataFrame:
    """Stream each partition through `work`, which yields the columns `yields` by name."""
    struct = StructType.fromDDL(yields)
    schema = to_arrow_schema(struct)

    def work_on_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in work(batches):
            yield to_record_batch(columns, schema)

    ship_package(rows.sparkSession)
    return rows.mapInArrow(work_on_partition, struct)


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Each value of the ascending number `key`, with its rows as a stream of batches."""

    def runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            values, starts, counts = np.unique(
                batch[key].to_numpy(), return_index=True, return_counts=True
            )
            yield from zip(values.tolist(), map(batch.slice, starts, counts))

    return (
        (value, map(itemgetter(1), own))
        for value, own in groupby(runs(), itemgetter(0))
    )


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """The named columns in the order and types of `schema`."""

    def typed(values, kind: pa.DataType) -> pa.Array:
        return (
            values.cast(kind)
            if isinstance(values, pa.Array)
            else pa.array(values, kind)
        )

    return pa.record_batch(
        [typed(columns[field.name], field.type) for field in schema], schema=schema
    )


def iter_slice_bounds(
    texts: pa.Array, size: int = SLICE_BYTES
) -> Iterator[tuple[int, int]]:
    """Consecutive row ranges of about `size` bytes. A text is never cut."""
    _, offsets = strings_to_buffers(texts)
    cuts = np.flatnonzero(np.diff(offsets[:-1] // size)) + 1
    return pairwise([0, *cuts.tolist(), len(texts)])


def strings_to_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all values end to end, and the offsets between which each lies."""
    wide = texts.cast(pa.large_binary())
    _, offsets, data = wide.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        wide.offset : wide.offset + len(wide) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def strings_from_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of `text_bytes`."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets), pa.py_buffer(data)
    )


def lengths_to_offsets(counts: Sequence[int] | np.ndarray) -> np.ndarray:
    """The offsets between which runs of these lengths lie when laid end to end."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """All positions of the given ranges, one range after the other."""
    bounds = lengths_to_offsets(lengths)
    return np.repeat(starts - bounds[:-1], lengths) + np.arange(bounds[-1])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Unsigned 64-bit numbers mapped one to one onto others, each bit affecting the higher ones."""
    return (hashes ^ hashes >> 32) * _HASH_MULTIPLIER


def to_list_array(values: np.ndarray | pa.Array, bounds: np.ndarray) -> pa.Array:
    """The values between consecutive bounds as one list each."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


@dataclass(frozen=True)
class TextSegments:
    """The words or lines of several texts; those of text `i` lie between `bounds[i]` and `bounds[i + 1]`."""

    values: pa.Array
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def total(self, numbers: np.ndarray) -> np.ndarray:
        """Per text, the sum of one number per part."""
        return np.diff(lengths_to_offsets(numbers)[self.bounds])

    def symbols(self) -> np.ndarray:
        """A number per part that is equal only for equal parts of the same text."""
        coded = self.values.dictionary_encode()
        return self.owners * len(coded.dictionary) + coded.indices.to_numpy()


def split_words(texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE) -> TextSegments:
    """The longest runs of those bytes that the table `word_bytes` marks."""
    data, offsets = strings_to_buffers(texts)
    inside = word_bytes[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    firsts = offsets[offsets < len(data)]
    begins[firsts] = inside[firsts]
    letters = data[inside]
    words = strings_from_buffers(
        letters, np.append(np.flatnonzero(begins[inside]), len(letters))
    )
    return TextSegments(words, np.searchsorted(np.flatnonzero(begins), offsets))


def split_lines(texts: pa.Array) -> TextSegments:
    """The pieces between line feeds. An empty text is one empty line."""
    lines = pc.split_pattern(texts, "\n")
    return TextSegments(
        lines.flatten(), lengths_to_offsets(pc.list_value_length(lines).to_numpy())
    )
