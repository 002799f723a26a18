"""Helpers for tasks that process text in Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from holdfast.llm.corpus import null_to_empty

# Target number of bytes of text a task processes at a time. A longer text gets its own slice.
SLICE_BYTES = 2 * 1024 * 1024
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@contextmanager
def working_memory() -> Iterator[None]:
    """Release unused memory to the OS on exit, since the Python worker keeps running alongside the executor.

    Inside the context, Arrow uses the same system allocator as NumPy, so each can reuse memory the other frees.
    """
    original_pool = pa.default_memory_pool()
    system_pool = pa.system_memory_pool()
    pa.set_memory_pool(system_pool)
    try:
        yield
    finally:
        pa.set_memory_pool(original_pool)
        original_pool.release_unused()
        system_pool.release_unused()


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices of about ``slice_bytes`` bytes of ``text``, which must not be null."""
    for batch in filter(len, batches):
        slice_ids = (
            np.cumsum(pc.binary_length(batch["text"]).to_numpy(), dtype=np.int64)
            // slice_bytes
        )
        for start, stop in pairwise([*run_starts(slice_ids), len(batch)]):
            yield batch.slice(start, stop - start)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, running it inside the ``working_memory`` context."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        with working_memory():
            yield from func(batches)

    return df.mapInArrow(process_partition, schema)


def compute_text_metrics(
    docs: DataFrame,
    metrics_fn: Callable[[pa.RecordBatch], dict],
    schema: str,
    keep_cols: Iterable[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_cols`` and the ``schema`` columns computed by ``metrics_fn`` for each row of ``docs``."""
    keep_cols, metrics_schema = list(keep_cols), StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(metrics_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            values = metrics_fn(batch)
            arrays = [
                *(batch[name] for name in keep_cols),
                *(pa.array(values[f.name], f.type) for f in arrow_schema),
            ]
            yield pa.record_batch(arrays, [*keep_cols, *arrow_schema.names])

    df = docs.select(*keep_cols, null_to_empty("text"))
    return map_batches(
        df,
        process_partition,
        StructType([*df.select(*keep_cols).schema, *metrics_schema]).toNullable(),
    )


def cache_per_worker[T](
    spark: SparkSession, factory: Callable[..., T], *args
) -> Callable[[], T]:
    """Return a getter that lazily computes ``factory(*args)`` and caches it across tasks in each Python worker."""
    broadcast = spark.sparkContext.broadcast({"arguments": args})

    def get_or_create() -> T:
        cache = broadcast.value
        if "built" not in cache:
            cache["built"] = factory(*cache["arguments"])
        return cache["built"]

    return get_or_create


def run_starts(*columns: np.ndarray) -> np.ndarray:
    """Return the indices where a new run of values starts in any column. Columns must have equal length."""
    is_run_start = np.zeros(len(columns[0]), bool)
    is_run_start[:1] = True
    for column in columns:
        is_run_start[1:] |= column[1:] != column[:-1]
    return np.flatnonzero(is_run_start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def to_list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(
        lengths_to_offsets(lengths).astype(np.int32), values
    )


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.full(len(matrix), matrix.shape[1]))


def histograms(
    rows: np.ndarray, bins: np.ndarray, n_rows: int, n_bins: int
) -> np.ndarray:
    """Count the occurrences of each bin per row."""
    return np.bincount(rows * n_bins + bins, minlength=n_rows * n_bins).reshape(
        n_rows, n_bins
    )


def byte_histograms(texts: pa.Array) -> np.ndarray:
    """Count the occurrences of each of the 256 byte values per UTF-8 encoded text."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    return np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in encoded]
    )


def _mix_bits(values: np.ndarray) -> np.ndarray:
    return (values ^ (values >> np.uint64(32))) * _HASH_MULTIPLIER


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded words in text order. Word ``i`` is ``vocabulary[codes[i]]``, from text ``rows[i]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    rows: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        words = word_lists.flatten()
        rows = pc.list_parent_indices(word_lists).to_numpy()
        is_non_empty = pc.binary_length(words).to_numpy() > 0
        encoded = words.filter(is_non_empty).dictionary_encode()
        rows = rows[is_non_empty]
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            rows,
            np.bincount(rows, minlength=len(texts)),
        )

    def per_text(self, mask: np.ndarray) -> np.ndarray:
        """Count the words selected by ``mask`` in each text."""
        return np.bincount(self.rows[mask], minlength=len(self.counts))

    def window_hashes(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the 64-bit hash of the ``width``-word window starting at each word, and the remaining word counts.

        Each count runs from that word to the end of its text. Windows are truncated at the end of the text.
        """
        remaining = lengths_to_offsets(self.counts)[1:][self.rows] - np.arange(
            len(self.rows)
        )
        word_hashes = np.concatenate(
            [hash_strings(self.vocabulary)[self.codes], np.zeros(width, np.uint64)]
        )
        hashes = word_hashes[: len(remaining)]
        for offset in range(1, width):
            hashes = _mix_bits(hashes) + word_hashes[
                offset : offset + len(remaining)
            ] * (remaining > offset)
        return hashes, remaining

    def in_repeated_windows(self, width: int) -> np.ndarray:
        """Return a mask of the words covered by a ``width``-word window that occurs more than once in the same text."""
        hashes, remaining = self.window_hashes(width)
        starts = np.flatnonzero(remaining >= width)
        keys = _mix_bits(hashes[starts]) + self.rows[starts].astype(np.uint64)
        order = np.argsort(keys)
        duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
        start_flags = np.zeros(len(remaining) + width, np.int32)
        start_flags[
            starts[order[np.concatenate([duplicate_indices, duplicate_indices + 1])]]
            + width
        ] = 1
        cumulative_starts = np.cumsum(start_flags)
        return cumulative_starts[width:] > cumulative_starts[:-width]


def sorted_distinct(keys: np.ndarray) -> np.ndarray:
    keys = np.sort(keys)
    return keys[run_starts(keys)]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(encoded))


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase words and strip leading and trailing sentence punctuation."""
    return pc.utf8_lower(pc.ascii_trim(words, ".,;:!?\"'()"))
