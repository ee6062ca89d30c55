"""Vectorized tokenization and hashing of text batches for NumPy-based operators."""

import re
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SPANS_TYPE = "array<struct<start: int, end: int>>"
LONG_WORD_BYTES = 32
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
LOW_BYTE_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def byte_class(pattern: bytes) -> bytes:
    """Build a 256-entry lookup table flagging the byte values that match ``pattern``."""
    return bytes(bool(re.fullmatch(pattern, bytes([value]))) for value in range(256))


NON_SPACE = byte_class(rb"[^\x20\x09-\x0d]")
ALPHANUMERIC = byte_class(rb"[0-9A-Za-z\x80-\xff]")
LETTERS = byte_class(rb"[A-Za-z\x80-\xff]")


def map_texts(
    func: Callable[..., Sequence],
    schema: str,
    *extra_cols: Column,
    chunk_bytes: int = 2**20,
) -> Column:
    """Apply ``func`` to the ``text`` column as an Arrow UDF and return a struct column.

    ``func`` returns one array per field. It receives whole texts in chunks of about ``chunk_bytes``,
    so task memory scales with the chunk size and the longest text rather than Spark's batch size.
    """
    return_type = StructType.fromDDL(schema)
    fields = list(to_arrow_type(return_type))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = []
        for rows in chunks(columns[0], chunk_bytes):
            outputs = func(*(column[rows] for column in columns))
            arrays = [
                pa.array(output).cast(field.type)
                for output, field in zip(outputs, fields)
            ]
            results.append(pa.StructArray.from_arrays(arrays, fields=fields))
        return pa.chunked_array(results, pa.struct(fields)).combine_chunks()

    # Mark as nondeterministic so the optimizer does not duplicate the UDF in a filter on its result.
    udf = arrow_udf(process_batch, return_type).asNondeterministic()
    return udf(make_valid_utf8(col("text").cast("string")), *extra_cols)


def chunks(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Split the rows into consecutive slices, each at most ``chunk_bytes`` plus one text."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy()
    starts = np.flatnonzero(changes(counts_to_offsets(sizes)[:-1] // chunk_bytes))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(texts)])
    )


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert group sizes to start offsets, followed by the end offset of the last group."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def ragged_indices(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Given group sizes, return each element's group index and its position within the group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return group_idx, np.arange(len(group_idx)) - counts_to_offsets(counts)[group_idx]


def changes(*keys: np.ndarray) -> np.ndarray:
    """Flag the first element and each one that differs from its predecessor in any of ``keys``."""
    changed = np.zeros(len(keys[0]), bool)
    changed[:1] = True
    for key in keys:
        changed[1:] |= key[1:] != key[:-1]
    return changed


def find_runs(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and exclusive ends of maximal runs in which all ``keys`` are constant."""
    boundaries = np.append(np.flatnonzero(changes(*keys)), len(keys[0]))
    return boundaries[:-1], boundaries[1:]


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the unique values in ascending order."""
    sorted_values = np.sort(values, axis=None)
    return sorted_values[changes(sorted_values)]


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64) + GOLDEN_GAMMA
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    return values ^ (values >> np.uint64(31))


def ngram_hashes(hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash the n-gram starting at each position, zero-padding the end of the input."""
    padded = np.concatenate([hashes, np.zeros(n, np.uint64)])
    ngrams = np.zeros(len(hashes), np.uint64)
    for offset in range(n):
        ngrams *= GOLDEN_GAMMA
        ngrams += padded[offset : offset + len(hashes)]
    return mix64(ngrams)


def lists_by_row(row_indices: np.ndarray, n_rows: int, values: pa.Array) -> pa.Array:
    """Group ``values`` into one list per row; they must already be sorted by ``row_indices``."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)), values
    )


class TokenizedTexts:
    """The words in a batch of texts, stored as ranges of the concatenated UTF-8 bytes.

    Text ``i`` contains words ``offsets[i]`` to ``offsets[i + 1]``, and ``row`` maps each word to its
    text. Null texts have no words. With ``split_long``, long words are split at character
    boundaries about every 32 bytes.
    """

    def __init__(
        self,
        texts: pa.Array,
        word_bytes: bytes = NON_SPACE,
        fold_ascii: bool = False,
        split_long: bool = False,
    ):
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset :][
            : len(texts) + 1
        ]
        self.raw = raw = texts.buffers()[2][bounds[0] : bounds[-1]].to_pybytes()
        self.text_offsets = bounds - bounds[0]
        # Pad the buffer so that an eight-byte integer can be read at any position.
        self.data = np.frombuffer(
            (raw.lower() if fold_ascii else raw) + bytes(8), np.uint8
        )
        self.inside = np.frombuffer(raw.translate(word_bytes), bool)
        continues_word = np.zeros(len(raw) + 1, bool)
        continues_word[1:-1] = self.inside[1:] & self.inside[:-1]
        continues_word[self.text_offsets] = False
        self.starts = np.flatnonzero(self.inside & ~continues_word[:-1])
        self.ends = np.flatnonzero(self.inside & ~continues_word[1:]) + 1
        if split_long:
            word_idx, split_idx = ragged_indices(
                (self.ends - self.starts - 1) // LONG_WORD_BYTES
            )
            split_points = self.starts[word_idx] + LONG_WORD_BYTES * (split_idx + 1)
            while (
                is_continuation_byte := self.data[split_points] & 0xC0 == 0x80
            ).any():
                split_points -= is_continuation_byte
            self.starts = np.insert(self.starts, word_idx + 1, split_points)
            self.ends = np.insert(self.ends, word_idx, split_points)
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)
        self.row = np.repeat(np.arange(len(texts)), self.counts)

    def __len__(self) -> int:
        return len(self.starts)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow string array."""
        data = pa.py_buffer(self.data[:-8][self.inside])
        offsets = pa.py_buffer(counts_to_offsets(self.ends - self.starts))
        return pa.LargeStringArray.from_buffers(len(self), offsets, data)

    def load(self, positions: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Read ``sizes`` bytes (at most eight) at each position as a little-endian integer."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=(1,))
        return uint64_view[positions] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        sizes = self.ends - self.starts
        hashes = mix64(self.load(self.starts, sizes)) + sizes.astype(np.uint64)
        long_words = np.flatnonzero(sizes > 8)
        n_extra_blocks = (sizes[long_words] - 1) // 8
        word_idx, block_idx = ragged_indices(n_extra_blocks)
        positions = self.starts[long_words][word_idx] + 8 * (block_idx + 1)
        block_hashes = mix64(
            self.load(positions, self.ends[long_words][word_idx] - positions)
            ^ mix64(block_idx)
        )
        hashes[long_words] += np.add.reduceat(
            block_hashes, counts_to_offsets(n_extra_blocks)[:-1]
        )
        return mix64(hashes)

    def remaining(self) -> np.ndarray:
        """Count the words from each word (inclusive) to the end of its text."""
        return self.offsets[1:][self.row] - np.arange(len(self))

    def stream(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode the words as ``vocabulary`` indices; return the sequence and each word's position.

        Out-of-vocabulary words are encoded as -1, and a -1 separator follows every text.
        """
        positions = np.arange(len(self)) + self.row
        symbols = np.full(len(self) + len(self.counts), -1)
        symbols[positions] = (
            pc.index_in(self.strings(), vocabulary).fill_null(-1).to_numpy()
        )
        return symbols, positions

    def excerpts(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract the original text of each word range."""
        byte_ranges = zip(self.starts[starts].tolist(), self.ends[ends - 1].tolist())
        return pa.array(
            [self.raw[start:end] for start, end in byte_ranges], pa.string()
        )

    def spans(
        self, starts: np.ndarray, ends: np.ndarray, **extra_fields: Sequence
    ) -> pa.Array:
        """Convert sorted word ranges to one list per text, using zero-based code point offsets."""
        rows = self.row[starts]
        continuation_offsets = np.flatnonzero(self.data & 0xC0 == 0x80)
        byte_offsets = np.stack(
            [self.text_offsets[rows], self.starts[starts], self.ends[ends - 1]]
        )
        text_starts, span_starts, span_ends = byte_offsets - np.searchsorted(
            continuation_offsets, byte_offsets
        )
        return self._lists(
            rows, span_starts - text_starts, span_ends - text_starts, extra_fields
        )

    def to_lists(
        self, starts: np.ndarray, ends: np.ndarray, **extra_fields: Sequence
    ) -> pa.Array:
        """Convert sorted word ranges to one list per text, using word offsets within that text."""
        rows = self.row[starts]
        return self._lists(
            rows, starts - self.offsets[rows], ends - self.offsets[rows], extra_fields
        )

    def from_lists(self, ranges: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Invert ``to_lists``, treating null lists as empty."""
        text_starts = self.offsets[pc.list_parent_indices(ranges).to_numpy()]
        flat = ranges.flatten()
        return (
            text_starts + flat.field("start").to_numpy(),
            text_starts + flat.field("end").to_numpy(),
        )

    def marked(self, mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the maximal word ranges where ``mask`` is True, split at text boundaries."""
        starts, ends = find_runs(mask, self.row)
        return starts[mask[starts]], ends[mask[starts]]

    def merge(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent word ranges in each text into sorted, disjoint ranges."""
        start_counts, end_counts = (
            np.bincount(bounds, minlength=len(self) + 1) for bounds in (starts, ends)
        )
        return self.marked(np.cumsum(start_counts - end_counts)[:-1] > 0)

    def cut(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, pa.Array, pa.Array]:
        """Remove already merged word ranges along with their trailing separators.

        Returns each text's removed word count, removed spans and remaining text (null if unchanged).
        """
        rows = self.row[starts]
        next_word_starts = np.append(self.starts, len(self.raw))[ends]
        removal_ends = np.minimum(next_word_starts, self.text_offsets[rows + 1])
        cleaned_texts = [None] * len(self.counts)
        for run_start, run_end in zip(*find_runs(rows)):
            row = rows[run_start]
            keep_starts = [self.text_offsets[row], *removal_ends[run_start:run_end]]
            keep_ends = [
                *self.starts[starts[run_start:run_end]],
                self.text_offsets[row + 1],
            ]
            cleaned_texts[row] = b"".join(
                self.raw[start:stop] for start, stop in zip(keep_starts, keep_ends)
            )
        n_removed = np.bincount(rows, ends - starts, len(self.counts))
        return n_removed, self.spans(starts, ends), pa.array(cleaned_texts, pa.string())

    def _lists(
        self, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray, extra_fields: dict
    ) -> pa.Array:
        values = pa.StructArray.from_arrays(
            [starts, ends, *extra_fields.values()], ["start", "end", *extra_fields]
        )
        return lists_by_row(rows, len(self.counts), values)


class VocabularyFeatures:
    """Hashed features for the vocabulary of distinct lowercased words in ``words``.

    ``of_word`` maps each word to its vocabulary id and ``whole`` holds each entry's hash. ``pieces``
    has one column per byte of an entry, with hashes of the prefix ending there and of the suffix and
    n-gram starting there. Entry ``i`` spans columns ``offsets[i]`` to ``offsets[i + 1]``.
    """

    def __init__(self, words: TokenizedTexts, ngram_bytes: int):
        cased = words.strings().dictionary_encode()
        lowercased = pc.utf8_lower(cased.dictionary).dictionary_encode()
        self.of_word = lowercased.indices.to_numpy()[cased.indices.to_numpy()]
        vocab_words = TokenizedTexts(lowercased.dictionary)
        self.whole = vocab_words.hashes().view(np.int64)
        self.offsets = vocab_words.text_offsets
        self.sizes = np.diff(self.offsets)
        self.pieces = np.empty((3, self.offsets[-1]), np.int64)
        for rows in chunks(lowercased.dictionary, 2**16):
            positions = np.arange(self.offsets[rows.start], self.offsets[rows.stop])
            self.pieces[:, positions] = _pieces(
                vocab_words, positions, self.sizes[rows], ngram_bytes
            )

    def columns_of(self, vocab_ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``pieces`` columns for ``vocab_ids`` and each column's index into ``vocab_ids``."""
        word_idx, byte_idx = ragged_indices(self.sizes[vocab_ids])
        return self.offsets[vocab_ids][word_idx] + byte_idx, word_idx


def _pieces(
    vocab_words: TokenizedTexts,
    positions: np.ndarray,
    sizes: np.ndarray,
    ngram_bytes: int,
) -> list:
    """Hash the prefixes, suffixes and n-grams at ``positions``, which span whole words of ``sizes``."""
    (word_idx, byte_idx), offsets, byte_values = (
        ragged_indices(sizes),
        counts_to_offsets(sizes),
        vocab_words.data[positions],
    )
    suffix_lengths = sizes[word_idx] - byte_idx
    prefix_sums = np.cumulative_sum(
        mix64(byte_idx * 256 + byte_values), include_initial=True
    )
    suffix_sums = np.cumulative_sum(
        mix64(-suffix_lengths * 256 + byte_values), include_initial=True
    )
    ngrams = mix64(vocab_words.load(positions, np.minimum(suffix_lengths, ngram_bytes)))
    return [
        prefix_sums[1:] - prefix_sums[offsets[:-1]][word_idx],
        suffix_sums[offsets[1:]][word_idx] - suffix_sums[:-1],
        ngrams,
    ]
