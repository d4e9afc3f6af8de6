"""Flat-array representations of variable-length rows, such as text bytes or document token IDs."""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import xxhash


def build_byte_mask(byte_values: Iterable[int]) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for `byte_values`."""
    return np.isin(np.arange(256), list(byte_values))


WHITE_SPACE = build_byte_mask(b" \t\n\v\f\r")


def lengths_to_offsets(lengths: Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix 64-bit values using the bijective SplitMix64 finaliser."""
    hashes = (hashes ^ (hashes >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    hashes = (hashes ^ (hashes >> 27)) * np.uint64(0x94D049BB133111EB)
    return hashes ^ (hashes >> 31)


@dataclass(frozen=True)
class Ragged:
    """A ragged array in which row `i` is `values[bounds[i]:bounds[i + 1]]`."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> Self:
        """Build one row of UTF-8 bytes per text. `texts` must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        _, offset_buffer, data = texts.buffers()
        offsets = np.frombuffer(offset_buffer, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> Self:
        """Build one row per numeric Arrow list, treating null lists as empty."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_buffers(cls, buffers: Sequence[bytes], dtype: type) -> Self:
        """Build one row per buffer, interpreting its bytes as `dtype` values."""
        byte_rows = cls.of_texts(pa.array(buffers, pa.large_binary()))
        return cls(
            byte_rows.values.view(dtype), byte_rows.bounds // np.dtype(dtype).itemsize
        )

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each row."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, row_indices: np.ndarray) -> "Ragged":
        """Select rows by index, in the given order."""
        lengths = self.lengths[row_indices]
        offsets = lengths_to_offsets(lengths)
        value_indices = np.repeat(
            self.bounds[row_indices] - offsets[:-1], lengths
        ) + np.arange(offsets[-1])
        return Ragged(self.values[value_indices], offsets)

    def merge(self, row_offsets: np.ndarray) -> "Ragged":
        """Concatenate the rows between each consecutive pair of `row_offsets`."""
        return Ragged(self.values, self.bounds[row_offsets])

    def keep(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by a boolean mask, preserving the number of rows."""
        return Ragged(self.values[mask], lengths_to_offsets(mask)[self.bounds])

    def to_lists(self) -> pa.ListArray:
        """Convert the rows to Arrow lists."""
        return pa.ListArray.from_arrays(self.bounds, self.values)

    def to_binary(self) -> pa.Array:
        """Return each row's raw bytes as an Arrow binary value."""
        buffers = [
            self.bounds * self.values.itemsize,
            np.ascontiguousarray(self.values),
        ]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, *map(pa.py_buffer, buffers)]
        )

    def to_texts(self) -> pa.Array:
        """Convert rows of UTF-8 bytes to Arrow strings."""
        return self.to_binary().view(pa.large_string())


def build_struct_lists(
    offsets: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """Build Arrow lists of structs from list offsets and one flat array per field."""
    structs = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return pa.ListArray.from_arrays(offsets, structs)


@dataclass(frozen=True)
class TokenizedTexts:
    """Texts split into words. `codes` holds one row of `vocabulary` indices per text."""

    vocabulary: pa.Array
    codes: Ragged
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, texts: Ragged, word_mask: np.ndarray | None = None) -> Self:
        """Split texts into runs of bytes set in `word_mask` (default: all but ASCII whitespace)."""
        word_mask = ~WHITE_SPACE[texts.values] if word_mask is None else word_mask
        next_in_word = np.append(word_mask, False)
        prev_in_word = np.insert(word_mask, 0, False)
        is_boundary = next_in_word != prev_in_word
        is_boundary[texts.bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        is_word = next_in_word[split_offsets[:-1]]
        words = (
            Ragged(texts.values, split_offsets)
            .to_texts()
            .filter(is_word)
            .dictionary_encode()
        )
        starts = split_offsets[:-1][is_word]
        ends = split_offsets[1:][is_word]
        codes = Ragged(words.indices.to_numpy(), np.searchsorted(starts, texts.bounds))
        return cls(words.dictionary, codes, starts, ends)

    def hashes(self) -> Ragged:
        """Return the 64-bit hash of each word, with one row per text."""
        vocab_bytes = self.vocabulary.view(pa.large_binary()).to_numpy(
            zero_copy_only=False
        )
        vocab_hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
        )
        return Ragged(vocab_hashes[self.codes.values], self.codes.bounds)


class CachedChunkEncoder:
    """Encodes texts in chunks, caching the token IDs of up to `capacity` short chunks.

    `encode` converts chunks to buffers of 32-bit token IDs. The result matches encoding each text
    in full, provided that no token can span a split point.
    """

    _LONGEST_KEPT = 40

    def __init__(
        self, encode: Callable[[list[str]], list[bytes]], capacity: int = 600_000
    ) -> None:
        self._encode, self._capacity = encode, capacity
        self._known: dict[str, bytes] = {}

    def encode(self, texts: Ragged, split_mask: np.ndarray) -> Ragged:
        """Return the token IDs of each text, splitting before each byte set in `split_mask`."""
        is_boundary = np.append(split_mask, True)
        is_boundary[texts.bounds] = True
        split_offsets = np.flatnonzero(is_boundary)
        chunks = Ragged(texts.values, split_offsets).to_texts().dictionary_encode()
        unique_chunks = chunks.dictionary.to_numpy(zero_copy_only=False).tolist()
        ids = list(map(self._known.get, unique_chunks))
        cache_misses = [i for i, encoded in enumerate(ids) if encoded is None]
        if len(self._known) + len(cache_misses) > self._capacity:
            self._known.clear()
        for i, encoded in zip(
            cache_misses,
            self._encode([unique_chunks[i] for i in cache_misses]),
            strict=True,
        ):
            ids[i] = encoded
            if len(unique_chunks[i]) <= self._LONGEST_KEPT:
                self._known[unique_chunks[i]] = encoded
        ids_by_chunk = Ragged.of_buffers(ids, np.int32).take(chunks.indices.to_numpy())
        return ids_by_chunk.merge(np.searchsorted(split_offsets, texts.bounds))
