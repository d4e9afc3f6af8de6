"""Text shingling and parity sketches of shingle sets.

A sketch is an array of 64-bit blocks. Each shingle's hash selects a block and is XORed into it.
Shingles common to two sets cancel out between their sketches, so the number of differing blocks and
the Hamming distance at any one bit position are both lower bounds on the size of the symmetric
difference. Sketches are only comparable at the same width, which is fixed for each set-size band.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from hazeline.llm.arrays import Ragged, TokenizedTexts, lengths_to_offsets, mix_hashes

# A block's key is a hash of its value, with the band stored in the lowest bits.
_BAND_BITS = 5

# Band b covers set sizes below 4 ** (b + 3), with 1024 blocks per shingle at that size.
# Only non-empty blocks are stored. Parity bits are stored densely, XOR-folded 256 to one.
_BAND_ENDS = 4 ** np.arange(3, 20)
_NARROWEST_BITS, _FOLD_BITS = 16, 8


@dataclass(frozen=True)
class SimilarityConfig:
    """Two texts match if their sets of `words`-word shingles overlap by at least `percent`."""

    words: int = 5
    percent: int = 75

    def __post_init__(self) -> None:
        if self.words < 1 or not 50 < self.percent <= 100:
            raise ValueError(
                "Shingles need a word, and the overlap must be over 50 percent."
            )

    def most_differences(self, sizes: np.ndarray) -> np.ndarray:
        """Return the maximum symmetric difference between a set of each size and any match."""
        return sizes * (100 - self.percent) // self.percent

    def bands(self, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each set size, return the band of its smallest possible match and its own band."""
        min_match_sizes = -(-sizes * self.percent // 100)
        return tuple(
            np.searchsorted(_BAND_ENDS, [min_match_sizes, sizes], side="right")
        )


def shingle_sets(texts: pa.Array, shingle_size: int) -> Ragged:
    """Return the sorted, distinct 64-bit shingle hashes of each text, after ASCII lowercasing.

    A text with fewer than `shingle_size` words yields a single shingle, or none if it has no words.
    """
    hashes = TokenizedTexts.of(Ragged.of_texts(pc.ascii_lower(texts))).hashes()
    word_counts = hashes.lengths
    words_left = np.repeat(hashes.bounds[1:], word_counts) - np.arange(
        hashes.bounds[-1]
    )
    combined = hashes.values
    for offset in range(1, shingle_size):
        combined = np.where(
            words_left > offset,
            mix_hashes(combined) + np.roll(hashes.values, -offset),
            combined,
        )
    is_complete = words_left >= np.repeat(
        np.minimum(word_counts, shingle_size), word_counts
    )
    shingles = Ragged(mix_hashes(combined), hashes.bounds).keep(is_complete)
    for row in range(len(shingles)):
        shingles[row].sort()
    return shingles.keep(_is_run_start(shingles))


def set_digests(sets: Ragged) -> np.ndarray:
    """Return a 128-bit digest of each set as two 64-bit integers."""
    digests = b"".join(xxhash.xxh3_128_digest(sets[row]) for row in range(len(sets)))
    return np.frombuffer(digests, np.int64).reshape(-1, 2).T


class Sketches:
    """Parity sketches of each set in its own band, and in the band below if it could match there.

    The sketches of set `i` are at `by_set[i]:by_set[i + 1]`, and `sets` maps each sketch to its
    set. `crowded` is an upper bound on the number of blocks with collisions in each sketch.
    """

    def __init__(self, sets: Ragged, similarity: SimilarityConfig) -> None:
        sizes = sets.lengths
        min_bands, max_bands = similarity.bands(sizes)
        sketch_counts = np.where(sizes > 0, max_bands - min_bands + 1, 0)
        self.by_set = lengths_to_offsets(sketch_counts)
        self.sets = set_ids = np.repeat(np.arange(len(sets)), sketch_counts)
        self.bands = min_bands[set_ids] + np.arange(len(set_ids)) - self.by_set[set_ids]
        self._most_differences = similarity.most_differences(sizes[set_ids])

        shingles = sets.take(set_ids)
        self._widths = 2 ** (_NARROWEST_BITS + 2 * self.bands)
        band = np.repeat(self.bands, shingles.lengths).astype(np.uint64)
        block_indices = Ragged(
            shingles.values >> 64 - _NARROWEST_BITS - 2 * band, shingles.bounds
        )
        is_block_start = _is_run_start(block_indices)
        block_starts = np.flatnonzero(is_block_start)
        self._places = block_indices.keep(is_block_start)
        # Set the lowest bit of each hash so a block's lowest bit is the parity of its shingle count.
        self._blocks = np.bitwise_xor.reduceat(shingles.values | 1, block_starts)
        keys = mix_hashes(self._blocks) << _BAND_BITS | band[block_starts]
        self._keys = Ragged(keys.view(np.int64), self._places.bounds)
        self.crowded = sizes[set_ids] - self._keys.lengths

    def leading_keys(self, fraction: float) -> Ragged:
        """Return the keys of the non-empty blocks in the first `fraction` of each sketch."""
        prefix_ends = np.repeat(self._widths * fraction, self._keys.lengths)
        return self._keys.keep(self._places.values < prefix_ends)

    def keys(self) -> Ragged:
        """Return the keys of the non-empty blocks of each sketch.

        If a sketch has so few that a match could differ in all of them, its band is added as a key.
        """
        needs_band_key = self._keys.lengths <= self._most_differences
        values = np.insert(
            self._keys.values,
            self._keys.bounds[1:][needs_band_key],
            self.bands[needs_band_key],
        )
        return Ragged(values, self._keys.bounds + lengths_to_offsets(needs_band_key))

    def parity_bits(self) -> Ragged:
        """Return each sketch's block parity bits, XOR-folded and packed into 64-bit integers."""
        bounds = lengths_to_offsets(self._widths >> _FOLD_BITS)
        bit_indices = bounds[self._places.owners] + (
            self._places.values.view(np.int64) >> _FOLD_BITS
        )
        bits = np.zeros(bounds[-1], np.uint8)
        np.bitwise_xor.at(bits, bit_indices, (self._blocks & 1).astype(np.uint8))
        return Ragged(np.packbits(bits).view(np.int64), bounds // 64)


def _is_run_start(rows: Ragged) -> np.ndarray:
    """Return a mask of the values that start a row or differ from the previous value."""
    is_start = np.ones(len(rows.values) + 1, bool)
    is_start[1:-1] = rows.values[1:] != rows.values[:-1]
    is_start[rows.bounds] = True
    return is_start[:-1]
