"""Canonical, length-limited Huffman codes for token ids, with vectorized encoding and decoding."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Limits the size of the decoding table, which has one entry per bit pattern of the maximum code length.
MAX_CODE_BITS = 24


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute each id's optimal code length, up to ``max_bits``, using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 1 <= max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids need a limit that fits them, from 1 to {MAX_CODE_BITS} bits, not {max_bits}"
        )
    ids_by_count = used_ids[np.argsort(counts[used_ids], stable=True)]
    leaves = counts[ids_by_count]
    packages = counts[:0]
    levels = []
    for _ in range(max_bits):
        items = np.concatenate([leaves, packages])
        order = np.argsort(items, stable=True)
        levels.append(order < len(leaves))
        packages = items[order[: len(items) // 2 * 2]].reshape(-1, 2).sum(axis=1)
    lengths = np.zeros(len(counts), np.uint8)
    num_selected = max(2 * len(leaves) - 2, 1)
    for is_leaf in reversed(levels):
        num_leaves = np.count_nonzero(is_leaf[:num_selected])
        lengths[ids_by_count[:num_leaves]] += 1
        num_selected = 2 * (num_selected - num_leaves)
    return lengths


@dataclass
class Codebook:
    """Canonical Huffman codebook for the given ``lengths``. Codes are assigned in order of length, then id."""

    lengths: np.ndarray
    block_ids: int

    @cached_property
    def _table(self) -> np.ndarray:
        """Decoding table that maps each maximum-length bit pattern to the id whose code is its prefix."""
        used_ids = np.flatnonzero(self.lengths).astype(np.uint32)
        ids = used_ids[np.argsort(self.lengths[used_ids], stable=True)]
        return ids.repeat(
            1 << (self.lengths.max() - self.lengths[ids]).astype(np.int64)
        )

    @cached_property
    def _codes(self) -> np.ndarray:
        """The code for each id, left-aligned in a 64-bit integer."""
        ids, first_patterns = np.unique(self._table, return_index=True)
        codes = np.zeros(len(self.lengths), np.uint64)
        codes[ids] = first_patterns.astype(np.uint64) << (64 - self.lengths.max())
        return codes

    def encode(self, ids: np.ndarray) -> tuple[bytes, np.ndarray]:
        """Encode non-empty ``ids``, most significant bit first. Return the bytes and each block's starting bit offset."""
        bit_lengths = self.lengths.take(ids)
        bit_offsets = np.cumsum(bit_lengths, dtype=np.uint64) - bit_lengths
        # A code spans at most two consecutive 32-bit words, and at least one code starts in every word.
        offsets_in_word = bit_offsets & 31
        first_in_word = np.flatnonzero(
            np.append(True, offsets_in_word[1:] < offsets_in_word[:-1])
        )
        word_pairs = np.bitwise_or.reduceat(
            self._codes.take(ids) >> offsets_in_word, first_in_word
        )
        words = np.zeros(len(word_pairs) + 1, np.uint32)
        words[:-1] = word_pairs >> 32
        words[1:] |= word_pairs.astype(np.uint32)
        return words.astype(">u4").tobytes(), bit_offsets[:: self.block_ids].astype(
            np.int64
        )

    def decode(self, data: bytes, block_offsets: np.ndarray, count: int) -> np.ndarray:
        """Decode the first ``count`` ids from the consecutive blocks at ``block_offsets``, vectorized across blocks."""
        words = np.frombuffer(data, ">u4").astype(np.uint64)
        word_pairs = words[:-1] << 32 | words[1:]
        unused_bits = 64 - self.lengths.max()
        bit_offsets = block_offsets.astype(np.int64)
        ids = np.empty((self.block_ids, len(block_offsets)), np.uint32)
        for row in ids:
            lookahead = (
                word_pairs.take(bit_offsets >> 5, mode="clip")
                << (bit_offsets & 31).view(np.uint64)
                >> unused_bits
            )
            self._table.take(lookahead.view(np.int64), mode="clip", out=row)
            bit_offsets += self.lengths.take(row)
        return ids.T.ravel()[:count]
