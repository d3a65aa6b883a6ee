"""Encode text as token ids using the ``tokenizers`` library."""

import json
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

_PIECES_PER_STRING = 1024
_BYTES_PER_CALL = 1 << 15
# The first pieces seen, which include all the common ones, are cached across batches up to this size.
_MAX_CACHE_BYTES = 4 << 20


def iter_batch_slices(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into consecutive slices, each exceeding ``target_size`` by at most the size of its last item."""
    batch_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(np.diff(batch_ids, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(sizes)])


def flatten_to_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array and the offsets delimiting its values."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(
        offsets_buffer, np.int64, len(values) + 1, 8 * values.offset
    )
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def array_from_bytes(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build an Arrow array from bytes and offsets. This is the inverse of :func:`flatten_to_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        data_type
    )


def _get_safe_split_mask(data: np.ndarray) -> np.ndarray:
    """Return a mask of the offsets where text can be split without changing a byte-level tokenizer's output.

    Splits are safe at the start of ASCII whitespace, after a single newline, and between an ASCII letter and a
    comma or period. Splits next to non-ASCII whitespace (lead byte C2, E1, E2 or E3) are avoided.
    """
    padded = np.pad(data, (3, 1))
    previous, current = padded[2:-1], padded[3:]
    after_non_space = (
        (previous > 32) & (padded[1:-2] != 0xC2) & (padded[:-3] - 0xE1 > 2)
    )
    is_line_end = after_non_space & (current == 10)
    after_letter = (previous | 32) - ord("a") < 26
    split_mask = (
        is_line_end
        | (after_non_space & (current == 32))
        | (after_letter & ((current == ord(",")) | (current == ord("."))))
    )
    split_mask[1:] |= (
        is_line_end[:-1]
        & (current[1:] > 32)
        & (current[1:] != 0xC2)
        & (current[1:] - 0xE1 > 2)
    )
    return split_mask


class TextEncoder:
    """Encodes Arrow strings, producing exactly the same ids as tokenizing each text in full.

    Byte-level tokens never cross a word boundary, so texts are split at those boundaries and each distinct
    piece is encoded only once, which is several times faster. Other tokenizers receive the unsplit texts.
    """

    def __init__(self, definition: str):
        # Disable tokenizer parallelism because Spark already runs a task on every core.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._token_bytes = self._byte_lengths(json.loads(definition))
        self._known = pa.array([], pa.binary())
        self._known_ids = pa.array([], pa.list_(pa.uint32()))

    def _byte_lengths(self, config: dict) -> np.ndarray | None:
        """Return the byte length of each token's text, or None if splitting is unsafe for this tokenizer."""
        pre_tokenizer = config["pre_tokenizer"] or {}
        model = config["model"]
        added_tokens = config["added_tokens"]
        is_byte_level = (
            pre_tokenizer.get("type") == "ByteLevel"
            and pre_tokenizer["use_regex"]
            and not pre_tokenizer["add_prefix_space"]
        )
        has_subword_markers = model.get("continuing_subword_prefix") or model.get(
            "end_of_word_suffix"
        )
        may_span_splits = any(
            set(token["content"]) & set(" \n,.") or token["lstrip"] or token["rstrip"]
            for token in added_tokens
        )
        if (
            not is_byte_level
            or model["type"] != "BPE"
            or config["normalizer"]
            or has_subword_markers
            or may_span_splits
        ):
            return None
        length_by_id = {
            token_id: len(token) for token, token_id in model["vocab"].items()
        }
        length_by_id |= {
            token["id"]: len(token["content"].encode()) for token in added_tokens
        }
        lengths = np.bincount(list(length_by_id), list(length_by_id.values())).astype(
            np.int32
        )
        return lengths if np.count_nonzero(lengths == 1) == 256 else None

    def _whole(self, texts: pa.Array) -> pa.ListArray:
        encoded_batches = []
        for batch_slice in iter_batch_slices(
            np.diff(flatten_to_bytes(texts)[1]), _BYTES_PER_CALL
        ):
            encodings = self._tokenizer.encode_batch_fast(
                texts[batch_slice].to_pylist(), add_special_tokens=False
            )
            encoded_batches.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.concat_arrays(encoded_batches)

    def _pieces(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids. Pieces that meet at a safe split point are tokenized as one string."""
        data, offsets = flatten_to_bytes(pieces)
        is_string_boundary = ~_get_safe_split_mask(data)[offsets]
        is_string_boundary[::_PIECES_PER_STRING] = True
        ids = self._whole(
            array_from_bytes(data, offsets[is_string_boundary], pa.string())
        ).flatten()
        token_ends = self._token_bytes.take(ids.to_numpy()).cumsum()
        return pa.ListArray.from_arrays(
            np.searchsorted(token_ends, offsets, "right").astype(np.int32), ids
        )

    def _recalled(self, pieces: pa.Array) -> pa.ListArray:
        """Return each piece's token ids, calling the tokenizer only for cache misses."""
        num_cached = len(self._known)
        ids = self._known_ids
        dict_encoded = pa.concat_arrays([self._known, pieces]).dictionary_encode()
        if len(dict_encoded.dictionary) > num_cached:
            ids = pa.concat_arrays(
                [ids, self._pieces(dict_encoded.dictionary[num_cached:])]
            )
        num_to_cache = (
            np.searchsorted(
                flatten_to_bytes(dict_encoded.dictionary)[1], _MAX_CACHE_BYTES
            )
            - 1
        )
        self._known, self._known_ids = (
            dict_encoded.dictionary[:num_to_cache],
            ids[:num_to_cache],
        )
        return ids.take(dict_encoded.indices[num_cached:])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and the offsets delimiting each text. ``texts`` must not contain nulls."""
        data, offsets = flatten_to_bytes(texts)
        if self._token_bytes is None or not len(data):
            encoded = self._whole(texts)
            return encoded.flatten().to_numpy(), encoded.offsets.to_numpy()
        split_mask = _get_safe_split_mask(data)
        split_mask[offsets] = True
        split_offsets = np.flatnonzero(split_mask)
        encoded = self._recalled(array_from_bytes(data, split_offsets, pa.binary()))
        return (
            encoded.flatten().to_numpy(),
            encoded.offsets.to_numpy()[np.searchsorted(split_offsets, offsets)],
        )
