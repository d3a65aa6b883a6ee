"""Read and write token files: a corpus's token ids in ``doc_id`` order, Huffman-coded by global frequency.

A token file directory contains:

``frames/``
    One file per shard (a contiguous range of documents). Each row is a frame of about a million token ids,
    with its ``offset`` in the ``shard``, the ``doc_ids`` and ``lengths`` of its documents, the encoded ``bits``,
    and ``checkpoints``, the bit offset of each block of ids. Blocks can be decoded independently. Parquet is
    the container format, so the files are committed safely on any file system that Spark writes to.
``manifest.json``
    The code lengths, which define a canonical Huffman code, the block size, and each shard's start offset.
    It is written last as a commit marker, and a directory without it is not read.
"""

import json
from collections.abc import Iterator
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    greatest,
    least,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    spark_partition_id,
    xxhash64,
)
from tokenizers import Tokenizer

from tillmark.errors import MissingInputError, OutputExistsError
from tillmark.llm.expressions import nested_literal, text_or_empty
from tillmark.llm.huffman import Codebook, code_lengths
from tillmark.llm.tokenizing import (
    TextEncoder,
    array_from_bytes,
    flatten_to_bytes,
    iter_batch_slices,
)
from tillmark.sources import storage

_FRAME_SCHEMA = """shard int, offset long, size long,
    doc_ids array<long>, lengths array<long>, checkpoints array<long>, bits binary"""
_TEXT_BATCH_BYTES = 4 << 20
_TOKENS_PER_FRAME = 1 << 20
# Frames are large, so the Parquet writer must check its buffer size after every row.
_FRAME_WRITE_OPTIONS = {
    "compression": "none",
    "parquet.block.size": 32 << 20,
    "parquet.page.size.row.check.min": 1,
}

Batches = Iterator[pa.RecordBatch]


def _tokenize_documents(
    docs_df: DataFrame, definition: str, eos_token_id: int, id_dtype: np.dtype
) -> DataFrame:
    """Return each ``doc_id`` with its token ``ids``, terminated by ``eos_token_id`` and packed as ``id_dtype``."""
    tokenizer_broadcast = docs_df.sparkSession.sparkContext.broadcast(
        {"definition": definition}
    )

    def tokenize(batches: Batches) -> Batches:
        # Workers reuse broadcast values across tasks, so storing the encoder here preserves its word cache.
        if "encoder" not in tokenizer_broadcast.value:
            tokenizer_broadcast.value["encoder"] = TextEncoder(
                tokenizer_broadcast.value["definition"]
            )
        encoder = tokenizer_broadcast.value["encoder"]
        for batch in batches:
            for batch_slice in iter_batch_slices(
                np.diff(flatten_to_bytes(batch["text"])[1]), _TEXT_BATCH_BYTES
            ):
                ids, offsets = encoder.encode(batch["text"][batch_slice])
                ids_with_eos = np.insert(
                    ids.astype(id_dtype), offsets[1:], eos_token_id
                )
                packed_ids = array_from_bytes(
                    ids_with_eos,
                    (offsets + np.arange(len(offsets))) * id_dtype.itemsize,
                    pa.binary(),
                )
                yield pa.record_batch(
                    {"doc_id": batch["doc_id"][batch_slice], "ids": packed_ids}
                )
                pa.default_memory_pool().release_unused()

    texts_df = docs_df.select(
        col("doc_id").cast("long"), make_valid_utf8(text_or_empty()).alias("text")
    )
    return texts_df.mapInArrow(tokenize, "doc_id long, ids binary")


def _count_token_ids(tokens_df: DataFrame, id_dtype: np.dtype) -> np.ndarray:
    """Count the occurrences of each token id. At most one row per vocabulary id is collected to the driver."""

    def count_per_batch(batches: Batches) -> Batches:
        for batch in batches:
            ids = flatten_to_bytes(batch["ids"])[0].view(id_dtype)
            num_bins = int(ids.max()) + 1
            id_counts = sum(
                np.bincount(ids[i : i + _TOKENS_PER_FRAME], minlength=num_bins)
                for i in range(0, len(ids), _TOKENS_PER_FRAME)
            )
            yield pa.record_batch(
                {"id": np.flatnonzero(id_counts), "uses": id_counts[id_counts > 0]}
            )

    partial_counts_df = tokens_df.select("ids").mapInArrow(
        count_per_batch, "id long, uses long"
    )
    ids, id_counts = (
        column.to_numpy()
        for column in partial_counts_df.groupBy("id").sum("uses").toArrow().columns
    )
    counts = np.zeros(ids.max(initial=0) + 1, np.int64)
    counts[ids] = id_counts
    return counts


def _frames(tokens_df: DataFrame, id_dtype: np.dtype, codebook: Codebook) -> DataFrame:
    """Range-partition the materialized ``tokens_df`` into sorted shards and encode them as frames.

    The row number is part of the partition key so that even identical rows can be split across shards.
    """

    def encode_frames(batches: Batches) -> Batches:
        offset = 0
        for batch in batches:
            lengths = np.diff(flatten_to_bytes(batch["ids"])[1]) // id_dtype.itemsize
            for frame_slice in iter_batch_slices(lengths, _TOKENS_PER_FRAME):
                ids = flatten_to_bytes(batch["ids"][frame_slice])[0].view(id_dtype)
                bits, checkpoints = codebook.encode(ids)
                doc_ids = pa.ListArray.from_arrays(
                    [0, frame_slice.stop - frame_slice.start],
                    batch["doc_id"][frame_slice],
                )
                metadata = {
                    "shard": batch["shard"][:1],
                    "offset": [offset],
                    "size": [len(ids)],
                }
                payload = {
                    "doc_ids": doc_ids,
                    "lengths": [lengths[frame_slice]],
                    "checkpoints": [checkpoints],
                    "bits": [bits],
                }
                yield pa.record_batch(metadata | payload)
                offset += len(ids)

    sort_keys = ["doc_id", "content", "row"]
    sorted_df = tokens_df.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    return sorted_df.select(
        spark_partition_id().alias("shard"), "doc_id", "ids"
    ).mapInArrow(encode_frames, _FRAME_SCHEMA)


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str,
    eos_token_id: int,
    max_code_bits: int = 18,
    block_ids: int = 512,
) -> None:
    """Tokenize each document, append ``eos_token_id``, and write token files to a new directory at ``path``.

    ``tokenizer_file`` is a tokenizer definition for the ``tokenizers`` library and only needs to exist on the
    driver. Null text is treated as empty and produces only the EOS token. Null ``doc_id`` values sort first,
    ties on ``doc_id`` are broken by content hash, and duplicate rows are preserved.
    """
    spark = docs_df.sparkSession
    if storage.count_entries(spark, path):
        raise OutputExistsError(
            f"{path} is not empty; token files need a folder of their own"
        )
    definition = Path(tokenizer_file).read_text(encoding="utf-8")
    id_dtype = np.min_scalar_type(
        max(eos_token_id, *Tokenizer.from_str(definition).get_vocab().values())
    )
    tiebreakers = {"content": xxhash64("ids"), "row": monotonically_increasing_id()}
    with storage.scratch_table(
        _tokenize_documents(docs_df, definition, eos_token_id, id_dtype).withColumns(
            tiebreakers
        ),
        "ids",
    ) as tokens_df:
        codebook = Codebook(
            code_lengths(_count_token_ids(tokens_df, id_dtype), max_code_bits),
            block_ids,
        )
        _frames(tokens_df, id_dtype, codebook).write.options(
            **_FRAME_WRITE_OPTIONS
        ).parquet(f"{path}/frames")
    shard_sizes = dict(
        spark.read.schema(_FRAME_SCHEMA)
        .parquet(f"{path}/frames")
        .groupBy("shard")
        .sum("size")
        .collect()
    )
    shard_starts = accumulate(
        (shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=0) + 1)),
        initial=0,
    )
    manifest = {
        "block_ids": block_ids,
        "shard_starts": list(shard_starts),
        "code_lengths": codebook.lengths.tolist(),
    }
    storage.write_text(spark, f"{path}/manifest.json", json.dumps(manifest))


class TokenFileReader:
    """Reader for a token file directory. Token ids are returned as little-endian uint32 in a binary column."""

    def __init__(self, spark: SparkSession, path: str):
        manifest_json = storage.read_text(spark, f"{path}/manifest.json")
        if not manifest_json:
            raise MissingInputError(f"Cannot find finished token files at {path}")
        manifest = json.loads(manifest_json)
        self.codebook = Codebook(
            np.array(manifest["code_lengths"], np.uint8), manifest["block_ids"]
        )
        self._shard_starts = manifest["shard_starts"]
        frame_start = nested_literal(self._shard_starts, "array<long>")[
            col("shard")
        ] + col("offset")
        self._frames = (
            spark.read.schema(_FRAME_SCHEMA)
            .parquet(f"{path}/frames")
            .withColumn("start", frame_start)
        )

    @property
    def size(self) -> int:
        """The total number of tokens in the files."""
        return self._shard_starts[-1]

    def documents(self) -> DataFrame:
        """Return one row per document with ``doc_id``, global token offset ``start``, ``n_tokens`` and ``ids``."""
        codebook = self.codebook

        def decode_documents(batches: Batches) -> Batches:
            for frame in (
                frame for batch in batches for frame in batch.to_struct_array()
            ):
                lengths = frame["lengths"].values.to_numpy()
                checkpoints = frame["checkpoints"].values.to_numpy()
                offsets = np.append(0, lengths.cumsum())
                ids = codebook.decode(
                    frame["bits"].as_buffer(), checkpoints, offsets[-1]
                ).astype("<u4", copy=False)
                metadata = {
                    "doc_id": frame["doc_ids"].values,
                    "start": frame["start"].as_py() + offsets[:-1],
                }
                yield pa.record_batch(
                    metadata
                    | {
                        "n_tokens": lengths,
                        "ids": array_from_bytes(ids, 4 * offsets, pa.binary()),
                    }
                )

        return self._frames.mapInArrow(
            decode_documents, "doc_id long, start long, n_tokens long, ids binary"
        )

    def span(self, start: int, stop: int) -> DataFrame:
        """Return the token ``ids`` in ``[start, stop)`` as one row per frame, each with its own ``start`` offset.

        Only shards that overlap the range are read, and only blocks that overlap it are decoded.
        """
        codebook = self.codebook
        block_size = self.codebook.block_ids

        def decode_span(batches: Batches) -> Batches:
            for frame in (
                frame for batch in batches for frame in batch.to_struct_array()
            ):
                frame_start = frame["start"].as_py()
                low = max(start - frame_start, 0)
                high = min(stop - frame_start, frame["size"].as_py())
                checkpoints = frame["checkpoints"].values.to_numpy()[
                    low // block_size : (high - 1) // block_size + 1
                ]
                ids = codebook.decode(
                    frame["bits"].as_buffer(),
                    checkpoints,
                    high - low + low % block_size,
                )[low % block_size :]
                yield pa.record_batch(
                    {"start": [frame_start + low], "ids": [ids.astype("<u4").tobytes()]}
                )

        first_shard, last_shard = (
            np.searchsorted(self._shard_starts, [start, stop], "right") - 1
        ).tolist()
        overlaps_range = greatest("start", lit(start)) < least(
            col("start") + col("size"), lit(stop)
        )
        overlapping_df = self._frames.filter(
            col("shard").between(first_shard, last_shard) & overlaps_range
        )
        return overlapping_df.mapInArrow(decode_span, "start long, ids binary")
