"""Tests that token files round-trip losslessly and that Huffman codes match the brute-force optimum."""

import os
import random
from itertools import accumulate, product
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    Document,
    create_documents_df,
    edge_case_documents,
    generate_text,
)
from tillmark.errors import MissingInputError, OutputExistsError
from tillmark.llm.huffman import Codebook, code_lengths
from tillmark.llm.token_files import TokenFileReader, write_token_files
from tillmark.llm.tokenizing import TextEncoder

END_TOKEN_ID = 2
TEXT_FRAGMENTS = [
    " ",
    " ",
    "\n",
    "\n",
    "\t",
    "\x1c",
    "\x85",
    " ",
    " ",
    " ",
    "　",
    "'s",
    "'",
    "a",
    "é",
    "7",
    ",",
    ".",
    "🙂",
]


def tokenizer_file(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def unpack_token_ids(packed_ids):
    return np.frombuffer(packed_ids, "<u4").tolist()


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_piecewise_encoding_matches_whole_text_encoding(name):
    rng = random.Random(0)
    texts = [
        "".join(rng.choices([*TEXT_FRAGMENTS, "<|endoftext|>"], k=n % 30))
        for n in range(6000)
    ] + [generate_text(1, 5000, "fr")]
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    encoder = TextEncoder(Path(tokenizer_file(name)).read_text())
    for batch in (texts, ["", ""]):
        ids, offsets = encoder.encode(pa.array(["skipped", *batch])[1:])
        actual = [ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])]
        assert actual == [
            tokenizer.encode(text, add_special_tokens=False).ids for text in batch
        ]


@pytest.mark.parametrize("limit", [3, 4, 5])
def test_length_limited_codes_are_optimal(limit):
    feasible_lengths = np.array(
        [
            candidate
            for candidate in product(range(1, limit + 1), repeat=6)
            if sum(0.5**n for n in candidate) <= 1
        ]
    )
    for counts in [
        np.array([1, 2, 4, 8, 16, 32]),
        *np.random.default_rng(0).integers(1, 9, (30, 6)) ** 3,
    ]:
        lengths = code_lengths(counts, limit)
        assert lengths.max() <= limit and (0.5**lengths).sum() == 1
        assert lengths @ counts == (feasible_lengths @ counts).min()


def test_rejects_length_limit_too_small_for_vocabulary():
    with pytest.raises(ValueError, match="5 ids"):
        code_lengths(np.ones(5, int), 2)


def test_codes_are_canonical():
    bits, checkpoints = Codebook(
        np.array([3, 0, 1, 3, 2], np.uint8), block_ids=2
    ).encode(np.array([0, 2, 3, 4]))
    assert f"{int.from_bytes(bits[:2]):016b}" == "110" + "0" + "111" + "10" + "0" * 7
    assert checkpoints.tolist() == [0, 4]


@pytest.mark.parametrize(
    ("vocabulary", "limit"), [(1, 1), (2, 18), (300, 9), (70_000, 24)]
)
def test_blocks_decode_independently(vocabulary, limit):
    ids = np.random.default_rng(0).zipf(1.3, 20_001) % vocabulary
    codebook = Codebook(code_lengths(np.bincount(ids), limit), block_ids=64)
    bits, checkpoints = codebook.encode(ids)
    assert np.array_equal(codebook.decode(bits, checkpoints, len(ids)), ids)
    assert np.array_equal(
        codebook.decode(bits, checkpoints[100:101], 64), ids[6400:6464]
    )


def test_token_files_round_trip_all_rows_in_doc_id_order(
    spark, tmp_path, many_partitions
):
    regular_docs = [
        Document(n * 7919 % 500, generate_text(n, n % 90, "es")) for n in range(400)
    ]
    documents = [
        *edge_case_documents(),
        *regular_docs,
        *[Document(250, "The same row.")] * 200,
    ]
    write_token_files(
        create_documents_df(spark, documents, clashing=True),
        str(tmp_path),
        tokenizer_file(),
        END_TOKEN_ID,
        12,
        block_ids=100,
    )
    reader = TokenFileReader(spark, str(tmp_path))
    tokenizer = Tokenizer.from_file(tokenizer_file())
    rows = reader.documents().orderBy("start").collect()

    expected = [
        (
            d.doc_id,
            [
                *tokenizer.encode(d.text or "", add_special_tokens=False).ids,
                END_TOKEN_ID,
            ],
        )
        for d in documents
    ]
    assert_rows_equal(
        [(row.doc_id, unpack_token_ids(row.ids)) for row in rows], expected
    )
    assert [row.doc_id for row in rows] == [
        None,
        None,
        *sorted(d.doc_id for d in documents if d.doc_id is not None),
    ]
    assert [*(row.start for row in rows), reader.size] == list(
        accumulate((row.n_tokens for row in rows), initial=0)
    )
    shards = list(tmp_path.glob("frames/part-*"))
    assert (
        len(shards) > 4
        and sum(shard.stat().st_size for shard in shards) < 1.2 * reader.size
    )

    token_stream = unpack_token_ids(b"".join(row.ids for row in rows))
    for start, stop in [
        (0, 1),
        (777, 30_011),
        (reader.size - 3, reader.size + 9),
        (50, 50),
    ]:
        chunks = reader.span(start, stop).orderBy("start").collect()
        assert (
            unpack_token_ids(b"".join(chunk.ids for chunk in chunks))
            == token_stream[start:stop]
        )


def test_rejects_reading_incomplete_output_and_overwriting_unrelated_files(
    spark, tmp_path
):
    (tmp_path / "frames").mkdir()
    with pytest.raises(MissingInputError):
        TokenFileReader(spark, str(tmp_path))
    with pytest.raises(OutputExistsError):
        write_token_files(
            create_documents_df(spark, []),
            str(tmp_path),
            tokenizer_file(),
            END_TOKEN_ID,
        )
