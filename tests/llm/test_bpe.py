"""Tests for chunked BPE encoding, using the tokenizer's whole-text encoding as the reference."""

import hashlib
import json
import struct
from collections import Counter
from functools import cache
from pathlib import Path
from unittest.mock import patch

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from marketframe.llm import bpe, queries
from marketframe.llm.token_joins import Codec, Piece, concatenate, halves
from tests.llm.support import (
    documents,
    read_fixture_docs,
    make_edge_case_rows,
    generate_text,
    with_clashing_columns,
)
from tests.support import to_multiset, get_data_dir, values

TOKENIZER_FILES = ["word_bpe_49k.json", "byte_bpe_50k.json"]
# Synthetic fragments with context-dependent tokenization: contractions, combining marks, jamo and special tokens.
FRAGMENTS = [
    *"aA1'.,!<| \n\t\x1f\xa0\u3000\u0301\u0323İΣé漢\u1100\u1161\u11a8\U0001f600"
]
FRAGMENTS += [
    "'s",
    "'re",
    "ab",
    "the",
    "ing ",
    "<|endoftext|>",
    "<|startoftext|>",
    "oneword",
    ". ",
]
stretches = st.tuples(
    st.sampled_from(FRAGMENTS), st.sampled_from([1, 1, 1, 2, 3, 17, 150, 301])
)


@cache
def library(name):
    return Tokenizer.from_file(bpe.tokenizer_file(name))


@cache
def codec(name):
    return Codec(Path(bpe.tokenizer_file(name)).read_text(encoding="utf-8"))


def reference_token_ids(name, text):
    return library(name).encode(text or "", add_special_tokens=False).ids


def pack_ids(ids):
    return struct.pack(f"<{len(ids)}I", *ids)


def encode_leaves(name, text, leaf_chars):
    return [Piece(leaf, codec(name).encode(leaf)) for leaf in halves(text, leaf_chars)]


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=150)
@given(st.lists(stretches, max_size=30), st.sampled_from([7, 70, 200, 700]))
def test_concatenate_matches_whole_text_encoding_for_any_split(name, parts, leaf_chars):
    text = "".join(fragment * repeats for fragment, repeats in parts)
    merged = concatenate(codec(name), encode_leaves(name, text, leaf_chars))
    assert merged == (text, pack_ids(reference_token_ids(name, text)))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(deadline=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from([*FRAGMENTS, *"\x85\u1680\u2003\u2028\x7f"])).map(
            "".join
        )
    )
)
def test_batch_encoding_matches_per_text_encoding(name, texts):
    batch_ids = codec(name).encode_all(pa.array(texts, pa.string()))
    assert batch_ids.to_pylist() == [
        pack_ids(reference_token_ids(name, text)) for text in texts
    ]


@pytest.mark.parametrize("separator", [" ", ""])
def test_concatenate_reencodes_only_small_windows(separator):
    name = TOKENIZER_FILES[0]
    text = generate_text(1, 20_000).replace(" ", separator)
    leaves = encode_leaves(name, text, 5000)
    with patch.object(codec(name), "encode", wraps=codec(name).encode) as encode_spy:
        assert concatenate(codec(name), leaves).ids == pack_ids(
            reference_token_ids(name, text)
        )
    assert sum(len(call.args[0]) for call in encode_spy.call_args_list) < 0.15 * len(
        text
    )


def test_round_trip_digests_match_reference_on_fixture_docs(spark):
    def compute_digests(text):
        ids = reference_token_ids(TOKENIZER_FILES[0], text)
        decoded = library(TOKENIZER_FILES[0]).decode(ids, skip_special_tokens=False)
        return len(ids), *(
            hashlib.sha256(data).hexdigest()
            for data in (pack_ids(ids), decoded.encode())
        )

    expected = Counter(
        (doc_id, *compute_digests(text)) for doc_id, text in read_fixture_docs()
    )
    assert (
        to_multiset(queries.bpe_round_trip(spark, get_data_dir("sf0.01"))) == expected
    )


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_handles_edge_case_and_long_rows(spark, name):
    rows = [
        *make_edge_case_rows(),
        (1, generate_text(1, 30_000)),
        (2, "a" * 5001),
        (3, " " * 3000 + "x"),
    ]
    rows += [(None, "漢字" * 700)]
    path = bpe.tokenizer_file(name)
    encoded_df = bpe.encode(
        with_clashing_columns(documents(spark, rows)), path, leaf_chars=250
    )
    actual = [
        (row.doc_id, row.n_tokens, row.ids, row.decoded)
        for row in bpe.decode(encoded_df, path).collect()
    ]
    expected = [(doc_id, reference_token_ids(name, text)) for doc_id, text in rows]
    expected = [
        (doc_id, len(ids), ids, library(name).decode(ids, False))
        for doc_id, ids in expected
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)


def test_inline_and_separate_decoding_of_packed_ids_match(spark):
    rows = make_edge_case_rows()
    path = bpe.tokenizer_file(TOKENIZER_FILES[1])
    inline_df = bpe.encode(
        documents(spark, rows), path, as_bytes=True, and_decode=True, leaf_chars=250
    )
    decoded_df = bpe.decode(inline_df.withColumnRenamed("decoded", "at_once"), path)
    assert to_multiset(decoded_df.select("at_once", "decoded")) == Counter(
        (text or "",) * 2 for _, text in rows
    )


def test_decode_skips_null_and_invalid_token_ids(spark):
    rows = [(1, None, "old"), (2, [320, None, -5, 10**6, 49407], "old")]
    encoded_df = spark.createDataFrame(
        rows, "doc_id long, ids array<int>, decoded string"
    )
    decoded_df = bpe.decode(encoded_df, bpe.tokenizer_file(TOKENIZER_FILES[0]))
    assert values(decoded_df, "doc_id", "decoded") == [
        (1, ""),
        (2, "a</w> <|endoftext|>"),
    ]


def test_rejects_tokenizer_that_depends_on_neighbouring_words(spark, tmp_path):
    definition = json.loads(codec(TOKENIZER_FILES[1]).definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "tokenizer.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="neighbouring words"):
        bpe.encode(documents(spark, []), str(tmp_path / "tokenizer.json"))


def test_handles_empty_input(spark):
    path = bpe.tokenizer_file(TOKENIZER_FILES[0])
    assert bpe.decode(bpe.encode(documents(spark, []), path), path).count() == 0
