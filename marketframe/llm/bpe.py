"""Encode and decode text with a pretrained BPE tokenizer.

Long texts are recursively split in half at arbitrary character positions. The leaves are encoded in
separate tasks and merged bottom-up, re-encoding a growing window around each boundary until the tokens
match on both sides. A short text is a single leaf and is encoded in the task that reads it.
"""

import os
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from marketframe.llm.arrays import (
    byte_lengths,
    flat_bytes,
    list_lengths,
    slice_by_size,
    split_text_batches,
    to_lists,
)
from marketframe.llm.frames import prepare_for_python, text_or_empty
from marketframe.llm.token_joins import ID_TYPE, Codec, Piece, concatenate, halves

_BATCH_BYTES = 2**20


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def encode(
    docs: DataFrame,
    tokenizer_path: str,
    as_bytes: bool = False,
    and_decode: bool = False,
    leaf_chars: int = 2**15,
) -> DataFrame:
    """Tokenize the full text of each row in ``docs``, returning ``doc_id``, ``n_tokens`` and ``ids``.

    ``tokenizer_path`` is a ``tokenizers`` JSON file on the driver. The tokenizer must split on
    whitespace before merging, as word-level and byte-level BPE do. No special tokens are added,
    and nothing is truncated or padded. ``ids`` is an array or, with ``as_bytes``, packed little-endian
    32-bit integers for training data loaders. ``and_decode`` adds the same column as ``decode`` without
    a second Python worker per task. ``leaf_chars`` affects only the execution plan, not the result.

    Null text produces no tokens. Null and duplicate document ids are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    if not Codec(tokenizer_json).splits_words():
        raise ValueError(f"the tokens of {tokenizer_path} depend on neighbouring words")
    codec = Codec(tokenizer_json)
    output_schema = (
        f"doc_id long, n_tokens long, ids {'binary' if as_bytes else 'array<int>'}"
    )
    output_schema += ", decoded string" if and_decode else ""

    def build_columns(doc_ids: pa.Array, packed_ids: pa.Array) -> dict:
        ids = flat_bytes(packed_ids).view(ID_TYPE)
        n_tokens = byte_lengths(packed_ids) // ID_TYPE.itemsize
        ids_column = (
            packed_ids if as_bytes else to_lists(ids.astype(np.int32), n_tokens)
        )
        decoded = {"decoded": codec.decode(ids, n_tokens)} if and_decode else {}
        return {"doc_id": doc_ids, "n_tokens": n_tokens, "ids": ids_column, **decoded}

    def encode_short_texts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, _BATCH_BYTES):
            yield pa.record_batch(
                build_columns(batch["doc_id"], codec.encode_all(batch["text"]))
            )

    def concatenate_leaves(leaves: pa.Table) -> pa.Table:
        leaves = leaves.sort_by("leaf_no")
        merged = concatenate(
            codec,
            list(map(Piece, leaves["text"].to_pylist(), leaves["ids"].to_pylist())),
        )
        packed_ids = pa.array([merged.ids], pa.binary())
        return pa.table(
            {
                **build_columns(leaves["doc_id"][:1], packed_ids),
                "count": leaves["count"][:1],
            }
        )

    texts = docs.select(F.col("doc_id").cast("long"), text_or_empty())
    is_long = F.octet_length("text") > leaf_chars
    encoded_short = prepare_for_python(texts.filter(~is_long)).mapInArrow(
        encode_short_texts, output_schema
    )
    leaf_schema = "doc_id long, digest string, leaf_no int, text string"
    # The count aggregation both shuffles the leaves across tasks and deduplicates identical rows.
    encoded_long = (
        texts.filter(is_long)
        .withColumn("digest", F.sha2("text", 256))
        .mapInArrow(partial(_split_into_leaves, leaf_chars), leaf_schema)
        .groupBy("doc_id", "digest", "leaf_no", "text")
        .count()
        .mapInArrow(
            partial(_encode_leaves, codec), f"{leaf_schema}, count long, ids binary"
        )
        .groupBy("doc_id", "digest")
        .applyInArrow(concatenate_leaves, f"{output_schema}, count long")
        .select(
            *encoded_short.columns,
            F.explode(F.array_repeat(F.lit(True), F.col("count").cast("int"))),
        )
    )
    return encoded_short.union(encoded_long.select(*encoded_short.columns))


def decode(encoded: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add a ``decoded`` text column from ``ids``, in either the array or binary format of ``encode``.

    Special tokens are kept, unknown ids are skipped, and null ``ids`` decode to an empty string.
    An existing ``decoded`` column is replaced.
    """
    codec = Codec(Path(tokenizer_path).read_text(encoding="utf-8"))
    encoded = encoded.drop("decoded")
    decoded = encoded.withColumn("decoded", F.lit(None).cast("string"))
    as_bytes = isinstance(encoded.select("ids").schema[0].dataType, BinaryType)
    return encoded.mapInArrow(partial(_decode, codec, as_bytes), decoded.schema)


def _split_into_leaves(
    leaf_chars: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BATCH_BYTES):
        leaves = pa.array(
            [halves(text, leaf_chars) for text in batch["text"].to_pylist()]
        )
        row_idx = pc.list_parent_indices(leaves)
        leaf_no = pc.subtract(
            pa.array(np.arange(len(row_idx), dtype=np.int32)),
            leaves.offsets.take(row_idx),
        )
        doc_keys = batch.select(["doc_id", "digest"]).take(row_idx)
        yield doc_keys.append_column("leaf_no", leaf_no).append_column(
            "text", leaves.flatten()
        )


def _encode_leaves(
    codec: Codec, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_text_batches(batches, _BATCH_BYTES):
        yield batch.append_column("ids", codec.encode_all(batch["text"]))


def _decode(
    codec: Codec, as_bytes: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids_column = batch["ids"].fill_null(b"" if as_bytes else [])
        n_tokens = (
            byte_lengths(ids_column) // ID_TYPE.itemsize
            if as_bytes
            else list_lengths(ids_column)
        )
        for rows in slice_by_size(n_tokens, _BATCH_BYTES):
            if as_bytes:
                ids = flat_bytes(ids_column[rows]).view(ID_TYPE)
            else:
                ids = (
                    ids_column[rows].flatten().fill_null(-1).to_numpy().astype(ID_TYPE)
                )
            yield batch[rows].append_column(
                "decoded", codec.decode(ids, n_tokens[rows])
            )
