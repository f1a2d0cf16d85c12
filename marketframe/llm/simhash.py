"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and a binary trie self-join.

Fingerprints are deduplicated before the search, so a large group of exact copies takes only one leaf.
Spark partitions the trie of all fingerprints into subtries of bounded size, tasks self-join each
subtrie, and the connected components of the resulting edges form the groups.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from marketframe.llm.arrays import list_lengths, slice_by_size
from marketframe.llm.frames import (
    DOC_KEY,
    doc_key,
    prepare_for_python,
    join_doc_results,
    pack_rows,
    text_or_empty,
    unpack_rows,
    materialize_step,
)
from marketframe.llm.hamming_trie import close_pairs, label_components
from marketframe.operators.components import connected_components
from marketframe.operators.skew import first_per_key, lookup_join, salted_join

HASH_SEED = 42
# Maximum number of leaves per subtrie. Affects the execution plan, never the result.
MAX_LEAVES = 4096
_SHINGLES_AT_ONCE = 2**16 - 1


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long) and ``component_id`` for each row of ``docs``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. ``component_id`` is
    the smallest ``doc_id`` in the connected component, and is null only if all its ids are null. Null
    texts and texts without words get fingerprint 0 and are matched like any other. Texts are never
    truncated, empty input returns no rows, and other columns are ignored.
    """
    members = _with_representatives(
        _compute_fingerprints(docs, shingle_words), max_distance
    )
    return members.select(
        "doc_id", "fingerprint", F.col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    originals: DataFrame | None = None,
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, preserving all columns.

    The row with the smallest ``doc_id`` is kept, nulls last. Ties are broken by the hash of the text.

    Removing shared lines can make a near-duplicate undetectable. To handle this, pass the texts from
    before line removal as ``originals``. Each document then also gets the fingerprint of its original
    (the text with the same id that contains its first line), and is kept only if it is the
    representative of both fingerprints' groups.
    """
    current_fingerprints = _compute_fingerprints(docs, shingle_words)
    members = current_fingerprints
    if originals is not None:
        members = current_fingerprints.unionByName(
            _original_fingerprints(docs, originals, shingle_words)
        )
    clustered = _with_representatives(members, max_distance)
    drop_keys = (
        clustered.filter("id_key != leader.id_key OR text_key != leader.text_key")
        .select(DOC_KEY)
        .distinct()
    )
    key_counts = current_fingerprints.groupBy(*DOC_KEY).agg(
        F.count("*").alias("n_rows")
    )
    representatives = materialize_step(
        key_counts.join(drop_keys, DOC_KEY, "left_anti"), "simhash-leaders"
    )
    keyed = pack_rows(docs, *doc_key())
    retained = join_doc_results(
        keyed, representatives.filter("n_rows = 1"), "left_semi"
    ).select("row")
    duplicate_keys = representatives.filter("n_rows > 1")
    if not duplicate_keys.isEmpty():
        rows = join_doc_results(keyed, duplicate_keys, "left_semi")
        deduplicated = rows.groupBy(*DOC_KEY).agg(
            F.min_by("row", F.xxhash64(F.to_json("row"))).alias("row")
        )
        retained = retained.union(deduplicated.select("row"))
    return unpack_rows(retained)


def fingerprint(text: Column, shingle_words: int = 3) -> Column:
    """Compute the SimHash of a non-null text: the bits set in over half of its shingles' XXH64 hashes.

    A shingle is ``shingle_words`` consecutive words, ASCII-lowercased and joined by spaces. Repeated
    shingles count each time. A shorter text is a single shingle, and one without words has fingerprint 0.
    """

    @F.arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        raw = b"".join(_simhash(text.as_py(), shingle_words) for text in texts)
        return pa.array(np.frombuffer(raw, np.int64))

    return simhash(text.cast("binary"))


def _simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(
        b" ".join, zip(*(islice(words, start, None) for start in range(width)))
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _SHINGLES_AT_ONCE):
        bits = np.unpackbits(hashes[start : start + _SHINGLES_AT_ONCE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def fingerprint_links(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return edges (``low`` < ``high``) that connect the distinct ``fingerprint`` values into groups.

    The connected components are the same as those of all pairs within ``max_distance``. Each task
    reduces its pairs to a spanning forest, so it emits fewer edges than it has leaves.
    """
    subtries = (
        _subtries(fingerprints, max_distance)
        .groupBy("mask", "path")
        .agg(F.collect_list("fingerprint").alias("leaves"))
        .filter("size(leaves) > 1")
        .select("leaves")
    )
    return subtries.mapInArrow(
        partial(_join_subtries, max_distance), "low long, high long"
    )


def _subtries(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Assign each ``fingerprint`` to every subtrie where ``fingerprint & mask`` equals ``path``.

    An oversized subtrie is split separately on each of ``max_distance + 1`` disjoint sets of its unmasked
    bits. Two leaves within ``max_distance`` agree on at least one set, so they share a child subtrie.
    """
    # A subtrie over this size has at least one unmasked bit per set, which guarantees termination.
    max_leaves = max(MAX_LEAVES, 2**max_distance)
    subtrie_key = ["mask", "path"]
    member_exprs = ["mask", "fingerprint & mask AS path", "fingerprint"]
    members = fingerprints.selectExpr("0L AS mask", "fingerprint").selectExpr(
        *member_exprs
    )
    finalized = []
    while True:
        oversized = (
            members.groupBy(*subtrie_key).count().filter(F.col("count") > max_leaves)
        )
        branches = materialize_step(
            _with_child_masks(oversized, max_distance + 1, max_leaves), "trie-branches"
        )
        if branches.isEmpty():
            return reduce(DataFrame.unionByName, finalized, members)
        joined = lookup_join(members, branches, subtrie_key, ["fingerprint"], "left")
        finalized.append(joined.filter("child_masks IS NULL").drop("child_masks"))
        children = joined.selectExpr("explode(child_masks) AS mask", "fingerprint")
        members = materialize_step(children.selectExpr(*member_exprs), "trie")


def _with_child_masks(oversized: DataFrame, n_sets: int, max_leaves: int) -> DataFrame:
    """Compute the ``child_masks`` that split each oversized subtrie.

    The root uses just enough bits for uniformly distributed leaves. Other subtries use all unmasked bits.
    """
    depth = f"if(mask = 0, ceil(log2(count / {max_leaves})) + 1, 64)"
    split_bits = f"filter(free_bits, (bit, i) -> i % {n_sets} = set_no AND i < {n_sets} * {depth})"
    child_mask = (
        f"aggregate({split_bits}, mask, (child, bit) -> child | shiftleft(1L, bit))"
    )
    free_bits = F.expr("filter(sequence(63, 0), bit -> getbit(mask, bit) = 0)")
    return oversized.withColumn("free_bits", free_bits).selectExpr(
        "mask",
        "path",
        f"transform(sequence(0, {n_sets - 1}), set_no -> {child_mask}) AS child_masks",
    )


def _join_subtries(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_size(list_lengths(batch["leaves"]), MAX_LEAVES):
            tries = [
                np.unique(leaves.values.to_numpy().view(np.uint64))
                for leaves in batch["leaves"][rows]
            ]
            leaves = np.concatenate(tries)
            pairs = close_pairs(
                leaves, np.array([len(trie) for trie in tries]), max_distance
            )
            edges = np.stack(
                [leaves, leaves[label_components(len(leaves), *pairs)]]
            ).view(np.int64)
            edges = edges[:, edges[0] != edges[1]]
            yield pa.record_batch({"low": edges.min(axis=0), "high": edges.max(axis=0)})


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    texts = prepare_for_python(docs.select("doc_id", "text"))
    fingerprints = fingerprint(text_or_empty(), shingle_words).alias("fingerprint")
    return materialize_step(
        texts.select("doc_id", *doc_key(), fingerprints), "fingerprints"
    )


def _original_fingerprints(
    docs: DataFrame, originals: DataFrame, shingle_words: int
) -> DataFrame:
    """Return the keys of ``docs`` with their originals' fingerprints. Shuffles line hashes, not text."""
    first_line_hash = F.xxhash64(F.substring_index(text_or_empty(), "\n", 1)).alias(
        "line"
    )
    line_hashes = F.transform(
        F.split(text_or_empty(), "\n"), lambda line: F.xxhash64(line)
    ).alias("lines")
    original_lines = (
        prepare_for_python(originals.select("doc_id", "text"))
        .select(
            "doc_id",
            line_hashes,
            fingerprint(text_or_empty(), shingle_words).alias("fingerprint"),
        )
        .select("doc_id", "fingerprint", F.explode("lines").alias("line"))
        .groupBy("doc_id", "line")
        .agg(F.min("fingerprint").alias("fingerprint"))
    )
    matched = (
        docs.select("doc_id", *doc_key(), first_line_hash)
        .distinct()
        .join(original_lines, ["doc_id", "line"])
    )
    return materialize_step(matched.drop("line"), "earlier-fingerprints")


def _with_representatives(members: DataFrame, max_distance: int) -> DataFrame:
    """Add a ``leader`` column holding the smallest document key in each row's group.

    ``members`` is a materialized DataFrame of document keys and their ``fingerprint``.
    """
    leaves = materialize_step(
        first_per_key(members, ["fingerprint"], DOC_KEY, ["doc_id"]), "trie-leaves"
    )
    roots = connected_components(fingerprint_links(leaves, max_distance))
    linked = materialize_step(
        leaves.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint"),
        "linked",
    )
    key_struct = F.struct(*DOC_KEY, "doc_id")
    group_representatives = linked.groupBy("root").agg(
        F.min(key_struct).alias("group_leader")
    )
    clustered = salted_join(
        linked.select("fingerprint", "root"),
        group_representatives,
        ["root"],
        ["fingerprint"],
    )
    representatives = leaves.join(clustered, "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_leader", key_struct).alias("leader")
    )
    return salted_join(members, representatives, ["fingerprint"], DOC_KEY)
