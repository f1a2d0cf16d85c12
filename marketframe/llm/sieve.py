"""Join a lookup table to documents, using a bitmap prefilter to avoid shuffling unmatched rows.

A bitmap with one bit set per lookup key (a single-hash Bloom filter) is broadcast to every task. A row
whose bit is unset has no match and skips the shuffle. The remaining rows go through a regular join, so
false positives do not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At most 2,000 pages of 4 kB, just below the size at which Spark doubles a broadcast's memory. With n
# lookup keys, unmatched rows are shuffled at a false positive rate of 1 - exp(-n / SIEVE_BITS): 1.5% at
# one million keys, and nearly 100% beyond a few hundred million.
SIEVE_BITS = 2000 * 2**15


def prefiltered_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Return the ``inner`` or ``left`` join of ``rows`` with ``lookup``, a materialized table with unique keys.

    A left join scans ``rows`` twice. The shuffle hash join avoids sorting them, and adaptive query
    execution splits partitions with skewed keys.
    """
    if how not in ("inner", "left"):
        raise ValueError(f"a sieved join is inner or left, not {how!r}")
    slot = f"pmod(xxhash64({', '.join(key)}), {SIEVE_BITS}) + 1"
    page = f"bitmap_bucket_number({slot})"
    bit = f"bitmap_bit_position({slot})"
    # Cast the join keys to matching types, since equal numbers of different types hash differently.
    lookup_keys = lookup.select(
        *(F.col(name).try_cast(rows.schema[name].dataType).alias(name) for name in key)
    )
    bitmap = lookup_keys.groupBy(F.expr(f"{page} AS _page")).agg(
        F.expr(f"bitmap_construct_agg({bit}) AS _bits")
    )
    byte = f"int(conv(hex(substr(_bits, int({bit} div 8) + 1, 1)), 16, 10))"
    might_match = F.expr(f"{page} = _page AND bit_get({byte}, int({bit} % 8)) = 1")

    candidates, unmatched = (
        rows.join(F.broadcast(bitmap), might_match, join_type)
        for join_type in ("left_semi", "left_anti")
    )
    joined = candidates.join(lookup.hint("shuffle_hash"), list(key), how)
    return (
        joined
        if how == "inner"
        else joined.unionByName(unmatched, allowMissingColumns=True)
    )
