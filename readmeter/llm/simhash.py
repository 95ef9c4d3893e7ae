"""SimHash fingerprints (Charikar, 2002) and Hamming distance search, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    lit,
    shiftrightunsigned,
)

BLOCKS = 4
BLOCK_BITS = 64 // BLOCKS


def with_fingerprint(df: DataFrame, hashes: Column, max_hashes: int) -> DataFrame:
    """Add a 64-bit ``fingerprint``: the bitwise majority of an odd number of ``hashes``, at most ``max_hashes``.

    Votes are counted for all bits at once with bit-sliced counters. A count is a list of columns, one per binary digit,
    and each node of an adder tree sums two counts and one more vote. The final count's top digit is the majority.
    """
    input_columns = df.columns
    depth = max(2, max_hashes.bit_length())
    # Pad the array with alternating all-zero and all-one votes, which cancel out.
    votes = (
        coalesce(get("_hashes", index), lit(-(index % 2)).cast("long"))
        for index in range(2**depth - 1)
    )
    df = df.withColumn("_hashes", hashes)
    counts = [[next(votes)] for _ in range(2 ** (depth - 1))]
    while len(counts) > 1:
        sums = [
            _ripple_carry_add(left, right, next(votes))
            for left, right in zip(counts[::2], counts[1::2])
        ]
        # Alias each level's digits so that the expressions do not grow with the depth of the tree.
        aliased = [
            {f"_count_{n}_{index}": digit for index, digit in enumerate(digits)}
            for n, digits in enumerate(sums)
        ]
        df = df.select(
            *input_columns,
            "_hashes",
            *(digit.alias(name) for count in aliased for name, digit in count.items()),
        )
        counts = [[col(name) for name in count] for count in aliased]
    return df.select(*input_columns, counts[0][-1].alias("fingerprint"))


def _ripple_carry_add(
    left: list[Column], right: list[Column], carry: Column
) -> list[Column]:
    digits = []
    for a, b in zip(left, right):
        half_sum = a.bitwiseXOR(b)
        digits.append(half_sum.bitwiseXOR(carry))
        carry = a.bitwiseAND(b).bitwiseOR(half_sum.bitwiseAND(carry))
    return [*digits, carry]


def block_keys(fingerprint: Column) -> Column:
    """Return a fingerprint's lookup keys: each block of its bits, prefixed with the block index."""
    blocks = (
        shiftrightunsigned(fingerprint, n * BLOCK_BITS).bitwiseAND(2**BLOCK_BITS - 1)
        for n in range(BLOCKS)
    )
    return array(*(block.bitwiseOR(n << BLOCK_BITS) for n, block in enumerate(blocks)))


def block_flip_masks(radius: int) -> list[int]:
    """Return the XOR masks to apply to an indexed fingerprint's block keys so that all probes within ``radius`` match.

    Two such fingerprints differ in at most ``radius // BLOCKS`` bits of some block (Norouzi et al., "Fast Search in
    Hamming Space with Multi-Index Hashing", 2012).
    """
    return [
        mask for mask in range(2**BLOCK_BITS) if mask.bit_count() <= radius // BLOCKS
    ]


def join_within(probes: DataFrame, targets: DataFrame, radius: int) -> DataFrame:
    """Join rows whose ``fingerprint`` is within Hamming distance ``radius``. A pair may appear up to ``BLOCKS`` times.

    ``targets`` is broadcast with ``BLOCKS * len(block_flip_masks(radius))`` entries per row, so the caller must bound
    its size.
    """
    index = (
        targets.withColumnRenamed("fingerprint", "_filed")
        .withColumn("_key", explode(block_keys(col("_filed"))))
        .withColumn("_flip", explode(lit(block_flip_masks(radius))))
        .withColumn("_key", col("_key").bitwiseXOR(col("_flip")))
    )
    joined = probes.withColumn("_key", explode(block_keys(col("fingerprint")))).join(
        broadcast(index), "_key"
    )
    distance = bit_count(col("fingerprint").bitwiseXOR(col("_filed")))
    return joined.filter(distance <= radius).drop("_key", "_flip", "_filed")
