"""Join helpers for skewed data."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROWS_PER_SALT = 100_000
MAX_HOT_KEYS = 10_000
MAX_BROADCAST_KEYS = 2_000_000


def _hash_join_keys(keys: Sequence[str], reference_df: DataFrame) -> Column:
    """Hash the join keys, cast to their types in ``reference_df`` so different integer widths hash the same."""
    dtypes = dict(reference_df.dtypes)
    return F.xxhash64(*(F.col(name).try_cast(dtypes[name]) for name in keys))


def salted_join(
    fact_df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Inner or left join a skewed ``fact_df`` to a ``lookup_df`` that is too large to broadcast.

    Fact rows with a hot key are salted with a hash of ``spread_by``, and lookup rows are replicated only for
    those keys. Adaptive query execution would not split these joins, because the lookup usually comes
    directly from an aggregate. The broadcast holds a hash and a salt count for up to :data:`MAX_HOT_KEYS` hot
    keys; any key beyond that limit has under 0.01% of the rows and is joined unsalted. ``fact_df`` is read twice.
    """
    key_hash = _hash_join_keys(keys, fact_df)
    hot_keys_df = F.broadcast(
        fact_df.groupBy(key_hash.alias("_key"))
        .agg(F.ceil(F.count("*") / rows_per_salt).alias("_salts"))
        .filter(F.col("_salts") > 1)
        .orderBy(F.desc("_salts"), "_key")
        .limit(MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        joined_df = rows.withColumn("_key", key_hash).join(hot_keys_df, "_key", "left")
        return joined_df.withColumn("_salt", salt).drop("_key", "_salts")

    salted_fact_df = with_salt(fact_df, F.pmod(F.xxhash64(*spread_by), num_salts))
    replicated_lookup_df = with_salt(
        lookup_df, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_fact_df.join(replicated_lookup_df, [*keys, "_salt"], how).drop(
        "_salt"
    )


def prefilter(
    rows: DataFrame, wanted: DataFrame, *keys: str, max_keys: int = MAX_BROADCAST_KEYS
) -> DataFrame:
    """Apply a Bloom filter of the keys in ``wanted`` to ``rows``, without shuffling ``rows``.

    The filter has at most ``max_keys`` 64-bit words, and only nonzero words are broadcast. The false positive rate
    is under 0.1% at one key per word and about 5% at ten, so the caller must still apply an exact join.
    """
    key_hash = _hash_join_keys(keys, rows)
    word_index = F.shiftrightunsigned(key_hash, 24) % max_keys
    bit_positions = (
        F.shiftright(key_hash, offset).bitwiseAND(63).cast("int")
        for offset in range(0, 24, 6)
    )
    bits = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    mask = reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
    bloom_df = F.broadcast(
        wanted.groupBy(word_index.alias("_word")).agg(F.bit_or(mask).alias("_bits"))
    )
    return rows.join(
        bloom_df,
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(mask) == mask),
        "left_semi",
    )
