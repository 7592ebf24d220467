"""Generate numeric ids from source keys, names and other numbers."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    lit,
    replace,
    shiftleft,
    shiftright,
    shiftrightunsigned,
    split,
    substr,
    transform,
    try_add,
    when,
    xxhash64,
)

_HASH_MULTIPLIER = 31
_SIGN_BIT = -(2**63)


def prefixed_id(key: Column, prefix: str, offset: int) -> Column:
    """Remove the first occurrence of ``prefix`` from ``key``, parse the rest as an integer and add ``offset``.

    Offsets give each label its own id range. The prefix must be alphabetic; it may appear anywhere in
    the key or be absent. Return null if the rest is not an integer or the id overflows 64 bits.
    """
    if not prefix.isalpha():
        raise ValueError(f"A key prefix is made of letters, not {prefix!r}")
    # Fast path: nearly every key is the prefix followed by digits. String comparisons are much cheaper than
    # a regex, and they rule out padding, which is the only malformed input that a cast would accept.
    is_fast_path = key.between(f"{prefix}0", f"{prefix}:") & key.substr(-1, 1).between(
        "0", "9"
    )
    escaped_prefix = re.escape(prefix)
    is_valid = key.rlike(
        rf"\A(?:{escaped_prefix}[+-]?[0-9]++|[+-]?[0-9]*+(?:{escaped_prefix}[0-9]*+)?)\z"
    )
    digits = when(is_fast_path, substr(key, lit(len(prefix) + 1))).when(
        is_valid, replace(key, lit(prefix))
    )
    return try_add(digits.try_cast("bigint"), lit(offset))


def hash_id(text: Column) -> Column:
    """Compute Java's ``String.hashCode`` as a bigint. The hash may be negative, and collisions are possible."""

    def update_hash(acc: Column, code_point: Column) -> Column:
        # The hash uses UTF-16 code units, so a character above U+FFFF is hashed as a surrogate pair.
        high = shiftright(code_point - 0x10000, 10) + 0xD800
        low = code_point.bitwiseAND(0x3FF) + 0xDC00
        scaled = acc * _HASH_MULTIPLIER
        updated = when(code_point < 0x10000, scaled + code_point).otherwise(
            (scaled + high) * _HASH_MULTIPLIER + low
        )
        return updated.bitwiseAND(0xFFFFFFFF)

    code_points = transform(split(text, ""), lambda character: F.ascii(character))
    unsigned = aggregate(code_points, lit(0).cast("bigint"), update_hash)
    return shiftright(shiftleft(unsigned, 32), 32)


def packed_id(*parts: tuple[Column, int]) -> Column:
    """Pack several integers, given as (column, expected bit width) pairs, into one bigint.

    If every value fits its width, the id is their concatenated bits, which is non-negative and collision-free.
    Otherwise it falls back to a negative hash of the values.
    """
    if sum(bits for _, bits in parts) > 63:
        raise ValueError("The parts of an id can have 63 bits in all")
    packed = lit(0).cast("bigint")
    all_in_range = lit(True)
    for value, bits in parts:
        packed = shiftleft(packed, bits).bitwiseOR(value)
        all_in_range &= value.between(0, 2**bits - 1)
    hashed = xxhash64(*(value.cast("bigint") for value, _ in parts))
    return when(all_in_range, packed).otherwise(hashed.bitwiseOR(_SIGN_BIT))


def unit_hash(*columns: Column | str, seed: int = 0) -> Column:
    """Hash the columns to a deterministic pseudorandom number in [0, 1) that is stable across retries."""
    return shiftrightunsigned(xxhash64(*columns, lit(seed)), 11) / float(1 << 53)
