"""Z-order (Morton) sort key for clustering rows on multiple columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_LOOKUP_TABLE_BITS = 6


def z_order(levels: int, **bits_per_level: int) -> Column:
    """Interleave the low bits of the named integer columns, most significant bits first.

    Each of the ``levels`` takes the given number of bits from each column, so a column with two
    bits is split four ways whenever a column with one bit is split in half.
    """
    stride = sum(bits_per_level.values())
    if levels * stride > 63:
        raise ValueError("A Z-order key holds at most 63 bits")
    terms, offset = [], stride
    for column_name, bits in bits_per_level.items():
        offset -= bits
        # Use a lookup table to spread several levels at once; one term per bit would generate too much code for the JVM to compile.
        for start_level in range(0, levels, _LOOKUP_TABLE_BITS // bits):
            num_levels = min(_LOOKUP_TABLE_BITS // bits, levels - start_level)
            lookup_table = ", ".join(
                f"{_spread_bits(value, bits, stride)}L"
                for value in range(2 ** (num_levels * bits))
            )
            index_expr = f"int(shiftright(bigint({column_name}), {start_level * bits}) & {2 ** (num_levels * bits) - 1})"
            terms.append(
                f"shiftleft(get(array({lookup_table}), {index_expr}), {start_level * stride + offset})"
            )
    return F.expr(" | ".join(terms))


def _spread_bits(value: int, bits: int, stride: int) -> int:
    """Split ``value`` into groups of ``bits`` bits and place them at successive multiples of ``stride`` bits."""
    return (
        value % 2**bits + (_spread_bits(value >> bits, bits, stride) << stride)
        if value
        else 0
    )
