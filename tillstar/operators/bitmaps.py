"""Integer sets as bitmaps: each row of ``block`` and ``bits`` covers 64 consecutive values."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum number of 16-byte rows in a duplicate filter, regardless of how many codes it holds.
_FILTER_BLOCKS = 2**20


def build_bitmaps(rows: DataFrame, number: str) -> DataFrame:
    """Build bitmaps of the values of the integer SQL expression ``number``."""
    return rows.groupBy(F.expr(f"{_block(number)} AS block")).agg(
        F.expr(f"bit_or({_bit_mask_sql(number)}) AS bits")
    )


def join_bitmaps(
    rows: DataFrame, bitmaps: DataFrame, number: str, how: str
) -> DataFrame:
    """Join rows to the bitmap containing their ``number``. Callers must bound broadcast size."""
    is_set = F.expr(
        f"block = {_block(number)} AND (bits & {_bit_mask_sql(number)}) != 0"
    )
    return rows.join(F.broadcast(bitmaps), is_set, how)


def build_duplicate_filter(rows: DataFrame, code: str) -> DataFrame:
    """Build a bounded-size filter matching all duplicate codes. False positives are possible.

    Codes that differ only in their last character are aggregated together in one bitmap.
    """
    hash_sql = _hash_code(code)
    block_stats = (
        rows.selectExpr(f"{hash_sql} AS number")
        .groupBy(F.expr(f"{_block('number')} AS block"))
        .agg(
            F.expr("count(number) AS rows"),
            F.expr(f"bit_or({_bit_mask_sql('number')}) AS seen"),
            F.expr(f"bit_xor({_bit_mask_sql('number')}) AS odd"),
        )
    )
    # If any code occurs more than twice, parity can't identify it, so flag every code in the block.
    duplicate_bits = (
        "if(rows = 2 * bit_count(seen) - bit_count(odd), seen & ~odd, seen)"
    )
    return (
        block_stats.where(f"{duplicate_bits} != 0")
        .groupBy(F.expr(f"block & {_FILTER_BLOCKS - 1} AS block"))
        .agg(F.expr(f"bit_or({duplicate_bits}) AS bits"))
    )


def flag_possible_duplicates(
    rows: DataFrame, duplicate_filter: DataFrame, code: str, flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true if the code matches a filter from ``build_duplicate_filter``."""
    hashed = rows.withColumn(
        "_number", F.expr(f"{_hash_code(code)} & {_FILTER_BLOCKS * 64 - 1}")
    )
    joined = join_bitmaps(hashed, duplicate_filter, "_number", "left")
    return joined.selectExpr(*rows.columns, f"bits IS NOT NULL AS {flag_column}")


def _hash_code(code: str) -> str:
    """Return SQL that hashes a code to an integer. All nulls hash to the same value."""
    prefix_hash = f"shiftright(xxhash64(left({code}, length({code}) - 1)), 1)"
    return f"({prefix_hash} + coalesce(ascii(right({code}, 1)), 0))"


def _block(number: str) -> str:
    return f"shiftright({number}, 6)"


def _bit_mask_sql(number: str) -> str:
    return f"shiftleft(1L, int({number} & 63))"
