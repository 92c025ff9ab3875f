"""Hash user ids to offsets in the visitor bitmap."""

from collections.abc import Iterable
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventlens.functions import as_column

# Bitmap hash parameters. Changing them makes new counts incomparable with stored counts.
OFFSET_BASE = 61
BITMAP_SIZE_LOG2 = 30

_MAX_DIGITS = len(str(2**63))


def bitmap_offset(
    user_id: Column | str, size_log2: int = BITMAP_SIZE_LOG2, base: int = OFFSET_BASE
) -> Column:
    """Compute the polynomial hash of the id's decimal string with the given ``base``, modulo ``2 ** size_log2``.

    This equals the hash of an all-zero string of the same length, plus each character code's difference from ``0``
    times its positional weight. Weights are reduced modulo the bitmap size up front to prevent integer overflow.
    """
    if not 0 < size_log2 <= 48:
        raise ValueError("size_log2 must be between 1 and 48")
    id_col = as_column(user_id)
    bitmap_size = 2**size_log2
    weights = [pow(base, pos, bitmap_size) for pos in range(_MAX_DIGITS + 1)]
    leading_pos = F.octet_length(id_col.cast("string")) - 1

    def get_at_leading_pos(values: Iterable[int]) -> Column:
        return F.get(F.lit(list(values)), leading_pos).cast("long")

    zeros_hash = get_at_leading_pos(accumulate(weights)) * ord("0")
    sign_term = F.when(
        id_col < 0, get_at_leading_pos(weights) * (ord("-") - ord("0"))
    ).otherwise(0)
    quotients = (
        F.call_function("div", id_col, F.lit(10**pos)) for pos in range(_MAX_DIGITS)
    )
    weighted_digit_sum = sum(
        quotient % 10 * weight for quotient, weight in zip(quotients, weights)
    )
    return (zeros_hash + sign_term + F.abs(weighted_digit_sum)).bitwiseAND(
        bitmap_size - 1
    )
