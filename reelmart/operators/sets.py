"""128-bit set fingerprints (two 64-bit hashes) for comparing sets without collecting them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_SEEDS = (1, 2)


def fingerprint(element: Column) -> Column:
    """Aggregate a group's non-null elements into an order-independent hash.

    Elements must be unique within their group. Unlike ``collect_list``, the result is partially
    aggregated before the shuffle and has a constant size however large the group is.
    """
    hashes = [
        F.bit_xor(F.when(element.isNotNull(), F.xxhash64(F.lit(seed), element)))
        for seed in _SEEDS
    ]
    return F.concat_ws(":", *map(F.hex, hashes))
