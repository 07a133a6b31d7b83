"""Deterministic split, fold and bucket assignment based on a hash of the row key.

Unlike ``randomSplit``, these need no sort and do not depend on row order, partitioning, task retries or other rows.
"""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from rainfare.functions.expressions import quoted

TRAIN, TEST = "train", "test"
SUBSETS = (TRAIN, TEST)
TEST_FRACTION = 0.2
SEED = 1


def _md5_sql(key: str, seed: int) -> str:
    return f"md5(concat('{seed:d}:', string({quoted(key)})))"


def assign_subset(
    key: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> Column:
    """Assign about ``test_fraction`` of the keys to ``'test'`` and the rest to ``'train'``.

    MD5 is widely supported, so the same split can be reproduced in other engines.
    """
    if not 0 <= test_fraction < 1:
        raise ValueError(
            f"test_fraction must be at least 0 and below 1, got {test_fraction}"
        )
    return expr(
        f"if({_md5_sql(key, seed)} < '{int(test_fraction * 16**8):08x}', '{TEST}', '{TRAIN}')"
    )


def assign_fold(key: str, n_folds: int, seed: int = SEED) -> Column:
    """Assign a 0-based cross-validation fold, using the digest's suffix to stay independent of the train/test split."""
    return expr(f"int(conv(substr({_md5_sql(key, seed)}, 29), 16, 10)) % {n_folds:d}")


def assign_bucket(key: str, n_buckets: int, seed: int = SEED) -> Column:
    """Assign each key to one of ``n_buckets`` hash buckets of roughly equal size, indexed from 0."""
    return expr(f"pmod(xxhash64({seed:d}, {quoted(key)}), {n_buckets:d})")
