"""Safe division and deterministic, hash-based random values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

DEFAULT_SEED = 42


def ratio_or_zero(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide two columns, returning 0 if the denominator is 0 or either value is null."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def random_sort_key(*keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a pseudorandom sort key for ``keys`` that is deterministic across tasks, retries and runs."""
    return F.xxhash64(F.lit(seed), *keys)


def uniform(*keys: Column | str, seed: int = DEFAULT_SEED) -> Column:
    """Return a uniform value in [0, 1) derived from ``keys``. Unlike ``rand``, it is stable across task retries."""
    return F.shiftrightunsigned(random_sort_key(*keys, seed=seed), 11) / float(1 << 53)


def hash_bucket(num_buckets: Column | int, *keys: Column | str) -> Column:
    """Hash ``keys`` uniformly to a bucket index in [0, ``num_buckets``)."""
    return F.pmod(F.xxhash64(*keys), num_buckets).cast("int")
