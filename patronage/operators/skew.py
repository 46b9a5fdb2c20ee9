"""A salted equi-join that distributes hot keys, such as a guest account, across tasks."""

import math
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    expr,
    lit,
    pmod,
    posexplode,
    sequence,
    when,
    xxhash64,
)

from patronage.sources.sizes import fits_broadcast, input_bytes

# Target number of rows per salt bucket.
ROWS_PER_PIECE = 25_000
SAMPLE_FRACTION = 0.001
# Maximum number of keys to salt. Any other key holds at most 1 / MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 2_000
# Skip hot key detection below this input size, where no key is large enough to cause a straggler.
SMALL_INPUT_BYTES = 8 * 2**20

_SALT = "_piece"


class KeySample:
    """Detects hot values for one or more join keys from a single, lazily computed sample."""

    def __init__(self, rows: DataFrame, *keys: str | Sequence[str]):
        self.rows = rows
        self._keys = [_as_column_list(key) for key in keys]

    def hot(self, key: Sequence[str]) -> dict[int, int]:
        """Map the hash of each hot value of ``key`` to the number of salt buckets it needs."""
        max_salts = 4 * int(
            self.rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return {
            key_hash: min(
                math.ceil(count / (ROWS_PER_PIECE * SAMPLE_FRACTION)), max_salts
            )
            for key_index, key_hash, count in self._hottest
            if self._keys[key_index] == key
        }

    @cached_property
    def _hottest(self) -> list[Row]:
        hashes = array(*(xxhash64(*key) for key in self._keys))
        return (
            self.rows.select(*dict.fromkeys(name for key in self._keys for name in key))
            .sample(fraction=SAMPLE_FRACTION, seed=0)
            .select(posexplode(hashes))
            .groupBy("pos", "col")
            .count()
            .where(col("count") > ROWS_PER_PIECE * SAMPLE_FRACTION)
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS * len(self._keys))
        )


def skew_join(
    rows: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread_by: str | Sequence[str],
    like: DataFrame | KeySample | None = None,
    bucketed: bool = False,
) -> DataFrame:
    """Compute ``rows.join(right, on, how)``, salting join keys that are skewed in ``rows``.

    Rows with a hot key are salted by a hash of ``spread_by``, and the matching rows of ``right``
    are replicated once per salt. Other keys incur no extra cost. The result does not depend on
    which keys are detected as hot, and the salt is deterministic across task retries.

    ``like`` is either a cheaper DataFrame with a similar key distribution, sampled instead of
    ``rows``, or a ``KeySample`` shared by several joins.

    Set ``bucketed`` if ``right`` is bucketed by the join key, so that hot keys are joined
    separately. This scans both sides twice, but shuffles only the hot-key rows of ``right``.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would show the repeated rows of the table")
    key = _as_column_list(on)
    sample = (
        like
        if isinstance(like, KeySample)
        else KeySample(rows if like is None else like, key)
    )
    skip_salting = input_bytes(sample.rows) < SMALL_INPUT_BYTES or fits_broadcast(right)
    hot_keys = {} if skip_salting else sample.hot(key)
    if not hot_keys:
        return rows.join(right, key, how)
    if not bucketed:
        return _salted_join(rows, right, key, how, spread_by, hot_keys)
    is_hot = xxhash64(*key).isin(*hot_keys)
    hot_joined = _salted_join(
        rows.where(is_hot), right.where(is_hot), key, how, spread_by, hot_keys
    )
    return rows.where(~is_hot).join(right, key, how).unionByName(hot_joined)


def _salted_join(
    rows: DataFrame,
    right: DataFrame,
    key: list[str],
    how: str,
    spread_by: str | Sequence[str],
    hot: dict[int, int],
) -> DataFrame:
    key_hash = xxhash64(*key)
    salt_counts = expr(
        f"map({', '.join(f'{hot_hash}L, {n}L' for hot_hash, n in hot.items())})"
    )
    num_salts = when(key_hash.isin(*hot), salt_counts[key_hash]).otherwise(1)
    salted = rows.withColumn(
        _SALT, pmod(xxhash64(*_as_column_list(spread_by)), num_salts)
    )
    replicated = right.withColumn(_SALT, explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [*key, _SALT], how).drop(_SALT)


def _as_column_list(columns: str | Sequence[str]) -> list[str]:
    return [columns] if isinstance(columns, str) else list(columns)
