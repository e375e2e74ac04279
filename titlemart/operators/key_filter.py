"""Map-side Bloom filtering before a join, to avoid shuffling rows that cannot match."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
    zeroifnull,
)

from titlemart.sources.scratch import materialize

_PLACE = "_filter_place"
_BITS = "_filter_bits"
_WORD = "_filter_word"

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 4
_MAX_WORDS = 2**20


class KeyBloomFilter:
    """A Bloom filter over a table's keys, stored as a table of 64-bit words that is always small enough to broadcast.

    There are no false negatives. The false positive rate is under 1% for up to four million keys and grows beyond
    that, which adds work but doesn't affect results.
    """

    def __init__(self, table: DataFrame, key: Sequence[str]) -> None:
        self._n_words = min(table.count() // _KEYS_PER_WORD + 1, _MAX_WORDS)
        self._words = materialize(
            self._placed(table, key).groupBy(_PLACE).agg(bit_or(_BITS).alias(_WORD))
        )

    def mark(self, rows: DataFrame, key: Sequence[str], name: str) -> DataFrame:
        """Add a boolean column flagging rows whose key may be in the table. Key types must match the table's."""
        joined_df = self._placed(rows, key).join(broadcast(self._words), _PLACE, "left")
        has_all_bits = zeroifnull(_WORD).bitwiseAND(col(_BITS)) == col(_BITS)
        return joined_df.withColumn(name, has_all_bits).drop(_PLACE, _BITS, _WORD)

    def _placed(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Add each key's word index and bitmask. Each bit position is taken from six bits of the key's hash."""
        key_hash = xxhash64(*key)
        bit_positions = (
            shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
            for i in range(_BITS_PER_KEY)
        )
        bit_masks = (
            call_function("shiftleft", lit(1).cast("bigint"), position)
            for position in bit_positions
        )
        word_index = shiftrightunsigned(key_hash, 6 * _BITS_PER_KEY) % self._n_words
        return rows.withColumns(
            {
                _PLACE: word_index,
                _BITS: reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks),
            }
        )
