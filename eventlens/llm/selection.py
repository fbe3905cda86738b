"""Choosing some rows of a large table without moving all the others."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    bit_or,
    broadcast,
    call_function,
    lit,
    percentile_approx,
    pmod,
    xxhash64,
)

_ACCURACY = 10_000
# A bitmap has at most this many words of 64 bits, so it can be broadcast.
_BITMAP_WORDS = 2**22


def first_rows(rows: DataFrame, limit: int, rank: Column, *ties: str) -> DataFrame:
    """The ``limit`` rows of least numeric ``rank``; ``rows`` is read three times.

    With a plain limit every task would send its own first rows. A quantile that is sure to lie
    beyond the last wanted row rules out nearly all of those beforehand.
    """
    share = min(1.0, (limit + 1) / max(rows.count(), 1) + 2 / _ACCURACY)
    rank = rank.cast("double")
    (cutoff,) = rows.select(percentile_approx(rank, share, _ACCURACY)).first()
    return rows.filter(rank <= lit(cutoff)).orderBy(rank, *ties).limit(limit)


def perhaps_among(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """Without a shuffle, all rows whose ``key`` is in ``wanted``, and a few others.

    Each wanted key sets one bit of a bitmap, which lets one in 64 of the others pass. With many
    millions of keys it lets more pass, so a join has to follow in any case.
    """
    return sifted(rows, wanted, key)[0]


def sifted(rows: DataFrame, wanted: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """The rows that are ``perhaps_among`` the wanted ones, and all the others."""
    n_words = min(max(wanted.count(), 1), _BITMAP_WORDS)
    word = pmod(xxhash64(key), lit(n_words))
    bit = pmod(F.hash(key), lit(64))
    flag = call_function("shiftleft", lit(1).cast("long"), bit)
    bitmap = wanted.groupBy(word.alias("word")).agg(bit_or(flag).alias("flags"))
    is_set = (word == bitmap["word"]) & (bit_get(bitmap["flags"], bit) == 1)
    passing, others = (
        rows.join(broadcast(bitmap), is_set, how) for how in ("semi", "anti")
    )
    return passing, others
