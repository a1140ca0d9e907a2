"""Compressed lengths under a raw-content zstandard dictionary, and samples to build dictionaries from."""

from __future__ import annotations

import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compressor(content: bytes, min_match: int = 6) -> zstandard.ZstdCompressor:
    """A compressor primed with ``content``; frames carry no size, checksum or dictionary id."""
    parameters = zstandard.ZstdCompressionParameters(
        window_log=17, chain_log=16, hash_log=17, search_log=6, min_match=min_match, target_length=64,
        strategy=zstandard.STRATEGY_DFAST, write_content_size=0, write_checksum=0, write_dict_id=0,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def held_out(key: Column) -> Column:
    """True for the fifth of all keys that no model may learn from."""
    return F.crc32(key.cast("string")) % 5 == 0


def sample_by(rows: DataFrame, group: str, key: str, size: int) -> DataFrame:
    """About ``size`` rows of each value of ``group`` (all, where there are fewer), chosen by a hash of ``key``.

    Only the count of each group reaches the driver program, so ``group``
    must have few values.
    """
    counts = {r[0]: r[1] for r in rows.where(F.col(group).isNotNull()).groupBy(group).count().collect()}
    chosen = F.lit(False)
    for value, count in counts.items():
        part = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(1_000_000)) < int(1_000_000 * min(1.0, size / count)) + 1
        chosen = chosen | ((F.col(group) == F.lit(value)) & part)
    return rows.where(chosen)
