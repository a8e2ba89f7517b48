"""Generate pairs of rows that share a key, for queries that output the pairs themselves."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from cohortqc.operators.joins import join_lookup
from cohortqc.operators.tasks import repartition_and_group


def generate_pairs_by_key(
    members: DataFrame, keys: Sequence[str], tile_size: int = 256
) -> DataFrame:
    """Return each unordered pair of distinct ``member`` values per key, as ``low`` and ``high``.

    Large groups are hashed into tiles of about ``tile_size`` members, and each pair of tiles is
    processed separately. So no task holds a whole large group, and each tile pair produces at most
    about ``tile_size ** 2`` rows.
    """
    group_sizes = members.groupBy(*keys).count().filter(col("count") > 1)
    n_tiles = ceil(col("count") / tile_size)
    tile = col("tile")
    other_tile = col("other_tile")
    tile_pair_key = [*keys, "first_tile", "second_tile"]
    replicated = (
        join_lookup(members, group_sizes, keys)
        .withColumn("tile", pmod(xxhash64("member"), n_tiles))
        .withColumn("other_tile", explode(sequence(lit(0), n_tiles - 1)))
        .withColumns(
            {
                "first_tile": least(tile, other_tile),
                "second_tile": greatest(tile, other_tile),
            }
        )
    )
    tile_pairs = repartition_and_group(replicated, tile_pair_key).agg(
        collect_list(when(tile <= other_tile, col("member"))).alias("ones"),
        collect_list(when(tile >= other_tile, col("member"))).alias("others"),
    )
    return (
        tile_pairs.withColumn("one", explode("ones"))
        .withColumn("other", explode("others"))
        .filter((col("first_tile") != col("second_tile")) | (col("one") < col("other")))
        .select(
            least("one", "other").alias("low"), greatest("one", "other").alias("high")
        )
    )
