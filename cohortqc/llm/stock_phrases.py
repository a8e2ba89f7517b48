"""Prevent join fan-out from phrases shared by many benchmark items, such as a question stem.

A seed is *stock* if it occurs more than ``STOCK_PHRASE_ITEMS`` times in the benchmark. Using it as
a join key would pair every text containing it with all of those items. Items are therefore joined
on their other seeds, and their stock seeds are assumed to match until the tiling stage.

This only misses a leak when stock phrases alone cover enough of an item. Such items form a *class*
when they have the same length and the same stock phrases at the same positions. Each class is
matched once, as a synthetic item with all other tokens masked.
"""

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    collect_list,
    count,
    get,
    isnotnull,
    lit,
    min_by,
    posexplode,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from cohortqc.operators.joins import join_lookup
from cohortqc.workspace import stored

STOCK_PHRASE_ITEMS = 8

# Tokens are 64-bit hashes, so this sentinel is very unlikely to collide with a real word.
_MASK_TOKEN = 0


def with_item_classes(items: DataFrame, seed_length: int) -> DataFrame:
    """Append one synthetic item per class, flagged by ``is_class`` and representing ``n_items``.

    Each item has a numeric ``item`` key, an ``item_id``, ``tokens``, ``seeds`` and ``n_needed``,
    the number of matched tokens that counts as a leak. A class takes the minimum ``item_id`` of its
    members and has the same ``phrase_class``.
    """
    items = stored(_with_stock_phrases(items, seed_length))
    class_keys = ("phrase_class", "is_stock", "phrases", "n_needed")
    classes = (
        items.filter(isnotnull("phrase_class"))
        .groupBy(*class_keys)
        .agg(
            (-1 - F.min("item")).alias("item"),
            F.min("item_id").alias("item_id"),
            min_by("seeds", "item").alias("seeds"),
            count("*").alias("n_items"),
        )
        .filter("n_items > 1")
        .withColumns({"tokens": col("phrases"), "is_class": lit(True)})
    )
    members = join_lookup(
        items, classes.select("phrase_class", "is_class"), ["phrase_class"], "left"
    )
    members = members.withColumns(
        {
            "phrase_class": when(col("is_class"), col("phrase_class")),
            "is_class": lit(False),
            "n_items": lit(1),
        }
    )
    return stored(
        members.unionByName(classes, allowMissingColumns=True).drop("phrases")
    )


def select_join_seeds(items: DataFrame) -> DataFrame:
    """Return each ``item``'s ``seed`` join keys, with their ``place`` and ``must_cover`` token count."""
    is_class = col("is_class")
    is_stock = col("is_stock")
    assume_stock_matches = ~is_class & (
        isnotnull("phrase_class") | (col("n_stock") < col("n_needed"))
    )
    seeds = items.select(
        "item",
        "is_class",
        assume_stock_matches.alias("is_granted"),
        (
            col("n_needed") - when(assume_stock_matches, col("n_stock")).otherwise(0)
        ).alias("must_cover"),
        posexplode(arrays_zip("seeds", "is_stock")).alias("place", "at"),
    ).withColumns({"seed": col("at.seeds"), "is_stock": col("at.is_stock")})
    is_join_seed = when(is_class, is_stock).otherwise(~(is_stock & col("is_granted")))
    return seeds.filter(is_join_seed).select("seed", "item", "place", "must_cover")


def _with_stock_phrases(items: DataFrame, seed_length: int) -> DataFrame:
    """Flag stock seeds and add ``phrases``: the ``n_stock`` tokens they cover, with the rest masked."""
    seeds = items.select("item", posexplode("seeds").alias("place", "seed"))
    seed_flags = seeds.groupBy("seed").agg(
        (count("*") > STOCK_PHRASE_ITEMS).alias("is_stock")
    )
    ordered_flags = sort_array(collect_list(struct("place", "is_stock"))).is_stock
    item_flags = (
        join_lookup(seeds, seed_flags, ["seed"])
        .groupBy("item")
        .agg(ordered_flags.alias("is_stock"))
    )

    def mask_non_stock(token: Column, index: Column) -> Column:
        in_stock_seed = reduce(
            or_, (get("is_stock", index - offset) for offset in range(seed_length))
        )
        return when(in_stock_seed, token).otherwise(_MASK_TOKEN)

    class_hash = when(
        col("n_stock") >= col("n_needed"), xxhash64("phrases", "is_stock")
    )
    return (
        join_lookup(items, item_flags, ["item"])
        .withColumn("phrases", transform("tokens", mask_non_stock))
        .withColumn("n_stock", size(array_remove("phrases", _MASK_TOKEN)))
        .withColumn("phrase_class", class_hash)
    )
