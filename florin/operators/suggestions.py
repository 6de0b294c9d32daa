"""Brick suggestions for products that no specific matching rule could place.

The examples are products with a brick. Each product has several keys, from its group and
plant together down to the genus in its trade name, and every key remembers how often its
examples have each brick. A product takes the most frequent brick of its most reliable
key. How reliable keys of a kind are is measured on the examples themselves: how often the
other examples under a key of that kind, size and purity name an example's own brick.
Where no example tells, the key's share of its first brick counts, with one more example
against it.

Products without any known key get the most frequent brick of all examples. Equal counts
go to the smaller code, so equal products always get equal suggestions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from florin.functions.names import genus_and_species_of_words, name_words
from florin.functions.text import null_as_empty
from florin.operators.classify import plant_taxonomy

#: What products are compared by. Values that are null or '' make no key.
KEYS = (
    ("group_code", "plant_species"),
    ("group_code", "plant_genus"),
    ("group_code", "name_species"),
    ("group_code", "name_genus"),
    ("application", "plant_species"),
    ("application", "plant_genus"),
    ("application", "name_species"),
    ("application", "name_genus"),
    ("plant_species",),
    ("name_species",),
    ("name_genus",),
    ("group_code",),
)


def product_keys(products: DataFrame, plants: DataFrame, genera: DataFrame, species: DataFrame, groups: DataFrame) -> DataFrame:
    """``product_id`` and ``keys``, the hashes of all values that it is compared by."""
    taxa = plant_taxonomy(plants, genera, species).where("plant_registration_number != ''").groupBy(
        F.col("plant_registration_number").alias("_reg")).agg(
        F.min("genus_species").alias("plant_species"), F.min("latin_genus_name").alias("plant_genus"))
    applications = groups.groupBy(F.col("group_code").alias("_code")).agg(F.min("gpc_application").alias("application"))
    genus, genus_species = genus_and_species_of_words("_words")
    rows = (products.dropDuplicates(["product_id"])
            .select("product_id", "group_code", null_as_empty("plant_registration_number").alias("_reg"),
                    name_words(F.lower("combined_product")).alias("_words"))
            .select("product_id", "group_code", "_reg", genus.alias("name_genus"), genus_species.alias("name_species"))
            .join(taxa, "_reg", "left")
            .join(F.broadcast(applications), F.col("group_code") == F.col("_code"), "left"))

    def key(kind: int, columns: tuple[str, ...]) -> Column:
        known = F.lit(True)
        for column in columns:
            known &= F.coalesce(F.col(column).cast("string") != "", F.lit(False))
        return F.when(known, F.struct(F.lit(kind).alias("kind"), F.xxhash64(*columns).alias("value")))

    return rows.select("product_id", F.array_compact(F.array(*[key(n, columns) for n, columns in enumerate(KEYS)])).alias("keys"))


def _evidence(total: Column, top: Column) -> list[Column]:
    """Classes of keys that are about equally reliable: by number of examples and by the share of their first brick."""
    return [F.least(F.floor(F.log2(total)), F.lit(10)).cast("int").alias("size"),
            F.floor(10 * top / total).cast("int").alias("purity")]


def suggest_bricks(keys: DataFrame, examples: DataFrame) -> DataFrame:
    """A brick for each product of ``keys``: ``product_id, suggested_brick, confidence``.

    ``examples`` has ``product_id`` and ``brick_code``; its products are in ``keys`` too.
    """
    counts = (keys.join(examples, "product_id").select(F.inline("keys"), "brick_code")
              .groupBy("kind", "value", "brick_code").agg(F.count("*").alias("n")))
    # a key has no more bricks than the mapping has
    ranked = F.reverse(F.array_sort(F.collect_list(F.struct("n", (-F.col("brick_code")).alias("negative")))))
    known = counts.groupBy("kind", "value").agg(F.sum("n").alias("total"), ranked.alias("bricks")).select(
        "kind", "value", "total", "bricks", F.get("bricks", 0).alias("first"), F.get("bricks", 1).alias("second"))

    # each example against the others under its key
    own = known.where("total > 1").select("kind", "total", "first", "second", F.inline("bricks"))
    is_first = F.col("negative") == F.col("first.negative")
    one_less = F.struct((F.col("first.n") - 1).alias("n"), F.col("first.negative").alias("negative"))
    still_first = is_first & (F.col("second").isNull() | (one_less > F.col("second")))
    top = F.when(is_first, F.greatest(F.col("first.n") - 1, F.coalesce("second.n", F.lit(0)))).otherwise(F.col("first.n"))
    reliability = own.groupBy("kind", *_evidence(F.col("total") - 1, top)).agg(
        (F.sum(F.when(still_first, F.col("n")).otherwise(0)) / (F.sum("n") + 1)).alias("confidence"))

    share = (F.col("first.n") / (F.col("total") + 1)).alias("share")
    voices = known.select("kind", "value", (-F.col("first.negative")).alias("brick"), share, *_evidence(F.col("total"), F.col("first.n"))).join(
        F.broadcast(reliability), ["kind", "size", "purity"], "left").select(
        "kind", "value", F.struct(F.coalesce("confidence", "share").alias("confidence"), (-F.col("kind")).alias("order"), "brick").alias("voice"))
    heard = (keys.select("product_id", F.inline_outer("keys")).join(voices, ["kind", "value"], "left")
             .groupBy("product_id").agg(F.max("voice").alias("voice")))
    usual = examples.groupBy("brick_code").count().orderBy(F.desc("count"), "brick_code").first()
    return heard.select("product_id", F.coalesce("voice.brick", F.lit(usual and usual["brick_code"]).cast("bigint")).alias("suggested_brick"),
                        F.coalesce("voice.confidence", F.lit(0.0)).alias("confidence"))
