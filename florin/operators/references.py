"""Codes that registry tables refer to, although the table they should stand in lacks them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broken_references(products: DataFrame, plants: DataFrame, genera: DataFrame, species: DataFrame, groups: DataFrame) -> DataFrame:
    """``reference, code, products``: each missing code once, with the number of products it affects.

    Products refer to groups and plants, plants to genera and to species listed under their
    own registration number. Null and '' refer to nothing; all other text must be equal to
    the letter. A plant's missing code affects the products registered under that plant,
    perhaps none. Products are counted for each registration number before they meet any
    plant, so a number that many products share is one row in every join.
    """
    products = products.dropDuplicates(["product_id"])
    reg = "plant_registration_number"
    missing_groups = (products.where("group_code IS NOT NULL").groupBy("group_code").agg(F.count("*").alias("products"))
                      .join(F.broadcast(groups.select("group_code").distinct()), "group_code", "left_anti")
                      .select(F.lit("product_group").alias("reference"), F.col("group_code").cast("string").alias("code"), "products"))
    used = products.where(F.col(reg) != "").groupBy(reg).agg(F.count("*").alias("products"))
    missing_plants = used.join(plants.select(reg), reg, "left_anti").select(
        F.lit("product_plant").alias("reference"), F.col(reg).alias("code"), "products")

    missing_genera = (plants.where("genus_id != ''").join(F.broadcast(genera.select("genus_id").distinct()), "genus_id", "left_anti")
                      .select(reg, F.lit("plant_genus").alias("reference"), F.col("genus_id").alias("code")))
    missing_species = plants.where("species_id != ''").join(species.select(reg, "species_id"), [reg, "species_id"], "left_anti").select(
        reg, F.lit("plant_species").alias("reference"), F.col("species_id").alias("code"))
    of_plants = (missing_genera.union(missing_species).distinct().join(used, reg, "left")
                 .groupBy("reference", "code").agg(F.coalesce(F.sum("products"), F.lit(0)).alias("products")))
    return missing_groups.union(missing_plants).union(of_plants)
