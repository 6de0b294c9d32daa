"""Classification jobs over the stored registry tables under ``root``.

Each job takes a session and the folder holding ``<table>.parquet`` files and
returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from florin.operators import classify as C
from florin.operators.references import broken_references
from florin.operators.suggestions import product_keys, suggest_bricks
from florin.session import stored_dir
from florin.sinks.tables import replace_table, store_and_reload
from florin.sources.registry_files import read_registry_table
from florin.tables import read_table, read_tables

CLASSIFY_INPUTS = ("products", "plants", "genera", "species", "product_groups", "bricks")


def _inputs(spark: SparkSession, root: str):
    t = read_tables(spark, root, CLASSIFY_INPUTS)
    return C.typed_inputs(t["products"], t["plants"], t["genera"], t["species"],
                          t["product_groups"], t["bricks"])


def classified_products(spark: SparkSession, root: str) -> DataFrame:
    """Brick per product with its group code, without storing it."""
    return C.classify_products(*_inputs(spark, root))


def classify_products(spark: SparkSession, root: str) -> DataFrame:
    """Classify every product and store the product table with its brick codes as a
    full refresh: all product columns, once for each product; returns the codes."""
    products, *others = _inputs(spark, root)
    bricks = C.classify_products(products, *others).drop("group_code")
    table = products.dropDuplicates(["product_id"]).join(bricks, "product_id")
    return store_and_reload(table, classified_table(spark, root)).select("product_id", "brick_code", "matched_rule")


def classified_table(spark: SparkSession, root: str) -> str:
    """Where the product table with its brick codes is stored."""
    return stored_dir(spark, root, "classified-products")


def ambiguous_classifications(spark: SparkSession, root: str) -> DataFrame:
    """Products for which the winning rule finds several bricks."""
    return C.ambiguous_products(*_inputs(spark, root))


def mapping_change_impact(spark: SparkSession, root: str) -> DataFrame:
    """Products whose brick the delivered group and brick mappings would change."""
    products, plants, genera, species, groups, bricks = _inputs(spark, root)
    files = read_table(spark, root, "registry_files")
    delivered = {row["kind"] for row in files.select("kind").filter(F.col("kind").isin("Groups", "Bricks")).distinct().collect()}

    def mapping(name: str, stored: DataFrame) -> DataFrame:
        kind, columns = MAPPING_FILES[name]
        return read_registry_table(files, kind, columns).select(*columns) if kind in delivered else stored

    old = C.classify_products(products, plants, genera, species, groups, bricks)
    new = C.classify_products(products, plants, genera, species, mapping("product_groups", groups), mapping("bricks", bricks))
    return C.changed_bricks(old, new)


def suggest_missing_bricks(spark: SparkSession, root: str) -> DataFrame:
    """Bricks for the products that only the group-code range could place, learnt from all others.

    One example in ten is held out: it gets a suggestion too, and the share of these that
    name the product's own brick is stored as a report beside the suggestions.
    """
    products, plants, genera, species, groups, bricks = _inputs(spark, root)
    out = stored_dir(spark, root, "brick-suggestions")
    classified = store_and_reload(C.classify_products(products, plants, genera, species, groups, bricks), f"{out}/classified")
    keys = store_and_reload(product_keys(products, plants, genera, species, groups), f"{out}/keys")
    settled, tenth = F.col("matched_rule") < 8, F.col("product_id") % 10 == 0
    suggested = suggest_bricks(keys, classified.where(settled & ~tenth).select("product_id", "brick_code"))
    asked = classified.where(~settled | tenth).select("product_id", "brick_code", settled.alias("held_out"))
    suggestions = store_and_reload(asked.join(suggested, "product_id"), f"{out}/suggestions")
    right = F.coalesce(F.col("suggested_brick") == F.col("brick_code"), F.lit(False)).cast("int")
    replace_table(suggestions.where("held_out").agg(F.count("*").alias("held_out"), F.sum(right).alias("right"), F.avg(right).alias("share")),
                  f"{out}/accuracy")
    return suggestions.select("product_id", "held_out", "suggested_brick", "confidence")


def broken_code_references(spark: SparkSession, root: str) -> DataFrame:
    """Codes that products and plants refer to but no code list holds."""
    products, plants, genera, species, groups, _ = _inputs(spark, root)
    return broken_references(products, plants, genera, species, groups)


PRODUCT_COLUMNS = ("product_id", "group_code", "plant_registration_number", "combined_product")
#: Kinds of delivered registry files, the tables they hold, and the columns taken from them.
MAPPING_FILES = {
    "plants": ("Gewas", ("plant_registration_number", "genus_id", "species_id")),
    "genera": ("Geslacht", ("genus_id", "latin_genus_name")),
    "species": ("Soort", ("plant_registration_number", "species_id", "latin_species_name")),
    "product_groups": ("Groups", ("group_code", "gpc_application", "genusspecies_name", "genus_name",
                                  "brick_code_through_group_code", "dutch_group_description")),
    "bricks": ("Bricks", ("brick_code", "gpc_application", "genus_species", "match_on_x", "brick_description")),
}


def classify_landed_products(spark: SparkSession, root: str) -> DataFrame:
    """Load the registry's delivered text files and classify every delivered product.

    Stores the mapping tables, the trade-name taxonomy, the product lines without
    a product number, and the product table with its bricks; returns the last.
    A product delivered with differing values is classified once for each.
    """
    files, out = read_table(spark, root, "registry_files"), stored_dir(spark, root, "landed-registry")
    tables = {name: store_and_reload(read_registry_table(files, kind, columns).select(*columns), f"{out}/{name}")
              for name, (kind, columns) in MAPPING_FILES.items()}
    lines = store_and_reload(read_registry_table(files, "Product", PRODUCT_COLUMNS), f"{out}/product-lines")
    replace_table(lines.filter(F.col("product_id").isNull()), f"{out}/rejected-product-lines")
    products = lines.filter(F.col("product_id").isNotNull()).select(*PRODUCT_COLUMNS)
    replace_table(C.name_taxonomy(products, tables["product_groups"]), f"{out}/name-taxonomy")
    # All values of a product together are its key here.
    keyed = products.withColumn("product_id", F.struct(*PRODUCT_COLUMNS))
    bricks = C.classify_products(keyed, *(tables[name] for name in CLASSIFY_INPUTS[1:]))
    return store_and_reload(bricks.select("product_id.*", "brick_code", "matched_rule"), f"{out}/products")


def plant_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("plants", "genera", "species"))
    return C.plant_taxonomy(t["plants"], t["genera"], t["species"])


def split_product_names(spark: SparkSession, root: str) -> DataFrame:
    return C.split_product_names(read_tables(spark, root, ("products",))["products"])


def name_taxonomy(spark: SparkSession, root: str) -> DataFrame:
    t = read_tables(spark, root, ("products", "product_groups"))
    return C.name_taxonomy(t["products"], t["product_groups"])


def _rule(rule: int):
    def job(spark: SparkSession, root: str) -> DataFrame:
        return C.single_rule(*_inputs(spark, root), rule=rule)
    return job


def brick_by_plant_species(spark: SparkSession, root: str) -> DataFrame:
    """Rule 1 alone."""
    return _rule(1)(spark, root)


def brick_by_group_species(spark: SparkSession, root: str) -> DataFrame:
    """Rule 2 alone."""
    return _rule(2)(spark, root)


def brick_by_plant_genus(spark: SparkSession, root: str) -> DataFrame:
    """Rule 3 alone."""
    return _rule(3)(spark, root)


def brick_by_group_genus(spark: SparkSession, root: str) -> DataFrame:
    """Rule 4 alone."""
    return _rule(4)(spark, root)


def brick_by_name_species(spark: SparkSession, root: str) -> DataFrame:
    """Rule 5 alone."""
    return _rule(5)(spark, root)


def brick_by_name_genus(spark: SparkSession, root: str) -> DataFrame:
    """Rule 6 alone."""
    return _rule(6)(spark, root)


def brick_by_group_default(spark: SparkSession, root: str) -> DataFrame:
    """Rule 7 alone."""
    return _rule(7)(spark, root)


def brick_by_code_range(spark: SparkSession, root: str) -> DataFrame:
    """Rule 8 alone: needs only the products."""
    products = read_tables(spark, root, ("products",))["products"]
    return (products.select("product_id", "group_code").groupBy("product_id")
            .agg(F.max("group_code").alias("group_code"))
            .select("product_id", C.range_brick("group_code").alias("brick_code")))


def classification_rule_counts(spark: SparkSession, root: str) -> DataFrame:
    return C.rule_counts(classified_products(spark, root))


def brick_coverage_by_group(spark: SparkSession, root: str) -> DataFrame:
    return C.coverage_by_group(classified_products(spark, root))
