"""GPC brick classification of products through eight ordered matching rules.

Inputs are the product table, the plant registry (plants, genera, species)
and two mapping tables: product groups (group code -> application, names and a
default brick) and bricks (application + name -> brick code, matched on genus
and species ``'GS'`` or on genus ``'G'``).

Rules, first non-null wins, smallest code within a rule:

1. ``GS`` brick named like the registered plant's genus-species.
2. ``GS`` brick named like the group's genus-species name; plant must exist.
3. ``G`` brick named like the registered plant's Latin genus.
4. ``G`` brick named like the group's genus name; plant must exist.
5. ``GS`` brick named like the trade name's genus-species.
6. ``G`` brick named like the trade name's genus, where a group with the
   name's genus-species shares the product group's application (the brick's
   own application is not checked).
7. The product group's default brick.
8. A fallback by group-code range.

Rules 1-5 require the brick's application to equal the product group's. In
rules 1-4 null text counts as ``''``; codes never match when null.

Plan shape: every lookup is first reduced to one row per key, so no join
multiplies products. The plant rules 1 and 3 are settled per (registration
number, application) from the registry and the brick lookups before products
arrive, and the existence test of rules 2 and 4 looks at distinct
registration numbers; products therefore meet at most one row per key even
when many plants share a registration number. The large shuffles are the
product join on the registration number and the final per-product
aggregation (partially aggregated map-side). The mapping tables are fixed reference
lists, so their lookups are broadcast. A blank registration number, which
many products share, is spread over ``BLANK_PARTS`` join keys.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from florin.functions.names import genus_and_species_of_words, name_words
from florin.functions.text import null_as_empty
from florin.operators.cleaning import cast_keys

# Fallback bricks of rule 8: below the first bound, above the second, otherwise.
RANGE_LOW_BOUND = 10700000
RANGE_HIGH_BOUND = 20000000
RANGE_LOW_BRICK = 10006502
RANGE_HIGH_BRICK = 10006679
RANGE_MIDDLE_BRICK = 10006547

ALL_RULES = (1, 2, 3, 4, 5, 6, 7, 8)
# Join keys that products without a registration number are spread over.
BLANK_PARTS = 64
PLANT_RULES = {1, 2, 3, 4}
GROUP_RULES = {1, 2, 3, 4, 5, 6, 7}


# Integer keys of the inputs; text copies of the tables are cast on the way in.
PRODUCT_KEYS = ("product_id", "group_code")
GROUP_KEYS = ("group_code", "gpc_application", "brick_code_through_group_code")
BRICK_KEYS = ("brick_code", "gpc_application")


def typed_inputs(products: DataFrame, plants: DataFrame, genera: DataFrame, species: DataFrame,
                 groups: DataFrame, bricks: DataFrame):
    """The six inputs with integer keys, however they were landed.

    Product keys must be sound, so junk fails the job; junk in a mapping
    table's key only makes that mapping row unusable. Typed tables pass
    through unchanged.
    """
    return (cast_keys(products, PRODUCT_KEYS, strict=True), plants, genera, species,
            cast_keys(groups, GROUP_KEYS), cast_keys(bricks, BRICK_KEYS))


def range_brick(group_code) -> Column:
    gc = F.col(group_code) if isinstance(group_code, str) else group_code
    return (
        F.when(gc < RANGE_LOW_BOUND, F.lit(RANGE_LOW_BRICK))
        .when(gc > RANGE_HIGH_BOUND, F.lit(RANGE_HIGH_BRICK))
        .otherwise(F.lit(RANGE_MIDDLE_BRICK))
        .cast("bigint")
    )


def split_product_names(products: DataFrame, name_col: str = "combined_product") -> DataFrame:
    """One row per distinct product_id with its genus and genus-species words."""
    genus, genus_species = genus_and_species_of_words("_words")
    return (
        products.select("product_id", name_col)
        .dropDuplicates(["product_id"])
        .select("product_id", name_words(name_col).alias("_words"))
        .select("product_id", genus.alias("genus"), genus_species.alias("genus_species"))
    )


def plant_taxonomy(plants: DataFrame, genera: DataFrame, species: DataFrame) -> DataFrame:
    """Each registered plant with its genus, species and genus-species label.

    Inner join to genera on genus id, left join to species on registration
    and species id. A species name ending in ``Grp`` (case-sensitive) is a
    cultivar group, so the label is the genus alone; otherwise the genus, a
    space and the species name (missing species counts as ``''``).
    """
    p = plants.select(
        null_as_empty("plant_registration_number").alias("plant_registration_number"),
        null_as_empty("genus_id").alias("genus_id"),
        null_as_empty("species_id").alias("species_id"),
    )
    g = F.broadcast(genera.select(
        null_as_empty("genus_id").alias("genus_id"),
        null_as_empty("latin_genus_name").alias("latin_genus_name"),
    ))
    s = species.select(
        null_as_empty("plant_registration_number").alias("plant_registration_number"),
        null_as_empty("species_id").alias("species_id"),
        null_as_empty("latin_species_name").alias("latin_species_name"),
    )
    t = p.join(g, "genus_id").join(s, ["plant_registration_number", "species_id"], "left")
    species_name = F.coalesce(F.col("latin_species_name"), F.lit(""))
    label = (
        F.when(species_name.endswith("Grp"), F.col("latin_genus_name"))
        .otherwise(F.concat(F.col("latin_genus_name"), F.lit(" "), species_name))
    )
    return t.select(
        "plant_registration_number", "genus_id", "latin_genus_name",
        "species_id", "latin_species_name", label.alias("genus_species"),
    )


def name_taxonomy(products: DataFrame, groups: DataFrame) -> DataFrame:
    """Trade-name split of each product with the application of every group
    whose genus-species name equals it (one row per match, or one with a null
    application when none matches)."""
    names = split_product_names(products)
    g = F.broadcast(
        groups.filter(F.col("genusspecies_name").isNotNull())
        .select(F.col("genusspecies_name").alias("_gsname"), "gpc_application"))
    return (
        names.join(g, names["genus_species"] == g["_gsname"], "left")
        .select("product_id", "genus", "genus_species", "gpc_application")
    )


class Codes(NamedTuple):
    """What is kept of the brick codes that a rule finds: how codes are reduced to one value
    for each key, how such values merge, and how a single code is written as one."""

    reduced: Callable[[str], Column]
    merged: Callable[[Column], Column]
    single: Callable[[Column], Column]


def _union(values: Column) -> Column:
    codes = F.array_distinct(F.flatten(F.collect_set(values)))
    return F.when(F.size(codes) > 0, codes)


#: The smallest code is the one that a rule gives.
SMALLEST = Codes(F.min, F.min, lambda code: code)
#: All distinct codes; sets merge map-side and hold no more codes than the mapping has.
ALL_CODES = Codes(F.collect_set, _union, lambda code: F.when(code.isNotNull(), F.array(code)))


def _brick_lookup(bricks: DataFrame, match: str, codes: Codes, by_application: bool = True) -> DataFrame:
    """Brick codes per (application, name) — or per name — for one match type."""
    b = bricks.filter((F.col("match_on_x") == match) & F.col("brick_code").isNotNull())
    name = null_as_empty("genus_species").alias("_name")
    if by_application:
        return (b.filter(F.col("gpc_application").isNotNull())
                .groupBy(F.col("gpc_application").alias("_app"), name)
                .agg(codes.reduced("brick_code").alias("_brick")))
    return b.groupBy(name).agg(codes.reduced("brick_code").alias("_brick"))


def _group_lookup(groups: DataFrame, bricks: DataFrame, rules: set[int], codes: Codes) -> DataFrame:
    """Product-group rows with the group-only candidates (rules 2, 4, 7) attached."""
    g = groups.select(
        F.col("group_code").alias("g_code"),
        F.col("gpc_application").alias("g_app"),
        null_as_empty("genusspecies_name").alias("g_gsname"),
        null_as_empty("genus_name").alias("g_genus"),
        codes.single(F.col("brick_code_through_group_code")).alias("g_r7"),
    ).filter(F.col("g_code").isNotNull())
    if 2 in rules:
        gs = _brick_lookup(bricks, "GS", codes)
        g = (g.join(gs, (g["g_app"] == gs["_app"]) & (g["g_gsname"] == gs["_name"]), "left")
             .withColumnRenamed("_brick", "g_r2").drop("_app", "_name"))
    if 4 in rules:
        gg = _brick_lookup(bricks, "G", codes)
        g = (g.join(gg, (g["g_app"] == gg["_app"]) & (g["g_genus"] == gg["_name"]), "left")
             .withColumnRenamed("_brick", "g_r4").drop("_app", "_name"))
    return g


def _plant_keys(taxonomy: DataFrame, bricks: DataFrame, rules: set[int], codes: Codes) -> DataFrame:
    """One row per plant registration number (``t_reg``) with, per product
    application, the rule 1 and rule 3 bricks of its plants (``_by_app``).

    Rule 1 is the smallest ``GS`` brick named like one of the plants'
    genus-species labels, rule 3 the smallest ``G`` brick named like one of
    their genera. Both are settled in one pass over the registry before
    products arrive: every plant yields its two labels, which meet a single
    broadcast of both brick lookups (at most one brick per
    application and label); the bricks are reduced per (number, application)
    with a partial aggregate, and each number's map holds at most one entry
    per application, a dimension of the code lists rather than of the data.
    """
    kinds = [(kind, label) for rule, kind, label in
             ((1, "GS", "genus_species"), (3, "G", "latin_genus_name")) if rule in rules]
    if not kinds:
        # Only the existence of a plant is asked for.
        return taxonomy.select(F.col("plant_registration_number").alias("t_reg")).distinct()
    lookup = None
    for kind, _ in kinds:
        part = _brick_lookup(bricks, kind, codes).select(F.lit(kind).alias("_kind"), "_app", "_name", "_brick")
        lookup = part if lookup is None else lookup.unionByName(part)
    lookup = F.broadcast(lookup)
    labels = F.array(*[F.struct(F.lit(kind).alias("_kind"), F.col(label).alias("_name"))
                       for kind, label in kinds])
    rows = taxonomy.select(F.col("plant_registration_number").alias("_reg"),
                           F.inline(labels))
    # Plants without a matching brick stay as (number, null) rows: the number
    # is still registered.
    joined = rows.join(lookup, ["_kind", "_name"], "left")
    per_app = joined.groupBy("_reg", F.col("_app").cast("bigint").alias("_app")).agg(
        codes.merged(F.when(F.col("_kind") == "GS", F.col("_brick"))).alias("b1"),
        codes.merged(F.when(F.col("_kind") == "G", F.col("_brick"))).alias("b3"))
    entry = F.when(F.col("_app").isNotNull(),
                   F.struct("_app", F.struct("b1", "b3").alias("bricks")))
    return per_app.groupBy(F.col("_reg").alias("t_reg")).agg(
        F.map_from_entries(F.collect_list(entry)).alias("_by_app"))


def _attach(df: DataFrame, lookup: DataFrame, cond_pairs, out: str) -> DataFrame:
    """Left-join a one-row-per-key lookup and keep its ``_brick`` as ``out``."""
    # Fresh aliases give the lookup new attribute ids, so one lookup can be
    # attached several times to the same plan without ambiguous references.
    lookup = lookup.select(*[F.col(c).alias(c) for c in lookup.columns])
    cond = None
    for left, right in cond_pairs:
        c = df[left] == lookup[right]
        cond = c if cond is None else cond & c
    return (df.join(lookup, cond, "left")
            .withColumnRenamed("_brick", out)
            .drop(*[right for _, right in cond_pairs]))


def rule_candidates(products: DataFrame, plants: DataFrame, genera: DataFrame,
                    species: DataFrame, groups: DataFrame, bricks: DataFrame,
                    rules=ALL_RULES, codes: Codes = SMALLEST) -> DataFrame:
    """One row per distinct product_id with columns ``r1`` .. ``r8``: the
    smallest brick code each requested rule yields on its own (null if none),
    or all its codes, plus ``group_code``."""
    rules = set(rules)
    genus, genus_species = genus_and_species_of_words("_words")
    base = products.select(
        "product_id", "group_code",
        null_as_empty("plant_registration_number").alias("reg"),
        name_words("combined_product").alias("_words"),
    ).select(
        "product_id", "group_code", "reg",
        genus.alias("n_genus"), genus_species.alias("n_gs"),
    )

    gs_lookup = None
    if 5 in rules:
        gs_lookup = F.broadcast(_brick_lookup(bricks, "GS", codes))

    if rules & PLANT_RULES:
        # One row per registration number: products join it once, never
        # pairing with every plant that shares a number.
        plant_keys = _plant_keys(plant_taxonomy(plants, genera, species), bricks, rules, codes)
        # The second key spreads blank numbers, and makes Spark shuffle both sides
        # for this join, which lets it split any other hot number at run time.
        blank = F.col("reg") == ""
        base = base.withColumn("_part", F.when(blank, F.pmod(F.hash("product_id"), F.lit(BLANK_PARTS))).otherwise(0))
        parts = F.when(F.col("t_reg") == "", F.sequence(F.lit(0), F.lit(BLANK_PARTS - 1))).otherwise(F.array(F.lit(0)))
        plant_keys = plant_keys.withColumn("t_part", F.explode(parts))
        base = base.join(plant_keys, (base["reg"] == plant_keys["t_reg"])
                         & (base["_part"] == plant_keys["t_part"]), "left")
        has_plant = F.col("t_reg").isNotNull()
    else:
        has_plant = F.lit(False)

    if rules & GROUP_RULES:
        g = F.broadcast(_group_lookup(groups, bricks, rules, codes))
        base = base.join(g, base["group_code"] == g["g_code"], "left")

    if rules & {1, 3}:
        found = F.when(F.col("g_app").isNotNull(), F.try_element_at("_by_app", F.col("g_app")))
        base = base.withColumns({"b1": found.getField("b1"), "b3": found.getField("b3")})
    if 5 in rules:
        base = _attach(base, gs_lookup, [("g_app", "_app"), ("n_gs", "_name")], "b5")
    if 6 in rules:
        by_name = F.broadcast(_brick_lookup(bricks, "G", codes, by_application=False))
        base = _attach(base, by_name, [("n_genus", "_name")], "b6")
        name_apps = F.broadcast(
            groups.filter(F.col("genusspecies_name").isNotNull()
                          & F.col("gpc_application").isNotNull())
            .select(F.col("genusspecies_name").alias("_gsname"),
                    F.col("gpc_application").alias("_gsapp"))
            .distinct().withColumn("_same_app", F.lit(True)))
        base = (base.join(name_apps, (base["n_gs"] == name_apps["_gsname"])
                          & (base["g_app"] == name_apps["_gsapp"]), "left")
                .drop("_gsname", "_gsapp"))

    aggs = [F.max("group_code").alias("group_code")]
    if 1 in rules:
        aggs.append(codes.merged(F.col("b1")).alias("r1"))
    if 2 in rules:
        aggs.append(codes.merged(F.when(has_plant, F.col("g_r2"))).alias("r2"))
    if 3 in rules:
        aggs.append(codes.merged(F.col("b3")).alias("r3"))
    if 4 in rules:
        aggs.append(codes.merged(F.when(has_plant, F.col("g_r4"))).alias("r4"))
    if 5 in rules:
        aggs.append(codes.merged(F.col("b5")).alias("r5"))
    if 6 in rules:
        aggs.append(codes.merged(F.when(F.col("_same_app"), F.col("b6"))).alias("r6"))
    if 7 in rules:
        aggs.append(codes.merged(F.col("g_r7")).alias("r7"))
    out = base.groupBy("product_id").agg(*aggs)
    if 8 in rules:
        out = out.withColumn("r8", range_brick("group_code"))
    return out


def priority_match(candidates: DataFrame, rules=ALL_RULES) -> DataFrame:
    """First rule, in the given order, with a non-null code wins."""
    brick = F.coalesce(*[F.col(f"r{r}") for r in rules])
    matched = None
    for r in reversed(list(rules)):
        cond = F.col(f"r{r}").isNotNull()
        matched = F.when(cond, F.lit(r)) if matched is None else F.when(cond, F.lit(r)).otherwise(matched)
    return candidates.select(
        "product_id", brick.cast("bigint").alias("brick_code"),
        matched.cast("int").alias("matched_rule"), "group_code")


def classify_products(products: DataFrame, plants: DataFrame, genera: DataFrame,
                      species: DataFrame, groups: DataFrame, bricks: DataFrame) -> DataFrame:
    """One brick per distinct product: (product_id, brick_code, matched_rule, group_code)."""
    return priority_match(rule_candidates(products, plants, genera, species, groups, bricks))


def ambiguous_products(products: DataFrame, plants: DataFrame, genera: DataFrame,
                       species: DataFrame, groups: DataFrame, bricks: DataFrame) -> DataFrame:
    """Products whose winning rule finds several bricks, with all its codes in ascending order."""
    rules = ALL_RULES[:-1]
    found = rule_candidates(products, plants, genera, species, groups, bricks, rules, ALL_CODES)
    first = F.coalesce(*[F.when(F.col(f"r{r}").isNotNull(), F.struct(F.lit(r).alias("rule"), F.col(f"r{r}").alias("codes")))
                         for r in rules])
    return found.select("product_id", first.alias("_first")).filter(F.size("_first.codes") > 1).select(
        "product_id", F.col("_first.rule").alias("matched_rule"), F.array_sort("_first.codes").alias("brick_codes"))


def changed_bricks(old: DataFrame, new: DataFrame) -> DataFrame:
    """Products that two classifications give different bricks; both end grouped by product, so nothing moves."""
    before = old.select("product_id", F.col("brick_code").alias("old_brick_code"), F.col("matched_rule").alias("old_rule"))
    after = new.select("product_id", F.col("brick_code").alias("new_brick_code"), F.col("matched_rule").alias("new_rule"))
    return before.join(after, "product_id").filter("old_brick_code != new_brick_code")


def single_rule(products, plants, genera, species, groups, bricks, rule: int) -> DataFrame:
    """Products for which one rule, taken alone, yields a brick."""
    cands = rule_candidates(products, plants, genera, species, groups, bricks, rules=(rule,))
    col = f"r{rule}"
    return (cands.filter(F.col(col).isNotNull())
            .select("product_id", F.col(col).cast("bigint").alias("brick_code")))


def rule_counts(classified: DataFrame, rules=ALL_RULES) -> DataFrame:
    """Products settled per rule, every rule listed, with the share of all products.

    One aggregate row holds all counts and is unpivoted, so no join or global
    window is needed.
    """
    aggs = [F.count(F.lit(1)).alias("_total")]
    aggs += [F.count(F.when(F.col("matched_rule") == r, 1)).alias(f"_c{r}") for r in rules]
    one = classified.agg(*aggs)
    stack = "stack({n}, {pairs}) as (matched_rule, products)".format(
        n=len(rules), pairs=", ".join(f"{r}, _c{r}" for r in rules))
    return one.selectExpr(stack, "_total").select(
        F.col("matched_rule").cast("int").alias("matched_rule"),
        F.col("products").cast("bigint").alias("products"),
        F.when(F.col("_total") > 0, F.col("products") / F.col("_total"))
        .otherwise(F.lit(0.0)).cast("double").alias("share"),
    )


def coverage_by_group(classified: DataFrame) -> DataFrame:
    """Per group code (null its own row): products, specific (rules 1-7) and fallback (rule 8)."""
    return classified.groupBy("group_code").agg(
        F.count(F.lit(1)).alias("products"),
        F.count(F.when(F.col("matched_rule") < 8, 1)).alias("specific"),
        F.count(F.when(F.col("matched_rule") == 8, 1)).alias("fallback"),
    )
