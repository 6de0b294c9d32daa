"""Edge cases of the operators on small tables built here (all rows are made up)."""

import os

import pytest

from florin.operators import classify, cleaning, metrics, quality
from florin.operators.codelists import export_lines, hierarchy_levels
from florin.sources.feeds import parse_two_header_files, two_header_cells


def test_range_brick(spark):
    df = spark.createDataFrame([(c,) for c in [10699999, 10700000, 20000000, 20000001, None]],
                               "g bigint")
    got = [r[0] for r in df.select(classify.range_brick("g")).collect()]
    assert got == [10006502, 10006547, 10006547, 10006679, 10006547]


def test_priority_match_takes_first_rule_and_smallest_code(spark):
    products = spark.createDataFrame(
        [(1, 10600000, "p1", "Rosa gallica"), (1, 10600000, "p1", "Rosa gallica"),
         (2, 10600000, None, "Tulipa x")],
        "product_id bigint, group_code bigint, plant_registration_number string, combined_product string")
    plants = spark.createDataFrame([("p1", "G1", "S1")], "plant_registration_number string, genus_id string, species_id string")
    genera = spark.createDataFrame([("G1", "Rosa")], "genus_id string, latin_genus_name string")
    species = spark.createDataFrame([("p1", "S1", "gallica")],
                                    "plant_registration_number string, species_id string, latin_species_name string")
    groups = spark.createDataFrame(
        [(10600000, 1, "Rosa gallica", "Rosa", None, "d")],
        "group_code bigint, gpc_application bigint, genusspecies_name string, genus_name string, "
        "brick_code_through_group_code bigint, dutch_group_description string")
    bricks = spark.createDataFrame(
        [(9, 1, "Rosa gallica", "GS", "b"), (5, 1, "Rosa gallica", "GS", "b"),
         (1, 1, "Rosa", "G", "b"), (None, 1, "Rosa gallica", "GS", "b")],
        "brick_code bigint, gpc_application bigint, genus_species string, match_on_x string, "
        "brick_description string")
    out = {r.product_id: (r.brick_code, r.matched_rule) for r in
           classify.classify_products(products, plants, genera, species, groups, bricks).collect()}
    assert out[1] == (5, 1)
    # No plant: rules 1-4 cannot apply; rule 5 (trade name) misses, range fallback wins.
    assert out[2] == (10006502, 8)


def test_plant_without_species_gets_trailing_space(spark):
    plants = spark.createDataFrame([("p1", "G1", "S1"), ("p2", "G1", "S2"), ("p3", "G1", "S3")],
                                   "plant_registration_number string, genus_id string, species_id string")
    genera = spark.createDataFrame([("G1", "Rosa")], "genus_id string, latin_genus_name string")
    species = spark.createDataFrame([("p1", "S1", "Tea Grp"), ("p2", "S2", "tea grp")],
                                    "plant_registration_number string, species_id string, latin_species_name string")
    got = {r[0]: r[1] for r in classify.plant_taxonomy(plants, genera, species)
           .select("plant_registration_number", "genus_species").collect()}
    assert got == {"p1": "Rosa", "p2": "Rosa tea grp", "p3": "Rosa "}


def test_default_if_all_empty_per_batch(spark):
    df = spark.createDataFrame([("a", None), ("a", ""), ("b", None), ("b", "x"), ("c", " ")],
                               "f string, pc string")
    out = sorted((r.f, str(r.pc)) for r in cleaning.default_if_all_empty(df, ["pc"], "f").collect())
    assert out == [("a", "0"), ("a", "0"), ("b", "None"), ("b", "x"), ("c", " ")]


def test_validate_fields_messages(spark):
    df = spark.createDataFrame([("f", 0, "1x", "12345678.0")],
                               "source_file string, row_idx bigint, Sector_code string, "
                               "chamber_registration_number string")
    rules = {"Sector_code": ("N", 1), "chamber_registration_number": ("N", 8)}
    msgs = sorted(r.message for r in quality.validate_fields(
        df, rules, ["source_file", "row_idx"], "row_idx", strip_dot_zero=True).collect())
    assert msgs == ["Sector_code[row 0]: invalid (N): '1x'", "Sector_code[row 0]: length 2 > 1"]
    msgs = sorted(r.message for r in quality.validate_fields(
        df, rules, ["source_file", "row_idx"], "row_idx", strip_dot_zero=False).collect())
    assert len(msgs) == 4


def test_check_kvk_and_duplicates(spark):
    df = spark.createDataFrame([("f", 0, "12345678", "1"), ("f", 1, "1234567", "1"),
                                ("f", 2, None, "2"), ("f", 3, " 12345678 ", None),
                                ("f", 4, "", None), ("g", 5, "x", "1")],
                               "source_file string, row_idx bigint, kvk string, fh string")
    flagged = sorted(r.row_idx for r in quality.check_kvk(df, "kvk", ["source_file", "row_idx"]).collect())
    assert flagged == [1, 4, 5]
    dups = sorted(r.row_idx for r in quality.find_duplicates(df, "fh", "source_file").collect())
    assert dups == [0, 1, 3, 4]


def test_two_header_feed_pads_and_cuts(spark):
    content = b"a;b;\nc;\n1;2\n1;2;3;4\n"
    df = spark.createDataFrame([("m1", bytearray(content)), ("m2", bytearray(b"a;b\n\nc\n"))],
                               "message_id string, content binary")
    parsed = parse_two_header_files(df)
    reasons = {r.message_id: r.reject_reason for r in parsed.collect()}
    assert reasons == {"m1": None, "m2": "fewer than 3 lines"}
    cells = sorted((r.row_no, r.column, r.value) for r in two_header_cells(parsed).collect())
    assert cells == [(0, "a", "1"), (0, "b", "2"), (0, "c", ""),
                     (1, "a", "1"), (1, "b", "2"), (1, "c", "3")]


def test_histogram_edges_and_counts(spark):
    df = spark.createDataFrame([(float(x),) for x in (0, 1, 2, 29, 30)] + [(None,)], "x double")
    rows = {r.bin: r["count"] for r in metrics.histogram(spark, df, "x", 30).collect()}
    assert len(rows) == 30 and sum(rows.values()) == 5
    assert rows[0] == 1 and rows[1] == 1 and rows[2] == 1 and rows[29] == 2


def test_histogram_constant_and_empty(spark):
    const = spark.createDataFrame([(5.0,), (5.0,)], "x double")
    rows = metrics.histogram(spark, const, "x", 30).orderBy("bin").collect()
    assert rows[0].lower == pytest.approx(4.5) and rows[-1].upper == pytest.approx(5.5)
    assert sum(r["count"] for r in rows) == 2
    empty = spark.createDataFrame([], "x double")
    rows = metrics.histogram(spark, empty, "x", 30).orderBy("bin").collect()
    assert rows[0].lower == 0.0 and rows[-1].upper == pytest.approx(1.0)


def test_group_distribution_counts_null_prices(spark):
    rows = [(i, "svc", None if i == 0 else float(i)) for i in range(15)] + [(99, "small", 1.0)]
    df = spark.createDataFrame(rows, "id bigint, s string, p double")
    out = metrics.group_distribution(df, "s", "p", 15).collect()
    assert len(out) == 14 and {r.s for r in out} == {"svc"}


def test_exact_quartiles_interpolate(spark):
    df = spark.createDataFrame([("s", float(x)) for x in (1, 2, 3, 4, 10, 10)] , "s string, p double")
    q = metrics.exact_quartiles(df, "s", "p", 1).first()
    assert (q.n_prices, q.min_price, q.q1, q.median, q.q3, q.max_price) == (6, 1.0, 2.25, 3.5, 8.5, 10.0)


def test_sum_over_domain(spark):
    df = spark.createDataFrame([(" Handelaar ", 10.0), ("veiling", 5.0), (None, 1.0)],
                               "t string, p double")
    out = {r.relatietype: float(r.total) for r in metrics.sum_over_domain(
        df, "t", "p", ("kweker", "handelaar", "softwareleverancier"), {"kweker": 400000},
        out_key="relatietype").collect()}
    assert out == {"kweker": 400000.0, "handelaar": 10.0, "softwareleverancier": 0.0}


def test_hierarchy_levels(spark):
    df = spark.createDataFrame([(c, "d") for c in (10000000, 10010000, 10010100, 10010101)],
                               "group_code bigint, dutch_group_description string")
    out = sorted((r.code, r.code_list_id) for r in hierarchy_levels(df).collect())
    assert out == [(10000000, 30), (10010000, 31), (10010100, 32)]


def test_plants_sharing_a_registration_number(spark):
    # Made-up registry: three plants share one number (one with a null number,
    # which counts as ''), so products must not be multiplied by plants.
    products = spark.createDataFrame(
        [(1, 10600000, "p1", "Zz"), (2, 10600000, None, "Zz"), (2, 10600000, None, "Zz"),
         (3, 10600000, "p2", "Zz")],
        "product_id bigint, group_code bigint, plant_registration_number string, combined_product string")
    plants = spark.createDataFrame(
        [("p1", "G1", "S1"), ("p1", "G2", "S2"), ("p1", "G2", None), (None, "G2", "S2")],
        "plant_registration_number string, genus_id string, species_id string")
    genera = spark.createDataFrame([("G1", "Rosa"), ("G2", "Tulipa")],
                                   "genus_id string, latin_genus_name string")
    species = spark.createDataFrame(
        [("p1", "S1", "gallica"), ("p1", "S2", "sylvestris"), ("", "S2", "sylvestris")],
        "plant_registration_number string, species_id string, latin_species_name string")
    groups = spark.createDataFrame(
        [(10600000, 1, None, None, None, "d")],
        "group_code bigint, gpc_application bigint, genusspecies_name string, genus_name string, "
        "brick_code_through_group_code bigint, dutch_group_description string")
    bricks = spark.createDataFrame(
        [(30, 1, "Rosa gallica", "GS", "b"), (20, 1, "Tulipa sylvestris", "GS", "b"),
         (40, 2, "Tulipa sylvestris", "GS", "b"), (7, 1, "Tulipa", "G", "b")],
        "brick_code bigint, gpc_application bigint, genus_species string, match_on_x string, "
        "brick_description string")
    out = classify.classify_products(products, plants, genera, species, groups, bricks).collect()
    got = {r.product_id: (r.brick_code, r.matched_rule) for r in out}
    assert len(out) == 3
    # p1: smallest GS brick over its plants' labels (application 1 only).
    assert got[1] == (20, 1)
    # No number matches the plant without one, whose label is "Tulipa sylvestris".
    assert got[2] == (20, 1)
    # p2 has no plant: nothing of rules 1-4, range fallback.
    assert got[3] == (10006502, 8)
    only_genus = classify.single_rule(products, plants, genera, species, groups, bricks, rule=3)
    assert sorted(tuple(r) for r in only_genus.collect()) == [(1, 7), (2, 7)]


def test_export_escapes(spark):
    df = spark.createDataFrame([(20, "a;b", None, "c")], "code_list_id int, x string, y string, z string")
    assert export_lines(df).first().line == "a\\;b;;c"


def test_organisation_roots_chains_and_cycles(spark):
    from florin.operators.register import organisation_roots
    # A chain of nine under "c" makes several rounds; 0 forces the shuffled join.
    chain = [(f"k{i}", f"k{i + 1}") for i in range(8)] + [("k8", "c")]
    links = spark.createDataFrame(
        [("a", "b"), ("b", "c"), ("c", None), ("x", "y"), ("y", "x"), ("z", "x"), ("solo", None)]
        + chain, "gln string, parent string")
    got = organisation_roots(spark, links).collect()
    out = {r.gln: (r.root_gln, r.depth, r.in_cycle) for r in got}
    assert len(got) == len(out) == 16
    assert {g: out.pop(g) for g in [f"k{i}" for i in range(9)]} == {
        f"k{i}": ("c", 9 - i, False) for i in range(9)}
    assert out == {"a": ("c", 2, False), "b": ("c", 1, False), "c": ("c", 0, False),
                   "x": (None, None, True), "y": (None, None, True), "z": (None, None, True),
                   "solo": ("solo", 0, False)}


def test_register_merge_is_order_free(spark):
    from florin.operators.register import merge_state, register_view
    cols = ("gln string, change_date_time string, file_modified timestamp, source_file string, "
            "row_idx bigint, company_name string, expiry_date string, "
            "GLN_company_address_code_organisation string")
    import datetime as dt
    t = dt.datetime(2025, 1, 1)
    d1 = spark.createDataFrame([("g1", "202401010000", t, "f1", 0, "old", None, None),
                                ("g2", "202401010000", t, "f1", 1, "keep", None, None)], cols)
    d2 = spark.createDataFrame([("g1", "202501010000", t, "f2", 0, "new", None, None),
                                ("g2", "202501010000", t, "f2", 1, "gone", "20250101", None)], cols)
    a = merge_state(merge_state(None, d1), d2)
    b = merge_state(merge_state(merge_state(None, d2), d1), d2)
    view_a = sorted((r.gln, r.company_name) for r in register_view(a).collect())
    view_b = sorted((r.gln, r.company_name) for r in register_view(b).collect())
    assert view_a == view_b == [("g1", "new")]


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cast_keys_lenient_and_strict(spark):
    # Made-up keys as a spreadsheet export writes them.
    df = spark.createDataFrame(
        [("10600000", "10600000.0", 7, None), (" 42 ", "", 8, "x"), (None, "abc", 9, None),
         ("-3.9", "1e3", 10, "y")],
        "a string, b string, c int, t string")
    got = cleaning.cast_keys(df, ["a", "b", "c"], fill_text=True)
    assert dict(got.dtypes) == {"a": "bigint", "b": "bigint", "c": "bigint", "t": "string"}
    assert [tuple(r) for r in got.collect()] == [
        (10600000, 10600000, 7, ""), (42, None, 8, "x"), (None, None, 9, ""), (-3, 1000, 10, "y")]
    assert cleaning.cast_keys(df, ["a"], strict=True).count() == 4
    with pytest.raises(Exception, match="not an integer key in b: abc"):
        cleaning.cast_keys(df, ["b"], strict=True).collect()


def _mapped(spark, bricks):
    """One product of a group with application 1, classified through its group's names alone."""
    groups = spark.createDataFrame([(10600000, 1, "Rosa gallica", "Rosa", 77, "d"), (10600000, 1, "Tulipa", "Tulipa", 78, "d")],
                                   "group_code bigint, gpc_application bigint, genusspecies_name string, genus_name string, "
                                   "brick_code_through_group_code bigint, dutch_group_description string")
    tables = [spark.createDataFrame([(1, 10600000, "p1", "Iris"), (2, 10600000, "none", "Iris"), (3, None, None, None)],
                                    "product_id bigint, group_code bigint, plant_registration_number string, combined_product string"),
              spark.createDataFrame([("p1", "G1", "S1")], "plant_registration_number string, genus_id string, species_id string"),
              spark.createDataFrame([("G1", "Acer")], "genus_id string, latin_genus_name string"),
              spark.createDataFrame([], "plant_registration_number string, species_id string, latin_species_name string"), groups]
    return [*tables, spark.createDataFrame(bricks, "brick_code bigint, gpc_application bigint, genus_species string, match_on_x string, "
                                                   "brick_description string")]


def test_ambiguous_products_list_the_codes_of_the_winning_rule(spark):
    bricks = [(9, 1, "Rosa gallica", "GS", "b"), (5, 1, "Tulipa", "GS", "b"), (5, 1, "Rosa gallica", "GS", "c"), (1, 1, "Rosa", "G", "b")]
    got = {r.product_id: (r.matched_rule, r.brick_codes) for r in classify.ambiguous_products(*_mapped(spark, bricks)).collect()}
    # Product 1 has a plant, so rule 2 wins with the codes of both names; product 2 has two default bricks.
    assert got == {1: (2, [5, 9]), 2: (7, [77, 78])}


def test_changed_bricks_need_another_code(spark):
    old = classify.classify_products(*_mapped(spark, [(5, 1, "Tulipa", "GS", "b")]))
    new = classify.classify_products(*_mapped(spark, [(5, 1, "Tulipa", "G", "b")]))
    assert classify.changed_bricks(old, new).count() == 0    # the same code through another rule
    other = classify.classify_products(*_mapped(spark, [(6, 1, "Tulipa", "GS", "b")]))
    assert [tuple(r) for r in classify.changed_bricks(old, other).collect()] == [(1, 5, 2, 6, 2)]
