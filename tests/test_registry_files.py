"""Delivered registry files, published lists and stored results, on rows made up for the tests."""

import datetime as dt

from florin.jobs import classification
from florin.operators.register import merge_state
from florin.sources.feeds import parse_csv_files

FILES = [
    ("p1", "Product", 'ProductID;Groepscode;Gewas ID;Gecombineerd product;Wijzigings tijdstip\r\n'
                      '1.0;10600000.0;77;"Rosa ""Red""; grand\nfiore";x\r\nTotaal;;;;\r\n'),
    ("p2", "Product", "Gecombineerd product; PRODUCTID ;Gewas ID;Groepscode\nTulipa;2;;30000000\nTulipa;2;;30000000\nTulpen;2"),
    ("g1", "Gewas", "Gewas ID;Geslacht ID;Soort ID\n77;G1;S1\n"),
    ("g2", "Geslacht", "Geslacht ID;Naam\nG1;Rosa\n"),
    ("s1", "Soort", "Gewas ID;Soort ID;Naam\n77;S1;canina\n"),
    ("m1", "Groups", "group_code;GPC_application;genus-species_name;genus_name;brick_code_through_group_code;Dutch group description\n"
                     "10600000;1.0;Rosa;Rosa;500;Rozen\n"),
    ("m2", "Bricks", "brick_code;GPC_application;genus_species;Match_on_x;brick description\n"
                     "900.0;1;Rosa canina;GS;Hondsroos\n100;onbekend;Rosa canina;GS;-\n"),
]


def test_delivered_products_get_bricks(spark, tmp_path):
    rows = [(path, kind, dt.datetime(2025, 1, 1), bytearray(text.encode())) for path, kind, text in FILES]
    spark.createDataFrame(rows, "path string, kind string, modification_time timestamp, content binary").write.parquet(
        str(tmp_path / "registry_files.parquet"))
    for _ in range(2):  # a second run replaces the first
        got = {tuple(r) for r in classification.classify_landed_products(spark, str(tmp_path)).collect()}
        assert got == {
            (1, 10600000, "77", 'Rosa "Red"; grand\nfiore', 900, 1),
            (2, 30000000, "", "Tulipa", 10006679, 8),
            (2, None, "", "Tulpen", 10006547, 8),
        }


def test_cells_without_a_heading_are_reported(spark):
    files = spark.createDataFrame([("m", 0, bytearray(b"a,b\n1,2,3\n4,5,\n"))], "message_id string, pos int, content binary")
    rows = parse_csv_files(files).collect()
    assert {(r.row_no, r.column, r.value) for r in rows if r.reject_reason is None} == {
        (0, "a", "1"), (0, "b", "2"), (1, "a", "4"), (1, "b", "5")}
    assert [r.reject_reason for r in rows if r.reject_reason] == ["cells without a heading in 1 rows"]


def test_register_keeps_the_newest_in_any_order(spark):
    schema = ("gln string, change_date_time string, file_modified timestamp, source_file string, row_idx bigint, "
              "company_name string, expiry_date string, GLN_company_address_code_organisation string")
    day = dt.datetime(2025, 1, 1)
    old = spark.createDataFrame([("8" * 13, "202501010000", day, "a", 0, "Old", None, None)], schema)
    new = spark.createDataFrame([("8" * 13, "202502010000", day, "b", 0, "New", None, None)], schema)
    state = merge_state(merge_state(None, new), old)
    assert [r.company_name for r in merge_state(state, new).collect()] == ["New"]
