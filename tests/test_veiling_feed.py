"""One mailed feed whose cleaned rows are worked out by hand."""

import base64
from datetime import datetime

import pytest

from florin import presets
from florin.jobs import mail

# Made up for the test.
FEED = """Sector_code;GLN_code_requester;Plantion_registration_nr;chamber_registration_number;
country_name_code;country_prod_code;postal_identification_code;street_number;expiry_date;change_date_time;request_date_time
0;8,71378E+12;17;1234567;NL;;1234AB;5;;202401010000;202401010000
0;8713780000001;18;12345678;NL;BE;;6;20240131;202401010000;202401010000
;;19;1x345678;DE;;;7;;202401010000;202401010000
"""


@pytest.fixture(scope="module")
def root(spark, sf0001, tmp_path_factory):
    schema = spark.read.parquet(f"{sf0001}/messages.parquet").schema
    content = base64.b64encode(FEED.encode()).decode()

    def message(name, sender):
        return {"message_id": name, "folder": presets.VEILING_FOLDER, "received_at": datetime(2024, 1, 2), "subject": "GLN mutaties",
                "sender": {"email_address": {"address": sender}}, "body_preview": "", "has_attachments": True,
                "attachments": [{"name": "glnple_1.csv", "content_bytes": content}]}

    allowed = sorted(presets.VEILING_SENDERS)[0]
    path = tmp_path_factory.mktemp("mail")
    rows = [message("m1", allowed), message("m1", allowed), message("m2", "someone@example.org")]
    spark.createDataFrame(rows, schema).write.parquet(f"{path}/messages.parquet")
    return str(path)


def test_kept_rows(spark, root):
    rows = sorted(mail.clean_gln_mutations(spark, root).collect(), key=lambda r: r.row_no)
    assert [(r.message_id, r.Sector_code, r.GLN_code_requester, r.chamber_registration_number, r.country_prod_code,
             r.postal_identification_code) for r in rows] == [
        ("m1", "1", "8713780000000", "01234567", "NL", "1234AB"), ("m1", "", "", "1x345678", "DE", "")]


def test_removed_ids(spark, root):
    assert [r.Plantion_registration_nr for r in mail.gln_mutation_removed_ids(spark, root).collect()] == ["18"]


def test_violations(spark, root):
    found = {(r.column, r.rule) for r in mail.gln_mutation_violations(spark, root).collect()}
    assert ("chamber_registration_number", "type") in found
