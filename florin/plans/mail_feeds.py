"""Mailed feed pipelines: veiling (auction) GLN files and bulb mutation files.

Veiling: qualifying messages -> last ``glnple*`` attachment -> two-header
parse -> per file (one batch per message): repair spreadsheet numbers, set
sector and production country, default all-empty postcodes and street
numbers, pad KvK, then split off rows that carry an expiry date. The batch
conditions are evaluated over the file's own row array before it is
exploded, so they need no shuffle.

Bulb: qualifying messages -> every csv/xlsx/xls attachment -> CSV parse of
the csv ones (others are rejected) -> merged 22-column table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from florin import presets as P
from florin.functions.identifiers import with_repaired_ids
from florin.functions.text import has_text, is_empty
from florin.operators import cleaning, quality
from florin.sources import feeds as feed_sources
from florin.sources import mail

REPAIRED_COLUMNS = ("GLN_code_requester", "change_date_time", "request_date_time")
VEILING_OUT = ["message_id", "row_no", "GLN_code_requester", "Sector_code", "country_prod_code",
               "postal_identification_code", "street_number", "chamber_registration_number"]


def veiling_attachments(messages: DataFrame) -> DataFrame:
    chosen = messages.filter((F.col("folder") == P.VEILING_FOLDER)
                             & mail.delivery_filter(P.VEILING_SENDERS, P.VEILING_KEYWORD))
    return mail.last_attachment(mail.messages_once(chosen), "glnple")


def bulb_attachments(messages: DataFrame) -> DataFrame:
    chosen = messages.filter((F.col("folder") == P.BULB_FOLDER) & mail.delivery_filter(P.BULB_SENDERS, None))
    return mail.attachments_with_extension(mail.messages_once(chosen), P.BULB_EXTENSIONS)


def feed_attachments(messages: DataFrame) -> DataFrame:
    return veiling_attachments(messages).unionByName(bulb_attachments(messages))


def parsed_veiling(messages: DataFrame, attachments: DataFrame | None = None) -> DataFrame:
    files = (veiling_attachments(messages) if attachments is None else attachments).filter(F.col("ok"))
    return feed_sources.parse_two_header_files(files)


def veiling_rejects(messages: DataFrame, attachments: DataFrame | None = None,
                    parsed: DataFrame | None = None) -> DataFrame:
    """Attachments that failed to decode, or files too short or with repeated names.

    Already decoded attachments and parsed files may be passed in to avoid
    decoding and parsing them again."""
    attachments = veiling_attachments(messages) if attachments is None else attachments
    parsed = parsed_veiling(messages, attachments) if parsed is None else parsed
    undecodable = (attachments.filter(~F.col("ok"))
                   .select("message_id", F.lit("undecodable base64").alias("reason")))
    unparsable = (parsed.filter(F.col("reject_reason").isNotNull())
                  .select("message_id", F.col("reject_reason").alias("reason")))
    return undecodable.unionByName(unparsable)


def _cell(name: str) -> Column:
    return F.try_element_at(F.col("cells"), F.lit(name))


def cleaned_veiling_batches(parsed: DataFrame) -> DataFrame:
    """Every data row of every accepted file after the cleaning edits, as a map of
    cells plus ``removed`` (carries an expiry date)."""
    ok = parsed.filter(F.col("reject_reason").isNull())
    rows = F.transform("rows", lambda fields: F.map_from_arrays(F.col("names"), fields))

    def all_empty(column: str) -> Column:
        return F.forall(rows, lambda m: is_empty(F.try_element_at(m, F.lit(column))))

    staged = ok.select(
        "message_id",
        all_empty("postal_identification_code").alias("_no_postcode"),
        all_empty("street_number").alias("_no_number"),
        F.posexplode(rows).alias("row_no", "cells"),
    )

    def cell(name: str) -> str:
        return f"try_element_at(cells, '{name}')"

    def text(name: str) -> str:
        return f"coalesce({cell(name)}, '')"

    staged = with_repaired_ids(staged, {
        "_requester": cell("GLN_code_requester"),
        "_change": cell("change_date_time"),
        "_request": cell("request_date_time"),
    })
    kvk = text("chamber_registration_number")
    edits = {
        "GLN_code_requester": "_requester",
        "change_date_time": "_change",
        "request_date_time": "_request",
        "Sector_code": f"CASE WHEN coalesce(_requester RLIKE '(?U)\\\\S', false) THEN '1' "
                       f"ELSE {cell('Sector_code')} END",
        "country_prod_code": cell("country_name_code"),
        "postal_identification_code": f"CASE WHEN _no_postcode THEN '0' "
                                      f"ELSE {cell('postal_identification_code')} END",
        "street_number": f"CASE WHEN _no_number THEN '0' ELSE {cell('street_number')} END",
        "chamber_registration_number": f"CASE WHEN length({kvk}) BETWEEN 2 AND 7 "
                                       f"THEN concat('0', {kvk}) ELSE {kvk} END",
    }
    # Rows keep all their file's cells; edited cells replace the originals.
    keys = ", ".join(f"'{k}'" for k in edits)
    pairs = ", ".join(f"'{k}', {v}" for k, v in edits.items())
    edited = f"map_concat(map_filter(cells, (k, v) -> NOT k IN ({keys})), map({pairs}))"
    expiry = f"regexp_replace({cell('expiry_date')}, '(?U)\\\\A\\\\s+|\\\\s+\\\\z', '')"
    return staged.selectExpr(
        "message_id", "CAST(row_no AS INT) AS row_no", f"{edited} AS cells",
        f"coalesce(length({expiry}) > 0, false) AS removed")


def veiling_kept(batches: DataFrame) -> DataFrame:
    return batches.filter(~F.col("removed")).select(
        "message_id", "row_no", *[_cell(c).alias(c) for c in VEILING_OUT[2:]])


def veiling_removed_ids(batches: DataFrame) -> DataFrame:
    return batches.filter(F.col("removed")).select(
        "message_id", "row_no", _cell("Plantion_registration_nr").alias("Plantion_registration_nr"))


def veiling_violations(batches: DataFrame) -> DataFrame:
    """Field rules matched to the file's column names exactly; no '.0' removal."""
    values = {c: f"try_element_at(cells, '{c}')" for c in P.VEILING_RULES}
    return quality.validate_fields(batches, P.VEILING_RULES, ["message_id", "row_no"], "row_no",
                                   strip_dot_zero=False, values=values)


def veiling_wide(batches: DataFrame) -> DataFrame:
    """Kept rows with all feed columns, for the dated semicolon snapshot."""
    return batches.filter(~F.col("removed")).select(
        "message_id", "row_no", *[_cell(c).alias(c) for c in P.FEED_COLUMNS])


def repaired_cells(cells: DataFrame) -> DataFrame:
    picked = (cells.filter(F.col("column").isin(*REPAIRED_COLUMNS))
              .select("message_id", "row_no", "column", "value"))
    return with_repaired_ids(picked, {"repaired": "value"})


def padded_kvk_cells(cells: DataFrame) -> DataFrame:
    return (cells.filter(F.col("column") == "chamber_registration_number")
            .select("message_id", "row_no", "value", cleaning.pad_kvk("value").alias("padded")))


# Bulb files ---------------------------------------------------------------

def bulb_csv_files(messages: DataFrame) -> DataFrame:
    atts = bulb_attachments(messages)
    is_csv = F.lower(F.regexp_extract("name", r"\.([^.]*)\z", 1)) == "csv"
    return atts.filter(F.col("ok") & is_csv)


def bulb_rejects(messages: DataFrame) -> DataFrame:
    atts = bulb_attachments(messages)
    is_csv = F.lower(F.regexp_extract("name", r"\.([^.]*)\z", 1)) == "csv"
    not_csv = atts.filter(~(F.col("ok") & is_csv)).select(
        "message_id", "pos", "name",
        F.when(~F.col("ok"), F.lit("undecodable base64")).otherwise(F.lit("not a csv file"))
        .alias("reason"))
    parsed = feed_sources.parse_csv_files(bulb_csv_files(messages))
    bad = (parsed.filter(F.col("reject_reason").isNotNull())
           .join(atts.select("message_id", "pos", "name"), ["message_id", "pos"])
           .select("message_id", "pos", "name", F.col("reject_reason").alias("reason")))
    return not_csv.unionByName(bad)


def bulb_cells(messages: DataFrame) -> DataFrame:
    """Non-null cells left after dropping all-empty rows and columns of each file.

    Dropping a row or column whose every value is null removes only null
    cells, so the surviving cells are exactly the non-null ones.
    """
    parsed = feed_sources.parse_csv_files(bulb_csv_files(messages))
    return parsed.filter(F.col("reject_reason").isNull()).select(
        "message_id", "pos", "row_no", "column", "value")


def merge_bulb(cells: DataFrame) -> DataFrame:
    """Merged 22-column bulb table: one row per kept input row, in fixed column order.

    Rows are rebuilt from their cells by one aggregation per (file, row). A
    column a file still has after dropping empties is null where a row lacks
    it; a column the file lacks is ''. Only rows with a non-blank company
    name are kept. The postcode and street defaults look at all kept rows
    together, through one-value aggregate subqueries.
    """
    file_cols = cells.groupBy("message_id", "pos").agg(F.collect_set("column").alias("_cols"))
    rows = cells.groupBy("message_id", "pos", "row_no").agg(
        F.map_from_entries(F.collect_list(F.struct("column", "value"))).alias("_cells"))
    rows = rows.join(file_cols, ["message_id", "pos"])

    def value(c: str) -> Column:
        return F.when(F.array_contains("_cols", c), F.try_element_at("_cells", F.lit(c))) \
            .otherwise(F.lit(""))

    wide = rows.select("message_id", "pos", "row_no", *[value(c).alias(c) for c in P.BULB_COLUMNS])
    level, role = cleaning.level_and_role("Bedrijfsnaam")
    kept = wide.withColumns({"company_level_code": level, "company_role_code": role}) \
        .filter(has_text("Bedrijfsnaam"))
    no_postcode = kept.select(F.coalesce(F.bool_and(is_empty("Postcode")), F.lit(True))).scalar()
    no_street = kept.select(F.coalesce(F.bool_and(is_empty("Straat")), F.lit(True))).scalar()
    return kept.withColumns({
        "Postcode": F.when(no_postcode, F.lit("0")).otherwise(F.col("Postcode")),
        "Straat": F.when(no_street, F.lit("0")).otherwise(F.col("Straat")),
        "KvK": cleaning.pad_kvk("KvK"),
    })
