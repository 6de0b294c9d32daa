"""Domain presets: feed columns, field-rule profiles, registries and thresholds.

A field rule is ``column -> (type, max length)``. Type ``N`` allows only
decimal digits, ``A`` only ASCII letters, ``AN`` is checked for length only.
"""

from __future__ import annotations

# The 26 text columns of a company or location feed row, in delivery order.
FEED_COLUMNS = [
    "Sector_code", "Record_ID", "GLN_code_requester", "FH_registration_nr",
    "FHA_registration_nr", "Plantion_registration_nr", "chamber_registration_number",
    "coc_branch_number", "phytosanitary_registration_number", "company_role_code",
    "company_location_level_code", "company_name", "alternative_company_name",
    "street_name", "street_number", "street_number_suffix", "postal_identification_code",
    "city_name", "country_name_code", "country_prod_code", "GLN_company_address_code",
    "GLN_company_address_code_organisation", "entry_date", "expiry_date",
    "change_date_time", "request_date_time",
]

# Company feed profile (21 rules).
COMPANY_RULES = {
    "Sector_code": ("N", 1),
    "GLN_code_requester": ("N", 13),
    "chamber_registration_number": ("N", 8),
    "coc_branch_number": ("N", 12),
    "phytosanitary_registration_number": ("N", 10),
    "company_role_code": ("A", 1),
    "company_location_level_code": ("N", 1),
    "company_name": ("AN", 70),
    "alternative_company_name": ("AN", 70),
    "street_name": ("AN", 35),
    "street_number": ("AN", 9),
    "street_number_suffix": ("AN", 6),
    "postal_identification_code": ("AN", 9),
    "city_name": ("AN", 35),
    "country_name_code": ("AN", 3),
    "country_prod_code": ("AN", 3),
    "GLN_company_address_code_organisation": ("N", 13),
    "entry_date": ("N", 8),
    "expiry_date": ("N", 8),
    "change_date_time": ("N", 12),
    "request_date_time": ("N", 12),
}

# Location feed profile (24 rules): the company rules plus three registrations.
LOCATION_RULES = {
    **COMPANY_RULES,
    "FH_registration_nr": ("N", 7),
    "FHA_registration_nr": ("N", 7),
    "Plantion_registration_nr": ("N", 8),
}

# Veiling (auction) GLN feed profile (26 rules): location rules plus record id and GLN.
VEILING_RULES = {
    **LOCATION_RULES,
    "Record_ID": ("N", 3),
    "GLN_company_address_code": ("N", 13),
}

# Feed names as they appear in delivered file names.
COMPANY_FEED = "bedrijfscodering"
LOCATION_FEED = "locatiecodering"

# Largest number of rows one delivered file may hold.
MAX_ROWS_PER_FILE = 65535

# The 22 columns of the merged bulb mutation table, in output order.
BULB_COLUMNS = [
    "Code_list_id", "GLN", "Bedrijfsnaam", "xxx_registration_nr", "yyy_registration_number",
    "zzz_registration_number", "company_level_code", "company_role_code", "entry_date",
    "expire_date", "change_date_time", "GLN_company_addres_code_organisation", "KvK",
    "Alternatieve naam/handelsnaam", "Straat", "Huisnr", "Toevoeging", "Postcode", "Plaats",
    "Landcode", "Status", "Opmerking",
]

# Mail folders and who may deliver to them.
VEILING_FOLDER = "Inbox/Veiling"
VEILING_SENDERS = ("mutaties@veiling-feed.test",)
VEILING_KEYWORD = "gln mutaties"
VEILING_NEWEST = 1
BULB_FOLDER = "Inbox/Bulb"
BULB_SENDERS = ("gln@bulbregister.test", "data@bulbregister.test")
BULB_NEWEST = 2
BULB_EXTENSIONS = ("csv", "xlsx", "xls")

# Registered code-list file prefixes (CL, language, is fetched but not registered).
CODE_LIST_PREFIXES = ("CN", "CM", "CC", "CG", "CT", "CO", "CU", "CE", "CV",
                      "CP", "CF", "CY", "CS", "CA", "CR")

# Code-list export numbers of derived lists.
COLOR_LIST = 20
SEGMENT_LIST = 30
FAMILY_LIST = 31
CLASS_LIST = 32
BRICK_LIST = 33
PRODUCT_LIST = 39

# Revenue dashboard.
RELATION_TYPES = ("kweker", "handelaar", "softwareleverancier")
RELATION_ADJUSTMENTS = {"kweker": 400000}
MIN_SERVICE_ROWS = 15
HISTOGRAM_BINS = 30
TOP_SERVICES = 10
UNKNOWN_COUNTRY = "onbekend"

# Timesheet dashboard: categories by task text (case-insensitive substrings).
TIMESHEET_CATEGORIES = {
    "sick": ("ziek",),
    "leave": ("verlof",),
    "overtime": ("overuren", "overwerk"),
}
SICK_BANDS = (3.0, 5.0)          # sick %: below 3 green, below 5 amber, else red
ADMIN_HOURS_BANDS = (200.0, 300.0)
ADMIN_TASK = "Beheer"

# Timesheet reports: rows before the headings, and the headings that each column may have, best first.
REPORT_BANNER_ROWS = 8
REPORT_ALIASES = {
    "persoon": ("Persoon", "Medewerker", "Naam", "User", "Gebruiker"),
    "taak": ("Taak",),
    "duur": ("Duur",),
}
