"""Fixed vocabulary of the survey archive: module names, variables, key maps and file signatures.

Everything here is a default; the operators take these values as parameters.
"""

from __future__ import annotations

# Publisher file types of the three modules that are linked into person rows.
HOUSEHOLD = "Household Member Recode"
WOMEN = "Individual Recode"
MEN = "Men's Recode"
MODULES = (HOUSEHOLD, WOMEN, MEN)

# Module folder suffix per file type: household members, women, men.
MODULE_SUFFIXES = {HOUSEHOLD: "_hhm", WOMEN: "_wo", MEN: "_men"}

# Whitelisted variables read from every data file (lower-case spelling; files may use upper case).
WHITELIST = (
    "v155", "v156", "mv155", "mv156", "v108", "mv108", "mcaseid", "hhid", "caseid",
    "hv001", "hv002", "hvidx", "hv005", "mv001", "mv002", "mv003", "mv005",
    "v001", "v002", "v003", "v005",
)

# Whitelisted variables of each module, in record order: id, cluster, household, line, weight, answers.
MODULE_VARIABLES = {
    HOUSEHOLD: ("hhid", "hv001", "hv002", "hvidx", "hv005"),
    WOMEN: ("caseid", "v001", "v002", "v003", "v005", "v108", "v155", "v156"),
    MEN: ("mcaseid", "mv001", "mv002", "mv003", "mv005", "mv108", "mv155", "mv156"),
}

# Literacy answer columns of the respondent modules (upper-case, as in linked rows).
WOMEN_ANSWERS = ("V108", "V155", "V156")
MEN_ANSWERS = ("MV108", "MV155", "MV156")
ANSWERS = WOMEN_ANSWERS + MEN_ANSWERS

# Sample weights of the three modules.
WEIGHTS = ("HV005", "V005", "MV005")

# Column order of decoded module rows once keys are harmonised and answers labelled.
MODULE_ROW_COLUMNS = (
    "HV001", "HV002", "HVIDX", "HHID", "CASEID", "MCASEID", "HV005", "V005", "MV005",
) + ANSWERS

# Column order of linked person rows.
LINKED_COLUMNS = (
    "SURVEY", "HV001", "HV002", "HVIDX", "HHID", "CASEID", "MCASEID",
    "HV005", "V005", "MV005", "V108", "V155", "V156", "MV108", "MV155", "MV156", "FolderName",
)

# Citation pattern: a one-word country, white space, 'DHS', one white-space character, a year or
# span, and one closing non-word character. (?U) makes \w, \s, \d and \W Unicode-aware.
CITATION_PATTERN = r"(?U)^\w+\s+DHS\s\d+\W*\d+\W"

# Cited country names that the reference country list spells differently.
COUNTRY_ALIASES = {
    "Morvania": "Morvania (Federal Republic of)",
    "Kestovia": "Ellandra",
}

# Download-link fields: the survey number after 'surv_id=', the archive name after 'Filename='.
SURVEY_NUMBER_PATTERN = r"(?U)surv_id=(\d+)"
ARCHIVE_NAME_PATTERN = r"(?U)Filename=(\w+\Wzip)"

# File-name rewrites between the publisher's archive names and the data files inside them.
STATA_ARCHIVE_SUFFIX = "DT.ZIP"
STATA_DATA_SUFFIX = "FL.DTA"
SAS_DATA_SUFFIX = "FL.SAS7BDAT"
STATA_URL_SUFFIX = "DT.zip"
SAS_URL_SUFFIX = "SD.zip"

# Leading bytes (hex) that identify a file's format.
ZIP_SIGNATURE_HEX = "504B0304"                                  # PK\x03\x04
STATA_SIGNATURE_HEX = "3C73746174615F6474613E"                  # <stata_dta>
SAS_SIGNATURE_HEX = "000000000000000000000000C2EA8160"          # 12 zero bytes, C2 EA 81 60
HTML_PREFIXES = ("<!doctype html", "<html")

# Folder names of the download tree.
ARCHIVE_AREA = "original_downloaded_zipfiles"
DATA_AREA = "microdata"
DOC_AREA = "documentation"

STATA = "stata"
SAS = "sas"
FORMATS = (STATA, SAS)
