"""Word lists and constants whose values fix the results of the load."""

# Missing-value tokens: a string equal to one of these (or '') becomes NULL.
# These are the default NA strings of pandas' CSV reader, in its own order.
NA_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)

# Substrings that mark a qualifications text as a screening question (noise).
NOISE_TERMS = ("what", "how", "berapa", "which", "kamu", "expected", "gaji", "salary", "senin")

# Seconds per unit of the relative age in 'Posted <n> <unit> ...'.
AGE_UNIT_SECONDS = {"detik": 1, "menit": 60, "jam": 3600, "hari": 86400}

# Age assumed for any other unit (weeks, English units, '30+ hari', missing).
FALLBACK_AGE_SECONDS = 31 * 86400

# Province name aliases applied after splitting the location.
PROVINCE_ALIASES = {"JAKARTA RAYA": "DKI JAKARTA"}

# Salary range separator: only the en dash splits a range.
SALARY_RANGE_SEPARATOR = "–"

# Keywords that mark the qualifications heading of a detail page.
QUALIFICATION_HEADINGS = ("qualification", "requirement", "kualifikasi", "persyaratan")

# Tags that may carry the qualifications heading.
QUALIFICATION_HEADING_TAGS = ("strong", "h3", "p", "span")

# Listing page of the IT category, used when no search keyword is given.
DEFAULT_HOST = "https://lowongan.example.test"
KEYWORD_LISTING_TEMPLATE = "{host}/id/{keyword}-jobs?sortmode=ListedDate"
DEFAULT_LISTING_TEMPLATE = "{host}/id/jobs-in-information-communication-technology?sortmode=ListedDate"

# Marker radius on the map per posting.
MARKER_SCALE = 2000

# Currency prefix of the dashboard's money labels.
MONEY_PREFIX = "Rp "
