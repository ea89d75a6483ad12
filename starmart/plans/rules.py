"""Business definitions: rule sets, code mappings, key formats and default reporting dates."""

from datetime import date
from enum import StrEnum


class Rules(StrEnum):
    """The rule set used to clean sales and build the star schema.

    ``AS_WRITTEN`` reproduces historical figures, including known defects: order dates are repaired
    only from a manually maintained list, ERP rows must match the full customer number, null keys
    match each other, and a line is counted once for every pair of its product's versions.

    ``CORRECTED`` applies rule-based date repair, joins ERP rows on the customer code, and keeps
    each line once, with the product version effective on its order date.
    """

    AS_WRITTEN = "as_written"
    CORRECTED = "corrected"


# Mappings from source system codes to labels.
MARITAL_STATUSES = {"M": "Married", "S": "Single"}
GENDERS = {"M": "Male", "F": "Female"}
COUNTRIES = {"US": "United States", "USA": "United States", "DE": "Germany"}
PRODUCT_LINES = {"R": "Road", "S": "Sport", "M": "Mountain", "T": "Touring"}
UNSTATED_PRODUCT_LINE = "Other"

# Every customer number ends in a code that the CRM and the ERP share. A product key is a
# category code, a dash and the product number.
CUSTOMER_CODE_LENGTH = 5
CATEGORY_CODE_LENGTH = 5

# Date parameters have fixed defaults so that reruns are reproducible. The CLI defaults to the
# current date instead of AS_OF.
AS_OF = date(2025, 1, 1)
FIRST_REPORT_DAY = date(2021, 1, 1)
LAST_REPORT_DAY = date(2024, 12, 31)
