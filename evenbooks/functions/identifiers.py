"""Column expressions for transaction ids, account numbers and Chilean tax ids (RUT)."""

from pyspark.sql import Column
from pyspark.sql import functions as F

TAX_ID_PATTERN = r"^[0-9]+-[0-9K]\z"


def is_non_empty(text: Column | str) -> Column:
    """Return true if the string is neither null nor empty. The result is never null."""
    return F.coalesce(text, F.lit("")) != ""


def strip_leading_zeros(text: Column | str) -> Column:
    """Strip leading zeros. Ids remain strings, so an all-zero id becomes '' rather than 0."""
    return F.ltrim(text, F.lit("0"))


def short_id(trace: Column | str) -> Column:
    """Extract a trace's serial number without the channel prefix, as stored in the bank's records."""
    return strip_leading_zeros(F.substring(trace, 5, 8))


def extract_account_bin(account: Column | str) -> Column:
    """Extract the BIN, which distinguishes payments from transfers. The account must still be zero-padded."""
    return F.substring(account, 10, 9)


def format_tax_id(raw: Column) -> Column:
    """Format a tax id as body, hyphen and check character, without validating it. Return null if blank."""
    digits = strip_leading_zeros(F.when(F.trim(raw) != "", raw))
    length = F.length(digits)
    return F.overlay(digits, F.when(length >= 2, "-").otherwise(""), length, F.lit(0))


def normalize_check_letter(tax_id: Column | str) -> Column:
    """Normalize the check character 'k' to 'K', leaving all other characters unchanged."""
    return F.replace(tax_id, F.lit("k"), F.lit("K"))


def expected_check(tax_id: Column) -> Column:
    """Compute the modulo 11 check character of a formatted tax id, or null if the id is malformed."""
    digits = F.split(F.reverse(F.substring_index(tax_id, "-", 1)), "")
    weighted = F.transform(
        digits, lambda digit, index: digit.try_cast("bigint") * (index % 6 + 2)
    )
    total = F.aggregate(weighted, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
    check_char = F.substr(
        F.lit("0123456789K"), (F.pmod(-total, 11) + 1).cast("int"), F.lit(1)
    )
    return F.when(tax_id.rlike(TAX_ID_PATTERN), check_char)
