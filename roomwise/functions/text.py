"""Text rules: white space, decimal numbers and the account email rule."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space removed around user-typed values: Unicode white space and separators.
_EDGE_SPACE = r"^[\s\p{Z}\u0085\u001c-\u001f]+|[\s\p{Z}\u0085\u001c-\u001f]+\z"

# A decimal number as text: sign, digits with an optional fraction, optional exponent,
# or the literal NaN; surrounding white space allowed.
_DECIMAL = r"^\s*([+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN)\s*\z"

# Email rule: exactly one '@', a non-empty local part without white space, and a domain
# of two or more dot-separated labels of letters, digits and hyphens.
_EMAIL_LOCAL = r"^[^@\s\p{Z}]+\z"
_EMAIL_DOMAIN = r"^[\p{L}\p{N}-]+(\.[\p{L}\p{N}-]+)+\z"


def strip_space(c: Column) -> Column:
    """Remove surrounding white space (Unicode aware), keep inner spacing."""
    return F.regexp_replace(c, _EDGE_SPACE, "")


def decimal_or_null(text: Column) -> Column:
    """Text as a double when it reads as a decimal number ('NaN' gives NaN), else null."""
    return F.when(text.rlike(_DECIMAL), F.trim(text).try_cast("double"))


def normalise_email(email: Column) -> Column:
    """Trim surrounding white space and lower-case the part after the last '@'."""
    e = strip_space(email)
    local = F.regexp_extract(e, r"(?s)^(.*@)", 1)
    domain = F.substring_index(e, "@", -1)
    return F.when(F.instr(e, "@") > 0, F.concat(local, F.lower(domain))).otherwise(e)


def email_is_valid(email: Column) -> Column:
    """The account email rule on an already trimmed email (null for a null email)."""
    parts = F.split(email, "@", -1)
    return (
        (F.size(parts) == 2)
        & F.get(parts, 0).rlike(_EMAIL_LOCAL)
        & F.get(parts, 1).rlike(_EMAIL_DOMAIN)
    )
