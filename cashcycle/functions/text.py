"""Text formatting shared by statements, outboxes and the KPI sheet."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cashcycle.functions.rules import col_or

# Chat links open a conversation with a prepared message.
CHAT_BASE = "https://wa.me/"
# Country code added to phone numbers that do not already start with it.
COUNTRY_PREFIX = "91"


def money_text(c) -> Column:
    """'Rs ' plus the amount with exactly two decimals and no grouping, e.g. 'Rs 1500.00'."""
    return F.concat(F.lit("Rs "), col_or(c).cast("decimal(38,2)").cast("string"))


def uri_component(c) -> Column:
    """Percent-encode text as UTF-8, leaving only A-Z a-z 0-9 - _ . ! ~ * ' ( ) unescaped.

    ``url_encode`` follows HTML form encoding: it writes a space as '+' and
    escapes ! ' ( ) ~. Those are restored here; a literal '+' is already %2B.
    """
    e = F.url_encode(col_or(c))
    for escaped, plain in (("\\+", "%20"), ("%21", "!"), ("%27", "'"), ("%28", "("), ("%29", ")"), ("%7E", "~")):
        e = F.regexp_replace(e, escaped, plain)
    return e


def chat_recipient(phone) -> Column:
    p = col_or(phone)
    return F.when(p.startswith(COUNTRY_PREFIX), p).otherwise(F.concat(F.lit(COUNTRY_PREFIX), p))


def chat_link(to, message) -> Column:
    return F.concat(F.lit(CHAT_BASE), col_or(to), F.lit("?text="), uri_component(message))


def indian_grouping(digits) -> Column:
    """Group an integer digit string as 12,34,56,789: the last three, then pairs."""
    return F.regexp_replace(col_or(digits), r"(\d)(?=(\d\d)*\d{3}$)", "$1,")


def indian_number(value, max_decimals: int = 2) -> Column:
    """A number with Indian digit grouping and at most two decimals, trailing zeros dropped."""
    v = col_or(value).cast("decimal(38,2)")
    text = F.abs(v).cast("string")
    whole = F.split(text, "\\.").getItem(0)
    frac = F.regexp_replace(F.coalesce(F.split(text, "\\.").getItem(1), F.lit("")), "0+$", "")
    body = F.concat(indian_grouping(whole), F.when(frac != "", F.concat(F.lit("."), frac)).otherwise(F.lit("")))
    return F.concat(F.when(v < 0, F.lit("-")).otherwise(F.lit("")), body)
