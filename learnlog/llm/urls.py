"""Parts of web addresses, as column expressions."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# What follows the first "://": a host up to "/", "?", "#" or the end, then a path up to "?", "#" or the end.
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host(url: Column) -> Column:
    """The host with A-Z in lower case; empty for NULL and for text without "://"."""
    found = F.translate(F.regexp_extract(url, _PARTS, 1), ascii_uppercase, ascii_lowercase)
    return F.coalesce(found, F.lit(""))


def path(url: Column) -> Column:
    """The path, from the slash after the host on; empty for NULL and for text without "://"."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))
