"""Deterministic text keys of titles, authors, publishers and keywords."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def surrogate_key(text: Column | str) -> Column:
    """Lower-case hex MD5 of the value's UTF-8 bytes; NULL stays NULL."""
    return F.md5(F.col(text) if isinstance(text, str) else text)
