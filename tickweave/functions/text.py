"""String expressions."""

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_utf8(body) -> Column:
    """Binary message body to text; invalid UTF-8 sequences become U+FFFD.

    Null stays null, empty stays empty, nothing is trimmed.
    """
    return F.make_valid_utf8(_col(body).cast("string"))


def utf16_length(c) -> Column:
    """Length in UTF-16 code units: characters outside the BMP count twice."""
    return (F.octet_length(F.encode(_col(c), "UTF-16BE")) / 2).cast("int")


def code_points(c) -> Column:
    """Length in Unicode code points, without normalisation."""
    return F.char_length(_col(c))
