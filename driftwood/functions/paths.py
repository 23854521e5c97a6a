"""Path handling: unescaping scan paths, file names, hidden names, day folders."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def unescape_path(escaped: Column) -> Column:
    """Turn a percent-encoded scan path (``_metadata.file_path``) into the plain path.

    ``+`` is protected first because URL decoding would read it as a space.
    """
    return F.url_decode(F.replace(escaped, F.lit("+"), F.lit("%2B")))


def file_name(path: Column) -> Column:
    """The part of a path after its last ``/``."""
    return F.regexp_extract(path, r"([^/]*)$", 1)


def is_hidden_name(path: Column) -> Column:
    """True when the file name starts with ``.`` or ``_``, as for partial uploads."""
    return file_name(path).rlike(r"^[._]")


def day_folder(path: Column, folder: str) -> Column:
    """The ``YYYY/MM/DD`` segment after ``/<folder>/`` as a DATE, else NULL."""
    segment = F.regexp_extract(path, "/" + folder + r"/([0-9]{4}/[0-9]{2}/[0-9]{2})/", 1)
    return F.when(segment != "", F.try_to_date(segment, "yyyy/MM/dd"))
