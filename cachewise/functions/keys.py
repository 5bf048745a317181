"""Keys, request ids and calendar helpers as Spark column expressions."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def composite_key(company: Column | str = "company", title: Column | str = "title") -> Column:
    """``company + "_" + title``, a null part written as the text ``null``.

    No trimming, case folding or Unicode normalisation, so two pairs can share a key
    (``("A_B", "C")`` and ``("A", "B_C")``).
    """
    c = F.col(company) if isinstance(company, str) else company
    t = F.col(title) if isinstance(title, str) else title
    return F.concat(F.coalesce(c, F.lit("null")), F.lit("_"), F.coalesce(t, F.lit("null")))


def url_request_id(url: Column | str = "url") -> Column:
    """The service request id: the last segment of the URL's decoded path.

    The URL is read as a URI; query and fragment are ignored and a URL without a scheme
    is all path. ``%XX`` escapes are decoded as UTF-8 (a literal ``+`` stays ``+``), then
    trailing slashes are dropped and the text after the last ``/`` is taken. Null for a
    null URL, invalid URI syntax (raw spaces, bad escapes) or a URI without a path
    (``mailto:``); empty for an empty path or ``/``.
    """
    u = F.col(url) if isinstance(url, str) else url
    path = F.try_parse_url(u, F.lit("PATH"))
    decoded = F.try_url_decode(F.replace(path, F.lit("+"), F.lit("%2B")))
    return F.when(decoded.isNotNull(), F.regexp_extract(decoded, r"([^/]+)/*$", 1))


def utc_day(ts: Column | str) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Start of the UTC hour holding a timestamp."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_HOUR)) * F.lit(MICROS_PER_HOUR))


def _normalize_title(s: pd.Series) -> pd.Series:
    def one(t):
        if t is None:
            return None
        return " ".join(unicodedata.normalize("NFKC", t).split()).lower()

    return s.map(one)


_normalize_title_udf = None


def norm_title(title: Column | str = "title") -> Column:
    """A title folded for comparison: Unicode NFKC, every run of white space (tabs and
    no-break spaces included) made one space, trimmed, then lower-cased.

    Spark has no Unicode normalisation function, so this is an Arrow-batched pandas UDF;
    apply it to distinct titles rather than to every posting.
    """
    from pyspark.sql import SparkSession

    from cachewise.shipping import ensure_importable

    global _normalize_title_udf
    ensure_importable(SparkSession.active())
    if _normalize_title_udf is None:
        _normalize_title_udf = F.pandas_udf(_normalize_title, "string")
    t = F.col(title) if isinstance(title, str) else title
    return _normalize_title_udf(t)
