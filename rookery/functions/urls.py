"""URL helpers for stored API documents."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base address of the tournament API; a tournament document lives at
# <base>/tournament/<slug>.
DEFAULT_API_BASE = "https://api.arena-example.test/pub"


def tournament_url(slug: Column, api_base: str = DEFAULT_API_BASE) -> Column:
    return F.concat(F.lit(f"{api_base}/tournament/"), slug)


def strip_trailing_slashes(url: Column) -> Column:
    return F.regexp_replace(url, "/+$", "")


def trailing_int(url: Column) -> Column:
    """The last path segment (trailing slashes removed) as a base-10 integer
    with an optional sign; 0 when it is not one."""
    segment = F.substring_index(strip_trailing_slashes(url), "/", -1)
    number = F.when(segment.rlike(r"^[+-]?[0-9]+$"), segment.try_cast("int"))
    return F.coalesce(number, F.lit(0)).cast("int")


def document_kind(url: Column, api_base: str = DEFAULT_API_BASE) -> Column:
    """tournament, round or group by path depth below <base>/tournament/;
    ``other`` for addresses outside it."""
    prefix = f"{api_base}/tournament/"
    rest = strip_trailing_slashes(F.substring(url, len(prefix) + 1, 1 << 30))
    depth = F.size(F.split(rest, "/"))
    return (F.when(~url.startswith(prefix) | (rest == ""), F.lit("other"))
            .when(depth == 1, F.lit("tournament"))
            .when(depth == 2, F.lit("round"))
            .otherwise(F.lit("group")))
