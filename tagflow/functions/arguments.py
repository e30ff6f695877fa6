"""Parsing and validation of search arguments: keyword, lower bound and result cap.

Jobs validate their own arguments with the `parse_` functions. The column expressions apply the same
rules to request tables.
"""

import re
import unicodedata
from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import concat, lit, lower, regexp_replace, trim, upper, when

from tagflow.functions.text import TAG_CHARACTERS

# Either a UTC date (inclusive) or a post id (exclusive).
LowerBound = date | int | None

_DATE = r"(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_POST_ID = r"[0-9]+"
_MAX_POST_ID = 2**63 - 1


def parse_keywords(keywords: str | Iterable[str]) -> tuple[str, ...]:
    """The distinct keywords, trimmed, in lower case and without "#". Refuses any that is not a whole tag."""
    normalized = []
    for keyword in [keywords] if isinstance(keywords, str) else keywords:
        tag = keyword.strip(" ").lower().removeprefix("#")
        if not tag or not all(
            char == "_" or unicodedata.category(char)[0] in "LMN" for char in tag
        ):
            raise ValueError(f"keyword {keyword!r} is not a whole tag")
        normalized.append(tag)
    if not normalized:
        raise ValueError("a search needs at least one keyword")
    return tuple(dict.fromkeys(normalized))


def parse_lower_bound(text: str) -> date | int:
    """Parse a lower bound given as a yyyy-MM-dd date or a post id."""
    bound = text.strip(" ")
    if re.fullmatch(_DATE, bound):
        return date.fromisoformat(bound)
    if re.fullmatch(_POST_ID, bound) and int(bound) <= _MAX_POST_ID:
        return int(bound)
    raise ValueError(f"lower bound {text!r} is neither a yyyy-MM-dd date nor a post id")


def validate_cap(cap: int) -> None:
    """Raise ValueError if the result cap is less than 1."""
    if cap < 1:
        raise ValueError(f"the cap must be at least 1, not {cap}")


def clean_keyword(keyword: Column | str) -> Column:
    """Trim and lowercase the keyword and strip its leading "#". Return null if the result is not a valid tag."""
    return _extract_full_match(
        regexp_replace(lower(trim(keyword)), "^#", ""), f"[{TAG_CHARACTERS}]+"
    )


def since_date(lower_bound: Column | str) -> Column:
    """Parse the lower bound as a date, or return null if it is not a valid yyyy-MM-dd date."""
    return _extract_full_match(trim(lower_bound), _DATE).try_cast("date")


def since_id(lower_bound: Column | str) -> Column:
    """Parse the lower bound as a post id, or return null if it is not a digit string that fits in a long."""
    return _extract_full_match(trim(lower_bound), _POST_ID).try_cast("long")


def format_search_term(keyword: Column | str) -> Column:
    """Prefix the keyword with "#" to form a search term."""
    return concat(lit("#"), keyword)


def upper_keyword(keyword: Column | str) -> Column:
    """Uppercase the keyword, preserving accents, to form the label for matching rows."""
    return upper(keyword)


def _extract_full_match(text: Column, pattern: str) -> Column:
    return when(text.rlike(rf"\A{pattern}\z"), text)
