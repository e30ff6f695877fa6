"""Column expressions that extract tags, mentions, reposts, links and words from post text."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_except,
    array_remove,
    get,
    greatest,
    instr,
    lit,
    lower,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    rtrim,
    sha2,
    startswith,
    substr,
    substring_index,
    transform,
    translate,
    trim,
    unhex,
)

TAG_CHARACTERS = r"\p{L}\p{M}\p{N}_"
REPOST_PREFIX = "RT @"
ELLIPSIS = "…"

# These patterns match the marker before applying the lookbehind, which is about twice as fast as a lookbehind
# at every position. Java lookbehinds count UTF-16 code units, so "{1,2}" is needed to cover surrogate pairs.
_TAG_PREFIX_PATTERN = rf"#(?<![{TAG_CHARACTERS}&]{{1,2}}#)"
_TAG_PATTERN = rf"{_TAG_PREFIX_PATTERN}([{TAG_CHARACTERS}]+)"
_MENTION_PATTERN = r"@(?<![A-Za-z0-9_]@)([A-Za-z0-9_]+)"
_HOST_PATTERN = rf"://(?<=(?i:https?)://)([A-Za-z0-9.-]++)(?!{ELLIPSIS})"

_REPOST_PREFIX_PATTERN = rf"^{REPOST_PREFIX}([A-Za-z0-9_]+): "
_WORD_PATTERN = r"[\p{L}\p{M}]{3,}"
_TERM_PATTERN = rf"\p{{L}}[{TAG_CHARACTERS}]{{2,}}"


def tags(text: Column | str) -> Column:
    """Extract the distinct tags from the text, lowercased and without "#".

    A tag is a sequence of letters, combining marks, numbers and underscores after a "#" that starts a word, so
    neither "novo#gripe" nor the HTML entity "&#39;" matches. Accents are preserved.
    """
    return _extract_tags(text, _TAG_PATTERN)


def extract_watched_tags(text: Column | str, keywords: Sequence[str]) -> Column:
    """Extract the distinct tags that match one of `keywords`, which must be lowercase."""
    keyword_pattern = "|".join(map(re.escape, keywords))
    return _extract_tags(
        text, rf"{_TAG_PREFIX_PATTERN}({keyword_pattern})(?![{TAG_CHARACTERS}])"
    )


def _extract_tags(text: Column | str, pattern: str) -> Column:
    # No tag can precede the first "#", so lowercasing and matching start one character before it.
    search_text = substr(text, greatest(instr(text, "#") - 1, lit(1)))
    return array_distinct(regexp_extract_all(lower(search_text), lit(pattern), 1))


def normalize_tag(tag: Column | str) -> Column:
    """Strip underscores and Portuguese accents, precomposed or combining, from a lowercase tag."""
    return translate(
        regexp_replace(tag, r"[\p{M}_]", ""), "áàâãçéêíóôõúü", "aaaaceeiooouu"
    )


def tokens(text: Column | str) -> Column:
    """Tokenize the lowercased text into maximal runs of tag characters, whether or not they follow a "#"."""
    return regexp_extract_all(lower(text), lit(f"[{TAG_CHARACTERS}]+"), 0)


def mentions(text: Column | str) -> Column:
    """Extract the lowercased account names after an "@" that starts a word. Email addresses are ignored."""
    return transform(regexp_extract_all(text, lit(_MENTION_PATTERN), 1), lower)


def repost_source(text: Column | str) -> Column:
    """Extract the lowercased account name from an "RT @name: " prefix, or return null if there is none."""
    return lower(get(regexp_extract_all(text, lit(_REPOST_PREFIX_PATTERN), 1), 0))


def repost_quote(text: Column | str) -> Column:
    """Strip the "RT @name: " prefix, if present."""
    return regexp_replace(text, _REPOST_PREFIX_PATTERN, "")


def is_repost(text: Column | str) -> Column:
    """Return whether the text starts with "RT @name: "."""
    return startswith(text, lit(REPOST_PREFIX)) & regexp_like(
        text, lit(_REPOST_PREFIX_PATTERN)
    )


def link_hosts(text: Column | str) -> Column:
    """Extract the distinct URL hosts, lowercased and without "www.". Truncated hosts are skipped."""
    hosts = transform(
        regexp_extract_all(text, lit(_HOST_PATTERN), 1),
        lambda host: regexp_replace(rtrim(lower(host), lit(".")), r"^www\.", ""),
    )
    return array_except(hosts, lit([""]))


def words(text: Column | str) -> Column:
    """Extract the distinct lowercased words of at least three letters, excluding tags, mentions and links."""
    return array_except(
        _extract_matches_excluding(text, _WORD_PATTERN, marker="[#@]|://"), lit([""])
    )


def extract_terms(text: Column | str) -> Column:
    """Extract words and tags in order, keeping the "#" on tags. Terms may contain digits."""
    return array_remove(
        _extract_matches_excluding(
            text, f"{_TAG_PATTERN}|{_TERM_PATTERN}", marker="@|://"
        ),
        "",
    )


def _extract_matches_excluding(text: Column | str, pattern: str, marker: str) -> Column:
    """Extract matches from the lowercased text. A whitespace-delimited token containing `marker` yields ""."""
    exclusion_pattern = rf"(?:\A|\s)\S*?(?:{marker})\S*"
    return regexp_extract_all(
        lower(text), lit(rf"(?U){exclusion_pattern}|({pattern})"), 1
    )


def place(location: Column | str) -> Column:
    """Extract the town from a free-text location: the part before the first comma, trimmed and lowercased."""
    return lower(trim(substring_index(location, ",", 1)))


def fingerprint(text: Column | str) -> Column:
    """Return the 32-byte SHA-256 digest, to shuffle instead of the full text when only equality matters."""
    return unhex(sha2(text, 256))
