"""Text expressions: whitespace stripping, title casing, integer parsing and hashing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    concat_ws,
    initcap,
    lit,
    md5,
    nullif,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    sha2,
    substring,
    substring_index,
    transform,
    unhex,
    when,
)

# Unicode White_Space plus the separators U+001C to U+001F, matching Python's ``str.strip``.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

_CASED = r"\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}"
# A sigma does not take its word-final form if only marks or apostrophes separate it from the next letter.
_INNER_SIGMA = r"Σ(?=[\p{Mn}\p{Me}\p{Cf}\p{Lm}\p{Sk}'‘’.:·]+[" + _CASED + "])"


def strip(text: Column | str) -> Column:
    """Remove all leading and trailing Unicode whitespace; ``trim`` removes only spaces."""
    return btrim(text, lit(WHITESPACE))


def strip_to_null(text: Column | str) -> Column:
    """Strip whitespace, returning null if the result is empty."""
    return nullif(strip(text), lit(""))


def title_case(text: Column | str) -> Column:
    """Capitalise every run of cased letters; ``initcap`` starts a word only after a space."""
    runs = regexp_extract_all(
        regexp_replace(text, _INNER_SIGMA, "σ"), lit(f"[{_CASED}]+|[^{_CASED}]+"), 0
    )
    return array_join(transform(runs, lambda run: initcap(run)), "")


def parse_unsigned_int(text: Column, max_digits: int = 18) -> Column:
    """Parse a string of 1 to ``max_digits`` ASCII digits as a bigint; return null for any other input."""
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast("bigint"))


def url_key(url: Column | str) -> Column:
    """Parse a URL's last path segment as an integer, ignoring trailing slashes; return null if it is not numeric."""
    return parse_unsigned_int(substring_index(rtrim(url, lit("/")), "/", -1))


def fingerprint(text: Column | str) -> Column:
    """Return a 128-bit hash of the full text, for comparing long texts without shuffling them."""
    return substring(unhex(sha2(text, 256)), 1, 16)


def deterministic_id(namespace: str, *parts: Column | str) -> Column:
    """Derive a 32-digit hex id from ``namespace`` and ``parts``, so that reruns produce the same id."""
    return md5(concat_ws("\x1f", lit(namespace), *parts))
