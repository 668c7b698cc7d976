"""Text normalisation, phrase matching and tokenising.

Character classes are spelled out rather than written as ``\\s`` or ``\\w``:
Java's and RE2's shorthand classes differ, and these expressions must mean
the same thing in Spark and in the SQL used to check it.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode White_Space characters, as a regex class body.
WHITE_SPACE = (
    r"\t\n\x{0B}\f\r \x{85}\x{A0}\x{1680}\x{2000}-\x{200A}"
    r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}"
)
# Unicode word characters (letters, marks, decimal digits, connectors), as a class body.
WORD = r"\p{L}\p{M}\p{Nd}\p{Pc}"

TOKEN_PATTERN = f"[{WORD}][{WORD}']*"
MENTION_PATTERN = r"(?<![\p{L}\p{Nd}_])@([A-Za-z0-9_]+)"

# Stop words dropped from post word counts: a common English list plus link
# and entity fragments (https, t, co, amp).
STOP_WORDS = (
    "the of and to in a is for on that with we it this at be are our from by "
    "as have will not you all https t co amp"
).split()

# Phrases watched by the post monitor.
WATCHED_PHRASES = (
    "electric vehicles",
    "electric vehicle",
    "electric car",
    "range anxiety",
    "charge point",
    "EV charging",
)


def trim_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space (``trim`` only removes spaces)."""
    return F.regexp_replace(_col(c), f"^[{WHITE_SPACE}]+|[{WHITE_SPACE}]+$", "")


def strip_ws(c: Column | str) -> Column:
    """Remove every Unicode white-space character."""
    return F.regexp_replace(_col(c), f"[{WHITE_SPACE}]+", "")


def normalize_postcode(c: Column | str) -> Column:
    """Matching key of a postcode: outer white space trimmed, spaces removed, lower case.

    No validation happens here: ``'N/A'`` normalises to ``'n/a'``. Inner tabs
    or non-breaking spaces are kept, so such postcodes match nothing.
    """
    return F.lower(F.replace(trim_ws(c), F.lit(" "), F.lit("")))


def is_blank_handle(c: Column | str) -> Column:
    """True for a null handle or one that is empty once trailing blanks are ignored."""
    c = _col(c)
    return c.isNull() | (F.rtrim(c) == "")


def compact_handle(c: Column | str) -> Column:
    """Handle as published to the warehouse: every U+0020 space removed."""
    return F.replace(_col(c), F.lit(" "), F.lit(""))


def canonical_handle(c: Column | str) -> Column:
    """Handle for comparing across contacts: all white space and one leading '@' removed, lower case."""
    return F.lower(F.regexp_replace(strip_ws(c), "^@", ""))


def unescape_amp(c: Column | str) -> Column:
    """Replace ``&amp;`` with ``&`` in one left-to-right pass; no other entity is touched."""
    return F.replace(_col(c), F.lit("&amp;"), F.lit("&"))


def phrase_pattern(phrases: Sequence[str]) -> str:
    """Regex matching any phrase as a whole, on lower-cased text.

    A phrase matches when no letter, digit or underscore touches it on either side, so
    ``electric car`` matches ``Electric Car!`` but not ``electric cars``.
    """
    alternatives = "|".join(re.escape(p.lower()) for p in phrases)
    return rf"(^|[^\p{{L}}\p{{Nd}}_])({alternatives})($|[^\p{{L}}\p{{Nd}}_])"


def phrases_cut_out(text: Column, phrases: Sequence[str], mark: str) -> Column:
    """Lower-cased ``text`` with each whole phrase replaced by ``mark``, along with any word that it is part of."""
    alternatives = "|".join(re.escape(p.lower()) for p in sorted(phrases, key=len, reverse=True))
    word = f"[{WORD}']*"
    whole = rf"{word}(?<![\p{{L}}\p{{Nd}}_])({alternatives})(?![\p{{L}}\p{{Nd}}_]){word}"
    return F.regexp_replace(F.replace(F.lower(text), F.lit(mark), F.lit(" ")), whole, f" {mark} ")


def _contains_any(lowered: Column, phrases: Sequence[str]) -> Column:
    test = None
    for p in phrases:
        hit = lowered.contains(p.lower())
        test = hit if test is None else test | hit
    return test


def mentions_phrase(text: Column | str, phrases: Sequence[str]) -> Column:
    """True when ``text`` contains any of ``phrases`` as a whole phrase, ignoring case.

    A plain substring test runs first and the word-boundary regex only on
    texts that pass it, which is most of the saving on texts that mention
    no phrase at all.
    """
    lowered = F.lower(_col(text))
    return _contains_any(lowered, phrases) & lowered.rlike(phrase_pattern(phrases))


def matched_phrases(text: Column | str, phrases: Sequence[str]) -> Column:
    """Array of the phrases (as spelled in ``phrases``) that ``text`` mentions."""
    lowered = F.lower(_col(text))
    none = F.array().cast("array<string>")
    hits = [
        F.when(lowered.contains(p.lower()) & lowered.rlike(phrase_pattern([p])), F.array(F.lit(p))).otherwise(none)
        for p in phrases
    ]
    return F.concat(*hits)


def tokens(text: Column | str) -> Column:
    """Lower-cased word tokens: a word character followed by word characters or apostrophes."""
    return F.regexp_extract_all(F.lower(_col(text)), F.lit(TOKEN_PATTERN), 0)


def content_tokens(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Tokens of ``text`` without stop words, in order and with repeats."""
    stop = F.array(*[F.lit(w) for w in stop_words])
    return F.filter(tokens(text), lambda t: ~F.array_contains(stop, t))


def content_token_set(text: Column | str, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Distinct tokens of ``text`` without stop words (no lambda, so it compiles with the stage)."""
    return F.array_except(tokens(text), F.array(*[F.lit(w) for w in stop_words]))


def is_content_token(term: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """True for a token that is not a stop word."""
    return ~term.isin(*stop_words)


def mentions(text: Column | str) -> Column:
    """Lower-cased handles mentioned as ``@handle`` (ASCII letters, digits, underscore)."""
    return F.transform(
        F.regexp_extract_all(_col(text), F.lit(MENTION_PATTERN), 1), lambda m: F.lower(m)
    )


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
