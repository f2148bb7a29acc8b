"""Text cleaning and tokenising expressions.

All patterns are Java regular expressions evaluated inside Spark's generated
code; there is no Python in the hot path.  Java's ``\\s`` and ``\\w`` are
ASCII-only, so the classes below spell out the Unicode sets.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points the cleaner deletes: zero-width joiner, watch, eject symbol,
# fast-forward, and everything from the circled M (U+24C2) upward.
EMOJI = "[\\x{200D}\\x{231A}\\x{23CF}\\x{23E9}\\x{24C2}-\\x{10FFFF}]+"

# Unicode white space, as Python's str.split() sees it.
WHITESPACE = (
    "\\x{09}-\\x{0D}\\x{1C}-\\x{20}\\x{85}\\x{A0}\\x{1680}\\x{2000}-\\x{200A}"
    "\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}"
)
NON_SPACE = f"[^{WHITESPACE}]"
SPACE_RUN = f"[{WHITESPACE}]+"

# A word character: any Unicode letter, number or the underscore.
WORD_CHAR = "[\\p{L}\\p{N}_]"

# Acute vowels and their plain forms; the cleaner folds only these ten.
ACUTE = "áéíóúÁÉÍÓÚ"
PLAIN = "aeiouAEIOU"


def strip_emoji(c: Column) -> Column:
    """Delete emoji and every code point from U+24C2 up (which includes CJK and Hangul)."""
    return F.regexp_replace(c, EMOJI, "")


def mask_links(c: Column) -> Column:
    """Replace ``http`` then ``www`` followed by non-space characters with ``LINK``.

    Case-sensitive and without word boundaries, as the loaders always did."""
    c = F.regexp_replace(c, f"http{NON_SPACE}+", "LINK")
    return F.regexp_replace(c, f"www{NON_SPACE}+", "LINK")


def flatten_newlines(c: Column) -> Column:
    """Turn each line feed into a space; carriage returns stay."""
    return F.translate(c, "\n", " ")


def fold_accents(c: Column) -> Column:
    """Fold the acute vowels only; ñ, ü and grave accents stay."""
    return F.translate(c, ACUTE, PLAIN)


def clean_text(c: Column) -> Column:
    """The load-time text cleaning: emoji, links, newlines, accents, in that order."""
    return fold_accents(flatten_newlines(mask_links(strip_emoji(c))))


def trim_space(c: Column) -> Column:
    """Remove leading and trailing Unicode white space (``F.trim`` only strips U+0020)."""
    return F.regexp_replace(c, f"^{SPACE_RUN}|{SPACE_RUN}$", "")


def terms(c: Column) -> Column:
    """Bag-of-words terms: lower-cased maximal runs of two or more word characters."""
    return F.regexp_extract_all(F.lower(c), F.lit(f"{WORD_CHAR}{{2,}}"), 0)


def normalize_for_cloud(c: Column) -> Column:
    """Lower-case and turn every ``link`` substring into ``url`` (so ``linkedin`` -> ``urledin``)."""
    return F.replace(F.lower(c), F.lit("link"), F.lit("url"))


def split_space(c: Column) -> Column:
    """Split on runs of Unicode white space, dropping empty tokens."""
    return F.filter(F.split(c, SPACE_RUN), lambda t: t != "")


def cloud_words(token: Column) -> Column:
    """Word-cloud words of one token: a word character followed by word characters or apostrophes."""
    return F.regexp_extract_all(token, F.lit(f"{WORD_CHAR}[\\p{{L}}\\p{{N}}_']*"), 0)
