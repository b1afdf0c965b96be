"""Column expressions for text handling.

Everything here is a built-in Spark SQL expression, so it runs inside
whole-stage code generation with no Python in the task.

Whitespace follows the Unicode notion used by ``str.split()`` and
``str.strip()`` in Python: ASCII controls 9-13 and 28-31, space, NEL,
no-break space and the Unicode space separators.  The same class is
written with ``\\x{...}`` escapes, which Java regexes and RE2 both read.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters Python treats as whitespace (str.isspace).
WHITESPACE_CLASS = (
    "[\\t\\n\\x{0B}\\f\\r\\x{1C}-\\x{1F} \\x{85}\\x{A0}\\x{1680}"
    "\\x{2000}-\\x{200A}\\x{2028}\\x{2029}\\x{202F}\\x{205F}\\x{3000}]"
)
# The same characters as a plain string, for trimming the ends.
WHITESPACE_CHARS = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "\u2028\u2029\u202f\u205f\u3000"
)
NON_LETTER = "[^\\p{L}]"
NON_LETTER_OR_WHITESPACE = "[^\\p{L}" + WHITESPACE_CLASS[1:]


def col_of(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace (touches only the ends)."""
    return F.btrim(col_of(c), F.lit(WHITESPACE_CHARS))


def split_ws(c: Column | str) -> Column:
    """Maximal runs of non-whitespace, in order; NULL or blank gives [].

    Splitting on whitespace runs leaves at most a leading and a trailing
    empty string, which ``array_remove`` drops; this is several times
    faster than extracting the runs with ``regexp_extract_all``.
    """
    parts = F.array_remove(F.split(col_of(c), WHITESPACE_CLASS + "+"), "")
    return F.coalesce(parts, F.array().cast("array<string>"))


def capitalize(c: Column | str) -> Column:
    """First character upper-cased and the rest lower-cased."""
    c = col_of(c)
    return F.concat(F.upper(F.substr(c, F.lit(1), F.lit(1))), F.lower(F.substr(c, F.lit(2))))


def normalize_token(c: Column) -> Column:
    """Lower-case a token and drop every character that is not a letter."""
    return F.regexp_replace(F.lower(c), NON_LETTER, "")


def normalized_words(c: Column | str) -> Column:
    """The whitespace tokens of a text, each lower-cased and reduced to its letters, empties dropped.

    Equal to splitting first and normalising each token, but done on the
    whole text at once: lower-casing never creates or removes whitespace,
    and removing every character that is neither a letter nor whitespace
    leaves the token boundaries in place, while a token with no letters
    disappears into a longer whitespace run.  No per-element lambda runs.
    """
    letters = F.regexp_replace(F.lower(col_of(c)), NON_LETTER_OR_WHITESPACE, "")
    return split_ws(letters)


def replace_controls(c: Column | str) -> Column:
    """Each LF, CR and tab becomes one space (three replacements are faster than one ``translate``)."""
    text = col_of(c)
    for control in "\n\r\t":
        text = F.replace(text, F.lit(control), F.lit(" "))
    return text


def suffix_pattern(suffixes: tuple[str, ...], min_stem: int) -> str:
    """Regex whose group 1 is the word minus its longest removable suffix.

    A lazy prefix of at least ``min_stem`` characters followed by one of
    the suffixes at the end: the shortest prefix that works is tried
    first, so the longest removable suffix wins.
    """
    alternatives = "|".join(suffixes)
    return f"(?s)^(.{{{min_stem},}}?)(?:{alternatives})$"


def stem(c: Column | str, suffixes: tuple[str, ...], min_stem: int) -> Column:
    """Lower-case, then remove at most one suffix leaving ``min_stem`` characters."""
    return F.regexp_replace(F.lower(col_of(c)), suffix_pattern(suffixes, min_stem), "$1")
