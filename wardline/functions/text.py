"""Text cell cleaning as Spark column expressions.

All of these are built-in JVM expressions, so they run inside whole-stage code generation
(the title-case lambda is interpreted but stays in the JVM); no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardline.schema import MISSING_TOKENS

# The Unicode White_Space characters (the set Java's (?U)\s matches): tab to carriage return,
# space, next line, no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space and ideographic space.
UNICODE_WHITE_SPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# One leading "Mr." or "Dr." in any letter case, with the white space after it.
_TITLE = r"(?iU)^(?:mr|dr)\.\s*"
# Private-use character marking a word start for title case; it never occurs in names.
_WORD_MARK = "\ue000"


def nullify_tokens(cell: Column) -> Column:
    """NULL when the whole raw text is a missing-value token; exact, case-sensitive match."""
    return F.when(~cell.isin(*MISSING_TOKENS), cell)


def strip_text(cell: Column) -> Column:
    """Remove leading and trailing Unicode white space; a blank cell becomes ''.

    `trim` with an explicit character set is code-generated and scans only the two ends.
    """
    return F.trim(cell, F.lit(UNICODE_WHITE_SPACE))


def strip_title(cell: Column) -> Column:
    """Remove one leading Mr./Dr. title; 'Mrs.', 'Dr' without a dot and a second title stay."""
    return F.regexp_replace(cell, _TITLE, "")


def title_case(cell: Column) -> Column:
    """Upper-case the first letter of each run of Unicode letters and lower-case the rest.

    Words break at any non-letter, so "o'bRIEN" gives "O'Brien" and "mary-jane" gives
    "Mary-Jane" (`initcap` alone breaks only at spaces). A private-use mark and a space are
    put before every letter that follows a non-letter other than a space, `initcap`
    capitalises after spaces, and the marks are removed again; all three steps are
    code-generated.
    """
    marked = F.regexp_replace(cell, r"(?<=[^\p{L} ])(?=\p{L})", _WORD_MARK + " ")
    return F.replace(F.initcap(marked), F.lit(_WORD_MARK + " "), F.lit(""))


def person_name(cell: Column) -> Column:
    """Title removal followed by title case, as applied to patient and doctor names."""
    return title_case(strip_title(cell))


def match_key(cell: Column) -> Column:
    """Case- and trailing-space-insensitive form used to match dimension members."""
    return F.rtrim(F.lower(cell))


def normalize_header_name(raw_name: Column) -> Column:
    """Header name as the loader binds it: each space becomes '_', then lower case; no trimming."""
    return F.lower(F.replace(raw_name, F.lit(" "), F.lit("_")))


def non_blank(cell: Column) -> Column:
    """True for a dimension candidate that is neither NULL nor ''."""
    return cell.isNotNull() & (cell != "")
