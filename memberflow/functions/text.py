"""Text rules of the site, as Spark column expressions.

The site trims with the JavaScript notion of white space, which is wider
than Spark's ``trim`` (spaces only), so trimming names its characters.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JavaScript white space and line terminators: tab, LF, VT, FF, CR, space,
# no-break space, ogham mark, en quad .. hair space, line and paragraph
# separators, narrow no-break space, medium math space, ideographic space, BOM.
WS_CHARS = (r"\t\n\x0B\f\r \x{00A0}\x{1680}\x{2000}-\x{200A}"
            r"\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}\x{FEFF}")
WS_CLASS = "[" + WS_CHARS + "]"
_WS = ("\t\n\x0b\x0c\r \xa0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000\ufeff")

# Email shape: text, '@', text, '.', text; no white space and no second '@'.
EMAIL_SHAPE = r"\A[^@" + WS_CHARS + r"]+@[^@" + WS_CHARS + r"]+\.[^@" + WS_CHARS + r"]+\z"


def col_(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def js_trim(c) -> Column:
    """Trim JavaScript white space at both ends; null stays null."""
    return F.btrim(col_(c), F.lit(_WS))


def clean_text(c, max_len: int | None = None) -> Column:
    """Null to '', trim, then cut to ``max_len`` code points."""
    out = js_trim(F.coalesce(col_(c), F.lit("")))
    if max_len is not None:
        out = F.substring(out, 1, max_len)
    return out


def norm_email(c) -> Column:
    """Email key used by account checks: null to '', trim, lower-case."""
    return F.lower(js_trim(F.coalesce(col_(c), F.lit(""))))


def digits(c) -> Column:
    """The ASCII digits of a value, in order; null stays null."""
    return F.regexp_replace(col_(c), "[^0-9]", "")


def email_ok(c) -> Column:
    """True when the value has the site's email shape."""
    return F.coalesce(col_(c).rlike(EMAIL_SHAPE), F.lit(False))


def lang_code(c) -> Column:
    """'en' when the value equals 'en' ignoring case, else 'es'."""
    return F.when(F.lower(col_(c)) == "en", F.lit("en")).otherwise(F.lit("es"))


def blank_to_null(c) -> Column:
    c = col_(c)
    return F.when(c == "", F.lit(None).cast("string")).otherwise(c)


def like_term(term_col) -> Column:
    """LIKE pattern '%term%' from an already trimmed, lower-cased term.

    '%' and '_' stay wildcards and a backslash makes the next character
    literal. Spark's LIKE rejects a backslash before an ordinary character
    and a trailing backslash, so those become the plain character and an
    escaped backslash.
    """
    t = col_(term_col)
    t = F.regexp_replace(t, r"(?<!\\)((?:\\\\)*)\\([^%_\\])", "$1$2")
    t = F.regexp_replace(t, r"(?<!\\)((?:\\\\)*)\\\z", r"$1\\\\")
    return F.concat(F.lit("%"), t, F.lit("%"))
