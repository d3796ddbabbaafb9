"""Text rules of the export: code cuts, initials, normalised keys, URL decoding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters treated as surrounding blanks: space, tab, carriage return, line feed.
BLANKS = " \t\r\n"


def first_chars(text: Column, n: int) -> Column:
    """The first ``n`` characters (code points) of ``text``; NULL stays NULL."""
    return F.substring(text, 1, n)


def initials(first_name: Column, last_name: Column) -> Column:
    """First character of each name, case unchanged; NULL if either name is NULL.

    An empty name contributes no character, but the result is still a value.
    """
    return F.concat(first_chars(first_name, 1), first_chars(last_name, 1))


def strip_blanks(text: Column) -> Column:
    """Remove leading and trailing spaces, tabs and line breaks."""
    return F.btrim(text, F.lit(BLANKS))


def email_key(email: Column) -> Column:
    """Email without surrounding blanks, lower-cased; NULL when nothing remains."""
    norm = F.lower(strip_blanks(email))
    return F.when(norm != "", norm)


def phone_key(phone: Column, min_digits: int = 7) -> Column:
    """The digits of a phone number, or NULL when fewer than ``min_digits`` remain."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def form_url_decode(text: Column) -> Column:
    """Decode a form-URL-encoded value.

    ``+`` is a blank, ``%XX`` is one byte, byte runs decode as UTF-8 with
    U+FFFD for invalid sequences, and a ``%`` not followed by two hex digits is
    kept as it is (it is escaped to ``%25`` first so the decoder accepts it).
    """
    guarded = F.regexp_replace(text, "%(?![0-9A-Fa-f]{2})", "%25")
    return F.url_decode(guarded)


def first_line(text: Column) -> Column:
    """Text up to its first line feed, or the whole text when it has none."""
    return F.substring_index(text, "\n", 1)


def fill_template(template: str, **values: Column) -> Column:
    """Fill the ``{name}`` placeholders of ``template`` with columns; NULL if any value is NULL."""
    parts = []
    rest = template
    while "{" in rest:
        head, _, tail = rest.partition("{")
        name, _, rest = tail.partition("}")
        parts += [F.lit(head), values[name]]
    parts.append(F.lit(rest))
    return F.concat(*parts)
