"""Text expressions for HTML cells, catalog ids and magnitude strings."""

from __future__ import annotations

from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code points of all named character references of HTML that stand for one
# character. A no-break space only separates words here, so it reads as a space.
NAMED_REFERENCES = {name[:-1]: ord(char) for name, char in html5.items()
                    if name.endswith(";") and len(char) == 1} | {"nbsp": 32}

_REFERENCE = r"^(#[0-9]{1,7}|#[xX][0-9a-fA-F]{1,6}|[A-Za-z][A-Za-z0-9]*);"

# White space of HTML text, including the no-break space.
SPACE_CLASS = "[\\s\\u00A0\\u2007\\u202F]"


def strip_tags(html: Column) -> Column:
    return F.regexp_replace(html, r"<[^>]*>", "")


def _named_codes() -> Column:
    text = ",".join(f"{name}={code}" for name, code in NAMED_REFERENCES.items())
    return F.str_to_map(F.lit(text), F.lit(","), F.lit("="))


def decode_entities(text: Column) -> Column:
    """Decode named and numeric character references in one pass, so none is decoded twice.

    Unknown names and numbers outside Unicode stay as they are written.
    """
    def decode(piece: Column) -> Column:
        name = F.regexp_extract(piece, _REFERENCE, 1)
        code = (F.when(F.regexp_like(name, F.lit("^#[xX]")),
                       F.conv(F.substr(name, F.lit(3)), 16, 10))
                .when(F.startswith(name, F.lit("#")), F.substr(name, F.lit(2)))
                .otherwise(F.try_element_at(_named_codes(), name))).try_cast("int")
        valid = code.between(1, 0xD7FF) | code.between(0xE000, 0x10FFFF)
        char = F.decode(F.unhex(F.lpad(F.hex(F.when(valid, code)), 8, "0")), "UTF-32")
        rest = F.substr(piece, F.length(name) + 2)
        return F.when(valid, F.concat(char, rest)).otherwise(F.concat(F.lit("&"), piece))

    pieces = F.split(text, "&")
    later = F.slice(pieces, 2, F.greatest(F.size(pieces) - 1, F.lit(0)))
    return F.concat(F.get(pieces, 0), F.array_join(F.transform(later, decode), ""))


def trim_space(text: Column) -> Column:
    """Trim white space, including no-break space, at both ends."""
    return F.regexp_replace(text, rf"^{SPACE_CLASS}+|{SPACE_CLASS}+$", "")


def cell_text(html: Column) -> Column:
    """Visible text of a table cell: tags removed, entities decoded, trimmed.

    Most cells hold plain text, so tag stripping and entity decoding only
    run on cells that contain ``<`` or ``&``.
    """
    untagged = F.when(F.contains(html, F.lit("<")), strip_tags(html)).otherwise(html)
    decoded = F.when(F.contains(untagged, F.lit("&")), decode_entities(untagged)) \
        .otherwise(untagged)
    return trim_space(decoded)


def event_id_from_time(text: Column) -> Column:
    """Catalog id: the time text with every character but letters, digits and _ removed."""
    return F.regexp_replace(text, r"[^\p{L}\p{Nd}_]", "")


def magnitude_tokens(text: Column) -> Column:
    """``"2.31 Md"`` split on runs of white space into its tokens."""
    return F.split(trim_space(text), rf"{SPACE_CLASS}+")
