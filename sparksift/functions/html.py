"""Extract plain text from HTML."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from sparksift.functions.columns import ColumnLike, as_column, let
from sparksift.functions.normalizers import squeeze_spaces
from sparksift.functions.patterns import replace_matches

# Named entities that are decoded by default.
ENTITIES = {
    "amp": "&",
    "lt": "<",
    "gt": ">",
    "quot": '"',
    "apos": "'",
    "copy": "©",
    "middot": "·",
    "nbsp": " ",
}
# Inline tags, which do not act as word boundaries.
INLINE_TAGS = ("a", "b", "i", "em", "strong", "span")

_TAG_NAME_END = r"(?![^\s/>])"
_MARKUP = (
    r"(?is)<(?:!--.*?(?:-->|\z)"
    rf"|(script|style){_TAG_NAME_END}.*?(?:</\1{_TAG_NAME_END}[^>]*+>?|\z)"
    r"|[a-z/!][^>]*+>?)"
)
_ZERO_WIDTH_MARKUP = rf"(?i)\A<(?:!--|(?:script|style){_TAG_NAME_END}|/?(?:{'|'.join(INLINE_TAGS)}){_TAG_NAME_END}[^>]*+>)"
_UNCLOSED_ELEMENT = rf"(?is)<(?:!--|(?:script|style){_TAG_NAME_END}).*"
_ENTITY = r"&(?:[A-Za-z][A-Za-z0-9]*|#\d+|#[xX]\p{XDigit}+);"


def strip_html(html: ColumnLike, entities: Mapping[str, str] = ENTITIES) -> Column:
    """Remove comments, scripts, styles and tags, then decode entities once and collapse whitespace."""
    text = replace_matches(as_column(html), _MARKUP, _markup_replacement)
    entity_map = F.create_map(
        *(
            F.lit(part)
            for name, value in entities.items()
            for part in (f"&{name};", value)
        )
    )

    def decode_entity(entity: Column) -> Column:
        return F.coalesce(
            F.try_element_at(entity_map, entity),
            let(_code_point(entity), _character),
            entity,
        )

    return squeeze_spaces(replace_matches(text, _ENTITY, decode_entity))


def _markup_replacement(markup: Column) -> Column:
    """Return the replacement text for a markup match.

    A tag with no closing '>' is kept as text. Consuming it in one match avoids rescanning from each '<' it contains.
    """
    return (
        F.when(markup.rlike(_ZERO_WIDTH_MARKUP), "")
        .when(markup.endswith(">"), " ")
        .otherwise(F.regexp_replace(markup, _UNCLOSED_ELEMENT, ""))
    )


def _code_point(entity: Column) -> Column:
    decimal = F.regexp_extract(entity, r"&#0*(\d{1,7});", 1)
    hexadecimal = F.conv(
        F.regexp_extract(entity, r"&#[xX]0*(\p{XDigit}{1,6});", 1), 16, 10
    )
    return F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))


def _character(code: Column) -> Column:
    is_valid = code.between(1, 0x10FFFF) & ~code.between(0xD800, 0xDFFF)
    hex_with_bom = F.concat(F.lit("0000FEFF"), F.lpad(F.hex(code), 8, "0"))
    return F.when(is_valid, F.decode(F.unhex(hex_with_bom), "UTF-32"))
