"""Column expressions for HTML-ish OCR markup: entities, tags and boxes."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from corpusflow.functions.columns import let

# Named HTML entities decoded to their character in layout markup; any other
# named entity is still one character, the Unicode replacement character.
NAMED_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": "\u00a0"}
# Named entities decoded in word-level hOCR text; others are left as written.
HOCR_ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"'}
UNKNOWN_ENTITY = "\ufffd"

ENTITY_RE = r"&(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);"
# Markup pieces in order: a tag, an entity, or a run of text containing neither. The possessive '++'
# matches a run in a loop; a greedy '+' would recurse once per character and overflow on long text.
MARKUP_PIECE_RE = (
    r"<[^>]*>|" + ENTITY_RE + r"|(?:[^<&]|&(?!(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);)|<(?![^>]*>))++"
)
TEXT_PIECE_RE = ENTITY_RE + r"|(?:[^&]|&(?!(?:#[0-9]+|#[xX][0-9A-Fa-f]+|[A-Za-z][A-Za-z0-9]*);))++"


def is_entity(piece: Column) -> Column:
    return piece.rlike("^" + ENTITY_RE + "$")


def decode_entity(piece: Column, named: dict[str, str] | None = None, unknown: str | None = UNKNOWN_ENTITY) -> Column:
    """The character an entity stands for; any other piece unchanged.

    ``named`` maps entity names to characters (default ``NAMED_ENTITIES``).
    A named entity not in it becomes ``unknown``, or stays as written when
    ``unknown`` is None.
    """
    names = NAMED_ENTITIES if named is None else named
    dec = F.regexp_extract(piece, r"^&#([0-9]+);$", 1)
    hexa = F.regexp_extract(piece, r"^&#[xX]([0-9A-Fa-f]+);$", 1)
    name = F.regexp_extract(piece, r"^&([A-Za-z][A-Za-z0-9]*);$", 1)
    cp = (
        F.when(dec != "", dec.try_cast("bigint"))
        .when(hexa != "", F.conv(hexa, 16, 10).try_cast("bigint"))
    )
    valid = cp.between(1, 0x10FFFF) & ~cp.between(0xD800, 0xDFFF)
    from_cp = F.decode(F.unhex(F.format_string("%08X", cp)), "UTF-32")
    looked_up = F.element_at(F.create_map(*[F.lit(x) for kv in names.items() for x in kv]), name)
    fallback = piece if unknown is None else F.lit(unknown)
    return (
        F.when(cp.isNotNull(), F.when(valid, from_cp).otherwise(fallback))
        .when(name != "", F.coalesce(looked_up, fallback))
        .otherwise(piece)
    )


def decode_entities(text: Column, named: dict[str, str] | None = None, unknown: str | None = UNKNOWN_ENTITY) -> Column:
    """Text with every entity replaced by its character (see ``decode_entity``)."""
    pieces = F.regexp_extract_all(text, F.lit(TEXT_PIECE_RE), 0)
    decoded = F.transform(pieces, lambda p: decode_entity(p, named, unknown))
    return F.when(text.contains("&"), F.array_join(decoded, "")).otherwise(text)


def strip_tags(markup: Column) -> Column:
    return F.regexp_replace(markup, r"<[^>]*>", "")


def box(x0: Column, y0: Column, x1: Column, y1: Column) -> Column:
    return F.struct(x0.alias("x0"), y0.alias("y0"), x1.alias("x1"), y1.alias("y1"))


def int_quads(numbers: Column) -> Column:
    """Boxes from a flat integer array read in consecutive groups of four; a short tail is dropped."""

    def quads(nums: Column) -> Column:
        n = F.floor(F.size(nums) / 4).cast("int")
        return F.when(
            n > 0,
            F.transform(
                F.sequence(F.lit(0), n - 1),
                lambda k: box(F.get(nums, k * 4), F.get(nums, k * 4 + 1), F.get(nums, k * 4 + 2), F.get(nums, k * 4 + 3)),
            ),
        ).otherwise(F.array().cast("array<struct<x0:int,y0:int,x1:int,y1:int>>"))

    return let(numbers, quads)
