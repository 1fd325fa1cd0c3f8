"""String column helpers for lines, tags and paths."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

_ASCII_WHITE_SPACE = " \t\n\r\x0b\x0c"
_ESCAPE_CHAR = "~"
_MAX_FOLDER_NAME_LENGTH = 255


def stripped(text: Column) -> Column:
    return F.btrim(text, F.lit(_ASCII_WHITE_SPACE))


def split_and_strip_lines(text: Column) -> Column:
    """Split text into trimmed lines. Blank lines are kept, but a trailing newline does not add one."""
    lines = F.split(text, "\n")
    line_count = F.size(lines) - (text.endswith("\n") | (text == "")).cast("int")
    return F.transform(F.slice(lines, 1, line_count), stripped)


def try_decode_utf8(content: Column) -> Column:
    """Decode bytes as UTF-8, returning null if they are invalid."""
    return F.try_validate_utf8(content.cast("string"))


def to_string_map(values: Mapping[str, Column]) -> Column:
    """Build a map of tags or parameters, casting every value to string."""
    return F.create_map(
        *[
            part
            for name, value in values.items()
            for part in (F.lit(name), value.cast("string"))
        ]
    )


def has_image_extension(path: Column) -> Column:
    return F.substring(path, -5, 5).rlike(r"(?i)\.(jpg|jpeg|png)\z")


def first_segment(path: Column | str) -> Column:
    return F.substring_index(path, "/", 1)


def last_segment(path: Column | str) -> Column:
    return F.substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return everything before the last slash, or an empty string if there is none."""
    return F.regexp_extract(path, "(?s)^(.*)/", 1)


def safe_folder_name(name: Column) -> Column:
    """Return ``name`` if it is a safe path segment, otherwise a hash of it. Prevents path traversal."""
    is_safe = (
        ~name.isin("", ".", "..")
        & ~name.rlike(r"[/\x00]")
        & ~name.startswith(_ESCAPE_CHAR)
        & (F.octet_length(name) <= _MAX_FOLDER_NAME_LENGTH)
    )
    return F.when(is_safe, name).otherwise(
        F.concat(F.lit(_ESCAPE_CHAR), F.sha2(name, 256))
    )
