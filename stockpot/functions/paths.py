"""File name helpers and the join keys that match image files to recipes."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from stockpot.functions.text import SPACE_CHAR_CLASS, WORD_CHAR_CLASS, fold

# Image file extensions, in lookup order.
IMAGE_EXTENSIONS = (".jpg", ".jpeg", ".png")

_IMAGE_EXTENSION_PATTERN = rf"(?i:{'|'.join(map(re.escape, IMAGE_EXTENSIONS))})\z"


def file_name(path: Column | str) -> Column:
    """Return the part of the path after the last slash."""
    return F.substring_index(path, "/", -1)


def file_stem(path: Column | str) -> Column:
    """Return the file name without its last extension. Leading dots do not start an extension."""
    return F.regexp_replace(file_name(path), r"(?s)\A(\.*+[^.].*)\.[^.]*\z", "$1")


def has_image_extension(path: Column | str) -> Column:
    """Check whether the path ends with an image extension, ignoring case."""
    return F.rlike(path, F.lit(_IMAGE_EXTENSION_PATTERN))


def image_key(name: Column | str) -> Column:
    """Normalize an image name into a join key that ignores case, surrounding whitespace, punctuation and extension."""
    normalized = F.regexp_replace(
        fold(name),
        f"{_IMAGE_EXTENSION_PATTERN}|[^{WORD_CHAR_CLASS}{SPACE_CHAR_CLASS}-]",
        "",
    )
    return F.replace(normalized, F.lit(" "), F.lit("_"))
