"""Document-id expressions.

Image file names and the two truth exports spell the same document id in
different ways.  Two normalisations exist and both are kept on purpose:

- ``image_id`` removes ``.jpg`` and ``.png`` wherever they occur, in one
  regular-expression pass, with no trimming (``a.png.b`` gives ``a.b``).
- ``clean_id`` strips surrounding white space, then removes every ``.jpg``,
  then every ``.png`` (``a.p.jpgng`` gives ``a``), as the embedding and
  training side of the system does.
"""

from __future__ import annotations

from pyspark.sql import Column, functions as F

# Extensions removed from image file names, as one alternation.
IMAGE_EXTENSION_PATTERN = r"\.jpg|\.png"

# Surrounding white space: every Unicode White_Space character plus the four
# information separators U+001C..U+001F, which Python's str.strip also removes.
_WS = r"[\s\x{1C}-\x{1F}]"
STRIP_PATTERN = rf"(?U)^{_WS}+|{_WS}+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def image_id(name) -> Column:
    """Document id of an image file name: every ``.jpg``/``.png`` removed."""
    return F.regexp_replace(_col(name), IMAGE_EXTENSION_PATTERN, "")


def strip_ws(value) -> Column:
    """Remove leading and trailing white space of any Unicode kind."""
    return F.regexp_replace(_col(value), STRIP_PATTERN, "")


def clean_id(value, strip: bool = True) -> Column:
    """Truth-export id: stripped, then every ``.jpg``, then every ``.png`` removed."""
    c = strip_ws(value) if strip else _col(value)
    c = F.replace(c, F.lit(".jpg"), F.lit(""))
    return F.replace(c, F.lit(".png"), F.lit(""))
