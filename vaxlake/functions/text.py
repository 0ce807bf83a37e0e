"""Text normalisation expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters with the Unicode White_Space property: tab to carriage return,
# space, next line, no-break space, ogham space mark, en quad to hair space,
# line and paragraph separators, narrow no-break space, medium mathematical
# space and ideographic space. Spark's plain ``trim`` only removes U+0020.
WHITE_SPACE = (
    "\u0009\u000a\u000b\u000c\u000d \u0085  "
    + "".join(chr(c) for c in range(0x2000, 0x200B))
    + "    　"
)

# Characters kept by ``strip_special``: ASCII letters and digits, the Spanish
# accented vowels, n with tilde and u with diaeresis in both cases, and white space.
_SPECIAL = "[^A-Za-z0-9áéíóúñüÁÉÍÓÚÑÜ" + WHITE_SPACE + "]"

# Characters deleted from identifiers before they are sent to the registry:
# colon, double quote and single quote.
ID_JUNK = ":\"'"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing Unicode White_Space; inner spacing is kept."""
    return F.btrim(_col(c), F.lit(WHITE_SPACE))


def norm(c) -> Column:
    """Strip edge white space and upper-case (accents and inner spaces stay)."""
    return F.upper(strip_ws(c))


def strip_special(c) -> Column:
    """Trim first, then delete every character outside the allow-list, then upper-case.

    Because trimming happens before deletion, ``" c.s. ñandú #2 -"`` becomes
    ``"CS ÑANDÚ 2 "`` with the space before the removed dash kept.
    """
    return F.upper(F.regexp_replace(strip_ws(c), _SPECIAL, ""))


def sanitize_id(c) -> Column:
    """Delete colons and both quote characters; no trimming or padding."""
    return F.translate(_col(c), ID_JUNK, "")
