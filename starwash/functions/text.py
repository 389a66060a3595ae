"""Text standardisation as native Spark column expressions (no Python UDFs).

Every function takes and returns a :class:`pyspark.sql.Column`, so it stays in
whole-stage code generation and can be used in ``select``, ``where`` or joins.
"""

from __future__ import annotations

import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# Placeholder texts that mean "missing" once trimmed and lower-cased.
SENTINELS = ("", "unknown", "nan", "none")
# Categories also treat this word as missing.
CATEGORY_SENTINELS = SENTINELS + ("other",)

# The canonical per-luong unit and the spellings relabelled to it (prices are not converted).
UNIT_TARGET = "VND/Lượng"
UNIT_ALIASES = ("VND/chi", "VND/chỉ", "triệu/lượng", "VND/gram", "VND/Gr", "VND/luong")

# Java regex for whitespace as Python's str.strip() sees it.
_WS = r"[\s\x1c-\x1f]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip_ws(c) -> Column:
    """Remove leading and trailing whitespace (Unicode aware); NULL stays NULL.

    Spark's ``trim`` removes only the space character.
    """
    return F.regexp_replace(_col(c), rf"(?U)^{_WS}+|{_WS}+$", "")


def match_key(c) -> Column:
    """Trimmed, lower-cased comparison key; NULL stays NULL."""
    return F.lower(strip_ws(c))


def sentinel_to_null(c, sentinels=SENTINELS) -> Column:
    """NULL when the trimmed, lower-cased value is a placeholder, else the value unchanged."""
    c = _col(c)
    return F.when(~match_key(c).isin(list(sentinels)), c)


_HANGUL = range(0xAC00, 0xD7A4)


@lru_cache(maxsize=None)
def _fold_table() -> tuple[str, str, dict[str, str]]:
    """What NFD followed by deleting combining marks gives, from the Unicode database.

    Two aligned strings for the characters that become one character, and a mapping
    for those that become several. Hangul syllables follow a rule and are left out.
    """
    src, dst, longer = [], [], {}
    for cp in range(0x80, 0x110000):
        ch = chr(cp)
        if cp in _HANGUL or not unicodedata.decomposition(ch):
            continue
        base = "".join(c for c in unicodedata.normalize("NFD", ch) if unicodedata.category(c) != "Mn")
        if base != ch and len(base) == 1:
            src.append(ch)
            dst.append(base)
        elif base != ch and base:
            longer[ch] = base
    return "".join(src), "".join(dst), longer


def _letters_of_syllable(ch: Column) -> Column:
    """The two or three letters of a Hangul syllable."""
    n = F.ascii(ch) - _HANGUL.start

    def letter(first: int, count: int, at: Column) -> Column:
        return F.substring(F.lit("".join(chr(first + i) for i in range(count))), at.cast("int") + 1, F.lit(1))

    tail = F.when(n % 28 == 0, "").otherwise(letter(0x11A7, 28, n % 28))
    return F.concat(letter(0x1100, 19, F.floor(n / 588)), letter(0x1161, 21, F.floor(n % 588 / 28)), tail)


def fold_accents(c) -> Column:
    """Strip, lower-case, decompose and drop combining marks; NULL gives ''.

    ``đ`` has no canonical decomposition and stays ``đ``.
    """
    src, dst, longer = _fold_table()
    lowered = F.lower(strip_ws(F.coalesce(_col(c), F.lit(""))))
    several = F.create_map(*[F.lit(x) for pair in longer.items() for x in pair])
    spelt_out = F.array_join(F.transform(
        F.regexp_extract_all(lowered, F.lit("(?s)."), F.lit(0)),
        lambda ch: F.when(ch.rlike("[\uac00-\ud7a3]"), _letters_of_syllable(ch)).otherwise(F.coalesce(several[ch], ch))), "")
    plain = F.when(lowered.rlike(f"[\uac00-\ud7a3{''.join(longer)}]"), spelt_out).otherwise(lowered)
    return F.regexp_replace(F.translate(plain, src, dst), r"\p{Mn}+", "")


def token_sort_key(c) -> Column:
    """Order-insensitive token key: non-ASCII-alphanumerics split, lower-cased, sorted.

    ``gold_bar``, ``GOLD-BAR`` and ``bar  gold`` all give ``bar gold``; NULL gives ''.
    """
    spaced = F.lower(F.regexp_replace(F.coalesce(_col(c), F.lit("")), "[^A-Za-z0-9]+", " "))
    tokens = F.filter(F.split(spaced, " "), lambda t: t != "")
    return F.array_join(F.array_sort(tokens), " ")


def title_case(c) -> Column:
    """Upper-case the first letter of every run of letters and lower-case the rest.

    Unlike ``initcap``, a letter after a digit starts a new run: ``18k gold``
    gives ``18K Gold``.
    """
    runs = F.regexp_extract_all(_col(c), F.lit(r"(\p{L}+|\P{L}+)"), 1)
    titled = F.transform(
        runs,
        lambda r: F.when(
            r.rlike(r"^\p{L}"),
            F.concat(F.upper(F.substring(r, 1, 1)), F.lower(F.substring(r, 2, 1 << 30))),
        ).otherwise(r),
    )
    return F.array_join(titled, "")


def normalize_percent(c) -> Column:
    """Free-text percentage to ``dd.dd%``; NULL unless it reads as 0 < v <= 100.

    ``%`` and spaces are dropped, ``,`` becomes ``.``, and the first run of digits
    and dots must be a decimal number: ``99,99`` gives ``99.99%``, ``24K`` gives
    ``24.00%``, ``999.0`` and ``99.9.9`` give NULL.
    """
    cleaned = F.translate(_col(c), ",% ", ".")
    number = F.regexp_extract(cleaned, r"[0-9.]+", 0)
    value = number.try_cast("double")
    return F.when((value > 0) & (value <= 100), F.format_string("%.2f%%", value))


def normalize_brand(c) -> Column:
    """Upper-case, drop every ``.`` and every ``VÀNG ``, then trim; NULL stays NULL."""
    upper = F.upper(_col(c))
    return strip_ws(F.replace(F.replace(upper, F.lit("."), F.lit("")), F.lit("VÀNG "), F.lit("")))


def normalize_unit(c, aliases=UNIT_ALIASES, target=UNIT_TARGET) -> Column:
    """Relabel exact alias spellings to the target unit; everything else unchanged."""
    c = _col(c)
    return F.when(c.isin(list(aliases)), F.lit(target)).otherwise(c)


def token_set_tokens(c) -> Column:
    """Token set used by the token-set score, sorted and without repeats.

    Code points 128 to 255 are deleted, every character other than a letter, a
    digit or ``_`` becomes a space, the text is lower-cased and split.
    """
    stripped = F.regexp_replace(_col(c), "[\u0080-ÿ]", "")
    spaced = F.lower(F.regexp_replace(stripped, r"[^\p{L}\p{N}_]", " "))
    tokens = F.filter(F.split(spaced, " "), lambda t: t != "")
    return F.array_sort(F.array_distinct(tokens))
