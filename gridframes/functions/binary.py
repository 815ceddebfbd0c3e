"""Column expressions that read big-endian fields out of frame bytes.

Every reader works on the upper-case hex text of a frame (``F.hex(frame)``),
computed once per row, so a field is a ``substring`` plus a base conversion.
All of it stays inside Spark's JVM expressions (no Python per row).

Offsets are 0-based byte offsets into the frame and may be ints or Columns.
Callers check frame lengths before reading: a read past the end is undefined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes 0x00-0x20 (controls and space) removed from both ends of wire text.
_EDGE_BLANKS = r"^[\x00-\x20]+|[\x00-\x20]+\z"


def _c(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def hex_text(frame) -> Column:
    """Upper-case hex text of a binary column, two characters per byte."""
    return F.hex(_c(frame) if not isinstance(frame, str) else F.col(frame))


def _digits(hx, offset, nbytes: int) -> Column:
    hx = F.col(hx) if isinstance(hx, str) else hx
    return F.substring(hx, _c(offset) * 2 + 1, F.lit(2 * nbytes))


def _unsigned(hx, offset, nbytes: int, cast: str) -> Column:
    return F.conv(_digits(hx, offset, nbytes), 16, 10).cast(cast)


def u8(hx, offset) -> Column:
    return _unsigned(hx, offset, 1, "int")


def u16(hx, offset) -> Column:
    return _unsigned(hx, offset, 2, "int")


def i16(hx, offset) -> Column:
    """Signed 16-bit two's complement (arithmetic, so ANSI casts never throw)."""
    v = u16(hx, offset)
    return F.when(v >= 32768, v - 65536).otherwise(v)


def u32(hx, offset) -> Column:
    return _unsigned(hx, offset, 4, "long")


def u24_low(hx, offset) -> Column:
    """Low 24 bits of the 32-bit word at ``offset`` (its last three bytes)."""
    return _unsigned(hx, _c(offset) + 1, 3, "int")


def s24_low(hx, offset) -> Column:
    """Low 24 bits of the 32-bit word at ``offset`` as a signed number."""
    v = u24_low(hx, offset)
    return F.when(v >= 8388608, v - 16777216).otherwise(v)


def float_from_bits(word: Column) -> Column:
    """Widen an IEEE-754 single, given as its 32 bits in a long, to double.

    Exact for every bit pattern: normal numbers are a 24-bit integer times a
    power of two, subnormals a 23-bit integer times 2^-149. NaN, both
    infinities and -0.0 are kept.
    """
    sign = F.lit(1.0) - F.shiftright(word, 31).cast("double") * 2.0
    exponent = F.shiftright(word, 23).bitwiseAND(255)
    mantissa = word.bitwiseAND(0x7FFFFF).cast("double")
    return (
        F.when(
            exponent == 255,
            F.when(mantissa == 0, sign * F.lit(float("inf"))).otherwise(F.lit(float("nan"))),
        )
        .when(exponent == 0, sign * mantissa * F.lit(2.0**-149))
        .otherwise(sign * (mantissa + 8388608.0) * F.pow(F.lit(2.0), exponent - 150))
    )


def _float_once(word: Column) -> Column:
    """``float_from_bits`` with ``word`` bound to a lambda variable: it is read once, not at every mention."""
    return F.get(F.transform(F.array(word), float_from_bits), F.lit(0))


def f32(hx, offset) -> Column:
    return _float_once(u32(hx, offset))


def latin1_text(frame, offset, nbytes) -> Column:
    """Latin-1 text of ``nbytes`` bytes, with edge bytes 0x00-0x20 removed."""
    frame = F.col(frame) if isinstance(frame, str) else frame
    raw = F.substring(frame, _c(offset) + 1, _c(nbytes))
    return F.regexp_replace(F.decode(raw, "ISO-8859-1"), _EDGE_BLANKS, "")


def bit(value: Column, n: int) -> Column:
    """True when bit ``n`` (0 = least significant) of an integer is set."""
    return value.bitwiseAND(1 << n) != 0


def bits(value: Column, low: int, width: int) -> Column:
    """Unsigned field of ``width`` bits starting at bit ``low``."""
    return F.shiftright(value, low).bitwiseAND((1 << width) - 1)


def floordiv(a: Column, b) -> Column:
    """Exact floor(a / b) for non-negative longs."""
    return F.call_function("div", a.cast("long"), _c(b).cast("long"))


# --- word-array readers -----------------------------------------------------
#
# Every field of a configuration or data block starts at an even byte
# offset, so a frame is turned once into its array of big-endian 16-bit
# words; a field is then a ``get`` plus integer arithmetic, which keeps the
# per-field expressions tiny (fast to plan, compile and run). Words past the
# end are null: Spark may read a field before the filter that drops a frame
# too short to hold it.

def words(frame) -> Column:
    """Array of the frame's big-endian 16-bit words (int); an odd trailing
    byte becomes a last element holding just that byte."""
    hx = hex_text(frame)
    chunks = F.split(hx, r"(?<=\G.{4})")
    return F.transform(chunks, lambda c: F.conv(c, 16, 10).cast("int"))


def w16(w: Column, offset) -> Column:
    """Unsigned 16-bit value at an even byte offset."""
    return F.get(w, F.shiftright(_c(offset), 1))


def wi16(w: Column, offset) -> Column:
    v = w16(w, offset)
    return F.when(v >= 32768, v - 65536).otherwise(v)


def w32(w: Column, offset) -> Column:
    """Unsigned 32-bit value (long) at an even byte offset."""
    return w16(w, offset).cast("long") * 65536 + w16(w, _c(offset) + 2)


def w24_low(w: Column, offset) -> Column:
    """Low 24 bits of the 32-bit word at an even offset."""
    return w16(w, offset).bitwiseAND(255) * 65536 + w16(w, _c(offset) + 2)


def ws24_low(w: Column, offset) -> Column:
    v = w24_low(w, offset)
    return F.when(v >= 8388608, v - 16777216).otherwise(v)


def w8_high(w: Column, offset) -> Column:
    """The byte at an even offset (high byte of its word)."""
    return F.shiftright(w16(w, offset), 8)


def wf32(w: Column, offset) -> Column:
    return _float_once(w32(w, offset))
