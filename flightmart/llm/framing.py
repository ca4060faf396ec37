"""Length-delimited records with masked checksums.

A frame contains, in little-endian order: the payload length (64 bits), the masked CRC-32 of those eight bytes
(32 bits), the payload, and the masked CRC-32 of the payload (32 bits). The length has its own checksum, so a corrupt
length is detected before it is used. This is the TFRecord layout, but with zlib's CRC-32 instead of CRC-32C.
"""

import struct
import zlib
from typing import BinaryIO

_LENGTH = struct.Struct("<Q")
_CHECKSUM = struct.Struct("<I")
_MASK_DELTA = 0xA282EAD8


class CorruptRecordError(ValueError):
    """Raised when a frame is truncated or fails checksum validation."""


def masked_checksum(data: bytes) -> bytes:
    """Return the CRC-32, rotated and offset so that it remains reliable for data with embedded checksums."""
    crc = zlib.crc32(data)
    return _CHECKSUM.pack(((crc >> 15 | crc << 17) + _MASK_DELTA) & 0xFFFFFFFF)


def encode_frame(payload: bytes) -> bytes:
    """Encode the payload as a single framed record."""
    length = _LENGTH.pack(len(payload))
    return b"".join(
        (length, masked_checksum(length), payload, masked_checksum(payload))
    )


def read_frame(stream: BinaryIO) -> bytes:
    """Read the record at the current stream position, verify its checksums and return its payload."""
    (length,) = _LENGTH.unpack(_read_checked(stream, _LENGTH.size, "length"))
    return _read_checked(stream, length, "payload")


def _read_checked(stream: BinaryIO, size: int, field_name: str) -> bytes:
    data = stream.read(size)
    checksum = stream.read(_CHECKSUM.size)
    if len(data) < size or len(checksum) < _CHECKSUM.size:
        raise CorruptRecordError(f"a record ends within its {field_name}")
    if masked_checksum(data) != checksum:
        raise CorruptRecordError(f"a record's {field_name} does not match its checksum")
    return data
