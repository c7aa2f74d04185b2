"""Locate the members of a ZIP archive from its central directory, without unpacking it.

Works on any seekable file and reads only its end, the directory and the local
header of the members asked for. ZIP64 archives are supported.
"""

from __future__ import annotations

from struct import unpack, unpack_from
from typing import BinaryIO, NamedTuple

STORED = 0


class Member(NamedTuple):
    name: str
    method: int
    packed_size: int
    size: int
    header_offset: int


def _directory_place(file: BinaryIO, length: int) -> tuple[int, int, int]:
    """(entries, size, offset) of the central directory."""
    tail_start = max(length - 65_557, 0)  # the end record and the longest comment
    file.seek(tail_start)
    tail = file.read(length - tail_start)
    end = tail.rfind(b"PK\x05\x06")
    if end < 0:
        raise ValueError("no ZIP end record")
    entries, size, offset = unpack_from("<HII", tail, end + 10)
    locator = end - 20
    if locator >= 0 and tail[locator:locator + 4] == b"PK\x06\x07":
        file.seek(unpack_from("<Q", tail, locator + 8)[0])
        record = file.read(56)
        if record[:4] != b"PK\x06\x06":
            raise ValueError("no ZIP64 end record where its locator points")
        entries, size, offset = unpack_from("<QQQ", record, 32)
    return entries, size, offset


def members(file: BinaryIO, length: int) -> list[Member]:
    """All entries of the central directory of an archive of ``length`` bytes."""
    entries, size, offset = _directory_place(file, length)
    file.seek(offset)
    data, at, found = file.read(size), 0, []
    for _ in range(entries):
        if data[at:at + 4] != b"PK\x01\x02":
            raise ValueError("damaged ZIP directory")
        flags, method = unpack_from("<HH", data, at + 8)
        packed, full, name, extra, comment = unpack_from("<IIHHH", data, at + 20)
        header = unpack_from("<I", data, at + 42)[0]
        start = at + 46 + name
        place, stop = start, start + extra
        while place + 4 <= stop:
            kind, own = unpack_from("<HH", data, place)
            if kind == 1:  # 64-bit values stand here in this order, each only where its field is full
                wide = iter(unpack(f"<{own // 8}Q", data[place + 4:place + 4 + own // 8 * 8]))
                full = next(wide) if full == 0xFFFFFFFF else full
                packed = next(wide) if packed == 0xFFFFFFFF else packed
                header = next(wide) if header == 0xFFFFFFFF else header
            place += 4 + own
        text = data[at + 46:start].decode("utf-8" if flags & 0x800 else "cp437")
        found.append(Member(text, method, packed, full, header))
        at = stop + comment
    return found


def data_offset(file: BinaryIO, member: Member) -> int:
    """Where a stored member's bytes begin in the archive."""
    if member.method != STORED:
        raise ValueError(f"{member.name} is compressed as a whole and can't be read by range")
    file.seek(member.header_offset)
    header = file.read(30)
    if header[:4] != b"PK\x03\x04":
        raise ValueError(f"no local header for {member.name}")
    name, extra = unpack_from("<HH", header, 26)
    return member.header_offset + 30 + name + extra
