"""FIT file builders and a simple, unoptimized reference decoder."""

import struct
from io import BytesIO

FILE_ID = 0
SESSION = 18
RECORD = 20
USER_METRICS = 79
TIMESTAMP_FIELD = 253


def crc(data: bytes) -> int:
    checksum = 0
    for byte in data:
        checksum ^= byte
        for _ in range(8):
            checksum = (checksum >> 1) ^ (0xA001 if checksum & 1 else 0)
    return checksum


def build_fit_file(*parts: bytes, header_size: int = 14) -> bytes:
    data = b"".join(parts)
    header = struct.pack("<B3xI4s", header_size, len(data), b".FIT").ljust(
        header_size, b"\0"
    )
    return header + data + struct.pack("<H", crc(header + data))


class FitMessage:
    """Encodes a FIT definition and its data messages from struct formats keyed by field number."""

    def __init__(
        self,
        message_number: int,
        fields: dict[int, str],
        local=0,
        order="<",
        developer_bytes=0,
    ):
        self.local = local
        self.format = f"{order}{''.join(fields.values())}{developer_bytes}x"
        header = 0x40 | local | (0x20 if developer_bytes else 0)
        self.definition = struct.pack(
            f"{order}BxBHB", header, order == ">", message_number, len(fields)
        )
        for field, field_format in fields.items():
            self.definition += bytes([field, struct.calcsize("<" + field_format), 0])
        if developer_bytes:
            self.definition += bytes([1, 0, developer_bytes, 0])

    def data(self, *values, time_offset: int | None = None) -> bytes:
        header = (
            self.local if time_offset is None else 0x80 | self.local << 5 | time_offset
        )
        return bytes([header]) + struct.pack(self.format, *values)

    def once(self, *values) -> bytes:
        return self.definition + self.data(*values)


def build_ride_file(
    power: list[int], start: int = 10**9, sport: bytes = b"Road Bike"
) -> bytes:
    """Build a FIT ride file with one record per second and constant heart rate and cadence."""
    record = FitMessage(RECORD, {TIMESTAMP_FIELD: "I", 7: "H", 3: "B", 4: "B"})
    records = (
        record.data(start + second, watts, 150, 90)
        for second, watts in enumerate(power)
    )
    session = FitMessage(SESSION, {2: "I", 20: "H", 110: "16s"}, local=1).once(
        start, 200, sport
    )
    return build_fit_file(record.definition, *records, session)


def reference_decode(content: bytes) -> str | list[tuple[int, int | None, dict]]:
    """Decode a FIT file into (message number, timestamp, values) tuples, or return an error code.

    Values are unsigned integers keyed by (field number, size).
    """
    if len(content) < 12 or content[0] not in (12, 14) or content[8:12] != b".FIT":
        return "bad_header"
    (data_size,) = struct.unpack_from("<I", content, 4)
    end = content[0] + data_size
    if len(content) < end + 2:
        return "truncated"
    if struct.pack("<H", crc(content[:end])) != content[end : end + 2]:
        return "bad_checksum"

    stream, definitions, messages, last_timestamp = (
        BytesIO(content[content[0] : end]),
        {},
        [],
        None,
    )

    def read_exact(size: int) -> bytes:
        return struct.unpack(f"{size}s", stream.read(size))[0]

    try:
        while stream.tell() < data_size:
            header, timestamp = read_exact(1)[0], None
            if header >> 6 == 1:
                order = "big" if read_exact(2)[1] else "little"
                message_number = int.from_bytes(read_exact(2), order)
                fields = [tuple(read_exact(3)[:2]) for _ in range(read_exact(1)[0])]
                if header & 0x20:
                    fields += [
                        (None, read_exact(3)[1]) for _ in range(read_exact(1)[0])
                    ]
                definitions[header % 16] = message_number, order, fields
                continue
            message_number, order, fields = definitions[
                header // 32 % 4 if header > 127 else header % 16
            ]
            values = {
                field: int.from_bytes(read_exact(field[1]), order) for field in fields
            }
            if header > 127 and last_timestamp is not None:
                timestamp = next(
                    t
                    for t in range(last_timestamp, last_timestamp + 32)
                    if t % 32 == header % 32
                )
            if values.get((TIMESTAMP_FIELD, 4), 2**32 - 1) != 2**32 - 1:
                timestamp = values[TIMESTAMP_FIELD, 4]
            last_timestamp = last_timestamp if timestamp is None else timestamp
            messages.append((message_number, timestamp, values))
    except (KeyError, struct.error):
        return "bad_record"
    return messages
