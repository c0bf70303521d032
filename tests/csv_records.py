"""Sequential reference parser for malformed CSV history files, to verify the distributed parser."""

import re
from collections.abc import Iterator
from datetime import UTC, datetime

from tillstream import schemas

_RECORD = re.compile(",".join(['("(?:[^"]|"")*"|[^,"\n]*)'] * 5))
_AMOUNT = re.compile(r"-?inf|[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?")


def _parse_record(text: str) -> tuple | None:
    if not (match := _RECORD.fullmatch(text)):
        return None
    fields = [
        field[1:-1].replace('""', '"') if field[:1] == '"' else field
        for field in match.groups()
    ]
    *ids, amount, raw_timestamp = fields
    try:
        timestamp = datetime.fromisoformat(raw_timestamp).replace(tzinfo=UTC)
    except ValueError:
        return None
    if f"{timestamp:%Y-%m-%d %H:%M:%S}" != raw_timestamp or (
        amount and not _AMOUNT.fullmatch(amount)
    ):
        return None
    return (
        *(field or None for field in ids),
        float(amount) if amount else None,
        timestamp,
    )


def parse_records(lines: list[str]) -> Iterator[tuple]:
    """Yield each record's starting line number, raw text, status and five field values.

    Multiline records are found by appending one line at a time until the text parses.
    """
    start = 0
    while start < len(lines):
        status = (
            "header"
            if lines[start] == ",".join(schemas.CSV_HISTORY.names)
            else "malformed"
        )
        record = (lines[start], status, *[None] * 5)
        for stop in range(start, len(lines) if '"' in lines[start] else start + 1):
            if values := _parse_record(text := "\n".join(lines[start : stop + 1])):
                record = (text, "ok", *values)
                break
        yield start + 1, *record
        start += record[0].count("\n") + 1
