"""Streaming reader and writer for WARC files (ISO 28500)."""

from __future__ import annotations

import base64
import hashlib
import io
import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple
from uuid import uuid4

from pyarrow import fs

_BLANK_LINE = b"\r\n\r\n"


class WarcRecord(NamedTuple):
    """Named header ``fields``, without ``Content-Length``, and the content ``block``."""

    fields: list[tuple[str, str]]
    block: bytes

    def header(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name."""
        return {name.lower(): value for name, value in self.fields}

    def with_fields(self, updates: dict[str, str | None]) -> WarcRecord:
        """Return a copy with the given fields added or replaced. A value of ``None`` removes the field."""
        updated_names = {name.lower() for name in updates}
        unchanged_fields = [
            field for field in self.fields if field[0].lower() not in updated_names
        ]
        return WarcRecord(
            [field for field in updates.items() if field[1] is not None]
            + unchanged_fields,
            self.block,
        )


def split_block(block: bytes, content_type: str) -> tuple[bytes, bytes]:
    """Split a block into HTTP headers and payload. The headers are empty if the block is not an HTTP message."""
    if not content_type.startswith("application/http"):
        return b"", block
    http_headers, blank_line, payload = block.partition(_BLANK_LINE)
    return http_headers + blank_line, payload


def compute_labelled_digest(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_to_hex(labelled_digest: str) -> str | None:
    """Convert a labelled Base32 or Base16 SHA-1 digest to unprefixed lowercase hex. Return ``None`` for other algorithms."""
    algorithm, _, value = labelled_digest.partition(":")
    if algorithm.lower() != "sha1":
        return None
    return (
        base64.b32decode(value, casefold=True).hex()
        if len(value) == 32
        else value.lower()
    )


def write_file(
    folder_uri: str, name: str, records: Iterable[WarcRecord], compression_level: int
) -> None:
    """Write each record as a separate gzip member, so that readers can seek to it.

    Output goes to a temporary file that is renamed on completion, so task retries leave no duplicate or partial archives.
    """
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    temp_path = f"{folder}/.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        for record in records:
            lines = [
                "WARC/1.1",
                *map(": ".join, record.fields),
                f"Content-Length: {len(record.block)}",
            ]
            header = "\r\n".join(lines).encode()
            stream.write(
                zlib.compress(
                    header + _BLANK_LINE + record.block + _BLANK_LINE,
                    compression_level,
                    wbits=31,
                )
            )
    file_system.move(temp_path, f"{folder}/{name}")


def read_file(folder_uri: str, name: str) -> Iterator[WarcRecord]:
    """Yield the records of a plain or gzipped file. Raise on a corrupt file rather than silently dropping records."""
    file_system, folder = fs.FileSystem.from_uri(folder_uri)
    with io.BufferedReader(
        file_system.open_input_stream(f"{folder}/{name}"), 1 << 20
    ) as stream:
        while version := stream.readline():
            if not version.startswith(b"WARC/"):
                raise ValueError(f"{name} has no WARC record where one should begin.")
            fields = []
            while line := stream.readline().rstrip(b"\r\n").decode(errors="replace"):
                if line[0] in " \t" and fields:
                    fields[-1] = (fields[-1][0], f"{fields[-1][1]} {line.strip()}")
                else:
                    field, _, value = line.partition(":")
                    fields.append((field, value.strip(" \t")))
            content_lengths = [
                int(value)
                for field, value in fields
                if field.lower() == "content-length"
            ]
            block = stream.read(content_lengths[0]) if content_lengths else b""
            if stream.read(len(_BLANK_LINE)) != _BLANK_LINE:
                raise ValueError(
                    f"{name} has a record that is cut short or of the wrong length."
                )
            yield WarcRecord(fields, block).with_fields({"Content-Length": None})
