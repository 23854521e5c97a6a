"""Reads stored files piece by piece inside tasks, so that a file may be larger than a worker's memory.

Plain files can be read from any place on, archives from their start.  Pieces have
about ``PIECE`` bytes, whatever an archive's compression.
"""

from __future__ import annotations

import bz2
import gzip
import io
import re
import zipfile
import zlib
from collections.abc import Iterator

from driftwood.sources.archives import Opener

#: Bytes that are read or unpacked at a time.
PIECE = 1 << 20

_LINE_END = re.compile(rb"\r\n?|\n")
_BOM = b"\xef\xbb\xbf"


class StorageError(RuntimeError):
    """The store could not be read; the file itself may be sound."""


class StoredFile(io.RawIOBase):
    """One stored file, opened through a task's file systems."""

    def __init__(self, opener: Opener, path: str):
        super().__init__()
        self.path = path
        try:
            fs, inner = opener.place(path)
            self._stream = fs.open_input_file(inner)
            self.size = self._stream.size()
        except OSError as error:
            raise StorageError(f"cannot open {path}: {error}") from error

    def readable(self) -> bool:
        return True

    def seekable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        try:
            data = self._stream.read(len(buffer))
        except OSError as error:
            raise StorageError(f"cannot read {self.path}: {error}") from error
        buffer[: len(data)] = data
        return len(data)

    def seek(self, offset: int, whence: int = 0) -> int:
        place = offset + (self._stream.tell() if whence == 1 else self.size if whence == 2 else 0)
        if place < 0:
            raise OSError("a place before the start of the file")
        self._stream.seek(place)
        return place

    def tell(self) -> int:
        return self._stream.tell()

    def close(self) -> None:
        if not self.closed:
            self._stream.close()
        super().close()

    def pieces(self, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """The stored bytes from ``start`` to ``end``."""
        self.seek(start)
        left = (self.size if end is None else end) - start
        while left > 0 and (piece := self.read(min(PIECE, left))):
            left -= len(piece)
            yield piece

    def unpacked(self, codec: str | None) -> Iterator[bytes]:
        """The whole file, unpacked; ``ValueError`` for anything short of one complete archive."""
        if codec is None:
            yield from self.pieces()
            return
        if not self.size:
            raise ValueError(f"{self.path}: empty {codec} archive")
        try:
            yield from self._unpack(codec)
        except (OSError, EOFError, zlib.error, zipfile.BadZipFile) as error:
            raise ValueError(f"{self.path}: no complete {codec} archive: {error}") from error

    def _unpack(self, codec: str) -> Iterator[bytes]:
        self.seek(0)
        if codec == "deflate":
            engine = zlib.decompressobj()
            while not engine.eof:
                data = engine.unconsumed_tail or self.read(PIECE)
                piece = engine.decompress(data, PIECE)
                if not (data or piece or engine.eof):
                    raise EOFError("cut short")
                yield piece
        elif codec == "zip":
            with zipfile.ZipFile(self) as archive:
                entries = [i for i in archive.infolist() if not i.is_dir()]
                if len(entries) != 1:
                    raise zipfile.BadZipFile(f"{len(entries)} entries, expected one")
                with archive.open(entries[0]) as stream:
                    yield from iter(lambda: stream.read(PIECE), b"")
        elif codec in ("gzip", "bzip2"):
            with gzip.GzipFile(fileobj=self) if codec == "gzip" else bz2.BZ2File(self) as stream:
                yield from iter(lambda: stream.read(PIECE), b"")
        else:
            raise RuntimeError(f"unknown codec {codec!r}")

    def tag_from(self, at: int) -> int:
        """The place of the first ``<`` from ``at`` on, or the end of the file."""
        for piece in self.pieces(min(at, self.size)):
            if (found := piece.find(b"<")) >= 0:
                return at + found
            at += len(piece)
        return self.size

    def line_from(self, at: int) -> int:
        """The place where the first line starts that does so from ``at`` on, or the end of the file."""
        if at <= 0 or not self.size:
            return 0
        at = min(at, self.size) - 1
        held = b""
        for piece in self.pieces(at):
            piece = held + piece
            found = _LINE_END.search(piece)
            if found and (found[0] != b"\r" or found.end() < len(piece)):
                return at + found.end()
            # A carriage return at the end of a piece may be half of a line end.
            held = piece[-1:] if found else b""
            at += len(piece) - len(held)
        return self.size


def lines_of(pieces: Iterator[bytes], whole: bool = True) -> Iterator[list[bytes]]:
    """The lines of a text given in pieces, some at a time, ended by LF, CRLF or CR.

    A BOM that starts the text is dropped, unless it is not ``whole`` but a later part.
    """
    held, bom = b"", whole
    for piece in pieces:
        text = held + piece
        if bom and len(text) >= len(_BOM):
            text, bom = text.removeprefix(_BOM), False
        # A carriage return at the end of a piece may be half of a line end.
        body = text[:-1] if text.endswith(b"\r") else text
        cut = 0 if bom else max(body.rfind(b"\n"), body.rfind(b"\r")) + 1
        if cut:
            yield text[:cut].splitlines()
        held = text[cut:]
    if held and (not bom or held != _BOM):
        yield held.splitlines()
