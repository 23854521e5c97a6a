"""Files read piece by piece, with pieces so small that every boundary is met."""

import bz2
import gzip
import io
import random
import re
import zipfile
import zlib

import pytest
from filemaker import put
from driftwood.sources import pieces
from driftwood.sources.archives import Opener
from driftwood.sources.listed_lines import read_listed_lines

PERSON = """{"type": "record", "name": "Person", "fields": [
    {"name": "name", "type": ["null", "string"]}, {"name": "age", "type": ["null", "int"]}]}"""


def zipped(data):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        archive.writestr("text", data)
    return buffer.getvalue()


PACK = {None: bytes, "gzip": gzip.compress, "bzip2": bz2.compress, "deflate": zlib.compress, "zip": zipped}


def plain_lines(text):
    lines = re.split(r"\r\n|\r|\n", text.removeprefix("\ufeff"))
    return lines[:-1] if lines[-1] == "" else lines


@pytest.mark.parametrize("codec", PACK)
def test_archives_unpack_in_pieces_or_fail(folder, monkeypatch, codec):
    monkeypatch.setattr(pieces, "PIECE", 7)
    data = b"ab\r\n" * 500 + bytes(range(256))
    stored = PACK[codec](data)
    read = lambda name, bytes_: b"".join(pieces.StoredFile(Opener(), put(folder, name, bytes_)).unpacked(codec))
    assert read("whole", stored) == data
    if codec:
        for cut in (0, 1, len(stored) // 2, len(stored) - 1):
            with pytest.raises(ValueError, match=f"cut-{cut}"):
                read(f"cut-{cut}", stored[:cut])


def test_lines_do_not_depend_on_pieces_or_cuts(folder, monkeypatch):
    rng = random.Random(1)
    for i in range(300):
        text = ("\ufeff" if i % 3 == 0 else "") + "".join(rng.choices(["\r", "\n", "\r\n", "a", "bc", "é"], k=rng.randrange(12)))
        monkeypatch.setattr(pieces, "PIECE", rng.randrange(1, 6))
        file = pieces.StoredFile(Opener(), put(folder, str(i), text.encode()))
        assert [x.decode() for some in pieces.lines_of(file.pieces()) for x in some] == plain_lines(text)
        size, found = rng.randrange(1, 9), []
        for start in range(0, max(1, file.size), size):
            part = file.pieces(file.line_from(start), file.line_from(start + size))
            found += [x.decode() for some in pieces.lines_of(part, start == 0) for x in some]
        assert found == plain_lines(text)


def test_listed_lines_of_every_codec(spark, folder):
    text = "\ufeffA;1\r\n\nB;x\rC;3"
    files = [(put(folder, f"{codec}.dat", pack(text.encode())), codec) for codec, pack in PACK.items()]
    listed = spark.createDataFrame(files, "path string, codec string")
    got = [(r.path, r.line) for r in read_listed_lines(listed, stretch_bytes=5).collect()]
    assert sorted(got) == sorted((path, line) for path, _ in files for line in plain_lines(text))
    # made-up archive that was cut short
    broken = spark.createDataFrame([(put(folder, "cut", gzip.compress(text.encode())[:-9]), "gzip")], listed.schema)
    with pytest.raises(Exception, match="cut"):
        read_listed_lines(broken).collect()
    assert [r.complete for r in read_listed_lines(broken, on_error="mark").collect() if r.line is None] == [False]
