"""Lines of files that a DataFrame names, read piece by piece."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from driftwood.functions.text import decode_utf8
from driftwood.sources.archives import Opener, stored_sizes
from driftwood.sources.pieces import StoredFile, lines_of
from driftwood.sources.storage import s3_places
from driftwood.sources.xml_stretches import stretch_size


def read_listed_lines(files: DataFrame, *, on_error: str = "fail", with_position: bool = False, stretch_bytes: int | None = None) -> DataFrame:
    """The lines of the files in ``files`` (``path``, and ``codec``, NULL for a file stored as it is).

    Returns ``path, complete BOOLEAN, line``.  Lines end at LF, CRLF or CR and are
    decoded as UTF-8 with U+FFFD for invalid bytes; a leading BOM is dropped, empty
    lines stay.  ``complete`` is NULL for them.  With ``on_error="mark"`` each file also
    gives rows without a line that say whether it, or a part of it, could be unpacked,
    and one that could not does not fail the job.  A file that cannot be opened does.
    ``with_position`` adds ``start``, the first byte of the part of the file that a task
    read, and ``nth``, the line's place in it from 1; a row without a line has the
    number of lines there (:func:`line_numbers`).

    Archives are unpacked piece by piece, so they may be larger than a worker's memory.
    Plain files of more than ``stretch_bytes``, by default a share of all bytes for each
    core, are read by several tasks.
    """
    if on_error not in ("fail", "mark"):
        raise ValueError("on_error must be 'fail' or 'mark'")
    spark, mark = files.sparkSession, on_error == "mark"
    places = s3_places(spark)
    sized = stored_sizes(files.select("path", "codec")).withColumn("bytes", F.coalesce("bytes", F.lit(0)))
    total = sized.agg(F.sum("bytes")).first()[0]
    size = F.lit(stretch_bytes or stretch_size(spark, total))
    step = F.when(F.col("codec").isNull(), size).otherwise(F.greatest("bytes", F.lit(1))).cast("long")
    starts = F.sequence(F.lit(0).cast("long"), F.greatest(F.col("bytes") - 1, F.lit(0)), step)
    parts = sized.select("path", "codec", F.explode(starts).alias("start"), step.alias("step"))

    def batch_of(path: str, complete: bool | None, lines: list, start: int, nth: int) -> pa.RecordBatch:
        columns = [pa.array([path] * len(lines)), pa.array([complete] * len(lines), pa.bool_()), pa.array(lines, pa.binary())]
        places = [pa.array([start] * len(lines), pa.int64()), pa.array(range(nth, nth + len(lines)), pa.int64())]
        return pa.RecordBatch.from_arrays(columns + places, names=["path", "complete", "line", "start", "nth"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opener = Opener(places)
        for batch in batches:
            for path, codec, start, step in zip(*[c.to_pylist() for c in batch.columns]):
                complete, n = True, 0
                with StoredFile(opener, path) as file:
                    try:
                        pieces = file.unpacked(codec) if codec else file.pieces(file.line_from(start), file.line_from(start + step))
                        for lines in lines_of(pieces, start == 0):
                            yield batch_of(path, None, lines, start, n + 1)
                            n += len(lines)
                    except ValueError:
                        if not mark:
                            raise
                        complete = False
                if mark:
                    yield batch_of(path, complete, [None], start, n)

    spread = parts.repartition(max(1, spark.sparkContext.defaultParallelism * 2))
    raw = spread.mapInArrow(run, "path string, complete boolean, line binary, start long, nth long")
    return raw.select("path", "complete", decode_utf8(F.col("line").cast("string")).alias("line"), *(["start", "nth"] if with_position else []))


def line_numbers(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Add ``line_no``, from 1 in each file, to the ``wanted`` of all ``rows`` of :func:`read_listed_lines`.

    ``rows`` needs the rows without a line, which count those of their part of the file.
    """
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.where("complete IS NOT NULL").select("path", "start", F.coalesce(F.sum("nth").over(earlier), F.lit(0)).alias("_lines"))
    return wanted.join(parts, ["path", "start"]).withColumn("line_no", F.col("_lines") + F.col("nth")).drop("_lines", "start", "nth")
