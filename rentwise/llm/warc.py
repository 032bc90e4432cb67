"""Web archives with a Zstandard dictionary, written and read by Spark.

Each ``.warc.zst`` file begins with a skippable frame that holds a dictionary
trained on the file's own first records; every record then is a frame of its own,
so that readers can start at any record.  Spark's text writer ends each row with a
separator; here that is an empty skippable frame, which decoders pass over.  The
files so are valid archives on any file system that Spark can write to.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rentwise.llm.storage import stored

#: Magic number of the frame that holds the dictionary.
_DICTIONARY_MAGIC = (0x184D2A5D).to_bytes(4, "little")
_EMPTY_FRAME = "P*M\x18\0\0\0\0"
#: Payloads below this many bytes are always stored in full.
LEAST_REVISIT_BYTES = 100
DICTIONARY_BYTES = 16 << 10
#: Records that are held back to train a file's dictionary, by their bytes.
_SAMPLE_BYTES = 1 << 20
_MOST_SAMPLE_BYTES = 32 << 10
_LEAST_SAMPLES = 8
_READ_BYTES = 32 << 10


def with_originals(pages: DataFrame, least_bytes: int = LEAST_REVISIT_BYTES) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``digest`` of every page, and the ``original`` it repeats.

    ``original`` is the smallest ``page_id`` with the same payload of at least
    ``least_bytes``; for that page itself, for shorter payloads and where no page
    of the payload has an id, it is null.  All rows with the smallest ``page_id``
    count as that page.  A null ``html`` is an empty payload.
    """
    payload = F.coalesce(F.col("html"), F.lit("")).cast("binary")
    rows = pages.select("page_id", "url", payload.alias("payload")).withColumn("digest", F.sha2("payload", 256))
    long_enough = F.octet_length("payload") >= least_bytes
    firsts = rows.where(long_enough).groupBy("digest").agg(F.min("page_id").alias("first"), F.count("*").alias("copies"))
    firsts = stored(firsts.where("copies > 1 and first is not null").drop("copies"), "repeated-payloads")
    original = F.when(~F.col("page_id").eqNullSafe(F.col("first")), F.col("first"))
    return rows.join(firsts, "digest", "left").select("page_id", "url", "payload", "digest", original.alias("original"))


def _record(page_id: int | None, url: str | None, payload: bytes, digest: str, original: int | None, date: str) -> bytes:
    kind = "response" if original is None else "revisit"
    body = payload if original is None else b""
    fields = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": date,
        "WARC-Target-URI": "".join((url or "").split()),
        "WARC-Payload-Digest": f"sha256:{digest}",
        "WARC-Payload-Length": len(payload),
    }
    if original is not None:
        fields["WARC-Refers-To"] = f"<urn:page:{original}>"
        fields["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
    fields |= {"Content-Type": "text/html; charset=utf-8", "Content-Length": len(body)}
    head = "".join(f"{name}: {value}\r\n" for name, value in fields.items())
    return b"WARC/1.1\r\n" + head.encode() + b"\r\n" + body + b"\r\n\r\n"


def _dictionary(records: list[bytes]) -> zstandard.ZstdCompressionDict | None:
    """A dictionary from the given records, or none if they are too few or too uniform to train on."""
    if len(records) < _LEAST_SAMPLES:
        return None
    try:
        samples = [r[:_MOST_SAMPLE_BYTES] for r in records]
        return zstandard.train_dictionary(DICTIONARY_BYTES, samples, k=512, d=8)
    except zstandard.ZstdError:
        return None


def write_archives(rows: DataFrame, path: str, date: str, level: int = 3) -> None:
    """Write the rows of ``with_originals`` at the new folder ``path``, an archive for each partition.

    Pages that repeat an original become revisit records without a payload.  Each
    task holds only the first megabyte of its records, to train the dictionary.
    A file with too few records for that holds an empty one.
    """

    def frames(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frame_batch(records: list[bytes]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([compress(r) for r in records], pa.binary())], ["frame"])

        held: list[bytes] = []
        compress = None

        def begin() -> pa.RecordBatch:
            nonlocal compress
            trained = _dictionary(held)
            content = trained.as_bytes() if trained else b""
            compress = zstandard.ZstdCompressor(level=level, dict_data=trained, write_checksum=True).compress
            return pa.RecordBatch.from_arrays(
                [pa.array([_DICTIONARY_MAGIC + len(content).to_bytes(4, "little") + content], pa.binary())], ["frame"]
            )

        size = 0
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                columns = [column.to_pylist() for column in batch.slice(at, 256).columns]
                records = [_record(*row, date) for row in zip(*columns, strict=True)]
                if compress is not None:
                    yield frame_batch(records)
                    continue
                held += records
                size += sum(map(len, records))
                if size >= _SAMPLE_BYTES:
                    yield begin()
                    yield frame_batch(held)
                    held.clear()
        if held:
            yield begin()
            yield frame_batch(held)

    columns = rows.select("page_id", "url", "payload", "digest", "original")
    archives = columns.mapInArrow(frames, "frame binary")
    archives.select(F.col("frame").cast("string")).write.option("lineSep", _EMPTY_FRAME).text(path)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Every record of the archives at ``path``: its type, ids, url, digests and payload.

    ``digest`` is the one in the record; ``payload_digest`` is computed anew from the
    payload that was read (null for revisits, which have none).
    """

    def records(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                yield from _parse(memoryview(content.as_buffer()))

    files = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0")
    return files.select("content").mapInArrow(records, _RECORDS)


_RECORDS = (
    "page_id long, url string, record_type string, refers_to long, payload_bytes long, digest string, "
    "payload_digest string, payload binary"
)


def _parse(content: memoryview) -> Iterator[pa.RecordBatch]:
    """The records of one archive, some hundred at a time."""
    if content[:4] != _DICTIONARY_MAGIC:
        raise ValueError("an archive must begin with its dictionary")
    size = int.from_bytes(content[4:8], "little")
    dictionary = zstandard.ZstdCompressionDict(bytes(content[8 : 8 + size])) if size else None
    reader = zstandard.ZstdDecompressor(dict_data=dictionary)
    rest, rows = content[8 + size :], []
    while len(rest):
        if 0x50 <= rest[0] <= 0x5F and rest[1:4] == _DICTIONARY_MAGIC[1:]:
            rest = rest[8 + int.from_bytes(rest[4:8], "little") :]
            continue
        frame, parts = reader.decompressobj(), []
        while not frame.eof:
            if not len(rest):
                raise ValueError("an archive ends within a record")
            parts.append(frame.decompress(rest[:_READ_BYTES]))
            rest = rest[_READ_BYTES:] if not frame.eof else rest[min(len(rest), _READ_BYTES) - len(frame.unused_data) :]
        rows.append(_fields(b"".join(parts)))
        if len(rows) == 256:
            yield _batch(rows)
            rows = []
    if rows:
        yield _batch(rows)


def _fields(record: bytes) -> tuple:
    head, _, rest = record.partition(b"\r\n\r\n")
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])]
    is_response = fields["WARC-Type"] == "response"

    def number(name: str) -> int | None:
        text = fields.get(name, "")[len("<urn:page:") : -1]
        return int(text) if text else None

    return (
        number("WARC-Record-ID"),
        fields["WARC-Target-URI"],
        fields["WARC-Type"],
        number("WARC-Refers-To"),
        len(payload) if is_response else int(fields["WARC-Payload-Length"]),
        fields["WARC-Payload-Digest"].removeprefix("sha256:"),
        hashlib.sha256(payload).hexdigest() if is_response else None,
        payload if is_response else None,
    )


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    types = {"long": pa.int64(), "string": pa.string(), "binary": pa.binary()}
    fields = [field.split() for field in _RECORDS.split(", ")]
    columns = [pa.array(column, types[kind]) for column, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)]
    return pa.RecordBatch.from_arrays(columns, [name for name, _ in fields])
