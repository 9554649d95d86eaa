"""Zipped register deliveries: archives -> member lines -> register rows.

A delivery is a set of zip archives, each holding one or more comma-separated
text members in code page 437 with their own header line.  Expansion runs as
a Spark job in two steps: archives are cut into their members, still compressed, by
the zip's own directory, and the members spread over tasks, so one large archive
keeps many tasks busy.  Everything after that -- decoding, field counting, CSV
parsing and the by-name stack of parts -- is built-in Spark expressions.

Only per-member metadata (the header of each member) reaches the Spark driver: the
output schema depends on the headers, so they have to be known to plan.
"""

from __future__ import annotations

import csv
import hashlib
import io
import re
import struct
import zipfile
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from typing import IO

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType

from rollkeeper.config import DEFAULT_CONFIG, RegisterConfig

# The expansion functions below run on executors; shipping them by value
# means executors need only pandas, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

MEMBER_LINE_SCHEMA = StructType([
    StructField("archive_name", StringType()),
    StructField("member_name", StringType()),
    StructField("line_no", LongType()),
    StructField("line", BinaryType()),
    StructField("header", StringType()),  # digest of the member's first line
])

MEMBER_SCHEMA = StructType([
    StructField("archive_name", StringType()),
    StructField("digest", StringType()),   # of the archive: name and digest tell archives apart
    StructField("place", LongType()),      # of the member in its archive
    StructField("member_name", StringType()),
    StructField("bytes", LongType()),
])

# A member's own part of its archive, compressed as it is there.
PACKED_MEMBER_SCHEMA = StructType([*MEMBER_SCHEMA, StructField("method", LongType()),
                                   StructField("crc", LongType()), StructField("data", BinaryType())])

# Code page 437 maps bytes 0-127 to ASCII; these are its characters for
# bytes 128-255, taken from Python's codec, paired with the Latin-1
# characters that a byte-for-byte decode produces for the same bytes.
CP437_HIGH = bytes(range(128, 256)).decode("cp437")
LATIN1_HIGH = bytes(range(128, 256)).decode("latin-1")

# A double-quoted CSV span, doubled quotes included (unrolled to avoid
# deep regex backtracking on long fields).
QUOTED_SPAN = r'"[^"]*(?:""[^"]*)*"'

_BLOCK = 1 << 24          # bytes read from a member at a time
_ROWS_PER_BATCH = 20_000  # lines per Arrow batch handed back to Spark


def _split_lines(blocks: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Lines of a member without their LF (and a CR before it), block by block."""
    rest = b""
    for block in blocks:
        parts = (rest + block).split(b"\n")
        rest = parts.pop()
        yield [p[:-1] if p.endswith(b"\r") else p for p in parts]
    if rest:
        yield [rest[:-1] if rest.endswith(b"\r") else rest]


# Whole fields with the comma behind them; a quoted one, to its closing quote; the rest of one that began on an earlier line.
_FIELDS = re.compile(rb'(?:(?:"(?:[^"]|"")*+"[^,]*+|(?!")[^,]*+),)*+')
_QUOTED = re.compile(rb'"(?:[^"]|"")*+"')
_REST_OF_QUOTED = re.compile(rb'(?:[^"]|"")*+"[^,]*+,?')


def _ends_quoted(line: bytes, quoted: bool) -> bool:
    """Whether a quoted field is open at the end of the line; ``quoted``: whether one was at its start."""
    if b'"' not in line:
        return quoted
    at = 0
    if quoted:
        closed = _REST_OF_QUOTED.match(line)
        if not closed:
            return True
        at = closed.end()
        if not line[:at].endswith(b","):
            return False
    last = _FIELDS.match(line, at).end()
    return line[last:last + 1] == b'"' and not _QUOTED.match(line, last)


def _split_records(blocks: Iterator[bytes]) -> Iterator[list[bytes]]:
    """Like ``_split_lines``, but a line break inside a quoted field belongs to the field."""
    rest, record, quoted = b"", [], False
    for block in _with_end(blocks):
        parts = [rest] if block is None else (rest + block).split(b"\n")
        rest = parts.pop() if block is not None else b""
        records = []
        for line in parts:
            record.append(line)
            quoted = _ends_quoted(line, quoted)
            if not quoted:
                records.append(b"\n".join(record).removesuffix(b"\r"))
                record = []
        if block is None:
            if record:  # the member ends inside quotes
                records.append(b"\n".join(record))
            if records and not records[-1]:
                records.pop()
        yield records


def _with_end(blocks: Iterator[bytes]) -> Iterator[bytes | None]:
    yield from blocks
    yield None


def _is_archive(name: str, content: bytes) -> bool:
    return name.lower().endswith(".zip") or content[:4] == b"PK\x03\x04"


def _members(name: str, content: bytes, token: str) -> Iterator[tuple[str, IO[bytes]]]:
    """Name and open file of every member whose name carries ``token`` in any
    case.  A file that is no zip archive is its own only member."""
    if not _is_archive(name, content):
        if token.lower() in name.lower():
            yield name, io.BytesIO(content)
        return
    with zipfile.ZipFile(io.BytesIO(content)) as zf:
        for info in zf.infolist():
            if not info.is_dir() and token.lower() in info.filename.lower():
                with zf.open(info) as fh:
                    yield info.filename, fh


def _inflated(method: int, data: bytes, crc: int) -> Iterator[bytes]:
    """A member's bytes, block by block; fails if they are damaged."""
    if method == zipfile.ZIP_STORED:
        yield data
        return
    unpack, seen = zlib.decompressobj(-zlib.MAX_WBITS), 0
    while not unpack.eof:
        block = unpack.decompress(data, _BLOCK)
        if not block and not unpack.eof:
            raise zipfile.BadZipFile("a member ends too early")
        data = unpack.unconsumed_tail
        seen = zlib.crc32(block, seen)
        yield block
    if seen != crc:
        raise zipfile.BadZipFile("a member's checksum is wrong")


def _pack_members(batches: Iterator[pd.DataFrame], token: str) -> Iterator[pd.DataFrame]:
    """The members whose name carries ``token`` in any case, cut out of their archives.  Only the zip's directory
    is read; members packed in a rare way are unpacked here.  A file that is no archive is its own only member."""
    for pdf in batches:
        for archive, content, digest in zip(pdf["archive_name"], pdf["content"], pdf["digest"]):
            rows = []
            if not _is_archive(archive, content):
                if token.lower() in archive.lower():
                    rows.append((archive, digest, 0, archive, len(content), zipfile.ZIP_STORED, 0, content))
            else:
                with zipfile.ZipFile(io.BytesIO(content)) as zf:
                    for place, info in enumerate(zf.infolist()):
                        if info.is_dir() or token.lower() not in info.filename.lower():
                            continue
                        names = struct.unpack_from("<HH", content, info.header_offset + 26)
                        start = info.header_offset + 30 + sum(names)
                        method, data = info.compress_type, content[start:start + info.compress_size]
                        if method != zipfile.ZIP_DEFLATED or info.flag_bits & 1:
                            method, data = zipfile.ZIP_STORED, zf.read(info)
                        rows.append((archive, digest, place, info.filename, info.file_size, method, info.CRC, data))
            yield pd.DataFrame(rows, columns=PACKED_MEMBER_SCHEMA.fieldNames())


def _expand_members(batches: Iterator[pd.DataFrame], multiline: bool) -> Iterator[pd.DataFrame]:
    """The lines of each member, or its records if quoted fields may hold line breaks."""
    for pdf in batches:
        for row in pdf.itertuples():
            line_no, header = 0, ""
            pending: list[bytes] = []
            for lines in (_split_records if multiline else _split_lines)(_inflated(row.method, row.data, row.crc)):
                header = header or (hashlib.md5(lines[0]).hexdigest() if lines else "")
                pending.extend(lines)
                while len(pending) >= _ROWS_PER_BATCH:
                    chunk, pending = pending[:_ROWS_PER_BATCH], pending[_ROWS_PER_BATCH:]
                    yield _line_frame(row.archive_name, row.member_name, line_no, chunk, header)
                    line_no += len(chunk)
            if pending:
                yield _line_frame(row.archive_name, row.member_name, line_no, pending, header)


def _first_lines(batches: Iterator[pd.DataFrame], token: str) -> Iterator[pd.DataFrame]:
    """The first line of each such member; nothing after it is unpacked."""
    for pdf in batches:
        for archive, content in zip(pdf["archive_name"], pdf["content"]):
            for member, fh in _members(archive, content, token):
                if line := fh.readline():
                    line = line.removesuffix(b"\n").removesuffix(b"\r")
                    yield _line_frame(archive, member, 0, [line], hashlib.md5(line).hexdigest())


def _line_frame(archive: str, member: str, first: int, lines: list[bytes], header: str) -> pd.DataFrame:
    n = len(lines)
    return pd.DataFrame({
        "archive_name": [archive] * n,
        "member_name": [member] * n,
        "line_no": pd.RangeIndex(first + 1, first + n + 1, dtype="int64"),
        "line": lines,
        "header": [header] * n,
    })


def _list_members(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for pdf in batches:
        rows = []
        for archive, content, digest in zip(pdf["archive_name"], pdf["content"], pdf["digest"]):
            if not _is_archive(archive, content):
                rows.append((archive, digest, 0, archive, len(content)))
                continue
            with zipfile.ZipFile(io.BytesIO(content)) as zf:
                rows.extend((archive, digest, k, i.filename, i.file_size) for k, i in enumerate(zf.infolist()) if not i.is_dir())
        yield pd.DataFrame(rows, columns=MEMBER_SCHEMA.fieldNames())


def _identified(deliveries: DataFrame) -> DataFrame:
    return deliveries.select("archive_name", "content", F.sha2("content", 256).alias("digest"))


#: What tells one member from another; an archive received twice, with the same name and bytes, counts once.
MEMBER_KEY = ["archive_name", "digest", "place"]


def archive_members(deliveries: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """Every member of every distinct archive, its uncompressed size, and
    whether its name carries the register token (any case).  Archives are read where they lie."""
    members = _identified(deliveries).mapInPandas(_list_members, MEMBER_SCHEMA).dropDuplicates(MEMBER_KEY)
    return members.select("archive_name", "member_name", is_register_member(cfg).alias("matched"), "bytes")


def is_register_member(cfg: RegisterConfig = DEFAULT_CONFIG) -> Column:
    return F.lower(F.col("member_name")).contains(cfg.member_token.lower())


def member_lines(deliveries: DataFrame, token: str = "", multiline: bool = False) -> DataFrame:
    """Every line of every member (whose name carries ``token``) of every
    distinct archive, as raw bytes, numbered from 1 within its member; header
    lines included.  ``header`` tells which header a line belongs to.  With
    ``multiline`` a line break inside a quoted field doesn't end the line.

    Members are shuffled once, compressed.  That drops repeated archives and gives every
    task members of its own; the explicit number of partitions keeps adaptive
    execution from packing them all into one."""
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _pack_members(batches, token)

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _expand_members(batches, multiline)

    spark = deliveries.sparkSession
    parts = max(int(spark.conf.get("spark.sql.shuffle.partitions")), spark.sparkContext.defaultParallelism)
    return (_identified(deliveries).mapInPandas(pack, PACKED_MEMBER_SCHEMA)
            .repartition(parts, *MEMBER_KEY).dropDuplicates(MEMBER_KEY).mapInPandas(expand, MEMBER_LINE_SCHEMA))


def decode_cp437(binary: Column) -> Column:
    """Code page 437 bytes as text: a byte-for-byte decode, then the upper
    128 characters mapped to their code page 437 meaning."""
    return F.translate(F.decode(binary, "ISO-8859-1"), LATIN1_HIGH, CP437_HIGH)


def register_lines(deliveries: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG, multiline: bool = False) -> DataFrame:
    """Decoded lines of the register members (name carries the token)."""
    return (member_lines(deliveries, cfg.member_token, multiline)
            .select("archive_name", "member_name", "line_no", decode_cp437(F.col("line")).alias("line"), "header"))


def header_lines(deliveries: DataFrame, cfg: RegisterConfig = DEFAULT_CONFIG) -> DataFrame:
    """The header line of every register member, in the columns of
    ``register_lines``.  Archives are read where they lie, without a shuffle;
    one that was received twice gives its headers once."""
    token = cfg.member_token  # the settings themselves would need this package on the executors

    def expand(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        return _first_lines(batches, token)

    return (deliveries.select("archive_name", "content").mapInPandas(expand, MEMBER_LINE_SCHEMA)
            .dropDuplicates(["archive_name", "member_name", "header"])
            .select("archive_name", "member_name", "line_no", decode_cp437(F.col("line")).alias("line"), "header"))


def field_count(line: Column) -> Column:
    """Fields of a CSV line: commas outside double-quoted spans, plus one."""
    unquoted = F.regexp_replace(line, QUOTED_SPAN, "")
    return F.size(F.split(unquoted, ",", -1)).cast("bigint")


@dataclass(frozen=True)
class MemberHeader:
    header: str
    columns: tuple[str, ...]


def parse_header(text: str) -> tuple[str, ...]:
    return tuple(next(csv.reader([text])))


def collect_headers(lines: DataFrame) -> list[MemberHeader]:
    """The distinct headers, by the name of the first member that has them.
    Members share a few headers, however many members there are."""
    rows = (lines.where(F.col("line_no") == 1).groupBy("header")
            .agg(F.min(F.struct("member_name", "archive_name", "line")).alias("first")).collect())
    return [MemberHeader(r.header, parse_header(r.first.line or "")) for r in sorted(rows, key=lambda r: r.first[:2])]


def stacked_columns(headers: list[MemberHeader]) -> list[str]:
    """Union of member columns: the first member's order, then new names as met."""
    seen: dict[str, None] = {}
    for h in headers:
        for c in h.columns:
            seen.setdefault(c, None)
    return list(seen)


def _header_table(spark: SparkSession, headers: list[MemberHeader], columns: list[str]) -> DataFrame:
    fields = [StructField("header", StringType()), StructField("header_fields", LongType())]
    fields += [StructField(f"_pos{i}", LongType()) for i in range(len(columns))]
    rows = []
    for h in headers:
        index = {c: i for i, c in reversed(list(enumerate(h.columns)))}
        rows.append((h.header, len(h.columns), *[index.get(c, -1) for c in columns]))
    return spark.createDataFrame(rows, StructType(fields))


def csv_options(width: int, multiline: bool = False) -> dict[str, str]:
    """CSV parsing options for lines of at most ``width`` fields: doubled
    quotes inside quoted fields, no trimming, and a column bound near the
    real width and a small input buffer (the parser allocates both for
    every line it parses).  With ``multiline``, line breaks inside quotes stay as they are."""
    return {"escape": '"', "mode": "PERMISSIVE", "maxColumns": str(max(64, 2 * width)),
            "inputBufferSize": "8192", "multiLine": str(multiline).lower()}


def _field_at(position: Column, places: set[int]) -> Column:
    """The parsed field at a header's ``position`` of a column, one of ``places``; null if the header lacks it.
    Most columns have a few places in all headers: naming them spares building an array of all fields for each column."""
    return F.coalesce(*[F.when(position == p, F.col(f"_csv._c{p}")) for p in sorted(places)])


@dataclass
class ParsedParts:
    """Data lines of a delivery split into loadable rows and quarantined lines."""

    columns: list[str]
    rows: DataFrame         # provenance + one text column per stacked column
    quarantined: DataFrame  # over-long lines with their field counts


def parse_parts(lines: DataFrame, headers: list[MemberHeader] | None = None, multiline: bool = False) -> ParsedParts:
    """Stack register parts by column name.

    Each data line is parsed as CSV (double quotes, doubled quotes inside)
    into positional fields, then every field lands in the column its
    member's header names.  A line with more fields than its header is
    quarantined; a shorter one leaves its trailing columns null.  Empty
    fields are null; all other text is kept exactly.
    """
    spark = lines.sparkSession
    headers = headers if headers is not None else collect_headers(lines)
    columns = stacked_columns(headers)
    width = max([len(h.columns) for h in headers] + [1])
    header_table = _header_table(spark, headers, columns)
    positional = ", ".join(f"_c{i} STRING" for i in range(width))
    data = (lines.where(F.col("line_no") > 1)
            .join(F.broadcast(header_table), "header")  # a few headers: shuffled by them, the lines would fall to as few tasks
            .withColumn("fields", field_count(F.col("line"))))
    quarantined = (data.where(F.col("fields") > F.col("header_fields"))
                   .select("archive_name", "member_name", "line_no", "fields", "header_fields", "line"))
    parsed = (data.where(F.col("fields") <= F.col("header_fields"))
              .withColumn("_csv", F.from_csv(F.col("line"), positional, csv_options(width, multiline))))
    rows = parsed.select(
        "archive_name", "member_name", "line_no",
        *[F.nullif(_field_at(F.col(f"_pos{i}"), {h.columns.index(c) for h in headers if c in h.columns}), F.lit("")).alias(c)
          for i, c in enumerate(columns)])
    return ParsedParts(columns, rows, quarantined)


def schema_drift(lines: DataFrame, known: list[str]) -> DataFrame:
    """Per member: known columns its header lacks, header columns not known,
    and whether the shared columns appear in another relative order."""
    rows = []
    for h in collect_headers(lines):
        there = set(h.columns)
        shared = [c for c in known if c in there]
        rows.append((h.header, [c for c in known if c not in there], [c for c in h.columns if c not in known],
                     shared != [c for c in h.columns if c in known]))
    drift = lines.sparkSession.createDataFrame(rows, "header string, missing array<string>, extra array<string>, reordered boolean")
    return (lines.where(F.col("line_no") == 1).join(drift, "header")
            .select("archive_name", "member_name", "missing", "extra", "reordered"))
