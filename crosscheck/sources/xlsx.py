"""Reading folders of ``.xlsx`` workbooks: first sheet, first row as header.

Spark has no Excel source, so workbooks are read as binary files and decoded on
the executors inside ``mapInArrow``: one workbook per input row, emitted in Arrow
batches of sheet rows. A workbook is a zip archive and cannot be split, so
parallelism is per file. The headers are read first, so that each header becomes a
text column of the decoded rows.

A sheet is read in pieces of whole rows. Rows written the way spreadsheet programs
write them are cut into cells by one regular expression, which first has to match
them from end to end; from the first row that it doesn't match, ``xml.etree`` reads
the sheet. The cells of a piece are then decoded column by column.

Decoding covers shared and inline strings, sparse rows and cells, booleans,
error cells and date serials (dates are numbers with a date number format; the
1904 date system is honoured). Each cell comes out as its kind and its text.

Column types are then chosen from the kinds of cells found in each piece: a column whose
non-empty cells share one kind gets that type (whole numbers ``bigint``, numbers
with up to six decimals an exact ``decimal``, other numbers ``double``, dates,
timestamps, booleans); a column whose cells disagree falls back to text. Blank
cells are NULL.
"""

from __future__ import annotations

import datetime as dt
import io
import re
import zipfile
import xml.etree.ElementTree as ET
from collections.abc import Iterator, Sequence
from itertools import chain, islice
from xml.sax.saxutils import unescape

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from crosscheck.workspace import materialize

NUMBER = "number"
STRING = "string"
BOOL = "bool"
DATE = "date"
DATETIME = "datetime"
ERROR = "error"

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
_PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
# Built-in number formats that show dates or times.
_DATE_FORMAT_IDS = set(range(14, 23)) | set(range(27, 37)) | set(range(45, 48)) | set(range(50, 59))
_TIME_ONLY_IDS = {18, 19, 20, 21, 45, 46, 47}
_ATTRIBUTE = re.compile(r' ([st])="([^"]*)"')
# A sheet's first piece is small: its first row is all that reading the header needs.
_BYTES_FIRST = 1 << 16
_BYTES_PER_PIECE = 1 << 22
_ROWS_PER_PIECE = 8192

# Plain text: no markup, no line ends that XML changes, no references but the named ones.
_CHARS = rb"[^<&\x00-\x08\x0b-\x1f]*+"
_TEXT = _CHARS + rb"(?:&(?:amp|lt|gt|quot|apos);" + _CHARS + rb")*+"
_PROLOG = rb'(?:\xef\xbb\xbf)?(?:<\?xml version="1\.0"(?: encoding="(?:UTF|utf)-8")?(?: standalone="\w+")?\s*\?>)?\s*'
_XMLNS = rb'(?=[^<>]* xmlns="' + re.escape(_NS["m"]).encode() + rb'")[^<>]*+>'
_PLAIN_HEAD = re.compile(_PROLOG + rb"<worksheet" + _XMLNS + rb"(?:[^<]|<(?!!))*?<sheetData>")
_PLAIN_CELL = (
    rb'<c r="[A-Z]++[0-9]++"[^<>]*+(?:(?<=/)>|>(?:<f[^<>]*+(?:(?<=/)>|>' + _TEXT + rb"</f>))?+"
    rb'(?:(?<!"inlineStr">)<v>' + _TEXT + rb'</v>|(?<="inlineStr">)<is><t[^<>/]*+>' + _TEXT + rb"</t></is>)?+</c>)"
)
_PLAIN_ROWS = re.compile(rb'(?:<row r="[0-9]++"[^<>]*+(?:(?<=/)>|>(?:' + _PLAIN_CELL + rb")*+</row>))*+")
# A row's number, or a cell's column, other attributes and text.
_PLAIN_PART = re.compile(
    r'<(?:row r="([0-9]+)|c r="([A-Z]+)[0-9]+"([^<>]*)>(?:<f[^<>]*>(?:[^<]*</f>)?)?(?:<(?:v|is><t[^<>]*)>([^<]*))?)'
)
_PLAIN_STRINGS = re.compile(_PROLOG + rb"<sst" + _XMLNS + rb"(?:<si><t(?: [^<>/]*+)?>" + _TEXT + rb"</t></si>)*+</sst>\s*")
_PLAIN_STRING = re.compile(r"<si><t[^<>]*>([^<]*)")

# What a piece of a sheet holds, kept on its first row.
FOUND = T.ArrayType(
    T.StructType(
        [
            T.StructField("name", T.StringType()),
            T.StructField("pos", T.IntegerType()),
            T.StructField("kind", T.StringType()),
            T.StructField("scale", T.IntegerType()),
            T.StructField("whole", T.IntegerType()),
            T.StructField("sci", T.BooleanType()),
        ]
    )
)
_ARROW_FOUND = pa.list_(
    pa.struct(
        [("name", pa.string()), ("pos", pa.int32()), ("kind", pa.string()), ("scale", pa.int32()), ("whole", pa.int32()), ("sci", pa.bool_())]
    )
)


def _column_index(letters: str) -> int:
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _text_of(node) -> str:
    return "".join(t.text or "" for t in node.iter(f"{{{_NS['m']}}}t"))


def _is_date_code(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[dmyhs]", stripped))


def _has_time(code: str) -> bool:
    stripped = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return bool(re.search(r"[hs]", stripped))


class _Styles:
    def __init__(self, zf: zipfile.ZipFile):
        self.date_styles: dict[int, bool] = {}
        try:
            root = ET.fromstring(zf.read("xl/styles.xml"))
        except KeyError:
            return
        custom = {}
        for fmt in root.iterfind("m:numFmts/m:numFmt", _NS):
            custom[int(fmt.get("numFmtId"))] = fmt.get("formatCode") or ""
        for i, xf in enumerate(root.iterfind("m:cellXfs/m:xf", _NS)):
            fid = int(xf.get("numFmtId") or 0)
            if fid in custom:
                if _is_date_code(custom[fid]):
                    self.date_styles[i] = _has_time(custom[fid])
            elif fid in _DATE_FORMAT_IDS:
                self.date_styles[i] = fid in _TIME_ONLY_IDS or fid == 22


def _serial_to_text(value: float, with_time: bool, date1904: bool) -> tuple[str, str]:
    if date1904:
        base = dt.datetime(1904, 1, 1)
    else:
        # Serial 60 is the 1900-02-29 that never was; later serials count from 1899-12-30.
        base = dt.datetime(1899, 12, 31) if value < 60 else dt.datetime(1899, 12, 30)
    days = int(value)
    micros = round((value - days) * 86_400_000_000)
    moment = base + dt.timedelta(days=days, microseconds=micros)
    if not with_time and micros == 0:
        return DATE, moment.date().isoformat()
    return DATETIME, moment.isoformat(sep=" ")


def _first_sheet(zf: zipfile.ZipFile) -> tuple[str, bool]:
    wb = ET.fromstring(zf.read("xl/workbook.xml"))
    pr = wb.find("m:workbookPr", _NS)
    date1904 = pr is not None and pr.get("date1904") in ("1", "true")
    sheet = wb.find("m:sheets/m:sheet", _NS)
    rid = sheet.get(f"{{{_REL_NS}}}id")
    rels = ET.fromstring(zf.read("xl/_rels/workbook.xml.rels"))
    target = None
    for rel in rels.iterfind(f"{{{_PKG_REL_NS}}}Relationship"):
        if rel.get("Id") == rid:
            target = rel.get("Target")
    if target is None:
        raise ValueError("workbook has no first sheet")
    path = target.lstrip("/") if target.startswith("/") else "xl/" + target
    return path, date1904


def _shared_strings(zf: zipfile.ZipFile) -> pa.Array:
    try:
        xml = zf.read("xl/sharedStrings.xml")
    except KeyError:
        return pa.array([], pa.string())
    if _PLAIN_STRINGS.fullmatch(xml):
        return pa.array(_unescaped(_PLAIN_STRING.findall(xml.decode())), pa.string())
    return pa.array([_text_of(si) for si in ET.fromstring(xml).iterfind("m:si", _NS)], pa.string())


def _unescaped(texts: Sequence[str]) -> list[str]:
    return [unescape(t, {"&quot;": '"', "&apos;": "'"}) if "&" in t else t for t in texts]


def _sheet_parts(zf: zipfile.ZipFile, path: str) -> Iterator[tuple[Sequence[str], ...]]:
    """The sheet's rows in pieces: row numbers, columns, attributes and texts of their parts.

    A row starts with a part that has only its number ("0" if it has none); its
    cells follow, with an empty number.
    """
    done = 0
    with zf.open(path) as fh:
        rest = fh.read(_BYTES_FIRST)
        head = _PLAIN_HEAD.match(rest)
        rest = rest[head.end() :] if head else b""
        while end := _PLAIN_ROWS.match(rest).end():
            rows = rest[:end].decode()
            numbers, columns, attributes, texts = zip(*_PLAIN_PART.findall(rows))
            yield numbers, columns, attributes, _unescaped(texts) if "&" in rows else texts
            done += len(numbers) - numbers.count("")
            rest = rest[end:]
            if not rest.startswith(b"</sheetData>"):
                rest += fh.read(_BYTES_PER_PIECE)
        if rest.startswith(b"</sheetData>"):
            return
    with zf.open(path) as fh:
        rows = islice(_parsed_rows(fh), done, None)
        size = 1
        while some := list(islice(rows, size)):
            yield tuple(zip(*chain.from_iterable(some)))
            size = _ROWS_PER_PIECE


def _parsed_rows(fh) -> Iterator[list[tuple[str, str, str, str]]]:
    """The parts of each row of a sheet, read by the XML library."""
    # Whole tag names, which the XML library finds without interpreting a path.
    row_tag, cell_tag, value_tag, inline_tag = (f"{{{_NS['m']}}}{tag}" for tag in ("row", "c", "v", "is"))
    for _, row in ET.iterparse(fh):
        if row.tag != row_tag:
            continue
        parts = [(row.get("r") or "0", "", "", "")]
        for pos, c in enumerate(row.findall(cell_tag)):
            kind = c.get("t") or "n"
            if kind == "inlineStr":
                node = c.find(inline_tag)
                text = _text_of(node) if node is not None else ""
            else:
                text = c.findtext(value_tag) or ""
            column = (c.get("r") or "").rstrip("0123456789") or str(pos)
            parts.append(("", column, f' s="{c.get("s") or 0}" t="{kind}"', text))
        row.clear()
        yield parts


def _decoded(kind: str, with_time: bool | None, values: pa.Array, shared: pa.Array, date1904: bool) -> tuple[pa.Array, pa.Array]:
    """Kinds and texts of cells that share their type and number format."""
    if kind == "s":
        return pa.repeat(STRING, len(values)), shared.take(values.cast(pa.int32()))
    if kind in ("str", "inlineStr"):
        return pa.repeat(STRING, len(values)), values
    if kind == "e":
        return pa.repeat(ERROR, len(values)), values
    trimmed = pc.utf8_trim_whitespace(values)
    if kind == "b":
        return pa.repeat(BOOL, len(values)), pc.if_else(pc.is_in(trimmed, pa.array(["1", "true"])), "true", "false")
    if with_time is None:
        return pa.repeat(NUMBER, len(values)), trimmed
    serials = trimmed.dictionary_encode()
    kinds, texts = zip(*[_serial_to_text(float(v), with_time, date1904) for v in serials.dictionary.to_pylist()])
    return pa.array(kinds).take(serials.indices), pa.array(texts).take(serials.indices)


class _Workbook:
    """The first sheet of a workbook: its header and its decoded rows."""

    def __init__(self, content: bytes):
        zf = zipfile.ZipFile(io.BytesIO(content))
        path, self.date1904 = _first_sheet(zf)
        self.shared, self.styles = _shared_strings(zf), _Styles(zf).date_styles
        self.parts = _sheet_parts(zf, path)
        self.first = next(self.parts, None)
        cells = self._cells(self.first)[1] if self.first else []
        self.header = {col: texts[0].as_py() for col, rows, _, texts in cells if rows[0] == 0}

    def _cells(self, parts: tuple[Sequence[str], ...]) -> tuple[pa.Array, list[tuple[int, np.ndarray, pa.Array, pa.Array]]]:
        """The sheet's numbers of a piece's rows; and by column and format the rows, kinds and texts of cells."""
        numbers, columns, attributes, values = (pa.array(x, pa.string()) for x in parts)
        starts = pc.not_equal(numbers, "")
        row = np.cumsum(starts.to_numpy(False)) - 1
        filled = pc.not_equal(values, "").to_numpy(False)
        looks = pc.binary_join_element_wise(columns, attributes, "|").dictionary_encode()
        look = looks.indices.to_numpy(False)
        out = []
        for i, known in enumerate(looks.dictionary.to_pylist()):
            column, _, rest = known.partition("|")
            given = dict(_ATTRIBUTE.findall(rest))
            kind = given.get("t") or "n"
            where = np.flatnonzero((look == i) if kind == "inlineStr" else (look == i) & filled)
            if column and len(where):
                with_time = self.styles.get(int(given.get("s") or 0))
                kinds, texts = _decoded(kind, with_time, values.take(pa.array(where)), self.shared, self.date1904)
                out.append((int(column) if column.isdigit() else _column_index(column), row[where], kinds, texts))
        return numbers.filter(starts).cast(pa.int32()), sorted(out, key=lambda x: x[0])

    def pieces(self) -> Iterator[tuple[pa.Array, dict[str, tuple[np.ndarray, pa.Array, pa.Array]]]]:
        """Data rows in pieces: their numbers in the sheet; and by name the columns, kinds and texts of their cells.

        Rows without any text are left out. Where a row has several cells of one
        name, the last one with a text counts.
        """
        skipped = 1
        for parts in chain([self.first] if self.first else [], self.parts):
            numbers, cells = self._cells(parts)
            by_name: dict[str, list] = {}
            for col, rows, kinds, texts in cells:
                if col in self.header:
                    by_name.setdefault(self.header[col], []).append((col, rows, kinds, texts))
            named, used = {}, np.zeros(len(numbers), bool)
            for name, some in by_name.items():
                kinds, texts = (pa.concat_arrays([x[i] for x in some]) for i in (2, 3))
                rows, cols = np.concatenate([x[1] for x in some]), np.concatenate([np.full(len(x[1]), x[0]) for x in some])
                at = np.flatnonzero(pc.not_equal(texts, "").to_numpy(False) & (rows >= skipped))
                place = np.full(len(numbers), -1)
                place[rows[at]] = at
                used |= place >= 0
                named[name] = place, cols, kinds, texts
            skipped = 0
            if used.any():
                out = {}
                for name, (place, cols, kinds, texts) in named.items():
                    place = place[used]
                    at = pa.array(place, mask=place < 0)
                    out[name] = cols[place], kinds.take(at), texts.take(at)
                yield numbers.filter(pa.array(used)), out


def decode_workbook(content: bytes) -> Iterator[tuple[int, dict[str, tuple[int, str, str]]]]:
    """Yield ``(sheet_row, {header: (column, kind, text)})`` for each data row of the first sheet."""
    for numbers, columns in _Workbook(content).pieces():
        cells = [zip(cols.tolist(), kinds.to_pylist(), texts.to_pylist()) for cols, kinds, texts in columns.values()]
        for number, *row in zip(numbers.to_pylist(), *cells):
            yield number, {name: cell for name, cell in zip(columns, row) if cell[2] is not None}


def _header_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        names = {name for content in batch.column("content") for name in _Workbook(content.as_py()).header.values()}
        yield pa.record_batch([pa.array(sorted(names), pa.string())], ["name"])


def _decode_batches(batches: Iterator[pa.RecordBatch], names: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, content in zip(batch.column("path"), batch.column("content")):
            for numbers, columns in _Workbook(content.as_py()).pieces():
                found = [kind for name, cells in columns.items() for kind in _found(name, *cells)]
                yield pa.record_batch(
                    [
                        pa.repeat(path, len(numbers)),
                        numbers,
                        pa.array([found] + [None] * (len(numbers) - 1), _ARROW_FOUND),
                        *[columns[n][2] if n in columns else pa.nulls(len(numbers), pa.string()) for n in names],
                    ],
                    ["source_file", "sheet_row", "found", *[f"c{i}" for i in range(len(names))]],
                )


def _found(name: str, cols: np.ndarray, kinds: pa.Array, texts: pa.Array) -> Iterator[dict]:
    """Per kind of cells in a column: the first position and the shapes of its numbers."""
    for kind in kinds.drop_null().unique().to_pylist():
        is_kind = pc.equal(kinds, kind).fill_null(False)
        out = {"name": name, "pos": int(cols[is_kind.to_numpy(False)].min()), "kind": kind}
        if kind == NUMBER:
            text = texts.filter(is_kind)
            out["scale"] = _longest(text, r"\.(?P<digits>[0-9]+)$")
            out["whole"] = _longest(text, r"^-?(?P<digits>[0-9]+)")
            out["sci"] = pc.any(pc.match_substring(text, "e", ignore_case=True)).as_py()
        yield out


def _longest(text: pa.Array, pattern: str) -> int:
    return pc.max(pc.binary_length(pc.struct_field(pc.extract_regex(text, pattern), "digits"))).as_py() or 0


def decoded_cells(spark: SparkSession, path: str | list[str]) -> tuple[DataFrame, dict[str, str]]:
    """One row per sheet row of every workbook, and the column that holds each header's texts.

    Beside these columns: ``source_file``, ``sheet_row`` and, in ``found``, the kinds of cells.
    """
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .option("recursiveFileLookup", "true")
        .load(path)
        .select("path", "content")
    )
    # A task holds the workbooks of one input split (spark.sql.files.maxPartitionBytes)
    # and emits sheet rows in bounded Arrow batches. The decoder travels by value,
    # so executors need not have this package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    names = sorted(r["name"] for r in files.mapInArrow(_header_batches, "name string").distinct().collect())
    columns = {name: f"c{i}" for i, name in enumerate(names)}
    schema = T.StructType([T.StructField("source_file", T.StringType()), T.StructField("sheet_row", T.IntegerType()), T.StructField("found", FOUND)])
    for column in columns.values():
        schema = schema.add(column, T.StringType())
    return files.mapInArrow(lambda batches: _decode_batches(batches, names), schema), columns


def _kind_profile(cells: DataFrame) -> list[tuple[str, dict]]:
    """Per column name, in order of first appearance: its cell kinds and number shapes."""
    per_name = cells.select(F.inline("found")).groupBy("name").agg(
        F.min("pos").alias("pos"),
        F.collect_set("kind").alias("kinds"),
        F.max("scale").alias("scale"),
        F.max("whole").alias("whole"),
        F.max("sci").alias("sci"),
    )
    rows = per_name.orderBy("pos", "name").collect()
    return [
        (r["name"], {"kinds": set(r["kinds"] or []), "scale": r["scale"] or 0, "whole": r["whole"] or 0, "sci": bool(r["sci"])})
        for r in rows
    ]


def _typed(text, kinds: set[str], scale: int, whole: int, sci: bool):
    if len(kinds) != 1:
        return text, T.StringType()
    (kind,) = kinds
    if kind == NUMBER:
        if sci:
            return text.cast("double"), T.DoubleType()
        if scale == 0 and whole <= 18:
            return text.cast("long"), T.LongType()
        if scale <= 6 and whole + scale <= 38:
            dtype = T.DecimalType(min(38, max(18, whole + scale)), scale)
            return text.cast(dtype), dtype
        return text.cast("double"), T.DoubleType()
    if kind == DATE:
        return F.to_date(text), T.DateType()
    if kind == DATETIME:
        return F.to_timestamp_ntz(text), T.TimestampNTZType()
    if kind == BOOL:
        return text == "true", T.BooleanType()
    return text, T.StringType()


def read_xlsx(spark: SparkSession, path: str | list[str], infer: bool = True, with_origin: bool = False) -> DataFrame:
    """The first sheet of every workbook under ``path`` as one table.

    Column names come from each workbook's first row and are matched by name,
    in order of first appearance. With ``infer=False`` every column is text.
    Old binary ``.xls`` workbooks are refused.
    """
    if old := [p for p in ([path] if isinstance(path, str) else path) if p.lower().endswith(".xls")]:
        raise ValueError(f"binary .xls workbooks can't be read, save them as .xlsx: {old}")
    # Decoding is the costly step: do it once, keep the cells in the shared folder.
    cells, columns = decoded_cells(spark, path)
    cells = materialize(cells, "workbook-cells")
    profile = _kind_profile(cells)
    cols = []
    for n, p in profile:
        text = F.col(columns[n])
        value = _typed(text, p["kinds"], p["scale"], p["whole"], p["sci"])[0] if infer else text
        cols.append(value.alias(n))
    origin = [F.col("source_file"), F.col("sheet_row")] if with_origin else []
    return cells.select(*origin, *cols)
