"""Rearrange texts so that a model learns to fill in their middle, working on compressed frames.

A text is stored as independent Zstandard frames, each with the bytes, lines and characters up to its end. A cut
after any line is found by decompressing one frame. Rearranged texts, restored ones and digests are
streamed frame by frame, so memory holds one frame and the compressed text however long it is. Stored frames can be
rearranged again with another seed, for instance for each epoch of a training.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import mapped
from tallyspark.session import new_run_dir

#: Bytes of text in a frame; only a text's last one has fewer.
FRAME_BYTES = 1 << 16
#: Signs before the prefix, the suffix and the middle.
MARKS = "<P>", "<S>", "<M>"

_FRAMES = "array<struct<data: binary, bytes: long, lines: long, chars: long>>"
_ARROW_FRAMES = pa.list_(pa.struct([("data", pa.binary()), ("bytes", pa.int64()), ("lines", pa.int64()), ("chars", pa.int64())]))
_INNER = bytes(range(0x80, 0xC0))  # UTF-8 bytes that start no character
_packer, _unpacker = zstandard.ZstdCompressor(level=3), zstandard.ZstdDecompressor()


def _chars(data: bytes) -> int:
    return len(data.translate(None, _INNER))


def pack(chunks: Iterable[bytes]) -> list[tuple[bytes, int, int, int]]:
    """Frames of a text that comes in pieces; an empty text has none."""
    out, held, size, lines, chars = [], bytearray(), 0, 0, 0

    def frame(data: bytes) -> None:
        nonlocal size, lines, chars
        size, lines, chars = size + len(data), lines + data.count(b"\n"), chars + _chars(data)
        out.append((_packer.compress(data), size, lines, chars))

    for chunk in chunks:
        held += chunk
        at = 0
        while len(held) - at >= FRAME_BYTES:
            frame(bytes(held[at : at + FRAME_BYTES]))
            at += FRAME_BYTES
        del held[:at]
    if held:
        frame(bytes(held))
    return out


class FramedText:
    """Read access to a text in frames."""

    def __init__(self, frames: list[dict] | None):
        self.frames = frames or []
        self.size = self.frames[-1]["bytes"] if self.frames else 0
        self.opened: tuple[int, bytes] = (-1, b"")

    def _open(self, i: int) -> bytes:
        if self.opened[0] != i:
            self.opened = i, _unpacker.decompress(self.frames[i]["data"])
        return self.opened[1]

    def _before(self, i: int, what: str) -> int:
        return self.frames[i - 1][what] if i else 0

    def read(self, start: int = 0, end: int | None = None) -> Iterator[bytes]:
        """The bytes from ``start`` to ``end``, one frame's at a time."""
        end = self.size if end is None else end
        i = bisect_right(self.frames, start, key=lambda f: f["bytes"])
        while start < end:
            before = self._before(i, "bytes")
            yield self._open(i)[start - before : end - before]
            start, i = self.frames[i]["bytes"], i + 1

    def lines(self) -> int:
        """Lines in the text; a last one may have no line feed."""
        return self.frames[-1]["lines"] + (not self._open(len(self.frames) - 1).endswith(b"\n")) if self.frames else 0

    def after(self, line: int) -> tuple[int, int]:
        """Bytes and characters in the first ``line`` lines."""
        if not line:
            return 0, 0
        i = bisect_left(self.frames, line, key=lambda f: f["lines"])
        if i == len(self.frames):  # the last line, which has no line feed
            return self.size, self.frames[-1]["chars"]
        data, at = self._open(i), -1
        for _ in range(line - self._before(i, "lines")):
            at = data.index(b"\n", at + 1)
        return self._before(i, "bytes") + at + 1, self._before(i, "chars") + _chars(data[: at + 1])

    def find(self, marks: Iterable[bytes]) -> dict[bytes, int]:
        """Where each mark that the text holds occurs first."""
        marks, found, at, data = list(marks), {}, 0, b""
        keep = max(map(len, marks)) - 1
        for chunk in self.read():
            data = data[len(data) - keep if len(data) > keep else 0 :] + chunk
            at += len(chunk)
            for mark in marks:
                if mark not in found and (i := data.find(mark)) >= 0:
                    found[mark] = at - len(data) + i
        return found


def _rearranged(text: FramedText, seed: str, marks: list[bytes], rate: int, suffix_first: int) -> tuple:
    digest, n = hashlib.sha256(seed.encode()).hexdigest(), text.lines()
    h1, h2, h3, h4 = (int(digest[i : i + 8], 16) for i in range(0, 32, 8))
    if not n or h3 % 100 >= rate or text.find(marks):
        return n, "plain", None, None, text.frames
    (a, a_chars), (b, b_chars) = map(text.after, sorted((h1 % (n + 1), h2 % (n + 1))))
    parts = [(marks[0], 0, a), (marks[1], b, text.size)]
    form = "spm" if h4 % 100 < suffix_first else "psm"
    parts = (parts[::-1] if form == "spm" else parts) + [(marks[2], a, b)]
    return n, form, a_chars, b_chars - a_chars, pack(piece for mark, start, end in parts for piece in (mark, *text.read(start, end)))


def restored(text: FramedText, form: str, marks: tuple[str, ...] = MARKS) -> Iterator[bytes]:
    """The original text, from a rearranged one and its form."""
    if form == "plain":
        yield from text.read()
        return
    signs = [m.encode() for m in marks]
    at = text.find(signs)
    ends = dict(zip(sorted(at.values()), [*sorted(at.values())[1:], text.size]))
    for sign in (signs[0], signs[2], signs[1]):
        yield from text.read(at[sign] + len(sign), ends[at[sign]])


def _per_row(rows: DataFrame, make: Callable[[dict], tuple], **made: tuple[str, pa.DataType]) -> DataFrame:
    """All columns but ``frames``, and those that ``make`` returns for a row: their names and types."""
    keep = [c for c in rows.columns if c != "frames"]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                columns = zip(*map(make, part.to_pylist()))
                arrays = [pa.array(column, kind) for column, (_, kind) in zip(columns, made.values())]
                yield pa.RecordBatch.from_arrays([*(part[c] for c in keep), *arrays], names=[*keep, *made])

    kinds = dict(rows.dtypes) | {c: kind for c, (kind, _) in made.items()}
    return rows.mapInArrow(run, ", ".join(f"`{c}` {kinds[c]}" for c in (*keep, *made)))


def frame_texts(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``key`` and the text as ``frames``. A null or empty text has no frames; repeated rows stay."""
    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        texts = part["text"].cast(pa.binary()).to_pylist()
        return pa.RecordBatch.from_arrays([part["key"], pa.array([pack([t or b""]) for t in texts], _ARROW_FRAMES)], names=["key", "frames"])

    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    return rows.mapInArrow(mapped("text", make), f"key {dict(rows.dtypes)['key']}, frames {_FRAMES}").withColumnRenamed("key", key)


def fill_in_middle(framed: DataFrame, seed: int = 7, rate: int = 100, suffix_first: int = 50, marks: tuple[str, ...] = MARKS, key: str = "doc_id") -> DataFrame:
    """Rearrange framed texts: ``key``, n (lines), form, prefix_chars, middle_chars, and ``frames`` of the result.

    Two lines chosen by a hash of ``seed`` and ``key`` bound the middle, so reruns agree and rows with the same key and
    text are rearranged alike. Of all texts, ``rate`` percent are rearranged; of these, ``suffix_first`` percent have form ``spm`` (suffix, prefix,
    middle), the others ``psm``. The rest stay ``plain``, as do empty texts and those that hold one of ``marks``.
    A null key counts as an empty one.
    """
    signs = [m.encode() for m in marks]

    def make(row: dict) -> tuple:
        return _rearranged(FramedText(row["frames"]), f"{seed}:{'' if row['key'] is None else row['key']}", signs, rate, suffix_first)

    long = "long", pa.int64()
    rows = framed.select(F.col(key).alias("key"), "frames")
    filled = _per_row(rows, make, n=long, form=("string", pa.string()), prefix_chars=long, middle_chars=long, frames=(_FRAMES, _ARROW_FRAMES))
    return filled.withColumnRenamed("key", key)


def unframe(framed: DataFrame) -> DataFrame:
    """Replace ``frames`` by the whole ``text``."""
    return _per_row(framed, lambda row: (b"".join(FramedText(row["frames"]).read()).decode(),), text=("string", pa.string()))


def _digest(chunks: Iterable[bytes]) -> str:
    out = hashlib.sha256()
    for chunk in chunks:
        out.update(chunk)
    return out.hexdigest()


def with_digests(filled: DataFrame, marks: tuple[str, ...] = MARKS) -> DataFrame:
    """Replace ``frames`` of rearranged texts by SHA-256 digests: output_sha256, and restored_sha256 of the text rebuilt from them."""
    def make(row: dict) -> tuple[str, str]:
        text = FramedText(row["frames"])
        return _digest(text.read()), _digest(restored(text, row["form"], marks))

    return _per_row(filled, make, output_sha256=("string", pa.string()), restored_sha256=("string", pa.string()))


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """How every stored document is rearranged, with digests of the result and of the text rebuilt from it."""
    folder = new_run_dir(spark, "frames")
    frame_texts(spark.read.parquet(f"{data_dir}/documents.parquet")).write.parquet(folder)
    return with_digests(fill_in_middle(spark.read.parquet(folder)))
