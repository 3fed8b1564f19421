"""Quality rules: compression bands and counts that tell repetitive or noisy texts.

Natural prose shrinks by a factor that depends on its length. A text that Zstandard packs far
better repeats itself, and one that it hardly packs is random characters. Both are judged over the
whole text and over fixed chunks, so that one bad stretch in a long text counts too.

Random letters shrink as well, since few bytes stand for them. But prose shrinks further than its bytes'
frequencies explain, and random characters don't. This shows from about 2,000 bytes on; the
factors of shorter prose and of random letters are the same, so random characters are kept there.

The work is one pass over the texts without a shuffle, in slices of bounded size.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import Words, binary_view, find_words, mapped, shingles

_BLANK = b" \t\n\r\x0b\x0c"
_NOT_A_CHARACTER = _BLANK + bytes(range(0x80, 0xC0))
_SYMBOLS = b"#*$%&|<>"


@dataclass(frozen=True)
class Band:
    """Allowed factor of compression for texts of at least ``length`` bytes, and the least gain over their bytes' frequencies."""

    length: int
    least: float
    most: float
    gain: float = 0.0


#: By length of the whole text; shorter ones than the first band's are too small to tell. The limits lie just outside
#: the factors of prose in 26 languages and 13 scripts: Chinese shrinks least, Georgian and Thai most.
TEXT_BANDS = (
    Band(64, 0.8, 2.5), Band(128, 0.85, 3.0), Band(256, 0.9, 4.0), Band(512, 1.0, 5.2), Band(1024, 1.1, 5.0), Band(2048, 1.3, 5.0, 0.98), Band(4096, 1.4, 5.0, 1.03),
    Band(8192, 1.6, 5.5, 1.03), Band(32768, 1.8, 7.0, 1.03),
)
#: By length of a chunk.
CHUNK_BANDS = (Band(2048, 1.3, 5.0, 0.98), Band(4096, 1.4, 5.0, 1.03))
CHUNK_BYTES = 4096

SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, "
    "kept boolean, factor double, least_chunk_factor double, most_chunk_factor double"
)


def _size_by_frequency(piece: bytes) -> float:
    """The bytes that ``piece`` would take if each of its bytes were coded by its frequency alone."""
    counts = np.bincount(np.frombuffer(piece, np.uint8))
    counts = counts[counts > 0]
    return float((counts * np.log2(len(piece) / counts)).sum()) / 8


def _like_prose(piece: bytes, factor: float, bands: tuple[Band, ...], thorough: zstandard.ZstdCompressor) -> bool:
    band = next((b for b in reversed(bands) if len(piece) >= b.length), None)
    if band is None or not band.least <= factor <= band.most:
        return band is None
    if not band.gain:
        return True
    most = _size_by_frequency(piece) / band.gain
    return len(piece) / factor <= most or len(thorough.compress(piece)) <= most


def repeated_words(words: Words, size: int = 5) -> np.ndarray:
    """Per text: words in windows of ``size`` words that the text holds twice or more."""
    windows, at = shingles(words, words.hashes(), size)
    covered = np.zeros(len(words.starts) + 1, np.int64)
    if len(at):
        keys = windows + words.texts()[at].astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93)
        order = np.argsort(keys)
        same = keys[order][1:] == keys[order][:-1]
        twice = at[order[np.append(same, False) | np.insert(same, 0, False)]]
        for k in range(size):
            covered[twice + k + 1] = 1
    covered = np.cumsum(covered)
    return covered[words.first[1:]] - covered[words.first[:-1]]


def _judge(texts: pa.Array) -> dict[str, list]:
    data, offsets = binary_view(texts)
    words = find_words(texts)
    whole, counts, repeats = data.tobytes(), np.diff(words.first).tolist(), repeated_words(words).tolist()
    packer = zstandard.ZstdCompressor(level=3, write_content_size=False)
    thorough = zstandard.ZstdCompressor(level=19, write_content_size=False)  # for what is in doubt
    factor = lambda piece: len(piece) / len(packer.compress(piece))
    out = {name: [] for name in (f.split()[0] for f in SCHEMA.split(", "))}
    for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
        text, n, repeated = whole[a:b], counts[i], repeats[i]
        lines = [x for x in text.split(b"\n") if x.strip()]
        of_text = factor(text) if text else None
        cut = [text[k : k + CHUNK_BYTES] for k in range(0, len(text), CHUNK_BYTES)]
        chunks = [(x, factor(x)) for x in cut if len(x) >= CHUNK_BANDS[0].length] if len(cut) > 1 else []
        failed = n < 10 or 100 * repeated > 20 * n
        kept = not failed and _like_prose(text, of_text, TEXT_BANDS, thorough) and all(_like_prose(*c, CHUNK_BANDS, thorough) for c in chunks)
        for name, value in zip(out, (
            n, len(text.translate(None, _NOT_A_CHARACTER)), len(text) - len(text.translate(None, _SYMBOLS)), len(lines) - len(set(lines)), repeated,
            failed, kept, of_text, min((f for _, f in chunks), default=None), max((f for _, f in chunks), default=None),
        )):
            out[name].append(value)
    return out


def _judged(docs: DataFrame, text: str, keep: tuple[str, ...]) -> DataFrame:
    """Counts and verdicts, with the columns in ``keep`` as ``__k0``, ``__k1`` and so on."""
    source = docs.select(F.col(text).alias("__text"), *(F.col(c).alias(f"__k{i}") for i, c in enumerate(keep)))
    fields = [f"__k{i} {docs.schema[c].dataType.simpleString()}" for i, c in enumerate(keep)]
    names = [f.split()[0] for f in SCHEMA.split(", ")]
    types = [{"long": pa.int64(), "boolean": pa.bool_(), "double": pa.float64()}[f.split()[1]] for f in SCHEMA.split(", ")]

    def make(part: pa.RecordBatch) -> pa.RecordBatch:
        judged = _judge(part["__text"])
        kept = [part[f"__k{i}"] for i in range(len(keep))]
        return pa.RecordBatch.from_arrays(
            [*kept, *(pa.array(judged[n], t) for n, t in zip(names, types))], names=[*(f"__k{i}" for i in range(len(keep))), *names]
        )

    return source.mapInArrow(mapped("__text", make), ", ".join([*fields, SCHEMA]))


def judge_quality(docs: DataFrame, text: str = "text", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per document: the columns in ``keep``, its counts and whether it is kept.

    Rejected are texts of fewer than ten words, texts of which over a fifth of the words stand in
    repeated five-word windows, and texts outside their compression band. A null text counts as
    empty and is rejected. Repeated rows are judged alike, each for itself.
    """
    judged = _judged(docs, text, keep)
    return judged.select(*(F.col(f"__k{i}").alias(c) for i, c in enumerate(keep)), *judged.columns[len(keep) :])


def keep_good_texts(docs: DataFrame, text: str = "text") -> DataFrame:
    """The documents that pass, all columns unchanged, whatever their names."""
    kept = _judged(docs, text, tuple(docs.columns)).where("kept")
    return kept.select(*(F.col(f"__k{i}").alias(c) for i, c in enumerate(docs.columns)))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and verdict for every stored document."""
    return judge_quality(spark.read.parquet(f"{data_dir}/documents.parquet"), keep=("doc_id",))
