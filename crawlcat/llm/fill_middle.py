"""Fill-in-the-middle training texts, built with piece tables.

A document is a list of pieces: spans of immutable buffers, one with the text
and one with the marks.  Cutting splits pieces, an arrangement permutes them, and
the inverse permutation restores the document.  No text is copied before a piece
table is written out or hashed, piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from crawlcat.llm.rows import documents, schema_of, slices

#: Marks in front of the prefix, the suffix and the middle.
PREFIX_MARK, SUFFIX_MARK, MIDDLE_MARK = MARKS = ("<P>", "<S>", "<M>")
#: Percentage of documents that stay plain, and of the others that start with the suffix.
PLAIN = 10
SUFFIX_FIRST = 20
#: Characters that are encoded at a time for a hash.
CHUNK = 1 << 16

#: Buffers that pieces point into.
TEXT, MARK = 0, 1
#: Order of (mark of prefix, prefix, mark of suffix, suffix, mark of middle, middle) in each form.
ARRANGEMENTS = {"plain": (1, 5, 3), "psm": (0, 1, 2, 3, 4, 5), "spm": (2, 3, 0, 1, 4, 5)}

_PIECES = "pieces array<struct<buffer: int, start: long, end: long>>"


class Piece(NamedTuple):
    """Characters ``start`` to ``end`` of a buffer."""

    buffer: int
    start: int
    end: int


def cut(pieces: list[Piece], at: int) -> list[Piece]:
    """Split the piece that holds position ``at``; there are always two parts, one may be empty."""
    for i, (buffer, start, end) in enumerate(pieces):
        if at <= end - start:
            return [*pieces[:i], Piece(buffer, start, start + at), Piece(buffer, start + at, end), *pieces[i + 1 :]]
        at -= end - start
    raise ValueError("position behind the last piece")


def arrange(prefix: Piece, middle: Piece, suffix: Piece, form: str) -> list[Piece]:
    """The pieces of a document in the order of ``form``, marks included."""
    marks = [Piece(MARK, 3 * i, 3 * i + 3) for i in range(3)]
    slots = [marks[0], prefix, marks[1], suffix, marks[2], middle]
    return [slots[i] for i in ARRANGEMENTS[form]]


def restore(pieces: list[Piece], form: str) -> list[Piece]:
    """Undo ``arrange``: prefix, middle and suffix in their first order."""
    slot = dict(zip(ARRANGEMENTS[form], pieces))
    return [slot[1], slot[5], slot[3]]


def parse(output: str, form: str) -> list[Piece]:
    """The piece table of a written text; its marks say where pieces start.

    A marked text has each mark once, since texts that hold one stay plain.
    """
    if form == "plain":
        return [Piece(TEXT, 0, 0), Piece(TEXT, 0, len(output)), Piece(TEXT, 0, 0)]
    starts = sorted(output.index(mark) for mark in MARKS)
    edges = [edge for start in starts for edge in (start, start + 3)] + [len(output)]
    return [Piece(TEXT, a, b) for a, b in zip(edges, edges[1:])]


def written(pieces: Iterable[Piece], text: str) -> str:
    """The text that a piece table describes."""
    buffers = (text, "".join(MARKS))
    return "".join(buffers[buffer][start:end] for buffer, start, end in pieces)


def digest(pieces: Iterable[Piece], text: str) -> str:
    """SHA-256 of the text that a piece table describes, without putting it together."""
    buffers, sha = (text, "".join(MARKS)), hashlib.sha256()
    for buffer, start, end in pieces:
        for at in range(start, end, CHUNK):
            sha.update(buffers[buffer][at : min(end, at + CHUNK)].encode("utf-8", "surrogatepass"))
    return sha.hexdigest()


def plan(key: object, text: str, seed: int, plain: int, suffix_first: int) -> tuple[str, list[Piece]]:
    """Form and arranged pieces of a document; its key and the seed decide both."""
    drawn = hashlib.sha256(f"{seed}:{'' if key is None else key}".encode()).hexdigest()
    first, second, keep, order = (int(drawn[i : i + 8], 16) for i in range(0, 32, 8))
    a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
    prefix, middle, suffix = cut(cut([Piece(TEXT, 0, len(text))], a), b)
    if not text or keep % 100 >= 100 - plain or any(mark in text for mark in MARKS):
        form = "plain"
    else:
        form = "spm" if order % 100 < suffix_first else "psm"
    return form, arrange(prefix, middle, suffix, form)


def _extended(df: DataFrame, added: str, inputs: tuple[str, str], each) -> DataFrame:
    """``df`` with the columns ``added``, computed from two of its own; columns of these names are replaced."""
    new = schema_of(df.sparkSession, added)
    kept = [field for field in df.schema if field.name not in new.names]
    schema = StructType(kept + new.fields)
    arrow, types, names = to_arrow_schema(schema), to_arrow_schema(new), [field.name for field in kept]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                rows = [each(*row) for row in zip(*(part.column(name).to_pylist() for name in inputs))]
                made = [pa.array(column, field.type) for column, field in zip(zip(*rows), types)]
                yield pa.RecordBatch.from_arrays([part.column(name).cast(arrow.field(name).type) for name in names] + made, schema=arrow)

    return df.mapInArrow(run, schema)


def fill_in_middle(
    df: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    seed: int = 1,
    plain: int = PLAIN,
    suffix_first: int = SUFFIX_FIRST,
) -> DataFrame:
    """Rearrange each text so that its middle comes last, for training a model to fill gaps.

    Adds ``form`` (``plain``, ``psm``: prefix, suffix, middle, or ``spm``: suffix, prefix,
    middle), ``pieces`` (the piece table over the text, buffer 0, and the marks, buffer 1),
    ``output`` (the rearranged text) and ``output_sha256``.  Columns of these names are replaced.

    The key and ``seed`` decide the cuts, so a repeated run gives the same output; rows
    with equal keys and texts get equal results, and a null key counts as an empty one.
    A null text counts as empty.  Empty texts, texts that hold a mark and ``plain`` percent of
    the rest stay as they are.
    """

    def each(k: object, t: str | None) -> tuple:
        t = t or ""
        form, pieces = plan(k, t, seed, plain, suffix_first)
        return form, [piece._asdict() for piece in pieces], written(pieces, t), digest(pieces, t)

    return _extended(df, f"form string, {_PIECES}, output string, output_sha256 string", (key, text), each)


def restored(df: DataFrame, output: str = "output", form: str = "form") -> DataFrame:
    """Rebuild the first texts from rearranged ones and their forms.

    Adds ``restored`` and ``restored_sha256``; columns of these names are replaced.
    A null output counts as an empty one, a null form as ``plain``.
    """

    def each(text: str | None, form: str | None) -> tuple:
        text, form = text or "", form or "plain"
        pieces = restore(parse(text, form), form)
        return written(pieces, text), digest(pieces, text)

    return _extended(df, "restored string, restored_sha256 string", (output, form), each)


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form, cuts and checksums of every rearranged document, and the checksum of the text rebuilt from it."""
    made = restored(fill_in_middle(documents(spark, data_dir).select("doc_id", "text")).drop("text"))
    # Pieces of the text in its own order: prefix, middle, suffix.
    own = "array_sort(filter(pieces, p -> p.buffer = 0), (p, q) -> cast(sign(p.end - q.end + p.start - q.start) as int))"
    return made.withColumn("own", F.expr(own)).selectExpr(
        "doc_id",
        "own[2].end as n",
        "form",
        "case when form != 'plain' then own[0].end end as prefix_chars",
        "case when form != 'plain' then own[1].end - own[1].start end as middle_chars",
        "output_sha256",
        "restored_sha256",
    )
