"""SentencePiece encoding and decoding through the tokenizers library.

A model file is read as protocol-buffer fields and rebuilt as a tokenizers
pipeline: the model's character map and space rules as normaliser, the
metaspace marker, unigram scores or BPE merges, and byte fallback.  It encodes
and decodes whole batches on several threads.  The SentencePiece library
verifies the ids: where it gives others, its ids count, and the text is marked.
"""

from __future__ import annotations

import hashlib
import os
import struct
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from tokenizers import Regex, Tokenizer, decoders, models, normalizers, pre_tokenizers

from crawlcat.llm.rows import documents, schema_of, slices, to_batch

MARK = "▁"
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = 1, 2, 3, 4, 5, 6
UNIGRAM, BPE = 1, 2


def _fields(data: bytes) -> Iterator[tuple[int, int | bytes]]:
    """(field number, value) of one protocol-buffer message; submessages stay bytes."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            if byte < 128:
                return value
            shift += 7

    while at < len(data):
        tag = varint()
        match tag & 7:
            case 0:
                yield tag >> 3, varint()
            case 2:
                size = varint()
                yield tag >> 3, data[at : at + size]
                at += size
            case kind if kind in (1, 5):
                size = 8 if kind == 1 else 4
                yield tag >> 3, data[at : at + size]
                at += size
            case kind:
                raise ValueError(f"not a SentencePiece model: wire type {kind}")


@dataclass
class Model:
    """What a SentencePiece model file says: pieces, kind and normalisation rules."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    char_map: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> Model:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = dict(_fields(value))
                score = struct.unpack("<f", piece.get(2, b"\0\0\0\0"))[0]
                model.pieces.append((piece.get(1, b"").decode(), score, piece.get(3, NORMAL)))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind = trainer.get(3, UNIGRAM)
                model.byte_fallback = bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.char_map = rules.get(2, b"")
                model.dummy_prefix = bool(rules.get(3, 1))
                model.squeeze_spaces = bool(rules.get(4, 1))
        if model.kind not in (UNIGRAM, BPE):
            raise ValueError("only unigram and BPE models are supported")
        return model


def _merges(model: Model) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, best-scored result first."""
    ids = {piece: i for i, (piece, _, kind) in enumerate(model.pieces) if kind in (NORMAL, USER_DEFINED)}
    found = []
    for piece, i in ids.items():
        score = model.pieces[i][1]
        for cut in range(1, len(piece)):
            left, right = piece[:cut], piece[cut:]
            if left in ids and right in ids:
                found.append((-score, ids[left], ids[right], left, right))
    return [(left, right) for *_, left, right in sorted(found)]


def build_tokenizer(model: Model) -> Tokenizer:
    """The model as a tokenizers pipeline."""
    unknown = next(i for i, (_, _, kind) in enumerate(model.pieces) if kind == UNKNOWN)
    if model.kind == UNIGRAM:
        scored = [(piece, score) for piece, score, _ in model.pieces]
        core = models.Unigram(scored, unk_id=unknown, byte_fallback=model.byte_fallback)
    else:
        core = models.BPE(
            {piece: i for i, (piece, _, _) in enumerate(model.pieces)},
            _merges(model),
            unk_token=model.pieces[unknown][0],
            fuse_unk=True,
            byte_fallback=model.byte_fallback,
        )
    tokenizer = Tokenizer(core)
    rules = [normalizers.Precompiled(model.char_map)] if model.char_map else []
    if model.squeeze_spaces:
        rules += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        rules.append(normalizers.Prepend(MARK))
    tokenizer.normalizer = normalizers.Sequence([*rules, normalizers.Replace(" ", MARK)])
    steps = [decoders.ByteFallback(), decoders.Replace(MARK, " "), decoders.Fuse()]
    tokenizer.decoder = decoders.Sequence([*steps, decoders.Strip(" ", int(model.dummy_prefix), 0)])
    return tokenizer


class Codec:
    """Encodes and decodes batches of texts as the SentencePiece library does.

    Where no piece of the model crosses the start of a word, a text's ids are
    those of its words in a row.  Each new word is then encoded once, checked
    against the SentencePiece library, and kept for later texts, up to
    ``keep`` words.  Texts with spaces in a row, and models with pieces over
    several words, are encoded whole.  Batches are encoded on ``threads`` threads,
    a setting that holds for the process from its first batch on.
    """

    def __init__(self, data: bytes, keep: int = 400_000, threads: int = 2):
        os.environ.setdefault("RAYON_NUM_THREADS", str(threads))
        model = Model.parse(data)
        self.tokenizer = build_tokenizer(model)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=data)
        self.by_word = model.dummy_prefix and not any(
            MARK in piece.lstrip(MARK) for piece, _, _ in model.pieces
        )
        self.plain = not model.char_map and not model.squeeze_spaces
        self.joined = Tokenizer(self.tokenizer.model)  # for normalised words in a row
        self.joined.pre_tokenizer = pre_tokenizers.Metaspace(MARK, "never", split=True)
        self.begins = np.array([piece.startswith(MARK) for piece, _, _ in model.pieces])
        self.readable = np.array([kind in (NORMAL, USER_DEFINED, BYTE) for *_, kind in model.pieces])
        self.keep = keep
        self.words: dict[str, bytes] = {}
        self.differing: set[str] = set()  # words whose ids the SentencePiece library corrected

    def _checked(self, texts: list[str], marked: list[str] | None = None) -> tuple[list[list[int]], list[bool]]:
        """Ids from the tokenizers library, and where the SentencePiece library had to correct them."""
        encode = self.joined.encode_batch_fast if marked else self.tokenizer.encode_batch_fast
        found = [e.ids for e in encode(marked or texts, add_special_tokens=False)]
        expected = self.library.encode(texts, num_threads=1)
        differs = [a != b for a, b in zip(found, expected)]
        return [b if d else a for a, b, d in zip(found, expected, differs)], differs

    def _learn(self, words: list[str]) -> None:
        """Encode new words, a thousand to a text; a piece that opens with the marker opens a word."""
        groups = [words[at : at + 1000] for at in range(0, len(words), 1000)]
        encoded = self._checked([" ".join(g) for g in groups], [MARK + MARK.join(g) for g in groups])
        for group, ids, differs in zip(groups, *encoded):
            if differs:
                one_by_one = self._checked(group, [MARK + word for word in group])[1]
                self.differing.update(word for word, other in zip(group, one_by_one) if other)
            flat = np.array(ids, np.int32)
            starts = np.flatnonzero(self.begins[flat])
            if len(starts) != len(group):
                raise ValueError("the model joins words, so they can't be encoded one by one")
            ends, data = [*(4 * starts[1:]).tolist(), 4 * len(flat)], flat.tobytes()
            self.words.update(zip(group, map(data.__getitem__, map(slice, (4 * starts).tolist(), ends))))

    def _normalised(self, text: str) -> str:
        if self.plain:
            return MARK + text.replace(" ", MARK)
        return self.tokenizer.normalizer.normalize_str(text)

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        """Each text's ids, as 32-bit integers."""
        return self.verify(texts)[0]

    def verify(self, texts: list[str]) -> tuple[list[np.ndarray], list[bool]]:
        """Each text's ids, and whether the SentencePiece library had to correct them."""
        if len(self.words) > self.keep:
            self.words.clear()
            self.differing.clear()
        split: list[list[str] | None] = []
        whole: list[str] = []
        for text in texts:
            plain = self._normalised(text) if text else ""
            if self.by_word and plain and MARK + MARK not in plain:
                split.append(plain[1:].split(MARK))
            else:
                split.append(None)
                whole.append(text)
        # An empty word is a space at the end of a text: the bare marker.
        self.words[""] = np.int32(self.library.piece_to_id(MARK)).tobytes()
        self._learn(list({w for words in split if words for w in words}.difference(self.words)))
        rest = zip(*self._checked(whole))
        ids_of, found, corrected = self.words.__getitem__, [], []
        for words in split:
            if words is None:
                ids, differs = next(rest)
                found.append(np.array(ids, np.int32))
            else:
                differs = bool(self.differing) and not self.differing.isdisjoint(words)
                found.append(np.frombuffer(b"".join(map(ids_of, words)), np.int32))
            corrected.append(differs)
        return found, corrected

    def decode(self, batch: list[Sequence[int]]) -> list[str]:
        """Texts from the rebuilt decoder.

        Control and unknown pieces, and bytes that form no character, are left to the SentencePiece library.
        """
        arrays = [np.asarray(ids, np.int64) for ids in batch]
        texts = self.tokenizer.decode_batch([ids.tolist() for ids in arrays], skip_special_tokens=False)
        return [
            text if self.readable[ids].all() and "\ufffd" not in text else self.library.decode(ids.tolist())
            for ids, text in zip(arrays, texts)
        ]


@lru_cache(maxsize=1)
def codec_for(model: bytes) -> Codec:
    """One codec for each Python worker, so later tasks find its words."""
    return Codec(model)


def _map_batches(df: DataFrame, schema: str, model: bytes, each: Callable[[Codec, list, list], list]) -> DataFrame:
    """Apply ``each(codec, keys, values)`` to slices of two-column rows, whole texts at a time."""
    fields = schema_of(df.sparkSession, schema)
    arrow = to_arrow_schema(fields)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = codec_for(model)
        for batch in batches:
            for part in slices(batch):
                yield to_batch(each(codec, *(c.to_pylist() for c in part.columns)), arrow)

    return df.mapInArrow(run, fields)


def encode_texts(df: DataFrame, model: bytes, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids (``ids``) of each text; an empty text has none, a null text null."""

    def each(codec: Codec, keys: list, texts: list) -> list[tuple]:
        ids = codec.encode([t or "" for t in texts])
        return [(k, None if t is None else i) for k, t, i in zip(keys, texts, ids)]

    schema = f"`{key}` {dict(df.dtypes)[key]}, ids array<int>"
    return _map_batches(df.select(key, text), schema, model, each)


def decode_ids(df: DataFrame, model: bytes, key: str = "doc_id", ids: str = "ids") -> DataFrame:
    """The text (``text``) of each list of token ids; null ids give a null text."""

    def each(codec: Codec, keys: list, values: list) -> list[tuple]:
        texts = codec.decode([v or [] for v in values])
        return [(k, None if v is None else t) for k, v, t in zip(keys, values, texts)]

    schema = f"`{key}` {dict(df.dtypes)[key]}, text string"
    return _map_batches(df.select(key, ids), schema, model, each)


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes: executors get them with the job, not from a local folder.

    Without a path it is ``piece_bpe_32k.model`` in the folder TOKENIZER_DIR names.
    """
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as f:
        return f.read()


def document_tokens(spark: SparkSession, data_dir: str, model: bytes | None = None) -> DataFrame:
    """Every document encoded and decoded again.

    ``n_tokens`` and ``ids_sha256`` (of the ids as little-endian 32-bit integers)
    describe the encoding; ``round_trip`` is true where decoding gives the text back,
    ``corrected`` where the two libraries' ids differ, so that SentencePiece's are given.
    A null text has no tokens and comes back as empty.
    """

    def each(codec: Codec, keys: list, texts: list) -> list[tuple]:
        texts = [t or "" for t in texts]
        encoded, corrected = codec.verify(texts)
        digests = (hashlib.sha256(ids.astype("<i4")).hexdigest() for ids in encoded)
        same = (a == b for a, b in zip(texts, codec.decode(encoded)))
        return list(zip(keys, map(len, encoded), digests, same, corrected))

    rows = documents(spark, data_dir).select(F.col("doc_id").cast("long"), "text")
    schema = "doc_id long, n_tokens long, ids_sha256 string, round_trip boolean, corrected boolean"
    return _map_batches(rows, schema, model or read_model(), each)
