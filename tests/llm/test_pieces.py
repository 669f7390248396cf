"""The codec gives the SentencePiece library's ids and texts."""

import random

import sentencepiece
from tokenizers import normalizers

from crawlcat.llm import pieces


def test_parity_and_round_trip():
    model = pieces.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    codec = pieces.Codec(model, keep=50)
    random.seed(1)
    texts = ["".join(random.choices("ab  the\n\t▁é中😀1.<s>", k=random.randrange(40))) for _ in range(3000)]
    texts += ["plain words in a row", " leading", "trailing ", "two  spaces", "", "a" * 5000]
    for at in range(0, len(texts), 500):
        part = texts[at : at + 500]
        ids, corrected = codec.verify(part)
        assert not any(corrected)
        assert [i.tolist() for i in ids] == library.encode(part)
        assert codec.decode(ids) == library.decode(library.encode(part))
        assert codec.decode(ids) == [t.replace("▁", " ") for t in part]
    broken = [[5, 300, 227], [0, 1, 2, 400], []]
    assert codec.decode(broken) == library.decode(broken)


def test_ids_that_differ_are_corrected_and_marked():
    model = pieces.read_model()
    codec = pieces.Codec(model)
    other = pieces.Model.parse(model)
    other.pieces = [(p if p != "▁the" else "▁t#e", score, kind) for p, score, kind in other.pieces]
    codec.tokenizer = pieces.build_tokenizer(other)
    codec.joined.model = codec.tokenizer.model
    texts = ["in the end", "an end", "the  gap", "an  end"]
    ids, corrected = codec.verify(texts)
    assert corrected == [True, False, True, False]
    assert [i.tolist() for i in ids] == codec.library.encode(texts)


def message(*fields):
    """Encode (number, value) pairs as a protocol-buffer message; lengths stay below 128."""
    out = b""
    for number, value in fields:
        varint = isinstance(value, int)
        tag = number << 3 | (0 if varint else 2)
        out += bytes([tag & 127 | 128, tag >> 7]) if tag > 127 else bytes([tag])
        out += bytes([value]) if varint else bytes([len(value)]) + value
    return out


def test_unigram_models_are_rebuilt():
    def piece(text, kind, score=b"\0\0\x80\xbf"):
        return message((1, text.encode())) + b"\x15" + score + message((3, kind))

    vocabulary = [piece("<unk>", 2), piece("▁", 1), piece("▁the", 1), piece("t", 1), piece("he", 1)]
    data = message(*[(1, p) for p in vocabulary], (2, message((3, 1))), (3, message((3, 1), (4, 1))))
    model = pieces.Model.parse(data)
    assert (model.kind, model.squeeze_spaces, len(model.pieces)) == (pieces.UNIGRAM, True, 5)
    tokenizer = pieces.build_tokenizer(model)
    assert isinstance(tokenizer.normalizer, normalizers.Sequence)
    assert tokenizer.encode("  the   the ").tokens == ["▁the", "▁the"]
    library = sentencepiece.SentencePieceProcessor(model_proto=data)
    codec = pieces.Codec(data)
    random.seed(2)
    texts = ["".join(random.choices(["the", "t", "he", " ", "  ", "x"], k=random.randrange(12))) for _ in range(500)]
    assert [i.tolist() for i in codec.encode(texts)] == library.encode(texts)


def test_common_words_stay_known_in_a_large_vocabulary(monkeypatch):
    codec = pieces.Codec(pieces.read_model())
    texts = [" ".join(f"w{i}" for i in range(at, at + 1000)) for at in range(0, 200_000, 1000)]  # made-up words
    first = codec.encode(texts)
    learned = []
    monkeypatch.setattr(codec, "_learn", learned.extend)
    assert all((a == b).all() for a, b in zip(first, codec.encode(texts))) and not learned
