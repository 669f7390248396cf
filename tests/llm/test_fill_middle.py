"""Fill-in-the-middle texts: exact round trips, and the output put together by hand."""

import hashlib

from hypothesis import given
from hypothesis import strategies as st

from crawlcat.llm import fill_middle as M

#: Made-up texts; some hold parts of the marks, or whole ones.
TEXTS = [None, "", "a", "<P", "P><S", "x<M>y", "héllo wörld 🎉 " * 9, "<" * 50, ">" * 50, "long " * 60_000]


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


@given(st.text(alphabet="<>PSMaé🎉", max_size=40), st.integers(0, 10**6))
def test_every_text_comes_back(text, key):
    form, pieces = M.plan(key, text, 1, 10, 50)
    output = M.written(pieces, text)
    assert M.digest(pieces, text) == sha(output)
    assert M.written(M.restore(M.parse(output, form), form), output) == text
    assert (form == "plain") >= any(mark in text for mark in M.MARKS)


def test_rearranged_documents(spark):
    rows = [(i, TEXTS[i % len(TEXTS)], "kept") for i in range(200)] + [(None, "no key", "kept"), (7, TEXTS[7], "kept")]
    frame = spark.createDataFrame(rows, "doc_id long, text string, output string").withColumnRenamed("output", "source")
    found = M.restored(M.fill_in_middle(frame.selectExpr("*", "1 as form", "'x' as restored"))).collect()
    assert [(r.doc_id, r.text, r.source) for r in found] == rows
    for r in found:
        text = r.text or ""
        drawn = sha(f"1:{'' if r.doc_id is None else r.doc_id}")
        first, second, keep, order = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
        a, b = sorted((first % (len(text) + 1), second % (len(text) + 1)))
        prefix, middle, suffix = text[:a], text[a:b], text[b:]
        if not text or keep % 100 >= 90 or "x<M>y" in text:
            expected = ("plain", text)
        elif order % 100 < 20:
            expected = ("spm", f"<S>{suffix}<P>{prefix}<M>{middle}")
        else:
            expected = ("psm", f"<P>{prefix}<S>{suffix}<M>{middle}")
        assert (r.form, r.output) == expected
        assert (r.output_sha256, r.restored, r.restored_sha256) == (sha(r.output), text, sha(text))
    assert {r.form for r in found} == {"plain", "psm", "spm"}


def test_document_digests(spark, odd_dir):
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{odd_dir}/documents.parquet").collect()}
    for r in M.document_fill_in_middle(spark, odd_dir).collect():
        text = texts[r.doc_id]
        assert (r.n, r.restored_sha256) == (len(text), sha(text))
        assert (r.form == "plain") == (r.prefix_chars is None) == (r.middle_chars is None)


def test_empty_table(spark):
    frame = spark.createDataFrame([], "doc_id long, text string")
    assert M.restored(M.fill_in_middle(frame)).count() == 0
