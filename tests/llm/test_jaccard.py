"""Similar documents against a comparison of all pairs."""

import random
import re

import pytest

from crawlcat.llm import jaccard


def all_pairs(rows, width, percent):
    """``(key, size, smallest key reachable)`` of each row, by comparing every two sets."""
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))
        sets.append({tuple(words[i : i + width]) for i in range(max(1, len(words) - width + 1))} if words else set())
    component = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= percent * len(a | b) and component[i] != component[j]:
                old, new = component[i], component[j]
                component = [new if c == old else c for c in component]
    keys = {c: min(k for (k, _), d in zip(rows, component) if c == d) for c in component}
    return sorted((k, len(s), keys[c]) for (k, _), s, c in zip(rows, sets, component))


def similar(spark, rows, width, percent):
    # Extra columns have the names that the operator uses itself.
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id long, text string, size int, node string")
    return sorted(map(tuple, jaccard.similar_documents(frame.repartition(3), shingle=width, percent=percent).collect()))


@pytest.mark.parametrize("width, percent", [(1, 60), (2, 85), (4, 50)])
def test_components_match_all_pairs(spark, width, percent):
    random.seed(width)
    first = [random.choices("abcdefghijklmnopqrstuvwxyz", k=n) for n in (8, 20, 60)]
    texts = []
    for i in range(150):
        words = list(random.choice(first))
        for _ in range(random.randrange(8)):
            words[random.randrange(len(words))] = random.choice(["new", f"own{i}", "A", "É"])
        texts.append(" ".join(words))
    texts += [None, "", " \n\t", "One", "one", "a b", "A\vb", texts[0], texts[0].upper()]
    rows = [(i * 7 % 1000, text) for i, text in enumerate(texts)]
    rows += rows[:3]  # whole rows repeated
    assert similar(spark, rows, width, percent) == all_pairs(rows, width, percent)


def test_sets_of_one_prefix_are_compared_too(spark):
    """Two blocks of words take turns behind a common rare start: one group, two components."""
    start = [f"rare{i}" for i in range(6)]
    often = [[f"{c}{i}" for i in range(5)] for c in "xy"]
    rows = [(n * 2 + i, " ".join(start + block)) for n in range(9) for i, block in enumerate(often)]
    rows += [(100 + i, " ".join(block)) for i in range(9) for block in often]
    assert similar(spark, rows, 1, 60) == all_pairs(rows, 1, 60)


def test_empty_table(spark):
    assert similar(spark, [], 4, 85) == []


def test_long_texts_are_read_in_pieces(monkeypatch):
    text = " ".join(f"w{i % 700}" for i in range(3000)) + "\n"
    whole = jaccard.shingle_set(text)
    monkeypatch.setattr(jaccard, "_PIECE", 50)
    assert len(whole) == 700 and (jaccard.shingle_set(text) == whole).all()
