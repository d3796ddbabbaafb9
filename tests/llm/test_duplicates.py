"""Duplicate removal against brute force on small made-up corpora."""

import random
import re

import pytest

from tenant_exports.llm import similarity
from tenant_exports.llm.passage_dedup import remove_repeated_passages
from tenant_exports.llm.repeats import Repeats, repeated_windows
from tenant_exports.llm.similarity import one_per_group, similar_groups
from tenant_exports.llm.suffix_dedup import remove_repeated_strings

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def corpus():
    pick = random.Random(5)
    word = lambda: "".join(pick.choice("abcdé") for _ in range(pick.randint(1, 4)))
    text = lambda n: " ".join(word() for _ in range(n))
    passage, base = text(70), text(150).split()
    near = []
    for _ in range(12):
        copy = list(base)
        for _ in range(pick.randint(0, 5)):
            copy[pick.randrange(len(copy))] = word()
        near.append(" ".join(copy))
    texts = [None, "", " \n\t", "one two", "One  TWO", "a " * 300, text(3000) + "\n" + passage, passage, text(40) + " " + passage + "\n\n" + text(9)]
    return list(enumerate(texts + near)) + [(7, passage), (3, "one two"), (None, passage), (None, None)]


def test_passages(make_docs):
    rows = corpus()
    key = lambda i: i if i is not None else float("inf")
    first = {}
    for i, text in rows:
        words = WORD.findall(text or "")
        for at in range(len(words) - 49):
            first[tuple(words[at:at + 50])] = min(key(i), first.get(tuple(words[at:at + 50]), float("inf")))
    expected = []
    for i, text in rows:
        words, gone = WORD.findall(text or ""), set()
        for at in range(len(words) - 49):
            if first[tuple(words[at:at + 50])] < key(i):
                gone.update(range(at, at + 50))
        expected.append((i, len(words), len(gone), [w for at, w in enumerate(words) if at not in gone]))
    found = remove_repeated_passages(make_docs(*rows)).select("row.doc_id", "n_words", "n_removed", "text").collect()
    assert sorted(((r.doc_id, r.n_words, r.n_removed, WORD.findall(r.text)) for r in found), key=str) == sorted(expected, key=str)


def test_byte_strings(make_docs):
    rows = corpus()
    place = lambda i, at: (i if i is not None else float("inf"), at)
    first = {}
    for i, text in rows:
        data = (text or "").encode()
        for at in range(len(data) - 99):
            first[data[at:at + 100]] = min(place(i, at), first.get(data[at:at + 100], (float("inf"), float("inf"))))
    expected = []
    for i, text in rows:
        data, gone = (text or "").encode(), set()
        for at in range(len(data) - 99):
            if first[data[at:at + 100]] < place(i, at):
                gone.update(range(at, at + 100))
        expected.append((i, len(data), len(gone), bytes(b for at, b in enumerate(data) if at not in gone)))
    found = remove_repeated_strings(make_docs(*rows)).collect()
    assert sorted(((r.doc_id, r.n_bytes, r.n_removed, bytes(r.content)) for r in found), key=str) == sorted(expected, key=str)
    assert all(sum(c.end - c.start for c in r.cuts) == r.n_removed for r in found)


def shingles(text):
    words = WORD.findall((text or "").lower())
    return {tuple(words[at:at + 5]) for at in range(max(len(words) - 4, 1))} if words else set()


def test_similar_groups(make_docs):
    rows = corpus()
    sets = [shingles(text) for _, text in rows]
    group = list(range(len(rows)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if one and 100 * len(one & other) >= 75 * len(one | other):
                group = [group[b] if g == group[a] else g for g in group]
    ids = lambda g: [i for (i, _), h in zip(rows, group) if h == g and i is not None]
    expected = sorted(((i, len(s), min(ids(g), default=None)) for (i, _), s, g in zip(rows, sets, group)), key=str)
    docs = make_docs(*rows)
    assert sorted((tuple(r) for r in similar_groups(docs).select("doc_id", "n_shingles", "component_id").collect()), key=str) == expected
    kept = one_per_group(docs)
    assert kept.columns == docs.columns
    assert kept.count() == len({g for g, s in zip(group, sets) if s}) + sum(not s for s in sets)


@pytest.mark.parametrize("block, paired", [(1_000_000, 32), (200, 8), (200, 1000)])
def test_links_inside_a_large_group_of_near_copies(make_docs, monkeypatch, block, paired):
    # Copies with more and more changed words: many are similar to a few others only.
    pick = random.Random(9)
    base = [f"w{n}" for n in range(60)]
    texts = []
    for at in range(160):
        copy = list(base if at < 100 else texts[pick.randrange(100)].split())
        for _ in range(pick.randint(0, 4)):
            copy[pick.randrange(len(copy))] = f"x{pick.randrange(40)}"
        texts.append(" ".join(copy))
    monkeypatch.setattr(similarity, "BLOCK_SHINGLES", block)
    monkeypatch.setattr(similarity, "PAIRED_DOCUMENTS", paired)
    sets, group = [shingles(text) for text in texts], list(range(len(texts)))
    for a, one in enumerate(sets):
        for b, other in enumerate(sets[:a]):
            if group[a] != group[b] and 100 * len(one & other) >= 75 * len(one | other):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    found = similar_groups(make_docs(*texts)).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == list(enumerate(group)) and 1 < len(set(group)) < 160


def test_unlike_texts_with_null_or_equal_ids_stay(make_docs):
    texts = ["red boats sail past the old harbour wall", "nobody counts the lamps on this street", "seven cooks share one small kitchen", "rain fell on the tin roof all night"]
    rows = list(zip([None, None, 5, 5], texts))
    kept = one_per_group(make_docs(*rows, (None, texts[0]), (9, texts[2]))).select("doc_id", "text").collect()
    assert sorted(map(tuple, kept), key=str) == sorted(rows, key=str)


def test_empty_table(make_docs):
    docs = make_docs()
    assert similar_groups(docs).isEmpty() and remove_repeated_passages(docs).isEmpty() and remove_repeated_strings(docs).isEmpty()


def test_equal_rows_do_not_multiply_their_repeats(make_docs):
    passage = " ".join(f"word{n}" for n in range(80))
    docs = make_docs((1, passage), *[(None, passage)] * 400)
    cut = remove_repeated_passages(docs)
    assert sorted((r.doc_id or 0, r.n_removed) for r in cut.select("row.doc_id", "n_removed").collect()) == [(0, 80)] * 400 + [(1, 0)]
    kind = Repeats(words=True, length=50, anchors=(10, 50), within_document=False)
    runs = repeated_windows(docs, kind).select("runs").collect()
    assert runs and all(len(row.runs) <= 31 for row in runs)
