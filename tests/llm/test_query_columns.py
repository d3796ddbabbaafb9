"""Every column of the registered corpus queries against a plain computation over the same tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest

from tenant_exports.llm import queries
from tenant_exports.llm.chat_format import format_conversations, formatted_digests
from tenant_exports.sources.tables import read_table

WORD = re.compile(r"[^\x20\x09-\x0D]+")
sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
by_text = lambda rows: sorted(map(tuple, rows), key=repr)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture
def documents(spark, tables_dir):
    return [(r.doc_id, r.text or "", r.source) for r in read_table(spark, tables_dir, "documents").collect()]


def test_rule_verdicts(spark, tables_dir, documents):
    expected = []
    for doc, text, _ in documents:
        words, lines, covered = WORD.findall(text), [line for line in text.split("\n") if WORD.search(line)], set()
        windows = Counter(tuple(words[at:at + 5]) for at in range(len(words) - 4))
        for at in range(len(words) - 4):
            if windows[tuple(words[at:at + 5])] > 1:
                covered.update(range(at, at + 5))
        failed = len(words) < 10 or 100 * len(covered) > 20 * len(words)
        expected.append((doc, len(words), len("".join(words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered), failed))
    found = queries.rule_verdicts(spark, tables_dir)
    assert by_text(found.drop("kept").collect()) == by_text(expected)
    assert found.where("base_failed AND kept").isEmpty() and not found.where("kept").isEmpty()


def test_quality_scores(spark, tables_dir, documents):
    found = queries.quality_scores(spark, tables_dir).collect()
    assert by_text((r.doc_id, r.held_out) for r in found) == by_text((doc, zlib.crc32(str(doc).encode()) % 5 == 0) for doc, *_ in documents)
    assert all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found)


def test_unchanged_benchmark_items(spark, tables_dir, documents):
    plain = lambda text: " ".join(re.sub("[A-Z]", lambda m: m[0].lower(), text).split())
    items = {(r.item_id, plain(r.text)) for r in read_table(spark, tables_dir, "benchmark").where("length(text) >= 60").collect()}
    expected = {(doc, item) for doc, text, _ in documents for item, wanted in items if wanted in plain(text)}
    found = queries.benchmark_leaks(spark, tables_dir).collect()
    assert expected and expected <= {(r.doc_id, r.item_id) for r in found}
    assert {(r.doc_id, r.item_id) for r in found if r.n_edits == 0} <= expected


def test_source_mix(spark, tables_dir, documents):
    sizes = Counter()
    for _, text, source in documents:
        sizes[source] += len(WORD.findall(text))
    weights = dict(zip(sorted(sizes, key=lambda s: (s is None, s or "")), [5, 2, 1] * len(sizes)))
    targets, left = {}, 1.5 * sum(sizes.values())
    while len(targets) < len(sizes):
        share = {s: left * w / sum(w for s, w in weights.items() if s not in targets) for s, w in weights.items() if s not in targets}
        full = {s: 2.0 * sizes[s] for s in share if share[s] > 2 * sizes[s]}
        targets |= full or share
        left -= sum(full.values())
    found = queries.source_mix(spark, tables_dir).collect()
    assert by_text((r.doc_id, r.size, r.source_size) for r in found) == by_text((d, len(WORD.findall(t)), sizes[s]) for d, t, s in documents)
    taken, largest = Counter(), {s: max(len(WORD.findall(t)) for _, t, own in documents if own == s) for s in sizes}
    for row in found:
        assert row.target == pytest.approx(targets[row.source]) and row.taken in (0, row.size, 2 * row.size)
        taken[row.source] += row.taken
    # Documents are taken whole, so the last one may miss the target by half its size.
    assert all(abs(taken[s] - targets[s]) <= largest[s] / 2 + 1 for s in sizes)


def test_archived_pages(spark, tables_dir):
    pages = [(r.page_id, r.html or "") for r in read_table(spark, tables_dir, "pages").collect()]
    first = {}
    for page, html in sorted(pages, key=lambda p: (p[0] is None, p[0] or 0)):
        first.setdefault(html, page)
    expected = []
    for page, html in pages:
        again = len(html.encode()) >= 100 and first[html] != page
        expected.append((page, len(html.encode()), sha(html), "revisit" if again else "response", first[html] if again else None))
    assert by_text(queries.archived_pages(spark, tables_dir).collect()) == by_text(expected)


def test_formatted_digests(spark, tables_dir):
    conversations = read_table(spark, tables_dir, "conversations")
    turns = {}
    for r in conversations.collect():
        turns.setdefault(r.conv_id, []).append((r.turn is not None, r.turn or 0, r.role or "", r.text or ""))
    expected = []
    for conv, rows in turns.items():
        loss = "".join(text for *_, role, text in sorted(rows) if role == "assistant")
        expected.append((conv, len(rows), sha("".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))), len(loss), sha(loss)))
    formatted = format_conversations(conversations)
    found = formatted_digests(formatted)
    assert by_text(found.drop("formatted_chars").collect()) == by_text(expected)
    assert by_text(found.select("conv_id", "formatted_chars").collect()) == by_text((r.conv_id, len(r.formatted)) for r in formatted.collect())
