"""Secret scans, ranked search and dataset proofs, each against a plain computation."""

import hashlib
import math
import os
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tenant_exports.llm import queries, secret_scan
from tenant_exports.llm.lexical_search import ranked_documents
from tenant_exports.llm.merkle import merkle_manifest, root_of, row_digest, siblings
from tenant_exports.sources.tables import read_table

sha = lambda text: hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables_dir(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


# --- secrets ---------------------------------------------------------------------------

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)


def base_spans(text):
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return [f"{kind}:{begin}:{end}" for begin, _, kind, end in sorted(found)]


# Invented credentials, next to texts that only look like some.
SECRET_TEXTS = [
    None, "", "password=hunter2", "🔑é password = 'correct-horse'; token=secret:abcdefgh1 API_KEY: \"abcd.efgh\"",
    "AKIA" + "Q7" * 8 + " AKIAAKIA AKIASHORT", "x" + "0f" * 20 + "g" + "a" * 31, "Secret=" + "ab" * 20, "AKIA" * 2000 + "\n" + "f" * 9000,
    "-----BEGIN RSA PRIVATE KEY-----\nabc", "see https://user:pa55word@db.example/x", "token:tokentoken=tokentoken token='short'"]


def test_secrets_of_odd_texts(spark, make_docs, tmp_path):
    docs = make_docs(*SECRET_TEXTS, (3, SECRET_TEXTS[3]), (None, SECRET_TEXTS[4])).withColumn("blob", F.lit(1)).withColumn("rules", F.lit("x"))
    found = secret_scan.scan_secrets(docs, ["doc_id", "source"], f"{tmp_path}/ledger")
    assert found.columns == ["doc_id", "source", "secrets"] and found.count() == len(SECRET_TEXTS) + 2
    spans = lambda row: [f"{s.kind}:{s.begin}:{s.until}" for s in row.secrets]
    for row in found.collect():
        text = SECRET_TEXTS[4 if row.doc_id is None else row.doc_id] or ""
        assert [s for s in spans(row) if s.split(":")[0] in ("assign", "access", "hex")] == base_spans(text)
    more = {row.doc_id: spans(row) for row in found.where("doc_id in (8, 9)").collect()}
    assert more == {8: ["pem:0:31"], 9: ["url:9:26"]}
    assert secret_scan.scan_secrets(docs.limit(0), ["doc_id"], f"{tmp_path}/empty").isEmpty()


def test_ledger_scans_each_content_and_rule_once(spark, make_docs, tmp_path):
    ledger, old = f"{tmp_path}/ledger", secret_scan.RULES[:2]
    scan = lambda docs, rules: {r.doc_id: len(r.secrets) for r in secret_scan.scan_secrets(docs, ["doc_id"], ledger, rules).collect()}
    entries = lambda: Counter(len(r.rules) for r in spark.read.parquet(ledger).select("rules").collect())
    key = "AKIA" + "B2" * 8  # invented
    first = make_docs("plain", key, "plain", "f" * 40)
    assert scan(first, old) == {0: 0, 1: 1, 2: 0, 3: 0} and entries() == {2: 3}
    assert scan(first, old) == {0: 0, 1: 1, 2: 0, 3: 0} and entries() == {2: 3}
    # A new version of one file and a new rule: old contents meet the new rule only.
    second = make_docs("plain", key + " moved", "plain", "f" * 40)
    assert scan(second, secret_scan.RULES[:3]) == {0: 0, 1: 1, 2: 0, 3: 1} and entries() == {2: 3, 1: 2, 3: 1}
    assert scan(second, old) == {0: 0, 1: 1, 2: 0, 3: 0}


def test_document_secrets(spark, tables_dir):
    found = sorted(map(tuple, queries.document_secrets(spark, tables_dir).drop("spans").collect()), key=repr)
    expected = []
    for row in read_table(spark, tables_dir, "documents").select("doc_id", "text").collect():
        spans = base_spans(row.text or "")
        counts = Counter(span.split(":")[0] for span in spans)
        expected.append((row.doc_id, counts["assign"], counts["access"], counts["hex"], sha(",".join(spans))))
    assert found == sorted(expected, key=repr)


# --- search ----------------------------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def searched(docs, items, top=20):
    """Every score computed in full: item_id, rank, doc_id, score."""
    counted = [(doc_id, Counter(terms(text))) for doc_id, text in docs if terms(text)]
    n_docs, total = len(counted), sum(sum(c.values()) for _, c in counted)
    df = Counter(term for _, c in counted for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            norm = 100 - 25 + 25 * sum(c.values()) * n_docs // total
            scores.append((-sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 12 * norm))
                                for t in terms(text)), doc_id is None, doc_id))
        found += [(item_id, rank, doc_id, -score) for rank, (score, _, doc_id) in enumerate(sorted(scores)[:top], 1) if score]
    return sorted(found)


def test_ranked_search_of_the_tables(spark, tables_dir):
    rows = lambda name, key: [tuple(r) for r in read_table(spark, tables_dir, name).select(key, "text").collect()]
    found = queries.ranked_search(spark, tables_dir)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == searched(rows("documents", "doc_id"), sorted(set(rows("benchmark", "item_id")), key=repr))


def test_ranked_search_of_odd_rows(spark, make_docs, monkeypatch):
    texts = [None, "", "?!", "red fox", "Red FOX!", "fox " * 9000, "É é", (None, "red fox"), (4, "Red FOX!"), "red-hen", "hen's", "the hen the"]
    docs = make_docs(*texts).withColumn("rank", F.lit(0)).withColumn("query", F.lit("q"))
    items = [(1, "Red red fox"), (2, None), (3, "é"), (4, "nowhere"), (5, "the hen"), (5, "the hen")]
    queries_ = spark.createDataFrame(items, "item_id int, text string")
    plain = [t if isinstance(t, tuple) else (at, t) for at, t in enumerate(texts)]
    for at_once in (100_000, 2):
        monkeypatch.setattr("tenant_exports.llm.lexical_search.TERMS_AT_ONCE", at_once)
        found = sorted(map(tuple, ranked_documents(docs, queries_, 3).collect()))
        assert found == searched(plain, items[:5], 3)
    assert ranked_documents(docs.limit(0), queries_).isEmpty() and ranked_documents(docs, queries_.limit(0)).isEmpty()


# --- proofs ----------------------------------------------------------------------------

def climbed(nodes):
    """The root over a list of digests, and for each the siblings on its way up."""
    proofs, spans = [""] * len(nodes), [(at, at + 1) for at in range(len(nodes))]
    while len(nodes) > 1:
        for at, (begin, end) in enumerate(spans):
            family = at // 8 * 8
            beside = "".join(nodes[family:at] + nodes[at + 1:family + 8])
            proofs[begin:end] = [proof + beside for proof in proofs[begin:end]]
        spans = [(spans[at][0], spans[min(at + 8, len(spans)) - 1][1]) for at in range(0, len(spans), 8)]
        nodes = [sha("".join(nodes[at:at + 8])) for at in range(0, len(nodes), 8)]
    return nodes[0], proofs


@pytest.mark.parametrize("sizes", [{None: 1}, {"a": 1, "b": 9, None: 65}, {"é": 8, "z": 2, "": 3, "b": 70}, {str(i): 1 for i in range(10)}])
def test_manifest_proves_every_row(spark, sizes):
    rows = [(group, at if at % 7 else at - at % 2, f"v{at % 5}") for group, size in sizes.items() for at in range(size)]
    table = spark.createDataFrame(rows, "name string, id long, value string").withColumns({"tree": F.lit(1), "place": F.lit("p")}).repartition(5)
    manifest = merkle_manifest(table, "name", "id", row_digest(F.col("id"), F.col("value")), carry=["value", "place"])
    leaf = lambda id_, value: sha(f"{len(str(id_))}:{id_}{len(value)}:{value}")
    groups = sorted(sizes, key=lambda name: (name is not None, (name or "").encode()))
    ordered = {name: sorted((id_, leaf(id_, v), v) for g, id_, v in rows if g == name) for name in groups}
    trees = {name: climbed([leaf_ for _, leaf_, _ in ordered[name]]) for name in groups}
    root, upper = climbed([trees[name][0] for name in groups])
    expected = sorted((repr(name), id_, value, "p", leaf_, trees[name][0], root, proof + above) for name, above in zip(groups, upper)
                      for (id_, leaf_, value), proof in zip(ordered[name], trees[name][1]))
    found = manifest.select("name", "id", "value", "place", "leaf", "subroot", "root", siblings(F.col("path")))
    assert sorted((repr(r[0]), *r[1:]) for r in found.collect()) == expected
    folded = manifest.select("root", root_of(F.col("leaf"), F.col("path")).alias("own"), root_of(F.sha2(F.lit("changed"), 256), F.col("path")).alias("other"))
    assert folded.where("own != root or other = root").isEmpty()


def test_manifest_of_nothing_and_of_nulls(spark):
    table = spark.createDataFrame([(None, None, None), (None, None, None), ("a", 1, "")], "name string, id long, value string")
    make = lambda rows: merkle_manifest(rows, "name", "id", row_digest(F.col("id"), F.col("value")))
    assert make(table.limit(0)).isEmpty()
    assert {r.leaf for r in make(table).collect()} == {sha("--"), sha("1:10:")} and make(table).count() == 3
