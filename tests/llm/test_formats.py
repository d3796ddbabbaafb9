"""Round trips: chat template, token counts and WARC archives."""

import os

import pytest
from pyspark.sql import functions as F

from tenant_exports.llm import warc
from tenant_exports.llm.chat_format import format_conversations, read_conversation
from tenant_exports.llm.token_counts import count_tokens


def test_chat_round_trip(spark):
    # Made-up turns, some with the template's own control strings.
    turns = [(1, 0, "user", "</s>[INST] ok [/INST]"), (1, 1, "assistant", r"<\/s> and <\\/s> <s> [\INST] ["), (1, 2, None, None),
             (2, 5, "system", ""), (2, None, "user", "<"), (2, 5, "assistant", "/s>"), (None, 0, "assistant</s>", "é\n" * 9000), (2, 5, "system", "")]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string").withColumn("formatted", F.lit(1))
    formatted = format_conversations(rows)
    found = {r.conv_id: [tuple(t) for t in r.turns] for r in formatted.select("conv_id", read_conversation(F.col("formatted")).alias("turns")).collect()}
    order = lambda t: (t[1] is not None, t[1] or 0, t[2] or "", t[3] or "")
    assert found == {c: [(r or "", x or "") for _, _, r, x in sorted((t for t in turns if t[0] == c), key=order)] for c in (1, 2, None)}
    first = formatted.where("conv_id = 1").first()
    (span,) = first.loss_spans
    assert first.formatted[span.start:span.start + span.length].startswith(r"<\\/s> and")
    assert format_conversations(rows.limit(0)).isEmpty()


def test_no_control_string_stays_inside_a_text(spark):
    # Made-up turns that would also read back if they were not escaped.
    turns = [(1, 0, "user", "say [INST] or [/INST]"), (1, 1, "<s>", "<s> twice"), (1, 2, "user", "plain")]
    formatted = format_conversations(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    row = formatted.select("formatted", read_conversation(F.col("formatted")).alias("turns")).first()
    assert [row.formatted.count(mark) for mark in ("[INST]", "[/INST]", "</s>", "<s>")] == [3, 3, 3, 0]
    assert [tuple(t) for t in row.turns] == [t[2:] for t in turns]


@pytest.mark.parametrize("file", ["piece_bpe_32k.model", "byte_bpe_50k.json"])
def test_token_counts(spark, make_docs, tmp_path, file):
    texts = [None, "", " ", "  a  b ", "word word\nword</s> <s>", "é<|endoftext|>\t漢字", "a" * 5000, " lead", "trail  ", "\n \n"]
    path = os.path.join(os.environ["TOKENIZER_DIR"], file)
    if file.endswith(".model"):
        from sentencepiece import SentencePieceProcessor
        expected = [len(SentencePieceProcessor(model_file=path).encode(t or "")) for t in texts]
    else:
        from tokenizers import Tokenizer
        expected = [len(Tokenizer.from_file(path).encode(t or "", add_special_tokens=False)) for t in texts]
    cache = f"{tmp_path}/cache"
    for docs in (make_docs(*texts[:6]), make_docs(*texts, (3, texts[3]))):
        counted = count_tokens(docs, path, cache).collect()
        assert len(counted) == docs.count() and all(r.n_tokens == expected[r.doc_id] for r in counted)
    assert spark.read.parquet(cache).count() == len({t or "" for t in texts})  # each distinct text once


def test_warc_round_trip(spark, tmp_path):
    # Made-up pages; some hold a record mark, a whole record or only half of one.
    inner = "WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 4\r\n\r\nabcd\r\n\r\n"
    long = "<p>" + "x" * 200
    pages = [(1, "http://a.example/", inner), (2, None, long), (3, "http://b.example/ x\r\ny", long), (4, "u", None), (5, "u", ""), (6, "u", "WARC/1.1\r\n" * 3),
             (7, "u", "é" + inner * 2 + "WARC/1.1\r\nContent-Length: 99999\r\n\r\n" + long), (None, "u", long), (2, "u", long)]
    df = spark.createDataFrame(pages, "page_id long, url string, html string").coalesce(1)
    warc.write_warc(df, f"{tmp_path}/warc")
    found = sorted((r.page_id, r.record_type, r.refers_to, r.payload_bytes) for r in warc.read_warc(spark, f"{tmp_path}/warc").fillna("", ["page_id"]).collect())
    size = lambda html: len((html or "").encode())
    expected = sorted((str(p or ""), "revisit" if p in (3, None) else "response", "2" if p in (3, None) else None, size(h)) for p, _, h in pages)
    assert found == expected
