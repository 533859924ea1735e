"""Web archives, page text and piece tokens, on pages made up for the tests."""

import base64
import hashlib
import os

import pytest

from veracity.llm.page_text import page_text, render_page
from veracity.llm.piece_tokens import load_pieces, piece_tokens
from veracity.llm.web_archive import capture_history, captures, merge_runs, write_archives

TIME = "2024-01-01T00:00:00Z"


def test_archives_round_trip(spark, tmp_path):
    pages = [(3, "http://b.example/x", "same"), (1, "http://www.a.example/", "same"), (2, None, None), (4, "u\nv", ""),
             (5, "http://[bad", "x\r\n\r\nWARC/1.0\r\n"), (6, "http://a.example/ü", "é" * 5000)]
    table = spark.createDataFrame([(*p, 0) for p in pages], "page_id long, url string, html string, first int")
    write_archives(table.repartition(3), f"{tmp_path}/w", TIME)
    rows = capture_history(captures(spark, f"{tmp_path}/w"), 3).collect()
    payloads = {i: (html or "").encode() for i, _, html in pages}
    for row in rows:
        payload = payloads[row.page_id]
        first = min(i for i, p in payloads.items() if p == payload)
        assert row.payload_bytes == len(payload)
        assert row.payload_digest == base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert (row.record_type, row.refers_to) == (
            ("response", None) if first == row.page_id else ("revisit", first))
    keys = [(r.url_key, r.captured_at, r.page_id) for r in rows]
    assert len(rows) == len(pages) and keys == sorted(keys)


def test_merge_runs():
    runs = [[("a", "1", 1), ("c", "1", 2)], [], [("a", "1", 0), ("b", "1", None), ("b", "1", 3)]]
    assert list(merge_runs(runs)) == [("a", "1", 0), ("a", "1", 1), ("b", "1", None), ("b", "1", 3), ("c", "1", 2)]
    assert list(merge_runs([])) == []


def test_visible_text(spark):
    html = ("<title>t</title><p>a<p>b &amp; c<ul><li>one<li>two<ol><li>x</ol></ul><table><tr><th>Name<th>N"
            "<tr><td>ann<td>12</table><div style='display: none'>no<p>no</div>end<br>line<script>x<y</script>")
    text = "a\n\nb & c\n\n- one\n- two\n  1. x\n\nName  N\nann   12\n\nend\nline"
    assert render_page(html) == text
    pages = spark.createDataFrame([(1, html), (2, None), (3, "</td></table><li>")], "page_id long, html string")
    assert {r.page_id: r.text for r in page_text(pages).collect()} == {1: text, 2: "", 3: "-"}


@pytest.mark.parametrize("html, text", [
    ("<head><title>t</title><meta charset=utf-8><p>a<p>b", "a\n\nb"),
    ("<html><head>\n<style>x</style>\nplain <b>text</b>", "plain text"),
    ("<head><noscript><img></noscript><title>t</title></head>a", "a"),
    ("<p>pick <select><option>one<option>two</select> now", "pick\none\ntwo\nnow"),
    ("a<textarea>x &amp; <b>y</b></textarea>b", "a\nx & <b>y</b>\nb"),
    ("a<textarea>to the end", "a\nto the end"),
    ("<svg><title>t</title><desc>d</desc><text>up</text><path d='M0'/><text>down</text></svg>", "up\ndown"),
    ("so <math><mi>x</mi><mo>=</mo><mn>1</mn><annotation>x=1</annotation></math>", "so x=1"),
])
def test_all_that_readers_see(html, text):
    assert render_page(html) == text


def test_pieces_match_the_library(spark):
    from sentencepiece import SentencePieceProcessor

    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    texts = ["", None, "  a  b ", "Hello wörld 你好 \U0001F600 \n\tx", "$$$ <s> <0x41>", "unbelievable internationalisation",
             "def f(x):\n    return x", "ab" * 300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    library = SentencePieceProcessor(model_file=path)
    for row in piece_tokens(docs, path).collect():
        assert row.ids == library.encode(texts[row.doc_id] or "")
        assert row.restored and row.n_pieces == len(row.ids)
    with open(path, "rb") as file:
        assert load_pieces(file.read()).decode(library.encode("a b")) == "a b"


def test_all_that_readers_see_is_shown():
    assert render_page('<p><span aria-hidden="true">seen</span> <input type="submit" value="Send"><input value="typed">') == "seen Send"
    assert render_page('<ol start="4"><li>a<li value="9">b<li>c</ol>') == "4. a\n9. b\n10. c"
    table = "<table><tr><td colspan=2>ab<td>c<tr><td>d<td>e<td>f</table>"
    first, second = render_page(table).split("\n")
    assert first.index("c") == second.index("f")


def test_very_many_open_elements():
    assert render_page("<b>x" * 100_000) == "x" * 100_000
