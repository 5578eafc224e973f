"""Chat formatting, page text and web archives: round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import io
import random
import time
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pytest

from marketstar.llm import chat, page_text, warc
from marketstar.llm.page_blocks import blocks


@pytest.mark.parametrize("text", ["", "plain", "<|turn|><|turn|>", "<<SYS>>", chat.ESCAPE, f"<{chat.ESCAPE}|turn|>",
                                  "</s>[INST] ok [/INST]" + chat.ESCAPE * 3, "<|im_start|" + chat.ESCAPE + ">"])
def test_escape_is_reversible_and_breaks_control_strings(text):
    out = chat.escape(text)
    assert chat.unescape(out) == text and not any(c in out for c in chat.CONTROL)


def test_conversations_read_back(spark):
    # Made-up turns, with control strings, a missing role and text, and a repeated row.
    turns = [(1, 0, "user", "<|end|> hi é 🙂"), (1, 1, "assistant", "</s>\n ok "), (1, 2, "assistant", None), (1, 3, None, "x"),
             (2, 0, "assistant", "a" * 70_000), (2, 0, "assistant", "a" * 70_000), (None, 5, "user", "alone")]
    frame = spark.createDataFrame([(*t, 1) for t in turns], "conv_id long, turn long, role string, text string, ids int")
    tokenizer = chat.read_tokenizer()
    formatted = chat.format_conversations(frame, tokenizer)
    got = {r.conv_id: r for r in chat.digests(formatted, tokenizer).collect()}
    for conv in (1, 2, None):
        own = [(r or "", t or "") for c, _, r, t in turns if c == conv]
        loss = "".join(t for r, t in own if r == "assistant")
        sha = lambda s: hashlib.sha256(s.encode()).hexdigest()
        assert (got[conv].n_turns, got[conv].turns_sha256) == (len(own), sha("".join(f"{r}\n{t}\n" for r, t in own)))
        assert (got[conv].loss_chars, got[conv].loss_sha256) == (len(loss), sha(loss))


def test_blocks_of_untidy_html():
    page = ("<title>no</title><script>var t='</p>';</script><p>a <b>b</b>c<br>d<p>&lt;e&gt;&nbsp; f</div><li class=\"x-menu\">"
            "<a href='/'>g</a><!-- no --> h<style>p{}")
    assert [(t, n) for _, t, n in blocks(page)] == [("a bc d", 0), ("<e> f", 0), ("g h", 1)]
    assert list(blocks(page))[-1][0] == ("<li>", "x", "menu")
    assert list(blocks("")) == list(blocks("<p> </p>")) == []


@pytest.mark.parametrize("tag", ["<svg-icon></svg-icon>", "<title-bar>", "<template-x name='a'></template-x>", "<svg/>",
                                 "<svg class='a>b' />", "<SVG\nwidth='1'/>", "<svg><path d='M0'/><text>no</text></svg>"])
def test_text_after_icons_and_custom_elements_stays(tag):
    assert [t for _, t, _ in blocks(f"<p>a</p>{tag}<p>b</p>")] == ["a", "b"]


def test_held_out_pages(spark):
    model, rng, wrong, total = page_text.train(), random.Random(77), 0, 0
    for _ in range(200):
        found = list(blocks(page_text.invented_page(rng)))
        if found:
            own = [(p, t.lstrip(page_text.MAIN + page_text.OTHER) or "x", n) for p, t, n in found]
            says = model.scores(*page_text.vectors(own), np.array([len(own)])) > 0
            wrong += int((says != [t[0] == page_text.MAIN for _, t, _ in found]).sum())
            total += len(found)
    assert wrong <= 0.01 * total
    pages = spark.createDataFrame([(1, None, None), (2, "u", ""), (3, "u", "<nav>Home</nav><article><h1>A &amp; b</h1><p>Some text, and more of it.</article>")],
                                  "page_id long, url string, html string")
    assert {r.page_id: r.text for r in page_text.extract(pages).collect()} == {1: "", 2: "", 3: "A & b Some text, and more of it."}


def test_archives_read_back(spark):
    pages = [(3, "http://a", "same"), (1, "http://b\r\nX: y", "same"), (2, None, None), (4, "u", ""), (5, "u", "é" * 200_000),
             (3, "http://a", "same"), (None, "u", "\r\n\r\nWARC/1.1\r\n")]
    got = warc.archived_pages(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    kinds = Counter((r.page_id, r.payload_bytes, r.record_type, r.refers_to) for r in got)
    assert kinds == {(1, 4, "response", None): 1, (2, 0, "response", None): 1, (3, 4, "revisit", 1): 2, (4, 0, "revisit", 2): 1,
                     (5, 400_000, "response", None): 1, (None, 14, "response", None): 1}


def test_cut_archive_is_an_error():
    data, _ = warc.response(1, "u", b"x" * 5000, 0, "2024-01-01T00:00:00Z")
    whole = zlib.compressobj(wbits=31)
    stream = whole.compress(data[:-700]) + whole.flush()
    with pytest.raises(EOFError):
        list(warc.Records(io.BytesIO(stream)))


def test_markup_with_open_quotes_is_read_once():
    # Deliberately broken markup: quotes that never close, before and after a > inside them.
    for page, least in (("<a '" * 300_001, 1_200_000), ("<a '>' " * 200_001, 400_000), ("<a <b " * 200_001 + "'", 1_200_000)):
        began = time.process_time()
        assert sum(len(t) for _, t, _ in blocks(page)) >= least
        assert time.process_time() - began < 10
    assert [t for _, t, _ in blocks("<p title='a>b'>x</p><p title='>y</p><p>z")] == ["x", "y", "z"]


def test_long_and_deep_pages_are_labelled_in_stretches():
    model = page_text.train()
    page = "<nav>" + "<div>Home</div>" * 300 + "</nav><article>" + "<p>Some text, and more of it.</p>" * 700 + "</article>"
    found = list(blocks(page))
    whole = model.scores(*page_text.vectors(found), np.array([len(found)]))
    assert np.allclose(whole, model.long_scores(found, at_once=64), atol=1e-3)

    tracemalloc.start()
    deep = "<div class='a'>x" * 10_000
    texts = page_text.main_texts(model, ["<article><p>Some text, and more of it.</p></article>"] * 127 + [page * 12, deep])
    assert tracemalloc.get_traced_memory()[1] < 400 << 20
    tracemalloc.stop()
    assert texts[:127] == ["Some text, and more of it."] * 127 and len(texts[127]) > 0
