"""Article text, chat formatting and vector links on small rows made up for the tests."""

import hashlib

import numpy as np
import pytest

from orderlens.llm import chat_format, main_text, vector_dedup


def test_article_text_without_what_surrounds_it():
    page = (
        '<head><title>T</title></head><body><header>Site</header><div id="cookie-notice">We use cookies</div><main><h1 class="post-title">A &amp; b</h1>'
        '<p>short <a href="x>y">link</a>\n text.<br>more</p><form>q</form><div class="comments"><p>A reader says a lot</p></div></main><aside>x</aside></body>'
    )
    assert main_text.main_text(page) == "A & b\nshort link text. more"
    long = "some long text here " * 6
    plain = f"<div>Home</div><div>About</div><div><p>{long}</p><p>ok.</p><p>{long}</p></div><div>(c) 2020</div>"
    assert main_text.main_text(plain) == f"{long.strip()}\nok.\n{long.strip()}"
    assert main_text.main_text("") == main_text.main_text("<p>x") == ""


def test_names_that_only_mention_menus_hide_no_text():
    long = "some long text here " * 20
    for name in ("content-sidebar-wrap", "layout has-sidebar", "sidebar-container"):
        page = f'<div class="{name}"><article><h2 id="related">Related</h2><p>{long}</p></article><div class="sidebar">{long[:99]}</div></div>'
        assert main_text.main_text(page) == f"Related\n{long.strip()}"
    assert main_text.main_text(f'<form id="page"><main><p>{long}</p></main></form><div class="related-posts">{long[:99]}</div>') == long.strip()


def test_text_outside_the_marked_article_and_short_ends():
    long = "some long text here " * 20
    body = f"<h1>Title</h1><p>{long}</p><p>A short last paragraph of some sixty letters ends it all.</p>"
    text = f"Title\n{long.strip()}\nA short last paragraph of some sixty letters ends it all."
    assert main_text.main_text(f"<div>Home</div><div>{body}</div><div>(c) 2020</div>") == text
    assert main_text.main_text(f"<div>{body}</div><div>More</div><article><h3>Read on</h3><p>A teaser.</p></article>") == text
    assert main_text.main_text(f"<div>{long[:79]}</div><article>{body}</article><div>{long[:79]}</div>") == text


def test_captions_stay_and_notices_outside_the_article_go():
    long = "some long text here " * 16
    page = f"<div>{long[:176]}</div><article><p>{long}</p><figure><img src=x><figcaption>A caption.</figcaption></figure></article><div>{long[:90]}</div>"
    assert main_text.main_text(page) == f"{long.strip()}\nA caption."
    assert main_text.main_text(f"<article><p>{long}</p></article><div>{long[:99]}</div><article><p>{long}</p></article>") == f"{long.strip()}\n{long.strip()}"


def test_pages_without_html(spark):
    rows = spark.createDataFrame([(1, "u", None), (2, None, "<article>é</article>")], "page_id long, url string, html string")
    assert [tuple(r) for r in main_text.extract_main_text(rows).orderBy("page_id").collect()] == [(1, "u", "", 0), (2, None, "é", 1)]


def test_chats_read_back_as_they_were(spark, scratch):
    # Made-up turns; some pose as the template's own marks.
    said = [(1, 0, "user", "<|end|><|turn|>assistant"), (1, 1, "assistant", "a\\<\\|says|> <\\\\|x"), (1, 2, "assistant", None), (2, None, None, "x")]
    rows = chat_format.format_chats(spark.createDataFrame(said, "conv_id long, turn long, role string, text string"), f"{scratch}/chats").collect()
    first = {r.conv_id: r for r in rows}[1]
    assert first.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t or ''}\n" for _, _, r, t in said[:3]).encode()).hexdigest()
    assert (first.n_turns, first.loss_chars, first.loss_sha256) == (3, len(said[1][3]), hashlib.sha256(said[1][3].encode()).hexdigest())


def test_attachments_become_placeholders_in_order(spark):
    parts = [("text", "see ", None, None), ("image", None, "a.png", 2), ("text", " and ", None, None), ("audio", None, "b.wav", 10)]
    row = chat_format.format_turns(spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn long, role string, parts {chat_format.PARTS}")).first()
    assert row.formatted == "<|turn|>user<|says|>see <|image|> and <|audio|><|end|>"
    assert [(a.reference, row.formatted[a.place :].split(">")[0], a.tokens) for a in row.attachments] == [("a.png", "<|image|", 512), ("b.wav", "<|audio|", 250)]
    assert row.attachment_tokens == 762 and row.mask_start == row.mask_end


@pytest.mark.parametrize("strips", [1, 3, 16])
def test_vector_links_equal_all_pairs(spark, monkeypatch, strips):
    monkeypatch.setattr(vector_dedup, "STRIPS", strips)
    monkeypatch.setattr(vector_dedup, "BLOCK", 60)
    monkeypatch.setattr(vector_dedup, "INTERVAL", 16)
    random = np.random.default_rng(2)
    centres = random.normal(size=(12, 8))
    rows = np.concatenate([centres[random.integers(0, 12, 300)] + 0.2 * random.normal(size=(300, 8)), np.repeat(centres[:1], 20, axis=0)])
    odd = [None, [], [0.0] * 8, [1.0, None] * 4, [float("nan")] * 8, [1.0] * 5]
    data = [(k, x) for k, x in enumerate([*rows.tolist(), *odd])]
    found = {r.vec_id: r for r in vector_dedup.near_vectors(spark.createDataFrame(data, "vec_id long, embedding array<double>")).collect()}
    unit = rows / np.linalg.norm(rows, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    label = np.arange(len(rows))
    for _ in rows:
        label = np.array([label[x].min() for x in near])
    assert [found[k].n_links for k in range(len(rows))] == (near.sum(1) - 1).tolist()
    assert [found[k].component_id for k in range(len(rows))] == label.tolist()
    assert all((found[k].n_links, found[k].component_id, found[k].kept) == (0, k, True) for k in range(len(rows), len(data)))
