import random

import pytest

from tests.llm.samples import generate_text
from tests.support import collect_rows
from tillhouse.llm.main_text import extract_main_text, main_text
from tillhouse.llm.queries import page_texts

FIRST, SECOND, NOISE = (
    ", ".join(generate_text(seed + part, 8) for part in range(4))
    for seed in (10, 20, 30)
)
MENU = "<ul>" + "<li><a href='/x'>Some other section</a>" * 6 + "</ul>"
ARTICLE_HTML = f"<h1>Title</h1><p>{FIRST}<h2>More</h2><p>{SECOND}</p><p>End</p>"
EXPECTED = f"Title\n\n{FIRST}\n\nMore\n\n{SECOND}\n\nEnd"

LAYOUTS = {
    "semantic": f"<header><h1>Site</h1></header><nav>{MENU}</nav><article>{ARTICLE_HTML}</article><footer>{NOISE * 5}",
    "named": f"<div class='has-sidebar'><div id=story>{ARTICLE_HTML}</div><div class=sideBar2 role=complementary>{NOISE * 5}",
    "unnamed": f"<div><div class=a>{MENU}</div><div class=n>{NOISE}</div><div class=b>{ARTICLE_HTML}</div>"
    f"<div class=c>{NOISE}",
    "long comments": f"<div class=b>{ARTICLE_HTML}</div><div class=c>"
    + f"<div class=d><p>{NOISE * 3}</p></div>" * 9,
    "nested comments": f"<article>{ARTICLE_HTML}<section><article><p>{NOISE * 9}</p></article></section></article>",
    "inner advert": f"<main>{ARTICLE_HTML.replace('<h2>', f'<div class=ad-slot><p>{NOISE}</div><h2>')}{MENU}</main>",
    "unnamed boxes inside": f"<div class=b>{ARTICLE_HTML.replace('<h2>', '<div class=x>Buy it now!</div><h2>')}<div class=c>"
    + "<div class=d><p>I liked it, thanks.</p></div>" * 4,
    "anonymous": f"<div><div><h1><a href='/'>Site</a></h1>{MENU}</div><div><p>{NOISE}</div><div>{ARTICLE_HTML}</div>",
    "sidebar in main": f"<main><div class=b>{ARTICLE_HTML}</div><div class=c><p>{NOISE}</div></main>",
    "split in parts": f"<div><h1>Title</h1><div><p>{FIRST}<h2>More</h2></div><div><p>{SECOND}<p>End</div></div>",
    "sections": f"<article><header><h1>Title</h1></header><section><p>{FIRST}</section>"
    f"<section><h2>More</h2><div><p>{SECOND}</div></section><ul><li>End</ul></article>",
    "separate title": f"<div class=p><h1>Title</h1><div class=t>{ARTICLE_HTML[14:]}</div></div><div class=f>{NOISE}</div>",
    "wrapped in a form": f"<form><div class=m>{MENU}</div><div>{ARTICLE_HTML}</div><button>Send</button></form>",
    "table": f"<table><tr><td>{MENU}<td>{ARTICLE_HTML}<tr><td>Written by somebody.</table>",
    "bare": f"<title>Site</title><div>Welcome.</div>{ARTICLE_HTML}<script>a = '</p><p>'</script><p hidden>{NOISE}<!-- <p>x",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(layout):
    assert main_text(LAYOUTS[layout]) == EXPECTED


def test_decodes_html_entities_and_normalizes_whitespace():
    page = "<P title='a > b'> 1 &lt; 2&nbsp;&amp;amp;\n <b>bo</b>ld<br>&#233;&#x1F600; < 3</b></P>"
    assert main_text(page) == "1 < 2 &amp; bold é\U0001f600 < 3"


def test_handles_malformed_and_large_pages():
    rng = random.Random(0)
    fragments = "< > </ <p> </p> <td> <tr> <li> <a> </a> <h1> <article> </div> <div> x. &# ' =".split()
    for _ in range(3000):
        main_text("".join(rng.choices(fragments, k=25)))
    assert main_text("<div>" * 20_000 + "Deep.") == "Deep."
    assert main_text("<p>&#" + "9" * 5000 + ";") == "�"
    assert len(main_text(f"<p>{FIRST}" * 5000)) == (len(FIRST) + 2) * 5000 - 2


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, "old"),
        (2, "", None),
        (3, f"<nav>{MENU}</nav>", None),
        (None, "Hi.", None),
        (None, "Hi.", None),
    ]
    pages = spark.createDataFrame(rows, "page_id long, html string, text string")
    assert collect_rows(extract_main_text(pages), "page_id", "text") == [
        (None, "Hi.")
    ] * 2 + [(1, ""), (2, ""), (3, "")]
    assert extract_main_text(pages.limit(0)).count() == 0


def test_page_texts_excludes_markup_and_footers(spark, tiny_dir):
    for text, n_chars in collect_rows(page_texts(spark, tiny_dir), "text", "n_chars"):
        assert 0 < len(text) == n_chars and "©" not in text and "track(" not in text
