"""The pages are made up for the tests."""

from meteostar.llm.page_text import main_text, page_texts

WORDS = "Long sentences of the story go on here, one after another, until the end. " * 3
PAGE = f"""<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a="</p>";</script></head><body>
<header><p>Site name and a long slogan that nobody reads at all</p></header>
<nav><ul><li><a href="/a">Home</a></li><li><a href="/b">News</a></li></ul></nav>
<div class="cookie-notice"><p>{WORDS}</p></div><!-- ad --><div class="ad">Buy things now.</div>
<article><h1>Title &amp; more</h1><p><b>{WORDS}<br><p>Short.</p><p>caf&eacute;
 au  lait {WORDS}</p><form><input value="x"><p>Your mail address please</p></form></article>
<aside><p>{WORDS}</p></aside><section id="comments"><p>I agree. {WORDS}</p></section>
<footer>&copy; site</footer></body></html>"""


def test_article_is_kept_and_the_rest_is_not():
    assert main_text(PAGE).split("\n") == ["Title & more", WORDS.strip(), "Short.", f"café au lait {WORDS.strip()}"]


def test_pages_without_marks_are_told_by_their_ratio():
    links = "".join(f'<li><a href="/{i}">Link {i}</a></li>' for i in range(30))
    page = f"<body><div><ul>{links}</ul></div><div><p>{WORDS}</p><p>{WORDS}</p></div><div><ul>{links}</ul></div></body>"
    assert main_text(page) == f"{WORDS.strip()}\n{WORDS.strip()}"


def test_wrappers_around_the_page_keep_its_text():
    story = f"<h1>Title</h1><p>{WORDS}</p><p>{WORDS}</p>"
    want = f"Title\n{WORDS.strip()}\n{WORDS.strip()}"
    nav, comments = "<nav><p>Home and more</p></nav>", f'<div id="comments"><article class="comment"><p>{WORDS * 9}</p></article></div>'
    for page in (
        f'<form id="aspnetForm">{nav}<article>{story}</article>{comments}</form>', f'<form id="aspnetForm">{nav}<div>{story}</div></form>',
        f'<div class="content has-sidebar">{story}</div>', f'<div class="with-sidebar"><article>{story}</article></div>',
        f'<div class="sidebar"><main>{story}</main></div>', f'<div class="widget"><article>{story}</article></div>',
        f'<article><header class="entry-header"><h1>Title</h1></header><p>{WORDS}</p><p>{WORDS}</p></article>{comments}',
        f'<article>{story}</article><div class="site-footer"><p>{WORDS}</p></div><aside><article><p>{WORDS}</p></article></aside>',
    ):
        assert main_text(f"<body>{page}</body>") == want, page[:60]


def test_end_tags_may_be_left_out():
    text = WORDS.strip()
    for page, want in (
        (f"<html><head><title>T</title><meta charset=utf-8><body><p>{WORDS}", text),
        (f"<head><title>T</title><p>{WORDS}<p>{WORDS}", f"{text}\n{text}"),
        (f"<head><title>T</title>{WORDS}", text),
        (f'<div><p class="ad">Buy now.<p>{WORDS}<p>{WORDS}</div>', f"{text}\n{text}"),
        (f'<ul><li class="ad">Buy now.<ul><li>Here</ul><li>{WORDS}</ul>', text),
        (f'<table><tr class="ad"><td>Buy now.<tr><td hidden>x<td>{WORDS}</table>', text),
        (f"<datalist><option>a<option>b</datalist><p>{WORDS}", text),
    ):
        assert main_text(page) == want, page[:60]


def test_short_table_cells_of_an_article_are_kept():
    cells = [f"{i:02}" for i in range(12)]
    table = "<table>" + "".join(f"<tr><td>{a}</td><td>{b}</td></tr>" for a, b in zip(cells[::2], cells[1::2])) + "</table>"
    for tag in ("article", "main"):
        assert main_text(f"<{tag}><p>{WORDS}</p>{table}<p>{WORDS}</p></{tag}>").split("\n") == [WORDS.strip(), *cells, WORDS.strip()]


def test_odd_pages(spark):
    rows = [(1, "u", None), (2, None, ""), (3, "u", "<p>"), (None, "u", "plain text"), (3, "u", "</div></p><b>x"), (4, "u", "<p>" + "a b " * 90_000),
            (6, "u", "<article><p>a\x0bb\n</p></article>")]
    pages = spark.createDataFrame([(*r, "t") for r in rows], "page_id long, url string, html string, text string")
    found = page_texts(pages).collect()
    assert [r["text"] for r in found] == ["", "", "", "plain text", "x", ("a b " * 90_000).strip(), "a b"]
    assert all(r["n_chars"] == len(r["text"]) for r in found)
    assert page_texts(pages.limit(0)).count() == 0


def test_every_block_of_an_article_stays():
    # Made-up pages whose paragraphs are div and section elements of very different lengths.
    long, short = ["A paragraph of the article with many words in it. " * 6 + str(i) for i in range(3)], [f"Short {i}." for i in range(8)]
    mixed = [long[0], *short[:4], long[1], *short[4:], long[2]]
    menu = "<nav><a href=x>Home</a> <a href=x>News</a></nav>"
    advert = "<div class='ad-box'>Buy this now, it is the best offer of the year for everybody.</div>"
    divs = "".join(f"<div>{t}</div>" for t in mixed)
    assert main_text(f"<body>{menu}<main>{divs}{advert}</main><footer>Imprint</footer></body>").split("\n") == [t.strip() for t in mixed]
    nested = "".join(f"<section><div><div>{t}</div></div></section>" for t in long) + "".join(f"<div>{t}</div>" for t in short[:3])
    assert main_text(f"<body>{menu}<article><h1>Title</h1>{nested}{advert}</article></body>").split("\n") == ["Title", *long, *short[:3]]
