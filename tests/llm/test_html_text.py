"""Main text on made-up layouts."""

from crawlframe.llm.html_text import main_text

LONG = "The river runs past the old mills and over the stones while all of the people in the town are on their way home from work."
MORE = "It was not the first time that the bridge had been closed for the night, and nobody who lived near it was in a hurry."
MENU = '<nav><a href="/">Home</a><a href="/b">Shop</a></nav>'


def test_page_inside_one_form():
    for text in (f"<p>{LONG}</p><p>{MORE}</p>", f"<article><p>{LONG}</p><p>{MORE}</p></article>"):
        assert main_text(f"<body><form action='/'>{MENU}<div>{text}</div><input name='q'></form></body>") == f"{LONG}\n{MORE}"


def test_forms_beside_the_text_go():
    sign_up = "<form><p>Give us your address and the news of the week will be in your mail on every Monday of the year.</p></form>"
    assert main_text(f"<body><article><p>{LONG}</p>{sign_up}<p>{MORE}</p></article></body>") == f"{LONG}\n{MORE}"


def test_linked_paragraph_inside_an_article():
    linked = '<p>See <a href="/r">the full report on the closing of the bridge</a>.</p>'
    links = '<ul><li><a href="/1">Other news of the day</a></li><li><a href="/2">More news</a></li></ul>'
    expected = f"{LONG}\nSee the full report on the closing of the bridge.\n{MORE}"
    assert main_text(f"<body><article><p>{LONG}</p>{linked}<p>{MORE}</p>{links}</article></body>") == expected


def test_title_in_a_header_around_no_article():
    site = "<header><h1>The Daily Stone</h1></header>"
    page = f"<body>{site}<div><header><h2>Bridge closed</h2></header><p>{LONG}</p><p>{MORE}</p></div></body>"
    assert main_text(page) == f"Bridge closed\n{LONG}\n{MORE}"
    assert main_text(page.replace("<h2>Bridge closed</h2>", f"<h2>Stone</h2>{MENU}")) == f"{LONG}\n{MORE}"
