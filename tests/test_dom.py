"""Tree construction and element selection on small hand-written pages."""

from crawlframe.operators.dom import Document, Match, css, follow
from crawlframe.operators.elements import Field, Selection, extract_items


def tags_under(doc, i):
    return [doc.tags[j] for j in doc.descendants(i, None)]


def test_unclosed_list_items_are_siblings():
    doc = Document("<ul><li>a<li>b<li><span>c</span></ul>")
    lis = doc.by_tag()["li"]
    assert [doc.text(i) for i in lis] == ["a", "b", "c"]
    assert all(doc.end[i] < lis[k + 1] for k, i in enumerate(lis[:-1]))


def test_block_start_closes_open_paragraph():
    doc = Document("<p>one<div>two</div><p>three")
    ps = doc.by_tag()["p"]
    assert [doc.text(i) for i in ps] == ["one", "three"]
    div = doc.by_tag()["div"][0]
    assert doc.text(div) == "two"


def test_script_text_is_not_markup():
    doc = Document('<head><script>var s = "</li>";</script></head><body><ul><li>x</li></ul>')
    assert len(doc.by_tag()["li"]) == 1
    assert doc.text(doc.by_tag()["script"][0]) == 'var s = "</li>";'


def test_void_elements_hold_nothing():
    doc = Document('<div><img src="a.jpg"><span>t</span></div>')
    img = doc.by_tag()["img"][0]
    assert doc.end[img] == img
    assert doc.text(doc.by_tag()["div"][0]) == "t"


def test_entities_and_comments():
    doc = Document("<p>a &amp; b<!-- hidden --> &eacute;</p>")
    assert doc.text(doc.by_tag()["p"][0]) == "a & b é"


def test_head_elements_after_head_close_stay_in_head():
    doc = Document("<html><head><title> T </title></head><link rel=canonical href=x><nav><a href=/>h</a></nav>")
    head = doc.by_tag()["head"][0]
    assert "link" in tags_under(doc, head)
    assert "nav" not in tags_under(doc, head)
    assert doc.text(doc.by_tag()["title"][0]) == " T "


def test_stray_end_tag_does_not_cross_special_elements():
    doc = Document("<ul><li><div>a</span>b</div></li></ul>")
    div = doc.by_tag()["div"][0]
    assert doc.text(div) == "ab"


def test_end_tag_closes_nested_formatting():
    doc = Document('<var class="duration"><b>1:40</var><span>x</span>')
    var = doc.by_tag()["var"][0]
    assert doc.text(var) == "1:40"
    assert "span" not in tags_under(doc, var)


def test_duplicate_attribute_keeps_first():
    doc = Document('<a href="/one" href="/two">x</a>')
    assert doc.attrs[doc.by_tag()["a"][0]]["href"] == "/one"


def test_class_token_and_first_match():
    doc = Document('<div class="player main"><span class="count">1</span><span class="count">2</span></div>')
    hits = follow(doc, [-1], (css("div", "player", first=True), css("span", "count", first=True)))
    assert [doc.text(i) for i in hits] == ["1"]
    assert follow(doc, [-1], (css("div", "play"),)) == []


def test_alternative_steps_keep_document_order():
    doc = Document('<img src="1"><a href="2">x</a><img><a>y</a><img src="3">')
    step = (Match("a", has=("href",)), Match("img", has=("src",)))
    hits = follow(doc, [-1], (step,))
    assert [doc.attrs[i].get("href") or doc.attrs[i].get("src") for i in hits] == ["1", "2", "3"]


def test_scope_item_and_require():
    html = (
        '<div class="album"><a href="/albums/x">x</a></div>'
        '<div class="album"><a href="/albums/y">y</a><a href="/album/7">7</a><a href="/album/8">8</a></div>'
    )
    sel = Selection(
        item=(css("div", "album"),),
        fields=(("a", Field((Match("a", contains=(("href", "/album/"),)),), ("@href",))),),
        require=("a",),
    )
    rows = extract_items(html, sel)
    assert rows == [{"a": [{"href": "/album/7"}, {"href": "/album/8"}]}]


def test_truncated_page_still_parses():
    doc = Document('<div class="section"><ul><li><a href="/watch.php?key=v1" title="t">')
    assert doc.attrs[doc.by_tag()["a"][0]]["title"] == "t"


def test_title_is_text_only_and_decoded():
    doc = Document("<head><title>A <b>bold</b> &amp; co</title></head>")
    assert doc.text(doc.by_tag()["title"][0]) == "A <b>bold</b> & co"
    assert "b" not in doc.by_tag()


def test_end_of_file_inside_a_tag_drops_it():
    doc = Document('<body><p>kept text<a hre')
    assert doc.text(doc.by_tag()["p"][0]) == "kept text"
    assert "a" not in doc.by_tag()


def test_less_than_in_text_and_bogus_markup():
    doc = Document("<p>1 < 2 <!DOCTYPE x><?pi?></ >ok</p>")
    assert doc.text(doc.by_tag()["p"][0]) == "1 < 2 ok"


def test_attribute_references_follow_the_attribute_rule():
    doc = Document('<a href="/s?a=1&param=2&copy=3&amp;x&#47;y&copy z&notin;">t &param</a>')
    a = doc.by_tag()["a"][0]
    assert doc.attrs[a]["href"] == "/s?a=1&param=2&copy=3&x/y© z∉"
    assert doc.text(a) == "t ¶m"


def test_references_with_thousands_of_digits():
    digits = "9" * 5000
    page = Document(f'<title>&#{digits};</title><p title="&#{digits};">&#{digits};&#{"0" * 5000}65;</p>')
    assert page.texts == ["\ufffd", "\ufffdA"]
    assert page.attrs[page.tags.index("p")] == {"title": "\ufffd"}
