"""Main text of pages that were made up for the test."""

from __future__ import annotations

from time import process_time

import pytest

from petalflow.llm.main_text import content, extract_main_text, main_text, measure, parse

ASIDES = """<header><h1>Site</h1></header><nav><ul><li><a href="/a">Home</a><li><a href='/b'>News</a></ul></nav>
<div class="cookie-notice">We use cookies on this page, as you may know.</div><script>var t = "</p>" < 1;</script>"""
STORY = "<h1>Title &amp; more</h1><p>First   part with <b>bold</b> and a <a href=x>link</a>.<br>Next line.<p>Second &lt;part&gt;."
WANT = "Title & more\nFirst part with bold and a link. Next line.\nSecond <part>."
AFTER = """<div id="comments"><p>A reader wrote this rather long comment about the article here.</p></div>
<form><input name=q><button>Send</button></form><footer>&copy; Site, all rights reserved</footer>"""


@pytest.mark.parametrize("wrap", ["<article>{}</article>", "<main><div>{}</div></main>", "<div class='story'>{}</div>"])
def test_only_the_article_is_left(wrap):
    assert main_text(f"<html><head><title>T</title></head><body>{ASIDES}{wrap.format(STORY)}{AFTER}") == WANT


@pytest.mark.parametrize("wrap", [
    "<div class='content with-sidebar'><article>{}</article></div>", "<article class='post category-cookies'>{}</article>",
    "<article class='tag-social'>{}</article>", "<div class='content with-sidebar'><div>{}</div></div>"])
def test_listed_words_around_the_article_do_not_remove_it(wrap):
    page = f"{ASIDES}{wrap.format(STORY + ' It goes on.' * 20)}{AFTER}"
    for html in (page, f"<form action=x>{page}</form>"):
        assert main_text(html) == WANT + " It goes on." * 20


@pytest.mark.parametrize("comment", ["<p>{}</p>", "<article class='comment-body'>{}</article>"])
def test_long_comments_do_not_replace_the_text(comment):
    comments = "<div id='comments'>" + comment.format("A reader wrote this. " * 60) + "</div>"
    page = f"{ASIDES}<div class='story'>{STORY} {'It goes on. ' * 20}</div>{comments}"
    assert main_text(page) == WANT + " It goes on." * 20


def test_sections_beside_the_longest_one_are_kept():
    text = "<div><p>{}</p><p>{}</p></div>"
    page = f"<body>{ASIDES}<div>{text.format('One long part. ' * 9, 'More. ' * 20)}{text.format('Two. ' * 30, 'End. ' * 30)}</div>"
    assert [line.split(".")[0] for line in main_text(page).split("\n")] == ["One long part", "More", "Two", "End"]


@pytest.mark.parametrize("page,text", [
    (None, ""), ("", ""), ("<p></p>", ""), ("plain words", "plain words"), ("a < b and <i>c", "a < b and c"),
    ("<p>one</b></div>two", "onetwo"), ("<p title=\"a > b\">x", "x"), ("<!-- <p>no</p> --><p>yes", "yes"),
    ("<article>" + "<div>" * 5000 + "deep", "deep"), ("<p>" + "long " * 200_000, ("long " * 200_000).strip())])
def test_odd_pages(page, text):
    assert main_text(page) == text


def test_density_leaves_out_link_lists_that_no_word_marks():
    links = "<div>" + "".join(f"<p><a href='/{i}'>Entry {i}</a></p>" for i in range(30)) + "</div>"
    story = "<div>" + "".join(f"<p>{'A sentence of the story. ' * 12}</p>" for _ in range(6)) + "</div>"
    found = main_text(f"<body>{links}{story}{links}</body>")
    assert "Entry" not in found and found.count("\n") == 5
    nodes = parse(f"{links}{story}{links}")
    measure(nodes)
    assert nodes[0] not in content(nodes)


@pytest.mark.parametrize("page,text", [
    ("<html><head><title>t</title><meta name=a><body><p>kept", "kept"), ("<head><p>kept</p>", "kept"),
    ("<p title=don't>one</p><p>two's</p>", "one\ntwo's"), ("<p a='x > y' b = \"'>\">z", "z"), ("<p>a</p><!-- b <p>c</p>", "a")])
def test_pages_as_browsers_read_them(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize("page", ["<a " * 50_000, "<font>" * 50_000 + "x", "<a b='" * 50_000 + ">", "<p><i>" * 30_000 + "</p>" * 30_000])
def test_malformed_pages_take_linear_time(page):
    begun = process_time()
    main_text(page)
    assert process_time() - begun < 10


def test_rows(spark):
    pages = spark.createDataFrame([(1, None, None, "x"), (2, "u", "<p>a</p>", "y"), (2, "u", "<p>a</p>", "y")],
                                  "page_id long, url string, html string, text string")
    assert sorted(map(str, extract_main_text(pages).collect())) == sorted(map(str, [
        "Row(page_id=1, url=None, text='', n_chars=0)", *["Row(page_id=2, url='u', text='a', n_chars=1)"] * 2]))
    assert extract_main_text(pages.limit(0)).count() == 0
