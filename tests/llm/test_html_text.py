import time

import pytest

from stockflow.llm.html_text import extract_main_text, main_text

MENU = "<nav><ul><li><a href='/a'>Home</a></li><li><a href='/b'>News of the day</a></li></ul></nav>"


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (None, ""),
        ("", ""),
        ("plain", ""),
        (f"<html><head><title>T</title></head><body>{MENU}<article><h1>Big  news</h1><p>It &amp; she\n said.</p></article>", "Big news\nIt & she said."),
        ("<article><p>one<br>two<p>three &lt;b&gt;</article><footer>Contact</footer>", "one two\nthree <b>"),
        ("<article><p>kept</p><div class='comments'><p>I was first to say so</p></div><p>kept too</p></article>", "kept\nkept too"),
        ("<article><script>var a='<p>x</p>'</script><style>p{}</style><!-- <p>y</p> --><p>z</p></article>", "z"),
        ("<article><p title='a > b'>quoted</p><form><label>Name</label><input></form></article>", "quoted"),
        ("<article><p>cut off in a ta<a hre", "cut off in a ta"),
        ("<main><p>caf&eacute; &#8364;5</main><aside><p>" + "Read more here " * 20 + "</aside>", "café €5"),
    ],
)
def test_main_text(page, text):
    assert main_text(page) == text


@pytest.mark.parametrize(
    ("page", "text"),
    [
        ("<div class='content with-sidebar'><article><p>kept</p></article></div>", "kept"),
        ("<div id='search'><div class='ad-free'><main><p>kept</p></main></div></div>", "kept"),
        ("<article class='post has-comments'><svg/><p>kept</p><svg viewBox='0 0 1 1' /><p>too</p><svg><text>x</text></svg></article>", "kept\ntoo"),
        ("<article><p>kept</p></article><section class='comments'><article><p>I was first to say so</p></article></section>", "kept"),
        ("<article><p>kept</p><div class='post-comments'><p>Me too</p></div><div class='article-share'><p>Send it</p></div></article>", "kept"),
    ],
)
def test_names_of_wrappers(page, text):
    assert main_text(page) == text


def words(count, start=0):
    return " ".join(f"w{start + i}" for i in range(count))


def links(*counts):
    return "".join(f"<div><a href='/{i}'>{words(count)}</a></div>" for i, count in enumerate(counts))


@pytest.mark.parametrize("menu", [links(1, 2, 1, 3), links(8, 11, 9), f"<div>{' '.join(f'<a href=/{i}>{words(4)}</a>' for i in range(12))}</div>"])
@pytest.mark.parametrize("after", [links(2, 1, 2), links(12, 9, 14, 10), f"<div>{words(3)}</div>"])
@pytest.mark.parametrize("sizes", [(60, 80), (90, 14, 45, 70), (40, 38, 120, 11, 52)])
def test_word_count_and_link_density_decide_where_no_tag_or_name_helps(menu, after, sizes):
    article = [f"<a href='/x'>{words(3, 100 * i)}</a> {words(size, 100 * i + 3)}" if size > 30 else words(size) for i, size in enumerate(sizes)]
    page = f"<body><div>{menu}</div><div>{''.join(f'<div>{text}</div>' for text in article)}</div><div>{after}</div></body>"
    expected = "\n".join(text.replace("<a href='/x'>", "").replace("</a>", "") for text in article)
    assert main_text(page) == expected


@pytest.mark.parametrize("value", ["<div class='ad'>x > y</div>" * 200, '{"a": "<b>"}' * 200])
def test_long_attribute_values_are_no_text(value):
    quote = "'" if '"' in value else '"'
    many = " ".join(f"data-{n}={quote}<i>{quote}" for n in range(300))
    page = f"<article data-a={quote}{value}{quote}><p {many}>kept</p><script data-a={quote}{value}{quote}>var a = 1</script><p>it's 5\" long</p></article>"
    assert main_text(page) == "kept\nit's 5\" long"


def test_stray_quotes_open_no_value():
    assert main_text("<article><p don't>one</p><p title=a\">two</p><p>isn't \"three\"</p></article>") == "one\ntwo\nisn't \"three\""


def test_pages_without_an_article_keep_their_long_paragraphs():
    long = "word " * 60
    page = f"{MENU}<div><p>{long}</p><p>{long}</p></div><div class='cookie-notice'><p>{long}</p></div>"
    assert main_text(page) == f"{long.strip()}\n{long.strip()}"


@pytest.mark.parametrize("broken", ["<", "<p a='", "<div>", "<script ", "<a href=\"", "</span>", "&", "<a", "<p a=\"'", "<p a='b' c=\"", "<a =' \">"])
def test_broken_pages_take_linear_time(broken):
    started = time.monotonic()
    main_text(broken * 100_000)
    assert time.monotonic() - started < 20


def test_every_page_gives_a_row(spark):
    rows = [(1, "u", "<article><p>a b</p></article>", 7), (1, "u", "<article><p>a b</p></article>", 7), (2, None, None, 7)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string, n_chars int")
    assert sorted(map(tuple, extract_main_text(pages).collect()), key=str) == [(1, "u", "a b", 3), (1, "u", "a b", 3), (2, None, "", 0)]
    assert extract_main_text(pages.limit(0)).count() == 0
