import html
import re
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sparksift.llm import jobs
from sparksift.llm.pages.content import extract_main_text
from sparksift.llm.pages.extraction import extract_text, infer_wrappers
from sparksift.llm.pages.markup import CLOSE, TEXT, tokenize
from sparksift.llm.pages.wrappers import (
    align,
    from_json,
    pattern_of,
    render,
    build_wrapper,
)
from tests.llm.corpus import generate_prose
from tests.support import read_rows, rows_of, table

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> <h2></h2> <h3></h3> <div> </div> x".split()


def infer(markups):
    return reduce(
        align,
        (
            build_wrapper(page, pattern_of(page.tokens))
            for page in map(tokenize, markups)
        ),
    )


def extracted(markup: str, wrapper=()) -> str:
    page = tokenize(markup)
    return extract_main_text(page, pattern_of(page.tokens), wrapper)


def wrapper_to_regex(wrapper) -> str:
    def term_to_regex(term) -> str:
        pattern = (
            f"{TEXT};"
            if term.label == TEXT
            else f"{term.label.partition('>')[0]};{wrapper_to_regex(term.body)}{CLOSE};"
        )
        return f"(?:{pattern}){{{int(not term.optional)},{'' if term.repeated else 1}}}"

    return "".join(
        f"(?:{''.join(map(term_to_regex, group))}){'+' * (len(group) > 1)}"
        for group in wrapper
    )


def line(seed: int, num_words: int) -> str:
    return " ".join(generate_prose(seed, num_words).split())


def test_mismatches_become_slots_optional_terms_and_repeated_groups():
    markups = [
        "<h1>One</h1><dl><dt>a<dd>b</dl><address>Shop</address>",
        "<h1>Two</h1><h2>Sub</h2><dl><dt>c<dd>d<dt>e<dd>f</dl><address>Shop</address>",
        "<h1>Three</h1><dl><dt>g<dd>h</dl><p>i<p>j<address>Shop</address>",
    ]
    assert render(infer(markups)) == (
        "<h1> #text </> <h2> #text </>? <dl> (<dt> #text </>+ <dd> #text </>+)+ </>"
        " <p> #text </>* <address> #template </>"
    )


@settings(max_examples=400, deadline=None, database=None, derandomize=True)
@given(
    st.lists(
        st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=9), min_size=1, max_size=4
    )
)
def test_inferred_wrapper_matches_all_training_pages(page_fragments):
    markups = ["".join(fragments) for fragments in page_fragments]
    regex = re.compile(wrapper_to_regex(infer(markups)))
    for markup in markups:
        assert regex.fullmatch(
            "".join(f"{token};" for token in tokenize(markup).tokens)
        )


@pytest.mark.parametrize(
    "markup, text",
    [
        ("", ""),
        ("just  text &lt;b&gt; &#233;&amp 1 < 2", "just text <b> é& 1 < 2"),
        (
            "<nav><a href=/>Home</a></nav><div class='ad'>Buy</div><footer>End</footer>",
            "",
        ),
        ("<P title='a>b'>in<B>li</B>ne<BR>next<br> <br>block", "inline next\n\nblock"),
        ("one<!-- <p>no --> <script>'</p>'</script>block", "one block"),
        (
            "<article><header><h1>Title</h1><p>By us</p></header><p>Body<aside>More</aside></article>",
            "Title\n\nBody",
        ),
        (
            "<form><div class='with-sidebar'><h1>Title</h1><p>The whole story</div></form>",
            "Title\n\nThe whole story",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><p hidden>no<table><tr><td>d<td>e</table><p>f",
            "\n\n".join("abcdef"),
        ),
        ("<p>cut off<a href='", "cut off"),
        (
            "<p>Press <svg><title>icon</title><g><text>i</text></g></svg> to <button>Copy</button> go",
            "Press to go",
        ),
        (
            "<p>One<span hidden>no <span>no</span> no</span> two <ins class='ad-slot'>Buy</ins>three",
            "One two three",
        ),
        (
            "<article><p>a<span hidden>never closed<p>b<button><p>no</p></button></article>",
            "a\n\nb",
        ),
        ("<pre>x = 1 <span class='comment'># one</span></pre>", "x = 1 # one"),
        (
            "<p>The <acronym>UN</acronym> has <math><mi>n</mi><mo>+</mo><mn>1</mn></math> seats",
            "The UN has n+1 seats",
        ),
        (
            "<article><p>a<h2 id='social-media'>Social media</h2><p>b</article>",
            "a\n\nSocial media\n\nb",
        ),
        pytest.param(
            "<article class='post tag-social has-comments'><h1>Title</h1><p>Short</article>"
            "<div id='comments'><article class='comment'><p>A far longer reply by a reader</article></div>",
            "Title\n\nShort",
            id="topics among the classes",
        ),
        pytest.param(
            "<div class='w'><h1>Title</h1><div class='lead'><p>Lead</div><div class='z'><a href=/>Buy</a></div>"
            "<div class='rest'><p>The much longer rest of the story</div></div>",
            "Title\n\nLead\n\nThe much longer rest of the story",
            id="lead apart",
        ),
        pytest.param(
            "<div class='w'><h1>T</h1><div class='b'><p>a</div><div class='b'><h2>b</h2></div><div class='b'><p>c",
            "\n\n".join("Tabc"),
            id="every block in a box",
        ),
        (
            "<article><div><h1><a href=/>Title</a></h1></div><h2>Comments</h2><p>a</article>",
            "Title\n\nComments\n\na",
        ),
        pytest.param("<div>" * 5000 + "deep", "deep", id="deep"),
        pytest.param(
            "<article>" + "<h2>a</h2><p>b" * 20_000,
            "\n\n".join("ab" * 20_000),
            id="long",
        ),
    ],
)
def test_extracts_text_without_wrapper(markup, text):
    assert extracted(markup) == text


LAYOUTS = {
    "named": (
        "<header><h1>Site</h1></header><div id='cookieNotice'>{fixed}</div><main><h1>{title}</h1>{body}"
        "<section class='comments'>{comments}</section><form><p>Sign up</p></form></main><aside>{other}</aside>"
    ),
    "meaningless names": (
        "<div class='a'><p>{fixed}</p></div><div class='b'><div class='c'><h1>{title}</h1>{body}"
        "<p class='s'>Tell a friend</p><ul><li><a href='/x'>{other}</a></ul></div>"
        "<div class='d'>{other}</div></div><div class='e'>{comments}</div>"
    ),
    "no names": "<div>{other}</div><div><h1>{title}</h1>{body}</div><div>{comments}</div><div><h4>About</h4>{fixed}",
    "title apart": "<div class='t'><h1>{title}</h1></div><div class='u'>{body}</div><div class='v'><p>{fixed}</div>",
    "table": "<table><tr><td><a href=/>Home</a></td><td><h1>{title}</h1>{body}<tr><td><h5>{fixed}</h5></table>",
    "grid columns": (
        "<div class='row'><div class='col-md-8'><h1>{title}</h1>{body}</div>"
        "<div class='col-md-4'><h3>About us</h3><p>{other}</p></div></div>"
    ),
    "one name for all boxes": (
        "<div class='box'><a href='/'>Home</a></div><div class='box'><h1>{title}</h1>{body}</div>"
        "<div class='box'><h3>Your say</h3>{comments}</div><div class='box'><p>{fixed}</p></div>"
    ),
    "unmarked boxes in the article": (
        "<article><h1>{title}</h1><div class='q'><p>Try our new plan</p></div>{body}"
        "<div class='m'><h3>Read more</h3><ul><li><a href='/x'>{other}</a></ul></div>"
        "<section><h3>Comments (2)</h3>{comments}</section></article>"
    ),
    "title in a header": "<header><h1>Site</h1></header><div class='post'><header><h1>{title}</h1></header>{body}",
    "second-level title": "<div class='top'><h1>Site</h1></div><div class='w'><h2>{title}</h2><div class='b'>{body}",
}


def generate_site(layout: str, num_pages: int = 12) -> dict[str, str]:
    """Return a mapping of page HTML to article text. The first page has a short article and a long comment section."""
    site = {}
    for i in range(num_pages):
        title, blocks = line(i, 5), [line(100 * i + j, 40) for j in range(1, 2 + i % 5)]
        comments = [line(-9 * i - j, 25) for j in range(i % 3 if i else 8)]
        markup = LAYOUTS[layout].format(
            title=title,
            body="".join(f"<p>{block}</p>" for block in blocks),
            comments="".join(f"<div><p>{comment}</p></div>" for comment in comments),
            fixed=line(7777, 400),
            other=line(5000 + i, 12),
        )
        site[markup] = "\n\n".join([title, *blocks])
    return site


@pytest.mark.parametrize("layout", LAYOUTS)
def test_host_wrapper_separates_article_from_boilerplate(layout):
    site = generate_site(layout)
    assert [extracted(markup, infer(site)) for markup in site] == list(site.values())


def test_duplicate_pages_are_not_treated_as_boilerplate():
    markup = "<div class='x'>The only story</div>"
    assert extracted(markup, infer([markup] * 5)) == "The only story"


def test_handles_hosts_spanning_partitions_and_edge_case_rows(like_large_tables):
    rows = [
        (f"https://Site{i}.example:8080/{len(text)}", markup, text)
        for i, layout in enumerate(LAYOUTS)
        for markup, text in generate_site(layout, 12 if i else 60).items()
    ]
    rows += [rows[0], (None, "<p>a", "a"), ("no address", "<p>b", "b")]
    rows += [("http://site1.example", None, ""), (None, None, "")]
    pages = table(
        PAGE_SCHEMA,
        [(page_id, url, markup) for page_id, (url, markup, _) in enumerate(rows)],
    ).repartition(7)
    wrappers = {row.host: row for row in infer_wrappers(pages).collect()}
    assert len(wrappers) == len(LAYOUTS) and wrappers["site0.example"].pages == 61
    assert "<!div.cookieNotice> #template </>" in render(
        from_json(wrappers["site0.example"].wrapper)
    )
    assert rows_of(extract_text(pages), "page_id", "text") == [
        (page_id, row[2]) for page_id, row in enumerate(rows)
    ]


def test_extracts_pages_when_wrapper_reaches_max_terms():
    names = [
        "".join(chr(97 + int(digit)) for digit in str(number))
        for number in range(100, 140)
    ]
    pages = table(
        PAGE_SCHEMA,
        [
            (0, "http://a.example", f"<div class='x{name}'><p>{name}</div>")
            for name in names
        ],
    )
    assert rows_of(
        extract_text(pages, infer_wrappers(pages, max_terms=10)), "text"
    ) == [(name,) for name in names]


def digits_to_letters(number: int) -> str:
    return "".join(chr(97 + int(digit)) for digit in str(number))


@pytest.mark.parametrize("max_terms, partitions", [(1, 1), (10, 5), (30, 3), (2000, 5)])
def test_extraction_is_independent_of_wrapper_size_and_partitioning(
    like_large_tables, max_terms, partitions
):
    mixed_site = (
        generate_site("title apart")
        | generate_site("unmarked boxes in the article")
        | generate_site("no names")
    )
    rows = [
        ("http://mixed.example", markup, text) for markup, text in mixed_site.items()
    ]
    rows += [
        rows[0],
        ("http://mixed.example", None, ""),
        ("http://lone.example", "<p>a", "a"),
        (None, "<p>b", "b"),
    ]
    pages = table(
        PAGE_SCHEMA, [(page_id, *row[:2]) for page_id, row in enumerate(rows)]
    ).repartition(partitions)
    wrappers = infer_wrappers(pages, max_terms)
    assert rows_of(extract_text(pages, wrappers)) == [
        (page_id, *row) for page_id, row in enumerate(rows)
    ]
    assert sum(row.pages for row in wrappers.collect()) == len(rows) - 1


def test_learns_layout_after_many_pages_with_unique_element_ids():
    site = {
        f"<div id='x{digits_to_letters(i)}'><p>Story {i}</div>": f"Story {i}"
        for i in range(800)
    }
    site |= generate_site("title apart")
    pages = table(
        PAGE_SCHEMA,
        [(page_id, "http://a.example", markup) for page_id, markup in enumerate(site)],
    ).coalesce(1)
    assert rows_of(extract_text(pages), "page_id", "text") == list(
        enumerate(site.values())
    )


def test_split_wrappers_match_merged_wrapper_on_unseen_pages():
    markups = [markup for layout in LAYOUTS for markup in generate_site(layout, 5)]
    training_pages = [markup for i, markup in enumerate(markups) if i % 5 < 2 + i // 25]
    markups += [f"{markup}<address>New</address>" for markup in markups]
    wrappers = infer_wrappers(
        table(
            PAGE_SCHEMA, [(0, "http://a.example", markup) for markup in training_pages]
        ),
        max_terms=20,
    )
    pages = table(
        PAGE_SCHEMA,
        [
            (page_id, "http://a.example", markup)
            for page_id, markup in enumerate(markups)
        ],
    )
    merged_wrapper = infer(training_pages)
    expected = [
        (page_id, extracted(markup, merged_wrapper))
        for page_id, markup in enumerate(markups)
    ]
    assert rows_of(extract_text(pages, wrappers), "page_id", "text") == expected


def test_page_texts_job_returns_article_text(spark, data_dir):
    expected = []
    for row in read_rows(data_dir, "pages"):
        article = re.search(
            "<article>(.*)</article>", row["html"] or "<article></article>", re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert rows_of(jobs.page_texts(spark, data_dir)) == sorted(expected)
