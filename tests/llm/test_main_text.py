"""Tests for main text extraction. The pages are synthetic, and some are deliberately malformed."""

import random
import re
from html import unescape
from itertools import pairwise
from unittest.mock import patch

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm import queries, row_notes
from riskloom.llm.alignment import longest_common_subsequence
from riskloom.llm.html_lines import LineCategory, parse_page
from riskloom.llm.main_text import extract_main_text
from tests.llm import brute_force
from tests.llm.corpus import generate_prose, shuffle_write_bytes, with_colliding_columns
from tests.support import collect_by_key, make_df, logged_tasks, read_table, rows_of

PAGES_SCHEMA = "page_id long, url string, html string"
SEQUENCE_STRATEGY = st.lists(st.integers(0, 5), max_size=25)


def wrap_in_divs(*lines):
    return "".join(f"<div>{line}</div>" for line in lines)


def extract_page_texts(spark, *pages):
    rows = [(page_id, *page) for page_id, page in enumerate(pages)]
    texts = collect_by_key(
        extract_main_text(make_df(spark, PAGES_SCHEMA, *rows)), "page_id", "text"
    )
    return [texts[page_id] for page_id in range(len(pages))]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.sampled_from([1, 3, 8, 100]))
def test_longest_common_subsequence_is_valid_and_optimal(left, right, stripe_size):
    lengths = [0] * (len(right) + 1)
    for left_value in left:
        previous_row, lengths = lengths, [0]
        for j, right_value in enumerate(right):
            lengths.append(
                previous_row[j] + 1
                if left_value == right_value
                else max(lengths[-1], previous_row[j + 1])
            )
    with patch("riskloom.llm.alignment._STRIPE", stripe_size):
        pairs = longest_common_subsequence(left, right)
    assert len(pairs) == lengths[-1]
    assert all(left[i] == right[j] for i, j in pairs)
    assert all(a[0] < b[0] and a[1] < b[1] for a, b in pairwise(pairs))


@pytest.mark.parametrize(
    ("html", "lines"),
    [
        (
            "<p>a &amp;lt; b&#33;\n <b>c</b>d<br>e<p>1 < 2",
            ["a &lt; b! cd", "e", "1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><p title="a>b">kept',
            ["kept"],
        ),
        (
            "<header>h</header><nav><p>n</nav><form>f</form><aside>s</aside>kept<footer>f",
            ["kept"],
        ),
        (
            '<p class="cookieNotice">c<p>kept<div id=comments><article><p>reply</div>',
            ["kept"],
        ),
        (
            '<p>a<span hidden>x</span><button>y</button>b<div style="display: none">z',
            ["ab"],
        ),
        (
            "<div><a>Home</a> | <a>News</a></div><p>see <a>this</a> for more",
            ["see this for more"],
        ),
        (
            "<p>top<article><header><h1>T</h1>by X</header><p><a>link</a></article>end",
            ["T", "link"],
        ),
        (
            '<form><div class="has-sidebar"><main><p>kept</main><div class=ad>x',
            ["kept"],
        ),
        (
            "<h1>T</h1><article><p>the whole story</article><article>tease</article>",
            ["T", "the whole story", "tease"],
        ),
        (
            "<p>a long unmarked story<article>tip</article>",
            ["a long unmarked story", "tip"],
        ),
        (
            "<ul><li class=share>s<li>one</ul><table><tr><td>a<td>b</table></div></b>",
            ["one", "a", "b"],
        ),
        (
            '<div class="sidebar-left"><h1>T</h1><p>the story<div class=sidebar>s',
            ["T", "the story"],
        ),
        ('<article class="post tag-social"><h2>T</h2></article>', ["T"]),
        ("<nav><a>x</a><article><h1>T</h1>the story</article>", ["T", "the story"]),
        (
            "<article><h1>T</h1>story</article><article>a longer reply</article>",
            ["T", "story"],
        ),
        (
            "<li><a>Home</a></li><h1>T</h1><p>story</p><li><a>source</a>",
            ["T", "story", "source"],
        ),
        ("<header><h1>Site</h1><p>motto</header><footer>f", []),
        ('<div class="sidebar"><h1>Site</h1>about us</div><p>the story', ["the story"]),
        (
            '<article><p>a<section id="search">b</section><section id="comments">c',
            ["a", "b"],
        ),
        (
            '<main><p>a<div class="share-buttons">s</div><div class="related_posts">r',
            ["a"],
        ),
        (
            "<div><h1>T</h1><p>lead</div><p>the whole story",
            ["T", "lead", "the whole story"],
        ),
        ("<p>cut off <a href='x", ["cut off"]),
        (
            "<main><p>a</p><video><source src=v><p>Cannot be played.</p></video><p>b",
            ["a", "b"],
        ),
        (
            "<p>a<canvas>No chart</canvas><audio src='s'/> b<object data=o></object> c",
            ["a b c"],
        ),
        ('<title/><script src="s.js"/><p>a</p><iframe src=f /><p>b', ["a", "b"]),
        ("<script src=/js/>hidden()</script><p>a", ["a"]),
    ],
)
def test_parse_page_extracts_content_lines(html, lines):
    parsed_lines = parse_page(html).lines
    assert [
        line.text
        for line in parsed_lines
        if line.standing is not LineCategory.FURNITURE
    ] == lines


@pytest.mark.parametrize(
    "piece", ["<div>", "<b>", "</p>", "<", "<!--", '<a b="', "<script>", "9"]
)
def test_parses_pathological_markup_in_linear_time(piece):
    assert parse_page("<p>kept</p>&#" + piece * 100_000).lines[0].text == "kept"


def test_removes_template_per_host_section(spark, cluster_plans):
    pages = [
        (
            f"https://big.test/{section}/{i}",
            wrap_in_divs(
                f"All {section}",
                generate_prose(f"{section}{i}", 9),
                "Our terms",
                f"End {section}{i}",
            ),
        )
        for section in ("news", "shop", "wiki")
        for i in range(40)
    ]
    pages.append(("https://other.test/news/1", wrap_in_divs("All news", "alone")))
    expected = [
        f"{generate_prose(f'{section}{i}', 9)}\nEnd {section}{i}"
        for section in ("news", "shop", "wiki")
        for i in range(40)
    ]
    assert extract_page_texts(spark, *pages) == [*expected, "All news\nalone"]


def test_removes_only_aligned_lines_and_keeps_duplicated_articles(spark):
    story = "<title>T</title><h1>T</h1><p>the long story itself</p>"
    assert extract_page_texts(
        spark,
        ("http://a.test/1", wrap_in_divs("Top", "Menu", "one", "Top", "End")),
        ("http://A.test:8080/2#x", wrap_in_divs("Top", "Menu", "two", "End")),
        ("http://a.test/2?again", wrap_in_divs("Top", "Menu", "two", "End")),
        ("http://b.test/1", story + wrap_in_divs("seen 1")),
        ("http://b.test/2", story + wrap_in_divs("seen 2")),
        (
            "http://c.test/1",
            "<article><p>As ever.<p>one</p><div>Tell a friend</div></article>",
        ),
        (
            "http://c.test/2",
            "<article><p>As ever.<p>two</p><div>Tell a friend</div></article>",
        ),
    ) == [
        "one\nTop",
        "two",
        "two",
        "T\nthe long story itself\nseen 1",
        "T\nthe long story itself\nseen 2",
        "As ever.\none",
        "As ever.\ntwo",
    ]


def test_keeps_article_sections_regardless_of_length_links_or_element_id(spark):
    long_text = generate_prose(1, 60)
    short_text = generate_prose(2, 12)
    layouts = [
        "<main><section><h1>{title}</h1><p>{long}</section><section><p>{short}</section></main>",
        "<div><h1>{title}</h1><p>{long}</div><div><p>{short}</div>",
        '<h1>{title}</h1><div class="article-body"><p>{long}</div><div class="ad">Buy</div>'
        '<div class="article-body"><p>{short}</div>',
        "<main><h1>{title}</h1><p>{long}<p><a>{short}</a></main>",
        '<article><h1>{title}</h1><section id="market-share"><p>{long}</section>'
        '<div id="side-effects">{short}</div></article>',
    ]
    pages, expected = [], []
    for i, layout in enumerate(layouts):
        texts = [
            ("Alone", long_text, short_text),
            ("One", long_text, short_text),
            ("Two", generate_prose(3, 50), generate_prose(4, 9)),
        ]
        for host, (title, *parts) in zip(["alone", "pair", "pair"], texts):
            html = layout.format(title=title, long=parts[0], short=parts[1])
            pages.append((f"http://{host}{i}.test/{title}", html))
            expected.append("\n".join([title, *parts]))
    assert extract_page_texts(spark, *pages) == expected


def test_neighbour_selection_skips_near_duplicates(spark):
    def make_page(title, *lines):
        return f"<title>{title}</title><main>{wrap_in_divs('Top', *lines, 'Our terms')}</main>"

    story = [generate_prose(i, 40) for i in range(3)]
    texts = {
        "/other": [generate_prose(9, 30)],
        "/story": [*story, "Updated Monday"],
        "/story?edit=1": [story[0].replace(" ", " new ", 1), *story[1:]],
        "/story?more=1": [*story, generate_prose(7, 20)],
        "/story?print=1": [*story, "Updated Tuesday"],
        "/story?whole=1": [*story, generate_prose(8, 900)],
    }
    pages = [
        (f"http://a.test{path}", make_page(path, *lines))
        for path, lines in texts.items()
    ]
    assert extract_page_texts(spark, *pages) == [
        "\n".join(lines) for lines in texts.values()
    ]


def test_keeps_short_article_with_dissimilar_print_version(spark):
    story = [
        "Bridge reopens",
        "The old bridge opened again after two years of repairs.",
    ]
    notes = {
        "": "Updated on Monday by the city desk",
        "?print=1": "Printed for your own use only",
    }
    pages = [
        (
            f"http://a.test/story{query}",
            "<main><h1>{}</h1><p>{}<p>{}</main>".format(*story, note),
        )
        for query, note in notes.items()
    ]
    assert extract_page_texts(spark, *pages) == [
        "\n".join([*story, note]) for note in notes.values()
    ]


def test_removes_template_much_longer_than_article(spark):
    intro = f"{generate_prose('intro', 150)}."
    terms = f"{generate_prose('terms', 400)}."
    layouts = [
        "<p>{intro}</p><div><h1>{title}</h1><p>{story}</div><p>{terms}</p>",
        "<div>{intro}</div><h1>{title}</h1><p>{story}</p><div>{terms}</div>",
        "<main><div><div><h1>{title}</h1></div><div>{story}</div></div><div>{terms}</div></main>",
    ]
    pages, expected = [], []
    for host, layout in enumerate(layouts):
        for i in range(2 + host):
            title = f"Notice {i}"
            story = f"{generate_prose(i, 8)}."
            html = layout.format(intro=intro, title=title, story=story, terms=terms)
            pages.append((f"http://{host}.test/{i}", html))
            expected.append(f"{title}\n{story}")
    assert extract_page_texts(spark, *pages) == expected


def test_keeps_article_duplicated_under_different_headline(spark):
    body = f"{generate_prose(1, 200)}."
    layouts = {
        "<h1>{}</h1><p>{}</p><p>{}</p>": [
            f"{generate_prose(2, 9)}.",
            f"{generate_prose(3, 9)}.",
        ],
        "<h1>{}</h1><p>{}</p><div><p>{}</div>": [
            f"{generate_prose(2, 9)}.",
            f"{generate_prose(3, 9)}.",
        ],
        "<div><h1>{}</h1><p>{}</div><p>{}": [
            "By the city desk, Monday",
            "By the night desk, late",
        ],
        "<div><h1>{}</h1><p>{}</div><div>{}</div>": [
            "Updated Monday.",
            "Updated Tuesday.",
        ],
    }
    pages, expected = [], []
    for host, (layout, leads) in enumerate(layouts.items()):
        for title, lead in zip(["Bridge reopens", "Traffic is back"], leads):
            pages.append(
                (f"http://{host}.test/{title}", layout.format(title, lead, body))
            )
            expected.append(f"{title}\n{lead}\n{body}")
    assert extract_page_texts(spark, *pages) == expected


def test_extraction_is_independent_of_host_size(spark):
    pages, expected = [], []
    for size in (2, 4, 5, 12):
        for i in range(size):
            story = generate_prose(i, 20)
            article = (
                f"<article><p>{story}<p>As ever.</p><div>Tell a friend</div></article>"
            )
            pages.append(
                (f"http://of{size}.test/{i}", f"<p>Closed today.</p>{article}")
            )
            expected.append(f"{story}\nAs ever.")
    assert extract_page_texts(spark, *pages) == expected


def test_removes_template_slot_shared_with_neighbour_regardless_of_content(spark):
    def make_page(page_id):
        advert = f'<div class="acme-ad">Offer {page_id}</div>'
        return f"<nav>Go to {page_id}</nav>{advert}<p>{generate_prose(page_id, 9)}"

    rows = [
        (i, f"http://{host}.test/{i}", make_page(i)) for i, host in enumerate("aab")
    ]
    result_df = extract_main_text(make_df(spark, PAGES_SCHEMA, *rows))
    assert collect_by_key(
        result_df, "page_id", "text", "shared_lines", "furniture_lines"
    ) == {
        0: (generate_prose(0, 9), 2, 0),
        1: (generate_prose(1, 9), 2, 0),
        2: (f"Offer 2\n{generate_prose(2, 9)}", 0, 1),
    }


def test_random_hosts_match_brute_force(spark, cluster_plans):
    rng, pages = random.Random(4), {}
    for host in range(25):
        template = [f"Part {host} {i}" for i in range(10)]
        for _ in range(rng.choice([1, 2, 3, 8, 30])):
            path = "/" + "".join(rng.choices("ab/", k=rng.randint(1, 6)))
            story = generate_prose(rng.randrange(4), 25)
            lines = [line for line in template if rng.random() < 0.7]
            pages[host, path] = [*lines[:3], story, *lines[3:], f"Seen at {path}"]
    urls = (f"http://{host}.test{path}" for host, path in pages)
    actual = extract_page_texts(
        spark, *zip(urls, (wrap_in_divs(*lines) for lines in pages.values()))
    )
    expected = brute_force.remove_boilerplate_lines(
        pages, lambda left, right: max(left, key=len) in right
    )
    assert actual == ["\n".join(lines) for lines in expected]
    assert sum(map(len, expected)) < 0.7 * sum(map(len, pages.values()))


def test_skips_long_run_of_near_duplicates_in_one_step(spark, tmp_path, cluster_plans):
    story = generate_prose(1, 30)
    pages = [
        (f"http://a.test/s?{i}", wrap_in_divs("Top", story, f"No {i}"))
        for i in range(3000)
    ]
    with logged_tasks(spark, tmp_path / "log") as tasks:
        actual = extract_page_texts(
            spark, ("http://a.test/about", wrap_in_divs("Top", "us")), *pages
        )
    assert actual == ["us", *(f"{story}\nNo {i}" for i in range(3000))]
    assert len(tasks) < 1000


def test_text_is_not_shuffled_when_every_page_has_boilerplate(
    spark, tmp_path, cluster_plans
):
    stories = [generate_prose(i, 2000) for i in range(200)]
    pages = [
        (f"http://a.test/{i}", wrap_in_divs("Top", story))
        for i, story in enumerate(stories)
    ]
    with patch.object(row_notes, "_SLAB_BITS", 3), logged_tasks(
        spark, tmp_path / "log"
    ) as tasks:
        assert extract_page_texts(spark, *pages) == stories
    assert shuffle_write_bytes(tasks) < sum(map(len, stories)) / 10


def test_edge_case_pages(spark):
    many_lines = [f"line {i}" for i in range(30_000)]
    rows = [
        (1, "http://a.test/1", None, ""),
        (1, "http://a.test/1", None, ""),
        (
            None,
            "http://a.test/2",
            wrap_in_divs("Top", *many_lines),
            "\n".join(many_lines),
        ),
        (3, "http://a.test/2b", wrap_in_divs("Top", "short"), "short"),
        (4, None, wrap_in_divs("Top", "four"), "Top\nfour"),
        (5, "", wrap_in_divs("Top", "five"), "Top\nfive"),
        (6, "::%", "", ""),
    ]
    pages_df = with_colliding_columns(
        make_df(spark, PAGES_SCHEMA, *(row[:3] for row in rows))
    )
    actual = [tuple(row.values())[:3] for row in rows_of(extract_main_text(pages_df))]
    assert sorted(actual, key=str) == sorted(
        ((*row[:2], row[3]) for row in rows), key=str
    )
    assert extract_page_texts(spark) == []


def test_extracts_exact_article_text_from_sample_pages(spark, sample_dir):
    expected = {}
    for page in read_table(sample_dir, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(unescape(block).split()) for block in re.split("<[^>]*>", article)
        )
        text = "\n".join(filter(None, blocks))
        expected[page["page_id"]] = page["url"], text, len(text)
    assert (
        collect_by_key(
            queries.main_texts(spark, sample_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
