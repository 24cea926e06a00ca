"""Tests for HTML block parsing, suffix arrays and main text extraction. All sites and pages are synthetic."""

import html
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import random_text, with_conflicting_columns
from tests.support import query_sorted_rows, collect_sorted_rows
from txnrisk.llm import extraction, queries
from txnrisk.llm.extraction import extract_main_text
from txnrisk.llm.frames import apply_once_per_hot_key
from txnrisk.llm.host_repeats import count_pages_per_ngram, build_suffix_array
from txnrisk.llm.html_blocks import FURNITURE, parse_blocks

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)


def make_pages(spark, rows):
    table = pa.Table.from_pylist(
        [dict(zip(PAGE_SCHEMA.names, row)) for row in rows], PAGE_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(2)


@pytest.mark.parametrize(
    "page, expected",
    [
        (
            "<p>a<b>b</b>  c\n&amp;amp; &#233;&nbsp;d<p>e<br>f",
            ["ab c &amp; é d", "e", "f"],
        ),
        (
            '<title>t</title><script>x = "</p>"</script><STYLE>p{}</STYLE><!-- <p>no -->1 < 2',
            ["1 < 2"],
        ),
        (
            '<p title="a > b">one <span hidden>secret</span>line<img src=x></p><p>cut <a href="',
            ["one line", "cut"],
        ),
        (
            '<nav>menu</nav><div class="cookieBanner">ok?</div><div class="has-sidebar download">text</div>',
            ["text"],
        ),
        (
            "<header>site</header><article><header>title</header><footer>tags</footer></article>",
            ["title"],
        ),
        (
            '<form><main>text<ol id="comments"><li><article>rude</article></ol>more</main></form>',
            ["text", "more"],
        ),
        ("</div></p>" + "<div>" * 50_000 + "deep &#" + "9" * 5000 + ";", ["deep �"]),
        (
            f'<form><div class="sidebar-left"><nav>menu</nav><h1>title</h1><p>{"a" * 300}',
            ["title", "a" * 300],
        ),
        ('<div id="header"><h1>site</h1><p>motto</div><footer>no article</footer>', []),
    ],
    ids=[
        "inline",
        "raw",
        "broken",
        "names",
        "header",
        "comments",
        "deep",
        "wrapped",
        "only_furniture",
    ],
)
def test_parses_visible_content_blocks(page, expected):
    assert [
        block.text for block in parse_blocks(page) if block.role != FURNITURE
    ] == expected


@pytest.mark.parametrize("depth", [1, 3, 8])
def test_suffix_array_and_page_counts_match_brute_force(depth):
    rng = np.random.default_rng(depth)
    tokens = rng.integers(2, size=400)
    page_ids = np.sort(rng.integers(12, size=400))
    assert build_suffix_array(tokens, depth)[0].tolist() == sorted(
        range(400), key=lambda i: tokens[i : i + depth].tolist()
    )

    valid_starts = [
        i for i in range(401 - depth) if page_ids[i] == page_ids[i + depth - 1]
    ]
    ngrams = {i: tokens[i : i + depth].tobytes() for i in valid_starts}
    expected = [
        len({page_ids[j] for j in valid_starts if ngrams[j] == ngrams.get(i)}) or 1
        for i in range(400)
    ]
    assert count_pages_per_ngram(tokens, page_ids, depth).tolist() == expected


@pytest.mark.parametrize(
    "shard_bytes", [2**21, 60_000], ids=["whole_host", "sharded_host"]
)
def test_removes_repeated_boilerplate_without_semantic_markup(spark, shard_bytes):
    rng = random.Random(13)
    menu, call_to_action, footer, quote = (random_text(rng, 20) for _ in range(4))
    ads = [random_text(rng, 12) for _ in range(3)]
    articles = [
        [
            random_text(rng, 3),
            random_text(rng, 60),
            [quote, "Yes.", "No."][i % 3],
            random_text(rng, 40),
        ]
        for i in range(150)
    ]
    articles += articles[:10]

    def render_page(page_id, title, first, second, third):
        body = f"<h1>{title}</h1><div><p>{first}<p>{second}<p>{call_to_action}<p>{third}</div>"
        return f"<div>{menu}</div><div>{ads[page_id % 3]}</div>{body}<div>{footer} {page_id}</div>"

    rows = [
        (i, f"https://{'aA'[i % 2]}.example/{i}", render_page(i, *article))
        for i, article in enumerate(articles)
    ]
    rows.append((999, "https://other.example/", f"<div>{menu}</div>"))
    actual = collect_sorted_rows(
        extract_main_text(make_pages(spark, rows), shard_bytes=shard_bytes)
    )
    assert [row[2:] for row in actual] == [
        *(("\n".join(article), 4) for article in articles),
        (menu, 0),
    ]


@pytest.mark.parametrize(
    "shard_pages",
    [1000, 250, 2],
    ids=["whole_host", "large_shards", "tiny_and_empty_shards"],
)
def test_counts_rare_repeats_across_host_and_parses_each_page_once(
    spark, monkeypatch, shard_pages
):
    rng = random.Random(18)
    articles = [random_text(rng, 40) for _ in range(1000)]
    # The 1% threshold equals ten pages, so notices on ten pages are removed and those on nine are kept.
    notices = [
        (notice, n_pages)
        for n_pages in [9, 10] * 20
        for notice in [random_text(rng, 12)] * n_pages
    ]
    notices += [(random_text(rng, 12), 1) for _ in articles[len(notices) :]]
    rows, expected = [], []
    for page_id, (article, (notice, n_pages)) in enumerate(zip(articles, notices)):
        rows.append(
            (
                page_id,
                "http://d.example/",
                f"<section>{notice}</section><div>{article}</div>",
            )
        )
        expected.append((page_id, article if n_pages == 10 else f"{notice}\n{article}"))

    n_parsed = spark.sparkContext.accumulator(0)
    original_parse = extraction._parse
    monkeypatch.setattr(
        extraction,
        "_parse",
        lambda texts: n_parsed.add(len(texts)) or original_parse(texts),
    )
    assert (
        collect_sorted_rows(
            extract_main_text(make_pages(spark, rows), shard_pages=shard_pages),
            "page_id",
            "text",
        )
        == expected
    )
    assert n_parsed.value == len(rows)


def test_removes_unlabeled_comments_and_preserves_split_article(spark):
    rng = random.Random(16)
    ad = random_text(rng, 12)
    comments_heading = random_text(rng, 9)
    articles = [
        [random_text(rng, 4), random_text(rng, 70), random_text(rng, 20)]
        for _ in range(12)
    ]

    def render_page(title, first, second):
        comments = "".join(
            f'<div class="c"><p>{random_text(rng, 50)}</div>' for _ in range(3)
        )
        body = f'<div class="t"><p>{first}</div><div class="x">{ad}</div><div class="t"><p>{second}</div>'
        return f'<h1><a href="/">{title}</a></h1>{body}<div class="y"><h3>{comments_heading}</h3>{comments}</div>'

    rows = [
        (i, "http://b.example/", render_page(*article))
        for i, article in enumerate(articles)
    ]
    assert collect_sorted_rows(
        extract_main_text(make_pages(spark, rows)), "page_id", "text"
    ) == list(enumerate(map("\n".join, articles)))


@pytest.mark.parametrize("n_rows", [3, 400], ids=["few", "crowd"])
def test_duplicate_rows_count_as_one_page(spark, as_if_large, n_rows):
    rng = random.Random(17)
    call_to_action = random_text(rng, 20)
    articles = [[random_text(rng, 60), random_text(rng, 40)] for _ in range(8)]
    rows = [
        (
            None,
            "http://c.example/",
            f"<div><p>{first}<p>{call_to_action}<p>{last}</div>",
        )
        for first, last in articles
    ]
    extracted_df = extract_main_text(
        make_pages(spark, rows[:1] * n_rows + rows[1:]), shard_bytes=20_000
    )
    expected = map("\n".join, articles[:1] * n_rows + articles[1:])
    assert sorted(row.text for row in extracted_df.collect()) == sorted(expected)


def test_processes_one_row_per_hot_key(spark):
    input_df = spark.range(1000).selectExpr("greatest(id, 997) AS key")
    hot_keys_df = spark.range(997, 998).toDF("key")
    result_df = apply_once_per_hot_key(
        input_df,
        hot_keys_df,
        lambda df: df.selectExpr("key", f"{df.count()} AS n_seen"),
    )
    assert collect_sorted_rows(result_df) == [(997, 3)] * 998 + [(998, 3), (999, 3)]


@pytest.mark.parametrize(
    "shard_bytes", [2**24, 20_000], ids=["whole_host", "sharded_host"]
)
def test_extraction_handles_edge_cases(spark, shard_bytes):
    long_text = random_text(random.Random(14), 200_000)
    duplicate_row = (
        3,
        "http://copies.example",
        f"<nav>home</nav><article><p>{long_text[:200].strip()}</article>",
    )
    rows = [
        (0, "http://a.example", None),
        (1, "not a url", ""),
        (2, None, long_text),
        *[duplicate_row] * 5,
        (None, None, "x"),
    ]
    pages_df = with_conflicting_columns(make_pages(spark, rows))
    actual = collect_sorted_rows(
        extract_main_text(pages_df, shard_bytes=shard_bytes), "page_id", "text"
    )
    assert actual == [
        (0, ""),
        (1, ""),
        (2, long_text),
        *[(3, long_text[:200].strip())] * 5,
        (None, "x"),
    ]
    assert extract_main_text(make_pages(spark, [])).isEmpty()


def test_query_returns_exact_article_text(spark, data_dir):
    def extract_article(page):
        markup = (
            (page or "")
            .partition("<article>")[2]
            .partition("</article>")[0]
            .replace("<b>", "")
        )
        return "\n".join(
            filter(
                None,
                (
                    " ".join(html.unescape(part).split())
                    for part in re.split("<[^>]*>", markup)
                ),
            )
        )

    pages = query_sorted_rows("SELECT page_id, url, html FROM pages", data_dir)
    expected = [
        (page_id, url, extract_article(page), len(extract_article(page)))
        for page_id, url, page in pages
    ]
    assert (
        collect_sorted_rows(
            queries.main_texts(spark, data_dir), "page_id", "url", "text", "n_chars"
        )
        == expected
    )
