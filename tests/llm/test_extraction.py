"""Tests for main text extraction, using synthetic HTML pages."""

from __future__ import annotations

import re
from collections import Counter
from random import Random
from statistics import median_low

import numpy as np
import pytest

from tests.llm.corpus import LONG_TEXT, generate_prose
from tests.support import assert_rows, data_dir, rows_of
from trialmill.llm.extraction import BoilerplateRules, extract_main_text
from trialmill.llm.lots import BlockedRows
from trialmill.llm.page_blocks import best_content_rank, extract_visible_blocks
from trialmill.llm.suffix_array import build_suffix_array

PAGES_SCHEMA = "page_id bigint, url string, html string"
NEWSLETTER_BOILERPLATE = (
    "We would love to send you our letter every week, so do sign up."
)


def reference_extract_text(html: str) -> str:
    blocks = extract_visible_blocks(html)
    best_rank = best_content_rank(blocks)
    return " ".join(text for rank, text in blocks if rank == best_rank)


def test_suffix_array_matches_naive_suffix_sort():
    for rng in map(Random, range(200)):
        text = rng.choices(range(rng.randint(1, 3)), k=rng.randrange(40))
        order = sorted(range(len(text)), key=lambda start: text[start:])
        pairs = [
            [*zip(text[a:], text[b:]), (0, 1)]
            for a, b in zip([len(text), *order], order)
        ]
        lcp = [[x == y for x, y in pair].index(False) for pair in pairs]
        assert [array.tolist() for array in build_suffix_array(np.array(text))] == [
            order,
            lcp,
        ]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<title>T</title><script>a='</p>'</script><style>p{}</style><!-- c --><p>A<b>B</b>C<br>D<p>E",
            "ABC D E",
        ),
        (
            "<p> a &amp;amp;\n\tb&nbsp;&#233;&#x4e16; &lt;i&gt; 1 < 2 &am</p>",
            "a &amp; b \xe9世 <i> 1 < 2 &am",
        ),
        (
            "<header>Site</header><nav>Menu</nav><p>Text</p><aside>Side</aside><footer>Foot",
            "Text",
        ),
        (
            "<p>Stray</p><article><header><h1>Title</h1></header>Body<form>Mail<input></form></article>",
            "Title Body",
        ),
        (
            "<div id=story>Body<div class='top-ad'>Buy</div>more</div><p>Stray",
            "Body more",
        ),
        (
            "<article>Body</article><div id=userComments><article>First!</article></div>",
            "Body",
        ),
        (
            "<div><p>Body<h3>2 Comments</h3><div>First!</div></div><p>Epilogue",
            "Body Epilogue",
        ),
        (
            "<form><div class='sidebar-left'><main><p>Body</p></main><p>Side</div></form>",
            "Body",
        ),
        (
            "<ul><li class=share>Share<li>Item</ul><p class=notice>Note<p>Text<p hidden>Secret",
            "Item Text",
        ),
        (
            "<div><a href=/>Home</a> | <a href=/a>About</a></div><p>See <a href=/b>this</a> page</p>",
            "See this page",
        ),
        (
            "<h2 id=related-work>Work</h2><pre><span class=comment>// why</span></pre>",
            "Work // why",
        ),
        ("\ufeff</div></p><![broken]><p>Text<a href='cut", "Text"),
        (
            "<div class='content-sidebar-wrap'><article>Body</article><p>Side</div>",
            "Body",
        ),
        ("<article class='post comments-open'>Body</article><p>Stray", "Body"),
        ("<div class=sidebar-right><article>Body</article></div><p>Stray", "Body"),
        (
            "<div class=comments><article>All there is</article></div><p class=ad>Buy",
            "All there is",
        ),
        ("<main>Body</main><div class=sidebar><article>Teaser</article></div>", "Body"),
        (
            "<p>Body<div class=entry-meta>Monday</div><div id=comments><article>First!</article></div>",
            "Body Monday",
        ),
        (
            "<p>Ask for <span class='search-hit'>aspirin</span> today.<p> <b class=ad>Buy</b>",
            "Ask for aspirin today.",
        ),
        (
            "<h1>C</h1><h2>Comments</h2><p>Use //.<h2>Loops</h2><p>Use for.",
            "C Comments Use //. Loops Use for.",
        ),
        (
            "<article><h1>C</h1><h2>Comments</h2><p>Use //.</article>",
            "C Comments Use //.",
        ),
        ("<h1>Title</h1><p>Body<h2>Comments</h2><p>First!", "Title Body"),
        (
            "<main><header><h1>Bridge vote</h1></header><p>Body</main>",
            "Bridge vote Body",
        ),
        ("<article></article><div class=ad>Buy</div>", ""),
        pytest.param(
            "<article>Short.</article>" + "<p>A reader's remark." * 1000,
            "Short.",
            id="many comments",
        ),
        pytest.param(
            f"&#{'0' * 5000}65;&#{'9' * 5000};",
            "A\N{REPLACEMENT CHARACTER}",
            id="long references",
        ),
        pytest.param(
            "<div>" * 20_000 + "Deep" + "</span>" * 20_000, "Deep", id="deeply nested"
        ),
    ],
)
def test_markup_rules_exclude_non_content(html, text):
    assert reference_extract_text(html) == text


@pytest.mark.parametrize("slice_pages", [1, 7, 1000])
def test_boilerplate_removal_matches_brute_force_ngram_counting(docs, slice_pages):
    rng, rows, expected = Random(14), [], []
    rules = BoilerplateRules(min_words=4, min_share=0.15, slice_pages=slice_pages)
    for host, num_pages, threshold in ("large", 60, 9), ("small", 9, 3):
        pages = [
            [rng.choices("abcd", k=rng.randint(4, 10)) for _ in range(5)]
            for _ in range(num_pages)
        ]
        page_ngrams = [
            {tuple(block[i : i + 4]) for block in page for i in range(len(block) - 3)}
            for page in pages
        ]
        counts = Counter(ngram for ngrams in page_ngrams for ngram in ngrams)
        for page in pages:
            words = [
                (
                    word,
                    block_idx,
                    max(
                        counts[tuple(block[i : i + 4])]
                        for i in range(max(pos - 3, 0), pos + 1)
                    ),
                )
                for block_idx, block in enumerate(page)
                for pos, word in enumerate(block)
            ]
            min_freq = min(freq for *_, freq in words)
            remaining = [
                word for word in words if word[2] < threshold or word[2] == min_freq
            ]
            content_blocks = [
                i
                for _, i, freq in remaining
                if freq < 2 * median_low(word[2] for word in remaining)
            ]
            content_words = [
                word
                for word, i, _ in remaining
                if content_blocks[0] <= i <= content_blocks[-1]
            ]
            rows.append(
                (
                    len(rows),
                    f"http://{host}/{len(rows)}",
                    "".join(f"<p>{' '.join(block)}" for block in page),
                )
            )
            expected.append((len(expected), " ".join(content_words)))
    assert_rows(
        extract_main_text(docs(rows, PAGES_SCHEMA), rules).select("page_id", "text"),
        expected,
    )


@pytest.mark.parametrize(("articles", "views"), [(9, 2), (9, 4), (1, 5)])
def test_preserves_duplicate_articles_without_semantic_markup(docs, articles, views):
    bodies = [generate_prose(Random(seed), 8) for seed in range(articles)]
    bodies += bodies[:1] * (views - 1)
    rows = [
        (
            n,
            f"//a/{n}",
            f"<div>{NEWSLETTER_BOILERPLATE}</div><p>{body}<p>Seen {n} times",
        )
        for n, body in enumerate(bodies)
    ]
    notice = f"{NEWSLETTER_BOILERPLATE} " if articles == 1 else ""
    expected = [(n, f"{notice}{body} Seen {n} times") for n, body in enumerate(bodies)]
    assert_rows(
        extract_main_text(docs(rows, PAGES_SCHEMA)).select("page_id", "text"), expected
    )


def test_removes_boilerplate_from_largest_host_by_frequency_alone(spark, docs):
    pages = rows_of(spark.read.parquet(f"{data_dir('sf0.1')}/pages.parquet"))
    ((host, _),) = Counter(url.split("/")[2] for _, url, _ in pages).most_common(1)
    pages = [page for page in pages if page[1].split("/")[2] == host]
    unmarked = [
        (*key, re.sub(r"<(/?)(nav|article|footer|div|a)\b[^>]*>", r"<\1div>", html))
        for *key, html in pages
    ]
    extracted = dict(
        rows_of(
            extract_main_text(docs(unmarked, PAGES_SCHEMA)).select("page_id", "text")
        )
    )
    articles = {page_id: reference_extract_text(html) for page_id, _, html in pages}
    boilerplate_chars = sum(
        len(reference_extract_text(html)) - len(articles[page_id])
        for page_id, _, html in unmarked
    )
    length_diffs = [
        len(extracted[page_id]) - len(article) for page_id, article in articles.items()
    ]
    assert sum(diff for diff in length_diffs if diff > 0) < 0.1 * boilerplate_chars
    assert -sum(diff for diff in length_diffs if diff < 0) < 0.02 * sum(
        map(len, articles.values())
    )


def test_removes_host_template_without_markup_hints(docs):
    rng, rows, expected = Random(15), [], []
    menu = "".join(
        f"<div>{entry}</div>"
        for entry in ["Home", "World news", "Sport", "Our weather maps", "Contact us"]
    )
    quote = generate_prose(rng, 2)
    for i in range(12):
        body = [generate_prose(rng, 3), *[quote] * (i < 2)]
        blocks = "".join(f"<div>{block}</div>" for block in body)
        rows.append(
            (
                i,
                f"https://user@Plain.example:8/{i}",
                f"{menu}{blocks}<div>Page{i}. {NEWSLETTER_BOILERPLATE}",
            )
        )
        expected.append((i, " ".join([*body, f"Page{i}."])))
        body = [generate_prose(rng, 3), *[quote] * (i < 8)]
        blocks = "".join(f"<p>{block}</p>" for block in [*body, NEWSLETTER_BOILERPLATE])
        rows.append((100 + i, f"//marked.example/{i}", f"<article>{blocks}</article>"))
        expected.append((100 + i, " ".join(body)))
    rows += [
        (200, "http://other.example", f"<p>{NEWSLETTER_BOILERPLATE}"),
        (201, "//marked.example", f"<article>{NEWSLETTER_BOILERPLATE}</article>"),
    ]
    expected += [(200, NEWSLETTER_BOILERPLATE), (201, NEWSLETTER_BOILERPLATE)]
    assert_rows(
        extract_main_text(docs(rows, PAGES_SCHEMA)).select("page_id", "text"), expected
    )


def test_handles_edge_case_rows(docs):
    rows = [(1, "http://a/1", NEWSLETTER_BOILERPLATE)] * 3 + [
        (None, "http://a/2", NEWSLETTER_BOILERPLATE),
        (2, "http://a/3", None),
        (2, "", ""),
    ]
    rows += [
        (3, None, f"One. {NEWSLETTER_BOILERPLATE}"),
        (4, "no host", f"Two. {NEWSLETTER_BOILERPLATE}"),
        (5, "http://b", LONG_TEXT),
    ]
    rows += [(6, "http://c", "short")]
    assert_rows(
        extract_main_text(docs(rows, PAGES_SCHEMA)),
        [(page_id, url, html or "", 0) for page_id, url, html in rows],
    )
    assert extract_main_text(docs([], PAGES_SCHEMA)).count() == 0


def test_with_verdicts_joins_multiple_blocks_without_shuffling_text(spark):
    df = spark.range(0, 150_000, 1, 2).selectExpr(
        "id", "id % 7 AS key", "string(id) AS text"
    )
    lookup_df = spark.range(5).selectExpr("id AS key", "-id AS opposite")
    joined_df = BlockedRows(df, "rows").with_verdicts(lookup_df, "key")
    assert_rows(
        joined_df,
        [(n, n % 7, str(n), -(n % 7) if n % 7 < 5 else None) for n in range(150_000)],
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        joined_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", plan)
    assert shuffle_inputs and not any("text" in columns for columns in shuffle_inputs)
