"""Page texts, personal data and toxicity on made-up rows."""

import re

import numpy as np

from starloom.llm.html_text import extract_text, main_text
from starloom.llm.pii import CERTAIN, KINDS, Field, find_spans, fit_field, format_spans, mask_personal_data, personal_data
from starloom.llm.toxicity import Scorer, drop_toxic, score_documents, train

LONG = "The old house on the hill was built in the year of the great storm and it is still there for all to see."


def test_articles_lose_what_surrounds_them():
    page = f"""<!doctype html><html><head><title>T</title><style>p{{}}</style><script>var a = "</p><p>{LONG}";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li><a href=/a>Home</a><li><a href="/b">News &amp; more</a></ul></nav>
    <div class="cookie-notice">{LONG}</div><main><article><h1>A title</h1><p>{LONG}<br>Second&nbsp;line,
    <b>bold</b>ly &lt;typed&gt;.<p>Short.</p><aside>{LONG}</aside><p>Tom &#38; Ann</article>
    <section id="comments"><p>{LONG}</p></section></main><form><p>{LONG}</p></form><footer>{LONG}</footer>"""
    assert main_text(page) == f"A title\n\n{LONG} Second line, boldly <typed>.\n\nShort.\n\nTom & Ann"


def test_pages_without_sections_go_by_their_blocks():
    links = "<div><a href=/1>One</a> <a href=/2>Two</a></div>"
    page = f"<body>{links}<h2>Heading</h2><div>{LONG}</div><div>Yes.</div><div>{LONG}</div>{links}<div>All rights reserved</div></body>"
    assert main_text(page) == f"Heading\n\n{LONG}\n\nYes.\n\n{LONG}"


def test_articles_in_marked_wrappers_stay():
    article = f"<article><p>{LONG}</p></article>"
    for name in ("content has-sidebar", "no_sidebar", "layout--sidebar", "post comments-open", "category-social"):
        assert main_text(f'<div class="{name}"><p>{LONG}</p></div>') == LONG, name
        assert main_text(f'<article class="{name}"><p>{LONG}</p></article>') == LONG, name
    for name in ("sidebar-right", "social", "share widget"):
        assert main_text(f'<div class="{name}"><div>{article}</div></div>') == LONG, name
        assert main_text(f'<div class="{name}"><main><p>{LONG}</p></main></div>') == LONG, name
        assert main_text(f'<div class="{name}"><p>{LONG}</p></div>') == "", name
    teasers = f'<div class="related">{article}</div><aside>{article}</aside><div id="comments"><article class="comment"><p>{LONG}</p></article></div>'
    assert main_text(f"<main>{article}{teasers}</main>{teasers}") == LONG
    assert main_text(f'<div class="sidebar--open"><p>{LONG}</p></div>') == ""


def test_names_with_other_words_mark_nothing():
    for page in (
        f'<main><div class="elementor-widget"><p>{LONG}</p></div></main>',
        f'<article class="press-notice"><p>{LONG}</p></article>',
        f'<div id="share-price-story"><p>{LONG}</p></div>',
    ):
        assert main_text(page) == LONG, page


def test_articles_keep_all_their_blocks():
    page = f"<p>Elsewhere</p><main><p><a href=/x>One link</a></p><p>{LONG}</p><h2>More</h2><ul><li><a>A</a><li><a>B</a></ul><table><tr><td>4</table></main>"
    assert main_text(page) == f"One link\n\n{LONG}\n\nMore\n\nA\n\nB\n\n4"


def test_quotes_open_values_only_after_an_equals_sign():
    for tag in ('<p class="x"">', "<p title=it's>", '<p title="a > b" class = \'y\'>', "<p 'x>", '<p a="1"b="2">'):
        assert main_text(f"{tag}{LONG}</p><p>{LONG}</p>") == f"{LONG}\n\n{LONG}", tag


def test_long_malformed_pages_take_little_time():
    from time import process_time

    pages = ["<a " * 300_000, '<a x=">"' * 120_000, "<b>" * 150_000 + "</b>" * 150_000, "<a>" * 100_000 + "<div>" * 100_000 + "</a>" * 100_000, "<" * 1_000_000]
    for page in pages:
        start = process_time()
        main_text(page)
        assert process_time() - start < 5, page[:20]


def test_odd_pages(spark):
    pages = [None, "", "plain", "<", "<p", "<!-- open", "</div></p></b>", "<script>", "<p>" * 20000, "<b><i>" * 3000 + "x"]
    table = spark.createDataFrame([(p,) for p in pages], "html string").select(extract_text("html").alias("t"))
    assert all(isinstance(r.t, str) for r in table.collect())
    assert table.limit(0).select(extract_text("t")).collect() == []


def plain_formats(text):
    """The formats as plain expressions over short texts."""
    found = {k: [] for k in KINDS}
    for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text):
        found["email"].append(m.span())
    for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text):
        if all(int(p) <= 255 for p in m[0].split(".")):
            found["ip"].append(m.span())
    for m in re.finditer(r"[0-9]([\x20-]?[0-9])+", text):
        digits = [int(c) for c in m[0] if c.isdigit()]
        total = sum(d if i % 2 == 0 else d * 2 - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        if 16 <= len(digits) <= 19 and total % 10 == 0:
            found["card"].append(m.span())
    for m in re.finditer(r"\+[0-9][\x20().0-9-]+[0-9]", text):
        if 8 <= sum(c.isdigit() for c in m[0]) <= 15:
            found["phone"].append(m.span())
    return found


def test_formats_match_plain_expressions():
    draw = np.random.default_rng(7)
    for alphabet, n in (("a1@.-", 4000), ("0123456789 -", 2000), ("+12 ().-", 2000), ("a@b.c_ é", 2000), ("1.25", 1000)):
        for _ in range(n):
            text = "".join(draw.choice(list(alphabet), draw.integers(0, 30)))
            assert format_spans(text) == plain_formats(text), text
    assert format_spans("4111 1111-11111111 or 4111111111111112")["card"] == [(0, 18)]
    assert format_spans("a" * 200000 + "1" * 200000) == {k: [] for k in KINDS}


# Invented people and numbers.
CALLS = [f"Call +1 (555) 555-{n} or write to user.{n}@mail{n % 9}.example.com from 10.0.0.{n % 200}, item {n} of version 4.0, paid by 4111111111111111." for n in range(1000, 1200)]


def test_repeated_mentions_get_the_same_label():
    field = fit_field(CALLS)
    text = "Call +1 (212) 555-0143 now. Nothing else here in 1999 or 2.0. Again: 212-555-0143, and 5550143."
    (base, spans), (_, clean) = find_spans([text, "In 1999 we had 300 items, version 2.0, code 212-99."], field)
    assert [text[a:b] for a, b in base["phone"]] == ["+1 (212) 555-0143"]
    assert [text[a:b] for a, b in spans["phone"]] == ["+1 (212) 555-0143", "212-555-0143", "5550143"]
    assert not any(clean.values())


def test_far_mentions_get_the_label_of_the_covered_one():
    # An invented number, whose short form alone resembles an IP address.
    field = fit_field(CALLS)
    full, again = "Call +1 (212) 555-0143 now.", " Then try 555.0143 again." * 50
    for _, spans in find_spans([full + again, again + " " + full], field):
        assert {k: len(v) for k, v in spans.items()} == {"email": 0, "ip": 0, "card": 0, "phone": 51}


def test_messages_agree_with_exact_probabilities():
    """On a chain, message passing gives the marginals of trying all labellings."""
    from itertools import product

    from starloom.llm.pii import Graph

    draw = np.random.default_rng(8)
    field = Field(draw.normal(size=(2, 5)), draw.normal(size=(2, 5, 5)))
    links = np.array([(0, 1, 0), (1, 2, 1)])
    graph = Graph([(0, 1)] * 3, np.zeros(3, int), draw.normal(size=(3, 2)), np.zeros(3, int), links)
    own, exact = graph.features @ field.words, np.zeros((3, 5))
    for labels in product(range(5), repeat=3):
        weight = np.exp(sum(own[i, a] for i, a in enumerate(labels)) + sum(field.pairs[k][labels[i], labels[j]] for i, j, k in links))
        for i, a in enumerate(labels):
            exact[i, a] += weight
    assert np.allclose(field.beliefs(graph), exact / exact.sum(1, keepdims=True), atol=0.01)
    assert 0.5 < CERTAIN < 1


def test_ordinary_numbers_stay_however_often_they_repeat():
    field = fit_field(CALLS)
    for number in ("1984-05-12", "4711-2024", "9001:2015", "1299.99", "10.15.7", "RTX4090", "555.0143", "4000123412341235"):
        for times in (2, 10, 50):
            text = f"The entry of {number} says so. " * times
            ((base, spans),) = find_spans([text], field)
            assert not any(base.values()) and not any(spans.values()), (number, times)
    for times in (2, 10, 50):
        text = "Call +1 (212) 555-0143. " + "Then 212-555-0143 on 1984-05-12. " * times
        ((_, spans),) = find_spans([text], field)
        assert len(spans["phone"]) == 1 + times and sum(map(len, spans.values())) == 1 + times


def test_personal_data_of_odd_documents(spark, odd_docs, no_docs):
    calls = spark.createDataFrame([(i, t) for i, t in enumerate(CALLS)], "doc_id bigint, text string")
    assert {(r.n_email, r.n_ip, r.n_card, r.n_phone) for r in personal_data(calls).collect()} == {(1, 1, 1, 1)}
    masked = mask_personal_data(calls).filter("doc_id = 0").first().text
    assert masked == "Call [PHONE] or write to [EMAIL] from [IP], item 1000 of version 4.0, paid by [CARD]."
    assert personal_data(odd_docs).count() == odd_docs.count()
    same = mask_personal_data(odd_docs)
    assert same.columns == odd_docs.columns and same.exceptAll(odd_docs).count() == 0
    assert personal_data(no_docs).count() == mask_personal_data(no_docs).count() == 0


def test_toxicity_is_learnt_from_labels(spark, odd_docs, no_docs):
    # Invented words stand for insults.
    draw = np.random.default_rng(9)
    words = np.array(["".join(draw.choice(list("aeioulmnrst"), 6)) for _ in range(2000)])
    rows, labels = [], []
    for i in range(600):
        text = draw.choice(words, draw.integers(5, 80)).tolist()
        if toxic := i % 4 == 0:
            text[len(text) // 2] = str(draw.choice(["zogface", "zogfaces", "wexhead"])) + "!"
        rows.append((i, " ".join(text)))
        labels.append((i, int(toxic)))
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    marks = spark.createDataFrame([*labels, (None, 1), (7000, None), (0, 0)], "doc_id bigint, toxic int")
    got = {r.doc_id: r for r in score_documents(docs, marks).collect()}
    held = [i for i, r in got.items() if r.held_out]
    assert len(got) == 600 and 80 < len(held) < 160
    assert np.mean([got[i].predicted == (i % 4 == 0) for i in held]) > 0.95
    assert all(r.predicted == (r.score >= 0.5) for r in got.values())
    kept = drop_toxic(odd_docs, marks)
    assert kept.columns == odd_docs.columns
    assert score_documents(odd_docs, marks.limit(0)).filter("predicted = 1").count() == 0
    assert score_documents(no_docs, marks).count() == 0


def test_words_that_begin_alike_are_told_apart():
    # Invented words stand for an insult and a harmless word.
    draw = np.random.default_rng(10)
    words = np.array(["".join(draw.choice(list("aeioulmnrst"), 6)) for _ in range(500)])
    toxic = np.arange(400) % 2
    texts = [" ".join([*draw.choice(words, 20), "wexheadling" if t else "wexheadlamp"]) for t in toxic]
    scorer = Scorer(train(texts[:300], toxic[:300].astype(float), 0.5))
    assert np.mean([(scorer.score(t) >= 0.5) == known for t, known in zip(texts[300:], toxic[300:])]) > 0.95
