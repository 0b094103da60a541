import os
import random
import re

import pytest

from quayside.llm import personal_data, secrets
from quayside.llm.html_text import extract_main_text, page_text
from quayside.llm.token_counts import RANKS_FILE, _encoding, count_tokens, encode_text


def test_secret_forms_and_random_tokens(spark):
    # all credentials here are made up for the test
    rng = random.Random(5)
    alphabet = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    rows = [(i, "é see " + "".join(rng.choices(alphabet, k=40)) + " there") for i in range(60)]
    rows += [(100 + i, "path " + "aaaaaaaaaaBBBBBBBBBBcccccccccc1111111111" + " end") for i in range(60)]
    rows += [(200, 'é PassWord: "hunter22" x'), (201, "token=abc"), (202, "AKIA" + "Q" * 16), (203, "f" * 24), (204, None)]
    spans = {r.doc_id: r for r in secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert sum(len(spans[i].extra) for i in range(60)) > 50
    assert spans[0].extra == [] or (spans[0].extra[0].start, spans[0].extra[0].end) == (6, 46)
    assert sum(len(spans[100 + i].extra) for i in range(60)) == 0
    base = {i: [(secrets.KINDS[s.kind], s.start, s.end) for s in spans[i].base] for i in range(200, 205)}
    assert base == {200: [("assign", 2, 21)], 201: [], 202: [("access", 0, 20)], 203: [("hex", 0, 24)], 204: []}


def test_random_tokens_of_one_letter_case(spark):
    # all credentials here are made up for the test
    rng = random.Random(6)
    alphabets = ("0123456789ABCDEF", "abcdefghijklmnopqrstuvwxyz234567", "0123456789abcdefghijklmnopqrstuvwxyz",
                 "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ")
    rows = [(100 * k + i, "see " + "".join(rng.choices(alphabet, k=40)) + " there")
            for k, alphabet in enumerate(alphabets) for i in range(60)]
    rows += [(1000 + i, f"path aaaaaaaaaaBBBBBBBBBBcccccccccc{i:010}") for i in range(60)]
    found = [r.doc_id for r in secrets.secret_spans(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r.extra]
    assert all(sum(i // 100 == k for i in found) > 50 for k in range(len(alphabets)))
    assert not any(i >= 1000 for i in found)


def test_personal_data_forms(spark):
    # all personal data here is made up for the test
    texts = ["é a@b.c_x@d.e.", "1.2.3.4.5 999.1.1.1", "4111 1111-1111 1111 and 4111111111111112", "+1 (017) 555-7713, +12", "", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: {k: [(s.start, s.end) for s in r[k]] for k in personal_data.KINDS if r[k]}
             for r in personal_data.personal_spans(docs).collect()}
    assert found == {0: {"email": [(2, 7), (7, 13)]}, 1: {"ip": [(0, 7)]}, 2: {"card": [(0, 19)]}, 3: {"phone": [(0, 17)]},
                     4: {}, 5: {}}


def test_personal_data_score_is_set_on_all_candidates(spark, monkeypatch):
    # all numbers here are made up for the test
    monkeypatch.setattr(personal_data, "TRAINING_ROWS", 20)
    # of the numbers that look alike, 7 of 8 are strict forms: too few to report the others
    rows = [(f"+{10 ** 10 + 5000 + i}", "call ", "", i % 8 > 0) for i in range(2000)]
    rows += [(f"{10 ** 6 + i}", "page ", "", False) for i in range(2000)]
    candidates = spark.createDataFrame(rows, "value string, before string, after string, strict boolean")
    assert personal_data.learn_scorer(candidates) is None


def test_main_text_leaves_out_the_template(spark):
    page = ("<html><head><title>t</title></head><body><div id=menu><ul><li>Home</ul></div><div class=content><h1>Title {0}</h1>"
            "<p>First &amp;\n <b>bo</b>ld {0}<p>Second<br>line {0}<div class='user-comments'><p>Nice!</div></div>"
            "<form>x</form><footer>me</footer><script>if (a<b) '<p>'</script></body></html>")
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(5)] + [(8, None, None), (9, "x", "plain &lt;text")]
    found = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found == {i: f"Title {i}\n\nFirst & bold {i}\n\nSecond line {i}" for i in range(5)} | {8: "", 9: "plain <text"}
    assert page_text("<article><p>cut off <b>he", None) == "cut off he"


def test_main_text_has_all_slots_of_pages_without_article(spark):
    page = ("<html><body><div class=slogan>Always here</div><div class=post><h1>Title {0}</h1><div class=intro>Intro {0}</div>"
            "<div class=body><p>Body {0}<table><tr><td>A cell with more text than all around it {0}</table></div></div></body></html>")
    rows = [(i, f"http://h.example/{i}", page.format(i)) for i in range(5)]
    rows += [(5 + i, f"http://copies.example/{i}", page.format(0)) for i in range(4)]
    found = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    whole = "Title {0}\n\nIntro {0}\n\nBody {0}\n\nA cell with more text than all around it {0}"
    assert found == {i: whole.format(i) for i in range(5)} | {5 + i: "Always here\n\n" + whole.format(0) for i in range(4)}


def test_main_text_inside_marked_wrappers():
    beside = "<div class=sidebar>Beside</div><div class=comments><h3>Replies</h3><p>A reply that is longer than the article</div>"
    for wrapper in ("div class='content has-sidebar'", "div id=page class='search-enabled'", "form", "div class=comments-open"):
        end = f"</{wrapper.split()[0]}>"
        for article in ("<article><h1>Title</h1><p>Text <span class=share>Share</span></article>",
                        "<div><h1>Title</h1><p>Text of a page without article</div>"):
            text = "Title\n\nText" + (" of a page without article" if "<div>" in article else "")
            assert page_text(f"<body><{wrapper}>{article}{end}{beside}", None) == text
            assert page_text(f"<body><{wrapper}>{article}<div class=ad>Buy</div>{end}", None) == text
    assert page_text("<body><div class=related><article>Other</article></div><article>The page's own</article>", None) \
        == "The page's own"


def test_tokens_add_up_over_sections(spark):
    rows = [(1, "Hello  wörld\n\n\nagain 12345\n"), (2, None), (3, ""), (4, "x" * 5000)]
    found = {r.doc_id: r for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    for doc_id, text in rows:
        lines = re.findall("[^\n]*\n|[^\n]+$", text or "")
        assert [(text or "")[s.start:s.end] for s in found[doc_id].sections] == lines
        assert sum(s.n_tokens for s in found[doc_id].sections) == found[doc_id].n_tokens
    given = spark.createDataFrame([(1, "the cat the", [(0, 3), (7, 11)])], "doc_id long, text string, parts array<struct<start:int,end:int>>")
    assert [s.n_tokens for s in count_tokens(given, sections_col="parts").first().sections] == [1, 1]


@pytest.mark.parametrize("block", [
    '<a href="/the-hidden-life">Text</a>', '<a href="/view?id=login">Text</a>', '<p title="A hidden city">Text</p>',
    '<p aria-hidden="true">Text</p>', '<section id="related-work">Text</section>', '<p id="search-algorithms">Text</p>',
    '<p class="share-prices">Text</p>', '<p data-hidden=1>Text</p>', '<p title="a > b" class="x">Text</p>'])
def test_article_text_stays_whatever_its_attributes_say(block):
    assert page_text(f"<body><article><h1>Title</h1>{block}</article>", None) == "Title\n\nText"


@pytest.mark.parametrize("mark", ["class=ad", "class='top-nav x'", "id=site-footer", "role=navigation", "hidden", "style='display:none'"])
def test_marked_blocks_beside_the_article_are_left_out(mark):
    assert page_text(f"<body><div {mark}>Beside</div><article>Text</article>", None) == "Text"


def test_unmarked_menus_are_found_by_the_template_alone(spark):
    # menu, body and closing line are plain div elements; one text of the body repeats on two pages only
    page = ("<html><body><div>Home</div><div>Prices</div><div><p>Text {0}</p><p>{1}</p></div><div>All rights reserved</div></body></html>")
    rows = [(i, f"http://h.example/{i}", page.format(i, "Twice" if i < 2 else f"Once {i}")) for i in range(6)]
    rows += [(10 + i, f"http://two.example/{i}", page.format(i, "x")) for i in range(2)]        # too few pages to tell
    found = {r.page_id: r.text for r in extract_main_text(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert found[1] == "Text 1\n\nTwice" and found[5] == "Text 5\n\nOnce 5"
    assert found[10] == "Home\n\nPrices\n\nText 0\n\nx\n\nAll rights reserved"


def test_pages_in_odd_tables(spark):
    kind = "page_id long, url string, html string, text string, host string"
    assert extract_main_text(spark.createDataFrame([], kind)).collect() == []
    rows = [(1, None, "<p>a", "t", "h")] * 3 + [(None, None, None, None, None)]
    found = sorted(map(tuple, extract_main_text(spark.createDataFrame(rows, kind)).collect()), key=str)
    assert found == [(1, None, "a", 1)] * 3 + [(None, None, "", 0)]


def test_long_white_space_is_encoded_like_short_one(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE), "rb") as file:
        encoding, _ = _encoding(file.read())
    for text in (f"a{' ' * 150_000}b", f"a{chr(10) * 120_000}", f"{' ' * 100_000}{chr(10)}x{' ' * 200_000}.", ""):
        assert encode_text(encoding, text).tolist() == encoding.encode_ordinary(text)
    docs = spark.createDataFrame([(1, f"a{' ' * 3_000_000}b")], "doc_id long, text string")
    assert count_tokens(docs).first().n_tokens == 3_000_001


@pytest.mark.parametrize("per_kind", [1, 60])
def test_random_keys_are_found_whether_lone_or_many(spark, per_kind):
    # keys and names are made up for the test; keys stand alone or behind an equals sign
    draw = random.Random(11)
    letters = "abcdefghijklmnopqrstuvwxyz"
    alphabets = [letters.upper() + letters + "0123456789", letters + "0123456789", letters.upper() + "234567", "0123456789ABCDEF"]
    texts, where = [], []
    for alphabet in alphabets:
        for length in range(24, 64, 4):
            for _ in range(per_kind):
                key = "".join(draw.choices(alphabet, k=length))
                before = draw.choice(["see ", "sig=", "https://x.example/?key="])
                texts.append(f"{before}{key} there")
                where.append((len(before), len(before) + length))
    names = ["-".join(draw.choices(["report", "final", "version2", "Summer", "notes", "draft1"], k=5)) for _ in range(len(texts) // 2)]
    docs = spark.createDataFrame(list(enumerate(texts + names)), "doc_id long, text string")
    found = {r.doc_id: {(e.start, e.end) for e in r.extra} for r in secrets.secret_spans(docs).collect()}
    hits = sum(span in found[i] for i, span in enumerate(where))
    false = sum(len(found[i]) for i in range(len(texts), len(texts) + len(names)))
    assert hits >= 0.9 * len(texts) and false <= 0.1 * hits, (hits, len(texts), false)


def _passes_luhn(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def _strict_forms(text):
    """Each form by its plain pattern and rule."""
    def size(value):
        return len(re.sub("[^0-9]", "", value))
    rules = {"email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda v: True),
             "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda v: all(int(x) <= 255 for x in v.split("."))),
             "card": (r"[0-9]([\x20-]?[0-9])+", lambda v: 13 <= size(v) <= 19 and _passes_luhn(re.sub("[^0-9]", "", v))),
             "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda v: 9 <= size(v) <= 15)}
    return {kind: [m.span() for m in re.finditer(pattern, text or "") if valid(m[0])] for kind, (pattern, valid) in rules.items()}


def test_strict_forms_equal_plain_patterns(spark):
    # all personal data here is made up for the test
    draw = random.Random(4)
    pieces = ["é", "𝒳", "1", " ", "-", "+4", ".", "@", "a", "12", "\n", "4111 1111 1111 1111", "1.2.3.4", "x@y.z", ",", "(0)"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 400))) for _ in range(150)] + [None, "", "x" * 5000]
    # more matches than one block holds
    texts.append(", ".join(f"+4912{i:08}" if i % 2 else f"{i:09} a{i}@b.example" for i in range(3000)))
    docs = spark.createDataFrame(list(enumerate(texts)) + [(0, texts[0])], "doc_id long, text string")
    found = personal_data.personal_spans(docs.selectExpr("*", "1 AS known", "2 AS email")).collect()
    assert len(found) == len(texts) + 1
    for r in found:
        assert {k: [(s.start, s.end) for s in r[k]] for k in personal_data.KINDS} == _strict_forms(texts[r.doc_id])
    assert personal_data.personal_spans(docs.where("false")).collect() == []
