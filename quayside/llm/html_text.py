"""Main text of web pages by deducing the template that pages of a host share.

Every element is named by its path of tags (with class and id). These paths, and the texts that lie directly in
a container, are the tokens of a page. Tokens that stand on the same pages of a host have the same occurrence vector and form
an equivalence class. Texts of a large class that stand on nearly all pages belong to the template, such as a menu
without any mark. What fills the other slots is the main text, an article with all that it holds. What changes from page
to page but is no article, as adverts do, is left out by element and class names.

Pages that say the same count once, so copies of a page are no template. Vectors are never
gathered: a combined hash stands for each.
"""

from __future__ import annotations

import hashlib
import html
import re
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import ship_package, stored
from quayside.sources.tables import read_table

TEMPLATE_SHARE = 0.8    # of a host's pages in which a template element stands
MIN_CLASS = 3           # elements with the same occurrence vector that make a class valid
MIN_PAGES = 3           # different pages on which a text of the template stands

_MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)|<![^>]*(?:>|\Z)|<\?[^>]*(?:>|\Z)|<(/?)([A-Za-z][^\s/>]*)"""
                     r"""((?:[^>"'=]|=\s*"[^"]*"|=\s*'[^']*'|=|["'])*)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_SPACES = re.compile(r"\s+")

# elements whose content is no markup; it ends at their end tag only
RAW = {"script", "style", "textarea", "title", "xmp", "noembed", "noframes"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img",
          "ins", "kbd", "label", "mark", "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong",
          "sub", "sup", "time", "tt", "u", "var", "wbr"}
# elements that hold other blocks; only these can be slots
CONTAINERS = {"article", "body", "center", "dd", "div", "html", "li", "main", "section", "table", "tbody", "td", "tr"}
# an open element of the key's kind ends where one of these starts
ENDED_BY = {"p": {"address", "article", "aside", "blockquote", "center", "details", "dialog", "dir", "div", "dl", "fieldset",
                  "figure", "footer", "form", "h1", "h2", "h3", "h4", "h5", "h6", "header", "hr", "main", "menu", "nav",
                  "ol", "p", "pre", "section", "table", "ul"},
            "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}, "td": {"td", "th", "tr"},
            "th": {"td", "th", "tr"}, "option": {"option"}}
# never part of an article's text
LEFT_OUT = {"aside", "button", "dialog", "footer", "head", "iframe", "menu", "nav", "noscript", "object", "select",
            "svg", "template", *RAW}
# words that mark menus, notices, adverts, forms and comments, or what is wrapped around a page with these, if a class, id or
# role is made of them and of PLACE_WORDS alone
MARKED_OUT = {"ad", "ads", "advert", "advertisement", "adverts", "alert", "banner", "breadcrumb", "breadcrumbs", "comment",
              "comments", "complementary", "consent", "contentinfo", "cookie", "cookies", "disqus", "footer", "gdpr",
              "login", "masthead", "menu", "modal", "nav", "navbar", "navigation", "newsletter", "notice", "notices",
              "pager", "pagination", "popup", "promo", "recommended", "related", "replies", "respond", "search", "share",
              "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
PLACE_WORDS = {"area", "bar", "block", "bottom", "box", "container", "content", "global", "has", "inner", "item", "items", "left",
               "link", "links", "list", "main", "outer", "page", "panel", "primary", "right", "secondary", "section", "site", "top",
               "wrap", "wrapper"}
COMMENT_WORDS = {"comment", "comments", "disqus", "replies", "respond"}
_NAME_PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def _attributes(text: str) -> tuple[str, bool, set[str]]:
    """Names given to an element by class and id, whether it is hidden, and the words that mark it."""
    names, out, words = [], False, set()
    for m in _ATTRIBUTE.finditer(text):
        key, value = m[1].lower(), (m[2] or m[3] or m[4] or "")
        if key in ("class", "id", "role"):
            if key != "role":
                names.append(re.sub(r"\d+", "0", value.strip()))
            for name in value.split():
                parts = {part.lower() for part in _NAME_PARTS.findall(name)}
                if parts <= MARKED_OUT | PLACE_WORDS:
                    words |= parts & MARKED_OUT
        elif key == "hidden" or key == "style" and re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value, re.I):
            out = True
    return ".".join(names), out, words


class Element:
    """An open element; ``marked`` are the marked elements around it and itself, ``article`` is the innermost article."""
    __slots__ = ("tag", "path", "slots", "out", "marked", "article")

    def __init__(self, tag: str, path: str, slots: tuple[str, ...], out: bool, marked: tuple[Element, ...] = (),
                 article: Element | None = None):
        self.tag, self.path, self.slots, self.out, self.marked, self.article = tag, path, slots, out, marked, article


def _wrappers(blocks: list[tuple[Element, str]], comments: set[Element]) -> set[Element]:
    """The marked elements that are not left out, as they hold the page's article.

    That is the fullest article element. A page without one has its article in the elements that hold
    more than half of its text, or of its main element's.
    """
    found = [(e, text) for e, text in blocks if comments.isdisjoint(e.marked)] or blocks
    articles: dict[Element, int] = {}
    for e, text in found:
        if e.article and e.marked == e.article.marked:
            articles[e.article] = articles.get(e.article, 0) + len(text)
    if articles:
        return set(max(articles, key=articles.get).marked)
    found = [(e, text) for e, text in found if re.search(r"/main\b", e.path)] or found
    held: dict[Element, int] = {}
    for e, text in found:
        for wrapper in e.marked:
            held[wrapper] = held.get(wrapper, 0) + len(text)
    total = sum(len(text) for _, text in found)
    return {wrapper for wrapper, size in held.items() if 2 * size > total}


def parse_page(page: str) -> tuple[set[str], list[tuple[tuple[str, ...], str]]]:
    """The paths of all elements, and the text blocks that may belong to an article.

    A block comes with the paths of the containers around it, outermost first.
    """
    root = Element("", "", (), False)
    stack, paths = [root], set()
    blocks: list[tuple[Element, str]] = []
    comments: set[Element] = set()
    pieces: list[str] = []
    holder = root

    def flush() -> None:
        text = _SPACES.sub(" ", html.unescape("".join(pieces))).strip()
        if text:
            blocks.append((holder, text))
        pieces.clear()

    def add(text: str) -> None:
        nonlocal holder
        if text and not stack[-1].out:
            if not pieces:
                holder = next(e for e in reversed(stack) if e.tag not in INLINE)
            pieces.append(text)

    at = 0
    while m := _MARKUP.search(page, at):
        add(page[at:m.start()])
        at = m.end()
        if not m[2]:
            continue
        tag = m[2].lower()
        if tag == "br":
            add(" ")
            continue
        if tag not in INLINE:
            flush()
        if m[1]:
            for i in range(len(stack) - 1, 0, -1):
                if stack[i].tag == tag:
                    del stack[i:]
                    break
                if tag in INLINE and stack[i].tag not in INLINE:
                    break
            continue
        if tag not in INLINE:
            for i in range(len(stack) - 1, 0, -1):
                if tag in ENDED_BY.get(stack[i].tag, ()):
                    del stack[i:]
                    break
                if stack[i].tag in CONTAINERS and stack[i].tag not in ENDED_BY:
                    break
        names, out, words = _attributes(m[3]) if m[3].strip() else ("", False, set())
        above = stack[-1]
        # a header is the page's own unless it opens an article
        out = above.out or out and tag not in ("html", "body", "article", "main") or tag in LEFT_OUT \
            or tag == "header" and not any(e.tag in ("article", "main") for e in stack)
        if tag in INLINE:
            element = Element(tag, above.path, above.slots, out or bool(words), above.marked, above.article)
        else:
            path = f"{above.path}/{tag}" + (f".{names}" if names else "")
            paths.add(path)
            element = Element(tag, path, above.slots + (path,) if tag in CONTAINERS else above.slots, out, above.marked,
                              above.article)
            is_comment = tag == "article" and "comment" in names.lower()
            if is_comment or tag == "form" or words and tag not in ("html", "body", "article", "main"):
                element.marked += (element,)
                if is_comment or words & COMMENT_WORDS:
                    comments.add(element)
            if tag == "article":
                element.article = element
            if tag == "h1" or tag == "article" and not is_comment:
                comments.difference_update(element.marked)      # comments have no title and no article
        if tag in RAW:
            end = re.compile(rf"</{tag}\s*(?:>|\Z)", re.I).search(page, at)
            at = end.end() if end else len(page)
        elif tag not in VOID and not (m[3].endswith("/") and tag in ("path", "circle", "rect", "use")):
            stack.append(element)
    add(page[at:])
    flush()
    wrappers = _wrappers(blocks, comments) if any(e.marked for e, _ in blocks) else set()
    return paths, [(e.slots, text) for e, text in blocks if wrappers.issuperset(e.marked)]


def _in_article(slots: tuple[str, ...]) -> bool:
    return any(re.match(r"(article|main)\b", path.rpartition("/")[2]) for path in slots)


def _token(*parts: str) -> int:
    """A 64-bit name for an element path, or for a text that stands directly in one."""
    return int.from_bytes(hashlib.blake2b("\n".join(parts).encode(), digest_size=8).digest(), "big", signed=True)


def _statistics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``(host, html)`` to the tokens of each page. Pages that are equal in their texts share a page key."""
    for batch in batches:
        out: tuple[list, ...] = ([], [], [], [])
        for host, page in zip(*(batch.column(i).to_pylist() for i in range(2))):
            paths, blocks = parse_page(page or "")
            key = _token(*(text for _, text in blocks))
            texts = {_token(slots[-1] if slots else "", text) for slots, text in blocks if not _in_article(slots)}
            for token, is_text in [(_token(path), False) for path in {"", *paths}] + [(token, True) for token in texts]:
                for column, value in zip(out, (host, key, token, is_text)):
                    column.append(value)
        kinds = (pa.string(), pa.int64(), pa.int64(), pa.bool_())
        yield pa.RecordBatch.from_arrays(list(map(pa.array, out, kinds)), ["host", "page_key", "token", "is_text"])


def host_templates(pages: DataFrame) -> DataFrame:
    """``(host, template)``: the texts outside articles that stand on nearly all different pages of each host."""
    tokens = (pages.select("host", "html").mapInArrow(_statistics, "host string, page_key long, token long, is_text boolean")
              .distinct().groupBy("host", "token", "is_text")
              .agg(F.count("*").alias("pages"), F.bit_xor(F.xxhash64("page_key")).alias("vector"))
              .where(F.col("pages") >= MIN_PAGES))     # most texts stand on one page and end here
    alike = Window.partitionBy("host", "vector")
    placed = (tokens.withColumn("class_size", F.count("*").over(alike))
              .withColumn("host_pages", F.max("pages").over(Window.partitionBy("host"))))
    valid = (F.col("class_size") >= MIN_CLASS) & (F.col("pages") >= TEMPLATE_SHARE * F.col("host_pages"))
    return placed.where(valid & F.col("is_text")).groupBy("host").agg(F.collect_list("token").alias("template"))


def page_text(page: str, template: Collection[int] | None) -> str:
    """The blocks that are not text of the template."""
    _, blocks = parse_page(page)
    return "\n\n".join(text for slots, text in blocks if not template or _in_article(slots)
                       or _token(slots[-1] if slots else "", text) not in template)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [page_text(page or "", set(slots or ())) for page, slots in zip(*(batch.column(i).to_pylist() for i in (2, 3)))]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), batch.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
            ["page_id", "url", "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``(page_id, url, text, n_chars)`` for every row of ``pages`` (``page_id``, ``url``, ``html``).

    Character references are decoded, white space within a block becomes one space, and
    blocks are joined by an empty line. Null, empty and text-free pages give an empty
    text. Pages without a host in their URL share one template. Repeated rows give
    repeated results.
    """
    ship_package(pages.sparkSession)
    host = F.coalesce(F.lower(F.regexp_extract("url", r"^[A-Za-z][A-Za-z0-9+.-]*://([^/?#]*)", 1)), F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.col("url").cast("string"), "html", host.alias("host"))
    templates = stored(host_templates(rows), "page-templates")
    return (rows.join(templates, "host", "left").select("page_id", "url", "html", "template")
            .mapInArrow(_extract, "page_id long, url string, text string, n_chars long"))


def main_text_query(spark, tables_dir):
    """Main text of every web page."""
    return extract_main_text(read_table(spark, tables_dir, "pages"))
