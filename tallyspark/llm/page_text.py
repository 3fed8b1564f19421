"""Main text of web pages, with each site's template learnt by aligning its pages.

A page is a stream of tags and texts, menus and footers included. Streams of one host are aligned into a wrapper, a regular
expression without unions: runs that repeat become repeated groups, what only some pages have becomes optional, and
texts that differ become slots. Texts that stay the same on most of a host's pages belong to its template, whatever
their tags and classes are. What differs by page but stands in a menu, notice or the like is known by its tag or class.

Wrappers merge in any grouping. Tasks first merge the pages that they hold, then parts of a host meet,
so a host with a third of all pages is never gathered anywhere.
"""

from __future__ import annotations

import html
import json
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from difflib import SequenceMatcher
from urllib.parse import urlsplit
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.llm.arrow_text import slices
from tallyspark.session import new_run_dir

#: A text is a host's template only if at least so many of its pages show it.
TEMPLATE_PAGES = 10

# A quoted value may hold any sign.
_TAG_REST = r"""(?:[^<>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
#: Comments; elements whose content is no markup, up to their end or the page's; ones that are left out whole if they are closed; other tags.
_TOKEN = re.compile(
    rf"<!--.*?(?:-->|\Z)|<(script|style|iframe|title|textarea)\b{_TAG_REST}>.*?(?:</\1\s*>|\Z)|<(noscript|template|svg|select|object)\b{_TAG_REST}(?<!/)>.*?</\2\s*>|<[a-zA-Z/!?]{_TAG_REST}>", re.S | re.I)
_NAME = re.compile(r"</?\s*([a-zA-Z][a-zA-Z0-9-]*)")
_LABEL = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "noscript", "object", "select", "source", "svg", "template", "track", "wbr"}
_INLINE = {"a", "abbr", "b", "bdi", "bdo", "big", "br", "cite", "code", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark", "noscript", "object", "q", "s", "samp", "select",
           "small", "span", "strike", "strong", "sub", "sup", "svg", "td", "template", "th", "time", "tt", "u", "var", "wbr"}
_HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
_NOT_MAIN = {"nav", "header", "footer", "aside", "form", "head", "button", "menu", "dialog", "option", "optgroup"}
#: Whole names in a class, id or role that mark what isn't the article.
_ASIDE = frozenset(
    """ad ads advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments comments-area comment-list comment-respond complementary consent contentinfo cookie cookies
    cookie-banner cookie-bar cookie-consent cookie-notice disqus disqus_thread footer main-menu main-navigation masthead menu modal nav navbar navigation newsletter newsletter-signup notice
    page-footer popup promo related related-articles related-posts replies reply respond search search-form share share-buttons sharing sidebar site-footer site-header site-navigation social
    social-links social-share sponsor sponsored subscribe widget widget-area""".split())


def host_of(url: str | None) -> str:
    """The host of a URL, in lower case; empty if there is none."""
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def parse(page: str) -> list[tuple[str, str, bool, bool]]:
    """A page as (tag or "", text, in an article, in the main part) in order; breaks between blocks have a tag and no text.

    A name in a class never takes an article away, nor what contains one.
    """
    out, at = [], 0
    stack: list[list] = []  # name, whether its tag marks it as not main, whether its labels do

    def text(piece: str) -> None:
        if piece and not piece.isspace():
            inside = any(s[0] in ("article", "main") for s in stack)
            out.append((next((s[0] for s in reversed(stack) if s[0] not in _INLINE), ""), html.unescape(piece), inside, [s for s in stack if s[1] or s[2]]))
        elif piece:
            out.append(("", " ", False, ()))

    for found in _TOKEN.finditer(page):
        text(page[at : found.start()])
        at, tag = found.end(), found[0]
        name = _NAME.match(tag)
        if found[1] or found[2] or not name:
            continue
        name = name[1].lower()
        if tag[1] == "/":
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), None)
            if depth is not None:
                del stack[depth:]
        elif name not in _VOID:
            if name not in _INLINE:
                while stack and (stack[-1][0] in ("option", "optgroup") or (stack[-1][0] in _INLINE or stack[-1][0] == "p" or stack[-1][0] == name == "li") and not (stack[-1][1] or stack[-1][2])):
                    stack.pop()
            labels = " ".join(a or b or c for a, b, c in _LABEL.findall(tag)).lower().split()
            in_article, is_article = any(s[0] == "article" for s in stack), name in ("article", "main")
            for around in stack if is_article or name == "h1" else ():
                around[1] &= around[0] != "form"  # a form around the whole page
                around[2] &= not is_article
            stack.append([name, name in _NOT_MAIN and not (name == "header" and in_article), name not in ("body", "html") and not is_article and not _ASIDE.isdisjoint(labels)])
        if name not in _INLINE:
            out.append((name if tag[1] != "/" else "/" + name, "", False, ()))
        elif name in ("br", "td", "th"):
            out.append(("", " ", False, ()))
    text(page[at:])
    # Only now is it known which marked elements contain an article. If nothing else is left, the page's text is in its forms.
    def marked(forms: bool) -> list[tuple[str, str, bool, bool]]:
        return [(tag, piece, inside, bool(piece and tag) and not any(s[1] and (forms or s[0] != "form") or s[2] for s in around)) for tag, piece, inside, around in out]

    found = marked(True)
    return found if any(main for *_, main in found) else marked(False)


def all_blocks(page: str) -> list[tuple[str, str, bool]]:
    """(tag, text, whether it belongs to the main part) of every block: to the articles if the page has any."""
    parts = parse(page)
    articles = any(inside and main for _, _, inside, main in parts)
    out, tag, now = [], "", []
    for name, text, inside, main in [*parts, ("end", "", False, False)]:
        if text:
            tag = name or tag
            now.append((text, not name, main and (inside or not articles)))
            continue
        mine = any(m for _, _, m in now)  # then what else stands in the block is left out
        if block := " ".join("".join(t for t, blank, m in now if m or blank or not mine).split()):
            out.append((tag, block, mine or all(blank for _, blank, _ in now)))
        now = []
    return out


def blocks(page: str) -> list[tuple[str, str]]:
    """(tag, text) of the main part's blocks."""
    return [(tag, text) for tag, text, main in all_blocks(page) if main]


class Wrapper(list):
    """[symbol, constant, optional, pages] each: a tag, with "+" if it repeats; the checksum of a text that pages share, or null for a slot; on how many pages it was found."""


def _checksum(text: str) -> int:
    return crc32(text.encode(errors="replace"))


def stream(page: str) -> Wrapper:
    """A page's own wrapper: all its blocks, menus and footers too; a block that repeats stands where it is first."""
    seen = Counter((tag, _checksum(text)) for tag, text, _ in all_blocks(page))
    return Wrapper([tag + "+" * (n > 1), text, False, 1] for (tag, text), n in seen.items())


def _pages(wrapper: Wrapper) -> int:
    return max((i[3] for i in wrapper), default=0)


def align(a: Wrapper, b: Wrapper) -> Wrapper:
    """The wrapper of all pages that ``a`` or ``b`` fits.

    Texts that both have are matched first, and what lies between them by its tags. A text that several pages share stays
    apart from the slots around it, unless less than a quarter of the pages show it.
    """
    pages, out = _pages(a) + _pages(b), Wrapper()
    shared = lambda i: i[1] is not None and i[3] > 1 and 4 * i[3] >= pages
    loose = lambda i: i[1] is None or i[2] and not shared(i)

    def add(item: list, to: list = out, free=loose) -> None:
        if to and to[-1][0].rstrip("+") == item[0].rstrip("+") and free(to[-1]) and free(item):
            to[-1] = [item[0].rstrip("+") + "+", None, to[-1][2] and item[2], max(to[-1][3], item[3])]
        else:
            to.append(item)

    def grouped(items: list) -> list:
        groups: list = []
        for item in items:
            add(item, groups, lambda i: not shared(i))
        return groups

    def join(x: list, y: list) -> None:
        add([max(x[0], y[0], key=len), x[1] if x[1] == y[1] else None, x[2] or y[2], x[3] + y[3]])

    def between(x: list, y: list) -> None:
        x, y = grouped(x), grouped(y)
        left, right = ([(i[0].rstrip("+"), (side, i[1]) if shared(i) else None) for i in w] for side, w in enumerate((x, y)))
        for kind, i, j, k, m in SequenceMatcher(None, left, right, autojunk=False).get_opcodes() if x and y else [("only", 0, len(x), 0, len(y))]:
            if kind == "equal":
                for pair in zip(x[i:j], y[k:m]):
                    join(*pair)
            else:  # what stands on one side only is optional
                for item in [*x[i:j], *y[k:m]]:
                    add([item[0], item[1], True, item[3]])

    left, right = ([n for n, i in enumerate(w) if i[1] is not None] for w in (a, b))
    at, to = 0, 0
    for i, k, n in SequenceMatcher(None, [(a[x][0].rstrip("+"), a[x][1]) for x in left], [(b[x][0].rstrip("+"), b[x][1]) for x in right], autojunk=False).get_matching_blocks():
        for x, y in [*zip(left[i : i + n], right[k : k + n]), *([] if n else [(len(a), len(b))])]:
            between(a[at:x], b[to:y])
            if n:
                join(a[x], b[y])
            at, to = x + 1, y + 1
    return out


def _merged(batches: Iterable[pa.RecordBatch], wrappers) -> Iterator[pa.RecordBatch]:
    """Like is aligned with like: a few odd pages read first don't settle what the others share."""
    held: dict[tuple[str, int], list[tuple[int, Wrapper]]] = {}
    for host, part, pages, wrapper in wrappers(batches):
        own = held.setdefault((host, part), [])
        own.append((pages, wrapper))
        while len(own) > 1 and own[-2][0] <= own[-1][0]:
            _join_last(own)
        if len(held) >= 20_000:
            yield _rows(held)
            held = {}
    if held:
        yield _rows(held)


def _join_last(own: list[tuple[int, Wrapper]]) -> None:
    (n, a), (m, b) = own[-2:]
    own[-2:] = [(n + m, align(a, b))]


def _rows(held: dict) -> pa.RecordBatch:
    for own in held.values():
        while len(own) > 1:
            _join_last(own)
    hosts, parts = zip(*held)
    return pa.RecordBatch.from_arrays([pa.array(hosts), pa.array(parts, pa.int32()), pa.array([own[0][0] for own in held.values()], pa.int64()), pa.array([json.dumps(own[0][1]) for own in held.values()])], names=["host", "part", "pages", "wrapper"])


_WRAPPERS = "host string, part int, pages long, wrapper string"


def infer_wrappers(pages: DataFrame, url: str = "url", page: str = "html") -> DataFrame:
    """(host, pages, wrapper as JSON) for every host."""
    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        for part in slices(batches, "page"):
            for u, p in zip(part["url"].to_pylist(), part["page"].to_pylist()):
                yield host_of(u), crc32((u or "").encode()) % 32, 1, stream(p or "")

    def again(split: bool):
        def read_merged(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                for host, part, n, wrapper in zip(*(c.to_pylist() for c in batch.columns)):
                    yield host, part if split else 0, n, json.loads(wrapper)

        return lambda batches: _merged(batches, read_merged)

    own = pages.select(F.col(url).alias("url"), F.col(page).alias("page")).mapInArrow(lambda b: _merged(b, read), _WRAPPERS)
    parts = own.repartition("host", "part").sortWithinPartitions("host", "part", "wrapper").mapInArrow(again(True), _WRAPPERS)
    # A task may hand a host over in pieces when it holds very many hosts; the last grouping has one row for each of 32 parts or so.
    return parts.repartition("host").sortWithinPartitions("host", "part", "wrapper").mapInArrow(again(False), _WRAPPERS).select("host", "pages", "wrapper")


def template_texts(wrapper: str) -> list[int]:
    """Checksums of the constant texts that at least half of a wrapper's pages show."""
    items, shown = json.loads(wrapper), Counter()
    for _, text, _, pages in items:
        shown[text] += pages  # a text can have several places
    return sorted(text for text, pages in shown.items() if text is not None and 2 * pages >= _pages(items))


def main_text(page: str, template: Iterable[int] = ()) -> list[str]:
    """The main part's blocks that aren't in the host's template.

    A heading of the template stays if it heads text of the page's own, as "Ingredients" does. A page with nothing of its own
    is a copy of others, and keeps its text.
    """
    own, known = blocks(page), set(template)
    out, heads = [], []
    for tag, text in own:
        if tag in _HEADINGS and _checksum(text) in known:
            heads.append(text)
        elif _checksum(text) in known:
            heads = []
        else:
            out += [*heads, text]
            heads = []
    return out or [text for _, text in own]


def extract_text(pages: DataFrame, key: str = "page_id", url: str = "url", page: str = "html") -> DataFrame:
    """Per page: ``key``, ``url``, its main ``text`` with a blank line between blocks, and ``n_chars``.

    Null or empty pages have an empty text. Pages without a URL share the host "". Repeated rows are extracted each.
    """
    spark, kind = pages.sparkSession, pages.schema[key].dataType.simpleString()
    folder = new_run_dir(spark, "wrappers")

    def constant(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(h, t) for h, n, w in zip(*(c.to_pylist() for c in batch.columns)) if n >= TEMPLATE_PAGES and (t := template_texts(w))]
            yield pa.RecordBatch.from_arrays([pa.array([h for h, _ in found], pa.string()), pa.array([t for _, t in found], pa.list_(pa.int64()))], names=["host", "template"])

    infer_wrappers(pages, url, page).mapInArrow(constant, "host string, template array<long>").write.parquet(folder)
    templates = spark.read.parquet(folder)
    # The same host as host_of() gives, but for odd URLs, whose pages then keep all their texts.
    host = F.coalesce(F.lower(F.regexp_extract(F.col(url), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))

    def texts(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in slices(batches, "page"):
            out = []
            for p, template in zip(part["page"].to_pylist(), part["template"].to_pylist()):
                out.append("\n\n".join(main_text(p or "", template or ())))
            yield pa.RecordBatch.from_arrays([part["key"], part["url"], pa.array(out, pa.string()), pa.array(map(len, out), pa.int64())], names=["key", "url", "text", "n_chars"])

    rows = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("page"), host.alias("host")).join(templates, "host", "left")
    return rows.select("key", "url", "page", "template").mapInArrow(texts, f"key {kind}, url string, text string, n_chars long").withColumnRenamed("key", key)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every stored page."""
    return extract_text(spark.read.parquet(f"{data_dir}/pages.parquet"))
