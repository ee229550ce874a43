"""Main text of web pages, by deducing the template that a host's pages share.

A page is a run of tokens: elements, told apart by the path that leads to them,
and pieces of text. Tokens that occur equally often on each page of a host have the
same occurrence vector and form an equivalence class; a vector is held as the
sum of one hash per page, so a host of any size is one aggregate. Elements
found on nearly every page are template, and what they leave open is the page's own
content. The innermost one that holds most of a host's free text is the slot of its
articles, widened to the article element around it. Classes nest in the slot if they
bring elements of their own with the text inside; that text is a repeated part, such
as an appeal to subscribe, and is left out. Text that only some pages share, such as a
quote or a table, belongs to their articles. So what tasks need to know of a host is
at most about as long as one of its pages.
Tag names choose the slot where a template shows none or has too few pages.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, functions as F

from geomarts.llm.words import chunks

#: Comments and declarations, elements whose content isn't text, tags, and text.
TOKENS = re.compile(
    r"<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(script|style|noscript|template|svg|textarea|iframe)\b[^>]*?(?:/>|>.*?(?:</\1\s*>|\Z))"
    r"|<(/?)([a-zA-Z][\w:-]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|\Z)|([^<]+|<)",
    re.S | re.I,
)
NAMES = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)

#: Elements that start and end a block of text.
BLOCKS = frozenset(
    "html head body title article main section div p h1 h2 h3 h4 h5 h6 ul ol li dl dt dd table thead tbody tfoot tr td th caption "
    "blockquote pre figure figcaption address header footer nav aside form fieldset details summary hr center".split()
)
#: Elements without an end tag.
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold an article's text.
OUTSIDE = frozenset("head title nav footer aside form button select menu dialog".split())
#: Class, id and role names that mark what surrounds an article.
OUTSIDE_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo banner cookie cookies consent notice alert popup modal sidebar menu "
    "navbar navigation nav breadcrumb breadcrumbs comment comments reply replies disqus share sharing social newsletter subscribe "
    "related footer masthead cookie-notice cookie-banner cookie-consent site-footer site-nav main-menu comment-list comments-area "
    "share-buttons social-links related-posts contentinfo".split()
)
#: Elements that such a name never marks.
NEVER_OUTSIDE = frozenset("html body main article".split())
#: Share of a host's pages that a template token is found on, and of the free text that the article's slot holds.
TEMPLATE_SHARE, SLOT_SHARE = 0.9, 0.8
#: Pages below which repeated text says nothing.
LEAST_PAGES = 5
#: Largest template table, in bytes, that is sent to every task instead of joined.
BROADCAST_BYTES = 16 << 20


def host_of(url: str) -> Column:
    """Lower-cased host of a url column, or nothing."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//([^/?#]*)", 1))


def blocks_of(page: str | None) -> Iterator[tuple[str, tuple[str, ...], bool, bool, int]]:
    """Text blocks of a page: text, path of elements, whether outside articles, whether in an article element, linked characters.

    The name of an element that holds most of the page's free text doesn't count.
    """
    found = list(named_blocks(page))
    held: dict[int, int] = {}
    free = 0
    for text, _, outside, _, linked, named in found:
        if not outside:
            free += len(text) - linked
            for element in named:
                held[element] = held.get(element, 0) + len(text) - linked
    for text, path, outside, article, linked, named in found:
        yield text, path, outside or any(2 * held[element] <= free for element in named), article, linked


def named_blocks(page: str | None) -> Iterator[tuple[str, tuple[str, ...], bool, bool, int, tuple[int, ...]]]:
    """The same, outside by tags alone, with the places of the elements around it whose names mark them as outside."""
    stack: list[tuple[str, str, bool, bool, tuple[int, ...]]] = []  # tag, path step, outside, in an article, named elements
    text: list[str] = []
    linked, in_link = 0, False

    def close():
        nonlocal linked
        joined = " ".join(html.unescape("".join(text)).split())
        text.clear()
        characters, linked = linked, 0
        if joined:
            top = stack[-1] if stack else ("", "", False, False, ())
            yield joined, tuple(s[1] for s in stack), top[2], top[3], min(characters, len(joined)), top[4]

    for found in TOKENS.finditer(page or ""):
        _, slash, tag, attributes, plain = found.groups()
        if plain is not None:
            text.append(plain)
            linked += len(plain) if in_link else 0
            continue
        if tag is None:
            continue
        tag = tag.lower()
        if tag == "br":
            text.append(" ")
        if tag == "a":
            in_link = not slash
        if tag not in BLOCKS and tag not in ("button", "select", "menu", "dialog"):
            if not slash and tag not in EMPTY and attributes and names_outside(attributes):
                yield from close()
                around = stack[-1] if stack else ("", "", False, False, ())
                stack.append((tag, tag, around[2], around[3], (*around[4], found.start())))
            elif slash and stack and stack[-1][0] == tag:
                yield from close()
                stack.pop()
            continue
        yield from close()
        if slash:
            if any(s[0] == tag for s in stack):
                while stack.pop()[0] != tag:
                    pass
        elif tag not in EMPTY:
            if stack and stack[-1][0] == "p" or tag in ("li", "td", "tr", "dd", "dt") and stack and stack[-1][0] == tag:
                stack.pop()  # its end tag may be left out
            if tag == "body" and stack and stack[-1][0] == "head":
                stack.pop()
            names = NAMES.search(attributes) if attributes else None
            step = tag + "." + next(x for x in names.groups() if x is not None) if names else tag
            article = bool(stack) and stack[-1][3] or tag in ("article", "main")
            outside = bool(stack) and stack[-1][2] or tag in OUTSIDE or tag == "header" and not article
            named = stack[-1][4] if stack else ()
            if tag not in NEVER_OUTSIDE and names_outside(attributes):
                named = (*named, found.start())
            stack.append((tag, step, outside, article, named))
    yield from close()


def names_outside(attributes: str) -> bool:
    """Whether a class, id or role names something that surrounds articles."""
    return any(OUTSIDE_NAMES.intersection("".join(x or "" for x in names.groups()).lower().split()) for names in NAMES.finditer(attributes or ""))


def text_mark(path: tuple[str, ...], text: str) -> str:
    """Name of a piece of text: the elements around it and a hash."""
    return ">".join((*path, "#" + xxhash.xxh3_64_hexdigest(text)))


def tokens_of(key: int, page: str | None) -> Iterator[tuple[str, int, int]]:
    """Tokens of a page: name, hash of the page and how often it has the token, free characters inside."""
    count: dict[str, int] = {"": 1}
    free: dict[str, int] = {"": 0}
    last: tuple[str, ...] = ()
    for text, path, outside, _, linked in blocks_of(page):
        same = next((i for i, (a, b) in enumerate(zip(path, last)) if a != b), min(len(path), len(last)))
        for depth in range(1, len(path) + 1):
            name = ">".join(path[:depth])
            count[name] = count.get(name, 0) + (depth > same or depth == len(path))
            free[name] = free.get(name, 0) + (0 if outside else len(text) - linked)
        free[""] += 0 if outside else len(text) - linked
        if not outside:
            mark = text_mark(path, text)
            count[mark] = count.get(mark, 0) + 1
        last = path
    for name, n in count.items():
        yield name, xxhash.xxh3_64_intdigest(f"{key} {n}") >> 33, free.get(name, 0)


def main_text(page: str | None, slot: str | None, fixed: set[str], parts: set[str] = frozenset()) -> str:
    """Text blocks of the article, parted by an empty line.

    fixed: marks of text on nearly every page. parts: marks of text in repeated parts of articles.
    """
    found = [b for b in blocks_of(page) if not b[2]]
    steps = tuple(slot.split(">")) if slot else ()
    around = next((i for i, step in enumerate(steps) if step.split(".")[0] in ("article", "main")), len(steps))
    steps = steps[: around + 1]
    inside = [] if steps[-1:] in ((), ("html",), ("body",)) else [b for b in found if b[1][: len(steps)] == steps]
    inside = inside or [b for b in found if b[3]]
    if not inside:
        return "\n\n".join(b[0] for b in found if text_mark(b[1], b[0]) not in fixed)
    own = [b for b in inside if text_mark(b[1], b[0]) not in parts]
    # Where little else is left, the parts are an article that several pages copy.
    whole = 2 * sum(len(b[0]) for b in own) < sum(len(b[0]) for b in inside)
    return "\n\n".join(b[0] for b in (inside if whole else own))


def templates(pages: DataFrame, key: str, url: str, page: str) -> DataFrame:
    """host, slot (path of the element that holds its articles), fixed (marks of template text) and parts (of repeated parts in articles)."""

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in chunks(batch.column(2)):
                keys, hosts = (batch.column(i).slice(at, len(part)).to_pylist() for i in (0, 1))
                at += len(part)
                rows = [(host, *token) for k, host, p in zip(keys, hosts, part) for token in tokens_of(k, p)]
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], ["host", "token", "vector", "free"])

    counted = (
        pages.select(F.col(key).cast("long").alias("key"), host_of(F.col(url)).alias("host"), F.col(page).alias("page"))
        .mapInArrow(tokens, "host string, token string, vector long, free long")
        .groupBy("host", "token")
        .agg(F.sum("vector").alias("vector"), F.count(F.lit(1)).alias("pages"), F.sum("free").alias("free"))
        .where(f"NOT contains(token, '#') OR pages >= {LEAST_PAGES}")
        .checkpoint()
    )
    whole = counted.where("token = ''").select("host", F.col("vector").alias("every"), F.col("pages").alias("of"), F.col("free").alias("all_free"))
    is_text = F.regexp_like("token", F.lit("(^|>)#[0-9a-f]{16}$"))
    known = counted.join(whole, "host").withColumn("is_text", is_text).withColumn("shared", F.col("pages") >= TEMPLATE_SHARE * F.col("of"))
    holds = ~F.col("is_text") & (F.col("free") >= SLOT_SHARE * F.col("all_free")) & ~F.regexp_like("token", F.lit(r">(p|h\d|li)[^>]*$"))
    slots = known.where("shared").groupBy("host").agg(
        F.max_by("token", F.when(holds, F.length("token"))).alias("slot"),
        F.collect_list(F.when(F.col("is_text") & (F.col("of") >= LEAST_PAGES), F.col("token"))).alias("fixed"),
    )
    # A class: tokens of one vector. Its own elements don't lie around the slot, and its text nests in them.
    classes = (
        known.where(F.col("shared") & (F.col("pages") >= LEAST_PAGES) & (F.col("token") != ""))
        .groupBy("host", "vector")
        .agg(
            F.collect_list(F.when(~F.col("is_text"), F.col("token"))).alias("elements"),
            F.collect_list(F.when(F.col("is_text"), F.col("token"))).alias("texts"),
        )
        .where("size(elements) > 0 AND size(texts) > 0")
        .join(slots.select("host", "slot"), "host")
        .withColumn("own", F.expr("filter(elements, e -> NOT startswith(concat(coalesce(slot, ''), '>'), concat(e, '>')) AND NOT e RLIKE '(^|>)(html|body|main|article)[^>]*$')"))
        .withColumn("nested", F.expr("filter(texts, t -> exists(own, e -> startswith(t, concat(e, '>'))))"))
    )
    parts = classes.groupBy("host").agg(F.flatten(F.collect_list("nested")).alias("parts"))
    return slots.join(parts, "host", "left")


def extract_articles(pages: DataFrame, key: str, url: str, page: str, into: str = "text") -> DataFrame:
    """The key, the url and the main text of every page.

    Character references are decoded, white space inside a block becomes one space,
    and blocks are parted by an empty line. A null or empty page gives an empty text.
    Pages without a host share one template. A repeated page counts as often as it
    occurs and gives a row each time. Other columns are not carried.
    """
    found = templates(pages, key, url, page).checkpoint()
    size = found.agg(F.sum(F.length("host") + F.coalesce(F.length("slot"), F.lit(0)) + F.length(F.concat_ws(" ", "fixed", "parts")) + 64)).first()[0] or 0
    named = pages.select(F.col(key).alias("key"), F.col(url).alias("url"), F.col(page).alias("page"))
    joined = named.withColumn("host", host_of(F.col("url"))).join(F.broadcast(found) if size <= BROADCAST_BYTES else found, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for part in chunks(batch.column(2)):
                slots, fixed, parts = (batch.column(i).slice(at, len(part)).to_pylist() for i in (3, 4, 5))
                texts = [main_text(p, s, set(f or ()), set(r or ())) for p, s, f, r in zip(part, slots, fixed, parts)]
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).slice(at, len(part)), batch.column(1).slice(at, len(part)), pa.array(texts, pa.string())], ["key", "url", "text"]
                )
                at += len(part)

    kind = pages.schema[key].dataType.simpleString()
    done = joined.select("key", "url", "page", "slot", "fixed", "parts").mapInArrow(extract, f"key {kind}, url string, text string")
    return done.select(F.col("key").alias(key), F.col("url").alias(url), F.col("text").alias(into))
