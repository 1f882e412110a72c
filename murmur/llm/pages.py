"""Main text of web pages, less what each host's template repeats.

Pages of one host come from a shared template.  Its containers appear alike on many pages, so over a host's
pages each container and each text that fills one has an occurrence vector: the pages that hold it.  Tokens with
equal vectors form a class.  A container in one class with its text always says the same, so it belongs to the
template's frame with all that is nested in it, such as a menu or a notice; every other container is a slot that
pages fill anew.  A page's main text is what the slots of its main element or articles hold, without asides.

A vector is kept as one hash that Spark combines across tasks, so a host with a
third of all pages needs no more memory than a small one.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from html import unescape

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A host's pages are dealt to this many groups, so that no task gets all pages of a large host.  Groups that
# are still large are split by Spark's adaptive skew join.
HOST_GROUPS = 64

# Parts of a frame are on this many different pages of a host at least, and on one page in so many.
TEMPLATE_PAGES = 3
TEMPLATE_SHARE = 20

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"""
    r"""|<(?P<raw>script|style|noscript|template|textarea|select|svg|title)\b.*?(?:</(?P=raw)\s*>|\Z)"""
    r"""|<(?P<close>/?)(?P<name>[a-z][a-z0-9:-]*)(?P<rest>(?:[^>"']|"[^"]*"|'[^']*')*+)(?:>|\Z)"""
    r"""|</?[a-z][^>]*(?:>|\Z)|(?P<text>[^<]+|<)""", re.I | re.S)
ROLE = re.compile(r"""(?<![\w-])(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)

# Elements that hold others and can be slots of a template.
CONTAINERS = set("html body main article section div nav header footer aside form ul ol dl table figure".split())

# Elements that begin a new block of text.
BLOCKS = CONTAINERS | set("p h1 h2 h3 h4 h5 h6 li dt dd tr td th blockquote pre figcaption hr address".split())

# What is never main text, by element name or by a whole class name, id or role.
ASIDES = set("nav header footer aside form button".split())
ASIDE_NAMES = set("ad ads advert adverts advertisement adsbygoogle ad-banner ad-container ad-slot ad-unit banner breadcrumb breadcrumbs "
                  "comment comments comments-area comment-list comment-respond cookie cookies cookie-banner cookie-notice disqus "
                  "disqus_thread footer site-footer page-footer header site-header page-header menu main-menu nav-menu modal nav "
                  "navbar navigation main-navigation site-navigation newsletter newsletter-signup notice popup promo related "
                  "related-posts share share-buttons sharing sidebar social social-share sponsor sponsored subscribe toolbar "
                  "widget widget-area".split())

# These hold the page or its main text, whatever their classes say.
NEVER_ASIDES = set("html body main article".split())


def is_aside(name: str, roles: list[str], inside_main: bool) -> bool:
    if name in NEVER_ASIDES:
        return False
    found = ASIDE_NAMES.intersection(roles) | ASIDES.intersection([name])
    return bool(found - {"header"} if inside_main else found)  # an article's own header holds its title


def aside_paths(elements: list[tuple[int, str, str, bool]], sizes: list[int], landmark: int) -> list[bool]:
    """Whether each element lies in an aside.  ``sizes`` has the characters outside links directly in each.

    Some pages lie in a form or an oddly named container as a whole.  So what holds the page's main element is no aside,
    nor is a form or named container with the page's first heading, or first article, and most of its text.
    """
    held = list(sizes)
    for i in range(len(elements) - 1, 0, -1):
        held[elements[i][0]] += held[i]
    around, at = set(), landmark
    while at:
        if elements[landmark][1] == "main" or (elements[at][1] not in ASIDES - {"form"} and 2 * held[at] > held[0]):
            around.add(at)
        at = elements[at][0]
    asides = [False]
    for i, (parent, _, _, aside) in enumerate(elements[1:], 1):
        asides.append(asides[parent] or (aside and i not in around))
    return asides


def texts(html: str) -> Iterator[tuple[str, bool, bool, int, str]]:
    """(path, in an aside, in a link, block number, decoded text) of each text in page order, but for paragraphs that are asides.

    A path names the containers around the text with their classes.  An unclosed element ends with the one around it.
    """
    elements = [(0, "", "", False)]  # place of the one around it, name, path, named like an aside
    sizes, found, landmarks = [0], [], {}
    open_elements, link, block, aside_block = [0], False, 0, False
    for token in TOKEN.finditer(html):
        name = (token["name"] or "").lower()
        if token["text"] and not aside_block:
            text = unescape(token["text"])
            found.append((open_elements[-1], link, block, text))
            sizes[open_elements[-1]] += 0 if link else len(text.strip())
        elif name in BLOCKS:
            block += 1
            roles = [] if token["close"] else " ".join("".join(m) for m in ROLE.findall(token["rest"])).lower().split()
            # A paragraph or the like, but no heading, can be an aside by itself, up to the next block.
            aside_block = name not in CONTAINERS and name[0] != "h" and is_aside(name, roles, True)
            if name in CONTAINERS and token["close"]:
                names = [elements[e][1] for e in open_elements]
                if name in names:
                    del open_elements[len(names) - 1 - names[::-1].index(name):]
            elif name in CONTAINERS:
                around = open_elements[-1]
                path = elements[around][2]
                aside = is_aside(name, roles, "/article" in path or "/main" in path)
                open_elements.append(len(elements))
                elements.append((around, name, f"{path}/{'.'.join([name, *re.findall('[a-z]+', ' '.join(roles))])}", aside))
                sizes.append(0)
            if name in ("main", "h1", "article") and not token["close"]:
                landmarks.setdefault(name, open_elements[-1])
            link = link and name != "li"
        elif name == "a":
            link = not token["close"]
        elif name == "br":
            found.append((open_elements[-1], link, block, " "))
    asides = aside_paths(elements, sizes, next((landmarks[n] for n in ("main", "h1", "article") if n in landmarks), 0))
    for at, in_link, number, text in found:
        yield elements[at][2], asides[at], in_link, number, text


def plain_size(parts: list[tuple[str, bool, bool, int, str]]) -> int:
    """Characters of text outside links."""
    return sum(len(text.strip()) for _, _, link, _, text in parts if not link)


def main_element(parts: list[tuple[str, bool, bool, int, str]]) -> str:
    """What holds most of a page's text, its main element or else its articles; empty for neither."""
    for name in ("/main", "/article"):
        inside = [t for t in parts if name in t[0]]
        if any(t[4].strip() for t in inside) and 2 * plain_size(inside) >= plain_size(parts):
            return name
    return ""


def lines(parts: list[tuple[str, bool, bool, int, str]]) -> dict[int, str]:
    """The text of each block that has any, by block number."""
    blocks = defaultdict(list)
    for _, _, _, block, text in parts:
        blocks[block].append(text)
    joined = {block: " ".join("".join(b).split()) for block, b in blocks.items()}
    return {block: line for block, line in joined.items() if line}


def contents(parts: list[tuple[str, bool, bool, int, str]]) -> dict[str, int]:
    """A hash of all lines in each container, by path; the empty path has that of the whole page."""
    places, found = {block: path for path, _, _, block, _ in parts}, defaultdict(int)
    for block, line in lines(parts).items():
        found[places[block]] += xxhash.xxh64_intdigest(line)
    for path in list(found):
        while path and (path := path.rpartition("/")[0]) not in found:
            found[path] = 0
    for path in sorted(found, key=len, reverse=True):
        if path:
            found[path.rpartition("/")[0]] += found[path]
    return found


def path_key(path: str) -> int:
    return xxhash.xxh64_intdigest(path) >> 1  # fits a signed number


def main_text(html: str, frame: Iterable[int] = ()) -> str:
    """A page's main text, one line for each block, without containers whose keys are in ``frame``."""
    parts = [t for t in texts(html) if not t[1]]
    known, framed = frozenset(frame), {"": False}

    def in_frame(path: str) -> bool:
        around = []
        while path not in framed:
            around.append(path)
            path = path.rpartition("/")[0]
        for inner in reversed(around):
            framed[inner] = framed[path] or path_key(inner) in known
            path = inner
        return framed[path]

    own = [t for t in parts if not in_frame(t[0])] if known else parts
    name = main_element(own)
    return "\n".join(lines([t for t in own if name in t[0]]).values())


def tokens(html: str) -> list[tuple[int, int, int]]:
    """(page, container, content) for the containers of a page that may belong to a frame, and for the whole page as container 0.

    Pages with the same text are one page, whatever their markup.
    """
    found = contents([t for t in texts(html) if not t[1]])
    page = found.get("", 0) % 2**63
    return [(page, 0, page)] + [(page, path_key(path), content % 2**63) for path, content in found.items()
                                if path and path.rpartition("/")[2].split(".")[0] not in NEVER_ASIDES]


def host(url: Column) -> Column:
    return F.coalesce(F.lower(F.regexp_extract(url, r"^[^/]*//([^/?#]*)", 1)), F.lit(""))


def frames(pages: DataFrame) -> DataFrame:
    """(host, frame) from columns host and html: keys of the containers in the frame of each host's template."""
    @F.pandas_udf("array<struct<page long, container long, content long>>")
    def found(pages_html: pd.Series) -> pd.Series:
        return pd.Series([tokens(h or "") for h in pages_html], dtype=object)

    seen = pages.select("host", F.explode(found("html")).alias("token")).select("host", "token.*").distinct()
    filled = seen.groupBy("host", "container", "content").agg(F.bit_xor(F.xxhash64("page")).alias("vector"), F.count(F.lit(1)).alias("held_by"))
    # A container is on all pages that any of its contents is on.
    containers = filled.groupBy("host", "container").agg(
        F.bit_xor("vector").alias("vector"), F.max("vector").alias("content_vector"), F.sum("held_by").alias("held_by"))
    totals = containers.filter("container = 0").select("host", F.col("held_by").alias("pages"))
    one_class = containers.filter((F.col("vector") == F.col("content_vector")) & (F.col("held_by") >= TEMPLATE_PAGES) & (F.col("container") != 0))
    return one_class.join(totals, "host").filter(F.col("held_by") * TEMPLATE_SHARE >= F.col("pages")).groupBy("host").agg(
        F.collect_list("container").alias("frame"))


def extract(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """``pages`` with column main_text; other columns stay, but for one of that name.

    Character references are decoded, white space in a block becomes one space, and blocks are joined by line ends.
    A null or empty page has an empty text.  Pages without a host count as one host; repeated pages get equal texts.
    """
    keyed = pages.drop("main_text").withColumn("_host", host(F.col(url_col))).withColumn(
        "_group", F.pmod(F.xxhash64(*pages.columns), F.lit(HOST_GROUPS)))
    templates = frames(keyed.select(F.col("_host").alias("host"), F.col(html_col).alias("html"))).select(
        F.col("host").alias("_frame_host"), F.col("frame").alias("_frame"),
        F.explode(F.sequence(F.lit(0).cast("long"), F.lit(HOST_GROUPS - 1).cast("long"))).alias("_frame_group"))

    @F.pandas_udf("string")
    def text_of(pages_html: pd.Series, page_frames: pd.Series) -> pd.Series:
        return pd.Series([main_text(h or "", () if k is None else k) for h, k in zip(pages_html, page_frames, strict=True)], dtype=object)

    joined = keyed.join(templates, (F.col("_host") == F.col("_frame_host")) & (F.col("_group") == F.col("_frame_group")), "left")
    return joined.withColumn("main_text", text_of(html_col, "_frame")).drop("_host", "_group", "_frame_host", "_frame_group", "_frame")
