"""Main text of web pages, with wrappers inferred for every host.

A page becomes a tree of its block elements and texts.  The trees of a host are
aligned two at a time into one wrapper, a regular expression without unions:
matching elements are merged, repeated neighbours become a repeated group, parts
found on one side only become optional, and texts that differ become text slots.
What stays a fixed text on every page of the host belongs to the template.

A page's main text is the whole text in its article or main element.  Where there is none,
it is the text of the body that fills a slot or an optional or repeated part of the
host's wrapper, less the template.  Either way, elements that by name are menus, headers,
footers, sidebars, notices, adverts, forms or comments are left out.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import reduce
from html import unescape

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from offerlytics.llm.tables import stored

# Elements that never hold text to read, and elements that are not part of the article.
UNREAD = "script style noscript template svg math iframe object canvas head title audio video".split()
ASIDE = "nav footer aside form menu dialog button select textarea fieldset".split()
# Words in class, id and role attributes that mark such parts, also in the plural.
MARKS = ("ad advert advertisement advertising banner sponsor sponsored promo promotion cookie consent notice alert popup "
         "modal overlay newsletter subscribe signup login sidebar sidenav nav navbar navigation menu breadcrumb pagination "
         "pager toc header masthead footer contentinfo complementary comment reply replies respond disqus discussion share "
         "sharing social related recommended widget toolbar search form copyright").split()
INLINE = ("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
          "small span strike strong sub sup time tt u var wbr").split()
VOID = "area base br col embed hr img input link meta param source track wbr".split()
CLOSES_ITSELF = "p li dt dd tr td th option".split()

TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)>|<[!?][^>]*>|"
                   r"([^<]+|<)", re.S)
NAMED = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
WORDS = re.compile("[a-z]+")
MARKED = {*MARKS, *(f"{name}s" for name in MARKS)}
MOST_REPEATED = 3
LONGEST_LIST = 1000  # characters of a repeated part's texts; longer ones count as a slot
PAGES_AT_ONCE = 50


def is_marked(attributes: str) -> bool:
    """Whether class, id or role names an element that is not part of an article."""
    names = " ".join("".join(found) for found in NAMED.findall(attributes)).lower()
    return not MARKED.isdisjoint(WORDS.findall(names))


def read_page(html: str | None) -> tuple[list, list[tuple[str, str, bool]]]:
    """A page's tree, and its readable text blocks as (path, text, inside an article).

    A tree node is ``[name, quantifier, fixed text, children]``.  Unclosed elements end
    with the element around them.
    """
    root = ["page", "", None, []]
    open_elements = [(root, "", False, False)]  # node, path, inside an article, to be left out
    blocks, text = [], []

    def end_block() -> None:
        joined = " ".join("".join(text).split())
        text.clear()
        if joined:
            node, path, article, left_out = open_elements[-1]
            node[3].append(["#", "", joined, []])
            if not left_out:
                blocks.append((path, joined, article))

    skip, at, html = "", 0, html or ""
    while found := TOKEN.search(html, at):
        at = found.end()
        closing, name, attributes, plain = found.groups()
        if plain is not None:
            text.append(unescape(plain))
            continue
        name = (name or "").lower()
        if name in INLINE or not name:
            continue
        if name in UNREAD:
            if not closing and not attributes.endswith("/"):
                end = re.compile(f"</{re.escape(name)}\\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else len(html) if name in ("script", "style") else at
            continue
        if name in VOID:
            text.append(" ")
            continue
        end_block()
        depth = next((k for k in range(len(open_elements) - 1, 0, -1) if open_elements[k][0][0] == name), 0)
        if closing:
            del open_elements[depth or len(open_elements):]
            continue
        if name in CLOSES_ITSELF and open_elements[-1][0][0] == name:
            open_elements.pop()
        node, path, article, left_out = open_elements[-1]
        own = [name, "", None, []]
        node[3].append(own)
        beside = name in ASIDE or (name == "header" and not article) or (
            name not in ("html", "body", "article", "main") and is_marked(attributes))
        open_elements.append((own, f"{path}/{name}", article or name in ("article", "main"), left_out or beside))
    end_block()
    return shaped(root), blocks


def quantifier(one: str, other: str) -> str:
    """``?``, ``+`` or ``*`` (both) for a part that either side marks."""
    both = set(one + other)
    return "*" if "*" in both or {"?", "+"} <= both else "".join(both)


def merged(one: list, other: list, repeated: bool = False) -> list:
    """One node that stands for two of the same name, on two pages or ``repeated`` on one.

    Repeated short texts, such as the entries of a menu, stay fixed as a list of lines.
    """
    fixed = one[2] if one[2] == other[2] else None
    if repeated and one[2] and other[2] and len(one[2]) + len(other[2]) <= LONGEST_LIST:
        fixed = "\n".join(dict.fromkeys((*one[2].split("\n"), *other[2].split("\n"))))
    return [one[0], quantifier(one[1], other[1]), fixed, aligned(one[3], other[3], repeated)]


def aligned(left: list, right: list, repeated: bool = False) -> list:
    """Children of two nodes in one list; those without a partner become optional."""
    names = [node[0] for node in left], [node[0] for node in right]
    out = []
    for kind, a, b, c, d in SequenceMatcher(None, *names, autojunk=False).get_opcodes():
        if kind == "equal":
            out += [merged(one, other, repeated) for one, other in zip(left[a:b], right[c:d])]
        else:
            out += [[name, quantifier(mark, "?"), fixed, inner] for name, mark, fixed, inner in left[a:b] + right[c:d]]
    return folded(out)


def folded(nodes: list) -> list:
    """Repeated neighbours, single or in sequences, become one repeated node or group."""
    for width in range(1, MOST_REPEATED + 1):
        out, at = [], 0
        while at < len(nodes):
            group, end = nodes[at:at + width], at + width
            names = [node[0] for node in group]
            while len(group) == width and [node[0] for node in nodes[end:end + width]] == names:
                group = [merged(one, other, True) for one, other in zip(group, nodes[end:end + width])]
                end += width
            if end == at + width or len(group) < width:
                out.append(nodes[at])
                at += 1
                continue
            out.append([group[0][0], quantifier(group[0][1], "+"), *group[0][2:]] if width == 1
                       else [f"({' '.join(names)})", "+", None, group])
            at = end
        nodes = out
    return nodes


def shaped(node: list) -> list:
    """A page's tree with its own repetitions folded."""
    return [*node[:3], folded([shaped(child) for child in node[3]])]


def expression(node: list) -> str:
    """A wrapper written as a regular expression over tags, fixed texts and slots (``#``)."""
    name, mark, fixed, children = node
    inner = "".join(map(expression, children))
    whole = ((fixed if fixed is not None else "#") if name == "#" else inner if name[0] == "("
             else f"<{name}>{inner}</{name}>")
    return f"({whole}){mark}" if mark else whole


def template_texts(node: list, path: str = "") -> Iterator[str]:
    """Texts that stand at the same place on every page, as path and text."""
    name, mark, fixed, children = node
    if mark in ("?", "*"):
        return
    if name == "#" and fixed is not None:
        yield from (f"{path} {text}" for text in fixed.split("\n"))
    for child in children:
        yield from template_texts(child, path if child[0][0] in "(#" else f"{path}/{child[0]}")


def has_slot(node: list) -> bool:
    """Whether any text differs between the pages of a wrapper."""
    return (node[0] == "#" and node[2] is None) or any(map(has_slot, node[3]))


def host_of(url: Column) -> Column:
    """Host part of an address in lower case; empty if there is none."""
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^(?:[a-zA-Z][\w+.-]*:)?//([^/?#]*)", 1))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """``host``, ``trees`` (how many different pages) and ``wrapper`` (as JSON) of every host, from ``url`` and ``html``.

    Pages are aligned in groups of about :data:`PAGES_AT_ONCE`, the groups' wrappers in
    groups again, until one is left; so a host with a third of all pages is spread over
    many tasks.
    """
    @F.pandas_udf("string")
    def tree(html: pd.Series) -> pd.Series:
        return pd.Series([json.dumps(read_page(page)[0]) for page in html], dtype=object)

    def align(group: pd.DataFrame) -> pd.DataFrame:
        one = reduce(merged, map(json.loads, sorted(group["wrapper"])))
        return pd.DataFrame({"host": group["host"][:1], "trees": [group["trees"].sum()], "wrapper": [json.dumps(one)]})

    level = (pages.select(host_of(F.col("url")).alias("host"), tree("html").alias("wrapper"))
             .distinct().select("host", F.lit(1).cast("long").alias("trees"), "wrapper"))
    level = stored(level, "page_trees")
    while most := level.groupBy("host").count().agg(F.max("count")).first()[0]:
        if most == 1:
            break
        groups = level.groupBy("host").agg(F.ceil(F.count("*") / PAGES_AT_ONCE).alias("groups"))
        parts = level.join(groups, "host").withColumn("part", F.pmod(F.xxhash64("wrapper"), "groups"))
        level = stored(parts.repartition("host", "part").groupBy("host", "part").applyInPandas(align, level.schema), "wrappers")
    return level


def main_texts(pages: DataFrame, wrappers: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and main ``text`` of every page; empty for null or text-free pages.

    Nothing in an article element counts as template.  A wrapper made from a single page, or
    copies of it, tells no template.
    """
    @F.pandas_udf("array<string>")
    def template(found: pd.Series) -> pd.Series:
        trees = map(json.loads, found)
        return pd.Series([sorted(template_texts(t)) if has_slot(t) else [] for t in trees], dtype=object)

    @F.pandas_udf("string")
    def extract(html: pd.Series, fixed: pd.Series) -> pd.Series:
        out = []
        for page, texts in zip(html, fixed):
            blocks = read_page(page)[1]
            known = set(texts) if texts is not None else set()
            article = any(inside for _, _, inside in blocks)
            out.append(" ".join(text for path, text, inside in blocks
                                if inside or not (article or f"{path} {text}" in known)))
        return pd.Series(out, dtype=object)

    fixed = stored(wrappers.where("trees > 1")
                   .select("host", template("wrapper").alias("fixed")), "templates")
    return (pages.select("page_id", "url", "html", host_of(F.col("url")).alias("host")).join(fixed, "host", "left")
            .select("page_id", "url", extract("html", "fixed").alias("text")))
