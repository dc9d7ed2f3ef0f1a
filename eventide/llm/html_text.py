"""Main text of web pages by a tree-structured graphical model.

Every block element of a page is a node that is either content or not. A node's own tag, names and text
speak for or against it, and potentials between parent and child make neighbours agree. Messages passed
up and down the tree give each node's exact probability of being content.
"""

from __future__ import annotations

import html
import math
import random
import re
from dataclasses import dataclass, field
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame

from eventide.llm.common import with_text_columns

# As in browsers, a quote begins a value only right after an equals sign; elsewhere it is an ordinary character.
MARKUP = re.compile(
    r"<!--.*?-->|<[!?][^>]*+>|<(?P<end>/?)(?P<tag>[A-Za-z][^\s/>]*+)"
    r"(?P<rest>(?:[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+'|[^\s>\"'][^\s>]*+)?+)*+)>",
    re.DOTALL,
)
#: Markup that begins after the last ``>`` never ends, and is no text either.
UNENDED = re.compile(r"<[A-Za-z/!?]")
NAMES = re.compile(r"(?:^|\s)(class|id|role|data-label)\s*=\s*(\"[^\"]*\"|'[^']*'|[^\s\"'>]+)", re.IGNORECASE)
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

#: Elements whose content isn't text of the page.
UNSEEN = {"script", "style", "noscript", "template", "title", "svg", "iframe", "textarea", "select"}
EMPTY = {"br", "hr", "img", "input", "meta", "link", "wbr", "area", "base", "col", "embed", "source", "track", "param", "mspace"}
INLINE = {
    "a", "abbr", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
    "object", "picture", "q", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var",
    "math", "maction", "menclose", "merror", "mfenced", "mfrac", "mi", "mmultiscripts", "mn", "mo", "mover", "mpadded",
    "mphantom", "mroot", "mrow", "ms", "msqrt", "mstyle", "msub", "msubsup", "msup", "mtable", "mtd", "mtext", "mtr",
    "munder", "munderover", "semantics", "annotation", "annotation-xml",
}
#: Inline elements whose text stands apart from what is before it: cells, and a formula's other notations.
APART = {"mtd", "annotation", "annotation-xml"}
#: A start tag of the key ends an open element of the values, unless one of the stops stands between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"table"}), "th": ({"td", "th"}, {"table"}),
    "option": ({"option"}, {"select"}),
}


@dataclass
class Node:
    tag: str
    parent: int
    names: list[str] = field(default_factory=list)
    label: str = ""
    size: int = 0
    linked: int = 0


def parse(page: str) -> tuple[list[Node], list[tuple[int, str]]]:
    """The page's block elements, parents first, and its text blocks as (element, text) in page order.

    Text belongs to the nearest block element and ends where any block element begins or ends. Missing end
    tags are supplied the way browsers do for the common cases; an end tag without its start is ignored.
    """
    nodes, blocks = [Node("body", -1)], []
    open_tags: list[tuple[str, int]] = [("body", 0)]
    parts: list[str] = []
    links, at, position = 0, 0, 0
    unended = UNENDED.search(page, page.rfind(">") + 1)
    page = page[: unended.start()] if unended else page

    def add(text: str) -> None:
        if text:
            parts.append(text)
            if links:
                nodes[at].linked += len(text)

    def flush() -> None:
        text = " ".join(html.unescape("".join(parts)).split()) if parts else ""
        parts.clear()
        if text:
            nodes[at].size += len(text)
            blocks.append((at, text))

    def close(index: int) -> None:
        nonlocal at, links
        links -= sum(tag == "a" for tag, _ in open_tags[index:])
        if any(tag not in INLINE for tag, _ in open_tags[index:]):
            flush()
        del open_tags[index:]
        at = open_tags[-1][1]

    while match := MARKUP.search(page, position):
        add(page[position : match.start()])
        position = match.end()
        if not match["tag"]:
            continue
        tag = match["tag"].lower()
        if match["end"]:
            index = next((i for i in range(len(open_tags) - 1, 0, -1) if open_tags[i][0] == tag), 0)
            if index:
                close(index)
        elif tag in UNSEEN:
            if not match["rest"].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}\s*>", re.IGNORECASE).search(page, position)
                position = end.end() if end else len(page)
            parts.append(" ")
        elif tag in EMPTY:
            parts.append(" ")
            if tag == "hr":
                flush()
        elif tag in ("html", "head", "body"):
            flush()
        elif tag in INLINE:
            links += tag == "a"
            if tag in APART:
                parts.append(" ")
            open_tags.append((tag, at))
        else:
            ended, stops = CLOSES.get(tag, ({"p"}, {"td", "th", "li", "div", "section", "article", "object"}))
            for i in range(len(open_tags) - 1, 0, -1):
                if open_tags[i][0] in ended:
                    close(i)
                    break
                if open_tags[i][0] in stops:
                    break
            flush()
            stated = {k.lower(): v.strip("\"'") for k, v in NAMES.findall(match["rest"])}
            label = stated.pop("data-label", "")
            words = [w.lower() for v in stated.values() for w in WORD.findall(v)]
            nodes.append(Node(tag, at, words, label))
            at = len(nodes) - 1
            open_tags.append((tag, at))
    add(page[position:])
    flush()
    return nodes, blocks


def node_features(node: Node) -> list[str]:
    linked = 0 if not node.size else 1 + int(3.99 * min(1, node.linked / node.size))
    return [
        "any",
        f"size {min(node.size, 1000).bit_length() // 2}",
        f"tag {node.tag}",
        f"{'named' if node.names else 'bare'} {node.tag}",
        f"linked {linked}",
        *(f"name {w}" for w in dict.fromkeys(node.names)),
    ]


def log_sum(a: float, b: float) -> float:
    return max(a, b) + math.log1p(math.exp(-abs(a - b)))


class PageModel:
    """Weights of node features for being content, and of the four (parent, child) states."""

    def __init__(self) -> None:
        self.weights: dict[str, float] = {}
        self.pairs = [[1.0, 0.0], [0.0, 1.0]]

    def marginals(self, nodes: list[Node], features: list[list[str]]) -> tuple[list[float], list[list[list[float]]]]:
        """Each node's probability of being content, and of the states of (its parent, itself), by passing
        messages from the leaves to the root and back."""
        count, pairs = len(nodes), self.pairs
        own = [[0.0, sum(self.weights.get(f, 0.0) for f in fs)] for fs in features]
        up = [[0.0, 0.0] for _ in nodes]
        for i in range(count - 1, 0, -1):
            up[i] = [log_sum(own[i][0] + pairs[v][0], own[i][1] + pairs[v][1]) for v in (0, 1)]
            parent = own[nodes[i].parent]
            parent[0] += up[i][0]
            parent[1] += up[i][1]
        joint = [[[0.0, 0.0], [0.0, 0.0]] for _ in nodes]
        for i in range(1, count):
            above = own[nodes[i].parent]  # by now it has what came from above and from all children
            rest = [above[v] - up[i][v] for v in (0, 1)]
            states = [[rest[v] + pairs[v][u] + own[i][u] for u in (0, 1)] for v in (0, 1)]
            total = log_sum(log_sum(*states[0]), log_sum(*states[1]))
            joint[i] = [[math.exp(s - total) for s in row] for row in states]
            own[i] = [own[i][u] + log_sum(rest[0] + pairs[0][u], rest[1] + pairs[1][u]) for u in (0, 1)]
        return [math.exp(b - log_sum(a, b)) for a, b in own], joint

    def learn(self, page: str, rate: float) -> None:
        """One step up the likelihood of a page whose elements state their ``data-label``."""
        nodes, _ = parse(page)
        features = [node_features(n) for n in nodes]
        found, joint = self.marginals(nodes, features)
        truth = [int(n.label == "content") for n in nodes]
        for i, node in enumerate(nodes):
            for f in features[i]:
                self.weights[f] = self.weights.get(f, 0.0) + rate * (truth[i] - found[i])
            for v in (0, 1) if i else ():
                for u in (0, 1):
                    self.pairs[v][u] += rate * ((truth[node.parent], truth[i]) == (v, u)) - rate * joint[i][v][u]

    def main_text(self, page: str | None) -> str:
        """Text of the content blocks in page order, joined by empty lines; empty if there are none."""
        nodes, blocks = parse(page or "")
        if not blocks:
            return ""
        found, _ = self.marginals(nodes, [node_features(n) for n in nodes])
        return "\n\n".join(text for node, text in blocks if found[node] > 0.5)


def training_pages(count: int, seed: int = 3) -> list[str]:
    """Labelled pages made up for training: common layouts with made-up words. Elements of the article
    have ``data-label="content"``."""
    draw = random.Random(seed)

    def words(low: int, high: int) -> str:
        return " ".join("".join(draw.choices("abdeiklmnorstu", k=draw.randint(2, 9))) for _ in range(draw.randint(low, high)))

    def links(low: int, high: int) -> str:
        return "".join(f"<li><a href=/>{words(1, 3)}</a></li>" for _ in range(draw.randint(low, high)))

    def named(tags: list[str], names: list[str], inner: str, label: str = "") -> str:
        tag, name = draw.choice(tags), draw.choice(names)
        stated = draw.choice([f' class="{name}"', f' id="{name}"', f' class="{name} {words(1, 1)}"']) if name else ""
        return f"<{tag}{stated}{label}>{inner}</{tag}>"

    def menu() -> str:
        return named(["nav", "nav", "div", "ul"], ["", "menu", "nav", "navigation", "navbar", "breadcrumb", "main-menu"], f"<ul>{links(3, 9)}</ul>")

    def prose(low: int, high: int) -> str:
        return "".join(f"<p>{words(1, 60)}</p>" for _ in range(draw.randint(low, high)))

    def aside() -> str:
        kind = draw.choice(["ad", "sidebar", "notice", "form", "comments", "comments", "share", "related"])
        text = draw.choice([words(3, 30), f"<p>{words(3, 30)}</p>", f"<p>{words(2, 9)}</p><p>{words(4, 40)}</p>"])
        if kind == "ad":
            return named(["div", "aside", "section"], ["ad", "ads", "advert", "advertisement", "sponsored", "promo", "banner-ad"], text)
        if kind == "sidebar":
            return named(["aside", "div"], ["sidebar", "side", "widget", "sidebar-right"], draw.choice([text, f"<h3>{words(1, 3)}</h3><ul>{links(2, 6)}</ul>"]))
        if kind == "notice":
            return named(["div", "section", "aside"], ["cookie", "cookie-notice", "consent", "notice", "gdpr", "alert", "popup", "newsletter", "subscribe"], f"{text}<button>{words(1, 2)}</button>")
        if kind == "form":
            return named(["form"], ["", "search", "login", "contact", "signup"], f"<label>{words(1, 3)}</label><input><p>{words(2, 12)}</p><button>{words(1, 1)}</button>")
        if kind == "comments":
            one = lambda: named(["div", "div", "li", "article"], ["comment", "comment-body", "reply"], f"<p>{words(3, 50)}</p>")
            return named(["section", "div", "ol"], ["comments", "comment-list", "discussion", "responses", "disqus"], f"<h2>{words(1, 2)}</h2>" + "".join(one() for _ in range(draw.randint(1, 5))))
        if kind == "share":
            return named(["div", "ul"], ["share", "social", "share-buttons", "tags", "meta"], f"<ul>{links(2, 5)}</ul>")
        return named(["section", "div"], ["related", "recommended", "more", "trending", "popular"], f"<h3>{words(1, 3)}</h3><ul>{links(2, 5)}</ul>")

    pages = []
    for _ in range(count):
        mark = ' data-label="content"'
        heading = draw.choice(["h1", "h1", "h1", "h2", "h3", ""])
        parts = [f"<{heading}{mark}>{words(2, 12)}</{heading}>"] if heading else [f"<p{mark}>{words(20, 90)}</p>"]
        for _ in range(draw.choice([0, 1, 1, 2, 3, 4, 6, 9])):
            kind = draw.choice("pppppppphlqtd")
            if kind == "p":
                text = words(1, draw.choice([3, 20, 90]))
                parts.append(f"<p{mark}>{text}{draw.choice(['', f' <a href=/>{words(1, 3)}</a> {words(1, 5)}'])}</p>")
            elif kind == "h":
                parts.append(f"<h2{mark}>{words(1, 6)}</h2>")
            elif kind == "l":
                parts.append(f"<ul{mark}>" + "".join(f"<li{mark}>{words(1, 15)}</li>" for _ in range(draw.randint(2, 5))) + "</ul>")
            elif kind == "q":
                parts.append(f"<blockquote{mark}><p{mark}>{words(3, 30)}</p></blockquote>")
            elif kind == "t":
                parts.append(f"<table{mark}>" + "".join(f"<tr{mark}><td{mark}>{words(1, 3)}</td><td{mark}>{words(1, 3)}</td></tr>" for _ in range(3)) + "</table>")
            else:
                parts.append(f"<div{mark}>{words(3, 40)}</div>")
        if draw.random() < 0.4:
            parts.insert(draw.randint(1, len(parts)), aside())
        if draw.random() < 0.1:
            parts[0] = f"<header{mark}>{parts[0]}</header>"
        body = named(["article", "article", "main", "div", "section"], ["", "content", "article", "post", "entry", "main", "story", "article-body", "entry-content", "text"], "".join(parts), mark)
        if draw.random() < 0.1:
            body = "".join(parts)
        elif draw.random() < 0.35:
            body = f"<main{mark}>{body}</main>" if draw.random() < 0.5 else named(["div"], ["container", "main", "page", "wrapper", ""], body, mark)
        head = draw.choice(["", f"<header><p>{words(1, 6)}</p>{menu()}</header>", named(["div", "header"], ["header", "masthead", "top", "site-header"], words(1, 8))])
        foot = named(["footer", "footer", "div"], ["", "footer", "site-footer", "copyright"], draw.choice([words(2, 20), f"<p>{words(2, 20)}</p>{menu()}"]))
        around = [aside() for _ in range(draw.randint(0, 3))]
        cut = draw.randint(0, len(around))
        pages.append(head + menu() + "".join(around[:cut]) + body + "".join(around[cut:]) + foot)
    return pages


@cache
def trained_model(pages: int = 900, epochs: int = 3) -> PageModel:
    """The model trained on labelled pages by stochastic gradient steps; always the same one."""
    model, examples = PageModel(), training_pages(pages)
    for epoch in range(epochs):
        for page in examples:
            model.learn(page, 0.1 / (1 + epoch))
    return model


def extract_main_text(df: DataFrame, html_col: str = "html") -> DataFrame:
    """Add ``text``, the main text of the whole page: white space within a block is one space, blocks are
    joined by empty lines. Null and empty pages, and pages without an article, have an empty text. A
    column of that name is replaced."""
    model = trained_model()

    def make():
        return lambda pages: [pa.array([model.main_text(p) for p in pages], pa.string())]

    return with_text_columns(df, html_col, "text string", make)
