"""A small, forgiving HTML reader: the text blocks of a page and the slots of its tree that hold them.

Every construct that is left open (a tag, a comment, a quoted value, a script)
reaches to the end of the page, so reading takes time in proportion to length.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

from driftcheck.llm.rows import ship_by_value

ship_by_value(__name__)

# Comments, declarations, and tags with their attributes; quotes count only after "=".
MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))|<[!?][^>]*+(?:>|\Z)"""
    r"""|<(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*+)(?P<rest>(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?+)*+)(?:>|\Z)""",
    re.DOTALL,
)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.IGNORECASE)
WORD = re.compile("[a-z]+")

# Elements whose content is no text of the page.
OPAQUE = set("script style title textarea iframe noframes noembed xmp select template svg math object audio video canvas".split())
VOID = set("area base br col embed hr img input link meta param source track wbr".split())
# Elements that begin and end a block of text; all others are part of the text around them.
BLOCKS = set(
    "address article aside blockquote body caption center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 "
    "h5 h6 head header hgroup hr html legend li main menu nav ol optgroup option p pre search section summary table tbody td tfoot th thead tr ul".split()
)
# An opening tag ends open elements of these kinds, unless one of the others stands between.
CLOSES = {
    "li": ({"li"}, {"ul", "ol", "menu", "dir"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "tbody": ({"thead", "tbody", "tfoot"}, {"table"}),
    "tfoot": ({"thead", "tbody", "tfoot"}, {"table"}),
    "body": ({"head"}, set()),
}
SCOPES = {"table", "td", "th", "caption"}

# What surrounds an article, by element, and by the words in class, id and role.
ASIDE_TAGS = set("head nav aside footer form dialog menu search fieldset".split())
ASIDE_WORDS = set(
    "ad ads advert advertisement advertising alert banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie cookies "
    "consent disqus footer masthead menu nav navbar navigation newsletter notice pager pagination popup promo related replies share sharing "
    "sidebar social sponsor sponsored subscribe toolbar widget".split()
)
TOP_WORDS = {"header"}
ARTICLE_TAGS = {"article", "main"}
WHOLE_TAGS = {"html", "body", "article", "main"}
STATES = {"has", "with", "no", "without"}

# Elements nested deeper only separate text, as in browsers.
DEPTH = 500


@dataclass
class Element:
    """A block element: its tag and class names as one label, whether it stands beside the article, and what it holds."""

    tag: str
    label: str
    beside: bool
    in_article: bool
    children: list[Element] = field(default_factory=list)
    texts: list[int] = field(default_factory=list)


@dataclass
class Block:
    """One run of text, with how many of its characters are in links and whether it stands beside the article."""

    text: str
    linked: int
    beside: bool
    heading: bool


def is_beside(tag: str, names: list[str], in_article: bool) -> bool:
    """Whether an element is no part of an article, by its tag and names."""
    if tag in ASIDE_TAGS or (tag == "header" and not in_article):
        return True
    if tag in WHOLE_TAGS and not (tag == "article" and any("comment" in n for n in names)):
        return False
    for name in names:
        words = WORD.findall(name)
        if words and words[0] not in STATES and (not ASIDE_WORDS.isdisjoint(words) or (not in_article and words[-1] in TOP_WORDS)):
            return True
    return False


def read(html: str) -> tuple[Element, list[Block]]:
    """The tree of block elements below an outermost one, and all blocks of text in page order."""
    root = Element("", "", False, False)
    stack, blocks, is_open = [root], [], Counter()
    raw: list[str] = []
    linked, in_link, at = 0, False, 0

    def finish() -> None:
        nonlocal linked
        if raw:
            text = " ".join(unescape("".join(raw)).split())
            if text:
                own = stack[-1]
                own.texts.append(len(blocks))
                blocks.append(Block(text, linked, own.beside, own.tag[:1] == "h" and own.tag[1:].isdigit()))
            raw.clear()
        linked = 0

    def close(kinds: set[str], within: set[str]) -> None:
        if not any(is_open[k] for k in kinds):
            return
        for i in range(len(stack) - 1, 0, -1):
            if stack[i].tag in kinds:
                finish()
                is_open.subtract(e.tag for e in stack[i:])
                del stack[i:]
                return
            if stack[i].tag in within:
                return

    while True:
        found = MARKUP.search(html, at)
        piece = html[at : found.start() if found else len(html)]
        if piece:
            raw.append(piece)
            linked += len(piece) if in_link else 0
        if not found:
            break
        at = found.end()
        tag = (found["tag"] or "").lower()
        if not tag:
            continue
        if found["end"]:
            if tag == "a":
                in_link = False
            elif tag in BLOCKS:
                close({tag}, SCOPES if tag not in SCOPES and tag not in ("tr", "tbody", "thead", "tfoot") else set())
            continue
        if tag == "a":
            in_link = True
        elif tag == "br":
            raw.append(" ")
        elif tag in OPAQUE:
            end = re.compile(f"</{re.escape(tag)}(?=[\\s/>])", re.IGNORECASE).search(html, at)
            at = end.start() if end else len(html)
        elif tag in BLOCKS:
            finish()
            in_link = False
            if tag in CLOSES:
                close(*CLOSES[tag])
            if tag not in ("head", "html", "option", "optgroup"):
                close({"p"}, SCOPES)
            if tag in VOID or len(stack) > DEPTH:
                continue
            parent = stack[-1]
            names = [n.lower() for m in NAMES.finditer(found["rest"]) for n in (m[1] or m[2] or m[3] or "").split()]
            in_article = parent.in_article or tag in ARTICLE_TAGS
            label = ".".join([tag, *sorted({re.sub("[0-9]+", "0", n) for n in names})])
            own = Element(tag, label, parent.beside or is_beside(tag, names, parent.in_article), in_article)
            parent.children.append(own)
            stack.append(own)
            is_open[tag] += 1
    finish()
    return root, blocks
