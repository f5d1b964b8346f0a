"""Parse HTML into leaf blocks: runs of text that contain no block-level tag.

The parser accepts any input, including malformed HTML. Unclosed tags are closed where a browser
would close them. Time and memory are linear in the page size, regardless of nesting depth.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

# Tags that start a new block. All others, such as links and emphasis, are treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup label legend li main menu nav"
    " ol option p pre section select summary table tbody td tfoot th thead tr ul".split()
)
# The open elements that each start tag implicitly closes. Any block tag also closes an open <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}
# Elements whose content is not rendered as page text.
_SKIPPED_TAGS_PATTERN = "script|style|title|textarea|noscript|template|iframe|svg"

_ATTRIBUTES_PATTERN = r"""(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+"""
_TOKEN_PATTERN = re.compile(
    rf"""((?:[^<]+|<(?![a-z!?/]))*+)
    (?: <({_SKIPPED_TAGS_PATTERN})(?=[\s/>]){_ATTRIBUTES_PATTERN}(?<!/)>(.*?)(?:</\2\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)({_ATTRIBUTES_PATTERN})>?
      | <!--.*?(?:-->|\Z)
      | <[^>]*>?
      | \Z )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_HREF_PATTERN = re.compile(
    r"""(?<![\w-])href\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.IGNORECASE
)
# References this long are not valid code points, and Python refuses to parse very long integers.
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#\d{100,};?")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """A block-level element with its raw attribute string."""

    tag: str
    attributes: str
    parent: "Element | None"
    depth: int


@dataclass(slots=True)
class Block:
    """A text block with its link density and innermost enclosing element."""

    text: str
    link_share: float
    element: Element


@dataclass(slots=True)
class Page:
    """A parsed page: title, blocks and block-level elements in order, and raw link attributes."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)
    anchors: list[str] = field(default_factory=list)

    def link_targets(self) -> list[str]:
        """Return the ``href`` of each link, without resolving relative URLs."""
        matches = filter(None, map(_HREF_PATTERN.search, self.anchors))
        return [to_plain_text(match[match.lastindex]) for match in matches]


def to_plain_text(markup: str) -> str:
    """Decode HTML character references, then trim and collapse whitespace."""
    if "&" in markup:
        markup = unescape(_OVERLONG_CHAR_REF_PATTERN.sub("\ufffd", markup))
    # Fast path: the only printable whitespace is the space, and this check is cheaper than split().
    if markup.isprintable() and "  " not in markup:
        return markup.strip()
    return " ".join(markup.split())


def parse_page(html: str) -> Page:
    """Parse HTML into blocks. A single ``<br>`` becomes a space, and two in a row end a block."""
    element = Element("body", "", None, 0)
    page = Page(elements=[element])
    open_tag_counts: dict[str, int] = defaultdict(int)
    text_parts: list[str] = []
    link_chars, in_link, after_break = 0, False, False

    def flush_block() -> None:
        nonlocal link_chars
        if text_parts and (text := to_plain_text("".join(text_parts))):
            page.blocks.append(Block(text, min(1.0, link_chars / len(text)), element))
        text_parts.clear()
        link_chars = 0

    def close_element() -> str:
        nonlocal element
        tag, element = element.tag, element.parent
        open_tag_counts[tag] -= 1
        return tag

    for (
        text,
        skipped_tag,
        content,
        closing_slash,
        tag,
        attributes,
    ) in _TOKEN_PATTERN.findall(html.lstrip("\ufeff")):
        if text:
            text_parts.append(text)
            link_chars += len(text.strip()) if in_link else 0
            after_break = after_break and text.isspace()
        tag = tag.lower()
        if tag in _BLOCK_TAGS:
            flush_block()
            if not closing_slash:
                while element.tag == "p" or element.tag in _IMPLIED_END_TAGS.get(
                    tag, ()
                ):
                    close_element()
                element = Element(tag, attributes, element, element.depth + 1)
                page.elements.append(element)
                open_tag_counts[tag] += 1
            elif open_tag_counts[tag]:
                in_link = False
                while close_element() != tag:
                    continue
        elif tag == "a":
            in_link = not closing_slash and "href" in attributes.lower()
            if in_link:
                page.anchors.append(attributes)
        elif tag in ("br", "hr"):
            if after_break or tag == "hr":
                flush_block()
            text_parts.append(" ")
            after_break = True
        elif skipped_tag.lower() == "title" and not page.title:
            page.title = to_plain_text(content)
    flush_block()
    return page
