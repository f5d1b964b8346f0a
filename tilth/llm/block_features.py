"""Leaf block features for main text extraction, based on ancestors, text and page position."""

import re
from collections import Counter
from functools import lru_cache

from tilth.llm.html_blocks import Block, Element, Page

# Keywords in class names, ids and roles, grouped by the page section they usually indicate.
_HINT_KEYWORDS = {
    "menu": r"\w*nav\w*|\w*menu\w*|\w*crumbs?|pagination|pager|toolbar|skip|tabs",
    "header": r"\w*header|masthead|topbar|top|logo|brand\w*|hdr",
    "footer": r"\w*footer|foot|bottom|copyright|legal|contentinfo|colophon|ftr",
    "sidebar": r"side\w*|aside|widgets?|rail|complementary|related|recommend\w*|teasers?|popular",
    "notice": r"cookies?|consent|gdpr|notices?|alert|modal|popup|overlay|paywall|disclaimer",
    "advert": r"ads?|adv|advert\w*|ad(?:sense|slot|box|unit)|sponsor\w*|promo\w*|banner",
    "form": r"forms?|search\w*|login|signup|subscri\w+|newsletter",
    "comment": r"comment(?:s|list)?|cmts?|reply|replies|respon(?:d|ses?)|discuss\w*|thread|reviews",
    "meta": r"share|sharing|social|byline|meta|author|tags",
    "content": r"article\w*|\w*content|main\w*|post|entry|story\w*|body|text|prose",
}
_HINT_PATTERN = re.compile(
    "|".join(f"(?P<{hint}>{keywords})" for hint, keywords in _HINT_KEYWORDS.items())
)
_HINT_ATTRIBUTE_PATTERN = re.compile(
    r"""\b(?:class|id|role|itemprop)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_IDENTIFIER_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_PATTERN = re.compile(
    r"""\shidden(?:=|\s*$|\s+[\w-]+=)|display:\s*none|aria-hidden=["']?true"""
)

# Ancestor tags that are informative for all of their descendants.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_FEATURE_TAGS = _BOILERPLATE_TAGS | set(
    "article blockquote dl figure main ol table ul".split()
)
_HEADINGS = ("h1", "h2", "h3")


@lru_cache(maxsize=4096)
def _get_element_features(
    tag: str, attributes: str
) -> tuple[frozenset[str], str | None]:
    """Return tag and hint features and a category: "frame" (boilerplate), "body", "both" or None."""
    words = _IDENTIFIER_WORD_PATTERN.findall(
        " ".join(_HINT_ATTRIBUTE_PATTERN.findall(attributes))
    )
    hints = {
        match.lastgroup
        for word in words
        if (match := _HINT_PATTERN.fullmatch(word[:40].lower()))
    }
    hints |= {"hidden"} if _HIDDEN_PATTERN.search(attributes) else set()
    is_boilerplate = tag in _BOILERPLATE_TAGS or bool(hints - {"content"})
    is_content = tag in ("article", "main") or "content" in hints
    features = {f"hint:{hint}" for hint in hints} | (
        {f"in:{tag}"} if tag in _FEATURE_TAGS else set()
    )
    return (
        frozenset(features),
        (None, "frame", "body", "both")[is_boilerplate + 2 * is_content],
    )


def collect_ancestor_features(
    page: Page,
) -> dict[Element, tuple[frozenset[str], str | None]]:
    """Map each element to its own and inherited features, and its nearest enclosing category."""
    by_element = {None: (frozenset(), None)}
    for element in page.elements:
        inherited, parent_category = by_element[element.parent]
        features, category = _get_element_features(element.tag, element.attributes)
        by_element[element] = (
            inherited | features if features else inherited
        ), category or parent_category
    return by_element


def _non_link_text_length(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def headline(page: Page) -> int | None:
    """Return the index of the heading block most likely to be the article title, if any."""
    scores = [
        (
            (
                block.link_share < 0.5,
                block.text in page.title,
                block.element.tag == "h1",
                _non_link_text_length(block),
            )
            if block.element.tag in _HEADINGS
            else ()
        )
        for block in page.blocks
    ]
    best_score = max(scores, default=())
    return scores.index(best_score) if any(best_score[1:3]) else None


def _common_ancestor_depths(page: Page, anchor: Element) -> dict[Element, int]:
    """Map each element to the depth of its lowest common ancestor with ``anchor``."""
    depths = {}
    while anchor:
        depths[anchor], anchor = anchor.depth, anchor.parent
    for element in page.elements:
        if element not in depths:
            depths[element] = depths[element.parent]
    return depths


def _encode_tree_path(source: Element, target: Element) -> str:
    """Encode the tree path between two elements as "up/down" step counts, each capped at four."""
    up = down = 0
    while source is not target:
        if source.depth >= target.depth:
            source, up = source.parent, up + 1
        else:
            target, down = target.parent, down + 1
    return f"{min(up, 4)}/{min(down, 4)}"


def _extract_text_features(block: Block) -> list[str]:
    text, tag = block.text, block.element.tag
    length_bucket = min(text.count(" ").bit_length(), 7)
    link_bucket = (
        (block.link_share > 0) + (block.link_share > 0.3) + (block.link_share > 0.7)
    )
    return [
        f"tag:{tag}",
        f"words:{length_bucket}",
        f"links:{link_bucket}",
        f"links:{link_bucket} tag:{tag}",
        f"words:{length_bucket // 3} tag:{tag}",
        f"sentence:{text[-1] in '.!?。'}",
        f"symbols:{'©' in text or '|' in text or '»' in text}",
    ]


def extract_block_features(page: Page) -> list[tuple[list[str], list[str]]]:
    """Return the names of each block's state features and incoming transition features.

    Features cover ancestors, text, and position relative to the headline and the lead. The lead
    is the first paragraph after the headline, falling back to the longest block.
    """
    if not page.blocks:
        return []
    ancestor_features = collect_ancestor_features(page)
    headline_index = headline(page)
    candidates = [
        block
        for block in page.blocks[headline_index:]
        if ancestor_features[block.element][1] != "frame"
    ]
    paragraphs = (block for block in candidates if block.element.tag == "p")
    longest = max(candidates or page.blocks, key=_non_link_text_length)
    lead = (longest if headline_index is None else next(paragraphs, longest)).element
    title = lead if headline_index is None else page.blocks[headline_index].element
    lead_lca_depths = _common_ancestor_depths(page, lead)
    title_lca_depths = _common_ancestor_depths(page, title)
    text_length_by_parent: Counter[Element] = Counter()
    for block in page.blocks:
        text_length_by_parent[block.element.parent] += _non_link_text_length(block)
    max_text_length = max(text_length_by_parent.values()) or 1

    features, previous = [], page.elements[0]
    for index, block in enumerate(page.blocks):
        element = block.element
        element_features, category = ancestor_features[element]
        headline_side = (
            "none"
            if headline_index is None
            else (index > headline_index) - (index < headline_index)
        )
        lead_steps_up = min(lead.depth - lead_lca_depths[element], 3)
        lead_steps_down = min(element.depth - lead_lca_depths[element], 4)
        in_article = title_lca_depths[element] >= min(
            title_lca_depths[lead], title.depth - 1
        )
        state_features = [
            "any",
            *element_features,
            *_extract_text_features(block),
            f"nearest:{category}",
            f"nearest:{category} story:{in_article}",
            f"parent:{element.parent and element.parent.tag} tag:{element.tag}",
            f"headline:{headline_side}",
            f"headline:{headline_side} story:{in_article}",
            f"lead:{lead_steps_up}/{lead_steps_down}",
            f"lead:{lead_steps_up} tag:{element.tag} like:{element.tag == lead.tag}",
            f"siblings:{int(3 * text_length_by_parent[element.parent] / max_text_length)}",
            *(
                f"beyond lead {feature}"
                for feature in element_features - ancestor_features[lead][0]
            ),
        ]
        features.append(
            (state_features, ["step", f"step:{_encode_tree_path(previous, element)}"])
        )
        previous = element
    return features
