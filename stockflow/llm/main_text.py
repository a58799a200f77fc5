"""Main content extraction: select a page's article slots using markup and wrapper statistics."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import pairwise

from stockflow.llm.html_pages import HEADING_TAGS, TEXT, Block
from stockflow.llm.wrappers import GROUP, Term

# Text counts as template if it is identical on at least this many pages and on most of its host's
# pages. Text shared by fewer pages may just be a republished article.
MIN_TEMPLATE_PAGES = 3

# A slot is treated as a menu if its link density exceeds this threshold.
_MENU_LINK_DENSITY = 0.7
# Descend into an unmarked container if it holds more than this fraction of its parent's prose.
_DOMINANT_SHARE = 0.5
# Repeated containers count as a comment thread if each starts with a line of at most this length,
# such as an author name.
_MAX_BYLINE_CHARS = 40
_LEAD_NAME_PATTERN = re.compile(
    r"\b(?:abstract|intro|introduction|lead|lede|standfirst|summary)\b"
)
_HEADER_HINTS = ("header", "title")
_LAYOUT_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)


def extract_article_text(page: Block, root: Term) -> str:
    """Return the text of the article's slots in document order, one block per line."""
    for term in root.walk():
        if 2 * term.pages <= root.pages:
            term.constant = 0
    _clear_false_boilerplate_hints(root, last_resort=_score_prose(root) < 1)
    region = _find_article_region(root)
    if region.hint == "article":
        # By HTML convention, nested articles are reader comments.
        for term in region.walk():
            if term.hint == "article" and term is not region:
                term.hint = "chrome"
    slots = list(_iter_content_slots(region, spare_template=False))
    if all(slot.constant for slot in slots):
        # No slot is known to vary, so treat these pages as duplicates of one article.
        slots = list(_iter_content_slots(region, spare_template=True))
    if not any(term.tag == "h1" for term in _iter_visible_terms(region)):
        slots += _find_outer_headline(root, region)
    selected_ids = {id(block) for slot in slots for block in slot.blocks}
    return "\n".join(
        block.text for block in _iter_text_blocks(page) if id(block) in selected_ids
    )


def _iter_text_blocks(block: Block) -> Iterator[Block]:
    for child in block.children:
        if child.tag == TEXT:
            yield child
        else:
            yield from _iter_text_blocks(child)


def _iter_visible_terms(
    term: Term, hidden: tuple[str, ...] = ("chrome", "suspect")
) -> Iterator[Term]:
    if term.hint not in hidden:
        yield term
        for child in term.children:
            yield from _iter_visible_terms(child, hidden)


def _clear_false_boilerplate_hints(term: Term, last_resort: bool) -> None:
    """Clear the ``suspect`` hint on article containers, such as a form or ``sidebar-layout``."""
    if term.hint == "suspect":
        if not _encloses_article(term, last_resort):
            return
        term.hint = "article" if term.tag == "article" else ""
        last_resort = last_resort and _score_prose(term) < 1
    for child in term.children:
        _clear_false_boilerplate_hints(child, last_resort)


def _encloses_article(term: Term, last_resort: bool) -> bool:
    """Check whether a term contains a ``main`` hint, or both a headline and a body.

    ``last_resort`` relaxes the check for pages that have no other prose.
    """
    subtree = list(_iter_visible_terms(term, hidden=("chrome",)))
    if any(node.hint == "main" for node in subtree):
        return True
    has_headline = any(node.tag == "h1" for node in subtree)
    has_body = any(
        node.tag == "article" or node.tag == "p" and node.repeated for node in subtree
    )
    if last_resort:
        return (
            has_headline
            or term.tag == "form"
            and any(node.tag == "article" for node in subtree)
        )
    return has_headline and has_body


def _is_template(slot: Term) -> bool:
    return bool(slot.constant) and slot.pages >= MIN_TEMPLATE_PAGES


def _score_prose(term: Term) -> float:
    """Return the average number of non-link characters per page in a term's slots.

    Template text and comment threads are down-weighted so they only matter if there is no other prose.
    """
    if term.hint in ("chrome", "suspect", *_HEADER_HINTS):
        return 0.0
    if term.tag == TEXT:
        return (
            (term.chars - term.link_chars)
            / term.pages
            * (1e-6 if _is_template(term) else 1)
        )
    return sum(map(_score_prose, term.children)) * (
        1e-3 if _is_comment_thread(term) else 1
    )


def _is_comment_thread(term: Term) -> bool:
    if not (term.repeated and term.tag in ("div", "li") and len(term.children) > 1):
        return False
    first_child = term.children[0]
    lines = (block.text for slot in first_child.walk() for block in slot.blocks)
    return first_child.tag not in HEADING_TAGS and all(
        len(line) <= _MAX_BYLINE_CHARS for line in lines
    )


def _find_article_region(root: Term) -> Term:
    """Return the marked article with the most prose, falling back to the dominant prose container."""
    visible = list(_iter_visible_terms(root))
    for hint in ("article", "main"):
        marked = [term for term in visible if term.hint == hint]
        with_headline = [
            term for term in marked if any(node.tag == "h1" for node in term.walk())
        ]
        if marked:
            root = (
                max(with_headline or marked, key=_score_prose)
                if len(marked) > 1
                else marked[0]
            )
            if hint == "article":
                return root
    while True:
        containers = [
            child
            for child in root.children
            if child.tag in _LAYOUT_TAGS and not child.repeated
        ]
        with_headline = [
            child
            for child in containers
            if _find_headline(child) and _has_paragraphs(child)
        ]
        best = max(with_headline or containers, key=_score_prose, default=None)
        if (
            best is None
            or not with_headline
            and _score_prose(best) <= _DOMINANT_SHARE * _score_prose(root)
        ):
            return root
        if not with_headline and _article_extends_beyond(best, root):
            return root
        root = best


def _article_extends_beyond(container: Term, parent: Term) -> bool:
    """Check whether a container is only part of the article, such as a table or a section.

    Sibling paragraphs indicate this. If the parent holds the headline, so do sibling text, quotes,
    leads and containers of the same type.
    """
    under_headline = any(
        child.tag == "h1" or child.hint == "title" for child in parent.children
    )

    def continues_article(sibling: Term) -> bool:
        is_similar = sibling.tag == container.tag and (
            sibling.tag == "section" or sibling.name == container.name != ""
        )
        is_text = sibling.tag in (TEXT, "blockquote", "pre") or bool(
            _LEAD_NAME_PATTERN.search(sibling.name)
        )
        return sibling.tag in ("p", GROUP) or under_headline and (is_similar or is_text)

    siblings = (child for child in parent.children if child is not container)
    return any(
        continues_article(sibling) and _score_prose(sibling) >= 1
        for sibling in siblings
    )


def _has_paragraphs(term: Term) -> bool:
    return _score_prose(term) > 2 * sum(
        slot.chars / slot.pages for slot in _find_headline(term)
    )


def _find_headline(term: Term) -> list[Term]:
    """Return the slots of the first ``h1`` that is not part of the template."""
    for heading in _iter_visible_terms(term, ("chrome", "suspect", "header")):
        if heading.tag == "h1" and (
            slots := list(_iter_content_slots(heading, spare_template=False))
        ):
            return slots
    return []


def _find_outer_headline(root: Term, region: Term) -> list[Term]:
    """Find a headline outside the region: the page headline, or else the heading just before it."""
    if region.hint:
        main_terms = (term for term in _iter_visible_terms(root) if term.hint == "main")
        return next(map(_find_headline, main_terms), [])
    sibling_pairs = (
        pair for term in _iter_visible_terms(root) for pair in pairwise(term.children)
    )
    headings = (
        first
        for first, second in sibling_pairs
        if second is region and first.tag in HEADING_TAGS
    )
    return _find_headline(root) or [
        slot for heading in headings for slot in _iter_content_slots(heading, False)
    ]


def _iter_content_slots(
    term: Term, spare_template: bool, in_header: bool = False, context: str = ""
) -> Iterator[Term]:
    """Yield a term's slots, skipping chrome, menus, template text and non-heading text in headers."""
    if term.hint in ("chrome", "suspect"):
        return
    if term.tag == TEXT:
        is_menu = not context and term.link_chars > _MENU_LINK_DENSITY * term.chars
        is_template = _is_template(term) and not spare_template and context != "body"
        if not (is_menu or is_template or in_header and context != "heading"):
            yield term
        return
    if term.tag in HEADING_TAGS:
        context = "heading"
    elif term.tag == "p":
        context = "body" if term.repeated else "paragraph"
    in_header |= term.hint in _HEADER_HINTS
    precedes_content = False
    for child in reversed(term.children):
        # Keep the article headline and subheadings that precede content, even if all pages share them.
        keep_template = (
            term.hint == "article" if child.tag == "h1" else precedes_content
        )
        keep_template = spare_template or keep_template and child.tag in HEADING_TAGS
        slots = list(_iter_content_slots(child, keep_template, in_header, context))
        precedes_content = bool(slots)
        yield from slots
