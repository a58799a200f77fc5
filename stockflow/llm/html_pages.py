"""Parse HTML into a tree of blocks, with browser-style tolerance for malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import cached_property
from html import unescape

TEXT = "#text"

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|noembed|noframes|template|iframe)(?![\w-])
        .*?(?:</\1(?![\w-])[^>]*(?:>|\Z)|\Z)
      | <(/?)([a-z][\w:-]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([\w:-]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PARTS_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects strings with thousands of digits; eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_SERIAL_NUMBER_PATTERN = re.compile(r"[-_]\d+$|\d{3,}")

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article blockquote caption center dd details div dl dt fieldset figcaption figure "
    "form header hgroup li main ol p pre section summary table tbody td tfoot th thead tr "
    "ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])
# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_CONTROL_TAGS = frozenset(
    "audio button canvas datalist label object select svg video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_AD_KEYWORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "alert aside banner breadcrumb breadcrumbs comment commentlist comments consent cookie cookies "
    "copyright discussion foot footer gdpr login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup related replies reply respond responses share "
    "sharing side sidebar signup social subscribe toolbar topbar widget".split()
)
# Headings that introduce reader comments or related articles.
_APPENDIX_HEADING_PATTERN = re.compile(
    r"""[\W\d]*
        (?: (?:(?:no|one|reader|readers|user|your)\W+)?(?:comments?|replies|responses)
          | (?:add|leave|post)\ a\ (?:comment|reply)
          | (?:more|popular|related)\ (?:articles|posts|stories)
        )[\W\d]*""",
    re.IGNORECASE | re.VERBOSE,
)
# Comments and teasers are wrapped in these tags, whereas article sections continue with paragraphs.
_CONTAINER_TAGS = _BOILERPLATE_TAGS | frozenset(
    "article div form ol section ul".split()
)
# Class/id keywords that distinguish an article header from the site header.
_ARTICLE_KEYWORDS = frozenset("article entry post story".split())
# Modifier classes such as "has-sidebar" or "tag-cookies" do not describe the element's role.
_MODIFIER_PREFIXES = ("has-", "with-", "without-", "no-", "tag-", "category-")
# Maps a start tag to the open elements it implicitly closes, since their end tags are optional.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
    "tbody": {"td", "th", "tr", "thead", "tbody"},
}
# Elements nested deeper than this are flattened into siblings to prevent stack overflow.
_MAX_DEPTH = 48


@dataclass
class Block:
    """A block-level element, or a ``#text`` node holding the text between two block boundaries.

    ``hint`` classifies the element from its markup: ``chrome`` (boilerplate, never main text),
    ``suspect`` (named like boilerplate), ``header``, ``title`` (an article header), ``article``,
    ``main`` or empty.
    """

    tag: str
    name: str = ""
    hint: str = ""
    children: list[Block] = field(default_factory=list)
    text: str = ""
    link_chars: int = 0


def parse_page(html: str) -> Block:
    """Parse a full page into a block tree, dropping scripts, styles, comments and inline markup."""
    parser, pos = _PageParser(html), 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > pos:
            parser.add_text(html[pos : match.start()])
        pos = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            parser.close(tag.lower())
        elif tag:
            parser.open(tag.lower(), attributes)
    parser.add_text(html[pos:])
    parser.end_text()
    _mark_appendices(parser.path[0])
    return parser.path[0]


def _mark_appendices(block: Block) -> None:
    """Mark a heading like "3 comments" and its later siblings as chrome if those are containers."""
    for index in reversed(range(len(block.children))):
        child = block.children[index]
        if _is_appendix_heading(child):
            for sibling in block.children[index:]:
                sibling.hint = "chrome"
        elif child.tag not in _CONTAINER_TAGS or any(
            grandchild.tag == "h1" for grandchild in child.children
        ):
            break
    for child in block.children:
        if child.children and child.hint != "chrome":
            _mark_appendices(child)


def _is_appendix_heading(block: Block) -> bool:
    if block.tag not in HEADING_TAGS or block.tag == "h1":
        return False
    return bool(
        _APPENDIX_HEADING_PATTERN.fullmatch(
            " ".join(child.text for child in block.children)
        )
    )


class _PageParser:
    def __init__(self, html: str) -> None:
        self.path = [Block("body")]
        self._html = html
        self._open_tags: dict[str, int] = {}
        self._pieces: list[str] = []
        self._link_chars, self._in_link = 0, False
        # Tag of the inline control or ad being skipped, and the current nesting depth within it.
        self._muted_tag, self._muted_depth = "", 0

    @cached_property
    def _unclosed(self) -> Counter[str]:
        """The number of start tags minus end tags in the page, per tag name."""
        balance: Counter[str] = Counter()
        for match in _MARKUP_PATTERN.finditer(self._html):
            _, closing, tag, attributes = match.groups()
            if tag and not attributes.endswith("/"):
                balance[tag.lower()] += -1 if closing else 1
        return balance

    def _skips_blocks(self) -> bool:
        """Return whether to skip blocks inside a skipped element; false if it may be unclosed."""
        return self._muted_depth > 0 and self._unclosed[self._muted_tag] <= 0

    def add_text(self, raw: str) -> None:
        if not self._muted_depth:
            self._pieces.append(
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._link_chars += len(self._pieces[-1]) * self._in_link

    def end_text(self) -> None:
        if self._pieces:
            # Split as bytes to collapse only ASCII whitespace and preserve non-breaking spaces.
            text = b" ".join("".join(self._pieces).encode().split()).decode()
            if text and not text.isspace():
                link_chars = min(self._link_chars, len(text))
                self.path[-1].children.append(
                    Block(TEXT, text=text, link_chars=link_chars)
                )
            self._pieces, self._link_chars = [], 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS or tag in _DOCUMENT_TAGS:
            if tag in ("br", "hr") and not self._muted_depth:
                self.end_text()
            return
        is_custom = "-" in tag
        needs_classification = attributes or is_custom
        name, hint = (
            _classify_element(tag, attributes)
            if needs_classification
            else _DEFAULT_NAME_AND_HINT.get(tag, ("", ""))
        )
        if not (tag in _BLOCK_TAGS or tag in _BOILERPLATE_TAGS or is_custom and hint):
            self._open_inline(tag, hint, attributes)
            return
        if self._skips_blocks() or is_custom and attributes.endswith("/"):
            return
        self.end_text()
        self._muted_depth = 0
        while self.path[-1].tag == "p" or self.path[-1].tag in _IMPLIED_END_TAGS.get(
            tag, ()
        ):
            self._pop()
        if hint == "header" and self.path[-1].hint == "main":
            hint = "title"
        if len(self.path) > _MAX_DEPTH and self.path[-1].hint in ("chrome", "suspect"):
            hint = self.path[-1].hint
        self._push(Block(tag, name, hint))
        self._open_tags[tag] = self._open_tags.get(tag, 0) + 1

    def _open_inline(self, tag: str, hint: str, attributes: str) -> None:
        self._in_link |= tag == "a" and "href" in attributes.lower()
        if self._muted_depth:
            self._muted_depth += tag == self._muted_tag
        elif hint == "chrome" and not attributes.endswith("/"):
            self._muted_tag, self._muted_depth = tag, 1

    def close(self, tag: str) -> None:
        self._in_link &= tag != "a"
        if self._muted_depth and tag == self._muted_tag:
            self._muted_depth -= 1
        elif tag in HEADING_TAGS and self.path[-1].tag in HEADING_TAGS:
            tag = self.path[-1].tag
        is_open = self._open_tags.get(tag)
        if not (is_open or tag in ("p", "br")) or self._skips_blocks():
            return
        self.end_text()
        if is_open:
            self._muted_depth, self._in_link = 0, False
            while self._pop() != tag:
                pass

    def _push(self, block: Block) -> None:
        self.path[min(len(self.path), _MAX_DEPTH) - 1].children.append(block)
        self.path.append(block)

    def _pop(self) -> str:
        closed = self.path.pop()
        self._open_tags[closed.tag] -= 1
        if len(self.path) > _MAX_DEPTH:
            parent = self.path.pop()
            self._push(Block(parent.tag, parent.name, parent.hint))
        return closed.tag


def _classify_element(tag: str, attributes: str) -> tuple[str, str]:
    """Return an element's name (stable across pages of the same template) and its hint."""
    attrs = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = [*attrs.get("class", "").split(), *attrs.get("id", "").split()]
    if "-" in tag:
        # Treat a custom element's tag, such as "cookie-notice", like a class name.
        names.append(tag)
    name = _SERIAL_NUMBER_PATTERN.sub("", names[0]) if names else ""
    role = attrs.get("role", "").lower()
    if tag in _BOILERPLATE_TAGS or tag in _CONTROL_TAGS or role in _BOILERPLATE_ROLES:
        return name, "chrome"
    if (
        "hidden" in attrs
        or "style" in attrs
        and _HIDDEN_STYLE_PATTERN.search(attrs["style"])
    ):
        return name, "chrome"
    semantic_names = (
        token for token in names if not token.startswith(_MODIFIER_PREFIXES)
    )
    keywords = {
        part.lower()
        for token in semantic_names
        for part in _NAME_PARTS_PATTERN.findall(token)
    }
    if tag not in _BLOCK_TAGS and not keywords.isdisjoint(_AD_KEYWORDS):
        return name, "chrome"
    if tag == "main" or role == "main":
        return name, "main"
    if tag == "form" or not keywords.isdisjoint(_BOILERPLATE_KEYWORDS):
        return name, "suspect"
    if tag == "header" or "header" in keywords:
        return name, "header" if keywords.isdisjoint(_ARTICLE_KEYWORDS) else "title"
    return name, "article" if "article" in (tag, role) else ""


# Precomputed for the common case of a tag with no attributes.
_DEFAULT_NAME_AND_HINT = {
    tag: _classify_element(tag, "")
    for tag in _BLOCK_TAGS | _BOILERPLATE_TAGS | _CONTROL_TAGS
}
