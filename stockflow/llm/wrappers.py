"""Wrapper induction with union-free regular expressions (Crescenzi, Mecca and Merialdo, 2001).

A wrapper describes page structure as a sequence of terms. Each term is an element with its own
child sequence, a group of terms, or a text node. Terms may be optional or repeated, but there is no
alternation. A single page is already a wrapper, and aligning two resolves their mismatches:
differing texts become a slot, a repeating subsequence becomes a repeated group, and any other term
found on only one side becomes optional.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass, field
from difflib import SequenceMatcher

import xxhash

from stockflow.llm.html_pages import TEXT, Block

GROUP = "#group"

_MAX_GROUP_LENGTH = 4
# When unnamed, these tags do not indicate a purpose, so they are distinguished by their children.
_GENERIC_TAGS = frozenset(["article", "div", "section", "table", "tr", "td", "ul"])


@dataclass
class Term:
    """A wrapper node, with statistics aggregated over the ``pages`` that contain it.

    ``constant`` is the hash of a text that is identical in every occurrence, or 0 for a slot.
    ``blocks`` are the text blocks the term matches in the current page; they are not serialised.
    ``abridged`` indicates that :func:`prune_unique_terms` removed children unique to one page.
    """

    tag: str
    name: str = ""
    hint: str = ""
    optional: bool = False
    repeated: bool = False
    pages: int = 1
    chars: int = 0
    link_chars: int = 0
    constant: int = 0
    abridged: bool = False
    children: list[Term] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)

    def label(self) -> str:
        """Return the key that two terms must share to be aligned."""
        if self.tag == GROUP:
            return "(" + " ".join(child.label() for child in self.children) + ")"
        return f"{self.tag}.{self.name}.{self.hint}"

    def likeness(self) -> str:
        """Return the label, extended with distinct child signatures for unnamed containers."""
        if self.name or self.tag not in _GENERIC_TAGS:
            return self.label()
        child_signatures = " ".join(
            sorted({child.likeness() for child in self.children})
        )
        return f"{self.label()}[{child_signatures}]" + "+" * self.abridged

    def walk(self) -> Iterator[Term]:
        """Yield this term and all its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    def __str__(self) -> str:
        inner = "".join(map(str, self.children))
        if self.tag == TEXT:
            inner = "#CONST" if self.constant else "#SLOT"
        elif self.tag != GROUP:
            inner = (
                f"<{'.'.join(filter(None, [self.tag, self.name]))}>{inner}</{self.tag}>"
            )
        quantifier = ["", "?", "+", "*"][self.optional + 2 * self.repeated]
        return f"({inner}){quantifier}" if quantifier else inner


def wrapper_of(block: Block) -> Term:
    """Build a page's wrapper from its blocks that contain text, collapsing consecutive repeats."""
    if block.tag == TEXT:
        text_hash = xxhash.xxh64_intdigest(block.text.encode("utf-8", "replace")) | 1
        counts = {"chars": len(block.text), "link_chars": block.link_chars}
        return Term(TEXT, constant=text_hash, blocks=[block], **counts)
    terms = [
        term
        for term in map(wrapper_of, block.children)
        if term.children or term.tag == TEXT
    ]
    for length in range(1, _MAX_GROUP_LENGTH + 1):
        if len(terms) >= 2 * length:
            terms = _collapse_tandem_repeats(terms, length)
    return Term(block.tag, block.name, block.hint, children=terms)


def _collapse_tandem_repeats(terms: list[Term], length: int) -> list[Term]:
    """Replace consecutive repeats of a ``length``-term subsequence with one repeated term."""
    keys = [term.likeness() for term in terms]
    collapsed, pos = [], 0
    while pos < len(terms):
        end = pos + length
        while keys[end : end + length] == keys[pos : pos + length]:
            end += length
        if end == pos + length:
            collapsed.append(terms[pos])
            pos += 1
            continue
        starts = range(pos, end, length)
        first, *repeats = (
            _make_group_term(terms[start : start + length]) for start in starts
        )
        for repeat in repeats:
            generalise_wrapper(first, repeat, same_page=True)
        first.repeated = True
        collapsed.append(first)
        pos = end
    return collapsed


def _make_group_term(terms: list[Term]) -> Term:
    if len(terms) == 1:
        return terms[0]
    return Term(GROUP, pages=max(term.pages for term in terms), children=terms)


def prune_unique_terms(wrapper: Term, unique_labels: set[str]) -> None:
    """Remove terms in place whose label is in ``unique_labels`` (on no other page of the host).

    These terms can never be aligned, so their own page already has all of their statistics.
    """

    def is_unique(term: Term) -> bool:
        return (
            any(map(is_unique, term.children))
            if term.tag == GROUP
            else term.label() in unique_labels
        )

    shared = [child for child in wrapper.children if not is_unique(child)]
    wrapper.abridged |= len(shared) < len(wrapper.children)
    wrapper.children = shared
    for child in shared:
        prune_unique_terms(child, unique_labels)


def generalise_wrapper(wrapper: Term, sample: Term, same_page: bool = False) -> None:
    """Merge ``sample`` into ``wrapper`` in place so it matches both. Do not reuse ``sample``."""
    wrapper.optional |= sample.optional
    wrapper.repeated |= sample.repeated
    wrapper.abridged |= sample.abridged
    wrapper.pages += 0 if same_page else sample.pages
    wrapper.chars += sample.chars
    wrapper.link_chars += sample.link_chars
    if same_page:
        wrapper.blocks += sample.blocks
    if wrapper.constant != sample.constant:
        wrapper.constant = 0
    merged = []
    for wrapper_term, sample_term in align_terms(wrapper.children, sample.children):
        if wrapper_term and sample_term:
            generalise_wrapper(wrapper_term, sample_term, same_page)
        else:
            (wrapper_term or sample_term).optional = True
        merged.append(wrapper_term or sample_term)
    wrapper.children = merged


def align_terms(
    left: list[Term], right: list[Term]
) -> list[tuple[Term | None, Term | None]]:
    """Align two term sequences in order, pairing each unmatched term with ``None``.

    A repeated group on one side can match a single occurrence of its terms on the other.
    """
    if [term.label() for term in left] == [term.label() for term in right]:
        return list(zip(left, right, strict=True))
    return list(
        _match_terms(
            _regroup_terms(left, right), _regroup_terms(right, left), closely=True
        )
    )


def _match_terms(
    left: list[Term], right: list[Term], closely: bool
) -> Iterator[tuple[Term | None, Term | None]]:
    """Match terms by content signature first, then match the remaining gaps by label."""
    keys = (
        list(map(Term.likeness if closely else Term.label, side))
        for side in (left, right)
    )
    for opcode, a, a_end, b, b_end in SequenceMatcher(
        None, *keys, autojunk=False
    ).get_opcodes():
        if opcode == "equal":
            yield from zip(left[a:a_end], right[b:b_end], strict=True)
        elif opcode == "replace" and closely:
            yield from _match_terms(left[a:a_end], right[b:b_end], closely=False)
        else:
            yield from ((term, None) for term in left[a:a_end])
            yield from ((None, term) for term in right[b:b_end])


def _regroup_terms(terms: list[Term], other_terms: list[Term]) -> list[Term]:
    existing_labels = {term.label() for term in terms}
    for group in other_terms:
        if group.tag != GROUP or group.label() in existing_labels:
            continue
        group_labels, labels = (
            [term.label() for term in side] for side in (group.children, terms)
        )
        for start in range(len(terms) - len(group_labels) + 1):
            if labels[start : (end := start + len(group_labels))] == group_labels:
                terms = [
                    *terms[:start],
                    _make_group_term(terms[start:end]),
                    *terms[end:],
                ]
                break
    return terms


def annotate_from_wrapper(page: Term, wrapper: Term) -> None:
    """Copy statistics from the host's wrapper onto the matching terms of a page, in place."""
    page.repeated |= wrapper.repeated
    page.pages, page.chars, page.link_chars = (
        wrapper.pages,
        wrapper.chars,
        wrapper.link_chars,
    )
    if page.constant != wrapper.constant:
        page.constant = 0
    pairs = align_terms(page.children, wrapper.children)
    page.children = [page_term for page_term, _ in pairs if page_term]
    for page_term, wrapper_term in pairs:
        if page_term and wrapper_term:
            annotate_from_wrapper(page_term, wrapper_term)


def shape(term: Term) -> str:
    """Return a structural signature. Wrappers with equal signatures can be merged in any order."""
    return f"{term.label()}[{''.join(map(shape, term.children))}]"


def to_json(wrapper: Term) -> str:
    """Serialise a wrapper as nested JSON arrays."""

    def serialise(term: Term) -> list:
        values = [
            term.tag,
            term.name,
            term.hint,
            term.optional,
            term.repeated,
            term.pages,
        ]
        values += [term.chars, term.link_chars, term.constant, term.abridged]
        return [*values, list(map(serialise, term.children))]

    return json.dumps(serialise(wrapper), separators=(",", ":"))


def from_json(text: str) -> Term:
    """Deserialise a wrapper written by :func:`to_json`."""

    def deserialise(values: list) -> Term:
        return Term(*values[:-1], children=list(map(deserialise, values[-1])))

    return deserialise(json.loads(text))
