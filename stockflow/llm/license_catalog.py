"""License sentence patterns, and the rules that identify a license from a sequence of matches.

Patterns apply to normalized sentences: lowercased, with "licence" spelled "license", and with each
run of non-alphanumeric characters replaced by one space. "Version 2.0" becomes "version 2 0".
"""

from __future__ import annotations

from typing import NamedTuple

# Normalization replaces each match with a single space.
SEPARATOR_PATTERN = r"[^\p{L}\p{N}]+"

# Ordered from least to most restrictive.
LICENSE_CATEGORIES = [
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "reserved",
]


class LicenseRule(NamedTuple):
    """Identifies a license by consecutive sentence IDs; a trailing ``?`` marks an ID as optional."""

    license: str
    terms: str
    sentences: str


# Non-negated grant phrases such as "licensed under". These distinguish a grant from a mere mention.
_GRANT_PATTERN = (
    r"(?<!not )(?<!not be )(?<!never )(?<!no longer )(?<!n t )"
    r"(?:(?:licensed|licenses this file|released|distributed|published|provided|available|covered"
    r"|modify it)(?: to you)? under|(?:covered|governed) by) "
)
_LICENSED_UNDER_PATTERN = (
    rf"(?:{_GRANT_PATTERN}(?:the terms (?:and conditions )?of )?(?:either (?:of )?)?(?:the |an? )?"
    r"|spdx license identifier |^license )"
)
# Also accept additional licenses listed after a grant phrase, and the form "is MIT licensed".
_NAME_PREFIX_PATTERN = (
    rf"(?:{_LICENSED_UNDER_PATTERN}|(?:and|or) (?<={_GRANT_PATTERN}.{{1,200}})(?:under )?(?:the |an? )?"
    r"|(?:is|are) (?=(?:\w+ ){1,4}licensed))"
)
_VERSION_PREFIX_PATTERN = (
    r" ?(?:license )?(?:as published by the free software foundation )?(?:either )?"
)
_VERSION_LABEL_PATTERN = r"(?:version |v ?)?"
_CC_BY_PATTERN = r"(?:cc by|creative commons attribution)"
_NC = r"(?:nc|non ?commercial)"
_SA = r"(?:sa|share ?alike)"
_ND = r"(?:nd|no ?deriv\w*)"


def _build_notice_pattern(name: str, version: str = "") -> str:
    if version:
        name = f"(?:{name}){_VERSION_PREFIX_PATTERN}{_VERSION_LABEL_PATTERN}{version}|version {version}(?: 0)? of the (?:{name})"
    return f"{_NAME_PREFIX_PATTERN}(?:{name})"


def _build_cc_pattern(elements: str, version: str) -> str:
    """Build a regex for a Creative Commons grant, URL or, if versioned, standalone "CC BY" mark."""
    mark = (
        f"|(?<!under )(?<!under a )(?<!under the )cc by{elements}{version}"
        if version
        else ""
    )
    url = f"creativecommons org licenses by{elements}{version}"
    return f"{_build_notice_pattern(_CC_BY_PATTERN + elements + version)}|{url}{mark}"


_GPL_PATTERN = "(?:gnu )?(?:general public license(?: gpl)?|gpl)"
_LGPL_PATTERN = "(?:gnu )?(?:(?:lesser|library) general public license(?: lgpl)?|lgpl)"
_AGPL_PATTERN = "(?:gnu )?(?:affero general public license(?: agpl)?|agpl)"
_APACHE_URL_PATTERN = "apache org licenses license 2 0"
_CC0_URL_PATTERN = "creativecommons org publicdomain zero"

# Single-sentence license notices. If two match at the same position, the first listed wins.
_NOTICES = [
    (
        "Apache-2.0",
        "permissive",
        _build_notice_pattern("apache(?: software)?", "2") + f"|{_APACHE_URL_PATTERN}",
    ),
    (
        "MIT",
        "permissive",
        _build_notice_pattern(
            "mit (?:style )?license[ds]?|mit(?=$| and | or )|expat license"
        ),
    ),
    ("ISC", "permissive", _build_notice_pattern("isc licensed?|isc(?=$| and | or )")),
    (
        "BSD-3-Clause",
        "permissive",
        _build_notice_pattern("bsd 3 clause|(?:3 clause|new|modified|revised) bsd"),
    ),
    (
        "BSD-2-Clause",
        "permissive",
        _build_notice_pattern("bsd 2 clause|(?:2 clause|simplified) bsd"),
    ),
    ("BSD", "permissive", _build_notice_pattern("bsd (?:style )?license[ds]?")),
    ("Zlib", "permissive", _build_notice_pattern("zlib license|zlib$")),
    ("BSL-1.0", "permissive", _build_notice_pattern("boost software license|bsl 1 0")),
    (
        "MPL-2.0",
        "weak_copyleft",
        _build_notice_pattern("mozilla public license|mpl", "2"),
    ),
    (
        "EPL-2.0",
        "weak_copyleft",
        _build_notice_pattern("eclipse public license|epl", "2"),
    ),
    (
        "EPL-1.0",
        "weak_copyleft",
        _build_notice_pattern("eclipse public license|epl", "1"),
    ),
    ("LGPL-3.0", "weak_copyleft", _build_notice_pattern(_LGPL_PATTERN, "3")),
    ("LGPL-2.1", "weak_copyleft", _build_notice_pattern(_LGPL_PATTERN, "2 1")),
    ("LGPL", "weak_copyleft", _build_notice_pattern(_LGPL_PATTERN)),
    ("AGPL-3.0", "copyleft", _build_notice_pattern(_AGPL_PATTERN, "3")),
    ("AGPL", "copyleft", _build_notice_pattern(_AGPL_PATTERN)),
    ("GPL-3.0", "copyleft", _build_notice_pattern(_GPL_PATTERN, "3")),
    ("GPL-2.0", "copyleft", _build_notice_pattern(_GPL_PATTERN, "2")),
    ("GPL", "copyleft", _build_notice_pattern(_GPL_PATTERN)),
    ("GFDL", "copyleft", _build_notice_pattern("gnu free documentation license|gfdl")),
    (
        "CC0-1.0",
        "public_domain",
        _build_notice_pattern("cc0|creative commons (?:cc0|zero)")
        + f"|{_CC0_URL_PATTERN}",
    ),
    ("Unlicense", "public_domain", _build_notice_pattern("unlicense")),
    *(
        (
            f"CC-BY{suffix}{version}",
            category,
            _build_cc_pattern(elements, version_pattern),
        )
        for suffix, category, elements in [
            ("-NC-ND", "non_commercial", f" {_NC} {_ND}"),
            ("-NC-SA", "non_commercial", f" {_NC} {_SA}"),
            ("-NC", "non_commercial", f" {_NC}"),
            ("-ND", "no_derivatives", f" {_ND}"),
            ("-SA", "copyleft", f" {_SA}"),
            ("", "permissive", ""),
        ]
        for version, version_pattern in [("-4.0", " 4 0"), ("-3.0", " 3 0"), ("", "")]
    ),
]

SENTENCE_PATTERNS = {
    **{f"names-{license}": pattern for license, _, pattern in _NOTICES},
    "mit-grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit-keep-notice": "the above copyright notice and this permission notice shall be included",
    "isc-grant": "permission to use copy modify and (?:or )?distribute this software for any",
    "bsd-grant": "redistribution and use in source and binary forms with or without modification",
    "bsd-source": "redistributions of source code must retain the above copyright notice",
    "bsd-binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd-advertising": "all advertising materials mentioning features or use of this software",
    "bsd-no-endorsement": "be used to endorse or promote products derived from this software",
    "as-is": "th(?:e|is) software is provided (?:by [a-z0-9 ]{1,80} )?as is",
    "mpl-header": "this source code form is subject to the terms of the mozilla public license v 2",
    "apache-title": "apache license version 2 0 january 2004",
    "gpl3-title": "gnu general public license version 3 29 june 2007",
    "gpl2-title": "gnu general public license version 2 june 1991",
    "later-version": "or (?:at your option )?(?:any )?later",
    "unencumbered": "this is free and unencumbered software released into the public domain",
    "dedication": "(?<!not )(?:released into|dedicated to|placed in(?:to)?"
    "|this (?:code|file|image|software|text|work) is in) the public domain",
    "rights-reserved": "(?<!not )all rights reserved|alle rechte vorbehalten"
    "|tous droits réservés|todos los derechos reservados",
}
# Prefilter: every known sentence contains one of these keywords or matches CC_MARK_PATTERN, so other
# sentences can be skipped. Keywords are matched before normalization and must not span words.
LICENSE_KEYWORDS = [
    "licen",
    "permission",
    "redistribut",
    "software",
    "reserved",
    "domain",
    "released",
    "distributed",
    "published",
    "provided",
    "available",
    "covered",
    "governed",
    "modify",
    "later",
    "vorbehalten",
    "réservés",
    "reservados",
]
CC_MARK_PATTERN = f"cc{SEPARATOR_PATTERN}by"
# A sentence that matches this but no known pattern needs manual review.
UNKNOWN_LICENSE_PATTERN = rf"{_LICENSED_UNDER_PATTERN}(?:\w+ ){{0,6}}license|^license\b|spdx license identifier"

# Rules are applied in order, and each consumes the sentences it matches.
RULES = [
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-advertising bsd-no-endorsement as-is?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        "permissive",
        "bsd-grant bsd-source bsd-binary bsd-no-endorsement as-is?",
    ),
    LicenseRule("BSD-2-Clause", "permissive", "bsd-grant bsd-source bsd-binary as-is?"),
    LicenseRule("MIT", "permissive", "mit-grant mit-keep-notice as-is?"),
    LicenseRule("MIT-0", "permissive", "mit-grant as-is"),
    LicenseRule("ISC", "permissive", "isc-grant as-is?"),
    LicenseRule("Apache-2.0", "permissive", "apache-title"),
    LicenseRule("MPL-2.0", "weak_copyleft", "mpl-header"),
    LicenseRule("GPL-3.0", "copyleft", "gpl3-title"),
    LicenseRule("GPL-2.0", "copyleft", "gpl2-title"),
    LicenseRule("Unlicense", "public_domain", "unencumbered dedication"),
    LicenseRule("Public-Domain", "public_domain", "dedication"),
    *(
        LicenseRule(f"{license}-or-later", category, f"names-{license} later-version")
        for license, category, _ in _NOTICES
        if "GPL-" in license
    ),
    *(
        LicenseRule(license, category, f"names-{license}")
        for license, category, _ in _NOTICES
    ),
]
# "All rights reserved" often precedes an open license, so this applies only if no other rule matched.
FALLBACK_RULE = LicenseRule("All-Rights-Reserved", "reserved", "rights-reserved")
