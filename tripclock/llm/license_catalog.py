"""Sentence patterns and matching rules for licence detection. Licences are named by SPDX id."""

# Case-insensitive prefilter: only sentences that match one of these patterns are classified.
LEGAL_TERMS = (
    "licen[cs]",
    "copyright",
    r"rights\W+reserved",
    "permission",
    "redistribut",
    "warrant",
    r"public\W+domain",
    r"advertising\W+materials",
    r"cc(?:\W?by|0)\b",
    r"gpl(?:\b|v\d)",
)

# Regex replacements, applied in order, that normalise a lower-case sentence.
SPELLING_REPLACEMENTS = (
    ("licenc", "licens"),
    (r"(?<=\d)\+", " or later "),
    (r"(?<=gpl)v(?=\d)", " "),
    (r"\b(?:version|v)\.?\s*(?=\d)", " "),
    (r"(?<!\d)\.|\.(?!\d)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
    (r"(?<=\d)\.0\b", ""),
    (r"(?:gnu )?affero general public license", "agpl"),
    (r"(?:gnu )?(?:lesser|library) general public license", "lgpl"),
    (r"(?:gnu )?general public license", "gpl"),
    ("creative commons attribution", "cc by"),
    ("non ?commercial", "nc"),
    ("share ?alike", "sa"),
    ("no ?deriv(?:ative)?s", "nd"),
)

# Ordered from most to least restrictive.
CATEGORIES = ("proprietary", "restricted", "copyleft", "permissive", "public_domain")

# GNU licence versions, and Creative Commons licence categories and versions.
_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("2.0", "2.1", "3.0"),
    "GPL": ("1.0", "2.0", "3.0"),
}
_CC_CATEGORIES = {
    "CC-BY-NC-ND": "restricted",
    "CC-BY-NC-SA": "restricted",
    "CC-BY-NC": "restricted",
    "CC-BY-ND": "restricted",
    "CC-BY-SA": "copyleft",
    "CC-BY": "permissive",
}
_CC_VERSIONS = ("2.0", "2.5", "3.0", "4.0")

# Matches the grant phrase that precedes a licence name, such as "licensed under".
_LICENSED_UNDER_PATTERN = (
    "(?:(?<!not |never |longer )(?:licensed|released|distributed|published|available|provided"
    "|modify it|covered|governed|subject) (?:to you )?(?:under|by|to)|license(?: identifier)?)"
    "(?: \\S+){0,8}?"
)


def _version_pattern(version: str) -> str:
    return version.removesuffix(".0").replace(".", "\\.")


def _named_licenses() -> list[tuple[str, str, str]]:
    """Return (id, category, normalised name pattern) for licences granted in a single sentence."""
    licenses = [
        ("Apache-2.0", "permissive", "apache (?:software )?(?:license )?2"),
        ("MIT", "permissive", "mit(?= license| $| or | and )"),
        ("ISC", "permissive", "isc"),
        ("BSD-2-Clause", "permissive", "bsd 2 clause|2 clause bsd|simplified bsd"),
        ("BSD-3-Clause", "permissive", "bsd 3 clause|3 clause bsd|new bsd"),
        ("BSL-1.0", "permissive", "boost software license|bsl 1"),
        ("MPL-2.0", "copyleft", "(?:mozilla public license|mpl) 2"),
        ("EPL-1.0", "copyleft", "(?:eclipse public license|epl) 1"),
        ("EPL-2.0", "copyleft", "(?:eclipse public license|epl) 2"),
        ("GFDL", "copyleft", "free documentation license|gfdl"),
        ("CC0-1.0", "public_domain", "cc0|creative commons zero"),
        ("Unlicense", "public_domain", "unlicense"),
    ]
    publisher = "(?: as published by the free software foundation)?(?: either)?"
    for family, versions in _GNU_VERSIONS.items():
        name = family.lower()
        licenses += [
            (f"{family}-{v}", "copyleft", f"{name}{publisher} {_version_pattern(v)}")
            for v in versions
        ]
        licenses.append((family, "copyleft", f"{name}(?!(?: {name})?{publisher} \\d)"))
    for family, category in _CC_CATEGORIES.items():
        name = family.lower().replace("-", " ")
        licenses += [
            (f"{family}-{v}", category, f"{name} {_version_pattern(v)}")
            for v in _CC_VERSIONS
        ]
        licenses.append((family, category, f"{name}(?! nc | nd | sa | \\d)"))
    return licenses


_NAMED_LICENSES = _named_licenses()

# Maps each sentence id to the regex that detects it in a normalised sentence.
SENTENCE_PATTERNS = {
    "Copyright": "copyright (?:c )?\\d{4}",
    "AllRightsReserved": "all rights reserved",
    "PublicDomain": "(?:released|dedicated|placed|is) (?:in|into|to) the public domain",
    "UnlicenseGrant": "free and unencumbered software",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice shall be included",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    "OrLater": "or (?:at your option )?(?:any )?later",
    "NoWarranty": "as is (?:basis )?(?:and|without)|without any warranty",
} | {
    f"Under{license}": f"{_LICENSED_UNDER_PATTERN} (?:{pattern})"
    for license, _, pattern in _NAMED_LICENSES
}

# Each rule is (licence, category, consecutive sentence ids); "?" marks an optional sentence.
# Open-source headers may include "All rights reserved", so their rules consume that sentence.
_BSD = "AllRightsReserved? BsdGrant BsdSource BsdBinary"
RULES = (
    ("BSD-4-Clause", "permissive", f"{_BSD} BsdAdvertising BsdEndorsement"),
    ("BSD-3-Clause", "permissive", f"{_BSD} BsdEndorsement"),
    ("BSD-2-Clause", "permissive", _BSD),
    ("MIT", "permissive", "AllRightsReserved? MitGrant MitNotice"),
    ("MIT-0", "permissive", "AllRightsReserved? MitGrant NoWarranty"),
    ("ISC", "permissive", "AllRightsReserved? IscGrant NoWarranty"),
    ("Unlicense", "public_domain", "UnlicenseGrant PublicDomain"),
    *(
        (f"{family}-{version}-or-later", "copyleft", f"Under{family}-{version} OrLater")
        for family, versions in _GNU_VERSIONS.items()
        for version in versions
    ),
    *(
        (license, category, f"Under{license}")
        for license, category, _ in _NAMED_LICENSES
    ),
    ("Public-Domain", "public_domain", "PublicDomain"),
    ("All-Rights-Reserved", "proprietary", "AllRightsReserved"),
)
