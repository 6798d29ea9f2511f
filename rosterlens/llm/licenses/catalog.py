"""Licence sentence patterns and the rules that map sentence sequences to SPDX identifiers.

Patterns match normalised sentences: lowercased, with 'licence' replaced by 'license' and each run
of non-alphanumeric characters collapsed to one space, so 'Version 2.0' becomes 'version 2 0'.
A plus sign after a digit, as in 'GPLv3+', becomes 'or later'.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "weak_copyleft",
    "copyleft",
    "restricted",
    "reserved",
)

# Prefilter: every known sentence contains one of these keywords, so other text can be skipped.
KEYWORD_PATTERN = (
    r"(?i)(?=[lcrdpwgae])(?:licen[cs]|copyright|rights|rechte|droits|reservados|permission"
    r"|redistribut|warrant|public\W+domain|creative\W*commons|cc\W?(?:by|0)|gpl|advertising"
    r"|endorse)"
)

# Matches a negated grant up to a contrast word such as 'but', which may introduce the actual grant.
NEGATION_PATTERN = (
    r"\b(?:not|never|no longer|[a-z]+n t) (?:be |been )?"
    r"(?:licensed|released|available|distributed|placed|dedicated) "
    r"(?:under|(?:in|into|to) the public domain)\b(?:(?! (?:but|instead|rather|now)\b).)*+"
)


class Rule(NamedTuple):
    """A licence and the sequence of sentence IDs that identifies it."""

    spdx: str
    category: str
    sequence: str


_GNU_NAMES = {
    "AGPL": ("affero general public license", ["3.0"], "copyleft"),
    "LGPL": (
        "(?:lesser|library) general public license",
        ["3.0", "2.1", "2.0"],
        "weak_copyleft",
    ),
    "GPL": (
        "(?<!affero |lesser |library )general public license",
        ["3.0", "2.0"],
        "copyleft",
    ),
}
_CC_TERMS = {"NC": "non ?commercial", "ND": "no ?deriv\\w*", "SA": "share ?alike"}
_CC_VARIANTS = {
    "BY-NC-ND": "restricted",
    "BY-NC-SA": "restricted",
    "BY-NC": "restricted",
    "BY-ND": "restricted",
    "BY-SA": "copyleft",
    "BY": "permissive",
}
# Matches an SPDX tag up to the start of any licence in its AND/OR expression.
_SPDX_TAG_PATTERN = "license identifier (?:(?:[a-z0-9]+ ){1,20}(?:and|or) )?"


def _version_pattern(version: str) -> str:
    major, minor = version.split(".")
    return f"(?:v ?|version )?{major}" + (
        f" {minor}" if minor != "0" else "(?: 0|(?! [0-9]))"
    )


def _gnu_notices(short: str) -> dict[str, tuple[str, str]]:
    full_name, versions, category = _GNU_NAMES[short]
    name_pattern = f"(?:{full_name}|{short.lower()})"
    notices = {}
    for version in versions:
        versioned_pattern = (
            f"(?:{name_pattern}(?: [a-z]+){{0,10}} ?{_version_pattern(version)}"
        )
        versioned_pattern += f"|{_version_pattern(version)} of the gnu {name_pattern})"
        or_later_pattern = f"{versioned_pattern}(?: [a-z]+){{0,3}} or (?:at your option )?(?:any )?(?:later|newer)"
        notices[f"{short}-{version}-or-later"] = (category, or_later_pattern)
        notices[f"{short}-{version}-only"] = (category, versioned_pattern)
    return notices | {
        f"LicenseRef-{short}": (category, f"under (?:[a-z]+ ){{0,5}}{name_pattern}")
    }


def _creative_commons_notices() -> dict[str, tuple[str, str]]:
    notices = {}
    for variant, category in _CC_VARIANTS.items():
        terms = "".join(
            f" (?:{term.lower()}|{_CC_TERMS[term]})" for term in variant.split("-")[1:]
        )
        name_pattern = (
            f"(?:cc|creative ?commons(?: org licenses)?) ?(?:by|attribution){terms}"
        )
        for version in ("4.0", "3.0", "2.5", "2.0"):
            versioned_pattern = (
                f"{name_pattern} (?:license )?{_version_pattern(version)}"
            )
            notices[f"CC-{variant}-{version}"] = (category, versioned_pattern)
        notices[f"LicenseRef-CC-{variant}"] = (category, name_pattern)
    return notices


# Patterns that name a licence explicitly, grouped by family. Only a family's first match is used.
_NOTICES: list[dict[str, tuple[str, str]]] = [
    *map(_gnu_notices, _GNU_NAMES),
    _creative_commons_notices(),
    {
        "Apache-2.0": (
            "permissive",
            f"apache (?:software )?(?:license )?{_version_pattern('2.0')}",
        ),
        "LicenseRef-Apache": ("permissive", "under the apache (?:software )?license"),
    },
    {
        "MIT-0": (
            "permissive",
            "mit 0 license|(?:identifier|under) mit 0|mit no attribution",
        ),
        "MIT": (
            "permissive",
            f"mit licensed?|(?:licensed?|under(?: the)?|or) mit|{_SPDX_TAG_PATTERN}mit",
        ),
    },
    {"Zlib": ("permissive", f"zlib licensed?|{_SPDX_TAG_PATTERN}zlib")},
    {"ISC": ("permissive", "isc licensed?|license (?:identifier )?isc")},
    {
        "BSD-3-Clause": ("permissive", "bsd 3 clause|(?:3 clause|new|modified) bsd"),
        "BSD-2-Clause": ("permissive", "bsd 2 clause|(?:2 clause|simplified) bsd"),
        "LicenseRef-BSD": ("permissive", "bsd (?:style )?licensed?"),
    },
    {"BSL-1.0": ("permissive", "boost software license|bsl 1 0")},
    {
        f"{short}-{version}": (
            "weak_copyleft",
            f"(?:{full_name}|{short.lower()}) {_version_pattern(version)}",
        )
        for short, full_name, versions in [
            ("MPL", "mozilla public license", ["2.0", "1.1"]),
            ("EPL", "eclipse public license", ["2.0", "1.0"]),
        ]
        for version in versions
    },
    {
        "CC0-1.0": ("public_domain", "cc0|creative commons zero"),
        "Unlicense": (
            "public_domain",
            "unlicense|unencumbered software released into the public",
        ),
        "LicenseRef-Public-Domain": (
            "public_domain",
            "(?:released into|dedicated to|placed in(?:to)?|work is in) the public domain",
        ),
    },
]

# Patterns for the individual clauses of licence texts.
_CLAUSES = {
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": "the above copyright notice and this permission notice (?:.* )?shall be included",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any",
    "ZlibGrant": "permission is granted to anyone to use this software for any purpose including",
    "BsdGrant": "redistribution and use in source and binary forms with or without modification",
    "BsdSource": "redistributions of source code must retain the above copyright notice",
    "BsdBinary": "redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": "all advertising materials mentioning features or use of this software",
    "BsdEndorsement": "be used to endorse or promote products derived from this software",
    "Reserved": "all rights reserved|alle rechte vorbehalten|tous droits réservés"
    "|todos los derechos reservados",
    "NoWarranty": "as is (?:.* )?warrant(?:y|ies)|without any warranty",
    "Copyright": "copyright (?:c )?[0-9]{4}",
}

# Groups of patterns keyed by sentence ID. A sentence is assigned the first match in each group.
SENTENCES: list[dict[str, str]] = [
    *(
        {f"Names:{spdx}": pattern for spdx, (_, pattern) in family.items()}
        for family in _NOTICES
    ),
    *({name: pattern} for name, pattern in _CLAUSES.items()),
]

_BSD = "BsdGrant BsdSource BsdBinary"

# Rules consume the sentences they match, so longer sequences must precede those they contain.
RULES: list[Rule] = [
    Rule("BSD-4-Clause", "permissive", f"{_BSD} BsdAdvertising BsdEndorsement"),
    Rule("BSD-3-Clause", "permissive", f"{_BSD} BsdEndorsement"),
    Rule("BSD-2-Clause", "permissive", _BSD),
    Rule("MIT", "permissive", "MitGrant MitNotice"),
    Rule("MIT-0", "permissive", "MitGrant NoWarranty"),
    Rule("ISC", "permissive", "IscGrant"),
    Rule("Zlib", "permissive", "ZlibGrant"),
    *(
        Rule(spdx, category, f"Names:{spdx}")
        for family in _NOTICES
        for spdx, (category, _) in family.items()
    ),
    Rule("LicenseRef-All-Rights-Reserved", "reserved", "Reserved"),
]
