"""Sentence patterns for licence notices, and rules that map sequences of matched patterns to licences.

Patterns are Java regular expressions applied to a normalised sentence: lowercase words and version numbers separated by
single spaces, with "licence" spelt "license". A pattern has at most one capturing group, for the licence version.
"""

from typing import NamedTuple

# Ordered from least to most restrictive.
CATEGORIES = (
    "public_domain",
    "permissive",
    "copyleft",
    "no_derivatives",
    "non_commercial",
    "proprietary",
)

# Sentences containing none of these terms are unrelated to licensing and are excluded from the identifier sequence.
LEGAL_TERMS = (
    "licen",
    "copyright",
    "rights reserved",
    "permission",
    "redistribut",
    "warrant",
    "liab",
    "public domain",
    "creative commons",
    "this software",
    "original software",
    "source distribution",
    "released under",
    "distributed under",
    "published under",
    "available under",
)

_LICENSED_UNDER_PATTERN = (
    r"(?:(?<!not |never |no longer )(?:licensed|released|distributed|published|available)(?: to you)? under"
    r"|modify it under|spdx license identifier|^license)(?: the terms of)?(?: the| an?)?"
)
_VERSION_PATTERN = r"(?: either)?(?: version| ?v)? ?(\d(?:\.\d)?)"
_GNU_VERSION_PATTERN = rf"(?: license)?(?: as published by the free software foundation)?{_VERSION_PATTERN}"
_CC_TERM_PATTERNS = {
    "NC": "(?:nc|non ?commercial)",
    "SA": "(?:sa|share ?alike)",
    "ND": "(?:nd|no ?deriv(?:ative)?s)",
}

# Category of each Creative Commons licence, keyed by its conditions other than attribution.
_CC_CATEGORIES = {
    ("NC", "SA"): "non_commercial",
    ("NC", "ND"): "non_commercial",
    ("NC",): "non_commercial",
    ("ND",): "no_derivatives",
    ("SA",): "copyleft",
    (): "permissive",
}

# Maps each identifier to its pattern. Order matters: text consumed by an earlier pattern cannot match a later one.
SENTENCE_PATTERNS = {
    "MIT_GRANT": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "MIT_KEEP_NOTICE": "the above copyright notice and this permission notice .{0,40}shall be included in all copies",
    "MIT_AS_IS": "the software is provided as is without warranty of any kind",
    "MIT_NO_LIABILITY": "in no event shall the authors (?:or copyright holders )?be liable for any claim",
    "BSD_GRANT": "redistribution and use in source and binary forms with or without modification are permitted",
    "BSD_SOURCE": "redistributions of source code must retain the (?:above )?copyright notice",
    "BSD_BINARY": "redistributions in binary form must reproduce the (?:above )?copyright notice",
    "BSD_ADVERTISING": "all advertising materials mentioning features or use of this software must display",
    "BSD_NO_ENDORSEMENT": "be used to endorse or promote products derived from this software",
    "BSD_AS_IS": "this software is provided by .{1,120} as is and any express(?:ed)? or implied warranties",
    "BSD_NO_LIABILITY": "in no event shall .{1,120} be liable for any (?:special )?direct indirect",
    "ISC_GRANT": "permission to use copy modify and (?:or )?distribute this software for any purpose with or without",
    "ISC_KEEP_NOTICE": "provided that the above copyright notice and this permission notice appear in all copies",
    "ISC_AS_IS": "the software is provided as is and .{1,60} disclaims? all warranties",
    "ZLIB_AS_IS": "this software is provided as is without any express or implied warranty",
    "ZLIB_NO_LIABILITY": "in no event will the authors be held liable for any damages",
    "ZLIB_GRANT": "permission is granted to anyone to use this software for any purpose including commercial",
    "ZLIB_ORIGIN": "the origin of this software must not be misrepresented",
    "UNLICENSE_GRANT": "this is free and unencumbered software released into the public domain",
    "APACHE": rf"{_LICENSED_UNDER_PATTERN} apache(?: software)?(?: license)?{_VERSION_PATTERN}",
    "APACHE_COMPLIANCE": "you may not use this file except in compliance with the license",
    "APACHE_COPY": "you may obtain a copy of the license at",
    "APACHE_AS_IS": "software distributed under the license is distributed on an as is basis",
    "AGPL": rf"{_LICENSED_UNDER_PATTERN} (?:gnu )?(?:affero general public|agpl){_GNU_VERSION_PATTERN}",
    "LGPL": rf"{_LICENSED_UNDER_PATTERN} (?:gnu )?(?:(?:lesser|library) general public|lgpl){_GNU_VERSION_PATTERN}",
    "GPL": rf"{_LICENSED_UNDER_PATTERN} (?:gnu )?(?:general public|gpl){_GNU_VERSION_PATTERN}",
    "GPL_ANY_VERSION": rf"{_LICENSED_UNDER_PATTERN} (?:gnu )?(?:general public license|gpl)",
    "OR_LATER": "(?<=> )(?:of the license )?or (?:at your option )?(?:any )?later",
    "GNU_AS_IS": "is distributed in the hope that it will be useful but without any warranty",
    "GNU_COPY": "you should have received a copy of the gnu",
    "MPL": rf"(?:{_LICENSED_UNDER_PATTERN}|subject to the terms of the) (?:mozilla public license|mpl){_VERSION_PATTERN}",
    "EPL": rf"{_LICENSED_UNDER_PATTERN} (?:eclipse public license|epl){_VERSION_PATTERN}",
    "MIT": rf"{_LICENSED_UNDER_PATTERN} (?:mit|expat)(?! 0)",
    "BSD_3": rf"{_LICENSED_UNDER_PATTERN} (?:bsd 3 clause|3 clause bsd|new bsd|modified bsd)",
    "BSD_2": rf"{_LICENSED_UNDER_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "ISC": rf"{_LICENSED_UNDER_PATTERN} isc",
    "CC0": rf"{_LICENSED_UNDER_PATTERN} (?:creative commons )?(?:cc0|zero)",
    **{
        "_".join(["CC_BY", *terms]): " ".join(
            [
                rf"{_LICENSED_UNDER_PATTERN} (?:cc|creative commons) (?:by|attribution)",
                *map(_CC_TERM_PATTERNS.get, terms),
            ]
        )
        + rf"(?: license)?{_VERSION_PATTERN}"
        for terms in _CC_CATEGORIES
    },
    "PUBLIC_DOMAIN": "(?<!not )(?:is in|are in|released into|placed in|dedicated to) the public domain",
    "SEE_LICENSE": "see the .{0,40}license for (?:more details|the specific language)",
    "COPYRIGHT": r"copyright (?:c )?\d{4}",
    "RIGHTS_RESERVED": "all rights reserved",
}


class LicenceRule(NamedTuple):
    """A rule that maps a sequence of consecutive identifiers to a licence.

    ``sequence`` is space-separated. ``NAME?`` is optional, and ``NAME=`` captures the version substituted for ``{}``.
    """

    licence: str
    category: str
    sequence: str


# Rules are applied in order, and each consumes the identifiers it matches. Licence names are SPDX identifiers.
LICENCE_RULES = (
    LicenceRule(
        "BSD-4-Clause",
        "permissive",
        "RIGHTS_RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY BSD_ADVERTISING",
    ),
    LicenceRule(
        "BSD-3-Clause",
        "permissive",
        "RIGHTS_RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY BSD_NO_ENDORSEMENT BSD_AS_IS",
    ),
    LicenceRule(
        "BSD-2-Clause",
        "permissive",
        "RIGHTS_RESERVED? BSD_GRANT BSD_SOURCE BSD_BINARY BSD_AS_IS",
    ),
    LicenceRule("MIT", "permissive", "RIGHTS_RESERVED? MIT_GRANT MIT_KEEP_NOTICE"),
    LicenceRule("MIT-0", "permissive", "MIT_GRANT MIT_AS_IS"),
    LicenceRule("ISC", "permissive", "ISC_GRANT ISC_KEEP_NOTICE"),
    LicenceRule("0BSD", "permissive", "ISC_GRANT ISC_AS_IS"),
    LicenceRule(
        "Zlib", "permissive", "ZLIB_AS_IS ZLIB_NO_LIABILITY ZLIB_GRANT ZLIB_ORIGIN"
    ),
    LicenceRule("Unlicense", "public_domain", "UNLICENSE_GRANT"),
    LicenceRule(
        "Apache-{}", "permissive", "RIGHTS_RESERVED? APACHE= APACHE_COMPLIANCE"
    ),
    LicenceRule("Apache-{}", "permissive", "APACHE="),
    *(
        LicenceRule(f"{name}-{{}}-or-later", "copyleft", f"{name}= OR_LATER")
        for name in ("AGPL", "LGPL", "GPL")
    ),
    *(
        LicenceRule(f"{name}-{{}}-only", "copyleft", f"{name}=")
        for name in ("AGPL", "LGPL", "GPL")
    ),
    LicenceRule("GPL-1.0-or-later", "copyleft", "GPL_ANY_VERSION"),
    LicenceRule("MPL-{}", "copyleft", "MPL="),
    LicenceRule("EPL-{}", "copyleft", "EPL="),
    LicenceRule("MIT", "permissive", "MIT"),
    LicenceRule("BSD-3-Clause", "permissive", "BSD_3"),
    LicenceRule("BSD-2-Clause", "permissive", "BSD_2"),
    LicenceRule("ISC", "permissive", "ISC"),
    LicenceRule("CC0-1.0", "public_domain", "CC0"),
    *(
        LicenceRule(
            "-".join(["CC-BY", *terms, "{}"]),
            category,
            "_".join(["CC_BY", *terms]) + "=",
        )
        for terms, category in _CC_CATEGORIES.items()
    ),
    LicenceRule("LicenseRef-Public-Domain", "public_domain", "PUBLIC_DOMAIN"),
    LicenceRule("LicenseRef-All-Rights-Reserved", "proprietary", "RIGHTS_RESERVED"),
)
