"""Catalogue for the licence scanner: standard sentence patterns and the rules that combine them."""

from typing import NamedTuple

# Categories, from the most to the least restrictive.
CATEGORIES = (
    "noncommercial",
    "no_derivatives",
    "copyleft",
    "weak_copyleft",
    "unknown",
    "permissive",
    "public_domain",
    "reserved",
)


class LicenseRule(NamedTuple):
    """A rule that maps a sequence of sentence IDs to a licence, named by SPDX ID where it has one.

    ``sentences`` lists sentence IDs in order, separated by spaces. A trailing ``?`` makes an ID
    optional, and ``...`` matches the body of a licence, so that references to other licences in it
    are not treated as grants. A ``fallback`` rule is applied only if no earlier rule has matched.
    """

    license: str
    category: str
    sentences: str
    fallback: bool = False


# Regexes over lower-cased text for equivalent spellings, mapped to their canonical replacements.
EQUIVALENT_PHRASES = {
    r"licenc": "licens",
    r"\b(?:v|ver) ?(?=\d)": "version ",
    r"(?<=gpl)v(?=\d)": " version ",
    r"\b(?:released|distributed|published|provided|(?:made )?available) under\b": "licensed under",
    r"\bunder the terms (?:and conditions )?of\b": "under",
    r"\b(?:gnu )?affero general public license\b": "agpl",
    r"\b(?:gnu )?(?:lesser|library) general public license\b": "lgpl",
    r"\b(?:gnu )?general public license\b": "gpl",
    r"\b(?:gnu )?free documentation license\b": "gfdl",
    r"\bmozilla public license\b": "mpl",
    r"\bcreative commons attribution\b": "cc by",
    r"\bnon ?commercial\b": "nc",
    r"\bshare ?alike\b": "sa",
    r"\bno ?deriv(?:ative)?s\b": "nd",
}

_GNU_VERSIONS = {
    "AGPL": ("3.0",),
    "LGPL": ("3.0", "2.1", "2.0"),
    "GPL": ("3.0", "2.0", "1.0"),
}
_GNU_CATEGORIES = {"AGPL": "copyleft", "LGPL": "weak_copyleft", "GPL": "copyleft"}
_CC_VERSIONS = ("4.0", "3.0", "2.5", "2.0")
_CC_TERMS = {
    "BY-NC-ND": "noncommercial",
    "BY-NC-SA": "noncommercial",
    "BY-NC": "noncommercial",
    "BY-ND": "no_derivatives",
    "BY-SA": "copyleft",
    "BY": "permissive",
}

# Prefix of each ``License:`` field operand after it is split into its own sentence and normalised.
SPDX_FIELD = "spdx license identifier"

# Sentence IDs for a field operand and for a legal sentence that are not in this catalogue.
UNKNOWN_OPERAND = "UnknownOperand"
UNKNOWN = "Unknown"

# Matches wording that applies a licence, or an additional one, as opposed to only mentioning it.
_LICENSED_UNDER_PATTERN = (
    rf"(?:under|{SPDX_FIELD}|^license|(?:and|or)(?<=\bunder .{{1,200}}))"
    r" (?:either |both )?(?:the |an? )?(?:gnu )?"
)

# Matches the start of a licence name. A comma before it is treated as "and".
LICENSE_NAME_PREFIX_PATTERN = (
    r"(?:the )?(?:gnu|[al]?gpl|apache|bsd|cc|creative|isc|mit|mozilla|mpl)(?:\b|v?\d)"
)

# Matches a negation shortly before a grant. The grant's sentence ID is then prefixed with ``Not``.
_CONTRAST_WORDS = "but|except|however|instead|now|otherwise|than|unless"
NEGATION_PATTERN = (
    r"\b(?:(?:not(?! only| limited)|[a-z]{1,6}n t|cannot|never|no longer|formerly|previously)"
    rf"(?: (?!(?:{_CONTRAST_WORDS}|is|are)\b)\S+){{0,12}}"
    rf"|(?:neither|nor|no part|nothing)(?: (?!(?:{_CONTRAST_WORDS})\b)\S+){{0,12}}) $"
)

# Additional licences that are recognised by name only in a licence field: SPDX ID to category.
_SPDX_ID_CATEGORIES = {
    **dict.fromkeys(
        ("0BSD", "Artistic-2.0", "BSD-4-Clause", "MIT-0", "Zlib"), "permissive"
    ),
    **dict.fromkeys(("CDDL-1.0", "EPL-1.0", "MPL-1.1"), "weak_copyleft"),
    **dict.fromkeys(("EUPL-1.2", "SSPL-1.0"), "copyleft"),
    "Unlicense": "public_domain",
}

# Full licence texts: category, title, and a closing phrase that follows the last licence reference.
_DISCLAIMER = "hereby disclaims all copyright interest"
_HOW_TO = "how to apply and follow the gnu"
_EXAMPLES_CLOSING = "to permit their use in free software"
_FULL_TEXTS = {
    "AGPL-3.0": ("copyleft", "agpl version 3 19 november 2007", _HOW_TO),
    "GFDL-1.2": ("copyleft", r"gfdl version 1\.2 november 2002", _EXAMPLES_CLOSING),
    "GFDL-1.3": ("copyleft", r"gfdl version 1\.3 3 november 2008", _EXAMPLES_CLOSING),
    "GPL-1.0": ("copyleft", "gpl version 1 february 1989", _DISCLAIMER),
    "GPL-2.0": ("copyleft", "gpl version 2 june 1991", _DISCLAIMER),
    "GPL-3.0": ("copyleft", "gpl version 3 29 june 2007", _HOW_TO),
    "LGPL-2.0": ("weak_copyleft", "lgpl version 2 june 1991", _DISCLAIMER),
    "LGPL-2.1": ("weak_copyleft", r"lgpl version 2\.1 february 1999", _DISCLAIMER),
    "LGPL-3.0": (
        "weak_copyleft",
        "lgpl version 3 29 june 2007",
        "that version for the library",
    ),
    "MPL-1.1": (
        "weak_copyleft",
        r"mpl version 1\.1$",
        "your version of this file under either",
    ),
    "MPL-2.0": (
        "weak_copyleft",
        r"mpl version 2\.0$",
        "secondary licenses as defined by",
    ),
}
_CLOSING_SENTENCE_IDS = {
    closing: f"{name}Closing" for name, (*_, closing) in reversed(_FULL_TEXTS.items())
}


def _version_pattern(version: str) -> str:
    """Build a regex for a version number, with a trailing ``.0`` optional."""
    major, minor = version.split(".")
    digits = rf"{major}(?:\.0)?" if minor == "0" else rf"{major}\.{minor}"
    return rf"(?:version )?{digits}(?![.\d])"


# Distinctive phrases from standard licence texts and notices, as regexes over normalised
# sentences, keyed by sentence ID.
SENTENCE_PATTERNS = {
    "Copyright": r"copyright (?:c )?\d{4}",
    "AllRightsReserved": r"all rights reserved",
    "MitNamed": _LICENSED_UNDER_PATTERN
    + r"(?:mit|expat)(?: licenses?| and| or|$|(?<=identifier mit)(?! 0))",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"above copyright notice and this permission notice shall be included",
    "IscNamed": _LICENSED_UNDER_PATTERN
    + r"isc(?: licenses?| and| or|$|(?<=identifier isc))",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "AsIs": r"software is provided (?:by [a-z ]{1,80} )?as is",
    "NoLiability": r"in no event shall [a-z ]{1,80} be liable",
    "Bsd2Named": _LICENSED_UNDER_PATTERN
    + r"(?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Bsd3Named": _LICENSED_UNDER_PATTERN
    + r"(?:bsd 3 clause|3 clause bsd|(?:new|revised|modified) bsd)",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification",
    "BsdSource": r"redistributions of source code must retain",
    "BsdBinary": r"redistributions in binary form must reproduce",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "Apache2Named": _LICENSED_UNDER_PATTERN
    + r"apache (?:software )?(?:license )?"
    + _version_pattern("2.0"),
    "Apache2Title": r"^apache license version 2\.0 january 2004",
    "Mpl2Named": rf"(?:{_LICENSED_UNDER_PATTERN}|subject to the terms of the )mpl "
    + _version_pattern("2.0"),
    "Mpl1Named": r"(?:under|subject to) the mpl " + _version_pattern("1.1"),
    "GfdlNamed": _LICENSED_UNDER_PATTERN + "gfdl",
    "Epl2Named": _LICENSED_UNDER_PATTERN
    + r"(?:eclipse public license|epl) "
    + _version_pattern("2.0"),
    "BoostNamed": _LICENSED_UNDER_PATTERN + r"(?:boost software license|bsl 1\.0)",
    "Cc0Named": _LICENSED_UNDER_PATTERN + r"(?:creative commons )?(?:cc0|cc zero)",
    "Cc0Title": r"^cc0 1\.0 universal",
    "UnlicenseGrant": r"free and unencumbered software released into the public domain",
    "PublicDomain": r"(?:dedicated to|placed in|(?:work|file|software) is in) the public domain",
    **{
        f"{family}Named": _LICENSED_UNDER_PATTERN + family.lower()
        for family in _GNU_VERSIONS
    },
    **{
        f"Gnu{version}": r"(?<=gpl )(?:[a-z]+ ){0,10}?" + _version_pattern(version)
        for version in ("3.0", "2.1", "2.0", "1.0")
    },
    "OrLater": r"or (?:at your option )?(?:any later version|(?<=\d or )later)",
    **{
        f"CC-{terms}Named": _LICENSED_UNDER_PATTERN
        + f"cc {terms.lower().replace('-', ' ')}(?! (?:nc|nd|sa)\\b)"
        for terms in _CC_TERMS
    },
    **{
        f"Cc{version}": r"(?<=cc by )(?:(?:nc|nd|sa|license) ){0,3}"
        + _version_pattern(version)
        for version in _CC_VERSIONS
    },
    **{
        f"{name}Named": f"{SPDX_FIELD} {name.lower().replace('-', ' ')}"
        for name in _SPDX_ID_CATEGORIES
    },
    "Exception": rf"{SPDX_FIELD} with .{{0,40}}(?:exception|note)",
    **{
        f"{name}Title": f"^(?:the )?{title}"
        for name, (_, title, _) in _FULL_TEXTS.items()
    },
    **{sentence_id: closing for closing, sentence_id in _CLOSING_SENTENCE_IDS.items()},
}

# IDs of the sentences whose meaning is reversed by a preceding negation.
NEGATABLE_SENTENCE_IDS = [
    name
    for name in SENTENCE_PATTERNS
    if name.endswith("Named") or name == "PublicDomain"
]

_BSD_SENTENCE_IDS = "BsdGrant BsdSource BsdBinary"

# Rules are applied in this order and consume the sentences they match, so more specific rules come first.
RULES = (
    *(
        LicenseRule(name, category, f"{name}Title ... {_CLOSING_SENTENCE_IDS[closing]}")
        for name, (category, _, closing) in _FULL_TEXTS.items()
    ),
    *(
        LicenseRule(name, entry[0], f"{name}Title")
        for name, entry in _FULL_TEXTS.items()
    ),
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        f"{_BSD_SENTENCE_IDS} BsdAdvertising BsdEndorsement",
    ),
    LicenseRule("BSD-3-Clause", "permissive", f"{_BSD_SENTENCE_IDS} BsdEndorsement"),
    LicenseRule("BSD-2-Clause", "permissive", _BSD_SENTENCE_IDS),
    LicenseRule("BSD-3-Clause", "permissive", "Bsd3Named"),
    LicenseRule("BSD-2-Clause", "permissive", "Bsd2Named"),
    LicenseRule("MIT", "permissive", "MitGrant MitNotice AsIs? NoLiability?"),
    LicenseRule("MIT-0", "permissive", "MitGrant AsIs NoLiability?"),
    LicenseRule("MIT", "permissive", "MitNamed"),
    LicenseRule("ISC", "permissive", "IscGrant AsIs NoLiability?"),
    LicenseRule("ISC", "permissive", "IscNamed"),
    LicenseRule("Apache-2.0", "permissive", "Apache2Named"),
    LicenseRule("Apache-2.0", "permissive", "Apache2Title"),
    LicenseRule("BSL-1.0", "permissive", "BoostNamed"),
    LicenseRule("MPL-2.0", "weak_copyleft", "Mpl2Named"),
    LicenseRule("MPL-1.1", "weak_copyleft", "Mpl1Named"),
    LicenseRule("GFDL", "copyleft", "GfdlNamed"),
    LicenseRule("EPL-2.0", "weak_copyleft", "Epl2Named"),
    *(
        LicenseRule(
            f"{name}-{version}-{suffix}",
            category,
            f"{name}Named Gnu{version}{extra_ids}",
        )
        for name, category in _GNU_CATEGORIES.items()
        for version in _GNU_VERSIONS[name]
        for suffix, extra_ids in (("or-later", " OrLater"), ("only", ""))
    ),
    *(
        LicenseRule(name, category, f"{name}Named")
        for name, category in _GNU_CATEGORIES.items()
    ),
    *(
        LicenseRule(f"CC-{terms}-{version}", category, f"CC-{terms}Named Cc{version}")
        for terms, category in _CC_TERMS.items()
        for version in _CC_VERSIONS
    ),
    *(
        LicenseRule(f"CC-{terms}", category, f"CC-{terms}Named")
        for terms, category in _CC_TERMS.items()
    ),
    LicenseRule("CC0-1.0", "public_domain", "Cc0Named"),
    LicenseRule("CC0-1.0", "public_domain", "Cc0Title"),
    LicenseRule("Unlicense", "public_domain", "UnlicenseGrant"),
    LicenseRule("Public-Domain", "public_domain", "PublicDomain"),
    *(
        LicenseRule(name, category, f"{name}Named")
        for name, category in _SPDX_ID_CATEGORIES.items()
    ),
    LicenseRule("NOASSERTION", "unknown", UNKNOWN_OPERAND),
    LicenseRule("All-Rights-Reserved", "reserved", "AllRightsReserved", fallback=True),
)

# Prefilter: every sentence above contains one of these stems, so sentences without any are skipped.
LEGAL_STEMS = (
    "licen",
    "right",
    "permi",
    "redistribut",
    "software",
    "liable",
    "domain",
    "gpl",
    "bsd",
    "cc0",
    "under",
)

# A sentence that contains one of these words but matches no sentence pattern is reported as unknown.
LEGAL_TERMS = r"\b(?:licens\w*|copyright\w*|redistribut\w*|[al]?gpl)\b"
