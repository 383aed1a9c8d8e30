"""Sentence patterns and matching rules for well-known licence notices."""

from typing import NamedTuple

PUBLIC_DOMAIN = "public_domain"
PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"

# Ordered from least to most restrictive.
CATEGORIES = (PUBLIC_DOMAIN, PERMISSIVE, COPYLEFT, RESTRICTED)

# Case-insensitive pre-filter: every known sentence contains one of these substrings, and sentences
# without any are skipped.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "distribut",
    "provided",
    "endorse",
    "advertising",
    "domain",
    "under",
    "commons",
    "cc",
    "misrepresented",
)

# (pattern, replacement) pairs that normalise equivalent spellings in lowercase text.
SYNONYMS = (
    (r"\blicenc", "licens"),
    (r"\bgnu (?:lesser|library) general public license\b", "lgpl"),
    (r"\bgnu affero general public license\b", "agpl"),
    (r"\bgnu general public license\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bcreative commons attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r"(?:(?<=gpl)| )(?:version |v ?)(?=\d)", " "),
)

_LICENSED_UNDER_PATTERN = (
    r"(?:(?<!not )(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"(?: the terms of)?|spdx license identifier)(?: the| an| a)?(?: gnu)?"
)
_VERSION_PREFIX_PATTERN = (
    r"(?:as published by the free software foundation )?(?:either )?"
)

# Regexes over normalised text, keyed by sentence id. The wording is taken from the licence
# texts.
SENTENCE_PATTERNS = {
    "AllRightsReserved": r"all rights reserved",
    "MitName": rf"{_LICENSED_UNDER_PATTERN} (?:mit|expat)",
    "MitGrant": r"permission is hereby granted free of charge to any person obtaining a copy",
    "MitNotice": r"the above copyright notice and this permission notice shall be included",
    "AsIs": r"software is provided (?:by (?:\w+ ){1,12}?)?as is",
    "IscName": rf"{_LICENSED_UNDER_PATTERN} isc",
    "IscGrant": r"permission to use copy modify and (?:or )?distribute this software for any",
    "Bsd2Name": rf"{_LICENSED_UNDER_PATTERN} (?:bsd 2 clause|2 clause bsd|simplified bsd)",
    "Bsd3Name": rf"{_LICENSED_UNDER_PATTERN} (?:bsd 3 clause|3 clause bsd|new bsd)",
    "BsdGrant": r"redistribution and use in source and binary forms with or without modification",
    "BsdSource": r"redistributions of source code must retain the above copyright notice",
    "BsdBinary": r"redistributions in binary form must reproduce the above copyright notice",
    "BsdAdvertising": r"all advertising materials mentioning features or use of this software",
    "BsdEndorsement": r"be used to endorse or promote products derived from this software",
    "ZlibGrant": r"permission is granted to anyone to use this software for any purpose",
    "ZlibOrigin": r"the origin of this software must not be misrepresented",
    "Apache2Name": rf"{_LICENSED_UNDER_PATTERN} apache (?:software )?(?:license )?2",
    "Gpl2Name": rf"{_LICENSED_UNDER_PATTERN} gpl {_VERSION_PREFIX_PATTERN}2",
    "Gpl3Name": rf"{_LICENSED_UNDER_PATTERN} gpl {_VERSION_PREFIX_PATTERN}3",
    "Lgpl21Name": rf"{_LICENSED_UNDER_PATTERN} lgpl {_VERSION_PREFIX_PATTERN}2 1",
    "Lgpl3Name": rf"{_LICENSED_UNDER_PATTERN} lgpl {_VERSION_PREFIX_PATTERN}3",
    "Agpl3Name": rf"{_LICENSED_UNDER_PATTERN} agpl {_VERSION_PREFIX_PATTERN}3",
    "OrLater": r"\d (?:of the license )?or (?:at your option )?(?:any )?later",
    "Mpl2Name": rf"(?:{_LICENSED_UNDER_PATTERN}|subject to the terms of the) mpl 2",
    "Epl2Name": rf"{_LICENSED_UNDER_PATTERN} epl 2",
    "CcBy": rf"{_LICENSED_UNDER_PATTERN} cc by(?! nc| sa| nd)",
    "CcBySa": rf"{_LICENSED_UNDER_PATTERN} cc by sa",
    "CcByNd": rf"{_LICENSED_UNDER_PATTERN} cc by nd",
    "CcByNc": rf"{_LICENSED_UNDER_PATTERN} cc by nc(?! sa| nd)",
    "CcByNcSa": rf"{_LICENSED_UNDER_PATTERN} cc by nc sa",
    "CcByNcNd": rf"{_LICENSED_UNDER_PATTERN} cc by nc nd",
    "CcVersion4": r"cc by (?:nc |sa |nd ){0,2}4 0",
    "Cc0Name": rf"{_LICENSED_UNDER_PATTERN} (?:cc0|creative commons zero)",
    "Unencumbered": r"free and unencumbered software released into the public domain",
}


class LicenseRule(NamedTuple):
    """A licence and the ordered sentence ids that identify it. ``?`` marks an id as optional."""

    license: str
    category: str
    sentences: str


# Rules are applied in order and consume the sentences they match. A longer notice must therefore
# precede any notice it contains, and "all rights reserved" only counts if no grant follows it.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        PERMISSIVE,
        "AllRightsReserved? BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement AsIs?",
    ),
    LicenseRule(
        "BSD-3-Clause",
        PERMISSIVE,
        "AllRightsReserved? BsdGrant BsdSource BsdBinary BsdEndorsement AsIs?",
    ),
    LicenseRule(
        "BSD-2-Clause",
        PERMISSIVE,
        "AllRightsReserved? BsdGrant BsdSource BsdBinary AsIs?",
    ),
    LicenseRule("BSD-3-Clause", PERMISSIVE, "AllRightsReserved? Bsd3Name"),
    LicenseRule("BSD-2-Clause", PERMISSIVE, "AllRightsReserved? Bsd2Name"),
    LicenseRule("MIT", PERMISSIVE, "AllRightsReserved? MitGrant MitNotice AsIs?"),
    LicenseRule("MIT", PERMISSIVE, "AllRightsReserved? MitName"),
    LicenseRule("ISC", PERMISSIVE, "AllRightsReserved? IscGrant AsIs"),
    LicenseRule("ISC", PERMISSIVE, "AllRightsReserved? IscName"),
    LicenseRule("Zlib", PERMISSIVE, "AsIs ZlibGrant ZlibOrigin"),
    LicenseRule("Apache-2.0", PERMISSIVE, "AllRightsReserved? Apache2Name"),
    LicenseRule("AGPL-3.0-or-later", COPYLEFT, "Agpl3Name OrLater"),
    LicenseRule("AGPL-3.0-only", COPYLEFT, "Agpl3Name"),
    LicenseRule("GPL-3.0-or-later", COPYLEFT, "Gpl3Name OrLater"),
    LicenseRule("GPL-3.0-only", COPYLEFT, "Gpl3Name"),
    LicenseRule("GPL-2.0-or-later", COPYLEFT, "Gpl2Name OrLater"),
    LicenseRule("GPL-2.0-only", COPYLEFT, "Gpl2Name"),
    LicenseRule("LGPL-3.0-or-later", COPYLEFT, "Lgpl3Name OrLater"),
    LicenseRule("LGPL-3.0-only", COPYLEFT, "Lgpl3Name"),
    LicenseRule("LGPL-2.1-or-later", COPYLEFT, "Lgpl21Name OrLater"),
    LicenseRule("LGPL-2.1-only", COPYLEFT, "Lgpl21Name"),
    LicenseRule("MPL-2.0", COPYLEFT, "Mpl2Name"),
    LicenseRule("EPL-2.0", COPYLEFT, "Epl2Name"),
    LicenseRule("CC-BY-NC-ND-4.0", RESTRICTED, "CcByNcNd CcVersion4"),
    LicenseRule("CC-BY-NC-SA-4.0", RESTRICTED, "CcByNcSa CcVersion4"),
    LicenseRule("CC-BY-NC-4.0", RESTRICTED, "CcByNc CcVersion4"),
    LicenseRule("CC-BY-ND-4.0", RESTRICTED, "CcByNd CcVersion4"),
    LicenseRule("CC-BY-SA-4.0", COPYLEFT, "CcBySa CcVersion4"),
    LicenseRule("CC-BY-4.0", PERMISSIVE, "CcBy CcVersion4"),
    LicenseRule("CC-BY-NC-ND", RESTRICTED, "CcByNcNd"),
    LicenseRule("CC-BY-NC-SA", RESTRICTED, "CcByNcSa"),
    LicenseRule("CC-BY-NC", RESTRICTED, "CcByNc"),
    LicenseRule("CC-BY-ND", RESTRICTED, "CcByNd"),
    LicenseRule("CC-BY-SA", COPYLEFT, "CcBySa"),
    LicenseRule("CC-BY", PERMISSIVE, "CcBy"),
    LicenseRule("CC0-1.0", PUBLIC_DOMAIN, "Cc0Name"),
    LicenseRule("Unlicense", PUBLIC_DOMAIN, "Unencumbered AsIs?"),
    LicenseRule("All-Rights-Reserved", RESTRICTED, "AllRightsReserved"),
)
