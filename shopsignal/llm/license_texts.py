"""Reference data for the license scanner: key phrases from public license texts and rules for their order."""

# A sentence containing one of these keywords is counted as unknown legal text if no pattern matches it.
LEGAL_WORDS = (
    "licen",
    "copyright",
    "rights",
    "permission",
    "redistribut",
    "warrant",
    "domain",
    "commons",
    "released",
    "gpl",
    "cc by",
    "cc-by",
    "cc0",
)

# (pattern, replacement) pairs that normalize equivalent spellings. Applied in order.
WORD_NORMALIZATIONS = (
    (r"licenc", "licens"),
    (r"\b(?:v|ver|version) (?=[0-9])", ""),
    (r"gplv\b", "gpl"),
    (
        r"\b(?:is|are)(?! not | never | no )((?: [a-z0-9.]+){1,5}) licensed\b(?! under)",
        "licensed under$1",
    ),
    (r"\bfree documentation license\b", "gfdl"),
    (r"\b(?:lesser|library) general public license\b", "lgpl"),
    (r"\baffero general public license\b", "agpl"),
    (r"\bgeneral public license\b", "gpl"),
    (r"\bmozilla public license\b", "mpl"),
    (r"\beclipse public license\b", "epl"),
    (r"\bcreative commons\b", "cc"),
    (r"\bcc attribution\b", "cc by"),
    (r"\bnon ?commercial\b", "nc"),
    (r"\bshare ?alike\b", "sa"),
    (r"\bno ?deriv(?:ative)?s\b", "nd"),
    (r" as published by the free software foundation(?: either)?", ""),
    (r"\b([al]?gpl|apache|mpl|epl)(?: license)? ([0-9])(?![0-9.])", "$1 $2.0"),
    (r"\b([al]?gpl|apache|mpl|epl) license\b", "$1"),
)

# Matches a license grant phrase such as "licensed under", unless it is negated.
_LICENSED_UNDER_PATTERN = (
    r"\b(?<!not )(?<!never )(?<!no longer )"
    r"(?:(?:licensed|released|distributed|available|published|provided|modify it) under"
    r"|subject to|governed by|covered by|^license)"
    r"(?: either(?: of)?)?(?: the terms(?: and conditions)? of)?(?: the| an?)?(?: gnu)?"
)
_VERSION_PATTERN = r"([0-9]\.[0-9])"
_GNU_LICENSES = ("AGPL", "LGPL", "GPL", "GFDL")
_VERSIONED_LICENSES = (
    *_GNU_LICENSES,
    "Apache",
    "MPL",
    "EPL",
    "CC-BY-NC-SA",
    "CC-BY-NC-ND",
    "CC-BY-NC",
    "CC-BY-SA",
    "CC-BY-ND",
    "CC-BY",
)
_UNVERSIONED_LICENSES = (
    "MIT",
    "ISC",
    "BSD-2-Clause",
    "BSD-3-Clause",
    "BSD",
    "Zlib",
    "Unlicense",
)
_LICENSE_NAME_PATTERN = "|".join(
    name.lower().replace("-", " ")
    for name in (*_VERSIONED_LICENSES, *_UNVERSIONED_LICENSES)
)

# In a sentence matching ``GRANT_PATTERN``, each ``ALTERNATIVE_PATTERN`` match precedes another license name.
GRANT_PATTERN = _LICENSED_UNDER_PATTERN
ALTERNATIVE_PATTERN = rf" (?:or|and)(?: at your option)?(?: under)?(?=(?: the| an?)?(?: gnu)? (?:{_LICENSE_NAME_PATTERN})\b)"


def _notice_pattern(name: str) -> str:
    return rf"{_LICENSED_UNDER_PATTERN} {name.lower().replace('-', ' ')}\b"


# (identifier, pattern) pairs matched against normalized sentences. The first match wins, and `$1` in an
# identifier is replaced with the pattern's capture group.
SENTENCE_PATTERNS = (
    (
        "MitGrant",
        r"permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "MitCondition",
        r"above copyright notice and this permission notice (?:\w+ ){0,4}shall be included in all copies",
    ),
    (
        "BoostGrant",
        r"permission is hereby granted free of charge to any person or organization obtaining a copy",
    ),
    ("BoostCondition", r"copyright notices in the software and this entire statement"),
    (
        "IscGrant",
        r"for any purpose with or without fee is hereby granted provided that the above copyright notice",
    ),
    (
        "FreeGrant",
        r"distribute this software for any purpose with or without fee is hereby granted$",
    ),
    (
        "BsdGrant",
        r"redistribution and use in source and binary forms with or without modification are permitted",
    ),
    (
        "BsdSource",
        r"redistributions of source code must retain the (?:above )?copyright notice",
    ),
    (
        "BsdBinary",
        r"redistributions in binary form must reproduce the (?:above )?copyright notice",
    ),
    (
        "BsdAdvertising",
        r"all advertising materials mentioning features or use of this software must display",
    ),
    (
        "BsdEndorsement",
        r"be used to endorse or promote products derived from this software",
    ),
    (
        "ZlibGrant",
        r"permission is granted to anyone to use this software for any purpose including commercial",
    ),
    ("ZlibOrigin", r"the origin of this software must not be misrepresented"),
    (
        "Unencumbered",
        r"this is free and unencumbered software released into the public domain",
    ),
    (
        "AnyoneIsFree",
        r"anyone is free to copy modify publish use compile sell or distribute this software",
    ),
    *(
        (
            f"Title:{name}-$1-only",
            rf"\bgnu {name.lower()} {_VERSION_PATTERN} (?:[0-9]+ )?[a-z]+ [0-9]{{4}}\b",
        )
        for name in _GNU_LICENSES
    ),
    ("Title:Apache-$1", rf"^apache {_VERSION_PATTERN} [a-z]+ [0-9]{{4}}\b"),
    *(
        (f"Title:{name}-$1", rf"^{name.lower()} {_VERSION_PATTERN}$")
        for name in ("MPL", "EPL")
    ),
    ("Title:Artistic-1.0-Perl", r"^the artistic license$"),
    ("Title:CC0-1.0", r"\bcc 0 1\.0 universal$"),
    (
        "Opening",
        r"everyone is permitted to copy and distribute verbatim copies of this license document",
    ),
    ("Opening", r"terms and conditions for use reproduction and distribution"),
    ("Opening", r"contributor means each (?:individual or legal )?entity that creates"),
    ("Opening", r"the accompanying program is provided under the terms of this epl"),
    (
        "Opening",
        r"the intent of this document is to state the conditions under which a package may be copied",
    ),
    (
        "Opening",
        r"the laws of most jurisdictions throughout the world automatically confer",
    ),
    ("Closing", r"use the gnu lgpl instead of this license"),
    ("Closing", r"how to apply and follow the gnu agpl"),
    ("Closing", r"ty coon president of vice|moe ghoul president of vice"),
    (
        "Closing",
        r"permanent authorization for you to choose that version for the library",
    ),
    ("Closing", r"such as the gnu gpl to permit their use in free software"),
    *(
        (
            f"Notice:{name}-$1-or-later",
            rf"{_notice_pattern(name)} {_VERSION_PATTERN}(?: of the license)? or (?:\w+ ){{0,4}}later",
        )
        for name in _GNU_LICENSES
    ),
    *(
        (f"Notice:{name}-$1", rf"{_notice_pattern(name)} {_VERSION_PATTERN}")
        for name in _VERSIONED_LICENSES
    ),
    *(
        (
            f"Notice:{name}-$1",
            rf"{_LICENSED_UNDER_PATTERN} {_VERSION_PATTERN} of the (?:gnu )?{name.lower()}\b",
        )
        for name in _GNU_LICENSES
    ),
    *(
        (f"Notice:{name}", _notice_pattern(name))
        for name in (*_VERSIONED_LICENSES, *_UNVERSIONED_LICENSES)
    ),
    ("Notice:BSD-$1-Clause", rf"{_LICENSED_UNDER_PATTERN} ([234]) clause bsd\b"),
    ("Notice:CC0-1.0", rf"{_LICENSED_UNDER_PATTERN} cc (?:0|zero)\b"),
    (
        "Dedication",
        r"\b(?<!not )(?:is|are|placed|released|dedicated) (?:in|into|to) the public domain",
    ),
    ("AsIs", r"\b(?:provided|distributed) (?:\w+ ){0,12}as is\b"),
    ("NoLiability", r"\bin no event (?:shall|will) "),
    ("HopeOfUse", r"distributed in the hope that it will be useful"),
    (
        "WhereToRead",
        r"you may obtain a copy of the license|you should have received a copy of the",
    ),
    ("SeeLicense", r"see the (?:gnu )?(?:license|[al]?gpl) for"),
    ("AllRightsReserved", r"\ball rights reserved\b"),
    ("Copyright", r"\bcopyright (?:c )?[0-9]{4}\b"),
)

# An open-source license overrides the "all rights reserved" notice that conventionally precedes it.
_HEADER_PATTERN = "(?:AllRightsReserved (?:Copyright |AllRightsReserved ){0,20})?"
_BSD_PATTERN = f"{_HEADER_PATTERN}BsdGrant BsdSource BsdBinary"
_FILLER_PATTERN = "(?:Prose |Unknown ){0,3}"
# Matches a full license text: the title, the opening and, if there is a closing, any notices quoted before it.
_FULL_TEXT_PATTERN = (
    r"Title:(\S+) +(?:\S+ +){0,12}?Opening(?:(?:(?!Title:).)*? Closing)?"
)

# (license, pattern over sentence identifiers) pairs in priority order. Each rule consumes the sentences it matches.
LICENSE_RULES = (
    ("$1", _FULL_TEXT_PATTERN),
    ("BSD-4-Clause", f"{_BSD_PATTERN} BsdAdvertising {_FILLER_PATTERN}BsdEndorsement"),
    ("BSD-3-Clause", f"{_BSD_PATTERN} {_FILLER_PATTERN}BsdEndorsement"),
    ("BSD-2-Clause", _BSD_PATTERN),
    ("MIT", f"{_HEADER_PATTERN}MitGrant MitCondition"),
    ("MIT-0", f"{_HEADER_PATTERN}MitGrant AsIs"),
    ("BSL-1.0", f"{_HEADER_PATTERN}BoostGrant BoostCondition"),
    ("ISC", f"{_HEADER_PATTERN}IscGrant"),
    ("0BSD", f"{_HEADER_PATTERN}FreeGrant AsIs"),
    ("Zlib", f"{_HEADER_PATTERN}(?:AsIs NoLiability )?ZlibGrant ZlibOrigin"),
    ("Unlicense", "Unencumbered AnyoneIsFree"),
    ("$1-only", rf"{_HEADER_PATTERN}Notice:((?:[AL]?GPL|GFDL)-[0-9.]+)"),
    ("$1", rf"{_HEADER_PATTERN}(?:Notice|Tag):(\S+)"),
    ("LicenseRef-Public-Domain", "Dedication|Unencumbered"),
    ("LicenseRef-All-Rights-Reserved", "AllRightsReserved"),
)
