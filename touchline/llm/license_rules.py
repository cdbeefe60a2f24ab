"""Sentence patterns for common licence notices, and the rules that map them to licences."""

from typing import NamedTuple

# Prefilter: a lowercased sentence must contain one of these to be considered part of a notice.
LICENSE_KEYWORDS = (
    "licen",
    "right",
    "permission",
    "distribut",
    "warrant",
    "domain",
    "advertis",
    "under",
    "subject",
)

# Regex replacements applied in order to normalise a lowercased sentence. A field such as "License:"
# becomes the token "licensetag", which is repeated before each subsequent item on the same line.
NORMALIZATION_RULES = (
    ("licenc(?=[ei])", "licens"),
    (r"(?m)license[- ]identifier|^[^\w\n]*+licenses?\"? ?:", " licensetag "),
    (
        r"(?:licensetag|\G(?!\A)).{0,200}? (?:and|or) (?!later|any |\(at )",
        "$0licensetag ",
    ),
    (r"(?<=[0-9])\+", " or later "),
    (r"\.(?![0-9])|\.(?<![0-9]\.)", " "),
    (r"[^\p{L}\p{N}.]+", " "),
)

# Maps each known sentence's tag to its regex. Patterns match normalised text: lowercased, spelled
# "license", with all punctuation except the dots in version numbers collapsed to single spaces.
_STATEMENT_PATTERNS = {
    "Copyright": r"copyright (?:c )?[12][0-9]{3}",
    "AllRightsReserved": "all rights reserved",
    "MitGrant": "permission is hereby granted free of charge to any person obtaining a copy of",
    "MitKeepNotice": "the above copyright notice and this permission notice shall be included",
    "AsIs": "provided as is (?:without warranty|and the author disclaims all warranties)",
    "IscGrant": "permission to use copy modify and (?:or )?distribute this software for any "
    "purpose with or without fee",
    "BsdGrant": "redistribution and use in source and binary forms",
    "BsdSource": "redistributions of source code must retain",
    "BsdBinary": "redistributions in binary form must reproduce",
    "BsdAdvertising": "all advertising materials mentioning features",
    "BsdEndorsement": "endorse or promote products derived from this software without specific "
    "prior written permission",
    "ApacheCompliance": "you may not use this file except in compliance with the license",
    "FreeSoftware": "is free software you can redistribute it",
    "Unencumbered": "free and unencumbered software released into the public domain",
}

_VERSION_PREFIX = r"(?: as published by the free software foundation)?(?: either)?(?: version | v ?| |v)"
_VERSION_SUFFIX = r"(?: [1-4]\.[05])?"
_KNOWN_NAME_PATTERNS = {
    "Mit0Name": "mit (?:0|no attribution)",
    "MitName": "mit(?! style| like)",
    "IscName": "isc",
    "Bsd2Name": "bsd 2 clause|2 clause bsd|simplified bsd",
    "Bsd3Name": "bsd 3 clause|3 clause bsd|(?:new|modified) bsd",
    "Apache2Name": rf"apache(?: software)?(?: license)?{_VERSION_PREFIX}2(?:\.0)?",
    "Mpl2Name": rf"(?:mozilla public license|mpl){_VERSION_PREFIX}2\.0",
    "Lgpl21Name": rf"(?:gnu )?(?:lesser general public license|lgpl){_VERSION_PREFIX}2\.1",
    "Lgpl3Name": rf"(?:gnu )?(?:lesser general public license|lgpl){_VERSION_PREFIX}3(?:\.0)?",
    "Agpl3Name": rf"(?:gnu )?(?:affero general public license|agpl){_VERSION_PREFIX}3(?:\.0)?",
    "Gpl2Name": rf"(?:gnu )?(?<!lesser )(?:general public license|gpl){_VERSION_PREFIX}2(?:\.0)?",
    "Gpl3Name": rf"(?:gnu )?(?:general public license|gpl){_VERSION_PREFIX}3(?:\.0)?",
    "OrLater": "(?:of the license )?or (?:at your option )?(?:any later version|later)",
    "Cc0Name": rf"(?:creative commons )?cc0{_VERSION_SUFFIX}",
    "CcByName": rf"(?:cc by|creative commons attribution){_VERSION_SUFFIX}",
    "CcNonCommercial": rf"(?<=> )(?:nc|non ?commercial){_VERSION_SUFFIX}",
    "CcNoDerivatives": rf"(?<=> )(?:nd|noderiv(?:ative)?s){_VERSION_SUFFIX}",
    "CcShareAlike": rf"(?<=> )(?:sa|share ?alike){_VERSION_SUFFIX}",
}
_NAME_SUFFIX = "(?: (?:only|international|universal|unported|public|licenses?))*"

# Exclude stop words from licence names. This also skips "the License", which only refers to a grant.
_STOP_WORDS = (
    "the|this|that|these|an?|its|his|her|their|is|was|of|to|in|on|by|for|with|without|under|"
    "and|or|but|not|nor|either|neither|both|see|full|same|licensetag"
)
_NAME_WORD = rf"(?!(?:{_STOP_WORDS}) )[^ <]++ "
_ACRONYMS = "(?:gnu )?(?:[al]?gpl|mpl|epl|eupl|sspl|cddl|bsd|apache)(?:v?[0-9.]+)?"

# Licence names and their qualifiers. These only apply between a grant and the next denial.
NAME_PATTERNS = {
    **{
        tag: f"(?:{pattern}){_NAME_SUFFIX}"
        for tag, pattern in _KNOWN_NAME_PATTERNS.items()
    },
    "OtherName": rf"(?:{_NAME_WORD}){{1,8}}licenses?|{_ACRONYMS}",
}

_EXPLICIT_GRANT = "licensed under|licensetag"
# Phrases like "released under" also occur in other contexts, so they require a licence name.
_ANY_GRANT = (
    f"(?:{_EXPLICIT_GRANT}|(?:released|distributed|available|provided|but) under"
    "|(?:under|subject to) the terms of)"
)
_NAME_LOOKAHEAD = r"(?: (?:either|both|of|the|an?|terms|and conditions))*(?= <\w+Name>)"
_NEGATION = r"not(?! only| just)|never|no longer|cannot|\w+n t|neither|nor|no(?: \w+){1,5} (?:is|are)"
GRANT_PATTERNS = {
    "Grant": f"{_ANY_GRANT}{_NAME_LOOKAHEAD}",
    "OtherGrant": _EXPLICIT_GRANT,
}

# Order matters: matches are replaced with ``<tag>`` in this order, so a pattern can reference the
# tags inserted by earlier ones.
SENTENCE_PATTERNS = {
    **_STATEMENT_PATTERNS,
    **NAME_PATTERNS,
    "Denial": rf"(?:{_NEGATION}) (?:(?:be|been|yet|\w+ly) )?{_ANY_GRANT}"
    f"|(?:not|neither|nor|rather than|instead of)(?: under)?{_NAME_LOOKAHEAD}",
    **GRANT_PATTERNS,
}

# Licence categories, from most to least restrictive.
CATEGORIES = (
    "proprietary",
    "restricted",
    "unknown",
    "copyleft",
    "permissive",
    "public_domain",
)


class LicenseRule(NamedTuple):
    """Identifies a licence by consecutive sentence tags; a ``?`` suffix marks a tag as optional."""

    license: str
    category: str
    sentences: str


def _build_or_later_rules(
    license_id: str, name_tag: str
) -> tuple[LicenseRule, LicenseRule]:
    return (
        LicenseRule(
            f"{license_id}-or-later", "copyleft", f"FreeSoftware? {name_tag} OrLater"
        ),
        LicenseRule(license_id, "copyleft", f"FreeSoftware? {name_tag}"),
    )


# Each rule consumes the tags it matches, so specific rules must precede more general ones.
RULES = (
    LicenseRule(
        "BSD-4-Clause",
        "permissive",
        "BsdGrant BsdSource BsdBinary BsdAdvertising BsdEndorsement",
    ),
    LicenseRule(
        "BSD-3-Clause", "permissive", "BsdGrant BsdSource BsdBinary BsdEndorsement"
    ),
    LicenseRule("BSD-2-Clause", "permissive", "BsdGrant BsdSource BsdBinary"),
    LicenseRule("BSD-3-Clause", "permissive", "Bsd3Name"),
    LicenseRule("BSD-2-Clause", "permissive", "Bsd2Name"),
    LicenseRule("MIT", "permissive", "MitGrant MitKeepNotice AsIs?"),
    LicenseRule("MIT-0", "permissive", "MitGrant AsIs"),
    LicenseRule("MIT", "permissive", "MitName"),
    LicenseRule("MIT-0", "permissive", "Mit0Name"),
    LicenseRule("ISC", "permissive", "IscGrant AsIs?"),
    LicenseRule("ISC", "permissive", "IscName"),
    LicenseRule("Apache-2.0", "permissive", "Apache2Name ApacheCompliance?"),
    LicenseRule("MPL-2.0", "copyleft", "Mpl2Name"),
    *_build_or_later_rules("AGPL-3.0", "Agpl3Name"),
    *_build_or_later_rules("LGPL-3.0", "Lgpl3Name"),
    *_build_or_later_rules("LGPL-2.1", "Lgpl21Name"),
    *_build_or_later_rules("GPL-3.0", "Gpl3Name"),
    *_build_or_later_rules("GPL-2.0", "Gpl2Name"),
    LicenseRule(
        "CC-BY-NC-ND", "restricted", "CcByName CcNonCommercial CcNoDerivatives"
    ),
    LicenseRule("CC-BY-NC-SA", "restricted", "CcByName CcNonCommercial CcShareAlike"),
    LicenseRule("CC-BY-NC", "restricted", "CcByName CcNonCommercial"),
    LicenseRule("CC-BY-ND", "restricted", "CcByName CcNoDerivatives"),
    LicenseRule("CC-BY-SA", "copyleft", "CcByName CcShareAlike"),
    LicenseRule("CC-BY", "permissive", "CcByName"),
    LicenseRule("CC0-1.0", "public_domain", "Cc0Name"),
    LicenseRule("Unlicense", "public_domain", "Unencumbered"),
)

# Matches any grant not consumed by the rules above, even if other licences were detected.
UNKNOWN_RULE = LicenseRule(
    "Unknown", "unknown", "OtherGrant|OtherName|MitGrant|BsdGrant|FreeSoftware"
)

# Used only when no other rule matches, and only the first match is kept. Open-source notices
# often begin with "All rights reserved" too.
FALLBACK_RULES = (
    UNKNOWN_RULE,
    LicenseRule("All-Rights-Reserved", "proprietary", "AllRightsReserved"),
)
