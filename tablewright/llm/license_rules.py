"""Signature rules for licence statements, over words joined by single blanks.

``LICENSES`` lists licences from the most specific to the most general: label,
keywords, full name and short name. Texts are lower-cased, and everything but
letters and digits separates words, so ``CC BY-NC 4.0`` reads ``cc by nc 4 0``.
Each licence gives three rules, tried only in texts that hold one of its
keywords as a word: a grant (``licensed under the terms of ...``), a tag
(``spdx license identifier ...``) and a mention of the full name.
"""

from __future__ import annotations

import re
from typing import NamedTuple

V1, V2, V3 = (rf"(?:version |v |v)?{n}(?: 0)?" for n in (1, 2, 3))
V11, V20, V21 = (rf"(?:version |v |v)?{n}" for n in ("1 1", "2 0", "2 1"))
V4 = "(?:(?:version |v |v)?4 0|international)"
LICENSE = "(?:public )?licen[cs]e"
GENERAL = "general public licen[cs]e"
BSD = "(?:bsd|berkeley software distribution)"

LICENSES = [
    # Creative Commons
    ("cc-by-nc-sa", "cc", f"cc by nc sa(?: {V4})?", "cc by nc sa"),
    ("cc-by-nc-nd", "cc", f"cc by nc nd(?: {V4})?", "cc by nc nd"),
    ("cc-by-nc", "cc", f"cc by nc(?: {V4})?", "cc by nc"),
    ("cc-by-sa", "cc", f"cc by sa(?: {V4})?", "cc by sa"),
    ("cc-by-nd", "cc", f"cc by nd(?: {V4})?", "cc by nd"),
    ("cc-by", "cc", f"cc by(?: {V4})", "cc by"),
    ("cc0", "cc0", "cc0(?: 1 0)?(?: universal)?", "cc0"),
    ("cc-by-nc-sa", "creative", f"creative commons attribution non ?commercial share ?alike(?: {V4})?", "creative commons by nc sa"),
    ("cc-by-nc-nd", "creative", f"creative commons attribution non ?commercial no ?deriv(?:ative|ative work)?s(?: {V4})?", "creative commons by nc nd"),
    ("cc-by-nc", "creative", f"creative commons attribution non ?commercial(?: {V4})?", "creative commons by nc"),
    ("cc-by-sa", "creative", f"creative commons attribution share ?alike(?: {V4})?", "creative commons by sa"),
    ("cc-by-nd", "creative", f"creative commons attribution no ?deriv(?:ative|ative work)?s(?: {V4})?", "creative commons by nd"),
    ("cc0", "creative", "creative commons (?:zero|cc0)", "creative commons zero"),
    ("cc-by", "creative", f"creative commons attribution(?: {V4})?", "creative commons by"),
    ("creative-commons", "creative", f"creative commons {LICENSE}", "creative commons"),
    # GNU
    ("agpl-3", "affero", f"(?:gnu )?affero {GENERAL} {V3}", f"affero gpl {V3}"),
    ("agpl", "affero", f"(?:gnu )?affero {GENERAL}", "affero gpl"),
    ("agpl-3", "agpl", f"(?:gnu )?agpl {V3}", f"agpl {V3}"),
    ("agpl-3", "agplv3", "(?:gnu )?agplv3", "agplv3"),
    ("lgpl-3", "lesser", f"(?:gnu )?lesser {GENERAL} {V3}", f"lesser gpl {V3}"),
    ("lgpl-2.1", "lesser", f"(?:gnu )?lesser {GENERAL} {V21}", f"lesser gpl {V21}"),
    ("lgpl", "lesser", f"(?:gnu )?lesser {GENERAL}", "lesser gpl"),
    ("lgpl-2", "library", f"(?:gnu )?library {GENERAL} {V2}", f"library gpl {V2}"),
    ("lgpl", "library", f"(?:gnu )?library {GENERAL}", "library gpl"),
    ("lgpl-3", "lgpl", f"(?:gnu )?lgpl {V3}", f"lgpl {V3}"),
    ("lgpl-2.1", "lgpl", f"(?:gnu )?lgpl {V21}", f"lgpl {V21}"),
    ("lgpl", "lgpl", f"(?:gnu )?lgpl {LICENSE}", "lgpl"),
    ("lgpl-3", "lgplv3", "(?:gnu )?lgplv3", "lgplv3"),
    ("gpl-3", "gnu", f"gnu {GENERAL} {V3}", f"gnu gpl {V3}"),
    ("gpl-2", "gnu", f"gnu {GENERAL} {V2}", f"gnu gpl {V2}"),
    ("gpl-1", "gnu", f"gnu {GENERAL} {V1}", f"gnu gpl {V1}"),
    ("gpl", "gnu", f"gnu {GENERAL}", "gnu gpl"),
    ("gfdl-1.3", "gnu", "gnu free documentation licen[cs]e (?:version |v |v)?1 3", "gnu fdl 1 3"),
    ("gfdl", "gnu", "gnu free documentation licen[cs]e", "gnu fdl"),
    ("gfdl", "gfdl", f"gfdl {LICENSE}", "gfdl"),
    ("gpl-3", "gpl", f"gpl {V3}", f"gpl {V3}"),
    ("gpl-2", "gpl", f"gpl {V2}", f"gpl {V2}"),
    ("gpl-3", "gplv3", "gplv3", "gplv3"),
    ("gpl-2", "gplv2", "gplv2", "gplv2"),
    ("gpl", "gpl", f"gpl {LICENSE}", "gpl"),
    # Permissive
    ("apache-2", "apache", f"apache (?:software )?licen[cs]e {V2}", f"apache {V2}"),
    ("apache-1.1", "apache", f"apache (?:software )?licen[cs]e {V11}", f"apache {V11}"),
    ("apache", "apache", "apache (?:software )?licen[cs]e", "apache"),
    ("mit-0", "mit", "mit no attribution(?: licen[cs]e)?", "mit 0"),
    ("mit", "mit", "(?:mit|mit x11|mit style|mit expat) licen[cs]e", "mit"),
    ("mit", "expat", "expat licen[cs]e", "expat"),
    ("x11", "x11", "x11 licen[cs]e", "x11"),
    ("bsd-4-clause", "bsd", f"(?:4|four) clause {BSD} licen[cs]e", "bsd 4 clause"),
    ("bsd-3-clause", "bsd", f"(?:3|three) clause {BSD} licen[cs]e", "bsd 3 clause"),
    ("bsd-2-clause", "bsd", f"(?:2|two) clause {BSD} licen[cs]e", "bsd 2 clause"),
    ("bsd-0-clause", "0bsd", "0bsd licen[cs]e", "0bsd"),
    ("bsd-3-clause", "bsd", "(?:new|modified|revised) bsd licen[cs]e", "new bsd"),
    ("bsd-2-clause", "bsd", "(?:simplified|freebsd) bsd licen[cs]e", "simplified bsd"),
    ("bsd", "bsd", f"{BSD} (?:style )?licen[cs]e", "bsd"),
    ("isc", "isc", "isc licen[cs]e", "isc"),
    ("zlib", "zlib", "zlib(?: libpng)? licen[cs]e", "zlib"),
    ("boost-1", "boost bsl", f"boost software licen[cs]e(?: {V1})?", "bsl 1 0"),
    ("unlicense", "unlicense", "the unlicense", "unlicense"),
    ("wtfpl", "wtfpl", f"wtfpl(?: {V2})?", "wtfpl"),
    ("blueoak-1", "blueoak blue", "blue ?oak model licen[cs]e", "blueoak 1 0 0"),
    ("postgresql", "postgresql", "postgresql licen[cs]e", "postgresql"),
    ("python-2", "python", "python software foundation licen[cs]e(?: version 2)?", "python 2 0"),
    ("php-3", "php", "php licen[cs]e(?: version 3(?: 0 1)?)?", "php 3 0"),
    ("ruby", "ruby", "ruby licen[cs]e", "ruby"),
    ("artistic-2", "artistic", f"artistic licen[cs]e {V2}", "artistic 2 0"),
    ("artistic-1", "artistic", "artistic licen[cs]e", "artistic 1 0"),
    ("afl-3", "academic afl", f"academic free licen[cs]e(?: {V3})?", "afl 3 0"),
    ("ncsa", "ncsa", "(?:university of illinois )?ncsa open source licen[cs]e", "ncsa"),
    ("openssl", "openssl", "openssl licen[cs]e", "openssl"),
    ("vim", "vim", "vim licen[cs]e", "vim"),
    ("curl", "curl", "curl licen[cs]e", "curl"),
    ("upl-1", "universal upl", "universal permissive licen[cs]e", "upl 1 0"),
    ("unicode", "unicode", "unicode (?:terms of use|licen[cs]e)", "unicode 3 0"),
    ("fair", "fair", "fair licen[cs]e", "fair"),
    ("ftl", "freetype ftl", "freetype (?:project )?licen[cs]e", "ftl"),
    ("json", "json", "json licen[cs]e", "json"),
    # Weak copyleft and others
    ("mpl-2", "mozilla", f"mozilla public licen[cs]e {V2}", f"mozilla {V2}"),
    ("mpl-1.1", "mozilla", f"mozilla public licen[cs]e {V11}", f"mozilla {V11}"),
    ("mpl", "mozilla", "mozilla public licen[cs]e", "mozilla public"),
    ("mpl-2", "mpl", f"mpl {V2}", f"mpl {V2}"),
    ("epl-2", "eclipse", f"eclipse public licen[cs]e {V2}", f"eclipse {V2}"),
    ("epl-1", "eclipse", f"eclipse public licen[cs]e(?: {V1})?", f"eclipse {V1}"),
    ("epl-2", "epl", f"epl {V2}", f"epl {V2}"),
    ("cddl-1", "cddl", f"cddl(?: {V1})? licen[cs]e", f"cddl(?: {V1})?"),
    ("cddl-1", "common", "common development and distribution licen[cs]e", "common development and distribution"),
    ("cpl-1", "common cpl", f"common public licen[cs]e(?: {V1})?", "cpl 1 0"),
    ("eupl-1.2", "eupl", "eupl (?:version |v |v)?1 2", "eupl 1 2"),
    ("eupl", "european", "european union public licen[cs]e", "european union public"),
    ("ms-pl", "microsoft ms", "microsoft public licen[cs]e", "ms pl"),
    ("ms-rl", "microsoft ms", "microsoft reciprocal licen[cs]e", "ms rl"),
    ("osl-3", "open osl", f"open software licen[cs]e(?: {V3})?", "osl 3 0"),
    ("ofl-1.1", "sil ofl", f"sil open font licen[cs]e(?: {V11})?", "ofl 1 1"),
    ("odbl-1", "database odbl", "open (?:data commons )?(?:open )?database licen[cs]e", "odbl 1 0"),
    ("odc-by-1", "odc", "odc attribution licen[cs]e", "odc by(?: 1 0)?"),
    ("pddl-1", "pddl", f"pddl {LICENSE}", "pddl 1 0"),
    ("cecill", "cecill", "cecill licen[cs]e", "cecill"),
    ("sspl-1", "server sspl", "server side public licen[cs]e", "sspl 1 0"),
    ("busl-1.1", "business busl", "business source licen[cs]e(?: 1 1)?", "busl 1 1"),
    ("elastic-2", "elastic", f"elastic licen[cs]e(?: {V20})?", "elastic 2 0"),
    ("commons-clause", "clause", "commons clause (?:licen[cs]e|condition)", "commons clause"),
    ("openrail-m", "openrail", "(?:creativeml |bigscience )?openrail m", "openrail"),
    ("public-domain", "domain", "(?:dedicated to|released into|placed in|in) the public domain", "public domain"),
    ("all-rights-reserved", "reserved", "all rights reserved", "all rights reserved"),
    ("proprietary", "proprietary", "proprietary (?:and confidential|licen[cs]e)", "proprietary"),
]

GRANT = ("(?:(?:dual |re)?licen[cs]ed|released|distributed|redistributed|published|provided|offered|available|covered|shared)"
         "(?: to you)? (?:under|by)(?: the)?(?: terms(?: and conditions)? of)?(?: the| an?)?")
TAG = "(?:spdx licen[cs]e identifier|licen[cs]e(?: type| name| id)?|licen[cs]ed)"
ENDING = "(?: licen[cs]e)?"

# How sure a rule of each kind is that it names the text's licence.
CERTAINTY = {"phrase": 1.0, "grant": 1.0, "tag": 0.9, "mention": 0.6}


class Rule(NamedTuple):
    """One signature: its ``tier`` (0 first) settles overlaps; one of ``keywords`` must be a word of the text."""

    tier: int
    kind: str
    label: str
    keywords: frozenset[bytes]
    pattern: re.Pattern


def _rule(tier: int, kind: str, label: str, keywords: str, words: str) -> Rule:
    return Rule(tier, kind, label, frozenset(keywords.encode().split()), re.compile(f" ({words})(?= )".encode()))


def license_rules() -> list[Rule]:
    """All grants, then all tags, then all mentions, each in the order of ``LICENSES``."""
    return [
        *[_rule(1, "grant", label, word, f"{GRANT} (?:{full}|{short}){ENDING}") for label, word, full, short in LICENSES],
        *[_rule(2, "tag", label, word, f"{TAG} (?:{short})") for label, word, _, short in LICENSES],
        *[_rule(3, "mention", label, word, full) for label, word, full, _ in LICENSES],
    ]


def phrase_rules(phrases: dict[str, str]) -> list[Rule]:
    """Rules for fixed phrases (words, label), which no other rule overrules."""
    found = []
    for words, label in phrases.items():
        parts = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in words))
        # Looks ahead only, so that places which overlap are all found.
        pattern = re.compile(b"(?= (%b) )" % re.escape(" ".join(parts).encode()))
        found.append(Rule(0, "phrase", label, frozenset([parts[0].encode()]), pattern))
    return found
