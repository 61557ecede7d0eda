"""Signatures for detecting public licenses by title, SPDX tag, URL and notice text.

Patterns match whole words in text normalized to lowercase and single spaces, so ``GPL-2.0`` becomes ``gpl 2 0``.
Each entry is a ``(label, keywords, pattern)`` tuple. Every match must contain at least one of the keywords. Labels
follow SPDX identifiers where available.
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class EvidenceType:
    """A signature category, with its priority for resolving overlaps and the confidence that the license applies."""

    name: str
    priority: int
    confidence: float
    always_reported: bool = False


@dataclass(frozen=True)
class LicenseSignature:
    """A license detection rule. Rules without a label are not reported and only suppress overlapping matches."""

    label: str | None
    keywords: tuple[str, ...]
    pattern: str
    evidence: EvidenceType


EXCLUSION = EvidenceType("exclusion", 70, 0.0)
TAG = EvidenceType("tag", 60, 1.0)
NOTICE = EvidenceType("notice", 50, 0.95)
ADDRESS = EvidenceType("address", 40, 0.9)
TITLE = EvidenceType("title", 30, 0.8)
MENTION = EvidenceType("mention", 20, 0.4)
BASE_PHRASE = EvidenceType("base phrase", 10, 0.5, always_reported=True)

_LICENSE = "licen[cs]e"
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_PUBLIC_LICENSE = f"public {_LICENSE}"
_GPL = f"(?:(?:gnu general {_PUBLIC_LICENSE}|gpl) {_VERSION_PREFIX}|gplv?)"
_OR_LATER = (
    "(?:or|and) (?:at your option )?(?:any )?(?:later|newer|higher)(?: version)?"
)
_FSF = "as published by the free software foundation (?:either )?version"
_SPDX = f"spdx {_LICENSE} identifier"
_CC = "(?:cc by|creative commons (?:attribution|by))"
_NC = "(?:nc|non ?commercial)"
_SA = "(?:sa|share ?alike)"
_ND = "(?:nd|no ?deriv(?:s|atives|ative works))"
_CC_URL = "creativecommons org licenses"
_OSI_URL = "opensource org licenses?"

_EXCLUSIONS = (
    (None, "compatible incompatible", "(?:gpl|lgpl|agpl|bsd) (?:in)?compatible"),
    (
        None,
        "compatible incompatible",
        f"(?:in)?compatible with (?:the )?(?:gnu )?[al]?gpl(?: ?{_VERSION_PREFIX}[23](?: [01])?)?",
    ),
    (
        None,
        "licensed released distributed",
        "not (?:licensed|released|distributed) under (?:the |an? )?(?:gnu )?[^ ]+",
    ),
    (None, "domain", "(?:not|never|no longer) (?:yet )?in the public domain"),
    (None, "domain", "public domain names?"),
    (None, "gpl", "(?:gaz|carburant|station|impianto|auto a) gpl"),
)

_TAGS = (
    ("mit", "spdx", f"{_SPDX} mit"),
    ("mit-0", "spdx", f"{_SPDX} mit 0"),
    ("apache-2.0", "spdx", f"{_SPDX} apache 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX} bsd 3 clause"),
    ("bsd-4-clause", "spdx", f"{_SPDX} bsd 4 clause"),
    ("0bsd", "spdx", f"{_SPDX} 0bsd"),
    ("isc", "spdx", f"{_SPDX} isc"),
    ("gpl-2.0", "spdx", f"{_SPDX} gpl 2 0(?: only)?"),
    ("gpl-2.0-or-later", "spdx", f"{_SPDX} gpl 2 0 or later"),
    ("gpl-3.0", "spdx", f"{_SPDX} gpl 3 0(?: only)?"),
    ("gpl-3.0-or-later", "spdx", f"{_SPDX} gpl 3 0 or later"),
    ("lgpl-2.1", "spdx", f"{_SPDX} lgpl 2 1(?: only)?"),
    ("lgpl-2.1-or-later", "spdx", f"{_SPDX} lgpl 2 1 or later"),
    ("lgpl-3.0", "spdx", f"{_SPDX} lgpl 3 0(?: only)?"),
    ("lgpl-3.0-or-later", "spdx", f"{_SPDX} lgpl 3 0 or later"),
    ("agpl-3.0", "spdx", f"{_SPDX} agpl 3 0(?: only)?"),
    ("agpl-3.0-or-later", "spdx", f"{_SPDX} agpl 3 0 or later"),
    ("mpl-2.0", "spdx", f"{_SPDX} mpl 2 0"),
    ("epl-1.0", "spdx", f"{_SPDX} epl 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX} epl 2 0"),
    ("eupl-1.2", "spdx", f"{_SPDX} eupl 1 2"),
    ("bsl-1.0", "spdx", f"{_SPDX} bsl 1 0"),
    ("busl-1.1", "spdx", f"{_SPDX} busl 1 1"),
    ("cc0-1.0", "spdx", f"{_SPDX} cc0 1 0"),
    ("unlicense", "spdx", f"{_SPDX} unlicense"),
    ("zlib", "spdx", f"{_SPDX} zlib"),
    ("proprietary", "spdx", f"{_SPDX} (?:unlicensed|licenseref proprietary)"),
)

_NOTICES = (
    (
        "mit",
        "hereby",
        "permission is hereby granted free of charge to any person obtaining a copy of this software",
    ),
    (
        "mit",
        "substantial",
        "this permission notice shall be included in all copies or substantial portions",
    ),
    (
        "x11",
        "consortium",
        "the name of the x consortium shall not be used in advertising",
    ),
    (
        "isc",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted provided",
    ),
    (
        "0bsd",
        "hereby",
        "distribute this software for any purpose with or without fee is hereby granted the software",
    ),
    (
        "hpnd",
        "hereby",
        "and its documentation for any purpose and without fee is hereby granted",
    ),
    (
        "postgresql",
        "hereby",
        "for any purpose without fee and without a written agreement is hereby granted",
    ),
    (
        "bsd",
        "redistribution",
        "redistribution and use in source and binary forms with or without modification",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "neither the names? of (?:[^ ]+ ){1,16}may be used to endorse or promote products",
    ),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "apache-2.0",
        "apache",
        f"licensed under the apache {_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "asf",
        f"licensed to the apache software foundation asf under one or more contributor {_LICENSE}",
    ),
    (
        "apache-1.1",
        "apache",
        "this product includes software developed by the apache software foundation",
    ),
    ("gpl-2.0", "foundation", f"gnu general {_PUBLIC_LICENSE} {_FSF} 2"),
    (
        "gpl-2.0-or-later",
        "foundation",
        f"gnu general {_PUBLIC_LICENSE} {_FSF} 2 (?:of the {_LICENSE} )?{_OR_LATER}",
    ),
    ("gpl-3.0", "foundation", f"gnu general {_PUBLIC_LICENSE} {_FSF} 3"),
    (
        "gpl-3.0-or-later",
        "foundation",
        f"gnu general {_PUBLIC_LICENSE} {_FSF} 3 (?:of the {_LICENSE} )?{_OR_LATER}",
    ),
    (
        "lgpl-2.0-or-later",
        "foundation",
        f"library general {_PUBLIC_LICENSE} {_FSF} 2 (?:of the {_LICENSE} )?{_OR_LATER}",
    ),
    ("lgpl-2.1", "foundation", f"lesser general {_PUBLIC_LICENSE} {_FSF} 2 1"),
    (
        "lgpl-2.1-or-later",
        "foundation",
        f"lesser general {_PUBLIC_LICENSE} {_FSF} 2 1 (?:of the {_LICENSE} )?{_OR_LATER}",
    ),
    ("lgpl-3.0", "foundation", f"lesser general {_PUBLIC_LICENSE} {_FSF} 3"),
    (
        "lgpl-3.0-or-later",
        "foundation",
        f"lesser general {_PUBLIC_LICENSE} {_FSF} 3 (?:of the {_LICENSE} )?{_OR_LATER}",
    ),
    ("agpl-3.0", "affero", f"affero general {_PUBLIC_LICENSE} {_FSF} 3"),
    (
        "agpl-3.0-or-later",
        "affero",
        f"affero general {_PUBLIC_LICENSE} {_FSF} 3 (?:of the {_LICENSE} )?{_OR_LATER}",
    ),
    ("gfdl", "invariant", "with no invariant sections (?:with )?no front cover texts"),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    (
        "mpl-1.1",
        "mozilla",
        f"contents of this file are subject to the mozilla {_PUBLIC_LICENSE} {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla",
        f"this source code form is subject to the terms of the mozilla {_PUBLIC_LICENSE}(?: {_VERSION_PREFIX}2 0)?",
    ),
    (
        "bsl-1.0",
        "obtaining",
        "granted free of charge to any person or organization obtaining a copy of the software",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
    (
        "unlicense",
        "unencumbered",
        "this is free and unencumbered software released into the public domain",
    ),
    (
        "cc0-1.0",
        "waived",
        "waived all copyright and related (?:or|and) neighbou?ring rights",
    ),
    ("ofl-1.1", "font", "to any person obtaining a copy of the font software"),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    ("json", "evil", "the software shall be used for good not evil"),
    ("blessing", "blessing", "in place of a legal notice here is a blessing"),
    ("unicode", "unicode", "obtaining a copy of the unicode data files"),
    (
        "public-domain",
        "domain",
        "(?:placed|released|dedicated|put) (?:in|into|to) the public domain",
    ),
    (
        "us-government-work",
        "government",
        "is a work of the (?:united states|u s|us) government",
    ),
    ("gutenberg", "ebook", "this ebook is for the use of anyone anywhere"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    (
        "proprietary",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction) (?:[^ ]+ ){1,10}prohibited",
    ),
    (
        "proprietary",
        "reproduced",
        "no part of this (?:book|publication|work|document) may be reproduced",
    ),
    (
        "non-commercial",
        "commercial noncommercial",
        "for (?:personal (?:and )?)?non ?commercial (?:use|purposes) only",
    ),
    ("research-only", "research", "for (?:academic )?research (?:use|purposes) only"),
)

_ADDRESSES = (
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", f"apache org licenses license 2 0|{_OSI_URL} apache 2 0"),
    ("mit", "mit", f"{_OSI_URL} mit|mit license org|choosealicense com licenses mit"),
    ("bsd-2-clause", "opensource", f"{_OSI_URL} bsd (?:2 clause|license)"),
    ("bsd-3-clause", "opensource", f"{_OSI_URL} bsd 3 clause"),
    ("isc", "opensource", f"{_OSI_URL} isc"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("gpl-2.0", "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
    ("gpl-3.0", "gnu", "gnu org licenses gpl 3 0"),
    ("lgpl", "gnu", "gnu org (?:licenses lgpl|copyleft lesser)"),
    ("lgpl-2.1", "gnu", "gnu org licenses (?:old licenses )?lgpl 2 1"),
    ("lgpl-3.0", "gnu", "gnu org licenses lgpl 3 0"),
    ("agpl-3.0", "gnu", "gnu org licenses agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("mpl-2.0", "mozilla", "mozilla org (?:en us )?mpl 2 0"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("bsl-1.0", "boost", "boost org license 1 0"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
    ("php-3.01", "php", "php net license 3 01"),
    ("lppl", "lppl", "latex project org lppl"),
    ("cc-by", "creativecommons", f"{_CC_URL} by"),
    ("cc-by-3.0", "creativecommons", f"{_CC_URL} by 3 0"),
    ("cc-by-4.0", "creativecommons", f"{_CC_URL} by 4 0"),
    ("cc-by-sa", "creativecommons", f"{_CC_URL} by sa"),
    ("cc-by-sa-3.0", "creativecommons", f"{_CC_URL} by sa 3 0"),
    ("cc-by-sa-4.0", "creativecommons", f"{_CC_URL} by sa 4 0"),
    ("cc-by-nd", "creativecommons", f"{_CC_URL} by nd"),
    ("cc-by-nc", "creativecommons", f"{_CC_URL} by nc"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_URL} by nc sa"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_URL} by (?:nc nd|nd nc)"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    (
        "public-domain",
        "creativecommons",
        "creativecommons org (?:publicdomain mark|licenses publicdomain)",
    ),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
)

_TITLES = (
    ("gpl-1.0", "gnu gpl gplv1 gpl1", f"{_GPL}1(?: 0)?"),
    ("gpl-2.0", "gnu gpl gplv2 gpl2", f"{_GPL}2(?: 0)?"),
    ("gpl-2.0-or-later", "gnu gpl gplv2 gpl2", f"{_GPL}2(?: 0)? {_OR_LATER}"),
    ("gpl-3.0", "gnu gpl gplv3 gpl3", f"{_GPL}3(?: 0)?"),
    ("gpl-3.0-or-later", "gnu gpl gplv3 gpl3", f"{_GPL}3(?: 0)? {_OR_LATER}"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu general {_PUBLIC_LICENSE}"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu general {_PUBLIC_LICENSE}"),
    (
        "gpl",
        "gnu",
        "licence publique générale gnu|licencia pública general (?:de )?gnu",
    ),
    ("lgpl", "lesser library", f"(?:lesser|library) general {_PUBLIC_LICENSE}"),
    (
        "lgpl-2.0",
        "library lgpl",
        f"(?:library general {_PUBLIC_LICENSE}|lgpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser lgpl lgplv2",
        f"(?:(?:lesser general {_PUBLIC_LICENSE}|lgpl) {_VERSION_PREFIX}|lgplv)2 1",
    ),
    (
        "lgpl-2.1-or-later",
        "lesser lgpl lgplv2",
        f"(?:(?:lesser general {_PUBLIC_LICENSE}|lgpl) {_VERSION_PREFIX}|lgplv)2 1 {_OR_LATER}",
    ),
    (
        "lgpl-3.0",
        "lesser lgpl lgplv3",
        f"(?:(?:lesser general {_PUBLIC_LICENSE}|lgpl) {_VERSION_PREFIX}|lgplv)3(?: 0)?",
    ),
    ("agpl", "affero", f"affero (?:general {_PUBLIC_LICENSE}|gpl)"),
    (
        "agpl-3.0",
        "affero agpl agplv3",
        f"(?:(?:affero general {_PUBLIC_LICENSE}|affero gpl|agpl) {_VERSION_PREFIX}|agplv)3(?: 0)?",
    ),
    (
        "gfdl",
        "gnu",
        f"gnu (?:free documentation {_LICENSE}|fdl|lizenz für freie dokumentation)",
    ),
    (
        "gfdl-1.2",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl) {_VERSION_PREFIX}1 3",
    ),
    ("classpath-exception", "classpath", "classpath exception"),
    ("gcc-exception", "gcc", "gcc runtime library exception"),
    ("llvm-exception", "llvm", "llvm exceptions?"),
    (
        "apache",
        "apache",
        f"apache (?:software {_LICENSE}|licence|lizenz)|(?:licence|licencia) apache",
    ),
    ("apache-1.0", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 0"),
    ("apache-1.1", "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache",
        f"apache {_VERSION_PREFIX}2(?: 0)? licen[cs]ed?|{_LICENSE} apache 2 0",
    ),
    (
        "mit",
        "mit expat",
        f"(?:mit|expat) (?:licen[cs]ed?|lizenz)|(?:{_LICENSE}|licencia) mit",
    ),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}"),
    ("x11", "x11", f"x11 {_LICENSE}"),
    ("isc", "isc", f"isc licen[cs]ed?|{_LICENSE} isc"),
    ("bsd", "bsd", "bsd (?:style |like )?(?:licen[cs]ed?|lizenz)"),
    ("0bsd", "bsd 0bsd", f"(?:0bsd|bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    (
        "bsd-2-clause",
        "bsd",
        f"(?:bsd (?:2|two) clause|(?:2|two) clause bsd|simplified bsd)(?: {_LICENSE})?",
    ),
    ("bsd-2-clause", "freebsd", f"freebsd {_LICENSE}"),
    (
        "bsd-3-clause",
        "bsd",
        f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
    ),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    (
        "bsd-4-clause",
        "bsd",
        f"(?:bsd (?:4|four) clause|(?:4|four) clause bsd|original bsd)(?: {_LICENSE})?",
    ),
    ("mpl", "mozilla", f"mozilla {_PUBLIC_LICENSE}"),
    (
        "mpl-1.0",
        "mozilla mpl",
        f"(?:mozilla {_PUBLIC_LICENSE}|mpl) {_VERSION_PREFIX}1 0",
    ),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla {_PUBLIC_LICENSE}|mpl) {_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla {_PUBLIC_LICENSE}|mpl) {_VERSION_PREFIX}2(?: 0)?",
    ),
    ("npl", "netscape", f"netscape {_PUBLIC_LICENSE}"),
    ("epl", "eclipse", f"eclipse {_PUBLIC_LICENSE}"),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse {_PUBLIC_LICENSE}|epl) {_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse {_PUBLIC_LICENSE}|epl) {_VERSION_PREFIX}2 0",
    ),
    ("edl-1.0", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("cpl-1.0", "common", f"common {_PUBLIC_LICENSE}"),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm {_PUBLIC_LICENSE}"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl) {_VERSION_PREFIX}1 1",
    ),
    ("eupl", "union", f"european union {_PUBLIC_LICENSE}"),
    (
        "eupl-1.1",
        "union eupl",
        f"(?:european union {_PUBLIC_LICENSE}|eupl) {_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "union eupl",
        f"(?:european union {_PUBLIC_LICENSE}|eupl) {_VERSION_PREFIX}1 2",
    ),
    ("cecill-2.1", "cecill", f"cecill (?:{_LICENSE} )?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    ("artistic", "artistic", f"artistic {_LICENSE}"),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}1 0"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE} {_VERSION_PREFIX}2 0"),
    ("artistic-1.0-perl", "perl", "same terms as perl itself"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    ("osl", "software", f"open software {_LICENSE}"),
    ("ecl-2.0", "educational", f"educational community {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}"),
    ("zlib", "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ("libpng", "libpng", f"libpng {_LICENSE}"),
    ("curl", "curl", f"curl {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("oldap", "openldap", f"openldap {_PUBLIC_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE} {_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("ruby", "ruby", f"ruby (?:s )?{_LICENSE}|same terms as ruby"),
    ("vim", "vim", f"vim {_LICENSE}"),
    ("tcl", "tcl", f"tcl (?:tk )?{_LICENSE}"),
    ("zpl", "zope", f"zope {_PUBLIC_LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang {_PUBLIC_LICENSE}"),
    ("qpl-1.0", "qpl q", f"q {_PUBLIC_LICENSE}|qpl {_VERSION_PREFIX}1 0"),
    ("lppl", "latex", f"latex project {_PUBLIC_LICENSE}"),
    ("ncsa", "ncsa", f"ncsa open source {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document) (?:and document )?(?:notice and )?{_LICENSE}",
    ),
    ("unicode", "unicode", f"unicode (?:inc )?{_LICENSE}"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("ms-pl", "microsoft pl", f"microsoft {_PUBLIC_LICENSE}|ms pl"),
    ("ms-rl", "microsoft rl", f"microsoft reciprocal {_LICENSE}|ms rl"),
    ("apsl", "apple", f"apple public source {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("sleepycat", "sleepycat", f"sleepycat (?:public )?{_LICENSE}"),
    ("rpl", "reciprocal", f"reciprocal {_PUBLIC_LICENSE}"),
    ("mulanpsl", "mulan mulanpsl", f"mulan permissive software {_LICENSE}|mulan ?psl"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("ofl-1.1", "font ofl", f"open font {_LICENSE}|sil ofl|ofl {_VERSION_PREFIX}1 1"),
    ("ubuntu-font-1.0", "ubuntu", f"ubuntu font {_LICENSE}"),
    (
        "sspl-1.0",
        "server sspl",
        f"server side {_PUBLIC_LICENSE}|sspl {_VERSION_PREFIX}1",
    ),
    ("busl-1.1", "business busl", f"business source {_LICENSE}|busl 1 1"),
    ("elastic-2.0", "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
    ("commons-clause", "commons", "commons clause"),
    ("polyform-noncommercial", "polyform", "polyform non ?commercial"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("fsl", "functional", f"functional source {_LICENSE}"),
    ("openrail", "openrail rail", "open ?rail m|(?:creativeml|bigscience) open ?rail"),
    (
        "cc-by",
        "commons",
        "creative commons (?:attribution|namensnennung|paternité|reconocimiento|atribución)",
    ),
    ("cc-by-2.0", "cc commons", f"{_CC} {_VERSION_PREFIX}2 0"),
    ("cc-by-2.5", "cc commons", f"{_CC} {_VERSION_PREFIX}2 5"),
    ("cc-by-3.0", "cc commons", f"{_CC} {_VERSION_PREFIX}3 0"),
    ("cc-by-4.0", "cc commons", f"{_CC} {_VERSION_PREFIX}4 0"),
    ("cc-by-sa", "cc commons", f"{_CC} {_SA}"),
    (
        "cc-by-sa",
        "weitergabe",
        "(?:creative commons )?namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-sa",
        "partage",
        "(?:creative commons )?attribution partage dans les mêmes conditions",
    ),
    (
        "cc-by-sa",
        "compartirigual",
        "(?:creative commons )?(?:atribución|reconocimiento) compartirigual",
    ),
    ("cc-by-sa-2.0", "cc commons", f"{_CC} {_SA} {_VERSION_PREFIX}2 0"),
    ("cc-by-sa-2.5", "cc commons", f"{_CC} {_SA} {_VERSION_PREFIX}2 5"),
    ("cc-by-sa-3.0", "cc commons", f"{_CC} {_SA} (?:{_LICENSE} )?{_VERSION_PREFIX}3 0"),
    ("cc-by-sa-4.0", "cc commons", f"{_CC} {_SA} (?:{_LICENSE} )?{_VERSION_PREFIX}4 0"),
    ("cc-by-nd", "cc commons", f"{_CC} {_ND}"),
    ("cc-by-nd-3.0", "cc commons", f"{_CC} {_ND} {_VERSION_PREFIX}3 0"),
    ("cc-by-nd-4.0", "cc commons", f"{_CC} {_ND} {_VERSION_PREFIX}4 0"),
    ("cc-by-nc", "cc commons", f"{_CC} {_NC}"),
    (
        "cc-by-nc",
        "namensnennung",
        "(?:creative commons )?namensnennung nicht ?kommerziell",
    ),
    (
        "cc-by-nc",
        "commerciale",
        "(?:creative commons )?attribution pas d utilisation commerciale",
    ),
    (
        "cc-by-nc",
        "nocomercial",
        "(?:creative commons )?(?:atribución|reconocimiento) nocomercial",
    ),
    ("cc-by-nc-2.0", "cc commons", f"{_CC} {_NC} {_VERSION_PREFIX}2 0"),
    ("cc-by-nc-3.0", "cc commons", f"{_CC} {_NC} {_VERSION_PREFIX}3 0"),
    ("cc-by-nc-4.0", "cc commons", f"{_CC} {_NC} {_VERSION_PREFIX}4 0"),
    ("cc-by-nc-sa", "cc commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc-sa-2.0", "cc commons", f"{_CC} {_NC} {_SA} {_VERSION_PREFIX}2 0"),
    ("cc-by-nc-sa-3.0", "cc commons", f"{_CC} {_NC} {_SA} {_VERSION_PREFIX}3 0"),
    ("cc-by-nc-sa-4.0", "cc commons", f"{_CC} {_NC} {_SA} {_VERSION_PREFIX}4 0"),
    ("cc-by-nc-nd", "cc commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-nd-2.0", "cc commons", f"{_CC} {_NC} {_ND} {_VERSION_PREFIX}2 0"),
    ("cc-by-nc-nd-3.0", "cc commons", f"{_CC} {_NC} {_ND} {_VERSION_PREFIX}3 0"),
    ("cc-by-nc-nd-4.0", "cc commons", f"{_CC} {_NC} {_ND} {_VERSION_PREFIX}4 0"),
    ("cc0-1.0", "cc0 zero", "cc0(?: 1 0)?|(?:cc|creative commons) zero"),
    ("public-domain", "domain", "public domain mark"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("pddl-1.0", "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
    (
        "cdla-permissive",
        "permissive",
        f"(?:community data {_LICENSE} agreement|cdla) permissive",
    ),
    (
        "cdla-sharing",
        "sharing",
        f"(?:community data {_LICENSE} agreement|cdla) sharing",
    ),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("ogl-canada", "canada", f"open government {_LICENSE} canada"),
    ("etalab-2.0", "ouverte etalab", "licence ouverte|etalab 2 0"),
    ("dl-de-by-2.0", "datenlizenz", "datenlizenz deutschland namensnennung"),
    ("dl-de-zero-2.0", "datenlizenz", "datenlizenz deutschland zero"),
    ("lal", "art", f"free art {_LICENSE}|licence art libre"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("eula", "agreement", f"end user {_LICENSE} agreement"),
)

_MENTIONS = (
    ("gpl", "gpl", "(?:gnu|under the) gpl|gpl licen[cs]ed?"),
    ("lgpl", "lgpl", "lgpl"),
    ("agpl", "agpl", "agpl"),
    ("gfdl", "gfdl", "gfdl"),
    ("cddl", "cddl", "cddl"),
    ("eupl", "eupl", "eupl"),
    ("cecill", "cecill", "cecill"),
    ("wtfpl", "wtfpl", "wtfpl"),
    (
        "creative-commons",
        "commons",
        f"creative commons (?:{_LICENSE}|lizenz)|(?:licence|licencia) creative commons",
    ),
    ("public-domain", "domain", "(?:is|are) in the public domain"),
    (
        "public-domain",
        "gemeinfrei domaine dominio",
        "gemeinfrei|dans le domaine public|de dominio público",
    ),
    ("all-rights-reserved", "reserved", "all rights reserved"),
    ("all-rights-reserved", "vorbehalten", "alle rechte vorbehalten"),
    ("all-rights-reserved", "réservés", "tous droits réservés"),
    (
        "all-rights-reserved",
        "reservados",
        "todos (?:los derechos|os direitos) reservados",
    ),
    ("all-rights-reserved", "riservati", "tutti i diritti riservati"),
)

# The four most common license families are always reported when named, even inside a more specific match.
_BASE_PHRASES = (
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
)

SIGNATURES = tuple(
    LicenseSignature(label, tuple(keywords.split()), pattern, evidence)
    for evidence, entries in (
        (EXCLUSION, _EXCLUSIONS),
        (TAG, _TAGS),
        (NOTICE, _NOTICES),
        (ADDRESS, _ADDRESSES),
        (TITLE, _TITLES),
        (MENTION, _MENTIONS),
        (BASE_PHRASE, _BASE_PHRASES),
    )
    for label, keywords, pattern in entries
)
