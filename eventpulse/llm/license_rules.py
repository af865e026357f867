"""License detection rules, ordered from strongest to weakest evidence.

Patterns are matched against a text's normalized words joined by single spaces, so "GPL-3.0" becomes
"gpl 3 0". Every match must contain one of the rule's keywords as a whole word. Most labels are
lowercase SPDX identifiers.
"""

from typing import NamedTuple


class Rule(NamedTuple):
    """A detection rule. Unlabelled rules only suppress others; `base` matches are always reported."""

    label: str | None
    keywords: str
    pattern: str
    confidence: float
    base: bool = False


_LICENSE = "licen[sc]e"
# Separator between a license name and its version number.
_VERSION_PREFIX = "(?: version| ver| v)? v?"
_SPDX_TAG = "spdx license identifier"
_LICENSED_UNDER = "(?:licen[sc]ed|released|distributed|published|available) under(?: the terms of)?(?: the| a)?"
_GPL = f"general public {_LICENSE}"
_BY_FSF = "(?: as published by the free software foundation)?(?: either)?"
_GNU_SITE = "gnu org licenses(?: old licenses)?"
_OSI_SITE = "opensource org licenses?"
_CC_SITE = "creativecommons org licenses"
_CC = f"creative commons(?: {_LICENSE})? attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"

# Statements that name a license without granting it.
_NEGATIONS = [
    (
        None,
        "gpl lgpl agpl",
        f"(?:not|never|no longer) {_LICENSED_UNDER}(?: gnu)? [al]?gpl(?:{_VERSION_PREFIX}[123](?: [01])?)?",
    ),
    (
        None,
        "gnu",
        f"(?:not|never|no longer) {_LICENSED_UNDER} gnu {_GPL}(?:{_VERSION_PREFIX}[123](?: 0)?)?",
    ),
    (
        None,
        "mit bsd",
        f"(?:not|never|no longer) {_LICENSED_UNDER} (?:mit|bsd)(?: {_LICENSE})?",
    ),
    (
        None,
        "apache",
        f"(?:not|never|no longer) {_LICENSED_UNDER} apache(?: {_LICENSE})?(?:{_VERSION_PREFIX}2(?: 0)?)?",
    ),
    (None, "domain", "not(?: yet)? in the public domain"),
    (None, "gpl", "(?:gpl (?:in)?compatible|(?:in)?compatible with the(?: gnu)? gpl)"),
    (None, "cc", "cc by (?:e ?mail|mail|fax|post|mistake|accident|default)"),
]

# Machine-readable tags.
_SPDX_IDENTIFIERS = [
    ("0bsd", "spdx", f"{_SPDX_TAG} 0bsd"),
    ("agpl-3.0", "spdx", f"{_SPDX_TAG} agpl 3 0"),
    ("apache-2.0", "spdx", f"{_SPDX_TAG} apache 2 0"),
    ("artistic-2.0", "spdx", f"{_SPDX_TAG} artistic 2 0"),
    ("bsd-2-clause", "spdx", f"{_SPDX_TAG} bsd 2 clause"),
    ("bsd-3-clause", "spdx", f"{_SPDX_TAG} bsd 3 clause"),
    ("bsl-1.0", "spdx", f"{_SPDX_TAG} bsl 1 0"),
    ("busl-1.1", "spdx", f"{_SPDX_TAG} busl 1 1"),
    ("cc0-1.0", "spdx", f"{_SPDX_TAG} cc0 1 0"),
    ("epl-1.0", "spdx", f"{_SPDX_TAG} epl 1 0"),
    ("epl-2.0", "spdx", f"{_SPDX_TAG} epl 2 0"),
    ("eupl-1.2", "spdx", f"{_SPDX_TAG} eupl 1 2"),
    ("gpl-2.0", "spdx", f"{_SPDX_TAG} gpl 2 0"),
    ("gpl-3.0", "spdx", f"{_SPDX_TAG} gpl 3 0"),
    ("isc", "spdx", f"{_SPDX_TAG} isc"),
    ("lgpl-2.1", "spdx", f"{_SPDX_TAG} lgpl 2 1"),
    ("lgpl-3.0", "spdx", f"{_SPDX_TAG} lgpl 3 0"),
    ("mit-0", "spdx", f"{_SPDX_TAG} mit 0"),
    ("mit", "spdx", f"{_SPDX_TAG} mit"),
    ("mpl-2.0", "spdx", f"{_SPDX_TAG} mpl 2 0"),
    (
        "proprietary",
        "spdx",
        f"{_SPDX_TAG} licenseref(?: [a-z0-9]+)? (?:proprietary|commercial)",
    ),
    ("unlicense", "spdx", f"{_SPDX_TAG} unlicense"),
    ("zlib", "spdx", f"{_SPDX_TAG} zlib"),
]

# URLs of published license texts.
_LICENSE_URLS = [
    ("agpl-3.0", "gnu", f"{_GNU_SITE} agpl(?: 3 0)?"),
    ("gfdl", "gnu", "gnu org (?:licenses|copyleft) fdl"),
    ("gpl-2.0", "gnu", f"{_GNU_SITE} gpl 2 0"),
    ("gpl-3.0", "gnu", f"{_GNU_SITE} gpl 3 0"),
    ("gpl", "gnu", "gnu org (?:licenses|copyleft) gpl"),
    ("lgpl-2.1", "gnu", f"{_GNU_SITE} lgpl 2 1"),
    ("lgpl-3.0", "gnu", f"{_GNU_SITE} lgpl 3 0"),
    ("apache-1.1", "apache", "apache org licenses license 1 1"),
    ("apache-2.0", "apache", "apache org licenses license 2 0"),
    ("bsd-2-clause", "opensource", f"{_OSI_SITE} bsd (?:2 clause|license php)"),
    ("bsd-3-clause", "opensource", f"{_OSI_SITE} bsd 3 clause"),
    ("isc", "opensource", f"{_OSI_SITE} isc"),
    ("mit", "opensource", f"{_OSI_SITE} mit(?: license)?"),
    ("mit", "mit", "mit license org"),
    ("bsl-1.0", "boost", "boost org license 1 0 txt"),
    ("cc-by-nc-nd", "creativecommons", f"{_CC_SITE} by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "creativecommons", f"{_CC_SITE} by nc sa"),
    ("cc-by-nc", "creativecommons", f"{_CC_SITE} by nc"),
    ("cc-by-nd", "creativecommons", f"{_CC_SITE} by nd"),
    ("cc-by-sa", "creativecommons", f"{_CC_SITE} by sa"),
    ("cc-by", "creativecommons", f"{_CC_SITE} by"),
    ("cc0-1.0", "creativecommons", "creativecommons org publicdomain zero"),
    ("public-domain", "creativecommons", "creativecommons org publicdomain mark"),
    ("cecill", "cecill", "cecill info licences"),
    ("epl-1.0", "eclipse", "eclipse org legal epl v10"),
    ("epl-2.0", "eclipse", "eclipse org legal epl (?:2 0|v20)"),
    ("lppl", "lppl", "latex project org lppl"),
    ("mpl-1.1", "mozilla", "mozilla org(?: en us)? mpl(?: mpl)? 1 1"),
    ("mpl-2.0", "mozilla", "mozilla org(?: en us)? mpl 2 0"),
    ("odbl-1.0", "opendatacommons", "opendatacommons org licenses odbl"),
    ("odc-by-1.0", "opendatacommons", "opendatacommons org licenses by"),
    ("pddl-1.0", "opendatacommons", "opendatacommons org licenses pddl"),
    ("ofl-1.1", "sil openfontlicense", "scripts sil org ofl|openfontlicense org"),
    (
        "ogl-uk",
        "nationalarchives",
        "nationalarchives gov uk doc open government licence",
    ),
    ("php-3.01", "php", "php net license 3 01"),
    ("unicode", "unicode", "unicode org (?:copyright html|license txt)"),
    ("unlicense", "unlicense", "unlicense org"),
    ("wtfpl", "wtfpl", "wtfpl net"),
]

# Phrases taken from the license texts.
_LICENSE_PHRASES = [
    (
        "agpl-3.0",
        "remotely",
        "all users interacting with it remotely through a computer network",
    ),
    (
        "apache-2.0",
        "asf",
        "licensed to the apache software foundation asf under one or more",
    ),
    (
        "apache-2.0",
        "reproduction",
        "terms and conditions for use reproduction and distribution",
    ),
    (
        "artistic",
        "semblance",
        "some semblance of artistic control over the development",
    ),
    (
        "artistic",
        "perl",
        "under the same terms as (?:perl|the perl 5 programming language system) itself",
    ),
    ("beerware", "beer", "you think this stuff is worth it you can buy me a beer"),
    (
        "bsd-4-clause",
        "advertising",
        "all advertising materials mentioning features or use of this software",
    ),
    (
        "bsd-3-clause",
        "endorse",
        "(?:may|shall)(?: not)? be used to endorse or promote products derived from",
    ),
    ("bsd", "redistribution", "redistribution and use in source and binary forms"),
    (
        "bsl-1.0",
        "hereby",
        "permission is hereby granted free of charge to any person or organization",
    ),
    (
        "cc0-1.0",
        "waived",
        "ha(?:s|ve) waived all copyright and related or neighbou?ring rights",
    ),
    (
        "cecill",
        "cecill",
        f"governed by the cecill(?: [bc])? {_LICENSE} under french law",
    ),
    (
        "fsfap",
        "royalty",
        "are permitted in any medium without royalty provided the copyright notice",
    ),
    ("gfdl", "invariant", "with no invariant sections(?: with)? no front cover texts"),
    (
        "gpl-3.0",
        "copyleft",
        "is a free copyleft license for software and other kinds of works the licenses",
    ),
    (
        "hpnd",
        "supporting",
        "and this permission notice appear in supporting documentation",
    ),
    ("ijg", "jpeg", "based in part on the work of the independent jpeg group"),
    (
        "isc",
        "hereby",
        "for any purpose with or without fee is hereby granted provided that",
    ),
    (
        "0bsd",
        "hereby",
        "for any purpose with or without fee is hereby granted the software is",
    ),
    ("json", "evil", "the software shall be used for good not evil"),
    (
        "ofl-1.1",
        "hereby",
        "hereby granted free of charge to any person obtaining a copy of the font software",
    ),
    (
        "mit",
        "hereby",
        "hereby granted free of charge to any person obtaining a copy of this software",
    ),
    ("mpl-2.0", "mpl", "if a copy of the mpl was not distributed with this file"),
    ("ms-pl", "governs", "this license governs use of the accompanying software"),
    ("ncsa", "restriction", "to deal with the software without restriction"),
    (
        "openssl",
        "openssl",
        "developed by the openssl project for use in the openssl toolkit",
    ),
    (
        "postgresql",
        "hereby",
        "without fee and without a written agreement is hereby granted",
    ),
    (
        "psf-2.0",
        "psf",
        "license agreement is between the python software foundation psf",
    ),
    (
        "public-domain",
        "disclaims",
        "the authors? disclaims copyright to this source code",
    ),
    ("ruby", "ruby", f"under the same (?:terms|{_LICENSE}) as ruby"),
    (
        "unlicense",
        "unencumbered",
        "free and unencumbered software released into the public domain",
    ),
    (
        "zlib",
        "misrepresented",
        "the origin of this software must not be misrepresented",
    ),
]

# License names with a version or variant.
_EXACT_NAMES = [
    (
        "agpl-3.0",
        "affero",
        f"(?:gnu )?affero (?:{_GPL}|gpl){_BY_FSF}{_VERSION_PREFIX}3(?: 0)?",
    ),
    ("agpl-3.0", "agpl agpl3 agplv3", f"agpl(?:v?|{_VERSION_PREFIX})3(?: 0)?"),
    (
        "lgpl-2.0",
        "library",
        f"(?:gnu )?library {_GPL}{_BY_FSF}{_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "lgpl-2.1",
        "lesser",
        f"(?:gnu )?lesser {_GPL}{_BY_FSF}{_VERSION_PREFIX}2(?: [01])?",
    ),
    ("lgpl-2.1", "lgpl lgpl2 lgplv2", f"lgpl(?:v?|{_VERSION_PREFIX})2 1"),
    ("lgpl-3.0", "lesser", f"(?:gnu )?lesser {_GPL}{_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("lgpl-3.0", "lgpl lgpl3 lgplv3", f"lgpl(?:v?|{_VERSION_PREFIX})3(?: 0)?"),
    ("gpl-1.0", "gnu", f"gnu {_GPL}{_BY_FSF}{_VERSION_PREFIX}1(?: 0)?"),
    ("gpl-2.0", "gnu", f"gnu {_GPL}(?: gpl)?{_BY_FSF}{_VERSION_PREFIX}2(?: 0)?"),
    ("gpl-2.0", "gnu", f"version 2 of the gnu {_GPL}"),
    ("gpl-2.0", "gpl gpl2 gplv2", f"(?:gnu )?gpl(?:v?|{_VERSION_PREFIX})2(?: 0)?"),
    ("gpl-3.0", "gnu", f"gnu {_GPL}(?: gpl)?{_BY_FSF}{_VERSION_PREFIX}3(?: 0)?"),
    ("gpl-3.0", "gnu", f"version 3 of the gnu {_GPL}"),
    ("gpl-3.0", "gpl gpl3 gplv3", f"(?:gnu )?gpl(?:v?|{_VERSION_PREFIX})3(?: 0)?"),
    (
        "gfdl-1.2",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl){_VERSION_PREFIX}1 2",
    ),
    (
        "gfdl-1.3",
        "gnu gfdl",
        f"(?:gnu free documentation {_LICENSE}|gfdl){_VERSION_PREFIX}1 3",
    ),
    (
        "afl-2.1",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl){_VERSION_PREFIX}2 1",
    ),
    (
        "afl-3.0",
        "academic afl",
        f"(?:academic free {_LICENSE}|afl){_VERSION_PREFIX}3 0",
    ),
    ("apache-1.1", "apache", f"apache(?: software)? {_LICENSE}{_VERSION_PREFIX}1 1"),
    (
        "apache-2.0",
        "apache",
        f"apache(?: software)? {_LICENSE}{_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "apache-2.0",
        "apache apache2",
        f"apache(?:{_VERSION_PREFIX})?2(?: 0)? {_LICENSE}d?",
    ),
    ("apache-2.0", "apache", f"{_LICENSED_UNDER} apache{_VERSION_PREFIX}2(?: 0)?"),
    (
        "apsl-2.0",
        "apple apsl",
        f"(?:apple public source {_LICENSE}|apsl){_VERSION_PREFIX}2 0",
    ),
    ("artistic-1.0", "artistic", f"artistic {_LICENSE}{_VERSION_PREFIX}1(?: 0)?"),
    ("artistic-2.0", "artistic", f"artistic {_LICENSE}{_VERSION_PREFIX}2(?: 0)?"),
    ("0bsd", "bsd 0bsd", "0bsd|bsd zero clause|zero clause bsd"),
    ("bsd-2-clause", "bsd", "bsd (?:2|two) clause|(?:2|two) clause bsd"),
    ("bsd-2-clause", "bsd freebsd", f"(?:simplified bsd|freebsd) {_LICENSE}"),
    ("bsd-3-clause-clear", "bsd", f"clear bsd {_LICENSE}|bsd 3 clause clear"),
    ("bsd-3-clause", "bsd", "bsd (?:3|three) clause|(?:3|three) clause bsd"),
    ("bsd-3-clause", "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ("bsd-4-clause", "bsd", f"bsd 4 clause|4 clause bsd|original bsd {_LICENSE}"),
    ("bsl-1.0", "boost", f"boost software {_LICENSE}(?:{_VERSION_PREFIX}1 0)?"),
    ("busl-1.1", "business", f"business source {_LICENSE}(?:{_VERSION_PREFIX}1 1)?"),
    ("cc-by-nc-nd", "cc", "cc by (?:nc nd|nd nc)"),
    ("cc-by-nc-sa", "cc", "cc by nc sa"),
    ("cc-by-nc", "cc", "cc by nc"),
    ("cc-by-nd", "cc", "cc by nd"),
    ("cc-by-sa", "cc", "cc by sa"),
    ("cc-by", "cc", "cc by (?:[1-4] 0|2 5)"),
    ("cc-by-nc-nd", "commons", f"{_CC} {_NC} {_ND}"),
    ("cc-by-nc-sa", "commons", f"{_CC} {_NC} {_SA}"),
    ("cc-by-nc", "commons", f"{_CC} {_NC}"),
    ("cc-by-nd", "commons", f"{_CC} {_ND}"),
    ("cc-by-sa", "commons", f"{_CC} {_SA}"),
    ("cc-by-nc", "commons", f"{_CC} pas d(?: |’)utilisation commerciale"),
    ("cc-by-sa", "commons", f"{_CC} partage dans les mêmes conditions"),
    ("cc-by", "commons", _CC),
    (
        "cc-by-nc",
        "namensnennung",
        "namensnennung (?:nicht ?kommerziell|keine kommerzielle nutzung)",
    ),
    ("cc-by-nd", "namensnennung", "namensnennung keine bearbeitung(?:en)?"),
    (
        "cc-by-sa",
        "namensnennung",
        "namensnennung weitergabe unter gleichen bedingungen",
    ),
    (
        "cc-by-nc",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) no ?comercial",
    ),
    (
        "cc-by-sa",
        "atribución reconocimiento",
        "(?:atribución|reconocimiento) compartir ?igual",
    ),
    (
        "cc-by",
        "commons",
        "creative commons (?:namensnennung|atribución|reconocimiento|paternité)",
    ),
    ("cc0-1.0", "cc0 commons", "cc0(?: 1 0)?|creative commons zero"),
    (
        "cddl-1.0",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl){_VERSION_PREFIX}1 0",
    ),
    (
        "cddl-1.1",
        "distribution cddl",
        f"(?:common development and distribution {_LICENSE}|cddl){_VERSION_PREFIX}1 1",
    ),
    (
        "cdla-permissive",
        "permissive",
        "(?:community data license agreement|cdla) permissive",
    ),
    ("cdla-sharing", "sharing", "(?:community data license agreement|cdla) sharing"),
    ("cecill-2.1", "cecill", f"cecill(?: {_LICENSE})?{_VERSION_PREFIX}2 1"),
    ("cecill-b", "cecill", "cecill b"),
    ("cecill-c", "cecill", "cecill c"),
    (
        "dl-de-by-2.0",
        "datenlizenz",
        f"datenlizenz deutschland(?: –)? namensnennung{_VERSION_PREFIX}2 0",
    ),
    ("ecl-2.0", "educational", f"educational community {_LICENSE}{_VERSION_PREFIX}2 0"),
    (
        "elastic-2.0",
        "elastic elv2",
        f"elastic {_LICENSE}{_VERSION_PREFIX}2(?: 0)?|elv2",
    ),
    (
        "epl-1.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl){_VERSION_PREFIX}1 0",
    ),
    (
        "epl-2.0",
        "eclipse epl",
        f"(?:eclipse public {_LICENSE}|epl){_VERSION_PREFIX}2 0",
    ),
    ("etalab-2.0", "ouverte etalab", f"(?:licence ouverte|etalab){_VERSION_PREFIX}2 0"),
    (
        "eupl-1.1",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl){_VERSION_PREFIX}1 1",
    ),
    (
        "eupl-1.2",
        "european eupl",
        f"(?:european union public {_LICENSE}|eupl){_VERSION_PREFIX}1 2",
    ),
    (
        "lppl-1.3",
        "latex lppl",
        f"(?:latex project public {_LICENSE}|lppl)(?: either)?{_VERSION_PREFIX}1 3[abc]?",
    ),
    ("mit-0", "mit", f"mit no attribution|mit 0 {_LICENSE}"),
    ("mit", "mit", f"{_LICENSED_UNDER} mit(?: {_LICENSE})?"),
    (
        "mpl-1.1",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl){_VERSION_PREFIX}1 1",
    ),
    (
        "mpl-2.0",
        "mozilla mpl",
        f"(?:mozilla public {_LICENSE}|mpl){_VERSION_PREFIX}2(?: 0)?",
    ),
    (
        "mulanpsl-2.0",
        "mulan",
        f"mulan (?:psl|permissive software {_LICENSE}){_VERSION_PREFIX}2",
    ),
    ("ofl-1.1", "font ofl", f"(?:open font {_LICENSE}|ofl){_VERSION_PREFIX}1 1"),
    (
        "osl-3.0",
        "software osl",
        f"(?:open software {_LICENSE}|osl){_VERSION_PREFIX}3 0",
    ),
    (
        "php-3.01",
        "php",
        f"php {_LICENSE}{_VERSION_PREFIX}3 01|version 3 01 of the php {_LICENSE}",
    ),
    ("polyform-noncommercial", "polyform", f"polyform {_NC}"),
    ("polyform-shield", "polyform", "polyform shield"),
    ("polyform-small-business", "polyform", "polyform small business"),
    ("zpl-2.1", "zope zpl", f"(?:zope public {_LICENSE}|zpl){_VERSION_PREFIX}2 1"),
]

# Base phrases, reported as mentions even when they overlap other matches.
_BASE_NAMES = [
    ("gpl", "gnu", "gnu general public license"),
    ("apache", "apache", "apache license"),
    ("cc-by", "cc", "cc by"),
    ("mit", "mit", "mit license"),
]

# License names without a version.
_NAMES = [
    ("agpl", "affero", f"(?:gnu )?affero (?:{_GPL}|gpl)"),
    ("agpl", "agpl", f"(?:{_LICENSED_UNDER}|gnu) agpl|agpl {_LICENSE}d?"),
    ("lgpl", "lesser library", f"(?:gnu )?(?:lesser|library)(?: gnu)? {_GPL}"),
    ("lgpl", "lgpl", f"(?:{_LICENSED_UNDER}|gnu) lgpl|lgpl {_LICENSE}d?"),
    ("gpl", "general", f"(?:gnu )?{_GPL}"),
    ("gpl", "gpl", f"(?:{_LICENSED_UNDER}|gnu) gpl|gpl {_LICENSE}d?"),
    (
        "gpl",
        "gnu",
        "licence publique générale(?: de)? gnu|licencia pública general(?: de)? gnu",
    ),
    ("gfdl", "gnu gfdl", f"gnu (?:free documentation {_LICENSE}|fdl)|gfdl"),
    ("afl", "academic", f"academic free {_LICENSE}"),
    (
        "apache",
        "apache",
        f"apache (?:software {_LICENSE}|licence|lizenz)|licenc(?:e|ia) apache",
    ),
    (
        "artistic",
        "artistic",
        f"(?:perl|clarified|{_LICENSED_UNDER}) artistic {_LICENSE}",
    ),
    ("beerware", "beer beerware", f"beer ?ware {_LICENSE}"),
    ("blueoak-1.0.0", "oak", f"blue oak model {_LICENSE}"),
    ("bsd", "bsd", f"bsd(?: style| like)? (?:{_LICENSE}d?|lizenz)"),
    ("cddl", "distribution", f"common development and distribution {_LICENSE}"),
    ("cecill", "cecill", f"cecill {_LICENSE}|licence cecill"),
    (
        "commons-clause",
        "commons",
        f"commons clause(?: {_LICENSE})? (?:condition|restriction)",
    ),
    ("cpal-1.0", "attribution", f"common public attribution {_LICENSE}"),
    ("cpl-1.0", "license licence", f"common public {_LICENSE}"),
    ("edl-1.0", "eclipse", f"eclipse distribution {_LICENSE}"),
    ("epl", "eclipse", f"eclipse public {_LICENSE}"),
    ("erlpl-1.1", "erlang", f"erlang public {_LICENSE}"),
    (
        "eupl",
        "european eupl",
        f"european union public {_LICENSE}|{_LICENSED_UNDER} eupl",
    ),
    ("ftl", "freetype", f"freetype(?: project)? {_LICENSE}"),
    ("hippocratic", "hippocratic", f"hippocratic {_LICENSE}"),
    ("ipl-1.0", "ibm", f"ibm public {_LICENSE}"),
    ("isc", "isc", f"isc {_LICENSE}d?"),
    ("lal", "license licence", f"free art {_LICENSE}|licence art libre"),
    ("lppl", "latex", f"latex project public {_LICENSE}"),
    (
        "mit",
        "mit",
        f"mit(?: x11| style) {_LICENSE}|mit licen(?:ce|[sc]ed)|licenc(?:e|ia) mit",
    ),
    ("mit", "expat x11", f"(?:expat|x11) {_LICENSE}"),
    ("mpl", "mozilla", f"mozilla public {_LICENSE}"),
    ("ms-pl", "microsoft", f"microsoft (?:public|permissive) {_LICENSE}"),
    ("ms-rl", "microsoft", f"microsoft reciprocal {_LICENSE}"),
    ("nasa-1.3", "nasa", "nasa open source agreement"),
    ("ncsa", "ncsa", f"ncsa(?: open source)? {_LICENSE}"),
    ("npl", "netscape", f"netscape public {_LICENSE}"),
    ("odbl-1.0", "database odbl", f"open database {_LICENSE}|odbl"),
    ("odc-by-1.0", "commons odc", f"open data commons attribution {_LICENSE}|odc by"),
    ("ofl", "font", f"open font {_LICENSE}"),
    ("ogl-uk", "government", f"open government {_LICENSE}"),
    ("oldap", "openldap", f"openldap public {_LICENSE}"),
    ("openrail", "openrail rail", f"openrail(?: m)?|open rail(?: m)? {_LICENSE}"),
    ("openssl", "openssl ssleay", f"(?:openssl|ssleay) {_LICENSE}"),
    ("opl", "publication", f"open publication {_LICENSE}"),
    ("pddl-1.0", "dedication", f"public domain dedication(?: and)? {_LICENSE}"),
    ("postgresql", "postgresql", f"postgresql {_LICENSE}"),
    ("psf-2.0", "python psf", f"(?:python software foundation|psf) {_LICENSE}"),
    ("sleepycat", "sleepycat", f"sleepycat(?: public)? {_LICENSE}"),
    (
        "sspl-1.0",
        "server sspl",
        f"server side public {_LICENSE}|{_LICENSED_UNDER} sspl",
    ),
    ("unicode", "unicode", f"unicode(?: inc)? {_LICENSE}"),
    ("unlicense", "unlicense", "the unlicense"),
    ("upl-1.0", "permissive", f"universal permissive {_LICENSE}"),
    ("vim", "vim", f"vim {_LICENSE}"),
    (
        "w3c",
        "w3c",
        f"w3c (?:software|document)(?: and document)?(?: notice and)? {_LICENSE}",
    ),
    ("wtfpl", "wtfpl", "wtfpl"),
    ("zlib", "zlib", f"zlib(?: libpng)? {_LICENSE}"),
    ("zpl", "zope", f"zope public {_LICENSE}"),
]

# Copyright and usage notices that do not name a license.
_NOTICES = [
    ("proprietary", "reserved", "all rights(?: are)? reserved"),
    ("proprietary", "vorbehalten", "alle rechte vorbehalten"),
    ("proprietary", "droits", "tous(?: les)? droits (?:réservés|reserves)"),
    (
        "proprietary",
        "derechos",
        "todos los derechos reservados|reservados todos los derechos",
    ),
    ("proprietary", "diritti", "tutti i diritti(?: sono)? riservati"),
    ("proprietary", "direitos", "todos os direitos reservados"),
    ("proprietary", "voorbehouden", "alle rechten voorbehouden"),
    (
        "proprietary",
        "confidential",
        "proprietary and confidential|confidential and proprietary",
    ),
    ("proprietary", "license licence", f"end user {_LICENSE} agreement"),
    ("no-redistribution", "reproduced", "no part of this [a-z]+ may be reproduced"),
    ("no-redistribution", "redistributed", "may not be(?: [a-z]+){0,5} redistributed"),
    (
        "no-redistribution",
        "prohibited",
        "unauthori[sz]ed (?:copying|reproduction)(?: [a-z]+){0,9} prohibited",
    ),
    ("no-redistribution", "nachdruck", "nachdruck(?: [a-z]+){0,4} verboten"),
    ("no-redistribution", "interdite", "reproduction(?: [a-z]+){0,4} interdite"),
    ("no-redistribution", "prohibida", "prohibida (?:la|su) reproducción"),
    (
        "non-commercial",
        "commercial noncommercial",
        f"for(?: personal)?(?: and)? {_NC} (?:use|purposes) only",
    ),
    (
        "non-commercial",
        "commercial",
        "not(?: be used)? for(?: any)? commercial (?:use|purposes?)",
    ),
    (
        "non-commercial",
        "academic educational",
        "for (?:academic|educational)(?: research)? (?:use|purposes) only",
    ),
    (
        "no-mining",
        "mining",
        "text and data mining(?: [a-z]+){0,6} (?:reserved|prohibited)",
    ),
    (
        "no-mining",
        "train training",
        "not be used (?:to train|for training)(?: [a-z]+){0,3} models?",
    ),
    (
        "public-domain",
        "domain",
        "(?:released|placed|dedicated) (?:in|into|to) the public domain",
    ),
    ("public-domain", "domain", "this [a-z]+ is in the public domain"),
    ("public-domain", "gemeinfrei", "ist gemeinfrei"),
    (
        "public-domain",
        "domaine dominio",
        "est dans le domaine public|es de dominio público",
    ),
    ("some-rights-reserved", "reserved", "some rights reserved"),
]

RULES = (
    *(Rule(*signature, confidence=0.0) for signature in _NEGATIONS),
    *(Rule(*signature, confidence=1.0) for signature in _SPDX_IDENTIFIERS),
    *(Rule(*signature, confidence=0.95) for signature in _LICENSE_URLS),
    *(Rule(*signature, confidence=0.9) for signature in _LICENSE_PHRASES),
    *(Rule(*signature, confidence=0.85) for signature in _EXACT_NAMES),
    *(Rule(*signature, confidence=0.7, base=True) for signature in _BASE_NAMES),
    *(Rule(*signature, confidence=0.7) for signature in _NAMES),
    *(Rule(*signature, confidence=0.5) for signature in _NOTICES),
)
