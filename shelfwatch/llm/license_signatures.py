"""License signatures: license names, standard notices and distinctive clauses.

Each pattern is a regex over normalized text: lowercase words joined by single spaces, so "CC BY-NC
4.0" becomes ``cc by nc 4 0``. Patterns match whole words only, and every match must contain the
rule's keyword. Labels identify a license, plus its major version where the terms differ.
"""

from typing import NamedTuple

# Priorities, lowest first: passing mention, exact license name, license grant, verbatim clause.
MENTION, NAME, GRANT, CLAUSE = range(4)
CONFIDENCE = {MENTION: 0.4, NAME: 0.75, GRANT: 0.9, CLAUSE: 0.99}


class Signature(NamedTuple):
    """A license detection rule. Ties between rules of equal priority go to the earlier rule."""

    label: str
    priority: int
    keyword: str
    pattern: str


_UNDER = (
    "(?:licen[cs]ed|released|distributed|available|published|provided|offered) under "
    "(?:the terms of )?(?:the |an? )?"
)
_LICENSE = "licen[cs]e"
_SPDX = "spdx license identifier "
_VERSION_PREFIX = "(?:version |ver |v ?)?"
_FSF = "(?:as published by the free software foundation )?(?:either )?"
_GPL = f"general public {_LICENSE} (?:[al]?gpl )?{_FSF}{_VERSION_PREFIX}"
_CC = "creative commons attribution"
_NC = "non ?commercial"
_ND = "no ?deriv(?:s|atives|ative works)"
_SA = "share ?alike"


def _gap_pattern(max_words: int) -> str:
    return f"(?: [^ ]+){{0,{max_words}}}? "


_RULES_BY_LABEL = {
    "mit": (
        (
            CLAUSE,
            "hereby",
            "permission is hereby granted free of charge to any person obtaining a copy of this "
            "software",
        ),
        (
            CLAUSE,
            "portions",
            "shall be included in all copies or substantial portions of the software",
        ),
        (GRANT, "mit", f"{_UNDER}mit(?! 0| no attribution)(?: {_LICENSE})?"),
        (GRANT, "spdx", f"{_SPDX}mit"),
        (GRANT, "mit", f"governed by (?:an?|the) mit (?:style )?{_LICENSE}"),
        (NAME, "mit", "mit licen[cs]ed?"),
        (NAME, "mit", "(?:licen[cs]e|licencia|licenza|licença) mit"),
        (NAME, "lizenz", "(?:der|die|einer) mit lizenz"),
        (NAME, "opensource", "opensource org licen[cs]es? mit"),
        (NAME, "expat", f"expat {_LICENSE}"),
    ),
    "mit-0": (
        (GRANT, "spdx", f"{_SPDX}mit 0"),
        (NAME, "attribution", "mit no attribution"),
    ),
    "x11": (
        (CLAUSE, "consortium", "the name of the x consortium shall not be used"),
        (NAME, "x11", f"x11 {_LICENSE}"),
    ),
    "apache-2": (
        (
            CLAUSE,
            "compliance",
            "you may not use this file except in compliance with the license you may obtain",
        ),
        (
            CLAUSE,
            "reproduction",
            "terms and conditions for use reproduction and distribution",
        ),
        (
            GRANT,
            "apache",
            f"{_UNDER}apache (?:software )?(?:{_LICENSE} )?{_VERSION_PREFIX}2(?: 0)?",
        ),
        (
            GRANT,
            "asf",
            "licensed to the apache software foundation asf under one or more",
        ),
        (GRANT, "spdx", f"{_SPDX}apache 2 0"),
        (NAME, "apache", f"apache (?:software )?{_LICENSE} {_VERSION_PREFIX}2(?: 0)?"),
        (NAME, "apache", f"apache {_VERSION_PREFIX}2(?: 0)? licen[cs]ed?"),
        (NAME, "apache", "apache org licenses license 2 0"),
        (
            NAME,
            "apache",
            f"(?:licen[cs]e|licencia|lizenz) apache {_VERSION_PREFIX}2(?: 0)?",
        ),
    ),
    "apache-1": (
        (
            CLAUSE,
            "apache",
            "products derived from this software may not be called apache",
        ),
        (
            GRANT,
            "apache",
            f"(?:{_UNDER})?apache (?:software )?{_LICENSE} {_VERSION_PREFIX}1 [01]",
        ),
    ),
    "apache": ((MENTION, "apache", f"apache (?:software )?{_LICENSE}"),),
    "gpl-3": (
        (
            CLAUSE,
            "copyleft",
            "the gnu general public license is a free copyleft license",
        ),
        (GRANT, "gnu", f"{_UNDER}gnu {_GPL}3"),
        (GRANT, "spdx", f"{_SPDX}gpl 3 0"),
        (NAME, "general", f"(?:gnu )?{_GPL}3"),
        (NAME, "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}3"),
        (NAME, "gplv3", "gplv3"),
        (NAME, "gpl3", "gpl3"),
        (NAME, "gnu", "gnu org licenses gpl 3 0"),
    ),
    "gpl-2": (
        (
            CLAUSE,
            "guarantee",
            "the gnu general public license is intended to guarantee your freedom to share and "
            "change free software",
        ),
        (GRANT, "gnu", f"{_UNDER}gnu {_GPL}2"),
        (GRANT, "spdx", f"{_SPDX}gpl 2 0"),
        (NAME, "general", f"(?:gnu )?{_GPL}2"),
        (NAME, "gpl", f"(?:gnu )?gpl {_VERSION_PREFIX}2"),
        (NAME, "gplv2", "gplv2"),
        (NAME, "gpl2", "gpl2"),
        (NAME, "gnu", "gnu org licenses (?:old licenses )?gpl 2 0"),
        (NAME, "gnu", f"version 2 of the gnu general public {_LICENSE}"),
    ),
    "gpl-1": ((NAME, "gnu", f"gnu {_GPL}1"),),
    "gpl": (
        (MENTION, "general", f"(?:gnu )?general public {_LICENSE}"),
        (MENTION, "gpl", "gnu gpl|gpl licen[cs]ed?|under the gpl"),
        (MENTION, "gnu", "licence publique générale gnu"),
        (MENTION, "gnu", "licencia pública general (?:de )?gnu"),
    ),
    "lgpl-3": (
        (GRANT, "spdx", f"{_SPDX}lgpl 3 0"),
        (NAME, "lesser", f"(?:gnu )?lesser {_GPL}3"),
        (NAME, "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}3"),
        (NAME, "lgplv3", "lgplv3"),
    ),
    "lgpl-2": (
        (GRANT, "spdx", f"{_SPDX}lgpl 2 [01]"),
        (NAME, "lesser", f"(?:gnu )?lesser {_GPL}2"),
        (
            NAME,
            "library",
            f"(?:gnu )?library general public {_LICENSE}(?: {_FSF}{_VERSION_PREFIX}2)?",
        ),
        (NAME, "lgpl", f"(?:gnu )?lgpl {_VERSION_PREFIX}2"),
        (NAME, "lgplv2", "lgplv2"),
    ),
    "lgpl": (
        (MENTION, "lesser", f"(?:gnu )?lesser general public {_LICENSE}"),
        (MENTION, "lgpl", "lgpl"),
    ),
    "agpl-3": (
        (
            CLAUSE,
            "remote",
            "remote network interaction use with the gnu general public license",
        ),
        (GRANT, "spdx", f"{_SPDX}agpl 3 0"),
        (NAME, "affero", f"(?:gnu )?affero {_GPL}3"),
        (NAME, "agpl", f"(?:gnu )?agpl {_VERSION_PREFIX}3"),
        (NAME, "agplv3", "agplv3"),
    ),
    "agpl": (
        (MENTION, "affero", f"(?:gnu )?affero (?:general public {_LICENSE}|gpl)"),
        (MENTION, "agpl", "agpl"),
    ),
    "gfdl": (
        (
            CLAUSE,
            "invariant",
            "with no invariant sections (?:with )?no front cover texts",
        ),
        (NAME, "documentation", f"gnu free documentation {_LICENSE}"),
        (NAME, "dokumentation", "gnu lizenz für freie dokumentation"),
        (MENTION, "gfdl", "gfdl"),
    ),
    "bsd-4-clause": (
        (
            CLAUSE,
            "advertising",
            f"redistribution and use in source and binary forms{_gap_pattern(110)}all advertising "
            f"materials mentioning features(?:{_gap_pattern(60)}endorse or promote products)?",
        ),
        (GRANT, "spdx", f"{_SPDX}bsd 4 clause"),
        (
            NAME,
            "bsd",
            f"(?:bsd (?:4|four) clause|(?:4 clause|four clause|original) bsd)(?: {_LICENSE})?",
        ),
    ),
    "bsd-3-clause": (
        (
            CLAUSE,
            "endorse",
            f"redistribution and use in source and binary forms{_gap_pattern(120)}endorse or promote "
            "products",
        ),
        (GRANT, "spdx", f"{_SPDX}bsd 3 clause"),
        (
            NAME,
            "bsd",
            f"(?:bsd (?:3|three) clause|(?:3|three) clause bsd)(?: {_LICENSE})?",
        ),
        (NAME, "bsd", f"(?:new|modified|revised) bsd {_LICENSE}"),
    ),
    "bsd-2-clause": (
        (
            CLAUSE,
            "redistribution",
            "redistribution and use in source and binary forms with or without modification",
        ),
        (GRANT, "spdx", f"{_SPDX}bsd 2 clause"),
        (
            NAME,
            "bsd",
            f"(?:bsd (?:2|two) clause|(?:2 clause|two clause|simplified) bsd)(?: {_LICENSE})?",
        ),
        (NAME, "freebsd", f"freebsd {_LICENSE}"),
    ),
    "0bsd": (
        (
            CLAUSE,
            "hereby",
            "permission to use copy modify and or distribute this software for any purpose with "
            "or without fee is hereby granted the software",
        ),
        (NAME, "0bsd", "0bsd"),
        (NAME, "bsd", f"(?:bsd zero clause|zero clause bsd)(?: {_LICENSE})?"),
    ),
    "bsd": ((MENTION, "bsd", "bsd (?:style )?licen[cs]ed?"),),
    "isc": (
        (
            CLAUSE,
            "hereby",
            "distribute this software for any purpose with or without fee is hereby granted",
        ),
        (GRANT, "spdx", f"{_SPDX}isc"),
        (NAME, "isc", f"isc licen[cs]ed?|{_LICENSE} isc"),
    ),
    "mpl-2": (
        (
            CLAUSE,
            "mozilla",
            "this source code form is subject to the terms of the mozilla public license",
        ),
        (NAME, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}2"),
        (NAME, "mpl", f"mpl {_VERSION_PREFIX}2 0"),
    ),
    "mpl-1": (
        (NAME, "mozilla", f"mozilla public {_LICENSE} {_VERSION_PREFIX}1"),
        (NAME, "mpl", f"mpl {_VERSION_PREFIX}1 [01]"),
    ),
    "mpl": ((MENTION, "mozilla", f"mozilla public {_LICENSE}"),),
    "epl-2": (
        (NAME, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}2"),
        (NAME, "epl", f"epl {_VERSION_PREFIX}2 0"),
    ),
    "epl-1": (
        (NAME, "eclipse", f"eclipse public {_LICENSE} {_VERSION_PREFIX}1"),
        (NAME, "epl", f"epl (?:{_VERSION_PREFIX}1 0|v10)"),
    ),
    "epl": ((MENTION, "eclipse", f"eclipse public {_LICENSE}"),),
    "cddl": (
        (NAME, "development", f"common development and distribution {_LICENSE}"),
        (NAME, "cddl", f"cddl (?:{_VERSION_PREFIX}1 [01]|{_LICENSE}|header start)"),
    ),
    "eupl": (
        (NAME, "european", f"european union public {_LICENSE}"),
        (NAME, "eupl", f"eupl {_VERSION_PREFIX}1 [012]|under the eupl"),
    ),
    "artistic": (
        (GRANT, "perl", "under the same terms as perl(?: 5)? itself"),
        (NAME, "artistic", f"artistic (?:{_LICENSE} )?{_VERSION_PREFIX}[12] 0"),
        (NAME, "artistic", f"(?:perl|under the) artistic {_LICENSE}"),
    ),
    "boost-1": (
        (
            CLAUSE,
            "executable",
            "solely in the form of machine executable object code generated by a source "
            "language processor",
        ),
        (GRANT, "spdx", f"{_SPDX}bsl 1 0"),
        (NAME, "boost", f"boost software {_LICENSE}"),
    ),
    "zlib": (
        (
            CLAUSE,
            "misrepresented",
            "the origin of this software must not be misrepresented",
        ),
        (GRANT, "spdx", f"{_SPDX}zlib"),
        (NAME, "zlib", f"zlib (?:libpng )?{_LICENSE}"),
    ),
    "unlicense": (
        (
            CLAUSE,
            "unencumbered",
            "free and unencumbered software released into the public domain",
        ),
        (NAME, "unlicense", "the unlicense|unlicense org|identifier unlicense"),
    ),
    "python-2": (
        (NAME, "python", f"python software foundation {_LICENSE}"),
        (NAME, "psf", f"psf (?:{_LICENSE}|2 0)"),
    ),
    "ofl-1": (
        (
            CLAUSE,
            "font",
            "neither the font software nor any of its individual components",
        ),
        (NAME, "font", f"(?:sil )?open font {_LICENSE}"),
        (NAME, "ofl", "ofl 1 [01]|sil org ofl"),
    ),
    "openssl": (
        (
            CLAUSE,
            "openssl",
            "this product includes software developed by the openssl project",
        ),
        (NAME, "openssl", f"openssl {_LICENSE}"),
    ),
    "cecill": (
        (
            NAME,
            "cecill",
            f"cecill(?: [bc])? (?:{_LICENSE}|{_VERSION_PREFIX}[12])|licence cecill",
        ),
    ),
    "afl": ((NAME, "academic", f"academic free {_LICENSE}"),),
    "osl": ((NAME, "software", f"open software {_LICENSE} {_VERSION_PREFIX}[123]"),),
    "cpl-1": ((NAME, "common", f"common public {_LICENSE}"),),
    "cpal-1": ((NAME, "attribution", f"common public attribution {_LICENSE}"),),
    "ipl-1": ((NAME, "ibm", f"ibm public {_LICENSE}"),),
    "apsl": ((NAME, "apple", f"apple public source {_LICENSE}"),),
    "ms-pl": ((NAME, "microsoft", f"microsoft public {_LICENSE}"),),
    "ms-rl": ((NAME, "reciprocal", f"microsoft reciprocal {_LICENSE}"),),
    "ecl": ((NAME, "educational", f"educational community {_LICENSE}"),),
    "ncsa": ((NAME, "ncsa", f"ncsa open source {_LICENSE}"),),
    "upl-1": ((NAME, "permissive", f"universal permissive {_LICENSE}"),),
    "lppl": ((NAME, "latex", f"latex project public {_LICENSE}"),),
    "postgresql": ((NAME, "postgresql", f"postgresql {_LICENSE}"),),
    "php-3": ((NAME, "php", f"(?:of|under) the php {_LICENSE}"),),
    "ruby": ((NAME, "ruby", f"under the (?:ruby {_LICENSE}|same terms as ruby)"),),
    "zpl": ((NAME, "zope", f"zope public {_LICENSE}"),),
    "w3c": (
        (
            NAME,
            "w3c",
            f"w3c (?:software|document)(?: and document| notice and)? {_LICENSE}",
        ),
    ),
    "unicode": ((NAME, "unicode", f"unicode (?:inc )?{_LICENSE}"),),
    "mulan": ((NAME, "mulan", f"mulan (?:psl|permissive software {_LICENSE})"),),
    "blueoak-1": ((NAME, "oak", f"blue oak model {_LICENSE}"),),
    "wtfpl": ((NAME, "wtfpl", "wtfpl"),),
    "beerware": (
        (CLAUSE, "beer", "you think this stuff is worth it you can buy me a beer"),
    ),
    "json": ((CLAUSE, "evil", "the software shall be used for good not evil"),),
    "busl-1": (
        (NAME, "business", f"business source {_LICENSE}"),
        (NAME, "busl", "busl 1 1"),
    ),
    "sspl-1": (
        (NAME, "server", f"server side public {_LICENSE}"),
        (NAME, "sspl", f"sspl {_VERSION_PREFIX}1"),
    ),
    "elastic-2": ((NAME, "elastic", f"elastic {_LICENSE} {_VERSION_PREFIX}2"),),
    "polyform": (
        (NAME, "polyform", "polyform (?:noncommercial|shield|strict|small business)"),
    ),
    "commons-clause": (
        (NAME, "clause", f"commons clause (?:{_LICENSE} condition|restriction)"),
    ),
    "hippocratic": ((NAME, "hippocratic", f"hippocratic {_LICENSE}"),),
    "openrail": (
        (NAME, "openrail", "openrail"),
        (NAME, "rail", f"open rail m|rail {_LICENSE} {_VERSION_PREFIX}1"),
    ),
    "cc-by-nc-nd": (
        (NAME, "cc", "cc by nc nd"),
        (NAME, "attribution", f"(?:creative commons )?attribution {_NC} {_ND}"),
        (NAME, "creativecommons", "creativecommons org licenses by nc nd"),
        (
            NAME,
            "namensnennung",
            "namensnennung nicht ?kommerziell keine ?bearbeitung(?:en)?",
        ),
        (
            NAME,
            "commerciale",
            "attribution pas d.utilisation commerciale pas de modification",
        ),
        (
            NAME,
            "nocomercial",
            "(?:atribución|reconocimiento) nocomercial sin(?:obra)?derivadas?",
        ),
    ),
    "cc-by-nc-sa": (
        (NAME, "cc", "cc by nc sa"),
        (NAME, "attribution", f"(?:creative commons )?attribution {_NC} {_SA}"),
        (NAME, "creativecommons", "creativecommons org licenses by nc sa"),
        (
            NAME,
            "namensnennung",
            "namensnennung nicht ?kommerziell weitergabe unter gleichen",
        ),
        (
            NAME,
            "commerciale",
            "attribution pas d.utilisation commerciale partage dans les mêmes",
        ),
        (
            NAME,
            "nocomercial",
            "(?:atribución|reconocimiento) nocomercial compartirigual",
        ),
    ),
    "cc-by-nc": (
        (NAME, "cc", "cc by nc"),
        (NAME, "attribution", f"(?:creative commons )?attribution {_NC}"),
        (NAME, "creativecommons", "creativecommons org licenses by nc"),
        (NAME, "namensnennung", "namensnennung nicht ?kommerziell"),
        (NAME, "commerciale", "attribution pas d.utilisation commerciale"),
        (NAME, "nocomercial", "(?:atribución|reconocimiento) nocomercial"),
    ),
    "cc-by-nd": (
        (NAME, "cc", "cc by nd"),
        (NAME, "attribution", f"(?:creative commons )?attribution {_ND}"),
        (NAME, "creativecommons", "creativecommons org licenses by nd"),
        (NAME, "namensnennung", "namensnennung keine ?bearbeitung(?:en)?"),
    ),
    "cc-by-sa": (
        (NAME, "cc", "cc by sa"),
        (NAME, "attribution", f"(?:creative commons )?attribution {_SA}"),
        (NAME, "creativecommons", "creativecommons org licenses by sa"),
        (NAME, "namensnennung", "namensnennung weitergabe unter gleichen bedingungen"),
        (NAME, "partage", "attribution partage dans les mêmes conditions"),
        (NAME, "compartirigual", "(?:atribución|reconocimiento) compartirigual"),
    ),
    "cc-by": (
        (NAME, "cc", f"cc by (?:[1-4] [05]|{_LICENSE})"),
        (NAME, "attribution", f"{_CC}(?! pas | partage )"),
        (NAME, "creativecommons", "creativecommons org licenses by"),
        (NAME, "namensnennung", "namensnennung [1-4] [05]"),
        (MENTION, "cc", "cc by"),
    ),
    "cc0": (
        (
            CLAUSE,
            "waived",
            "has waived all copyright and related or neighbou?ring rights",
        ),
        (
            NAME,
            "cc0",
            "(?:creative commons )?cc0(?: 1 0)?(?: universal)?(?: public domain dedication)?",
        ),
        (NAME, "zero", "(?:cc|creative commons) zero"),
        (NAME, "creativecommons", "creativecommons org publicdomain zero"),
    ),
    "creative-commons": (
        (MENTION, "commons", "creative commons(?! attribution| namensnennung)"),
    ),
    "odbl": (
        (NAME, "database", f"open database {_LICENSE}"),
        (NAME, "odbl", "odbl"),
    ),
    "odc-by": (
        (NAME, "attribution", f"open data commons attribution {_LICENSE}"),
        (NAME, "odc", "odc by"),
    ),
    "pddl": (
        (NAME, "dedication", f"public domain dedication (?:and )?{_LICENSE}"),
        (NAME, "pddl", "odc pddl|pddl 1 0"),
    ),
    "cdla": (
        (NAME, "community", f"community data {_LICENSE} agreement"),
        (NAME, "cdla", "cdla (?:permissive|sharing)"),
    ),
    "ogl": ((NAME, "government", f"open government {_LICENSE}"),),
    "etalab": (
        (
            NAME,
            "ouverte",
            f"licence ouverte (?:etalab|open licence|{_VERSION_PREFIX}[12] 0)",
        ),
    ),
    "dl-de": ((NAME, "datenlizenz", "datenlizenz deutschland"),),
    "free-art": (
        (NAME, "art", f"free art {_LICENSE}"),
        (NAME, "libre", "licence art libre"),
    ),
    "public-domain": (
        (
            GRANT,
            "domain",
            "(?:released|placed|dedicated) (?:in|into|to) the public domain",
        ),
        (
            GRANT,
            "domain",
            "this (?:work|file|text|image|code|software) is in the public domain",
        ),
        (NAME, "domain", "public domain mark"),
        (NAME, "creativecommons", "creativecommons org publicdomain mark"),
        (MENTION, "gemeinfrei", "(?:ist|sind) gemeinfrei"),
        (MENTION, "domaine", "(?:est|placée?) dans le domaine public"),
        (MENTION, "dominio", "obra (?:es de|está en el) dominio público"),
    ),
    "all-rights-reserved": (
        (NAME, "reserved", "all rights reserved"),
        (NAME, "vorbehalten", "alle rechte vorbehalten"),
        (NAME, "droits", "tous droits r[ée]serv[ée]s"),
        (
            NAME,
            "reservados",
            "todos los derechos reservados|reservados todos los derechos",
        ),
        (NAME, "direitos", "todos os direitos reservados"),
        (NAME, "riservati", "tutti i diritti (?:sono )?riservati"),
        (NAME, "voorbehouden", "alle rechten voorbehouden"),
    ),
    "proprietary": (
        (
            CLAUSE,
            "reproduced",
            "no part of this (?:publication|book|document|work) may be reproduced",
        ),
        (
            CLAUSE,
            "rewritten",
            "may not be published broadcast rewritten or redistributed",
        ),
        (
            GRANT,
            "prohibited",
            f"unauthori[sz]ed (?:copying|reproduction|distribution){_gap_pattern(10)}prohibited",
        ),
        (
            NAME,
            "confidential",
            "proprietary and confidential|confidential and proprietary",
        ),
        (MENTION, "agreement", f"end user {_LICENSE} agreement"),
    ),
    "non-commercial": (
        (GRANT, "only", f"for (?:personal (?:and )?)?{_NC} (?:use|purposes) only"),
        (
            GRANT,
            "commercial",
            "(?:not for|may not be used for) commercial (?:use|purposes)",
        ),
    ),
    "no-machine-learning": (
        (
            GRANT,
            "used",
            f"not be used (?:to train|for training){_gap_pattern(2)}(?:ai|artificial "
            "intelligence|machine learning)",
        ),
        (
            GRANT,
            "mining",
            f"rights (?:are )?reserved including{_gap_pattern(3)}text and data mining",
        ),
    ),
}

SIGNATURES = tuple(
    Signature(label, *rule)
    for label, rules in _RULES_BY_LABEL.items()
    for rule in rules
)
