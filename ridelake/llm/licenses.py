"""License scan: an Aho-Corasick automaton finds notice phrases and identifier tags; a shunting-yard parser reads tag expressions."""

from __future__ import annotations

import re
from functools import lru_cache

import ahocorasick
from pyspark.sql import DataFrame

from ridelake.llm.common import add_text_columns

COLUMNS = (
    "n_words bigint, n_base bigint, first_word bigint, last_word bigint, base_labels string, labels string, "
    "expressions array<string>, permissive boolean, score double"
)

BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
"""Phrases whose places are counted, with their labels."""

NOTICES = {
    "licensed under": "notice",
    "apache license": "apache-2.0",
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl-2.0",
    "creative commons": "cc",
    "cc by nc": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc by nd": "cc-by-nd",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "public domain": "public-domain",
    "bsd license": "bsd",
    "isc license": "isc",
    "permission to use copy modify and or distribute this software for any purpose": "isc",
    "boost software license": "bsl-1.0",
    "eclipse public license": "epl",
    "european union public licence": "eupl",
    "common development and distribution license": "cddl",
    "artistic license": "artistic",
    "gnu free documentation license": "gfdl",
    "sil open font license": "ofl",
    "open database license": "odbl",
    "microsoft public license": "ms-pl",
    "academic free license": "afl",
    "server side public license": "sspl",
    "business source license": "busl",
    "this is free and unencumbered software released into the public domain": "unlicense",
}
"""Further notice phrases with their labels."""

TAG = "spdx license identifier"
TAG_LINE = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)")

IDENTIFIERS = frozenset("""
0bsd aal afl-1.1 afl-1.2 afl-2.0 afl-2.1 afl-3.0 agpl-1.0 agpl-1.0-only agpl-1.0-or-later agpl-3.0 agpl-3.0-only
agpl-3.0-or-later apache-1.0 apache-1.1 apache-2.0 apsl-2.0 artistic-1.0 artistic-2.0 beerware blueoak-1.0.0 bsd-1-clause
bsd-2-clause bsd-2-clause-patent bsd-3-clause bsd-3-clause-clear bsd-4-clause bsl-1.0 busl-1.1 bzip2-1.0.6 cc-by-1.0
cc-by-2.0 cc-by-2.5 cc-by-3.0 cc-by-4.0 cc-by-nc-2.0 cc-by-nc-3.0 cc-by-nc-4.0 cc-by-nc-nd-3.0 cc-by-nc-nd-4.0
cc-by-nc-sa-3.0 cc-by-nc-sa-4.0 cc-by-nd-3.0 cc-by-nd-4.0 cc-by-sa-2.0 cc-by-sa-2.5 cc-by-sa-3.0 cc-by-sa-4.0 cc-pddc
cc0-1.0 cddl-1.0 cddl-1.1 cecill-2.1 cecill-b cecill-c cpl-1.0 curl ecl-2.0 efl-2.0 epl-1.0 epl-2.0 eupl-1.1 eupl-1.2 ftl
gfdl-1.2-only gfdl-1.2-or-later gfdl-1.3-only gfdl-1.3-or-later gpl-1.0-only gpl-1.0-or-later gpl-2.0 gpl-2.0-only
gpl-2.0-or-later gpl-3.0 gpl-3.0-only gpl-3.0-or-later hpnd icu ijg intel ipl-1.0 isc lgpl-2.0-only lgpl-2.0-or-later
lgpl-2.1 lgpl-2.1-only lgpl-2.1-or-later lgpl-3.0 lgpl-3.0-only lgpl-3.0-or-later libpng libpng-2.0 lppl-1.3c mit mit-0
mpl-1.0 mpl-1.1 mpl-2.0 ms-pl ms-rl mulanpsl-2.0 ncsa odbl-1.0 odc-by-1.0 ofl-1.0 ofl-1.1 openssl osl-3.0 php-3.01
postgresql psf-2.0 python-2.0 qpl-1.0 ruby sleepycat sspl-1.0 unicode-3.0 unicode-dfs-2016 unlicense upl-1.0 vim w3c wtfpl
x11 zlib zpl-2.1
""".split())
"""The common identifiers of the SPDX licence list, in lower case."""

OWN_IDENTIFIER = re.compile(r"(?:documentref-[a-z0-9.-]+:)?licenseref-[a-z0-9.-]+")
"""Identifiers that a project may define for a licence outside the list."""

PERMISSIVE = ("0bsd", "apache", "bsd", "cc0", "cc-by-4", "cc-by-3", "isc", "mit", "unlicense", "zlib")
"""Beginnings of the identifiers whose licences permit use without copyleft."""

_SEPARATOR = bytes(
    b if b >= 0x80 or chr(b).isdigit() or chr(b).islower() else 0x20 for b in range(256)
)
"""Byte table that leaves digits, lower-case letters and all bytes above ASCII, and blanks the rest."""

_PRECEDENCE = {"or": 1, "and": 2, "with": 3}


def parse_expression(expression: str) -> tuple[list[str], bool] | None:
    """The identifiers of a licence expression and whether it can be met with permissive licences alone.

    Operators are ``with``, ``and``, ``or`` in falling precedence, with brackets.
    ``a or b`` needs one permissive side, ``a and b`` both; an exception after
    ``with`` leaves the licence before it as it is.  None if it can't be parsed.
    """
    output: list[tuple[list[str], bool]] = []
    waiting: list[str] = []

    def apply(operator: str) -> bool:
        if operator == "(" or len(output) < 2:
            return False
        (right, right_ok), (left, left_ok) = output.pop(), output.pop()
        if operator == "with":
            output.append((left, left_ok))
        else:
            output.append((left + right, left_ok or right_ok if operator == "or" else left_ok and right_ok))
        return True

    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if token in _PRECEDENCE:
            if operand_next:
                return None
            while waiting and waiting[-1] != "(" and _PRECEDENCE[waiting[-1]] >= _PRECEDENCE[token]:
                apply(waiting.pop())
            waiting.append(token)
            operand_next = True
        elif token == ")":
            if operand_next:
                return None
            while waiting and waiting[-1] != "(":
                apply(waiting.pop())
            if not waiting:
                return None
            waiting.pop()
        elif not operand_next:
            return None
        elif token == "(":
            waiting.append(token)
        else:
            output.append(([token], token.startswith(PERMISSIVE)))
            operand_next = False
    if operand_next:
        return None
    while waiting:
        if not apply(waiting.pop()):
            return None
    return output[0] if len(output) == 1 else None


def known(identifier: str) -> bool:
    """Whether a lower-case identifier names a licence, alone or with ``+`` for later versions too."""
    return identifier.removesuffix("+") in IDENTIFIERS or OWN_IDENTIFIER.fullmatch(identifier) is not None


@lru_cache(maxsize=1)
def automaton() -> ahocorasick.Automaton:
    """Automaton over all phrases, each between blanks so that only whole words match."""
    found = ahocorasick.Automaton()
    for phrase in {*BASE_PHRASES, *NOTICES, TAG}:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(data: bytes) -> tuple:
    """The values of :data:`COLUMNS` for one text."""
    lowered = data.lower()
    words = lowered.translate(_SEPARATOR).split(b" ")
    words = list(filter(None, words))
    joined = f" {b' '.join(words).decode('utf-8', 'replace')} "
    labels, base, places, tagged = set(), set(), [], False
    for end, phrase in automaton().iter(joined):
        if phrase in BASE_PHRASES:
            base.add(BASE_PHRASES[phrase])
            places.append(end - len(phrase) - 1)
        if phrase in NOTICES:
            labels.add(NOTICES[phrase])
        tagged |= phrase == TAG
    expressions, verdicts = [], []
    for line in TAG_LINE.findall(lowered.decode("utf-8", "replace")) if tagged else ():
        parsed = parse_expression(re.split(r"\*/|-->|#", line)[0])
        if parsed and all(map(known, parsed[0])):
            expressions.append(line.strip())
            labels.update(parsed[0])
            verdicts.append(parsed[1])
    starts = [joined.count(" ", 0, min(places) + 1) - 1, joined.count(" ", 0, max(places) + 1) - 1] if places else [None] * 2
    score = 1.0 if expressions else 0.9 if labels - {"notice", "cc"} else 0.7 if base else 0.4 if labels else 0.0
    return (
        len(words), len(places), *starts, ",".join(sorted(base)), ",".join(sorted(base | labels)),
        expressions, all(verdicts) if verdicts else None, score,
    )


def scan_licenses(docs: DataFrame, text: str = "text") -> DataFrame:
    """Every row of ``docs`` with the licence phrases, labels and tag expressions of its whole text.

    ``score`` is how sure the text states a licence: 1 with a readable identifier
    tag, 0.9 with a named licence, 0.7 with a counted phrase only, 0.4 with a general
    notice, else 0.  A tag is readable if its expression can be parsed and names listed or
    self-defined licences only; ``permissive`` is null without one.  Null and empty texts have
    no words, empty labels and null places.  Input columns called like a result
    column are replaced.  Repeated rows each get their result, and no rows give none.
    """

    return add_text_columns(docs, text, COLUMNS, lambda texts: list(zip(*[scan(t) for t in texts])))
