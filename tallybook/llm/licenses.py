"""Find license notices in documents with ordered signature rules.

A text is read as its words: runs of letters and digits, lower-cased for A-Z,
joined by single spaces. So one rule covers every way to break lines or set
marks. Rules are regular expressions over that form. Each has a keyword, and
runs only on texts that have that word.

Rules come in five ranks, from an SPDX tag to a bare name. Where one find lies
inside another of the same or a better rank, only the outer one counts: "GNU
Lesser General Public License, version 2.1" isn't also a GPL notice.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

c = F.col

#: License families: label, keyword, name as a regular expression over plain words, versions.
FAMILIES = [
    ("AFL", "academic", "academic free licen[cs]e", "1.1 1.2 2.0 2.1 3.0"),
    ("AGPL", "affero", "(gnu )?affero general public licen[cs]e", "1.0 3.0"),
    ("AGPL", "agpl", "(gnu )?agpl", "1.0 3.0"),
    ("APSL", "apple", "apple public source licen[cs]e", "1.0 1.1 1.2 2.0"),
    ("Apache", "apache", "apache( software)? licen[cs]e", "1.0 1.1 2.0"),
    ("Artistic", "artistic", "artistic licen[cs]e", "1.0 2.0"),
    ("0BSD", "bsd", "(0|zero) clause bsd( licen[cs]e)?", ""),
    ("BSD", "bsd", "bsd( style)? licen[cs]e", ""),
    ("BSD-2-Clause", "bsd", "((2|two) clause|simplified) bsd( licen[cs]e)?|bsd (2|two) clause( licen[cs]e)?", ""),
    ("BSD-3-Clause", "bsd", "((3|three) clause|new|modified|revised) bsd( licen[cs]e)?|bsd (3|three) clause( licen[cs]e)?", ""),
    ("BSD-4-Clause", "bsd", "((4|four) clause|original) bsd( licen[cs]e)?|bsd (4|four) clause( licen[cs]e)?", ""),
    ("BSL", "boost", "boost software licen[cs]e", "1.0"),
    ("BUSL", "business", "business source licen[cs]e", "1.1"),
    ("CC-BY", "cc", "cc by", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC", "cc", "cc by nc", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC-ND", "cc", "cc by nc nd", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC-SA", "cc", "cc by nc sa", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-ND", "cc", "cc by nd", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-SA", "cc", "cc by sa", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY", "commons", "creative commons attribution( licen[cs]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC", "commons", "creative commons attribution non ?commercial( licen[cs]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC-ND", "commons", "creative commons attribution non ?commercial no ?deriv(ative)?s( licen[cs]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-NC-SA", "commons", "creative commons attribution non ?commercial share ?alike( licen[cs]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-ND", "commons", "creative commons attribution no ?deriv(ative)?s( licen[cs]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC-BY-SA", "commons", "creative commons attribution share ?alike( licen[cs]e)?", "1.0 2.0 2.5 3.0 4.0"),
    ("CC0", "cc0", "cc0", "1.0"),
    ("CC0", "commons", "creative commons zero", "1.0"),
    ("CDDL", "distribution", "common development and distribution licen[cs]e", "1.0 1.1"),
    ("CECILL", "cecill", "cecill( free software)?( licen[cs]e)?", "1.0 1.1 2.0 2.1"),
    ("CPAL", "attribution", "common public attribution licen[cs]e", "1.0"),
    ("CPL", "common", "common public licen[cs]e", "1.0"),
    ("ECL", "educational", "educational community licen[cs]e", "1.0 2.0"),
    ("EFL", "eiffel", "eiffel forum licen[cs]e", "1.0 2.0"),
    ("EPL", "eclipse", "eclipse public licen[cs]e", "1.0 2.0"),
    ("EUPL", "european", "european union public licen[cs]e", "1.0 1.1 1.2"),
    ("Elastic", "elastic", "elastic licen[cs]e", "2.0"),
    ("GFDL", "documentation", "(gnu )?free documentation licen[cs]e", "1.1 1.2 1.3"),
    ("GPL", "general", "(gnu )?general public licen[cs]e", "1.0 2.0 3.0"),
    ("GPL", "gpl", "(gnu )?gpl", "1.0 2.0 3.0"),
    ("GPL-2.0", "gplv2", "(gnu )?gplv2", ""),
    ("GPL-3.0", "gplv3", "(gnu )?gplv3", ""),
    ("HPND", "historical", "historical permission notice and disclaimer", ""),
    ("IPL", "ibm", "ibm public licen[cs]e", "1.0"),
    ("ISC", "isc", "isc licen[cs]e", ""),
    ("LGPL", "general", "(gnu )?(lesser|library) general public licen[cs]e", "2.0 2.1 3.0"),
    ("LGPL", "lgpl", "(gnu )?lgpl", "2.0 2.1 3.0"),
    ("LPPL", "latex", "latex project public licen[cs]e", "1.0 1.1 1.2 1.3"),
    ("MIT", "mit", "mit( x11| expat)? licen[cs]e", ""),
    ("MIT", "expat", "expat licen[cs]e", ""),
    ("MPL", "mozilla", "mozilla public licen[cs]e", "1.0 1.1 2.0"),
    ("MPL", "mpl", "mpl", "1.0 1.1 2.0"),
    ("MS-PL", "microsoft", "microsoft public licen[cs]e", ""),
    ("MS-RL", "microsoft", "microsoft reciprocal licen[cs]e", ""),
    ("MulanPSL", "mulan", "mulan permissive software licen[cs]e", "1.0 2.0"),
    ("NCSA", "ncsa", "(university of illinois )?ncsa open source licen[cs]e", ""),
    ("NPL", "netscape", "netscape public licen[cs]e", "1.0 1.1"),
    ("ODC-By", "data", "open data commons attribution licen[cs]e", "1.0"),
    ("ODbL", "database", "(open data commons )?open database licen[cs]e", "1.0"),
    ("OFL", "font", "(sil )?open font licen[cs]e", "1.0 1.1"),
    ("OSL", "open", "open software licen[cs]e", "1.0 1.1 2.0 2.1 3.0"),
    ("OpenSSL", "openssl", "openssl licen[cs]e", ""),
    ("PDDL", "dedication", "public domain dedication and licen[cs]e", "1.0"),
    ("PHP", "php", "php licen[cs]e", "3.0 3.01"),
    ("PSF", "python", "python software foundation licen[cs]e", "2.0"),
    ("PostgreSQL", "postgresql", "postgresql licen[cs]e", ""),
    ("Public-Domain", "domain", "(released into|placed in|dedicated to) the public domain", ""),
    ("QPL", "q", "q public licen[cs]e", "1.0"),
    ("RPL", "reciprocal", "reciprocal public licen[cs]e", "1.1 1.5"),
    ("SPL", "sun", "sun public licen[cs]e", "1.0"),
    ("SSPL", "server", "server side public licen[cs]e", "1.0"),
    ("Sleepycat", "sleepycat", "sleepycat licen[cs]e", ""),
    ("UPL", "universal", "universal permissive licen[cs]e", "1.0"),
    ("Unlicense", "unlicense", "unlicense", ""),
    ("Vim", "vim", "vim licen[cs]e", ""),
    ("W3C", "w3c", "w3c software( notice and)? licen[cs]e", ""),
    ("X11", "x11", "x11 licen[cs]e", ""),
    ("ZPL", "zope", "zope public licen[cs]e", "1.1 2.0 2.1"),
    ("Zlib", "zlib", "zlib( libpng)? licen[cs]e", ""),
]

GRANT = ("(licensed|released|distributed|published|provided|available|issued|used|copied|shared|redistribute it( and or modify it)?) "
         "(only )?(under|subject to|according to) (the )?((terms|conditions|terms and conditions) of )?(the |an? )?")
#: How far a find of each rank can be relied on: SPDX tag, grant with version, name with version, grant, name.
CONFIDENCE = (1.0, 0.95, 0.8, 0.9, 0.6)
#: Phrases that count wherever their words stand together, and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
PHRASE_CONFIDENCE = 0.5

SEPARATORS = bytes(sorted({*range(128)} - {*b"0123456789", *range(65, 91), *range(97, 123)}))
PLAIN = bytes.maketrans(SEPARATORS + bytes(range(65, 91)), b" " * len(SEPARATORS) + bytes(range(97, 123)))


@dataclass(frozen=True)
class Rule:
    label: str
    rank: int
    keyword: bytes
    pattern: re.Pattern[bytes]


def _version(number: str) -> str:
    """``number`` as it stands among plain words; a last zero may be left out, and no further number may follow."""
    major, minor = number.split(".")
    return f"( licen[cs]e)?( version| v)? ?v?{major}" + (r"( 0)?(?! \d+\b)" if minor == "0" else f" {minor}")


def rules() -> list[Rule]:
    """Every rule, in order: per family its tag, and its name with and without each version and a grant before it."""
    out = []

    def add(label: str, rank: int, keyword: str, pattern: str) -> None:
        out.append(Rule(label, rank, keyword.encode(), re.compile(f"(?<![^ ])(?:{pattern})(?![^ ])".encode())))

    for family, keyword, name, versions in FAMILIES:
        for version in versions.split():
            label = f"{family}-{version}"
            add(label, 0, "spdx", "spdx licen[cs]e identifier " + re.sub("[^a-z0-9]+", " ", label.lower()))
            add(label, 1, keyword, f"{GRANT}({name}){_version(version)}")
            add(label, 2, keyword, f"({name}){_version(version)}")
        if not versions:
            add(family, 0, "spdx", "spdx licen[cs]e identifier " + re.sub("[^a-z0-9]+", " ", family.lower()))
        add(family, 3, keyword, f"{GRANT}({name})")
        add(family, 4, keyword, name)
    return out


def outermost(finds: list[tuple[int, int, int, str]]) -> list[tuple[int, int, int, str]]:
    """The (start, end, rank, label) that lie in no other find of the same or a better rank; of equal ones the first."""
    kept, near = [], []
    for find in sorted(finds, key=lambda f: (f[0], -f[1], f[2])):
        near = [f for f in near if f[1] > find[0]]
        if not any(f[1] >= find[1] and f[2] <= find[2] for f in near):
            kept.append(find)
        near.append(find)
    return kept


def phrase_places(plain: bytes, phrase: bytes) -> Iterator[int]:
    """Where ``phrase`` stands among the words of ``plain``, which has a space before and after its words."""
    at = plain.find(b" " + phrase + b" ")
    while at >= 0:
        yield at
        at = plain.find(b" " + phrase + b" ", at + 1)


def scan(text: bytes, ordered: dict[bytes, list[Rule]], phrases: dict[str, str]) -> tuple[int, list[dict], list[dict]]:
    """Number of words, phrases found and notices found; places and lengths count words."""
    words = text.translate(PLAIN).split()
    plain = b" " + b" ".join(words) + b" "
    places = sorted((at, label, phrase.count(" ") + 1) for phrase, label in phrases.items() for at in phrase_places(plain, phrase.encode()))
    finds = [(m.start(), m.end(), rule.rank, rule.label) for keyword in ordered.keys() & set(words) for rule in ordered[keyword] for m in rule.pattern.finditer(plain)]
    if not places and not finds:
        return len(words), [], []
    spaces = np.flatnonzero(np.frombuffer(plain, np.uint8) == 32)
    word = lambda at: int(np.searchsorted(spaces, at))
    found = [{"label": label, "word": word(at), "words": size} for at, label, size in places]
    notices = [{"label": label, "word": word(a) - 1, "words": word(b) - word(a) + 1, "confidence": CONFIDENCE[rank]} for a, b, rank, label in outermost(finds)]
    return len(words), found, notices


def licenses(docs: DataFrame, id: str = "doc_id", text: str = "text", phrases: dict[str, str] = PHRASES) -> DataFrame:
    """(id, n_words, phrases, notices, score) for every row of ``docs``.

    ``phrases`` and ``notices`` are arrays of (label, word, words), word being the
    place of the first one, from 0; notices also have a confidence. ``score`` is the highest confidence, or 0.
    Null texts count as empty. Whole texts are read, whatever their length. An empty table gives an empty result.
    """
    notice = "array<struct<label: string, word: long, words: long, confidence: double>>"
    place = "array<struct<label: string, word: long, words: long>>"

    def find(batches):
        ordered = defaultdict(list)
        for rule in rules():
            ordered[rule.keyword].append(rule)
        kinds = [pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64()), ("words", pa.int64()), *more])) for more in ([], [("confidence", pa.float64())])]
        for batch in batches:
            found = [scan(t.as_buffer().to_pybytes() if t.is_valid else b"", ordered, phrases) for t in batch.column(1)]
            sizes, places, notices = zip(*found, strict=True) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(sizes, pa.int64()), pa.array(places, kinds[0]), pa.array(notices, kinds[1])],
                                             ["id", "n_words", "phrases", "notices"])

    rows = docs.select(c(id).alias("id"), c(text).alias("text"))
    found = rows.mapInArrow(find, f"id {rows.schema['id'].dataType.simpleString()}, n_words long, phrases {place}, notices {notice}")
    named = F.when(F.size("phrases") > 0, PHRASE_CONFIDENCE).otherwise(0.0)
    return found.select(c("id").alias(id), "n_words", "phrases", "notices", F.greatest(named, F.array_max("notices.confidence")).alias("score"))
