"""License scans with template markup compiled to automata over words.

A template is its wording in plain text with two kinds of markup:

* ``<<optional: words>>`` may be missing;
* ``<<any N>>`` stands for up to ``N`` words of the licensee's own, such as a name;
* ``<<or>>`` stands between whole wordings, any of which will do;
* ``<<not: words>>`` at the end of a wording refuses texts that go on with these words.

Licenses that state their terms are written out in full, so that a changed or
added clause is no match.  All other words must follow each other exactly.  Words are lower-cased runs of
letters and digits, so case, punctuation and line breaks do not matter.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

# Every ASCII byte but letters and digits separates words; A-Z become a-z.
WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b >= 128 else 32 for b in range(256))

# Phrases that name a license wherever they stand.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

GNU_NOTICE = """redistribute it and/or modify it under the terms of the GNU {name} <<optional: version 2>>
    <<optional: version 3>> as published by the Free Software Foundation <<optional: either>> <<optional: version 1>>
    <<optional: version 2>> <<optional: version 2.1>> <<optional: version 3>> <<optional: of the License>>
    <<optional: or (at your option) any later version>>. <<any 6>> is distributed in the hope that it will be useful, but
    WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY or FITNESS FOR A PARTICULAR PURPOSE. See
    the GNU {name} for more details. <<optional: You should have received a copy of the GNU {name} along with this>>
    <<optional: program>> <<optional: library>>"""

BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
    that the following conditions are met: <<optional: 1.>> Redistributions of source code must retain the above copyright
    notice, this list of conditions and the following disclaimer. <<optional: 2.>> Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation and/or
    other materials provided with the distribution."""
BSD_NO_ENDORSEMENT = """<<optional: 3.>> Neither the name of <<any 20>> nor the names of <<any 6>> contributors may be used
    to endorse or promote products derived from this software without specific prior written permission."""
BSD_DISCLAIMER = """THIS SOFTWARE IS PROVIDED BY <<any 20>> "AS IS" AND ANY EXPRESS OR IMPLIED WARRANTIES, INCLUDING, BUT NOT
    LIMITED TO, THE IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS FOR A PARTICULAR PURPOSE ARE DISCLAIMED. IN NO EVENT
    SHALL <<any 20>> BE LIABLE FOR ANY DIRECT, INDIRECT, INCIDENTAL, SPECIAL, EXEMPLARY, OR CONSEQUENTIAL DAMAGES
    (INCLUDING, BUT NOT LIMITED TO, PROCUREMENT OF SUBSTITUTE GOODS OR SERVICES; LOSS OF USE, DATA, OR PROFITS; OR BUSINESS
    INTERRUPTION) HOWEVER CAUSED AND ON ANY THEORY OF LIABILITY, WHETHER IN CONTRACT, STRICT LIABILITY, OR TORT (INCLUDING
    NEGLIGENCE OR OTHERWISE) ARISING IN ANY WAY OUT OF THE USE OF THIS SOFTWARE, EVEN IF ADVISED OF THE POSSIBILITY OF SUCH
    DAMAGE"""

# What grants a license: its whole text, its whole standard notice, or a phrase that licenses a work under its name.
TEMPLATES = {
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files <<optional: (the "Software")>>, to deal in the Software without restriction,
        including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or
        sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice
        <<optional: (including the next paragraph)>> shall be included in all copies or substantial portions of the
        Software. THE SOFTWARE IS PROVIDED "AS IS", WITHOUT WARRANTY OF ANY KIND, EXPRESS OR IMPLIED, INCLUDING BUT NOT
        LIMITED TO THE WARRANTIES OF MERCHANTABILITY, FITNESS FOR A PARTICULAR PURPOSE AND NONINFRINGEMENT. IN NO EVENT
        SHALL <<any 20>> BE LIABLE FOR ANY CLAIM, DAMAGES OR OTHER LIABILITY, WHETHER IN AN ACTION OF CONTRACT, TORT OR
        OTHERWISE, ARISING FROM, OUT OF OR IN CONNECTION WITH THE SOFTWARE OR THE USE OR OTHER DEALINGS IN THE SOFTWARE""",
    "apache-2": """<<optional: Licensed>> under the Apache License, Version 2.0 (the "License"); you may not use
        <<any 4>> except in compliance with the License. You may obtain a copy of the License at <<optional: http>>
        <<optional: https>> www.apache.org/licenses/LICENSE-2.0 <<optional: txt>> <<optional: html>> Unless required by
        applicable law or agreed to in writing, software distributed under the License is distributed on an "AS IS"
        BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for the specific
        language governing permissions and limitations under the License
        <<or>> Licensed under <<optional: the>> Apache License <<optional: Version>> 2
        <<not: the License>> <<not: 0 the License>>""",
    "gpl": f"""{GNU_NOTICE.format(name="General Public License")}
        <<or>> licensed under <<optional: the terms of>> the GNU General Public License <<optional: as published by the
        Free Software Foundation>> <<optional: version>>""",
    "lgpl": f"""{GNU_NOTICE.format(name="Lesser General Public License")}
        <<or>> {GNU_NOTICE.format(name="Library General Public License")}
        <<or>> licensed under <<optional: the terms of>> the GNU Lesser General Public License""",
    "bsd": f"""{BSD_CONDITIONS} {BSD_DISCLAIMER} <<or>> {BSD_CONDITIONS} {BSD_NO_ENDORSEMENT} {BSD_DISCLAIMER}""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
        was not distributed with this file, You can obtain one at <<optional: http>> <<optional: https>>
        <<optional: www>> mozilla.org/MPL/2.0""",
    "cc-by": """licensed under <<optional: a>> <<optional: the>> Creative Commons Attribution <<optional: 4.0>>
        <<optional: 3.0>> <<optional: 2.5>> <<optional: 2.0>> <<optional: 1.0>> <<optional: International>>
        <<optional: Unported>> <<optional: Generic>> License""",
    "cc-by-nc": """licensed under <<optional: a>> <<optional: Creative Commons>> CC BY NC <<not: SA>> <<not: ND>>""",
    "isc": """Permission to use, copy, modify, and <<optional: or>> distribute this software for any purpose with or
        without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all
        copies. THE SOFTWARE IS PROVIDED "AS IS" AND <<any 20>> DISCLAIMS ALL WARRANTIES WITH REGARD TO THIS SOFTWARE
        INCLUDING ALL IMPLIED WARRANTIES OF MERCHANTABILITY AND FITNESS. IN NO EVENT SHALL <<any 20>> BE LIABLE FOR ANY
        SPECIAL, DIRECT, INDIRECT, OR CONSEQUENTIAL DAMAGES OR ANY DAMAGES WHATSOEVER RESULTING FROM LOSS OF USE, DATA OR
        PROFITS, WHETHER IN AN ACTION OF CONTRACT, NEGLIGENCE OR OTHER TORTIOUS ACTION, ARISING OUT OF OR IN CONNECTION
        WITH THE USE OR PERFORMANCE OF THIS SOFTWARE""",
}


def split(text: str) -> list[bytes]:
    """The lower-cased words of ``text`` as UTF-8."""
    return text.encode("utf-8", "surrogatepass").translate(WORD_BYTES).split()


@dataclass(frozen=True)
class Automaton:
    """A template as numbered states; state ``i`` reads ``steps[i]`` or moves on as ``skips[i]`` says."""

    label: str
    steps: tuple[bytes | None, ...]
    skips: tuple[tuple[int, ...], ...]
    anchor: bytes
    refused: tuple[list[bytes], ...] = ()

    def reach(self, states: Iterator[int] | set[int]) -> set[int]:
        found, waiting = set(), list(states)
        while waiting:
            state = waiting.pop()
            if state not in found:
                found.add(state)
                if state < len(self.steps):
                    waiting.extend(self.skips[state])
        return found

    def match(self, words: list[bytes], start: int) -> int | None:
        """Where the longest match from ``start`` ends, if there is one."""
        states, end = self.reach({0}), None
        for place in range(start, len(words) + 1):
            if len(self.steps) in states and not any(words[place:place + len(after)] == after for after in self.refused):
                end = place
            if place == len(words):
                break
            states = self.reach({s + 1 for s in states if s < len(self.steps) and self.steps[s] in (None, words[place])})
            if not states:
                break
        return end


def compile_template(label: str, template: str) -> Automaton:
    """The automaton of one wording; its anchor is the longest run of its fixed words."""
    steps: list[bytes | None] = []
    skips: dict[int, int] = {}
    runs: list[list[bytes]] = [[]]
    refused = tuple(split(words) for words in re.findall(r"<<not:(.*?)>>", template, re.S))
    template = re.sub(r"<<not:.*?>>", "", template, flags=re.S)
    for optional, free, fixed in re.findall(r"<<optional:(.*?)>>|<<any (\d+)>>|((?:(?!<<).)+)", template, re.S):
        if free:
            first = len(steps)
            steps.extend([None] * int(free))
            skips.update({state: len(steps) for state in range(first, len(steps))})
            runs.append([])
        elif optional:
            words = split(optional)
            skips[len(steps)] = len(steps) + len(words)
            steps.extend(words)
            runs.append([])
        else:
            words = split(fixed)
            steps.extend(words)
            runs[-1].extend(words)
    anchor = b" ".join(max(runs, key=lambda run: len(b" ".join(run))))
    if not anchor:
        raise ValueError(f"template {label!r} has no fixed words")
    return Automaton(label, tuple(steps), tuple((skips[i],) if i in skips else () for i in range(len(steps))), anchor,
                     refused)


@dataclass(frozen=True)
class Finding:
    """A label and the words, from ``start`` to before ``end``, that earned it."""

    label: str
    start: int
    end: int


def find_phrases(words: list[bytes], line: bytes, phrases: dict[str, str]) -> list[Finding]:
    """All places of ``phrases``; ``line`` holds ``words`` with a blank around each."""
    found = []
    for phrase, label in phrases.items():
        wanted, at = b" %b " % b" ".join(split(phrase)), -1
        while (at := line.find(wanted, at + 1)) >= 0:
            start = line.count(b" ", 0, at)
            found.append(Finding(label, start, start + wanted.count(b" ") - 1))
    return found


def find_templates(words: list[bytes], line: bytes, automata: list[Automaton]) -> list[Finding]:
    """Texts that match a template, the longest from each start on and none inside another of the same wording.

    Only words near an anchor are ever tried as a start.
    """
    found = []
    for automaton in automata:
        wanted, at, tried = b" %b " % automaton.anchor, -1, -1
        while (at := line.find(wanted, at + 1)) >= 0:
            anchor = line.count(b" ", 0, at)
            for start in range(max(tried + 1, anchor - len(automaton.steps), 0), anchor + 1):
                tried = start
                if (end := automaton.match(words, start)) is not None:
                    found.append(Finding(automaton.label, start, end))
                    tried = end - 1
                    break
    return found


def scan_licenses(text: Column, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None) -> Column:
    """A struct of what a text says about its license.

    ``n_words``; ``phrases`` and ``notices``, arrays of (label, start, end) in words
    from 0; and ``score``, the share of words inside a notice or phrase as a root,
    so that a short text that is little but a notice comes close to 1.  Null and
    empty texts have no words and no findings, and score 0.
    """
    phrases = PHRASES if phrases is None else phrases
    automata = [compile_template(label, wording) for label, template in (TEMPLATES if templates is None else templates).items()
                for wording in template.split("<<or>>")]
    finding = "array<struct<label: string, start: long, end: long>>"

    @F.arrow_udf(f"struct<n_words: long, phrases: {finding}, notices: {finding}, score: double>")
    def scan(texts: pa.Array) -> pa.Array:
        rows = []
        for value in texts:
            words = split(value.as_py() or "")
            line = b" %b " % b" ".join(words)
            said, granted = find_phrases(words, line, phrases), find_templates(words, line, automata)
            inside = {place for f in said + granted for place in range(f.start, f.end)}
            rows.append({"n_words": len(words), "phrases": [f.__dict__ for f in said],
                         "notices": [f.__dict__ for f in granted], "score": (len(inside) / max(len(words), 1)) ** 0.5})
        place = pa.list_(pa.struct([("label", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        return pa.array(rows, pa.struct(
            [("n_words", pa.int64()), ("phrases", place), ("notices", place), ("score", pa.float64())]))

    return scan(text)
