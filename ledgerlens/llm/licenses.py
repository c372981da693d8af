"""Licence notices and texts, found by matching marked-up templates.

In a template, plain words are mandatory, ``[...]`` holds an optional region
and ``{a-b}`` stands for a replaceable region of a to b words, such as a
copyright holder's name.  Each template is compiled into an automaton over
word hashes; a place matches when all mandatory words stand there in order.
Punctuation and case do not count, as words are lower-cased (A-Z) runs of
digits, letters and other non-ASCII characters.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.llm import bytewise as bw
from ledgerlens.llm.tables import read

# Names of licences as documents mention them.
PHRASES = {
    "gpl": "gnu general public license",
    "apache": "apache license",
    "cc-by": "cc by",
    "mit": "mit license",
}

# Notices that name a version or a variant, and whole texts of short licences.
# A text with other conditions, or without one, is not that licence; of such a
# text only the opening words are reported.
TEMPLATES = {
    "agpl-3.0": "gnu affero general public license {0-12} version 3",
    "apache-2.0": "apache license [version] 2 0",
    "bsd": """
        redistribution and use in source and binary forms with or without modification are permitted provided that the
        following conditions are met {0-1} redistributions of source code must retain the above copyright notice this
        list of conditions and the following disclaimer {0-1} redistributions in binary form must reproduce the above
        copyright notice this list of conditions and the following disclaimer in the documentation and or other
        materials provided with the distribution [{0-1} neither the name of {1-12} nor the names of its contributors
        may be used to endorse or promote products derived from this software without specific prior written
        permission] this software is provided by {1-12} as is and any express or implied warranties including but not
        limited to the implied warranties of merchantability and fitness for a particular purpose are disclaimed in no
        event shall {1-12} be liable for any direct indirect incidental special exemplary or consequential damages
        including but not limited to procurement of substitute goods or services loss of use data or profits or
        business interruption however caused and on any theory of liability whether in contract strict liability or
        tort including negligence or otherwise arising in any way out of the use of this software even if advised of
        the possibility of such damage""",
    "bsd-excerpt": "redistribution and use in source and binary forms with or without modification are permitted",
    "cc-by-nc": "cc by nc [4 0]",
    "cc-by-nd": "cc by nd [4 0]",
    "cc-by-sa": "cc by sa [4 0]",
    "gpl-2.0": "gnu general public license {0-12} version 2",
    "gpl-3.0": "gnu general public license {0-12} version 3",
    "isc": """
        permission to use copy modify and or distribute this software for any purpose with or without fee is hereby
        granted provided that the above copyright notice and this permission notice appear in all copies the software
        is provided as is and {1-12} disclaims all warranties with regard to this software including all implied
        warranties of merchantability and fitness in no event shall {1-12} be liable for any special direct indirect or
        consequential damages or any damages whatsoever resulting from loss of use data or profits whether in an action
        of contract negligence or other tortious action arising out of or in connection with the use or performance of
        this software""",
    "isc-excerpt": "permission to use copy modify and or distribute this software for any purpose with or without fee",
    "lgpl": "gnu lesser general public license",
    "mit-text": """
        permission is hereby granted free of charge to any person obtaining a copy of this software and associated
        documentation files [the software] to deal in the software without restriction including without limitation the
        rights to use copy modify merge publish distribute sublicense and or sell copies of the software and to permit
        persons to whom the software is furnished to do so subject to the following conditions the above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the software the
        software is provided as is without warranty of any kind express or implied including but not limited to the
        warranties of merchantability fitness for a particular purpose and noninfringement in no event shall {1-12} be
        liable for any claim damages or other liability whether in an action of contract tort or otherwise arising from
        out of or in connection with the software or the use or other dealings in the software""",
    "mit-text-excerpt": "permission is hereby granted free of charge to any person obtaining a copy of this software",
    "mpl-2.0": "mozilla public license {0-3} 2 0",
}

ANY = None


class TokenAutomaton:
    """A template as states with word steps and free steps; the last state accepts."""

    def __init__(self, template: str) -> None:
        self.steps: list[tuple[int | None, int]] = []  # state -> (word hash or ANY, next state)
        self.free: dict[int, list[int]] = {}
        opened = []
        for part in re.findall(r"\[|\]|\{\d+-\d+\}|[^\s\[\]{}]+", template):
            if part == "[":
                opened.append(len(self.steps))
            elif part == "]":
                self.free.setdefault(opened.pop(), []).append(len(self.steps))
            elif part[0] == "{":
                least, most = map(int, part[1:-1].split("-"))
                end = len(self.steps) + most
                for k in range(most):
                    if k >= least:
                        self.free.setdefault(len(self.steps), []).append(end)
                    self.steps.append((ANY, len(self.steps) + 1))
            else:
                self.steps.append((hash_of_word(part), len(self.steps) + 1))
        self.accepting = len(self.steps)

    def reach(self, states: set[int]) -> set[int]:
        """The states with all that free steps lead to."""
        todo = list(states)
        while todo:
            for state in self.free.get(todo.pop(), ()):
                if state not in states:
                    states.add(state)
                    todo.append(state)
        return states

    def first_words(self) -> set[int]:
        return {self.steps[s][0] for s in self.reach({0}) if s < self.accepting}

    def match(self, words: np.ndarray, at: int) -> int:
        """Number of words of the shortest match at ``at``, or 0."""
        states = self.reach({0})
        for k in range(at, len(words)):
            word = int(words[k])
            states = self.reach({self.steps[s][1] for s in states
                                 if s < self.accepting and self.steps[s][0] in (ANY, word)})
            if self.accepting in states:
                return k - at + 1
            if not states:
                break
        return 0


def hash_of_word(word: str) -> int:
    data, bounds = bw.text_bytes(pa.array([word]))
    return int(bw.word_hashes(data, bounds, bw.ALPHANUMERIC)[0][0])


MATCHES = pa.list_(pa.struct([("label", pa.string()), ("first_word", pa.int64()), ("n_words", pa.int64())]))


def _scan(templates: dict[str, str]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automata = [(label, TokenAutomaton(t)) for label, t in templates.items()]
        by_first: dict[int, list[tuple[str, TokenAutomaton]]] = {}
        for label, automaton in automata:
            for word in automaton.first_words():
                by_first.setdefault(word, []).append((label, automaton))
        starts = np.array(list(by_first), np.uint64)
        for rows, data, bounds in bw.slices(batches, "text"):
            words, first = bw.word_hashes(data, bounds, bw.ALPHANUMERIC)
            found: list[list[dict]] = [[] for _ in range(len(rows))]
            for at in np.flatnonzero(np.isin(words, starts)).tolist():
                row = int(np.searchsorted(first, at, "right")) - 1
                own = words[: first[row + 1]]
                for label, automaton in by_first[int(words[at])]:
                    if n := automaton.match(own, at):
                        found[row].append({"label": label, "first_word": at - int(first[row]), "n_words": n})
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(np.diff(first).astype(np.int64)),
                                              pa.array(found, MATCHES)], ["doc_id", "n_words", "matches"])
    return run


def license_matches(docs: DataFrame, templates: dict[str, str] | None = None) -> DataFrame:
    """For each row of ``docs`` (doc_id, text): doc_id, n_words and matches.

    ``matches`` lists every place where a template matches, in text order:
    label, first_word (from 0) and n_words.  Templates begin with a mandatory
    word.  A null text is empty; other columns are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return texts.mapInArrow(_scan(PHRASES | TEMPLATES if templates is None else templates),
                            "doc_id long, n_words long, "
                            "matches array<struct<label: string, first_word: long, n_words: long>>")


def document_licenses(spark, folder: str) -> DataFrame:
    """Licence mentions of all ``documents``: how many, where, and which licences.

    score is the share of a document's words that belong to licence wording.
    """
    base = F.filter("matches", lambda m: m["label"].isin(*PHRASES))
    starts = base["first_word"]

    def labels(matches):
        return F.array_join(F.array_sort(F.array_distinct(matches["label"])), ",")

    covered = F.size(F.array_distinct(F.flatten(F.transform(
        "matches", lambda m: F.sequence(m["first_word"], m["first_word"] + m["n_words"] - 1)))))
    return license_matches(read(spark, folder, "documents")).select(
        "doc_id", "n_words", F.size(base).cast("long").alias("n_base"), F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"), labels(base).alias("base_labels"),
        labels(F.col("matches")).alias("labels"),
        F.when(F.col("n_words") > 0, covered / F.col("n_words")).otherwise(0.0).alias("score"))
