"""Chat formatting: plain transcripts become turns with roles, and one canonical text.

A hidden Markov model reads a transcript line by line. Its states are the speakers' roles; what it
sees of a line is the kind of speaker marker at its start, whether a blank line comes before, how
long it is and whether it ends as a question. The Viterbi algorithm finds the likeliest sequence of
roles, also where markers are missing, and neighbouring lines of one role become a turn.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratiform.session import ship_package

ROLES = ["system", "user", "assistant"]

#: Names that transcripts give to speakers, by the role that they usually have.
MARKERS = {
    "system": ["system", "instructions", "context"],
    "user": ["user", "human", "customer", "question", "q", "me"],
    "assistant": ["assistant", "ai", "bot", "agent", "answer", "a", "model"],
}
_NAMES = {name: role for role, names in MARKERS.items() for name in names}
_NAME = "|".join(sorted(_NAMES, key=len, reverse=True))
#: A decorated name may stand alone on its line; a plain one needs a colon or an angle bracket.
_MARKER = re.compile(rf"\s*(?:(?:#+\s*|\*\*|\[|<\|?)({_NAME})(?:\*\*|\]|\|?>)?\s*(?::|>|-(?=\s)|$)(?:\*\*)?|({_NAME})\s*[:>])\s*", re.I)

#: What is seen of a line: marker kind (0: none), blank line or start before, long, question.
SEEN = [4, 2, 2, 2]


def look(text: str) -> tuple[list[tuple[int, int]], np.ndarray]:
    """For each line that isn't blank its number and the length of its marker, and the number of what is seen of it."""
    places, seen, blank = [], [], True
    for k, line in enumerate(text.split("\n")):
        if not line.strip():
            blank = True
            continue
        marker = _MARKER.match(line)
        rest = line[marker.end():] if marker else line
        kind = 1 + ROLES.index(_NAMES[(marker[1] or marker[2]).lower()]) if marker else 0
        seen.append(np.ravel_multi_index((kind, int(blank), int(len(rest) > 300), int(rest.rstrip().endswith("?"))), SEEN))
        places.append((k, marker.end() if marker else 0))
        blank = False
    return places, np.array(seen, np.int64)


@dataclass
class RoleModel:
    """Log probabilities of the first role, of role changes (by whether a turn may start) and of what is seen."""

    first: np.ndarray
    change: np.ndarray
    seen: np.ndarray

    @staticmethod
    def fit(transcripts: DataFrame) -> RoleModel:
        """Learn from `text` and `roles`, the roles of its lines that aren't blank.

        All rows are counted by Spark; a few hundred counts reach its driver. Rows whose numbers of lines
        and roles differ, or with other roles than ROLES, teach nothing.
        """
        ship_package(transcripts.sparkSession)

        def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                total: dict[tuple[int, int, int], int] = {}
                for text, roles in zip(*(x.to_pylist() for x in batch.columns), strict=True):
                    _, seen = look(text or "")
                    if len(seen) != len(roles or []) or not set(roles or []) <= set(ROLES):
                        continue
                    before = len(ROLES)
                    for what, role in zip(seen.tolist(), map(ROLES.index, roles or []), strict=True):
                        total[before, role, what] = total.get((before, role, what), 0) + 1
                        before = role
                if total:
                    yield pa.record_batch([*map(pa.array, zip(*total, strict=True)), pa.array(total.values())], ["before", "role", "what", "n"])

        counts = np.full((len(ROLES) + 1, len(ROLES), int(np.prod(SEEN))), 0.01)
        found = transcripts.select("text", "roles").mapInArrow(count, "before long, role long, what long, n long")
        for x in found.groupBy("before", "role", "what").agg(F.sum("n").alias("n")).collect():
            counts[x.before, x.role, x.what] += x.n
        share = lambda x, axis: np.log(x / x.sum(axis=axis, keepdims=True))
        opens = np.unravel_index(np.arange(counts.shape[2]), SEEN)[1] > 0
        moves = np.stack([counts[:-1][:, :, opens == k].sum(axis=2) for k in (False, True)])
        return RoleModel(share(counts[-1].sum(axis=1), 0), share(moves, 2), share(counts.sum(axis=0), 1))

    def roles(self, seen: np.ndarray) -> list[int]:
        """The likeliest role of each line."""
        if not len(seen):
            return []
        opens = np.unravel_index(seen, SEEN)[1]
        value, back = self.first + self.seen[:, seen[0]], []
        for what, may_start in zip(seen[1:], opens[1:], strict=True):
            paths = value[:, None] + self.change[may_start]
            back.append(paths.argmax(axis=0))
            value = paths.max(axis=0) + self.seen[:, what]
        path = [int(value.argmax())]
        for step in reversed(back):
            path.append(int(step[path[-1]]))
        return path[::-1]


def turns(text: str, model: RoleModel) -> list[dict]:
    """The turns of a transcript: a new one starts where the role changes.

    Only there a speaker marker is removed. Everything else of a turn stays as it stands, but for blank lines
    at its start and end.
    """
    places, seen = look(text)
    roles, lines = model.roles(seen), text.split("\n")
    starts = [k for k in range(len(roles)) if k == 0 or roles[k] != roles[k - 1]]
    out = []
    for k, after in zip(starts, [*starts, None][1:], strict=True):
        (line, marker), end = places[k], len(lines) if after is None else places[after][0]
        own = [lines[line][marker:], *lines[line + 1:end]]
        while own and not own[0].strip():
            own.pop(0)
        while own and not own[-1].strip():
            own.pop()
        out.append({"role": ROLES[roles[k]], "text": "\n".join(own)})
    return out


def format_chats(transcripts: DataFrame, model: RoleModel) -> DataFrame:
    """`transcripts` with `turns` (role and text) and `chat`, the canonical rendering.

    Null, empty and blank texts have no turns and an empty chat. Columns of these names are replaced.
    """
    ship_package(transcripts.sparkSession)
    known = transcripts.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def parse(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([turns(x.as_py() or "", known.value) for x in texts], kind)

    rendered = F.transform("turns", lambda x: F.concat(F.lit("<|"), x["role"], F.lit("|>\n"), x["text"], F.lit("\n<|end|>\n")))
    return transcripts.withColumn("turns", parse(F.col("text").cast("string"))).withColumn("chat", F.array_join(rendered, ""))
