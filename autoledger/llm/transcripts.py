"""Turn plain-text transcripts into chat turns with known roles.

Transcripts mark speakers in many ways (``User:``, ``### Assistant``, ``Q>``, a name) or not at
all.  A hidden Markov model has one state for the first line of a turn and one for its later
lines, for each role.  It sees the kind of marker that a line begins with, the line's length
and whether it asks something; Viterbi's algorithm finds the likeliest roles of all lines
together, so that unmarked turns and unknown names are settled by what stands around them.
How roles follow each other and what their lines look like is counted over turns of known
roles; a constant table says how reliable markers are.

A null transcript gives a null chat and no turns, an empty one an empty chat.  Only the text
column is read and all others are kept; columns named like the new ones are replaced.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
# Words that stand for each role in common transcripts.
MARKERS = {
    "system": ("system", "instruction", "instructions", "context"),
    "user": ("user", "human", "question", "q", "customer", "me", "prompt"),
    "assistant": ("assistant", "ai", "bot", "answer", "a", "model", "agent", "response"),
}
_ROLE_OF = {word: k for k, role in enumerate(ROLES) for word in MARKERS[role]}
_NAME, _NONE = 3, 4  # kinds of markers beside the roles
_MARKER = re.compile(r"\s*[#*\[<|]*\s*([^\W\d_]+)(?: \d+)?\s*(?:[:>\]*|]+|$)\s*")
_LENGTHS = 16


def marker(line: str) -> tuple[int, int]:
    """The kind of marker at the start of a line, and where what was said begins."""
    found = _MARKER.match(line)
    if not found or found.end() == len(line) and line[: found.start(1)].strip() == "" and line[found.end(1) :].strip() == "":
        return _NONE, 0  # a single word is no marker
    return _ROLE_OF.get(found[1].lower(), _NAME), found.end()


def _look(length: int, asks: bool) -> int:
    return min(int(length).bit_length(), _LENGTHS - 1) * 2 + asks


@dataclass
class Model:
    """Log probabilities; states are the roles' first lines, then their later lines."""

    start: np.ndarray
    follow: np.ndarray  # from state, to state
    marked: np.ndarray  # state, kind of marker
    looks: np.ndarray  # state, look

    def roles(self, lines: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The likeliest state of each line, and where its text begins."""
        marks = [marker(x) for x in lines]
        seen = [self.marked[:, k] + self.looks[:, _look(len(x) - at, x.rstrip().endswith("?"))] for x, (k, at) in zip(lines, marks)]
        best = self.start + seen[0]
        came = np.zeros((len(lines), 6), np.int8)
        for t in range(1, len(lines)):
            ways = best[:, None] + self.follow
            came[t] = ways.argmax(axis=0)
            best = ways[came[t], np.arange(6)] + seen[t]
        path = np.zeros(len(lines), int)
        path[-1] = best.argmax()
        for t in range(len(lines) - 1, 0, -1):
            path[t - 1] = came[t, path[t]]
        return path, np.array([at for _, at in marks])

    def turns(self, text: str) -> list[tuple[str, str]]:
        """Role and words of each turn."""
        lines = text.split("\n")
        if not text.strip():
            return []
        path, begins = self.roles(lines)
        out: list[tuple[str, list[str]]] = []
        for line, state, at in zip(lines, path.tolist(), begins.tolist()):
            if state < 3:
                out.append((ROLES[state], [line[at:]]))
            else:
                out[-1][1].append(line)
        return [(role, "\n".join(said).strip()) for role, said in out]


def fit(turns: DataFrame) -> Model:
    """Counts over all turns (conv_id, turn, role, text) of known roles."""
    known = turns.where(F.col("role").isin(*ROLES)).select("conv_id", "turn", "role", F.coalesce(F.col("text"), F.lit("")).alias("text"))
    lines = known.select("role", F.posexplode(F.split("text", "\n")))
    size = F.length("col")
    bits = F.when(size > 0, F.least(F.lit(_LENGTHS - 1), F.length(F.bin(size)))).otherwise(0)
    looks = np.ones((6, 2 * _LENGTHS))
    for r in lines.groupBy("role", (F.col("pos") > 0).alias("later"), (bits * 2 + F.rtrim("col").endswith("?").cast("int")).alias("look")).count().collect():  # at most 12 * _LENGTHS rows
        looks[ROLES.index(r["role"]) + 3 * r["later"], r["look"]] += r["count"]
    before = F.lag("role").over(Window.partitionBy("conv_id").orderBy("turn", "role"))
    start, change = np.ones(3), np.ones((3, 3))
    for r in known.select(before.alias("before"), "role").groupBy("before", "role").count().collect():  # at most 12 rows
        if r["before"] is None:
            start[ROLES.index(r["role"])] += r["count"]
        else:
            change[ROLES.index(r["before"]), ROLES.index(r["role"])] += r["count"]
    first, later = looks[:3].sum(axis=1), looks[3:].sum(axis=1)
    going_on = later / (first + later)
    follow = np.zeros((6, 6))
    follow[:, :3] = np.tile(change / change.sum(axis=1, keepdims=True) * (1 - going_on)[:, None], (2, 1))
    follow[np.arange(6), 3 + np.arange(6) % 3] = np.tile(going_on, 2)
    # Of a turn's first lines 70 % name their role and 13 % a person; later lines hardly ever look so.
    marked = np.full((6, 5), 0.002)
    marked[:3, _NAME], marked[:3, _NONE], marked[3:, _NAME], marked[3:, _NONE] = 0.13, 0.166, 0.02, 0.974
    marked[np.arange(3), np.arange(3)] = 0.7
    with np.errstate(divide="ignore"):
        return Model(np.log(np.append(start / start.sum(), np.zeros(3))), np.log(follow), np.log(marked), np.log(looks / looks.sum(axis=1, keepdims=True)))


def render(turns: list[tuple[str, str]]) -> str:
    """One form for all chats."""
    return "".join(f"<|{role}|>\n{said}\n<|end|>\n" for role, said in turns)


def format_chats(transcripts: DataFrame, model: Model, text: str = "text") -> DataFrame:
    """The transcripts with ``roles``, one for each turn, and ``chat``, all turns in one form."""
    own = [c for c in transcripts.columns if c not in ("roles", "chat")]
    shared = transcripts.sparkSession.sparkContext.broadcast(model)
    ready = transcripts.select(F.struct(*[transcripts[c] for c in own]).alias("_row"), transcripts[text].cast("string").alias("_text"))

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in (batch.slice(i, 500) for i in range(0, batch.num_rows, 500)):
                found = [None if x is None else shared.value.turns(x) for x in rows.column(1).to_pylist()]
                roles = [[role for role, _ in turns or ()] for turns in found]
                chats = [None if turns is None else render(turns) for turns in found]
                yield pa.RecordBatch.from_arrays([rows.column(0), pa.array(roles, pa.list_(pa.string())), pa.array(chats, pa.string())], ["_row", "roles", "chat"])

    schema = ready.select("_row").withColumns({"roles": F.array(F.lit("")), "chat": F.lit(None).cast("string")}).schema
    return ready.mapInArrow(parse, schema).select("_row.*", "roles", "chat")
