"""Repairing the structure of conversations with as few edits as possible.

A sound conversation is empty, or an optional system turn and then pairs of a user and an
assistant turn. Turns may be kept, given another role or deleted, and empty ones inserted, each
at a cost. A Viterbi search over four states (nothing yet, and the role of the last turn left)
finds the cheapest edits. The paths of the surviving states form a tree of back pointers whose
nodes count their uses; as soon as all survivors share an ancestor, the edits up to it are
handed on, so only the unresolved end of a conversation is held in memory. States that another
one can replace more cheaply, whatever follows, are dropped, which keeps that end short.

Among equally cheap edits, those whose letters come first in ASCII order win. That takes
comparing the complete unresolved ends of tied paths. No path is the start of another, so the
order of the survivors, carried from turn to turn, already holds that comparison.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, DELETE, REROLE, INSERT = "K", "D", "R", "I"
DELETE_COST, REROLE_COST, INSERT_COST, TRUNCATED_COST = 2, 1, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
_SPACE = r"\x20\x09-\x0D"
_BATCH_ROWS = 4096

# States by the last turn left: nothing, system, user, assistant.
_EMPTY, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = {_EMPTY: {"s": _SYSTEM, "u": _USER}, _SYSTEM: {"u": _USER}, _USER: {"a": _ASSISTANT}, _ASSISTANT: {"u": _USER}}
_ROLES = {"u": "user", "a": "assistant"}
# The most that it can cost the first state to do all that the second one can still do.
_INSTEAD = [[0, 0, INSERT_COST, 0],
            [2 * INSERT_COST, 0, INSERT_COST, 2 * INSERT_COST],
            [INSERT_COST + DELETE_COST, INSERT_COST, 0, INSERT_COST],
            [DELETE_COST, 0, INSERT_COST, 0]]


def _steps(initial: str, fault: str | None) -> list[tuple[int, int, int, str, tuple]]:
    """What can be done at a turn: state before and after, cost, letters, and each edit's letter, new role and cost."""
    out = []
    for before in range(4):
        starts = [(before, ())]
        starts += [(after, ((INSERT, _ROLES[r], INSERT_COST),)) for r, after in _NEXT[before].items() if r in _ROLES]
        for state, edits in starts:
            ends = [(state, (DELETE, None, DELETE_COST))]
            if fault not in (BLANK, DUPLICATE):
                more = TRUNCATED_COST if fault == TRUNCATED else 0
                ends += [(after, (KEEP, None, more)) for r, after in _NEXT[state].items() if r == initial]
                ends += [(after, (REROLE, _ROLES[r], REROLE_COST + more)) for r, after in _NEXT[state].items() if r in _ROLES]
            for after, edit in ends:
                done = edits + (edit,)
                out.append((before, after, sum(e[2] for e in done), "".join(e[0] for e in done), done))
    return out


class _Node:
    """An edit of the tree: the turn it belongs to (None if inserted) and the edits that follow it."""
    __slots__ = ("parent", "edit", "row", "children", "alive")

    def __init__(self, parent, edit, row):
        self.parent, self.edit, self.row, self.children, self.alive = parent, edit, row, [], False
        if parent is not None:
            parent.children.append(self)

    def release(self):
        node = self
        while node.parent is not None and not node.children and not node.alive:
            node.parent.children.remove(node)
            node = node.parent


class Repairer:
    """Takes the turns of one conversation in order and hands on edits once no later turn can change them."""

    _known: dict = {}

    def __init__(self):
        self.root = _Node(None, None, None)
        self.root.alive = True
        # Cost and last edit of each surviving state, in ASCII order of their edits.
        self.survivors = {_EMPTY: (0, self.root)}

    def add(self, role: str | None, fault: str | None, row) -> list[tuple]:
        """Edits ``(letter, new role, cost, row)`` that are now certain."""
        kind = ((role or " ")[0], fault)
        steps = self._known.get(kind) or self._known.setdefault(kind, _steps(*kind))
        order = {state: i for i, state in enumerate(self.survivors)}
        best: dict[int, tuple] = {}
        for before, after, cost, letters, edits in steps:
            if before in order:
                found = (self.survivors[before][0] + cost, order[before], letters, before, edits)
                if after not in best or found[:3] < best[after][:3]:
                    best[after] = found
        kept = [s for s in best if not any(best[s][0] > best[t][0] + _INSTEAD[t][s] for t in best)]
        old, self.survivors = self.survivors, {}
        for state in sorted(kept, key=lambda s: best[s][1:3]):
            cost, _, _, before, edits = best[state]
            node = old[before][1]
            for edit in edits:
                node = _Node(node, edit, row if edit[0] != INSERT else None)
            self.survivors[state] = (cost, node)
        for _, node in old.values():
            node.alive = False
        for _, node in self.survivors.values():
            node.alive = True
        for _, node in old.values():
            node.release()
        return self._certain()

    def _certain(self) -> list[tuple]:
        out = []
        while len(self.root.children) == 1 and not self.root.alive:
            self.root = self.root.children[0]
            self.root.parent = None
            out.append((*self.root.edit, self.root.row))
        return out

    def finish(self) -> list[tuple]:
        """The remaining edits; the repairer is used up."""
        ends = []
        for i, (state, (cost, node)) in enumerate(self.survivors.items()):
            more = {_SYSTEM: "ua", _USER: "a"}.get(state, "")
            ends.append((cost + INSERT_COST * len(more), i, more, node))
        _, _, more, node = min(ends, key=lambda e: e[:2])
        out = [(INSERT, _ROLES[r], INSERT_COST, None) for r in reversed(more)]
        while node is not self.root:
            out.append((*node.edit, node.row))
            node = node.parent
        return out[::-1]


def with_faults(turns: DataFrame) -> DataFrame:
    """``turns`` with ``fault``: the first that applies of blank, duplicate and truncated, else NULL.

    Blank texts have nothing but spaces, duplicates repeat role and text of an earlier turn,
    and truncated ones do not end in a full stop, question or exclamation mark.
    """
    text = F.coalesce("text", F.lit(""))
    seen = Window.partitionBy("conv_id", "role", "text").orderBy(F.asc_nulls_first("turn"))
    return turns.withColumn("_copy", F.row_number().over(seen)).select(*[c for c in turns.columns if c != "fault"], F.when(
        ~text.rlike(f"[^{_SPACE}]"), BLANK).when(F.col("_copy") > 1, DUPLICATE).when(
        ~text.rlike(rf"[.!?][{_SPACE}]*+\z"), TRUNCATED).alias("fault"))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The edits that give every conversation a sound structure, in order within each partition.

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``; other columns are left out. Turns
    are taken by ``turn`` (NULL first), then role and text. Each gives one row, and each inserted
    turn another, with ``conv_id``, ``turn``, ``role`` and ``text`` after the edit, ``edit`` (K, R,
    D or I), ``cost``, ``fault`` and ``old_role``; ``turn`` and the last two are NULL for inserted turns.
    Rows whose edit is not D make up the repaired conversations. NULL texts are blank, and a NULL
    or unknown role has to change; rows with a NULL ``conv_id`` are one conversation.

    A conversation is one sequence and stays in one task, which streams through it.
    """
    turns = turns.select("conv_id", "turn", "role", "text")
    order = ["conv_id", F.asc_nulls_first("turn"), "role", "text"]
    ready = with_faults(turns.repartition("conv_id")).sortWithinPartitions(*order)
    kinds = {f.name: f.dataType.simpleString() for f in turns.schema}
    schema = (f"conv_id {kinds['conv_id']}, turn {kinds['turn']}, role string, text string, edit string, "
              "cost long, fault string, old_role string")

    def run(batches):
        out, types, names = [], None, None

        def add(conversation, edits):
            for edit, role, cost, row in edits:
                turn, old, text, fault = row or (None, None, "", None)
                out.append((conversation, turn, role or old, text, edit, cost, fault, old))

        def batch_of(rows):
            columns = zip(*rows) if rows else [[]] * len(names)
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

        repairer, current = None, None
        for batch in batches:
            if types is None:
                text = pa.string()
                types = [batch.schema.field("conv_id").type, batch.schema.field("turn").type, text, text, text, pa.int64(), text, text]
                names = ["conv_id", "turn", "role", "text", "edit", "cost", "fault", "old_role"]
            for conversation, *row in zip(*[batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text", "fault")]):
                if repairer is None or conversation != current:
                    if repairer:
                        add(current, repairer.finish())
                    repairer, current = Repairer(), conversation
                add(conversation, repairer.add(row[1], row[3], row))
                if len(out) >= _BATCH_ROWS:
                    yield batch_of(out)
                    out.clear()
        if repairer:
            add(current, repairer.finish())
            yield batch_of(out)

    return ready.mapInArrow(run, schema)


class _Summary:
    """Counts, edits and a digest of one conversation, built edit by edit."""

    def __init__(self):
        self.turns, self.distinct, self.last, self.role = [], 0, None, None
        self.faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.illegal = self.cost = 0
        self.audit, self.digest, self.empty = [], hashlib.sha256(), True

    def add(self, turn, role, text, edit, cost, fault, old_role):
        self.cost += cost
        self.audit.append(edit)
        if edit != DELETE:
            self.digest.update(f"{'' if self.empty else chr(10)}{role or ''}:{text or ''}".encode())
            self.empty = False
        if edit == INSERT:
            return
        if turn is not None:
            if turn != self.last:
                self.distinct += 1
            self.turns = [self.turns[0] if self.turns else turn, turn]
            self.last = turn
        if fault:
            self.faults[fault] += 1
        initial = (old_role or " ")[0]
        self.illegal += self.role is not None and self.role + initial not in ("su", "ua", "au")
        self.role = initial

    def row(self):
        gaps = self.turns[1] - self.turns[0] + 1 - self.distinct if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.digest.hexdigest())


def summarise_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_conversations`, whose result it reads as it comes.

    ``gaps`` counts numbers missing between the first and last ``turn``; ``blank``, ``duplicate``,
    ``truncated`` and ``illegal`` (roles that may not follow each other) count faults before the
    repair; then come ``cost``, the letters of all edits (``audit``) and ``repaired_sha256`` over the
    lines ``role:text``.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    counts = ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost")
    schema = f"conv_id {kind}, {', '.join(f'{c} long' for c in counts)}, audit string, repaired_sha256 string"

    def run(batches):
        summary, current, id_type = None, None, None

        def batch_of(rows):
            ids, *rest = zip(*rows)
            types = [pa.int64()] * len(counts) + [pa.string()] * 2
            return pa.RecordBatch.from_arrays([pa.array(ids, id_type)] + [pa.array(c, t) for c, t in zip(rest, types)],
                                              names=["conv_id", *counts, "audit", "repaired_sha256"])

        for batch in batches:
            id_type, done = batch.schema.field("conv_id").type, []
            columns = ("conv_id", "turn", "role", "text", "edit", "cost", "fault", "old_role")
            for conversation, *row in zip(*[batch.column(c).to_pylist() for c in columns]):
                if summary is None or conversation != current:
                    if summary:
                        done.append((current, *summary.row()))
                    summary, current = _Summary(), conversation
                summary.add(*row)
            if done:
                yield batch_of(done)
        if summary:
            yield batch_of([(current, *summary.row())])

    return edits.mapInArrow(run, schema)


def conversation_repairs(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """The summary of every ``conv_id`` of ``conversations``; those without turns have zeros and empty results."""
    found = summarise_repairs(repair_conversations(turns)).withColumnRenamed("conv_id", "_id")
    ids = conversations.select("conv_id").distinct()
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    return (ids.join(found, F.col("conv_id").eqNullSafe(F.col("_id")), "left").drop("_id")
               .select("conv_id", *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in found.columns[1:]]))
