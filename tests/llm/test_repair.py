"""Conversation repair against a plain shortest-path search; all turns are made up and often broken on purpose."""

import hashlib
import heapq
import random
import re

from starwash.llm.repair import Repairer, conversation_repairs, repair_conversations

NEXT = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
NAMES = {"u": "user", "a": "assistant"}


def faults(turns):
    seen, out = set(), []
    for _, role, text in turns:
        found = None
        if not re.search(r"[^\x20\x09-\x0D]", text or ""):
            found = "blank"
        elif (role, text) in seen:
            found = "duplicate"
        elif text.rstrip(" \t\n\x0b\f\r")[-1] not in ".!?":
            found = "truncated"
        out.append(found)
        seen.add((role, text))
    return out


def cheapest(turns):
    """Cost, letters and repaired lines of the cheapest edits, by Dijkstra over position and last role."""
    fault, heap, done = faults(turns), [(0, "", 0, "", ())], set()
    while heap:
        cost, letters, at, state, lines = heapq.heappop(heap)
        if (at, state) in done:
            continue
        done.add((at, state))
        if at == len(turns) and state in ("", "a"):
            return cost, letters, "\n".join(lines)
        moves = [(5, "I", at, r, NAMES[r] + ":") for r in "ua"]
        if at < len(turns):
            _, role, text = turns[at]
            heapq.heappush(heap, (cost + 2, letters + "D", at + 1, state, lines))
            if fault[at] not in ("blank", "duplicate"):
                more = 5 * (fault[at] == "truncated")
                moves += [(more, "K", at + 1, (role or " ")[0], f"{role}:{text}")]
                moves += [(1 + more, "R", at + 1, r, f"{NAMES[r]}:{text}") for r in "ua"]
        for more, letter, to, r, line in moves:
            if r in NEXT[state]:
                heapq.heappush(heap, (cost + more, letters + letter, to, r, lines + (line,)))


def conversations(n, seed):
    pick = random.Random(seed)
    texts = ["Yes.", "No!", "Why?  ", "cut off", "", " \n", None, "One more.", "é."]
    roles = ["system", "user", "assistant", "user", "assistant", None, "tool"]
    return {c: sorted(((pick.choice([None, i, i, i + 1]), pick.choice(roles), pick.choice(texts) if pick.random() < 0.5 else f"Text {i}.")
                       for i in range(pick.randint(0, 12))), key=lambda t: [(x is not None, x if x is not None else "") for x in t])
            for c in range(n)}


def test_repairs_equal_a_plain_search(spark):
    made = conversations(300, 2)
    rows = [(c, *t, "x") for c, turns in made.items() for t in turns]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, audit string").repartition(3)
    ids = spark.createDataFrame([(c,) for c in made], "conv_id long")
    got = {r["conv_id"]: r for r in conversation_repairs(table, ids).collect()}
    assert len(got) == 300
    for c, turns in made.items():
        cost, letters, text = cheapest(turns)
        numbers = [t[0] for t in turns if t[0] is not None]
        pairs = [((a[1] or " ")[0] + (b[1] or " ")[0]) for a, b in zip(turns, turns[1:])]
        fault = faults(turns)
        assert tuple(got[c])[1:] == (
            max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0, *map(fault.count, ("blank", "duplicate", "truncated")),
            sum(p not in ("su", "ua", "au") for p in pairs), cost, letters, hashlib.sha256(text.encode()).hexdigest())
    edits = repair_conversations(table).where("edit <> 'D'")
    assert edits.where("role is null or role not in ('system', 'user', 'assistant')").count() == 0
    assert conversation_repairs(table.limit(0), ids.limit(0)).count() == 0


def test_edits_leave_memory_as_a_long_conversation_goes_on():
    pick, repairer, open_, longest, letters = random.Random(4), Repairer(), 0, 0, []
    for i in range(20_000):
        done = repairer.add(pick.choice(["user", "assistant", "system"]), pick.choice([None, None, "truncated", "blank"]), i)
        letters += done
        open_ += 1 - sum(e[0] != "I" for e in done)
        longest = max(longest, open_)
    letters += repairer.finish()
    assert [e[3] for e in letters if e[0] != "I"] == list(range(20_000))
    assert longest < 200
