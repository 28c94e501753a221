"""Conversation repair against a search over all edits, on short made-up conversations."""

from __future__ import annotations

import hashlib
import itertools
import random
import re

from cohortlens.llm.conversations import Survivors, repair_conversations, repair_report

SPACE = "\t\n\v\f\r "
SCHEMA = "conv_id long, turn long, role string, text string, fault int"


def faults(rows: list[tuple]) -> list[str | None]:
    out = []
    for i, (_, role, text) in enumerate(rows):
        bare = (text or "").rstrip(SPACE)
        seen = [(r or "", t or "") for _, r, t in rows[:i]]
        out.append("blank" if not bare else "duplicate" if (role or "", text or "") in seen else None if bare[-1] in ".!?" else "truncated")
    return out


def all_repairs(rows: list[tuple], found: list[str | None]):
    """(cost, edits, messages) of every repair with at most two insertions in one place."""
    gaps = [tuple(("I", x) for x in roles) for n in range(3) for roles in itertools.product(("user", "assistant"), repeat=n)]
    options = [gaps]
    for (_, role, text), fault in zip(rows, found, strict=True):
        own = [(("D", None, None, 4),)]
        if fault not in ("blank", "duplicate"):
            extra = 3 if fault else 0
            own += [(("K", role, text, extra),)] + [(("R", x, text, 3 + extra),) for x in ("user", "assistant")]
        options += [own, gaps]
    for way in itertools.product(*options):
        steps = [x if len(x) == 4 else ("I", x[1], "", 3) for part in way for x in part]
        kept = [f"{role}:{text}" for edit, role, text, _ in steps if edit != "D"]
        if re.fullmatch("(s?(ua)+)?", "".join(x[:1] if x[0] != ":" else "-" for x in kept)):
            yield sum(x[3] for x in steps), "".join(x[0] for x in steps), "\n".join(kept)


def conversation(pick: random.Random, rows: int) -> list[tuple]:
    texts = ["Yes.", "no", "", " \n", "What? ", "a.b"]
    return sorted(((pick.choice([None, 1, 2, 3, 5]), pick.choice(["user", "assistant", "system", "tool"]), pick.choice(texts)) for _ in range(rows)),
                  key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))


def test_repairs_equal_the_best_of_all_edits(spark):
    pick = random.Random(4)
    talks = {i: conversation(pick, i % 4) for i in range(60)}
    talks[90] = [(0, "user", "Hi."), (1, "user", "Well."), (2, "user", "Go.")]
    rows = [(i, *row, 0) for i, talk in talks.items() for row in talk]
    known = spark.createDataFrame([(i,) for i in talks], "conv_id long")
    got = {r.conv_id: r for r in repair_report(spark.createDataFrame(rows, SCHEMA), known).collect()}
    assert set(got) == set(talks)
    for i, talk in talks.items():
        found = faults(talk)
        cost, audit, text = min(all_repairs(talk, found))
        turns = {t for t, *_ in talk if t is not None}
        initials = "".join(r[0] for _, r, _ in talk)
        assert got[i][1:] == (
            max(turns) - min(turns) + 1 - len(turns) if turns else 0, *(found.count(x) for x in ("blank", "duplicate", "truncated")),
            sum(initials[k : k + 2] not in ("su", "ua", "au") for k in range(len(talk) - 1)), cost, audit, hashlib.sha256(text.encode()).hexdigest())


def test_memory_stays_bounded_in_a_long_conversation():
    search, most, decided = Survivors(), 0, 0
    for i in range(20_000):
        decided += len(list(search.append("ua"[i % 2] if i % 7 else "u", None)))
        most = max(most, len(search.rows))
    assert most < 60 and decided + len(search.rows) == 20_000


def test_odd_rows(spark):
    long = "word " * 200_000 + "end."
    rows = [(None, 1, None, None, 1), (None, 2, "user", "Hi.", 1), (7, None, "user", long, 1), (7, 1, "assistant", long, 1), (7, 1, "assistant", long, 1)]
    messages = spark.createDataFrame(rows, SCHEMA)
    got = {r.conv_id: r for r in repair_report(messages, messages).collect()}
    assert set(got) == {None, 7} and got[None].audit == "DKI" and (got[7].audit, got[7].duplicate, got[7].gaps) == ("KKD", 1, 0)
    kept = [r.text for r in repair_conversations(messages.where("conv_id = 7")).collect()]
    assert kept == [long, long, None]
    assert repair_report(messages.limit(0), messages.limit(0)).count() == 0
