"""Repair of conversations and the trie of their beginnings. All turns here are made up for the tests."""

import collections
import hashlib
import heapq
import random
import re

import pytest

from candela.llm.prefix_trie import prefix_trie
from candela.llm.turn_repair import CUT_OFF, apply_edits, cheapest_edits, faults, repair_conversations

SOUND = re.compile("(s?(ua)+)?")


def plain_search(initials, found):
    """The cheapest and then first edits, by trying them in the order of their cost."""
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, row, roles = heapq.heappop(waiting)
        if row == len(initials) and SOUND.fullmatch(roles):
            return cost, edits
        options = [(3, "I", row, role) for role in "ua"]
        if row < len(initials):
            options.append((4, "D", row + 1, ""))
            if found[row] in (0, CUT_OFF):
                extra = 3 if found[row] else 0
                options += [(extra, "K", row + 1, initials[row])] + [(extra + 3, "R", row + 1, role) for role in "ua"]
        for price, edit, to, role in options:
            if re.fullmatch("s?(ua)*u?", roles + role):
                heapq.heappush(waiting, (cost + price, edits + edit, to, roles + role))


def test_edits_are_the_cheapest_and_sort_first():
    random.seed(5)
    for _ in range(1500):
        initials = random.choices("suuaa x", k=random.randrange(7))
        found = random.choices([0, 0, 0, 1, 2, 3], k=len(initials))
        cost, edits = cheapest_edits(initials, found)
        assert (cost, edits) == plain_search(initials, found)
        repaired = apply_edits([(i, "t") for i in initials], edits)
        assert SOUND.fullmatch("".join(role[0] for role, _ in repaired))


def test_long_conversations_are_searched_fast():
    random.seed(6)
    initials = random.choices("suuuaaa", k=30_000)
    assert len(cheapest_edits(initials, random.choices([0, 0, 1, 2, 3], k=30_000))[1]) >= 30_000


def test_the_first_fault_counts():
    turns = [("user", "Hi."), ("user", " \n"), ("user", "Hi."), ("assistant", "Hi. "), ("user", "so"), ("user", " \n")]
    assert faults(turns) == [0, 1, 2, 0, 3, 1]


def test_repaired_conversations(table):
    rows = [(1, 1, "user", "Hi.", 0), (1, 2, "assistant", "Yes.", 0), (2, None, "system", "Be kind.", 0),
            (2, 4, "assistant", "Well!", 0), (2, 4, "assistant", "Well!", 0), (3, None, None, None, 0),
            (None, 7, "user", "Who?", 0), (None, 9, "", "Me.", 0)]
    schema = "conv_id long, turn int, role string, text string, cost int"
    found = {r.conv_id: r for r in repair_conversations(table(rows, schema)).collect()}
    assert {c: (r.gaps, r.blank, r.duplicate, r.truncated, r.illegal, r.cost, r.audit) for c, r in found.items()} == {
        1: (0, 0, 0, 0, 0, 0, "KK"), 2: (0, 0, 1, 0, 2, 7, "KIKD"), 3: (0, 1, 0, 0, 0, 4, "D"),
        None: (1, 0, 0, 0, 1, 3, "KR")}
    assert [tuple(t) for t in found[2].repaired] == [("system", "Be kind."), ("user", ""), ("assistant", "Well!")]
    assert found[3].repaired_sha256 == hashlib.sha256(b"").hexdigest()
    assert found[1].repaired_sha256 == hashlib.sha256(b"user:Hi.\nassistant:Yes.").hexdigest()
    assert repair_conversations(table([], schema)).isEmpty()


def plain_trie(conversations):
    members = collections.defaultdict(list)
    for conv, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(conv)
    below = collections.defaultdict(list)
    for node in members:
        if node:
            below[node[:-1]].append(node)
    sums, rows = {}, set()
    for node in sorted(members, key=len, reverse=True):
        held, children = members[node], below[node]
        leaves = sum(sums[c][0] for c in children) or 1
        saved = sum(sums[c][1] for c in children) + (len(held) - 1) * len(node[-1][1].encode() if node else b"")
        sums[node] = leaves, saved
        ends = ",".join(str(c) for c in held if len(conversations[c]) == len(node))
        rows.add((held[0], len(node), members[node[:-1]][0] if node else None, len(held), len(children), leaves, saved,
                  hashlib.sha256(ends.encode()).hexdigest()))
    return rows


@pytest.mark.parametrize("shard", [1, 5, 4096])
def test_trie_of_beginnings(table, shard):
    random.seed(7)
    made = {c: [(random.choice(["user", ""]), random.choice(["a", "ß", ""])) for _ in range(random.choice([0, 1, 3, 5]))]
            for c in range(90)}
    made[90] = [("user", "a")] * 300
    made[91], made[9] = made[90], made[90][:200]
    rows = [(c, None if not turns else [(r or None, t or None) for r, t in turns], 1) for c, turns in made.items()]
    schema = "conv_id int, turns array<struct<role: string, text: string>>, depth int"
    assert {tuple(r) for r in prefix_trie(table(rows, schema), shard).collect()} == plain_trie(made)


def test_no_conversations_have_no_trie(table):
    assert prefix_trie(table([], "conv_id int, turns array<struct<role: string, text: string>>")).isEmpty()
