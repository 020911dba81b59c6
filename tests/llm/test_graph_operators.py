"""Components, archive fixity and link trust on small made-up tables."""

import random

from candela.llm.components import connected_components
from candela.llm.fixity import audit_replicas, web_records
from candela.llm.url_trust import DAMPING, Rule, host_edges, judge_urls, page_links, spread_trust


def test_components_of_chains_stars_and_repeats(table):
    rng = random.Random(6)
    links = [(i, i + 1) for i in range(100, 160)] + [(7, i) for i in range(10, 40)] + [(1, 1), (None, 3), (5, 4), (4, 5)]
    rng.shuffle(links)
    found = {r.node: r.component for r in connected_components(table(links, "a long, b long")).collect()}
    assert found == ({i: 100 for i in range(100, 161)} | {7: 7} | {i: 7 for i in range(10, 40)} | {4: 4, 5: 4})
    assert connected_components(table([], "a long, b long")).collect() == []


def test_audit_finds_exactly_the_damaged_records(table):
    pages = table([(i, f"http://a.example/{i}", "x" * (i * 37 % 5000)) for i in range(300)] + [(None, None, None)],
                  "page_id long, url string, html string")
    records = web_records(pages, records_per_file=90)
    rows = [tuple(r) for r in records.collect()]
    # The damage is made up for the test.
    replica = [(a, o, i, bytes(b) + b"!" if i == 17 else b) for a, o, i, b in rows if i != 123] + [("new.warc", 0, 999, b"z")]
    found = audit_replicas(records, table(replica, records.schema)).collect()
    assert {(r.record_id, r.problem) for r in found} == {(17, "changed"), (123, "missing"), (999, "extra")}
    assert audit_replicas(records, records).collect() == []
    assert audit_replicas(records.limit(0), records.limit(0)).collect() == []


def test_rules_come_before_trust(table):
    rules = [Rule("allow", "com", "/"), Rule("block", "bad.com", "/x/"), Rule("block", "spam.org", "/")]
    urls = ["http://A.com/p?q", "http://sub.bad.com/x/1", "http://bad.com/y", "http://notbad.com", "http://spam.org/1",
            "http://farm.net/1", "http://fine.net/1", None, "no scheme", "ftp://u@h:1/a#b://c/"]
    html = {0: '<a href="http://fine.net/">', 5: "<a href='http://spam.org/1'><a href=http://spam.org/2>", 6: '<a href="/in">'}
    pages = table([(i, url, html.get(i)) for i, url in enumerate(urls)], "page_id long, url string, html string")
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in
            judge_urls(pages, rules, host_edges(page_links(pages))).collect()}
    assert rows == {
        0: ("a.com", "/p", "com/", "allow"), 1: ("sub.bad.com", "/x/1", "bad.com/x/", "block"),
        2: ("bad.com", "/y", "com/", "allow"), 3: ("notbad.com", "", None, "allow"),
        4: ("spam.org", "/1", "spam.org/", "block"), 5: ("farm.net", "/1", None, "block"),
        6: ("fine.net", "/1", None, "allow"), 7: ("", "", None, "allow"), 8: ("", "", None, "allow"),
        9: ("u@h:1", "/a", None, "allow")}


def test_trust_and_distrust_equal_plain_walks(table):
    # A chain longer than any fixed number of rounds would cover, a ring and a dead end.
    edges = ([(f"c{i:02}", f"c{i + 1:02}", 1) for i in range(30)] + [("c05", "r0", 3), ("r0", "r1", 1), ("r1", "r2", 2),
             ("r2", "r0", 1), ("r1", "end", 1)])
    allowed, blocked = {"c00": 3, "r0": 1}, {"c30": 2, "end": 2}
    hosts = {host for a, b, _ in edges for host in (a, b)}

    def walk(steps, seeds):
        start = {host: seeds.get(host, 0) / sum(seeds.values()) for host in hosts}
        weight = dict(start)
        for _ in range(200):
            sent = {host: sum(n for a, _, n in steps if a == host) for host in hosts}
            weight = {host: (1 - DAMPING) * start[host] + DAMPING * sum(weight[a] * n / sent[a] for a, b, n in steps if b == host)
                      for host in hosts}
        return weight

    trust, distrust = walk(edges, allowed), walk([(b, a, n) for a, b, n in edges], blocked)
    seeds = [(host, allowed.get(host, 0), blocked.get(host, 0)) for host in allowed | blocked]
    found = {r.host: r for r in spread_trust(table(edges, "source string, target string, links long"),
                                             table(seeds, "host string, allowed long, blocked long")).collect()}
    assert found.keys() == hosts
    assert sum(abs(found[host].trust - trust[host]) for host in hosts) < 0.01
    assert sum(abs(found[host].distrust - distrust[host]) for host in hosts) < 0.01
    assert found["c28"].trust > 0 and found["c02"].distrust > 0


def test_trust_without_links_or_seeds(table):
    none = table([], "source string, target string, links long")
    seeds = "host string, allowed long, blocked long"
    assert spread_trust(none, table([], seeds)).collect() == []
    assert [tuple(r) for r in spread_trust(none, table([("a", 1, 0)], seeds)).collect()] == [("a", 0.15000000000000002, 0.0)]


def test_archive_offsets_of_pages_with_one_id(table):
    pages = [(1, "http://a.example/", "x" * n) for n in (500, 3, 70, 3)]
    schema = "page_id long, url string, html string"
    assert (sorted(map(tuple, web_records(table(pages, schema)).collect()))
            == sorted(map(tuple, web_records(table(pages[::-1], schema)).collect())))
