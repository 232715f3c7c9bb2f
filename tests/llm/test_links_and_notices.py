"""URL verdicts, rebuilt conversations and licence notices on small made-up inputs."""

import random

from made_documents import docs_of
from vecrec.llm.licences import find_licences
from vecrec.llm.quotes import rebuild_conversations
from vecrec.llm.urls import host_flows, judge_urls

RULES = {"net/": "block", "good.net/en/": "allow"}


def test_rules_and_flows_decide(spark):
    pages = [
        (1, "https://Good.NET/en/a?x=1"), (2, "http://sub.good.net/de/"), (3, "http://plain.com"), (4, "http://friend.com/p#q/r"), (5, "http://gang.com/"),
        (6, None), (7, "no scheme/net/"), (8, "x://notnet/"), (9, "http://spam.net?/x"), (10, "ftp://spam.net/\nline"), (10, "ftp://spam.net/\nline"),
    ]
    links = [("good.net", "friend.com")] * 3 + [("gang.com", "spam.net"), ("gang.com", "gang.com"), ("", "spam.net"), ("spam.net", "plain.com")]
    found = judge_urls(spark.createDataFrame(pages, "page_id bigint, url string"), spark.createDataFrame(links, "source string, target string"), RULES).collect()
    assert len(found) == len(pages)
    rows = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in found}
    assert rows == {
        1: ("good.net", "/en/a", "good.net/en/", "allow"), 2: ("sub.good.net", "/de/", "net/", "block"), 3: ("plain.com", "", None, "allow"),
        4: ("friend.com", "/p", None, "allow"), 5: ("gang.com", "/", None, "block"), 6: ("", "", None, "allow"), 7: ("", "", None, "allow"),
        8: ("notnet", "/", None, "allow"), 9: ("spam.net", "", None, "block"), 10: ("spam.net", "/\nline", "net/", "block"),
    }
    assert judge_urls(spark.createDataFrame([], "page_id bigint, url string"), spark.createDataFrame([], "source string, target string"), RULES).count() == 0


def test_flows_equal_direct_iteration(spark):
    rng = random.Random(1)
    hosts = [f"h{k}" for k in range(12)]
    links = [(a, b) for a, b in (rng.choices(hosts, k=2) for _ in range(60))]
    found = {r.host: r.trust for r in host_flows(spark.createDataFrame(links, "source string, target string"), spark.createDataFrame([("trust", "h0", 3.0), ("trust", "h1", 1.0)], "flow string, host string, weight double")).collect()}
    start = {"h0": 0.75, "h1": 0.25}
    rank = dict(start)
    out = {h: [b for a, b in links if a == h and b != h] for h in hosts}
    for _ in range(12):
        new = {h: 0.15 * start.get(h, 0) for h in hosts}
        for a in hosts:
            for b in out[a]:
                new[b] += 0.85 * rank.get(a, 0) / len(out[a])
        rank = new
    assert all(abs(found.get(h, 0) - rank[h]) < 1e-12 for h in hosts)


def test_counted_links_weigh_as_much_as_repeated_ones(spark):
    seeds = spark.createDataFrame([("trust", "a", 1.0)], "flow string, host string, weight double")
    single = spark.createDataFrame([("a", "b")] * 3 + [("a", "c")], "source string, target string")
    counted = spark.createDataFrame([("a", "b", 2), ("a", "b", 1), ("a", "c", 1)], "source string, target string, times bigint")
    one, other = ({r.host: r.trust for r in host_flows(links, seeds).collect()} for links in (single, counted))
    assert one == other and abs(one["b"] - 3 * one["c"]) < 1e-12


def test_conversations_are_rebuilt(spark):
    mails = [
        ("a", 1, "Shall we meet?\nBring  the map."), ("b", 2, "Yes.\n> shall we MEET?"), ("c", 3, "At noon then.\n> Yes.\n>> Shall we meet?"),
        ("d", 3, "> Bring the map.\nWhich one?"), ("e", 4, "Fine!\n> At noon then.\n> > Yes."), ("x", 2, "Yes."), ("y", 5, None), ("z", 6, "> unheard of"), ("z", 6, "> unheard of"), (None, 7, "lost"),
    ]
    found = rebuild_conversations(spark.createDataFrame(mails, "message_id string, sent_at bigint, text string")).collect()
    assert [(r.conversation_id, r.depth, r.message_id, r.parent_id, r.text) for r in found] == [
        ("a", 0, "a", None, "Shall we meet?\nBring  the map."), ("a", 1, "b", "a", "Yes."), ("a", 1, "d", "a", "Which one?"), ("a", 2, "c", "b", "At noon then."), ("a", 3, "e", "c", "Fine!"),
        ("x", 0, "x", None, "Yes."), ("y", 0, "y", None, ""), ("z", 0, "z", None, ""),
    ]
    assert rebuild_conversations(spark.createDataFrame([], "message_id string, sent_at bigint, text string")).count() == 0


def test_shared_lines_do_not_outvote_distinctive_ones(spark):
    # Mails made up for the test: all carry one disclaimer, and one thread is sent again later.
    disclaimer = "This message is confidential and meant for the person named above only."
    mails = [(f"m{k:03}", k, f"Note {k}\n{disclaimer}") for k in range(200)]
    mails += [("ask", 300, f"Lunch?\nAt one.\n{disclaimer}"), ("late", 301, f"Other news\n{disclaimer}"), ("answer", 302, f"Yes!\n> {disclaimer}\n> Lunch?")]
    mails += [("two", 303, f"Lunch?\n{disclaimer}"), ("more", 304, f"Lunch?\nBring bread.\n{disclaimer}"), ("reply", 305, f"Gladly.\n> Lunch?\n> {disclaimer}")]
    mails += [(f"{name}{copy}", 400 + 10 * copy + k, text) for copy in range(3) for k, (name, text) in enumerate([("first", "Who sings?"), ("second", "I do.\n> Who sings?"), ("third", "Good.\n> I do.\n>> Who sings?")])]
    wanted = {"answer": "ask", "reply": "two"} | {f"second{k}": f"first{k}" for k in range(3)} | {f"third{k}": f"second{k}" for k in range(3)}
    mails += [("at once 1", 500, "Who is in?"), ("at once 2", 500, "Me.\n> Who is in?"), ("no time 1", None, "When?"), ("no time 2", None, "Now.\n> When?")]
    wanted |= {"at once 2": "at once 1", "no time 2": "no time 1"}
    table = spark.createDataFrame(mails, "message_id string, sent_at bigint, text string")
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        # Without merged partitions the disclaimer is spread over several.
        for merged in ("true", "false"):
            spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", merged)
            found = rebuild_conversations(table).collect()
            assert {r.message_id: r.parent_id for r in found if r.parent_id} == wanted and len(found) == len(mails)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)


def test_notices_are_found_and_confirmed(spark, docs_of):
    rng = random.Random(4)
    words = "the of water license public version stone general work under green river terms free".split()
    notices = {0: ("apache", "Licensed under the Apache License, Version 2.0."), 1: ("mit", "released under the MIT license"), 2: ("gpl", "This work is licensed under the GNU General Public License, version 3.")}
    rows, truth = [], set()
    for i in range(400):
        lines = [" ".join(rng.choices(words, k=rng.randint(3, 40))) for _ in range(3)]
        if i % 20 in notices:
            family, notice = notices[i % 20]
            lines.append(notice + " river stone" * (i % 3))
            truth.add((i, 3, family))
        rows.append((i, "\n".join(lines)))
    rows += [(900, None), (901, ""), (902, "\n\n")]
    found = find_licences(docs_of(rows)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == truth and len(found) == len(truth)
    assert find_licences(docs_of([])).count() == 0


def test_notices_are_found_across_line_breaks(spark, docs_of):
    rng = random.Random(5)
    words = "the of water license public version stone general work under green river terms free".split()

    def prose():
        return " ".join(rng.choices(words, k=rng.randint(4, 14)))

    gpl = [" * This program is free software: you can redistribute it and/or modify", " * it under the terms of the GNU General Public License."]
    mit = ["Permission is hereby granted, free", "of charge, to any person", "obtaining a copy of this", "software."]
    rows, truth = [], set()
    for i in range(300):
        before, after = [prose() for _ in range(i % 3)], [prose() for _ in range(2)]
        if i % 10 == 0:
            rows.append((i, "\n".join(before + gpl + after)))
            truth.add((i, i % 3, "gpl"))
        elif i % 10 == 1:
            rows.append((i, "\n".join(before + mit + after)))
            truth.add((i, i % 3, "mit"))
        elif i % 10 == 2:  # a blank line parts the halves, so neither is a notice
            rows.append((i, "\n".join([*before, gpl[0], " *", gpl[1], *after])))
        else:
            rows.append((i, "\n".join(before + after)))
    rows += [(500, "\n".join([*gpl, *gpl])), (501, "Released under the MIT License.\n" * 3), (501, "Released under the MIT License.\n" * 3)]
    truth |= {(500, 2, "gpl"), *((501, k, "mit") for k in range(3))}
    found = find_licences(docs_of(rows)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == truth and len(found) == len(truth)
