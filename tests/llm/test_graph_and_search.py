"""URL rules and host ranks, code search and tool-call formatting on small rows."""

from __future__ import annotations

import json

import numpy as np
from pyspark.sql import functions as F

from encore.llm import hamming_search, tool_calls, url_filter


def test_urls_are_judged_by_rules_then_links(spark):
    # Made-up addresses.
    link = lambda *hosts: "".join(f'<a href="https://{h}/x">x</a><a href="/y">y</a>' for h in hosts)
    pages = [
        (0, "http://EXAMPLE.net/en/a?b", link("good.com")),
        (1, "http://example.net/de/", None),
        (2, "https://a.b.net/", ""),
        (3, "https://farm.com/x#y", link("b.net", "spam.net")),
        (4, "https://good.com", link("other.com")),
        (5, "mailto:x", None),
        (6, None, None),
        (7, "https://lonely.com/fr/\n?x", None),
        (8, "https://x.example.com/de/1", None),
        (9, "https://b.net?x", None),
        (10, "https://b.net/", None),
        (10, "https://b.net/", None),
    ]
    rows = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows}
    assert len(rows) == len(pages)
    assert got[0] == ("example.net", "/en/a", "example.net/en/", "allow")
    assert got[1] == ("example.net", "/de/", "net/", "block")
    assert got[3] == ("farm.com", "/x", None, "block")
    assert got[4] == ("good.com", "", None, "allow")
    assert got[5] == got[6] == ("", "", None, "allow")
    assert got[7] == ("lonely.com", "/fr/\n", None, "allow")
    assert got[8][2:] == ("example.com/de/", "block")
    assert got[9][:3] == ("b.net", "", None)
    empty = spark.createDataFrame([], "page_id long, url string, html string")
    assert url_filter.judge_urls(empty).isEmpty()


def test_distrust_reaches_hosts_over_long_chains(spark):
    # Made-up addresses: each host links to the next, and the last one to a blocked host.
    hosts = [f"h{i}.com" for i in range(25)] + ["bad.net"]
    pages = [(i, f"https://{host}/", f'<a href="https://{after}/">x</a>') for i, (host, after) in enumerate(zip(hosts, hosts[1:]))]
    pages.append((25, "https://bad.net/", None))
    rows = url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.verdict for r in rows} == {"block"}
    assert all(abs(r.distrust / (0.15 * 0.85 ** (25 - r.page_id)) - 1) < 1e-9 for r in rows)


def test_host_ranks_solve_their_equations(spark):
    links = [(0, 1), (1, 2), (2, 0), (2, 3), (3, 1), (4, 0)]
    ranks = url_filter.host_ranks(
        spark.createDataFrame([("0", 1.0, 0.0), ("3", 0.0, 1.0)], "host string, trust double, distrust double"),
        spark.createDataFrame([(str(a), str(b)) for a, b in links], "source string, target string"),
    )
    flow = np.zeros((5, 5))
    flow[tuple(zip(*links))] = 1
    spread = lambda shares, seed: np.linalg.solve(np.eye(5) - 0.85 * shares, 0.15 * np.eye(5)[seed])
    trust, distrust = spread((flow / np.maximum(flow.sum(1, keepdims=True), 1)).T, 0), spread(flow / np.maximum(flow.sum(0), 1), 3)
    got = {int(r.host): (r.trust, r.distrust) for r in ranks.collect()}
    assert np.allclose([got[i] for i in range(5)], np.c_[trust, distrust], rtol=1e-3, atol=0)


def test_search_equals_brute_force(spark):
    random = np.random.default_rng(3)
    vectors = random.normal(size=(600, 64))
    vectors[100:160] = vectors[0]
    rows = [(i, v.tolist(), 0) for i, v in enumerate(vectors)] + [(1000, None, 0), (1050, [], 0), (None, [1.0] * 64, 0)]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>, rank int")
    got: dict[int, list] = {}
    for r in hamming_search.nearest_codes(df, F.col("id") % 50 == 0).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.distance, r.neighbour_id))
    bits = vectors > 0
    assert set(got) == set(range(0, 600, 50))
    for q, near in got.items():
        assert near == sorted(((int((bits[q] != b).sum()), i) for i, b in enumerate(bits)))[:10]
    assert hamming_search.nearest_codes(df.limit(0), F.col("id") % 50 == 0).isEmpty()


def test_tool_calls_are_linked_ordered_and_checked(spark):
    # An invented conversation.
    schema = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string"
    rows = [
        (1, 0, "user", "hé", None, None, None),
        (1, 1, "assistant", None, "b", "f", '{"x": "$result:a", "a": 1}'),
        (1, 3, "assistant", None, "a", "f", '{"x": 2}'),
        (1, 4, "tool", "two", "a", None, None),
        (1, 5, "tool", "one", "b", None, None),
        (1, 6, "tool", "late", "b", None, None),
        (1, 7, "tool", "lost", "z", None, None),
        (1, 8, "assistant", None, "c", "f", '{"x": "$result:d"}'),
        (1, 8, "assistant", None, "d", "f", '{"x": "$result:c"}'),
        (2, 0, "assistant", None, "e", "f", '{"x": "no"}'),
        (2, 0, "assistant", None, "g", "f", "{x"),
        (2, 0, "assistant", None, "h", "g", "{}"),
        (2, 1, None, None, None, None, None),
    ]
    tools = {"f": {"type": "object", "required": ["x"], "properties": {"x": {"type": "integer"}}}}
    got = tool_calls.format_conversations(spark.createDataFrame(rows, schema), tools).collect()
    assert len(got) == 11
    late = next(r for r in got if r.turn == 6)
    assert (late.call_id, late.problem, json.loads(late.line)["content"]) == ("b", "no call", "late")
    got.remove(late)
    first = sorted((r for r in got if r.conv_id == 1 and r.ready is not None), key=lambda r: (r.ready, r.level or 0, r.turn))
    assert [r.call_id for r in first] == [None, "a", "b", "z"]
    by_id = {r.call_id: r for r in got if r.call_id}
    assert by_id["b"].line == '{"call":{"arguments":{"a":1,"x":"$result:a"},"id":"b","name":"f"},"content":null,"result":"one","role":"assistant"}'
    assert {k: r.problem for k, r in by_id.items()} == {
        "a": None, "b": None, "z": "no call", "c": "circular", "d": "circular",
        "e": "arguments.x is not of type integer", "g": "arguments are not JSON", "h": "unknown tool",
    }
    assert json.loads(by_id["z"].line)["content"] == "lost"
    assert tool_calls.format_conversations(spark.createDataFrame([], schema), tools).isEmpty()


def test_odd_arguments_are_reported_not_fatal(spark):
    # Invented calls; several arguments are deliberately broken.
    schema = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string, ready string"
    arguments = {
        "half": '{"x": "\\ud83d"}', "deep": "[" * 100_000, "nested": '{"x": ' + "[" * 3000 + "]" * 3000 + "}", "nan": '{"x": NaN}', "huge": '{"x": 1e999}',
        "null": '{"x": null}', "true": '{"y": true}', "one": '{"y": 1}', "list": '{"x": [1]}', "none": None,
    }
    rows = [(1, i, "assistant", None, name, "f", text, "r") for i, (name, text) in enumerate(arguments.items())]
    rows += [(1, 50 + i, "tool", "ok", name, None, None, "r") for i, name in enumerate(arguments)]
    rows += [(None, 1, "assistant", None, "lost", "f", "{}", "r"), (None, 2, "tool", "x", "lost", None, None, "r")]
    tools = {"f": {"properties": {"x": {"type": ["string", "null"]}, "y": {"enum": [1, "a"]}}}}
    got = tool_calls.format_conversations(spark.createDataFrame(rows, schema), tools).collect()
    found = {r.call_id: r.problem for r in got if r.conv_id}
    broken = "arguments are not JSON"
    assert found.pop("nested") in (broken, "arguments.x is not of type string or null")
    assert found == {
        "half": broken, "deep": broken, "nan": broken, "huge": broken, "none": broken, "null": None, "one": None,
        "true": "arguments.y is not an allowed value", "list": "arguments.x is not of type string or null",
    }
    assert sorted(r.problem for r in got if r.conv_id is None) == ["no call", "no result"]
    assert all(json.loads(r.line) for r in got)


def test_call_ids_may_come_back(spark):
    # An invented conversation whose call ids start anew in each turn.
    schema = "conv_id long, turn long, role string, text string, call_id string, tool string, arguments string"
    rows = [
        (1, 1, "assistant", None, "call_0", "f", '{"x": 1}'),
        (1, 2, "tool", "one", "call_0", None, None),
        (1, 3, "assistant", None, "call_0", "f", '{"x": "$result:call_0"}'),
        (1, 3, "assistant", None, "call_1", "f", '{"x": "$result:call_0"}'),
        (1, 4, "tool", "two", "call_0", None, None),
        (1, 4, "tool", "three", "call_1", None, None),
        (1, 5, "assistant", None, "call_0", "f", '{"x": 5}'),
    ]
    got = tool_calls.format_conversations(spark.createDataFrame(rows, schema), {"f": {}}).orderBy("ready", "level", "turn", "call_id").collect()
    lines = [json.loads(r.line) for r in got]
    assert [(r.turn, r.call_id, r.level, r.problem) for r in got] == [
        (1, "call_0", 0, None), (3, "call_0", 1, None), (3, "call_1", 2, None), (5, "call_0", 0, "no result"),
    ]
    assert [line.get("result") for line in lines] == ["one", "two", "three", None]
    assert lines[3]["call"]["arguments"] == {"x": 5}
