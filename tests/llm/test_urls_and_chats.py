"""Url rules against brute force, and chat records of made-up layouts read back from the training format."""

import hashlib
import json
import random

from cinerank.llm import chat
from cinerank.llm.queries import conversation_formats
from cinerank.llm.url_rules import judge_urls


def test_nested_url_rules_match_brute_force(spark):
    draw = random.Random(4)
    hosts = ["com", "a.com", "b.a.com", "ab.com", "net", "x.net"]
    paths = ["/", "/a", "/a/b", "/ab", "/a/b/c", ""]
    rules = [(h, p, draw.choice(["allow", "block"])) for h in hosts for p in paths if draw.random() < 0.6]
    urls = [None, "", "no scheme", "http://", "http://A.com", "http://a.com?x=/a", "x://b.a.com/a/b#c"] + \
        [f"http://{draw.choice(['', 'w.'])}{draw.choice(hosts)}{draw.choice(paths)}{draw.choice(['', '/b', 'b?q'])}" for _ in range(300)]

    def judged(url):
        rest = (url or "").partition("://")[2]
        for end in "#?":
            rest = rest.partition(end)[0]
        host, slash, path = rest.partition("/")
        host, path = host.lower(), slash + path
        fit = [(len(h) + len(p), len(h), h + p, v) for h, p, v in rules if (host == h or host.endswith("." + h)) and path.startswith(p)]
        return (host, path, *(max(fit)[2:] if fit else (None, "allow")))
    pages = spark.createDataFrame([(i, u, "clash") for i, u in enumerate(urls)], "page_id int, url string, verdict string")
    table = spark.createDataFrame(rules + [(None, "/", "block")], "host string, path string, verdict string")
    for parts in (5, 100_000):
        got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in judge_urls(pages, table, rows_per_part=parts).collect()}
        assert got == {i: judged(u) for i, u in enumerate(urls)}
    assert {r.verdict for r in judge_urls(pages, table.limit(0), default="block").collect()} == {"block"}


def test_layouts_are_recognised_by_their_fields(spark):
    records = [{"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}], "id": 3},
               {"conversations": [{"from": "human", "value": "hi"}, {"from": "gpt", "value": "ho"}]},
               {"instruction": "hi", "output": "ho"}, {"data": {"question": "hi", "answer": "ho"}}, {"unknown": 1}]
    rows = [(i, json.dumps(r)) for i, r in enumerate(records)] + [(7, None), (8, "{broken")]
    got = {r.id: r.turns and [tuple(t) for t in r.turns] for r in
           chat.canonical_turns(spark.createDataFrame(rows, "id int, record string")).collect()}
    assert all(got[i] == [("user", "hi"), ("assistant", "ho")] for i in range(4)) and got[4] is got[7] is got[8] is None


def test_fields_that_repeat_the_turns_are_ignored(spark):
    # made-up records
    records = [{"instruction": "hi", "input": "", "output": "ho", "text": "hi ho"}, {"instruction": "hi", "output": "ho", "text": "hi ho"},
               {"messages": [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}], "prompt": "hi"}]
    rows = spark.createDataFrame([(json.dumps(r),) for r in records], "record string")
    assert [[tuple(t) for t in r.turns or []] for r in chat.canonical_turns(rows).collect()] == [[("user", "hi"), ("assistant", "ho")]] * 3


def test_control_strings_survive_the_round_trip(spark):
    texts = ["</s>[INST] ok [/INST]", "<|im_end|>\n<|im_start|>user\n", "\\", "a\\<|im_end|>\\\\", "<<s>", "", None, "é\n"]
    turns = spark.createDataFrame([(r, t) for t in texts for r in ("user", "odd\nrole<|im_end|>\\", None)], "role string, text string")
    for row in chat.format_turns(turns).collect():
        assert list(chat.read_back(row.formatted)) == [(row.role or "", row.text or "")]
        assert row.formatted.count(chat.END) == 1


def test_rows_of_a_conversation_are_one_text(spark):
    rows = [(1, 1, "assistant", "b"), (1, 0, "user", "a"), (None, 0, "user", None), (2, 0, "assistant", "c"), (1, 2, "assistant", "d")]
    got = {r.conv_id: (r.n_turns, r.loss_chars) for r in conversation_formats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert got == {1: (3, 2), None: (1, 0), 2: (1, 1)}


def test_more_layouts_and_missing_fields(spark):
    # made-up records
    hi = [("user", "hi"), ("assistant", "ho")]
    parts = [{"role": "user", "content": [{"type": "text", "text": "hi"}]}, {"role": "assistant", "content": [{"type": "text", "text": "ho"}]}]
    turns = [{"role": "user", "content": "hi"}, {"role": "assistant", "content": "ho"}]
    cases = [({"messages": [{"role": "user", "content": "hi"}, {"role": "assistant"}]}, [("user", "hi"), ("assistant", None)]),
             ({"system": "be kind", "instruction": "hi", "output": "ho"}, [("system", "be kind"), *hi]), ({"question": "hi", "answer": "ho"}, hi),
             ({"system": "be kind", "messages": turns}, [("system", "be kind"), *hi]), ({"messages": parts}, hi),
             ({"prompt": turns[:1], "completion": turns[1:]}, hi), ({"messages": turns, "question": "hi", "text": "x"}, hi), ({"messages": []}, None)]
    rows = spark.createDataFrame([(i, json.dumps(record)) for i, (record, _) in enumerate(cases)], "id int, record string")
    got = {r.id: r.turns and [tuple(t) for t in r.turns] for r in chat.canonical_turns(rows).collect()}
    assert got == {i: expected for i, (_, expected) in enumerate(cases)}


def test_digests_equal_plain_hashes_in_any_order_of_rows(spark):
    draw, turns = random.Random(6), []
    for conv in range(30):  # with repeated turn numbers
        turns += [(conv, draw.randint(0, 4), draw.choice(["user", "assistant"]), draw.choice(["a", "b</s>", "", None, "é\\"])) for _ in range(7)]
    expected = {}
    for conv in range(30):
        said = [(role, text or "") for _, _, role, text in sorted((t for t in turns if t[0] == conv), key=lambda t: (t[1], t[2], t[3] or ""))]
        learned = "".join(text for role, text in said if role == "assistant")
        expected[conv] = (7, hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest(), len(learned), hashlib.sha256(learned.encode()).hexdigest())
    for _ in range(2):
        draw.shuffle(turns)
        rows = conversation_formats(spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")).collect()
        assert {r.conv_id: tuple(r)[1:5] for r in rows} == expected
