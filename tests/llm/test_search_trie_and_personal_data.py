"""Lexical search, the prefix trie and personal data against plain versions, on small rows with odd ones among them."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from ledgerflow.llm import lexical_search, personal_data, prefix_trie

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.mark.parametrize("max_item_words", [2_000_000, 40])
def test_search_equals_a_plain_ranking(spark, monkeypatch, max_item_words):
    pick = random.Random(3)
    words = [f"{a}{b}" for a in ("ba", "Ko", "é語", "x9") for b in range(12)]
    text = lambda n: " ".join(pick.choices(words, k=n))
    docs = [(i, text(pick.randint(1, 40))) for i in range(300)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(7, docs[7][1]), (None, docs[5][1]), (400, None), (401, ""), (402, " ... ")]
    items = [(i, text(pick.randint(1, 12))) for i in range(80)] + [(500, docs[5][1]), (500, "ba1 ba1"), (501, None), (502, "nowhere"), (None, "ba2")]

    counted = [(i, Counter(WORD.findall(_lower(t)))) for i, t in docs]
    total = sum(sum(c.values()) for _, c in counted)
    n_docs = sum(bool(c) for _, c in counted)
    holding = Counter(w for _, c in counted for w in c)
    wanted = defaultdict(set)
    for i, t in items:
        wanted[i].update(WORD.findall(_lower(t)))
    want = []
    for item, own in wanted.items():
        ranked = []
        for i, c in counted:
            norm = 10 + 90 * sum(c.values()) * n_docs // total
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * norm)) for w in own & c.keys())
            if score:
                ranked.append((-score, i is None, i or 0, i))
        want += [(item, rank, r[3], -r[0]) for rank, r in enumerate(sorted(ranked, key=lambda r: r[:3])[:10], start=1)]
    # Small tiles, so that items, words and documents all need several.
    for name, size in (("ITEMS_TILE", 7), ("WORDS_TILE", 5), ("DOCUMENTS_TILE", 16)):
        monkeypatch.setattr(lexical_search, name, size)
    frame = spark.createDataFrame([(i, t, 1) for i, t in docs], "doc_id long, text string, score int").repartition(3)
    found = lexical_search.search_documents(frame, spark.createDataFrame(items, "item_id long, text string"), max_item_words=max_item_words)
    key = lambda row: tuple((x is None, x or 0) for x in row)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(want, key=key)


def test_search_without_items_or_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([("x", "a")], "item_id string, text string")
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert [tuple(r)[:3] for r in lexical_search.search_documents(docs, items).collect()] == [("x", 1, 1)]


def _plain_trie(conversations):
    members = defaultdict(list)
    for c, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
    children = defaultdict(list)
    for node in members:
        if node:
            children[node[:-1]].append(node)
    leaves, saved = {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[k] for k in children[node]) or 1
        saved[node] = sum(saved[k] for k in children[node]) + ((len(members[node]) - 1) * len(node[-1][1]) if node else 0)
    ends = lambda node: ",".join(str(c) for c in sorted(members[node]) if len(conversations[c]) == len(node))
    return {
        (min(m), len(node), min(members[node[:-1]]) if node else None, len(m), len(children[node]), leaves[node], saved[node],
         hashlib.sha256(ends(node).encode()).hexdigest())
        for node, m in members.items()
    }


@pytest.mark.parametrize("stop_every,short_list", [(16, 1 << 17), (3, 8)])
def test_trie_equals_a_plain_one(spark, stop_every, short_list):
    # Made up: conversations of one-letter turns, so that many share their first turns.
    pick = random.Random(5)
    conversations = {i: [(pick.choice(["user", ""]), pick.choice(["a", "bé", ""])) for _ in range(pick.randint(1, 6))] for i in range(-3, 150)}
    conversations |= {1000 + i: conversations[1] for i in range(60)}
    conversations |= {2000: [("user", "z")] * 40}
    rows = [(c, None if t == 0 else t, role or None, text or None, 0) for c, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0)], "conv_id long, turn int, role string, text string, id int").repartition(4)
    conversations |= {5000: [], -9: []}
    ids = spark.createDataFrame([(5000,), (-9,), (1,), (None,)], "conv_id long")
    got = prefix_trie.prefix_trie(turns, ids, stop_every, short_list).collect()
    assert len(got) == len(set(map(tuple, got))) and set(map(tuple, got)) == _plain_trie(conversations)


def test_trie_without_conversations(spark):
    turns = spark.createDataFrame([], "conv_id long, turn int, role string, text string")
    assert prefix_trie.prefix_trie(turns).count() == 0


# Made up: names, addresses and numbers that belong to nobody.
def _value(kind, pick):
    number = lambda n: "".join(pick.choices("0123456789", k=n))
    if kind == 0:
        return f"{pick.choice(['ann', 'bo.li', 'x_y'])}{number(2)}@{pick.choice(['mail', 'host3'])}.example.{pick.choice(['com', 'org'])}"
    if kind == 1:
        return ".".join(str(pick.randint(0, 255)) for _ in range(4))
    if kind == 3:
        return f"+{pick.randint(1, 9)} ({number(3)}) {number(3)}-{number(4)}"
    body = "4" + number(14)
    return next(body + d for d in "0123456789" if personal_data._is_card(body + d))


def _prose(pick, n):
    return " ".join("".join(pick.choices(["ba", "ko", "ri", "tu"], k=3)) for _ in range(n))


def test_patterns_equal_plain_searches():
    plain = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]
    pick = random.Random(1)
    texts = ["".join(pick.choices("a1.@+-_ 2(5)", k=60)) for _ in range(3000)]
    texts += ["a@b.c_d@e.fr", "1.2.3.4.5.6.7.8", "4111 1111 1111 1111", "+1 (045) 555-3286", "0001.2.3.4", "1.2.3.999", "", "a@@b.c@d.e"]
    valid = [lambda v: True, lambda v: all(int(p) <= 255 for p in v.split(".")), personal_data._is_card, lambda v: 9 <= len(re.findall("[0-9]", v)) <= 15]
    for text in texts:
        want = [(k, *m.span()) for k, pattern in enumerate(plain) for m in re.finditer(pattern, text) if valid[k](m[0])]
        assert personal_data.base_spans(text) == want
    assert personal_data._is_card("4111 1111 1111 1111") and not personal_data._is_card("4111 1111 1111 1112")


def test_tagger_finds_other_spellings_in_held_out_texts(spark):
    pick = random.Random(2)
    rows, hidden = [], {}
    for i in range(360):
        kind = i % 4
        value = _value(kind, pick)
        if i >= 240:
            value = personal_data.rewritten(kind, value, i // 4)
        before = _prose(pick, pick.randint(0, 60)) + " "
        rows.append((i, f"{before}{value} {_prose(pick, 30)}", "s"))
        if i >= 240:
            hidden[i] = (personal_data.KINDS[kind], len(before), len(before) + len(value))
    # Made up: numbers that are nobody's data.
    clean = [(1000 + i, f"{_prose(pick, 20)} version {i % 9}.{i % 7}, token = \"{hashlib.sha1(str(i).encode()).hexdigest()}\" {_prose(pick, 20)}", "s") for i in range(80)]
    odd = [(2000, None, "s"), (2001, "", "s"), (2002, "9" * 5000, "s"), (2003, "@" * 3000, "s"), (2004, "é語" * 4000 + " 1.2.3.4", "s")]
    schema = "doc_id long, text string, spans string"
    model = personal_data.train(spark.createDataFrame(rows[:240] + clean[:40], schema))
    got = {r.doc_id: r.spans for r in personal_data.find_personal_data(spark.createDataFrame(rows + clean + odd, schema), model).collect()}
    as_tuples = lambda i: [(s.kind, s.start, s.end) for s in got[i]]
    assert sum(span in as_tuples(i) for i, span in hidden.items()) >= 0.9 * len(hidden)
    assert all(len(got[i]) == 1 and got[i][0].base for i in range(240))
    assert sum(bool(got[i]) for i, *_ in clean[40:]) <= 1
    assert got[2000] == got[2001] == got[2003] == [] and as_tuples(2004) == [("ip", 8001, 8008)]
    assert personal_data.train(spark.createDataFrame(clean, schema)) is None


# Numbers and addresses in the next two tests are made up.
def test_texts_are_labelled_together(monkeypatch):
    texts = [f"line {n} " + "word " * (n % 40) + f"a{n} (at) b.example, room {n}" for n in range(60)] + ["7 " * 900, "no sign", "9"]
    given = [(text, personal_data.base_spans(text)) for text in texts]
    model, sizes = personal_data.Tagger.new(), []
    alone = [next(model.spans([one])) for one in given]
    label = personal_data.Tagger.label
    monkeypatch.setattr(personal_data.Tagger, "label", lambda self, codes: sizes.append(len(codes)) or label(self, codes))
    assert list(model.spans(given)) == alone and any(alone)
    assert len(sizes) <= 3 and max(sizes) <= 256
    assert list(model.spans([])) == []


def test_only_places_that_may_hold_a_value_are_labelled(monkeypatch):
    far = "word " * 40
    for text in (f"in 2024, {far} room 12", f"{far} write to a@b.example {far}", f"3.5 and 4.5 {far} 1.2.3.4", "9", "é" * 300 + " 7"):
        assert personal_data.blocks_to_label(text, personal_data.base_spans(text)) == []
    assert personal_data.blocks_to_label(f"{far}{far} a [at] b {far}", []) == [5, 6, 7]

    # Labels that run on over anything: what counts is the same as when all blocks near triggers are labelled.
    pick = random.Random(3)
    pieces = ["1", "22", "333-", ". ", "@", " (at) ", "[dot]", "b.c", "x@y.example", "1.2.3.4", "10 . 0 . 0 . 1", "+1 (555) 123-4567", "w " * 40]
    given = [(text, personal_data.base_spans(text)) for text in ("".join(pick.choices(pieces, k=pick.randint(1, 40))) for _ in range(200))]

    def counted(model):
        for (text, base), spans in zip(given, model.spans(given), strict=True):
            free = [span for span in spans if not any(span[1] < end and start < span[2] for _, start, end in base)]
            yield [span for span in free if personal_data.is_value(span[0], text[span[1] : span[2]])]

    def near_triggers(text, base):
        near = {match.start() // personal_data.MIDDLE + d for match in personal_data.TRIGGER.finditer(text) for d in (-1, 0, 1)}
        return sorted(at for at in near if 0 <= at * personal_data.MIDDLE < len(text))

    found = 0
    for kind in range(4):
        of_class = np.array(pick.choices([2 + 2 * kind] * 12 + [1 + 2 * kind, 0], k=personal_data.CLASSES))
        with monkeypatch.context() as patch:
            patch.setattr(personal_data.Tagger, "label", lambda self, codes: of_class[codes])
            few = list(counted(personal_data.Tagger({})))
            patch.setattr(personal_data, "blocks_to_label", near_triggers)
            assert few == list(counted(personal_data.Tagger({})))
        found += sum(map(len, few))
    assert found
