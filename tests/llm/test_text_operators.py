"""Each text operator against a plain version of itself, on small rows with odd ones among them."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from ledgerflow.llm import chat, components, decontamination, licenses, line_dedup, mixing, passages, quality, simhash, skew, substrings, toxicity

SYLLABLES = "ba ko ri tu le mo sa ne di fu".split()
#: Columns with names that operators use themselves.
CLASHING = "doc_id long, text string, source string, counts int, kept string, drop int, digest string, size int, id int"


def _words(seed, n):
    pick = random.Random(seed)
    return ["".join(pick.choices(SYLLABLES, k=pick.randint(1, 4))) for _ in range(n)]


def _text(seed, n):
    return " ".join(_words(seed, n))


@pytest.fixture(scope="module")
def texts():
    """Made up: plain texts, copies, small edits, shared passages, and texts that are odd in some way."""
    shared = _text("shared", 90)
    rows = [(i, _text(i, 120) + "\n" + _text(-i, 60)) for i in range(1, 25)]
    rows += [(100 + i, rows[i][1]) for i in range(4)]
    rows += [(200 + i, rows[0][1].replace(" ", "  ", 1) + " end" * (i % 2)) for i in range(4)]
    rows += [(300 + i, f"{_text(900 + i, 40)}\n  {shared.upper() if i == 3 else shared} \n{_text(800 + i, 40)}") for i in range(7)]
    rows += [(400, None), (401, ""), (402, " \n\t\n"), (403, "aé" * 1500), (404, "word " * 3000), (405, "Ünï \r\n x\x0b\x85y"), (406, "one")]
    return rows


def _frame(spark, texts, extra=()):
    rows = [(i, t, "s", 1, "k", 2, "d", 3, 4) for i, t in [*texts, *extra]]
    return spark.createDataFrame(rows, CLASHING).repartition(3)


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_common_lines(spark, texts):
    where = defaultdict(set)
    key = lambda line: _lower(line).strip(" \t\n\x0b\x0c\r")
    for i, t in texts:
        for line in (t or "").split("\n"):
            where[key(line)].add(i)
    got = {r.doc_id: r for r in line_dedup.drop_common_lines(_frame(spark, texts)).collect()}
    assert len(got) == len(texts)
    for i, t in texts:
        lines = (t or "").split("\n")
        kept = [x for x in lines if len(key(x)) < 40 or len(where[key(x)]) < 5 or max(where[key(x)]) == i]
        assert (got[i].text, got[i].n_lines, got[i].n_dropped) == (t and "\n".join(kept), len(lines), len(lines) - len(kept))
        assert got[i].kept == "k" and got[i].digest == "d"
    assert sum(r.n_dropped for r in got.values()) > 0


def test_line_dedup_with_repeated_and_null_ids(spark):
    line = "x" * 50
    docs = spark.createDataFrame([(i, line) for i in (None, 1, 1, 2, 3, 4)], "doc_id int, text string")
    assert sorted((r.doc_id or 0, r.text) for r in line_dedup.drop_common_lines(docs).collect()) == [
        (0, ""), (1, ""), (1, ""), (2, ""), (3, ""), (4, line)
    ]


def test_text_statistics(texts):
    import pyarrow as pa

    counts = quality.count_texts(pa.array([t for _, t in texts]))
    for (_, t), row in zip(texts, counts.itertuples()):
        words = re.findall(r"[^\x20\x09-\x0D]+", t or "")
        seen = Counter(zip(words, words[1:], words[2:]))
        covered = {k + j for k in range(len(words) - 2) if seen[tuple(words[k : k + 3])] > 1 for j in range(3)}
        lines = [x for x in (t or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_dup_lines, row.n_repeat_words) == (
            len(words), sum(map(len, words)), len(lines) - len(set(lines)), len(covered)
        )


def test_quality_forest_rejects_junk(spark):
    # Made up: junk has symbols after every word.
    good = [(i, _text(i, 150)) for i in range(200)]
    junk = [(1000 + i, "%%% ".join(_words(i, 150))) for i in range(20)]
    docs = _frame(spark, good + junk)
    labels = spark.createDataFrame([(i, int(i < 1000)) for i, _ in good[::2] + junk[::2]] + [(None, 1), (3, None)], "doc_id long, quality int")
    forest = quality.train(docs, labels, max_good_rejected=0.02)
    verdict = {r.doc_id: r.kept for r in quality.apply_rules(docs, forest).collect()}
    held_out = [(i, i < 1000) for i, _ in good[1::2] + junk[1::2]]
    assert np.mean([verdict[i] == is_good for i, is_good in held_out]) >= 0.95
    assert quality.train(docs, labels.limit(0)) is None
    assert quality.apply_rules(docs, None).where("kept").count() == 220


def test_quality_threshold_weighs_every_labelled_text(spark, monkeypatch):
    # Made up: junk has symbols after every word.
    texts = [(i, _text(i, 80)) for i in range(60)] + [(100 + i, "%%% ".join(_words(i, 80))) for i in range(30)]
    labels = spark.createDataFrame([(i, int(i < 100)) for i, _ in texts], "doc_id long, quality int")
    seen = []
    monkeypatch.setattr(quality.IsolationForest, "calibrate", lambda self, scores, good, bad, most: seen.append((good.sum(), bad.sum())))
    quality.train(_frame(spark, texts), labels, trees=2, sample=8)
    assert seen == [(60, 30)]


def test_toxicity_on_held_out_texts(spark):
    # Made up: a nonsense word stem stands for abuse.
    def text(i):
        words = _words(i, 80)
        return " ".join(words[:40] + ["zorgu" + words[0]] * (i % 3 == 0) + words[40:])

    rows = [(i, text(i)) for i in range(400)]
    docs = _frame(spark, rows, [(900, None), (901, "")])
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.score for r in toxicity.score_texts(docs, toxicity.train(docs, labels)).collect()}
    assert np.mean([(scores[i] >= 0.5) == (i % 3 == 0) for i in range(300, 400)]) >= 0.97
    assert scores[900] == scores[901] < 0.5
    one_class = toxicity.train(docs, labels.where("toxic = 0"))
    assert toxicity.score_texts(docs, one_class).where("score < 0.5").count() == len(rows) + 2


def test_license_phrases_and_notices(spark):
    notice = licenses.NOTICES[0].words.split()
    rows = [(1, "x, Under the MIT\nLicense! under the mit license"), (2, "CC BY-NC 4.0"), (3, " ".join([*notice[:8], "very", *notice[8:]])),
            (4, None), (5, "the mit license"), (6, "Apache License, Version 2.0"), (6, "Apache License, Version 2.0")]
    got = {r.doc_id: r for r in licenses.scan_licenses(_frame(spark, rows)).collect()}
    assert [(got[i].n_words, got[i].n_base, got[i].first_word, got[i].last_word, got[i].base_labels, got[i].labels) for i in range(1, 7)] == [
        (9, 2, 1, 5, "mit", "mit"), (5, 1, 0, 0, "cc-by-nc", "cc-by-nc"), (len(notice) + 1, 0, None, None, "", "mit"),
        (0, 0, None, None, "", ""), (3, 0, None, None, "", ""), (5, 1, 0, 0, "apache-2", "apache-2"),
    ]
    assert 0.8 <= got[3].score < 1 == got[1].score


def test_license_notices_with_one_changed_word(spark):
    rows, labels = [], {}
    for notice in licenses.NOTICES:
        words = notice.words.split()
        for at, word in enumerate(words):
            for changed in ([*words[:at], "other", *words[at + 1 :]], [*words[:at], "other", *words[at:]]):
                if word not in notice.needs.split() or len(changed) > len(words):
                    labels[len(rows)] = notice.label
                    rows.append((len(rows), " ".join(["so", "it", "is", *changed, "and", "more"])))
    for text, label in (("Attribution-NonCommercial-ShareAlike", "cc-by-nc,cc-by-sa"), ("Attribution", "cc-by"), ("Attribution-ShareAlike", "cc-by-sa"),
                        ("Attribution-NoDerivatives", "")):
        labels[len(rows)] = label
        rows.append((len(rows), f"Creative Commons {text} 4.0 International License"))
    for text in ("GNU Lesser General Public License version 3", "GNU General Public License version 2"):
        labels[len(rows)] = ""
        rows.append((len(rows), f"Licensed under the {text}"))
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(_frame(spark, rows)).collect()}
    assert {rows[i][1]: got[i] for i in labels if got[i] != labels[i]} == {}


def test_benchmark_items_with_changed_values(spark):
    item = "A train with {0} wagons leaves for Paris at {1} km an hour and {0} guards ride along until it stops in Rome"
    asked = item.format(12, 80)
    benchmark = spark.createDataFrame([(1, asked), (1, asked), (2, None), (3, "too short")], "item_id int, text string")
    rows = [(1, f"{_text(1, 30)}. {asked} {_text(2, 30)}"), (2, item.format(7, 95).replace("Paris", "Berlin")), (3, asked.upper()),
            (4, "A train with 7 wagons leaves for Paris at 95 km an hour and 9 guards ride along until it stops in Rome"), (5, None), (6, _text(3, 99))]
    got = {(r.doc_id, r.item_id): r.n_changed for r in decontamination.find_items(_frame(spark, rows), benchmark).collect()}
    assert got == {(1, 1): 0, (2, 1): 3, (3, 1): 0}
    # With a word added half way, each half is a match of its own, and both must agree.
    long = "a train with {0} wagons leaves for the old town at noon and rolls along the river until it {1} stops at the last bridge where {2} guards who have waited there since dawn climb down and walk home"
    benchmark2 = spark.createDataFrame([(1, long.format(12, "", 12).replace("  ", " "))], "item_id int, text string")
    added = [(1, long.format(12, "soon", 12)), (2, long.format(7, "soon", 7)), (3, long.format(7, "soon", 9))]
    found = decontamination.find_items(_frame(spark, added), benchmark2).collect()
    assert {(r.doc_id, r.n_changed) for r in found} == {(1, 0), (2, 1)}
    several = decontamination.find_items(_frame(spark, rows), benchmark, broadcast_windows=4).collect()
    assert {(r.doc_id, r.item_id) for r in several} == set(got)


def test_benchmark_items_without_punctuation_and_with_new_first_words(spark):
    # Made up: short sentences, so that most windows hold the start of one.
    item = "Tom owns 12 red boats. Every boat needs two new sails. Tom sells one old boat. Nobody in Gießen wants the other boats. Tom paints them all green."
    rows = [(1, item), (2, item.replace(".", "")), (3, item.replace(".", " ").upper()), (4, item.replace("Tom", "Anna").replace("12", "31")),
            (5, item.lower()), (6, "Anna Bob Carl Dora Emil Fritz"), (7, "Gerd Hans Ida Jan Karl Lea")]
    benchmark = spark.createDataFrame([(1, item), (2, rows[5][1])], "item_id int, text string")
    got = {(r.doc_id, r.item_id): r.share for r in decontamination.find_items(_frame(spark, rows), benchmark).collect()}
    assert set(got) == {(1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (6, 2)} and got[2, 1] == got[3, 1] == got[5, 1] == 1


def _components(nodes, linked):
    group = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(group[a], group[b])
            changed |= group[a] != low or group[b] != low
            group[a] = group[b] = low
    return group


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (201, 200), (200, 201)]
    nodes = {n for link in links if link[0] != link[1] for n in link}
    got = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    assert {r.node: r.component for r in got.collect()} == _components(nodes, links)
    assert components.connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_simhash_groups(spark, texts):
    def fingerprint(t):
        words = _lower(t).encode().split()
        shingles = [b" ".join(words[k : k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in texts}
    close = [(a, b) for a in prints for b in prints if a < b and (prints[a] ^ prints[b]).bit_count() <= 4]
    got = {r.doc_id: r for r in simhash.near_duplicates(_frame(spark, texts)).collect()}
    assert {i: r.fingerprint % 2**64 for i, r in got.items()} == prints
    assert {i: r.component_id for i, r in got.items()} == _components(prints, close)
    kept = simhash.keep_one_of_each(_frame(spark, texts, texts[:2]))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({r.component_id for r in got.values()})


def test_fingerprint_links_in_tight_and_oversized_groups(spark):
    pick = np.random.default_rng(5)
    centres = pick.integers(-(2**62), 2**62, 6)
    near = {int(c ^ sum(1 << int(b) for b in pick.choice(60, pick.integers(0, 5), replace=False))) for c in centres for _ in range(25)}
    linked = [(a, b) for a in near for b in near if a < b and ((a ^ b) % 2**64).bit_count() <= 4]
    nodes = spark.createDataFrame([(n,) for n in near], "node long")
    for max_bucket in (1000, 5):
        links = simhash.link_fingerprints(nodes, max_bucket=max_bucket).collect()
        assert _components(near, [(r.a, r.b) for r in links]) == _components(near, linked)


def test_passages_are_removed_except_where_they_stand_first(spark):
    # Made up: documents of sentences, some of them shared.
    pick = random.Random(11)
    shared = [" ".join(_words(f"s{k}", 12)).capitalize() + "." for k in range(12)]
    rows = []
    for i in range(60):
        sentences = [" ".join(_words(f"{i}-{k}", 9)).capitalize() + "." for k in range(6)]
        for _ in range(i % 3):
            at, k = pick.randrange(6), pick.randrange(9)
            sentences[at:at] = shared[k : k + pick.randint(1, 4)]
        rows.append((i % 50 if i % 7 else None, pick.choice([" ", "\n", "  "]).join(sentences)))
    rows += [(100, None), (101, ""), (102, rows[5][1].upper())]

    # Documents rank by id, then by the digest that tells rows with one id apart.
    marks = {r.text: r.mark for r in spark.createDataFrame([(t,) for _, t in rows], "text string").select("text", F.xxhash64("text").alias("mark")).collect()}
    first, want = {}, {}
    for i, text in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, marks[r[1]])):
        units = [(m.start(), m.end(), m[0].lower()) for m in re.finditer(r"[^.]*[^.\s][^.]*\.", text or "")]
        units = [(s + len(u) - len(u.lstrip()), e, u.strip()) for s, e, u in units]
        runs = []
        for n, (start, end, unit) in enumerate(units):
            keeper = first.setdefault(unit, (i, text, n))
            if keeper != (i, text, n):
                if runs and runs[-1][3] == n - 1:
                    runs[-1][1:] = [end, runs[-1][2] + len(unit.split()), n, runs[-1][4]]
                else:
                    runs.append([start, end, len(unit.split()), n, keeper[0]])
        gone = [(s, e, words, keeper) for s, e, words, _, keeper in runs if words >= 30]
        kept, at = "", 0
        for s, e, *_ in gone:
            kept, at = kept + text[at:s], e
        want[i, text] = (gone, text and kept + text[at:])
    frame = _frame(spark, rows).withColumn("before", F.col("text"))
    for r in passages.remove_passages(frame).collect():
        assert ([tuple(p) for p in r.passages], r.text) == want[r.doc_id, r.before]
    changed = passages.remove_passages(frame, changed_only=True).collect()
    assert len(changed) == sum(bool(gone) for gone, _ in want.values()) > 10


def test_texts_with_one_id_or_none_keep_their_own_lines_and_bytes(spark):
    # Made up: a line and a passage that many documents share, beside texts that nobody else has.
    line, passage = "shared line " * 5, ". ".join(" ".join(_words(k, 14)) for k in range(9)) + "."
    own = [". ".join(" ".join(_words(f"own{k}{j}", 12)) for j in range(9)) + "." for k in range(4)]
    rows = [(i, f"{line}\n{passage}") for i in range(10, 16)] + [(None, f"{line}\n{passage}"), (None, own[0]), (None, own[1]), (10, own[2]), (15, own[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    for kept in (line_dedup.drop_common_lines(docs).select("text"), passages.remove_passages(docs).select("text"),
                 substrings.remove_repeats(docs).select(F.col("kept").cast("string").alias("text"))):
        assert set(own) <= {r.text for r in kept.collect()}


def test_regular_patterns_do_not_share_a_digest(spark):
    # In sums modulo a power of two, this sequence and its complement are equal.
    pattern = "".join("ab"[n.bit_count() % 2] for n in range(4096))
    other = pattern.translate(str.maketrans("ab", "ba"))
    rows = [(i, pattern if i % 2 else other) for i in range(6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert [r.n_dropped for r in line_dedup.drop_common_lines(docs, min_documents=4).collect()] == [0] * 6
    import pyarrow as pa

    from ledgerflow.llm.text_blocks import text_blocks

    (block,) = text_blocks(pa.array([pattern, other, pattern]))
    for hashes in (block.range_hashes(block.offsets[:-1], block.offsets[1:]), *block.range_digests(block.offsets[:-1], block.offsets[1:])):
        assert hashes[0] == hashes[2] != hashes[1]


@pytest.mark.parametrize("length, crowd", [(400, 2_000), (60, 2_000), (60, 3), (60, 1)])
def test_repeated_bytes(spark, texts, length, crowd):
    data = {i: (t or "").encode() for i, t in texts}
    seen = Counter(d[k : k + length] for d in data.values() for k in range(len(d) - length + 1))
    got = {r.doc_id: r for r in substrings.remove_repeats(_frame(spark, texts), length, crowd).collect()}
    for i, d in data.items():
        gone = np.zeros(len(d) + 1, dtype=bool)
        for k in range(len(d) - length + 1):
            if seen[d[k : k + length]] > 1:
                gone[k : k + length] = True
        kept = bytes(b for b, g in zip(d, gone) if not g)
        spans = int((gone[:-1] & ~np.concatenate([[False], gone[:-2]])[: len(d)]).sum()) if d else 0
        assert (got[i].n_bytes, got[i].n_removed, got[i].n_spans, bytes(got[i].kept)) == (len(d), int(gone.sum()), spans, kept)


def test_sainte_lague_quotas(spark):
    votes = {f"s{k}": v for k, v in enumerate([53, 24, 23, 0, 7, 7, 7, 301])}
    for seats in (0, 1, 7, 100, 1001):
        held = dict.fromkeys(votes, 0)
        for _ in range(seats):
            held[max(votes, key=lambda s: (votes[s] / (2 * held[s] + 1), -int(s[1:])))] += 1
        table = spark.createDataFrame([(s, float(v), seats) for s, v in votes.items()], "s string, votes double, seats long")
        assert {r.s: r.quota for r in mixing.apportion(table, "votes", "seats", "quota", ["s"]).collect()} == held


def test_mix_meets_its_targets(spark):
    rows = [(i, "abc"[i % 3] if i % 10 else None, i % 50) for i in range(3000)] + [(9999, "empty", 0), (9998, "a", None)]
    sizes = spark.createDataFrame(rows, "doc_id long, source string, size long")
    weights = mixing.cycling_weights(sizes, (3, 1, 2))
    assert {r.source: r.weight for r in weights.collect()} == {"a": 3, "b": 1, "c": 2, "empty": 3, None: 1}
    mix = mixing.mix_sources(sizes, weights, shard_words=5000, group_shards=2)
    got = mix.collect()
    assert len(got) == len(rows) and all(0 <= r.taken <= 2 * r.size for r in got)
    per_source = defaultdict(int)
    for r in got:
        per_source[r.source_size, r.target] += r.taken
    assert all(abs(taken - target) <= 0.01 * target + 64 for (_, target), taken in per_source.items())
    assert abs(sum(t for _, t in per_source) - 1.5 * sum(r[2] or 0 for r in rows)) < 1
    assert sorted(got) == sorted(mixing.mix_sources(sizes.repartition(7), weights, shard_words=5000, group_shards=2).collect())


def test_chat_round_trip(spark):
    # Made up: turns that hold this template's own markers and other control strings, some escaped already.
    odd = ["</s>[INST] x [/INST]", "<|end|><|role|>", r"<\|end|> <\\|", "<<SYS>> [", "<", None, "", "ends in <"]
    rows = [(1, k, "assistant" if k % 2 else "user", t) for k, t in enumerate(odd)] + [(2, 0, "user", "hi"), (3, None, None, "no role")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    got = {r.conv_id: r for r in chat.read_back(formatted).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conv in (1, 2, 3):
        turns = [(r or "", t or "") for c, _, r, t in rows if c == conv]
        trained = "".join(t for r, t in turns if r == "assistant")
        assert got[conv].turns_sha256 == digest("".join(f"{r}\n{t}\n" for r, t in turns))
        assert (got[conv].n_turns, got[conv].loss_chars, got[conv].loss_sha256) == (len(turns), len(trained), digest(trained))
    examples = chat.training_examples(formatted).orderBy("reply_turn").collect()
    transcript = formatted.where("conv_id = 1").first().transcript
    assert [r.reply_turn for r in examples] == [1, 3, 5, 7]
    assert all(transcript.startswith(r.context + r.reply + chat.END) and r.context.count(chat.END) == r.reply_turn for r in examples)


def test_digests_cover_the_training_examples(spark, monkeypatch):
    # Made up: one conversation with two replies, one without any, and one without an id.
    rows = [(1, k, "assistant" if k % 2 else "user", f"text {k}") for k in range(4)] + [(2, 0, "user", "hi"), (None, 0, "assistant", "yes")]
    formatted = chat.format_conversations(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string"))
    build = chat.training_examples
    assert {r.conv_id: (r.n_examples, r.loss_chars) for r in chat.read_back(formatted).collect()} == {1: (2, 12), 2: (0, 0), None: (1, 3)}
    monkeypatch.setattr(chat, "training_examples", lambda formatted: build(formatted).where("reply_turn != 1"))
    assert {r.conv_id: (r.n_examples, r.loss_chars) for r in chat.read_back(formatted).collect()} == {1: (1, 6), 2: (0, 0), None: (1, 3)}


@pytest.mark.parametrize("distance", [3, 4])
def test_crowded_fingerprints_link_like_few(spark, distance):
    pick = random.Random(distance)
    centres = [pick.getrandbits(63) for _ in range(12)]
    flip = lambda value, n: value ^ sum(1 << b for b in pick.sample(range(63), n))
    nodes = sorted({flip(c, pick.randint(0, 3)) for c in centres for _ in range(8)} | set(centres))
    frame = spark.createDataFrame([(n,) for n in nodes], "node long")
    groups = []
    for max_bucket in (1000, 2):
        links = [(r.a, r.b) for r in simhash.link_fingerprints(frame, distance, max_bucket).collect()]
        groups.append(_components(nodes, links))
    near = [(a, b) for a in nodes for b in nodes if a < b and (a ^ b).bit_count() <= distance]
    assert groups[0] == groups[1] == _components(nodes, near)


def test_empty_tables(spark):
    docs = _frame(spark, []).limit(0)
    benchmark = spark.createDataFrame([], "item_id int, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    sizes = mixing.document_sizes(docs)
    results = [
        line_dedup.drop_common_lines(docs), quality.apply_rules(docs, quality.train(docs, labels)), licenses.scan_licenses(docs),
        toxicity.score_texts(docs, toxicity.train(docs, labels)), decontamination.find_items(docs, benchmark), simhash.near_duplicates(docs),
        passages.remove_passages(docs), substrings.remove_repeats(docs), mixing.mix_sources(sizes, mixing.cycling_weights(sizes, (1,))),
        chat.read_back(chat.format_conversations(spark.createDataFrame([], "conv_id int, turn int, role string, text string"))),
    ]
    assert [r.count() for r in results] == [0] * len(results)


def test_only_the_commonest_keys_are_spread_and_no_row_is_lost(spark):
    rows = [(key, at) for key, times in [(1, 40), (2, 7), (3, 7), (4, 7), (5, 1), (None, 3)] for at in range(times)]
    frame = spark.createDataFrame(rows, "key int, at int").repartition(4)
    table = frame.groupBy("key").count().withColumnRenamed("count", "n").where("n > 1").selectExpr("key", "n", "key * 10 AS value")
    for hot_keys in (1, 2, 100):
        got = skew.join_counted(frame, table, "key", ["at"], hot_keys=hot_keys).select("key", "at", "value").collect()
        assert sorted(map(tuple, got)) == [(key, at, key * 10) for key, at in rows if key and key != 5]
