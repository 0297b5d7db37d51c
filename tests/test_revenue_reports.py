"""Revenue reports, customer history, duplicate companies and alerts against reference SQL and hand-worked rows."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F
from ledgerflow.operators.hierarchy import chain_ends
from ledgerflow.operators.similarity import similar_texts
from ledgerflow.plans import customers


def test_chains_end_at_tops_unknown_parents_and_cycles(spark):
    chain = [(f"n{i:02}", f"n{i + 1:02}") for i in range(40)] + [("n40", None)]
    rows = chain + [("self", "self"), ("a", "gone"), ("y", "x"), ("x", "y"), ("c0", "c1"), ("c1", "c3"), ("c3", "c2"), ("c2", "c1"), ("a0", "c0")]
    links = spark.createDataFrame(rows, "node string, parent string")
    ends = {r.node: r.end for r in chain_ends(links, "node", "parent").collect()}
    assert ends == {
        **{f"n{i:02}": "n40" for i in range(41)}, "self": "self", "a": "gone", "x": "x", "y": "x",
        "c0": "c1", "c1": "c1", "c2": "c1", "c3": "c1", "a0": "c1",
    }


@pytest.mark.parametrize("crowded", [0, 3, 200])
def test_similar_texts_equal_a_full_comparison(spark, crowded):
    import random

    pick = random.Random(7)
    letters = lambda n: "".join(pick.choices("abcdeé語", k=n))
    names = {letters(n) + ending for n in (2, 5, 9, 14, 25) for ending in ("", "limited", "biosciences") for _ in range(6)}
    for name in sorted(names):
        for edits in (1, 2, 3):
            changed = list(name)
            for _ in range(edits):
                at = pick.randrange(len(changed))
                changed[at : at + pick.randint(0, 1)] = pick.choice(["", "z", "b"])
            names.add("".join(changed))

    def distance(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row, last = [i], row
            for j, y in enumerate(b, 1):
                row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
        return row[-1]

    names = sorted(names - {""})
    want = {(a, b, d) for i, a in enumerate(names) for b in names[i + 1 :]
            if abs(len(a) - len(b)) <= 5 and (d := distance(a, b)) <= max(len(a), len(b)) // 10}
    found = similar_texts(spark.createDataFrame([(n,) for n in names], "name string"), "name", crowded=crowded)
    assert {tuple(r) for r in found.collect()} == want and len(want) > 50


def test_change_log_rebuilds_the_current_row(spark, sf_dir):
    from ledgerflow.sources.tables import Tables

    master = Tables(spark, sf_dir).customer_master
    log = {}
    for r in customers.customer_change_log(master).orderBy("changed_at").collect():
        log.setdefault(r.party_number, {})[r.field] = r.new_value
    first = customers.customer_versions(master).groupBy("party_number").agg(F.min_by(F.struct(*master.columns), "updated_at").alias("row"))
    current = {r.party_number: r.asDict() for r in customers.current_customers(master).collect()}
    text = lambda value: None if value is None else str(value)
    for r in first.collect():
        rebuilt = {k: text(v) for k, v in r.row.asDict().items()} | log.get(r.party_number, {})
        rebuilt.pop("updated_at")
        assert rebuilt == {k: text(v) for k, v in current[r.party_number].items() if k != "updated_at"}
