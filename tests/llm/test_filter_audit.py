"""The filter audit equals a row-by-row run of every order of filters."""

import re
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from conftest import data
from scoreloom.llm import filter_audit

# Made-up texts: short, long, repetitive, in capitals, with marks, empty, missing, and copies of each other.
LONG = " ".join(f"word{i}" for i in range(60))
TEXTS = [LONG, LONG, LONG + " $", "AB CD " * 30, "", None, "a b é", "x " * 80, LONG.upper(), None, "€" * 50 + "A" * 3, LONG + " $"]


def fails(text, earlier):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", text)) > 5 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)), "E": text in earlier}


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, ("web", "", None)[i % 3], i % 2 == 0, "") for i, t in enumerate(TEXTS * 3)]
    return spark.createDataFrame(rows, "doc_id long, text string, part string, good boolean, _id string")


def test_each_filter(documents):
    rows = documents.collect()
    got = {r["doc_id"]: r for r in filter_audit.failing_texts(documents).collect()}
    earlier = set()
    for r in sorted(rows, key=lambda r: r["doc_id"]):
        assert {f: got[r["doc_id"]][f] for f in "ABCDE"} == fails(r["text"], earlier), r
        earlier.add(r["text"] or "")


def test_every_order(documents):
    failing = filter_audit.failing_texts(documents)
    got = {(r["part"], r["filter_order"], r["step"]): r for r in filter_audit.audit_filters(failing, "ABCDE", "part", {"good_lost": "good"}, "doc_id").collect()}
    rows = failing.collect()
    assert len(got) == 2 * 120 * 5  # a missing part is the empty one
    shares = {}
    for part in ("web", ""):
        mine = [r for r in rows if (r["part"] or "") == part]
        for order in map("".join, permutations("ABCDE")):
            left = mine
            for step, f in enumerate(order, 1):
                removed = [r for r in left if r[f]]
                left = [r for r in left if not r[f]]
                failing_f = [r for r in mine if r[f]]
                alone = [r for r in failing_f if sum(r[g] for g in "ABCDE") == 1]
                g = got[part, order, step]
                assert (g["kept"], g["removed"], g["redundant"], g["unique_fails"], g["good_lost"]) == (
                    len(left), len(removed), len(failing_f) - len(removed), len(alone), sum(r["good"] for r in removed))
                shares[part, f] = shares.get((part, f), 0) + len(removed)
    assert all(g["shapley"] == shares[part, order[step - 1]] for (part, order, step), g in got.items())


def test_no_documents(documents):
    assert filter_audit.audit_filters(filter_audit.failing_texts(documents.where("false")), "ABCDE", "part", {}, "doc_id").count() == 0


@given(st.lists(st.sets(st.integers(0, 30)), min_size=1, max_size=4))
def test_union_sizes(sets):
    sizes = filter_audit.union_sizes([np.array(sorted(s), int) for s in sets])
    for subset, size in enumerate(sizes):
        assert size == len(set().union(*[s for i, s in enumerate(sets) if subset >> i & 1]))


def test_job_counts_every_document(spark):
    got = filter_audit.filter_audit_job(spark, data("odd"))
    documents = spark.read.parquet(f"{data('odd')}/documents.parquet").count()
    totals = got.where("step = 1").groupBy("filter_order").agg({"kept": "sum", "removed": "sum"}).collect()
    assert len(totals) == 120 and all(r["sum(kept)"] + r["sum(removed)"] == documents for r in totals)
