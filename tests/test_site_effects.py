"""Combined site effects against the formulas in plain Python.  All fits are made up for the tests."""

import math
import random

import pytest

from scoreloom.plans.reactor import combined_effects


def expected(sites):
    w = [1 / s**2 for _, s in sites]
    mean = sum(a * y for a, (y, _) in zip(w, sites)) / sum(w)
    q = sum(a * (y - mean) ** 2 for a, (y, _) in zip(w, sites)) if len(sites) > 1 else 0.0
    excess = max(0.0, q - (len(sites) - 1))
    tau2 = excess / (sum(w) - sum(a * a for a in w) / sum(w)) if len(sites) > 1 else 0.0
    u = [1 / (s**2 + tau2) for _, s in sites]
    estimate, error = sum(a * y for a, (y, _) in zip(u, sites)) / sum(u), 1 / math.sqrt(sum(u))
    return len(sites), estimate, error, math.erfc(abs(estimate / error) / math.sqrt(2)), q, tau2, excess / q if q else 0.0, sum(y * estimate < 0 for y, _ in sites)


def test_combined_effects(spark):
    rng = random.Random(5)
    terms = {"wide": [(rng.gauss(1, 3), rng.uniform(0.1, 1)) for _ in range(40)], "close": [(rng.gauss(-1, 0.1), 2.0) for _ in range(9)],
             "alone": [(0.3, 0.2)], "equal": [(0.5, 0.1), (0.5, 0.1)]}
    rows = [(7, "biomass", t, y, s) for t, sites in terms.items() for y, s in sites]
    rows += [(7, "biomass", "alone", None, None), (7, "biomass", "alone", 4.0, 0.0), (7, "biomass", "aliased", None, None)]
    got = {r["term"]: tuple(r)[3:] for r in combined_effects(spark.createDataFrame(rows, "time int, response string, term string, estimate double, std_error double")).collect()}
    assert set(got) == set(terms)
    for term, sites in terms.items():
        assert got[term] == pytest.approx(expected(sites), rel=1e-9, abs=1e-12)
