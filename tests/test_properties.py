"""Property tests: the distributed forms agree with brute-force Python versions."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from digestry.operators import resolution

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
ALPHABET = st.sampled_from(list("abAB1 "))
WORD = st.text(ALPHABET, min_size=0, max_size=6)


def _norm(s: str) -> str:
    return s.strip().upper()


@SETTINGS
@given(names=st.lists(WORD, min_size=1, max_size=8, unique=True),
       keys=st.lists(st.text(st.sampled_from(list("AB1")), min_size=1, max_size=5), min_size=1, max_size=8, unique=True))
def test_partial_tier_equals_nested_loop(spark, names, keys):
    mapping = spark.createDataFrame([(k, f"{i}@example.com", i) for i, k in enumerate(keys)],
                                    "user_key string, email string, pos bigint")
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: (r.matched_key, r.matched_pos, r.email, r.candidates)
           for r in resolution.resolve_partial(df, mapping).collect()}
    want = {}
    for n in names:
        hits = [(k, i, f"{i}@example.com") for i, k in enumerate(keys) if _norm(n) and (_norm(n) in k or k in _norm(n))]
        if hits:
            want[n] = (*hits[0], len(hits))
    assert got == want


@SETTINGS
@given(names=st.lists(WORD, min_size=1, max_size=6, unique=True),
       displays=st.lists(st.text(ALPHABET, min_size=1, max_size=8), min_size=1, max_size=6))
def test_directory_tier_equals_nested_loop(spark, names, displays):
    directory = spark.createDataFrame([(i, d, f"{i}@example.com") for i, d in enumerate(displays)],
                                      "pos bigint, display_name string, smtp string")
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = {r.name: r.entry_pos for r in resolution.resolve_directory(df, directory).collect()}
    want = {}
    for n in names:
        hits = [i for i, d in enumerate(displays) if n and n.lower() in d.lower()]
        if hits:
            want[n] = min(hits)
    assert got == want


ROWS = st.lists(st.tuples(st.sampled_from(["g1", "g2", "g3"]), st.sampled_from(["w1", "w2"]),
                          st.integers(0, 40)), min_size=1, max_size=40)
