"""Near duplicates, components, neighbours and fixity against plain brute force."""

from __future__ import annotations

import gzip
import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash

from digestry.llm import embedding_dedup, fixity, nearest, simhash
from digestry.llm.components import connected_components


def components(n: int, links) -> list[int]:
    """The smallest reachable index of each of n nodes."""
    lowest = list(range(n))
    while True:
        before = list(lowest)
        for i, j in links:
            lowest[i] = lowest[j] = min(lowest[i], lowest[j])
        if before == lowest:
            return lowest


def test_components_of_chains_stars_and_loops(spark):
    chain = [(i + 1, i) for i in range(60)]
    edges = [*chain, (100, 101), (101, 102), (102, 100), (7, 7), (200, 300), (200, 300), (-4, 250)]
    found = connected_components(spark.createDataFrame(edges, "a long, b long")).collect()
    got = {r["node"]: r["component"] for r in found}
    assert len(found) == len(got)
    assert got == dict.fromkeys(range(61), 0) | dict.fromkeys((100, 101, 102), 100) | {200: 200, 300: 200, -4: -4, 250: -4}


@pytest.mark.parametrize("radius", [2, 4])
def test_links_connect_exactly_the_values_within_the_radius(spark, radius):
    draw = np.random.default_rng(3)
    # Loose values, and one dense family that fills a bucket.
    values = [int(v) for v in draw.integers(-2**63, 2**63 - 1, 60)]
    values += [values[0] ^ (1 << int(a)) ^ (1 << int(b)) ^ (1 << int(c)) for a, b, c in draw.integers(0, 62, (120, 3))]
    values = sorted(set(values))
    near = [(i, j) for i in range(len(values)) for j in range(i) if ((values[i] ^ values[j]) & (2**64 - 1)).bit_count() <= radius]
    links = simhash.near_links(spark.createDataFrame([(v,) for v in values], "value long"), radius).collect()
    at = {v: i for i, v in enumerate(values)}
    got = [(at[r["a"]], at[r["b"]]) for r in links]
    assert {tuple(sorted(p, reverse=True)) for p in got} <= set(near)
    assert components(len(values), got) == components(len(values), near)


def test_simhash_groups_of_odd_documents(spark):
    text = " ".join(f"word{i}" for i in range(300))
    rows = [(5, text, "x"), (3, text.upper(), "x"), (9, None, "x"), (8, "", "x"), (7, " \n", "x"), (6, "one two", "x"), (5, text, "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")
    got = sorted((r["doc_id"], r["component_id"]) for r in simhash.simhash_groups(docs).collect())
    assert got == [(3, 3), (5, 3), (5, 3), (6, 6), (7, 7), (8, 7), (9, 7)]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


@pytest.fixture(scope="module")
def vectors(spark):
    """Loose vectors, a dense family, copies, and some without a direction."""
    draw = np.random.default_rng(1)
    loose, centre = draw.normal(size=(400, 16)), draw.normal(size=16)
    rows = [*loose, *(centre + draw.normal(size=(150, 16)) * 0.2), *[loose[0]] * 9]
    rows = {i: [float(x) for x in v] for i, v in enumerate(rows)}
    odd = {900: None, 901: [0.0] * 16, 902: [float("nan")] * 16, 903: [None] * 16, 904: [], 905: [1.0, 2.0]}
    frame = spark.createDataFrame([(i, v, 0) for i, v in (rows | odd).items()], "vec_id long, embedding array<double>, score int")
    unit = np.array(list(rows.values()))
    unit /= np.linalg.norm(unit, axis=1)[:, None]
    return frame, unit @ unit.T, list(odd)


def test_near_vectors(vectors):
    frame, cosine, odd = vectors
    got = {r["vec_id"]: r for r in embedding_dedup.near_vectors(frame, missed=1e-6).collect()}
    near = cosine >= 0.9 - 1e-12
    np.fill_diagonal(near, False)
    wanted = components(len(near), np.argwhere(near))
    assert [got[i]["n_links"] for i in range(len(near))] == near.sum(1).tolist()
    assert [got[i]["component_id"] for i in range(len(near))] == wanted
    assert all((got[i]["n_links"], got[i]["component_id"], got[i]["kept"]) == (0, i, True) for i in odd)


def test_nearest_neighbours(vectors):
    frame, cosine, odd = vectors
    rows = nearest.nearest_neighbours(nearest.build_index(frame, 5, shard_rows=200), frame.filter("vec_id % 5 = 0"), 5).collect()
    got = {}
    for r in sorted(rows, key=lambda r: (r["query_id"], r["rank"])):
        got.setdefault(r["query_id"], []).append(r["vec_id"])
        if r["query_id"] < 900:
            assert r["score"] == pytest.approx(cosine[r["query_id"], r["vec_id"]], abs=1e-12)
    np.fill_diagonal(cosine := cosine.copy(), -2)
    wanted = {i: np.lexsort((np.arange(len(cosine)), -cosine[i].round(12)))[:5].tolist() for i in range(0, len(cosine), 5)}
    assert got.keys() == wanted.keys()
    assert got[0] == wanted[0]  # a tie between its copies
    found = sum(len(set(got[i]) & set(w)) for i, w in wanted.items())
    assert found >= 0.95 * 5 * len(wanted)


def test_fixity_audit_finds_the_damage_only(spark):
    pages = spark.createDataFrame([(i, f"http://a.example/{i}", f"<p>{i}</p>" * 50) for i in range(300)] + [(None, None, None)],
                                  "page_id long, url string, html string")
    for compressed in (True, False):
        records = fixity.warc_records(fixity.archive_files(pages, 100, compressed)).cache()
        assert records.count() == 301
        rows = sorted((r["file"], r["offset"], bytes(r["record"])) for r in records.collect())
        # Deliberate damage, made up for this test: one record altered, one missing, one added.
        damaged = rows[:10] + [(*rows[10][:2], b"x")] + rows[11:50] + rows[51:] + [("zz.warc", 0, b"new")]
        tree = fixity.hash_tree(records)
        found = fixity.differing_records(tree, fixity.hash_tree(spark.createDataFrame(damaged, records.schema))).collect()
        assert {(r["file"], r["offset"], r["finding"]) for r in found} == {
            (*rows[10][:2], "altered"), (*rows[50][:2], "missing"), ("zz.warc", 0, "added")}
        assert fixity.differing_records(tree, tree).count() == 0


def test_archive_splits_crowded_ranges(spark):
    rows = [*[(None, f"u{i}", "x") for i in range(300)], *[(7, "same", "copy")] * 300, *[(i, f"v{i}", None) for i in range(100, 150)]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").repartition(4)
    records = fixity.warc_records(fixity.archive_files(pages, 50)).collect()
    urls = Counter(r["record"].split(b"URI: ")[1].split(b"\r\n")[0].decode() for r in records)
    assert urls == Counter(url for _, url, _ in rows)
    files = Counter(r["file"] for r in records)
    assert max(files.values()) <= 150 and files["pages-00000002.warc"] == 50


def test_records_longer_than_a_piece_and_a_damaged_end():
    draw = random.Random(3)
    bodies = [draw.randbytes(n) for n in (10, fixity.PIECE_BYTES, 5 * fixity.PIECE_BYTES + 1, 0, 70)]
    members = [gzip.compress(b, mtime=0) for b in bodies]
    # The last record is cut off on purpose.
    found = list(fixity.split_records(b"".join(members)[:-20]))
    assert [at for at, _ in found] == [sum(map(len, members[:i])) for i in range(len(members))]
    assert [record for _, record in found[:-1]] == bodies[:-1] and bodies[-1].startswith(found[-1][1])


def test_pages_without_an_id_have_a_file_of_their_own(spark):
    pages = spark.createDataFrame([(None, "u", "a"), (1, "u", "b")], "page_id long, url string, html string")
    assert sorted(r["path"] for r in fixity.archive_files(pages).collect()) == ["pages-00000000.warc", "pages-null.warc"]


def test_repeated_vectors_come_back_once_each(spark):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [1.0, 0.01]), (3, None), (3, None), (4, [0.0, 1.0])]
    found = embedding_dedup.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>")).collect()
    assert sorted(map(tuple, found)) == [(1, 2, 1, True), (1, 2, 1, True), (2, 2, 1, False), (3, 0, 3, True), (3, 0, 3, True), (4, 0, 4, True)]
    empty = spark.createDataFrame([], "vec_id long, embedding array<float>")
    assert embedding_dedup.near_vectors(empty).count() == 0


@pytest.mark.parametrize("text", [None, "", " \t\n", "One", "one TWO", "a b c", "Äpfel ÄPFEL\u00a0x y\x0bz \U0001f600 end",
                                  "again and again and again and again", "word " * 70_000 + "end"])
def test_fingerprint_equals_a_vote_bit_by_bit(text):
    words = re.findall("[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(len(words) - 2, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    expected = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert simhash.fingerprint(text, 3) == expected
