"""Whitening, fingerprints and conversation repair against plain versions. All texts and turns are made up for the tests."""

from __future__ import annotations

import heapq
import random

import numpy as np
import pytest

from surveyweave.llm import conversations, fingerprints, whitening


@pytest.mark.parametrize("size", [1, 2, 7, 64])
def test_axes_equal_a_standard_solver(size):
    rows = np.random.default_rng(size).standard_normal((3 * size + 3, size)) * np.linspace(1, 3, size)
    matrix = rows.T @ rows
    values, axes = whitening.main_axes(matrix, 16)
    expected, vectors = np.linalg.eigh(matrix)
    assert np.allclose(values, expected[::-1][:16], rtol=1e-12)
    assert np.allclose(np.abs((axes * vectors[:, ::-1][:, :16]).sum(axis=0)), 1, atol=1e-12)


@pytest.mark.parametrize("matrix", [np.zeros((3, 3)), np.eye(4), np.diag([2.0, 1, 2, 1]), np.ones((6, 6)), np.array([[0, 1.0], [1, 0]])])
def test_axes_of_equal_eigenvalues(matrix):
    values, axes = whitening.main_axes(matrix, len(matrix))
    assert np.allclose(matrix @ axes, axes * values) and np.allclose(axes.T @ axes, np.eye(len(matrix)))
    assert list(values) == sorted(values, reverse=True)


def test_whitening_equals_numpy(spark):
    rng = random.Random(3)
    rows = [(i, [1_000_000 + round(rng.gauss(0, 20 * (k + 1))) for k in range(5)]) for i in range(200)]
    rows += [(i, rows[7][1]) for i in range(200, 260)] + [(None, rows[8][1]), (300, []), (301, [1, 2])]
    frame = spark.createDataFrame(rows, "vec_id long, vector array<long>")
    found = whitening.whiten(frame, 3).collect()
    fit = np.array(sorted({tuple(v) for _, v in rows if len(v) == 5}))
    n, mean = len(fit), fit.mean(axis=0)
    variances, axes = np.linalg.eigh((fit - mean).T @ (fit - mean) / n)
    assert len(found) == 3 * 261
    signs = {}
    for r in found:
        if r.vec_id is None:
            continue
        x, k = np.array(rows[r.vec_id][1]), -r.component
        expected = (x - mean) @ axes[:, k] / np.sqrt(variances[k])
        assert signs.setdefault(k, np.sign(r.whitened * expected)) * expected == pytest.approx(r.whitened, abs=1e-8)
        assert r.deviation == sum(int(n * a - s) ** 2 for a, s in zip(x, fit.sum(axis=0)))
        assert r.explained == pytest.approx(variances[k] / variances.sum()) and r.n == n and r.identity_error < 1e-9
    flat = whitening.whiten(frame.where("vec_id = 7"), 3).collect()
    assert [(r.whitened, r.explained, r.deviation, r.identity_error) for r in flat] == [(None, 0.0, 0, None)] * 3
    assert whitening.whiten(frame.limit(0)).isEmpty()


def _plain_winnow(text):
    """Positions of the rightmost least hash in each window, one window at a time."""
    points = np.array([ord(c) for c in text], dtype=np.uint32)
    gram = min(fingerprints.GRAM, len(points))
    hashes = [int(fingerprints.gram_hashes(points[i : i + gram])[0]) for i in range(len(points) - gram + 1)] if gram else []
    window = min(fingerprints.WINDOW, len(hashes))
    kept = {min(range(i, i + window), key=lambda j: (hashes[j], -j)) for i in range(len(hashes) - window + 1)} if window else ()
    return [(j, hashes[j]) for j in sorted(kept)]


@pytest.mark.parametrize("size", [0, 1, 23, 24, 25, 99, 100, 101, 700])
def test_winnowing_equals_one_window_at_a_time(size, monkeypatch):
    monkeypatch.setattr(fingerprints, "BLOCK", 64)
    for letters in ("ab", "étude 漢字 \U0001f600x", "a"):
        rng = random.Random(size)
        text = "".join(rng.choice(letters) for _ in range(size))
        fingerprints.winnow.cache_clear()
        hashes, places = fingerprints.winnow(text)
        assert [*zip(places.tolist(), hashes.view(np.uint64).tolist())] == _plain_winnow(text)


def test_shared_passages_share_a_hash(spark):
    rng = random.Random(9)
    noise = lambda n: "".join(rng.choice("abcdefgh ") for _ in range(n))
    shared = noise(fingerprints.GRAM + fingerprints.WINDOW - 1)
    rows = [(i, noise(300 + i) + shared + noise(200), noise(50 * i) + shared, noise(400)) for i in range(20)]
    rows += [(20, None, "", "short"), (21, "same", "same", "Same")]
    texts = spark.createDataFrame(rows, "doc_id long, text string, edited string, next_text string")
    found = {r.doc_id: r for r in fingerprints.compare_fingerprints(texts).collect()}
    assert all(found[i].near_edited > 0 and found[i].near_next == 0 for i in range(20))
    assert (found[20].near_edited, found[20].near_next, found[20].n_chars, found[20].fingerprint) == (1, 0, 0, "")
    assert (found[21].near_edited, found[21].near_next) == (1, 0) and found[21].fingerprint == found[21].edited_fingerprint
    assert fingerprints.compare_fingerprints(texts.limit(0)).isEmpty()


def _plain_repair(roles, faults):
    """Cheapest edits, least by name, by visiting (cost, edits) in order."""
    after = {"": {"s": "s", "u": "u"}, "s": {"u": "u"}, "u": {"a": "a"}, "a": {"u": "u"}}
    queue, done = [(0, "", 0, "", "")], set()
    while queue:
        cost, edits, i, state, new = heapq.heappop(queue)
        if i == len(roles) and state in ("", "a"):
            return cost, edits, new
        if (i, state) in done:
            continue
        done.add((i, state))
        role = "a" if state == "u" else "u"
        heapq.heappush(queue, (cost + 5, edits + "I", i, role, new + role))
        if i < len(roles):
            heapq.heappush(queue, (cost + 2, edits + "D", i + 1, state, new + "-"))
            if faults[i] in "-t":
                extra = 5 * (faults[i] == "t")
                heapq.heappush(queue, (cost + extra + 1, edits + "R", i + 1, role, new + role))
                if roles[i] in after[state]:
                    heapq.heappush(queue, (cost + extra, edits + "K", i + 1, roles[i], new + "-"))


def test_repairs_equal_search_by_cost(monkeypatch):
    rng = random.Random(6)
    for block in (1, 3, 32):
        monkeypatch.setattr(conversations, "BLOCK", block)
        for size in [*range(12), 40, 70] * 12:
            roles = "".join(rng.choice("uuuaaas?") for _ in range(size))
            faults = "".join(rng.choice("------tbd") for _ in range(size))
            assert conversations.repair(roles, faults) == _plain_repair(roles, faults), (block, roles, faults)


def test_conversations_are_repaired(spark):
    rows = [
        (1, 0, "system", "Be kind."), (1, 1, "user", "Hi?"), (1, 2, "assistant", "Yes."),
        (2, 0, "user", "Hi?"), (2, 0, "user", "Hi?"), (2, 3, "user", "More."), (2, 4, "assistant", " \n"),
        (3, None, None, None), (None, 5, "tool", "Out."), (None, 6, "assistant", "cut off"),
    ]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    report = {r.conv_id: r[1:8] for r in conversations.repair_report(frame).collect()}
    assert report == {
        1: (0, 0, 0, 0, 0, 0, "KKK"), 2: (2, 1, 1, 0, 2, 5, "KDRD"), 3: (0, 1, 0, 0, 0, 2, "D"), None: (0, 0, 0, 1, 1, 4, "DD"),
    }
    repairs = conversations.Repairs(frame)
    turns = repairs.repaired(repairs.plans()).where("conv_id = 2").orderBy("turn").collect()
    assert [(r.role, r.text) for r in turns] == [("user", "Hi?"), ("assistant", "More.")]
    assert conversations.repair_report(frame.limit(0)).isEmpty()
