"""Resampling, source mixing and the Merkle manifest against plain Python, on small tables with odd rows."""

import hashlib
import math
import random
import re
import struct
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from rankflow.llm import merkle, mixing, resampling
from rankflow.llm.ordering import number_rows

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
COLUMNS = "doc_id long, source string, lang string, n_chars long, text string"
WORDS = "river stone cloud paper light Winter summer bridge ÉTÉ window x 42".split()


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


@pytest.fixture(scope="module")
def rows():
    """Made-up documents: one source with half of them, nulls everywhere, repeated rows, and long texts."""
    rng = random.Random(3)
    out = []
    for k in range(700):
        source = rng.choice([None, "", "Ω", "b", "a", *["hot"] * 5])
        text = rng.choice([None, "", "one", " ".join(rng.choices(WORDS, k=rng.choice([5, 25, 60])))])
        out.append((k, source, rng.choice([None, "en"]), rng.choice([None, 7]), text))
    out += [out[5], out[5], (None, "hot", None, None, None), (None, "a", None, 1, "null id " * 20), (5, "hot", "en", 3, "again"), (900, "alone", "en", 1, "A b")]
    out.append((901, "long", "en", 1, " ".join(rng.choices(WORDS, k=4000)) + " " + "y" * 9000))
    return out


@pytest.fixture(scope="module")
def docs(spark, rows):
    """With columns whose names the operators use themselves."""
    frame = spark.createDataFrame(rows, COLUMNS)
    return frame.withColumns({c: F.lit(1) for c in ("id", "leaf", "place", "places", "tree", "size", "hash", "weight", "score", "rank", "range")})


def test_rows_are_numbered_in_order(spark, tmp_path):
    pairs = [(k % 3 % 2, k * 7 % 100) for k in range(100)]
    got = number_rows(spark.createDataFrame(pairs, "g int, v int").repartition(5), ["v"], str(tmp_path), within="g").collect()
    want = [sorted(v for g, v in pairs if g == group) for group in (0, 1)]
    assert len(got) == 100 and all(want[r.g][r.place] == r.v and r.places == len(want[r.g]) for r in got)


def grams(text):
    words = WORD.findall(lower(text or "").encode())
    return len(words), [b" ".join(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def brute_resample(rows, target):
    split = [(r[0], *grams(r[4])) for r in rows]
    here, there = [0] * 10000, [0] * 10000
    for _, _, found in split:
        for g in found:
            here[zlib.crc32(g) % 10000] += 1
    for text in target:
        for g in grams(text)[1]:
            there[zlib.crc32(g) % 10000] += 1
    s, t = sum(here), sum(there)
    gain = [math.floor(1000 * math.log((b + 1) * (s + 10000) / ((a + 1) * (t + 10000)))) for a, b in zip(here, there)]
    scored = []
    for doc_id, n, found in split:
        weight = sum(gain[zlib.crc32(g) % 10000] for g in found)
        even = (int(digest(f"42:{'' if doc_id is None else doc_id}")[:8], 16) + 0.5) / 4294967296
        scored.append((doc_id, len(found), weight, weight + math.floor(-1000 * math.log(-math.log(even))), n))
    fit = sorted((r for r in scored if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    drawn = [(*r[:4], k + 1 if k < 5 * len(fit) // 100 else None) for k, r in enumerate(fit)]
    return sorted(drawn + [(*r[:4], None) for r in scored if r[4] < 20], key=repr)


@pytest.mark.parametrize("piece", [1 << 20, 700])
def test_resampling_equals_plain_python(spark, docs, rows, piece, monkeypatch):
    """Also where texts are read in many pieces."""
    monkeypatch.setattr(resampling, "PIECE_BYTES", piece)
    target = ["river stone in winter", None, "", "the bridge of light " * 5]
    frame = spark.createDataFrame([(t,) for t in target], "text string")
    assert sorted(map(tuple, resampling.resample(docs, frame).collect()), key=repr) == brute_resample(rows, target)
    if piece == 700:
        assert resampling.resample(docs.limit(0), frame).count() == 0
        assert resampling.resample(docs, frame.limit(0)).count() == len(rows)


def test_table_keeps_colliding_ngrams_apart():
    rng = np.random.default_rng(1)
    grams = rng.integers(0, 9, (3, 5000)).astype(np.uint64)
    assert resampling.xxhash64_of(grams)[:50].tolist() == [xxhash.xxh64_intdigest(struct.pack("<3Q", *g)) for g in grams.T[:50].tolist()]
    for keys in (None, np.zeros(5000, np.uint64)):  # also with one key for all
        table = resampling.GramTable(grams, keys)
        slot_of = {}
        for gram, slot in zip(map(tuple, grams.T.tolist()), table.slots.tolist()):
            assert slot_of.setdefault(gram, slot) == slot
        assert len(set(slot_of.values())) == len(slot_of) == len(table.used) and table.count.sum() == 5000


def brute_targets(rows):
    sizes = {}
    for r in rows:
        sizes[r[1]] = sizes.get(r[1], 0) + len(re.findall(r"[^\x20\x09-\x0D]+", r[4] or ""))
    weight = {s: k % 3 + 1 for k, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_sources, left = {}, set(sizes), sum(sizes.values())
    while True:
        shares = {s: left * weight[s] / sum(weight[o] for o in open_sources) for s in open_sources}
        full = {s for s in open_sources if shares[s] > 3 * sizes[s]}
        if not full:
            return sizes, target | shares
        target |= {s: 3.0 * sizes[s] for s in full}
        open_sources -= full
        left -= sum(3 * sizes[s] for s in full)


@pytest.mark.parametrize("fine", [4096, 20])
def test_mix_meets_its_targets(docs, rows, fine, monkeypatch):
    """Also where the bucket at the threshold is cut several times."""
    monkeypatch.setattr(mixing, "FINE_ROWS", fine)
    monkeypatch.setattr(mixing, "LEVEL_BITS", 3 if fine == 20 else 10)
    sizes, target = brute_targets(rows)
    mixed = mixing.mix_sources(docs)
    got = mixed.collect()
    taken = {}
    for r in got:
        assert r.taken % r["size"] == 0 if r["size"] else r.taken == 0
        assert r.taken <= 3 * r["size"]
        key = (r.source_size, round(r.target, 6))
        taken[key] = taken.get(key, 0) + r.taken
    assert len(got) == len(rows) and len(taken) == len(sizes)
    for source in sizes:
        short = target[source] - taken[sizes[source], round(target[source], 6)]
        assert -1e-6 <= short < (60 if source in (None, "", "Ω", "b", "hot") else 13001)
    assert sorted(map(tuple, got), key=repr) == sorted(map(tuple, mixing.mix_sources(docs.repartition(7)).collect()), key=repr)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def brute_proofs(rows, changed):
    def leaf(row, text):
        return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in (*row[:4], text)))

    def tree(nodes):
        paths, members = [[] for _ in nodes], [[k] for k in range(len(nodes))]
        while len(nodes) > 1:
            runs = [range(a, min(a + 16, len(nodes))) for a in range(0, len(nodes), 16)]
            for run in runs:
                for k in run:
                    for m in members[k]:
                        paths[m].append(("".join(nodes[run[0] : k]), "".join(nodes[k + 1 : run[-1] + 1])))
            members = [[m for k in run for m in members[k]] for run in runs]
            nodes = [digest("".join(nodes[k] for k in run)) for run in runs]
        return nodes[0], paths

    groups = {}
    for row in rows:
        groups.setdefault(row[1], []).append((row[0] is not None, row[0] or 0, leaf(row, row[4]), leaf(row, changed(row))))
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf[2] for leaf in sorted(groups[s])]) for s in names]
    root, above = tree([t[0] for t in trees])
    out = []
    for name, (subroot, paths), top in zip(names, trees, above):
        for (named, doc_id, first, now), path in zip(sorted(groups[name]), paths):
            for before, after in path + top:
                now = digest(before + now + after)
            siblings = digest("".join(b + a for b, a in path + top))
            out.append((doc_id if named else None, first, subroot, root, siblings, now, now == root))
    return sorted(out, key=repr)


def test_manifest_proves_rows_and_finds_changes(docs, rows):
    changed = lambda row: row[4] and lower(row[4]) if row[0] is not None and row[0] % 3 == 0 else row[4]
    now = F.when(F.col("doc_id") % 3 == 0, merkle.row_digest(("doc_id", "source", "lang", "n_chars", F.translate("text", "W", "w"))))
    small = [r for r in rows if not re.search("[A-VX-ZÉ]", r[4] or "")]
    frame = docs.where(~F.coalesce(F.col("text"), F.lit("")).rlike("[A-VX-ZÉ]"))
    got = sorted(map(tuple, merkle.prove_rows(frame, now).collect()), key=repr)
    assert got == brute_proofs(small, changed)
    assert {r[-1] for r in got} == {True, False}


def test_manifest_of_one_source_and_of_nothing(docs, rows):
    for source in ("alone", "hot"):
        got = sorted(map(tuple, merkle.prove_rows(docs.where(F.col("source") == source)).collect()), key=repr)
        assert got == brute_proofs([r for r in rows if r[1] == source], lambda r: r[4])
    empty = merkle.prove_rows(docs.limit(0))
    assert empty.count() == 0 and empty.columns == ["doc_id", "leaf", "subroot", "root", "proof_sha256", "folded_root", "verified"]
