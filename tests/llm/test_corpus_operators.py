"""Corpus operators against brute force on small tables with odd rows: nulls,
empty and long texts, repeated rows and ids, and columns with clashing names."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from panelcast.llm import (bpe, exact_dedup, fingerprints, id_files, line_dedup, mixing, pii, quality, sharding,
                           simhash)

SCHEMA = "doc_id bigint, text string, source string, digest string, copy int, id string"
# Made-up lines for the tests.
COMMON = "  This line is long enough and stands in MANY documents.\t"
PROSE = "the quick brown fox jumps over a lazy dog while seven wizards mix blue potions near old Ärger towers. "
ROWS = [(i, f"{COMMON}\nline {i}\n{PROSE * (i + 1)}", f"s{i % 4}") for i in range(7)] + [
    (7, "Equal Text É", "s0"), (8, "equal text É", "s1"), (9, "equal text é", "s1"), (10, None, "s2"), (11, "", None),
    (12, PROSE * 40, "s3"), (13, (PROSE * 40).upper(), "s3"), (14, "x" * 5000, "s2"),
    (15, "one", "s1"), (15, "one", "s1"), (None, "no id", "s1")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame([(*r, "d", 1, "i") for r in ROWS], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def lowered(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_repeated_lines_stay_in_the_last_document(docs, empty):
    got = {r.doc_id: r for r in line_dedup.drop_repeated_lines(docs).collect()}
    for i in range(6):
        assert (got[i].n_lines, got[i].n_dropped) == (3, 1)
        assert got[i].text == ROWS[i][1].split("\n", 1)[1]
    assert got[6].n_dropped == 0 and got[6].text == ROWS[6][1]
    assert (got[10].n_lines, got[10].text) == (1, "")
    assert line_dedup.drop_repeated_lines(docs).count() == len(ROWS)
    assert line_dedup.drop_repeated_lines(empty).count() == 0


def test_exact_copies_keep_the_largest_id(docs, empty):
    groups = defaultdict(list)
    for i, text, _ in ROWS:
        groups[lowered(text)].append(i)
    got = {r.digest: (r.keep_id, r.group_size) for r in exact_dedup.copy_groups(docs, salts=2).collect()}
    assert got == {hashlib.sha256(t.encode()).hexdigest(): (max((i for i in ids if i is not None), default=None), len(ids))
                   for t, ids in groups.items()}
    kept = exact_dedup.drop_copies(docs)
    assert kept.columns == docs.columns
    assert Counter(r.doc_id for r in kept.collect()) == Counter(i for i, _ in got.values())
    assert exact_dedup.drop_copies(empty).count() == 0


def test_mix_reaches_its_targets(docs, empty, spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 10), ("c", 100), (None, 30)], "source string, size bigint")
    got = {r.source: r.target for r in mixing.source_targets(sizes).collect()}
    # 240 words; b stops at 30, and the other 210 are shared 1 : 3 : 1.
    assert got == pytest.approx({"a": 42.0, "b": 30.0, "c": 126.0, None: 42.0})
    many = spark.createDataFrame([(i, "w " * (i % 9 + 1), "ab"[i % 2]) for i in range(4000)],
                                 "doc_id int, text string, source string")
    plan = mixing.plan_mix(many).toPandas()
    for _, rows in plan.groupby("source_size"):
        assert (rows["copies"] * rows["size"]).sum() == pytest.approx(rows["target"].iloc[0], rel=0.002)
    taken = Counter(r.doc_id for r in mixing.mix(docs).collect())
    assert taken == Counter({k: n for k, n in mixing.plan_mix(docs).rdd.map(
        lambda r: (r.doc_id, r.copies)).reduceByKey(int.__add__).collect() if n})
    assert mixing.mix(docs).columns == docs.columns and mixing.mix(empty).count() == 0


def test_small_sources_come_near_their_target(data_root, spark):
    plan = mixing.plan_mix(spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))).toPandas()
    for _, rows in plan.groupby("source_size"):
        rate = rows["target"].iloc[0] / rows["source_size"].iloc[0]
        assert set(rows["copies"]) <= {math.floor(rate), math.ceil(rate)} and rows["copies"].max() <= 3
        # The sum of a draw in order of size is off by less than the largest document.
        assert abs((rows["copies"] * rows["size"]).sum() - rows["target"].iloc[0]) <= rows["size"].max()


def test_shards_are_gapless_and_grow_into_the_new_one(docs, empty):
    got = sharding.assign_shards(docs, 3).toPandas()
    assert len(got) == len(ROWS)
    for _, rows in got.groupby("shard"):
        assert sorted(rows["slot"]) == list(range(len(rows)))
    keys = np.random.default_rng(1).integers(0, 1 << 63, 20_000).astype(np.uint64)
    before, after = sharding.jump_hash(keys, 40), sharding.jump_hash(keys, 41)
    assert set(after[before != after]) == {40} and 300 < (before != after).sum() < 700
    assert np.bincount(before, minlength=40).min() > 350
    assert sharding.assign_shards(empty).count() == 0


def test_bpe_and_id_files_match_the_tokenizers_library(docs, empty, spark, tmp_path):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(bpe.default_tokenizer())
    # Made-up odd texts: contractions, special tokens, other scripts, final sigma, runs that merge with themselves.
    odd = ["It's WE'LL aaaaaaa aaaa", "a<|endoftext|>b <|ENDOFTEXT|>", "ΟΔΟΣ İstanbul ǅ 漢字 🙂🙂", "x...!!! 12,345 «é».",
           "é  z y", "don't,' 'tis \"quoted\".", "zzz" * 900]
    frame = docs.select("doc_id", "text").union(
        spark.createDataFrame([(100 + i, t) for i, t in enumerate(odd)], "doc_id bigint, text string"))
    encoded = bpe.encode(frame, bpe.default_tokenizer())
    want = Counter()
    for row in frame.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids
        want[row.doc_id, np.array(ids, "<u4").tobytes(), library.decode(ids, skip_special_tokens=False)] += 1
    assert Counter((r.doc_id, bytes(r.ids), r.decoded)
                   for r in bpe.decode(encoded, bpe.default_tokenizer()).collect()) == want

    path = str(tmp_path / "ids")
    id_files.write_id_files(frame, path, bpe.default_tokenizer(), end_id=2, shard_ids=50)
    rows = sorted(id_files.read_id_files(spark, path).collect(), key=lambda r: r.start)
    assert Counter((r.id, bytes(r.ids)[:-4]) for r in rows) == Counter({(i, b): n for (i, b, _), n in want.items()})
    assert [r.start for r in rows] == [0, *np.cumsum([r.n_tokens for r in rows])[:-1]]
    assert [r.id for r in rows if r.id is not None] == sorted(r.id for r in rows if r.id is not None)
    [one] = id_files.read_id_files(spark, path, [12, 999]).collect()
    assert one.id == 12 and one.n_tokens == next(r.n_tokens for r in rows if r.id == 12)
    id_files.write_id_files(empty, f"{path}-none", bpe.default_tokenizer(), end_id=2)
    assert id_files.read_id_files(spark, f"{path}-none").count() == 0


def test_keyed_reads_find_every_document_of_a_key(spark, tmp_path):
    # Made-up texts; all of them fit one shard, which starts with rows without an id.
    rows = [(None, "no id"), (None, "none either"), (3, "three"), *[(5, f"five {i}") for i in range(6)], (9, "nine")]
    path = str(tmp_path / "ids")
    id_files.write_id_files(spark.createDataFrame(rows, "doc_id bigint, text string").coalesce(1), path,
                            bpe.default_tokenizer(), end_id=2)
    every = [tuple(r) for r in id_files.read_id_files(spark, path).collect()]
    assert len(every) == len(rows)
    for keys in ([3], [5], [9, 5, 5, 7], [None], [None, 3], [7], []):
        got = [tuple(r) for r in id_files.read_id_files(spark, path, keys).collect()]
        assert Counter(got) == Counter(r for r in every if r[0] in keys)


def test_perfect_hash_is_minimal():
    hashes = np.unique(np.random.default_rng(0).integers(0, 1 << 63, 5000).astype(np.uint64))
    perfect = id_files.PerfectHash.unpack(id_files.PerfectHash.build(hashes).pack())
    assert sorted(perfect.find(hashes)) == list(range(len(hashes)))


def test_fingerprints_follow_edits(docs, empty):
    got = fingerprints.fingerprint_edits(docs).collect()
    order = sorted(((i if i is not None else -1, t or "") for i, t, _ in ROWS))
    want = Counter()
    for (i, text), (_, after) in zip(order, order[1:] + order[:1]):
        half = len(text) // 2
        want[i, text[:len(text) - half] + after[:half]] += 1
    assert Counter((-1 if r.doc_id is None else r.doc_id, r.edited) for r in got) == want
    by_id = {r.doc_id: r for r in got}
    assert by_id[10].fingerprint == by_id[11].fingerprint and by_id[10].near_next == 1.0
    assert all(0 <= r.near_edited <= 1 for r in got)
    assert fingerprints.fingerprint_edits(empty).count() == 0


def test_simhash_groups_match_all_pairs(docs, empty, spark):
    got = simhash.near_duplicates(docs).collect()
    for r in got:
        words = re.findall(r"[^\x20\x09-\x0D]+", lowered(next(t for i, t, _ in ROWS if i == r.doc_id)))
        shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        bits = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
        assert r.fingerprint % (1 << 64) == bits
    group = {r.doc_id: r.doc_id for r in got}
    for _ in got:  # hand the smallest id on along every link until nothing can change
        for a in got:
            group[a.doc_id] = min((group[b.doc_id] for b in got if b.doc_id is not None
                                   and ((a.fingerprint ^ b.fingerprint) % (1 << 64)).bit_count() <= 3),
                                  default=None)
    assert {r.doc_id: r.component_id for r in got} == group and group[13] < 13
    assert simhash.drop_near_duplicates(docs).columns == docs.columns and simhash.near_duplicates(empty).count() == 0


def test_near_duplicates_go_by_id_and_text(spark):
    # Made-up texts: of the two that share id 5, only one is nearly a copy of the first.
    rows = [(1, PROSE * 40), (5, PROSE * 40 + "End."), (5, "nothing else is like this text"), (6, None), (7, "")]
    frame = spark.createDataFrame(rows, "doc_id bigint, text string")
    assert {tuple(r) for r in simhash.drop_near_duplicates(frame).collect()} == {rows[0], rows[2], rows[3]}


@pytest.mark.parametrize("blocks", [None, 5, 7])
def test_near_links_find_every_pair_in_crowded_rooms(spark, blocks):
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 1 << 63, 30, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (600, 2)).astype(np.uint64)
    values = np.unique(np.append(centres[rng.integers(0, 30, 600)] ^ flips[:, 0] ^ flips[:, 1], centres[:5]))
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint bigint")
    group = {int(v): int(v) for v in values.view(np.int64)}
    members, roots = simhash.linked_stars(values, 3)
    for found, root in zip(members, roots):
        group.update((int(v), int(np.uint64(root).view(np.int64))) for v in found.view(np.int64))
    linked = {r.node: r.component for r in simhash.components(simhash.near_links(frame, 3, blocks, tile=8)).collect()}
    pairs = {(a, linked.get(a, a)) for a in group}
    assert len({b for _, b in pairs}) == len(set(group.values()))
    assert all(len({linked.get(a, a) for a in group if group[a] == g}) == 1 for g in set(group.values()))


def test_more_fingerprints_take_more_blocks():
    assert [simhash.blocks_for(n, 3) for n in (0, 1 << 26, (1 << 26) + 1, 10 ** 10)] == [4, 4, 5, 5]
    assert all(len(simhash.room_masks(b, 3)) == b * (b - 1) * (b - 2) // 6 for b in range(4, 9))


def test_quality_scores_unseen_documents(data_root, spark, docs, empty):
    got = quality.scored_documents(spark, os.path.join(data_root, "sf0.01")).join(
        spark.read.parquet(os.path.join(data_root, "sf0.01", "labels.parquet")), "doc_id").where("held_out").toPandas()
    assert (got["predicted"] == got["quality"]).mean() > 0.95
    assert all(zlib.crc32(str(i).encode()) % 3 == 1 for i in got["doc_id"])
    machine = quality.FactorisationMachine()
    assert quality.score_quality(docs, machine).count() == len(ROWS)
    assert quality.keep_good(docs, machine, least=0.0).columns == docs.columns
    assert quality.score_quality(empty, machine).count() == 0


def test_factorised_score_equals_the_sum_over_pairs():
    machine = quality.FactorisationMachine(seed=4)
    slots, x = np.array([3, 9, 27]), np.array([0.5, 1.0, 2.0], np.float32)
    pairs = sum(machine.v[slots[i]] @ machine.v[slots[j]] * x[i] * x[j] for i in range(3) for j in range(i))
    assert machine.score(slots, x) == pytest.approx(1 / (1 + np.exp(-pairs)), abs=1e-6)


def test_evidence_reaches_every_repeat_of_a_number():
    # Made-up number and potentials: a mention counts as a phone number only through one with the same core.
    field = pii.SkipChainField()
    field.form[0, 0], field.skip = 2.0, 5 * np.eye(pii.N_LABELS)
    other = "017 555-7713 and then "
    for text in ("+1 (017) 555-7713, " + other * 60, other * 60 + "+1 (017) 555-7713"):
        base, spans = pii.find_spans(text, field)
        assert len(base) == 1 and len(spans) == 61 and {k for k, _, _ in spans} == {"phone"}
    assert pii.find_spans(other * 60, field) == ([], [])


def test_personal_data_patterns_and_repeats(data_root, spark, docs, empty):
    # Made-up contact details for the test.
    text = "Mail ann.b@mail.example.com, call +1 (017) 555-7713 or 017 555-7713. Host 10.0.0.7, not 10.0.0.777; 4111 1111 1111 1111"
    assert [(k, text[s:e]) for k, s, e in pii.pattern_spans(text)] == [
        ("email", "ann.b@mail.example.com"), ("phone", "+1 (017) 555-7713"), ("ip", "10.0.0.7"),
        ("card", "4111 1111 1111 1111")]
    field = pii.fit_field(spark.read.parquet(os.path.join(data_root, "sf0.1", "documents.parquet")))
    base, spans = pii.find_spans(text, field)
    assert set(base) <= set(spans) and ("phone", text.index("017 555"), text.index("017 555") + 12) in spans
    assert all(not r.spans for r in pii.personal_data(docs, field).collect())
    assert pii.personal_data(empty, field).count() == 0
    assert pii.pattern_spans("@" * 50_000 + "1." * 50_000) is not None
