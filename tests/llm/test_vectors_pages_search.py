"""Whitening, page texts and lexical search against plain computations on small tables with odd rows."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from panelcast.llm import html_text, lexical_search, whitening

WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def test_eigenpairs_match_a_dense_solver():
    for seed in range(12):
        rng = np.random.default_rng(seed)
        size = int(rng.integers(1, 90))
        half = rng.normal(size=(size, max(1, size // (1 + seed % 3))))
        matrix = half @ half.T
        values, vectors = whitening.eigenpairs(lambda b: matrix @ b, size, 4)
        want = np.linalg.eigvalsh(matrix)[::-1][:4]
        assert values == pytest.approx(want, rel=1e-10, abs=1e-10 * want[0])
        assert np.abs(matrix @ vectors - vectors * values).max() < 1e-11 * want[0]
    assert list(whitening.eigenpairs(np.zeros_like, 3, 4)[0]) == [0, 0, 0]


def test_whitening_matches_a_dense_computation(spark):
    rng = np.random.default_rng(5)
    good = [(i, [float(np.float32(v)) for v in rng.normal(size=8) * range(1, 9)]) for i in range(120)]
    odd = [(200, None), (201, []), (202, [1.0] * 7 + [None]), (203, [float("nan")] + [0.0] * 7),
           (204, [float("inf")] + [0.0] * 7)]
    rows = good + [good[0]] * 40 + [(None, good[1][1]), (300, good[1][1])]
    frame = spark.createDataFrame([(*r, "c", 1) for r in rows + odd],
                                  "vec_id bigint, embedding array<float>, x string, component int").repartition(5)
    x = np.floor(256 * np.array([v for _, v in good]))
    centred = x - x.mean(0)
    values, axes = np.linalg.eigh(centred.T @ centred / len(x))
    got = whitening.whiten(frame).toPandas()
    assert len(got) == 4 * len(rows) and set(got["n"]) == {len(x)} and got["identity_error"].max() < 1e-12
    for k in range(1, 5):
        one = got[(got["component"] == k) & (got["vec_id"] < 120)].drop_duplicates("vec_id").sort_values("vec_id")
        want = centred @ axes[:, -k] / np.sqrt(values[-k])
        assert np.abs(one["whitened"]) .to_numpy() == pytest.approx(np.abs(want), abs=1e-9)
        assert one["explained"].iloc[0] == pytest.approx(values[-k] / values.sum())
        assert one["deviation"].tolist() == np.square(len(x) * x - x.sum(0)).sum(1).astype(int).tolist()
    assert whitening.whiten(frame.where("vec_id > 200 and vec_id < 300")).count() == 0
    same = whitening.whiten(frame.where("vec_id = 0"), components=2).collect()  # no variance at all
    assert len(same) == 2 * 41 and all(r.whitened is None and r.deviation == 0 for r in same)
    with pytest.raises(Exception, match="different lengths"):
        whitening.whiten(spark.createDataFrame([(1, [1.0]), (2, [1.0, 2.0])], "vec_id int, embedding array<double>"))


def test_deviations_beyond_a_long_are_null():
    x = np.array([[1, 2], [3, 1 << 40]])
    assert whitening._deviations(x, 2, [4, 2 + (1 << 40)]) == [None, None]
    assert whitening._deviations(x[:1], 3, [3, 3]) == [9]


# Made-up pages for the test.
LONG = "Running text goes on for quite a while, with many words in each of its lines. "


@pytest.mark.parametrize("html, text", [
    ("", ""), ("no markup &amp; short", "no markup & short"), ("<article></article>", ""),
    ("<title>T</title><nav>menu</nav><article><h1>A &lt; B</h1><p>one<b>two</b><br>three\n\xa0four<p>five</article>"
     "<footer>f</footer>", "A < B\n\nonetwo three four\n\nfive"),
    ("<script>var t='</p><article>';</script><!-- <p>no --><main><p>yes<aside>no</aside><p>too</main>", "yes\n\ntoo"),
    (f"<div>Site</div><div id=c><h1>Head</h1><p>{LONG * 2}<div class='ad'>Buy</div><p>End.</div><div>Copyright</div>",
     f"Head\n\n{(LONG * 2).strip()}\n\nEnd."),
    (f"<article><p>Text</p><section id='comments'><article>{LONG}</article></section></article>", "Text"),
    ("<article><p>cut off &am", "cut off &am"), ("<article><p>a</p><p clas", "a"),
    ("<p>" * 3000 + "deep", "deep"), ("a <b", "a"), ("1 < 2", "1 < 2")])
def test_main_text_of_pages(html, text):
    assert html_text.main_text(html) == text


def test_pages_keep_their_other_columns(spark):
    long = "<article>" + f"<p>{LONG}</p>" * 15_000 + "</article>"
    frame = spark.createDataFrame([(1, None, "a"), (1, None, "a"), (2, "<p>x</p>", "b"), (3, long, None)],
                                  "page_id int, html string, TEXT string")
    got = html_text.extract_text(frame)
    assert got.columns == ["page_id", "text"]
    assert Counter(tuple(r) for r in got.collect()) == Counter(
        [(1, ""), (1, ""), (2, "x"), (3, "\n\n".join([LONG.strip()] * 15_000))])
    assert html_text.extract_text(frame.limit(0)).count() == 0


def ranked(docs, items, size=20):
    def terms(text):
        return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))

    counts = [(i, Counter(terms(t))) for i, t in docs]
    n_docs, n_terms = sum(1 for _, c in counts if c), sum(sum(c.values()) for _, c in counts)
    holding, out = Counter(t for _, c in counts for t in c), Counter()
    for item, text in items:
        scores = []
        for i, c in counts:
            m = 100 - 25 + 25 * sum(c.values()) * n_docs // max(n_terms, 1)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holding[t] + 1)))
                        * (10 ** 9 * c[t] // (1000 * c[t] + 12 * m)) for t in terms(text) if c[t])
            if score > 0:
                scores.append((-score, i is None, i))
        out.update((item, k + 1, i, -s) for k, (s, _, i) in enumerate(sorted(scores, key=lambda r: r[:2] + (r[2] or 0,))[:size]))
    return out


def test_lexical_search_matches_a_plain_ranking(spark):
    rng = np.random.default_rng(2)
    words = ["Apple", "pear", "Ärger", "x1", "naïve", "fig", "plum", "kiwi-", "(nut)", "oak"]
    docs = [(i, " ".join(rng.choice(words, rng.integers(0, 30)))) for i in range(1500)]
    docs += [(5000 + i, "apple fig") for i in range(60)] + [(None, "apple fig"), (7, "apple"), (7, "apple"), (8000, None),
                                                            (8001, "fig " * 300_000)]
    items = [(1, "apple APPLE fig"), (2, "nothing here"), (3, None), (None, "oak kiwi"), (4, "plum"), (4, "plum")]
    docs_frame = spark.createDataFrame([(*d, 1, 0) for d in docs], "doc_id bigint, text string, rank int, n int").repartition(4)
    items_frame = spark.createDataFrame(items, "item_id bigint, text string")
    got = Counter(tuple(r) for r in lexical_search.search(docs_frame, items_frame).collect())
    assert got == ranked(docs, items)
    assert lexical_search.search(docs_frame, items_frame.limit(0)).count() == 0
    assert lexical_search.search(docs_frame.limit(0), items_frame).count() == 0


def test_scores_stay_exact_in_tiles_and_blocks(spark, monkeypatch):
    rng = np.random.default_rng(4)
    weights = rng.integers(0, 1 << 36, (50, 3))
    impact = rng.integers(1, 1_000_000, 400)
    cells = rng.permutation(50 * 20)[:400]
    want = np.zeros((3, 20), object)
    for cell, x in zip(cells, impact):
        want[:, cell % 20] += weights[cell // 20].astype(object) * int(x)
    monkeypatch.setattr(lexical_search, "TILE_TERMS", 8)
    got = lexical_search.tile_scores(lexical_search.weight_layers(weights), cells // 20, cells % 20, impact, 20)
    assert (got == want).all()
    monkeypatch.setattr(lexical_search, "BLOCK_CELLS", 4)
    items = spark.createDataFrame([(i, f"w{i} w{i + 1}") for i in range(5)], "item_id int, text string")
    assert [len(b) for b in lexical_search.query_blocks(items, "item_id", "text")] == [1] * 5
