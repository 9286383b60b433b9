"""Corpus operators against plain versions and round trips. All texts, pages and labels here are made up."""

import os
import random
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from tessera.llm import html_text, languages, mixing, quantised, segmentations, simhash, spot_signatures, token_counts, token_store, toxicity

FORM = "doc_id bigint, text string, lang string, source string, n_chars bigint, id string"
BYTE_BPE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k")
WORDS = "river stone lamp winter garden paper window cloud iron bread music salt the of and".split()


def some_text(seed, n=60):
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + pick.choice(["", "", ".", ","]) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    texts = [None, "", " \n\t ", "a", "été 漢字 <|endoftext|>  two  spaces\n\n", some_text(1, 5000)]
    texts += [some_text(2)] * 3 + [some_text(2).upper()] + [some_text(i) for i in range(3, 20)]
    rows = [(i, t, "en", ["a", "b", None][i % 3], None, "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[7], (None, "no id", None, None, None, None)], FORM)


OPERATORS = {
    "simhash": simhash.near_duplicates,
    "counts": lambda d: token_counts.edited_counts(d, BYTE_BPE + ".tiktoken", lambda t: []),
    "shards": lambda d: token_store.token_index(d, BYTE_BPE + ".json"),
    "signatures": spot_signatures.edited_fingerprints,
    "segmentations": lambda d: segmentations.sample_segmentations(d, segmentations.model_file(), k=1),
    "mix": mixing.mix,
    "mixed documents": mixing.mixed_documents,
    "languages": lambda d: languages.predict_languages(d, languages.fit_languages(d)),
    "toxicity": lambda d: toxicity.score_documents(d, toxicity.fit_sentences(d, d.selectExpr("doc_id", "0 toxic"))),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_odd_rows_each_get_a_row_and_empty_tables_none(docs, name):
    assert OPERATORS[name](docs).count() == docs.count()
    assert OPERATORS[name](docs.where("false")).count() == 0


def test_simhash_links_equal_brute_force(spark):
    pick = np.random.default_rng(5)
    base = pick.integers(0, 1 << 63, 300, np.uint64)
    near = base ^ (np.uint64(1) << pick.integers(0, 64, 300, np.uint64)) ^ (np.uint64(1) << pick.integers(0, 64, 300, np.uint64))
    prints = np.unique(np.concatenate([base, near, near ^ np.uint64(5)]))
    a, b = np.nonzero(np.triu(np.bitwise_count(prints[:, None] ^ prints[None]) <= 2, 1))
    tree = simhash.GrayTree(ordered := prints[np.argsort(simhash.gray_rank(prints))])
    found = {(int(prints[q]), int(ordered[p])) for qs, ps in tree.search(prints, 2) for q, p in zip(qs, ps) if prints[q] < ordered[p]}
    assert found == {(int(prints[i]), int(prints[j])) for i, j in zip(a, b)}
    got = simhash.linked_prints(spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "p bigint"))
    root = {int(p): int(p) for p in prints.view(np.int64)}

    def top(x):
        while root[x] != x:
            x = root[x]
        return x

    for i, j in zip(a, b):
        root[top(int(prints.view(np.int64)[i]))] = top(int(prints.view(np.int64)[j]))
    groups = len({top(x) for x in root})
    for link in got.collect():
        assert top(link.a) == top(link.b)
    linked = simhash.components(got)
    assert len(prints) - linked.count() == groups


def test_copies_share_a_component(docs):
    rows = {r.doc_id: r for r in simhash.near_duplicates(docs).collect()}
    assert {rows[i].component_id for i in (6, 7, 8, 9)} == {6}
    assert rows[0].fingerprint == rows[2].fingerprint == "0" * 16


def test_shards_hold_the_tokenizers_ids(docs):
    whole = Tokenizer.from_file(BYTE_BPE + ".json")
    rows = docs.where("doc_id IS NOT NULL").distinct()
    start, found = 0, {r.doc_id: r for r in token_store.token_index(rows, BYTE_BPE + ".json").collect()}
    for row in rows.orderBy("doc_id").collect():
        ids = np.array([*whole.encode(row.text or "", add_special_tokens=False).ids, 2], "<u4")
        got = found[row.doc_id]
        assert (got.start, got.n_tokens, got.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_wavelet_matrix_answers_like_the_sequence():
    ids = np.random.default_rng(0).integers(0, 50, 3000)
    matrix = token_store.WaveletMatrix.build(ids, 16)
    assert (matrix.tokens() == ids).all() and matrix.token(1234) == ids[1234]
    assert matrix.rank(7, 2000) == (ids[:2000] == 7).sum()
    assert [matrix.select(7, n) for n in range(5)] == np.flatnonzero(ids == 7)[:5].tolist()
    assert matrix.select(7, 3000) == matrix.select(60, 0) == -1


def test_edited_counts_equal_counts_of_edited_texts(monkeypatch):
    monkeypatch.setattr(token_counts, "PART_CHARS", 6)
    encode, pick = token_counts.encoding(BYTE_BPE + ".tiktoken").encode_ordinary, random.Random(3)
    count = lambda t: len(encode(t))
    for _ in range(2000):
        text = "".join(pick.choices([*"ab cd  e.1é'-\n\t\u3000\x1c\x85漢字。，", "the ", " x", "'s", "12"], k=pick.randint(0, 60)))
        tree = token_counts.TokenTree(text, count)
        for _ in range(4):
            places = sorted(pick.randint(0, len(text)) for _ in range(2 * pick.randint(0, 3)))
            edits = [(a, b, "".join(pick.choices("a b.'s1\n", k=pick.randint(0, 5)))) for a, b in zip(places[::2], places[1::2])]
            tree.edit(edits)
            for a, b, new in reversed(edits):
                text = text[:a] + new + text[b:]
            assert tree.total == count(text)
            saved = token_counts.TokenTree(text, count, tree.leaves())
            assert saved.total == tree.total and (saved.encoded == 0 or not text)


def test_logs_are_encoded_again_only_once():
    """A made-up log, with an address on every line."""
    text = "".join(f"user{i}@example.org,10.0.{i % 200}.7;status={i}\n" for i in range(5000))
    tree = token_counts.TokenTree(text, len)
    edits = token_counts.find_edits(text, token_counts.PERSONAL)
    tree.edit(edits)
    assert len(edits) == 10000 and tree.encoded < 2 * len(text)


def test_saved_leaves_spare_the_encoding(docs):
    ranks, edits = BYTE_BPE + ".tiktoken", lambda text: [(0, 1, "new")] if text else []
    saved = token_counts.add_leaves(docs, ranks)
    assert saved.columns == [*docs.columns, "token_leaves"] and token_counts.add_leaves(docs.where("false"), ranks).count() == 0
    first, later = (token_counts.edited_counts(d, ranks, edits, leaves_col=c) for d, c in [(docs, None), (saved, "token_leaves")])
    assert sorted(map(str, first.collect())) == sorted(map(str, later.collect()))


def test_segmentations_are_distinct_likely_and_decode_to_the_text(docs):
    made = segmentations.decode(segmentations.sample_segmentations(docs, segmentations.model_file(), k=3), segmentations.model_file(), name="back")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    rows = made.collect()
    assert all(r.back == texts[r.doc_id] for r in rows)
    assert len({(r.doc_id, tuple(r.ids)) for r in rows if r.doc_id != 7}) == sum(r.doc_id != 7 for r in rows)
    lattices = segmentations.lattices_of(segmentations.model_file())
    words = lattices.load(segmentations.WORD.findall("▁the▁ab"))
    (paths,) = segmentations.sample_paths(lattices, [words], [1], 1000)
    assert len({tuple(c.tolist()) for c, _, _ in paths}) == len(paths)
    assert abs(sum(np.exp(p) for _, p, _ in paths) - 1) < 1e-4


def test_segmentations_are_sampled_as_often_as_drawing_without_replacement_would():
    lattices = segmentations.lattices_of(segmentations.model_file())
    words, n = lattices.load(["▁the", "▁ab"]), 20_000
    (every,) = segmentations.sample_paths(lattices, [words], [1], 1000)
    chance = {tuple(c.tolist()): np.exp(p) for c, p, _ in every}
    first, second = Counter(), Counter()
    for (a, _, _), (b, _, _) in segmentations.sample_paths(lattices, [words] * n, list(range(n)), 2):
        first[tuple(a.tolist())] += 1
        second[tuple(b.tolist())] += 1
    for path, p in chance.items():
        later = sum(q * p / (1 - q) for other, q in chance.items() if other != path)
        assert abs(first[path] / n - p) < 0.02
        assert abs(second[path] / n - later) < 0.02


def test_long_words_are_only_cut_where_no_piece_reaches_across():
    lattices, pick = segmentations.lattices_of(segmentations.model_file()), random.Random(5)
    pieces = {lattices.model.id_to_piece(i) for i in range(lattices.model.get_piece_size())}
    for letters in ("的一是不了人我在有他这中大来上国", "the of and ing tion".replace(" ", ""), "a-", "xqzvkjw"):
        word = "".join(pick.choices(letters, k=700))
        parts, at = lattices.parts(word), 0
        assert "".join(parts) == word and min(map(len, parts[:-1]), default=64) >= 64
        for part in parts[:-1]:
            at += len(part)
            assert not any(word[a:b] in pieces for a in range(max(0, at - 48), at) for b in range(at + 1, at + 48))
    assert len(lattices.parts("的一是" * 200)) > 5
    word = "".join(pick.choices("etaoinshr", k=3000))  # its ways to be written are likelier or less so than doubles can hold
    states = lattices.load([word])
    ((choices, log_prob, _),) = segmentations.sample_paths(lattices, [states], [1], 1)[0]
    assert -1e5 < log_prob < -100 and lattices.model.decode(segmentations.piece_ids(lattices, choices).tolist()) == word


def test_toxic_sentences_are_found_from_document_labels():
    texts = [some_text(i, 40) + ". " + ("you grotbag lamp. " if i % 4 == 0 else "") + some_text(i + 1000, 20) for i in range(400)]
    model = toxicity.SentenceModel.fit(texts[:300], np.arange(300) % 4 == 0)
    scores = [model.score(t) for t in texts[300:]]
    assert all((s[0] >= 0.7) == (i % 4 == 0) for i, s in enumerate(scores, 300))
    assert all("grotbag" in s[1] for i, s in enumerate(scores, 300) if i % 4 == 0)


def test_mix_reaches_its_targets(docs):
    sources = {}
    for r in mixing.mix(docs).collect():
        assert 0 <= r.taken <= 2 * r.size
        total = sources.setdefault(r.source, [r.target, 0])
        total[1] += r.taken
    assert all(abs(target - taken) <= 0.5 for target, taken in sources.values())


def test_mixed_documents_are_counted_in_training_order(docs):
    planned = {(r.doc_id, r.size, r.taken, r.position) for r in mixing.mix(docs).collect()}
    rows = mixing.mixed_documents(docs).collect()
    assert {(r.doc_id, r.size, r.taken, r.position) for r in rows} == planned
    used = sorted((r for r in rows if r.taken), key=lambda r: r.words_before)
    assert [r.position for r in used] == sorted(r.position for r in used)
    assert used[0].words_before == 0 and len({r.words_before for r in used}) == len(used)
    assert all(r.words_before is None for r in rows if not r.taken)


def test_pages_lose_furniture_and_what_their_site_repeats(spark):
    page = "<nav>menu</nav><div class=x>Our site</div><p>Text &amp; more<p>of page {}</p><script>'</p>'</script><div id=comments>hi</div>"
    rows = [(i, "http://h.example/", page.format(i)) for i in range(6)] + [(9, None, None), (10, "http://o.example/", "<p>only")]
    found = {r.page_id: r for r in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert found[3].text == "of page 3" and found[9].text == "" and found[10].text == "only"


def test_text_after_very_deep_elements_is_kept():
    deep = "<div>" * 3000 + "deep<nav>menu</nav>" + "</div>" * 3000
    assert html_text.page_text(f"<article><div>{deep}</div><p>rest</article><p>outside") == "deep\n\nrest"
    fonts = "<font>" * 3000 + "<div>a</div>" * 3000
    assert html_text.page_text(f"<article><div>{fonts}</div><p>rest</article>").endswith("a\n\nrest")


def test_an_article_at_several_addresses_keeps_its_text(spark):
    # Made up for this test: two texts that differ between addresses only in their adverts.
    text = "".join(f"<p>{some_text(i, 30)}</p>" for i in range(6))
    pages = [f"<div class=ad>{i}</div><{tag}><div>{text}</div><div>Buy {i}</div></{tag}>" for i in range(5) for tag in ("article", "section")]
    rows = [(i, f"http://{'ab'[i % 2]}.example/{i}", page) for i, page in enumerate(pages)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert len(found) == 10 and all(r.text.count("\n\n") == 6 for r in found)


def test_menus_of_a_small_part_of_a_site_go_and_shared_items_stay(spark):
    # Made up for this test: 4 of 60 pages have a menu, and 4 share an entry of a list.
    extra = {i: "<ul><li>Boats<li>Trains</ul>" for i in range(4)} | {i: f"<ul><li>2 eggs<li>{i} g flour</ul>" for i in range(4, 8)}
    rows = [(i, "http://h.example/", f"{extra.get(i, '')}<p>{some_text(i, 40)}") for i in range(60)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert not any("Boats" in text for text in found.values()) and all(found[i].startswith(f"2 eggs\n\n{i} g flour") for i in range(4, 8))
    assert all(some_text(i, 40) in found[i] for i in range(60))


def test_articles_that_a_site_adds_to_its_pages_are_not_their_main_part(spark):
    # Made up for this test: every page ends with the same two teasers.
    teasers = "<section><article>Read about boats</article><article>Read about trains</article></section>"
    rows = [(i, "http://h.example/", f"<div><article><p>{some_text(i)}</article></div>{teasers}") for i in range(6)]
    found = html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()
    assert all(r.text == some_text(r.page_id).strip() for r in found)


def test_long_texts_of_unlearned_languages_are_rejected_and_short_known_ones_kept():
    # Made up for this test: random words from the letters of other scripts.
    pick = random.Random(3)
    model = languages.LanguageModel([some_text(i, 20 + i) for i in range(400)], ["en"] * 400)
    for first, last in (("а", "я"), ("一", "龥"), ("α", "ω")):
        words = ["".join(chr(pick.randint(ord(first), ord(last))) for _ in range(5)) for _ in range(3000)]
        assert not any(model.predict(" ".join(words[:n]))[2] for n in (30, 300, 3000))
    assert all(model.predict(some_text(i, n))[2] for i in range(500, 600) for n in (3, 10, 300))


def test_what_few_pages_quote_stays_and_menus_of_a_section_go(spark):
    # Made up for this test: 3 of 300 pages quote the same words, and 4 have the menu of their section.
    quote = "<blockquote>All that glisters is not gold; often have you heard that told.</blockquote>"
    extra = {i: quote for i in range(3)} | {i: "<ul><li>Boats<li>Trains</ul>" for i in range(3, 7)}
    rows = [(i, "http://h.example/", f"<div>Our site</div>{extra.get(i, '')}<p>{some_text(i, 40)}") for i in range(300)]
    found = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id bigint, url string, html string")).collect()}
    assert all("glisters" in found[i] for i in range(3)) and not any("Boats" in t or "Our site" in t for t in found.values())


def test_texts_without_letters_have_no_language():
    model = languages.LanguageModel([some_text(i, 60) for i in range(50)], ["en"] * 50)
    assert {model.predict(t)[0] for t in (None, "", "½ ² ① 12 _")} == {"und"} and model.predict(some_text(99))[0] == "en"


@pytest.mark.parametrize("directions, exact", [(3, False), (6, False), (64, False), (64, True)])
def test_links_are_found_however_few_directions_vectors_vary_in(spark, directions, exact):
    pick = np.random.default_rng(directions)
    rows = pick.normal(size=(1500, directions)) @ pick.normal(size=(directions, 64))
    rows = np.concatenate([rows, rows[:300] * (1 + 0.2 * pick.normal(size=(300, 64)))]).astype(np.float32)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate(rows)], "vec_id bigint, embedding array<float>")
    found = quantised.near_duplicates(table, exact=exact).toPandas().set_index("vec_id").sort_index()
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    linked = unit @ unit.T >= 0.9
    group = np.arange(len(rows))
    while (lower := np.array([group[near].min() for near in linked])).tolist() != group.tolist():
        group = lower
    assert found.n_links.tolist() == (linked.sum(1) - 1).tolist() and found.component_id.tolist() == group.tolist()


def test_vectors_are_linked_as_by_brute_force(spark):
    pick = np.random.default_rng(2)
    rows = pick.normal(size=(200, 16))
    rows = np.concatenate([rows, rows[:80] + 0.1 * pick.normal(size=(80, 16)), rows[:5]]).astype(np.float32)
    odd = [None, [], [0.0] * 16, [float("nan")] * 16, [None] * 16, [1.0, 2.0]]
    table = [(i, r.tolist()) for i, r in enumerate(rows)] + [(1000 + i, v) for i, v in enumerate(odd)]
    found = {r.vec_id: r for r in quantised.near_duplicates(spark.createDataFrame(table, "vec_id bigint, embedding array<float>")).collect()}
    unit = rows.astype(float) / np.linalg.norm(rows.astype(float), axis=1)[:, None]
    links = (unit @ unit.T >= 0.9).sum(1) - 1
    assert [found[i].n_links for i in range(len(rows))] == links.tolist()
    assert all(found[1000 + i].n_links == 0 and found[1000 + i].kept for i in range(len(odd)))


def test_table_lookups_equal_distances_to_coded_vectors():
    pick = np.random.default_rng(8)
    rows = quantised.unit_rows(pa.array(pick.normal(size=(600, 20)).tolist()))
    coder = quantised.Quantiser(rows, 3)
    held = rows[quantised.nearest_of(rows, coder.centres) == 1]
    codes, _ = coder.encode(held, 1)
    coded = coder.centres[1] + np.concatenate([book[code] for book, code in zip(coder.books, codes)], axis=1)
    found = coder.lookup(rows, 1, codes)
    assert found.shape == (len(held), len(rows)) and found.dtype == np.float32
    assert np.abs(found - quantised.distances(coded, rows)).max() < 5e-6


def test_vectors_of_one_direction_are_linked_at_the_highest_cosine(spark):
    rows = np.random.default_rng(9).normal(size=(300, 16)).astype(np.float32)
    table = spark.createDataFrame([(i, r.tolist()) for i, r in enumerate([*rows, *(4 * rows)])], "vec_id bigint, embedding array<float>")
    found = quantised.near_duplicates(table, cosine=1 - 1e-12).collect()
    assert {r.vec_id: (r.n_links, r.component_id) for r in found} == {i: (1, i % 300) for i in range(600)}
