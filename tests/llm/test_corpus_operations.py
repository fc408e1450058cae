"""Corpus operations against plain Python versions and the vocabularies' own libraries, on small rows with odd cases."""

import os
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from concordat.llm import line_dedup, similar_sets, vector_search
from concordat.llm.chat import Template, format_conversations, read_back
from concordat.llm.contamination import benchmark_windows, contamination_report, is_contaminated, mark_benchmark_passages
from concordat.llm.languages import learn_languages, predict_language
from concordat.llm.line_dedup import drop_repeated_lines
from concordat.llm.main_text import Weights, extract_main_text, main_text, tokens
from concordat.llm.piece_sampling import PieceSampler, decode_pieces, encode_pieces
from concordat.llm.similar_documents import group_similar
from concordat.llm.similar_sets import clusters, part_keys
from concordat.llm.texts import mix
from concordat.llm.token_counts import count_tokens
from concordat.llm.toxicity import NearestExamples, learn_toxicity, score_toxicity
from concordat.llm.vector_search import top_k
from concordat.session import ship_package

LONG = " ".join(f"word{i}" for i in range(60))
ODD = [None, "", " ", "\n\n", "a", "it's  <|endoftext|> here", "漢字 🎉 ▁ ٣½", "x" * 3000, LONG, LONG, LONG + " more", "One. Two\nthree four five six\nthree four five six"]


@pytest.fixture(scope="module")
def docs(spark):
    ship_package(spark)
    return spark.createDataFrame(list(enumerate(ODD)), "doc_id long, text string").withColumn("N_tokens", F.lit("clashes"))


def by_id(df, *columns):
    return {r[0]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


@pytest.mark.parametrize("chunk", [3, 1 << 16])
def test_token_counts_equal_the_library(docs, chunk):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    expected = {i: (len((t or "").encode()), len(library.encode(t or "", add_special_tokens=False).ids)) for i, t in enumerate(ODD)}
    assert by_id(count_tokens(docs, path, chunk_chars=chunk), "n_bytes", "n_tokens") == expected


def test_sampled_pieces_restore_texts_and_repeat(docs):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    encoded = encode_pieces(docs, path)
    assert by_id(decode_pieces(encoded, path), "decoded") == {i: t or "" for i, t in enumerate(ODD)}
    assert by_id(encoded, "pieces") == by_id(encode_pieces(docs.repartition(3), path), "pieces")
    assert by_id(encoded, "pieces")[8] != by_id(encoded, "pieces")[9]  # equal texts, other keys


def test_words_share_the_lattice_of_their_beginning():
    sampler = PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.2)
    alone = PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.2)
    alone.most_shared = 0
    words = [" understand", " understanding", " underst\u2603nd", " understood.\n", " unter\u1e9eche"]
    assert [sampler.lattice(w)[1:] for w in words] == [alone.lattice(w)[1:] for w in words]
    assert " understan" in sampler.lattices and not alone.lattices


def test_draws_follow_the_weights_of_all_segmentations():
    sampler = PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.2)

    def ways(text):
        if not text:
            return {(): 1.0}
        found = {}
        for end in range(1, len(text) + 1):
            if text[:end] in sampler.pieces:
                number, weight = sampler.pieces[text[:end]]
                found |= {(number, *rest): weight * w for rest, w in ways(text[end:]).items()}
        return found

    for text in ("at it", "the rain"):  # of a short and of a longer unit
        every = ways(" " + text.split()[0])
        weights = {a + b: v * w for a, v in every.items() for b, w in ways(" " + text.split()[1]).items()}
        drawn = Counter(tuple(sampler.encode(text, seed)) for seed in range(4000))
        assert set(drawn) <= set(weights)
        assert all(abs(drawn[way] / 4000 - w / sum(weights.values())) < 0.04 for way, w in weights.items())
    # The middle and the end of a long run are cut like its beginning.
    for run in (" " * 6000, "-" * 6000):
        pieces = sampler.encode(run, 1)
        third = len(pieces) // 3
        lengths = [sum(len(sampler.texts[p]) for p in pieces[i : i + third]) / third for i in (0, third, 2 * third)]
        assert max(lengths) < 1.25 * min(lengths) and sampler.decode(pieces) == run


def test_texts_get_the_same_pieces_alone_and_among_others():
    sampler = PieceSampler(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), 0.2)
    texts = [t or "" for t in ODD] + [" ".join(f"{a}{b}\u1e9e\n{b}ing" for b in "abcdefghijklmno") for a in ("under", "over", "\U0001f389", "x" * 30)]
    together = sampler.encode_all(texts * 2, list(range(2 * len(texts))))
    assert not sampler.lattices.keys() & {" underaẞ\naing"}  # many units share no stored lattices
    assert sampler.decode_all(together).to_pylist() == texts * 2
    assert [sampler.encode(t, i) for i, t in enumerate(texts)] == together.to_pylist()[: len(texts)]


def test_similar_documents_equal_brute_force(docs):
    sets = {}
    for i, t in enumerate(ODD):
        w = re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower())
        sets[i] = {tuple(w[k : k + 3]) for k in range(max(1, len(w) - 2))} if w else set()
    first = {i: min([j for j in sets if a and 100 * len(a & sets[j]) >= 90 * len(a | sets[j])] or [i]) for i, a in sets.items()}
    assert by_id(group_similar(docs, 3, 90), "n_shingles", "component_id") == {i: (len(s), first[i]) for i, s in sets.items()}


@pytest.mark.parametrize("tile", [100, 1 << 21])
def test_every_link_of_a_family_of_near_copies_counts(spark, docs, monkeypatch, tile):
    monkeypatch.setattr(similar_sets, "TILE_ELEMENTS", tile)
    # Every text has a last word of its own, or two or six; the first one is there twice.
    texts = [LONG + " a", LONG + " a", LONG + " b", LONG + " c", LONG + " d e", LONG + " f g h i j k", "something else"]
    sets = [{tuple(t.split()[k : k + 3]) for k in range(max(1, len(t.split()) - 2))} for t in texts]
    links = {i: sum(i != j and 100 * len(a & b) >= 95 * len(a | b) for j, b in enumerate(sets)) for i, a in enumerate(sets)}
    assert list(links.values()) == [4, 4, 4, 4, 4, 0, 0]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert by_id(group_similar(rows, 3, 95), "n_links") == links


def test_chance_keys_join_no_cluster(spark, docs):
    # Made up: each set of 64 shares one key with the next set; the last two share five, as similar sets must.
    rows = [(i, 64, [i * 100, (i + 1) * 100, *range(i * 100 + 1, i * 100 + 15)]) for i in range(1, 9)]
    rows += [(9, 64, [901, 902, 903, 904, 905, 906]), (10, 64, [901, 902, 903, 904, 905, 907]), (10, 64, None)]
    keyed = spark.createDataFrame(rows, "node long, size long, keys array<long>")
    found = clusters(keyed, keyed.select("node", "size").distinct(), 80, counted=True)
    assert {(r["node"], r["cluster"]) for r in found.collect()} == {(9, 9), (10, 9)}


def test_unrelated_sets_share_no_part_and_similar_ones_do():
    # Made up: sets of 440 elements, 60 of them among the same 2,000 frequent ones; every other one is compared with a copy that has 23 elements replaced.
    draw = np.random.default_rng(5)
    frequent, others = mix(np.arange(2000)), mix(np.arange(2000, 200_000))
    sets = [np.concatenate([draw.choice(frequent, 60, replace=False), others[i * 380 : (i + 1) * 380]]) for i in range(400)]
    held = Counter(key for s in sets for key in set(part_keys(np.sort(s), 90).tolist()))
    assert max(held.values()) == 1
    for s in sets[::2]:
        near = np.concatenate([s[:-23], others[-23:]])
        assert set(part_keys(np.sort(s), 90).tolist()) & set(part_keys(np.sort(near), 90).tolist())


def test_repeated_lines_go_and_the_first_stays(docs):
    kept = by_id(drop_repeated_lines(docs), "text")
    assert kept[8] == LONG and kept[9] == "" and kept[10] == ""
    assert kept[11] == "One. Two\nthree four five six"
    assert kept[0] is None and [kept[i] for i in range(1, 8)] == ODD[1:8]


def test_lines_that_resemble_earlier_ones_equal_brute_force(spark, docs):
    # Made up: lines with up to twelve of forty words changed, so some resemble others and some just don't.
    random = np.random.default_rng(7)
    base = [f"w{i}" for i in range(40)]
    lines = [" ".join(f"x{random.integers(99)}" if random.random() < i % 5 / 25 else w for w in base[: 20 + i % 3 * 10]) for i in range(120)]
    sets = [{tuple(x.split()[k : k + 5]) for k in range(len(x.split()) - 4)} for x in lines]
    kept = [x for i, (x, a) in enumerate(zip(lines, sets, strict=True)) if not any(100 * len(a & b) >= 80 * len(a | b) for b in sets[:i])]
    rows = spark.createDataFrame([(i, "\n".join(lines[i * 4 : i * 4 + 4])) for i in range(30)], "doc_id long, text string")
    found = drop_repeated_lines(rows).orderBy("doc_id").collect()
    assert 10 < len(kept) < 110 and [x for r in found for x in r["text"].split("\n") if x] == kept


def test_lines_are_compared_without_moving_texts(spark, docs, monkeypatch):
    compared = []
    monkeypatch.setattr(line_dedup, "bounded_broadcast", lambda df, rows=None: df)  # as if there were too many lines for a broadcast
    monkeypatch.setattr(line_dedup, "in_tiles", lambda rows: compared.append(rows) or similar_sets.in_tiles(rows))
    rows = spark.createDataFrame([(1, LONG), (2, LONG + " more"), (3, "another text")], "doc_id long, text string")
    assert by_id(drop_repeated_lines(rows), "text") == {1: LONG, 2: "", 3: "another text"}
    plan = compared[0]._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("Join") < plan.index("MapInArrow")  # only what is made from the texts is joined


def test_short_lines_go_only_if_all_their_words_repeat(spark, docs):
    title = "A Title\n\n" + LONG
    rows = spark.createDataFrame([(1, title), (2, title), (3, "a  TITLE\nA Title more\nTitle A\n\nTitle")], "doc_id long, text string")
    assert by_id(drop_repeated_lines(rows), "text", "n_removed") == {1: (title, 0), 2: ("", 2), 3: ("A Title more\nTitle A\n\nTitle", 1)}


@pytest.mark.parametrize("most", [0, 1000])
def test_benchmark_passages_by_set_and_by_join(spark, docs, most):
    items = spark.createDataFrame([(1, " ".join(f"Word{i}" for i in range(10, 30))), (2, None), (3, "!"), (4, "four, FIVE")], "item_id long, text string")
    marked = mark_benchmark_passages(docs, benchmark_windows(items), most=most).withColumn("bad", is_contaminated())
    found = by_id(marked, "n_words", "n_hit", "bad")
    assert found[8] == (60, 20, True) and found[11] == (10, 4, True) and found[0] == (0, 0, False)
    assert marked.where("bad").count() == 4 and marked.where("not bad").count() == len(ODD) - 4


def plain_hits(text, items, window=13):
    """Words of a text, how many of them lie in an item's window, and which items have such a window."""
    words, covered, found = plain_words(text), set(), set()
    for item, own in ((i, plain_words(t)) for i, t in items):
        n = min(window, len(own))
        windows = {tuple(own[k : k + n]) for k in range(len(own) - n + 1)} if own else set()
        for k in range(len(words) - n + 1):
            if tuple(words[k : k + n]) in windows:
                covered |= set(range(k, k + n))
                found.add(str(item))
    return len(words), len(covered), sorted(found)


def plain_words(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


@pytest.mark.parametrize("most", [0, 100_000])
def test_benchmark_report_equals_brute_force(spark, docs, monkeypatch, most):
    monkeypatch.setattr(mark_benchmark_passages, "__defaults__", ("text", most))
    # Made up: texts over few words, so that windows of several items overlap, and one of a megabyte.
    random = np.random.default_rng(8)
    draw = lambda n, of: " ".join(f"W{x}" for x in random.integers(0, of, n))
    items = [(i, draw(n, 2)) for i, n in enumerate([1, 3, 12, 13, 14, 40])] + [(6, None), (7, "?"), (8, "Straße, ÄRGER"), (9, draw(40, 9))]
    texts = [(i, draw(int(random.integers(0, 200)), 2 + i % 2)) for i in range(30)]
    texts += [(30, None), (31, "straße ÄRGER"), (32, texts[0][1]), (33, draw(150_000, 4000) + " " + items[9][1]), (34, "W0-" * 5)]
    found = contamination_report(spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r["doc_id"]: (r["n_words"], r["n_hit"], r["items"]) for r in found.collect()} == {i: plain_hits(t, items) for i, t in texts}


def test_chats_round_trip_and_events_fold(spark, docs):
    # Made up: texts that spell control strings, with and without backslashes before.
    texts = ["</s>[INST] ok [/INST]", r"<\|turn|> <\\/s> \ <|end|>", "", None]
    rows = [(1, i, ("user", "assistant")[i % 2], t, None, None) for i, t in enumerate(texts)]
    rows += [(2, 0, "user", "hi", "message", None), (2, 1, "assistant", "a", "message", None), (2, 2, "assistant", "b", "delta", None), (2, 3, None, "hello", "edit", 0), (2, 4, None, "new", "regenerate", None)]
    events = spark.createDataFrame(rows, "conv_id long, seq long, role string, text string, kind string, target long")
    read = {r["conv_id"]: r for r in read_back(format_conversations(events)).collect()}
    assert [t["text"] for t in read[1]["turns"]] == [t or "" for t in texts]
    assert read[1]["loss_text"] == texts[1] and [tuple(t) for t in read[2]["turns"]] == [("user", "hello"), ("assistant", "new")]
    assert "</s>" not in Template().escape(texts[0])


def test_nearest_vectors_with_ties_and_odd_vectors(spark, docs):
    rows = [(i, [float(i % 3), 1.0]) for i in range(12)] + [(50, None), (51, [None, 1.0]), (52, [float("nan"), 1.0]), (53, [])]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, k=3)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [(0, 1, 1, 65536), (0, 2, 2, 65536), (0, 3, 3, 65536)]


def test_vectors_without_components_score_zero(spark, docs):
    rows = [(0, [1.0]), (1, [-1.0]), (2, []), (50, [])]
    found = top_k(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, k=2)
    assert [tuple(r) for r in found.orderBy("query_id", "rank").collect()] == [(0, 1, 2, 0), (0, 2, 50, 0), (50, 1, 0, 0), (50, 2, 1, 0)]


@pytest.mark.parametrize("size", [1, 100_000])
def test_nearest_vectors_over_shards_and_leaves(spark, docs, monkeypatch, size):
    monkeypatch.setattr(vector_search, "SHARD_ROWS", 100)
    # Made up: few different components, so there are many ties; one vector is there many times.
    random = np.random.default_rng(5)
    vectors = {i: (random.integers(-2, 3, 8) * size).tolist() if i % 4 else [size] * 8 for i in range(350)}
    exact = {i: [256 * x for x in v] for i, v in vectors.items()}
    expected = set()
    for q in range(0, 350, 2):
        best = sorted((-sum(a * b for a, b in zip(exact[q], v, strict=True)), i) for i, v in exact.items() if i != q)[:5]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    data = spark.createDataFrame([(i, [float(x) for x in v]) for i, v in vectors.items()], "vec_id long, embedding array<float>")
    assert {tuple(r) for r in top_k(data, F.col("vec_id") % 2 == 0).collect()} == expected
    assert top_k(data.limit(0), F.col("vec_id") % 2 == 0).isEmpty()


def test_tree_of_several_leaves_finds_what_a_scan_finds():
    random = np.random.default_rng(6)
    vectors = np.floor(random.normal(size=(3000, 4)) * 5)
    rows, scores = vector_search.KdTree(vectors).search(vectors[:200], 7, np.full(200, -np.inf), np.arange(200))
    every = vectors[:200] @ vectors.T
    every[np.arange(200), np.arange(200)] = -np.inf
    best = np.argsort(-every, axis=1, kind="stable")[:, :7]
    assert (rows == best).all() and (scores == np.take_along_axis(every, best, axis=1)).all()


def test_page_text_without_furniture(spark, docs):
    page = "<html><head><title>t</title></head><body><nav><li>menu</li></nav><article><h1>Big &amp; bold</h1><p>Some<b>thing</b>\n new<div class='comments'>first!</div><p>End</article><footer>(c)</footer>"
    pages = spark.createDataFrame([(1, page), (2, None), (3, ""), (4, "<p")], "page_id long, html string")
    texts = by_id(extract_main_text(pages), "text")
    assert texts[1] == "Big & bold Something new End" and texts[2] == texts[3] == ""


def test_blocks_nested_deeper_than_any_page_of_people(spark):
    # Made up: a page of 50,000 blocks inside each other, closed in order, with a word in each.
    depth = 50_000
    page = "<body>" + "<p>in" + "".join(f"<{t}>a" for t in ("div", "section") * (depth // 2)) + "".join(f"</{t}>b" for t in ("section", "div") * (depth // 2)) + "</p></body>c"
    around = [t.tag for t in tokens(page) if t.text]
    assert around[:4] == ["p", "div", "section", "div"] and around[depth + 1 : depth + 3] == ["div", "section"] and around[-2:] == ["body", "body"]
    assert main_text(page, Weights({}, {})).count("a") == depth


def test_copies_of_one_text_teach_its_language(spark, docs):
    # Made up: a language of which there is one text, forty thousand times, among many texts of another.
    many = spark.range(40_000).select(F.lit("un renard brun saute").alias("text"), F.lit("fr").alias("lang"))
    others = spark.range(3000).select(F.format_string("the quick fox number%d", "id").alias("text"), F.lit("en").alias("lang"))
    new = spark.createDataFrame([("renard saute",), ("quick number",)], "text string")
    found = predict_language(new, learn_languages(many.union(others), per_language=50))
    assert by_id(found, "lang_pred") == {"renard saute": "fr", "quick number": "en"}


def test_nearest_examples_equal_a_scan():
    # Made up: examples over random terms, most of them rare; the last text has no known term.
    random = np.random.default_rng(3)
    terms = np.arange(400, dtype=np.uint64)
    counts = random.poisson(0.03, (500, 400)).astype(np.float32)
    idf = random.random(400) + 0.5
    index = NearestExamples(terms, idf, counts, np.arange(500) % 2, np.arange(500), 0.1)
    weights = np.column_stack([np.log1p(counts) * idf, np.full(500, index.common)])[index.ids]
    weights /= np.linalg.norm(weights, axis=1)[:, None]
    for size in (1, 5, 60):
        own = np.append(np.sort(random.choice(400, size, replace=False)), 400)
        query = random.random(size + 1).astype(np.float32)
        _, cosines = index.nearest(own, query, 15)
        assert np.allclose(cosines, np.sort(weights[:, own] @ query)[::-1][:15], atol=1e-5)


def test_more_languages_than_bits_in_a_slot(spark, docs):
    # Made up: 130 languages of one word each.
    words = {f"l{i}": f"{chr(97 + i % 26) * 3}{chr(97 + i // 26) * 3}" for i in range(130)}
    data = spark.createDataFrame([(w, lang) for lang, w in words.items()], "text string, lang string")
    found = predict_language(data, learn_languages(data)).select("lang", "lang_pred")
    assert by_id(found, "lang_pred") == {lang: lang for lang in words}


def test_languages_and_toxicity_learned_from_small_rows(spark, docs):
    # Made up: two toy languages and one insult.
    rows = [(i, f"the other weather number{i} gathers", "en", 0) for i in range(40)] + [(100 + i, f"eine kleine nummer{i} scheint heute", "de", 0) for i in range(40)]
    rows += [(200 + i, f"the blockhead number{i} gathers", "en", 1) for i in range(40)]
    data = spark.createDataFrame(rows, "doc_id long, text string, lang string, toxic int")
    new = spark.createDataFrame([(1, "the weather"), (2, "kleine nummer"), (3, None), (4, "12"), (5, "you blockhead")], "doc_id long, text string")
    assert by_id(predict_language(new, learn_languages(data)), "lang_pred") == {1: "en", 2: "de", 3: "und", 4: "und", 5: "en"}
    scores = by_id(score_toxicity(new, learn_toxicity(data.drop("toxic"), data)), "score")
    assert scores[5] > 0.7 and max(scores[i] for i in range(1, 5)) < 0.3
    assert learn_languages(data.limit(0)) is None and learn_toxicity(data, data.limit(0)) is None
