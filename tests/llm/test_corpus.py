"""The corpus operators against plain-Python definitions, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from pitchlens.llm import (decontaminate, exact_copies, mixture, ngram_join, ngram_model, page_text, quality, shards,
                           token_lengths, url_filter)

SCHEMA = "doc_id long, text string, source string, size long, shard string, row string"


def invented(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abdeiklmnorstu", k=draw.randint(2, 7))) for _ in range(words))


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Invented documents with nulls, ties, repeats, odd white space, a long text and columns with clashing names."""
    base = invented(1, 80)
    near = base.split()
    near[70] = "changed"
    texts = [base, " ".join(near), base.replace(" ", "\n ", 3), invented(2, 60), "one two three", "One  two\tthree", "", None,
             None, " \n", "a " * 300, invented(3, 20_000), base.upper(), invented(4, 5), "é è \x1c x", base]
    made = [(i, t, f"s{i % 3}" if i % 5 else None, 7, "x", "y") for i, t in enumerate(texts)]
    return made + [made[0], (3, invented(5, 30), "s1", 7, "x", "y"), (None, base, "s0", 7, "x", "y"), (None, None, None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def test_mixture_meets_every_budget(docs, rows):
    got = mixture.mix(docs).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, source, *_ in rows:
        sizes[source] += len(words(text))
    order = sorted(sizes, key=lambda s: (s is None, s))
    weight = {s: (5, 2, 1)[k % 3] for k, s in enumerate(order)}
    target, free, left = {}, set(order), 1.5 * sum(sizes.values())
    while True:  # share by weight, cap, and share the excess again
        level = left / sum(weight[s] for s in free)
        over = {s for s in free if weight[s] * level > 2 * sizes[s]}
        if not over:
            break
        for s in over:
            target[s] = 2 * sizes[s]
            left -= target[s]
        free -= over
    target |= {s: weight[s] * level for s in free}
    taken = Counter()
    for r in got:
        taken[r.source] += r.taken
        assert r.source_size == sizes[r.source] and math.isclose(r.target, target[r.source])
        assert 0 <= r.taken <= 2 * r.size
    assert all(abs(taken[s] - target[s]) <= 0.5 for s in order)


def test_exact_copies(docs, rows):
    got = exact_copies.exact_copies(docs).collect()
    groups: dict[str, list] = {}
    for doc_id, text, *_ in rows:
        plain = " ".join((text or "").translate({c: " " for c in range(9, 14)}).split(" ")) if text else ""
        while "  " in plain:
            plain = plain.replace("  ", " ")
        groups.setdefault(hashlib.sha256(plain.encode()).hexdigest(), []).append(doc_id)
    assert Counter(r.text_sha256 for r in got) == {k: len(v) for k, v in groups.items()}
    for r in got:
        ids = [i for i in groups[r.text_sha256] if i is not None]
        assert (r.keep_id, r.group_size) == (min(ids), len(groups[r.text_sha256]))
    assert Counter(r.text_sha256 for r in got if r.kept) == {k: 1 for k in groups}
    assert all(r.doc_id == r.keep_id for r in got if r.kept)


def test_a_new_shard_takes_documents_only_into_itself(spark, docs, rows):
    tree = shards.even_tree(8)
    many = spark.range(20_000).select(shards.shard_of(F.col("id"), tree).alias("a"),
                                      shards.shard_of(F.col("id"), shards.grow(tree, 8)).alias("b")).collect()
    assert all(r.a == r.b or r.b == 8 for r in many)
    assert all(abs(n - 20_000 / 9) < 300 for n in Counter(r.b for r in many).values())
    placed = shards.assign_shards(docs, tree).collect()
    for shard, n in Counter(r.shard for r in placed).items():
        assert sorted(r.slot for r in placed if r.shard == shard) == list(range(n))
    assert len(placed) == len(rows)


def test_similar_documents_equal_all_pairs(docs, rows):
    sets = []
    for _, text, *_ in rows:
        w = words(text)
        sets.append({tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set())
    component = list(range(len(rows)))
    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                old, new = component[a], component[b]
                component = [new if c == old else c for c in component]
    def smallest(k):
        return min((rows[j][0] for j in range(len(rows)) if component[j] == component[k] and rows[j][0] is not None), default=None)
    want = Counter((rows[k][0], len(sets[k]), smallest(k)) for k in range(len(rows)))
    assert Counter(map(tuple, ngram_join.link_similar(docs).collect())) == want
    assert ngram_join.keep_one_of_similar(docs).count() == len(set(component))


def test_leaks_are_found_also_when_edited(spark):
    items = [(k, invented(100 + k, 40)) for k in range(5)] + [(9, None), (10, ""), (11, "too short")]
    edited = items[1][1].split()
    edited[7], edited[19], edited[33] = "x", "y", "z"
    del edited[25]
    texts = [(1, invented(7, 300) + " " + items[0][1].upper() + " " + invented(8, 50)), (2, " ".join(edited)),
             (3, invented(9, 3000)), (4, None), (5, ""), (None, items[2][1])]
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(1, 0), (2, 1), (None, 2)}
    by = {r.doc_id: r for r in found}
    assert (by[1].score, by[1].first_word, by[1].last_word) == (1.0, 300, 339)
    assert 0.7 < by[2].score < 0.95


@pytest.mark.parametrize("verbatim", [False, True])
def test_leaks_are_found_with_many_edits(spark, verbatim):
    item = invented(300, 40)
    texts = [(9, item)] if verbatim else []
    for edits in range(5, 9):
        copy = item.split()
        for k in range(edits):
            copy[(k + 1) * 40 // (edits + 1)] = "changed"
        texts.append((edits, f"{invented(edits, 90)} {' '.join(copy)} {invented(20 + edits, 90)}"))
    texts.append((1, f"{invented(30, 90)} {' '.join(item.split()[:6])} {invented(31, 90)}"))
    found = decontaminate.find_leaks(spark.createDataFrame(texts, "doc_id long, text string"),
                                     spark.createDataFrame([(0, item)], "item_id long, text string")).collect()
    assert {r.doc_id: r.score for r in found} == {**{k: 1 - 2 * k / 40 for k in range(5, 9)}, **({9: 1.0} if verbatim else {})}


def alignment_score(item: list[str], text: list[str]) -> float:
    """Smith-Waterman over whole texts, cell by cell."""
    above, best = [0] * (len(text) + 1), 0
    for word in item:
        row = [0]
        for k, other in enumerate(text):
            row.append(max(0, above[k] + (1 if word == other else -1), above[k + 1] - 1, row[k] - 1))
        above, best = row, max(best, *row)
    return best / len(item)


def test_leaks_equal_a_full_alignment(spark):
    """Copies with random edits; all items begin alike, and one text repeats that beginning."""
    draw = random.Random(5)
    items = [f"which of the following is {invented(400 + k, 9 + 4 * k)}".split() for k in range(8)] + [["alpha", "beta"], ["gamma"]]
    texts = [("which of the following is " + invented(500, 12) + " ") * 30, "alpha x beta", "x alpha beta", "gamma ray"]
    for k in range(240):
        copy = []
        share = draw.choice([0.05, 0.1, 0.15, 0.2, 0.25])
        for word in items[k % 8]:
            edit = draw.random() < share
            copy += draw.choice([[], ["changed"], ["changed"], [word, "added"]]) if edit else [word]
        texts.append(f"{invented(600 + k, 30)} {' '.join(copy)} {invented(900 + k, 30)}")
    wanted = {(d, i): score for d, text in enumerate(texts) for i, item in enumerate(items)
              if (score := alignment_score(item, text.split())) >= 0.5}
    found = {(r.doc_id, r.item_id): r.score for r in decontaminate.find_leaks(
        spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
        spark.createDataFrame([(i, " ".join(w)) for i, w in enumerate(items)], "item_id long, text string")).collect()}
    assert {pair for pair in found if pair[1] >= 8} == {(2, 8), (3, 9)}
    missed = [pair for pair in wanted if pair not in found and pair[1] < 8]
    assert len(missed) <= 0.01 * len(wanted) and len(wanted) > 150
    assert all(math.isclose(score, wanted[pair]) for pair, score in found.items())


def test_leaking_rows_are_dropped_whatever_their_ids(spark):
    item, clean = invented(300, 40), invented(301, 40)
    docs = spark.createDataFrame([(None, item), (None, clean), (1, item), (1, clean)], "doc_id long, text string")
    left = decontaminate.without_leaks(docs, spark.createDataFrame([(0, item)], "item_id long, text string")).collect()
    assert Counter(map(tuple, left)) == {(None, clean): 1, (1, clean): 1}


def test_page_text_without_any_marks(spark):
    """Pages of plain div elements, whose menus and adverts differ from page to page; only the host's layout tells."""
    def page(k: int, article: str) -> str:
        return (f"<body><div><ul><li>{invented(k, 1)}<li>{invented(50 + k, 1)}</ul></div><div>{invented(100 + k, 9)}</div>"
                f"<div><h1>Head {k}</h1>{article}<p>Read on tomorrow</div><div>&copy; {invented(150 + k, 5)}</div>")
    texts = {k: [invented(200 + 9 * k + n, 20) for n in range(k % 4)] for k in range(12)}
    pages = [(k, "http://a.example/x", page(k, "".join(f"<p>{t}</p>" for t in texts[k]))) for k in texts]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {k: "\n".join([f"Head {k}", *texts[k]]) for k in texts}


def test_page_text_of_very_deep_pages():
    for tag in ("div", "div class=ad", "form"):
        page = page_text.parse_page(f"<{tag}>" * 20_000 + "<p>at the bottom")
        assert page_text.main_text(page) == "at the bottom" and len(page["nodes"]) == 20_002


def test_context_limits(docs, rows):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        encode = token_lengths.encoder(file.read()).encode_ordinary
    lengths = [len(encode(text or "")) for _, text, *_ in rows]
    got = token_lengths.context_limits(token_lengths.length_histogram(docs)).collect()
    assert {r.length: r.documents for r in got} == Counter(lengths)
    for r in got:
        assert r.truncated_tokens == sum(min(n, r.length) for n in lengths)
        assert r.longer_documents == sum(n > r.length for n in lengths)
        assert math.isclose(r.fitting_share, sum(n <= r.length for n in lengths) / len(lengths))


def test_page_text_without_its_surroundings(spark):
    def page(body: str) -> str:
        return ("<html><head><title>T</title><script>var a='</p>'</script></head><body><nav><ul><li>Home</ul></nav>"
                f"<div class='cookie-notice'>We bake</div><article><h1>Head</h1>{body}<p>Read on tomorrow</p>"
                "<div id=comments><p>First!</p></div></article><aside>More</aside><footer>&copy; us</footer></body></html>")
    pages = [(k, "http://a.example/x", page(f"<p><b>Text&nbsp;{k} &amp;\n more<br>here<script>no()</script> too<p>Last {k}")) for k in range(6)]
    pages += [(10, None, None), (11, "x", ""), (12, "http://b.example", "plain &lt;text"), (13, "http://b.example", "<p>open <i>end")]
    got = {r.page_id: r.text for r in page_text.extract_text(
        spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {**{k: f"Text {k} & more here too\nLast {k}" for k in range(6)}, 10: "", 11: "", 12: "plain <text", 13: "open end"}


@pytest.mark.parametrize("page, text", [
    ("<div class='content-sidebar-wrap'><main><article><p>Body</p></article><div class=comments><article>First!</article></div>"
     "</main><div class=sidebar>More</div></div>", "Body"),
    ("<div>Hi</div><div class='no-sidebar'><article><p>Body</p><div class=share>Share</div></article></div>", "Body"),
    ("<main><p>Hi</p><div class='no-sidebar'><article>Long body</article></div></main>", "Hi\nLong body"),
    ("<form id=page><div class=menu>Home</div><p>Body</p><p>and end</p></form>", "Body\nand end"),
    ("<form><article>Body</article></form>", "Body"),
    ("<p>Body of the page</p><form>Your name</form><div class=comments><article>First!</article></div>", "Body of the page"),
    ("<article>Body</article><div class=related><article>A longer teaser</article></div>", "Body")])
def test_layout_wrappers_keep_the_article(page, text):
    assert page_text.main_text(page_text.parse_page(f"<html><body>{page}</body></html>")) == text


def test_language_scores(docs, rows):
    trains = F.coalesce(F.col("doc_id") % 4 != 1, F.lit(True))
    got = ngram_model.score_language(docs, trains, common_words=20).collect()
    end = [b" "]
    counts = Counter(w for i, text, *_ in rows if i is None or i % 4 != 1 for w in words(text) + end)
    total = sum(counts.values())
    want = Counter()
    for doc_id, text, *_ in rows:
        tokens = words(text) + end
        base = sum(math.log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in tokens)
        want[doc_id, len(tokens), sum(counts[w] > 0 for w in tokens), total, round(base, 4)] += 1
    assert Counter((r.doc_id, r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 4)) for r in got) == want
    assert all(r.score < 0 for r in got)


def test_language_scores_do_not_depend_on_the_size_of_filter_blocks(spark):
    text = invented(40, 60_000)
    docs = spark.createDataFrame([(0, text), (1, text), (2, text[:5000])], "doc_id long, text string")
    whole, cut = ({r.doc_id: r.score for r in ngram_model.score_language(docs, F.col("doc_id") < 2, 0.1, size).collect()}
                  for size in (256 << 20, 1 << 17))
    assert cut == whole


def test_pairs_seen_once_count(spark):
    docs = spark.createDataFrame([(0, "a b c d e"), (1, "b c"), (2, "b d")], "doc_id long, text string")
    score = {r.doc_id: r.score for r in ngram_model.score_language(docs, F.col("doc_id") == 0).collect()}
    assert score[1] > score[2]


def test_model_beats_single_words_on_held_out_texts(spark, sf_dir):
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    total = (ngram_model.score_language(documents, F.col("doc_id") % 5 != 1).where("not trains")
             .agg(F.sum("score").alias("score"), F.sum("base_score").alias("base")).first())
    assert total.score > total.base


def test_quality_of_held_out_documents(spark, sf_dir):
    documents, labels = (spark.read.parquet(f"{sf_dir}/{name}.parquet") for name in ("documents", "labels"))
    model = quality.fit_quality(documents, labels.where("doc_id % 5 <> 0"))
    judged = (documents.join(labels.where("doc_id % 5 = 0"), "doc_id")
              .select("quality", (quality.quality_score(F.col("text"), model) >= 0.3).cast("int").alias("predicted")))
    assert judged.where("quality = predicted").count() >= 0.93 * judged.count()


def test_url_rules_and_trees(spark):
    urls = [(k, f"http://{host}/en/{k}") for k in range(400) for host in ["www.Cheap-Deals.example.com" if k % 4 == 0 else "news.example.com"]]
    labelled = spark.createDataFrame(urls, "id long, url string").withColumn("unwanted", F.col("url").contains("Cheap").cast("int"))
    model = url_filter.fit_urls(labelled, trees=3)
    odd = [(1, "http://www.cheap-deals.example.com/de/1?x=http://net/"), (2, "http://news.example.com/en/7#a"), (3, "HTTP://a.NET/en/"),
           (4, "x.example.net/en/"), (5, None), (6, ""), (7, "http://example.net"), (8, "https://sub.example.net/en/x")]
    rules = {"net/": "block", "example.net/en/": "allow"}
    got = {r.id: r for r in url_filter.judge_urls(spark.createDataFrame(odd, "id long, url string"), rules, model).collect()}
    assert [got[1].verdict, got[2].verdict] == ["block", "allow"]
    assert (got[1].host, got[1].path) == ("www.cheap-deals.example.com", "/de/1")
    assert [got[k].rule for k in range(3, 9)] == ["net/", None, None, None, None, "example.net/en/"]
    assert (got[4].host, got[5].path, got[7].host, got[7].path, got[8].verdict) == ("", "", "example.net", "", "allow")


def test_empty_tables(spark, docs):
    none = docs.limit(0)
    labels = spark.createDataFrame([], "doc_id long, quality int")
    items = spark.createDataFrame([], "item_id long, text string")
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    for result in (mixture.mix(none), exact_copies.exact_copies(none), shards.assign_shards(none), ngram_join.link_similar(none),
                   decontaminate.find_leaks(none, items), decontaminate.find_leaks(docs, items), page_text.extract_text(pages),
                   token_lengths.context_limits(token_lengths.length_histogram(none)),
                   ngram_model.score_language(none, F.lit(True)), quality.keep_good(none, quality.fit_quality(none, labels))):
        assert result.count() == 0
    assert ngram_model.score_language(docs, F.lit(False)).count() == docs.count()
    model = url_filter.fit_urls(spark.createDataFrame([], "url string, unwanted int"))
    assert url_filter.judge_urls(pages, {}, model).count() == 0


def test_pipeline_stages_keep_the_columns(spark, sf_dir):
    documents = spark.read.parquet(f"{sf_dir}/documents.parquet")
    result = corpus_pipeline.run(spark, sf_dir)
    assert result.columns == [*documents.columns, "shard", "slot"]
    assert 0 < result.select("doc_id").distinct().count() < documents.count()


def test_very_long_white_space_has_its_tokens(spark):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = file.read()
    encode = token_lengths.encoder(ranks).encode_ordinary
    texts = ["a" + " " * 150_000 + "b c", "a" + " " * 150_000 + "\nb", "\n" * 200_000, " " * 120_000 + "\x1cz"]
    counted = token_lengths.length_histogram(spark.createDataFrame([(t,) for t in texts], "text string")).collect()
    assert sorted(tuple(r) for r in counted) == sorted(Counter(len(encode(t)) for t in texts).items())
    endless = spark.createDataFrame([("a" + " " * 2_000_000 + "b",)], "text string")
    assert token_lengths.length_histogram(endless).first().documents == 1


def test_mix_keeps_columns_named_like_its_own(spark):
    table = spark.createDataFrame([(i, "one two three", "s", -1, "mine") for i in range(9)],
                                  "doc_id long, text string, source string, size int, target string")
    assert {tuple(r)[3:] for r in mixture.draw_mix(table).collect()} == {(-1, "mine")}
