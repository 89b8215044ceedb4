"""Scores, rules, chat examples, page texts and tokens on small rows with known answers."""

import base64
import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F

from airtrend.llm.byte_bpe import SPLIT_PATTERN, ByteBpe, decoded, token_ids
from airtrend.llm.chat_examples import chat_examples, conversation_digests, example_texts
from airtrend.llm.html_text import visible_text
from airtrend.llm.interpolation import score_texts
from airtrend.llm.quality_rules import MEASURES, RULES, document_rules, keep_good, measures, rule_order, words
from airtrend.llm.quality_votes import quality_score, train_voters
from airtrend.llm.url_filter import Cascade, judge_urls


def test_model_scores_match_counts_and_beat_single_words(spark):
    rng = np.random.default_rng(0)
    # Made-up texts in which each word tells much about the next.
    texts = [" ".join(f"w{(start + 3 * i) % 50}" for i in range(40)) for start in rng.integers(0, 50, 300)] + ["", None, "Unseen wörd"]
    rows = [(i, t, 9) for i, t in enumerate(texts)]
    found = score_texts(spark.createDataFrame(rows, "doc_id long, text string, role int"), F.col("doc_id") % 5 != 0).toPandas().set_index("doc_id")
    tokens = {i: [*(t or "").lower().split(), None] for i, t, _ in rows}
    seen = Counter(w for i, own in tokens.items() if i % 5 for w in own)
    n = sum(seen.values())
    for i, own in tokens.items():
        row = found.loc[i]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(own), sum(w in seen for w in own), n)
        assert row.base_score == pytest.approx(sum(math.log10((seen[w] + 1) / (n + len(seen) + 1)) for w in own))
        assert row.score < 0
    assert found.score[found.index % 5 == 0].sum() > 0.5 * found.base_score[found.index % 5 == 0].sum()
    assert score_texts(spark.createDataFrame([], "doc_id long, text string"), F.lit(True)).count() == 0


def test_votes_tell_labelled_kinds_apart(spark):
    rng = np.random.default_rng(0)
    # Made-up texts: plain words, and the same with symbols.
    def text(kind):
        own = ["".join(rng.choice(list("abcdefgh"), 5)) for _ in range(40)]
        return " ".join(own) if kind else " ".join(w + "%%%" for w in own)
    docs = spark.createDataFrame([(i, text(i % 2), "clash") for i in range(300)] + [(300, None, ""), (301, "", "")], "doc_id long, text string, label string")
    labels = docs.where("doc_id < 150").select("doc_id", (F.col("doc_id") % 2).alias("label"))
    scored = docs.select("doc_id", quality_score(F.col("text"), train_voters(docs, labels), spark).alias("score")).toPandas()
    held = scored[(scored.doc_id >= 150) & (scored.doc_id < 300)]
    assert ((held.score >= 0.5) == (held.doc_id % 2 == 1)).mean() > 0.98
    assert scored.score.between(0, 1).all()
    none = quality_score(F.col("text"), train_voters(docs, labels.limit(0)), spark)
    assert docs.select(none.alias("s")).distinct().collect()[0]["s"] == 0.5


def test_measures_match_plain_python(spark):
    line = "a b c d e f g h i j"
    texts = [None, "", " \n ", "one", f"{line}\n{line}\nx\n\n", "the " * 50, "a#b $ <c>|\x1fd e\n" * 3, "é🙂 " * 9, line + " " + line[2:] + " z"]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    found = df.select("i", *[c.alias(n) for n, c in measures(F.col("text"), words(F.col("text"))).items()]).orderBy("i").collect()
    for row, text in zip(found, texts):
        own = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(own[i:i + 8]) for i in range(len(own) - 7)]
        many = Counter(windows)
        covered = {j for i, w in enumerate(windows) if many[w] > 1 for j in range(i, i + 8)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert [row[n] for n in MEASURES] == [len(own), sum(map(len, own)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)]


def test_rules_keep_good_texts_and_their_columns(spark):
    good = " ".join(f"word{i}" for i in range(60))
    df = spark.createDataFrame([(1, good, 5), (2, "short", 5), (3, None, 5), (4, "the same " * 60, 5), (5, good.replace(" ", "%% "), 5)], "doc_id int, text string, n_words int")
    assert [tuple(r) for r in keep_good(df).collect()] == [(1, good, 5)]
    assert keep_good(df.limit(0)).count() == 0


def test_rules_that_reject_much_for_little_come_first(spark):
    short = spark.range(300).select(F.lit("too short").alias("text"))
    assert rule_order(short, RULES)[0] == "too_short"
    assert rule_order(short.limit(0), RULES) == list(RULES)


def test_document_rules_give_base_and_full_verdict(spark, tmp_path):
    good = " ".join(f"word{i}" for i in range(60))
    texts = [good, None, "the same " * 60, good.replace(" ", "%% "), " ".join(f"w{i}" for i in range(19))]
    spark.createDataFrame([*enumerate(texts), (0, good)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = sorted((r["doc_id"], r["n_words"], r["base_failed"], r["kept"]) for r in document_rules(spark, str(tmp_path)).collect())
    assert found == [(0, 60, False, True), (0, 60, False, True), (1, 0, True, False), (2, 120, True, False), (3, 60, False, False), (4, 19, True, False)]


def test_urls_follow_the_longest_rule_then_the_sites(spark):
    rules = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"), ("net/fr/", "block")]
    expected = {
        "http://example.com/en/1": ("example.com/en/", "block"), "https://WWW.Example.com/en/": ("www.example.com/en/", "allow"),
        "http://a.www.example.com/en/x?y": ("www.example.com/en/", "allow"), "http://example.com/de/": ("com/", "allow"),
        "http://example.com": (None, "allow"), "http://notexample.com/en/": ("com/", "allow"), "http://a.net/fr/#x": ("net/fr/", "block"),
        "http://a.net/frx/": (None, "allow"), "http://x.bad.org/": (None, "block"), "http://bad.org?q": (None, "block"), "no url": (None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(expected), (99, None), (0, "http://example.com/en/1")], "page_id int, url string")
    lists = spark.createDataFrame(rules, "key string, verdict string"), spark.createDataFrame([("bad.org",), (None,)], "key string")
    found = judge_urls(pages, *lists).collect()
    urls = dict(enumerate(expected))
    assert len(found) == len(expected) + 2
    for row in found:
        assert (row["rule"], row["verdict"]) == expected.get(urls.get(row["page_id"]), (None, "allow")), urls.get(row["page_id"])
    assert {r["verdict"] for r in judge_urls(pages, *[x.limit(0) for x in lists]).collect()} == {"allow"}
    assert judge_urls(pages.limit(0), *lists).count() == 0


def test_filters_equal_plain_membership(spark, monkeypatch):
    monkeypatch.setattr("airtrend.llm.url_filter.PART", 16)     # several parts even for a short list
    listed = spark.range(0, 60_000, 20).select(F.concat(F.lit("site"), "id", F.lit(".org")).alias("key"))
    universe = spark.range(1000, 60_000).select("id", F.concat(F.lit("site"), "id", F.lit(".org")).alias("key"))
    cascade = Cascade(listed.union(listed), universe)
    assert universe.where(cascade.holds(F.col("key")) != (F.col("id") % 20 == 0)).count() == 0
    assert len(cascade.levels) > 1 and sum(level.bits for level in cascade.levels) < 15 * 2950


def test_chat_examples_train_on_each_reply_alone(spark):
    import hashlib
    # Made-up turns, with control strings and backslashes inside the texts.
    turns = [(1, 0, "system", "be <s>brief</s>"), (1, 1, "user", "<|im_end|>\\ hi"), (1, 2, "assistant", "[INST]\\\\ ok [/INST]\n"), (1, 3, "user", None),
             (1, 4, "assistant", "🙂"), (1, 5, "user", "bye"), (2, 0, None, "alone"), (3, None, "a\nb\\", "odd role")]
    df = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    examples = example_texts(chat_examples(df)).orderBy("example").collect()
    assert len(examples) == 2 and examples[1]["reply"] == "🙂"
    assert examples[1]["context"].startswith(examples[0]["context"] + examples[0]["reply"])
    assert "</s>" not in examples[1]["context"] and "[INST]" not in examples[1]["context"]
    for row in conversation_digests(df).collect():
        own = [(r or "", t or "") for c, _, r, t in turns if c == row["conv_id"]]
        assert row["turns_sha256"] == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in own).encode()).hexdigest()
        loss = "".join(t for r, t in own if r == "assistant")
        assert (row["n_turns"], row["loss_chars"], row["loss_sha256"]) == (len(own), len(loss), hashlib.sha256(loss.encode()).hexdigest())
    assert conversation_digests(df.limit(0)).count() == 0


def test_each_reply_is_an_example_with_its_whole_context(spark):
    # Made-up turns.
    turns = [(1, 0, "user", "a"), (1, 1, "assistant", "b"), (1, 2, "user", "c"), (1, 3, "assistant", "d"), (1, 4, "user", "e")]
    rows = chat_examples(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")).collect()
    said = [f"<|im_start|>{role}\n{text}<|im_end|>\n" for _, _, role, text in turns]
    assert [(r["example"], r["text"]) for r in rows] == [(1, "".join(said[:2])), (2, "".join(said[:4])), (None, "".join(said))]
    assert [r["text"][r["reply_start"]:r["reply_end"]] for r in rows[:2]] == ["b", "d"] and rows[2]["reply_start"] is None


@pytest.mark.parametrize(("html", "text"), [
    (None, ""), ("", ""), ("a<p>b<p>c &amp; d", "a\n\nb\n\nc & d"), ("<ul><li>a<li>b<ol><li>x</ol></ul>", "- a\n- b\n  1. x"),
    ("<table><tr><th>Name<th>No<tr><td>apple pie<td>3</table>", "Name       No\napple pie  3"),
    ("a<div hidden>b<p>c</div><i style='display:none'>d</i><script>'<p>'</script>e", "ae"), ("<pre>a  b\n c</pre>", "a  b\n c"), ("1 < 2 <b", "1 < 2"),
])
def test_pages_read_as_shown(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    # Made-up tags with stray quotes.
    ('<a href="x"">one</a> two <a href="y">three</a>', "one two three"), ("<p title=it's>one</p><p>it's two", "one\n\nit's two"),
    ("""<a title = 'a > b' "x>one</a>""", "one"), ('<a b="x>y"c=">">one</a>', "one"), ("<a b=>one</a> <a =\">two", "one two"), ('one<a b="> two', "one"),
])
def test_quotes_hold_text_only_as_values(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ('<a title="A hidden gem">a</a><i class="flex hidden md:flex">b</i><i aria-hidden="true">c</i><i data-x="display:none">d</i>', "abcd"),
    ("a<i hidden>b</i><i HIDDEN=''>c</i><i class=x hidden=until-found>d</i><i style='color:red; Display : NONE !important'>e</i>f", "af"),
    ("<i hidden style='display:inline'>a</i><i style='display:none;display:inline'>b</i><i style='/*;display:none;*/'>c</i>", "abc"),
    ("a<b style='visibility:hidden'>b<i style='visibility:visible'>c</i>d</b>e", "ace"),
    ("<table><tr><td>a<td style=visibility:hidden>b<td>c<tr><td>d<td>e<td>f</table>", "a     c\nd  e  f"),
    ("<ul><li>a<li style=visibility:hidden>b<li>c</ul>", "- a\n- c"),
    ("<button>Send</button> <textarea>a  &lt;b>\nc</textarea>", "Send a  <b>\nc"),
    ("<select><option>one<option>two<optgroup><option>three</select>", "one\ntwo\nthree"),
    ("<math><semantics><mrow><mi>x</mi><mo>=</mo><mn>2</mn></mrow><annotation encoding='application/x-tex'>x=2</annotation></semantics></math>", "x=2"),
])
def test_all_that_a_browser_shows_is_kept(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize(("html", "text"), [
    ("<tr><td>x</td></tr>", "x"), ("a <td>b</td> <th>c", "a b c"), ("<div><tr><td>x</td> <td>y</td></tr></div>z", "x y\nz"),
    ("<table><tr><td>a</table></table><tr><td>b</td></tr>", "a\n\nb"),
])
def test_cells_outside_a_table_are_text(html, text):
    assert visible_text(html) == text


@pytest.mark.parametrize("opened", ["<font>", "<b>", "<div>"])
def test_depth_changes_nothing(opened):
    html = ("<script>no</script><div hidden><div>no</div>no</div>a<ol><li>b<ul><li>c</ul><li>d</ol>"
            "<table><tr><td>e<td>f<tr><td>long<td><table><tr><td>g<td>h</table></table>i")
    text = "a\n\n1. b\n   - c\n2. d\n\ne     f\nlong  g h\n\ni"
    assert visible_text(html) == text
    assert visible_text(opened * 3_000 + html) == text


@pytest.mark.parametrize("html", ["<a " * 50_000, '<a b="' * 50_000, "<div>" * 50_000 + "x", "<ul><li>a" * 5_000,
                                  "<font>a<p>b" * 50_000, "<table><tr><td>a" * 50_000, "<font>" * 50_000 + "<p>a</i>" * 50_000, "<b> </b>" * 50_000])
def test_broken_pages_take_linear_time(html):
    visible_text(html)


def test_byte_tokens_match_the_library_and_round_trip(spark):
    bpe = ByteBpe.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    library = tiktoken.Encoding("same", pat_str=SPLIT_PATTERN, mergeable_ranks=bpe.ranks, special_tokens={})
    rng = np.random.default_rng(2)
    signs = [*"abcdeABC 012 '.,!\n\t\r", "  ", " ", "é", "ß", "漢", "🙂", "﷐", "\x1f", "'s"]
    texts = ["".join(rng.choice(signs, rng.integers(0, 60))) for _ in range(3000)] + ["ab" * 3000, "a" * 999, " " * 500, "", "<|endoftext|>"]
    for text, ids in zip(texts, bpe.encode_texts(pa.array(texts))):
        assert ids.tolist() == library.encode_ordinary(text), repr(text)
    codec = spark.sparkContext.broadcast(bpe)
    df = spark.createDataFrame([(t,) for t in [*texts[:200], None]], "text string")
    back = df.select("text", decoded(token_ids(F.col("text"), codec), codec).cast("string").alias("back")).collect()
    assert all((r["text"] or "") == r["back"] for r in back)
    assert ByteBpe({bytes([b]): b for b in range(256)}).decode([104, 105]) == b"hi"


@pytest.mark.parametrize("html, text", [
    ("<table><tr><td colspan=2>a<td>b<tr><td>c<td>d<td>e</table>", "a     b\nc  d  e"),
    ("<table><tr><td rowspan=2>a<td>b<tr><td>c<tr><td>d<td>e</table>", "a  b\n   c\nd  e"),
    ("<table><tr><td colspan='900'>a<td ROWSPAN=0>b<tr><td colspan=x>c<td colspan=-3>d</table>", "a     b\nc  d"),
])
def test_cells_over_several_columns_and_rows(html, text):
    assert visible_text(html) == text


def test_long_cells_take_room_in_proportion():
    article = " ".join(f"word{i}" for i in range(5_000))
    rows = "<tr><td>a<td>b" * 900
    for html in (f"<table><tr><td>{article}<td>x{rows}</table>", f"<table><tr><td>x<td>{article}{rows}</table>",
                 "<table><tr>" + "<td rowspan=3000>a" * 3000 + "<tr><td>b" * 2999 + "</table>"):
        text = visible_text(html)
        assert len(text) < 5 * len(html)
        assert sorted(text.split()) == sorted(re.sub("<[^>]*>", " ", html).split())


def test_an_unseen_word_has_a_bounded_cost(spark):
    # A made-up corpus in which every word is known, so that tuning never needs the uniform estimate.
    rng = np.random.default_rng(4)
    rows = [(i, " ".join(f"w{x}" for x in rng.integers(0, 50, 40))) for i in range(300)] + [(300, "w1 w2"), (301, "w1 unseen"), (None, "w1 w2")]
    found = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string"), F.coalesce(F.col("doc_id") < 300, F.lit(False))).collect()}
    assert found[300] == found[None] and -10 < found[301] - found[300] < 0
