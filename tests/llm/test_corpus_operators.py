"""Corpus operators against brute-force versions, on small rows made up for the tests."""

import collections
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from scoreloom.llm import (
    decontamination,
    language_id,
    perspectives,
    piece_codec,
    quality_classifier,
    repeated_spans,
    rule_cascade,
    sharding,
    simhash,
    url_templates,
)

WORDS = "a the of river stone Über über line, end. #tag 42 | été naïve 日本 x".split()


def made_up(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return "".join(pick.choice(WORDS) + pick.choice([" ", " ", " ", "\n", "  ", "\t"]) for _ in range(n))


@pytest.fixture(scope="module")
def texts():
    """Null, empty, blank, short, long, copied, nearly copied and overlapping texts, with repeated and missing ids."""
    base = [made_up(k, 40 + 7 * k) for k in range(12)]
    rows = [None, "", " \n\t ", "x", "é", *base, base[3], base[3], base[4] + "more", made_up(99, 30) + base[5][20:180], made_up(98, 9000), "a" * 300, "a" * 120]
    return [(k, t) for k, t in enumerate(rows)] + [(7, base[6]), (None, base[7]), (None, None)]


@pytest.fixture(scope="module")
def documents(spark, texts):
    # extra columns with the names that operators add
    return spark.createDataFrame([(i, t, "kept", 1) for i, t in texts], "doc_id long, text string, kept string, score int").repartition(3)


@pytest.fixture(scope="module")
def no_documents(spark):
    return spark.createDataFrame([], "doc_id long, text string, kept string, score int")


def remaining(texts):
    first = {}
    for i, t in texts:
        t = (t or "").encode()
        for p in range(len(t) - 49 if i is not None else 0):
            first[t[p : p + 50]] = min(i, first.get(t[p : p + 50], i))
    out = []
    for i, t in texts:
        t = (t or "").encode()
        gone = np.zeros(len(t), bool)
        for p in range(len(t) - 49 if i is not None else 0):
            if first[t[p : p + 50]] < i:
                gone[p : p + 50] = True
        out.append((-1 if i is None else i, bytes(np.frombuffer(t, np.uint8)[~gone]), int((np.diff(np.append(0, gone.astype(int))) == 1).sum())))
    return sorted(out)


def test_repeated_spans(documents, no_documents, texts):
    got = repeated_spans.remove_repeats(documents, pack_bytes=4000).collect()
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], bytes(r["kept"]), r["n_spans"]) for r in got) == remaining(texts)
    crowded = repeated_spans.remove_repeats(documents.withColumnRenamed("score", "_pack"), pack_bytes=4000, crowd=1)
    assert crowded.columns == ["doc_id", "text", "_pack", "kept", "n_spans"]
    assert sorted((-1 if r["doc_id"] is None else r["doc_id"], bytes(r["kept"]), r["n_spans"]) for r in crowded.collect()) == remaining(texts)
    readable = repeated_spans.remove_repeats(documents, characters=True).collect()
    assert all(bytes(r["kept"]).decode() is not None for r in readable)
    assert repeated_spans.remove_repeats(no_documents).count() == 0


def test_pieces_deal_equal_windows_alike():
    data = np.frombuffer(made_up(3, 400).encode(), np.uint8)
    data = np.concatenate([data, data[200:900], data[:500]])
    first, last, place, hashes = repeated_spans.anchors(data, np.array([0, len(data)]))
    run, low, high, dealt = repeated_spans.pieces(data, first, last, place, hashes, np.arange(len(first)) >= 0)
    windows = [(bytes(data[w : w + 50]), d, w) for a, b, d in zip(low, high, dealt) for w in range(a, b + 1)]
    assert sorted(w for *_, w in windows) == list(range(len(data) - 49))
    assert len({(t, d) for t, d, _ in windows}) == len({t for t, *_ in windows})


def test_simhash_groups(documents, no_documents, texts):
    def bits(t):
        words = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) if w]
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k : k + 4]), 42) for k in range(max(1, len(words) - 3))] if words else []
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = [(i, bits(t)) for i, t in texts]
    group = {p: p for _, p in prints}
    for _ in group:  # smallest linked fingerprint, spread until nothing changes
        group = {p: min(group[q] for q in group if (p ^ q).bit_count() <= 4) for p in group}
    least = collections.defaultdict(lambda: None)
    for i, p in prints:
        if i is not None:
            least[group[p]] = i if least[group[p]] is None else min(i, least[group[p]])
    got = simhash.near_duplicates(documents).collect()
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(((r["doc_id"], r["bits"] % 2**64, r["component_id"]) for r in got), key=key) == sorted(((i, p, least[group[p]]) for i, p in prints), key=key)
    assert simhash.near_duplicates(no_documents).count() == 0
    assert simhash.drop_near_duplicates(documents).columns == documents.columns


def test_crowded_variants_keep_everything_connected():
    pick = np.random.default_rng(1)
    base = pick.integers(0, 1 << 62, 3)
    bits = np.unique(np.concatenate([b ^ (1 << pick.integers(0, 60, 60)) ^ (1 << pick.integers(0, 60, 60)) for b in base]))
    a, b = simhash.links_of_sorted(np.zeros(len(bits), np.int64), bits, 4)
    assert len(a) < len(bits)
    group = {x: x for x in bits.tolist()}
    for _ in range(len(bits)):
        for x, y in zip(a.tolist(), b.tolist()):
            group[x] = group[y] = min(group[x], group[y])
    assert len(set(group.values())) == 3


def test_benchmark_passages(spark, no_documents):
    passage = "Which of these rivers, if any, reaches the northern sea before the stone bridge of the old town?"
    edited = passage.replace("rivers", "river").replace("old", "odl")
    rows = [(1, f"before {passage} after"), (2, passage.upper()), (3, "xx" + edited), (4, passage[:45]), (5, None), (6, ""), (7, made_up(5, 3000)), (None, passage)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([(10, passage), (11, None), (12, "ab"), (13, made_up(6, 60))], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["edits"] for r in decontamination.find_passages(documents, benchmark).collect()}
    assert got == {(1, 10): 0, (2, 10): 0, (3, 10): 3, (None, 10): 0}
    assert sorted(r[0] for r in decontamination.drop_contaminated(documents, benchmark).collect()) == [4, 5, 6, 7]
    assert decontamination.find_passages(documents, benchmark.limit(0)).count() == 0
    assert decontamination.find_passages(documents.where("doc_id = 7").coalesce(1), benchmark).count() == 0
    assert decontamination.find_passages(no_documents, benchmark).count() == 0


def test_benchmark_passages_in_any_letter_case(spark):
    # made up for the test; the characters before the copies change their length with the letter case
    passage = "Où étaient les élèves hébétés à côté des bêtes égarées, große Füße über süßen Äpfeln, près de là?"
    rows = [(1, f"İﬁ {passage.upper()} ẞ after"), (2, passage.lower()), (3, f"ΐİ {passage} İ"), (4, "İﬁẞ" * 40)]
    documents = spark.createDataFrame(rows, "doc_id long, text string").coalesce(1)
    benchmark = spark.createDataFrame([(10, passage), (11, "\u212a" * 3)], "item_id long, text string")
    got = {r["doc_id"]: r for r in decontamination.find_passages(documents, benchmark).collect()}
    assert {k: (r["item_id"], r["edits"]) for k, r in got.items()} == {1: (10, 0), 2: (10, 0), 3: (10, 0)}
    assert [dict(rows)[k].encode()[got[k]["start_byte"] : got[k]["end_byte"]].decode() for k in (1, 2, 3)] == [passage.upper(), passage.lower(), passage]
    assert [r[0] for r in decontamination.drop_contaminated(documents, benchmark).collect()] == [4]


def test_pieces_are_those_of_the_trained_model(documents, no_documents):
    import sentencepiece

    path = os.path.join(os.environ["TOKENIZER_DIR"], piece_codec.MODEL_FILE)
    model, vocabulary = sentencepiece.SentencePieceProcessor(model_file=path), piece_codec.Pieces.load(path)
    odd = ["", " ", "\n\n", "x" * 500, " " * 40 + "y", "ababab" * 20, "😀\0é ﬁ", "日本語" * 50, made_up(3, 2000)]
    assert piece_codec.Encoder(vocabulary).encode(odd).to_pylist() == model.encode(odd)
    encoded = piece_codec.encode(documents, vocabulary)
    assert all(r["decoded"] == (r["text"] or "") for r in piece_codec.decode(encoded, vocabulary).collect())
    assert piece_codec.encode(no_documents, vocabulary, decoded="score").count() == 0


def test_languages_and_spans(spark, no_documents):
    english, german = "the river and the stone with this house ", "der Fluss und die Steine mit diesem Haus "
    rows = [(k, (english if k % 2 else german) * 3, "en" if k % 2 else "de") for k in range(40)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    asked = [(1, english), (2, german), (3, english * 3 + german * 2), (4, None), (5, "42 !?"), (6, ""), (7, "река")]
    got = {r["doc_id"]: r for r in language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), model).collect()}
    assert [got[k]["lang_pred"] for k in range(1, 7)] == ["en", "de", "en", "und", "und", "und"]
    assert [s["lang"] for s in got[3]["spans"]] == ["en", "de"] and 0 <= got[3]["score"] <= 1
    nothing = language_id.fit_languages(no_documents.withColumn("lang", F.lit("en")))
    assert {r["lang_pred"] for r in language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), nothing).collect()} == {"und"}


def test_numbers_are_no_letters_and_marks_stay_in_their_word(spark):
    assert language_id.WORDS.findall("½ ² ① Ⅷ 7 _ हिन्दी नमस्ते cafe\u0301 x2y") == ["हिन्दी", "नमस्ते", "cafe\u0301", "x", "y"]
    model = language_id.fit_languages(spark.createDataFrame([(k, "the cat", "en") for k in range(8)], "doc_id long, text string, lang string"))
    asked = spark.createDataFrame([(1, "½ ² ①"), (2, "Ⅷ"), (3, "cat")], "doc_id long, text string")
    assert {r["doc_id"]: r["lang_pred"] for r in language_id.identify(asked, model).collect()} == {1: "und", 2: "und", 3: "en"}


def test_rare_languages_are_learned(spark):
    rows = [(k, "the river and the stone", "en") for k in range(2000)] + [(k, "der Fluss und die Steine", "de") for k in range(2000, 2004)]
    model = language_id.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_rows=20)
    assert model.languages == ("de", "en")


def test_switching_penalty_against_every_path():
    pick = np.random.default_rng(2)
    lengths = np.array([4, 0, 6, 1])
    scores = pick.normal(size=(11, 3)).astype(np.float32)
    labels = language_id.label_words(scores, lengths, 0.7)
    value = lambda s, path: sum(s[k, p] for k, p in enumerate(path)) - 0.7 * sum(a != b for a, b in zip(path, path[1:]))
    for start, n in zip(np.cumsum(lengths) - lengths, lengths):
        best = max((value(scores[start : start + n], p) for p in np.ndindex(*[3] * n)), default=0) if n else 0
        assert np.isclose(value(scores[start : start + n], labels[start : start + n].tolist()), best, atol=1e-5)


def test_quality_fit_corrects_its_sample_by_all_texts(spark):
    documents, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    model = quality_classifier.fit_quality(documents, labels, max_rows=2500)
    scores = quality_classifier.score_quality(documents, model).where(quality_classifier.held_out("doc_id")).join(labels, "doc_id").toPandas()
    good, bad = (scores.score[scores.quality == k].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.97


def test_quality_on_held_out_labels(spark, no_documents):
    source = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    scores = quality_classifier.quality_scores_job(spark, source).where("held_out").join(spark.read.parquet(f"{source}/labels.parquet"), "doc_id").toPandas()
    good, bad = (scores.score[scores.quality == k].to_numpy() for k in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95
    model = quality_classifier.fit_quality(no_documents, no_documents.selectExpr("doc_id", "1 quality"))
    assert quality_classifier.score_quality(spark.createDataFrame([(None,), ("",)], "text string"), model).first()["score"] == 0.5


def test_shards(documents, no_documents, spark):
    rows = spark.range(3000).selectExpr("id", "id % 90 + 16 size", "if(id % 3 = 0, 'src', cast(id % 7 as string)) source", "if(id % 5 = 0, null, id % 11) kind")
    got = sharding.kd_tree_shards(rows, "id", "size", ["source", "kind"], shards=7).toPandas()
    sizes = got.groupby("shard")["size"].sum()
    assert len(got) == 3000 and len(sizes) == 7 and sizes.max() - sizes.min() <= 2 * 106
    assert all(sorted(s) == list(range(len(s))) for _, s in got.groupby("shard").slot)
    by_bytes = sharding.kd_tree_shards(rows, "id", "size", ["kind"], target_bytes=20_000)
    assert by_bytes.groupBy("shard").agg(F.sum("size").alias("s")).agg(F.max("s")).first()[0] <= 20_200
    assert sharding.kd_tree_shards(documents, "doc_id", "score", ["text"], shards=3).count() == documents.count()
    assert sharding.kd_tree_shards(no_documents, "doc_id", "score", ["text"], shards=3).count() == 0


def test_perspectives(spark):
    # an invented dialogue
    turns = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hello?"), (1, 2, "bob", "Hi ann."), (1, 2, "bob", "Hi ann."), (1, 3, "cy", None), (1, 600, "ann", "Late."), (None, 0, "ann", "Alone.")]
    got = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), part_turns=512).collect()
    told = {(r["conv_id"], r["part"], r["perspective"]): [r["text"][s["start"] : s["start"] + s["length"]] for s in r["learn"]] for r in got}
    assert told == {(1, 0, "ann"): ["Hello?"], (1, 0, "bob"): ["Hi ann."], (1, 0, "cy"): [""], (1, 1, "ann"): ["Late."], (1, 1, "bob"): [], (1, 1, "cy"): [], (None, 0, "ann"): ["Alone."]}
    of_bob = next(r["text"] for r in got if r["perspective"] == "bob" and r["part"] == 0)
    assert of_bob.startswith("<|system|>\nBe kind.<|end|>\n<|user name=ann|>\nHello?<|end|>\n<|assistant|>\nHi ann.<|end|>\n")


def test_a_long_dialogue_is_rendered_whole(spark):
    turns = spark.range(600).selectExpr("1L AS conv_id", "int(id) AS turn", "if(id % 2 = 0, 'ann', 'bob') AS role", "concat('line ', id) AS text")  # made up
    got = perspectives.rotate_perspectives(turns).collect()
    assert {r["perspective"]: (r["text"].count("<|end|>"), len(r["learn"])) for r in got} == {"ann": (600, 300), "bob": (600, 300)}


def test_perspectives_hold_the_whole_dialogue(spark):
    # invented dialogues: one that only the system ends, one that starts late with an unnumbered turn, one without numbers
    turns = [(1, 0, "ann", "Hello?"), (1, 600, "system", "Closed."), (2, 700, "ann", "Start."), (2, None, "bob", "Aside."), (2, 1300, None, "Who?"), (3, None, "cy", "Once."), (None, None, "cy", "Alone.")]
    got = perspectives.rotate_perspectives(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"), part_turns=512).collect()
    assert {(r["conv_id"], r["part"], r["perspective"]): re.findall(r">\n(.+?)<\|end", r["text"]) for r in got} == {
        (1, 0, "ann"): ["Hello?"], (1, 1, "ann"): ["Closed."], (2, 1, "ann"): ["Aside.", "Start."], (2, 1, "bob"): ["Aside.", "Start."],
        (2, 2, "ann"): ["Who?"], (2, 2, "bob"): ["Who?"], (3, 0, "cy"): ["Once."], (None, 0, "cy"): ["Alone."]}
    assert len(got) == 8


def test_url_rules_and_templates(spark):
    fixed = [("http://A.net/es/1", "a.net", "/es/1", "net/es/", "block"), ("x://www.example.com/en/?q", "www.example.com", "/en/", "www.example.com/en/", "allow"),
             ("http://m.example.com/en/a#b", "m.example.com", "/en/a", "example.com/en/", "block"), ("http://com", "com", "", None, "allow"),
             (None, "", "", None, "allow"), ("no scheme", "", "", None, "allow"), ("http://notnet/fr/", "notnet", "/fr/", None, "allow")]
    got = {r["url"]: tuple(r)[1:] for r in url_templates.judge_urls(spark.createDataFrame([(f[0],) for f in fixed], "url string")).select("url", "host", "path", "rule", "verdict").collect()}
    assert got == {f[0]: f[1:] for f in fixed}
    rules = (url_templates.Rule("block", "h.org", "/ads/1"), url_templates.Rule("allow", "h.org", "/news/1"))
    urls = [(f"http://h.org/{kind}/{k}",) for kind in ("ads", "news") for k in range(10, 40)]
    judged = url_templates.judge_urls(spark.createDataFrame(urls, "url string"), rules=rules, smoothing=1.0)
    assert {(r["path"].split("/")[1], r["verdict"]) for r in judged.collect()} == {("ads", "block"), ("news", "allow")}
    assert url_templates.judge_urls(spark.createDataFrame([], "url string")).count() == 0


def test_undecided_hosts_follow_their_template_elsewhere(spark):
    """A host without rules is judged by the same template on other hosts, however deep the path."""
    rules = tuple(url_templates.Rule(verdict, f"{k}.net", f"/a/b/c/{kind}/") for k in range(8) for verdict, kind in (("block", "ads"), ("allow", "news")))
    urls = [(f"http://{k}.net/a/b/c/{kind}/{page}", "mine") for k in range(9) for kind in ("ads", "news") for page in range(5)]
    judged = url_templates.judge_urls(spark.createDataFrame(urls, "url string, blocked string"), rules=rules).where("host = '8.net'").collect()
    assert {(r["path"].split("/")[4], r["rule"], r["verdict"], r["blocked"]) for r in judged} == {("ads", None, "block", "mine"), ("news", None, "allow", "mine")}
    assert len(judged) == 10


def test_text_measures_and_rule_order(documents, texts):
    def measure(t):
        t = t or ""
        words = [w for w in re.split(r"[\x20\x09-\x0D]", t) if w]
        windows = list(zip(words, words[1:], words[2:]))
        twice = collections.Counter(windows)
        lines = [x for x in t.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        covered = {k + d for k, w in enumerate(windows) if twice[w] > 1 for d in range(3)}
        return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", t)), len(lines) - len(set(lines)), len(covered)

    found = rule_cascade.measured(documents)
    got = found.select("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words").collect()
    assert sorted(map(tuple, got)) == sorted(measure(t) for _, t in texts)
    rules = rule_cascade.default_rules()
    order = rule_cascade.order_rules(found, rules, "doc_id")
    assert sorted(order) == sorted(rules)
    passed = [found.where(rule_cascade.cascade(rules, o).isNull()).count() for o in (order, order[::-1])]
    assert passed[0] == passed[1]
