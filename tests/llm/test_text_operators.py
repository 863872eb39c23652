"""The text operators against brute force and exact round trips, on small rows with odd cases.

All texts here are made up for the tests.
"""

from __future__ import annotations

import collections
import hashlib
import os
import random
import re

import pytest

from patronage.llm import byte_bpe, chat, decontaminate, exact_dedup, near_dedup, repeats, token_counts, toxicity, url_filter, wrappers

DOCS = "doc_id long, text string"
BLANK = r"[\x20\x09-\x0D]+"
PATTERN = token_counts.SPLIT_PATTERN


def corpus(seed=1, n=60):
    """Random texts with copies, near copies, a shared passage, and null, empty and repeated rows."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=50))
    texts = [" ".join(rng.choices(words, k=rng.choice([1, 3, 40, 120]))) for _ in range(n)]
    texts += [texts[0] + " ", texts[1].replace(" ", "\n"), passage, "x " + passage, passage + " y", " ".join(["same"] * 90)]
    long = " ".join(rng.choices(words, k=200)).split()
    for i in range(6):
        edited = list(long)
        edited[20 * i + 5] = "changed"
        texts.append(" ".join(edited))
    rows = [(i, t) for i, t in enumerate(texts)]
    return rows + [(900, None), (901, ""), (None, "no id"), (None, texts[2]), rows[3], rows[3], (902, "  \t\n")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_exact_duplicates_keep_the_longest_then_the_smallest_id(docs, none):
    groups = collections.defaultdict(list)
    for i, text in corpus():
        groups[re.sub(BLANK, "", text or "")].append((-len(text or ""), i is None, i or 0, i))
    want = collections.Counter()
    for i, text in corpus():
        key = re.sub(BLANK, "", text or "")
        best = min(groups[key])
        want[i, best[3], len(groups[key]), i == best[3] and -len(text or "") == best[0], hashlib.sha256(key.encode()).hexdigest()] += 1
    assert collections.Counter(map(tuple, exact_dedup.exact_duplicates(docs).collect())) == want
    assert exact_dedup.exact_duplicates(none).count() == 0
    clashing = docs.selectExpr("*", "1 as kept", "'a' as _id", "2 as n_chars")
    left = exact_dedup.without_exact_duplicates(clashing)
    assert left.columns == clashing.columns and left.count() == len(groups)


def test_conversations_can_be_read_back(spark):
    turns = [
        (1, 0, "system", "be kind"), (1, 1, "user", "a<|im_end|>\\"), (1, 2, "assistant", "x\\<|"), (1, 3, "assistant", "<\\|y"),
        (2, 5, None, None), (2, None, "role\nwith lines", "t"), (None, 1, "assistant", ""), (3, 1, "user", "b"), (3, 1, "user", "a"),
    ]
    frame = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    rows = {r["conv_id"]: r for r in chat.format_conversations(frame).select("conv_id", "formatted", chat.read_turns(chat.F.col("formatted")).alias("turns"), chat.loss_text(chat.F.col("segments")).alias("loss")).collect()}
    assert [tuple(t) for t in rows[1]["turns"]] == [t[2:] for t in turns[:4]]
    assert rows[1]["loss"] == "x\\<|<\\|y"
    assert rows[1]["formatted"].count(chat.TURN) == 3, "neighbours of one role share a block"
    assert [tuple(t) for t in rows[2]["turns"]] == [("role\nwith lines", "t"), ("", "")]
    assert [t["text"] for t in rows[3]["turns"]] == ["a", "b"]
    assert len(rows) == 4 and chat.format_conversations(frame.limit(0)).count() == 0


def test_url_rules_and_links_between_hosts(spark):
    rules = [url_filter.Rule("allow", "com", "/"), url_filter.Rule("block", "bad.com", "/x/")]
    spam = '<a href="http://good.com/">'
    pages = [
        (1, "http://WWW.Bad.com/x/1?q#f", ""), (2, "http://bad.com/y", ""), (3, "https://notcom/", None), (4, None, None), (5, "no scheme", ""),
        (6, "http://good.com?x", ""), (7, "http://farm.net/a", '<a href="http://sub.bad.com/x/">' * 9), (8, "http://sub.bad.com/x/2", ""), (9, "http://kind.org/", spam),
    ] + [(100 + i, "http://sub.bad.com/x/", "") for i in range(20)]
    got = {r["page_id"]: tuple(r)[1:] for r in url_filter.judge_urls(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()}
    assert got[1] == ("www.bad.com", "/x/1", "bad.com/x/", "block")
    assert got[2] == ("bad.com", "/y", "com/", "allow")
    assert got[4] == got[5] == ("", "", None, "allow")
    assert got[6] == ("good.com", "", None, "allow")
    assert got[7][3] == "block", "a host that links to blocked pages"
    assert got[9][3] == "allow" and len(got) == len(pages)


def test_token_ids_equal_tiktoken_and_decode_to_the_text(spark):
    import base64

    import tiktoken

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    with open(path, "rb") as f:
        raw = f.read()
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, raw.splitlines())}
    theirs = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rng = random.Random(3)
    parts = [" ", "  ", "\n", "\t", "\x1c", "\x85", "\xa0", "a", "B1", "'s", "é", "漢字", "😀", "<|endoftext|>", "!!", "9", " the", "ing", "worthwhile"]
    texts = ["".join(rng.choices(parts, k=rng.randrange(30))) for _ in range(300)] + ["z" * 5000, None, ""]
    frame = spark.createDataFrame(list(enumerate(texts)), DOCS)
    encoded = byte_bpe.encode_documents(frame, path, PATTERN)
    for row in byte_bpe.decode_tokens(encoded, path, PATTERN).collect():
        text = texts[row["doc_id"]] or ""
        assert row["token_ids"] == theirs.encode_ordinary(text) and bytes(row["decoded"]) == text.encode()


def test_token_counts_are_stored_and_used_again(spark, docs, tmp_path):
    from tokenizers import Tokenizer

    path, cache = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), str(tmp_path / "counts")
    tokenizer = Tokenizer.from_file(path)
    more = docs.union(spark.createDataFrame([(950, "a<|endoftext|> b")], DOCS))
    want = collections.Counter((i, len((t or "").encode()), len(tokenizer.encode(t or "", add_special_tokens=False).ids)) for i, t in [*corpus(), (950, "a<|endoftext|> b")])
    for _ in range(2):
        assert collections.Counter(tuple(r)[:3] for r in token_counts.count_tokens(more, path, cache).collect()) == want
        assert spark.read.parquet(cache).count() == len({t or "" for _, t in corpus()}) + 1


def test_toxicity_is_learnt_and_reaches_misspellings(spark):
    rng = random.Random(5)
    plain = [f"{a}{b}" for a in ("ka", "lo", "mi", "re") for b in ("tan", "vel", "sor", "dun")]
    clean = [" ".join(rng.choices(plain, k=30)) for _ in range(200)]
    rude = [" ".join([*rng.choices(plain, k=30), "blockhead", "blockheads"]) for _ in range(40)]
    model = toxicity.train(clean + rude, [0] * 200 + [1] * 40)
    base = " ".join(rng.choices(plain, k=30))
    tests = [base, base + " blockhead blockheads", base + " blokhead blokheads", base + " blockhaed blockhaeds", None, ""]
    frame = spark.createDataFrame(list(enumerate(tests)), DOCS)
    unhurt, known, *misspelt, null, empty = [r["score"] for r in toxicity.score_toxicity(frame, model).orderBy("doc_id").collect()]
    assert known > 0.5 > unhurt and null == empty < 0.5
    assert min(misspelt) > 100 * unhurt, "spellings never seen stand out, if less than the known one"


@pytest.mark.parametrize("batch_rows", [3, 10000])
def test_repeated_passages_are_cut_exactly(spark, docs, none, batch_rows):
    split = [(i, (t or "").encode().split()) for i, t in corpus()]
    seen = collections.Counter(tuple(w[k : k + 35]) for _, w in split for k in range(len(w) - 34))
    want = collections.Counter()
    for i, words in split:
        covered = {j for k in range(len(words) - 34) if seen[tuple(words[k : k + 35])] > 1 for j in range(k, k + 35)}
        want[i, len(words), len(covered), b" ".join(w for j, w in enumerate(words) if j not in covered).decode()] += 1
    usual = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    try:
        assert collections.Counter(map(tuple, repeats.cut_repeats(docs).collect())) == want
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", usual)
    assert repeats.cut_repeats(none).count() == 0


def test_a_line_in_many_surroundings_is_not_compared_in_one_task(spark, monkeypatch):
    line = " ".join(f"line{i}" for i in range(20))
    texts = [" ".join(f"d{d}_{i}" for i in range(30)) + f" {line} " + " ".join(f"e{d}_{i}" for i in range(30)) for d in range(60)]
    texts += [texts[0] + " more", "other " + texts[1]]
    compare = repeats._recurring

    def bounded(batches, window):
        batches = list(batches)
        seen = collections.Counter()
        for batch in batches:
            for anchor, words in zip(batch.column("anchor").to_pylist(), batch.column("words").to_pylist()):
                seen[anchor] += len(words) - window + 1
        assert max(seen.values(), default=0) <= 200
        return compare(iter(batches), window)

    monkeypatch.setattr(repeats, "_recurring", bounded)
    monkeypatch.setattr(repeats, "GROUP_WINDOWS", 200, raising=False)
    got = {r["doc_id"]: (r["n_removed"], r["kept"]) for r in repeats.cut_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS)).collect()}
    assert got == {d: (0, text) for d, text in enumerate(texts)} | {0: (80, ""), 1: (80, ""), 60: (80, "more"), 61: (80, "other")}


def test_near_duplicates_equal_brute_force(docs, none):
    rows = corpus()
    sets = []
    for _, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[k : k + 4]) for k in range(len(words) - 3)} or ({tuple(words)} if words else set()))
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]) and group[i] != group[j]:
                old = group[i]
                group = [group[j] if g == old else g for g in group]
    names = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in set(group)}
    want = collections.Counter((i, len(s), names[g] if s else i) for (i, _), s, g in zip(rows, sets, group))
    assert collections.Counter(tuple(r)[:3] for r in near_dedup.near_duplicates(docs, 4).collect()) == want
    assert near_dedup.near_duplicates(none).count() == 0


def test_near_duplicates_behind_larger_families_on_one_template_are_linked(spark):
    body = " ".join(f"t{i}" for i in range(103))
    footer = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    texts = [f"{body} {footer(f'f{family}_', 14)} v{copy}" for family in range(6) for copy in range(12)]
    texts += [f"{body} {footer(name, 11)}" for name in "xy"]
    got = [r["component_id"] for r in near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(texts)), DOCS), 4).orderBy("doc_id").collect()]
    assert got == [12 * family for family in range(6) for _ in range(12)] + [72, 72]


def test_changed_benchmark_passages_are_found(spark, none):
    rng = random.Random(9)
    words = [f"t{i}" for i in range(3000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randint(15, 50)))) for i in range(20)] + [(98, None), (99, "")]
    rows = [(i, " ".join(rng.choices(words, k=300))) for i in range(60)]
    for i in range(20):
        item = items[i][1].split()
        if i % 2:
            item[7] = "other"
            del item[10]
        rows[i] = (i, rows[i][1] + " " + ", ".join(item).upper() + (" end" if i % 3 else ""))
    found = decontaminate.find_leaks(spark.createDataFrame([*rows, (None, None), (70, "")], DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {(r["doc_id"], r["item_id"], r["edits"]) for r in found.collect()} == {(i, i, 2 * (i % 2)) for i in range(20)}
    assert decontaminate.find_leaks(none, spark.createDataFrame(items, "item_id long, text string")).count() == 0


def test_articles_are_read_without_what_surrounds_them(spark):
    page = (
        "<html><head><title>T</title><script>var a='<p>no</p>';</script></head><body><nav><a href=/>Home</a></nav><div class='cookie notice'>ok?</div>"
        "<article><h1>Head {n}</h1><p>One &amp;\n two <b>bold</b>{n}<p>Next<ul><li>item</ul><div class=comments><p>Me too</p></div></article>"
        "<aside>Side</aside><form>Go</form><footer>&copy; us</footer></body></html>"
    )
    plain = "<body><div><a href=/>Home</a></div><div>Always here</div><p>Body {n} {n}</p></body>"
    pages = [(n, "http://a.com/", page.replace("{n}", str(n))) for n in range(4)] + [(10 + n, "http://b.com/", plain.replace("{n}", f"n{n}")) for n in range(4)]
    pages += [(20, None, None), (21, "http://a.com/", "")]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got[2] == "Head 2\n\nOne & two bold2\n\nNext\n\nitem"
    assert got[11] == "Body n1 n1" and got[20] == got[21] == ""


def test_an_article_within_labelled_elements_is_read():
    around = '<form><div class="layout has-sidebar sidebar"><article class="post comments-open"><p>Text</p></article></div></form>'
    assert wrappers.main_text(around, True, set()) == "Text"
    own = '<article class="promo"><p>Text</p><div class="comments"><article><p>Me too</p></article></div></article><aside><article>More</article></aside>'
    assert wrappers.main_text(own, True, set()) == "Text"


def test_only_texts_constant_on_all_pages_of_a_host_are_template(spark):
    pages = [(10 + n, "http://b.com/", f"<body><h1>Head {n}</h1><p>{'Shared' if n % 3 == 0 else f'Own {n}'}</p></body>") for n in range(12)]
    pages += [(30 + n, "http://c.com/", f"<body><h1>Head {n}</h1><p>Same</p></body>") for n in range(2)]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    want = {10 + n: f"Head {n}\n\n" + ("Shared" if n % 3 == 0 else f"Own {n}") for n in range(12)}
    assert got == want | {30 + n: f"Head {n}\n\nSame" for n in range(2)}


def test_template_texts_inside_the_article_are_left_out(spark):
    notice = "<article><h1>Head {n}</h1><p>Body {n}</p><div>Buy now</div></article>"
    pages = [(n, "http://a.com/", notice.replace("{n}", f"n{n}")) for n in range(5)]
    pages += [(40 + n, "http://d.com/", "<article><p>Copy</p></article>") for n in range(5)]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {n: f"Head n{n}\n\nBody n{n}" for n in range(5)} | {40 + n: "Copy" for n in range(5)}


def test_passages_that_differ_in_one_word_stay(spark):
    same = [f"w{i}" for i in range(34)]
    # these two words agree in half of their hash
    texts = [" ".join([*same[:20], word, *same[20:]]) for word in ("item77793", "item379522")]
    rows = repeats.cut_repeats(spark.createDataFrame(list(enumerate(texts)), DOCS), 35).collect()
    assert [r["n_removed"] for r in rows] == [0, 0]


def test_runs_of_unshared_anchors_are_dropped_before_any_join(spark):
    passage = " ".join(f"p{i}" for i in range(40))
    texts = [" ".join(f"d{d}_{i}" for i in range(200)) for d in range(50)] + [passage + " x", "y " + passage]
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "key long, text string")
    runs = repeats._runs(rows, 35, "anchor", "key")
    shared = runs.groupBy("anchor").count().where("count > 1").select("anchor").cache()
    left = repeats._runs(rows, 35, "anchor", "key", marks=repeats._marks(shared))
    want = {tuple(r) for r in runs.join(shared, "anchor").collect()}
    got = {tuple(r) for r in left.collect()}
    assert want and want <= got and len(got) < len(want) + runs.count() / 4


def test_short_benchmark_items_are_found(spark):
    items = [(1, "alpha"), (2, "one two"), (3, "a1 b1 c1 d1 e1"), (4, "q1 q2 q3 q4 q5 q6"), (5, "...")]
    texts = ["x Alpha, y", "one two", "one three two", "z a1 b1 other d1 e1 z", "a1 other d1 e1", "q1 q2 q3 new q5 q6", "q1 q2 x q4 y q6", ""]
    found = decontaminate.find_leaks(spark.createDataFrame(list(enumerate(texts)), DOCS), spark.createDataFrame(items, "item_id long, text string"))
    assert {tuple(r) for r in found.collect()} == {(0, 1, 0), (1, 2, 0), (3, 3, 1), (5, 4, 1)}


def test_headings_stay_though_all_pages_share_them(spark):
    page = "<article><h1>Daily <b>report</b></h1><p>Text {n}</p><div>Buy now</div></article>"
    pages = [(n, "http://a.com/", page.replace("{n}", str(n))) for n in range(4)]
    got = {r["page_id"]: r["text"] for r in wrappers.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {n: f"Daily report\n\nText {n}" for n in range(4)}


def test_trust_spreads_until_settled(spark):
    import numpy as np

    n = 40
    chain = [(f"h{i}", f"h{i + 1}", 1 + i % 3) for i in range(n - 1)] + [(f"h{i}", f"h{i}", 1) for i in range(n)]
    links = spark.createDataFrame(chain, "source string, target string, links long")
    seeds = spark.createDataFrame([("h0", 5.0, 0.0), (f"h{n - 1}", 0.0, 2.0)], "host string, trust double, distrust double")
    counts = np.zeros((n, n))
    for a, b, k in chain:
        counts[int(a[1:]), int(b[1:])] += k
    solve = lambda m, seed: np.linalg.solve(np.eye(n) - url_filter.DAMPING * (m / m.sum(1, keepdims=True)).T, (1 - url_filter.DAMPING) * seed)
    want = solve(counts, np.eye(n)[0] * 5), solve(counts.T, np.eye(n)[-1] * 2)
    got = {r["host"]: r for r in url_filter.propagate(links, seeds).collect()}
    assert max(abs(got[f"h{i}"][kind] - amounts[i]) for kind, amounts in zip(("trust", "distrust"), want) for i in range(n)) < 0.005
    pages = spark.createDataFrame([("a.com", "<a href='//B.com/x'> <a href=http://c.com> <a href='/d.com'>")], "host string, html string")
    assert {r["target"] for r in url_filter.host_links(pages).collect()} == {"a.com", "b.com", "c.com"}


def test_columns_of_the_same_names_are_replaced(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    frame = spark.createDataFrame([(1, "a b")], DOCS).selectExpr("*", "'x' as score", "'x' as decoded")
    scored = toxicity.score_toxicity(frame, toxicity.train(["a"], [0]))
    assert 0 <= scored.first()["score"] < 0.5
    assert bytes(byte_bpe.decode_tokens(byte_bpe.encode_documents(frame, path, PATTERN), path, PATTERN).first()["decoded"]) == b"a b"


def least_edits(item, text):
    """Fewest edits that turn ``item`` into a run of words of ``text``, cell by cell."""
    row = [0] * (len(text) + 1)
    for i, word in enumerate(item, 1):
        last, row = row, [i]
        for j, other in enumerate(text):
            row.append(min(last[j] + (word != other), last[j + 1] + 1, row[j] + 1))
    return min(row)


def test_benchmark_items_are_found_as_by_comparing_all_pairs(spark):
    rng = random.Random(3)
    words = [f"k{i}" for i in range(150)]
    items = [rng.choices(words, k=rng.choice([3, 5, 7, 9, 10, 14, 25, 40])) for _ in range(48)]
    texts = [rng.choices(words, k=5), ["the"] * 30]
    for n, item in enumerate(items):
        changed = list(item)
        # as many edits as an item of this size may have, and one more in every fourth text
        for k in range(len(item) // 5 + (n % 4 == 3)):
            at = rng.randrange(len(changed))
            changed[at : at + rng.randint(0, 1)] = rng.choice([[], [f"new{k}"]])
        texts.append(rng.choices(words, k=rng.choice([0, 20])) + changed + rng.choices(words, k=rng.choice([0, 20])))
    pairs = {(d, i): least_edits(item, text) for d, text in enumerate(texts) for i, item in enumerate(items)}
    want = {(d, i, edits) for (d, i), edits in pairs.items() if edits <= len(items[i]) // 5}
    docs, benchmark = ([(n, " ".join(t)) for n, t in enumerate(rows)] for rows in (texts, items))
    found = decontaminate.find_leaks(spark.createDataFrame(docs, DOCS), spark.createDataFrame(benchmark, "item_id long, text string"))
    got = {tuple(r) for r in found.collect()}
    # the search may miss a few changed items, but reports no false one
    assert got <= want and len(got) >= 0.95 * len(want) and len(want) >= 36
    assert {g for g in want if g[2] == 0} <= got
