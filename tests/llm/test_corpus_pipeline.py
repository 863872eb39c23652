"""The whole corpus pipeline on a small folder of tables, one planted case for each stage.

All texts are made up for the test.
"""

from __future__ import annotations

import base64
import random

import tiktoken

import corpus_pipeline
from patronage.llm import jobs, token_counts


def test_each_stage_takes_out_its_own_and_leaves_clean_documents(spark, tmp_path):
    rng = random.Random(11)
    words = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "re", "su") for b in ("tan", "vel", "sor", "dun") for c in "aeiou"]
    text = lambda n=60: " ".join(rng.choices(words, k=n))
    docs = {i: text() for i in range(300)}
    rude = {i: text(30) + " blockhead blockheads" for i in range(300, 360)}
    item = text(30)
    long = text(200).split()
    planted = {
        1000: docs[0] + " \n", 1001: " ".join(long), 1002: " ".join([*long[:100], "changed", *long[101:]]),
        1003: f"{text(20)} {item} {text(20)}", 1004: text() + " blockheads blockhead", 1005: None, 1006: "",
    }
    rows = [(i, t, "en", "made up", None if t is None else len(t), "kept") for i, t in (docs | rude | planted).items()]
    save = lambda rows, schema, name: spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / f"{name}.parquet"))
    save(rows, "doc_id long, text string, lang string, source string, n_chars long, row string", "documents")
    save([(i, 0, int(i >= 300)) for i in (docs | rude)], "doc_id long, quality int, toxic int", "labels")
    save([(1, item)], "item_id long, text string", "benchmark")

    left = {r["doc_id"]: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    near = {1001, 1002} & left.keys()
    # of the copies the longer text stays, of the null and the empty text one
    assert left.keys() - near - {1005, 1006} == (docs.keys() - {0}) | {1000}
    assert len(near) == 1 and len({1005, 1006} & left.keys()) == 1
    assert [name for name, _ in corpus_pipeline.STAGES][0] == "toxicity" and left[5]["row"] == "kept"

    with open(jobs.tokenizer_file(f"{jobs.TOKENIZER}.tiktoken"), "rb") as f:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, f.read().splitlines())}
    theirs = tiktoken.Encoding("own", pat_str=token_counts.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    assert all(r["token_ids"] == theirs.encode_ordinary(r["text"] or "") and r["n_tokens"] == len(r["token_ids"]) for r in left.values())
