"""The corpus pipeline on a small made-up corpus, and the registered operators over whole tables."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from tallybook.llm import queries
from tallybook.storage import stored

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
LABELS = "doc_id long, toxic int, quality int"


def corpus():
    """Documents by kind. The marked texts hold made-up words in place of insults."""
    draw = random.Random(4)
    words = lambda n: [f"w{draw.randrange(5000)}" for _ in range(n)]
    clean = {i: " ".join(words(draw.randrange(40, 400))) for i in range(200)}
    toxic = {i: " ".join(sum(([w, draw.choice(["zorgish", "blarfy", "you grumphead"])] for w in words(40)), [])) for i in range(200, 280)}
    exact = {300 + i: clean[i].replace(" ", "  ", 3) for i in range(12)}
    near = {400 + i: clean[i] + f" extra{i}" for i in range(20, 32)}
    return clean, toxic, exact, near


def write(spark, folder, documents, labels):
    spark.createDataFrame(documents, DOCS).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, LABELS).write.parquet(f"{folder}/labels.parquet")


def test_pipeline_filters_mixes_and_packs(spark, tmp_path, monkeypatch):
    clean, toxic, exact, near = corpus()
    texts = clean | toxic | exact | near
    rows = [(i, t, "en", "abc"[i % 3], len(t)) for i, t in texts.items()]
    write(spark, tmp_path, rows, [(i, int(i in toxic), 1) for i in texts])
    kept = {}

    def noted(df, name):
        kept[name] = stored(df, name)
        return kept[name]

    monkeypatch.setattr(corpus_pipeline, "stored", noted)
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    ids = {name: {r.doc_id for r in df.select("doc_id").collect()} for name, df in kept.items()}
    assert all(kept[name].columns == corpus_pipeline.COLUMNS for name in list(kept)[:-1])
    assert ids["toxicity"] == set(texts) - set(toxic)
    assert ids["exact-copies"] == set(clean) | set(near)
    left = ids["near-copies"]
    longer = {i for i in near if len(clean[i - 400].split()) >= 40}
    assert all((i in left) + (i - 400 in left) == 1 for i in longer) and left | set(near) | {i - 400 for i in near} >= set(clean)
    assert ids["source-mix"] <= left and ids["packing"] == ids["source-mix"]

    judge = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    places, whole = defaultdict(list), set()
    for r in packed:
        places[r.sequence_id].append((r.offset, r.length))
        found = np.frombuffer(r.ids, "<u4").tolist()
        if r.start == 0 and found[-1] == queries.END_OF_DOCUMENT:
            whole.add((r.doc_id, judge.decode(found[:-1])))
    assert whole >= {(r.doc_id, r.text) for r in kept["source-mix"].where("n_chars < 1000").collect()}
    for parts in places.values():
        ends = [0, *np.cumsum([n for _, n in sorted(parts)])]
        assert [o for o, _ in sorted(parts)] == ends[:-1] and ends[-1] <= 1024


def test_pipeline_of_no_documents(spark, tmp_path):
    write(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0


@pytest.mark.parametrize(("run", "table", "key"), [
    (queries.page_archives, "pages", "page_id"), (queries.judged_urls, "pages", "page_id"), (queries.near_duplicates, "documents", "doc_id"),
    (queries.mixed_sources, "documents", "doc_id"), (queries.toxicity_scores, "documents", "doc_id"), (queries.quality_scores, "documents", "doc_id"),
    (queries.exact_copies, "documents", "doc_id"), (queries.license_notices, "documents", "doc_id"),
], ids=lambda x: getattr(x, "__name__", None))
def test_each_row_of_the_table_has_one_result(spark, feeds_dirs, run, table, key):
    folder = feeds_dirs["sf0.001"]
    given = [r[0] for r in queries.table(spark, folder, table).select(key).collect()]
    assert sorted(r[0] for r in run(spark, folder).select(key).collect()) == sorted(given)


def test_packed_pieces_cover_every_document(spark, feeds_dirs):
    folder, pieces = feeds_dirs["sf0.001"], defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r.doc_id].append((r.start, r.length))
    assert set(pieces) == {r.doc_id for r in queries.table(spark, folder, "documents").select("doc_id").collect()}
    assert all(sorted(p)[0][0] == 0 and all(a + n == b for (a, n), (b, _) in zip(sorted(p), sorted(p)[1:])) for p in pieces.values())
