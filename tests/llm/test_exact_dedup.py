"""Groups of equal texts against a plain grouping."""

import re
from collections import defaultdict

from pyspark.sql import functions as F

from encore.llm import exact_dedup
from tests.llm.rows import TEXTS, documents

COPIES = [(20, "a b  c"), (21, "abc"), (22, "ab\tc"), (23, "ab c "), (24, "abd"), (25, "é é"), (26, "éé")]


def expected(texts):
    groups = defaultdict(list)
    for i, text in texts:
        text = text or ""
        groups[re.sub("[\x20\x09-\x0D]", "", text)].append((-len(text), i is None, i or 0))
    out = []
    for members in groups.values():
        _, none, keep = min(members)
        out += [(None if n else i, None if none else keep, len(members)) for _, n, i in members]
    return sorted(out, key=str)


def check(found, texts):
    rows = found.collect()
    assert sorted(((r["doc_id"], r["keep_id"], r["group_size"]) for r in rows), key=str) == expected(texts)
    groups = defaultdict(int)
    for r in rows:
        groups[r["keep_id"], r["group_size"]] += r["kept"]
        assert not r["kept"] or r["doc_id"] == r["keep_id"]
    distinct = {re.sub("[\x20\x09-\x0D]", "", t or "") for _, t in texts}
    assert sum(groups.values()) == len(distinct)


def test_groups_of_odd_documents(spark):
    check(exact_dedup.copy_report(documents(spark, TEXTS + COPIES)), TEXTS + COPIES)


def test_equal_digests_are_told_apart_by_the_full_text(spark):
    texts = TEXTS + COPIES
    check(exact_dedup.group_copies(documents(spark, texts), digest=lambda t: F.substring(t, 1, 1)), texts)


def test_dropping_copies_keeps_columns(spark):
    docs = documents(spark, TEXTS + COPIES)
    kept = exact_dedup.drop_copies(docs)
    assert kept.schema == docs.schema
    texts = [re.sub("[\x20\x09-\x0D]", "", r["text"] or "") for r in kept.collect()]
    assert sorted(texts) == sorted({re.sub("[\x20\x09-\x0D]", "", t or "") for _, t in TEXTS + COPIES})
    assert exact_dedup.copy_report(documents(spark, [])).count() == 0


def test_state_goes_on_with_new_arrivals(spark, scratch):
    arrivals = lambda rows: spark.createDataFrame(
        rows, "digest string, n_chars int, minus_id bigint, _file bigint, _row bigint")
    folder, state = f"{scratch}/in", f"{scratch}/state"
    arrivals([("x", 3, -5, 0, 0), ("y", 1, -1, 0, 1)]).write.parquet(folder)
    exact_dedup.digest_state(arrivals([]), folder, state).count()
    arrivals([("x", 3, -2, 1, 0)]).write.mode("append").parquet(folder)
    held = {r["digest"]: (r["best"]["minus_id"], r["group_size"])
            for r in exact_dedup.digest_state(arrivals([]), folder, state).collect()}
    assert held == {"x": (-2, 2), "y": (-1, 1)}
