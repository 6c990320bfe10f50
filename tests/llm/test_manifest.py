"""The manifest against a tree built whole in plain Python, and the verification of changed rows."""

from hashlib import sha256

import pytest
from pyspark.sql import functions as F

from ticketyard.llm.manifest import folded, manifest, siblings, verify

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, root string"


def digest(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    doc_id, text, lang, source, n_chars, _ = row
    return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(leaves, fanout):
    """The root, and the joined siblings of every leaf."""
    nodes, members, proofs = list(leaves), [[i] for i in range(len(leaves))], ["" for _ in leaves]
    while len(nodes) > 1:
        for at in range(len(nodes)):
            first = at - at % fanout
            others = "".join(nodes[i] for i in range(first, min(first + fanout, len(nodes))) if i != at)
            for i in members[at]:
                proofs[i] += others
        members = [sum(members[i:i + fanout], []) for i in range(0, len(nodes), fanout)]
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0], proofs


def expected(rows, fanout):
    groups = {}
    for row in rows:
        groups.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, leaf(row)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    built = {lang: tree([x[2] for x in sorted(groups[lang])], fanout) for lang in order}
    root, above = tree([built[lang][0] for lang in order], fanout)
    return sorted((d if known else -1, digest_, built[lang][0], root, proof + upper)
                  for lang, upper in zip(order, above)
                  for (known, d, digest_), proof in zip(sorted(groups[lang]), built[lang][1]))


def made_up_rows():
    """Made-up documents in groups of very different sizes, with missing values, a repeated row and a long text."""
    rows = [(3 * i, f"text {i}", ["en", "en", "en", "fr", None, "Z"][i % 6], "s" if i % 5 else None, i, "clash")
            for i in range(230)]
    odd = [(9_007_199_254_740_993, "é" * 50_000, "é", None, None, None), (None, None, "en", None, None, None)]
    return [*rows, *odd, rows[0], rows[0]]


@pytest.mark.parametrize("fanout, partition_leaves", [(2, 1), (2, 8), (3, 9), (2, 4096), (5, 2)])
def test_roots_and_proofs_are_those_of_one_whole_tree(spark, fanout, partition_leaves):
    rows = made_up_rows()
    found = manifest(spark.createDataFrame(rows, SCHEMA), fanout=fanout, partition_leaves=partition_leaves)
    found = found.select(F.coalesce("doc_id", F.lit(-1)), "leaf", "subroot", "root", siblings(F.col("proof")),
                         folded(F.col("leaf"), F.col("proof")).alias("again")).collect()
    assert sorted(tuple(r)[:5] for r in found) == expected(rows, fanout)
    assert all(r["again"] == r["root"] for r in found)


def test_changed_and_unknown_rows_do_not_verify(spark):
    rows = made_up_rows()
    known = manifest(spark.createDataFrame(rows, SCHEMA), partition_leaves=16)
    changed = [(*r[:4], r[4] + 1, r[5]) if r[4] and r[4] % 7 == 0 else r for r in rows]
    changed.append((1, "new", "en", None, None, None))
    found = verify(spark.createDataFrame(changed, SCHEMA), known).collect()
    assert len(found) == len(changed)
    assert {r["doc_id"] for r in found if not r["verified"]} == {3 * i for i in range(7, 230, 7)} | {1}


def test_an_empty_table_and_a_single_row(spark):
    docs = spark.createDataFrame(made_up_rows()[:1], SCHEMA)
    assert manifest(docs.limit(0)).count() == 0
    only = manifest(docs).first()
    assert only["leaf"] == only["subroot"] == only["root"] and only["proof"] == []
