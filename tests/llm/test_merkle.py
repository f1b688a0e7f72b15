"""The tree of all documents against a plain recursive one, on small made-up tables."""

import hashlib
import zlib

import pytest

from linkpulse.llm import merkle

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, grp int, root string"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def fold(nodes, siblings):
    """Root above ``nodes``; adds to the siblings of each leaf, given as lists of leaf numbers per node."""
    members = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for a in runs:
            for k in range(a, min(a + 8, len(nodes))):
                for i in members[k]:
                    siblings[i].append((nodes[a:k], nodes[k + 1:a + 8]))
        nodes, members = [h(*nodes[a:a + 8]) for a in runs], [sum(members[a:a + 8], []) for a in runs]
    return nodes[0]


def plain_manifest(rows):
    """{row number: (leaf, subroot, root, proof, folded root)} for rows (doc_id, text, lang, source, n_chars)."""
    leaf = [h(*map(field, (r[0], r[3], r[2], r[4], r[1]))) for r in rows]
    groups = sorted({r[2] for r in rows}, key=lambda g: (g is not None, (g or "").encode()))
    subroots, shared, order = [], {}, {}
    for g in groups:
        order[g] = sorted((i for i, r in enumerate(rows) if r[2] == g),
                          key=lambda i: (rows[i][0] is not None, rows[i][0] or 0, leaf[i]))
        own = [[] for _ in order[g]]
        subroots.append(fold([leaf[i] for i in order[g]], own))
        shared |= dict(zip(order[g], own))
    top = [[] for _ in groups]
    root = fold(subroots, top)
    out = {}
    for g, subroot, above in zip(groups, subroots, top):
        for i in order[g]:
            path = shared[i] + above
            r, now = rows[i], leaf[i]
            if r[0] is not None and zlib.crc32(str(r[0]).encode()) % 3 == 0 and r[1] is not None:
                text = "".join(c.lower() if "A" <= c <= "Z" else c for c in r[1])
                now = h(*map(field, (r[0], r[3], r[2], r[4], text)))
            for left, right in path:
                now = h(*left, now, *right)
            out[i] = (leaf[i], subroot, root, h(*[d for left, right in path for d in left + right]), now)
    return out


def made_up(n, langs):
    texts = ["Ähre Über ALLEM", "plain", "", None, "İstanbul \r\n\x00 X", "Long " * 3000]
    return [(i * 7 % (n + 3), texts[i % 6], langs[i % len(langs)], None if i % 5 else "a:1", i if i % 4 else None)
            for i in range(n)]


@pytest.mark.parametrize("block_levels, rows", [
    (4, made_up(70, ["en", None, "é", "z", "en", "en"])),
    (1, made_up(600, ["en"] * 8 + [None, "fr"])),          # small blocks: several levels of them
    (1, made_up(150, [f"l{i}" for i in range(90)])),        # more groups than fit one block
    (4, [(5, "Same", "en", None, 4)] * 9 + [(None, "No id", "en", None, 1), (None, None, None, None, None)]),
    (4, [(1, "A", "en", "s", 1)]),
])
def test_every_version_matches_a_plain_tree(spark, block_levels, rows):
    docs = spark.createDataFrame([r + ("x", 1, "y") for r in rows], SCHEMA).repartition(5)
    result = merkle.manifest(docs, merkle.lower_cased_thirds, levels=block_levels)
    got = sorted((r.doc_id is not None, r.doc_id or 0, r.leaf, r.subroot, r.root, r.proof_sha256, r.folded_root)
                 for r in result.collect())
    want = sorted((rows[i][0] is not None, rows[i][0] or 0, *v) for i, v in plain_manifest(rows).items())
    assert got == want
    assert all(r.verified == (r.folded_root == r.root) for r in result.collect())


def test_a_version_copies_only_the_ancestors(spark):
    docs = spark.createDataFrame([r + ("x", 1, "y") for r in made_up(100, ["en"])], SCHEMA)
    rows = merkle.manifest(docs, merkle.lower_cased_thirds).collect()
    assert {len(r.copied) for r in rows} == {3}        # 100 leaves: 13, 2 and 1 nodes above them
    assert all(r.copied[-1] == r.folded_root for r in rows)
    assert {r.verified for r in rows} == {True, False}


def test_no_documents_give_no_rows(spark):
    assert merkle.manifest(spark.createDataFrame([], SCHEMA)).collect() == []
