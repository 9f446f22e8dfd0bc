import hashlib

from pyspark.sql import functions as F

from innsight.llm.manifest import audit_rows


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(*values):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(nodes):
    """Top of a tree and, for each leaf, the siblings before and after it by level."""
    paths, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        runs = [nodes[i : i + 8] for i in range(0, len(nodes), 8)]
        for path, i in zip(paths, range(len(own)), strict=True):
            run, place = runs[own[i] // 8], own[i] % 8
            path.append((run[:place], run[place + 1 :]))
            own[i] //= 8
        nodes = [digest(*run) for run in runs]
    return nodes[0], paths


def plain(rows):
    """What the audit returns for ``(doc_id, lang, text, received)``."""
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    members = [sorted((r for r in rows if r[1] == g), key=lambda r: (r[0] is not None, r[0], bytes.fromhex(leaf(r[0], r[2])))) for g in langs]
    trees = [tree([leaf(r[0], r[2]) for r in m]) for m in members]
    root, above = tree([t[0] for t in trees])
    out = []
    for group, (subroot, paths), rest in zip(members, trees, above, strict=True):
        for (doc, lang, text, received), path in zip(group, paths, strict=True):
            folded = leaf(doc, received)
            for before, after in path + rest:
                folded = digest(*before, folded, *after)
            proof = "".join(h for before, after in path + rest for h in (*before, *after))
            out.append((doc, lang, leaf(doc, text), subroot, root, proof, folded, folded == root))
    return sorted(out, key=repr)


def audited(spark, rows):
    frame = spark.createDataFrame([(*r, 1, "x") for r in rows], "doc_id bigint, lang string, text string, got string, start int, leaf string")
    found = audit_rows(frame, "doc_id", "lang", [F.col("doc_id"), F.col("text")], [F.col("doc_id"), F.col("got")])
    return sorted(map(tuple, found.collect()), key=repr)


def test_proofs_equal_a_plain_tree(spark):
    sizes = {None: 3, "": 1, "en": 700, "de": 64, "fr": 65, "é": 8, "z": 9, "a": 1, "b": 2, "c": 1}
    rows = []
    for lang, size in sizes.items():
        rows += [(1000 - len(rows), lang, f"Text {i} 5:ü" * (i % 4) if i % 9 else None, None) for i in range(size)]
    rows = [(d, g, t, t if d % 3 else (t and t.lower())) for d, g, t, _ in rows]
    rows += [rows[5], rows[5], (None, "en", "no id", "no id"), (None, "en", None, ""), (7, "en", "same id", "changed")]
    assert audited(spark, rows) == plain(rows)


def test_few_rows(spark):
    assert audited(spark, []) == []
    assert audited(spark, [(1, "en", "A", "a")]) == plain([(1, "en", "A", "a")])
    same = [(1, None, "A", "A")] * 9
    assert audited(spark, same) == plain(same)
