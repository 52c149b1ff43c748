"""Source mixing, toxicity, web archives and licences on small invented rows."""

import hashlib
import random

import numpy as np
import pytest

from carelake.llm import shared, toxicity
from carelake.llm.licences import TEMPLATES, LicenceMatcher, scan_licences
from carelake.llm.mixing import mix, mixed_documents
from carelake.llm.web_archive import read_records, write_archive


def _targets(sizes, weights, most):
    """Water-filling one capped source after the other."""
    total, capped = sum(sizes), set()
    while True:
        open_ = [i for i in range(len(sizes)) if i not in capped]
        left = total - sum(most * sizes[i] for i in capped)
        level = left / sum(weights[i] for i in open_) if open_ else 0
        over = {i for i in open_ if weights[i] * level > most * sizes[i]}
        if not over:
            return [most * n if i in capped else weights[i] * level for i, n in enumerate(sizes)]
        capped |= over


def test_mix_meets_capped_targets(documents):
    rng = random.Random(5)
    rows = [(i, " w" * rng.randint(0, 30), rng.choice(["a", "b", "c", "é", None])) for i in range(300)]
    rows += [(400, "x y z", "tiny"), (401, None, "a"), (402, "", "empty"), (5, rows[5][1], rows[5][2])]
    docs = documents(*rows).selectExpr("*", "doc_id AS mix_order", "'kept' AS mix_rest", "1 AS row", "2 AS bin")
    found = mix(docs).collect()
    assert len(found) == len(rows)
    assert sorted((r["doc_id"], r["mix_order"], r["mix_rest"], r["size"]) for r in found) == sorted((r[0], r[0], "kept", 7) for r in rows)
    names = ["a", "b", "c", "empty", "tiny", "é", None]
    sizes = [sum(len((t or "").split()) for _, t, s in rows if s == name) for name in names]
    targets = _targets(sizes, [5, 2, 1, 5, 2, 1, 5], 3)
    for name, size, target in zip(names, sizes, targets):
        own = [r for r in found if r["source"] == name]
        assert {r["mix_source_size"] for r in own} == {size}
        assert own[0]["mix_target"] == pytest.approx(target)
        assert abs(sum(r["mix_taken"] for r in own) - target) <= max(r["mix_size"] for r in own) / 2 + 1
        assert all(r["mix_taken"] in [n * r["mix_size"] for n in range(4)] for r in own)
    key = lambda r: (r["doc_id"], r["mix_size"], r["mix_taken"])
    assert sorted(map(key, found)) == sorted(map(key, mix(docs.repartition(7)).collect()))
    copies = mixed_documents(docs)
    assert copies.columns == docs.columns
    assert {(r["doc_id"], r["text"]) for r in copies.collect()} <= {r[:2] for r in rows}
    assert sum(len((r["text"] or "").split()) for r in copies.collect()) == sum(r["mix_taken"] for r in found)
    assert mix(docs.limit(0)).count() == 0


def test_network_learns_toxic_words_and_finds_them_in_long_texts(spark, documents):
    # Made-up syllables; the rude words mark the toxic class.
    rng = random.Random(6)
    plain = lambda n: " ".join(rng.choice(["ba", "lo", "min"]) + rng.choice(["ra", "tel", "o"]) for _ in range(n))
    rude = lambda: rng.choice(["idiot", "stupid", "loser"])
    rows = [(i, plain(60) + (f" {rude()}, {rude()} " if i % 3 == 0 else " ") + plain(60)) for i in range(240)]
    labels = spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(200)] + [(900, None), (None, 1)], "doc_id long, toxic int")
    model = toxicity.fit(documents(*rows), labels)
    held = rows[200:] + [(300, plain(9000) + " stupid idiot loser " + plain(9000)), (301, plain(9000)), (302, None), (303, " ")]
    scores = {r["doc_id"]: r["toxicity"] for r in toxicity.with_toxicity(documents(*held), model).collect()}
    assert all((scores[i] >= 0.3) == (i % 3 == 0) for i, _ in rows[200:])
    assert scores[300] >= 0.3 > scores[301] and scores[302] == scores[303] == 0


def test_gradients_equal_finite_differences():
    rng, model = np.random.default_rng(3), toxicity.ToxicityModel.start(3)
    vectors = rng.standard_normal((4, toxicity.WINDOW, toxicity.CHAR_DIM + toxicity.WORD_DIM)).astype(np.float32)
    sizes, toxic, keep = np.array([toxicity.WINDOW, 5, 1, 0]), np.array([1, 0, 1, 0]), {}

    def logits(keep=None):
        gates = model.gates(vectors.reshape(-1, vectors.shape[2])).reshape(4, toxicity.WINDOW, -1)
        return model.run(gates, sizes, keep).astype(float)

    def loss():
        found = logits()
        return (np.logaddexp(0, found) - toxic * found).mean()

    slope = ((1 / (1 + np.exp(-logits(keep))) - toxic) / 4).astype(np.float32)
    found, by_vector = model.gradients(slope, vectors, keep)
    for name, values, gradient in [*((k, model.net[k], g) for k, g in found.items()), ("vectors", vectors, by_vector)]:
        values, gradient = values.reshape(-1), gradient.reshape(-1)
        for at in {int(np.abs(gradient).argmax()), *rng.integers(0, values.size, 10).tolist()}:
            old = values[at]
            values[at] = old + 0.01
            above = loss()
            values[at] = old - 0.01
            slope_here = (above - loss()) / 0.02
            values[at] = old
            assert gradient[at] == pytest.approx(slope_here, rel=0.02, abs=1e-4), (name, at)


def test_a_worker_keeps_one_thing_at_a_time():
    made = []

    def make(name):
        made.append(name)
        return [name]

    first = shared.kept_in_worker(make, "a")
    assert shared.kept_in_worker(make, "a") is first
    assert shared.kept_in_worker(make, "b") == ["b"]
    assert shared.kept_in_worker(make, "a") is not first
    shared.forget_kept()
    assert shared.kept_in_worker(make, "a") == ["a"] and made == ["a", "b", "a", "a"]
    shared.forget_kept()


def test_without_labels_no_text_is_toxic(spark, documents):
    model = toxicity.fit(documents((1, "a b")), spark.createDataFrame([], "doc_id long, toxic int"))
    assert toxicity.with_toxicity(documents((1, "any text")), model).first()["toxicity"] < 0.3


def test_web_archive_round_trip(spark):
    long, rows = "<p>é" * 50, []
    for i, html in enumerate([long, None, "", long, "short", "short", "x" * 300_000, long]):
        rows.append((10 - i, None if i == 2 else f"http://a.example/ {i}\r\nX: y", html, "extra"))
    folder, index = write_archive(spark.createDataFrame(rows, "page_id long, url string, html string, digest string"))
    found = {r["page_id"]: r for r in read_records(folder, index).collect()}
    assert len(found) == len(rows)
    for page_id, _, html, _ in rows:
        payload, r = (html or "").encode(), found[page_id]
        refers_to = 3 if html == long and page_id != 3 else None
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (r["record_type"], r["refers_to"]) == ("revisit" if refers_to else "response", refers_to)
        assert r["payload"] == (None if refers_to else payload)
    assert [r["page_id"] for r in read_records(folder, index.where("page_id = 4")).collect()] == [4]


def test_licence_is_own_or_from_the_nearest_folder(spark):
    apache, mit = "Licensed under the Apache License, Version 2.0.", "Released under the MIT License."
    files = [("LICENSE", mit), ("a/b/COPYING.txt", apache), ("a/b/c/d/x.py", "plain"), ("a/y.py", None),
             ("a/b/z.py", f"some code\n{mit}\nmore code " * 3), ("ab/w.py", ""), (None, "plain"), ("a/b/c/d/x.py", "plain")]
    rows = [(p, t, 1) for p, t in files]
    found = scan_licences(spark.createDataFrame(rows, "path string, text string, given int")).collect()
    assert sorted((str(r["path"]), str(r["licence"]), str(r["licence_from"])) for r in found) == sorted([
        ("LICENSE", "MIT", "LICENSE"), ("a/b/COPYING.txt", "Apache-2.0", "a/b/COPYING.txt"),
        ("a/b/c/d/x.py", "Apache-2.0", "a/b/COPYING.txt"), ("a/b/c/d/x.py", "Apache-2.0", "a/b/COPYING.txt"),
        ("a/y.py", "MIT", "LICENSE"), ("a/b/z.py", "MIT", "a/b/z.py"), ("ab/w.py", "MIT", "LICENSE"), ("None", "None", "None")])


def test_reserved_rights_override_the_folder_but_not_a_licence_beside_them(spark):
    bsd = next(text for name, text in TEMPLATES if name == "BSD")
    rows = [("LICENSE", "Released under the MIT License."), ("own.txt", "prose\nAll rights reserved.\nprose"),
            ("bsd.c", f"All rights reserved.\n\n{bsd}"), ("plain.txt", "prose on the rights of way")]
    found = {r["path"]: (r["licence"], r["licence_from"]) for r in scan_licences(spark.createDataFrame(rows, "path string, text string")).collect()}
    assert found == {"LICENSE": ("MIT", "LICENSE"), "own.txt": ("All-Rights-Reserved", "own.txt"),
                     "bsd.c": ("BSD", "bsd.c"), "plain.txt": ("MIT", "LICENSE")}


def test_every_template_matches_itself_and_prose_matches_none():
    matcher = LicenceMatcher(TEMPLATES, 0.8)
    assert all(matcher.best(f"intro\n{text}\nend")[0] == name for name, text in TEMPLATES)
    assert matcher.best("You may drive a car under this licence if you have passed the test.")[0] is None


def _wrapped(text, mark=""):
    import textwrap

    return "\n".join(mark + line for line in textwrap.wrap(text, 60))


MIT_TEXT = next(text for name, text in TEMPLATES if name == "MIT" and len(text) > 100)
GPL_HEADER = next(text for name, text in TEMPLATES if name == "GPL-3.0" and "either version" in text)


@pytest.mark.parametrize("text, licence", [
    ("This work is licensed under the GNU Lesser General Public License, version 3.", "LGPL-3.0"),
    ("This work is licensed under the GNU Affero General Public License, version 3.", "AGPL-3.0"),
    ("This work is licensed under the GNU General Public License, version 9.", None),
    ("Not released under the MIT License.", None),
    ("This code is no longer licensed\nunder the MIT License.", None),
    ("It isn't available under the MIT License. Licensed under the Apache License, Version 2.0.", "Apache-2.0"),
    (f"MIT License\n\nCopyright (c) 2020 Someone\n\n{_wrapped(MIT_TEXT)}\n\nTHE SOFTWARE IS PROVIDED AS IS", "MIT"),
    (f"/*\n * Copyright 2020 Someone\n *\n{_wrapped(MIT_TEXT, ' * ')}\n */\nint main() {{}}", "MIT"),
    (_wrapped(GPL_HEADER, "# "), "GPL-3.0"),
    ("MIT License", "MIT"), ("Licensed under the MIT license.", "MIT"), ("Released under the MIT licence.", "MIT"),
    ("// SPDX-License-Identifier: MIT", "MIT"), ("# SPDX-License-Identifier: GPL-3.0-or-later", "GPL-3.0"),
    ("Licensed under CC BY-NC 4.0.", "CC-BY-NC-4.0"), ("Licensed under CC BY-ND 4.0.", None),
    ("Er kam mit der Lizenz und with permission of the conditions.", None),
])
def test_notices_as_they_are_published(text, licence):
    assert LicenceMatcher(TEMPLATES, 0.8).best(text)[0] == licence
    assert LicenceMatcher(TEMPLATES, 0.8).best(f"some prose before\n\n{text}\n\nand after it")[0] == licence
