"""The secret scanner's forest on a form of secrets that it was not trained on."""

import base64
import hashlib

from pulsewatch.llm.secret_scan import candidates, scan, train_scanner

# All tokens are made up from hashes for the test.
SECRET = {
    "password": lambda h: ("password=", h[:18], ""),
    "key": lambda h: ("api_key: ", base64.b64encode(bytes.fromhex(h[:32])).decode(), ""),
    "quoted": lambda h: ('"secret":"', h[:32], '"}'),
    "token": lambda h: ('token = "', h[:40], '"'),
}
HARMLESS = {
    "commit": lambda h: ("commit ", h[:40], ""),
    "etag": lambda h: ('etag "', h[:32], '"'),
    "invoice": lambda h: ("invoice ", "2026-" + str(int(h[:14], 16)), ""),
    "plain": lambda h: ("the password ", ["is", "must", "policy", "field"][int(h[0], 16) % 4], ""),
    "path": lambda h: ("file ", f"/usr/lib/python3/site-packages/module{int(h[0], 16)}", ""),
}


def findings(spark, kinds, count):
    rows = []
    for name, form in kinds.items():
        for i in range(count):
            lead, token, tail = form(hashlib.sha256(f"{name}{i}{count}".encode()).hexdigest())
            rows.append((len(rows), f"we met at noon {lead}{token}{tail} and went home", "site", token, name in SECRET))
    return spark.createDataFrame(rows, "doc_id long, text string, source string, finding string, is_secret boolean")


def test_forest_finds_a_form_that_it_was_not_shown(spark):
    shown = {k: f for k, f in (SECRET | HARMLESS).items() if k != "token"}
    model = train_scanner(findings(spark, shown, 60))
    new = findings(spark, {"token": SECRET["token"]} | HARMLESS, 40)
    judged = scan(new, model).join(new.withColumnRenamed("is_secret", "truth"), "doc_id").where("candidate = finding").collect()
    right = sum(r.is_secret and r.truth for r in judged)
    assert sum(r.truth for r in judged) == 40
    recall, precision = right / 40, right / max(1, sum(r.is_secret for r in judged))
    assert recall >= 0.9 and precision >= 0.9, (recall, precision)


def test_without_examples_nothing_is_judged(spark):
    docs = findings(spark, SECRET, 2)
    assert train_scanner(docs.limit(0)) is None and train_scanner(docs) is None
    found = scan(docs, None)
    assert found.count() >= 8 and found.where("is_secret is not null or secret_probability is not null").count() == 0
    assert scan(docs.limit(0), None).count() == 0


def test_columns_of_any_name_are_kept(spark):
    docs = spark.createDataFrame(
        [("password=### token=a1b2c3d4e5f6a7b8", "s", 1, 2, 3, 4)], "text string, source string, word int, lead int, path int, length int"
    )
    rows = candidates(docs).orderBy("candidate").collect()
    # "token" follows a password, so the forest is asked about it; "###" has no letter or digit.
    assert sorted(r.candidate for r in rows) == ["a1b2c3d4e5f6a7b8", "token"]
    assert (rows[0].word, rows[0].lead, rows[0].path, rows[0].length) == (1, 2, 3, 16.0)
