"""Tests for secret scanning. All keys, passwords, users and hosts are fake and grant no access."""

from __future__ import annotations

import random

from tests.llm import brute_force
from tests.llm.compare import assert_rows_equal_unordered, collect_rows
from tests.llm.samples import documents
from tests.support import create_df, collect_sorted_rows
from wellhouse.llm.credentials import STRONG_KINDS, find_secrets, redact_secrets

ACCESS_ID = "AKIA" + "MADEUP0123456789"
SECRET_KEY = "madeUp/" * 5 + "Key+0"


def collect_findings(spark, texts, **options):
    findings_by_id = dict(
        collect_rows(find_secrets(documents(spark, list(enumerate(texts))), **options))
    )
    return [findings_by_id[doc_id] for doc_id in range(len(texts))]


def strong(findings):
    return [
        (finding["kind"], finding["start"], finding["end"])
        for finding in findings
        if finding["kind"] in STRONG_KINDS
    ]


def test_strong_findings_match_reference(corpus):
    actual = [
        (doc_id, strong(findings))
        for doc_id, findings in collect_rows(find_secrets(corpus.docs))
    ]
    assert_rows_equal_unordered(
        actual,
        [(doc_id, brute_force.strong_secrets(text)) for doc_id, text in corpus.rows],
    )


def test_strong_findings_match_reference_on_fuzzed_input(spark):
    keywords = [
        "password",
        "PassWD",
        "secret",
        "ſecret",
        "to\u212aen",
        "TOKEN",
        "api_key",
        "ApiKey",
        "user",
        "pwd",
    ]
    fragments = [
        *keywords,
        *"=:= '\"\né😀",
        "://",
        "@",
        "abc",
        "0123456789ab",
        "0123456789ab" * 2,
        "AKIA",
        "ABCDEFGH" * 2,
    ]
    rng = random.Random(6)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(25))) for _ in range(4000)]
    assert list(map(strong, collect_findings(spark, texts))) == list(
        map(brute_force.strong_secrets, texts)
    )


def test_weak_candidates_require_nearby_complementary_part(spark):
    cases = {
        "user = alice": [],
        "pwd: ab!1": [],
        f"blob {SECRET_KEY}": [],
        "user = alice, host = db.example": [],
        "user = alice; pwd: ab!1": [("identifier", "alice"), ("secret", "ab!1")],
        "DB_HOST=db.example\nDB_PASS=x1": [
            ("endpoint", "db.example"),
            ("secret", "x1"),
        ],
        "user = alice\n \npwd: ab!1": [],
        "[one]\nuser = alice\n[two]\npwd: ab!1": [],
        "user = alice" + " filler" * 40 + " pwd: ab!1": [],
        f"😀 {ACCESS_ID} and {SECRET_KEY}": [
            ("access", ACCESS_ID),
            ("secret", SECRET_KEY),
        ],
        f"{ACCESS_ID}\n\n{SECRET_KEY}": [("access", ACCESS_ID)],
        "mysql://bob:pw@db.example:5432/x": [
            ("identifier", "bob"),
            ("secret", "pw"),
            ("endpoint", "db.example:5432"),
        ],
        f"see https://git.example/{'ab12' * 8}": [("hex", "ab12" * 8)],
        "login: bob token=abcdef1 at https://api.example/v1": [
            ("identifier", "bob"),
            ("assign", "abcdef1"),
            ("endpoint", "api.example"),
        ],
    }
    for (text, expected), findings in zip(
        cases.items(), collect_findings(spark, list(cases))
    ):
        assert [
            (finding["kind"], text[finding["start"] : finding["end"]])
            for finding in findings
        ] == expected, text


def test_max_distance_is_inclusive_and_credentials_are_grouped_by_scope(spark):
    at_limit, over_limit, two_scopes = collect_findings(
        spark, ["uid=a pwd=b", "uid=a  pwd=b", "uid=a pwd=b\n\nuid=c pwd=d"], reach=5
    )
    assert (
        len(at_limit),
        over_limit,
        [finding["credential"] for finding in two_scopes],
    ) == (2, [], [0, 0, 1, 1])


def test_scan_is_not_quadratic_in_candidates_per_scope(spark):
    [findings] = collect_findings(
        spark, ["uid=a pwd=b " * 30_000 + "a." * 100_000 + "x://" * 30_000]
    )
    assert len(findings) == 60_000


def test_redaction_removes_all_secrets_and_preserves_clean_rows(corpus):
    redacted_df = redact_secrets(corpus.docs)
    assert redacted_df.dtypes == corpus.docs.dtypes and redacted_df.count() == len(
        corpus.rows
    )
    assert find_secrets(redacted_df).filter("size(findings) > 0").isEmpty()
    clean_rows = [
        row
        for row in collect_rows(corpus.docs)
        if not brute_force.strong_secrets(row[1])
    ]
    assert_rows_equal_unordered(
        [
            row
            for row in collect_rows(redacted_df)
            if "[REDACTED]" not in (row[1] or "")
        ],
        clean_rows,
    )


def test_redaction_merges_overlapping_findings_and_updates_n_chars(spark):
    text = f'é user=bob token = "{"ab12" * 8}" end'
    docs = create_df(
        spark,
        "doc_id long, text string, n_chars long",
        [(1, text, len(text)), (2, None, 7)],
    )
    assert collect_sorted_rows(redact_secrets(docs, placeholder="*")) == [
        (1, 'é user=* token = "*" end', 24),
        (2, None, 7),
    ]
