"""All credentials in this module are fake test data and grant no access."""

import base64
import hashlib
import re
import string
from random import Random

from stopwise.llm.queries import secret_findings
from stopwise.llm.secret_scan import find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    assert_clashing_columns_survive,
    documents,
    stored,
    with_clashing_columns,
)
from tests.support import assert_same_rows, collect_rows

SAMPLE_CODE = """def connect(host, port, retry_with_backoff=True):
    session = requests.Session()
    session.headers["Authorization"] = "Bearer {}"
    return session.get(f"https://{{host}}:{{port}}/status", timeout=retry_with_backoff and 30)
"""


def expected_pattern_spans(text: str | None) -> list[tuple]:
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment_pattern, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def novel_secret_doc_ids(spark, texts, **options) -> set[int]:
    findings_df = find_secrets(documents(spark, enumerate(texts)), **options)
    return {
        doc_id
        for doc_id, in collect_rows(
            findings_df.where("exists(secrets, span -> span.kind = 'novel')"), "doc_id"
        )
    }


def test_sample_findings_match_reference_regexes(spark, sample_dir):
    rows = {row.doc_id: row for row in secret_findings(spark, sample_dir).collect()}
    for doc_id, text in stored(sample_dir, "documents", "doc_id", "text"):
        spans, row = expected_pattern_spans(text), rows[doc_id]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row[1:4] == tuple(
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        )
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert (
            ",".join(
                span for span in row.spans.split(",") if not span.startswith("novel")
            )
            == serialized_spans
        )
    assert any(row.n_novel for row in rows.values())


def test_pattern_boundaries_on_edge_case_texts(spark):
    random = Random(11)
    fragments = [
        "Api_Key",
        "TOKEN",
        "to\u212aen",
        "secret=",
        "\": '",
        " = ",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "a",
        "😀",
        "\n",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "é " * 300_000 + "f" * 16,
        *("".join(random.choices(fragments, k=14)) for _ in range(1500)),
    ]
    rows = find_secrets(
        with_clashing_columns(documents(spark, [(None, text) for text in texts]))
    ).collect()
    actual = [
        (row.text, [span[:3] for span in row.secrets if span.kind != "novel"])
        for row in rows
    ]
    assert_same_rows(actual, [(text, expected_pattern_spans(text)) for text in texts])
    assert {span[0] for _, spans in actual for span in spans} == {
        "assign",
        "access",
        "hex",
    }
    assert_clashing_columns_survive(rows)


def test_flags_random_strings_as_novel_only_in_credential_context(spark):
    random = Random(12)
    tokens = [
        "".join(
            random.choices(string.ascii_letters + string.digits, k=16 + extra_length)
        )
        for extra_length in range(60)
    ]
    secret_texts = [SAMPLE_CODE.format(token) for token in tokens] + [
        f"postgres://admin:{tokens[0]}@db.example.com/main"
    ]
    assert novel_secret_doc_ids(
        spark, secret_texts + [f"the key is lost\nimage {token}" for token in tokens]
    ) == set(range(len(secret_texts)))


def test_flags_multiline_punctuated_and_single_case_secrets_as_novel(spark):
    random = Random(21)
    # The key, tokens and password are fake test data.
    key_lines = [base64.b64encode(random.randbytes(48)).decode() for _ in range(12)]
    token, lowercase_token, password = (
        key_lines[0][:32],
        "".join(random.choices(string.ascii_lowercase, k=32)),
        "x7!Kq#9z@Lm2$Pw4",
    )
    pem_lines = [
        "-----BEGIN RSA PRIVATE KEY-----",
        "Proc-Type: 4,ENCRYPTED",
        "",
        *key_lines,
        "-----END RSA PRIVATE KEY-----",
    ]
    cases = {
        "\n".join([*pem_lines, f"image {token[::-1]}"]): key_lines,
        f"credentials:\r\n\r\n{token}": [token],
        f"credentials:\n  user: bob\n  value: {token}\nimage: {key_lines[1]}": [token],
        f"the key, {'as was said, ' * 8}is {token}": [token],
        f'{{"password":"{password}"}}': [password],
        f"password = '{password} 8%'": [f"{password} 8%"],
        f"password={password}": [password],
        f"the password is {password}.": [password],
        f"Authorization: Bearer {lowercase_token}": [lowercase_token],
        f"Authorization: Bearer {lowercase_token.upper()}": [lowercase_token.upper()],
        f"Authorization: Bearer {'x' * 32}": [],
    }
    rows = collect_rows(
        find_secrets(documents(spark, enumerate(cases))), "text", "secrets"
    )
    assert {
        text: [text[span[1] : span[2]] for span in spans if span[0] == "novel"]
        for text, spans in rows
    } == cases


def test_identifiers_in_code_or_dictionary_are_not_flagged_as_novel(spark):
    names = [
        "retry_with_backoff",
        "YOUR_ACCESS_TOKEN_HERE",
        "defaultCredentialsProvider",
        "Qz7vTx2_Wk9pLm4_handle",
    ]
    texts = [SAMPLE_CODE.format(name) for name in names]
    assert novel_secret_doc_ids(spark, texts) == {3} and not novel_secret_doc_ids(
        spark, texts, identifiers=names[3:]
    )


def test_empty_input(spark):
    assert find_secrets(documents(spark, [])).isEmpty()
