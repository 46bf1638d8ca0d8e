"""Test secret detection against reference regexes and injected random keys. All credentials are synthetic."""

import hashlib
import random
import re
import string
import uuid

import zstandard

from strandline.llm import plans
from strandline.llm.secret_scan import (
    REDACTED,
    find_secrets,
    build_identifier_dictionary,
    redact_secrets,
)
from tests.llm.corpus import make_documents_df, random_prose
from tests.support import assert_same_rows, random_text, read_table_rows, to_tuples

CODE = '''import os
from billing.gateway import GatewayClient, quarterly_ledger_v2

def connect(settings, retries=3):
    """Open a connection to the gateway, trying again if it is busy."""
    client = GatewayClient(host=settings.host, port=settings.port, retries=retries)
    {line}
    return client.open(quarterly_ledger_v2)
'''


def match_known_patterns(text: str) -> list[tuple]:
    assignment_pattern = r"""(?ai)(?:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    patterns = [
        ("assign", assignment_pattern, 6),
        ("access", "(AKIA[A-Z0-9]+)", 20),
        ("hex", "([0-9a-f]+)", 24),
    ]
    spans = [
        (kind, *m.span(1))
        for kind, regex, min_len in patterns
        for m in re.finditer(regex, text)
        if len(m[1]) >= min_len
    ]
    return sorted(spans, key=lambda span: span[1])


def test_known_patterns_match_reference_regexes(spark):
    rng = random.Random(0)
    tokens = [
        *"Password API_KEY apikey token ſecret = ' 😀 AKIA".split(),
        ": ",
        " ",
        "\n",
        "Z9" * 4,
        "a1" * 6,
    ]
    texts = ["".join(rng.choices(tokens, k=40)) for _ in range(400)]
    results = find_secrets(make_documents_df(spark, enumerate(texts))).collect()
    assert {kind for row in results for kind, *_ in row.secrets} >= {
        "assign",
        "access",
        "hex",
    }
    for doc_id, secrets in results:
        assert [
            secret[:3] for secret in secrets if secret.kind != "novel"
        ] == match_known_patterns(texts[doc_id])


def test_flags_random_keys_but_not_identifiers(spark):
    rng = random.Random(1)
    keys = [
        random_text(rng, rng.randrange(20, 60), string.ascii_letters + string.digits)
        for _ in range(60)
    ]
    non_secrets = [
        "DefaultAuthenticationProvider",
        "getUserSessionTimeout",
        "quarterly_ledger_v2",
        "GatewayClientFactory",
        "your_access_token_here_1",
        "Aa1" * 12,
    ]
    lines = [f'client.headers["Authorization"] = "Bearer {value}"' for value in keys]
    lines += [f'client.signing_key = "{keys[0]}"  # and again {"-" * 40} {keys[0]}']
    lines += [f"client.signing_key = {name}" for name in non_secrets] + [
        f'client.build_id = "{keys[1]}"'
    ]
    texts = [CODE.format(line=line) for line in lines]
    secrets_by_doc = {
        doc_id: [texts[doc_id][secret.start : secret.end] for secret in secrets]
        for doc_id, secrets in find_secrets(
            make_documents_df(spark, enumerate(texts))
        ).collect()
        if secrets
    }
    assert secrets_by_doc == {
        doc_id: [value] for doc_id, value in enumerate([*keys, keys[0]])
    }


def test_redacts_every_key_in_document_with_many_keys(spark):
    # The keys, settings and log lines are synthetic test data.
    rng, texts, expected = random.Random(4), [], []
    templates = [
        'signing_key_{n} = "{key}"',
        "2025-03-01 10:{n:02}:07 INFO request {trace} accepted\n2025-03-01 10:{n:02}:09 DEBUG session {key} opened",
    ]

    def generate_token(alphabet: str | None) -> str:
        return (
            random_text(rng, 32, alphabet)
            if alphabet
            else str(uuid.UUID(int=rng.getrandbits(128), version=4))
        )

    for alphabet in (
        string.ascii_letters + string.digits,
        string.ascii_lowercase + string.digits,
        None,
    ):
        for template in templates:
            entries = [
                {
                    "n": n,
                    "key": generate_token(alphabet),
                    "trace": generate_token(alphabet),
                }
                for n in range(40)
            ]
            for target, overrides in ((texts, {}), (expected, {"key": REDACTED})):
                lines = [template.format(**entry | overrides) for entry in entries]
                target.append(
                    CODE.format(
                        line="\n".join(
                            [*lines, "key_source = DefaultAuthenticationProvider"]
                        )
                    )
                )
    redacted_df = redact_secrets(make_documents_df(spark, enumerate(texts)))
    assert_same_rows(redacted_df.select("doc_id", "text"), list(enumerate(expected)))


def test_redacts_url_passwords_jwts_and_pem_keys(spark):
    rng = random.Random(3)
    parts = [
        random_text(rng, 64, string.ascii_letters + string.digits) for _ in range(25)
    ]
    secret_by_template = {
        "engine = connect('postgres://app:{}@db.example/main')": parts[0][:20],
        "headers = dict(auth='Bearer {}')": ".".join(parts[1:4]),
        "-----BEGIN PRIVATE KEY-----\n{}\n-----END PRIVATE KEY-----": "\n".join(parts),
    }
    docs_df = make_documents_df(
        spark,
        enumerate(
            CODE.format(line=line.format(value))
            for line, value in secret_by_template.items()
        ),
    )
    expected = [
        (i, CODE.format(line=line.format(REDACTED)))
        for i, line in enumerate(secret_by_template)
    ]
    assert_same_rows(redact_secrets(docs_df).select("doc_id", "text"), expected)


def test_redaction_handles_edge_case_rows(spark):
    secret = "0123456789abcdef" * 2
    long_text = random_prose(random.Random(2), 300_000)
    rows = [
        (1, None),
        (2, ""),
        (None, f"é token='{secret}' x"),
        (3, f"{long_text} {secret}"),
        (4, "clean"),
        (4, "clean"),
    ]
    expected = [
        (doc_id, text and text.replace(secret, REDACTED)) for doc_id, text in rows
    ]
    redacted_df = redact_secrets(make_documents_df(spark, rows))
    assert_same_rows(redacted_df, make_documents_df(spark, expected))
    assert [row.secrets for row in find_secrets(redacted_df).collect()] == [[]] * len(
        rows
    )


def test_empty_input_returns_no_rows(spark):
    assert (
        to_tuples(find_secrets(make_documents_df(spark, [])))
        == to_tuples(redact_secrets(make_documents_df(spark, [])))
        == []
    )


def test_plan_counts_and_hashes_known_pattern_spans(spark, study):
    expected = []
    for doc in read_table_rows(study, "documents"):
        spans = match_known_patterns(doc["text"])
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in ("assign", "access", "hex")
        ]
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        expected.append(
            (
                doc["doc_id"],
                *counts,
                hashlib.sha256(serialized_spans.encode()).hexdigest(),
            )
        )
    assert_same_rows(plans.secret_spans(spark, study).drop("spans"), expected)


def test_novelty_matches_compressed_size_increase_per_character(spark):
    rng = random.Random(7)
    keys = [
        random_text(rng, rng.randrange(20, 45), string.ascii_letters + string.digits)
        + "!"
        for _ in range(40)
    ]
    identifiers = [
        "defaultServiceAccount!",
        "GatewayClientSettings2!",
        "replaceWithYourPassword1!",
    ]
    texts = [
        CODE.format(line=f'signing_key = "{value}"') for value in keys + identifiers
    ]
    docs_df, expected = make_documents_df(spark, enumerate(texts)), []
    dictionary = zstandard.ZstdCompressionDict(
        build_identifier_dictionary(docs_df), dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(level=19)

    def compressed_size(text: str) -> int:
        return len(
            zstandard.ZstdCompressor(19, dictionary, write_content_size=False).compress(
                text.encode()
            )
        )

    for doc_id, (text, value) in enumerate(zip(texts, keys + identifiers)):
        before, after = text.split(value)
        # The only other long mixed-character token is also a candidate secret, so exclude it from the context.
        context = (after + before).replace("quarterly_ledger_v2", "")
        novelty = (compressed_size(context + value) - compressed_size(context)) / len(
            value
        )
        expected += [(doc_id, "novel", len(before), len(before + value), novelty)] * (
            novelty >= 0.8
        )
    assert [row[0] for row in expected] == list(range(len(keys)))
    assert_same_rows(
        find_secrets(docs_df).selectExpr("doc_id", "inline(secrets)"), expected
    )


def test_plan_matches_hand_computed_counts_and_spans(spark, tmp_path):
    cases = {
        None: (0, 0, 0, ""),
        "": (0, 0, 0, ""),
        f"token=abcde AKIA{'Z' * 15} {'f' * 23} secret\t=abcdef": (0, 0, 0, ""),
        f"😀 PassWD' : '{'f' * 24}'": (1, 0, 1, "assign:13:37,hex:13:37"),
        f"ApiKey=AKIA{'0' * 24}": (1, 1, 1, "assign:7:35,access:7:35,hex:11:35"),
    }
    make_documents_df(spark, enumerate(cases)).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    expected = [
        (doc_id, *counts, hashlib.sha256(spans.encode()).hexdigest(), spans)
        for doc_id, (*counts, spans) in enumerate(cases.values())
    ]
    assert_same_rows(plans.secret_spans(spark, str(tmp_path)), expected)
